"""Erase users from the event log and from the derived tables that would otherwise retain them indefinitely."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, lit, to_date

from grainhouse.functions.text import ID_TYPE
from grainhouse.operators.constraints import drop_null_rows
from grainhouse.operators.joins import union_all
from grainhouse.plans.traffic.tables import (
    ARRAY_METRICS,
    USER_DEVICES_CUMULATED,
    USERS_CUMULATED,
)
from grainhouse.sources.raw import EVENT_LOG
from grainhouse.sources.scratch import materialize
from grainhouse.sources.tables import Table, Warehouse

_log = logging.getLogger(__name__)

USER_TABLES = (EVENT_LOG, USERS_CUMULATED, USER_DEVICES_CUMULATED, ARRAY_METRICS)


def find_inactive_users(
    events: DataFrame, day: date | None, idle_days: int
) -> DataFrame:
    """Return each `user_id` last seen at least `idle_days` before `day`, or with no timestamped events."""
    last_seen = (
        drop_null_rows(events, ["user_id"])
        .groupBy("user_id")
        .agg(to_date(F.max("event_time")).alias("last_seen"))
    )
    is_active = col("last_seen") > lit(day and day - timedelta(days=idle_days))
    return last_seen.filter(~is_active.eqNullSafe(True)).select("user_id")


def erase_users(warehouse: Warehouse, users: DataFrame) -> DataFrame:
    """Delete every row whose `user_id` is in `users` from all partitions of the four `USER_TABLES`.

    Only partitions with matching rows are rewritten. Rerunning completes an interrupted erasure.
    Returns `erased_rows` (for this call) and `kept_rows` per `table_name` and `period`.
    Orphan files left by killed writes are logged as warnings but not removed.
    """
    users = materialize(users.select(col("user_id").cast(ID_TYPE)).distinct())
    return union_all(
        _erase_from_table(warehouse.table(spec), users) for spec in USER_TABLES
    )


def _erase_from_table(table: Table, users: DataFrame) -> DataFrame:
    deleted_counts = table.delete(users)
    for orphan_dir in table.leftovers():
        _log.warning(
            "%s is left from a killed write and may hold erased rows; delete it",
            orphan_dir,
        )
    periods = lit([day and day.isoformat() for day in deleted_counts])
    counts = lit(list(deleted_counts.values()))
    deletions = arrays_zip(periods.cast("array<date>"), counts.cast("array<bigint>"))
    return (
        table.spark.range(1, numPartitions=1)
        .select(inline(deletions).alias("period", "erased"), lit(0).alias("kept"))
        .union(table.read().select(table.spec.partition_by, lit(0), lit(1)))
        .groupBy(lit(table.spec.name).alias("table_name"), "period")
        .agg(F.sum("erased").alias("erased_rows"), F.sum("kept").alias("kept_rows"))
    )
