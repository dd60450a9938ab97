"""Load web events from untyped text exports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, to_date, trim

from grainhouse.functions.text import parse_id, parse_timestamp
from grainhouse.plans.traffic.tables import EXPORTED_EVENTS, EXPORTED_EVENTS_REJECTS
from grainhouse.sources.tables import Warehouse


def parse_export(raw_export: DataFrame) -> DataFrame:
    """Add a `typed` struct of parsed values and a `status` column identifying the first invalid field.

    Ids and timestamps are trimmed before parsing, and unparseable values become null.
    Ids are optional, but `event_time` is required.
    """
    typed = struct(
        parse_id(trim("user_id")).alias("user_id"),
        parse_id(trim("device_id")).alias("device_id"),
        "host",
        parse_timestamp(trim("event_time")).alias("event_time"),
    )
    status_expr = """CASE WHEN trim(user_id) != '' AND typed.user_id IS NULL THEN 'bad_user_id'
                     WHEN trim(device_id) != '' AND typed.device_id IS NULL THEN 'bad_device_id'
                     WHEN typed.event_time IS NULL THEN 'bad_event_time'
                     ELSE 'ok' END"""
    return raw_export.withColumn("typed", typed).withColumn("status", expr(status_expr))


def load_export(raw_export: DataFrame, warehouse: Warehouse, export_name: str) -> None:
    """Append valid rows to the typed table and quarantine invalid rows with their raw values.

    Rows are identified by `export_name` and `line_id`, so reloading an export is idempotent.
    """
    parsed = parse_export(raw_export).withColumn("export_name", lit(export_name))
    events = parsed.filter("status = 'ok'").select("export_name", "line_id", "typed.*")
    rejects = parsed.filter("status != 'ok'").withColumnRenamed("status", "reason")
    warehouse.table(EXPORTED_EVENTS).append(
        events.withColumn("date", to_date("event_time"))
    )
    warehouse.table(EXPORTED_EVENTS_REJECTS).append(rejects)


def read_export_status(warehouse: Warehouse, export_name: str) -> DataFrame:
    """Return the parsed values and `status` of every loaded or quarantined row in an export."""
    export_filter = col("export_name") == export_name
    loaded = (
        warehouse.read(EXPORTED_EVENTS)
        .filter(export_filter)
        .withColumn("status", lit("ok"))
    )
    rejected = parse_export(
        warehouse.read(EXPORTED_EVENTS_REJECTS).filter(export_filter)
    )
    rejected = rejected.selectExpr("line_id", "typed.*", "reason AS status")
    return loaded.select(*rejected.columns).union(rejected)
