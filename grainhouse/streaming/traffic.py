"""Streaming jobs over web events and the merge-on-read tables they maintain."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    flatten,
    isnotnull,
    isnull,
    sort_array,
    struct,
    to_date,
    when,
    window,
)

from grainhouse.functions.text import ID_TYPE
from grainhouse.operators.constraints import drop_null_rows
from grainhouse.operators.datelists import build_datelists
from grainhouse.operators.dedup import dedupe
from grainhouse.operators.metric_arrays import (
    aggregate_daily_metric,
    backfill_metric_arrays,
)
from grainhouse.operators.sessions import merge_sessions, build_partial_sessions
from grainhouse.operators.sizing import range_partition
from grainhouse.plans.traffic.loads import BROWSER_DATES, HOST_HITS
from grainhouse.plans.traffic.summaries import HIT_KEY, get_browser_activity
from grainhouse.streaming import tables
from grainhouse.streaming.ledger import MergeOnReadTable, make_sum_reducer
from grainhouse.streaming.runner import MicroBatch

SESSION_GAP = timedelta(minutes=30)
WINDOW_LENGTH = "1 hour"
WINDOW_SLIDE = "15 minutes"


def append_unique_events(batch: MicroBatch) -> None:
    """Append events not yet in the clean events table, reading only the date partitions present in the batch.

    A single range shuffle by time is reused for deduplication, the key check and the date-partitioned write.
    """
    events = drop_null_rows(batch.rows, ["event_time"]).withColumn(
        "date", to_date("event_time")
    )
    key = tables.CLEAN_EVENTS.key
    batch.warehouse.table(tables.CLEAN_EVENTS).append(
        dedupe(range_partition(events, key), key)
    )


USER_DAILY_HITS = MergeOnReadTable(
    "user_daily_hits",
    {"user_id": ID_TYPE, "date": "date", "num_site_hits": "bigint"},
    make_sum_reducer("num_site_hits"),
)


def count_daily_hits(batch: MicroBatch) -> None:
    """Add the batch's hits to the counts per user and day."""
    counts = aggregate_daily_metric(
        batch.rows, ["user_id"], count("*")
    ).withColumnRenamed("value", "num_site_hits")
    USER_DAILY_HITS.add(batch.warehouse, counts, batch.load_id)


HOST_SLIDING_HITS = MergeOnReadTable(
    "host_sliding_hits",
    {
        "host": "string",
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "hits": "bigint",
        "anonymous_hits": "bigint",
    },
    make_sum_reducer("hits", "anonymous_hits"),
)


def count_sliding_hits(batch: MicroBatch) -> None:
    """Update each host's sliding window counts, pre-aggregating per slide interval before expanding into windows."""
    slide_counts = (
        drop_null_rows(batch.rows, ["host", "event_time"])
        .groupBy("host", window("event_time", WINDOW_SLIDE)["start"].alias("slide"))
        .agg(
            count("*").alias("hits"),
            count_if(isnull("user_id")).alias("anonymous_hits"),
        )
    )
    window_counts = (
        slide_counts.groupBy("host", window("slide", WINDOW_LENGTH, WINDOW_SLIDE))
        .agg(
            F.sum("hits").alias("hits"), F.sum("anonymous_hits").alias("anonymous_hits")
        )
        .selectExpr("*", "window.start AS window_start", "window.end AS window_end")
    )
    HOST_SLIDING_HITS.add(batch.warehouse, window_counts, batch.load_id)


def _merge_datelists(entries: DataFrame) -> DataFrame:
    dates = sort_array(
        array_distinct(flatten(collect_set(BROWSER_DATES.dates))), asc=False
    )
    return entries.groupBy(*BROWSER_DATES.keys).agg(dates.alias(BROWSER_DATES.dates))


USER_DEVICES_CURRENT = MergeOnReadTable(
    "user_devices_current",
    {"user_id": ID_TYPE, "browser_type": "string", BROWSER_DATES.dates: "array<date>"},
    _merge_datelists,
)


def extend_device_datelists(batch: MicroBatch) -> None:
    """Add the batch's active dates to the datelist for each user and browser."""
    activity = get_browser_activity(batch.rows, batch.sources.read("devices"))
    datelists = build_datelists(activity, BROWSER_DATES.keys, BROWSER_DATES.dates)
    USER_DEVICES_CURRENT.add(batch.warehouse, datelists, batch.load_id)


USER_SESSIONS = MergeOnReadTable(
    "user_sessions",
    {
        "user_id": ID_TYPE,
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        "hits": "bigint",
    },
    lambda entries: merge_sessions(entries, ["user_id"], SESSION_GAP),
)


def extend_sessions(batch: MicroBatch) -> None:
    """Append the batch's sessions; the table's reducer merges them with stored sessions within the session gap."""
    partial_sessions = build_partial_sessions(batch.rows, ["user_id"], SESSION_GAP)
    USER_SESSIONS.add(
        batch.warehouse, USER_SESSIONS.fold(partial_sessions), batch.load_id
    )


def _build_host_arrays(daily: DataFrame) -> DataFrame:
    """Build monthly arrays through the latest event date. Counts stay exact until they are cast to floats here."""
    max_date = daily.agg(F.max("date")).first()[0]
    return HOST_HITS.spec.conform(
        backfill_metric_arrays(
            drop_null_rows(daily, ["host"]), ["host"], HOST_HITS.metric, max_date
        )
    )


HOST_ACTIVITY_CURRENT = MergeOnReadTable(
    "host_activity_current",
    {"host": "string", "date": "date", "value": "bigint"},
    make_sum_reducer("value"),
    _build_host_arrays,
)


def track_hit_owners(events: DataFrame) -> DataFrame:
    """Return the `date`, minimum `host` so far and `previous_host` for each hit key in a batch.

    Anonymous events are not attributed to any host and share one state key per day.
    """
    is_signed_in = isnotnull("user_id")
    hits = drop_null_rows(events, ["event_time"]).select(
        to_date("event_time").alias("date"),
        when(is_signed_in, struct(*HIT_KEY)).alias("hit"),
        # In a streaming query, current_timestamp() is the batch timestamp, which is stable across retries.
        struct(
            current_timestamp().alias("batch"),
            when(is_signed_in, col("host")).alias("host"),
        ).alias("claim"),
    )
    return (
        hits.groupBy("date", "hit")
        .agg(collect_set("claim").alias("claims"))
        .selectExpr(
            "date",
            "array_min(claims.host) AS host",
            "array_min(filter(claims, claim -> claim.batch != current_timestamp()).host) AS previous_host",
        )
    )


def update_host_arrays(batch: MicroBatch) -> None:
    """For each hit in the batch, increment the count of its current host and decrement that of its previous host."""
    deltas = batch.rows.selectExpr(
        "date", "stack(2, host, 1L, previous_host, -1L) AS (host, value)"
    )
    HOST_ACTIVITY_CURRENT.add(
        batch.warehouse, HOST_ACTIVITY_CURRENT.fold(deltas), batch.load_id
    )
