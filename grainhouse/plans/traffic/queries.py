"""Run traffic loads end to end in a temporary warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr, lit, struct

from grainhouse.functions.dates import ONE_DAY, in_date_range
from grainhouse.operators import metric_arrays
from grainhouse.operators.datelists import active_days
from grainhouse.operators.dedup import dedupe
from grainhouse.plans.traffic import tables
from grainhouse.plans.traffic.erasure import erase_users, find_inactive_users
from grainhouse.plans.traffic.exports import read_export_status, load_export
from grainhouse.plans.traffic.landing import land_events
from grainhouse.plans.traffic.loads import (
    BROWSER_DATES,
    HOST_DATES,
    HOST_HITS,
    HOST_VISITORS,
    SITE_HITS,
    USER_DATES,
    DateListLoad,
    MetricLoad,
)
from grainhouse.plans.traffic.summaries import (
    HIT_KEY,
    TrafficSummaries,
    is_late_arrival,
)
from grainhouse.sources.raw import Sources
from grainhouse.sources.scratch import materialize
from grainhouse.sources.tables import Table, Warehouse


def dedupe_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate web events, keeping one full row per user, device and timestamp."""
    return dedupe(Sources(spark, sf_dir).read("web_events"), HIT_KEY)


def dedupe_devices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate devices, keeping one row per device, browser and version."""
    devices = Sources(spark, sf_dir).read("devices")
    return dedupe(devices, devices.columns)


def user_daily_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the active dates for each signed-in user."""
    return active_days(Sources(spark, sf_dir).events(), ["user_id"])


def user_browser_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the active dates for each user and browser."""
    return TrafficSummaries(Sources(spark, sf_dir)).browser_days


def daily_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count events per signed-in user and day."""
    return TrafficSummaries(Sources(spark, sf_dir)).user_days.withColumnRenamed(
        "value", "num_site_hits"
    )


def users_cumulated_step(
    spark: SparkSession, sf_dir: str, day: date = date(2023, 1, 31)
) -> DataFrame:
    """Incrementally load `day` into the user date-list table and return its snapshot."""
    return _seed_and_load_day(USER_DATES, Sources(spark, sf_dir), day).snapshot(day)


def user_devices_cumulated_step(
    spark: SparkSession, sf_dir: str, day: date = date(2023, 1, 7)
) -> DataFrame:
    """Incrementally load `day` into the user-browser date-list table and return its snapshot."""
    return _seed_and_load_day(BROWSER_DATES, Sources(spark, sf_dir), day).snapshot(day)


def host_datelist_step(
    spark: SparkSession, sf_dir: str, day: date = date(2023, 1, 5)
) -> DataFrame:
    """Incrementally load `day` into the host date-list table and return its snapshot."""
    return _seed_and_load_day(HOST_DATES, Sources(spark, sf_dir), day).snapshot(day)


def user_array_metrics_step(
    spark: SparkSession, sf_dir: str, day: date = date(2023, 1, 3)
) -> DataFrame:
    """Incrementally load `day` into the user hit arrays and return the month-to-date arrays."""
    return _seed_and_load_day(
        SITE_HITS, Sources(spark, sf_dir), day, since=day.replace(day=1)
    ).read()


def host_activity_reduced_step(
    spark: SparkSession, sf_dir: str, day: date = date(2023, 1, 5)
) -> DataFrame:
    """Incrementally load `day` into the host hit arrays and return the month-to-date arrays."""
    return _seed_and_load_day(
        HOST_HITS, Sources(spark, sf_dir), day, since=day.replace(day=1)
    ).read()


def datelist_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill and return all daily snapshots of the user date-list table."""
    sources = Sources(spark, sf_dir)
    return USER_DATES.backfill(
        TrafficSummaries(sources), Warehouse.temporary(spark), sources.last_event_day()
    ).read()


def snapshot_lookup(
    spark: SparkSession,
    sf_dir: str,
    day: date = date(2023, 1, 5),
    first: date = date(2023, 1, 1),
    last: date = date(2023, 1, 7),
) -> DataFrame:
    """Backfill the user-browser date lists from `first` through `last` and return the snapshot for `day`."""
    traffic = TrafficSummaries(Sources(spark, sf_dir), last=last)
    return BROWSER_DATES.backfill(
        traffic, Warehouse.temporary(spark), last, first
    ).snapshot(day)


def datelist_late_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seed the user date lists from on-time events, merge late arrivals, and return the changed rows."""
    sources = Sources(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    day = sources.last_event_day()
    USER_DATES.seed(TrafficSummaries(sources, only=~is_late_arrival()), warehouse, day)
    return USER_DATES.repair(
        TrafficSummaries(sources, only=is_late_arrival()), warehouse, day
    )


def metric_array_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild and return the user hit arrays for all months."""
    sources = Sources(spark, sf_dir)
    return SITE_HITS.rebuild(
        TrafficSummaries(sources), Warehouse.temporary(spark), sources.last_event_day()
    ).read()


def host_unique_visitors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert daily distinct user counts into the host metric table and return that metric's rows."""
    sources = Sources(spark, sf_dir)
    table = HOST_VISITORS.seed(
        TrafficSummaries(sources), Warehouse.temporary(spark), sources.last_event_day()
    )
    return table.lookup(metric_name=HOST_VISITORS.metric)


def event_export_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the text export, quarantine invalid rows, and return each row's load status."""
    warehouse = Warehouse.temporary(spark)
    load_export(Sources(spark, sf_dir).read("event_export"), warehouse, "event_export")
    return read_export_status(warehouse, "event_export")


def event_log_landing(
    spark: SparkSession,
    sf_dir: str,
    first: date = date(2023, 1, 31),
    last: date = date(2023, 1, 31),
    output_dir: str | None = None,
) -> DataFrame:
    """Land events received before, during and after `first` through `last` as three batches, and return the log."""
    events = Sources(spark, sf_dir).read("web_events")
    warehouse = Warehouse.at(spark, output_dir)
    land_events(events, warehouse, last=first - ONE_DAY)
    land_events(events, warehouse, first, last)
    return land_events(events, warehouse, first=last + ONE_DAY).read()


def user_erasure(
    spark: SparkSession, sf_dir: str, idle_days: int = 30, output_dir: str | None = None
) -> DataFrame:
    """Load the event log and user tables, erase users inactive as of the last event date, and return row counts."""
    sources = Sources(spark, sf_dir)
    warehouse = Warehouse.at(spark, output_dir)
    events = sources.read("web_events")
    traffic = TrafficSummaries(sources)
    day = sources.last_event_day()
    land_events(events, warehouse)
    USER_DATES.backfill(traffic, warehouse, day)
    BROWSER_DATES.backfill(traffic, warehouse, day)
    SITE_HITS.rebuild(traffic, warehouse, day)
    return erase_users(warehouse, find_inactive_users(events, day, idle_days))


def table_append(
    spark: SparkSession, sf_dir: str, second_batch_from: date = date(2023, 2, 1)
) -> DataFrame:
    """Append users' active days in two batches split by arrival time, rejecting keys that already exist."""
    events = Sources(spark, sf_dir).events()
    warehouse = Warehouse.temporary(spark)
    table = warehouse.table(tables.USER_ACTIVE_DAYS)
    quarantine = warehouse.table(tables.USER_ACTIVE_DAYS_REJECTS)
    in_second_batch = in_date_range("received_at", second_batch_from)
    for batch_no, batch_filter in enumerate(
        [~in_second_batch, in_second_batch], start=1
    ):
        activity = active_days(
            events.filter(batch_filter), ["user_id"]
        ).withColumnRenamed("date", "date_active")
        table.append(activity.withColumn("batch_no", lit(batch_no)), quarantine)
    return table.read()


def table_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write hit arrays from on-time events, upsert late-arrival corrections, and return each row with its outcome."""
    sources = Sources(spark, sf_dir)
    table = Warehouse.temporary(spark).table(tables.ARRAY_METRICS)
    day = sources.last_event_day()
    key_cols = list(table.spec.key)
    counts = struct(count("*").alias("all"), count_if(is_late_arrival()).alias("late"))
    daily_counts = materialize(
        metric_arrays.aggregate_daily_metric(sources.events(), ["user_id"], counts)
    )

    def build_arrays(count_expr: str) -> DataFrame:
        daily_values = daily_counts.withColumn("value", expr(count_expr)).filter(
            "value > 0"
        )
        return metric_arrays.backfill_metric_arrays(
            daily_values, SITE_HITS.keys, SITE_HITS.metric, day
        )

    table.overwrite(build_arrays("value.all - value.late"))
    corrected = build_arrays("value.all").join(
        build_arrays("value.late"), key_cols, "left_semi"
    )
    existing_keys = table.read().select(*key_cols, lit("updated").alias("outcome"))
    batch = materialize(
        corrected.join(existing_keys, key_cols, "left").fillna("inserted", "outcome")
    )
    table.upsert(batch)
    return (
        table.read()
        .join(batch.select(*key_cols, "outcome"), key_cols, "left")
        .fillna("kept", "outcome")
    )


def table_overwrite(
    spark: SparkSession,
    sf_dir: str,
    first: date = date(2023, 1, 1),
    last: date = date(2023, 1, 31),
) -> DataFrame:
    """Write raw daily counts per host, then overwrite `first` through `last` with deduplicated signed-in hits."""
    sources = Sources(spark, sf_dir)
    table = Warehouse.temporary(spark).table(tables.HOST_DAILY_HITS)
    raw_counts = metric_arrays.aggregate_daily_metric(
        sources.events(), ["host"], count("*")
    )
    table.overwrite(raw_counts.withColumnRenamed("value", "hits"))
    table.overwrite_partitions(
        TrafficSummaries(sources, first, last).host_hits.withColumnRenamed(
            "value", "hits"
        )
    )
    return table.read()


def _seed_and_load_day(
    load: DateListLoad | MetricLoad,
    sources: Sources,
    day: date,
    since: date | None = None,
) -> Table:
    """Seed the table with events from `since` through the previous day, then incrementally load `day`."""
    warehouse = Warehouse.temporary(sources.spark)
    previous_day = day - ONE_DAY
    load.seed(TrafficSummaries(sources, since, previous_day), warehouse, previous_day)
    return load.load_day(TrafficSummaries(sources, day, day), warehouse, day)
