"""Approximate traffic metrics, computed from sketches whose size is bounded regardless of user count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    percentile_approx,
    theta_intersection_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
)

from grainhouse.operators.constraints import drop_null_rows
from grainhouse.operators.metric_arrays import aggregate_daily_metric
from grainhouse.operators.sketches import (
    SKETCH_BITS,
    estimate_distinct,
    find_heavy_hitters,
    estimate_rolling_distinct,
    build_sketch,
)
from grainhouse.plans.traffic.summaries import TrafficSummaries
from grainhouse.plans.traffic.tables import HOST_VISITOR_SKETCHES
from grainhouse.sources.raw import Sources
from grainhouse.sources.scratch import materialize
from grainhouse.sources.tables import Table, Warehouse

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000


def load_visitor_sketches(events: DataFrame, warehouse: Warehouse) -> Table:
    """Write one mergeable visitor sketch per host and day, overwriting the date partitions present in `events`."""
    table = warehouse.table(HOST_VISITOR_SKETCHES)
    sketches = aggregate_daily_metric(
        drop_null_rows(events, ["user_id"]), ["host"], build_sketch("user_id")
    )
    table.overwrite_partitions(sketches.withColumnRenamed("value", "sketch"))
    return table


def approx_host_visitors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each host's monthly and all-time (null month) distinct visitors from the stored daily sketches."""
    sketches = load_visitor_sketches(
        Sources(spark, sf_dir).events(), Warehouse.temporary(spark)
    ).read()
    return (
        sketches.withColumn("month_start", trunc("date", "month"))
        .groupingSets([["host", "month_start"], ["host"]], "host", "month_start")
        .agg(estimate_distinct("sketch").alias("approx_visitors"))
    )


def approx_active_users_rolling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate rolling 7-day and 30-day active users per browser and day."""
    sources = Sources(spark, sf_dir)
    daily_sketches = (
        TrafficSummaries(sources)
        .browser_days.groupBy("browser_type", "date")
        .agg(build_sketch("user_id").alias("sketch"))
    )
    windows = {"approx_weekly_users": 7, "approx_monthly_users": 30}
    return estimate_rolling_distinct(
        materialize(daily_sketches), ["browser_type"], windows, sources.last_event_day()
    )


def approx_daily_hit_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the daily median, 90th and 99th percentile of hits per active user."""
    quantiles = percentile_approx("value", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    by_date = TrafficSummaries(Sources(spark, sf_dir)).user_days.groupBy("date")
    return by_date.agg(
        count("*").alias("active_users"), quantiles.alias("quantiles")
    ).selectExpr(
        "date",
        "active_users",
        "quantiles[0] AS p50",
        "quantiles[1] AS p90",
        "quantiles[2] AS p99",
    )


def approx_heavy_hitters(
    spark: SparkSession, sf_dir: str, share: float = 0.0075
) -> DataFrame:
    """Find the users, devices, hosts and URLs that account for at least `share` of all events and cause data skew."""
    events = Sources(spark, sf_dir).read("web_events")
    heavy_hitters = find_heavy_hitters(
        events, ["user_id", "device_id", "host", "url"], share
    )
    return heavy_hitters.withColumnRenamed("row_count", "approx_hits")


def approx_host_audience_overlap(
    spark: SparkSession, sf_dir: str, hosts: int = 20
) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of the top `hosts` hosts by visits."""
    visits = drop_null_rows(
        Sources(spark, sf_dir).read("web_events"), ["user_id", "host"]
    )
    top_hosts = [
        row.host
        for row in visits.groupBy("host")
        .count()
        .orderBy(desc("count"), "host")
        .take(hosts)
    ]
    host_sketches = (
        visits.filter(col("host").isin(top_hosts))
        .groupBy("host")
        .agg(build_sketch("user_id").alias("sketch"))
    )
    union_size = theta_sketch_estimate(theta_union_agg("sketch", SKETCH_BITS))
    intersection_size = theta_sketch_estimate(theta_intersection_agg("sketch"))
    return (
        host_sketches.withColumn(
            "partner", explode(lit(top_hosts).cast("array<string>"))
        )
        .filter("host != partner")
        .groupBy(
            least("host", "partner").alias("host_a"),
            greatest("host", "partner").alias("host_b"),
        )
        .agg(
            union_size.alias("approx_either_users"),
            least(intersection_size, union_size).alias("approx_shared_users"),
        )
    )
