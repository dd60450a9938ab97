"""Exact user and host activity reports built from date lists, bitmasks and metric arrays."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    size,
    to_date,
)

from grainhouse.functions.arrays import total
from grainhouse.functions.bitmask import (
    is_recently_active,
    build_datelist_mask,
    format_mask,
    count_recent_active_days,
)
from grainhouse.functions.dates import day_literal
from grainhouse.operators.activity import (
    find_active_ranges,
    count_growth_states,
    compute_retention,
    count_rolling_actives,
)
from grainhouse.operators.constraints import drop_null_rows
from grainhouse.operators.dedup import dedupe
from grainhouse.operators.metric_arrays import (
    explode_to_daily,
    count_array_lengths,
    sum_arrays,
)
from grainhouse.operators.ordering import forward_fill, rank_within
from grainhouse.plans.traffic.loads import (
    BROWSER_DATES,
    HOST_HITS,
    SITE_HITS,
    USER_DATES,
    DateListLoad,
)
from grainhouse.plans.traffic.queries import metric_array_backfill, user_daily_activity
from grainhouse.plans.traffic.summaries import TrafficSummaries, is_late_arrival
from grainhouse.sources.raw import Sources
from grainhouse.sources.scratch import materialize

SNAPSHOT_DAY = date(2023, 1, 31)


def user_datelist_int(
    spark: SparkSession, sf_dir: str, day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Return each user's month-to-date activity, excluding `day`, as a 32-bit mask and a monthly active flag."""
    masks = _build_prior_day_bitmasks(USER_DATES, Sources(spark, sf_dir), day)
    return masks.withColumn("dim_monthly_active", is_recently_active("datelist_int"))


def user_device_datelist_int(
    spark: SparkSession, sf_dir: str, day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Return month-to-date activity per user and browser, excluding `day`, as a 32-bit mask."""
    return _build_prior_day_bitmasks(BROWSER_DATES, Sources(spark, sf_dir), day)


def user_monthly_active(
    spark: SparkSession, sf_dir: str, day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Flag monthly, weekly and daily active users from a month-to-date bitmask that includes `day`."""
    snapshot = USER_DATES.snapshot(
        TrafficSummaries(Sources(spark, sf_dir), last=day), day
    )
    mask = build_datelist_mask(USER_DATES.dates, day, window_start=day.replace(day=1))
    return snapshot.select("user_id", mask.alias("activity_mask")).withColumns(
        {
            "active_days": count_recent_active_days("activity_mask"),
            "dim_monthly_active": is_recently_active("activity_mask"),
            "dim_weekly_active": is_recently_active("activity_mask", days=7),
            "dim_daily_active": is_recently_active("activity_mask", days=1),
        }
    )


def active_users_rolling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return exact daily, weekly, monthly and all-time active user counts for each day."""
    windows = {
        "daily_users": 1,
        "weekly_users": 7,
        "monthly_users": 30,
        "known_users": None,
    }
    last_day = Sources(spark, sf_dir).last_event_day()
    return count_rolling_actives(
        user_daily_activity(spark, sf_dir), ["user_id"], windows, last_day
    )


def user_growth_accounting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count new, retained, resurrected, churned and stale users per day."""
    states = count_growth_states(
        user_daily_activity(spark, sf_dir),
        ["user_id"],
        Sources(spark, sf_dir).last_event_day(),
    )
    return states.withColumnRenamed("entities", "user_count")


def cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute day-N retention for each daily cohort of new users."""
    curves = compute_retention(
        user_daily_activity(spark, sf_dir),
        ["user_id"],
        Sources(spark, sf_dir).last_event_day(),
    )
    return curves.withColumnRenamed("active", "active_users").selectExpr(
        "*", "active_users / cohort_size AS retention"
    )


def user_activity_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's streaks of consecutive active days and the gaps between them."""
    return find_active_ranges(user_daily_activity(spark, sf_dir), ["user_id"])


def metric_array_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count stored hit arrays by month and length; multiple lengths in a month indicate an inconsistent load."""
    return count_array_lengths(metric_array_backfill(spark, sf_dir), ["month_start"])


def metric_array_to_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute total hits per day by summing the stored arrays before exploding them."""
    summed_arrays = sum_arrays(
        metric_array_backfill(spark, sf_dir), ["metric_name", "month_start"]
    )
    return explode_to_daily(
        summed_arrays, ["metric_name"], "summed_array"
    ).withColumnRenamed("date", "adjusted_date")


def metric_array_sum(spark: SparkSession, sf_dir: str, width: int = 31) -> DataFrame:
    """Roll up the user and host hit arrays into one array of `width` days per metric and month."""
    sources = Sources(spark, sf_dir)
    traffic = TrafficSummaries(sources)
    day = sources.last_event_day()
    arrays = (
        SITE_HITS.arrays(traffic, day)
        .drop("user_id")
        .union(HOST_HITS.arrays(traffic, day).drop("host"))
    )
    return sum_arrays(arrays, ["metric_name", "month_start"], width)


def browser_daily_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate daily hits and active users by each user's primary browser (the one with the most active days)."""
    sources = Sources(spark, sf_dir)
    traffic = TrafficSummaries(sources)
    day = sources.last_event_day()
    datelists = BROWSER_DATES.snapshot(traffic, day)
    usage = datelists.select(
        "user_id", "browser_type", size(BROWSER_DATES.dates).alias("days")
    )
    primary_browsers = dedupe(
        usage, ["user_id"], order_by=[desc("days")], keep=["browser_type"]
    )
    arrays = SITE_HITS.arrays(traffic, day).join(primary_browsers, "user_id", "left")
    return (
        explode_to_daily(arrays, ["browser_type"])
        .filter("value > 0")
        .groupBy("browser_type", "date")
        .agg(F.sum("value").alias("site_hits"), count("*").alias("active_users"))
    )


def host_month_movers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank hosts within each month by absolute month-over-month change in hits."""
    sources = Sources(spark, sf_dir)
    arrays = HOST_HITS.arrays(TrafficSummaries(sources), sources.last_event_day())
    totals = materialize(
        arrays.select("host", "month_start", total("metric_array").alias("total"))
    )
    first_month, last_month = map(
        day_literal, totals.agg(F.min("month_start"), F.max("month_start")).first()
    )
    stack_months_expr = """stack(2, month_start, total, 0L, add_months(month_start, 1), 0L, total)
                             AS (month_start, hits, previous_hits)"""
    changes = (
        totals.selectExpr("host", stack_months_expr)
        .filter((col("month_start") > first_month) & (col("month_start") <= last_month))
        .groupBy("month_start", "host")
        .agg(F.sum("hits").alias("hits"), F.sum("previous_hits").alias("previous_hits"))
        .withColumn("change", expr("hits - previous_hits"))
    )
    ranked = rank_within(
        changes, ["month_start"], [F.abs("change").desc(), asc("host")]
    )
    return ranked.withColumn("rank", col("rank").cast("int"))


def late_event_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report, per event date, the rows and users missed by an end-of-day load and the maximum arrival delay."""
    return (
        Sources(spark, sf_dir)
        .events()
        .groupBy(to_date("event_time").alias("date"), "user_id")
        .agg(
            count("*").alias("seen"),
            count_if(is_late_arrival()).alias("late"),
            F.max("received_at").alias("latest"),
        )
        .groupBy("date")
        .agg(
            expr("sum(seen) AS row_count"),
            expr("sum(late) AS late_rows"),
            expr("count_if(user_id IS NOT NULL AND late = seen) AS missed_users"),
            expr("greatest(datediff(to_date(max(latest)), date), 0) AS max_delay_days"),
        )
    )


def anonymous_hit_attribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute anonymous hits per device and timestamp to the device's latest signed-in user as of that time."""
    device_hits = (
        drop_null_rows(Sources(spark, sf_dir).events(), ["device_id"])
        .groupBy("device_id", "event_time")
        .agg(
            count_if(isnull("user_id")).alias("hits"), F.min("user_id").alias("user_id")
        )
        .withColumn(
            "sign_in",
            expr(
                "if(user_id IS NULL, NULL, struct(user_id, event_time AS last_seen_at))"
            ),
        )
    )
    attributed_hits = forward_fill(device_hits, ["device_id"], "event_time", "sign_in")
    return attributed_hits.filter("hits > 0").select(
        "device_id", "event_time", "hits", "sign_in.*"
    )


def _build_prior_day_bitmasks(
    load: DateListLoad, sources: Sources, day: date
) -> DataFrame:
    """Encode the snapshot for `day` as bitmasks, with the previous day in the most significant bit."""
    mask = build_datelist_mask(
        load.dates, day, window_start=day.replace(day=1), first_age=1
    )
    masks = load.snapshot(TrafficSummaries(sources, last=day), day).select(
        *load.keys, mask.alias("datelist_int")
    )
    return masks.withColumn("datelist_bits", format_mask("datelist_int"))
