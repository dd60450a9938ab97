"""Detect crawlers by scoring users on signals of automated traffic."""

from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    expr,
    greatest,
    least,
    lit,
    log1p,
    percentile_approx,
)

from grainhouse.operators.constraints import drop_null_rows
from grainhouse.operators.metric_arrays import explode_to_daily, sum_arrays
from grainhouse.plans.traffic.loads import SITE_HITS
from grainhouse.plans.traffic.summaries import TrafficSummaries
from grainhouse.sources.raw import Sources
from grainhouse.sources.scratch import materialize

# Keywords in the browser type that identify automated clients.
_BOT_BROWSER = "(?i)bot|crawl|spider|scrape|headless"

# Signal weights: the maximum score each signal can produce on its own. Signals range from 0 to 1.
_STRENGTHS = {"volume": 0.95, "breadth": 0.9, "bot_share": 0.7, "persistence": 0.2}

# Robust z-scores at which the outlier score starts to rise from 0 and saturates at 1, respectively.
_UNUSUAL, _EXTREME = 3, 7
# Lower bound on the log-scale spread, so small differences are not flagged in a low-variance population.
_LEAST_SPREAD = 0.5


def aggregate_user_behaviour(sources: Sources) -> DataFrame:
    """Compute `hits`, `active_days`, `span_days`, `hosts` and `bot_share` (of browser days) per signed-in user."""
    traffic = TrafficSummaries(sources)
    daily_hits = explode_to_daily(
        SITE_HITS.arrays(traffic, sources.last_event_day()), ["user_id"]
    ).filter("value > 0")
    hit_stats = daily_hits.groupBy("user_id").agg(
        expr("sum(value) AS hits"),
        expr("count(*) AS active_days"),
        expr("datediff(max(date), min(date)) + 1 AS span_days"),
    )
    host_counts = (
        drop_null_rows(traffic.events, ["user_id"])
        .groupBy("user_id")
        .agg(count_distinct("host").alias("hosts"))
    )
    bot_share = avg(col("browser_type").rlike(_BOT_BROWSER).cast("double"))
    browser_stats = traffic.browser_days.groupBy("user_id").agg(
        bot_share.alias("bot_share")
    )
    return (
        hit_stats.join(host_counts, "user_id")
        .join(browser_stats, "user_id", "left")
        .fillna(0.0, "bot_share")
    )


def score_crawlers(behaviour: DataFrame, threshold: float) -> DataFrame:
    """Add `crawler_score`, between 0 and 1, and `is_crawler`.

    No labels are available, so users are compared with the population. The signals are unusually
    high hits per active day, unusually many hosts, near-daily activity, and a bot browser type.
    Baselines use medians and quantiles, which are robust to the crawlers themselves. Signals are
    combined with a noisy-OR, so any one except persistence can be enough to flag a user.
    """
    users = materialize(behaviour)
    signals = {
        "volume": _compute_outlier_score(users, expr("log(hits / active_days)")),
        "breadth": _compute_outlier_score(users, log1p("hosts")),
        "persistence": expr("active_days / (span_days + 7)"),
        "bot_share": col("bot_share"),
    }
    score = 1 - prod(1 - weight * signals[name] for name, weight in _STRENGTHS.items())
    return users.withColumn("crawler_score", score).withColumn(
        "is_crawler", col("crawler_score") >= threshold
    )


def _compute_outlier_score(users: DataFrame, metric: Column) -> Column:
    """Score from 0 to 1 how far `metric` exceeds its median across `users`."""
    # In a normal distribution the 84th percentile lies one standard deviation above the median.
    median, p84 = users.agg(percentile_approx(metric, [0.5, 0.84])).first()[0] or (
        0.0,
        0.0,
    )
    z_score = (metric - median) / max(p84 - median, _LEAST_SPREAD)
    return least(
        lit(1.0), greatest(lit(0.0), (z_score - _UNUSUAL) / (_EXTREME - _UNUSUAL))
    )


def crawler_detection(
    spark: SparkSession, sf_dir: str, threshold: float = 0.6
) -> DataFrame:
    """Return each signed-in user's behaviour and crawler score, so metrics can exclude flagged users."""
    return score_crawlers(aggregate_user_behaviour(Sources(spark, sf_dir)), threshold)


def daily_hits_without_crawlers(
    spark: SparkSession, sf_dir: str, threshold: float = 0.6
) -> DataFrame:
    """Return daily hits from signed-in users, split into human and crawler traffic."""
    sources = Sources(spark, sf_dir)
    crawler_flags = crawler_detection(spark, sf_dir, threshold).select(
        "user_id", "is_crawler"
    )
    hit_arrays = SITE_HITS.arrays(
        TrafficSummaries(sources), sources.last_event_day()
    ).join(crawler_flags, "user_id")
    return (
        explode_to_daily(
            sum_arrays(hit_arrays, ["is_crawler", "month_start"]),
            ["is_crawler"],
            "summed_array",
        )
        .groupBy("date")
        .agg(
            expr("bigint(sum(if(is_crawler, 0, value))) AS human_hits"),
            expr("bigint(sum(if(is_crawler, value, 0))) AS crawler_hits"),
        )
    )
