"""Forecast each host's daily hits for the next week."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    explode,
    expr,
    get,
    lit,
    map_from_entries,
    median,
    struct,
    try_element_at,
    weekday,
    when,
)

from grainhouse.functions.dates import ONE_DAY, date_range
from grainhouse.operators.metric_arrays import aggregate_daily_metric
from grainhouse.sources.raw import Sources
from grainhouse.sources.scratch import materialize

_HALF_LIFE_DAYS = 7


def forecast_hits(events: DataFrame, cutoff: date, days: int = 7) -> DataFrame:
    """Return daily `forecast_hits` and `actual_hits` over the next `days` days for each host seen by `cutoff`.

    The forecast is the host's level times a weekday seasonality factor. Factors are pooled across
    hosts, since most have too few hits to estimate their own. The level is the host's exponentially
    weighted hits divided by the identically weighted factors of every day since its first hit,
    including days with no traffic.
    """
    daily_hits = materialize(aggregate_daily_metric(events, ["host"], count("*")))
    is_history = col("date") <= cutoff
    factors = _compute_weekday_factors(daily_hits.filter(is_history))
    decay = 0.5 ** (1 / _HALF_LIFE_DAYS)

    host_stats = daily_hits.groupBy("host").agg(
        datediff(lit(cutoff), F.min("date")).alias("age"),
        F.sum(
            when(is_history, col("value") * F.pow(decay, datediff(lit(cutoff), "date")))
        ).alias("weighted_hits"),
        map_from_entries(
            collect_list(when(~is_history, struct("date", "value")))
        ).alias("actuals"),
    )
    # Each weekday's weights form a geometric series starting `offset` days before the cutoff.
    exposure = " + ".join(
        f"{factors[(cutoff.weekday() - offset) % 7] * decay**offset / (1 - decay**7)}D"
        f" * (1 - pow({decay**7}D, floor((age - {offset}) / 7) + 1))"
        for offset in range(7)
    )
    forecast_date = explode(
        lit(date_range(cutoff + ONE_DAY, cutoff + timedelta(days=days)))
    )
    return (
        host_stats.filter("age >= 0")
        .select(
            "host",
            "actuals",
            expr(f"weighted_hits / ({exposure}) AS level"),
            forecast_date.alias("date"),
        )
        .select(
            "host",
            "date",
            coalesce(try_element_at("actuals", "date"), lit(0)).alias("actual_hits"),
            (col("level") * get(lit(factors), weekday("date"))).alias("forecast_hits"),
        )
    )


def _compute_weekday_factors(daily_hits: DataFrame) -> list[float]:
    """Return each weekday's median traffic divided by the mean of the medians, Monday first (1 if unobserved)."""
    daily_totals = daily_hits.groupBy("date").agg(F.sum("value").alias("total"))
    medians = dict(daily_totals.groupBy(weekday("date")).agg(median("total")).collect())
    return [
        medians[day] * len(medians) / sum(medians.values()) if day in medians else 1.0
        for day in range(7)
    ]


def host_hits_forecast(
    spark: SparkSession, sf_dir: str, cutoff: date = date(2023, 2, 26)
) -> DataFrame:
    """Return each host's forecast and actual hits for the seven days after `cutoff`."""
    return forecast_hits(
        Sources(spark, sf_dir).events(last=cutoff + timedelta(weeks=1)), cutoff
    )
