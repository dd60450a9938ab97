"""Reduced fact tables: one array of daily values per entity, month and metric.

Arrays are indexed by day of the month. *Daily values* are a DataFrame with one row per entity and
`date` and a `value` column, as returned by `aggregate_daily_metric`. Arrays preserve the value type,
so counts stay exact until they are cast to a table's schema.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    date_add,
    datediff,
    dayofmonth,
    expr,
    greatest,
    last_day,
    least,
    lit,
    posexplode,
    size,
    to_date,
    trunc,
    when,
)

from grainhouse.functions.arrays import concat_non_null
from grainhouse.functions.dates import day_literal
from grainhouse.operators.constraints import drop_null_rows
from grainhouse.operators.joins import null_safe_outer_join

MAX_DAYS = 31


def aggregate_daily_metric(
    events: DataFrame,
    keys: Sequence[str],
    measure: Column,
    time_col: str = "event_time",
) -> DataFrame:
    """Aggregate `measure` per entity and day, ignoring events with a null key or timestamp."""
    return (
        drop_null_rows(events, [*keys, time_col])
        .groupBy(*keys, to_date(time_col).alias("date"))
        .agg(measure.alias("value"))
    )


def backfill_metric_arrays(
    daily_df: DataFrame, keys: Sequence[str], metric_name: str, end_date: date | None
) -> DataFrame:
    """Build the arrays that running `upsert_metric_arrays` for every day through `end_date` would produce.

    An entity gets an array for each month in which it has a non-zero value, with 0 for inactive days.
    """
    monthly_df = _pivot_by_month(
        daily_df.filter(col("date") <= day_literal(end_date)), keys, metric_name
    )
    return monthly_df.withColumn(
        "metric_array", _truncate_month_array(col("_days"), end_date)
    ).drop("_days")


def upsert_metric_arrays(
    existing_df: DataFrame,
    daily_df: DataFrame,
    keys: Sequence[str],
    metric_name: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Upsert a metric's values from `start_date` through `end_date` into the existing arrays for those months.

    Values are written by day position, so repeated or out-of-order loads do not shift the array. Inactive
    entities get 0, new entities are zero-padded, and all of the metric's arrays extend to the latest
    stored or loaded day. Arrays left with only zeros are dropped. Arrays of other metrics pass through
    unchanged.
    """
    join_keys = [*keys, "month_start", "metric_name"]
    is_target_metric = col("metric_name") == metric_name
    updates_df = _pivot_by_month(
        daily_df.filter(col("date").between(start_date, end_date)), keys, metric_name
    )
    # All arrays in a month have the same length, so any one of them gives the last loaded day.
    sample_row = (
        existing_df.filter(
            is_target_metric & (col("month_start") == end_date.replace(day=1))
        )
        .select("metric_array")
        .first()
    )
    latest_date = (
        max(end_date, end_date.replace(day=len(sample_row[0])))
        if sample_row
        else end_date
    )

    dtype = existing_df.schema["metric_array"].dataType
    zeros = array_repeat(lit(0), MAX_DAYS).cast(dtype)
    old_values = concat_non_null("metric_array", zeros)
    new_values = coalesce(col("_days").cast(dtype), zeros)
    start_offset = greatest(datediff(lit(start_date), "month_start"), lit(0))
    end_offset = least(datediff(lit(end_date), "month_start") + 1, lit(MAX_DAYS))
    upserted = F.slice(new_values, start_offset + 1, end_offset - start_offset)
    merged = concat(
        F.slice(old_values, 1, start_offset),
        upserted,
        F.slice(old_values, end_offset + 1, MAX_DAYS),
    )
    return (
        null_safe_outer_join(existing_df, updates_df, join_keys)
        .select(
            *join_keys,
            when(is_target_metric, _truncate_month_array(merged, latest_date))
            .otherwise(col("metric_array"))
            .alias("metric_array"),
        )
        .filter(~is_target_metric | expr("size(array_remove(metric_array, 0)) > 0"))
    )


def sum_arrays(
    df: DataFrame, group_cols: Sequence[str], width: int = MAX_DAYS
) -> DataFrame:
    """Sum `metric_array` element-wise into one `summed_array` of length `width` per group.

    Each position is partially aggregated map-side, so no array is exploded or shuffled.
    Positions missing from every array are null.
    """
    sums = _build_array("sum(get(metric_array, {0}))", width)
    return df.groupBy(*group_cols).agg(sums.cast("array<double>").alias("summed_array"))


def explode_to_daily(
    df: DataFrame, keys: Sequence[str], array_col: str = "metric_array"
) -> DataFrame:
    """Explode monthly arrays into daily values, with one row per non-null element."""
    return (
        df.select(*keys, "month_start", posexplode(array_col).alias("_offset", "value"))
        .filter("value IS NOT NULL")
        .select(*keys, date_add("month_start", "_offset").alias("date"), "value")
    )


def count_array_lengths(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the `row_count` per group and `array_length`. Multiple lengths in a month indicate misaligned loads."""
    return df.groupBy(*group_cols, size("metric_array").alias("array_length")).agg(
        count("*").alias("row_count")
    )


def _pivot_by_month(
    daily_df: DataFrame, keys: Sequence[str], metric_name: str
) -> DataFrame:
    """Pivot daily values into one row per entity and month, with a 31-element `_days` array."""
    return (
        daily_df.filter("value != 0")
        .withColumn("_position", dayofmonth("date") - 1)
        .groupBy(*keys, trunc("date", "month").alias("month_start"))
        .agg(
            lit(metric_name).alias("metric_name"),
            _build_array("sum(if(_position = {0}, value, 0))").alias("_days"),
        )
    )


def _build_array(sql_template: str, length: int = MAX_DAYS) -> Column:
    """Build an array from `sql_template`, with `{0}` as the 0-based index. Unlike a lambda, this supports codegen."""
    return expr(
        f"array({', '.join(sql_template.format(position) for position in range(length))})"
    )


def _truncate_month_array(daily_values: Column, end_date: date | None) -> Column:
    """Truncate `daily_values` at `end_date` or the last day of the `month_start` month, whichever is earlier."""
    return F.slice(
        daily_values,
        1,
        dayofmonth(least(last_day("month_start"), day_literal(end_date))),
    )
