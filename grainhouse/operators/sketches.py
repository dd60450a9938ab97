"""Bounded-size sketches for mergeable distinct counts and heavy hitters."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    isnotnull,
    least,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from grainhouse.functions.arrays import span
from grainhouse.functions.dates import day_literal

# A theta sketch keeps the 2^14 smallest hashes: exact up to 16,384 values, with a standard error
# of 0.8% beyond that. Unlike with HyperLogLog, a merged sketch's estimate does not depend on row order.
SKETCH_BITS = 14


def build_sketch(column: str) -> Column:
    """Aggregate the distinct values of `column` into a sketch."""
    return theta_sketch_agg(col(column).cast("string"), SKETCH_BITS)


def merge_sketches(column: Column | str) -> Column:
    """Merge sketches into a single sketch of their union."""
    return theta_union_agg(column, SKETCH_BITS)


def estimate_distinct(column: Column | str) -> Column:
    """Merge sketches and estimate the distinct count of their union."""
    return theta_sketch_estimate(merge_sketches(column))


def estimate_rolling_distinct(
    daily_df: DataFrame,
    group_cols: Sequence[str],
    windows: Mapping[str, int],
    end_date: date | None,
) -> DataFrame:
    """Estimate distinct counts over rolling windows ending on each `date`, from one `sketch` per group and date.

    `windows` maps output column names to window lengths in days. Each group gets a row for every day
    from its first date through `end_date`.
    """
    end_date_lit = day_literal(end_date)
    window_end_dates = span(
        col("day"), least(date_add("day", max(windows.values()) - 1), end_date_lit)
    )
    exploded_sketches = daily_df.withColumnRenamed("date", "day").withColumn(
        "date", explode(window_end_dates)
    )
    first_dates = daily_df.groupBy(*group_cols).agg(F.min("date").alias("first"))
    date_spine = first_dates.select(
        *group_cols, explode(span(col("first"), end_date_lit)).alias("date")
    )
    estimates = [
        estimate_distinct(when(datediff("date", "day") < days, col("sketch"))).alias(
            name
        )
        for name, days in windows.items()
    ]
    return (
        exploded_sketches.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(*group_cols, "date")
        .agg(*estimates)
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return `column_name`, `value` and `row_count` for non-null values in at least a `min_support` fraction of rows.

    The first pass uses a fixed number of counters per column (Karp, Shenker and Papadimitriou, 2003)
    and has no false negatives. The second pass counts only those candidates, so no column is shuffled
    in full, regardless of its cardinality.
    """
    string_df = df.select(*(col(column).cast("string") for column in columns))
    frequent_items = string_df.stat.freqItems(
        list(columns), support=min_support
    ).first()
    candidates = [
        when(
            col(column).isin([value for value in values if value is not None]),
            col(column),
        ).alias(column)
        for column, values in zip(columns, frequent_items, strict=True)
    ]
    return (
        string_df.select(*candidates)
        .unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("row_count"))
        .withColumn("_all_rows", expr("sum(row_count) OVER (PARTITION BY column_name)"))
        .filter(
            isnotnull("value") & (col("row_count") / col("_all_rows") >= min_support)
        )
        .drop("_all_rows")
    )
