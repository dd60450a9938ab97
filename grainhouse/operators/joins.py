"""Join and repartitioning helpers that tolerate skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, first


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | list[str] | Column | list[Column],
    how: str = "inner",
) -> DataFrame:
    """Join a large `df` to a `lookup` with few rows per key, letting Spark split hot keys.

    Adaptive query execution splits a skewed partition only if both sides come directly from the join's
    own shuffle. A lookup that was just grouped by the join key would skip that shuffle and send all
    rows of a hot key to one task, so it is rebalanced first. Spark still broadcasts the lookup if
    runtime statistics show that it is small.
    """
    return df.join(lookup.hint("rebalance"), on, how)


def null_safe_outer_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the null-safe full outer join of two DataFrames that are unique on `keys` and share no other columns.

    Unlike Spark's outer join, the result stays partitioned and sorted by `keys`, so the key check
    in a subsequent write does not shuffle the whole table again.
    """
    combined = left.unionByName(right, allowMissingColumns=True)
    value_aggs = [
        first(column, ignorenulls=True).alias(column)
        for column in combined.columns
        if column not in keys
    ]
    return combined.repartition(*keys).groupBy(*keys).agg(*value_aggs)


def null_safe_semi_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose key exists in `other`, using null-safe equality."""
    return df.join(
        _prefix_other_columns(other, keys),
        expr(_null_safe_join_condition(keys)),
        "left_semi",
    )


def find_conflicting_rows(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` that match a row in `other` on `keys` but differ elsewhere, using null-safe equality."""
    value_cols = [column for column in df.columns if column not in keys]
    condition = expr(
        f"{_null_safe_join_condition(keys)} AND NOT ({_null_safe_join_condition(value_cols)})"
    )
    return df.join(_prefix_other_columns(other, df.columns), condition, "left_semi")


def null_safe_anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose key does not exist in `other`, using null-safe equality."""
    return df.join(
        _prefix_other_columns(other, keys),
        expr(_null_safe_join_condition(keys)),
        "left_anti",
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` across all shuffle partitions, before a step that greatly expands its input.

    Adaptive query execution coalesces partitions by input size and would give such a step too few tasks.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


def _prefix_other_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.selectExpr(*(f"`{column}` AS `_other_{column}`" for column in columns))


def _null_safe_join_condition(columns: Sequence[str]) -> str:
    return (
        " AND ".join(f"`{column}` <=> `_other_{column}`" for column in columns)
        or "true"
    )
