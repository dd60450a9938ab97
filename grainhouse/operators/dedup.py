"""Deterministic deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, row_number


def dedupe(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column] = (),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate to one whole row per value of `keys`, treating nulls as equal.

    Keeps the first row by `order_by`, breaking ties on the remaining columns, left to right,
    ascending, nulls last. Spark keeps one candidate per key in each map task before the shuffle,
    so a heavily duplicated key causes no skew. Listing the highest-cardinality key first
    makes the sort cheapest.

    With `keep`, only the keys and those columns are returned. Columns to the right of the last
    kept one cannot affect the result and are pruned from the scan.
    """
    tiebreaker_cols = [column for column in rows.columns if column not in keys]
    output_cols = rows.columns if keep is None else [*keys, *keep]
    while tiebreaker_cols and tiebreaker_cols[-1] not in output_cols:
        tiebreaker_cols.pop()
    if not tiebreaker_cols:
        return rows.select(*output_cols).distinct()
    key_window = Window.partitionBy(*keys).orderBy(
        *order_by, *map(asc_nulls_last, tiebreaker_cols)
    )
    return (
        rows.withColumn("_place", row_number().over(key_window))
        .filter("_place = 1")
        .select(*output_cols)
    )
