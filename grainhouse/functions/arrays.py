"""Array expressions for cumulative lists and daily metric arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, coalesce, concat, lit, sequence, when


def span(first: Column, last: Column) -> Column:
    """Return the years or dates from `first` through `last`, or null where `sequence` would be descending."""
    return when(first <= last, sequence(first, last))


def concat_non_null(left: Column | str, right: Column | str) -> Column:
    """Concatenate two arrays, skipping a null one. Returns null if both are null."""
    return coalesce(concat(left, right), left, right)


def total(values: Column | str, dtype: str = "bigint") -> Column:
    """Sum the non-null elements as `dtype`, returning 0 if there are none."""
    zero = lit(0).cast(dtype)
    return aggregate(
        values, zero, lambda acc, value: acc + coalesce(value.cast(dtype), zero)
    )
