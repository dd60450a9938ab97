"""Primary key, domain and foreign key constraints: violation reporting and enforcement."""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, when

_VIOLATION_PREFIX = "constraint violated: "


class ConstraintViolation(ValueError):
    """Raised when rows violate a table's key or domain constraints."""


def any_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true when any of `columns` is null."""
    return expr(f"NOT ({_build_not_null_predicate(columns)})")


def drop_null_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, the filter is pushed down to the scan."""
    return rows.filter(_build_not_null_predicate(columns))


def find_key_violations(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per key value that contains a null or is duplicated, with its `row_count` and `problem`."""
    violation = when(any_null(key), "null_key").when(
        col("row_count") > 1, "duplicate_key"
    )
    key_counts = rows.groupBy(*key).agg(count("*").alias("row_count"))
    return key_counts.withColumn("problem", violation).filter("problem IS NOT NULL")


def find_domain_violations(
    rows: DataFrame, column: str, allowed_values: Sequence[str | int]
) -> DataFrame:
    """Return each value of `column` not in `allowed_values` as `label`, with its `row_count`. Null is allowed."""
    value_counts = (
        rows.filter(~col(column).isin(*allowed_values))
        .groupBy(column)
        .agg(count("*").alias("row_count"))
    )
    return value_counts.select(col(column).cast("string").alias("label"), "row_count")


def find_orphan_keys(
    rows: DataFrame, target: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return each non-null key of `rows` that is missing from `target`, with its `row_count`.

    Both sides are reduced to one row per key before the join, so hot keys cause no skew.
    """
    key_counts = (
        drop_null_rows(rows, key).groupBy(*key).agg(count("*").alias("row_count"))
    )
    return key_counts.join(target.select(*key).distinct(), list(key), "left_anti")


def enforce(
    rows: DataFrame,
    key: Sequence[str],
    domains: Mapping[str, Sequence[str | int]] | None = None,
    nullable_key: bool = False,
    rules: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return `rows` sorted by key within each partition, failing the job before an invalid row is emitted.

    Validation is part of the query plan, so the input is computed once for both the check and the
    write, and rows already partitioned by part of the key need no shuffle. `rules` maps additional
    error messages to SQL conditions that every row must satisfy. Run the job under `refusing_violations`.
    """
    conditions = (
        {} if nullable_key or not key else {"null key": _build_not_null_predicate(key)}
    )
    conditions["repeated key"] = "_copy = 1"
    for column, allowed_values in (domains or {}).items():
        conditions[f"unknown {column}"] = (
            f"`{column}` IN ({', '.join(map(repr, allowed_values))})"
        )
    conditions.update(rules or {})

    when_clauses = " ".join(
        f"WHEN NOT ({condition}) THEN {reason!r}"
        for reason, condition in conditions.items()
    )
    violation_sql = f"CASE {when_clauses} END"
    key_list = ", ".join(f"`{column}`" for column in key or rows.columns)
    message_sql = f"concat('{_VIOLATION_PREFIX}', {violation_sql}, ' at ', to_json(struct({key_list}), map('ignoreNullFields', 'false')))"
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {key_list} ORDER BY `{key[-1]}`)"
        if key
        else "1"
    )
    # The row number limit lets map tasks drop all but two rows per key before the shuffle. The check is
    # a single predicate on `_copy`, so the optimizer cannot push part of it down to where it would see
    # rows that a later filter or join removes.
    return (
        rows.selectExpr("*", f"{row_number_sql} AS _copy")
        .filter(
            f"_copy <= 2 AND if({violation_sql} IS NULL, true, raise_error({message_sql}) IS NULL)"
        )
        .drop("_copy")
    )


@contextmanager
def refusing_violations(table_name: str) -> Iterator[None]:
    """Re-raise a job failure triggered by `enforce` as a ConstraintViolation."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        match = re.search(f"{_VIOLATION_PREFIX}(\\w.*\\}})", str(error))
        if match is None:
            raise
        raise ConstraintViolation(f"{table_name}: {match.group(1)}") from None


def _build_not_null_predicate(columns: Sequence[str]) -> str:
    return " AND ".join(f"`{column}` IS NOT NULL" for column in columns)
