"""Helpers for comparing Spark and DuckDB results by column names, types and rows, ignoring row order."""

import json
import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame, or the given columns, as tuples sorted in ascending order with nulls last."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def list_data_files(directory: Path) -> set[Path]:
    """List Parquet files recursively. Spark never reuses a file name, so equal sets mean nothing was rewritten."""
    return set(directory.rglob("*.parquet"))


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a Counter that is populated on exit with the block's task metrics, taken from a temporary event log.

    The keys are `read` and `wrote` (file input and output rows), `shuffled` and `shuffled_bytes` (shuffle
    write rows and bytes), and `wrote_at_most` (the maximum number of rows written by a single task).
    """
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    totals = Counter()
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        listener_args = (
            "block",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            *listener_args, log_conf, context.hadoopConfiguration()
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield totals
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        for line in Path(log_dir, "block").read_text().splitlines():
            if metrics := json.loads(line).get("Task Metrics"):
                totals["read"] += metrics["Input Metrics"]["Records Read"]
                totals["wrote"] += metrics["Output Metrics"]["Records Written"]
                totals["wrote_at_most"] = max(
                    totals["wrote_at_most"],
                    metrics["Output Metrics"]["Records Written"],
                )
                totals["shuffled"] += metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                totals["shuffled_bytes"] += metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]


def run_sql(query: str, source_dir: str) -> pa.Table:
    """Run `query` in an in-process DuckDB, with each source in `source_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, query: str, source_dir: str) -> None:
    """Assert that `df` has the same schema and rows as `query` run over the sources in `source_dir`."""
    expected = run_sql(query, source_dir)
    assert (
        df.schema.simpleString()
        == from_arrow_schema(expected.schema, True).simpleString()
    )
    assert_same_rows(df.toArrow(), expected)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables contain the same rows, comparing doubles with a rounding tolerance."""
    assert actual.num_rows == expected.num_rows
    double_columns = [
        field.name for field in expected.schema if field.type == pa.float64()
    ]
    for (actual_row, actual_doubles), (expected_row, expected_doubles) in zip(
        _normalize_rows(actual, double_columns),
        _normalize_rows(expected, double_columns),
    ):
        assert actual_row == expected_row
        assert all(
            map(_is_close, actual_doubles, expected_doubles)
        ), f"{actual_row}: {actual_doubles} != {expected_doubles}"


def _normalize_rows(
    table: pa.Table, double_columns: list[str]
) -> list[tuple[str, list]]:
    rows = []
    for row in table.to_pylist():
        double_values = [row.pop(name) for name in double_columns]
        rows.append((repr(row), double_values))
    return sorted(rows, key=lambda row: row[0])


def _is_close(found: float | None, wanted: float | None) -> bool:
    if found is None or wanted is None:
        return found is wanted
    return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-15)
