"""Shared fixtures for the Spark session and source directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from grainhouse import Warehouse
from grainhouse.session import build_local_session
from tests.building import make_df, generate_edge_case_rows, write_sources


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a SparkSession with a non-UTC time zone to expose any time zone dependence."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_local_session(settings=settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample sources at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_sources(data_dir: Path) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def odd_sources(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small synthetic sources containing nulls, duplicates, ties and boundary values."""
    return write_sources(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_rows(seed=7)
    )


@pytest.fixture(scope="session")
def empty_sources(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[[str, list], DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema string and tuples."""
    return lambda schema, rows: make_df(spark, schema, rows)
