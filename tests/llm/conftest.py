"""Fixtures for the corpus tests."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.llm.corpora import DOCS_SCHEMA

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = "score label block key keys words template at counts stratum length piece item row offset original".split()


@pytest.fixture(scope="session")
def documents(frame) -> Callable[[list], DataFrame]:
    """Return a factory for multi-partition document DataFrames with extra columns that provoke name collisions."""
    return (
        lambda rows: frame(DOCS_SCHEMA, rows)
        .withColumns(dict.fromkeys(_CONFLICTING_COLUMNS, lit("extra")))
        .repartition(2)
    )
