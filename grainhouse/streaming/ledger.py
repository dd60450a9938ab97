"""Merge-on-read tables that ingest a batch without reading or rewriting existing data."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from grainhouse.sources.specs import TableSpec
from grainhouse.sources.tables import Table, Warehouse

# Estimated cost of opening a file, in bytes, and the minimum read cost at which compaction is worthwhile.
_BYTES_PER_FILE = 4 << 20
MIN_COMPACTION_BYTES = 512 << 20


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table of partial results that are appended per batch and merged at read time.

    Once the `recent` partition costs more to read than the `folded` partition, both are compacted into
    `folded`. Rewrites become less frequent as the table grows, so the amortized cost per row is constant.

    Attributes:
        name: The table's directory name in the warehouse.
        columns: Column names and types of the stored partial results.
        fold: Merges the partial results for each key. Merging a subset first must not change the result.
        finish: Transforms the merged results into the table's output rows.
    """

    name: str
    columns: Mapping[str, str]
    fold: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame] = lambda df: df

    @property
    def spec(self) -> TableSpec:
        """The spec of the underlying storage table."""
        return TableSpec(
            self.name,
            {**self.columns, "part": "string"},
            (),
            "part",
            {"part": ("folded", "recent")},
        )

    def add(self, warehouse: Warehouse, df: DataFrame, load_id: str) -> None:
        """Append `df` exactly once per `load_id`, then compact if needed."""
        table = warehouse.table(self.spec)
        table.append_new(df.withColumn("part", lit("recent")), load_id)
        if _reading_cost(table, "recent") >= max(
            _reading_cost(table, "folded"), MIN_COMPACTION_BYTES
        ):
            self.compact(warehouse)

    def compact(self, warehouse: Warehouse) -> None:
        """Rewrite the table with its partial results merged. Query results are unchanged."""
        warehouse.table(self.spec).overwrite(
            self._folded(warehouse).withColumn("part", lit("folded"))
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the merged table as of the latest batch."""
        return self.finish(self._folded(warehouse))

    def _folded(self, warehouse: Warehouse) -> DataFrame:
        return self.fold(warehouse.read(self.spec).drop("part")).select(*self.columns)


def make_sum_reducer(*sum_cols: str) -> Callable[[DataFrame], DataFrame]:
    """Return a reducer that sums `sum_cols`, grouping by all other columns."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*df.drop(*sum_cols).columns).agg(
            *(F.sum(name).alias(name) for name in sum_cols)
        )

    return sum_by_key


def _reading_cost(table: Table, part: str) -> int:
    file_count, total_bytes = (table.folder / table.spec.folder_name(part)).size()
    return total_bytes + file_count * _BYTES_PER_FILE
