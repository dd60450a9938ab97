"""Warehouse table specifications."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

PartitionValue = date | int | str | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_PARSERS = {"date": date.fromisoformat, "int": int}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame with the given columns that the optimizer recognizes as empty."""
    null_exprs = [
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and partitioning, and the constraints every write must satisfy.

    Attributes:
        name: The table's directory name in the warehouse.
        columns: Column names and types, in order.
        key: Primary key columns. Empty for log tables, which allow duplicate rows.
        partition_by: The partition column. Must be a date, an int, or an enumerated column in `domains`.
        domains: Allowed values for each enumerated column. Null is always allowed.
        nullable_key: Whether key columns may be null, in which case keys use null-safe equality.
        regroup: Whether to rebalance rows by the partition column before writing. Useful for tables
            with many small partitions, where every task would otherwise write a tiny file to each one.
    """

    name: str
    columns: Mapping[str, str]
    key: Sequence[str]
    partition_by: str | None = None
    domains: Mapping[str, Sequence[str | int]] = field(default_factory=dict)
    nullable_key: bool = False
    regroup: bool = False

    def __post_init__(self) -> None:
        unknown_cols = {*self.key, *self.domains, self.partition_by} - {
            *self.columns,
            None,
        }
        if unknown_cols:
            raise ValueError(
                f"{self.name} has no column {', '.join(sorted(unknown_cols))}"
            )
        column = self.partition_by
        if (
            column
            and column not in self.domains
            and self.columns[column] not in _PARTITION_PARSERS
        ):
            raise ValueError(
                f"{self.name} must be partitioned by a date, an int or a label with a domain"
            )

    @property
    def attributes(self) -> list[str]:
        """The non-key columns."""
        return [column for column in self.columns if column not in self.key]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from `df` by name and cast them to the declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def folder_name(self, partition: PartitionValue) -> str:
        """Return the Hive-style directory name that Spark uses for a partition."""
        return (
            f"{self.partition_by}={_NULL_PARTITION if partition is None else partition}"
        )

    def lies_in(self, folder_names: Sequence[str]) -> str:
        """Build a SQL predicate matching rows that belong in any of the given partition directories."""
        values = ", ".join(f"'{name.partition('=')[2]}'" for name in folder_names)
        return (
            f"coalesce(string(`{self.partition_by}`), '{_NULL_PARTITION}') IN ({values})"
            if values
            else "false"
        )

    def partition_of(self, folder_name: str) -> PartitionValue:
        """Parse the partition value from a partition directory name."""
        raw_value = folder_name.partition("=")[2]
        parse = _PARTITION_PARSERS.get(self.columns[self.partition_by], str)
        return None if raw_value == _NULL_PARTITION else parse(raw_value)
