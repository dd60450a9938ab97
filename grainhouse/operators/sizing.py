"""In-memory size estimates for steps that Spark cannot size from their compressed input."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    map_keys,
    map_values,
    octet_length,
    transform,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
)

from grainhouse.functions.arrays import total
from grainhouse.operators.joins import get_shuffle_partitions

# Target sort size per task, small enough to avoid spilling even if skew makes a partition a few times larger.
TASK_BYTES = 128 * 2**20
# Minimum task size at which using an idle core justifies the extra output files.
_MIN_TASK_BYTES = 8 * 2**20
# One to two million IDs. Their hash table takes about four times this size on the driver and each executor.
BROADCAST_BYTES = 48 * 2**20


def estimate_row_bytes(df: DataFrame, columns: Sequence[str]) -> Column:
    """Estimate the in-memory size of `columns` in bytes per row."""
    return sum(
        (_bytes(col(column), df.schema[column].dataType) for column in columns),
        lit(0).cast("bigint"),
    )


def estimate_sort_partitions(df: DataFrame, size: Column) -> int:
    """Estimate the partitions needed to sort `df` in memory, given `size` bytes per row. Triggers a Spark job."""
    total_bytes = _sum_bytes(df, size)
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism, get_shuffle_partitions(df)
    )
    return max(
        1,
        ceil(total_bytes / TASK_BYTES),
        min(parallelism, total_bytes // _MIN_TASK_BYTES),
    )


def range_partition(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition by `keys` so each partition can be sorted in memory. Per-key steps need no further shuffle."""
    return df.repartitionByRange(
        estimate_sort_partitions(df, estimate_row_bytes(df, df.columns)), *keys
    )


def backfill_tasks(
    changes: DataFrame,
    keys: Sequence[str],
    snapshots: Column,
    fixed: Column,
    added: Column,
) -> int:
    """Estimate the tasks needed to sort all snapshots of a cumulative table, without building them.

    Each change appears in `snapshots` snapshot rows, each taking `fixed` bytes plus `added` bytes per change.
    """
    entity_bytes = F.max(snapshots) * F.max(fixed) + F.sum(snapshots * added)
    return estimate_sort_partitions(
        changes.groupBy(*keys).agg(entity_bytes.alias("_bytes")), col("_bytes")
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to `keys` if its estimated size is within `BROADCAST_BYTES`, to avoid a join shuffle."""
    return (
        broadcast(keys)
        if _sum_bytes(keys, estimate_row_bytes(keys, keys.columns)) <= BROADCAST_BYTES
        else keys
    )


def _sum_bytes(df: DataFrame, size: Column) -> int:
    return df.agg(F.sum(size)).first()[0] or 0


def _bytes(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StructType):
        return sum(
            (_bytes(value[field.name], field.dataType) for field in dtype), lit(16)
        )
    if isinstance(dtype, MapType):
        key_bytes = _bytes(map_keys(value), ArrayType(dtype.keyType))
        return key_bytes + _bytes(map_values(value), ArrayType(dtype.valueType))
    if isinstance(dtype, ArrayType):
        return 8 + coalesce(
            total(transform(value, lambda item: _bytes(item, dtype.elementType))),
            lit(0),
        )
    if isinstance(dtype, StringType | BinaryType):
        return 12 + coalesce(octet_length(value), lit(0))
    return lit(24 if isinstance(dtype, DecimalType) else 8)
