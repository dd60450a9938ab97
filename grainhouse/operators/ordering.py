"""Order-dependent operators for groups too large for one task.

A window function sorts a whole group in a single task. These operators split each group into ordered
chunks, process the chunks in parallel, and combine the results using one summary row per chunk.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hour,
    isnotnull,
    isnull,
    lag,
    last,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    to_date,
    when,
)

from grainhouse.operators.joins import lookup_join
from grainhouse.sources.scratch import materialize


def rank_within(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add `rank`, a 1-based row number within each non-null group. Only identical rows may tie on `order_by`."""
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    position_cols = {
        "_piece": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(position_cols))
    # This window processes one row per shuffle partition and group, regardless of group size.
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy("_piece")
    )
    offsets = (
        indexed_df.groupBy(*group_cols, "_piece")
        .agg(count("*").alias("_rows"), F.max("_row").alias("_last_row"))
        .select(
            *group_cols,
            "_piece",
            (cumulative_count - col("_last_row")).alias("_offset")
        )
    )
    with_offsets = lookup_join(indexed_df, offsets, [*group_cols, "_piece"])
    return with_offsets.select(*df.columns, expr("_row + _offset AS rank"))


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    tiebreak: Sequence[str],
    tracked: str,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Return one row per maximal run of an entity's consecutive rows with the same `tracked` value.

    Rows are ordered by `period` and then `tiebreak`; none of these columns may be null. `run`
    numbers an entity's runs from 0, and `measures` are aggregated over each run. Each entity and
    period is processed as a separate chunk.
    """
    chunk_keys = [*keys, period]
    chunk_window = Window.partitionBy(*chunk_keys).orderBy(*tiebreak)
    change_flag = when(col(tracked) != lag(tracked).over(chunk_window), 1).otherwise(0)
    local_runs = df.withColumn("_changed", change_flag).withColumn(
        "_local_run", F.sum("_changed").over(chunk_window)
    )

    entity_window = Window.partitionBy(*keys).orderBy(period)
    boundary_change_flag = when(
        col("_first") != lag("_last").over(entity_window), 1
    ).otherwise(0)
    offsets = (
        local_runs.groupBy(*chunk_keys)
        .agg(
            min_by(tracked, "_local_run").alias("_first"),
            max_by(tracked, "_local_run").alias("_last"),
            F.max("_local_run").alias("_inside"),
        )
        .withColumn("_changes", col("_inside") + boundary_change_flag)
        .select(
            *chunk_keys,
            (F.sum("_changes").over(entity_window) - col("_inside")).alias("_offset")
        )
    )
    return (
        local_runs.join(offsets, chunk_keys)
        .groupBy(*keys, expr("_offset + _local_run AS run"), tracked)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Fill nulls in `value_col` with the entity's last non-null value, with no lookback limit.

    Expects one row per entity and timestamp, neither of which may be null. Each entity and hour is a separate chunk.
    """
    hourly_df = df.withColumn(
        "_hour", struct(to_date(time_col).alias("day"), hour(time_col).alias("hour"))
    )
    chunk_keys = [*keys, "_hour"]
    prior_hours_window = (
        Window.partitionBy(*keys)
        .orderBy("_hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_non_null = max_by(value_col, when(isnotnull(value_col), col(time_col)))
    carryover_df = (
        hourly_df.groupBy(*chunk_keys)
        .agg(last_non_null.alias("_last"), F.max(isnull(value_col)).alias("_gaps"))
        .withColumn(
            "_inherited", last("_last", ignorenulls=True).over(prior_hours_window)
        )
        .filter("_gaps")
    )
    local_fill = last(value_col, ignorenulls=True).over(
        Window.partitionBy(*chunk_keys).orderBy(time_col)
    )
    filled_df = hourly_df.withColumn(value_col, local_fill).join(
        carryover_df, chunk_keys, "left"
    )
    return filled_df.withColumn(value_col, coalesce(value_col, "_inherited")).select(
        *df.columns
    )
