"""Type-2 slowly changing dimensions (SCD2): one row per version, a range of periods with unchanged attributes.

Input snapshots have one row per entity and integer period, so no window partition has more rows
than there are periods. Attribute comparisons are null-safe.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    isnull,
    lag,
    least,
    lit,
    max_by,
    struct,
    when,
)

from grainhouse.functions.arrays import span
from grainhouse.operators.constraints import any_null
from grainhouse.operators.joins import lookup_join
from grainhouse.operators.sizing import estimate_row_bytes, estimate_sort_partitions


@dataclass(frozen=True)
class Scd2Spec:
    """Column configuration for an SCD2 history table.

    Attributes:
        keys: Business key columns that identify an entity; never null.
        period: Column holding the snapshot's integer period.
        tracked: Columns whose changes create a new version.
        carried: Untracked columns that take their value from the version's last period.
        start: Column holding the version's first period.
        end: Column holding the version's last period, inclusive. Versions are never open-ended.
    """

    keys: Sequence[str]
    period: str
    tracked: Sequence[str]
    carried: Sequence[str] = ()
    start: str = "start_year"
    end: str = "end_year"

    @property
    def columns(self) -> list[str]:
        """The column names of the history table."""
        return [*self.keys, *self.carried, *self.tracked, self.start, self.end]


def flag_changes(snapshots: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Add `change_indicator` (1 if a tracked column differs from the previous row) and its running sum."""
    entity_window = Window.partitionBy(*spec.keys).orderBy(spec.period)
    tracked_values = struct(*spec.tracked)
    change_flag = when(
        tracked_values != lag(tracked_values).over(entity_window), 1
    ).otherwise(0)
    flagged = snapshots.withColumn("change_indicator", change_flag)
    return flagged.withColumn(
        "streak_indicator", F.sum("change_indicator").over(entity_window)
    )


def build_scd2(snapshots: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Collapse snapshots into SCD2 versions. A period without a snapshot does not close a version."""
    return _collapse_spans(snapshots.withColumn("_until", col(spec.period)), spec)


def merge_scd2_snapshot(
    history: DataFrame, snapshot: DataFrame, spec: Scd2Spec, period: int
) -> DataFrame:
    """Merge the snapshot for `period` into `history`; equivalent to `build_scd2` over all snapshots.

    An unchanged entity's latest version is extended, even across missing periods, and a changed or new
    entity gets a new version. `history` may be a subset that includes each entity's latest version. If
    it already covers `period`, it is rolled back first, which makes the merge idempotent.
    """
    entity_cols = [*spec.keys, *spec.carried, *spec.tracked]
    prior_versions = history.filter(col(spec.start) < period).select(
        *entity_cols,
        col(spec.start).alias(spec.period),
        least(spec.end, lit(period - 1)).alias("_until"),
    )
    return _collapse_spans(
        prior_versions.union(snapshot.select(*entity_cols, lit(period), lit(period))),
        spec,
    )


def _collapse_spans(spans: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Merge an entity's consecutive spans (`spec.period` through `_until`) that have the same tracked values."""
    return (
        flag_changes(spans, spec)
        .groupBy(*spec.keys, "streak_indicator", *spec.tracked)
        .agg(
            F.min(spec.period).alias(spec.start),
            F.max("_until").alias(spec.end),
            *(max_by(column, spec.period).alias(column) for column in spec.carried),
        )
        .select(*spec.columns)
    )


def diff_scd2(old: DataFrame, new: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Return the versions found in only one of two histories, with `change` set to 'removed' or 'added'."""
    version_cols = [*spec.keys, *spec.tracked, spec.start, spec.end]
    combined = old.select(*version_cols, lit(-1).alias("_sign")).union(
        new.select(*version_cols, lit(1))
    )
    net_changes = (
        combined.groupBy(*version_cols)
        .agg(F.sum("_sign").alias("_sign"))
        .filter("_sign != 0")
    )
    return net_changes.select(
        *version_cols,
        when(col("_sign") > 0, "added").otherwise("removed").alias("change"),
    )


def join_as_of(
    df: DataFrame, history: DataFrame, spec: Scd2Spec, period: Column
) -> DataFrame:
    """Join each row to its entity's tracked columns as of `period`, with nulls if no version covers it."""
    versions = history.select(
        *(col(key).alias(f"_{key}") for key in spec.keys),
        *spec.tracked,
        col(spec.start).alias("_start"),
        col(spec.end).alias("_end"),
    )
    key_conditions = [col(key) == col(f"_{key}") for key in spec.keys]
    range_condition = period.between(col("_start"), col("_end"))
    return lookup_join(df, versions, [*key_conditions, range_condition], "left").select(
        *df.columns, *spec.tracked
    )


def expand_scd2(history: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Expand versions into one row per entity and covered period; the inverse of `build_scd2`."""
    periods = explode(span(col(spec.start), col(spec.end)))
    return history.select(*spec.keys, *spec.tracked, periods.alias(spec.period))


def reconcile_scd2(
    history: DataFrame, snapshots: DataFrame, spec: Scd2Spec
) -> DataFrame:
    """Count, per period, the `entities` in either table and those whose history does not match the snapshots.

    An entity is `uncovered` if no version covers its snapshot, `overlapping` if several do, and
    `contradicted` if a version differs from the snapshot or has no corresponding snapshot.
    Null keys and periods never match.

    Versions are expanded only after the shuffle. An initial job estimates the size of both tables
    to choose enough partitions for each task to compare its entities in memory.
    """
    grain_cols = [*spec.keys, spec.period]
    tracked_values = struct(*spec.tracked)

    def union_for_comparison(
        history_df: DataFrame, snapshots_df: DataFrame
    ) -> DataFrame:
        expanded = expand_scd2(history_df, spec).select(
            *grain_cols, tracked_values.alias("claimed")
        )
        return expanded.unionByName(
            snapshots_df.select(*grain_cols, tracked_values.alias("actual")),
            allowMissingColumns=True,
        )

    sizing_df = union_for_comparison(history, snapshots)
    num_partitions = estimate_sort_partitions(
        sizing_df, estimate_row_bytes(sizing_df, sizing_df.columns)
    )
    return (
        union_for_comparison(
            history.repartition(num_partitions, *spec.keys),
            snapshots.repartition(num_partitions, *spec.keys),
        )
        .groupBy(*grain_cols, (any_null(grain_cols) & isnull("actual")).alias("_apart"))
        .agg(
            collect_list("claimed").alias("claimed"),
            collect_list("actual").alias("actual"),
        )
        .withColumn("actual", explode_outer("actual"))
        .groupBy(spec.period)
        .agg(
            expr("count(*) AS entities"),
            expr("count_if(size(claimed) = 0) AS uncovered"),
            expr("count_if(size(claimed) > 1) AS overlapping"),
            expr(
                "count_if(exists(claimed, claim -> NOT claim <=> actual)) AS contradicted"
            ),
        )
    )
