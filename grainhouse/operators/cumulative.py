"""Cumulative dimensions: one row per entity and period that holds the entity's whole history.

All functions take *changes*: at most one row per entity and period in which something happened,
as `nest` makes them. Periods are integers, such as years or seasons.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from grainhouse.functions.arrays import concat_non_null, span
from grainhouse.operators.joins import null_safe_outer_join
from grainhouse.operators.sizing import backfill_tasks, estimate_row_bytes


@dataclass(frozen=True)
class CumulativeSpec:
    """The shape of a cumulative dimension.

    Attributes:
        keys: Columns that identify an entity; never null.
        period: The integer period of a change or snapshot.
        appended: Array columns that grow by each period's elements, oldest first.
        carried: Columns that keep their latest non-null value.
        active: The flag that says whether the entity had a change in the snapshot's period.
    """

    keys: Sequence[str]
    period: str
    appended: Sequence[str] = ()
    carried: Sequence[str] = ()
    active: str = "is_active"


def nest_rows(
    rows: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    into: str,
    measures: Mapping[str, Column],
) -> DataFrame:
    """One row per value of `keys`, with its rows' `fields` as a sorted array of structs, and `measures`."""
    nested = sort_array(collect_list(struct(*fields))).alias(into)
    return rows.groupBy(*keys).agg(
        nested, *(measure.alias(name) for name, measure in measures.items())
    )


def cumulate_step(
    previous: DataFrame, changes: DataFrame, shape: CumulativeSpec, period: int
) -> DataFrame:
    """The snapshot of `period`, from the snapshot before it and that period's changes. Nobody is dropped."""
    attributes = [*shape.appended, *shape.carried]
    before = previous.select(*shape.keys, struct(*attributes).alias("_before"))
    now = changes.filter(col(shape.period) == period).select(
        *shape.keys, *attributes, shape.period
    )
    return null_safe_outer_join(before, now, shape.keys).select(
        *shape.keys,
        *(
            concat_non_null(f"_before.{column}", column).alias(column)
            for column in shape.appended
        ),
        *(
            coalesce(column, f"_before.{column}").alias(column)
            for column in shape.carried
        ),
        isnotnull(shape.period).alias(shape.active),
        lit(period).alias(shape.period),
    )


def cumulate_snapshot(
    changes: DataFrame, shape: CumulativeSpec, period: int | None
) -> DataFrame:
    """The snapshot of one period straight from all changes, without building the snapshots before it."""
    as_of = lit(period).cast("int")

    def in_period_order(column: str) -> Column:
        return flatten(sort_array(collect_list(struct(shape.period, column)))[column])

    def latest_known(column: str) -> Column:
        return max_by(column, when(isnotnull(column), col(shape.period)))

    return (
        changes.filter(col(shape.period) <= as_of)
        .groupBy(*shape.keys)
        .agg(
            *(in_period_order(column).alias(column) for column in shape.appended),
            *(latest_known(column).alias(column) for column in shape.carried),
            (F.max(shape.period) == as_of).alias(shape.active),
        )
        .withColumn(shape.period, as_of)
    )


def cumulate_backfill(
    changes: DataFrame,
    shape: CumulativeSpec,
    end: int | None,
    start: int | None = None,
    regroup: bool = True,
) -> DataFrame:
    """Every snapshot from an entity's first change, or from `start`, through `end`.

    This equals one `cumulate_step` per period. Only the compact changes are shuffled, into ranges of
    entities, so a task can write its snapshots straight to files that a lookup by key can skip.
    Changes that already lie in as many ranges as `backfill_ranges` asks for need no `regroup`.
    """
    changes = changes.filter(col(shape.period) <= lit(end).cast("bigint"))
    if regroup:
        changes = changes.repartitionByRange(
            estimate_backfill_partitions(changes, shape, end, start), *shape.keys
        )
    first = col("_changed") if start is None else greatest("_changed", lit(start))
    return _explode_periods(
        _accumulate_states(changes, shape, end), shape, span(first, col("_until"))
    )


def estimate_backfill_partitions(
    changes: DataFrame, shape: CumulativeSpec, end: int | None, start: int | None = None
) -> int:
    """How many ranges of entities it takes for a writer to sort the snapshots of each in memory.

    The snapshots are many times as large as the changes, so a job measures them. For this, the
    change of one entity and period may still be spread over several rows.
    """
    period = col(shape.period)
    last = lit(end).cast("bigint")
    return backfill_tasks(
        changes.filter(period <= last),
        shape.keys,
        snapshots=last - greatest(period, lit(start)) + 1,
        fixed=estimate_row_bytes(changes, [*shape.keys, *shape.carried, shape.period]),
        added=estimate_row_bytes(changes, shape.appended),
    )


def get_change_point_snapshots(
    changes: DataFrame, shape: CumulativeSpec, end: int | None
) -> DataFrame:
    """Those snapshots through `end` that a type-2 history depends on: each change, and both ends of an idle span."""
    periods = array_distinct(
        array("_changed", least(col("_changed") + 1, "_until"), "_until")
    )
    return _explode_periods(_accumulate_states(changes, shape, end), shape, periods)


def _accumulate_states(
    changes: DataFrame, shape: CumulativeSpec, end: int | None
) -> DataFrame:
    """The state after each change, and `_until` when it lasts. A window holds at most one row per period."""
    period = col(shape.period)
    last = lit(end).cast("int")
    timeline = Window.partitionBy(*shape.keys).orderBy(shape.period)
    so_far = timeline.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.filter(period <= last).select(
        *shape.keys,
        *(
            flatten(collect_list(column).over(so_far)).alias(column)
            for column in shape.appended
        ),
        *(
            F.last(column, ignorenulls=True).over(so_far).alias(column)
            for column in shape.carried
        ),
        period.alias("_changed"),
        coalesce(lead(period).over(timeline) - 1, last).alias("_until"),
    )


def _explode_periods(
    states: DataFrame, shape: CumulativeSpec, periods: Column
) -> DataFrame:
    active = (col(shape.period) == col("_changed")).alias(shape.active)
    exploded = states.withColumn(shape.period, explode(periods))
    return exploded.select(
        *shape.keys, *shape.appended, *shape.carried, active, shape.period
    )
