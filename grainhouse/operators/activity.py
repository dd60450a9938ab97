"""Engagement metrics over activity data, which has one row per entity and active `date`.

No metric expands an entity to every calendar date. Each compares an active day with adjacent ones
in a window of at most one row per day, and then works on counts aggregated by date.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    isnull,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    named_struct,
    nullifzero,
    row_number,
    struct,
    try_element_at,
    when,
)

from grainhouse.functions.arrays import span
from grainhouse.functions.dates import day_literal


def count_rolling_actives(
    activity: DataFrame,
    keys: Sequence[str],
    windows: Mapping[str, int | None],
    end_date: date | None,
) -> DataFrame:
    """Return the exact count of distinct active entities in the rolling windows ending on each `date`.

    `windows` maps output column names to window lengths in days; None means unbounded. An active day
    counts until it leaves the window or the entity is active again, so no entity is counted twice.
    """
    intervals = [
        _make_interval(
            lit(name),
            "date",
            col("_next") if days is None else least("_next", date_add("date", days)),
        )
        for name, days in windows.items()
    ]
    counts = _count_open_intervals(
        _count_activity_transitions(activity, keys), intervals, end_date
    )
    return counts.groupBy("date").pivot("label", list(windows)).sum("entities")


def count_growth_states(
    activity: DataFrame, keys: Sequence[str], end_date: date | None
) -> DataFrame:
    """Count `entities` per `date` and `state`: new, retained, resurrected, churned or stale."""
    day_after = date_add("date", 1)
    stale_start = least("_next", date_add("date", 2))
    active_state = (
        when(isnull("_follows"), "new")
        .when(col("_follows"), "retained")
        .otherwise("resurrected")
    )
    intervals = [
        _make_interval(active_state, "date", day_after),
        _make_interval(lit("churned"), day_after, stale_start),
        _make_interval(lit("stale"), stale_start, "_next"),
    ]
    counts = _count_open_intervals(
        _count_activity_transitions(activity, keys), intervals, end_date
    )
    return counts.filter("entities > 0").withColumnRenamed("label", "state")


def compute_retention(
    activity: DataFrame, keys: Sequence[str], end_date: date | None
) -> DataFrame:
    """Return the `cohort_size` and `active` entity count per `cohort_date` (first active day) and `days_since`."""
    cohort_date = F.min("date").over(Window.partitionBy(*keys))
    retention_curves = (
        activity.select(cohort_date.alias("cohort_date"), "date")
        .groupBy("cohort_date", datediff("date", "cohort_date").alias("days_since"))
        .count()
        .groupBy("cohort_date")
        .agg(
            map_from_entries(collect_list(struct("days_since", "count"))).alias(
                "_curve"
            )
        )
    )
    day_offsets = span(lit(0), datediff(day_literal(end_date), "cohort_date"))
    return retention_curves.withColumn("days_since", explode(day_offsets)).select(
        "cohort_date",
        "days_since",
        try_element_at("_curve", lit(0)).alias("cohort_size"),
        coalesce(try_element_at("_curve", "days_since"), lit(0)).alias("active"),
    )


def find_active_ranges(activity: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per run of consecutive active days, with its length and the gap in days before it."""
    entity_window = Window.partitionBy(*keys).orderBy("date")
    idle_days = datediff("date", lag("date").over(entity_window)) - 1
    island_id = date_sub("date", row_number().over(entity_window))
    return (
        activity.select(
            *keys, "date", idle_days.alias("_idle"), island_id.alias("_island")
        )
        .groupBy(*keys, "_island")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").cast("int").alias("active_days"),
            nullifzero(F.max("_idle")).alias("idle_days_before"),
        )
        .drop("_island")
    )


def _count_activity_transitions(activity: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count activity rows by date, the entity's next active date, and whether it was active the day before."""
    entity_window = Window.partitionBy(*keys).orderBy("date")
    is_consecutive = datediff("date", lag("date").over(entity_window)) == 1
    transitions = activity.select(
        "date",
        lead("date").over(entity_window).alias("_next"),
        is_consecutive.alias("_follows"),
    )
    return transitions.groupBy("date", "_next", "_follows").count()


def _make_interval(label: Column, start: Column | str, end: Column | str) -> Column:
    """Build a labelled half-open date interval [`start`, `end`). A null `end` means open-ended."""
    return named_struct(lit("label"), label, lit("opens"), start, lit("closes"), end)


def _count_open_intervals(
    transitions: DataFrame, intervals: Sequence[Column], end_date: date | None
) -> DataFrame:
    """Count the `entities` inside an interval per `date` and `label`, as cumulative starts minus ends."""
    return (
        transitions.select("count", inline(array(*intervals)))
        .selectExpr(
            "label", "stack(2, opens, count, closes, -count) AS (since, change)"
        )
        .groupBy("label", "since")
        .agg(F.sum("change").alias("change"))
        .select(
            explode(span(col("since"), day_literal(end_date))).alias("date"),
            "label",
            "change",
        )
        .groupBy("date", "label")
        .agg(F.sum("change").alias("entities"))
    )
