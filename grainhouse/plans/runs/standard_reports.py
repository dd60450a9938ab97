"""Standard read-only reports, computed from warehouse tables without reading the raw sources."""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, size

from grainhouse.functions.bitmask import build_datelist_mask
from grainhouse.functions.dates import ONE_DAY
from grainhouse.operators.joins import union_all
from grainhouse.operators.metric_arrays import (
    explode_to_daily,
    count_array_lengths,
    sum_arrays,
)
from grainhouse.plans.actors.tables import ACTORS
from grainhouse.plans.graph.tables import VERTICES
from grainhouse.plans.traffic.loads import BROWSER_DATES, USER_DATES, DateListLoad
from grainhouse.plans.traffic.tables import ARRAY_METRICS, HOST_ACTIVITY_REDUCED
from grainhouse.sources.tables import MissingSnapshot, Warehouse

# SQL expressions for each report's entity, detail, period and value columns.
REPORTS = {
    "user_mask": ("user_id", "NULL", "date", "datelist_int"),
    "browser_mask": ("user_id", "browser_type", "date", "datelist_int"),
    "array_length": ("metric_name", "array_length", "month_start", "row_count"),
    "daily_sum": ("metric_name", "NULL", "date", "value"),
    "actor_history": ("actorid", "quality_class", "current_year", "size(films)"),
    "vertex_count": ("type", "NULL", "NULL", "vertex_count"),
}

BITMASK_DAYS = 30


def activity_masks(
    warehouse: Warehouse, load: DateListLoad, day: date | None = None
) -> DataFrame:
    """Return each entity's activity bitmask `datelist_int` for the 30 days before `day` (default: latest snapshot)."""
    table = warehouse.for_reading(load.spec)
    if day is not None and not table.has(day):
        raise MissingSnapshot(f"{load.spec.name} has no snapshot for {day}")
    day = day or table.latest() or date.max
    mask = build_datelist_mask(
        load.dates, day, window_start=day - BITMASK_DAYS * ONE_DAY, first_age=1
    )
    return table.snapshot(day).select(*load.keys, "date", mask.alias("datelist_int"))


def array_lengths(warehouse: Warehouse) -> DataFrame:
    """Return the `row_count` of user and host metric arrays by metric, month and `array_length`."""
    return count_array_lengths(
        _read_metric_arrays(warehouse), ["metric_name", "month_start"]
    )


def daily_sums(warehouse: Warehouse) -> DataFrame:
    """Return the daily `value` of each metric, summed over all users or hosts."""
    sums = sum_arrays(_read_metric_arrays(warehouse), ["metric_name", "month_start"])
    return explode_to_daily(sums, ["metric_name"], "summed_array")


def actor_snapshots(warehouse: Warehouse, actorid: str | None = None) -> DataFrame:
    """Return all yearly snapshots of an actor, by default the one with the most films in the latest snapshot."""
    actors = warehouse.for_reading(ACTORS)
    if actorid is None:
        film_counts = actors.snapshot(actors.latest()).select(
            "actorid", size("films").alias("films")
        )
        top_actor = film_counts.orderBy(desc("films"), "actorid").first()
        actorid = top_actor and top_actor.actorid
    return actors.lookup(actorid=actorid)


def vertex_counts(warehouse: Warehouse) -> DataFrame:
    """Return the `vertex_count` per type."""
    return (
        warehouse.read(VERTICES).groupBy("type").agg(count("*").alias("vertex_count"))
    )


def build_standard_reports(
    warehouse: Warehouse,
    names: Iterable[str] = REPORTS,
    day: date | None = None,
    actorid: str | None = None,
) -> DataFrame:
    """Union the named reports as `report`, `entity`, `detail`, `period` and `value`, reading only the tables they need."""
    builders = {
        "user_mask": partial(activity_masks, warehouse, USER_DATES, day),
        "browser_mask": partial(activity_masks, warehouse, BROWSER_DATES, day),
        "array_length": partial(array_lengths, warehouse),
        "daily_sum": partial(daily_sums, warehouse),
        "actor_history": partial(actor_snapshots, warehouse, actorid),
        "vertex_count": partial(vertex_counts, warehouse),
    }
    return union_all(_to_report_schema(name, builders[name]()) for name in names)


def _to_report_schema(name: str, df: DataFrame) -> DataFrame:
    *dimension_exprs, value_expr = REPORTS[name]
    projected = df.selectExpr(
        f"'{name}'",
        *(f"string({expr})" for expr in dimension_exprs),
        f"bigint({value_expr})",
    )
    return projected.toDF("report", "entity", "detail", "period", "value")


def _read_metric_arrays(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.read(ARRAY_METRICS)
        .drop("user_id")
        .union(warehouse.read(HOST_ACTIVITY_REDUCED).drop("host"))
    )
