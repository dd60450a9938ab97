"""Summaries of a pipeline run's output, computed only from warehouse tables."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, size

from grainhouse.functions.arrays import total
from grainhouse.operators.joins import union_all
from grainhouse.plans.actors.tables import ACTORS, ACTORS_HISTORY
from grainhouse.plans.traffic.loads import DAILY_LOADS, DateListLoad
from grainhouse.sources.specs import TableSpec
from grainhouse.sources.tables import Warehouse


def count_table_rows(warehouse: Warehouse, specs: Iterable[TableSpec]) -> DataFrame:
    """Return the `row_count` of each table."""
    row_counts = (
        warehouse.read(spec).selectExpr(
            f"'{spec.name}' AS table_name", "count(*) AS row_count"
        )
        for spec in specs
    )
    return union_all(row_counts)


def compute_daily_totals(warehouse: Warehouse, day: date) -> DataFrame:
    """Return each activity table's `row_count` and `total` (date count in the `day` snapshot, or sum of all hits)."""
    reports = []
    for load in DAILY_LOADS:
        if isinstance(load, DateListLoad):
            amounts = warehouse.read(load.spec, [day]).select(
                size(load.dates).alias("amount")
            )
        else:
            arrays = warehouse.read(load.spec).filter(col("metric_name") == load.metric)
            amounts = arrays.select(total("metric_array").alias("amount"))
        name_expr = f"'{load.spec.name}' AS table_name"
        reports.append(
            amounts.selectExpr(
                name_expr, "count(*) AS row_count", "coalesce(sum(amount), 0) AS total"
            )
        )
    return union_all(reports)


def compute_yearly_totals(
    warehouse: Warehouse, first_year: int, last_year: int
) -> DataFrame:
    """Return yearly counts of actors, active actors, cumulative film credits and new SCD2 versions."""
    snapshot_totals = (
        warehouse.read(ACTORS, range(first_year, last_year + 1))
        .groupBy("current_year")
        .agg(
            expr("count(*) AS actor_count"),
            expr("count_if(is_active) AS active_count"),
            expr("sum(size(films)) AS film_count"),
        )
    )
    recent_versions = warehouse.read(ACTORS_HISTORY).filter(
        col("end_year") >= first_year
    )
    version_counts = recent_versions.groupBy(
        col("start_year").alias("current_year")
    ).agg(count("*").alias("runs_started"))
    years = warehouse.spark.range(
        first_year, last_year + 1, numPartitions=1
    ).selectExpr("int(id) AS current_year")
    return (
        years.join(snapshot_totals, "current_year", "left")
        .join(version_counts, "current_year", "left")
        .fillna(0)
    )
