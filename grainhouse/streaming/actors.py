"""Streaming job for film credits.

The state store holds yearly rating totals per actor. A late-arriving credit can split or merge any of an
actor's SCD2 intervals, so each batch rebuilds the full history of its actors and appends it as a new version.
"""

from collections.abc import Iterator
from dataclasses import replace

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit, rank, try_divide
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from grainhouse.operators.constraints import drop_null_rows
from grainhouse.operators.cumulative import get_change_point_snapshots
from grainhouse.operators.scd import build_scd2
from grainhouse.plans.actors.loads import quality_class
from grainhouse.plans.actors.tables import HISTORY_SPEC, SCD2_COLUMNS, STATE_SPEC
from grainhouse.streaming.ledger import MergeOnReadTable
from grainhouse.streaming.runner import MicroBatch

# Sentinel end year for an actor's final, inactive interval, so a new year does not change other actors' rows.
_OPEN_END_YEAR = 2**31 - 1

_TOTALS_SCHEMA = (
    "actorid string, current_year int, rating_sum double, rating_count bigint"
)
_STATE_SCHEMA = "years array<int>, sums array<double>, counts array<bigint>"


def track_ratings(credits: DataFrame) -> DataFrame:
    """Emit all running yearly rating totals for each actor in a batch. Pre-aggregates map-side to reduce skew."""

    def pre_aggregate(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            pdf.groupby(["actorid", "current_year"], as_index=False).sum()
            for pdf in pdfs
        )

    def update_state(
        key: tuple[str], pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        years, sums, counts = state.getOption or ((), (), ())
        sums = dict(zip(years, sums))
        counts = dict(zip(years, counts))
        for pdf in pdfs:
            for _, year, rating_sum, rating_count in pdf.to_numpy().tolist():
                sums[year], counts[year] = (
                    sums.get(year, 0) + rating_sum,
                    counts.get(year, 0) + rating_count,
                )
        years = list(sums)
        sums = list(sums.values())
        counts = list(counts.values())
        state.update((years, sums, counts))
        yield pd.DataFrame(
            {
                "actorid": key[0],
                "current_year": years,
                "rating_sum": sums,
                "rating_count": counts,
            }
        )

    return (
        drop_null_rows(credits, ["actorid", "year"])
        .selectExpr(
            "actorid",
            "year AS current_year",
            "nvl(double(rating), 0) AS rating_sum",
            "bigint(rating IS NOT NULL) AS rating_count",
        )
        .mapInPandas(pre_aggregate, _TOTALS_SCHEMA)
        .groupBy("actorid")
        .applyInPandasWithState(
            update_state,
            _TOTALS_SCHEMA,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )


def _get_latest_versions(entries: DataFrame) -> DataFrame:
    version_window = Window.partitionBy("actorid").orderBy(desc("version"))
    return entries.withColumn("age", rank().over(version_window)).where("age = 1")


def _clip_to_latest_year(runs: DataFrame) -> DataFrame:
    max_year = lit(runs.where("is_active").agg(F.max("end_year")).first()[0])
    return (
        runs.where(col("start_year") <= max_year)
        .withColumn("end_year", least("end_year", max_year))
        .drop("version")
    )


ACTOR_CLASS_HISTORY = MergeOnReadTable(
    "actor_class_history",
    {**SCD2_COLUMNS, "version": "bigint"},
    _get_latest_versions,
    _clip_to_latest_year,
)


def merge_credits(batch: MicroBatch) -> None:
    """Rebuild the SCD2 history of each actor in the batch and append it as a new version."""
    classified_df = batch.rows.withColumn(
        "quality_class", quality_class(try_divide("rating_sum", "rating_count"))
    )
    snapshots_df = get_change_point_snapshots(
        classified_df, replace(STATE_SPEC, carried=["quality_class"]), _OPEN_END_YEAR
    )
    history_df = build_scd2(snapshots_df, replace(HISTORY_SPEC, carried=[]))
    ACTOR_CLASS_HISTORY.add(
        batch.warehouse,
        history_df.withColumn("version", lit(batch.number)),
        batch.load_id,
    )
