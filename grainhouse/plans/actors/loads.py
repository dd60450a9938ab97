"""Jobs that build the actor dimension and its SCD2 history from film credits."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, collect_set, lit, struct

from grainhouse.functions.labels import classify
from grainhouse.operators.constraints import drop_null_rows
from grainhouse.operators.cumulative import (
    estimate_backfill_partitions,
    cumulate_backfill,
    cumulate_snapshot,
    cumulate_step,
    nest_rows,
    get_change_point_snapshots,
)
from grainhouse.operators.scd import build_scd2, diff_scd2, merge_scd2_snapshot
from grainhouse.plans.actors.tables import (
    ACTORS,
    ACTORS_HISTORY,
    CLASS_THRESHOLDS,
    HISTORY_CHANGES,
    HISTORY_SPEC,
    LOWEST_CLASS,
    SNAPSHOT_SPEC,
    STATE_SPEC,
)
from grainhouse.sources.raw import Sources
from grainhouse.sources.scratch import materialize
from grainhouse.sources.tables import MissingSnapshot, Table, Warehouse

_FILM_FIELDS = ("film", "votes", "rating", "filmid")


def read_credits(sources: Sources) -> DataFrame:
    """Read film credits with a non-null actor ID and year. Duplicates are retained."""
    return drop_null_rows(sources.read("actor_films"), ["actorid", "year"])


def get_latest_year(credits: DataFrame) -> int | None:
    """Return the latest credit year, or None if there are no credits."""
    return credits.agg(F.max("year")).first()[0]


def quality_class(avg_rating: Column) -> Column:
    """Map an average rating to its quality class, or to null if the rating is null."""
    return classify(avg_rating, CLASS_THRESHOLDS, LOWEST_CLASS)


def aggregate_actor_years(credits: DataFrame) -> DataFrame:
    """Aggregate credits by actor and year into a film array, max name, average rating and quality class.

    The optimizer prunes the film arrays when they are not used downstream.
    """
    actor_years = nest_rows(
        credits.withColumnRenamed("year", "current_year"),
        ["actorid", "current_year"],
        fields=_FILM_FIELDS,
        into="films",
        measures={"actor": F.max("actor"), "avg_rating": avg("rating")},
    )
    return actor_years.withColumn("quality_class", quality_class(col("avg_rating")))


def build_actor_snapshots(
    credits: DataFrame, through: int | None, first: int | None = None
) -> DataFrame:
    """Build cumulative yearly snapshots, starting at `first` if given, with a single shuffle of the credits.

    Range partitions are balanced by credit count to avoid skew from prolific actors with adjacent IDs.
    """
    credits = credits.filter(col("year") <= through).select(
        "actorid", "year", "actor", *_FILM_FIELDS
    )
    single_film_rows = credits.withColumnRenamed("year", "current_year").withColumns(
        {
            "films": array(struct(*_FILM_FIELDS)),
            "quality_class": quality_class(col("rating")),
        }
    )
    partitioned = credits.repartitionByRange(
        estimate_backfill_partitions(single_film_rows, SNAPSHOT_SPEC, through, first),
        "actorid",
    )
    return cumulate_backfill(
        aggregate_actor_years(partitioned), SNAPSHOT_SPEC, through, first, regroup=False
    )


def build_actor_states(credits: DataFrame, through: int | None) -> DataFrame:
    """Build yearly snapshots of each actor's name, quality class and active flag, without film arrays."""
    return cumulate_backfill(aggregate_actor_years(credits), STATE_SPEC, through)


def actor_history(
    credits: DataFrame, through: int | None, only: DataFrame | None = None
) -> DataFrame:
    """Build the SCD2 history of quality class and active flag, limited to the actors in `only` if given."""
    actor_years = aggregate_actor_years(credits)
    if only is not None:
        actor_years = actor_years.join(only, "actorid", "left_semi")
    return build_scd2(
        get_change_point_snapshots(actor_years, STATE_SPEC, through), HISTORY_SPEC
    )


def seed_actors(credits: DataFrame, warehouse: Warehouse, year: int) -> Table:
    """Write the initial snapshot for incremental loads, using all credits through `year`."""
    actors = warehouse.table(ACTORS)
    actors.overwrite_partitions(
        cumulate_snapshot(aggregate_actor_years(credits), SNAPSHOT_SPEC, year), [year]
    )
    return actors


def backfill_actors(
    credits: DataFrame,
    warehouse: Warehouse,
    first: int | None = None,
    last: int | None = None,
) -> Table:
    """Backfill the snapshots from `first` through `last`, defaulting to all years.

    Every existing partition in that range is overwritten, even if its year no longer has any credits.
    """
    actors = warehouse.table(ACTORS)
    min_year, max_year = credits.agg(F.min("year"), F.max("year")).first()
    end_year = max_year if last is None else last
    snapshot_years = () if min_year is None else range(min_year, end_year + 1)
    target_years = [
        year
        for year in {*actors.periods(), *snapshot_years}
        if (first is None or first <= year) and (last is None or year <= last)
    ]
    actors.overwrite_partitions(
        build_actor_snapshots(credits, end_year, first), target_years
    )
    return actors


def rebuild_actors(credits: DataFrame, warehouse: Warehouse) -> Table:
    """Overwrite the entire actor dimension with snapshots through the latest credit year."""
    actors = warehouse.table(ACTORS)
    actors.overwrite(build_actor_snapshots(credits, get_latest_year(credits)))
    return actors


def load_actor_year(credits: DataFrame, warehouse: Warehouse, year: int) -> Table:
    """Incrementally load the snapshot for `year` from that year's credits and the previous year's snapshot."""
    actors = warehouse.table(ACTORS)
    snapshot = cumulate_step(
        actors.preceding_snapshot(year - 1),
        aggregate_actor_years(credits),
        SNAPSHOT_SPEC,
        year,
    )
    actors.overwrite_partitions(snapshot, [year])
    return actors


def rebuild_history(credits: DataFrame, warehouse: Warehouse, through: int) -> Table:
    """Overwrite the SCD2 table with the full history up to and including `through`."""
    history = warehouse.table(ACTORS_HISTORY)
    history.overwrite(actor_history(credits, through))
    return history


def merge_history_year(snapshot: DataFrame, warehouse: Warehouse, year: int) -> Table:
    """Merge the snapshot for `year` into the SCD2 table, rewriting only versions ending in `year - 1` or `year`.

    Actors are never dropped from the snapshots, so these partitions contain every actor's current version.
    """
    history = warehouse.table(ACTORS_HISTORY)
    recent_years = [year - 1, year]
    _require_history_through(history, recent_years)
    merged = merge_scd2_snapshot(
        history.read(recent_years), snapshot, HISTORY_SPEC, year
    )
    history.overwrite_partitions(merged, recent_years, keys_stay_inside=True)
    return history


def restate_history(
    credits: DataFrame, warehouse: Warehouse, listed_since: date, through: int
) -> DataFrame:
    """Restate history for actors with credits listed on or after `listed_since`, and return the changed versions.

    Only partitions with changed rows are rewritten. Changes are logged before they are
    applied, so a restart reports the same changes.
    """
    history = warehouse.table(ACTORS_HISTORY)
    change_log = warehouse.table(HISTORY_CHANGES)
    _require_history_through(history, [through])
    credits = credits.filter(col("year") <= through)
    affected_actors = (
        credits.filter(col("listed_on") >= listed_since).select("actorid").distinct()
    )
    restated = materialize(actor_history(credits, through, only=affected_actors))
    existing = materialize(
        history.read().join(restated, "actorid", "left_semi").select(*restated.columns)
    )
    change_log.append(
        diff_scd2(existing, restated, HISTORY_SPEC).withColumn(
            "listed_since", lit(listed_since)
        )
    )

    changed_rows = (
        existing.union(restated).groupBy(*restated.columns).count().filter("count = 1")
    )
    affected_years = changed_rows.agg(collect_set("end_year")).first()[0]
    unaffected_rows = history.read(affected_years).join(
        restated, "actorid", "left_anti"
    )
    merged = unaffected_rows.unionByName(
        restated.filter(col("end_year").isin(affected_years))
    )
    history.overwrite_partitions(merged, affected_years, keys_stay_inside=True)
    return change_log.snapshot(listed_since).drop("listed_since")


def _require_history_through(history: Table, allowed_years: Sequence[int]) -> None:
    latest_year = history.latest()
    if latest_year is not None and latest_year not in allowed_years:
        raise MissingSnapshot(
            f"{history.spec.name} ends in {latest_year}, but this load needs it to end in {allowed_years[0]}"
        )
