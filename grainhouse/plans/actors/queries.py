"""End-to-end actor loads in a temporary warehouse, and analytical queries on actor careers."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnull,
    lag,
    lit,
    size,
    struct,
    transform,
    try_divide,
)

from grainhouse.functions.arrays import total
from grainhouse.operators.constraints import drop_null_rows
from grainhouse.operators.cumulative import cumulate_snapshot
from grainhouse.operators.joins import lookup_join
from grainhouse.operators.ordering import rank_within
from grainhouse.operators.scd import join_as_of, reconcile_scd2, flag_changes
from grainhouse.plans.actors import loads
from grainhouse.plans.actors.tables import (
    HISTORY_SPEC,
    QUALITY_CLASSES,
    SNAPSHOT_SPEC,
    STATE_SPEC,
)
from grainhouse.sources.raw import Sources
from grainhouse.sources.tables import Warehouse


def _read_credits(spark: SparkSession, sf_dir: str) -> DataFrame:
    return loads.read_credits(Sources(spark, sf_dir))


def _build_latest_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    credits = _read_credits(spark, sf_dir)
    return cumulate_snapshot(
        loads.aggregate_actor_years(credits),
        SNAPSHOT_SPEC,
        loads.get_latest_year(credits),
    )


def actor_year_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each actor's films, average rating and quality class per active year."""
    actor_years = loads.aggregate_actor_years(_read_credits(spark, sf_dir))
    return actor_years.selectExpr(
        "actorid",
        "current_year AS year",
        "actor",
        "films",
        "avg_rating",
        "quality_class",
    )


def actor_quality_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each actor's average rating and quality class per active year, without film arrays."""
    return actor_year_rollup(spark, sf_dir).select(
        "actorid", "year", "avg_rating", "quality_class"
    )


def actors_cumulative_step(
    spark: SparkSession, sf_dir: str, year: int = 1975
) -> DataFrame:
    """Seed the previous year's snapshot, load `year` incrementally, and return the new snapshot."""
    credits = _read_credits(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    loads.seed_actors(credits, warehouse, year - 1)
    return loads.load_actor_year(credits, warehouse, year).snapshot(year)


def actors_cumulative_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill and return every yearly snapshot of the actor dimension."""
    return loads.backfill_actors(
        _read_credits(spark, sf_dir), Warehouse.temporary(spark)
    ).read()


def entity_history(
    spark: SparkSession, sf_dir: str, actorid: str | None = None
) -> DataFrame:
    """Backfill the actor dimension and return all snapshots of one actor, by default the most credited."""
    credits = _read_credits(spark, sf_dir)
    if actorid is None:
        top_actor = (
            credits.groupBy("actorid").count().orderBy(desc("count"), "actorid").first()
        )
        actorid = top_actor and top_actor.actorid
    return loads.backfill_actors(credits, Warehouse.temporary(spark)).lookup(
        actorid=actorid
    )


def scd_change_streaks(
    spark: SparkSession, sf_dir: str, through: int = 2020
) -> DataFrame:
    """Flag yearly changes in each actor's quality class or active status, and number the unchanged streaks."""
    flagged = flag_changes(
        loads.build_actor_states(_read_credits(spark, sf_dir), through), HISTORY_SPEC
    )
    return flagged.select(
        "actorid",
        "current_year",
        *HISTORY_SPEC.tracked,
        "change_indicator",
        "streak_indicator",
    )


def scd2_backfill(
    spark: SparkSession, sf_dir: str, through: int = 2020, output_dir: str | None = None
) -> DataFrame:
    """Backfill and return the SCD2 history of each actor's quality class and active flag through a cutoff year."""
    return loads.rebuild_history(
        _read_credits(spark, sf_dir), Warehouse.at(spark, output_dir), through
    ).read()


def scd2_incremental(spark: SparkSession, sf_dir: str, year: int = 2021) -> DataFrame:
    """Backfill the history before `year`, merge in the snapshot for `year`, and return the full history."""
    credits = _read_credits(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    loads.rebuild_history(credits, warehouse, year - 1)
    snapshot = cumulate_snapshot(loads.aggregate_actor_years(credits), STATE_SPEC, year)
    return loads.merge_history_year(snapshot, warehouse, year).read()


def scd2_late_restatement(
    spark: SparkSession, sf_dir: str, through: int = 2020
) -> DataFrame:
    """Load history as of the end of `through`, restate it for late-arriving credits, and return the changes."""
    credits = _read_credits(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    cutoff_date = date(through + 1, 1, 1)
    loads.rebuild_history(
        credits.filter(col("listed_on") < cutoff_date), warehouse, through
    )
    return loads.restate_history(credits, warehouse, cutoff_date, through)


def scd2_reconciliation(
    spark: SparkSession, sf_dir: str, through: int = 2020
) -> DataFrame:
    """Backfill the actor dimension and its SCD2 history, and reconcile them by year."""
    credits = _read_credits(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    snapshots = loads.backfill_actors(credits, warehouse, last=through).read()
    return reconcile_scd2(
        loads.rebuild_history(credits, warehouse, through).read(),
        snapshots,
        HISTORY_SPEC,
    )


def actor_filmography(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per credit, numbered in snapshot film array order, with the actor's current quality class."""
    credits = _read_credits(spark, sf_dir)
    film_columns = ["film", "votes", "rating", "filmid"]
    current_states = cumulate_snapshot(
        loads.aggregate_actor_years(credits), STATE_SPEC, loads.get_latest_year(credits)
    )
    ranked = rank_within(
        credits.select("actorid", "year", *film_columns),
        ["actorid"],
        list(map(asc, ["year", *film_columns])),
    )
    enriched = lookup_join(ranked, current_states, "actorid")
    return enriched.selectExpr(
        "actorid", "quality_class", "int(rank) AS credit_number", *film_columns
    )


def actor_career_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each actor's career totals and best film from the latest snapshot's film array."""

    def film_sort_key(film: Column) -> Column:
        """Build a key that sorts by rating descending, votes descending and ID ascending, nulls last."""
        votes = film.votes.cast("bigint")
        return struct(
            -film.rating,
            votes.isNull(),
            -votes,
            film.filmid.isNull(),
            film.filmid.alias("filmid"),
        )

    weighted_ratings = transform(
        "voted", lambda film: film.rating.cast("double") * film.votes
    )
    return (
        _build_latest_snapshot(spark, sf_dir)
        .withColumn("rated", F.filter("films", lambda film: film.rating.isNotNull()))
        .withColumn("voted", F.filter("rated", lambda film: film.votes > 0))
        .select(
            "actorid",
            size("films").cast("bigint").alias("film_count"),
            total("films.votes").alias("total_votes"),
            try_divide(total(weighted_ratings, "double"), total("voted.votes")).alias(
                "weighted_rating"
            ),
            array_min(transform("rated", film_sort_key)).filmid.alias("best_filmid"),
        )
    )


def actor_class_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count actors by year and quality class transition. `from_class` is 'new' in an actor's first year."""
    credits = _read_credits(spark, sf_dir)
    actor_window = Window.partitionBy("actorid").orderBy("current_year")
    return (
        loads.build_actor_states(credits, loads.get_latest_year(credits))
        .withColumn("to_class", coalesce("quality_class", lit("unrated")))
        .withColumn("from_class", lag("to_class", default="new").over(actor_window))
        .groupBy("current_year", "from_class", "to_class")
        .agg(
            count("*").alias("actor_count"), count_if("is_active").alias("active_count")
        )
    )


def film_cast_class_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each film's cast by quality class in the year before release, using an as-of join to the history."""
    credits = _read_credits(spark, sf_dir)
    history = loads.actor_history(credits, loads.get_latest_year(credits))
    film_cast = (
        drop_null_rows(credits, ["filmid"])
        .select("filmid", "year", "actorid")
        .distinct()
    )
    return (
        join_as_of(film_cast, history, HISTORY_SPEC, col("year") - 1)
        .groupBy("filmid", "year")
        .agg(
            count("*").alias("cast_size"),
            *(
                count_if(col("quality_class") == name).alias(f"{name}_count")
                for name in QUALITY_CLASSES
            ),
            count_if(isnull("quality_class")).alias("unclassed_count"),
        )
    )
