"""End-to-end fact load in a temporary warehouse, and analytical queries on players and teams."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_distinct, desc, expr, when

from grainhouse.functions.text import has_marker
from grainhouse.operators.constraints import drop_null_rows
from grainhouse.operators.cumulative import nest_rows
from grainhouse.operators.dedup import dedupe
from grainhouse.operators.ordering import find_consecutive_runs
from grainhouse.plans.games import loads
from grainhouse.plans.games.tables import GAME_DETAILS_KEY
from grainhouse.sources.raw import Sources
from grainhouse.sources.scratch import materialize
from grainhouse.sources.tables import Warehouse


def dedupe_game_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate game details by game, team and player, keeping all columns."""
    return dedupe(Sources(spark, sf_dir).read("game_details"), GAME_DETAILS_KEY)


def dedupe_teams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate teams by team ID, keeping all columns."""
    return dedupe(Sources(spark, sf_dir).read("teams"), ["team_id"])


def fct_game_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and return the fact table, with one row per player, team and game date."""
    return loads.load_game_facts(
        Sources(spark, sf_dir), Warehouse.temporary(spark)
    ).read()


def fact_rollups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate row counts, absences and points by player and team, by player and season, by team, and overall."""
    details = loads.read_enriched_game_details(
        Sources(spark, sf_dir), ["comment", "pts"], ["season", "home_team_id"]
    )
    is_absent = reduce(
        or_,
        (has_marker("comment", marker) for marker in loads.ABSENCE_MARKERS.values()),
    )
    grouping_sets = [["player_id", "team_id"], ["player_id", "season"], ["team_id"], []]
    level_expr = """CASE WHEN grouping(season) = 0 THEN 'player_season' WHEN grouping(player_id) = 0 THEN 'player_team'
                    WHEN grouping(team_id) = 0 THEN 'team' ELSE 'all' END AS level"""
    totals = (
        details.withColumn("missed", is_absent)
        .groupingSets(grouping_sets, "player_id", "team_id", "season")
        .agg(
            expr(level_expr),
            expr("count(*) AS line_count"),
            expr("count_if(missed) AS missed_count"),
            expr("count_if(missed) / count(*) AS missed_share"),
            expr("coalesce(sum(pts), 0) AS total_points"),
            expr(
                "coalesce(sum(if(team_id = home_team_id, pts, NULL)), 0) AS home_points"
            ),
        )
    )
    return totals.select(
        "level", *(column for column in totals.columns if column != "level")
    )


def players_cumulative_seasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a cumulative player dimension as of the latest season, with an array of season stats per player."""
    stats = ["pts", "reb", "ast"]
    sum_exprs = [expr(f"coalesce(sum({stat}), 0) AS {stat}") for stat in stats]
    details = drop_null_rows(
        loads.read_enriched_game_details(Sources(spark, sf_dir), stats, ["season"]),
        ["season"],
    )
    seasons = materialize(
        details.groupBy("player_id", "season").agg(
            count_distinct("game_id").alias("games"), *sum_exprs
        )
    )
    players = nest_rows(
        seasons,
        ["player_id"],
        ["season", "games", *stats],
        "seasons",
        {"last_season": F.max("season")},
    )
    return players.withColumn(
        "current_season", seasons.agg(F.max("season")).scalar()
    ).selectExpr(
        "player_id",
        "seasons",
        "current_season",
        "current_season - last_season AS seasons_since_active",
    )


def player_team_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the SCD2 history of each player's team, with one row per stint of consecutive games."""
    details = loads.read_enriched_game_details(
        Sources(spark, sf_dir), [], ["game_date_est"]
    )
    return _find_game_streaks(details, "team_id").selectExpr(
        "player_id",
        "CAST(run AS int) AS stint",
        "team_id",
        "start_date",
        "end_date",
        "games",
    )


def player_scoring_streaks(
    spark: SparkSession, sf_dir: str, min_points: int = 10
) -> DataFrame:
    """Return each player's longest streak of games with at least `min_points`.

    Missed games (null points) do not break a streak.
    """
    details = drop_null_rows(
        loads.read_enriched_game_details(
            Sources(spark, sf_dir), ["pts"], ["game_date_est"]
        ),
        ["pts"],
    )
    streaks = _find_game_streaks(
        details.withColumn("scored", col("pts") >= min_points),
        "scored",
        points=F.sum("pts"),
    )
    longest = dedupe(
        streaks.filter("scored"), ["player_id"], order_by=[desc("games"), asc("run")]
    )
    return longest.selectExpr(
        "player_id",
        "games AS streak_games",
        "points AS streak_points",
        "start_date",
        "end_date",
    )


def box_score_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each team's final score with its players' points, reporting both raw and deduplicated sums."""

    def sum_team_points(details: DataFrame, alias: str) -> DataFrame:
        return details.groupBy("game_id", "team_id").agg(F.sum("pts").alias(alias))

    sources = Sources(spark, sf_dir)
    team_scores = loads.read_deduped_games(sources).selectExpr(
        "game_id",
        """stack(2, 'home', home_team_id, pts_home, 'visitor', visitor_team_id, pts_away)
           AS (side, team_id, reported_points)""",
    )
    points_match = expr("reported_points = line_points")
    status = (
        when(points_match, "match").when(~points_match, "mismatch").otherwise("unknown")
    )
    return (
        team_scores.join(
            sum_team_points(
                loads.read_deduped_game_details(sources, ["pts"]), "line_points"
            ),
            ["game_id", "team_id"],
            "left",
        )
        .join(
            sum_team_points(sources.read("game_details"), "raw_points"),
            ["game_id", "team_id"],
            "left",
        )
        .select(
            *team_scores.columns, "line_points", "raw_points", status.alias("status")
        )
    )


def _find_game_streaks(details: DataFrame, tracked: str, **measures) -> DataFrame:
    date_bounds = {
        "start_date": F.min("game_date_est"),
        "end_date": F.max("game_date_est"),
    }
    return find_consecutive_runs(
        drop_null_rows(details, ["game_date_est"]),
        keys=["player_id"],
        period="game_date_est",
        tiebreak=["game_id", "team_id"],
        tracked=tracked,
        measures={**date_bounds, "games": count("*"), **measures},
    )
