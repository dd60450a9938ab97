"""Predict the home win probability from both teams' previous results and box scores."""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, exp, expr, lit, struct, when

from grainhouse.functions.dates import day_literal
from grainhouse.models.features import exponentially_weighted_mean
from grainhouse.models.fitting import fit_logistic_regression, save_model
from grainhouse.operators.constraints import drop_null_rows
from grainhouse.operators.joins import lookup_join
from grainhouse.plans.games.loads import read_deduped_games, read_deduped_game_details
from grainhouse.sources.raw import Sources
from grainhouse.sources.scratch import materialize
from grainhouse.sources.tables import Warehouse

# (feature name, column holding the team's differential against its opponents, half-life in days)
_FEATURES = (
    ("recent_margin", "margin", 60),
    ("lasting_margin", "margin", 365),
    ("lasting_plays", "plays", 365),
)
_PRIOR_GAMES = 4

# Maximum gap between game dates within a season. Games beyond a longer gap are treated as misdated.
_LONGEST_PAUSE = timedelta(days=45)

# Common basketball heuristic: this many points of expected margin increase the log-odds by 1.
_POINTS_PER_LOGIT = 8

# A player's net box score contribution, excluding points.
_PLAYS = "nvl(reb, 0L) + nvl(ast, 0) + nvl(stl, 0) + nvl(blk, 0) - nvl(turnovers, 0)"


def compute_team_form(
    games: DataFrame, game_details: DataFrame, present: date
) -> DataFrame:
    """Compute the `form` feature struct per team and game date, using only games before that date."""
    team_plays = game_details.groupBy("game_id", "team_id").agg(
        expr(f"sum({_PLAYS}) AS plays")
    )
    home_diff_expr = "sum(CASE team_id WHEN home_team_id THEN plays WHEN visitor_team_id THEN -plays END) AS plays"
    play_diffs = (
        lookup_join(team_plays, games, "game_id")
        .groupBy("game_id")
        .agg(expr(home_diff_expr))
    )
    form_cols = [
        exponentially_weighted_mean(
            value_col, "team_id", half_life, _PRIOR_GAMES
        ).alias(name)
        for name, value_col, half_life in _FEATURES
    ]
    return (
        games.join(play_diffs, "game_id", "left")
        .selectExpr(
            "*",
            "nvl(bigint(pts_home) - pts_away, 0) AS home_margin",
            "nvl(plays, 0) AS home_plays",
        )
        .selectExpr(
            "game_date_est",
            """stack(2, home_team_id, home_margin, home_plays, visitor_team_id, -home_margin, -home_plays)
               AS (team_id, margin, plays)""",
        )
        .groupBy("team_id", "game_date_est")
        .agg(
            count("*").alias("weight"),
            F.sum("margin").alias("margin"),
            F.sum("plays").alias("plays"),
        )
        .withColumn("time", datediff("game_date_est", lit(present)))
        .select("team_id", "game_date_est", struct(*form_cols).alias("form"))
    )


def predict_home_wins(sources: Sources, warehouse: Warehouse, season: int) -> DataFrame:
    """Train on the seasons before `season`, save the model, and score that season's games with a known result."""
    games = materialize(
        drop_null_rows(
            read_deduped_games(sources),
            ["game_date_est", "home_team_id", "visitor_team_id"],
        )
    )
    game_details = read_deduped_game_details(
        sources, ["reb", "ast", "stl", "blk", "turnovers"]
    )
    team_form = materialize(
        compute_team_form(games, game_details, present=date(season, 12, 31))
    )
    features = {name: expr(f"home.{name} - visitor.{name}") for name, _, _ in _FEATURES}
    examples = (
        games.filter("home_team_wins IN (0, 1)")
        .join(
            team_form.toDF("home_team_id", "game_date_est", "home"),
            ["home_team_id", "game_date_est"],
        )
        .join(
            team_form.toDF("visitor_team_id", "game_date_est", "visitor"),
            ["visitor_team_id", "game_date_est"],
        )
        .withColumns({"label": expr("home_team_wins = 1"), **features})
    )

    before_season_start = col("game_date_est") < day_literal(
        _find_season_start(games, season)
    )
    model = fit_logistic_regression(
        examples.filter((col("season") < season) & before_season_start), list(features)
    )
    save_model(model, warehouse, "home_win")
    # Use fixed coefficients for games dated before the season start, as the fitted ones would leak later results.
    fallback_probability = 1 / (1 + exp(-col("lasting_margin") / _POINTS_PER_LOGIT))
    probability = when(before_season_start, fallback_probability).otherwise(
        col("prediction")
    )
    predictions = model.transform(examples.filter(col("season") == season))
    return predictions.select(
        "game_id", col("label").alias("home_won"), probability.alias("win_probability")
    )


def _find_season_start(games: DataFrame, season: int) -> date | None:
    """Split the season's game dates at long gaps and return the start of the period with the most games."""
    games_per_period = Counter()
    period_start = None
    previous_day = None
    for day, game_count in sorted(
        games.filter(col("season") == season).groupBy("game_date_est").count().collect()
    ):
        if previous_day is None or day - previous_day > _LONGEST_PAUSE:
            period_start = day
        games_per_period[period_start] += game_count
        previous_day = day
    return max(games_per_period, key=games_per_period.get, default=None)


def home_win_model(spark: SparkSession, sf_dir: str, season: int = 2022) -> DataFrame:
    """Return the home win probability and actual outcome for each game of a held-out `season`."""
    return predict_home_wins(Sources(spark, sf_dir), Warehouse.temporary(spark), season)
