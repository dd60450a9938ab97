"""Test model accuracy on held-out periods, absence of data leakage, and valid output on edge cases."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from grainhouse import Sources
from grainhouse.models.actor_ratings import actor_rating_forecast
from grainhouse.models.churn import predict_churn, user_churn_model
from grainhouse.models.crawlers import (
    crawler_detection,
    daily_hits_without_crawlers,
    score_crawlers,
)
from grainhouse.models.fitting import fit_logistic_regression, load_model
from grainhouse.models.home_wins import home_win_model
from grainhouse.models.host_hits import host_hits_forecast
from grainhouse.models.segments import (
    SEGMENT_PROFILES,
    segment_users,
    user_activity_segments,
)
from grainhouse.plans.games.sql import UNIQUE_GAMES
from grainhouse.plans.traffic.sql import USER_DAYS
from tests.building import january, read_source, write_sources
from tests.comparing import assert_matches_sql, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def small(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def large(data_dir):
    return str(data_dir / "sf0.1")


def copy_sources_through_day(source_dir, day, target_dir):
    """Copy the web events up to and including `day` from `source_dir` to `target_dir`."""
    events = [
        row
        for row in read_source(source_dir, "web_events")
        if row["event_time"] and row["event_time"].date() <= day
    ]
    return write_sources(target_dir, web_events=events)


def assert_useful_probabilities(result_df, min_auc):
    """Assert that the AUC is at least `min_auc` and the Brier score beats predicting the base rate.

    The last two columns of `result_df` must be the label and its predicted probability.
    """
    result_pdf = result_df.toPandas()
    labels = result_pdf.iloc[:, -2]
    probabilities = result_pdf.iloc[:, -1]
    positives = labels.sum()
    auc = (
        (probabilities.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )
    assert auc >= min_auc
    assert ((probabilities - labels) ** 2).mean() < labels.var(ddof=0)


def assert_same_predictions(left_df, right_df, *columns):
    """Assert that both DataFrames are non-empty and have approximately equal predictions.

    The last of `columns` is the prediction; the others form its key.
    """
    left, right = (
        {row[:-1]: row[-1] for row in collect_sorted_rows(df, *columns)}
        for df in (left_df, right_df)
    )
    assert left and left == pytest.approx(right, abs=1e-9)


def test_churn_model_meets_min_auc_and_is_saved(spark, large, warehouse):
    assert_useful_probabilities(
        predict_churn(Sources(spark, large).events(), warehouse, date(2023, 2, 19)),
        0.72,
    )
    assert load_model(warehouse, "user_churn").stages[-1].coefficients.norm(2) > 0


def test_churn_ignores_events_after_cutoff(spark, small, tmp_path):
    truncated_df = user_churn_model(
        spark, copy_sources_through_day(small, date(2023, 2, 19), tmp_path)
    )
    assert_same_predictions(
        user_churn_model(spark, small), truncated_df, "user_id", "churn_probability"
    )


def test_churn_labels_match_sql_on_edge_cases(spark, odd_sources):
    result_df = user_churn_model(spark, odd_sources, cutoff=january(28)).where(
        "churn_probability BETWEEN 0 AND 1"
    )
    expected_sql = f"""SELECT user_id, NOT bool_or(day BETWEEN '2023-01-29' AND '2023-02-11') AS churned FROM ({USER_DAYS})
                   GROUP BY user_id HAVING bool_or(day BETWEEN '2023-01-01' AND '2023-01-28')"""
    assert_matches_sql(result_df.drop("churn_probability"), expected_sql, odd_sources)


def test_single_class_training_data_yields_valid_probabilities(frame):
    train_df = frame(
        "label boolean, size double", [(True, float(size)) for size in range(50)]
    )
    assert all(
        0 < row[0] < 1
        for row in collect_sorted_rows(
            fit_logistic_regression(train_df, ["size"]).transform(train_df),
            "prediction",
        )
    )


def test_rating_forecast_beats_global_mean_baseline(spark, large):
    global_mean = run_sql(
        "SELECT avg(rating) FROM actor_films WHERE year < 2021", large
    )[0][0].as_py()
    pdf = actor_rating_forecast(spark, large).toPandas()
    rmses = [
        math.sqrt(((prediction - pdf.actual_rating) ** 2).mean())
        for prediction in (pdf.predicted_rating, global_mean)
    ]
    assert rmses[0] <= 0.9 * rmses[1]


def test_rating_forecast_ignores_target_year_ratings(spark, odd_sources, tmp_path):
    credits = [
        (
            {**row, "rating": 1.0, "votes": 1}
            if (row["year"] or 0) >= 2021 and row["rating"]
            else row
        )
        for row in read_source(odd_sources, "actor_films")
    ]
    result_df = actor_rating_forecast(spark, odd_sources)
    altered_df = actor_rating_forecast(
        spark, write_sources(tmp_path, actor_films=credits)
    )
    assert_same_predictions(
        result_df, altered_df, "actorid", "predicted_class", "predicted_rating"
    )
    expected_sql = """SELECT actorid, avg(rating::DOUBLE) AS actual_rating FROM actor_films
                WHERE year = 2021 AND actorid IS NOT NULL AND rating IS NOT NULL GROUP BY actorid"""
    assert_matches_sql(
        result_df.select("actorid", "actual_rating"), expected_sql, odd_sources
    )


def test_home_win_model_meets_min_auc(spark, large):
    assert_useful_probabilities(home_win_model(spark, large), 0.6)


def test_home_win_model_ignores_same_day_and_future_results(spark, small, tmp_path):
    games = read_source(small, "games")
    cutoff = sorted(
        row["game_date_est"]
        for row in games
        if row["season"] == 2022 and row["game_date_est"]
    )[40]
    altered_ids = {row["game_id"] for row in games} - {
        row["game_id"] for row in games if (row["game_date_est"] or cutoff) < cutoff
    }
    for row in games:
        if row["game_id"] in altered_ids:
            row.update(
                pts_home=1, home_team_wins={0: 1, 1: 0}.get(row["home_team_wins"])
            )
    game_details = [
        row
        for row in read_source(small, "game_details")
        if row["game_id"] not in altered_ids
    ]
    altered_dir = write_sources(tmp_path, games=games, game_details=game_details)

    through_cutoff = col("game_id").isin(
        [
            row["game_id"]
            for row in games
            if (row["game_date_est"] or date.max) <= cutoff
        ]
    )
    result_dfs = [
        home_win_model(spark, source_dir).where(through_cutoff)
        for source_dir in (small, altered_dir)
    ]
    assert_same_predictions(*result_dfs, "game_id", "win_probability")


def test_misdated_game_causes_no_leakage_or_training_failure(spark, small, tmp_path):
    matchup = {"home_team_id": 1, "visitor_team_id": 2, "home_team_wins": 1}
    games = [
        *read_source(small, "games"),
        {"game_id": 0, "season": 2022, "game_date_est": date(2001, 1, 1), **matchup},
    ]
    source_dir = write_sources(
        tmp_path, games=games, game_details=read_source(small, "game_details")
    )
    result_df = home_win_model(spark, source_dir)
    assert collect_sorted_rows(result_df.where("game_id = 0")) == [(0, True, 0.5)]
    assert_same_predictions(
        result_df.where("game_id != 0"),
        home_win_model(spark, small),
        "game_id",
        "win_probability",
    )


def test_misdated_prior_season_game_does_not_change_predictions(spark, small, tmp_path):
    misdated_game = {
        "game_id": 0,
        "season": 2021,
        "game_date_est": date(2022, 11, 15),
        "home_team_id": 1,
        "visitor_team_id": 2,
    }
    games = [*read_source(small, "games"), {**misdated_game, "home_team_wins": 1}]
    source_dir = write_sources(
        tmp_path, games=games, game_details=read_source(small, "game_details")
    )
    assert_same_predictions(
        home_win_model(spark, source_dir),
        home_win_model(spark, small),
        "game_id",
        "win_probability",
    )


def test_game_dated_before_its_season_is_scored_from_team_form(spark, tmp_path):
    matchup = {
        "home_team_id": 1,
        "visitor_team_id": 2,
        "pts_home": 120,
        "pts_away": 80,
        "home_team_wins": 1,
    }
    schedule = [
        (2021, date(2021, 11, 1)),
        (2022, date(2021, 11, 2)),
        (2022, january(1)),
        (2022, january(2)),
    ]
    games = [
        {"game_id": game_id, "season": year, "game_date_est": day, **matchup}
        for game_id, (year, day) in enumerate(schedule)
    ]
    result_df = home_win_model(spark, write_sources(tmp_path, games=games))
    assert result_df.where("game_id = 1").first().win_probability > 0.7


def test_home_win_labels_match_sql_on_edge_cases(spark, odd_sources):
    expected_sql = f"""SELECT game_id, home_team_wins = 1 AS home_won FROM ({UNIQUE_GAMES})
                  WHERE season = 2022 AND home_team_wins IN (0, 1) AND game_date_est IS NOT NULL
                  AND home_team_id IS NOT NULL AND visitor_team_id IS NOT NULL"""
    result_df = home_win_model(spark, odd_sources).where(
        "win_probability BETWEEN 0 AND 1"
    )
    assert_matches_sql(result_df.drop("win_probability"), expected_sql, odd_sources)


def test_host_forecast_beats_seasonal_naive_baseline(spark, large):
    counts = run_sql(
        "SELECT host, event_time::DATE, count(*) FROM web_events GROUP BY ALL", large
    )
    hits = {
        (host, day): count
        for host, day, count in zip(*counts.to_pydict().values(), strict=True)
    }
    forecast_rows = collect_sorted_rows(host_hits_forecast(spark, large))
    assert all(
        actual == hits.get((host, day), 0) and forecast >= 0
        for host, day, actual, forecast in forecast_rows
    )
    naive_error = sum(
        abs(actual - hits.get((host, day - timedelta(7)), 0))
        for host, day, actual, _ in forecast_rows
    )
    assert (
        sum(abs(actual - forecast) for _, _, actual, forecast in forecast_rows)
        < 0.9 * naive_error
    )


def test_host_forecast_ignores_events_after_cutoff(spark, odd_sources, tmp_path):
    source_dirs = odd_sources, copy_sources_through_day(
        odd_sources, january(2), tmp_path
    )
    result_dfs = [
        host_hits_forecast(spark, source_dir, january(2)) for source_dir in source_dirs
    ]
    assert_same_predictions(*result_dfs, "host", "date", "forecast_hits")


def test_segments_explain_sufficient_profile_variance(spark, small, warehouse):
    user_days = run_sql(
        f"SELECT user_id, isodow(day) AS weekday FROM ({USER_DAYS})", small
    ).to_pandas()
    profiles = pd.crosstab(user_days.user_id, user_days.weekday, normalize="index")
    segmented_df = segment_users(Sources(spark, small).events(), warehouse, 5)
    result_pdf = segmented_df.toPandas().set_index("user_id").loc[profiles.index]

    centroids = profiles.groupby(result_pdf.segment).mean()
    assert np.allclose(
        result_pdf.distance,
        np.linalg.norm(
            profiles.values - centroids.loc[result_pdf.segment].values, axis=1
        ),
    )
    assert np.allclose(
        [
            row[1]
            for row in collect_sorted_rows(
                warehouse.read(SEGMENT_PROFILES), "segment", "mean_profile"
            )
        ],
        centroids,
    )
    assert (result_pdf.distance**2).sum() <= 0.7 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()
    assert (
        result_pdf.segment.groupby(profiles.apply(tuple, axis=1)).nunique().max() == 1
    )
    assert list(result_pdf.active_days) == list(user_days.groupby("user_id").size())


def test_fewer_profiles_than_segments(spark, tmp_path):
    events = [
        {"user_id": Decimal(user_id), "event_time": datetime(2023, 1, 2)}
        for user_id in (1, 2)
    ]
    result_df = user_activity_segments(
        spark, write_sources(tmp_path, web_events=events)
    )
    assert collect_sorted_rows(result_df) == [(1, 1, 0, 0.0), (2, 1, 0, 0.0)]


def test_flags_only_known_crawler_and_declared_bots(spark, large):
    top_user_id = run_sql("SELECT mode(user_id) FROM web_events", large)[0][0].as_py()
    flagged_users = dict(
        collect_sorted_rows(
            crawler_detection(spark, large).where("is_crawler"), "user_id", "bot_share"
        )
    )
    assert top_user_id in flagged_users
    assert all(
        bot_share > 0.7
        for user_id, bot_share in flagged_users.items()
        if user_id != top_user_id
    )


def test_flags_single_extreme_signal_but_not_heavy_usage(frame):
    normal_users = [
        (str(n), (2 + n % 9) * (1 + n % 20), 1 + n % 20, 60, 1 + n % 7, 0.0)
        for n in range(500)
    ]
    outliers = [
        ("declared bot", 150, 75, 75, 2, 1.0),
        ("many-host crawler", 900, 75, 75, 800, 0.0),
        ("single-host scraper", 10_000_000, 75, 75, 1, 0.0),
        ("heavy human", 1500, 75, 75, 12, 0.05),
    ]
    schema = "user_id string, hits bigint, active_days bigint, span_days int, hosts bigint, bot_share double"
    flagged_df = score_crawlers(
        frame(schema, normal_users + outliers), threshold=0.6
    ).where("is_crawler")
    assert collect_sorted_rows(flagged_df, "user_id") == [
        row[:1] for row in outliers[:3]
    ]


def test_daily_human_hits_exclude_flagged_users(spark, small):
    crawler_ids = ", ".join(
        str(row.user_id)
        for row in crawler_detection(spark, small).where("is_crawler").collect()
    )
    expected_sql = f"""SELECT day AS date, sum(amount * (user_id NOT IN ({crawler_ids}))::INT)::BIGINT AS human_hits,
                 sum(amount)::BIGINT - human_hits AS crawler_hits FROM ({USER_DAYS}) GROUP BY day"""
    assert_matches_sql(
        daily_hits_without_crawlers(spark, small).where(
            "human_hits + crawler_hits > 0"
        ),
        expected_sql,
        small,
    )


def test_every_active_user_has_crawler_score(spark, odd_sources):
    scored_df = crawler_detection(spark, odd_sources).where(
        "crawler_score BETWEEN 0 AND 1"
    )
    expected_sql = f"SELECT user_id, sum(amount)::BIGINT AS hits, count(*) AS active_days FROM ({USER_DAYS}) GROUP BY user_id"
    assert_matches_sql(
        scored_df.select("user_id", "hits", "active_days"), expected_sql, odd_sources
    )
