"""Tests for shuffle volume and per-task sort size in the large loads. All test data is synthetic."""

import re
from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest

from grainhouse import Sources, Warehouse
from grainhouse.operators import sizing
from grainhouse.operators.constraints import enforce
from grainhouse.operators.cumulative import CumulativeSpec, cumulate_backfill
from grainhouse.operators.facts import build_fact_table
from grainhouse.operators.scd import Scd2Spec, reconcile_scd2
from grainhouse.plans.actors import queries as actors
from grainhouse.plans.games.tables import GAME_DETAILS_KEY
from grainhouse.plans.graph.loads import load_edges
from grainhouse.plans.traffic.loads import USER_DATES
from grainhouse.plans.traffic.summaries import TrafficSummaries
from grainhouse.streaming.jobs import CLEAN_EVENTS
from tests.building import write_source, write_sources
from tests.comparing import measured, get_physical_plan, collect_sorted_rows


def test_backfill_partition_count_scales_with_snapshot_size(spark):
    def count_partitions(num_entities, start=None):
        changes = spark.range(num_entities).selectExpr(
            "id", "1 AS period", "array(repeat('x', 1000)) AS items"
        )
        snapshots = cumulate_backfill(
            changes, CumulativeSpec(["id"], "period", appended=["items"]), 5000, start
        )
        return snapshots.rdd.getNumPartitions()

    # Each entity has 5,000 snapshots of 1,036 bytes, so one partition fits 25.9 entities.
    assert (
        count_partitions(200),
        count_partitions(800),
        count_partitions(800, start=5000),
    ) == (8, 31, 1)


def create_box_scores(spark, source_dir):
    """Create sources with 10 games and 100 game detail rows per game."""
    games = [
        {"game_id": game, "game_date_est": date(2022, 1, 1 + game)}
        for game in range(10)
    ]
    game_details = [
        {"game_id": i % 10, "team_id": 1, "player_id": i // 10} for i in range(1000)
    ]
    return Sources(
        spark, write_sources(source_dir, games=games, game_details=game_details)
    )


def test_facts_are_deduplicated_and_validated_in_one_shuffle(spark, tmp_path):
    sources = create_box_scores(spark, tmp_path)
    grain = ["player_id", "game_date_est", "team_id"]
    facts, _ = build_fact_table(
        sources.read("game_details"),
        sources.read("games"),
        GAME_DETAILS_KEY,
        ["game_id"],
        grain,
    )
    with measured(spark) as metrics:
        assert len(collect_sorted_rows(enforce(facts, grain))) == 1000
    assert metrics["shuffled"] < 1100


def test_edges_are_deduplicated_and_validated_in_one_shuffle(
    spark, warehouse, tmp_path
):
    with measured(spark) as metrics:
        load_edges(create_box_scores(spark, tmp_path), warehouse, ["plays_in"])
    assert metrics["shuffled"] == metrics["wrote"] == 1000


@pytest.fixture
def at_scale(spark, tmp_path):
    """Return a warehouse with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Warehouse(session, str(tmp_path / "warehouse"))


def make_hit_events(num_users, day):
    return [
        {"user_id": Decimal(user), "event_time": datetime(2023, 1, day)}
        for user in range(num_users)
    ]


@pytest.mark.parametrize(
    "broadcast_bytes, most_shuffled", [(sizing.BROADCAST_BYTES, 100), (0, 4100)]
)
def test_datelist_backfill_and_delete_avoid_extra_shuffles(
    spark, at_scale, tmp_path, monkeypatch, broadcast_bytes, most_shuffled
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", broadcast_bytes)
    traffic = TrafficSummaries(
        Sources(
            at_scale.spark,
            write_sources(tmp_path, web_events=make_hit_events(200, day=1)),
        )
    )
    with measured(spark) as backfill_metrics:
        table = USER_DATES.backfill(traffic, at_scale, date(2023, 1, 10))
    assert backfill_metrics["wrote"] == 2000 and backfill_metrics["shuffled"] < 1000
    with measured(spark) as delete_metrics:
        deleted_counts = table.delete(at_scale.spark.range(5).toDF("user_id"))
    assert delete_metrics["shuffled"] < most_shuffled
    days = [date(2023, 1, day) for day in range(1, 11)]
    assert deleted_counts == dict.fromkeys(days, 5)
    assert collect_sorted_rows(table.read()) == sorted(
        (str(user), days[:1], day) for user in range(5, 200) for day in days
    )


def test_event_batch_is_shuffled_once(spark, at_scale, tmp_path):
    input_dir, rng = tmp_path / "inbox", Random(1)

    def ingest_batch(name, events):
        write_source(
            input_dir / name,
            "web_events",
            [{**event, "url": rng.randbytes(1000).hex()} for event in events],
        )
        CLEAN_EVENTS.start(
            str(input_dir), Sources(at_scale.spark, str(tmp_path)), at_scale
        ).awaitTermination()

    ingest_batch("first.parquet", make_hit_events(5, day=1))
    with measured(spark) as metrics:
        ingest_batch(
            "second.parquet",
            make_hit_events(10, day=1)
            + make_hit_events(10, day=2)
            + make_hit_events(480, day=2),
        )
    # The URLs in the second batch total one million characters and compress poorly.
    assert metrics["shuffled_bytes"] < 1_500_000
    assert collect_sorted_rows(
        CLEAN_EVENTS.read(at_scale).groupBy("date").count(), "count"
    ) == [(10,), (480,)]


@pytest.fixture
def careers(tmp_path, monkeypatch):
    """Write 2016 and 2020 credits for 200 actors, and lower the task size so their 1,000 snapshots span many tasks."""
    monkeypatch.setattr(sizing, "TASK_BYTES", 20_000)
    credits = [
        {"actorid": f"{actor:03}", "year": year, "rating": 9.0}
        for actor in range(200)
        for year in (2016, 2020)
    ]
    return write_sources(tmp_path, actor_films=credits)


def test_actor_backfill_limits_rows_per_task(spark, careers):
    with measured(spark) as metrics:
        snapshots = actors.actors_cumulative_backfill(spark, careers)
    assert (
        metrics["wrote"] == snapshots.count() == 1000 and metrics["wrote_at_most"] < 200
    )


def test_entity_history_is_complete_when_written_by_many_tasks(spark, careers):
    with measured(spark) as metrics:
        history = actors.entity_history(spark, careers, "123").selectExpr(
            "current_year", "size(films)"
        )
    assert collect_sorted_rows(history) == [
        (2016, 1),
        (2017, 1),
        (2018, 1),
        (2019, 1),
        (2020, 2),
    ]
    assert metrics["wrote"] == 1000 and metrics["wrote_at_most"] < 200


def test_entity_history_shuffles_credits_once(spark, careers):
    with measured(spark) as metrics:
        assert (
            len(
                collect_sorted_rows(
                    actors.entity_history(spark, careers, "123"), "current_year"
                )
            )
            == 5
        )
    # The shuffled rows are the 400 credits plus one size estimate for each of the 200 actors.
    assert metrics["wrote"] == 1000 and metrics["shuffled"] < 650


def test_skewed_actors_with_adjacent_ids_are_spread_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "TASK_BYTES", 10_000)
    film_counts = {f"{actor:03}": 50 if actor < 20 else 1 for actor in range(200)}
    credits = [
        {"actorid": actorid, "year": 2020}
        for actorid, count in film_counts.items()
        for _ in range(count)
    ]
    snapshots = actors.actors_cumulative_backfill(
        spark, write_sources(tmp_path, actor_films=credits)
    )
    sizes = snapshots.selectExpr(
        "actorid", "size(films) AS films", "input_file_name() AS file"
    )
    assert dict(collect_sorted_rows(sizes, "actorid", "films")) == film_counts
    assert (
        max(
            num_films
            for _, num_films in collect_sorted_rows(sizes.groupBy("file").sum("films"))
        )
        <= 250
    )


def test_history_reconciles_with_snapshots_written_by_many_tasks(spark, careers):
    audit = actors.scd2_reconciliation(spark, careers)
    assert collect_sorted_rows(audit) == [
        (year, 200, 0, 0, 0) for year in range(2016, 2021)
    ]
    assert sum("current_year=2020" in file for file in audit.inputFiles()) > 5


def test_reconciliation_shuffles_unexpanded_versions_into_bounded_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(sizing, "TASK_BYTES", 100_000)
    history = spark.range(100).selectExpr(
        "id", "1 AS tier", "1 AS start_year", "50 AS end_year"
    )
    snapshots = spark.range(5000).selectExpr(
        "id % 100 AS id", "1 AS tier", "int(id / 100) + 1 AS year"
    )
    with measured(spark) as metrics:
        audit = reconcile_scd2(
            history, snapshots, Scd2Spec(["id"], "year", tracked=["tier"])
        )
        assert collect_sorted_rows(audit) == [
            (year, 100, 0, 0, 0) for year in range(1, 51)
        ]
    # Snapshots and expanded versions total 10,000 rows of 64 bytes. Each of the 7 tasks emits 50 partial yearly counts.
    assert re.search(r"hashpartitioning\(id#\w+, 7\)", get_physical_plan(audit))
    assert metrics["shuffled"] < 5600


@pytest.mark.parametrize("task_bytes", [sizing.TASK_BYTES, 200])
def test_reconciliation_counts_duplicate_snapshots_and_does_not_match_null_keys(
    frame, monkeypatch, task_bytes
):
    monkeypatch.setattr(sizing, "TASK_BYTES", task_bytes)
    history_rows = [(1, "a", 1, 1), (None, "a", 2, 2), (2, None, 3, 4)]
    snapshot_rows = [
        (1, "a", 1),
        (1, "b", 1),
        (None, "a", 2),
        (2, None, 3),
        (2, None, None),
    ]
    history = frame("id int, tier string, start_year int, end_year int", history_rows)
    audit = reconcile_scd2(
        history,
        frame("id int, tier string, year int", snapshot_rows),
        Scd2Spec(["id"], "year", tracked=["tier"]),
    )
    assert collect_sorted_rows(audit) == [
        (1, 2, 0, 0, 1),
        (2, 2, 1, 0, 1),
        (3, 1, 0, 0, 0),
        (4, 1, 0, 0, 1),
        (None, 1, 1, 0, 0),
    ]
