"""Test streaming jobs with out-of-order data, late-arriving rows and crashes."""

import os
import random
from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from grainhouse import Sources, Table
from grainhouse.plans.games.sql import UNIQUE_GAMES
from grainhouse.streaming import jobs, ledger, queries, sql, tables
from grainhouse.streaming.runner import LostCheckpoint
from tests.building import read_source, write_source
from tests.comparing import assert_matches_sql, measured, collect_sorted_rows, run_sql

# Each job is paired with the reference SQL that its output table must match.
EXPECTED = {
    "daily_hits": (jobs.DAILY_HITS, sql.STREAM_DAILY_HITS),
    "sliding_hits": (jobs.SLIDING_HITS, sql.STREAM_HOST_SLIDING_HITS),
    "device_datelists": (jobs.DEVICE_DATELISTS, sql.STREAM_USER_DEVICES_CUMULATED),
    "sessions": (jobs.SESSIONS, sql.STREAM_USER_SESSIONS),
    "host_arrays": (jobs.HOST_ARRAYS, sql.STREAM_HOST_ACTIVITY_REDUCED),
    "actor_history": (jobs.ACTOR_HISTORY, sql.STREAM_SCD2_HISTORY),
}


@pytest.fixture
def deliver(spark, odd_sources, warehouse, tmp_path):
    """Provide a function that writes rows to a new inbox file and runs a job on all available input."""
    inbox = tmp_path / "inbox"

    def ingest_rows(job, rows):
        write_source(inbox / f"{len(list(inbox.glob('*')))}.parquet", job.source, rows)
        job.start(str(inbox), Sources(spark, odd_sources), warehouse).awaitTermination()
        return job.read(warehouse)

    return ingest_rows


def with_failure_before_commit(job):
    """Return a copy of `job` that fails after applying a batch, just before Spark commits it."""

    def apply_then_fail(batch):
        job.apply(batch)
        raise OSError("lost")

    return replace(job, apply=apply_then_fail)


def make_event(event_time, host="a", user=1):
    user_id = None if user is None else Decimal(user)
    return {
        "user_id": user_id,
        "host": host,
        "event_time": datetime.fromisoformat(event_time),
    }


@pytest.mark.parametrize("name", EXPECTED)
def test_output_matches_sql_after_out_of_order_and_replayed_batches(
    odd_sources, deliver, name
):
    job, expected_sql = EXPECTED[name]
    rows = read_source(odd_sources, job.source)
    random.Random(1).shuffle(rows)
    deliver(job, rows[0::3])
    with pytest.raises(StreamingQueryException):
        deliver(with_failure_before_commit(job), rows[1::3])
    assert_matches_sql(deliver(job, rows[2::3]), expected_sql, odd_sources)


@pytest.mark.parametrize("name", ["host_arrays", "actor_history"])
def test_crash_between_append_and_compaction_does_not_double_count(
    odd_sources, deliver, warehouse, monkeypatch, name
):
    job, expected_sql = EXPECTED[name]
    rows = read_source(odd_sources, job.source)
    monkeypatch.setattr(
        ledger, "_reading_cost", lambda table, part: ledger.MIN_COMPACTION_BYTES
    )
    original_write = Table._write

    def write_then_fail(table, *args):
        original_write(table, *args)
        raise OSError("lost")

    deliver(job, rows[0::2])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "_write", write_then_fail)
        deliver(job, rows[1::2])
    assert_matches_sql(deliver(job, []), expected_sql, odd_sources)
    assert warehouse.read(job.output.spec, ["recent"]).isEmpty()


@pytest.mark.parametrize("name", EXPECTED)
def test_small_late_batch_has_bounded_io(spark, data_dir, warehouse, tmp_path, name):
    (job, expected_sql), source_dir = EXPECTED[name], str(data_dir / "sf0.01")
    sources = Sources(spark, source_dir)
    rows = read_source(source_dir, job.source)
    random.Random(2).shuffle(rows)
    late_batch_size = 10 if job.source == "actor_films" else 100
    static_row_count = (
        sources.read("devices").count() if job is jobs.DEVICE_DATELISTS else 0
    )
    for batch_index, batch in enumerate(
        [rows[late_batch_size:], rows[:late_batch_size]]
    ):
        write_source(tmp_path / "inbox" / f"{batch_index}.parquet", job.source, batch)
        with measured(spark) as io_metrics:
            job.start(str(tmp_path / "inbox"), sources, warehouse).awaitTermination()
    assert late_batch_size <= io_metrics["read"] <= 150 + static_row_count
    assert 0 < io_metrics["wrote"] <= 400
    assert_matches_sql(job.read(warehouse), expected_sql, source_dir)


def test_existing_table_rejects_new_checkpoint(deliver, tmp_path):
    deliver(jobs.DAILY_HITS, [make_event("2023-01-01")])
    checkpoint_dir = tmp_path / "warehouse" / "_streams"
    checkpoint_dir.rename(tmp_path / "mislaid")
    with pytest.raises(LostCheckpoint):
        deliver(jobs.DAILY_HITS, [make_event("2023-01-01")])
    (tmp_path / "mislaid").rename(checkpoint_dir)
    assert collect_sorted_rows(deliver(jobs.DAILY_HITS, []), "num_site_hits") == [(2,)]


def test_late_file_with_old_mtime_is_processed(deliver, tmp_path):
    deliver(jobs.DAILY_HITS, [make_event("2023-01-01")])
    late_file = tmp_path / "inbox" / "straggler.parquet"
    write_source(late_file, "web_events", [make_event("2023-01-01")])
    a_year_ago = late_file.stat().st_mtime - timedelta(days=365).total_seconds()
    os.utime(late_file, (a_year_ago, a_year_ago))
    assert collect_sorted_rows(deliver(jobs.DAILY_HITS, []), "num_site_hits") == [(2,)]


def test_late_event_merges_sessions_across_midnight(deliver):
    initial_df = deliver(
        jobs.SESSIONS, [make_event("2023-01-01 23:30"), make_event("2023-01-02 00:30")]
    )
    assert initial_df.count() == 2
    merged_df = deliver(
        jobs.SESSIONS,
        [make_event("2023-01-02 00:00"), make_event("2023-01-02 01:00:00.000001")],
    )
    assert collect_sorted_rows(merged_df, "session_start", "session_end", "hits") == [
        (datetime(2023, 1, 1, 23, 30), datetime(2023, 1, 2, 0, 30), 3),
        (datetime(2023, 1, 2, 1, 0, 0, 1), datetime(2023, 1, 2, 1, 0, 0, 1), 1),
    ]


def test_late_duplicate_reassigns_hit_and_any_event_extends_arrays(deliver):
    def ingest_and_collect_arrays(*rows):
        return collect_sorted_rows(
            deliver(jobs.HOST_ARRAYS, rows), "host", "metric_array"
        )

    assert ingest_and_collect_arrays(make_event("2023-02-02", host=None)) == []
    assert ingest_and_collect_arrays(make_event("2023-02-02", host="b")) == [
        ("b", [0, 1])
    ]
    assert ingest_and_collect_arrays(
        make_event("2023-02-02", host="a"), make_event("2023-02-02", host="c")
    ) == [("a", [0, 1])]
    assert ingest_and_collect_arrays(make_event("2023-04-01", user=None)) == [
        ("a", [0, 1] + [0] * 26)
    ]


def test_scd2_intervals_split_and_merge_on_late_credits_and_extend_on_new_year(deliver):
    def ingest_and_collect_history(*credits):
        rows = [
            {"actorid": actor_id, "year": year, "rating": rating}
            for actor_id, year, rating in credits
        ]
        history_df = deliver(jobs.ACTOR_HISTORY, rows).filter("actorid = 'a'")
        return collect_sorted_rows(
            history_df, "start_year", "end_year", "quality_class", "is_active"
        )

    assert len(ingest_and_collect_history(("a", 2000, 9.0), ("a", 2002, 9.0))) == 3
    assert ingest_and_collect_history(("a", 2001, None)) == [(2000, 2002, "star", True)]
    assert ingest_and_collect_history(("b", 2003, 1.0)) == [
        (2000, 2002, "star", True),
        (2003, 2003, "star", False),
    ]
    assert ingest_and_collect_history(("a", 2000, 1.0))[:2] == [
        (2000, 2001, "bad", True),
        (2002, 2002, "star", True),
    ]


def test_deduplicates_late_events_and_replayed_batches(deliver):
    first_batch = [make_event("2023-01-01", user=None), make_event("2023-01-20")]
    with pytest.raises(StreamingQueryException):
        deliver(with_failure_before_commit(jobs.CLEAN_EVENTS), first_batch)
    result_df = deliver(
        jobs.CLEAN_EVENTS, [make_event("2023-01-01", host="b", user=None)]
    )
    assert collect_sorted_rows(result_df, "date", "host") == [
        (date(2023, 1, 1), "a"),
        (date(2023, 1, 20), "a"),
    ]


def assert_one_input_row_per_key(result_df, candidates, key_columns):
    rows = [row.asDict() for row in result_df.collect()]
    candidates = candidates.to_pylist()
    assert {tuple(row.items()) for row in rows} <= {
        tuple(row.items()) for row in candidates
    }
    keys = [tuple(row[column] for column in key_columns) for row in rows]
    assert len(keys) == len(set(keys))
    assert set(keys) == {
        tuple(row[column] for column in key_columns) for row in candidates
    }


@pytest.mark.parametrize("sources", ["sample_sources", "odd_sources"])
def test_clean_events_contain_one_input_row_per_key(spark, request, sources):
    source_dir = request.getfixturevalue(sources)
    candidates = run_sql(
        "SELECT * FROM web_events WHERE event_time IS NOT NULL", source_dir
    )
    result_df = queries.stream_dedupe_events(spark, source_dir)
    assert_one_input_row_per_key(
        result_df, candidates, ["user_id", "device_id", "event_time"]
    )


@pytest.mark.parametrize("sources", ["sample_sources", "odd_sources"])
def test_game_facts_contain_one_enriched_row_per_key(spark, request, sources):
    source_dir = request.getfixturevalue(sources)
    enriched_sql = f"""
    SELECT game_id, team_id, player_id, game_date_est AS dim_game_date, season AS dim_season,
           team_id = home_team_id AS dim_is_playing_at_home, pts AS m_pts, reb AS m_reb, ast AS m_ast
    FROM game_details JOIN ({UNIQUE_GAMES}) USING (game_id) WHERE team_id IS NOT NULL AND player_id IS NOT NULL"""
    result_df = queries.stream_game_facts(spark, source_dir)
    assert_one_input_row_per_key(
        result_df,
        run_sql(enriched_sql, source_dir),
        ["game_id", "team_id", "player_id"],
    )


def test_rows_with_null_id_or_unknown_game_are_quarantined_once(deliver, warehouse):
    invalid_rows = [
        {"game_id": 999, "team_id": 1, "player_id": 1},
        {"game_id": 1, "team_id": 1},
    ]
    for _ in range(2):
        assert deliver(jobs.GAME_FACTS, invalid_rows).count() == 0
    rejects_df = warehouse.read(tables.GAME_FACTS_REJECTS)
    assert collect_sorted_rows(rejects_df, "game_id", "reason") == [
        (1, "null_id"),
        (999, "unknown_game"),
    ]
