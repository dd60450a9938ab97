"""Test stopping and resuming pipeline runs through the Python API and the CLI."""

from datetime import date

import pytest

from grainhouse import Sources
from grainhouse.cli import main
from grainhouse.plans.actors.sql import SCD2_BACKFILL
from grainhouse.plans.actors.tables import ACTORS_HISTORY
from grainhouse.plans.runs import reports, sql
from grainhouse.plans.runs.progress import Run
from grainhouse.plans.traffic.sql import DAILY_HITS
from grainhouse.streaming import jobs
from tests.building import read_source, write_source, write_sources
from tests.comparing import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def command(spark, odd_sources, warehouse):
    """Provide a function that runs the CLI on the edge-case sources and test warehouse and returns the exit code."""
    return lambda command_line: main(
        [
            *command_line.split(),
            "--source",
            odd_sources,
            "--warehouse",
            str(warehouse.root),
        ],
        spark,
    )


def test_resume_retries_only_failed_load(warehouse):
    calls = []

    def fail_once():
        calls.append("b")
        if calls.count("b") == 1:
            raise OSError("disk full")

    tasks = {
        "a": lambda: calls.append("a"),
        "b": fail_once,
        "c": lambda: calls.append("c"),
    }
    with pytest.raises(OSError):
        Run(warehouse, "night").perform(tasks)
    assert warehouse.journal("night").entries() == ["a", "c"]
    assert Run(warehouse, "night").perform(tasks)
    assert sorted(calls) == ["a", "b", "b", "c"]


def test_daily_command_loads_nothing_after_date_gap(warehouse, command):
    assert command("daily --first 2023-01-01 --last 2023-01-01") == 0
    completed_loads = warehouse.journal("daily").entries()
    assert command("daily --first 2023-01-03 --last 2023-01-03") == 1
    assert warehouse.journal("daily").entries() == completed_loads


def test_backfill_rejects_reversed_range(command):
    with pytest.raises(SystemExit):
        command("backfill-years --first 2021 --last 2020")


def test_reports_are_read_only_and_require_no_source(
    spark, odd_sources, command, tmp_path
):
    assert command("rebuild --through 2020") == 0
    warehouse_dir = tmp_path / "warehouse"
    output_dir = str(tmp_path / "report")
    mtimes_before = {path: path.stat().st_mtime_ns for path in warehouse_dir.rglob("*")}
    assert (
        main(
            ["report", "--warehouse", str(warehouse_dir), "--output", output_dir], spark
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(output_dir), sql.WAREHOUSE_REPORT, odd_sources
    )

    actor_report_args = [
        "report",
        "--warehouse",
        str(warehouse_dir),
        "--only",
        "actor_history",
        "--actor",
        "Ann",
    ]
    assert main([*actor_report_args, "--output", f"{output_dir}-ann"], spark) == 0
    assert set(
        collect_sorted_rows(spark.read.parquet(f"{output_dir}-ann"), "report", "entity")
    ) == {("actor_history", "Ann")}
    assert (
        main(
            ["report", "--warehouse", str(warehouse_dir), "--day", "1999-01-01"], spark
        )
        == 1
    )
    assert {
        path: path.stat().st_mtime_ns for path in warehouse_dir.rglob("*")
    } == mtimes_before


def test_yearly_command_stops_resumes_and_rejects_gap(odd_sources, warehouse, command):
    assert command("yearly --seed --first 2020 --last 2021 --max-loads 3") == 3
    assert warehouse.journal("yearly").entries() == [
        "actors-2019",
        "actors-2020",
        "actors_history_scd-2019",
    ]
    assert command("yearly --seed --first 2020 --last 2021") == 0
    assert command("yearly --first 2023 --last 2023") == 1
    assert_matches_sql(
        reports.compute_yearly_totals(warehouse, 2020, 2021),
        sql.YEARLY_RUN_RESUME,
        odd_sources,
    )


def test_history_and_restate_commands_match_scd2_backfill(
    odd_sources, warehouse, command
):
    assert command("history --through 2021") == 0
    assert command("history --through 2020") == 0
    assert command("restate --listed-since 2021-01-01 --through 2020") == 0
    assert_matches_sql(warehouse.read(ACTORS_HISTORY), SCD2_BACKFILL, odd_sources)


@pytest.mark.parametrize(
    ("line", "shown"),
    [
        ("daily --seed --first 2023-01-31 --last 2023-01-31", "users_cumulated"),
        ("backfill-years --first 2019 --last 2020", "actors"),
        ("facts", "fct_game_details"),
        ("graph", "edges"),
        ("merge-season --season 2022", "inserted"),
        ("export --name monday", "bad_event_time"),
    ],
)
def test_commands_print_write_summary(command, capsys, line, shown):
    assert command(line) == 0
    assert shown in capsys.readouterr().out


def test_stream_command_processes_all_inbox_files(
    odd_sources, warehouse, command, tmp_path
):
    events = read_source(odd_sources, "web_events")
    for file_index in range(2):
        write_source(
            tmp_path / "inbox" / f"{file_index}.parquet",
            "web_events",
            events[file_index::2],
        )
    assert (
        command(f"stream user_daily_hits --max-files 1 --inbox {tmp_path / 'inbox'}")
        == 0
    )
    assert_matches_sql(jobs.DAILY_HITS.read(warehouse), DAILY_HITS, odd_sources)


def test_stream_resumes_after_replay_without_repeating_it(
    spark, odd_sources, warehouse, command, tmp_path
):
    events = read_source(odd_sources, "web_events")
    replay_sources = Sources(
        spark, write_sources(tmp_path / "stored", web_events=events[0::2])
    )
    jobs.DAILY_HITS.replay(replay_sources, warehouse)
    assert command("stream user_daily_hits --replay") == 0
    write_source(tmp_path / "inbox" / "new.parquet", "web_events", events[1::2])
    assert command(f"stream user_daily_hits --inbox {tmp_path / 'inbox'}") == 0
    assert_matches_sql(jobs.DAILY_HITS.read(warehouse), DAILY_HITS, odd_sources)


def test_query_command_writes_full_result(spark, odd_sources, tmp_path):
    output_dir = str(tmp_path / "result")
    assert (
        main(
            ["query", "daily_hits", "--source", odd_sources, "--output", output_dir],
            spark,
        )
        == 0
    )
    assert_matches_sql(spark.read.parquet(output_dir), DAILY_HITS, odd_sources)
