"""Tests for landing events in the date-partitioned event log and loading from it."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import to_date

from grainhouse import ConstraintViolation, Sources
from grainhouse.cli import main
from grainhouse.plans.runs import reports
from grainhouse.plans.runs.sql import DAILY_RUN_RESUME
from grainhouse.plans.traffic.landing import land_events
from grainhouse.plans.traffic.sql import EVENT_LOG_LANDING
from grainhouse.sources.files import HadoopPath
from tests.building import january
from tests.comparing import (
    assert_matches_sql,
    list_data_files,
    measured,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def sources(spark, odd_sources):
    return Sources(spark, odd_sources)


@pytest.fixture
def dying_midway(monkeypatch):
    """Return a helper that runs a job and injects a mid-commit failure after four staged files are renamed."""

    def run_with_commit_failure(job):
        original_move = HadoopPath.move_to
        attempted_paths = []

        def move_or_fail(source, target):
            attempted_paths.append(source)
            if len(attempted_paths) > 4:
                raise OSError("lost")
            original_move(source, target)

        with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
            patch.setattr(HadoopPath, "move_to", move_or_fail)
            job()

    return run_with_commit_failure


def test_batch_lands_exactly_once_after_failure_without_rewriting_files(
    sources, warehouse, dying_midway, tmp_path
):
    events = sources.read("web_events")
    day = january(31)
    land_events(events, warehouse, last=january(30))
    files_before = list_data_files(tmp_path)
    dying_midway(lambda: land_events(events, warehouse, day, day))
    for arrival_range in [
        (day, day),
        (None, january(30)),
        (date(2023, 2, 1), None),
        (day, day),
    ]:
        event_log = land_events(events, warehouse, *arrival_range)
    assert_matches_sql(event_log.read(), EVENT_LOG_LANDING, sources.folder)
    assert files_before < list_data_files(tmp_path)
    with pytest.raises(ConstraintViolation, match="landed already"):
        land_events(events, warehouse, january(30), day)


def test_single_day_read_prunes_other_partitions(spark, sample_sources, warehouse):
    raw_sources = Sources(spark, sample_sources)
    landed_sources = Sources(
        spark, sample_sources, land_events(raw_sources.read("web_events"), warehouse)
    )
    with measured(spark) as metrics:
        events = collect_sorted_rows(landed_sources.events(january(5), january(5)))
    assert events == collect_sorted_rows(raw_sources.events(january(5), january(5)))
    assert metrics["read"] == len(events) > 0
    assert landed_sources.last_event_day() == raw_sources.last_event_day()


def test_daily_command_loads_from_event_log(spark, sources, warehouse):
    path_args = ["--source", sources.folder, "--warehouse", str(warehouse.root)]
    daily_args = "daily --landed --seed --first 2023-02-01 --last 2023-02-01".split()
    assert main([*daily_args, *path_args], spark) == 1
    assert (
        main(
            ["land", "--first", "2000-01-01", "--last", "2030-01-01", *path_args], spark
        )
        == 0
    )
    assert main([*daily_args, *path_args], spark) == 0
    assert_matches_sql(
        reports.compute_daily_totals(warehouse, date(2023, 2, 1)),
        DAILY_RUN_RESUME,
        sources.folder,
    )


def test_source_partitioned_by_arrival_date_includes_late_events(
    spark, sources, tmp_path
):
    events = sources.read("web_events").withColumn("date", to_date("received_at"))
    events.write.partitionBy("date").parquet(str(tmp_path / "web_events.parquet"))
    days = january(1), january(2)
    assert collect_sorted_rows(
        Sources(spark, str(tmp_path)).events(*days)
    ) == collect_sorted_rows(sources.events(*days))
