"""Tests for incremental warehouse loads of date lists, metric arrays and event exports."""

from datetime import date

import pytest

from grainhouse import Sources
from grainhouse.functions.dates import date_range
from grainhouse.operators.datelists import datelist_backfill
from grainhouse.operators.metric_arrays import (
    explode_to_daily,
    count_array_lengths,
    upsert_metric_arrays,
    sum_arrays,
)
from grainhouse.plans.traffic import tables
from grainhouse.plans.traffic.exports import load_export
from grainhouse.plans.traffic.loads import (
    BROWSER_DATES,
    HOST_DATES,
    HOST_HITS,
    HOST_VISITORS,
    SITE_HITS,
    USER_DATES,
)
from grainhouse.plans.traffic.summaries import TrafficSummaries, is_late_arrival
from grainhouse.sources.tables import MissingSnapshot
from tests.building import january
from tests.comparing import list_data_files, collect_sorted_rows

ARRAY_METRICS_SCHEMA = (
    "id string, month_start date, metric_name string, metric_array array<float>"
)
DAILY_METRICS_SCHEMA = "id string, date date, value bigint"
FEBRUARY_1 = date(2023, 2, 1)


@pytest.fixture(scope="module")
def sources(spark, odd_sources):
    return Sources(spark, odd_sources)


def test_datelist_prepends_active_dates_and_carries_forward_on_inactive_days(frame):
    activity_df = frame(
        "id int, date date",
        [(1, january(1)), (1, january(3)), (1, january(9)), (2, january(9))],
    )
    assert collect_sorted_rows(
        datelist_backfill(activity_df, ["id"], "dates", january(4)), "date", "dates"
    ) == [
        (january(1), [january(1)]),
        (january(2), [january(1)]),
        (january(3), [january(3), january(1)]),
        (january(4), [january(3), january(1)]),
    ]


@pytest.mark.parametrize(
    "load", [USER_DATES, BROWSER_DATES, HOST_DATES], ids=lambda load: load.spec.name
)
def test_incremental_datelist_load_is_idempotent_and_matches_backfill(
    sources, warehouse, load
):
    load.seed(TrafficSummaries(sources), warehouse, january(29))
    for day in [january(30), january(31), january(31), FEBRUARY_1]:
        table = load.load_day(TrafficSummaries(sources, day, day), warehouse, day)
    incremental_rows = collect_sorted_rows(table.read())
    assert (
        collect_sorted_rows(
            load.backfill(
                TrafficSummaries(sources), warehouse, FEBRUARY_1, january(29)
            ).read()
        )
        == incremental_rows
    )


def test_initial_load_requires_no_snapshot_and_is_idempotent(sources, warehouse):
    initial_rows, rerun_rows = (
        collect_sorted_rows(
            USER_DATES.load_day(TrafficSummaries(sources), warehouse, january(1)).read()
        )
        for _ in range(2)
    )
    assert initial_rows and rerun_rows == initial_rows


@pytest.mark.parametrize("day", [january(3), january(5), january(7)])
def test_load_day_raises_when_previous_snapshot_is_missing(sources, warehouse, day):
    USER_DATES.seed(TrafficSummaries(sources), warehouse, january(5))
    with pytest.raises(MissingSnapshot):
        USER_DATES.load_day(TrafficSummaries(sources), warehouse, day)


def test_repair_merges_late_arrivals_and_is_idempotent(sources, warehouse):
    day = sources.last_event_day()
    table = USER_DATES.seed(
        TrafficSummaries(sources, only=~is_late_arrival()), warehouse, day
    )
    late_traffic = TrafficSummaries(sources, only=is_late_arrival())
    assert USER_DATES.repair(late_traffic, warehouse, day).count() > 0
    assert USER_DATES.repair(late_traffic, warehouse, day).count() == 0
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        USER_DATES.snapshot(TrafficSummaries(sources), day)
    )


def test_upsert_metric_arrays_handles_out_of_order_loads(frame):
    month_start = january(1)
    existing_df = frame(
        ARRAY_METRICS_SCHEMA,
        [("u1", month_start, "hits", [2.0]), ("u1", month_start, "other", [7.0])],
    )
    daily_df = frame(
        DAILY_METRICS_SCHEMA, [("u2", january(3), 9), ("u3", january(2), 4)]
    )
    with_gap_df = upsert_metric_arrays(
        existing_df, daily_df, ["id"], "hits", january(3), january(3)
    )
    backfilled_df = upsert_metric_arrays(
        with_gap_df, daily_df, ["id"], "hits", january(2), january(2)
    )
    assert collect_sorted_rows(backfilled_df, "id", "metric_name", "metric_array") == [
        ("u1", "hits", [2, 0, 0]),
        ("u1", "other", [7]),
        ("u2", "hits", [0, 0, 9]),
        ("u3", "hits", [0, 4, 0]),
    ]


def test_metric_array_sum_explode_and_length_counts(frame):
    arrays_df = frame(
        ARRAY_METRICS_SCHEMA,
        [
            ("u1", january(1), "hits", [2.0, 0.0]),
            ("u2", january(1), "hits", [1.0, 0.0, 9.0]),
        ],
    )
    sums_df = sum_arrays(arrays_df, ["month_start"], width=4)
    assert collect_sorted_rows(sums_df) == [(january(1), [3, 0, 9, None])]
    assert collect_sorted_rows(explode_to_daily(sums_df, [], "summed_array")) == [
        (january(1), 3),
        (january(2), 0),
        (january(3), 9),
    ]
    assert collect_sorted_rows(count_array_lengths(arrays_df, [])) == [(2, 1), (3, 1)]


@pytest.mark.parametrize("load", [SITE_HITS, HOST_HITS], ids=lambda load: load.metric)
def test_incremental_metric_array_load_is_idempotent_and_matches_backfill(
    sources, warehouse, load
):
    end_date = date(2023, 2, 2)
    load.seed(TrafficSummaries(sources), warehouse, january(30))
    for day in [*date_range(january(31), end_date), FEBRUARY_1]:
        table = load.load_day(TrafficSummaries(sources, day, day), warehouse, day)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        load.arrays(TrafficSummaries(sources), end_date)
    )


def test_metric_load_preserves_other_metrics_and_month_partitions(
    sources, warehouse, tmp_path
):
    traffic = TrafficSummaries(sources)
    table = HOST_HITS.seed(traffic, warehouse, january(30))
    expected_hits = collect_sorted_rows(table.read())
    HOST_VISITORS.seed(traffic, warehouse, january(30))
    december_partition = (
        tmp_path / "warehouse" / table.spec.name / "month_start=2022-12-01"
    )
    files_before = list_data_files(december_partition)
    HOST_VISITORS.load_day(traffic, warehouse, january(31))
    assert (
        collect_sorted_rows(table.lookup(metric_name=HOST_HITS.metric)) == expected_hits
    )
    expected_visitors = collect_sorted_rows(HOST_VISITORS.arrays(traffic, january(31)))
    assert (
        collect_sorted_rows(table.lookup(metric_name=HOST_VISITORS.metric))
        == expected_visitors
    )
    assert files_before and list_data_files(december_partition) == files_before


def test_load_export_preserves_raw_rejects_and_is_idempotent(sources, warehouse):
    raw_df = sources.read("event_export")
    for export_name in ("monday", "monday", "tuesday"):
        load_export(raw_df, warehouse, export_name)
    loaded_df = warehouse.read(tables.EXPORTED_EVENTS)
    rejected_df = warehouse.read(tables.EXPORTED_EVENTS_REJECTS)
    assert (
        loaded_df.count() > 0
        and loaded_df.count() + rejected_df.count() == 2 * raw_df.count()
    )
    assert set(collect_sorted_rows(rejected_df, *raw_df.columns)) < set(
        collect_sorted_rows(raw_df)
    )
