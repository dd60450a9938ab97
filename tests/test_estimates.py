"""Tests that compare approximate queries with exact counts."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from grainhouse.functions.dates import date_range
from grainhouse.operators.sketches import (
    estimate_distinct,
    find_heavy_hitters,
    build_sketch,
)
from grainhouse.plans.traffic import estimates
from grainhouse.plans.traffic.sql import BROWSER_DAYS, USER_DAYS
from tests.building import read_source
from tests.comparing import collect_sorted_rows, run_sql


@pytest.fixture(params=["sample_sources", "odd_sources"])
def folder(request):
    """Return a source directory with few enough distinct users that sketch estimates must be exact."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def visits(folder):
    return [
        row
        for row in read_source(folder, "web_events")
        if None not in (row["user_id"], row["host"])
    ]


def test_host_visitors(spark, folder, visits):
    users_by_host_month = defaultdict(set)
    for row in visits:
        if row["event_time"] is not None:
            for month in (row["event_time"].date().replace(day=1), None):
                users_by_host_month[row["host"], month].add(row["user_id"])
    actual = collect_sorted_rows(estimates.approx_host_visitors(spark, folder))
    assert Counter(actual) == Counter(
        (*key, len(users)) for key, users in users_by_host_month.items()
    )


def test_rolling_users_per_browser(spark, folder):
    last_day = max(
        row["event_time"]
        for row in read_source(folder, "web_events")
        if row["event_time"]
    ).date()
    activity = defaultdict(list)
    for row in run_sql(BROWSER_DAYS, folder).to_pylist():
        activity[row["browser_type"]].append((row["day"], row["user_id"]))

    def count_active_users(browser, end, days):
        return len(
            {
                user
                for day, user in activity[browser]
                if end - timedelta(days) < day <= end
            }
        )

    assert collect_sorted_rows(
        estimates.approx_active_users_rolling(spark, folder)
    ) == [
        (
            browser,
            day,
            count_active_users(browser, day, 7),
            count_active_users(browser, day, 30),
        )
        for browser in sorted(activity)
        for day in date_range(min(activity[browser])[0], last_day)
    ]


def test_daily_quantiles(spark, folder):
    counts = defaultdict(list)
    for row in run_sql(USER_DAYS, folder).to_pylist():
        counts[row["day"]].append(row["amount"])
    actual = collect_sorted_rows(estimates.approx_daily_hit_quantiles(spark, folder))
    assert [row[:2] for row in actual] == [
        (day, len(counts[day])) for day in sorted(counts)
    ]
    for day, num_users, *values in actual:
        for quantile, value in zip((0.5, 0.9, 0.99), values, strict=True):
            assert value in counts[day]
            assert (
                sum(count < value for count in counts[day]) <= quantile * num_users + 1
            )
            assert (
                sum(count <= value for count in counts[day]) >= quantile * num_users - 1
            )


def test_heavy_hitters(spark, folder):
    events = read_source(folder, "web_events")
    columns = ("user_id", "device_id", "host", "url")
    counts = Counter(
        (column, str(row[column]))
        for row in events
        for column in columns
        if row[column] is not None
    )
    expected = sorted(
        (*value, count)
        for value, count in counts.items()
        if count >= 0.0075 * len(events)
    )
    assert (
        collect_sorted_rows(estimates.approx_heavy_hitters(spark, folder)) == expected
    )


def test_audience_overlap(spark, folder, visits):
    hits = Counter(row["host"] for row in visits)
    top_hosts = sorted(sorted(hits, key=lambda host: (-hits[host], host))[:20])
    users = {
        host: {row["user_id"] for row in visits if row["host"] == host}
        for host in top_hosts
    }
    assert collect_sorted_rows(
        estimates.approx_host_audience_overlap(spark, folder)
    ) == [
        (
            host_a,
            host_b,
            len(users[host_a] | users[host_b]),
            len(users[host_a] & users[host_b]),
        )
        for host_a, host_b in combinations(top_hosts, 2)
    ]


def test_high_cardinality_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    def estimate_visitors(visits):
        daily_sketches = visits.groupBy("day").agg(build_sketch("id").alias("sketch"))
        return daily_sketches.agg(estimate_distinct("sketch")).first()[0]

    visits = spark.range(400_000).selectExpr("id", "id % 7 AS day")
    assert estimate_visitors(visits) == pytest.approx(400_000, rel=0.03)
    assert estimate_visitors(
        visits.union(visits.filter("id < 1000")).repartition(5)
    ) == estimate_visitors(visits)


def test_finds_heavy_hitter_in_high_cardinality_column(spark):
    numbers = spark.range(100_000, numPartitions=7)
    values = numbers.selectExpr(
        "if(id % 100 = 0, -1, id) AS spread", "id DIV 999 AS runs"
    )
    assert collect_sorted_rows(
        find_heavy_hitters(values, ["spread", "runs"], 0.01)
    ) == [("spread", "-1", 1000)]
