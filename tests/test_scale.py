"""Test the physical plan properties that determine whether a job scales on a cluster."""

import re
from itertools import groupby

import pytest
from pyspark.sql.functions import count, desc, spark_partition_id

from grainhouse import Sources
from grainhouse.operators.constraints import enforce
from grainhouse.operators.cumulative import cumulate_backfill
from grainhouse.operators.datelists import datelist_step
from grainhouse.operators.dedup import dedupe
from grainhouse.operators.facts import build_fact_table
from grainhouse.operators.joins import lookup_join
from grainhouse.operators.ordering import find_consecutive_runs, rank_within
from grainhouse.plans.actors.loads import (
    actor_history,
    aggregate_actor_years,
    read_credits,
)
from grainhouse.plans.actors.tables import ACTORS, SNAPSHOT_SPEC
from grainhouse.plans.games.tables import GAME_DETAILS_KEY
from grainhouse.plans.traffic.summaries import TrafficSummaries
from tests.building import january
from tests.comparing import get_physical_plan, collect_sorted_rows


@pytest.fixture
def sources(spark, sample_sources):
    return Sources(spark, sample_sources)


def get_scanned_columns(df) -> set[str]:
    return set(
        re.findall(
            r"(\w+):",
            "".join(re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))),
        )
    )


def count_shuffles(df) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", get_physical_plan(df), re.MULTILINE))


def test_daily_load_scans_only_required_columns(sources):
    assert get_scanned_columns(
        TrafficSummaries(sources, january(5), january(5)).user_days
    ) == {"user_id", "event_time"}


def test_validated_snapshots_are_not_shuffled_after_explode(sources):
    snapshots_df = cumulate_backfill(
        aggregate_actor_years(read_credits(sources)), SNAPSHOT_SPEC, 2021
    )
    downstream_plan, generate_node, _ = get_physical_plan(
        enforce(ACTORS.conform(snapshots_df), ACTORS.key)
    ).partition("Generate")
    assert generate_node and "Exchange" not in downstream_plan and not ACTORS.regroup


def test_validated_facts_are_sorted_by_grain_once(sources):
    grain = ["player_id", "game_date_est", "team_id"]
    facts_df, _ = build_fact_table(
        sources.read("game_details"),
        sources.read("games"),
        GAME_DETAILS_KEY,
        ["game_id"],
        grain,
    )
    assert (
        len(
            re.findall(
                r"windowspecdefinition\(player_id#\w+, game_date_est",
                get_physical_plan(enforce(facts_df, grain)),
            )
        )
        == 1
    )


def test_validated_history_prunes_film_columns_and_shuffles_twice(sources):
    history_df = enforce(
        actor_history(read_credits(sources), 2020), ["actorid", "start_year"]
    )
    assert get_scanned_columns(history_df) == {"actor", "actorid", "year", "rating"}
    assert count_shuffles(history_df) == 2


def test_validated_datelist_step_shuffles_snapshot_once(spark):
    previous_df = spark.range(10).selectExpr("id", "array(DATE '2023-01-01') AS dates")
    activity_df = spark.range(5).selectExpr("id", "DATE '2023-01-02' AS date")
    assert (
        count_shuffles(
            enforce(
                datelist_step(previous_df, activity_df, ["id"], "dates", january(2)),
                ["id", "date"],
            )
        )
        == 1
    )


@pytest.mark.parametrize("operator", [dedupe, enforce])
def test_rows_per_key_are_limited_before_shuffle(sources, operator):
    assert re.search(
        r"row_number\(\), [12], Partial",
        get_physical_plan(operator(sources.read("games"), ["game_id"])),
    )


def test_lookup_join_splits_skewed_key_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "20")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    skewed_df = session.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = dedupe(
        session.range(120_000).selectExpr("id DIV 2 AS key", "id AS version"), ["key"]
    )

    def count_hot_key_rows_per_task(joined_df):
        joined_pdf = joined_df.withColumn("task", spark_partition_id()).toPandas()
        assert len(joined_pdf) == 60_000
        return joined_pdf[joined_pdf.key == 0].task.value_counts()

    assert count_hot_key_rows_per_task(skewed_df.join(lookup_df, "key")).max() == 20_000
    assert (
        count_hot_key_rows_per_task(lookup_join(skewed_df, lookup_df, "key")).max()
        <= 5_000
    )


def test_ranks_within_group_continue_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(1000).selectExpr("id % 10 = 0 AS rare", "id")
    ranked_rows = collect_sorted_rows(
        rank_within(df, ["rare"], [desc("id")]), "rare", "rank", "id"
    )
    assert ranked_rows == [
        (is_rare, rank, row_id)
        for is_rare in (False, True)
        for rank, row_id in enumerate(
            (n for n in range(999, -1, -1) if (n % 10 == 0) == is_rare), start=1
        )
    ]


def test_consecutive_runs_span_period_boundaries(frame):
    values = "aaaabbabbbbbbbbacccca"
    rows = [
        (1, position // 3, position, value) for position, value in enumerate(values)
    ]
    runs_df = find_consecutive_runs(
        frame("id int, day int, game int, value string", rows),
        ["id"],
        "day",
        ["game"],
        "value",
        {"size": count("*")},
    )
    assert collect_sorted_rows(runs_df) == [
        (1, run_index, value, len(list(group)))
        for run_index, (value, group) in enumerate(groupby(values))
    ]
