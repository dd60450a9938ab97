"""Tests for deduplication, cumulative dimensions and SCD Type 2 history tables."""

import random
from datetime import date

import pytest
from pyspark.sql.functions import col, desc, lit

from grainhouse import Sources
from grainhouse.operators.cumulative import (
    CumulativeSpec,
    cumulate_backfill,
    cumulate_snapshot,
)
from grainhouse.operators.dedup import dedupe
from grainhouse.operators.scd import (
    Scd2Spec,
    join_as_of,
    expand_scd2,
    reconcile_scd2,
    build_scd2,
    merge_scd2_snapshot,
)
from grainhouse.plans.actors import loads
from grainhouse.plans.actors.tables import (
    ACTORS,
    ACTORS_HISTORY,
    HISTORY_SPEC,
    SNAPSHOT_SPEC,
)
from grainhouse.sources.scratch import materialize
from grainhouse.sources.tables import MissingSnapshot
from tests.comparing import list_data_files, collect_sorted_rows

TIER_HISTORY = Scd2Spec(["id"], "year", tracked=["tier"])


@pytest.fixture(scope="module")
def credits(spark, odd_sources):
    return loads.read_credits(Sources(spark, odd_sources))


def index_by_actor_and_year(snapshots):
    return {
        (row.actorid, row.current_year): row
        for row in snapshots.select(*ACTORS.columns).collect()
    }


def test_dedupe_keeps_first_row_with_nulls_last(frame):
    rows = [(1, None, 1), (1, "b", None), (1, "b", 7), (None, "z", 0), (None, "a", 9)]
    for input_rows in (rows, rows[::-1]):
        deduplicated = dedupe(
            frame("id int, name string, pts int", input_rows).repartition(3), ["id"]
        )
        assert collect_sorted_rows(deduplicated) == [(1, "b", 7), (None, "a", 9)]
        assert collect_sorted_rows(dedupe(deduplicated, ["id"])) == collect_sorted_rows(
            deduplicated
        )


def test_dedupe_with_custom_ordering_and_column_selection(frame):
    df = frame(
        "id int, name string, pts int, note string",
        [(1, "a", 5, "y"), (1, "b", 9, "x"), (1, "b", 1, "w")],
    )
    assert collect_sorted_rows(dedupe(df, ["id"], order_by=[desc("pts")])) == [
        (1, "b", 9, "x")
    ]
    assert collect_sorted_rows(dedupe(df, ["id"], keep=["pts"])) == [(1, 5)]
    assert collect_sorted_rows(dedupe(df, ["id"], keep=[])) == [(1,)]


def test_snapshots_forward_fill_inactive_periods(frame):
    spec = CumulativeSpec(["id"], "year", appended=["items"], carried=["tier"])
    changes = [
        (1, 1974, ["z"], "star"),
        (1, 1976, ["a"], None),
        (1, 1977, ["m"], "average"),
        (2, 1979, ["x"], "bad"),
    ]
    changes = frame("id int, year int, items array<string>, tier string", changes)
    expected = [
        (1, ["z"], "star", False, 1975),
        (1, ["z"], "star", True, 1974),
        (1, ["z", "a"], "star", True, 1976),
        (1, ["z", "a", "m"], "average", False, 1978),
        (1, ["z", "a", "m"], "average", True, 1977),
    ]
    assert collect_sorted_rows(cumulate_backfill(changes, spec, 1978)) == expected
    assert (
        collect_sorted_rows(cumulate_backfill(changes, spec, 1975, start=1975))
        == expected[:1]
    )
    assert collect_sorted_rows(cumulate_snapshot(changes, spec, 1976)) == expected[2:3]


def test_scd2_tracks_null_as_a_value_and_extends_versions_across_gaps(frame):
    snapshots = [
        (1, 1974, "good"),
        (1, 1975, None),
        (1, 1976, None),
        (1, 1977, "good"),
        (2, 1974, "a"),
        (2, 1976, "a"),
    ]
    assert collect_sorted_rows(
        build_scd2(frame("id int, year int, tier string", snapshots), TIER_HISTORY)
    ) == [
        (1, "good", 1974, 1974),
        (1, "good", 1977, 1977),
        (1, None, 1975, 1976),
        (2, "a", 1974, 1976),
    ]


def test_scd2_merge_extends_inserts_and_preserves_versions(frame):
    history = [(1, "a", 1, 1), (1, None, 2, 4), (2, "a", 3, 4), (3, "a", 4, 4)]
    history = frame("id int, tier string, start_year int, end_year int", history)
    snapshot = frame("id int, tier string", [(1, None), (2, "b"), (4, None)])
    merged = merge_scd2_snapshot(history, snapshot, TIER_HISTORY, 5)
    expected = [
        (1, "a", 1, 1),
        (1, None, 2, 5),
        (2, "a", 3, 4),
        (2, "b", 5, 5),
        (3, "a", 4, 4),
        (4, None, 5, 5),
    ]
    assert collect_sorted_rows(merged) == expected
    assert (
        collect_sorted_rows(merge_scd2_snapshot(merged, snapshot, TIER_HISTORY, 5))
        == expected
    )


def test_incremental_scd2_merge_matches_backfill_with_gaps_and_nulls(frame):
    spec = Scd2Spec(["id"], "year", tracked=["tier"], carried=["name"])
    rng = random.Random(4)
    rows = [
        (entity, year, *rng.choices(["a", "a", "b", None], k=2))
        for entity in range(300)
        for year in range(6)
    ]
    snapshots = frame(
        "id int, year int, tier string, name string", rng.sample(rows, 1100)
    )
    history = build_scd2(snapshots.limit(0), spec)
    for year in (0, 1, 2, 3, 3, 4, 5, 5):
        history = materialize(
            merge_scd2_snapshot(
                history, snapshots.filter(col("year") == year), spec, year
            )
        )
    assert collect_sorted_rows(history) == collect_sorted_rows(
        build_scd2(snapshots, spec)
    )


def test_as_of_join_includes_both_validity_bounds(frame):
    history = frame(
        "id int, tier string, start_year int, end_year int",
        [(1, "a", 2, 3), (1, "b", 4, 4)],
    )
    lookups = frame(
        "id int, year int", [(1, 1), (1, 2), (1, 3), (1, 4), (1, 5), (2, 3)]
    )
    assert [
        row[2]
        for row in collect_sorted_rows(
            join_as_of(lookups, history, TIER_HISTORY, col("year"))
        )
    ] == [None, "a", "a", "b", None, None]


def test_reconciliation_detects_gaps_overlaps_and_mismatches(frame):
    snapshots = frame(
        "id int, year int, tier string",
        [(1, 1, None), (1, 2, None), (1, 3, "a"), (1, 4, "a")],
    )
    history = [(1, None, 1, 2), (1, None, 2, 2), (1, "b", 4, 5)]
    history = frame("id int, tier string, start_year int, end_year int", history)
    assert collect_sorted_rows(
        reconcile_scd2(history, snapshots, TIER_HISTORY),
        "year",
        "uncovered",
        "overlapping",
        "contradicted",
    ) == [
        (1, 0, 0, 0),
        (2, 0, 1, 0),
        (3, 1, 0, 0),
        (4, 0, 0, 1),
        (5, 0, 0, 1),
    ]


def test_expand_scd2_reconstructs_snapshots(credits):
    expanded = expand_scd2(loads.actor_history(credits, 2022), HISTORY_SPEC)
    assert collect_sorted_rows(expanded) == collect_sorted_rows(
        loads.build_actor_states(credits, 2022), *expanded.columns
    )


def test_yearly_loads_are_idempotent_and_match_backfill(credits, warehouse):
    loads.seed_actors(credits, warehouse, 2018)
    loads.rebuild_history(credits, warehouse, 2018)
    for year in (2019, 2020, 2020, 2021):
        actors = loads.load_actor_year(credits, warehouse, year)
        history = loads.merge_history_year(actors.snapshot(year), warehouse, year)
    backfill = cumulate_backfill(
        loads.aggregate_actor_years(credits), SNAPSHOT_SPEC, 2021, start=2018
    )
    assert index_by_actor_and_year(actors.read()) == index_by_actor_and_year(backfill)
    assert actors.read().count() == backfill.count()
    assert collect_sorted_rows(history.read()) == collect_sorted_rows(
        loads.actor_history(credits, 2021), *ACTORS_HISTORY.columns
    )


def test_yearly_merge_does_not_rewrite_closed_versions(credits, warehouse, tmp_path):
    loads.rebuild_history(credits, warehouse, 2020)
    closed_partition = tmp_path / "warehouse" / ACTORS_HISTORY.name / "end_year=2019"
    files_before = list_data_files(closed_partition)
    loads.merge_history_year(
        loads.build_actor_states(credits, 2021).filter("current_year = 2021"),
        warehouse,
        2021,
    )
    assert files_before and list_data_files(closed_partition) == files_before


def test_out_of_sequence_year_raises_missing_snapshot_error(credits, warehouse):
    snapshot = loads.seed_actors(credits, warehouse, 2018).snapshot(2018)
    loads.rebuild_history(credits, warehouse, 2018)
    with pytest.raises(MissingSnapshot):
        loads.load_actor_year(credits, warehouse, 2020)
    with pytest.raises(MissingSnapshot):
        loads.restate_history(credits, warehouse, date(2021, 1, 1), 2020)
    for year in (2017, 2020):
        with pytest.raises(MissingSnapshot):
            loads.merge_history_year(snapshot, warehouse, year)


def test_backfill_overwrites_only_years_in_range(credits, warehouse):
    original_rows = index_by_actor_and_year(
        loads.backfill_actors(credits, warehouse, 2019, 2021).read()
    )
    actors = loads.backfill_actors(
        credits.filter("actorid = 'Ann'"), warehouse, 2020, 2020
    )
    expected = {
        (actor, year): row
        for (actor, year), row in original_rows.items()
        if year != 2020 or actor == "Ann"
    }
    assert index_by_actor_and_year(actors.read()) == expected


def test_backfill_clears_years_whose_credits_were_deleted(credits, warehouse):
    loads.backfill_actors(credits, warehouse, 2018, 2021)
    actors = loads.backfill_actors(credits.filter("year > 2019"), warehouse, 2019, 2021)
    assert set(collect_sorted_rows(actors.read(), "current_year")) == {
        (2018,),
        (2020,),
        (2021,),
    }
    loads.backfill_actors(credits.filter("year = 2020"), warehouse)
    assert set(collect_sorted_rows(actors.read(), "current_year")) == {(2020,)}


def test_restatement_rewrites_only_changed_partitions(frame, warehouse, tmp_path):
    early, late = date(2000, 1, 1), date(2021, 1, 1)
    rows = [
        ("a", "Ann", 2000, early),
        ("a", "Ann", 2010, early),
        ("b", "Bo", 2010, early),
        ("a", "Anne", 2010, late),
    ]
    credits = frame("actorid string, actor string, year int, listed_on date", rows)
    credits = credits.withColumns(
        {"film": lit("x"), "votes": lit(1), "rating": lit(5.0), "filmid": lit("x")}
    )
    history = loads.rebuild_history(
        credits.filter(col("listed_on") < late), warehouse, 2020
    )
    files_before = list_data_files(tmp_path / "warehouse" / ACTORS_HISTORY.name)
    assert loads.restate_history(credits, warehouse, late, 2020).isEmpty()
    assert {path.parent.name for path in files_before if path.exists()} == {
        "end_year=2000",
        "end_year=2009",
    }
    assert collect_sorted_rows(history.read()) == collect_sorted_rows(
        loads.actor_history(credits, 2020), *ACTORS_HISTORY.columns
    )


def test_restatement_is_idempotent_and_matches_full_rebuild(credits, warehouse):
    since = date(2021, 1, 1)
    history = loads.rebuild_history(
        credits.filter(col("listed_on") < since), warehouse, 2020
    )
    changes = collect_sorted_rows(
        loads.restate_history(credits, warehouse, since, 2020)
    )
    assert changes
    assert (
        collect_sorted_rows(loads.restate_history(credits, warehouse, since, 2020))
        == changes
    )
    assert collect_sorted_rows(history.read()) == collect_sorted_rows(
        loads.actor_history(credits, 2020), *ACTORS_HISTORY.columns
    )
