"""Tests for loading the game fact table and the property graph into a warehouse."""

from datetime import date

import pytest

from grainhouse import Sources, Table
from grainhouse.plans.games.loads import load_game_facts
from grainhouse.plans.games.tables import FCT_GAME_DETAILS_REJECTS
from grainhouse.plans.graph.loads import build_graph_elements, load_edges, load_vertices
from grainhouse.plans.graph.merging import merge_games, split_by_season
from grainhouse.plans.graph.tables import EDGE_TYPES, EDGES, VERTEX_TYPES, VERTICES
from tests.building import write_sources
from tests.comparing import list_data_files, collect_sorted_rows

DAY = date(2022, 1, 1)

GAMES = [
    {
        "game_id": 1,
        "game_date_est": date(2022, 1, 9),
        "home_team_id": 10,
        "visitor_team_id": 20,
        "home_team_wins": 1,
    },
    {"game_id": 1, "game_date_est": DAY, "home_team_id": 10, "visitor_team_id": 20},
    {
        "game_id": 2,
        "game_date_est": DAY,
        "home_team_id": 20,
        "visitor_team_id": 10,
        "home_team_wins": 1,
    },
]


def make_game_detail_row(game_id, team_id, player_id, **extra_fields):
    return {
        "game_id": game_id,
        "team_id": team_id,
        "player_id": player_id,
        **extra_fields,
    }


def test_fact_load_is_idempotent_and_quarantines_invalid_rows_with_reasons(
    spark, warehouse, tmp_path
):
    game_details = [
        make_game_detail_row(1, 10, 7, min="12:30", pts=7),
        make_game_detail_row(1, 10, 7, min="12:30"),
        make_game_detail_row(1, 20, 8, comment="DND - injury"),
        make_game_detail_row(1, 10, 9),
        make_game_detail_row(2, 10, 9),
        make_game_detail_row(1, None, 5),
        make_game_detail_row(3, 10, 7),
    ]
    sources = Sources(
        spark, write_sources(tmp_path, games=GAMES, game_details=game_details)
    )
    columns = [
        "dim_player_id",
        "dim_game_date",
        "dim_is_playing_at_home",
        "dim_did_not_dress",
        "m_minutes",
        "m_pts",
    ]
    for _ in range(2):
        facts = load_game_facts(sources, warehouse).read()
        assert collect_sorted_rows(facts, *columns) == [
            (7, DAY, True, False, 12.5, 7),
            (8, DAY, False, True, None, None),
        ]
        assert collect_sorted_rows(
            warehouse.read(FCT_GAME_DETAILS_REJECTS), "game_id", "player_id", "reason"
        ) == [
            (1, 5, "null_key"),
            (1, 9, "duplicate_key"),
            (2, 9, "duplicate_key"),
        ]


def test_loading_one_vertex_type_preserves_other_types(spark, warehouse, tmp_path):
    game_details = [
        make_game_detail_row(1, 20, 1, pts=10),
        make_game_detail_row(1, 20, 1, pts=10),
        make_game_detail_row(2, None, 1),
        make_game_detail_row(2, 3, 1),
    ]
    sources = Sources(
        spark,
        write_sources(
            tmp_path, games=GAMES[:2], game_details=game_details, teams=[{"team_id": 1}]
        ),
    )
    for vertex_type in ("game", "player", "team", "game"):
        vertices = load_vertices(sources, warehouse, [vertex_type])
    assert collect_sorted_rows(vertices.read()) == [
        ("1", "game", '{"pts_home":null,"pts_away":null,"winning_team":20}'),
        (
            "1",
            "player",
            '{"player_name":null,"number_of_games":4,"total_points":20,"teams":[3,20,null]}',
        ),
        (
            "1",
            "team",
            '{"abbreviation":null,"nickname":null,"city":null,"arena":null,"year_founded":null}',
        ),
    ]


def test_edges_count_game_once_for_players_listed_on_both_teams(
    spark, warehouse, tmp_path
):
    game_details = [
        make_game_detail_row(1, team, player)
        for team in (10, 20)
        for player in (9, 100)
    ]
    sources = Sources(spark, write_sources(tmp_path, game_details=game_details))
    for edge_type in ("shares_team", "plays_against", "shares_team"):
        edges = load_edges(sources, warehouse, [edge_type])
    assert collect_sorted_rows(
        edges.read(),
        "subject_identifier",
        "object_identifier",
        "edge_type",
        "properties",
    ) == [
        ("9", "100", "plays_against", '{"num_games":1}'),
        ("9", "100", "shares_team", '{"num_games":1}'),
    ]


def test_graph_merge_retried_after_failure_matches_full_rebuild(
    spark, odd_sources, warehouse, tmp_path, monkeypatch
):
    sources = Sources(spark, odd_sources)
    original_upsert = Table.upsert
    prior_seasons, new_season = split_by_season(sources, 2022)
    load_vertices(prior_seasons, warehouse)
    load_edges(prior_seasons, warehouse)
    files_before = list_data_files(
        tmp_path / "warehouse" / "edges" / "edge_type=plays_in"
    )

    def upsert_then_fail(table, *args, **kwargs):
        original_upsert(table, *args, **kwargs)
        raise OSError("lost")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(Table, "upsert", upsert_then_fail)
        merge_games(new_season, warehouse)
    assert not merge_games(new_season, warehouse).isEmpty()
    assert merge_games(new_season, warehouse).isEmpty()
    assert collect_sorted_rows(warehouse.read(EDGES)) == collect_sorted_rows(
        build_graph_elements(sources, EDGE_TYPES)
    )
    assert collect_sorted_rows(warehouse.read(VERTICES)) == collect_sorted_rows(
        build_graph_elements(sources, VERTEX_TYPES)
    )
    assert files_before and all(path.exists() for path in files_before)
