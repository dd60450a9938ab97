"""Jobs that load the property graph's vertices and edges."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    sort_array,
    struct,
)

from grainhouse.operators.constraints import drop_null_rows
from grainhouse.operators.dedup import dedupe
from grainhouse.operators.graph.pairs import build_co_membership_edges
from grainhouse.operators.graph.properties import to_edges, to_vertices
from grainhouse.operators.joins import union_all
from grainhouse.plans.games.loads import read_deduped_games, read_deduped_game_details
from grainhouse.plans.games.tables import GAME_DETAILS_KEY
from grainhouse.plans.graph.tables import EDGE_TYPES, EDGES, VERTEX_TYPES, VERTICES
from grainhouse.sources.raw import Sources
from grainhouse.sources.tables import Table, Warehouse


def game_vertices(sources: Sources) -> DataFrame:
    """Build one vertex per game, with its score. The winner is the visiting team unless `home_team_wins` is 1."""
    winner = expr("if(home_team_wins = 1, home_team_id, visitor_team_id)")
    properties = {
        "pts_home": "pts_home",
        "pts_away": "pts_away",
        "winning_team": winner,
    }
    return to_vertices(read_deduped_games(sources), "game_id", "game", properties)


def player_vertices(sources: Sources) -> DataFrame:
    """Build one vertex per player, with totals over all raw rows and sorted team IDs (nulls last)."""
    player_team_totals = (
        drop_null_rows(sources.read("game_details"), ["player_id"])
        .groupBy("player_id", "team_id")
        .agg(
            F.max("player_name").alias("name"),
            count("*").alias("lines"),
            F.sum("pts").alias("points"),
        )
    )
    players = player_team_totals.groupBy("player_id").agg(
        F.max("name").alias("player_name"),
        F.sum("lines").alias("number_of_games"),
        F.sum("points").alias("total_points"),
        # collect_list drops nulls, so wrap team_id in a struct to preserve them.
        array_sort(collect_list(struct("team_id")).team_id).alias("teams"),
    )
    return to_vertices(
        players, "player_id", "player", {name: name for name in players.columns[1:]}
    )


def team_vertices(sources: Sources) -> DataFrame:
    """Build one vertex per team."""
    teams = dedupe(drop_null_rows(sources.read("teams"), ["team_id"]), ["team_id"])
    properties = {name: name for name in ("abbreviation", "nickname", "city", "arena")}
    return to_vertices(
        teams, "team_id", "team", {**properties, "year_founded": "yearfounded"}
    )


def plays_in_edges(sources: Sources) -> DataFrame:
    """Build one edge from each player to each of their games, with properties from the deduplicated detail row."""
    key = ["game_id", "player_id"]
    properties = {
        name: name for name in ("start_position", "pts", "team_id", "team_abbreviation")
    }
    # Cast the IDs to their stored string type first, so key validation on write reuses the dedupe shuffle.
    string_keys = {column: col(column).cast("string") for column in key}
    details = dedupe(
        drop_null_rows(sources.read("game_details"), key).withColumns(string_keys),
        key,
        keep=list(properties),
    )
    return to_edges(
        details, ("player_id", "player"), "plays_in", ("game_id", "game"), properties
    )


def plays_on_edges(sources: Sources) -> DataFrame:
    """Build one edge from each player to each of their teams, with the number of games."""
    game_counts = (
        read_deduped_game_details(sources).groupBy("player_id", "team_id").count()
    )
    return to_edges(
        game_counts,
        ("player_id", "player"),
        "plays_on",
        ("team_id", "team"),
        {"num_games": "count"},
    )


def shares_team_edges(sources: Sources) -> DataFrame:
    """Build one edge per pair of teammates, with the number of games on the same team."""

    def is_first_common_team(left: Column, right: Column) -> Column:
        """Match only the lowest shared team ID, so a pair listed under both teams counts once per game."""
        return (left.position == 0) | (
            array_min(array_intersect(left.teams, right.teams)) == left.team_id
        )

    rosters = _read_appearances(sources).selectExpr(
        "*", "posexplode(teams) AS (position, team_id)"
    )
    memberships = rosters.withColumn("group", struct("group", "team_id"))
    return _to_player_edges(
        build_co_membership_edges(memberships, is_first_common_team), "shares_team"
    )


def plays_against_edges(sources: Sources) -> DataFrame:
    """Build one edge per pair of opponents, with the number of games on opposing teams."""

    def are_opponents(left: Column, right: Column) -> Column:
        """Match players on different teams. A player listed under multiple teams matches every other player."""
        return coalesce(left.side != right.side, lit(True))

    memberships = _read_appearances(sources).selectExpr(
        "`group`", "member", "if(size(teams) = 1, teams[0], NULL) AS side"
    )
    return _to_player_edges(
        build_co_membership_edges(memberships, are_opponents), "plays_against"
    )


def _read_appearances(sources: Sources) -> DataFrame:
    """Return one row per game (`group`) and player (`member`), with the player's sorted `teams` in that game."""
    details = drop_null_rows(sources.read("game_details"), GAME_DETAILS_KEY)
    appearances = details.groupBy(
        col("game_id").alias("group"), col("player_id").alias("member")
    )
    return appearances.agg(sort_array(collect_set("team_id")).alias("teams"))


def _to_player_edges(pairs: DataFrame, edge_type: str) -> DataFrame:
    return to_edges(
        pairs, ("low", "player"), edge_type, ("high", "player"), {"num_games": "shared"}
    )


_BUILDERS: Mapping[str, Callable[[Sources], DataFrame]] = {
    "player": player_vertices,
    "team": team_vertices,
    "game": game_vertices,
    "plays_against": plays_against_edges,
    "shares_team": shares_team_edges,
    "plays_in": plays_in_edges,
    "plays_on": plays_on_edges,
}


def build_graph_elements(sources: Sources, types: Sequence[str]) -> DataFrame:
    """Build and union either the vertices or the edges of the given `types`."""
    return union_all(_BUILDERS[element_type](sources) for element_type in types)


def load_vertices(
    sources: Sources, warehouse: Warehouse, types: Sequence[str] = VERTEX_TYPES
) -> Table:
    """Overwrite the vertex partitions for `types`, leaving other partitions unchanged."""
    return _load_graph_elements(sources, warehouse.table(VERTICES), types)


def load_edges(
    sources: Sources, warehouse: Warehouse, types: Sequence[str] = EDGE_TYPES
) -> Table:
    """Overwrite the edge partitions for `types`, leaving other partitions unchanged."""
    return _load_graph_elements(sources, warehouse.table(EDGES), types)


def _load_graph_elements(sources: Sources, table: Table, types: Sequence[str]) -> Table:
    table.overwrite_partitions(build_graph_elements(sources, types), types)
    return table
