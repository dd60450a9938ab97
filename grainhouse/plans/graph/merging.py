"""Incrementally merge new games into the stored property graph without reprocessing earlier games."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_sort,
    array_union,
    coalesce,
    col,
    from_json,
    greatest,
    isnull,
    when,
)

from grainhouse.functions.text import to_json_object
from grainhouse.operators.joins import lookup_join
from grainhouse.plans.graph.loads import build_graph_elements
from grainhouse.plans.graph.tables import EDGES, VERTICES
from grainhouse.sources.raw import Sources
from grainhouse.sources.scratch import materialize
from grainhouse.sources.tables import Table, Warehouse

_CAREER_SCHEMA = "player_name string, number_of_games bigint, total_points bigint, teams array<bigint>"


def split_by_season(sources: Sources, season: int) -> tuple[Sources, Sources]:
    """Split the sources into (other games, games in `season`). A game is in `season` if any of its rows is."""
    games = (
        sources.read("games")
        .filter(col("season") == season)
        .select("game_id")
        .distinct()
    )
    return _filter_sources_by_games(
        sources, games, "left_anti"
    ), _filter_sources_by_games(sources, games, "left_semi")


def merge_games(batch: Sources, warehouse: Warehouse) -> DataFrame:
    """Merge complete games, with all their detail rows, into the stored graph and return the upserted rows.

    Each table is updated in a single write that skips games it already contains. The merge is therefore
    idempotent, and rerunning it completes a merge that was interrupted between the two tables.
    """
    vertices = warehouse.table(VERTICES)
    edges = warehouse.table(EDGES)

    def filter_new_games(stored: DataFrame, id_column: str) -> Sources:
        existing_ids = stored.selectExpr(
            f"try_cast({id_column} AS bigint) AS game_id"
        ).distinct()
        return _filter_sources_by_games(batch, existing_ids, "left_anti")

    new = filter_new_games(edges.snapshot("plays_in"), "object_identifier")
    aggregated_edges = build_graph_elements(
        new, ["plays_on", "shares_team", "plays_against"]
    )
    changed_edges = _merge_into_table(
        edges,
        build_graph_elements(new, ["plays_in"]),
        "plays_in",
        aggregated_edges,
        _merge_game_counts(),
    )
    new = filter_new_games(vertices.snapshot("game"), "identifier")
    changed_vertices = _merge_into_table(
        vertices,
        build_graph_elements(new, ["game"]),
        "game",
        build_graph_elements(new, ["player"]),
        _merge_career_totals(),
    )
    return changed_edges.selectExpr(
        "edge_type AS type",
        "subject_identifier",
        "object_identifier",
        "properties",
        "outcome",
    ).union(
        changed_vertices.selectExpr(
            "type", "identifier", "NULL", "properties", "outcome"
        )
    )


def _filter_sources_by_games(sources: Sources, games: DataFrame, how: str) -> Sources:
    filtered = {
        name: lookup_join(sources.read(name), games, "game_id", how)
        for name in ("games", "game_details")
    }
    return sources.replacing(**filtered)


def _merge_into_table(
    table: Table,
    per_game: DataFrame,
    per_game_type: str,
    totals: DataFrame,
    merged_properties: Column,
) -> DataFrame:
    """Insert the `per_game` rows, add `totals` to the stored aggregates, and return the upserted rows."""
    aggregate_types = set(table.periods()) - {per_game_type}
    stored = table.read(aggregate_types).withColumnRenamed("properties", "stored")
    is_new = isnull("stored")
    changes = materialize(
        totals.join(stored, list(table.spec.key), "left")
        .unionByName(per_game, allowMissingColumns=True)
        .withColumn(
            "properties", when(is_new, col("properties")).otherwise(merged_properties)
        )
        .select(
            *table.spec.columns,
            when(is_new, "inserted").otherwise("updated").alias("outcome"),
        )
    )
    table.upsert(changes, only_new=[per_game_type])
    return changes


def _merge_game_counts() -> Column:
    old, new = (
        from_json(column, "num_games bigint") for column in ("stored", "properties")
    )
    return to_json_object({"num_games": old.num_games + new.num_games})


def _merge_career_totals() -> Column:
    old, new = (
        from_json(column, _CAREER_SCHEMA) for column in ("stored", "properties")
    )
    return to_json_object(
        {
            "player_name": greatest(old.player_name, new.player_name),
            "number_of_games": old.number_of_games + new.number_of_games,
            "total_points": coalesce(
                old.total_points + new.total_points, old.total_points, new.total_points
            ),
            "teams": array_sort(array_union(old.teams, new.teams)),
        }
    )
