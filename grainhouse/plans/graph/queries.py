"""End-to-end graph loads in a temporary warehouse, and graph analytics queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr

from grainhouse.operators.constraints import drop_null_rows
from grainhouse.operators.graph.communities import label_communities
from grainhouse.operators.graph.components import connected_components
from grainhouse.operators.graph.neighbourhoods import MembershipGraph
from grainhouse.operators.graph.pairs import build_co_membership_edges
from grainhouse.operators.graph.properties import (
    find_missing_vertices,
    parse_properties,
)
from grainhouse.operators.graph.strangers import rank_non_neighbours
from grainhouse.operators.graph.traversal import compute_hops_to_leader, pagerank
from grainhouse.operators.graph.triangles import count_triangles
from grainhouse.operators.joins import lookup_join
from grainhouse.plans.games.loads import read_deduped_game_details
from grainhouse.plans.graph.loads import load_edges, load_vertices
from grainhouse.plans.graph.merging import merge_games, split_by_season
from grainhouse.plans.graph.tables import VERTEX_TYPES
from grainhouse.sources.raw import Sources
from grainhouse.sources.scratch import materialize
from grainhouse.sources.tables import Warehouse


def graph_game_vertices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and return one vertex per game, with its score and winner."""
    return _load_and_read_vertices(spark, sf_dir, "game")


def graph_player_vertices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and return one vertex per player, with career totals and teams."""
    return _load_and_read_vertices(spark, sf_dir, "player")


def graph_team_vertices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and return one vertex per team."""
    return _load_and_read_vertices(spark, sf_dir, "team")


def graph_vertex_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all vertices and count them by type."""
    return (
        _load_and_read_vertices(spark, sf_dir, *VERTEX_TYPES)
        .groupBy("type")
        .agg(F.count("*").alias("vertex_count"))
    )


def graph_plays_in_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and return the edges from players to their games."""
    return _load_and_read_edges(spark, sf_dir, "plays_in")


def graph_plays_on_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and return the edges from players to their teams."""
    return _load_and_read_edges(spark, sf_dir, "plays_on")


def graph_shares_team_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and return the edges between teammates."""
    return _load_and_read_edges(spark, sf_dir, "shares_team")


def graph_plays_against_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and return the edges between opponents."""
    return _load_and_read_edges(spark, sf_dir, "plays_against")


def graph_season_merge(
    spark: SparkSession, sf_dir: str, season: int = 2022, output_dir: str | None = None
) -> DataFrame:
    """Load the graph without `season`, merge that season into it, and return the upserted vertices and edges."""
    (baseline, batch), warehouse = split_by_season(
        Sources(spark, sf_dir), season
    ), Warehouse.at(spark, output_dir)
    load_vertices(baseline, warehouse)
    load_edges(baseline, warehouse)
    return merge_games(batch, warehouse)


def graph_player_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each player's games, wins and highest score from the stored graph's JSON properties."""
    sources = Sources(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    vertices = load_vertices(sources, warehouse, ["player", "game"])
    edges = load_edges(sources, warehouse, ["plays_in"])

    players = parse_properties(vertices.snapshot("player"), "player_name string")
    games = parse_properties(vertices.snapshot("game"), "winning_team bigint")
    player_stats = (
        parse_properties(edges.snapshot("plays_in"), "pts int, team_id bigint")
        .join(games, expr("object_identifier = identifier"), "left")
        .groupBy(col("subject_identifier").alias("identifier"))
        .agg(
            expr("count(*) AS games"),
            expr("count_if(team_id = winning_team) AS wins"),
            expr("max(pts) AS max_pts"),
        )
    )
    return players.select("identifier", "player_name").join(player_stats, "identifier")


def graph_dangling_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the graph and return the games and teams that are referenced by edges but have no vertex."""
    sources = Sources(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    edges = load_edges(sources, warehouse, ["plays_in", "plays_on"])
    return find_missing_vertices(edges.read(), load_vertices(sources, warehouse).read())


def graph_teammate_triangles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each player's degree, triangle count and clustering coefficient in the teammate graph."""
    return count_triangles(_read_roster_memberships(spark, sf_dir)).withColumnRenamed(
        "member", "player_id"
    )


def graph_mutual_teammates(
    spark: SparkSession, sf_dir: str, count: int = 3
) -> DataFrame:
    """Return each player's top `count` non-teammates, ranked by number of mutual teammates."""
    return rank_non_neighbours(
        _read_roster_memberships(spark, sf_dir), count
    ).selectExpr(
        "member AS player_id",
        "rank",
        "other AS candidate_id",
        "shared AS mutual_teammates",
    )


def player_pagerank(
    spark: SparkSession, sf_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute each player's PageRank over teammate and opponent edges, weighted by shared games."""
    appearances = _to_memberships(
        Sources(spark, sf_dir).read("game_details"), "player_id", "game_id"
    )
    return pagerank(appearances, iterations).withColumnRenamed("member", "player_id")


def teammate_hops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each player's hop count from the highest-degree player in their component of the teammate graph."""
    rosters = materialize(_read_roster_memberships(spark, sf_dir))
    hops = compute_hops_to_leader(
        rosters, MembershipGraph(rosters).degrees(), [desc("degree"), asc("member")]
    )
    return hops.selectExpr("member AS player_id", "hops", "leader AS source_id")


def actor_costar_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one edge per pair of co-stars, with the number of films they share."""
    return build_co_membership_edges(_read_cast_memberships(spark, sf_dir)).toDF(
        "subject_identifier", "object_identifier", "num_films"
    )


def costar_communities(
    spark: SparkSession, sf_dir: str, iterations: int = 10
) -> DataFrame:
    """Detect co-star communities by label propagation, identifying each by an actor id."""
    labels = label_communities(_read_cast_memberships(spark, sf_dir), iterations)
    return lookup_join(labels, labels.groupBy("label").count(), "label").selectExpr(
        "member AS actorid", "label AS community", "count AS community_size"
    )


def user_identity_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of users linked by shared devices, identifying each by its smallest user id."""
    events = drop_null_rows(Sources(spark, sf_dir).read("web_events"), ["user_id"])
    user_devices = materialize(
        events.selectExpr("user_id AS member", "device_id AS `group`").distinct()
    )
    users = materialize(connected_components(user_devices))
    components = users.groupBy("component").agg(
        F.min("member").alias("component_id"), F.count("*").alias("component_size")
    )
    return lookup_join(users, components, "component").selectExpr(
        "member AS user_id", "component_id", "component_size"
    )


def _load_and_read_vertices(spark: SparkSession, sf_dir: str, *types: str) -> DataFrame:
    return load_vertices(
        Sources(spark, sf_dir), Warehouse.temporary(spark), types
    ).read()


def _load_and_read_edges(spark: SparkSession, sf_dir: str, *types: str) -> DataFrame:
    return load_edges(Sources(spark, sf_dir), Warehouse.temporary(spark), types).read()


def _to_memberships(df: DataFrame, member_column: str, group_column: str) -> DataFrame:
    return (
        drop_null_rows(df, [member_column, group_column])
        .select(member_column, group_column)
        .toDF("member", "group")
        .distinct()
    )


def _read_cast_memberships(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _to_memberships(
        Sources(spark, sf_dir).read("actor_films"), "actorid", "filmid"
    )


def _read_roster_memberships(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_deduped_game_details(Sources(spark, sf_dir)).selectExpr(
        "player_id AS member", "struct(game_id, team_id) AS `group`"
    )
