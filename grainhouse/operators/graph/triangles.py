"""Triangle counts and clustering coefficients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, explode, expr

from grainhouse.operators.graph import bitmaps
from grainhouse.operators.graph.neighbourhoods import (
    LARGE_GROUP_SIZE,
    LargeGroupIndex,
    MembershipGraph,
)
from grainhouse.operators.joins import lookup_join, repartition_by_keys
from grainhouse.sources.scratch import materialize


def count_triangles(
    memberships: DataFrame, large_group_size: int = LARGE_GROUP_SIZE
) -> DataFrame:
    """Return the `degree`, `triangles` and `clustering` coefficient of each non-isolated `member`.

    Triangles of direct edges are enumerated. Those with an edge in a large group are only counted.
    """
    graph = MembershipGraph(materialize(memberships), large_group_size)
    direct_edges = materialize(graph.direct_links())
    closed_paths = _count_direct_triangle_paths(direct_edges)
    if graph.crowds is not None:
        closed_paths = closed_paths.union(
            _count_large_group_triangle_paths(graph.crowds, direct_edges)
        )
    triangles = closed_paths.groupBy("member").agg(
        expr("sum(paths) DIV 2 AS triangles")
    )
    return (
        graph.degrees(direct_edges)
        .filter("degree > 0")
        .join(triangles, "member", "left")
        .fillna(0, "triangles")
        .selectExpr(
            "*",
            "if(degree > 1, triangles / (degree * (degree - 1D) / 2), 0D) AS clustering",
        )
    )


def _count_direct_triangle_paths(direct_edges: DataFrame) -> DataFrame:
    """Return partial counts by `member` of closed `paths` of three direct edges, one per triangle and direction.

    Each edge is oriented towards its higher-degree endpoint. This finds each triangle once and limits
    a member to at most sqrt(edges) successors, with very few for a hub.
    """
    degrees = direct_edges.groupBy("member").count()
    with_degrees = lookup_join(direct_edges, degrees.toDF("member", "degree"), "member")
    with_degrees = lookup_join(
        with_degrees, degrees.toDF("other", "other_degree"), "other"
    )
    oriented_edges = with_degrees.filter(
        "degree < other_degree OR (degree = other_degree AND member < other)"
    )
    successors = materialize(
        oriented_edges.groupBy("member").agg(collect_list("other").alias("successors"))
    )
    return (
        repartition_by_keys(successors, ["member"])
        .withColumn("other", explode("successors"))
        .join(successors.toDF("other", "onward"), "other")
        .selectExpr(
            "member", "other", "explode(array_intersect(successors, onward)) AS third"
        )
        .selectExpr("explode(array(member, other, third)) AS member", "2L AS paths")
    )


def _count_large_group_triangle_paths(
    index: LargeGroupIndex, direct_edges: DataFrame
) -> DataFrame:
    """Return partial counts by `member` of closed three-edge `paths` with at least one edge in a large group."""
    clusters = index.circles.select("member", "circle")
    other_clusters = index.circles.selectExpr(
        "member AS other", "circle AS other_circle", "seat"
    )
    edges = materialize(
        lookup_join(
            lookup_join(direct_edges, clusters, "member", "left"),
            other_clusters,
            "other",
            "left",
        )
    )
    cluster_edges = edges.dropna().groupBy("circle", "other_circle").count()

    # Per member and direct neighbour's cluster, count the member's direct neighbours in that cluster's neighbourhood.
    edges_to_clusters = edges.filter("other_circle IS NOT NULL")
    member_cluster_pairs = edges_to_clusters.select("member", "other_circle").distinct()
    overlap_bitmaps = index.within_reach(
        lookup_join(
            member_cluster_pairs,
            bitmaps.from_positions(edges_to_clusters, "member"),
            "member",
        ),
        "other_circle",
    )
    overlap_counts = materialize(
        overlap_bitmaps.groupBy("member", "other_circle").agg(
            bitmaps.size().alias("ties")
        )
    )

    # The second vertex is a direct neighbour. The third is either in the member's large-group neighbourhood
    # and adjacent to the second, or another direct neighbour in the second's large-group neighbourhood.
    direct_neighbour_paths = (
        lookup_join(
            edges, index.overlaps(cluster_edges), ["circle", "other_circle"], "left"
        )
        .join(overlap_counts, ["member", "other_circle"], "left")
        .join(
            overlap_counts.toDF("other", "circle", "ties_back"),
            ["other", "circle"],
            "left",
        )
        .selectExpr(
            "member",
            "2 * (nvl(both, 0) + nvl(ties_back - 1, 0)) + nvl(ties - 1, 0) AS paths",
        )
    )
    return direct_neighbour_paths.union(
        lookup_join(
            clusters, _count_neighbourhood_edges(index, cluster_edges), "circle"
        ).select("member", "paths")
    )


def _count_neighbourhood_edges(
    index: LargeGroupIndex, cluster_edges: DataFrame
) -> DataFrame:
    """Count the `paths` per cluster (`circle`) that are closed by an edge between two of its large-group neighbours.

    Each pair of clusters sharing a large group is processed once, and third vertices are counted from their bitmaps.
    """
    adjacent_clusters = index.circles_in(index.reach, "other_circle").filter(
        "circle <= other_circle"
    )
    other_sizes = index.sizes.toDF("other_circle", "other_size")
    with_sizes = (
        index.overlaps(adjacent_clusters)
        .join(index.sizes, "circle")
        .join(other_sizes, "other_circle")
    )
    large_group_edges = with_sizes.selectExpr(
        """stack(2, circle, other_size * (both - 1), other_circle, if(circle = other_circle, 0, size * (both - 1)))
           AS (circle, paths)"""
    )
    common_neighbours = index.within_reach(
        index.reach_of(cluster_edges, "circle"), "other_circle"
    )
    direct_edges = index.circles_in(common_neighbours, "third").select("third", "count")
    incident_edge_correction = index.reach.groupBy("circle").agg(
        -2 * (bitmaps.size() - 1)
    )
    return (
        large_group_edges.union(direct_edges)
        .union(incident_edge_correction)
        .groupBy("circle")
        .agg(F.sum("paths").alias("paths"))
    )
