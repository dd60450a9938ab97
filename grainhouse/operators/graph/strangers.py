"""Two-hop recommendations: rank each member's non-neighbours by their number of common neighbours.

Common neighbours found through large groups are counted with *candidate groups* of weighted sources
and targets. Each group adds the product of the two weights to the count of every source-target pair.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, row_number

from grainhouse.operators.graph import bitmaps
from grainhouse.operators.graph.neighbourhoods import (
    LARGE_GROUP_SIZE,
    LargeGroupIndex,
    MembershipGraph,
    fingerprint,
    salted_join,
    split_large_groups,
    sum_shared,
)
from grainhouse.operators.joins import lookup_join, union_all
from grainhouse.operators.ordering import rank_within
from grainhouse.sources.scratch import materialize

# Large enough to outweigh any common-neighbour count, which excludes existing neighbours.
_NEIGHBOUR_PENALTY = -(2**48)


def rank_non_neighbours(
    memberships: DataFrame, top_n: int, large_group_size: int = LARGE_GROUP_SIZE
) -> DataFrame:
    """Return the `top_n` non-neighbours (`other`) per `member`, with a `rank` by common neighbours (`shared`).

    Ties go to the lower member ID. Each member's direct neighbours are treated as a group, so common
    neighbours become common groups and a high-degree hub is handled like any other large group.
    """
    graph = MembershipGraph(materialize(memberships), large_group_size)
    direct_edges = materialize(graph.direct_links())
    candidates, hub_neighbours = split_large_groups(
        direct_edges.withColumnRenamed("other", "group"), large_group_size
    )
    sources, targets = [], []
    if graph.crowds is not None:
        candidates = graph.crowds.apart(candidates)
        sources, targets = _build_cluster_candidate_groups(
            graph.crowds, direct_edges, hub_neighbours
        )
    if hub_neighbours is not None:
        hub_neighbours = hub_neighbours.selectExpr(
            "member", "concat('hub ', `group`) AS `group`", "1L AS weight"
        )
        sources = [*sources, hub_neighbours]
        targets = [*targets, hub_neighbours]
    if sources:
        sides = materialize(union_all(sources)), materialize(union_all(targets))
        candidates = _merge_candidate_groups(candidates, *sides, direct_edges, top_n)
    non_neighbours = candidates.join(direct_edges, ["member", "other"], "left_anti")
    rank_window = Window.partitionBy("member").orderBy(desc("shared"), "other")
    return non_neighbours.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= top_n
    )


def _build_cluster_candidate_groups(
    index: LargeGroupIndex, direct_edges: DataFrame, hub_neighbours: DataFrame | None
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Build candidate groups that pair each cluster (`circle`) with members outside its neighbourhood.

    A pair's common neighbours are the members of that neighbourhood that are also in the outside
    member's large-group neighbourhood or have a direct edge to that member.
    """

    def build_side(df: DataFrame, role: str, weight: int | str) -> DataFrame:
        return df.selectExpr(
            "member",
            f"concat('{role} ', circle) AS `group`",
            f"bigint({weight}) AS weight",
        )

    clusters = index.circles.select("member", "circle")
    two_hop_bitmaps = index.through_groups(
        bitmaps.union(index.reach_of(index.groups, "circle"), "group")
    )
    two_hop_pairs = index.circles_in(
        bitmaps.subtract(two_hop_bitmaps, index.reach, "circle"), "other_circle"
    )
    member_overlaps = lookup_join(
        index.overlaps(two_hop_pairs),
        clusters.toDF("member", "other_circle"),
        "other_circle",
    )

    edge_counts = (
        lookup_join(direct_edges, clusters.toDF("other", "via"), "other")
        .groupBy("member", "via")
        .count()
    )
    neighbour_bitmaps = index.reach_of(
        lookup_join(edge_counts, clusters, "member", "left"), "via"
    )
    reachable_clusters = index.circles_in(
        bitmaps.subtract(neighbour_bitmaps, index.reach, "circle").drop("circle"),
        "circle",
    )
    external_members = materialize(
        reachable_clusters.groupBy("member", "circle").agg(F.sum("count").alias("ties"))
    )

    sources = [
        build_side(clusters, "from", 1),
        build_side(external_members, "into", "ties"),
    ]
    targets = [
        build_side(member_overlaps, "from", "both"),
        build_side(external_members, "from", "ties"),
        build_side(clusters, "into", 1),
    ]
    if hub_neighbours is not None:
        # Exclude pairs of hub neighbours that are already adjacent through a large group.
        indexed_members = index.circles.join(hub_neighbours, "member", "left_semi")
        neighbourhoods = index.reach_of(
            indexed_members.select("circle").distinct(), "circle"
        )
        adjacent_positions = bitmaps.to_positions(
            bitmaps.intersect(neighbourhoods, bitmaps.from_positions(indexed_members))
        )
        targets.append(
            build_side(
                lookup_join(adjacent_positions, indexed_members.drop("circle"), "seat"),
                "from",
                _NEIGHBOUR_PENALTY,
            )
        )
    return sources, targets


def _merge_candidate_groups(
    candidates: DataFrame,
    sources: DataFrame,
    targets: DataFrame,
    direct_edges: DataFrame,
    top_n: int,
) -> DataFrame:
    """Add candidate-group counts to `candidates`, including new pairs that could rank in the `top_n`.

    Sources with the same fingerprint (`kind`) have identical target scores. Enough of the top targets
    are selected to leave `top_n` after excluding the member itself and all of its direct neighbours.
    """
    fingerprints = materialize(
        sources.groupBy("member").agg(fingerprint("group", "weight").alias("kind"))
    )
    source_weights = (
        sources.join(fingerprints, "member")
        .selectExpr("kind", "`group`", "weight AS attention")
        .distinct()
    )
    weighted_pairs = salted_join(source_weights, targets, "member").selectExpr(
        "kind", "member AS other", "attention * weight AS shared"
    )
    target_scores = materialize(
        sum_shared(weighted_pairs, "kind", "other").filter("shared > 0")
    )

    ranked_targets = rank_within(
        target_scores, ["kind"], [desc("shared"), asc("other")]
    )
    required_ranks = fingerprints.join(
        direct_edges.groupBy("member").count(), "member", "left"
    )
    required_ranks = required_ranks.selectExpr(
        "member", "kind", f"explode(sequence(1L, nvl(count, 0) + {top_n + 1})) AS rank"
    )
    top_targets = lookup_join(required_ranks, ranked_targets, ["kind", "rank"]).filter(
        "member != other"
    )
    candidates = sum_shared(
        candidates.union(top_targets.selectExpr("member", "other", "0")),
        "member",
        "other",
    )
    with_fingerprints = lookup_join(candidates, fingerprints, "member", "left")
    with_scores = lookup_join(
        with_fingerprints,
        target_scores.withColumnRenamed("shared", "heard"),
        ["kind", "other"],
        "left",
    )
    return with_scores.selectExpr("member", "other", "shared + nvl(heard, 0) AS shared")
