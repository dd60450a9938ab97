"""Iterative algorithms that pass messages over the bipartite graph of members and groups.

Each step costs one pass over the memberships regardless of group size, because member-to-member
edges are never enumerated.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from grainhouse.operators.graph.links import sending_along
from grainhouse.operators.joins import lookup_join
from grainhouse.operators.ordering import rank_within
from grainhouse.sources.scratch import IterationState, materialize

_CHECKPOINT_INTERVAL = 4

# Packs a leader's rank and the hop count into one integer, with the rank in the high bits.
_RANK_MULTIPLIER = 2**24


def pagerank(
    memberships: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank `score` of each non-isolated `member`, starting from uniform scores.

    An edge's weight is the number of groups its members share. From each of its groups, a member
    therefore receives the sum of all contributions minus its own.
    """
    # A pool sums the contributions to a group. Each member also has a private pool that subtracts its
    # own contributions, so every iteration reads the scores only once.
    memberships = materialize(memberships)
    group_sizes = memberships.groupBy("group").count().filter("count > 1")
    pool_memberships = memberships.join(
        materialize(
            group_sizes.selectExpr("*", "monotonically_increasing_id() AS pool")
        ),
        "group",
    )
    member_totals = pool_memberships.groupBy("member").agg(
        expr("sum(count - 1) AS weight"), F.count("*").alias("groups")
    )
    members = materialize(
        member_totals.selectExpr(
            "*", "-1 - monotonically_increasing_id() AS private_pool"
        )
    )
    group_edges = pool_memberships.join(members, "member").selectExpr(
        "member", "pool", "1 / weight AS share"
    )
    pool_edges = materialize(
        group_edges.union(
            members.selectExpr("member", "private_pool", "-groups / weight")
        )
    )

    uniform_score = 1 / max(members.count(), 1)
    scores = members.select("member", lit(uniform_score).alias("score"))
    pool_total = expr("sum(score * share) AS amount")
    updated_score = ((1 - damping) * uniform_score + damping * F.sum("amount")).alias(
        "score"
    )
    state = IterationState()
    with (
        sending_along(pool_edges, "member") as send_to_pools,
        sending_along(pool_edges.drop("share"), "pool") as send_to_members,
    ):
        for iteration in range(1, iterations + 1):
            pools = send_to_pools(scores).groupBy("pool").agg(pool_total)
            scores = send_to_members(pools).groupBy("member").agg(updated_score)
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = state.replace(scores)
    return scores


def compute_hops_to_leader(
    memberships: DataFrame, members: DataFrame, order_by: Sequence[Column]
) -> DataFrame:
    """Return each `member`, its `leader` (the first reachable of `members` by `order_by`) and the minimum `hops`.

    Each member starts as its own leader and propagates better routes until convergence, so one search
    with no depth limit finds both the connected components and the distances. Each iteration stores
    only its updates, which are periodically merged into the known routes.
    """
    ranks = rank_within(members, [], order_by).select("member", "rank")
    state = IterationState()
    min_route = F.min("route").alias("route")
    known_routes = frontier = state.replace(
        ranks.selectExpr("member", f"rank * {_RANK_MULTIPLIER} AS route")
    )
    with (
        sending_along(memberships, "member") as send_to_groups,
        sending_along(memberships, "group") as send_to_members,
    ):
        for hop in count(1):
            group_routes = send_to_groups(frontier).groupBy("group").agg(min_route)
            candidate_routes = send_to_members(group_routes).selectExpr(
                "member", "route + 1 AS route", "NULL AS known"
            )
            merged = candidate_routes.union(
                known_routes.select("member", "route", "route")
            ).groupBy("member")
            merged = merged.agg(min_route, expr("min(route) < min(known) AS improved"))
            if hop % _CHECKPOINT_INTERVAL:
                frontier = state.extend(merged.filter("improved"))
                known_routes = known_routes.select("member", "route").union(
                    frontier.drop("improved")
                )
            else:
                known_routes = state.replace(merged)
                frontier = known_routes.filter("improved")
            if frontier.isEmpty():
                break
    best_routes = known_routes.groupBy("member").agg(min_route)
    decoded_routes = best_routes.selectExpr(
        "member",
        f"route DIV {_RANK_MULTIPLIER} AS rank",
        f"int(route % {_RANK_MULTIPLIER}) AS hops",
    )
    return lookup_join(decoded_routes, ranks.toDF("leader", "rank"), "rank").select(
        "member", "leader", "hops"
    )
