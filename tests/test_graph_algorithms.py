"""Tests that compare graph algorithms with brute-force results, above and below the large-group threshold."""

import random
from collections import Counter, defaultdict, deque
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, spark_partition_id

from grainhouse.operators.graph import links
from grainhouse.operators.graph.communities import label_communities
from grainhouse.operators.graph.components import connected_components
from grainhouse.operators.graph.neighbourhoods import MembershipGraph
from grainhouse.operators.graph.pairs import build_co_membership_edges
from grainhouse.operators.graph.strangers import rank_non_neighbours
from grainhouse.operators.graph.traversal import compute_hops_to_leader, pagerank
from grainhouse.operators.graph.triangles import count_triangles
from grainhouse.plans.graph.queries import teammate_hops, user_identity_components
from tests.building import read_source
from tests.comparing import measured, collect_sorted_rows

SCHEMA = "member bigint, `group` bigint"

# Nothing exceeds a threshold of 100, the two large groups and the hub exceed 7, and nearly everything exceeds 2.
GROUP_SIZE_THRESHOLDS = [100, 7, 2]


def generate_skewed_memberships(seed: int = 3) -> list[tuple[int, int]]:
    """Generate memberships with many small groups, two overlapping large groups, a hub and an isolated member."""
    rng = random.Random(seed)
    members = range(60)
    groups = [rng.sample(members, rng.randint(2, 4)) for _ in range(36)]
    groups += [
        range(16),
        range(12, 22),
        [99],
        *([40, other] for other in range(5, 60, 4)),
    ]
    return [
        (member, group_id) for group_id, group in enumerate(groups) for member in group
    ]


def compute_edge_weights(memberships) -> dict[int, Counter]:
    """Map each member to its neighbours, weighted by the number of shared groups."""
    groups = defaultdict(set)
    for member, group in memberships:
        if group is not None:
            groups[group].add(member)
    weights = {member: Counter() for member, _ in memberships}
    for group in groups.values():
        for member, neighbour in permutations(group, 2):
            weights[member][neighbour] += 1
    return weights


def compute_shortest_distances(start, weights) -> dict:
    distances, queue = {start: 0}, deque([start])
    while queue:
        member = queue.popleft()
        for neighbour in weights[member].keys() - distances.keys():
            distances[neighbour] = distances[member] + 1
            queue.append(neighbour)
    return distances


def compute_expected_hops(weights) -> list[tuple]:
    visited = {}
    for leader in sorted(weights, key=lambda member: (-len(weights[member]), member)):
        if leader not in visited:
            visited |= {
                member: (hops, leader)
                for member, hops in compute_shortest_distances(leader, weights).items()
            }
    return sorted(
        (member, *hops_and_leader) for member, hops_and_leader in visited.items()
    )


MEMBERSHIPS = generate_skewed_memberships()
EDGE_WEIGHTS = compute_edge_weights(MEMBERSHIPS)


@pytest.fixture(scope="module")
def memberships(frame):
    return frame(SCHEMA, MEMBERSHIPS)


@pytest.fixture(params=["broadcast", "partitioned"])
def either_layout(request, monkeypatch):
    """Run a test with both the broadcast (small graph) and partitioned (large graph) edge layouts."""
    if request.param == "partitioned":
        monkeypatch.setattr(links, "MAX_BROADCAST_LINKS", 0)


@pytest.mark.parametrize("block_size", GROUP_SIZE_THRESHOLDS)
def test_co_membership_edges_are_independent_of_block_size(memberships, block_size):
    expected = sorted(
        (src, dst, count)
        for src in EDGE_WEIGHTS
        for dst, count in EDGE_WEIGHTS[src].items()
        if src < dst
    )
    assert (
        collect_sorted_rows(
            build_co_membership_edges(memberships, block_size=block_size)
        )
        == expected
    )


@pytest.mark.parametrize("crowd_size", GROUP_SIZE_THRESHOLDS)
def test_count_triangles(memberships, crowd_size):
    expected = [
        (
            member,
            len(neighbours),
            sum(u in EDGE_WEIGHTS[v] for u, v in combinations(neighbours, 2)),
        )
        for member, neighbours in sorted(EDGE_WEIGHTS.items())
        if neighbours
    ]
    assert (
        collect_sorted_rows(
            count_triangles(memberships, crowd_size), "member", "degree", "triangles"
        )
        == expected
    )


@pytest.mark.parametrize("crowd_size", [*GROUP_SIZE_THRESHOLDS, 16])
def test_rank_non_neighbours(memberships, crowd_size):
    expected = []
    for member, neighbours in sorted(EDGE_WEIGHTS.items()):
        common_counts = Counter(
            candidate
            for neighbour in neighbours
            for candidate in EDGE_WEIGHTS[neighbour]
            if candidate != member and candidate not in neighbours
        )
        top_candidates = sorted(
            common_counts, key=lambda candidate: (-common_counts[candidate], candidate)
        )[:3]
        expected += [
            (member, rank, candidate, common_counts[candidate])
            for rank, candidate in enumerate(top_candidates, start=1)
        ]
    assert (
        collect_sorted_rows(
            rank_non_neighbours(memberships, 3, crowd_size),
            "member",
            "rank",
            "other",
            "shared",
        )
        == expected
    )


@pytest.mark.parametrize("crowd_size", GROUP_SIZE_THRESHOLDS)
@pytest.mark.parametrize("iterations", [1, 3])
def test_label_communities(memberships, crowd_size, iterations, either_layout):
    labels = {member: member for member in EDGE_WEIGHTS}
    for _ in range(iterations):
        votes = {member: Counter({labels[member]: 1}) for member in EDGE_WEIGHTS}
        for member, neighbours in EDGE_WEIGHTS.items():
            for neighbour, weight in neighbours.items():
                votes[member][labels[neighbour]] += weight
        labels = {
            member: max(sorted(vote_counts), key=vote_counts.get)
            for member, vote_counts in votes.items()
        }
    assert collect_sorted_rows(
        label_communities(memberships, iterations, crowd_size)
    ) == sorted(labels.items())


def test_large_group_is_not_expanded_into_pairwise_edges(spark):
    size = 30_000
    large_group = spark.range(size).selectExpr("id AS member", "0L AS `group`")
    graph = MembershipGraph(large_group)
    assert graph.links.count() == 0 and graph.crowds.reach.count() < size / 500
    assert collect_sorted_rows(
        count_triangles(large_group).drop("member").distinct()
    ) == [(size - 1, (size - 1) * (size - 2) // 2, 1.0)]


def test_overlapping_large_groups_materialize_few_rows(spark, frame):
    incidence = np.random.default_rng(5).random((1200, 12)) < 0.5
    incidence[:, 0] |= ~incidence.any(axis=1)
    memberships = frame(SCHEMA, np.argwhere(incidence).tolist())
    weights = incidence.astype(float) @ incidence.T * (1 - np.eye(1200))
    adjacency = np.sign(weights)
    common_counts = adjacency @ adjacency
    with measured(spark) as metrics:
        triangles = collect_sorted_rows(
            count_triangles(memberships), "member", "degree", "triangles"
        )
        labels = collect_sorted_rows(label_communities(memberships, iterations=1))
    assert triangles == list(
        zip(
            range(1200),
            adjacency.sum(axis=1),
            (common_counts * adjacency).sum(axis=1) / 2,
        )
    )
    assert labels == list(enumerate((weights + np.eye(1200)).argmax(axis=1)))
    assert metrics["wrote"] < 8 * incidence.sum()

    candidate_scores = common_counts * (1 - adjacency - np.eye(1200))
    top_candidates = np.argsort(-candidate_scores, axis=1, kind="stable")[:, 0]
    with measured(spark) as metrics:
        non_neighbours = collect_sorted_rows(
            rank_non_neighbours(memberships, 1), "member", "other", "shared"
        )
    assert non_neighbours == [
        (member, candidate, candidate_scores[member, candidate])
        for member, candidate in enumerate(top_candidates)
        if candidate_scores[member].any()
    ]
    assert (
        metrics["wrote"]
        < 8 * incidence.sum() + 3 * np.count_nonzero(candidate_scores)
        < adjacency.sum() / 5
    )


def test_pagerank_with_skewed_group_and_high_degree_member(frame, either_layout):
    memberships = [*MEMBERSHIPS, *((member, 1000) for member in range(100, 700))]
    memberships += [
        (member, group)
        for group in range(2000, 2900)
        for member in (0, 100 + group % 7)
    ]
    weights = {
        member: neighbours
        for member, neighbours in compute_edge_weights(memberships).items()
        if neighbours
    }
    weighted_degrees = {
        member: neighbours.total() for member, neighbours in weights.items()
    }
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(5):
        contributions = {
            member: sum(
                scores[neighbour] * weight / weighted_degrees[neighbour]
                for neighbour, weight in neighbours.items()
            )
            for member, neighbours in weights.items()
        }
        scores = {
            member: 0.15 / len(weights) + 0.85 * contribution
            for member, contribution in contributions.items()
        }
    assert dict(
        collect_sorted_rows(pagerank(frame(SCHEMA, memberships), 5))
    ) == pytest.approx(scores, rel=1e-9)


def test_skewed_source_key_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(links, "MAX_BROADCAST_LINKS", 0)
    edges = spark.range(9000).selectExpr(
        "if(id % 3 < 2, -1, id) AS source", "id AS target"
    )
    with links.sending_along(edges, "source") as send:
        messages = send(edges.select("source").distinct())
        partition_sizes = [
            count
            for _, count in collect_sorted_rows(
                messages.groupBy(spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 9000
    assert max(partition_sizes) < 4500


def test_hops_have_no_depth_limit(frame, either_layout):
    chain = [(member + step, member) for member in range(14) for step in (0, 1)]
    memberships = frame(SCHEMA, chain)
    actual = compute_hops_to_leader(
        memberships,
        MembershipGraph(memberships).degrees(),
        [desc("degree"), asc("member")],
    )
    assert collect_sorted_rows(
        actual, "member", "hops", "leader"
    ) == compute_expected_hops(compute_edge_weights(chain))


def test_connected_components_on_long_chain(frame):
    chain = [
        (member + step, member)
        for member in range(1500)
        if member != 1000
        for step in (0, 1)
    ]
    components = connected_components(frame(SCHEMA, [*chain, (-1, None), (-2, None)]))
    ranges = components.groupBy("component").agg(
        F.min("member"), F.max("member"), F.count("*")
    )
    assert collect_sorted_rows(ranges.drop("component")) == [
        (-2, -2, 1),
        (-1, -1, 1),
        (0, 1000, 1001),
        (1001, 1500, 500),
    ]


@pytest.fixture(params=["ordinary", "odd"])
def folder(request, data_dir, odd_sources):
    return odd_sources if request.param == "odd" else str(data_dir / "sf0.01")


def test_teammate_hops(spark, folder):
    detail_keys = [
        (row["player_id"], row["game_id"], row["team_id"])
        for row in read_source(folder, "game_details")
    ]
    weights = compute_edge_weights(
        [(key[0], key[1:]) for key in detail_keys if None not in key]
    )
    assert collect_sorted_rows(teammate_hops(spark, folder)) == compute_expected_hops(
        weights
    )


def test_user_identity_components(spark, folder):
    events = read_source(folder, "web_events")
    weights = compute_edge_weights(
        {
            (row["user_id"], row["device_id"])
            for row in events
            if row["user_id"] is not None
        }
    )
    components = {user: compute_shortest_distances(user, weights) for user in weights}
    expected = sorted(
        (user, min(component), len(component)) for user, component in components.items()
    )
    assert collect_sorted_rows(user_identity_components(spark, folder)) == expected
