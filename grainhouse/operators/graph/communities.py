"""Community detection by synchronous label propagation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, expr, row_number

from grainhouse.operators.graph.links import sending_along
from grainhouse.operators.graph.neighbourhoods import (
    LARGE_GROUP_SIZE,
    LargeGroupIndex,
    MembershipGraph,
    salted_join,
    sum_shared,
)
from grainhouse.operators.joins import lookup_join
from grainhouse.sources.scratch import IterationState, materialize


def label_communities(
    memberships: DataFrame, iterations: int, large_group_size: int = LARGE_GROUP_SIZE
) -> DataFrame:
    """Return each `member` with its community `label` after `iterations` rounds of label propagation.

    Each member starts with its own ID as its label. In each iteration, all members adopt the label with
    the highest weight among their neighbours. A neighbour's weight is the number of shared groups, and
    the member's own label adds 1. Ties go to the smallest label.
    """
    graph = MembershipGraph(materialize(memberships), large_group_size)
    if graph.crowds is None:
        self_loops = graph.members.selectExpr(
            "member", "member AS other", "1 AS shared"
        )
    else:
        # Each large group's label counts include the member itself, so the self-loop weight offsets that.
        self_loops = graph.members.join(graph.crowds.circles, "member", "left")
        self_loops = self_loops.selectExpr(
            "member", "member AS other", "1 - nvl(crowds, 0) AS shared"
        )
    labels = graph.members.selectExpr("member AS other", "member AS label")
    best_label = expr("min(struct(-shared, label)).label AS label")
    state = IterationState()
    with sending_along(
        materialize(graph.links.unionByName(self_loops)), "other"
    ) as send_to_neighbours:
        for _ in range(iterations):
            votes = send_to_neighbours(labels).select("member", "label", "shared")
            if graph.crowds is None:
                weights = sum_shared(votes, "member", "label")
            else:
                labelled_memberships = graph.crowds.memberships.join(
                    labels.toDF("member", "label"), "member"
                )
                label_counts = state.extend(
                    labelled_memberships.groupBy("group", "label").agg(
                        count("*").alias("shared")
                    )
                )
                weights = _score_labels_with_large_groups(
                    votes, label_counts, graph.crowds
                )
            labels = state.replace(
                weights.groupBy(col("member").alias("other")).agg(best_label)
            )
    return labels.withColumnRenamed("other", "member")


def _score_labels_with_large_groups(
    votes: DataFrame, label_counts: DataFrame, group_index: LargeGroupIndex
) -> DataFrame:
    """Compute the total weight of each member's candidate labels, given each large group's `label_counts`.

    A label received only through large groups has the same weight across an equivalence class (`circle`),
    so only the class's top two labels need scoring; two, because one may be the member's own. Such a
    label either appears in several large groups or is in the top two of its only one.
    """
    multi_group_labels = label_counts.groupBy("label").count().filter("count > 1")
    group_candidates = (
        label_counts.join(multi_group_labels, "label", "left_semi")
        .unionByName(_get_top_two_labels(label_counts, "group"))
        .distinct()
    )
    class_candidates = _get_top_two_labels(
        sum_shared(
            salted_join(group_index.groups, group_candidates, "label"),
            "circle",
            "label",
        ),
        "circle",
    )
    member_candidates = lookup_join(
        group_index.circles, class_candidates, "circle"
    ).selectExpr("member", "label", "0")
    direct_weights = sum_shared(votes.union(member_candidates), "member", "label")
    large_group_weights = lookup_join(
        lookup_join(direct_weights.drop("shared"), group_index.memberships, "member"),
        label_counts,
        ["group", "label"],
    )
    return sum_shared(
        direct_weights.unionByName(large_group_weights.drop("group")), "member", "label"
    )


def _get_top_two_labels(label_counts: DataFrame, partition_col: str) -> DataFrame:
    rank_window = Window.partitionBy(partition_col).orderBy(desc("shared"), "label")
    return (
        label_counts.withColumn("rank", row_number().over(rank_window))
        .filter("rank <= 2")
        .drop("rank")
    )
