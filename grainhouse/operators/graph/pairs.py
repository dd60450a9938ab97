"""Co-membership edges, for jobs that output the edge list itself.

Algorithms that only aggregate over a member's neighbours avoid enumerating the pairs of large
groups; see `neighbourhoods` and `traversal`.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, pmod, struct, xxhash64

from grainhouse.operators.joins import lookup_join, repartition_by_keys

BLOCK_SIZE = 500


def find_large_groups(
    memberships: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each `group` with more than `block_size` members and the number of `blocks` it needs."""
    group_sizes = memberships.groupBy("group").count().filter(f"count > {block_size}")
    return group_sizes.selectExpr(
        "`group`", f"int(ceil(count / {block_size})) AS blocks"
    )


def _assign_blocks(memberships: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Split each group into `blocks` of about `block_size` members, assigning each member a `block` by hash."""
    return (
        lookup_join(
            memberships, find_large_groups(memberships, block_size), "group", "left"
        )
        .fillna(1, "blocks")
        .withColumn("block", pmod(xxhash64("member"), "blocks").cast("int"))
    )


def build_co_membership_edges(
    memberships: DataFrame,
    predicate: Callable[[Column, Column], Column] | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return one edge (`low` < `high`) per pair of members with a common group, with the `shared` group count.

    If `predicate` is given, a group counts for a pair only when it holds for their two memberships.
    It must be symmetric, and receives each membership as a struct of all columns except `group`.

    Large groups are split into blocks and each block pair is processed separately, so no task
    holds or cross-joins more than two blocks of a group at a time.
    """
    membership = struct(
        *(column for column in memberships.columns if column != "group")
    )
    replicated = (
        _assign_blocks(memberships, block_size)
        .select(
            "group",
            "block",
            membership.alias("membership"),
            expr("explode(sequence(0, blocks - 1)) AS partner"),
        )
        .selectExpr(
            "*",
            "least(block, partner) AS left_block",
            "greatest(block, partner) AS right_block",
        )
    )
    block_pair_keys = ["group", "left_block", "right_block"]
    pairs = (
        repartition_by_keys(replicated, block_pair_keys)
        .groupBy(*block_pair_keys)
        .agg(
            expr("collect_list(membership) FILTER (WHERE block = left_block) AS lefts"),
            expr(
                "collect_list(membership) FILTER (WHERE block = right_block) AS rights"
            ),
        )
        .selectExpr(
            "left_block = right_block AS same_block", "explode(lefts) AS one", "rights"
        )
        .selectExpr("same_block", "one", "explode(rights) AS other")
        .filter("NOT same_block OR one.member < other.member")
    )
    if predicate is not None:
        pairs = pairs.filter(predicate(col("one"), col("other")))
    edges = pairs.selectExpr(
        "least(one.member, other.member) AS low",
        "greatest(one.member, other.member) AS high",
    )
    return edges.groupBy("low", "high").agg(count("*").alias("shared"))


def symmetrize_edges(edges: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Emit each (`low`, `high`) edge in both directions as `source_col` and `target_col`. Other columns are kept."""
    other_cols = [
        f"`{column}`" for column in edges.columns if column not in ("low", "high")
    ]
    return edges.selectExpr(
        f"stack(2, low, high, high, low) AS (`{source_col}`, `{target_col}`)",
        *other_cols,
    )
