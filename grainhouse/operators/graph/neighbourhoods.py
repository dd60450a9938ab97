"""Exact neighbourhood computations that avoid enumerating the member pairs of large groups.

Two members are neighbours if they share a group. Groups of up to `large_group_size` members are
expanded into edges, a bounded number per membership. For larger groups, members of exactly the same
large groups form an *equivalence class* (`circle`) and have the same neighbours through them, so a
large group is processed once per class rather than once per member. When large groups overlap in many
ways there are nearly as many classes as members, so a class's neighbours are stored as a bitmap, not as rows.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from grainhouse.operators.graph import bitmaps
from grainhouse.operators.graph.pairs import (
    BLOCK_SIZE,
    symmetrize_edges,
    find_large_groups,
)
from grainhouse.operators.joins import (
    lookup_join,
    get_shuffle_partitions,
    repartition_by_keys,
)
from grainhouse.sources.scratch import materialize

LARGE_GROUP_SIZE = BLOCK_SIZE


def sum_shared(df: DataFrame, *keys: str) -> DataFrame:
    """Sum `shared` for each value of `keys`."""
    return df.groupBy(*keys).agg(F.sum("shared").alias("shared"))


def split_large_groups(
    memberships: DataFrame, large_group_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the edges from small groups and the memberships of large groups (None if there are none).

    Each edge has a `member`, an `other` and the number of small groups `shared`, and appears in both directions.
    """
    large_groups = find_large_groups(memberships, large_group_size)
    large_group_memberships = None
    if not large_groups.isEmpty():
        large_group_memberships = lookup_join(
            memberships, large_groups, "group", "left_semi"
        )
        memberships = lookup_join(memberships, large_groups, "group", "left_anti")
    edges = (
        repartition_by_keys(memberships, ["group"])
        .groupBy("group")
        .agg(collect_list("member").alias("members"))
        .selectExpr("explode(members) AS low", "members")
        .selectExpr("low", "explode(members) AS high")
        .filter("low < high")
        .groupBy("low", "high")
        .agg(count("*").alias("shared"))
    )
    return symmetrize_edges(edges, "member", "other"), large_group_memberships


def fingerprint(*columns: str) -> Column:
    """Return an aggregate expression for a 128-bit hash of a set of distinct rows, without collecting them."""
    return concat_ws(
        "-", *(F.hex(bit_xor(xxhash64(lit(seed), *columns))) for seed in (0, 1))
    )


def salted_join(
    class_groups: DataFrame, group_items: DataFrame, item_col: str
) -> DataFrame:
    """Join `class_groups` to the materialized `group_items`, salting each group's items across all partitions."""
    salted = group_items.withColumn(
        "salt", pmod(xxhash64(item_col), lit(get_shuffle_partitions(group_items)))
    )
    replicated = lookup_join(
        class_groups, salted.select("group", "salt").distinct(), "group"
    )
    return repartition_by_keys(salted, ["group", "salt"]).join(
        replicated, ["group", "salt"]
    )


class LargeGroupIndex:
    """An index of the equivalence classes formed by large-group `memberships`.

    Each member gets a bitmap position (`seat`), mostly contiguous within a large group. A class's ID
    (`circle`) is the position of its first member.

    Attributes:
        memberships: The pairs of `member` and `group`.
        circles: Each `member` with its class (`circle`), position (`seat`) and large-group count (`crowds`).
        sizes: Each class (`circle`) with its `size`.
        groups: One row per class (`circle`) and large `group` that it belongs to.
    """

    def __init__(self, memberships: DataFrame):
        self.memberships = materialize(memberships)
        signatures = self.memberships.groupBy("member").agg(
            F.min(xxhash64("group")).alias("home"),
            fingerprint("group").alias("kind"),
            count("*").alias("crowds"),
        )
        sorted_members = signatures.repartitionByRange(
            "home", "member"
        ).sortWithinPartitions("home", "member")
        indexed_members = materialize(
            sorted_members.withColumn("seat", monotonically_increasing_id())
        )
        classes = indexed_members.groupBy("kind").agg(
            F.min("seat").alias("circle"), count("*").alias("size")
        )
        member_classes = materialize(
            lookup_join(indexed_members, classes, "kind").drop("kind", "home")
        )
        self.circles = member_classes.drop("size")
        self.sizes = member_classes.filter("seat = circle").select("circle", "size")
        self.groups = self.memberships.join(
            member_classes.filter("seat = circle"), "member"
        ).select("circle", "group")

    @cached_property
    def reach(self) -> DataFrame:
        """The neighbour bitmap of each class: all members that share a large group with it, including its own."""
        indexed_memberships = self.memberships.join(self.circles, "member")
        return materialize(
            self.through_groups(bitmaps.from_positions(indexed_memberships, "group"))
        )

    def through_groups(self, group_bitmaps: DataFrame) -> DataFrame:
        """Return, for each class, the union of the `group_bitmaps` of its large groups."""
        return bitmaps.union(
            salted_join(self.groups, materialize(group_bitmaps), "page"), "circle"
        )

    def reach_of(self, df: DataFrame, class_col: str) -> DataFrame:
        """Join each row to the neighbour bitmap of the class in `class_col`."""
        return lookup_join(
            df, self.reach.withColumnRenamed("circle", class_col), class_col
        )

    def within_reach(self, bitmap_df: DataFrame, class_col: str) -> DataFrame:
        """Intersect each bitmap with the neighbour bitmap of the class in `class_col`."""
        return bitmaps.intersect(
            bitmap_df, self.reach.withColumnRenamed("circle", class_col), class_col
        )

    def circles_in(self, bitmap_df: DataFrame, output_col: str) -> DataFrame:
        """Explode bitmaps of whole classes into one row per class, with the class ID in `output_col`."""
        class_id_bitmap = bitmaps.from_positions(
            self.sizes.selectExpr("circle AS seat")
        )
        pages = repartition_by_keys(
            bitmaps.intersect(bitmap_df, class_id_bitmap),
            bitmap_df.drop("bits").columns,
        )
        return bitmaps.to_positions(pages).withColumnRenamed("seat", output_col)

    def overlaps(self, pairs: DataFrame) -> DataFrame:
        """Count the members in `both` neighbour bitmaps for each distinct pair of `circle` and `other_circle`."""
        common_neighbours = self.within_reach(
            self.reach_of(pairs, "circle"), "other_circle"
        )
        return common_neighbours.groupBy("circle", "other_circle").agg(
            bitmaps.size().alias("both")
        )

    def apart(self, pairs: DataFrame) -> DataFrame:
        """Return the rows of `pairs` whose `member` and `other` share no large group."""
        pairs_with_class = lookup_join(
            pairs, self.circles.select("member", "circle"), "member", "left"
        )
        positions = self.circles.select(
            col("member").alias("other"), "seat", bitmaps.page_of_position()
        )
        joined = lookup_join(
            lookup_join(pairs_with_class, positions, "other", "left"),
            self.reach,
            ["circle", "page"],
            "left",
        )
        return joined.filter(~bitmaps.contains_position()).select(*pairs.columns)


class MembershipGraph:
    """A co-membership graph built from materialized `memberships`.

    Attributes:
        members: The distinct `member` values.
        links: Edges in both directions, with `member`, `other` and the number of small groups `shared`.
        crowds: The large-group index; None if there are no large groups.
    """

    def __init__(
        self, memberships: DataFrame, large_group_size: int = LARGE_GROUP_SIZE
    ):
        self.members = memberships.select("member").distinct()
        self.links, large_group_memberships = split_large_groups(
            memberships, large_group_size
        )
        self.crowds = (
            None
            if large_group_memberships is None
            else LargeGroupIndex(large_group_memberships)
        )

    def direct_links(self) -> DataFrame:
        """Return the edges, in both directions, whose `member` and `other` share no large group."""
        edges = self.links.select("member", "other")
        return edges if self.crowds is None else self.crowds.apart(edges)

    def degrees(self, direct_links: DataFrame | None = None) -> DataFrame:
        """Return each `member` with its `degree` (neighbour count). Pass materialized `direct_links` to reuse them."""
        direct_links = self.direct_links() if direct_links is None else direct_links
        partial_degrees = self.members.selectExpr("member", "0 AS degree").union(
            direct_links.selectExpr("member", "1")
        )
        if self.crowds is not None:
            class_neighbour_counts = self.crowds.reach.groupBy("circle").agg(
                bitmaps.size().alias("reached")
            )
            member_neighbour_counts = lookup_join(
                self.crowds.circles, class_neighbour_counts, "circle"
            )
            partial_degrees = partial_degrees.union(
                member_neighbour_counts.selectExpr("member", "reached - 1")
            )
        return partial_degrees.groupBy("member").agg(F.sum("degree").alias("degree"))
