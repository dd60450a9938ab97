"""Bin-pack pieces into as few fixed-capacity sequences as possible, without splitting them.

Pieces are packed by best-fit decreasing within groups of bounded size. Nearly full bins are closed.
Underfull bins become the items of the next round, which has fewer groups, as in a tree reduction.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from grainhouse.sources.scratch import materialize

# Stop early when a merge round leaves more than this fraction of its items as open bins.
_STALL_RATIO = 0.99


def pack_sequences(
    pieces: DataFrame,
    capacity: int,
    key_cols: Sequence[str] = ("doc_id", "piece"),
    group_size: int = 20_000,
    nearly_full: float = 0.998,
) -> DataFrame:
    """Assign each row of `pieces` a `sequence_id` and an `offset` within that sequence, leaving no gaps.

    A row's size is its `length`, with null treated as 0; a length above `capacity` fails the job. Existing
    `sequence_id` and `offset` columns are overwritten, and all others pass through. A hash of `key_cols` assigns
    rows to groups and breaks ties, so which rows share a sequence does not depend on the partitioning. Each task
    packs about `group_size` items, and a bin is closed once its fill ratio reaches `nearly_full`.
    """
    items = materialize(
        pieces.select(
            monotonically_increasing_id().alias("item"),
            xxhash64(*key_cols).alias("draw"),
            coalesce(col("length").cast("long"), lit(0)).alias("length"),
            struct("*").alias("row"),
        )
    )
    *earlier_rounds, assignments = _run_packing_rounds(
        items.drop("row"), capacity, group_size, nearly_full
    )
    for round_assignments in reversed(earlier_rounds):
        outer_bins = assignments.selectExpr(
            "item AS bin", "bin AS outer_bin", "offset AS outer_offset"
        )
        assignments = round_assignments.join(outer_bins, "bin", "left").selectExpr(
            "item",
            "coalesce(outer_bin, bin) AS bin",
            "offset + coalesce(outer_offset, 0) AS offset",
        )
    row = (
        col("row")
        .withField("sequence_id", col("bin"))
        .withField("offset", col("offset"))
    )
    return (
        items.join(assignments.select("item", "bin", "offset"), "item")
        .select(row.alias("row"))
        .select("row.*")
    )


def pack_best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin it fits. Return bin ids (first item's index) and offsets."""
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    bins, offsets = [], []
    for item, length in enumerate(lengths):
        if not 0 <= length <= capacity:
            raise ValueError(
                f"a piece of length {length} does not fit a sequence of {capacity}"
            )
        best_fit_idx = bisect_left(free_spaces, length)
        bin_id, free_space = item, capacity
        if best_fit_idx < len(free_spaces):
            free_space = free_spaces[best_fit_idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_idx]
        if not bins_by_free_space[free_space - length]:
            insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)
        bins.append(bin_id)
        offsets.append(capacity - free_space)
    return bins, offsets


def _run_packing_rounds(
    items: DataFrame, capacity: int, group_size: int, nearly_full: float
) -> list[DataFrame]:
    """Return one DataFrame per round with the `bin` and `offset` of each `item`. A bin uses its first item's id."""
    rounds, count = [], items.count()
    while True:
        n_groups = max(-(-count // group_size), 1)
        grouped = items.withColumn(
            "group", pmod(xxhash64("draw", lit(len(rounds))), lit(n_groups))
        )
        assignments = materialize(
            grouped.groupBy("group").applyInArrow(
                lambda group: _pack_group(group, capacity),
                "item long, draw long, bin long, offset long, filled long",
            )
        )
        rounds.append(assignments)
        if n_groups == 1:
            return rounds
        underfull = assignments.filter(
            (col("item") == col("bin")) & (col("filled") < nearly_full * capacity)
        )
        items = underfull.selectExpr("item", "draw", "filled AS length")
        prev_count, count = count, items.count()
        if len(rounds) > 1 and count > _STALL_RATIO * prev_count:
            return rounds


def _pack_group(items: pa.Table, capacity: int) -> pa.Table:
    items = items.sort_by(
        [("length", "descending"), ("draw", "ascending"), ("item", "ascending")]
    )
    lengths = items["length"].to_numpy()
    bins, offsets = pack_best_fit(lengths.tolist(), capacity)
    bin_loads = np.bincount(bins, lengths).astype(np.int64)[bins]
    ids = items["item"]
    return pa.table(
        {
            "item": ids,
            "draw": items["draw"],
            "bin": ids.take(bins),
            "offset": offsets,
            "filled": bin_loads,
        }
    )
