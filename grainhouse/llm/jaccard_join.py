"""Exact Jaccard similarity self-join of documents on word shingles, using parity sketches.

1. Remove exact duplicates, keeping one representative document per text.
2. Split sketches into segments per size band and count the segments across the corpus. Select a few
   join keys per document such that similar documents share one (`parity_sketches.select_join_keys`).
3. Cluster documents with keys into *families*, and partition each family into *cells* of bounded size.
4. Join cells on the keys. For each pair of cells (a *tile*), one task prunes by Hamming distance and
   verifies the remaining pairs. It returns a spanning forest rather than every similar pair.
5. Compute the connected components of the forests to get the near-duplicate groups.

Shingles are compared by 64-bit hashes. Nothing else is approximate, and candidates are not capped.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from grainhouse.llm.blocks import BLOCK_BYTES, build_count_lookup, partition_into_blocks
from grainhouse.llm.parity_sketches import (
    ShingleSets,
    select_join_keys,
    build_sketch_segments,
    build_shingle_sets,
    filter_similar_pairs,
)
from grainhouse.llm.ragged import to_list_array, lengths_to_offsets, find_run_offsets
from grainhouse.llm.rows import (
    broadcast_if_small,
    find_exact_duplicates,
    select_id_and_text,
    exclude_documents,
)
from grainhouse.llm.texts import Texts
from grainhouse.operators.graph.components import connected_components
from grainhouse.operators.joins import lookup_join, repartition_by_keys
from grainhouse.sources.scratch import materialize

# Target shingles per cell. Each document counts as at least 1/256 of this, which bounds the pairs per tile.
CELL_WEIGHT = 1 << 17

# Families with more cells than this get a connectivity check first, to avoid a full self-join.
_LARGE_CLUSTER_SIZE = 16

_KEYED_SETS_SCHEMA = (
    "n_shingles long, n_keys long, keys array<long>, shingles array<long>, doc_id long"
)


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    cell_weight: int = CELL_WEIGHT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Returns, per `doc_id`, `n_shingles`, `component_id` (the smallest id in its connected component) and
    `n_links` (the number of directly linked documents). Words are split on ASCII whitespace. A text
    with fewer than `shingle_words` words is one shingle; a text that is null or has no words is never
    linked. Rows with a null id are dropped, and the rest are deduplicated by id.

    Counting links takes time proportional to their number, which is quadratic in the size of a
    near-duplicate group. If `count_links` is false, `n_links` is omitted and the cost is roughly linear.
    Neither `cell_weight` nor `block_bytes` changes the result.
    """
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    docs = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    duplicates = find_exact_duplicates(docs, "doc_id", col("text"), F.min)
    unique_docs = docs.join(broadcast_if_small(duplicates), "doc_id", "left_anti")
    sets = materialize(
        _build_keyed_sets(unique_docs, shingle_words, exact_threshold, block_bytes)
    )

    multiplicities = duplicates.groupBy(col("original").alias("doc_id")).agg(
        (count("*") + 1).alias("stands_for")
    )
    sets = sets.join(multiplicities, "doc_id", "left").fillna({"stands_for": 1})
    links = _TiledJoin(sets.filter("n_keys > 0"), exact_threshold, cell_weight).links(
        count_links
    )
    components = _assign_components(links).join(
        links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links")), "doc_id"
    )

    doc_stats = sets.select("doc_id", "n_shingles", "stands_for").join(
        components, "doc_id", "left"
    )
    doc_to_original = sets.select(
        "doc_id", col("doc_id").alias("original")
    ).unionByName(duplicates)
    result = lookup_join(
        doc_to_original, doc_stats.withColumnRenamed("doc_id", "original"), "original"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "if(n_shingles > 0, coalesce(component, original), doc_id) AS component_id",
        "if(n_shingles > 0, coalesce(n_links, 0) + stands_for - 1, 0) AS n_links",
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id per near-duplicate group. Preserves all columns and null-id rows."""
    groups = jaccard_join(docs, shingle_words, threshold, count_links=False)
    return exclude_documents(docs, groups.filter("doc_id != component_id"))


def _build_keyed_sets(
    docs: DataFrame, shingle_words: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Compute each document's `n_shingles` and join `keys`, keeping its `shingles` only if it has a key."""
    blocks = partition_into_blocks(docs, block_bytes)
    n_blocks = blocks.count

    def compute_block_keys(block: pa.Table, segment_counts: pa.Table) -> pa.Table:
        block = block.take(find_run_offsets(block["doc_id"].to_numpy())[:-1])
        count_lookup = build_count_lookup(segment_counts, n_blocks)
        tables = []
        for texts in Texts.of(block["text"]).slices():
            sets = build_shingle_sets(texts, shingle_words)
            keys, offsets = select_join_keys(sets, threshold, count_lookup)
            has_keys = np.diff(offsets) > 0
            shingles = sets.hashes[np.repeat(has_keys, sets.sizes)].view(np.int64)
            columns = {
                "n_shingles": sets.sizes,
                "n_keys": np.diff(offsets),
                "keys": to_list_array(keys.view(np.int64), offsets),
                "shingles": to_list_array(
                    shingles, lengths_to_offsets(sets.sizes * has_keys)
                ),
            }
            tables.append(pa.table(columns))
        return pa.concat_tables(tables).append_column("doc_id", block["doc_id"])

    segment_counts = blocks.repeated_hashes(
        lambda texts: build_sketch_segments(
            build_shingle_sets(texts, shingle_words), threshold
        ).keys
    )
    return blocks.beside(segment_counts, compute_block_keys, _KEYED_SETS_SCHEMA)


class _TiledJoin:
    """Compares the `candidates` that share a join key.

    A document's family id is the smallest id it shares a key with. Any other grouping would
    produce the same links; this one co-locates near duplicates in a few cells.
    """

    def __init__(self, candidates: DataFrame, threshold: Fraction, cell_weight: int):
        self._candidates = candidates
        self._threshold = threshold
        self._cell_weight = cell_weight
        self._postings = candidates.select("doc_id", explode("keys").alias("key"))

    def links(self, exhaustive: bool) -> DataFrame:
        """Return the spanning tree `root` and `n_links` of each linked `doc_id` within each tile."""
        key_stats = self._postings.groupBy("key").agg(
            F.min("doc_id").alias("leader"), count("*").alias("size")
        )
        shared_postings = lookup_join(
            self._postings, key_stats.filter("size > 1"), "key"
        )
        families = shared_postings.groupBy("doc_id").agg(
            F.min("leader").alias("family")
        )
        members = self._into_cells(families.withColumn("united", lit(False)))
        large_families = members.filter(col("cells") > _LARGE_CLUSTER_SIZE)
        if exhaustive or large_families.isEmpty():
            return self._compare(members, self._tiles(members))

        # Compare each cell of a large family with its first cell. The resulting components need no more internal links.
        star_tiles = large_families.selectExpr(
            "cell AS one", "struct(cell.family, cell.united, 0L AS part) AS other"
        ).distinct()
        initial_links = self._compare(members, star_tiles)
        regrouped = members.join(
            _assign_components(initial_links), "doc_id", "left"
        ).selectExpr(
            "doc_id",
            "coalesce(component, cell.family) AS family",
            "component IS NOT NULL AS united",
        )
        members = self._into_cells(regrouped)
        return initial_links.unionByName(self._compare(members, self._tiles(members)))

    def _into_cells(self, families: DataFrame) -> DataFrame:
        """Hash-partition each family, returning each document's `cell` and its family's cell count (`cells`)."""
        weight = greatest("n_shingles", lit(self._cell_weight // 256))
        weighted_docs = families.join(
            self._candidates.select("doc_id", weight.alias("weight")), "doc_id"
        )
        cell_counts = weighted_docs.groupBy("family", "united").agg(
            least(ceil(F.sum("weight") / self._cell_weight), count("*")).alias("cells")
        )
        cell = struct(
            "family", "united", pmod(xxhash64("doc_id"), "cells").alias("part")
        )
        with_cell_counts = lookup_join(weighted_docs, cell_counts, ["family", "united"])
        return materialize(
            with_cell_counts.select("doc_id", cell.alias("cell"), "cells")
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Return the cell pairs whose families share a key, skipping pairs within an already connected family."""
        family = struct("cell.family", "cell.united", "cells").alias("family")
        family_keys = (
            self._postings.join(members, "doc_id").select("key", family).distinct()
        )
        family_pairs = family_keys.toDF("key", "a").join(
            family_keys.toDF("key", "b"), "key"
        )
        return (
            family_pairs.filter("a < b OR (a = b AND NOT a.united)")
            .select("a", "b")
            .distinct()
            .selectExpr("*", "explode(sequence(0, a.cells - 1)) AS i")
            .selectExpr("*", "explode(sequence(if(a = b, i, 0), b.cells - 1)) AS j")
            .selectExpr(
                "struct(a.family, a.united, i AS part)",
                "struct(b.family, b.united, j AS part)",
            )
            .toDF("one", "other")
        )

    def _compare(self, members: DataFrame, tiles: DataFrame) -> DataFrame:
        threshold = self._threshold
        cells = (
            self._candidates.join(broadcast_if_small(members), "doc_id")
            .groupBy("cell")
            .agg(collect_list(struct("doc_id", "stands_for", "shingles")).alias("docs"))
        )
        tile_cells = tiles.selectExpr(
            "struct(one, other) AS tile",
            "explode(array_distinct(array(one, other))) AS cell",
        )
        tile_docs = lookup_join(tile_cells, cells, "cell").select("tile", "docs")
        cell_pairs = (
            repartition_by_keys(tile_docs, ["tile"])
            .groupBy("tile")
            .agg(collect_list("docs").alias("cells"))
        )
        # Hash partitioning can leave a cell empty. Drop its tiles so the other cell is not compared with itself.
        cell_pairs = cell_pairs.filter(
            "tile.one = tile.other OR size(cells) = 2"
        ).select("cells")

        def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tile_links = [
                    _find_edges_in_tile(tile.values, threshold)
                    for tile in batch["cells"]
                ]
                yield pa.record_batch(
                    list(np.concatenate(tile_links, axis=1)),
                    ["doc_id", "root", "n_links"],
                )

        return materialize(
            cell_pairs.mapInArrow(find_links, "doc_id long, root long, n_links long")
        )


def _find_edges_in_tile(cells: pa.ListArray, threshold: Fraction) -> np.ndarray:
    """Compare all document pairs within a single cell, or across two cells."""
    doc_ids, multiplicities, shingles = cells.flatten().flatten()
    doc_ids = doc_ids.to_numpy()
    multiplicities = multiplicities.to_numpy()
    sets = ShingleSets(
        shingles.flatten().to_numpy().view(np.uint64),
        lengths_to_offsets(shingles.value_lengths().to_numpy()),
    )
    sides = (
        np.arange(len(doc_ids))
        if len(cells) == 1
        else np.repeat([0, 1], cells.value_lengths().to_numpy())
    )
    left, right = filter_similar_pairs(
        sets, *np.nonzero(sides[:, None] < sides), threshold
    )

    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    roots = np.arange(len(doc_ids))
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    n_links = np.bincount(src, multiplicities[dst], len(doc_ids)).astype(np.int64)
    return np.array([doc_ids, doc_ids[roots], n_links])[:, n_links > 0]


def _assign_components(links: DataFrame) -> DataFrame:
    """Label each linked `doc_id` with the smallest id in its connected `component`."""
    labelled = materialize(
        connected_components(links.selectExpr("doc_id AS member", "root AS `group`"))
    )
    min_ids = labelled.groupBy("component").agg(F.min("member").alias("smallest"))
    return lookup_join(labelled, min_ids, "component").selectExpr(
        "member AS doc_id", "smallest AS component"
    )
