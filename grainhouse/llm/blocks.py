"""Partitioning of documents into evenly sized blocks, and corpus-wide hash counts.

Each document has hundreds of hashes. They are shuffled as arrays, one row per source and destination
pair, and are pre-aggregated so that a block emits each distinct hash only once.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64

from grainhouse.llm.ragged import to_list_array, from_list_array, find_run_offsets
from grainhouse.llm.texts import Texts

BLOCK_BYTES = 8 << 20

# Estimated task memory per document, excluding its text.
_ROW_OVERHEAD_BYTES = 100


@dataclass(frozen=True)
class DocumentBlocks:
    """Document `rows` (`block`, `doc_id`, `text`) in `count` blocks. Text is shuffled only once per query plan."""

    rows: DataFrame
    count: int

    def beside(
        self,
        side_input: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the documents with `side_input` by block and apply `func`, sorting the documents deterministically."""

        def apply_sorted(docs: pa.Table, block_side_input: pa.Table) -> pa.Table:
            return func(
                docs.sort_by([("doc_id", "ascending"), ("text", "ascending")]),
                block_side_input,
            )

        return (
            self.rows.groupBy("block")
            .cogroup(side_input.groupBy("block"))
            .applyInArrow(apply_sorted, schema)
        )

    def repeated_hashes(self, hash_func: Callable[[Texts], np.ndarray]) -> DataFrame:
        """Return each block's hashes that occur more than once in the corpus, with counts, for `build_count_lookup`."""
        num_buckets = self.count

        def count_block_hashes(docs: pa.Table) -> pa.Table:
            hashes = np.concatenate(
                [hash_func(texts) for texts in Texts.of(docs["text"]).slices()]
            )
            keys, counts = np.unique(
                _compact_hashes(hashes, num_buckets), return_counts=True
            )
            rows = group_by_destination(
                "bucket",
                keys >> 32,
                keys=keys.astype(np.int32),
                counts=counts.astype(np.int32),
            )
            return rows.append_column("block", pa.repeat(docs["block"][0], len(rows)))

        partial_counts = self.rows.groupBy("block").applyInArrow(
            count_block_hashes,
            "bucket long, keys array<int>, counts array<int>, block long",
        )
        return partial_counts.groupBy("bucket").applyInArrow(
            _sum_partial_counts, "block long, keys array<long>, counts array<long>"
        )


def partition_into_blocks(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DocumentBlocks:
    """Hash-partition documents by id into blocks of about `block_bytes`, regardless of source or content."""
    total_bytes = (
        docs.agg(
            F.sum(coalesce(octet_length("text"), lit(0)) + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    num_blocks = total_bytes // block_bytes + 1
    block_id = pmod(xxhash64(coalesce("doc_id", xxhash64("text"))), lit(num_blocks))
    return DocumentBlocks(
        docs.select(block_id.alias("block"), "doc_id", "text"), num_blocks
    )


def build_count_lookup(
    hash_counts: pa.Table, num_blocks: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps a block's hashes to their corpus-wide counts.

    Counts are consistent across blocks and never underestimated. Hashes are truncated for the shuffle,
    so a few in ten thousand collide and share a combined count.
    """
    key_index = pd.Index(from_list_array(hash_counts["keys"])[0])
    counts = np.append(from_list_array(hash_counts["counts"])[0], 1)
    return lambda hashes: counts[
        key_index.get_indexer(_compact_hashes(hashes, num_blocks))
    ]


def group_by_destination(
    destination_col: str, destinations: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.Table:
    """Return one row per destination, keyed by `destination_col`, with its values collected into arrays."""
    order = np.argsort(destinations, kind="stable")
    offsets = find_run_offsets(destinations[order])
    list_columns = {
        column: to_list_array(values.take(order), offsets)
        for column, values in columns.items()
    }
    return pa.table(
        {
            destination_col: destinations[order[offsets[:-1]]].astype(np.int64),
            **list_columns,
        }
    )


def _compact_hashes(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Replace each hash's high 32 bits with its bucket id, keeping the low 32 bits."""
    return (((hashes >> 32) % num_buckets << 32) | (hashes & 0xFFFFFFFF)).astype(
        np.int64
    )


def _sum_partial_counts(reports: pa.Table) -> pa.Table:
    keys, offsets = from_list_array(reports["keys"])
    group_ids, _ = pd.factorize(keys)
    totals = np.bincount(group_ids, from_list_array(reports["counts"])[0]).astype(
        np.int64
    )[group_ids]
    is_repeated = totals > 1
    source_blocks = np.repeat(reports["block"].to_numpy(), np.diff(offsets))
    full_keys = reports["bucket"][0].as_py() << 32 | keys[is_repeated].view(
        np.uint32
    ).astype(np.int64)
    return group_by_destination(
        "block", source_blocks[is_repeated], keys=full_keys, counts=totals[is_repeated]
    )
