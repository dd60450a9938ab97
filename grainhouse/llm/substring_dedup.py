"""Exact substring deduplication across documents, using sharded suffix arrays.

A *window* is a substring of `min_length` bytes. Its content alone determines its *anchor*, a substring
about half as long that serves as the partition key, so identical windows go to the same shard.
Adjacent windows usually share an anchor and are shuffled together as a *passage*.

1. Count anchors across the corpus, and skip passages whose anchor occurs in only one document.
2. Shuffle the remaining passages to their shards. A block sends each text only for its earliest document.
3. In each shard, deduplicate the passages and sort the suffixes of those that share an anchor. Runs of suffixes
   with a common prefix of `min_length` are identical windows; report all but the earliest document's.
4. Remove the reported spans from the texts of each block.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from grainhouse.llm.blocks import (
    BLOCK_BYTES,
    group_by_destination,
    build_count_lookup,
    partition_into_blocks,
)
from grainhouse.llm.ragged import (
    to_list_array,
    distinct_per_row,
    gather_slices,
    from_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    find_run_offsets,
    take_rows,
)
from grainhouse.llm.rows import select_id_and_text
from grainhouse.llm.suffix_arrays import compute_permuted_lcp, build_suffix_array
from grainhouse.llm.texts import Texts, sliding_uint64, hash_spans

# Passages overlap, so a block's passages can be up to about four times the size of its texts.
_SHARDS_PER_BLOCK = 4
_WINDOWS_PER_BATCH = 1 << 16
_MAX_DOC_ID = np.iinfo(np.int64).max

_SHARD_PAYLOAD_SCHEMA = """shard long, starts array<int>, windows array<int>, doc_ids array<long>, repeats array<boolean>,
    anchors array<int>, texts binary, block long"""
_SPANS_SCHEMA = "block long, starts array<int>, ends array<int>"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = 50,
    hot_anchor: int = 20_000,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every substring of `min_length` bytes that also occurs in a document with a smaller id.

    Returns, per row, `doc_id`, `n_bytes`, the `removed` byte spans (maximal runs, end exclusive) and the
    `kept` bytes, which may end inside a UTF-8 character. Matching uses the original input. Null texts are
    treated as empty, null ids sort last, and rows with the same id are not deduplicated against each other.

    To avoid skew, windows whose anchor occurs in more than `hot_anchor` documents are partitioned
    individually. Neither `hot_anchor` nor `block_bytes` affects the result.
    """
    blocks = partition_into_blocks(select_id_and_text(docs), block_bytes)
    n_blocks = blocks.count

    def extract_anchors(texts: Texts) -> np.ndarray:
        passages = _extract_passages(texts, min_length)
        return distinct_per_row(
            passages.anchors, np.searchsorted(passages.starts, texts.offsets)
        )[0]

    def build_shard_payloads(block: pa.Table, anchor_counts: pa.Table) -> pa.Table:
        texts = Texts.of(block["text"])
        passages = _extract_passages(texts, min_length)
        counts = build_count_lookup(anchor_counts, n_blocks)(passages.anchors)
        partitioner = _PassagePartitioner(
            texts,
            block["doc_id"].fill_null(_MAX_DOC_ID).to_numpy(),
            min_length,
            _SHARDS_PER_BLOCK * n_blocks,
        )
        payloads = partitioner.parcels(
            passages[(counts > 1) & (counts <= hot_anchor)],
            passages[counts > hot_anchor],
        )
        return payloads.append_column(
            "block", pa.repeat(block["block"][0], len(payloads))
        )

    payloads = blocks.beside(
        blocks.repeated_hashes(extract_anchors),
        build_shard_payloads,
        _SHARD_PAYLOAD_SCHEMA,
    )
    spans = payloads.groupBy("shard").applyInArrow(
        lambda shard: _find_duplicates_in_shard(shard, min_length), _SPANS_SCHEMA
    )
    return blocks.beside(spans, _remove_spans, _RESULT_SCHEMA)


@dataclass(frozen=True)
class _Passages:
    """Runs of consecutive windows, each with a start offset, a window count and an anchor hash."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    def __getitem__(self, selection: np.ndarray) -> Self:
        return _Passages(
            self.starts[selection], self.windows[selection], self.anchors[selection]
        )


def _concat_passages(parts: list[_Passages]) -> _Passages:
    return _Passages(
        *map(
            np.concatenate,
            zip(*((part.starts, part.windows, part.anchors) for part in parts)),
        )
    )


def _is_window_start(texts: Texts, window_length: int) -> np.ndarray:
    """Return a mask of the byte positions where a full window fits within its text."""
    sizes = np.diff(texts.offsets)
    window_counts = np.maximum(sizes - window_length + 1, 0)
    return np.repeat(
        np.tile([True, False], len(texts)),
        np.column_stack([window_counts, sizes - window_counts]).ravel(),
    )


def _extract_passages(texts: Texts, window_length: int) -> _Passages:
    """Group the windows of each text into runs that share an anchor."""
    is_window = _is_window_start(texts, window_length)
    parts = [
        _Passages(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    ]
    for batch_start in range(
        0, len(texts.data) - window_length + 1, _WINDOWS_PER_BATCH
    ):
        data = texts.data[
            batch_start : batch_start + _WINDOWS_PER_BATCH + window_length - 1
        ]
        positions, anchor_length = _find_anchor_positions(data, window_length)
        is_valid = is_window[batch_start : batch_start + len(positions)]
        starts = find_run_offsets(positions, is_valid)[:-1]
        anchors = hash_spans(
            data, positions[starts], np.full(len(starts), anchor_length)
        )
        # In periodic text, the anchor position shifts with every window while its content stays the same.
        merged_runs = find_run_offsets(anchors, is_valid[starts], starts // 64)[:-1]
        starts = starts[merged_runs]
        anchors = anchors[merged_runs]
        parts.append(
            _Passages(
                batch_start + starts, np.diff(starts, append=len(positions)), anchors
            )[is_valid[starts]]
        )
    return _concat_passages(parts)


def _find_anchor_positions(
    data: np.ndarray, window_length: int
) -> tuple[np.ndarray, int]:
    """Return the start position of each window's anchor, and the anchor length.

    Uses the mod-minimizer (Groot Koerkamp and Pibiri, 2024): the position of the window's smallest
    short n-gram, modulo the number of candidate anchor positions.
    """
    n_candidates = max((window_length - 6) // 2, 1)
    window_starts = np.arange(len(data) - window_length + 1)
    if n_candidates == 1:
        return window_starts, window_length
    ngram_length = window_length - 2 * n_candidates + 1
    ngrams = sliding_uint64(data)[: len(data) - ngram_length + 1] << 8 * (
        8 - ngram_length
    )
    rolling_min = mix64(ngrams) >> 32 << 32 | np.arange(len(ngrams), dtype=np.uint64)
    width = 1
    while width < 2 * n_candidates:
        step = min(width, 2 * n_candidates - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    positions = (rolling_min & 0xFFFFFFFF).astype(np.int64)
    return (
        positions - n_candidates * (positions - window_starts >= n_candidates),
        window_length - n_candidates + 1,
    )


@dataclass(frozen=True)
class _PassagePartitioner:
    """Partitions one block's passages into shard payloads. `doc_ids` must be in ascending order."""

    texts: Texts
    doc_ids: np.ndarray
    length: int
    shards: int

    def parcels(self, regular_passages: _Passages, hot_passages: _Passages) -> pa.Table:
        """Build one row per shard with compressed `texts`, omitting the text of within-block duplicates (`repeats`)."""
        is_hot_duplicate = self._repeats(hot_passages, self._texts(hot_passages))
        passages = _concat_passages(
            [regular_passages, self._single_windows(hot_passages[~is_hot_duplicate])]
        )
        texts = self._texts(passages)
        is_duplicate = np.append(
            self._repeats(passages, texts), is_hot_duplicate[is_hot_duplicate]
        )
        passages = _concat_passages([passages, hot_passages[is_hot_duplicate]])
        doc_ids = self._doc_ids(passages)
        # Known duplicates can go to any shard, so partition them by document id to avoid skew.
        shard_ids = (
            np.where(is_duplicate, mix64(doc_ids), passages.anchors) % self.shards
        )
        payloads = group_by_destination(
            "shard",
            shard_ids,
            starts=passages.starts.astype(np.int32),
            windows=passages.windows.astype(np.int32),
            doc_ids=doc_ids,
            repeats=is_duplicate,
            anchors=(passages.anchors >> 32).astype(np.int32),
            numbers=np.arange(len(is_duplicate)),
        )
        indices_by_shard = (
            indices.values.to_numpy() for indices in payloads["numbers"]
        )
        compressed = [
            pa.compress(
                Texts.of(texts.take(indices[~is_duplicate[indices]])).data,
                "zstd",
                asbytes=True,
            )
            for indices in indices_by_shard
        ]
        return payloads.drop_columns("numbers").append_column(
            "texts", pa.array(compressed, pa.binary())
        )

    def _doc_ids(self, passages: _Passages) -> np.ndarray:
        return self.doc_ids[
            np.searchsorted(self.texts.offsets, passages.starts, "right") - 1
        ]

    def _single_windows(self, passages: _Passages) -> _Passages:
        starts = concat_ranges(passages.starts, passages.windows)
        hashes = hash_spans(self.texts.data, starts, np.full(len(starts), self.length))
        return _Passages(starts, np.ones_like(starts), hashes)

    def _texts(self, passages: _Passages) -> pa.Array:
        return Texts(
            *gather_slices(
                self.texts.data, passages.starts, passages.windows + self.length - 1
            )
        ).to_arrow()

    def _repeats(self, passages: _Passages, texts: pa.Array) -> np.ndarray:
        doc_ids = self._doc_ids(passages)
        _, text_indices, earliest_doc_ids = _deduplicate_texts(texts, doc_ids)
        return doc_ids > earliest_doc_ids[text_indices]


def _deduplicate_texts(
    texts: pa.Array, doc_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct `texts`, each input's index into them, and the earliest document id per distinct text."""
    encoded = texts.dictionary_encode()
    text_indices = encoded.indices.to_numpy()
    earliest_doc_ids = np.full(len(encoded.dictionary), _MAX_DOC_ID)
    np.minimum.at(earliest_doc_ids, text_indices, doc_ids)
    return encoded.dictionary, text_indices, earliest_doc_ids


def _find_duplicates_in_shard(payloads: pa.Table, window_length: int) -> pa.Table:
    """Return the spans of this shard's passages that also occur in an earlier document, grouped by block."""
    starts, offsets = from_list_array(payloads["starts"])
    window_counts, doc_ids, is_known_duplicate, anchors = (
        from_list_array(payloads[name])[0]
        for name in ("windows", "doc_ids", "repeats", "anchors")
    )
    block_ids = np.repeat(payloads["block"].to_numpy(), np.diff(offsets))
    known_duplicates = np.flatnonzero(is_known_duplicate)
    candidates = np.flatnonzero(~is_known_duplicate)
    text_offsets = lengths_to_offsets(window_counts[candidates] + window_length - 1)
    data = pa.decompress(Texts.of(payloads["texts"]).data, text_offsets[-1], "zstd")
    texts = Texts(np.frombuffer(data, np.uint8), text_offsets).to_arrow()

    distinct_texts, text_indices, earliest_doc_ids = _deduplicate_texts(
        texts, doc_ids[candidates]
    )
    distinct_anchors = np.empty(len(distinct_texts), np.int32)
    distinct_anchors[text_indices] = anchors[candidates]
    earliest_doc_by_window, _ = take_rows(
        *_find_earliest_doc_ids(
            distinct_texts, distinct_anchors, earliest_doc_ids, window_length
        ),
        text_indices,
    )
    passage_indices = np.repeat(candidates, window_counts[candidates])
    window_offsets = concat_ranges(0, window_counts[candidates])
    is_duplicate = earliest_doc_by_window < doc_ids[passage_indices]
    run_offsets = find_run_offsets(passage_indices, is_duplicate)
    run_starts = run_offsets[:-1][is_duplicate[run_offsets[:-1]]]
    run_lengths = np.diff(run_offsets)[is_duplicate[run_offsets[:-1]]]

    span_starts = np.concatenate(
        [
            starts[known_duplicates],
            starts[passage_indices[run_starts]] + window_offsets[run_starts],
        ]
    ).astype(np.int32)
    span_ends = (
        span_starts
        + np.concatenate([window_counts[known_duplicates], run_lengths])
        + window_length
        - 1
    ).astype(np.int32)
    return group_by_destination(
        "block",
        block_ids[np.concatenate([known_duplicates, passage_indices[run_starts]])],
        starts=span_starts,
        ends=span_ends,
    )


def _find_earliest_doc_ids(
    passages: pa.Array, anchors: np.ndarray, doc_ids: np.ndarray, window_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the earliest document id for each window of the distinct `passages`, as values and offsets.

    Passages can only share a window if they share an anchor, so those with a unique anchor skip the suffix sort.
    """
    window_counts = np.diff(Texts.of(passages).offsets) - window_length + 1
    has_shared_anchor = pd.Index(anchors).duplicated(keep=False)
    candidates = Texts.of(passages.filter(has_shared_anchor))
    is_window = _is_window_start(candidates, window_length)
    distinct_doc_ids, doc_ranks = np.unique(doc_ids, return_inverse=True)
    doc_rank_by_byte = np.repeat(
        doc_ranks[has_shared_anchor].astype(np.int32), np.diff(candidates.offsets)
    )
    doc_rank_by_byte[~is_window] = len(distinct_doc_ids)

    suffix_array = build_suffix_array(candidates.data)
    run_ids = np.cumsum(
        compute_permuted_lcp(candidates.data, suffix_array)[suffix_array]
        < window_length,
        dtype=np.int32,
    )
    min_rank_by_run = np.full(len(suffix_array) + 1, len(distinct_doc_ids), np.int32)
    np.minimum.at(min_rank_by_run, run_ids, doc_rank_by_byte[suffix_array])
    doc_rank_by_byte[suffix_array] = min_rank_by_run[run_ids]

    earliest_doc_by_window = np.repeat(doc_ids, window_counts)
    earliest_doc_by_window[np.repeat(has_shared_anchor, window_counts)] = (
        distinct_doc_ids[doc_rank_by_byte[is_window]]
    )
    return earliest_doc_by_window, lengths_to_offsets(window_counts)


def _remove_spans(block: pa.Table, spans: pa.Table) -> pa.Table:
    texts = Texts.of(block["text"])
    # Merge intervals: with starts and ends sorted independently, a run continues until a start exceeds the previous end.
    starts, ends = (
        np.sort(from_list_array(spans[name])[0]) for name in ("starts", "ends")
    )
    text_indices = np.searchsorted(texts.offsets, starts, "right")
    run_offsets = find_run_offsets(text_indices, np.cumsum(starts > np.roll(ends, 1)))
    starts = starts[run_offsets[:-1]]
    ends = ends[run_offsets[1:] - 1]

    kept_bytes, _ = gather_slices(
        texts.data,
        np.append(0, ends),
        np.append(starts, len(texts.data)) - np.append(0, ends),
    )
    offsets = np.searchsorted(starts, texts.offsets)
    text_starts = np.repeat(texts.offsets[:-1], np.diff(offsets))
    sizes = np.diff(texts.offsets)
    removed_spans = [starts - text_starts, ends - text_starts]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": sizes,
            "removed": to_list_array(
                pa.StructArray.from_arrays(removed_spans, ["start", "end"]), offsets
            ),
            "kept": Texts(
                kept_bytes, lengths_to_offsets(sizes - row_sums(ends - starts, offsets))
            ).to_arrow(),
        }
    )
