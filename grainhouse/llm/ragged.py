"""Ragged array utilities for use within a task. Variable-length rows are stored as a flat array plus row offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def gather_slices(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Copy slices of `values` into a (values, offsets) pair, in batches to avoid building the full index array."""
    offsets = lengths_to_offsets(lengths)
    gathered = np.empty(offsets[-1], values.dtype)
    for start_row, end_row in iter_batch_ranges(offsets, 1 << 16):
        gathered[offsets[start_row] : offsets[end_row]] = values[
            concat_ranges(starts[start_row:end_row], lengths[start_row:end_row])
        ]
    return gathered, offsets


def take_rows(
    values: np.ndarray, offsets: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows at `row_indices` as (values, offsets), preserving the given order and any duplicates."""
    starts = offsets[row_indices]
    return gather_slices(values, starts, offsets[row_indices + 1] - starts)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for empty rows."""
    sums = np.zeros(len(offsets) - 1, values[:0].sum().dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive runs in which all `columns` are constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each row, returning (values, offsets)."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, offsets)


def count_occurrences_per_row(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its hash occurs in the same row."""
    keys = hashes ^ np.repeat(mix64(np.arange(len(offsets) - 1)), np.diff(offsets))
    order = np.argsort(keys)
    run_lengths = np.diff(find_run_offsets(keys[order]))
    counts = np.empty(len(keys), np.int64)
    counts[order] = np.repeat(run_lengths, run_lengths)
    return counts


def iter_batch_ranges(
    offsets: np.ndarray, max_elements: int
) -> Iterator[tuple[int, int]]:
    """Yield consecutive row ranges of at most `max_elements` elements. An oversized row gets its own batch."""
    start_row = 0
    while start_row < len(offsets) - 1:
        end_row = max(
            start_row + 1,
            int(np.searchsorted(offsets, offsets[start_row] + max_elements, "right"))
            - 1,
        )
        yield start_row, end_row
        start_row = end_row


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finaliser."""
    hashes = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> 30
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> 27
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> 31
    return hashes


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def from_list_array(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow column of numeric lists to (values, offsets)."""
    list_array = column.combine_chunks()
    return list_array.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        list_array.value_lengths().to_numpy()
    )
