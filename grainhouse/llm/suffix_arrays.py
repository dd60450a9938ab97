"""Suffix array construction by induced sorting, and longest common prefix (LCP) arrays, for a single shard.

Implements SA-IS (Nong, Zhang and Chan, 2009) and the permuted LCP array (Kärkkäinen, Manzini
and Puglisi, 2009), vectorized with numpy to process many suffixes per step.
"""

import numpy as np

from grainhouse.llm.ragged import lengths_to_offsets
from grainhouse.llm.texts import sliding_uint64

_PENDING_SLOT = -1
_BATCH_INDICES = np.arange(1 << 14)


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start position of every suffix of the byte array `data`, in lexicographic order."""
    symbols = np.zeros(len(data) + 1, np.int32)
    symbols[:-1] = data.astype(np.int32) + 1
    return _sort_suffixes(symbols)[1:]


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, for each position, the LCP length of its suffix and the preceding suffix in `suffix_array`.

    If both suffixes are preceded by the same byte, the value is one less than at the previous position.
    Only the remaining (irreducible) suffixes are compared, eight bytes at a time.
    """
    size = len(data)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    prev_byte = np.concatenate([[-1], data[:-1], [-2]], dtype=np.int16)
    irreducible = np.flatnonzero(prev_byte[:size] != prev_byte[predecessors])

    uint64_windows = sliding_uint64(data)
    match_ends = np.zeros(size, np.int32)
    left = irreducible
    right = predecessors[irreducible]
    while len(irreducible):
        diff_bits = uint64_windows[left] ^ uint64_windows[right]
        matched_bytes = np.minimum(
            np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3,
            size - np.maximum(left, right),
        )
        match_ends[irreducible] = left + matched_bytes
        is_full_match = matched_bytes == 8
        irreducible = irreducible[is_full_match]
        left = left[is_full_match] + 8
        right = right[is_full_match] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of `symbols`, which must end with a unique 0 sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffixes(symbols)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    lms_indices = np.full(len(symbols), -1, np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))

    buckets = _Buckets(symbols, is_s_type)
    lms_order = lms_indices[buckets.induce(lms_positions)]
    lms_order = lms_order[lms_order >= 0]
    _break_ties(lms_order, _rank_lms_substrings(symbols, lms_positions, lms_order))
    return buckets.induce(lms_positions[lms_order])


def _break_ties(lms_order: np.ndarray, ranks: np.ndarray) -> None:
    """Recursively sort equally ranked substrings in `lms_order` by the ranks that follow them, in place.

    A comparison stops at the first unique rank, so the recursion needs only the first of each run of unique ranks.
    """
    is_tied = (np.bincount(ranks) > 1)[ranks]
    if is_tied.any():
        required_indices = np.flatnonzero(is_tied | np.roll(is_tied, 1) | (ranks == 0))
        dense_ranks = (
            np.cumsum(np.bincount(ranks[required_indices]) > 0, dtype=np.int32) - 1
        )
        sorted_indices = required_indices[
            _sort_suffixes(dense_ranks[ranks[required_indices]])
        ]
        lms_order[is_tied[lms_order]] = sorted_indices[is_tied[sorted_indices]]


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next suffix), determined by the first differing symbol."""
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    is_ascending = symbols[run_ends] < symbols[run_ends + 1]
    return np.append(np.repeat(is_ascending, np.diff(run_ends, prepend=-1)), True)


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Rank the substrings between consecutive leftmost S-type (LMS) positions, given their sorted `lms_order`."""
    starts = lms_positions[lms_order]
    lengths = (np.diff(lms_positions, append=len(symbols) - 1) + 1)[lms_order]
    is_new = np.append(True, lengths[1:] != lengths[:-1])
    tied_indices, offset = np.flatnonzero(~is_new), 0
    while len(tied_indices):
        differs = (
            symbols[starts[tied_indices] + offset]
            != symbols[starts[tied_indices - 1] + offset]
        )
        is_new[tied_indices[differs]] = True
        offset += 1
        tied_indices = tied_indices[~differs & (lengths[tied_indices] > offset)]
    ranks = np.empty(len(lms_order), np.int32)
    ranks[lms_order] = np.cumsum(is_new) - 1
    return ranks


class _Buckets:
    """Suffix array layout with one bucket per symbol, where L-type suffixes precede S-type suffixes."""

    def __init__(self, symbols: np.ndarray, is_s_type: np.ndarray):
        type_counts = np.bincount(
            2 * symbols + is_s_type, minlength=2 * symbols.max() + 2
        )
        bounds = lengths_to_offsets(type_counts)[::2]
        self._symbols = symbols
        self._heads = bounds[:-1]
        self._tails = len(symbols) - bounds[1:]
        self._for_smaller = np.repeat(np.arange(len(type_counts)) % 2 == 1, type_counts)
        downcast_symbols = symbols.astype(np.min_scalar_type(len(bounds)))
        self._larger_before = np.roll(downcast_symbols * ~is_s_type, 1)
        self._smaller_before = np.roll(downcast_symbols * is_s_type, 1)

    def induce(self, seeds: np.ndarray) -> np.ndarray:
        """Place `seeds` at their bucket tails, then induce L-type suffixes forwards and S-type suffixes backwards."""
        # Empty slots hold suffix 0, from which nothing is induced.
        suffix_array = np.where(self._for_smaller, np.int32(0), np.int32(_PENDING_SLOT))
        seeds, tails = seeds[::-1], self._tails.copy()
        for start in range(0, len(seeds), len(_BATCH_INDICES)):
            batch = seeds[start : start + len(_BATCH_INDICES)]
            _append_to_buckets(suffix_array[::-1], tails, batch, self._symbols[batch])
        _induce_sort(suffix_array, self._heads.copy(), self._larger_before)
        suffix_array[1:][self._for_smaller[1:]] = _PENDING_SLOT
        _induce_sort(suffix_array[::-1], self._tails.copy(), self._smaller_before)
        return suffix_array


def _induce_sort(
    suffix_array: np.ndarray, heads: np.ndarray, predecessor_buckets: np.ndarray
) -> None:
    """Scan `suffix_array` and append each suffix's predecessor to its bucket, skipping bucket 0.

    All slots before the first pending slot are final, so they are processed as a batch.
    """
    offset, batch_size = 0, 256
    while offset < len(suffix_array):
        batch = suffix_array[offset : offset + batch_size].astype(np.int64)
        first_pending = batch.argmin()
        if batch[first_pending] == _PENDING_SLOT:
            batch = batch[:first_pending]
        buckets = predecessor_buckets[batch]
        (active_indices,) = buckets.nonzero()
        _append_to_buckets(
            suffix_array, heads, batch[active_indices] - 1, buckets[active_indices]
        )
        offset = offset + len(batch)
        batch_size = min(3 * len(batch) + 256, len(_BATCH_INDICES))


def _append_to_buckets(
    suffix_array: np.ndarray,
    heads: np.ndarray,
    suffixes: np.ndarray,
    buckets: np.ndarray,
) -> None:
    """Append `suffixes`, in the given order, to their buckets and advance the buckets' `heads`."""
    sort_order = buckets.argsort(kind="stable")
    buckets = buckets[sort_order].astype(np.int64)
    positions = _BATCH_INDICES[: len(sort_order)]
    # With repeated indices the last write wins: first each bucket's earliest position, then its last slot.
    reversed_buckets = buckets[::-1].copy()
    heads[reversed_buckets] -= positions[::-1]
    slots = heads[buckets] + positions
    suffix_array[slots] = suffixes[sort_order]
    heads[buckets] = slots + 1
