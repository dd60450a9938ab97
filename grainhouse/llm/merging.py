"""Vectorized byte-pair encoding (BPE) merges over a batch of symbol sequences.

The sequences are stored in one ragged array. Each round merges the best-ranked pair of every
sequence, taking the leftmost on ties, until no mergeable pairs remain.
"""

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd

from grainhouse.llm.ragged import lengths_to_offsets, concat_ranges

_NO_MERGE_RANK = 1 << 30

# The vectorized path takes one round per merge, so longer sequences are merged individually with a priority queue.
_MAX_VECTORIZED_LENGTH = 256


class MergeTable:
    """The BPE merge rules of a vocabulary. Symbols are token ids, and -1 is a sentinel that never merges."""

    def __init__(self, merges: Mapping[tuple[int, int], tuple[int, int]]):
        """Build the table from a mapping of (left, right) symbol pairs to (rank, merged symbol)."""
        self._pairs = pd.Index([left << 32 | right for left, right in merges])
        self._ranks, self._results = map(
            np.array, zip(*merges.values(), (_NO_MERGE_RANK, -1))
        )

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to each sequence and return the resulting symbols as values and offsets."""
        symbols = symbols.copy()
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        short_rows = np.flatnonzero((lengths > 1) & (lengths <= _MAX_VECTORIZED_LENGTH))
        for row in np.flatnonzero(lengths > _MAX_VECTORIZED_LENGTH):
            merged = self._by_queue(symbols[offsets[row] : offsets[row + 1]].tolist())
            symbols[starts[row] : starts[row] + len(merged)], lengths[row] = (
                merged,
                len(merged),
            )
        self._in_step(symbols, starts, lengths, short_rows)
        return symbols[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left << 32 | right)

    def _in_step(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        active: np.ndarray,
    ) -> None:
        """Merge the `active` sequences in place, writing each at its start in `symbols` and updating `lengths`."""
        buffer = np.insert(
            symbols[concat_ranges(starts[active], lengths[active])],
            np.cumsum(lengths[active]),
            -1,
        )
        merges = self._merge_of(buffer, np.roll(buffer, -1))
        while len(active):
            widths = lengths[active] + 1
            buffer_starts = lengths_to_offsets(widths)[:-1]
            best = np.minimum.reduceat(
                self._ranks[merges] << 32 | np.arange(len(buffer)), buffer_starts
            )
            can_merge = best >> 32 < _NO_MERGE_RANK
            done = active[~can_merge]
            symbols[concat_ranges(starts[done], lengths[done])] = buffer[
                concat_ranges(buffer_starts[~can_merge], lengths[done])
            ]

            pos = best[can_merge] & 0xFFFFFFFF
            buffer[pos] = self._results[merges[pos]]
            merges[pos - 1] = self._merge_of(buffer[pos - 1], buffer[pos])
            merges[pos] = self._merge_of(buffer[pos], buffer[pos + 2])
            keep_mask = np.repeat(can_merge, widths)
            keep_mask[pos + 1] = False
            buffer = buffer[keep_mask]
            merges = merges[keep_mask]
            active = active[can_merge]
            lengths[active] -= 1

    def _by_queue(self, symbols: list[int]) -> list[int]:
        symbols = [-1, *symbols, -1]
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))
        queue = []

        def enqueue_pair(pos: int) -> None:
            pair = symbols[pos] << 32 | symbols[next_pos[pos]]
            if pair in self._pairs:
                merge = self._pairs.get_loc(pair)
                heapq.heappush(
                    queue,
                    (self._ranks.item(merge), pos, pair, self._results.item(merge)),
                )

        for pos in range(1, len(symbols) - 2):
            enqueue_pair(pos)
        while queue:
            _, pos, pair, result = heapq.heappop(queue)
            right = next_pos[pos]
            if symbols[pos] << 32 | symbols[right] == pair:
                symbols[pos], symbols[right] = result, -1
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                enqueue_pair(prev_pos[pos])
                enqueue_pair(pos)
        return [symbol for symbol in symbols if symbol >= 0]
