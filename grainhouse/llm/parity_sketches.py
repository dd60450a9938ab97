"""Task-local operations on shingle sets and their parity sketches.

Each shingle flips the sketch bit indexed by its hash. Shingles shared by two sets cancel out,
so the Hamming distance between two sketches is at most the size of the sets' symmetric difference.
The full sketch has one bit per hash value and is never materialized. It is used in two forms:

- split into *segments*, each represented by an XOR digest of its bits, to serve as join keys;
- *folded* to a few bits per shingle, to prune pairs before their sets are compared.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from grainhouse.llm.ragged import (
    distinct_per_row,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from grainhouse.llm.texts import Texts

# The maximum set size in each band.
_BAND_LIMITS = np.unique(np.ceil(1.4 ** np.arange(66)).astype(np.int64))
_WORDS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class ShingleSets:
    """Sets of shingle hashes, each in ascending order."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


@dataclass(frozen=True)
class SketchSegments:
    """Segment `keys` per sketch, with its set index (`owners`) and maximum differing segments (`tolerances`)."""

    keys: np.ndarray
    offsets: np.ndarray
    owners: np.ndarray
    tolerances: np.ndarray


def build_shingle_sets(texts: Texts, size: int) -> ShingleSets:
    """Hash the distinct `size`-word shingles of each text, lowercasing A-Z. A shorter text is one shingle."""
    words = texts.lower().words()
    shingles = words.ngrams(size)
    counts = np.diff(words.offsets)
    short_rows = np.flatnonzero((counts > 0) & (counts < size))
    positional_hashes = mix64(
        words.hashes[concat_ranges(words.offsets[short_rows], counts[short_rows])]
        + mix64(concat_ranges(0, counts[short_rows]))
    )
    hashes = np.insert(
        shingles.hashes,
        shingles.offsets[short_rows],
        row_sums(positional_hashes, lengths_to_offsets(counts[short_rows])),
    )
    return ShingleSets(
        *distinct_per_row(
            hashes,
            lengths_to_offsets(np.maximum(np.diff(shingles.offsets), counts > 0)),
        )
    )


def build_sketch_segments(sets: ShingleSets, threshold: Fraction) -> SketchSegments:
    """Segment each set's sketch for its own size band and every higher band that could contain a similar set.

    Two similar sets are matched in the larger set's band. Their symmetric difference is at most that
    band's tolerance, so by the pigeonhole principle at most that many of their segments differ.
    """
    nonempty_rows = np.flatnonzero(sets.sizes)
    sizes, (num, denom) = sets.sizes[nonempty_rows], threshold.as_integer_ratio()
    min_band, max_band = np.searchsorted(_BAND_LIMITS, [sizes, sizes * denom // num])
    set_ids = np.repeat(nonempty_rows, max_band - min_band + 1)
    bands = concat_ranges(min_band, max_band - min_band + 1)
    tolerances = 2 * _BAND_LIMITS[bands] * (denom - num) // (denom + num)
    # Extra segments let key selection skip those that are empty or contain only boilerplate.
    counts = 3 * tolerances // 2 + 16
    offsets = lengths_to_offsets(counts)
    lengths = sets.sizes[set_ids]

    hashes = sets.hashes[concat_ranges(sets.offsets[set_ids], lengths)]
    segment_ids = np.repeat(offsets[:-1], lengths) + (
        (hashes >> 33).astype(np.int64) * np.repeat(counts, lengths) >> 31
    )
    keys = mix64(concat_ranges(bands << 32, counts))
    np.bitwise_xor.at(keys, segment_ids, mix64(hashes))
    return SketchSegments(keys, offsets, set_ids, tolerances)


def select_join_keys(
    sets: ShingleSets,
    threshold: Fraction,
    count_lookup: Callable[[np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Select segment keys per set so that any two similar sets share at least one. Returns values and offsets.

    Uses prefix filtering: of the segments two similar sets share, the rarest in the corpus is among the
    `tolerance + 1` rarest of each. Only segments that occur more than once can match, so most sets get no key.
    """
    segments = build_sketch_segments(sets, threshold)
    counts = count_lookup(segments.keys)
    shared = np.flatnonzero(counts > 1)
    shared_offsets = np.searchsorted(shared, segments.offsets)
    n_keys = np.maximum(
        segments.tolerances + 1 - (np.diff(segments.offsets) - np.diff(shared_offsets)),
        0,
    )
    rarest_first = shared[
        np.lexsort((counts[shared], offsets_to_row_indices(shared_offsets)))
    ]
    keys = segments.keys[rarest_first[concat_ranges(shared_offsets[:-1], n_keys)]]
    return keys, np.searchsorted(
        np.repeat(segments.owners, n_keys), np.arange(len(sets.offsets))
    )


def build_folded_sketches(sets: ShingleSets) -> np.ndarray:
    """Build one row of 64-bit words per set, sized at about two bits per shingle of an average set."""
    width = len(sets.hashes) // (32 * len(sets.sizes)) + 1
    return _build_parity_bitmaps(
        len(sets.sizes),
        width,
        offsets_to_row_indices(sets.offsets),
        (sets.hashes % (64 * width)).astype(np.int64),
    )


def filter_similar_pairs(
    sets: ShingleSets, left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate pairs of sets whose Jaccard similarity is at least `threshold`.

    Applies three increasingly tight bounds on the symmetric difference: the difference in size, the
    Hamming distance between the sketches, and the exact value.
    """
    sizes, (num, denom) = sets.sizes, threshold.as_integer_ratio()

    def prune_pairs(differences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        within_bound = differences * (denom + num) <= (sizes[left] + sizes[right]) * (
            denom - num
        )
        return left[within_bound], right[within_bound]

    left, right = prune_pairs(np.abs(sizes[left] - sizes[right]))
    left, right = prune_pairs(
        hamming_distances(build_folded_sketches(sets), left, right)
    )
    return (
        prune_pairs(_count_symmetric_differences(sets, left, right))
        if len(left)
        else (left, right)
    )


def _count_symmetric_differences(
    sets: ShingleSets, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact symmetric difference sizes, using bitmaps with one bit per shingle found in multiple sets."""
    _, shingle_ids, set_counts = np.unique(
        sets.hashes, return_inverse=True, return_counts=True
    )
    is_shared = set_counts[shingle_ids] > 1
    columns = np.cumsum(set_counts > 1)
    rows = offsets_to_row_indices(sets.offsets)[is_shared]
    bits = columns[shingle_ids[is_shared]]
    bitmaps = _build_parity_bitmaps(len(sets.sizes), columns[-1] // 64 + 1, rows, bits)
    n_unshared = row_sums(~is_shared, sets.offsets)
    return (
        hamming_distances(bitmaps, left, right) + n_unshared[left] + n_unshared[right]
    )


def hamming_distances(
    bitmaps: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the differing bits for each given pair of rows in `bitmaps`."""
    distances = np.zeros(len(left), np.int64)
    batch_size = _WORDS_PER_BATCH // bitmaps.shape[1] + 1
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        distances[batch] = np.bitwise_count(
            bitmaps[left[batch]] ^ bitmaps[right[batch]]
        ).sum(axis=1)
    return distances


def _build_parity_bitmaps(
    height: int, width: int, rows: np.ndarray, bits: np.ndarray
) -> np.ndarray:
    words = np.zeros(height * width, np.uint64)
    np.bitwise_xor.at(
        words, rows * width + (bits >> 6), np.uint64(1) << (bits & 63).astype(np.uint64)
    )
    return words.reshape(height, width)
