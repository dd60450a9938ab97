"""Text batches stored as a single UTF-8 byte array, with words and word n-grams as 64-bit hashes."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from grainhouse.llm.ragged import (
    iter_batch_ranges,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)

# To bound memory use, a task processes this many bytes of text at a time, or a single longer text.
SLICE_BYTES = 1 << 20

# Alphabets are lookup tables marking which of the 256 byte values can be part of a word.
NOT_WHITESPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(
    chr(byte) in string.ascii_letters + string.digits for byte in range(256)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ODD_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_LONG_SPAN_THRESHOLD = 64


@dataclass(frozen=True)
class Texts:
    """A batch of texts, where text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Build a batch from an Arrow column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = (
                column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
            )
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:end].tobytes()
            for start, end in pairwise(self.offsets.tolist())
        )

    def to_arrow(self) -> pa.Array:
        """Convert the texts to a binary Arrow array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def slices(self, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
        """Yield consecutive slices of the batch without splitting any text."""
        for start, end in iter_batch_ranges(self.offsets, max_bytes):
            offsets = self.offsets[start : end + 1]
            yield Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def lower(self) -> Texts:
        """Return the texts with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def within(self, alphabet: bytes) -> np.ndarray:
        """Return a mask of the bytes that are in `alphabet`."""
        return np.frombuffer(self.data.tobytes().translate(alphabet), bool)

    def count(self, alphabet: bytes) -> np.ndarray:
        """Count the bytes of each text that are in `alphabet`."""
        return row_sums(self.within(alphabet), self.offsets)

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of the maximal runs of true values in `mask`, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def words(self, alphabet: bytes = NOT_WHITESPACE) -> Words:
        """Split the texts into words, defined as maximal runs of bytes in `alphabet`."""
        starts, ends = self.runs(self.within(alphabet))
        return Words(
            starts,
            ends,
            hash_spans(self.data, starts, ends - starts),
            np.searchsorted(starts, self.offsets),
        )


@dataclass(frozen=True)
class Words:
    """The byte spans and hashes of all words in a batch, and the `offsets` of each text's words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def ngrams(self, size: int) -> Ngrams:
        """Return all n-grams of `size` words, without crossing text boundaries."""
        counts = np.maximum(np.diff(self.offsets) - size + 1, 0)
        start_indices = concat_ranges(self.offsets[:-1], counts)
        rolling_hashes = self.hashes.copy()
        for step in range(1, size):
            rolling_hashes *= _ODD_MULTIPLIER
            rolling_hashes[:-step] += self.hashes[step:]
        return Ngrams(
            start_indices,
            mix64(rolling_hashes[start_indices]),
            lengths_to_offsets(counts),
        )


@dataclass(frozen=True)
class Ngrams:
    """The index of each n-gram's first word, its hash, and the `offsets` of each text's n-grams."""

    firsts: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset from 0 through `len(data)` as a zero-padded, little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit content hash for each byte span."""
    uint64_windows = sliding_uint64(data)
    hashes = mix64(
        (lengths.astype(np.uint64) * _ODD_MULTIPLIER)
        ^ (uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN_THRESHOLD, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                uint64_windows[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def map_texts(
    text: Column,
    func: Callable[[Texts], pa.Array],
    return_type: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to slices of the `text` column in an Arrow UDF, producing a column of `return_type`."""

    def apply_to_slices(column):
        return pa.concat_arrays(
            [func(texts) for texts in Texts.of(column).slices(slice_bytes)]
        )

    return arrow_udf(apply_to_slices, from_arrow_type(return_type))(text)
