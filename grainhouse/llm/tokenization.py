"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from grainhouse.llm.ragged import (
    iter_batch_ranges,
    lengths_to_offsets,
    concat_ranges,
    take_rows,
)
from grainhouse.llm.rows import select_id_and_text
from grainhouse.llm.texts import Texts
from grainhouse.llm.word_encoding import Encoder

# Batch sizes in bytes of input text, for encoding distinct words and for emitting token ids.
_ENCODE_BATCH_BYTES = 4 << 20
_OUTPUT_BATCH_BYTES = 1 << 19


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str | Path, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize each full text, append `eos_id`, and split the result into chunks of at most `max_tokens`.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length` and
    `token_ids` (little-endian uint32). A null or empty text yields one chunk containing `eos_id`, and
    duplicate rows yield duplicate chunks. `tokenizer_path` is a local file in the `tokenizers` library's
    format and is only needed on the driver. No special tokens are added.

    If the tokenizer discards whitespace, each distinct word in a batch is encoded only once.
    """
    pickled_encoder = _build_pickled_encoder(
        docs.sparkSession, Path(tokenizer_path).read_bytes()
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or cloudpickle.loads(pickled_encoder)
            # Arrow and the tokenizer have separate allocators, and neither can reuse memory the other has freed.
            pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()
            for start, end in iter_batch_ranges(
                Texts.of(batch["text"]).offsets, _ENCODE_BATCH_BYTES
            ):
                yield from _iter_chunk_batches(
                    batch[start:end], encoder, max_tokens, eos_id
                )

    return select_id_and_text(docs).mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def _build_pickled_encoder(spark: SparkSession, tokenizer_json: bytes) -> bytes:
    """Build and pickle the encoder once, in a Spark task, so the driver does not retain the ~100 MB this takes."""

    def build_encoder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            yield pa.record_batch(
                {
                    "encoder": [
                        cloudpickle.dumps(
                            Encoder(Tokenizer.from_buffer(tokenizer_json))
                        )
                    ]
                }
            )

    return bytes(
        spark.range(1, numPartitions=1)
        .mapInArrow(build_encoder, "encoder binary")
        .collect()[0][0]
    )


def _iter_chunk_batches(
    docs: pa.RecordBatch, encoder: Encoder, max_tokens: int, eos_id: int
) -> Iterator[pa.RecordBatch]:
    units, offsets = _split_encoding_units(
        docs["text"].fill_null(""), encoder.word_by_word
    )
    encoded = encoder.encode(units.dictionary)
    unit_indices = units.indices.to_numpy()
    for start, end in iter_batch_ranges(
        Texts.of(docs["text"]).offsets, _OUTPUT_BATCH_BYTES
    ):
        token_ids, unit_ends = take_rows(
            *encoded, unit_indices[offsets[start] : offsets[end]]
        )
        text_ends = unit_ends[offsets[start : end + 1] - offsets[start]]
        yield _chunk_token_ids(
            docs["doc_id"][start:end],
            np.insert(token_ids, text_ends[1:], eos_id),
            np.diff(text_ends) + 1,
            max_tokens,
        )


def _split_encoding_units(
    texts: pa.Array, split_words: bool
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the units to encode (words or whole texts) as a dictionary array, and the offsets of each text's units."""
    if not split_words:
        return texts.dictionary_encode(), np.arange(len(texts) + 1)
    words = pc.ascii_split_whitespace(texts)
    return words.flatten().dictionary_encode(), lengths_to_offsets(
        words.value_lengths().to_numpy()
    )


def _chunk_token_ids(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // max_tokens)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_indices = concat_ranges(0, chunk_counts)
    chunk_lengths = np.minimum(
        doc_lengths[doc_indices] - chunk_indices * max_tokens, max_tokens
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * max_tokens,
            "length": chunk_lengths,
            "token_ids": Texts(
                token_ids.view(np.uint8),
                token_ids.itemsize * lengths_to_offsets(chunk_lengths),
            ).to_arrow(),
        }
    )
