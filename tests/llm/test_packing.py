"""Test chunking against the tokenizers library, and sequence packing against its invariants and a naive best fit."""

from itertools import accumulate, groupby
from random import Random

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from grainhouse.llm.packing import pack_best_fit, pack_sequences
from grainhouse.llm.queries import PACKING_TOKENIZER, get_tokenizer_path
from grainhouse.llm.tokenization import tokenize_and_chunk
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint, item string, offset string"


def collect_validated_sequences(packed_df, capacity):
    """Return the document IDs in each sequence, asserting that it has no gaps and does not exceed capacity."""
    sequences = []
    placements = collect_sorted_rows(
        packed_df.fillna(0, "length"), "sequence_id", "offset", "length", "doc_id"
    )
    for _, rows in groupby(placements, key=lambda row: row[0]):
        _, offsets, lengths, doc_ids = zip(*rows)
        *starts, end = accumulate(lengths, initial=0)
        assert list(offsets) == starts and end <= capacity
        sequences.append(doc_ids)
    return sequences


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_chunk_token_ids_match_tokenizers_library(documents, name):
    rng = Random(23)
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    fragments = [*"aAΣσéİ's1.,!<|> \ń \x1c", "'ll", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *("a " * word_count for word_count in (62, 63, 64, 127, 128)),
    ]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    expected = []
    for doc_id, text in enumerate(texts):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = np.split(token_ids, range(64, len(token_ids), 64))
        expected += [
            (doc_id, index, 64 * index, len(chunk), chunk.tobytes())
            for index, chunk in enumerate(chunks)
        ]
    assert (
        collect_sorted_rows(
            tokenize_and_chunk(
                documents(list(enumerate(texts))), get_tokenizer_path(name), 64, 1
            )
        )
        == expected
    )


def test_best_fit_selects_fullest_bin_that_fits():
    rng = Random(24)
    lengths = [rng.randint(0, 50) for _ in range(500)]
    bin_loads = {}
    for item_index, (length, bin_id, offset) in enumerate(
        zip(lengths, *pack_best_fit(lengths, 50))
    ):
        feasible_loads = [load for load in bin_loads.values() if load + length <= 50]
        assert (offset, bin_id in bin_loads) == (
            max(feasible_loads, default=0),
            bool(feasible_loads),
        )
        assert bin_loads.get(bin_id, 0) == offset and (
            feasible_loads or bin_id == item_index
        )
        bin_loads[bin_id] = offset + length


def test_hierarchical_merge_reduces_padding_from_small_groups(frame):
    rng = Random(25)
    rows = [
        (doc_id, 0, min(int(rng.expovariate(1 / 40)) + 1, 1000), "x", "x")
        for doc_id in range(3000)
    ]
    packed_df = pack_sequences(frame(PIECES_SCHEMA, rows), 1000, group_size=30)
    sequences = collect_validated_sequences(packed_df, 1000)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "length",
        "item",
        "offset",
        "sequence_id",
    ]
    assert sorted(doc_id for doc_ids in sequences for doc_id in doc_ids) == list(
        range(3000)
    )
    assert len(sequences) <= 1.06 * sum(row[2] for row in rows) / 1000
    assert len(sequences) < 0.8 * len(
        collect_validated_sequences(
            pack_sequences(
                frame(PIECES_SCHEMA, rows), 1000, group_size=30, nearly_full=0
            ),
            1000,
        )
    )
    reordered_df = frame(PIECES_SCHEMA, rows[::-1]).repartition(3)
    assert set(sequences) == set(
        collect_validated_sequences(
            pack_sequences(reordered_df, 1000, group_size=30), 1000
        )
    )


def test_hierarchical_merge_terminates_when_no_bins_can_merge(frame):
    chunks_df = frame(
        PIECES_SCHEMA, [(doc_id, 0, 60, None, None) for doc_id in range(200)]
    )
    assert (
        len(
            collect_validated_sequences(
                pack_sequences(chunks_df, 100, group_size=10), 100
            )
        )
        == 200
    )


def test_packs_nulls_ties_and_duplicate_rows(frame):
    rows = [(1, 0, 5, None, None)] * 4 + [
        (None, None, 10, None, None),
        (2, 0, None, None, None),
        (3, 0, 0, None, None),
    ]
    sequences = collect_validated_sequences(
        pack_sequences(frame(PIECES_SCHEMA, rows), 10), 10
    )
    assert (len(sequences), sum(map(len, sequences))) == (3, 7)


def test_chunk_exceeding_sequence_capacity_raises(frame):
    with pytest.raises(PythonException, match="does not fit"):
        pack_sequences(frame(PIECES_SCHEMA, [(1, 0, 11, None, None)]), 10)


def test_empty_input_returns_no_sequences(documents):
    assert (
        pack_sequences(
            tokenize_and_chunk(
                documents([]), get_tokenizer_path(PACKING_TOKENIZER), 64, 1
            ),
            64,
        ).collect()
        == []
    )
