"""Test token counts against the SentencePiece library."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from grainhouse.llm.queries import COUNTING_MODEL, get_tokenizer_path
from grainhouse.llm.texts import Texts
from grainhouse.llm.token_counts import load_token_counter
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text


@pytest.fixture(scope="module")
def counter():
    return load_token_counter(get_tokenizer_path(COUNTING_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(get_tokenizer_path(COUNTING_MODEL)))


def test_counts_match_sentencepiece_for_edge_case_and_long_texts(
    counter, library, documents
):
    rng = Random(21)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        generate_text(rng, 200_000),
        "".join(rng.choices("etaoin", k=50_000)),
        "=" * 9999,
    ]
    texts += [f"x{' ' * n_spaces}y{' ' * n_spaces}" for n_spaces in [*range(40), 5000]]
    counts_df = documents(list(enumerate(texts))).select(
        "doc_id", counter.count(col("text"))
    )
    assert collect_sorted_rows(counts_df) == [
        (doc_id, len(library.encode(text or ""))) for doc_id, text in enumerate(texts)
    ]


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(st.text() | st.text("aeinrst ▁\r\n.-=1é"), max_size=8))
def test_counts_match_sentencepiece_for_arbitrary_batches(counter, library, texts):
    counts = counter.count_texts(Texts.of(pa.array(texts, pa.string())))
    assert counts.tolist() == [len(library.encode(text)) for text in texts]


def test_empty_input_returns_no_counts(counter, documents):
    assert documents([]).select(counter.count(col("text"))).collect() == []
