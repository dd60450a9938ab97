"""Test the corpus queries on the sample tables against SQL, the tokenizer libraries and pure Python references."""

import hashlib
import re
import zlib
from itertools import groupby

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from grainhouse.llm import queries, sql
from grainhouse.llm.pii.patterns import BASE_KINDS
from tests.building import read_source
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm import test_substring_dedup
from tests.llm.test_packing import collect_validated_sequences
from tests.llm.test_pii import find_expected_spans


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    return dict(
        sorted(
            (row["doc_id"], row["text"] or "")
            for row in read_source(folder, "documents")
        )
    )


@pytest.fixture(scope="module")
def labels(folder):
    return {row["doc_id"]: row["quality"] for row in read_source(folder, "labels")}


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_quality_scores_are_accurate_on_held_out_split(spark, folder, texts, labels):
    scores = collect_sorted_rows(queries.quality_scores(spark, folder))
    assert [row[:2] for row in scores] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id in texts
    ]
    is_correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, _, predicted in scores
        if held_out and doc_id in labels
    ]
    assert np.mean(is_correct) >= 0.98


def test_contamination_flags_only_documents_containing_benchmark_items(
    spark, folder, texts
):
    def normalise_text(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    benchmark_texts = [
        normalise_text(row["text"]) for row in read_source(folder, "benchmark")
    ]
    expected = [
        (doc_id, any(map(normalise_text(text).__contains__, benchmark_texts)))
        for doc_id, text in texts.items()
    ]
    assert (
        collect_sorted_rows(
            queries.benchmark_contamination(spark, folder), "doc_id", "contaminated"
        )
        == expected
    )


def test_every_license_line_is_matched(spark, folder, texts):
    expected = [
        (doc_id, len(re.findall("(?im)^.*(?:licens|rights).*$", text)))
        for doc_id, text in texts.items()
    ]
    assert (
        collect_sorted_rows(
            queries.license_matches(spark, folder), "doc_id", "n_matches"
        )
        == expected
    )


def test_repeated_substrings_match_brute_force(spark, folder, texts):
    reference_rows = test_substring_dedup.brute_force_substring_dedup(
        list(texts.items()), 50
    )
    expected = [
        (doc_id, size, size - len(deduped_bytes), len(spans), sha256(deduped_bytes))
        for doc_id, size, spans, deduped_bytes in reference_rows
    ]
    assert collect_sorted_rows(queries.repeated_substrings(spark, folder)) == sorted(
        expected
    )


def test_quality_rule_counts_match_sql_and_results_match_labels(spark, folder, labels):
    result_df = queries.quality_rule_verdicts(spark, folder)
    assert_matches_sql(
        result_df.drop("kept", "failed_rules"), sql.BASE_QUALITY_COUNTS, folder
    )
    base_passed_rows = collect_sorted_rows(
        result_df.filter("NOT base_failed"), "doc_id", "kept"
    )
    assert (
        np.mean(
            [
                is_kept == labels[doc_id]
                for doc_id, is_kept in base_passed_rows
                if doc_id in labels
            ]
        )
        >= 0.98
    )
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_archived_pages_match_sql(spark, folder):
    assert_matches_sql(
        queries.archived_pages(spark, folder), sql.ARCHIVED_PAGES, folder
    )


def test_token_counts_match_sentencepiece(spark, folder, texts):
    tokenizer = SentencePieceProcessor(
        model_file=str(queries.get_tokenizer_path(queries.COUNTING_MODEL))
    )
    counts = {doc_id: len(tokenizer.encode(text)) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 4096)
        for doc_id, count in counts.items()
    ]
    assert collect_sorted_rows(queries.token_counts(spark, folder)) == expected


def test_personal_data_includes_all_base_spans(spark, folder, texts):
    pii_rows = collect_sorted_rows(queries.personal_data(spark, folder))
    for text, (_, *counts, digest, spans) in zip(texts.values(), pii_rows, strict=True):
        base_spans = sorted(
            find_expected_spans(text),
            key=lambda span: (span[1], BASE_KINDS.index(span[0])),
        )
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in base_spans]
        assert counts == [
            sum(span[0] == kind for span in base_spans) for kind in BASE_KINDS
        ]
        assert digest == sha256(",".join(expected_spans).encode())
        assert [
            span for span in spans.split(",") if span in expected_spans
        ] == expected_spans
        # The only other PII in the sample is access tokens and numbers adjacent to another number.
        for _, start, end in (
            span.split(":")
            for span in spans.split(",")
            if span and span not in expected_spans
        ):
            assert re.search(
                r'^ "|^[0-9] | [0-9]$', text[int(start) - 2 : int(end) + 2]
            )


def test_packed_sequences_are_nearly_full_and_preserve_all_tokens(spark, folder, texts):
    tokenizer = Tokenizer.from_file(
        str(queries.get_tokenizer_path(queries.PACKING_TOKENIZER))
    )
    packed_df = queries.packed_sequences(spark, folder)
    total_tokens = 0
    chunks_by_doc = groupby(
        collect_sorted_rows(packed_df, "doc_id", "piece", "ids_crc32"),
        key=lambda row: row[0],
    )
    for text, (_, chunks) in zip(texts.values(), chunks_by_doc, strict=True):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        assert [row[2] for row in chunks] == list(
            map(zlib.crc32, np.split(token_ids, range(4096, len(token_ids), 4096)))
        )
        total_tokens += len(token_ids)
    assert len(collect_validated_sequences(packed_df, 4096)) <= total_tokens / 4096 + 2


def test_similar_documents_match_sql(spark, folder):
    assert_matches_sql(
        queries.similar_documents(spark, folder), sql.SIMILAR_DOCUMENTS, folder
    )
