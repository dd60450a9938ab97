"""Test quality metrics against a pure Python reference, and the false rejection bound of the calibrated cutoffs."""

import re
from collections import Counter
from fractions import Fraction
from math import comb
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from grainhouse.llm.quality_rules import (
    _choose_cutoff,
    apply_rules,
    calibrate_cutoffs,
    compute_quality_metrics,
    max_tolerated_errors,
)
from grainhouse.sources.scratch import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text

LABELS_SCHEMA = "doc_id bigint, quality int"
COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_expected_counts(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_python_reference(documents):
    rng = Random(16)
    repeated_phrase = generate_text(rng, 15)
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 8,
        "x " * 9,
        "a b c d e f g",
        "h",
        generate_text(rng, 200_000),
        ("y" * 80 + "z ") * 20,
    ]
    texts += [
        f"{repeated_phrase} {generate_text(rng, filler_length)} {repeated_phrase}"
        for filler_length in (0, 69, 70, 71)
    ]
    metrics_df = compute_quality_metrics(documents(list(enumerate(texts))), lit(None))
    assert collect_sorted_rows(metrics_df, *COLUMNS) == [
        (doc_id, *compute_expected_counts(text or ""))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("trials", "rate", "level"),
    [(0, 0.1, 0.05), (28, 0.1, 0.05), (29, 0.1, 0.05), (900, 0.02, 0.002)],
)
def test_max_tolerated_errors_matches_exact_binomial_tail(trials, rate, level):
    error_prob = Fraction(str(rate))
    pmf = [
        comb(trials, errors)
        * error_prob**errors
        * (1 - error_prob) ** (trials - errors)
        for errors in range(20)
    ]
    assert max_tolerated_errors(trials, rate, level) == sum(np.cumsum(pmf) <= level) - 1


def test_calibrated_cutoff_rarely_exceeds_target_false_rejection_rate():
    rng, violations = np.random.default_rng(17), 0
    for _ in range(300):
        # Good documents are uniformly distributed. Every bin has so many bad ones that only the binomial test limits the cutoff.
        good_counts = np.bincount(rng.integers(1, 201, 500), minlength=201)
        key_columns = dict.fromkeys(["stratum", "rule"], ["any"] * 201)
        histogram = pa.table(
            {**key_columns, "steps": range(201), "good": good_counts, "bad": [99] * 201}
        )
        cutoff = _choose_cutoff(histogram, rate=0.1, level=0.05)["cutoff"][0].as_py()
        assert cutoff < 0.99
        violations += cutoff < 0.9
    assert violations <= 0.05 * 300


def test_calibrates_cutoffs_per_stratum_and_pools_small_strata(frame):
    rng, rows = Random(18), []
    # (stratum, label, document count, symbols after each word). A symbol ratio normal for code is low quality in prose.
    doc_specs = [
        ("prose", 1, 600, ""),
        ("prose", 0, 40, "##"),
        ("code", 1, 600, "##"),
        ("code", 0, 40, "#" * 12),
    ]
    doc_specs += [
        ("rare", 1, 200, ""),
        (None, 1, 200, ""),
        ("rare", 0, 9, "#"),
        ("unlabelled", None, 2, "#"),
    ]
    for stratum, label, count, symbols in doc_specs:
        rows += [
            (stratum, label, f"{symbols} ".join(generate_text(rng, 40).split()))
            for _ in range(count)
        ]
    docs_df = frame(
        "doc_id bigint, lang string, quality int, text string",
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
    )
    metrics_df = materialize(compute_quality_metrics(docs_df, col("lang")))
    cutoffs_df = calibrate_cutoffs(metrics_df, docs_df)
    assert collect_sorted_rows(cutoffs_df.select("stratum", "n_good").distinct()) == [
        ("code", 600),
        ("prose", 600),
        (None, 400),
    ]
    result_df = apply_rules(metrics_df, cutoffs_df)
    assert collect_sorted_rows(result_df, "doc_id", "kept") == [
        (doc_id, row[1] == 1) for doc_id, row in enumerate(rows)
    ]


@pytest.mark.parametrize("labels", [[], [(1, 1), (1, 1), (2, 0), (3, None), (None, 0)]])
def test_only_base_rules_apply_with_insufficient_labels(documents, frame, labels):
    text = generate_text(Random(19), 50)
    docs_df = documents(
        [(1, text), (2, text.replace(" ", "### ")), (3, None), (None, text)]
    )
    metrics_df = compute_quality_metrics(docs_df, col("stratum"))
    result_df = apply_rules(
        metrics_df, calibrate_cutoffs(metrics_df, frame(LABELS_SCHEMA, labels))
    )
    assert collect_sorted_rows(result_df, "doc_id", "kept") == [
        (1, True),
        (2, True),
        (3, False),
        (None, True),
    ]


def test_empty_input_returns_no_rows(documents, frame):
    metrics_df = compute_quality_metrics(documents([]), lit("all"))
    assert (
        apply_rules(
            metrics_df, calibrate_cutoffs(metrics_df, frame(LABELS_SCHEMA, [(1, 1)]))
        ).collect()
        == []
    )
