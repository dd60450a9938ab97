"""Test PII detection against reference regular expressions and held-out sentences. All values are synthetic."""

import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from grainhouse.llm.pii.boosting import (
    fit_boosted_trees,
    calibrate_model,
    find_precision_threshold,
)
from grainhouse.llm.pii.detector import fit_pii_detector
from grainhouse.llm.pii.examples import ANNOTATED_SCHEMA, generate_annotated_examples
from grainhouse.llm.pii.patterns import find_base_spans
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS

FRAGMENTS = [
    *"a@.-+_ ()09é\n",
    "b@c.d",
    "1.2",
    "255.",
    "256",
    "007.",
    "4111 1111 ",
    "000000",
    "+49 30 ",
    "٣",
]

REDACTIONS = [
    ("Write to jo.doe+x@mail.example.com.", "Write to <EMAIL>."),
    ("It is jo [at] example [dot] org now", "It is <EMAIL> now"),
    ("😀 from 192.0.2.17 and 2001:db8:85a3::8a2e", "😀 from <IP> and <IP>"),
    ("Card 4111 1111 1111 1111 12/27", "Card <CARD> 12/27"),
    ("Dial +1 (202) 555-0143 or (202) 555-0188", "Dial <PHONE> or <PHONE>"),
    ("Tel. 030 123456, SSN 123-45-6789", "Tel. <PHONE>, SSN <SSN>"),
    ("Pay to DE89 3704 0044 0532 0130 00 soon", "Pay to <IBAN> soon"),
    (f'token = "{"0f3a9c1e" * 5}"', 'token = "<SECRET>"'),
    ("She was born on 14 March 1981.", "She was born on <BIRTHDATE>."),
]
NON_PII_TEXTS = [
    f"fixed in commit {'0f3a9c1e' * 5}",
    "published 14 March 1981",
    "order 4111111111111112",
    "at 12:30:45, CC BY 4.0",
]


@pytest.fixture(scope="module")
def detector(spark):
    return fit_pii_detector(generate_annotated_examples(spark))


def find_expected_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(digits):
        return (
            sum(digits[::-2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        ) % 10 == 0

    rules_by_kind = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return {
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules_by_kind.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    }


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=6, max_size=40).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert sorted(span[:3] for span in find_base_spans(text)) == sorted(
        find_expected_spans(text)
    )


def test_held_out_recall_beats_regex_baseline_with_few_false_positives(spark, detector):
    examples = generate_annotated_examples(spark, count=2000, seed=1).collect()
    detections = detector.find([example.text for example in examples])

    def compute_recall(spans_per_example):
        return np.mean(
            [
                any(
                    span.start <= true_span.start and true_span.end <= span.end
                    for span in spans
                )
                for example, spans in zip(examples, spans_per_example)
                for true_span in example.spans
            ]
        )

    assert (
        compute_recall(detections)
        >= 0.95
        > 2 * compute_recall([find_base_spans(example.text) for example in examples])
    )
    false_positives = [
        any(span.probability for span in spans)
        for row, spans in zip(examples, detections)
        if not row.spans
    ]
    assert np.mean(false_positives) <= 0.02


def test_redaction_uses_format_and_context(detector, documents):
    cases = [
        *REDACTIONS,
        *((text, text) for text in [*NON_PII_TEXTS, *EDGE_CASE_TEXTS]),
    ]
    docs_df = documents([(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    redacted = collect_sorted_rows(
        docs_df.select("doc_id", detector.redact(col("text")))
    )
    assert redacted == [(doc_id, text) for doc_id, (_, text) in enumerate(cases)]


def test_overlapping_base_spans_are_preserved(detector, documents):
    docs_df = documents([(1, "é +4111 1111 1117@x.y"), (2, None)])
    (_, spans), (_, null_text_spans) = collect_sorted_rows(
        docs_df.select("doc_id", detector.spans(col("text")))
    )
    base_spans = [span[:3] for span in spans if span.probability is None]
    assert base_spans == [("phone", 2, 17), ("card", 3, 17), ("email", 13, 21)]
    assert null_text_spans == []
    assert documents([]).select(detector.spans(col("text"))).collect() == []


def test_detects_pii_after_long_repetitive_text_in_linear_time(detector):
    start_time = time.process_time()
    for fragment in ("a", "7", "1.", "+1 ", "a@", "a.b-"):
        text = fragment * (200_000 // len(fragment)) + " ; end@example.com"
        assert detector.find([text])[0][-1][:3] == ("email", len(text) - 15, len(text))
    assert time.process_time() - start_time < 60


def test_boosted_trees_learn_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(22)
    features = rng.random((9000, 4))
    true_probs = np.where((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6), 0.9, 0.1)
    labels = rng.random(9000) < true_probs
    model = calibrate_model(
        fit_boosted_trees(features[:3000], labels[:3000], trees=15, depth=3),
        features[3000:6000],
        labels[3000:6000],
    )
    predicted_probs = model.probabilities(features[6000:])
    assert np.abs(predicted_probs - true_probs[6000:]).mean() < 0.06
    assert (
        find_precision_threshold(predicted_probs, labels[6000:], precision=0.8) == 0.5
    )
    assert (
        find_precision_threshold(predicted_probs, np.zeros(3000, bool), precision=0.8)
        == np.inf
    )


def test_training_without_candidates_raises(frame):
    with pytest.raises(ValueError, match="too few"):
        fit_pii_detector(frame(ANNOTATED_SCHEMA, [(None, None), ("nothing here", [])]))
