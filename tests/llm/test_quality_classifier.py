"""Test the quality classifier on held-out documents, and its FTRL updates against the published formulas."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from grainhouse.llm.quality_classifier import FtrlParams, fit_quality_classifier
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_low_quality_text(rng, text):
    """Return a random low-quality variant of the text: all caps, a navigation menu, a repeated phrase or spam."""
    words = text.split()
    return rng.choice(
        [
            "!! ".join(words).upper(),
            " | ".join(words),
            " ".join(words[:6] * (len(words) // 6)),
            " ".join(rng.choice([word, "cheap pills", "click here"]) for word in words),
        ]
    )


@pytest.fixture(scope="module")
def labelled():
    rng = Random(5)
    texts = [generate_text(rng, rng.randint(30, 300)) for _ in range(600)]
    return [
        (
            (doc_id, text, 1)
            if doc_id % 4
            else (doc_id, generate_low_quality_text(rng, text), 0)
        )
        for doc_id, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def classifier(documents, frame, labelled):
    labels_df = frame(
        LABELS_SCHEMA, [(doc_id, label) for doc_id, _, label in labelled[:400]]
    )
    return fit_quality_classifier(documents([row[:2] for row in labelled]), labels_df)


def collect_scores(classifier, docs_df):
    return [
        score
        for _, score in collect_sorted_rows(
            docs_df.select("doc_id", classifier.score(col("text")))
        )
    ]


def test_classifies_held_out_documents_accurately(classifier, documents, labelled):
    scores = collect_scores(classifier, documents([row[:2] for row in labelled[400:]]))
    assert (
        np.mean(
            [
                (score >= 0.5) == label
                for score, (*_, label) in zip(scores, labelled[400:])
            ]
        )
        >= 0.98
    )


def test_scores_full_text_without_truncation(classifier, documents):
    rng = Random(6)
    prefix = generate_text(rng, 20_000)
    suffix = generate_text(rng, 180_000)
    good_score, bad_score = collect_scores(
        classifier,
        documents(
            [(1, f"{prefix} {suffix}"), (2, f"{prefix} {' | '.join(suffix.split())}")]
        ),
    )
    assert bad_score < 0.5 < good_score


def test_edge_case_texts_get_valid_probabilities(classifier, documents):
    scores = collect_scores(classifier, documents(list(enumerate(EDGE_CASE_TEXTS))))
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] == scores[2]


def test_row_order_and_invalid_labels_do_not_affect_weights(
    classifier, documents, frame, labelled
):
    labels = [(doc_id, label) for doc_id, _, label in labelled[:400]]
    labels += [
        labels[0],
        (None, 1),
        (450, None),
        (451, 0),
        (451, 1),
        (452, 7),
        (9999, 0),
    ]
    retrained = fit_quality_classifier(
        documents([row[:2] for row in labelled[::-1]]),
        frame(LABELS_SCHEMA, labels[::-1]),
    )
    assert np.array_equal(retrained.weights, classifier.weights)


def test_untrained_classifier_scores_one_half(documents, frame):
    untrained = fit_quality_classifier(documents([]), frame(LABELS_SCHEMA, []))
    assert collect_scores(untrained, documents([(1, "text"), (2, None)])) == [0.5, 0.5]
    assert collect_scores(untrained, documents([])) == []


def test_ftrl_updates_match_per_coordinate_formulas():
    ftrl = FtrlParams(alpha=0.5, beta=1.0, l1=0.1, l2=0.2)
    rng = Random(7)
    z = np.zeros(5)
    n = np.zeros(5)
    expected_z = [0.0] * 5
    expected_n = [0.0] * 5
    for _ in range(50):
        features, label = {
            bucket: rng.random() for bucket in rng.sample(range(5), 3)
        }, rng.randrange(2)
        ftrl.learn(
            z, n, np.array(list(features)), np.array(list(features.values())), label
        )
        thresholded_z = [
            0 if abs(value) <= 0.1 else value - math.copysign(0.1, value)
            for value in expected_z
        ]
        weights = [
            -z_i / ((1.0 + math.sqrt(n_i)) / 0.5 + 0.2)
            for z_i, n_i in zip(thresholded_z, expected_n)
        ]
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(weights[bucket] * value for bucket, value in features.items())
                )
            )
            - label
        )
        for bucket, value in features.items():
            sigma = (
                math.sqrt(expected_n[bucket] + (error * value) ** 2)
                - math.sqrt(expected_n[bucket])
            ) / 0.5
            expected_z[bucket] += error * value - sigma * weights[bucket]
            expected_n[bucket] += (error * value) ** 2
    assert np.allclose([z, n], [expected_z, expected_n])
