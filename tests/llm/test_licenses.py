"""Tests for license detection on injected license texts, and for banded alignment against full alignment."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from grainhouse.llm.license_templates import TEMPLATES
from grainhouse.llm.licenses import (
    WINNOW_WINDOW_SIZE,
    align_template,
    build_license_scanner,
    winnow,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, mutate_text, generate_text


@pytest.fixture(scope="module")
def scan(documents):
    matches_col = build_license_scanner().matches(col("text"))
    return lambda texts: [
        matches
        for _, matches in collect_sorted_rows(
            documents(list(enumerate(texts))).select("doc_id", matches_col)
        )
    ]


def test_each_template_matches_only_its_own_license(scan):
    rng = Random(10)
    cases = [
        (name, template)
        for name, templates in TEMPLATES.items()
        for template in templates
    ]
    results = scan(
        [
            f"{generate_text(rng, 20)}\n{template.upper()}\n{generate_text(rng, 20)}"
            for _, template in cases
        ]
    )
    assert [[match[:2] for match in matches] for matches in results] == [
        [(name, 1.0)] for name, _ in cases
    ]


def test_spans_use_code_point_offsets_through_end_of_long_text(scan):
    text = f"😀 é Under the MIT license. {generate_text(Random(11), 300_000)} (CC BY-NC-SA 4.0), all rights reserved"
    (matches,) = scan([text])
    matched_texts = [text[match.start : match.end] for match in matches]
    assert matched_texts == [
        "the MIT license",
        "CC BY-NC-SA 4.0",
        "all rights reserved",
    ]


def test_reports_coverage_for_edited_and_truncated_licenses(scan):
    words = TEMPLATES["MIT"][0].split()
    variants = [" ".join(words[:120]), "\n# ".join(words * 2), " ".join(words[:40])]
    (edited,), (truncated,), repeated_matches, fragment_matches = scan(
        [mutate_text(Random(12), " ".join(words), 15), *variants]
    )
    assert edited.license == truncated.license == "MIT"
    assert 0.85 < edited.coverage < 0.95 and 0.7 < truncated.coverage < 0.78
    assert [match.coverage for match in repeated_matches] == [1.0, 1.0]
    assert fragment_matches == []


def test_ignores_near_misses_edge_cases_and_phrases_split_across_documents(scan):
    texts = [
        "GNU General Public License, version 9",
        "all rights",
        "reserved",
        generate_text(Random(13), 5000),
        *EDGE_CASE_TEXTS,
    ]
    assert scan(texts) == [[]] * len(texts)
    assert scan([]) == []


def test_wide_band_score_matches_full_alignment():
    rng = np.random.default_rng(14)
    template = rng.integers(1, 5, 12)
    texts = rng.integers(1, 5, (200, 15))
    for text, score in zip(
        texts, align_template(template, np.pad(texts, ((0, 0), (12, 12))))[0]
    ):
        score_matrix = np.zeros((13, 16), int)
        for row, column in np.ndindex(12, 15):
            diagonal = score_matrix[row, column] + (
                2 if template[row] == text[column] else -1
            )
            score_matrix[row + 1, column + 1] = max(
                0,
                diagonal,
                score_matrix[row, column + 1] - 1,
                score_matrix[row + 1, column] - 1,
            )
        assert score == score_matrix.max()


def test_winnowing_selects_fingerprint_in_every_window():
    positions = winnow(np.random.default_rng(15).integers(0, 50, 1000))
    assert np.diff(positions, prepend=-1, append=1000).max() <= WINNOW_WINDOW_SIZE
    assert len(positions) < 500


def test_rejects_template_too_short_to_fingerprint():
    with pytest.raises(ValueError, match="words each"):
        build_license_scanner({"Short": ["two words"]})
