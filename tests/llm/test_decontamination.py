"""Tests for decontamination, using synthetic benchmark items injected into documents."""

from random import Random

import pytest

from grainhouse.llm import decontamination
from grainhouse.llm.decontamination import find_contamination, flag_contamination
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text

BENCHMARK_SCHEMA = "item_id bigint, text string"

QUESTION_TEMPLATE = "{} walks {} {} to the market and {} walks {} {} to school. How much further than {} does {} walk after {} days?"
BENCHMARK_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", 12, "km", "Bob", 7, "km", "Bob", "Alice", 12
)
BENCHMARK_FACT = "the river that flows through the old valley carries more water in spring than in any other season of the year"
BENCHMARK_SERIES = "3 5 8 13 21 34 55 89 144 233 377"
BENCHMARK_ITEMS = [
    (1, BENCHMARK_QUESTION),
    (2, BENCHMARK_FACT),
    (2, BENCHMARK_FACT),
    (3, BENCHMARK_SERIES),
    (4, None),
    (5, ""),
    (6, "too short to tell"),
    (None, "x y"),
]

# Each case is a text and its expected match: (item_id, reparameterised), or None for no match.
CASES = [
    (BENCHMARK_QUESTION, (1, False)),
    (BENCHMARK_QUESTION.upper().replace(" ", "!! "), (1, False)),
    (BENCHMARK_QUESTION.lower().replace(" ", "\n"), (1, False)),
    (
        QUESTION_TEMPLATE.format(
            "Émile",
            "1,250.5",
            "miles",
            "Zoë",
            "nine",
            "miles",
            "Zoë",
            "Émile",
            "1,250.5",
        ),
        (1, True),
    ),
    (
        QUESTION_TEMPLATE.format("Bob", 7, "km", "Alice", 12, "km", "Alice", "Bob", 7),
        (1, True),
    ),
    (
        QUESTION_TEMPLATE.format(
            "Carl", 3, "miles", "Dora", 4, "feet", "Eve", "Fred", 5
        ),
        None,
    ),
    (
        QUESTION_TEMPLATE.format(
            "Carl", 3, "miles", "Carl", 4, "miles", "Carl", "Carl", 3
        ),
        None,
    ),
    (BENCHMARK_FACT.replace("more water", "far more cold water"), (2, False)),
    (" ".join(BENCHMARK_FACT.split()[:13]), (2, False)),
    (" ".join(BENCHMARK_FACT.split()[:9]), None),
    (f"{BENCHMARK_FACT}. " * 300, (2, False)),
    (BENCHMARK_SERIES, (3, False)),
    ("1 2 3 4 5 6 7 8 9 10 11 12 13 14 15", None),
    ("too short to tell", None),
]


@pytest.fixture(scope="module")
def planted(documents):
    rng = Random(8)
    rows = [
        (doc_id, f"{generate_text(rng, 30)} {text} {generate_text(rng, 30)}")
        for doc_id, (text, _) in enumerate(CASES)
    ]
    rows[0] = (0, f"{generate_text(rng, 100_000)} {BENCHMARK_QUESTION}")
    return documents(
        [*rows, rows[1], *enumerate(EDGE_CASE_TEXTS, 100), (None, "no id")]
    )


@pytest.mark.parametrize("filter_cells", [decontamination.FILTER_CELLS, 1])
def test_detects_only_copies_and_consistent_variants(
    planted, frame, monkeypatch, filter_cells
):
    monkeypatch.setattr(decontamination, "FILTER_CELLS", filter_cells)
    matches = find_contamination(planted, frame(BENCHMARK_SCHEMA, BENCHMARK_ITEMS))
    expected = [
        (doc_id, *expected_match)
        for doc_id, (_, expected_match) in enumerate(CASES)
        if expected_match
    ]
    assert (
        collect_sorted_rows(matches, "doc_id", "item_id", "reparameterised") == expected
    )


def test_matched_word_counts_match_brute_force(documents, frame):
    rng = Random(9)
    items = [generate_text(rng, 40).split() for _ in range(5)]

    def sample_excerpt():
        return rng.choice(items)[rng.randrange(25) :][: rng.randint(5, 30)]

    texts = [
        [*sample_excerpt(), "gap", *sample_excerpt(), "gap", *sample_excerpt()]
        for _ in range(40)
    ]
    expected = []
    for doc_id, words in enumerate(texts):
        ngrams = [words[start : start + 8] for start in range(len(words) - 7)]
        for item_id, item in enumerate(items):
            matched_positions = {
                start + offset
                for start in range(33)
                if item[start : start + 8] in ngrams
                for offset in range(8)
            }
            expected += [(doc_id, item_id, len(matched_positions))] * bool(
                matched_positions
            )
    docs, benchmark = (list(enumerate(map(" ".join, rows))) for rows in (texts, items))
    matches = find_contamination(
        documents(docs), frame(BENCHMARK_SCHEMA, benchmark), min_run=8
    )
    assert (
        collect_sorted_rows(matches, "doc_id", "item_id", "matched_words") == expected
    )


def test_labels_every_row_without_python_udfs_or_cross_joins(documents, frame):
    docs = documents(
        [
            (1, f"{BENCHMARK_FACT} {BENCHMARK_QUESTION}"),
            (2, None),
            (None, BENCHMARK_FACT),
        ]
    )
    flags = flag_contamination(
        docs, find_contamination(docs, frame(BENCHMARK_SCHEMA, BENCHMARK_ITEMS))
    )
    assert collect_sorted_rows(flags, "doc_id", "contaminated", "n_items") == [
        (1, True, 2),
        (2, False, 0),
        (None, False, 0),
    ]
    assert not any(
        node in get_physical_plan(flags)
        for node in ("EvalPython", "InArrow", "InPandas", "Cartesian", "NestedLoop")
    )


def test_empty_corpus_or_benchmark_returns_no_matches(documents, frame):
    assert (
        find_contamination(
            documents([]), frame(BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert (
        find_contamination(
            documents([(1, BENCHMARK_FACT)]), frame(BENCHMARK_SCHEMA, [])
        ).collect()
        == []
    )
