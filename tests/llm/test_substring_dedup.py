"""Test suffix arrays against naive sorting, and substring deduplication against a brute-force sliding window."""

import re
from itertools import groupby
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grainhouse.llm.substring_dedup import remove_repeated_substrings
from grainhouse.llm.suffix_arrays import compute_permuted_lcp, build_suffix_array
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    mutate_text,
    assign_random_ids,
    generate_text,
)


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.binary(max_size=60)
    | st.lists(st.sampled_from([0, 97, 255]), max_size=60).map(bytes),
    st.integers(1, 4),
)
def test_suffix_array_and_lcp_match_brute_force(fragment, repeats):
    text = fragment * repeats
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    suffixes = [text[start:] for start in suffix_array]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)]
    assert (
        compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp
    )


def brute_force_substring_dedup(rows, min_length):
    def nulls_last_key(row):
        return row[0] is None, row[0]

    seen_windows, results = set(), []
    for _, same_id_rows in groupby(
        sorted(rows, key=nulls_last_key), key=nulls_last_key
    ):
        windows = set()
        for doc_id, text in same_id_rows:
            data = (text or "").encode()
            duplicate_mask = bytearray(len(data))
            for start in range(len(data) - min_length + 1):
                windows.add(data[start : start + min_length])
                if data[start : start + min_length] in seen_windows:
                    duplicate_mask[start : start + min_length] = b"x" * min_length
            deduped_bytes = bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            )
            results.append(
                (
                    doc_id,
                    len(data),
                    [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                    deduped_bytes,
                )
            )
        seen_windows |= windows
    return sorted(results, key=repr)


def collect_results(df):
    rows = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in df.collect()
    ]
    return sorted(rows, key=repr)


def generate_overlapping_texts():
    rng = Random(1)
    passage = generate_text(rng, 60)
    line = generate_text(rng, 30)
    original = generate_text(rng, 300)
    return [
        *EDGE_CASE_TEXTS * 2,
        "a" * 49,
        "a" * 50,
        "ba" * 30,
        generate_text(rng, 40_000) + passage,
        *(
            f"{generate_text(rng, 20)} {passage} {generate_text(rng, 20)}"
            for _ in range(8)
        ),
        *(
            f"{generate_text(rng, 9)}#{line[:size]}%{generate_text(rng, 9)}"
            for size in range(25, 70, 2)
        ),
        *(mutate_text(rng, original, edits) for edits in (0, 0, 0, 1, 3, 10, 40)),
        " ".join([generate_text(rng, 30)] * 3),
    ]


@pytest.mark.parametrize(
    ("length", "options"),
    [
        (50, {}),
        (50, {"block_bytes": 20_000, "hot_anchor": 3}),
        (21, {"block_bytes": 100_000}),
        (9, {}),
    ],
)
def test_substring_dedup_matches_brute_force(documents, length, options):
    rows = assign_random_ids(generate_overlapping_texts())
    rows += [rows[-3], (None, rows[-3][1]), (rows[-4][0], rows[-12][1])]
    assert collect_results(
        remove_repeated_substrings(documents(rows), length, **options)
    ) == brute_force_substring_dedup(rows, length)


def test_matches_do_not_cross_document_boundaries(documents):
    text = "".join(map(chr, range(40, 100)))
    result_df = remove_repeated_substrings(
        documents([(1, text[:30]), (2, text[30:]), (3, text)])
    )
    assert [row.removed for row in result_df.collect()] == [[], [], []]


def test_text_column_is_shuffled_once(documents):
    result_df = remove_repeated_substrings(
        documents(assign_random_ids(EDGE_CASE_TEXTS * 2))
    )
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert len(re.findall(r"ReusedExchange \[[^\]]*text#", final_plan)) == 2


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_substrings(documents([])).collect() == []
