"""Tests for the parity-sketch Jaccard join against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from grainhouse.llm import jaccard_join as joining
from grainhouse.llm.jaccard_join import drop_near_duplicates, jaccard_join
from grainhouse.llm.parity_sketches import (
    build_folded_sketches,
    hamming_distances,
    build_shingle_sets,
)
from grainhouse.llm.texts import Texts
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    mutate_text,
    assign_random_ids,
    generate_text,
)


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_jaccard_join(rows, size, threshold):
    shingle_sets = {doc_id: shingles(text, size) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    link_counts = dict.fromkeys(shingle_sets, 0)
    for left, right in combinations(shingle_sets, 2):
        if shingle_sets[left] and len(
            shingle_sets[left] & shingle_sets[right]
        ) >= Fraction(str(threshold)) * len(shingle_sets[left] | shingle_sets[right]):
            link_counts[left], link_counts[right] = (
                link_counts[left] + 1,
                link_counts[right] + 1,
            )
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(components[doc_id]),
            link_counts[doc_id],
        )
        for doc_id in shingle_sets
    )


def generate_similar_texts():
    rng = Random(2)
    texts = EDGE_CASE_TEXTS * 2
    boilerplate = generate_text(rng, 40)
    for num_words, num_copies in ((12, 6), (45, 12), (130, 60), (700, 8), (30_000, 2)):
        original = generate_text(rng, num_words)
        texts += [
            mutate_text(rng, original, rng.randint(0, 1 + num_words // 45))
            for _ in range(num_copies)
        ]
    base_words = generate_text(rng, 400).split()
    texts += [" ".join(base_words[start : start + 100]) for start in range(0, 120, 4)]
    texts += [" ".join(base_words[200 : 200 + size]) for size in range(8, 130, 3)]
    return (
        texts
        + [f"{boilerplate} {generate_text(rng, num_words)}" for num_words in range(30)]
        + [boilerplate.upper()]
    )


@pytest.mark.parametrize(
    ("size", "threshold", "options"),
    [(3, 0.9, {}), (5, 0.8, {"cell_weight": 600, "block_bytes": 30_000}), (1, 0.5, {})],
)
def test_join_matches_brute_force(documents, size, threshold, options):
    rows = assign_random_ids(generate_similar_texts())
    docs = documents([*rows, rows[40], rows[41], (None, rows[50][1])])
    assert collect_sorted_rows(
        jaccard_join(docs, size, threshold, **options)
    ) == brute_force_jaccard_join(rows, size, threshold)


def test_skipping_already_connected_pairs_preserves_components(documents):
    rows = assign_random_ids(generate_similar_texts())
    components = jaccard_join(
        documents(rows), 3, 0.9, count_links=False, cell_weight=256
    )
    assert collect_sorted_rows(components) == [
        row[:3] for row in brute_force_jaccard_join(rows, 3, 0.9)
    ]


def test_tile_count_is_linear_for_large_near_duplicate_cluster(documents, monkeypatch):
    base_text = generate_text(Random(3), 100)
    tile_counts = []
    original_compare = joining._TiledJoin._compare
    monkeypatch.setattr(
        joining._TiledJoin,
        "_compare",
        lambda self, members, tiles: tile_counts.append(tiles.count())
        or original_compare(self, members, tiles),
    )
    docs = documents([(doc_id, f"{base_text} {doc_id}") for doc_id in range(1000)])
    assert collect_sorted_rows(
        jaccard_join(docs, count_links=False, cell_weight=1000)
        .select("component_id")
        .distinct()
    ) == [(0,)]
    assert sum(tile_counts) <= 100


def test_similarity_threshold_is_inclusive(documents):
    words = [f"w{number}" for number in range(100)]
    docs = documents(
        [(1, " ".join(words)), (2, " ".join(words[:90])), (3, " ".join(words[11:]))]
    )
    assert collect_sorted_rows(
        jaccard_join(docs, 1, 0.9), "doc_id", "component_id"
    ) == [(1, 1), (2, 1), (3, 3)]


def test_hamming_distance_never_exceeds_symmetric_difference():
    texts = [text for text in generate_similar_texts() if len(text or "") < 2000]
    sketches = build_folded_sketches(build_shingle_sets(Texts.of(pa.array(texts)), 3))
    shingle_sets, (left_indices, right_indices) = [
        shingles(text, 3) for text in texts
    ], np.triu_indices(len(texts), 1)
    assert (
        hamming_distances(sketches, left_indices, right_indices)
        <= [
            len(shingle_sets[left] ^ shingle_sets[right])
            for left, right in zip(left_indices, right_indices)
        ]
    ).all()


def test_drop_near_duplicates_keeps_one_full_row_per_component(documents):
    text = generate_text(Random(4), 200)
    docs = documents(
        [
            (5, text),
            (3, text + " more"),
            (4, text),
            (None, text),
            (6, None),
            (7, None),
            (8, "other"),
        ]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (3,),
        (6,),
        (7,),
        (8,),
        (None,),
    ]


def test_empty_input_returns_no_rows(documents):
    assert jaccard_join(documents([])).collect() == []
