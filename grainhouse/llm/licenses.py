"""Detect license texts and notices in documents, even if they were reflowed or edited.

Winnowed template fingerprints (Schleimer, Wilkerson and Aiken, 2003) form an inverted index,
which is probed with every word trigram of a document. Each candidate position is then verified
by a banded, word-level alignment of template and document. The scan needs no shuffle.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column

from grainhouse.llm.license_templates import TEMPLATES
from grainhouse.llm.ragged import concat_ranges, find_run_offsets
from grainhouse.llm.texts import ALPHANUMERIC, Texts, Words, map_texts

# Any shared run of NGRAM_SIZE + WINNOW_WINDOW_SIZE - 1 words, or an entire shorter template, contains a fingerprint.
NGRAM_SIZE = 3
WINNOW_WINDOW_SIZE = 4

# The index is sent to every task, so its total word count is capped.
MAX_TEMPLATE_WORDS = 5_000_000

# Templates shorter than this must match every word, since two licenses may differ by only one.
_NOTICE_WORDS = 12
_CANDIDATE_BATCH_SIZE = 1024

# Alignments are bit-packed into one integer as (score, matched words, start), so the maximum is the best one.
_FIELD_BITS = 20
_FIELD_MASK = (1 << _FIELD_BITS) - 1
_PENALTY = 1 << 2 * _FIELD_BITS
_MATCH_SCORE = 2 * _PENALTY + (1 << _FIELD_BITS)

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "coverage": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


class _Match(NamedTuple):
    score: int
    coverage: float
    license: str
    text: int
    first_word: int
    last_word: int


@dataclass(frozen=True)
class LicenseScanner:
    """An index of template word hashes, with the (template, position) `postings` of each fingerprint."""

    licenses: list[str]
    templates: list[np.ndarray]
    fingerprints: pd.Index
    posting_offsets: np.ndarray
    postings: np.ndarray
    min_coverage: float
    band: int

    def matches(self, text: Column) -> Column:
        """Return all license matches in the text, ordered by position: `license`, `coverage`, `start` and `end`.

        Coverage is the fraction of template words matched by the alignment. Spans are in code points,
        end exclusive. When matches overlap, the highest-scoring one is kept. Null or empty texts have no matches.
        """
        return map_texts(text, self._scan, _MATCHES_TYPE)

    def _scan(self, texts: Texts) -> pa.Array:
        words = texts.lower().words(ALPHANUMERIC)
        spans_by_text = [[] for _ in range(len(texts))]
        is_covered = np.zeros(len(words.hashes), bool)
        continuation_offsets = np.flatnonzero(texts.data >> 6 == 0b10)
        for match in sorted(self._aligned(words), reverse=True):
            if not is_covered[match.first_word : match.last_word + 1].any():
                is_covered[match.first_word : match.last_word + 1] = True
                byte_offsets = [
                    texts.offsets[match.text],
                    words.starts[match.first_word],
                    words.ends[match.last_word],
                ]
                text_start, start, end = byte_offsets - np.searchsorted(
                    continuation_offsets, byte_offsets
                )
                spans_by_text[match.text].append(
                    (
                        match.license,
                        match.coverage,
                        start - text_start,
                        end - text_start,
                    )
                )
        return pa.array(
            [sorted(spans, key=lambda span: span[2]) for spans in spans_by_text],
            _MATCHES_TYPE,
        )

    def _candidates(self, words: Words) -> pd.DataFrame:
        """Return candidate `start` positions for each (`template`, `text`) pair with enough fingerprint hits."""
        ngrams = words.ngrams(NGRAM_SIZE)
        entries = self.fingerprints.get_indexer(ngrams.hashes)
        hit_positions = ngrams.firsts[entries >= 0]
        entries = entries[entries >= 0]
        counts = np.diff(self.posting_offsets)[entries]
        template_ids, template_positions = self.postings[
            concat_ranges(self.posting_offsets[entries], counts)
        ].T
        hit_positions = np.repeat(hit_positions, counts)
        text_ids = np.searchsorted(words.offsets, hit_positions, "right") - 1
        hits = pd.DataFrame(
            {
                "template": template_ids,
                "text": text_ids,
                "start": hit_positions - template_positions,
            }
        )

        hit_counts = hits.groupby(["template", "text"])["start"].transform("size")
        min_hits = (
            np.bincount(self.postings[:, 0])[template_ids]
            * self.min_coverage**NGRAM_SIZE
            / 2
        )
        return hits.assign(lane=hits["start"] // NGRAM_SIZE)[
            hit_counts >= min_hits
        ].drop_duplicates(["template", "text", "lane"])

    def _aligned(self, words: Words) -> Iterator[_Match]:
        candidates = self._candidates(words)
        for (template_id, _), group in candidates.groupby(
            ["template", np.arange(len(candidates)) // _CANDIDATE_BATCH_SIZE]
        ):
            template = self.templates[template_id]
            text_ids = group["text"].to_numpy()
            is_notice = len(template) < _NOTICE_WORDS
            band = NGRAM_SIZE - 1 if is_notice else self.band
            window_starts = group["start"].to_numpy() - band
            positions = window_starts[:, None] + np.arange(len(template) + 2 * band)
            in_bounds = (positions >= words.offsets[text_ids, None]) & (
                positions < words.offsets[text_ids + 1, None]
            )
            score, n_matched, first, last = align_template(
                template, words.hashes.take(positions, mode="clip") * in_bounds
            )
            coverage = n_matched / len(template)
            for row in np.flatnonzero(
                coverage >= (1 if is_notice else self.min_coverage)
            ):
                span = window_starts[row] + first[row], window_starts[row] + last[row]
                yield _Match(
                    score[row],
                    coverage[row],
                    self.licenses[template_id],
                    text_ids[row],
                    *span,
                )


def build_license_scanner(
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_coverage: float = 0.6,
    band: int = 24,
) -> LicenseScanner:
    """Index the templates of each license. Words are case-insensitive runs of ASCII letters and digits.

    A match must cover at least the fraction `min_coverage` of a template, and may drift by `band` inserted or
    deleted words. Raises `ValueError` if a template has fewer than three words or the total word count is too high.
    """
    licenses = [name for name, variants in templates.items() for _ in variants]
    texts = Texts.of(
        pa.array(
            [variant for variants in templates.values() for variant in variants],
            pa.string(),
        )
    )
    words = texts.lower().words(ALPHANUMERIC)
    sizes = np.diff(words.offsets)
    if (
        not len(sizes)
        or sizes.min() < NGRAM_SIZE
        or sizes.max() > _FIELD_MASK // 2
        or sizes.sum() > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"templates need {NGRAM_SIZE} words each at least, and {MAX_TEMPLATE_WORDS} in all at most"
        )

    ngrams = words.ngrams(NGRAM_SIZE)
    by_template = np.split(ngrams.hashes, ngrams.offsets[1:-1])
    postings = np.array(
        [
            (i, pos)
            for i, ngram_hashes in enumerate(by_template)
            for pos in winnow(ngram_hashes)
        ]
    )
    hashes = ngrams.hashes[ngrams.offsets[postings[:, 0]] + postings[:, 1]]
    order = np.argsort(hashes)
    offsets = find_run_offsets(hashes[order])
    fingerprints = pd.Index(hashes[order[offsets[:-1]]])
    hashed_templates = np.split(words.hashes, words.offsets[1:-1])
    return LicenseScanner(
        licenses,
        hashed_templates,
        fingerprints,
        offsets,
        postings[order],
        min_coverage,
        band,
    )


def winnow(hashes: np.ndarray) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each sliding window, taking the rightmost on ties."""
    windows = sliding_window_view(hashes, min(WINNOW_WINDOW_SIZE, len(hashes)))
    return np.unique(
        np.arange(len(windows)) + windows.shape[1] - 1 - windows[:, ::-1].argmin(axis=1)
    )


def align_template(
    template: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find the best local alignment of `template` with each row of `windows`, which are longer by the band width.

    A match scores 2, and a mismatch or gap costs 1. Returns the score, the number of matches, and
    the first and last aligned positions in each window.
    """
    width = windows.shape[1] - len(template) + 1
    columns = np.arange(width)
    scores = np.zeros((len(windows), width), np.int64)
    best, last = np.zeros((2, len(windows)), np.int64)
    for row, word in enumerate(template):
        deletion_scores = scores[:, 1:] - _PENALTY
        scores = np.where(scores < _PENALTY, row + columns, scores)
        scores += np.where(
            windows[:, row : row + width] == word, _MATCH_SCORE, -_PENALTY
        )
        scores[:, :-1] = np.maximum(scores[:, :-1], deletion_scores)
        scores = (
            np.maximum.accumulate(scores + columns * _PENALTY, axis=1)
            - columns * _PENALTY
        )
        improved = scores.max(axis=1) // _PENALTY > best // _PENALTY
        best[improved], last[improved] = scores[improved].max(axis=1), row + scores[
            improved
        ].argmax(axis=1)
    return best // _PENALTY, best >> _FIELD_BITS & _FIELD_MASK, best & _FIELD_MASK, last
