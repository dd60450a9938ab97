"""Train the PII detector and apply it to full texts without a shuffle."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from grainhouse.llm.pii.boosting import (
    BoostedTrees,
    fit_boosted_trees,
    calibrate_model,
    find_precision_threshold,
)
from grainhouse.llm.pii.candidates import extract_features, find_candidates
from grainhouse.llm.pii.patterns import KINDS, Span, find_base_spans
from grainhouse.llm.ragged import from_list_array
from grainhouse.llm.texts import Texts, map_texts

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "probability": pa.float64(),
        }
    )
)
_EXAMPLES_SCHEMA = pa.schema(
    {
        "draw": pa.int64(),
        "kind": pa.string(),
        "features": pa.list_(pa.float32()),
        "label": pa.bool_(),
    }
)


@dataclass(frozen=True)
class PiiDetector:
    """A calibrated boosted-tree model with a probability threshold for redacting each PII kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    def spans(self, text: Column) -> Column:
        """Return base spans and selected candidates (`kind`, `start`, `end`, `probability`), sorted by start and kind.

        Offsets are in code points, end exclusive. Base spans have a null probability and are always included.
        Among overlapping candidates the most probable is selected, and candidates fully covered by base spans
        are dropped. A null text has no spans.
        """
        return map_texts(
            text,
            lambda texts: pa.array(self.find(_decode_texts(texts)), _SPANS_TYPE),
            _SPANS_TYPE,
        )

    def redact(self, text: Column) -> Column:
        """Replace each span with a placeholder such as `<EMAIL>`, merging overlapping spans and preserving nulls."""

        def redact_or_null(texts: Texts) -> pa.Array:
            decoded = _decode_texts(texts)
            redacted = [
                _replace_spans(doc, spans) if spans else None
                for doc, spans in zip(decoded, self.find(decoded))
            ]
            return pa.array(redacted, pa.string())

        return coalesce(map_texts(text, redact_or_null, pa.string()), text)

    def find(self, texts: list[str]) -> list[list[Span]]:
        """Return the PII spans for each text in a batch."""
        candidates = [
            (text_idx, span)
            for text_idx, text in enumerate(texts)
            for span in find_candidates(text)
        ]
        accepted = [[] for _ in texts]
        if candidates:
            features = np.array(
                [
                    np.array(extract_features(texts[text_idx], span), np.float32)
                    for text_idx, span in candidates
                ]
            )
            for (text_idx, span), probability in zip(
                candidates, self.trees.probabilities(features).tolist()
            ):
                if probability >= self.thresholds[span.kind]:
                    accepted[text_idx].append(span._replace(probability=probability))
        return [
            _select_spans(len(text), find_base_spans(text), spans)
            for text, spans in zip(texts, accepted)
        ]


def fit_pii_detector(
    annotated_df: DataFrame, precision: float = 0.97, max_examples: int = 50_000
) -> PiiDetector:
    """Train a detector on `text` and `spans` (`kind`, `start`, `end`), labelling exact span matches as positive.

    Samples at most `max_examples` candidates by a hash of their text. A third of the texts is held out
    to calibrate the probabilities and tune each kind's threshold to the target `precision`; a kind that
    cannot reach it is never selected. Raises `ValueError` if either split has no candidates.
    """
    texts_df = annotated_df.select(
        xxhash64("text").alias("draw"), "text", "spans"
    ).where("text IS NOT NULL")
    candidates_df = texts_df.mapInArrow(
        _label_candidates, from_arrow_schema(_EXAMPLES_SCHEMA)
    )
    examples = (
        candidates_df.orderBy("draw", "features", "label").limit(max_examples).toArrow()
    )
    is_holdout = examples["draw"].to_numpy() % 3 == 0
    if is_holdout.all() or not is_holdout.any():
        raise ValueError("too few annotated candidates to train and calibrate on")

    features = from_list_array(examples["features"])[0].reshape(len(examples), -1)
    labels = examples["label"].to_numpy()
    kinds = examples["kind"].to_numpy()
    model = calibrate_model(
        fit_boosted_trees(features[~is_holdout], labels[~is_holdout]),
        features[is_holdout],
        labels[is_holdout],
    )
    probabilities = model.probabilities(features)
    holdout_masks = {kind: is_holdout & (kinds == kind) for kind in KINDS}
    thresholds = {
        kind: find_precision_threshold(probabilities[mask], labels[mask], precision)
        for kind, mask in holdout_masks.items()
    }
    return PiiDetector(model, thresholds)


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        examples = []
        for text_hash, text, spans in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            true_spans = {
                Span(span["kind"], span["start"], span["end"])
                for span in spans or ()
                if span
            }
            for span in find_candidates(text):
                features = np.array(extract_features(text, span), np.float32)
                examples.append(
                    {
                        "draw": text_hash,
                        "kind": span.kind,
                        "features": features,
                        "label": span in true_spans,
                    }
                )
        yield pa.RecordBatch.from_pylist(examples, _EXAMPLES_SCHEMA)


def _decode_texts(texts: Texts) -> list[str]:
    return [text.decode(errors="replace") for text in texts]


def _select_spans(
    text_length: int, base_spans: list[Span], candidates: list[Span]
) -> list[Span]:
    selected = list(base_spans)
    if candidates:
        base_mask, selected_mask = np.zeros((2, text_length), bool)
        for span in base_spans:
            base_mask[span.start : span.end] = True
        for span in sorted(
            candidates, key=lambda span: (-span.probability, span.start - span.end)
        ):
            if (
                not base_mask[span.start : span.end].all()
                and not selected_mask[span.start : span.end].any()
            ):
                selected_mask[span.start : span.end] = True
                selected.append(span)
    return sorted(
        selected, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _replace_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
