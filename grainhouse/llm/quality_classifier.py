"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad click prediction: a view from the trenches" (2013).
Each round trains on all shards in parallel from the same state, then averages the resulting states.
"""

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, octet_length, pmod, xxhash64

from grainhouse.llm.ragged import count_occurrences_per_row, mix64, row_sums
from grainhouse.llm.rows import broadcast_if_small, select_id_and_text
from grainhouse.llm.texts import Texts, map_texts
from grainhouse.sources.scratch import materialize

_SHARD_BYTES = 8 << 20
_MAX_REPEATS = 8


@dataclass(frozen=True)
class QualityClassifier:
    """A logistic regression model with one weight per hash bucket, followed by the intercept."""

    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability of label 1 for the full text. Null or empty texts use only the intercept."""
        return map_texts(text, self._probabilities, pa.float64())

    def _probabilities(self, texts: Texts) -> pa.Array:
        feature_groups, n_words = _extract_features(texts, len(self.weights) - 1)
        dot_products = sum(
            row_sums(self.weights[buckets], offsets)
            for buckets, offsets in feature_groups
        )
        return pa.array(
            _sigmoid(dot_products / np.maximum(n_words, 1) + self.weights[-1])
        )


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters: learning rate `alpha / (beta + sqrt(n))`, L1 and L2 penalties, and passes per round."""

    alpha: float = 3.0
    beta: float = 0.02
    l1: float = 0.002
    l2: float = 0.0001
    passes: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the regularised weights from the adjusted gradient sums `z` and squared gradient sums `n`."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        buckets: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        """Update the state in place with one sparse example."""
        old_z, old_n = z[buckets], n[buckets]
        weights = self.weights(old_z, old_n)
        gradient = (_sigmoid(weights @ values) - label) * values
        n[buckets] = new_n = old_n + gradient**2
        z[buckets] = (
            old_z + gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )


def fit_quality_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    max_examples: int = 30_000,
    n_buckets: int = 1 << 18,
    n_rounds: int = 2,
    ftrl: FtrlParams = FtrlParams(),
) -> QualityClassifier:
    """Train a classifier to predict the binary `label_col` of `labels_df` from document text, joined on `doc_id`.

    Samples at most `max_examples` labelled documents by a hash of their id. Null, conflicting and
    unmatched labels are ignored; if no labels remain, every score is 0.5.
    The model does not depend on row order or partitioning.
    """
    labels_df = labels_df.select("doc_id", col(label_col).alias("label"))
    examples_df = materialize(
        _sample_examples(select_id_and_text(docs_df), labels_df, max_examples)
    )
    n_shards = (
        examples_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // _SHARD_BYTES + 1
    sharded_df = examples_df.withColumn("shard", pmod("draw", lit(n_shards)))
    z = np.zeros(n_buckets + 1)
    n = np.zeros(n_buckets + 1)
    for _ in range(n_rounds):
        z, n = _run_training_round(sharded_df, n_shards, z, n, ftrl)
    return QualityClassifier(ftrl.weights(z, n))


def _sample_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels_df = labels_df.filter("label IN (0, 1)").join(
        docs_df.select("doc_id"), "doc_id", "left_semi"
    )
    consistent_labels_df = (
        valid_labels_df.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    sampled_df = materialize(
        consistent_labels_df.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    return docs_df.join(broadcast_if_small(sampled_df), "doc_id").select(
        "draw", "text", "label"
    )


def _run_training_round(
    examples_df: DataFrame,
    n_shards: int,
    z: np.ndarray,
    n: np.ndarray,
    ftrl: FtrlParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Train on each shard from the given state and return the average of the resulting states."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("draw", "ascending"), ("text", "ascending")])
        local_z = z.copy()
        local_n = n.copy()
        labels = iter(shard["label"].to_pylist())
        for texts in Texts.of(shard["text"]).slices():
            examples = list(zip(_build_sparse_vectors(texts, len(z) - 1), labels))
            for (buckets, values), label in examples * ftrl.passes:
                ftrl.learn(local_z, local_n, buckets, values, label)
        updated_buckets = np.flatnonzero(local_z != z)
        return pa.table(
            {
                "bucket": updated_buckets,
                "z": (local_z - z)[updated_buckets],
                "n": (local_n - n)[updated_buckets],
            }
        )

    deltas_df = examples_df.groupBy("shard").applyInArrow(
        train_shard, "bucket long, z double, n double"
    )
    delta_sums = (
        deltas_df.groupBy("bucket")
        .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
        .toArrow()
    )
    updated_buckets = delta_sums["bucket"].to_numpy()
    mean_delta_z, mean_delta_n = (
        np.bincount(updated_buckets, delta_sums[name].to_numpy(), len(z)) / n_shards
        for name in ("z", "n")
    )
    return z + mean_delta_z, n + mean_delta_n


def _extract_features(
    texts: Texts, n_buckets: int
) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Return hashed n-gram feature groups as (bucket indices, row offsets) pairs, and the word count of each text.

    In addition to word unigrams and bigrams, two groups generalise to unseen vocabulary:
    word shape bigrams, and the frequency of each word trigram within its text.
    """
    words = texts.words()
    shapes = replace(
        words,
        hashes=mix64(
            _to_character_classes(texts.data[words.starts]) << 8
            | _to_character_classes(texts.data[words.ends - 1])
        ),
    )
    trigrams = words.ngrams(3)
    repeat_features = replace(
        trigrams,
        hashes=mix64(
            np.minimum(
                count_occurrences_per_row(trigrams.hashes, trigrams.offsets),
                _MAX_REPEATS,
            )
        ),
    )
    feature_groups = (words, words.ngrams(2), shapes.ngrams(2), repeat_features)
    return [
        ((group.hashes % n_buckets).astype(np.int64), group.offsets)
        for group in feature_groups
    ], np.diff(words.offsets)


def _to_character_classes(byte_values: np.ndarray) -> np.ndarray:
    """Map uppercase letters to `A`, digits to `0`, and lowercase letters and non-ASCII bytes to `a`."""
    lookup = np.arange(256)
    lookup[ord("A") : ord("Z") + 1] = ord("A")
    lookup[ord("0") : ord("9") + 1] = ord("0")
    lookup[ord("a") : ord("z") + 1] = lookup[128:] = ord("a")
    return lookup[byte_values]


def _build_sparse_vectors(
    texts: Texts, n_buckets: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct buckets and their counts normalised by word count, followed by the intercept term."""
    feature_groups, n_words = _extract_features(texts, n_buckets)
    buckets_by_text = zip(
        *(
            [buckets[start:end] for start, end in pairwise(offsets)]
            for buckets, offsets in feature_groups
        )
    )
    vectors = []
    for bucket_groups, word_count in zip(buckets_by_text, n_words):
        indices, counts = np.unique(np.concatenate(bucket_groups), return_counts=True)
        vectors.append(
            (np.append(indices, n_buckets), np.append(counts / max(word_count, 1), 1.0))
        )
    return vectors


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(margin, -500)))
