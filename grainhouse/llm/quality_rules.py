"""Rule-based quality filtering with a statistical bound on the false rejection rate.

Cutoffs are chosen as in "Learn then Test" (Angelopoulos et al., 2021). An exact binomial test on
labelled good documents certifies a cutoff. Each rule uses fixed-sequence testing from lenient to strict,
stopping at the first failure, with a Bonferroni correction across all rules and strata.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    create_map,
    explode,
    greatest,
    lit,
    map_from_entries,
    size,
    struct,
    when,
)

from grainhouse.llm.ragged import count_occurrences_per_row, row_sums
from grainhouse.llm.rows import broadcast_if_small
from grainhouse.llm.texts import NOT_WHITESPACE, Texts, map_texts
from grainhouse.sources.scratch import materialize

# Each rule caps a ratio, given as (numerator column, denominator column).
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}

# Fixed settings for the base rules, which apply without calibration.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

# Cutoffs are multiples of 1 / _NUM_BINS.
_NUM_BINS = 200

_COUNT_COLUMNS = "n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines n_capitals n_non_letters".split()
_STARTS_WORD_CHARACTER = bytes(
    in_word and byte >> 6 != 0b10 for byte, in_word in enumerate(NOT_WHITESPACE)
)
_SYMBOLS = bytes(chr(byte) in "#*$%&|<>" for byte in range(256))
_CAPITALS = bytes(chr(byte) in string.ascii_uppercase for byte in range(256))
_NON_LETTERS = bytes(
    chr(byte) in string.digits + string.punctuation for byte in range(256)
)


def compute_quality_metrics(docs_df: DataFrame, stratum: Column) -> DataFrame:
    """Return each row's `doc_id`, `stratum` as a string, the counts used by the rules, and a `base_failed` flag.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_dup_lines` the
    non-blank lines that duplicate an earlier line, and `n_repeat_words` the words in 8-grams that occur
    more than once in the text. A null text has no words. Materialize the result before reusing it.
    """
    counts = map_texts(
        col("text"),
        _compute_text_counts,
        pa.struct(dict.fromkeys(_COUNT_COLUMNS, pa.int64())),
    )
    metrics_df = docs_df.select(
        "doc_id", stratum.cast("string").alias("stratum"), counts.alias("counts")
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return metrics_df.select("doc_id", "stratum", "counts.*").withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate_cutoffs(
    metrics_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    max_false_rejection: float = 0.1,
    confidence: float = 0.95,
    min_good_labels: int = 500,
) -> DataFrame:
    """Calibrate a `cutoff` per `stratum` and `rule` from the metrics of labelled documents (1 good, 0 bad).

    With probability `confidence`, simultaneously across all strata, the combined rules reject at most a
    fraction `max_false_rejection` of the good documents that pass the base rules. This assumes the labelled
    documents are a random sample of their stratum. The certified cutoff with the fewest errors is
    selected. If none is certified or none reduces errors, the cutoff is 1, which rejects nothing.

    Strata with fewer than `min_good_labels` good labels, and the null stratum, are pooled under a null
    `stratum`; their guarantee applies to the pool as a whole. Also returns the supporting counts `n_good`,
    `good_rejected` and `bad_rejected`. Null and conflicting labels are ignored.
    """
    consistent_labels_df = (
        labels_df.groupBy("doc_id")
        .agg(avg(label_col).alias("label"))
        .filter("label IN (0, 1)")
    )
    labelled_df = (
        metrics_df.filter("NOT base_failed")
        .join(consistent_labels_df, "doc_id")
        .distinct()
    )
    bins_by_rule = create_map(
        *(expr for rule in RULES for expr in (lit(rule), _bin_rule_ratio(rule)))
    )
    histograms_df = materialize(
        labelled_df.select(
            "stratum", "label", explode(bins_by_rule).alias("rule", "steps")
        )
        .groupBy("stratum", "rule", "steps")
        .agg(
            count_if(col("label") == 1).alias("good"),
            count_if(col("label") == 0).alias("bad"),
        )
    )
    stratum_sizes_df = histograms_df.groupBy(col("stratum").alias("large")).agg(
        (F.sum("good") / len(RULES)).alias("n_good")
    )
    large_strata_df = stratum_sizes_df.filter(
        col("large").isNotNull() & (col("n_good") >= min_good_labels)
    ).select("large")
    significance_level = (1 - confidence) / (len(RULES) * (large_strata_df.count() + 1))
    max_rate_per_rule = max_false_rejection / len(RULES)
    pooled_df = histograms_df.join(
        large_strata_df, col("stratum") == col("large"), "left"
    ).withColumn("stratum", col("large"))
    return materialize(
        pooled_df.groupBy("stratum", "rule").applyInArrow(
            lambda histogram: _choose_cutoff(
                histogram, max_rate_per_rule, significance_level
            ),
            "stratum string, rule string, cutoff double, n_good long, good_rejected long, bad_rejected long",
        )
    )


def apply_rules(metrics_df: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
    """Add a `failed_rules` array and a `kept` flag to each row of `metrics_df`.

    Strata without their own cutoffs fall back to the pooled cutoffs.
    """
    stratum_cutoffs_df = cutoffs_df.groupBy("stratum").agg(
        map_from_entries(collect_list(struct("rule", "cutoff"))).alias("own")
    )
    pooled_cutoffs = dict(
        cutoffs_df.filter("stratum IS NULL").select("rule", "cutoff").collect()
    )
    failure_exprs = [
        when(
            _bin_rule_ratio(rule) / _NUM_BINS
            > coalesce(col("own")[rule], lit(pooled_cutoffs.get(rule, 1.0))),
            rule,
        )
        for rule in RULES
    ]
    return (
        metrics_df.join(broadcast_if_small(stratum_cutoffs_df), "stratum", "left")
        .select(
            *metrics_df.columns,
            array_compact(array(*failure_exprs)).alias("failed_rules")
        )
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
    )


def max_tolerated_errors(n_trials: int, rate: float, level: float) -> int:
    """Return the critical value of a one-sided binomial test whose null hypothesis is an error rate above `rate`.

    This is the largest k for which P(at most k errors in `n_trials`) <= `level`, or -1 if no such k exists.
    """
    error_counts = np.arange(int(n_trials * rate))
    log_ratios = np.log(
        (n_trials - error_counts) / (error_counts + 1) * rate / (1 - rate)
    )
    log_pmf = n_trials * np.log1p(-rate) + np.concatenate([[0], np.cumsum(log_ratios)])
    return int(np.count_nonzero(np.logaddexp.accumulate(log_pmf) <= np.log(level))) - 1


def _bin_rule_ratio(rule: str) -> Column:
    """Return the bin index of a rule's ratio, rounding up."""
    numerator, denominator = RULES[rule]
    return ceil(_NUM_BINS * col(numerator) / greatest(denominator, lit(1)))


def _choose_cutoff(histogram: pa.Table, rate: float, level: float) -> pa.Table:
    good_counts, bad_counts = (
        np.bincount(
            histogram["steps"].to_numpy(), histogram[name].to_numpy(), _NUM_BINS + 1
        ).astype(np.int64)
        for name in ("good", "bad")
    )
    good_rejected = good_counts.sum() - good_counts.cumsum()
    bad_rejected = bad_counts.sum() - bad_counts.cumsum()
    is_certified = good_rejected <= max_tolerated_errors(good_counts.sum(), rate, level)
    gains = np.where(is_certified, bad_rejected - good_rejected, 0)
    best_bins = np.flatnonzero(gains == gains.max())
    cutoff_bin = best_bins[len(best_bins) // 2] if gains.max() > 0 else _NUM_BINS
    return pa.table(
        {
            "stratum": histogram["stratum"][:1],
            "rule": histogram["rule"][:1],
            "cutoff": [cutoff_bin / _NUM_BINS],
            "n_good": [good_counts.sum()],
            "good_rejected": [good_rejected[cutoff_bin]],
            "bad_rejected": [bad_rejected[cutoff_bin]],
        }
    )


def _compute_text_counts(texts: Texts) -> pa.StructArray:
    words = texts.words()
    ngrams = words.ngrams(REPEAT_WINDOW)
    is_repeated = np.zeros(len(words.hashes), bool)
    repeat_starts = ngrams.firsts[
        count_occurrences_per_row(ngrams.hashes, ngrams.offsets) > 1
    ]
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    lines_by_text = [list(filter(bytes.strip, text.split(b"\n"))) for text in texts]
    counts = {
        "n_words": np.diff(words.offsets),
        "word_chars": texts.count(_STARTS_WORD_CHARACTER),
        "n_symbols": texts.count(_SYMBOLS),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_text],
        "n_repeat_words": row_sums(is_repeated, words.offsets),
        "n_lines": [len(lines) for lines in lines_by_text],
        "n_capitals": texts.count(_CAPITALS),
        "n_non_letters": texts.count(_NON_LETTERS),
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in _COUNT_COLUMNS], _COUNT_COLUMNS
    )
