"""Queries that run each corpus operator on a full source table with production parameters."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    transform,
)

from grainhouse.llm import warc
from grainhouse.llm.decontamination import find_contamination, flag_contamination
from grainhouse.llm.jaccard_join import jaccard_join
from grainhouse.llm.licenses import build_license_scanner
from grainhouse.llm.packing import pack_sequences
from grainhouse.llm.pii.detector import fit_pii_detector
from grainhouse.llm.pii.examples import generate_annotated_examples
from grainhouse.llm.pii.patterns import BASE_KINDS
from grainhouse.llm.quality_classifier import fit_quality_classifier
from grainhouse.llm.quality_rules import (
    apply_rules,
    calibrate_cutoffs,
    compute_quality_metrics,
)
from grainhouse.llm.substring_dedup import remove_repeated_substrings
from grainhouse.llm.token_counts import load_token_counter
from grainhouse.llm.tokenization import tokenize_and_chunk
from grainhouse.sources.scratch import materialize, create_scratch_folder

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
COUNTING_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `source_dir`."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to `name` in `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality `score` and predicted label. A third of the ids is `held_out` from training."""
    docs_df = read_table(spark, sf_dir, "documents")
    is_holdout = crc32(col("doc_id").cast("string")) % 3 == 1
    classifier = fit_quality_classifier(
        docs_df, read_table(spark, sf_dir, "labels").filter(~is_holdout)
    )
    scored_df = docs_df.select(
        "doc_id",
        is_holdout.alias("held_out"),
        classifier.score(col("text")).alias("score"),
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, either verbatim or with different parameters."""
    docs_df = read_table(spark, sf_dir, "documents")
    return flag_contamination(
        docs_df, find_contamination(docs_df, read_table(spark, sf_dir, "benchmark"))
    )


def license_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's distinct `licenses`, maximum `coverage`, and matches formatted as license:start:end."""
    matches = build_license_scanner().matches(col("text")).alias("matches")
    return (
        read_table(spark, sf_dir, "documents")
        .select("doc_id", matches)
        .select(
            "doc_id",
            size("matches").cast("long").alias("n_matches"),
            array_join(array_sort(array_distinct("matches.license")), ",").alias(
                "licenses"
            ),
            coalesce(array_max("matches.coverage"), lit(0.0)).alias("coverage"),
            _format_spans(col("matches"), "license").alias("spans"),
        )
    )


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50+ byte substrings seen in earlier documents; return removal counts and a hash of each remaining text."""
    return remove_repeated_substrings(
        read_table(spark, sf_dir, "documents"), min_length=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and `kept` flag, using cutoffs certified per language."""
    metrics_df = materialize(
        compute_quality_metrics(
            read_table(spark, sf_dir, "documents"), stratum=col("lang")
        )
    )
    results_df = apply_rules(
        metrics_df, calibrate_cutoffs(metrics_df, read_table(spark, sf_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return results_df.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def archived_pages(
    spark: SparkSession, sf_dir: str, capture_date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Write all pages to WARC archives dated `capture_date`, normalise them, and read back each record's metadata."""
    archive_dir = create_scratch_folder(spark, "archives")
    streams = warc.write_archives(
        read_table(spark, sf_dir, "pages"), f"{archive_dir}/streams", capture_date
    )
    corrupt_archive = (
        warc.normalise_archives(streams, f"{archive_dir}/members")
        .filter("error IS NOT NULL")
        .first()
    )
    if corrupt_archive:
        raise warc.CorruptArchiveError(
            f"{corrupt_archive.source}: {corrupt_archive.error}"
        )
    return warc.read_records(warc.read_index(spark, f"{archive_dir}/members")).select(
        _parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        _parse_page_id("refers_to").alias("refers_to"),
    )


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the training sequence length."""
    counter = load_token_counter(get_tokenizer_path(COUNTING_MODEL, tokenizer_dir))
    counts_df = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        counter.count(col("text")).alias("n_tokens"),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > SEQUENCE_TOKENS)


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's base span counts and digest, and all its PII `spans` formatted as kind:start:end."""
    detector = fit_pii_detector(generate_annotated_examples(spark))
    spans_df = read_table(spark, sf_dir, "documents").select(
        "doc_id", detector.spans(col("text")).alias("found")
    )
    return spans_df.withColumn(
        "base", expr("filter(found, span -> span.probability IS NULL)")
    ).select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in BASE_KINDS
        ),
        sha2(_format_spans(col("base"), "kind"), 256).alias("base_sha256"),
        _format_spans(col("found"), "kind").alias("spans"),
    )


def packed_sequences(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk with a checksum of its token ids and its position in a packed training sequence."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks_df = tokenize_and_chunk(
        read_table(spark, sf_dir, "documents"),
        tokenizer_path,
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return pack_sequences(
        chunks_df.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count, at Jaccard threshold 0.9 on three-word shingles."""
    return jaccard_join(
        read_table(spark, sf_dir, "documents"), shingle_words=3, threshold=0.9
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    return array_join(
        transform(
            spans,
            lambda span: concat_ws(":", span[label_field], span["start"], span["end"]),
        ),
        ",",
    )


def _parse_page_id(record_id_col: str) -> Column:
    return regexp_extract(record_id_col, "^<urn:page:(.*)>$", 1).try_cast("long")
