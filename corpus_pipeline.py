"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --py-files grainhouse.zip --conf spark.checkpoint.dir=SHARED corpus_pipeline.py SOURCE OUTPUT

The source folder contains `documents`, `labels` and `benchmark` as Parquet. Each stage writes its
output to storage for the next stage to read. All stages except the last preserve their input columns.

Stages that pass text to Python cap the session's Arrow batch size, unless a limit is already configured.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from grainhouse.llm.decontamination import find_contamination
from grainhouse.llm.jaccard_join import drop_near_duplicates
from grainhouse.llm.packing import pack_sequences
from grainhouse.llm.pii.detector import fit_pii_detector
from grainhouse.llm.pii.examples import generate_annotated_examples
from grainhouse.llm.quality_classifier import fit_quality_classifier
from grainhouse.llm.queries import (
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    read_table,
    get_tokenizer_path,
)
from grainhouse.llm.rows import exclude_documents
from grainhouse.llm.tokenization import tokenize_and_chunk
from grainhouse.session import build_session
from grainhouse.sources.files import HadoopPath, fingerprint_files
from grainhouse.sources.scratch import scratch_block, create_scratch_folder

SOURCE_TABLES = ("documents", "labels", "benchmark")

# A task holds several off-heap copies of a batch. Spark's 64 MB default costs about 150 MB more per core.
BATCH_SIZE = "4m"
BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on `labels`. Null text scores as empty; without labels, keep all rows."""
    _limit_arrow_batch_size(spark)
    classifier = fit_quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(classifier.score(col("text")) >= 0.5)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id per cluster. Rows with no words or a null id are kept."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a `benchmark` item. Rows with a null text or id are kept."""
    return exclude_documents(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. All rows are kept, and null text stays null."""
    _limit_arrow_batch_size(spark)
    detector = fit_pii_detector(generate_annotated_examples(spark))
    return docs.withColumn("text", detector.redact(col("text"))).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its `token_ids`, `sequence_id` and `offset`. Null text is treated as empty."""
    _limit_arrow_batch_size(spark)
    chunks = tokenize_and_chunk(
        docs, get_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_sequences(
        chunks.withColumn("ids_crc32", crc32("token_ids")), SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the source folder's documents and return the packed chunks.

    Each stage is written under its name in `output`, or in a scratch folder, and then releases its
    intermediate results. Completed stages are skipped, so an interrupted run can resume.
    Raises `ValueError` if `output` contains stages built from different source files.
    """
    output_dir = (
        _get_output_location(spark, sf_dir, output)
        if output
        else create_scratch_folder(spark, "corpus")
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not (output_dir / name).exists():
            with scratch_block(), output_dir.drafting(name) as staging_dir:
                stage(spark, docs, sf_dir).write.mode("append").parquet(
                    str(staging_dir)
                )
        docs = spark.read.parquet(str(output_dir / name))
    return docs


def _get_output_location(spark: SparkSession, sf_dir: str, output: str) -> HadoopPath:
    """Return the `output` path after recording or validating the fingerprint of its source files."""
    output_dir = HadoopPath(spark, output)
    source_dir = HadoopPath(spark, sf_dir)
    marker = output_dir / "_SOURCES"
    fingerprint = fingerprint_files(
        spark, [source_dir / f"{name}.parquet" for name in SOURCE_TABLES]
    )
    if not any((output_dir / name).exists() for name, _ in STAGES):
        marker.write_text(fingerprint)
    elif not marker.exists() or marker.read_text() != fingerprint:
        raise ValueError(
            f"{output_dir} holds stages of other source files; name a new folder"
        )
    return output_dir


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size if unset. The setting is not restored, because stages are evaluated lazily on write."""
    if spark.conf.get(BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(BATCH_SIZE_SETTING, BATCH_SIZE)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "source", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    arguments = parser.parse_args()
    print(
        run(build_session(), arguments.source, arguments.output).count(),
        "pieces packed",
    )
