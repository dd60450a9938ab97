"""Test the corpus pipeline with injected cases for each stage. All texts and PII are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from grainhouse.llm.queries import PACKING_TOKENIZER, get_tokenizer_path
from grainhouse.sources.files import HadoopPath
from grainhouse.sources.scratch import materialize
from tests.comparing import list_data_files, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, mutate_text, generate_text

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(autouse=True)
def default_batches_afterwards(spark):
    yield
    spark.conf.unset(corpus_pipeline.BATCH_SIZE_SETTING)


@pytest.fixture
def write_sources(frame, tmp_path):
    def write(texts, labels, benchmark_items):
        documents = [
            (doc_id, text, None, "web", None) for doc_id, text in texts.items()
        ]
        frame(DOCUMENTS_SCHEMA, documents).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        frame("doc_id bigint, quality int", labels).write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        frame("item_id bigint, text string", benchmark_items).write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write


def test_each_stage_affects_only_its_target_documents(spark, write_sources, tmp_path):
    rng = Random(30)
    clean = {doc_id: generate_text(rng, 200) for doc_id in range(100, 200)}
    low_quality = {
        doc_id: " | ".join(generate_text(rng, 200).split())
        for doc_id in range(200, 240)
    }
    duplicates = {
        300: clean[100],
        301: mutate_text(rng, clean[101], 2),
        302: clean[101].title()[:40] + clean[101][40:],
    }
    benchmark_text = generate_text(rng, 30)
    long_text = generate_text(rng, 5000)
    texts = {
        **clean,
        **low_quality,
        **duplicates,
        400: f"{generate_text(rng, 200)} {benchmark_text}",
        500: f"{long_text} ann@example.com",
    }
    labels = [(doc_id, int(doc_id in clean)) for doc_id in range(100, 240, 2)]
    source_dir = write_sources(texts, labels, [(1, benchmark_text)])
    output_dir = tmp_path / "stages"
    packed_df = corpus_pipeline.run(spark, source_dir, str(output_dir))

    for (stage_name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [low_quality, duplicates, [400], []]
    ):
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        if stage_name == "personal_data":
            texts[500] = f"{long_text} <EMAIL>"
        stage_df = spark.read.parquet(str(output_dir / stage_name))
        assert (
            stage_df.schema
            == spark.read.parquet(f"{source_dir}/documents.parquet").schema
        )
        assert collect_sorted_rows(stage_df, "doc_id", "text") == sorted(texts.items())

    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(PACKING_TOKENIZER)))
    token_ids = [
        token
        for _, text in sorted(texts.items())
        for token in [*tokenizer.encode(text).ids, 1]
    ]
    assert (
        b"".join(
            row[2]
            for row in collect_sorted_rows(packed_df, "doc_id", "piece", "token_ids")
        )
        == np.array(token_ids, "<u4").tobytes()
    )

    files_before_rerun = list_data_files(output_dir)
    corpus_pipeline.run(spark, source_dir, str(output_dir))
    assert list_data_files(output_dir) == files_before_rerun


def test_failed_run_cleans_up_scratch_and_resumes_only_with_same_source_files(
    spark, write_sources, monkeypatch
):
    source_dir = write_sources({1: "one"}, [], [])
    scratch_dfs = []

    def materializing_stage(spark, docs_df, sf_dir):
        scratch_dfs.append(materialize(docs_df))
        return scratch_dfs[-1]

    def failing_stage(spark, docs_df, sf_dir):
        raise OSError("lost")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", materializing_stage), ("second", failing_stage)],
    )
    with pytest.raises(OSError, match="lost"):
        corpus_pipeline.run(spark, source_dir, f"{source_dir}/stages")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", failing_stage), ("second", materializing_stage)],
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, source_dir, f"{source_dir}/stages"), "doc_id", "text"
    ) == [(1, "one")]
    assert [HadoopPath(spark, df.inputFiles()[0]).exists() for df in scratch_dfs] == [
        False,
        False,
    ]

    spark.sql("SELECT 1L AS doc_id, 0 AS quality").write.mode("append").parquet(
        f"{source_dir}/labels.parquet"
    )
    with pytest.raises(ValueError, match="other source files"):
        corpus_pipeline.run(spark, source_dir, f"{source_dir}/stages")


def test_every_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, write_sources, documents
):
    source_dir = write_sources({}, [], [])
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (5, EDGE_CASE_TEXTS[5])]
    for stage_name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = documents(rows)
        result_df = stage(spark, docs_df, source_dir)
        assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
        # "ONE" is a near duplicate of "one".
        expected_df = (
            docs_df.filter("NOT text <=> 'ONE'")
            if stage_name == "near_duplicates"
            else docs_df
        )
        assert collect_sorted_rows(result_df, *docs_df.columns) == collect_sorted_rows(
            expected_df
        )
    assert corpus_pipeline.pack_into_sequences(
        spark, documents(rows), source_dir
    ).count() == len(rows)


@pytest.mark.parametrize("own_limit, megabytes", [(None, 4), ("2m", 2)])
def test_arrow_batch_size_uses_pipeline_default_unless_set_in_session(
    spark, write_sources, own_limit, megabytes
):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    if own_limit:
        spark.conf.set(corpus_pipeline.BATCH_SIZE_SETTING, own_limit)
    docs_df = spark.range(1000, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('word ', 2000) AS text"
    )
    filtered_df = corpus_pipeline.keep_good_documents(
        spark, docs_df, write_sources({}, [], [])
    )
    assert (
        max(
            row.size
            for row in filtered_df.mapInArrow(get_batch_sizes, "size long").collect()
        )
        >> 20
        == megabytes
    )


def test_empty_input_returns_no_sequences(spark, write_sources):
    assert corpus_pipeline.run(spark, write_sources({}, [], [])).collect() == []
