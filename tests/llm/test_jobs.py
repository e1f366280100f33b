"""Integration tests for the jobs and the pipeline on the sample corpus."""

import hashlib
import zlib

import duckdb
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.texts import EDGE_CASE_ROWS, make_documents
from tests.support import collect_rows, sample_data_path
from tillhouse.equivalent_sql import equivalent_sql
from tillhouse.llm import jobs
from tillhouse.llm.corpus import read_corpus_table
from tillhouse.llm.token_files import read_token_files

# These are fake credentials for testing.
TEXT_WITH_SECRETS = f"😀token={'a' * 32} db://u:madeup@h"


def run_equivalent_sql(job, documents, benchmark):
    connection = duckdb.connect()
    connection.register("documents", documents.toArrow())
    connection.register("benchmark", benchmark.toArrow())
    return connection.sql(equivalent_sql(job)).to_arrow_table()


def write_corpus(spark, data_dir, documents):
    documents.write.parquet(str(data_dir / "documents.parquet"))
    for table in ("labels", "benchmark"):
        read_corpus_table(spark, sample_data_path("sf0.01"), table).write.parquet(
            str(data_dir / f"{table}.parquet")
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "job", [jobs.benchmark_contamination, jobs.near_duplicate_documents]
)
def test_job_matches_equivalent_sql(spark, sample_dir, job):
    actual = job(spark, sample_dir).toArrow()
    expected = run_equivalent_sql(
        job,
        *[
            read_corpus_table(spark, sample_dir, table)
            for table in ("documents", "benchmark")
        ],
    )
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert collect_rows(actual) == collect_rows(expected) != []


@pytest.mark.parametrize(
    ("job", "label", "folds", "fold", "threshold"),
    [
        (jobs.toxicity_scores, "toxic", 5, 0, 0.5),
        (jobs.quality_scores, "quality", 4, 2, 0.7),
    ],
)
def test_classifiers_are_accurate_on_held_out_labels(
    spark, tmp_path, job, label, folds, fold, threshold
):
    data_dir = sample_data_path("sf0.1")
    true_labels = dict(
        collect_rows(read_corpus_table(spark, data_dir, "labels"), "doc_id", label)
    )
    held_out_ids = {
        doc_id
        for doc_id in true_labels
        if zlib.crc32(str(doc_id).encode()) % folds == fold
    }
    # Flip the held-out labels so that any leakage into training lowers accuracy.
    flipped_labels = [
        (doc_id, 1 - value if doc_id in held_out_ids else value)
        for doc_id, value in true_labels.items()
    ]
    spark.createDataFrame(flipped_labels, ["doc_id", label]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")

    predictions = job(spark, str(tmp_path)).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in predictions
    )
    assert {row.doc_id for row in predictions if row.held_out} & set(
        true_labels
    ) == held_out_ids
    for value in (0, 1):
        is_correct = [
            row.predicted == value
            for row in predictions
            if row.doc_id in held_out_ids and true_labels[row.doc_id] == value
        ]
        assert sum(is_correct) >= 0.85 * len(is_correct)


@pytest.mark.parametrize(
    ("job", "text", "counts", "base", "more"),
    [
        (
            jobs.secret_findings,
            TEXT_WITH_SECRETS,
            (1, 0, 1),
            "assign:1:39,hex:7:39",
            ",url_password:42:54",
        ),
        (
            jobs.personal_data_findings,
            "😀 1.2.3.4@x.example",
            (1, 1, 0, 0),
            "email:2:19,ip:2:9",
            "",
        ),
    ],
)
def test_findings_are_aggregated_per_document(
    spark, tmp_path, job, text, counts, base, more
):
    actual = collect_rows(
        job(
            spark,
            write_corpus(
                spark, tmp_path, make_documents(spark, [(1, text), (2, None)])
            ),
        ).drop("blob")
    )
    assert actual == [
        (1, *counts, hashlib.sha256(base.encode()).hexdigest(), base + more),
        (2, *[0] * len(counts), hashlib.sha256().hexdigest(), ""),
    ]


def test_passage_removal_reports_input_size_and_removed_totals(spark, tmp_path):
    # Both synthetic passages have 80 words, but only the first reaches 400 bytes.
    long = "".join(f"é{i:02} " for i in range(80))
    short = long.replace("é", "ö").rstrip()
    texts = [f"<{long}>", f"({long}|{long})", f"<{short}>", f"({short})", None]
    expected_counts = [
        (402, 400, 1),
        (803, 800, 2),
        (401, 0, 0),
        (401, 0, 0),
        (0, 0, 0),
    ]
    expected_texts = ["<>", "(|)", f"<{short}>", f"({short})", ""]

    data_dir = write_corpus(
        spark, tmp_path, make_documents(spark, list(enumerate(texts)))
    )
    result_df = jobs.repeated_passage_removal(spark, data_dir)
    assert collect_rows(
        result_df, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ) == [
        (doc_id, *expected_counts[doc_id], hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in enumerate(expected_texts)
    ]


def test_each_stage_transforms_previous_stage_output(
    spark, tmp_path, sample_dir, monkeypatch
):
    edge_case_df = make_documents(spark, EDGE_CASE_ROWS).withColumn(
        "source", lit(None).cast("string")
    )
    documents = read_corpus_table(spark, sample_dir, "documents").unionByName(
        edge_case_df, allowMissingColumns=True
    )
    data_dir = write_corpus(spark, tmp_path, documents)
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs, sf_dir: stage_inputs.append(docs) or stage(
            spark, docs, sf_dir
        )

    *filter_stages, encode_stage = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            *[(name, capture_input(stage)) for name, stage in filter_stages],
            encode_stage,
        ],
    )
    encoded_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "tokens"))

    raw_ids, filtered_ids, deduped_ids, clean_ids = (
        {row[0] for row in collect_rows(docs, "doc_id")} & set(range(1_000))
        for docs in stage_inputs
    )
    assert all(docs.columns == documents.columns for docs in stage_inputs)
    label_rows = collect_rows(
        read_corpus_table(spark, data_dir, "labels"), "doc_id", "quality"
    )
    assert sum(
        (doc_id in filtered_ids) == label for doc_id, label in label_rows
    ) >= 0.97 * len(label_rows)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    assert clean_ids == deduped_ids - set(
        run_equivalent_sql(jobs.benchmark_contamination, stage_inputs[2], benchmark)[
            "doc_id"
        ].to_pylist()
    )
    assert (
        stage_inputs[2]
        .where("doc_id < 1000")
        .groupBy("text")
        .count()
        .where("count > 1")
        .isEmpty()
    )
    sampled_ids = [
        doc_id for (doc_id,) in collect_rows(encoded_df, "doc_id") if doc_id in raw_ids
    ]
    assert raw_ids > filtered_ids > deduped_ids > clean_ids > set(sampled_ids) and len(
        sampled_ids
    ) > len(set(sampled_ids))
    tokens_df = read_token_files(spark, str(tmp_path / "tokens"))
    assert collect_rows(tokens_df.drop("tokens")) == collect_rows(
        encoded_df.drop("ids_crc32")
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    data_dir = write_corpus(
        spark, tmp_path, make_documents(spark, [], ", source string")
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []
