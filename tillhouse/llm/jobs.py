"""Jobs that run the corpus operators with their production settings on the tables in a data directory."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from tillhouse.llm import identifiers, mixing, secret_scan, token_files
from tillhouse.llm.corpus import read_corpus_table
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.embedding_duplicates import embedding_duplicate_groups
from tillhouse.llm.near_duplicates import SimilarityRule, near_duplicate_groups
from tillhouse.llm.quality import score_quality
from tillhouse.llm.repeated_passages import remove_repeated_passages
from tillhouse.llm.sanitisation import find_personal_data
from tillhouse.llm.toxicity import score_toxicity
from tillhouse.plans.lineage import scratch_path

MIN_QUALITY = 0.7
MIN_TOXICITY = 0.5
MIN_COSINE = 0.93
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_NAME, END_ID = "word_bpe_49k.json", 1


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benchmark items found in each document, with the fraction of each item's five-word shingles matched."""
    return find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def token_id_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents as token ids to ORC files, then read back each document's position and checksum."""
    return encode_and_read_back(
        _read_documents(spark, data_dir), output_dir, tokenizer_file
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity using their nearest labelled neighbours, holding out 20% of the labels."""
    is_held_out = _is_in_fold(0, 5)
    training_labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    return _with_predictions(
        score_toxicity(_read_documents(spark, data_dir), training_labels),
        is_held_out,
        MIN_TOXICITY,
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Find secrets in all documents, scanning only content that is not already recorded in the ledger."""
    findings = secret_scan.scan_for_secrets(
        _read_documents(spark, data_dir), ledger_dir
    )
    return findings.select(
        "doc_id",
        *_span_summary([rule.kind for rule in secret_scan.GENERIC_RULES]),
        "blob",
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal identifiers (PII) in all documents, along with the terms that would disclose them."""
    findings = find_personal_data(_read_documents(spark, data_dir))
    return findings.select(
        "doc_id", *_span_summary([detector.kind for detector in identifiers.DETECTORS])
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with word-bigram Jaccard similarity of at least 0.8, marking the first of each group as kept."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), SimilarityRule(shingle_words=2)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for quality using their text statistics, holding out 25% of the labels."""
    scores = score_quality(
        _read_documents(spark, data_dir),
        get_quality_training_labels(read_corpus_table(spark, data_dir, "labels")),
    )
    return _with_predictions(scores, _is_held_out_for_quality(), MIN_QUALITY)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many copies of each document to sample so that the sources' word counts have a 1:2:3 ratio."""
    documents = _read_documents(spark, data_dir)
    plan = mixing.plan_mix(
        documents, mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the embeddings within each label by cosine similarity, marking the first of each group as kept."""
    return embedding_duplicate_groups(
        read_corpus_table(spark, data_dir, "embeddings"), MIN_COSINE
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every duplicated 400-byte passage and summarize the removed and retained content per document."""
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def get_quality_training_labels(labels: DataFrame) -> DataFrame:
    """Return the quality classifier's training labels, excluding the held-out fold."""
    return labels.where(~_is_held_out_for_quality())


def encode_and_read_back(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write token files and read them back with checksums.

    Defaults to a scratch directory and the tokenizer in ``TOKENIZER_DIR``.
    """
    spark = documents.sparkSession
    output_path = output_dir or scratch_path(spark, "tokens")
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    token_files.write_token_files(documents, output_path, tokenizer_file, END_ID)
    return token_files.with_checksums(token_files.read_token_files(spark, output_path))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def _is_held_out_for_quality() -> Column:
    return _is_in_fold(2, 4)


def _with_predictions(
    scores: DataFrame, is_held_out: Column, min_score: float
) -> DataFrame:
    predicted = (col("score") >= min_score).cast("int").alias("predicted")
    extra_columns = scores.drop("doc_id", "score").columns
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, *extra_columns
    )


def _span_summary(kinds: Sequence[str]) -> list[Column]:
    """Return a count of ``spans`` for each of ``kinds``, a digest of those spans, and all spans as ``kind:start:end``."""

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return [
        *[size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds],
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    ]
