"""From raw documents to a training set: filter, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the data
directory with the labels and benchmark tables. Every stage except the last returns unmodified rows of ``docs``.
"""

import argparse
import functools

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import decontamination, jobs, mixing, near_duplicates, quality
from tillhouse.llm.corpus import read_corpus_table
from tillhouse.plans.lineage import scratch_path, scratch_scope
from tillhouse.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = jobs.get_quality_training_labels(
        read_corpus_table(spark, sf_dir, "labels")
    )
    return quality.keep_good_documents(docs, labels, jobs.MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontamination.decontaminate(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled copies keep their ``doc_id``."""
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS)
    )


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token files, then read them back and return each document's location and checksum."""
    return jobs.encode_and_read_back(docs, output_dir)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing token files to ``output_dir`` or a scratch directory.

    Each stage's output is materialized as Parquet and read back, and its intermediate results are released.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (encode_stage_name, encode) = STAGES
    encode = functools.partial(
        encode, output_dir=output_dir or scratch_path(spark, "tokens")
    )
    for name, stage in [*filter_stages, (encode_stage_name, encode)]:
        stage_path = scratch_path(spark, name)
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(stage_path)
        docs = spark.read.schema(result.schema).parquet(stage_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="a new folder for the token files")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data_dir, options.output_dir).show()
