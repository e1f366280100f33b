"""Helpers for reading corpus tables and building the key columns that identify documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from tillhouse.plans.lineage import materialize
from tillhouse.plans.sizing import MB, input_bytes
from tillhouse.sources.tables import table_path

# Only inputs in this size range are repartitioned before processing. The scan already splits larger files.
_REPARTITION_SIZE_RANGE = range(4 * MB, 128 * MB)


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of ``documents``, ``labels``, ``benchmark`` or ``embeddings`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table))


def valid_utf8_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def row_key() -> Column:
    """Build a 128-bit hash key from ``doc_id`` and ``text``. Unlike an id, the key is never null or ambiguous."""
    hashes = xxhash64("doc_id").alias("id_hash"), xxhash64(
        "text", col("text").isNull()
    ).alias("text_hash")
    return struct(*hashes).alias("row_key")


def select_texts(
    documents: DataFrame, *columns: Column | str, text: Column | None = None
) -> DataFrame:
    """Select ``columns`` and the full text, repartitioning mid-sized inputs with too few files to use all cores."""
    texts = documents.select(
        *columns, valid_utf8_text() if text is None else text.alias("text")
    )
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        input_bytes(documents) in _REPARTITION_SIZE_RANGE
        and len(documents.inputFiles()) < parallelism
    )
    return texts.repartition(parallelism) if needs_repartition else texts


def pack_documents(documents: DataFrame) -> DataFrame:
    """Return ``(row_key, document)``, nesting all columns in a struct to avoid name collisions in joins."""
    return documents.select(row_key(), struct("*").alias("document"))


def join_results(documents: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Pack ``documents`` with ``pack_documents`` and join them to ``results`` on ``row_key``."""
    return pack_documents(documents).join(results, "row_key", how)


def get_binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return ``(doc_id, label)`` for each id whose 0/1 labels in ``column`` agree. Other values are ignored."""
    parsed_labels = labels.select("doc_id", col(column).try_cast("int").alias("label"))
    valid_labels = parsed_labels.where(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.where(col("label") == col("highest")).drop("highest")


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Materialize up to ``limit`` rows, sampled by the hash of their unique ``key``. Smaller inputs are kept in full."""
    hash_bucket = pmod(xxhash64(key), lit(max(df.count(), 1)))
    return materialize(
        df.where(hash_bucket < limit).orderBy(hash_bucket, key).limit(limit)
    )
