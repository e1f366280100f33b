"""Store a tokenized corpus as ORC files that support parallel reads by stripe and lookups by document id.

The ``documents`` directory holds one row per document, sorted by ascending ``doc_id`` across files. ORC stores
ids and lengths with integer run-length encoding. Every stripe has a row index with min/max statistics and a
Bloom filter on ``doc_id`` for each row group, so a lookup reads little more than metadata.

Token offsets are relative to each file, so all files can be written in parallel. The ``parts`` directory records
each file's global starting token offset. It is written last, and a corpus without it is incomplete.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tillhouse.llm import arrays
from tillhouse.llm.corpus import valid_utf8_text
from tillhouse.llm.encoding import Encoder
from tillhouse.llm.tasks import share, slice_text_batches
from tillhouse.plans.sizing import MB

_DOCUMENT_SCHEMA = (
    "doc_id bigint, part int, offset bigint, n_tokens bigint, tokens array<int>"
)
_PART_SCHEMA = "part int, first_token bigint, tokens bigint, documents bigint, first_id bigint, last_id bigint"


@dataclass(frozen=True)
class OrcLayout:
    """ORC layout settings. Stripes are read in parallel, and lookups skip row groups of ``index_rows`` documents."""

    stripe_bytes: int = 8 * MB
    index_rows: int = 1_000
    bloom_error_rate: float = 0.01
    compression: str = "zstd"

    @property
    def options(self) -> dict[str, object]:
        """Spark ORC writer options for this layout."""
        return {
            "compression": self.compression,
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": 100,
            "orc.create.index": True,
            "orc.row.index.stride": self.index_rows,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_error_rate,
        }


def write_token_files(
    documents: DataFrame,
    corpus_dir: str,
    tokenizer_file: str,
    eos_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize every row of ``documents``, append ``eos_id`` to each, and write them to a new ``corpus_dir``.

    An empty text encodes to just ``eos_id``. Rows with a duplicate ``doc_id`` are all written, in deterministic
    order, and null ids sort first. Only the driver reads ``tokenizer_file``.
    """
    spark = documents.sparkSession
    encoder = share(
        spark, Encoder(Path(tokenizer_file).read_text(encoding="utf-8"), eos_id)
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in slice_text_batches(batches, 4 * MB):
            tokens = encoder.value(batch["text"])
            offsets = tokens_written + tokens.offsets.to_numpy().astype(np.int64)
            tokens_written = offsets[-1]
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    batch["part"],
                    offsets[:-1],
                    np.diff(offsets),
                    tokens,
                ],
                columns,
            )

    columns = StructType.fromDDL(_DOCUMENT_SCHEMA).names
    texts = documents.select(col("doc_id").cast("bigint"), valid_utf8_text())
    sort_keys = ["doc_id", xxhash64("text")]
    # Duplicate rows are interchangeable, so the source partition id can break ties and split them across ranges.
    ranged = (
        texts.withColumn("reader", spark_partition_id())
        .repartitionByRange(*sort_keys, "reader")
        .drop("reader")
    )
    sorted_df = ranged.sortWithinPartitions(*sort_keys).withColumn(
        "part", spark_partition_id()
    )
    sorted_df.mapInArrow(encode_partition, _DOCUMENT_SCHEMA).write.options(
        **layout.options
    ).orc(f"{corpus_dir}/documents")

    part_stats = (
        _read_orc(spark, corpus_dir, "documents", _DOCUMENT_SCHEMA)
        .groupBy("part")
        .agg(
            F.sum("n_tokens").alias("tokens"),
            count("*").alias("documents"),
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
        )
    )
    # There is only one row per write task, which is small enough for an unpartitioned window and for broadcasting.
    preceding = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    part_stats.withColumn(
        "first_token", zeroifnull(F.sum("tokens").over(preceding))
    ).write.orc(f"{corpus_dir}/parts")


def read_token_files(
    spark: SparkSession, corpus_dir: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, tokens)`` for all documents, or only for the given ``doc_ids``.

    ``start`` is the document's global token offset. Filters on ``doc_id`` are pushed down to the ORC indexes.
    """
    documents = _read_orc(spark, corpus_dir, "documents", _DOCUMENT_SCHEMA)
    if doc_ids is not None:
        documents = documents.where(col("doc_id").isin(list(doc_ids)))
    part_offsets = broadcast(
        _read_orc(spark, corpus_dir, "parts", _PART_SCHEMA).select(
            "part", "first_token"
        )
    )
    start = (col("first_token") + col("offset")).alias("start")
    return documents.join(part_offsets, "part").select(
        "doc_id", start, "n_tokens", "tokens"
    )


def with_checksums(tokens_df: DataFrame) -> DataFrame:
    """Replace ``tokens`` with ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def add_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, ids = arrays.from_lists(batch["tokens"])
            checksums = [
                zlib.crc32(tokens)
                for tokens in np.split(ids.astype("<i4", copy=False), offsets[1:-1])
            ]
            yield batch.drop_columns("tokens").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    return tokens_df.mapInArrow(
        add_checksums,
        tokens_df.drop("tokens").schema.toNullable().add("ids_crc32", "long"),
    )


def _read_orc(
    spark: SparkSession, corpus_dir: str, subdir: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).orc(f"{corpus_dir}/{subdir}")
