"""Helpers for running NumPy code over a DataFrame in size-bounded batches."""

import itertools
import pickle
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import counts_to_offsets, run_offsets
from tillhouse.plans.sizing import MB

# Per-row overhead added to the text size, which bounds the row count of a slice of very short texts.
_ROW_BYTES = 256


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    output_ddl: str,
    slice_bytes: int = MB,
) -> DataFrame:
    """Replace the ``text`` column, which must not contain nulls, with the columns declared in ``output_ddl``.

    ``func`` is called with the texts of each slice from ``slice_text_batches`` and returns one array per column.
    """
    schema = StructType(
        [*df.drop("text").schema, *StructType.fromDDL(output_ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, slice_bytes):
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *func(batch["text"])],
                schema=arrow_schema,
            )

    return df.mapInArrow(map_batches, schema)


def slice_text_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = MB
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of up to ``slice_bytes`` of ``text``. A slice may exceed the limit by one row."""
    for batch in batches:
        byte_offsets = counts_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        )[:-1]
        for start, stop in itertools.pairwise(run_offsets(byte_offsets // slice_bytes)):
            yield batch[start:stop]


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a size-bounded object along with its code. Each Python worker deserializes it once and caches it."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(value))


class _SelfContainedPickle:
    """Wrapper that unpickles as ``value``, even where this library is not installed."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)
