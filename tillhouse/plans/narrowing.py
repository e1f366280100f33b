"""Prefilter a large table to the keys of a small batch before any shuffle."""

import functools
import operator
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    broadcast,
    col,
    lit,
    octet_length,
    zeroifnull,
)

from tillhouse.plans.sizing import MB, fits_broadcast, input_bytes

KeyFilter = Callable[[DataFrame], DataFrame]

# Size limits for broadcasting a batch's keys. A larger batch justifies shuffling the whole table.
MAX_BATCH_BYTES = 256 * MB
MAX_BATCH_KEYS = 1_000_000
# String keys get the same memory budget as the maximum number of integer keys.
MAX_TEXT_KEY_BYTES = 8 * MAX_BATCH_KEYS
# Maximum number of key ranges used for file skipping.
_MAX_RANGES = 16


def build_key_filter(batch_df: DataFrame, key: str) -> KeyFilter:
    """Build a filter that keeps every row whose ``key`` occurs in ``batch_df``, and usually no others.

    A few range predicates are pushed down to the scan, skipping nearly all files of a table sorted by ``key``. The
    keys are collected once, and only when a table is too large to broadcast.
    """

    @functools.cache
    def collect_keys() -> tuple[Column, DataFrame] | None:
        if input_bytes(batch_df) > MAX_BATCH_BYTES or _has_oversized_keys(
            batch_df, key
        ):
            return None
        keys = (
            batch_df.select(key).dropna().distinct().limit(MAX_BATCH_KEYS + 1).toArrow()
        )
        if keys.num_rows > MAX_BATCH_KEYS:
            return None
        return _within_ranges(key, keys[key]), batch_df.sparkSession.createDataFrame(
            keys
        )

    def filter_by_keys(df: DataFrame) -> DataFrame:
        if fits_broadcast(df) or collect_keys() is None:
            return df
        range_predicate, keys_df = collect_keys()
        return (
            df.where(range_predicate)
            .join(broadcast(keys_df), key, "left_semi")
            .select(*df.columns)
        )

    return filter_by_keys


def _has_oversized_keys(batch_df: DataFrame, key: str) -> bool:
    """Check whether the distinct string keys are too large to collect, estimated on the executors without a shuffle."""
    if dict(batch_df.dtypes)[key] != "string":
        return False
    (estimated_bytes,) = batch_df.select(
        approx_count_distinct(key) * zeroifnull(avg(octet_length(key)))
    ).first()
    return estimated_bytes > MAX_TEXT_KEY_BYTES


def _within_ranges(key: str, values: pa.ChunkedArray) -> Column:
    """Build a range predicate covering all ``values``. For integers, exclude the widest gaps."""
    if not len(values):
        return lit(False)
    if not pa.types.is_integer(values.type):
        return col(key).between(pc.min(values).as_py(), pc.max(values).as_py())
    sorted_values = np.sort(values.to_numpy())
    widest_gaps = np.sort(
        np.argsort(-np.diff(sorted_values.astype(float)))[: _MAX_RANGES - 1]
    )
    predicates = [
        col(key).between(int(chunk[0]), int(chunk[-1]))
        for chunk in np.split(sorted_values, widest_gaps + 1)
    ]
    return functools.reduce(operator.or_, predicates)
