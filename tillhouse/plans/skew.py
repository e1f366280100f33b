"""Hot key detection and salted joins for skewed data.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle, and replicates a
whole partition of the other side per split. ``skew_join`` works on any inputs and replicates only hot-key rows.
"""

import functools
from collections.abc import Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillhouse.plans.sizing import (
    fits_broadcast,
    input_bytes,
    plan_hash,
    shuffle_partition_count,
)

HOT_KEY_ROWS_SETTING = "spark.tillhouse.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# A key outside the top (tasks * this value) has less than 1/16 of an average task's rows and needs no
# splitting. The hot key table is therefore bounded by the task count and safe to broadcast.
_HOT_KEYS_PER_TASK = 16
# Expected number of sampled rows, and number of tasks assigned, for a key exactly at the threshold.
_SAMPLES_AT_THRESHOLD = 100
_TASKS_AT_THRESHOLD = 4
# Assumed row size. Inputs smaller than (row threshold * this value) bytes skip hot key estimation.
_BYTES_PER_ROW = 64
_ESTIMATE_CACHE_SIZE = 32


@dataclass(frozen=True)
class HotKeys:
    """High-frequency values of ``keys``, including null. They affect only partitioning, never results.

    ``table`` holds each hot key's hash and assigned task count, or is None if there are no hot keys.
    """

    keys: Sequence[str]
    table: DataFrame | None = None

    def __bool__(self) -> bool:
        return self.table is not None

    def with_tasks(self, df: DataFrame) -> DataFrame:
        """Add ``_tasks``, the number of tasks for a row's key. It is null unless the key is hot."""
        join_condition = xxhash64(*self.keys) == col("_key_hash")
        return df.join(broadcast(self.table), join_condition, "left").drop("_key_hash")

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with regular keys and rows with hot keys."""
        tagged_df = self.with_tasks(df)
        is_regular = col("_tasks").isNull()
        return tagged_df.where(is_regular).drop("_tasks"), tagged_df.where(
            ~is_regular
        ).drop("_tasks")


@dataclass(frozen=True)
class _KeyColumn:
    """A table's hashed keys. Instances are compared by plan hash and input size, for use as a cache key."""

    hashes: DataFrame = field(compare=False)
    plan: int
    size: int


def find_hot_keys(df: DataFrame, keys: Sequence[str], fan_out: int = 1) -> HotKeys:
    """Estimate which keys have too many rows for one task, assuming each row expands to ``fan_out`` rows.

    Recent estimates are cached, so multiple joins on the same key of the same table need only one scan.
    """
    spark = df.sparkSession
    threshold = _hot_key_threshold(df, fan_out)
    size_bytes = input_bytes(df)
    if size_bytes < threshold * _BYTES_PER_ROW:
        return HotKeys(keys)
    hashes_df = df.select(xxhash64(*keys).alias("_key_hash"))
    return _build_hot_keys(
        spark,
        keys,
        _estimate_hot_keys(
            _KeyColumn(hashes_df, plan_hash(hashes_df), size_bytes),
            threshold,
            shuffle_partition_count(spark),
        ),
    )


def hot_keys_from_counts(
    counts_df: DataFrame, keys: Sequence[str], count: str
) -> HotKeys:
    """Find hot keys from a table with one row per key and that key's row count in the column named by ``count``."""
    hash_counts_df = counts_df.select(
        xxhash64(*keys).alias("_key_hash"), col(count).alias("count")
    )
    return _build_hot_keys(
        counts_df.sparkSession,
        keys,
        _hottest(
            hash_counts_df,
            _hot_key_threshold(counts_df),
            shuffle_partition_count(counts_df.sparkSession),
        ),
    )


def skew_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | DataFrame | None = None,
    deal_by: Sequence[str] = (),
) -> DataFrame:
    """Run an inner, left, semi or anti join, broadcasting ``lookup_df`` if it fits and salting hot keys otherwise.

    Fact rows with hot keys are distributed across tasks, and only the matching rows of ``lookup_df`` are replicated.
    The salt is a hash of the ``deal_by`` columns, so it is deterministic across task retries. The default is all
    columns, which prevents column pruning. If ``fact_df`` is expensive to compute, set ``hot`` to an existing
    estimate or to a cheaper DataFrame with the same hot keys.
    """
    if fits_broadcast(lookup_df):
        return fact_df.join(broadcast(lookup_df), list(keys), how)
    if not isinstance(hot, HotKeys):
        hot = find_hot_keys(fact_df if hot is None else hot, keys)
    if not hot:
        return fact_df.join(lookup_df, list(keys), how)
    num_salts = coalesce("_tasks", lit(1))
    salted_df = hot.with_tasks(fact_df).withColumn(
        "_salt", pmod(F.hash(*deal_by or fact_df.columns), num_salts)
    )
    replicated_df = hot.with_tasks(lookup_df).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_tasks")
        .join(replicated_df.drop("_tasks"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _hot_key_threshold(df: DataFrame, fan_out: int = 1) -> int:
    return max(
        2,
        int(df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
        // fan_out,
    )


@functools.lru_cache(_ESTIMATE_CACHE_SIZE)
def _estimate_hot_keys(column: _KeyColumn, threshold: int, all_tasks: int) -> pa.Table:
    fraction = min(1.0, _SAMPLES_AT_THRESHOLD / threshold)
    sample_counts_df = (
        column.hashes.sample(fraction, seed=0).groupBy("_key_hash").count()
    )
    return _hottest(sample_counts_df, threshold * fraction, all_tasks)


def _hottest(hits: DataFrame, threshold: float, all_tasks: int) -> pa.Table:
    num_tasks = least(
        ceil(col("count") * _TASKS_AT_THRESHOLD / threshold), lit(all_tasks)
    )
    return (
        hits.where(col("count") >= threshold)
        .orderBy(desc("count"))
        .limit(all_tasks * _HOT_KEYS_PER_TASK)
        .select("_key_hash", num_tasks.cast("int").alias("_tasks"))
        .toArrow()
    )


def _build_hot_keys(
    spark: SparkSession, keys: Sequence[str], hottest: pa.Table
) -> HotKeys:
    return HotKeys(keys, spark.createDataFrame(hottest) if hottest.num_rows else None)
