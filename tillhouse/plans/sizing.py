"""Query plan tuning based on input size. None of these helpers affects query results."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tillhouse.session import changed_settings

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_ADVISORY_PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

MB = 1 << 20
# Below this input size, an extra shuffle costs more than it saves.
_TINY_BYTES = MB // 4
# Typical size of a Parquet row group, which a scan cannot split.
_ROW_GROUP_BYTES = 128 * MB
# The size Spark reports for data that is not backed by files.
_UNKNOWN_BYTES = 2**63 - 1
# For ``small_tasks``: input bytes per shuffle partition, and the target size of coalesced partitions.
_SMALL_TASK_INPUT_BYTES = 2 * MB
_SMALL_TASK_SHUFFLE_BYTES = 8 * MB


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of ``df`` from plan statistics, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).computeStats().sizeInBytes()))
        for index in range(leaves.size())
    )


def plan_hash(df: DataFrame) -> int:
    """Return the semantic hash of the optimized plan. Column names and unused columns do not affect it."""
    return df._jdf.queryExecution().optimizedPlan().semanticHash()


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether Spark's size estimate for ``df`` is within the session's broadcast threshold."""
    threshold = _broadcast_threshold(df.sparkSession)
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def limit_broadcast_size(
    spark: SparkSession, size: int
) -> AbstractContextManager[None]:
    """Return a context manager that caps the session's broadcast threshold at ``size`` bytes."""
    return changed_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": str(
                min(_broadcast_threshold(spark), size)
            )
        },
    )


def hint_exploded_join(df: DataFrame) -> DataFrame:
    """Hint a materialized table for an inner join with exploded rows: broadcast if it fits, otherwise sort-merge.

    Spark estimates exploded rows at their pre-explode size and might otherwise try to broadcast that side.
    """
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def small_tasks(source: DataFrame, fan_out: int = 1) -> Iterator[None]:
    """Temporarily scale the shuffle partition count with the size of ``source`` to bound memory per task.

    Spark uses a fixed partition count and coalesces partitions by compressed size, which underestimates
    rows that have yet to fan out. ``fan_out`` multiplies the size-based partition count.
    """
    spark = source.sparkSession
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(_ADVISORY_PARTITION_SIZE, None)
            or str(_SMALL_TASK_SHUFFLE_BYTES)
        )
    )
    settings = {
        SHUFFLE_PARTITIONS: str(
            max(
                shuffle_partition_count(spark),
                input_bytes(source) * fan_out // _SMALL_TASK_INPUT_BYTES,
            )
        ),
        _ADVISORY_PARTITION_SIZE: str(min(advisory_bytes, _SMALL_TASK_SHUFFLE_BYTES)),
    }
    if input_bytes(source) >= _UNKNOWN_BYTES:
        del settings[SHUFFLE_PARTITIONS]
    with changed_settings(spark, settings):
        yield


def spread(df: DataFrame) -> DataFrame:
    """Repartition across all cores, at about 1 MB per task, before a step that multiplies the row count."""
    spark = df.sparkSession
    return df.repartition(
        max(
            spark.sparkContext.defaultParallelism,
            min(shuffle_partition_count(spark), input_bytes(df) // MB),
        )
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition before expensive processing, unless the input is tiny or already large enough to use all cores."""
    full_parallelism_bytes = (
        df.sparkSession.sparkContext.defaultParallelism * _ROW_GROUP_BYTES
    )
    return spread(df) if _TINY_BYTES < input_bytes(df) < full_parallelism_bytes else df


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
