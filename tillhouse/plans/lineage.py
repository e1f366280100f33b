"""Materialize intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

import functools
import uuid
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillhouse.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, valid until the enclosing ``scratch_scope`` or the application ends."""
    return f"{_current_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's intermediate results on exit so they do not accumulate in long-running jobs."""
    folder, cleanup = files.create_removable_folder(
        spark.sparkContext, _current_folder(spark), "scope"
    )
    try:
        with _use_scope_folder(folder):
            yield
    finally:
        cleanup()


class LoopCheckpointer:
    """Retain a loop's latest ``keep`` checkpoints. The oldest is deleted only after the new one is written."""

    def __init__(self, keep: int = 1) -> None:
        self._keep = keep
        self._releases: deque[Callable[[], object]] = deque()

    def advance(self, df: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
        """Checkpoint ``df`` with ``materialize_with_metrics``. Any checkpoint this evicts can no longer be read."""
        spark = df.sparkSession
        folder, cleanup = files.create_removable_folder(
            spark.sparkContext, _current_folder(spark), "state"
        )
        with _use_scope_folder(folder):
            state = materialize_with_metrics(df, **aggregates)
        self._releases.append(cleanup)
        if len(self._releases) > self._keep:
            self._releases.popleft()()
        return state


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so it is computed only once.

    Unlike an RDD checkpoint, Parquet supports column pruning and gives the optimizer accurate size statistics.
    """
    path = scratch_path(df.sparkSession, "rows")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and return it with the given global aggregates, computed in the same pass."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    materialized_df = materialize(df.observe(observation, *metric_exprs))
    return materialized_df, observation.get


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors: the checkpoint folder if set, otherwise the warehouse."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return checkpoint_dir or spark.conf.get("spark.sql.warehouse.dir")


@contextmanager
def _use_scope_folder(folder: str) -> Iterator[None]:
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)


def _current_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or _application_folder(
        spark.sparkContext, shared_folder(spark)
    )


@functools.cache
def _application_folder(context: SparkContext, shared: str) -> str:
    return files.create_transient_folder(context, shared, "tillhouse")
