"""Test helpers for building small datasets, injecting failures and comparing results against SQL."""

import itertools
import json
import math
import os
import threading
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources import files, schemas
from tillhouse.sources.shop import Shop
from tillhouse.sources.store import Store

START = datetime(2025, 7, 1)


def sample_data_path(name: str) -> str:
    """Return the path of a sample data directory under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before_commit_of(table: str, passed: int = 0) -> Iterator[None]:
    """Allow ``passed`` commits that include ``table``, then crash after the data write but before the next commit."""
    create_text = files.create_text
    commit_counter = itertools.count()

    def crash_or_create(context: SparkContext, path: str, text: str) -> None:
        if f'"{table}"' in text and next(commit_counter) >= passed:
            raise SimulatedCrash("stopped on purpose")
        create_text(context, path, text)

    with mock.patch.object(files, "create_text", crash_or_create), _expect_crash():
        yield


@contextmanager
def stopping_after_commit_of(table: str) -> Iterator[None]:
    """Crash a job right after a commit that includes ``table``, before the stream checkpoints the batch as complete."""
    create_text = files.create_text

    def create_and_crash(context: SparkContext, path: str, text: str) -> None:
        create_text(context, path, text)
        if f'"{table}"' in text:
            raise SimulatedCrash("stopped on purpose")

    with mock.patch.object(files, "create_text", create_and_crash), _expect_crash():
        yield


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by dropping all shuffle output until a stage is retried. Repeat with linear backoff.

    Fails if no stage was retried, since the test would not have exercised recovery.
    """
    spark_env = spark.sparkContext._jsc.env()
    tracker = spark.sparkContext.statusTracker()
    stop_event, retries = threading.Event(), []

    def drop_shuffle_output() -> None:
        while not stop_event.wait(0.005):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            active_stages = map(tracker.getStageInfo, tracker.getActiveStageIds())
            if retried_stages := [
                stage for stage in active_stages if stage and stage.currentAttemptId
            ]:
                retries.append(retried_stages)
                stop_event.wait(0.3 * len(retries))

    fault_injector = threading.Thread(target=drop_shuffle_output)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()
    assert retries, "no stage had to run again"


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(**offset)


def wallet(number: int) -> str:
    """Return a well-formed synthetic wallet address."""
    return f"0x{number:a>40x}"


def arrow_table(table: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table with the schema of ``table``. Missing trailing values are null; prices may be strings."""
    schema = to_arrow_schema(StructType.fromDDL(schemas.ddl(table)))
    records = [dict(zip(schema.names, row)) for row in rows]
    for record in records:
        if "price" in record:
            record["price"] = Decimal(record["price"])
    return pa.Table.from_pylist(records, schema)


def write_data_dir(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write one Parquet file per table to ``data_dir`` and return its path. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in schemas.TABLES:
        pq.write_table(
            arrow_table(table, tables.pop(table, [])), data_dir / f"{table}.parquet"
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def make_shop(spark: SparkSession, **tables: Sequence[tuple]) -> Shop:
    """Build a ``Shop`` from the given rows. Unspecified tables are empty."""
    table_dfs = {
        table: spark.createDataFrame(arrow_table(table, rows), schemas.ddl(table))
        for table, rows in tables.items()
    }
    return Shop.empty(spark).replacing(**table_dfs)


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Build a small DataFrame with the given DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def list_data_files(store: Store, table: str) -> list[Path]:
    """List the data files of a table in a local store."""
    directories = [
        Path(directory.removeprefix("file:"))
        for directory in store.listings[table].folders
    ]
    return [
        path for directory in directories for path in sorted(directory.glob("part-*"))
    ]


def read_json_lines(store: Store, table: str) -> list:
    """Parse a table's JSON Lines files and return the values in file order."""
    return [
        json.loads(line)
        for path in list_data_files(store, table)
        for line in path.read_bytes().splitlines()
    ]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only ``columns``."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*[table[name].to_pylist() for name in columns or table.column_names])
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_equals_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``result`` matches the DuckDB query's column names, non-nested types and rows, ignoring row order."""
    actual = result.toArrow()
    expected = connect_duckdb(data_dir).sql(query).to_arrow_table()
    assert actual.column_names == expected.column_names
    for field, expected_field in zip(actual.schema, expected.schema):
        assert (
            pa.types.is_nested(field.type) or field.type == expected_field.type
        ), f"{field} is not {expected_field}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for row, expected_row in zip(collect_rows(actual), collect_rows(expected)):
        assert all(
            map(_values_equal, row, expected_row)
        ), f"{row} is not {expected_row}"


def _expect_crash() -> AbstractContextManager:
    return pytest.raises(
        (SimulatedCrash, StreamingQueryException), match="stopped on purpose"
    )


def _sort_key(value: object) -> tuple:
    return (
        value is not None,
        repr(value) if isinstance(value, (list, dict)) else value,
    )


def _values_equal(one: object, other: object) -> bool:
    both_floats = isinstance(one, float) and isinstance(other, float)
    return math.isclose(one, other, rel_tol=1e-9) if both_floats else one == other
