"""Unversioned tables, each stored in a data folder as ``<name>.parquet``, either a file or a folder of files."""

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from tillhouse.sources import schemas

# Spark's defaults would truncate timestamps to milliseconds and omit null fields.
JSON_WRITE_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}
# Fail on records that do not match the declared schema, so that no request is silently lost.
JSON_READ_OPTIONS = {"mode": "FAILFAST"}
# Text table rows are JSON fragments. Tab is a safe separator, since JSON allows raw tabs only as whitespace.
FRAGMENT_OPTIONS = {"lineSep": "\t"}
FORMAT_OPTIONS = {
    "parquet": {},
    "json": JSON_WRITE_OPTIONS | JSON_READ_OPTIONS,
    "text": FRAGMENT_OPTIONS,
}


class SchemaMismatchError(ValueError):
    """Raised when a table's files do not match its declared schema."""


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a data folder using its declared schema."""
    return spark.read.schema(schemas.ddl(table)).parquet(table_path(data_dir, table))


def read_json(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read JSON Lines files using the declared schema of ``table``."""
    return (
        spark.read.schema(schemas.ddl(table)).options(**JSON_READ_OPTIONS).json(folder)
    )


def validate_schema(spark: SparkSession, data_dir: str, table: str) -> None:
    """Raise ``SchemaMismatchError`` if a table's columns or types differ from its declared schema."""
    actual_schema = dict(
        spark.read.option("mergeSchema", "true")
        .parquet(table_path(data_dir, table))
        .dtypes
    )
    if actual_schema != schemas.TABLES[table]:
        raise SchemaMismatchError(
            f"{table} has the columns {actual_schema}, expected {schemas.TABLES[table]}"
        )


def create_literal_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small, possibly empty DataFrame from literal rows without using a Python worker."""
    row_type = ",".join(f"{name}:{data_type}" for name, data_type in columns.items())
    values = array(*[struct(*[lit(value) for value in row]) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(values.cast(f"array<struct<{row_type}>>"))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return functools.reduce(lambda acc, df: acc.unionByName(df), dfs)
