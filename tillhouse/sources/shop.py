"""A container for the shop's DataFrames, passed as input to the operators."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.narrowing import KeyFilter
from tillhouse.sources import schemas
from tillhouse.sources.store import Store
from tillhouse.sources.tables import create_literal_df, read_table


class Shop:
    """Expose each table in ``schemas.TABLES`` by attribute or key. Tables are loaded lazily on first access."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open_table = functools.cache(load_table)

    def __getitem__(self, table_name: str) -> DataFrame:
        return self._open_table(table_name)

    def __getattr__(self, table_name: str) -> DataFrame:
        if table_name not in schemas.TABLES:
            raise AttributeError(table_name)
        return self[table_name]

    @classmethod
    def empty(cls, spark: SparkSession) -> Shop:
        """Create a shop of empty tables with the declared schemas."""
        return cls(
            lambda table_name: create_literal_df(spark, schemas.TABLES[table_name], [])
        )

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Shop:
        """Load tables from a plain data folder, or from the latest commit if the folder is a versioned store."""
        store = Store(spark, data_dir)
        return cls(
            store.table
            if store.version
            else functools.partial(read_table, spark, data_dir)
        )

    @classmethod
    def narrowed(cls, store: Store, key_filter: KeyFilter) -> Shop:
        """Load a store's tables prefiltered to a batch's keys. Only tables with the key column can be loaded."""
        return cls(lambda table_name: store.table(table_name, key_filter))

    def replacing(self, **tables: DataFrame) -> Shop:
        """Return a copy of this shop with the given tables replaced."""
        return Shop(
            lambda table_name: (
                tables[table_name] if table_name in tables else self[table_name]
            )
        )
