"""Snapshot-based change data capture (CDC), producing a change feed that a live database can apply."""

import functools
import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, isnull, lit, when

from tillhouse.sources.schemas import STORED_TABLES, id_column
from tillhouse.sources.store import Store
from tillhouse.sources.tables import union_all, table_path

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def store_change_feed(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, *, later_dir: str
) -> DataFrame:
    """Publish the inserts, updates and deletes that turn the tables in ``data_dir`` into those in ``later_dir``.

    Either may be a data directory or a store. Each table's changes are written to ``<table>_changes``, all in one
    commit that replaces the previous feed. Returns ``(table_name, id, change, changed_columns)``.
    """
    feed_store = Store(spark, store_dir)
    old_store = Store(spark, data_dir)
    new_store = Store(spark, later_dir)
    with feed_store.transaction() as txn:
        for table in STORED_TABLES:
            txn.replace(
                f"{table}_changes",
                diff_snapshots(
                    _read_snapshot(old_store, table), _read_snapshot(new_store, table)
                ),
            )
    return union_all(
        feed_store.table(f"{table}_changes").select(
            lit(table).alias("table_name"),
            col(id_column(table)).alias("id"),
            "change",
            "changed_columns",
        )
        for table in STORED_TABLES
    )


def diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the changed rows with their ``change`` type and, for updates, the sorted ``changed_columns``.

    Inserts and updates contain the new values; deletes contain only the key. The first column is the join key.
    Value comparisons are null-safe, and numbers are compared by value regardless of precision.
    """
    key, *columns = new_df.columns
    old_columns = [col(name).alias(f"_was_{name}") for name in columns]
    before = old_df.select(key, *old_columns, lit(True).alias("_before"))
    after = new_df.withColumn("_after", lit(True))
    diff_flags = {
        name: ~col(f"_was_{name}").eqNullSafe(col(name)) for name in sorted(columns)
    }
    change_type = (
        when(isnull("_before"), INSERT).when(isnull("_after"), DELETE).otherwise(UPDATE)
    )
    diff_columns = array_compact(
        array(*[when(is_changed, name) for name, is_changed in diff_flags.items()])
    )
    changed_columns = when(change_type == UPDATE, diff_columns).otherwise(array())
    # Most rows are unchanged. Simple comparisons filter them out during the join, before any array is built.
    return (
        before.join(after, key, "full")
        .where(
            functools.reduce(operator.or_, diff_flags.values(), change_type != UPDATE)
        )
        .select(
            key,
            *columns,
            change_type.alias("change"),
            changed_columns.alias("changed_columns"),
        )
    )


def apply_changes(old_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the output of ``diff_snapshots`` to a table's old snapshot to reconstruct the new one."""
    upserts = changes.where(col("change") != DELETE).select(*old_df.columns)
    return old_df.join(changes, old_df.columns[0], "left_anti").unionByName(upserts)


def _read_snapshot(store: Store, table: str) -> DataFrame:
    """Read a table, preserving the numeric precision it was written with."""
    df = (
        store.table(table)
        if store.version
        else store.spark.read.parquet(table_path(store.root, table))
    )
    return df.select(*STORED_TABLES[table])
