"""A versioned table store with atomic multi-table commits.

Spark writes every change to a new folder. A numbered JSON file in ``_commits`` then lists the folders that
make up each table, and readers use the highest version. Nothing is overwritten or removed, so a job that
fails midway leaves the last commit intact, and write cost is proportional to the number of changed rows.
"""

from __future__ import annotations

import copy
import json
import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from tillhouse.plans.concurrency import run_concurrently
from tillhouse.plans.lineage import materialize, scratch_path
from tillhouse.plans.narrowing import KeyFilter, build_key_filter
from tillhouse.plans.ordering import top_k
from tillhouse.sources import files, schemas
from tillhouse.sources.tables import (
    FORMAT_OPTIONS,
    create_literal_df,
    union_all,
    table_path,
)

logger = logging.getLogger(__name__)

# Compaction fan-in: the number of folders at the same compaction level that are merged into one.
FOLDED_TOGETHER = 8


@dataclass
class TableManifest:
    """A table's metadata in one commit: base data in ``folders``, merged on read with the deltas in ``changes``."""

    columns: dict[str, str]
    folders: list[str] = field(default_factory=list)
    file_format: str = "parquet"
    partition_by: str | None = None
    key: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)

    def read(
        self, spark: SparkSession, key_filter: KeyFilter | None = None
    ) -> DataFrame:
        """Read the table with deltas applied. ``key_filter`` filters on a key column and is pushed down to each scan."""
        base_df = self.scan(spark, self.folders, key_filter)
        if not self.changes:
            return base_df
        unchanged_df = base_df.join(
            self.scan(spark, self.changes, key_filter), self.key, "left_anti"
        )
        return (
            self.latest(spark, self.changes, key_filter)
            .where(~col("_gone"))
            .drop("_gone")
            .unionByName(unchanged_df)
        )

    def latest(
        self,
        spark: SparkSession,
        folders: list[str],
        key_filter: KeyFilter | None = None,
    ) -> DataFrame:
        """Return the latest change per key in the given delta folders: an upsert or a ``_gone`` tombstone."""
        changes_df = self.scan(spark, folders, key_filter, _gone="boolean", _turn="int")
        latest_df = (
            top_k(changes_df, self.key, [desc("_turn")], 1, "_age")
            if len(folders) > 1
            else changes_df
        )
        return latest_df.select(*self.columns, "_gone")

    def scan(
        self,
        spark: SparkSession,
        folders: list[str],
        key_filter: KeyFilter | None = None,
        **extra_columns: str,
    ) -> DataFrame:
        """Read the given folders using the table's schema plus ``extra_columns``."""
        columns = self.columns | extra_columns
        if not folders:
            return create_literal_df(spark, columns, [])
        schema = ", ".join(
            f"`{column}` {data_type}" for column, data_type in columns.items()
        )
        partition_options = (
            {"basePath": folders[0].rpartition("/commit=")[0]}
            if self.partition_by
            else {}
        )
        df = spark.read.load(
            folders,
            self.file_format,
            schema,
            **FORMAT_OPTIONS[self.file_format],
            **partition_options,
        )
        return (key_filter(df) if key_filter else df).select(*columns)


class Store:
    """The tables under ``root`` as of its latest commit. Supports only one writer at a time.

    Without a ``root`` the store uses a scratch directory, which turns any job into a dry run.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(
            spark.sparkContext, str(root or scratch_path(spark, "store"))
        )
        self.version = self._latest_version()
        self.listings: dict[str, TableManifest] = {}
        self.progress: dict[str, object] = {}
        if self.version:
            commit = json.loads(
                files.read_text(spark.sparkContext, self._commit_path(self.version))
            )
            self.listings = {
                name: TableManifest(**manifest)
                for name, manifest in commit["tables"].items()
            }
            self.progress = commit["progress"]

    def __contains__(self, table: str) -> bool:
        return table in self.listings

    def table(self, name: str, key_filter: KeyFilter | None = None) -> DataFrame:
        """Return a table's current snapshot, optionally filtered by key. Later commits do not change the result."""
        if name not in self:
            raise LookupError(
                f"The store at {self.root} has no table {name}; it has {sorted(self.listings)}."
            )
        return self.listings[name].read(self.spark, key_filter)

    def unseen(
        self, requests_df: DataFrame, key: str, *processed_tables: str
    ) -> DataFrame:
        """Return the requests whose ``key`` is in none of ``processed_tables``, which makes reruns idempotent."""
        key_filter = build_key_filter(requests_df, key)
        seen_dfs = [
            self.table(table, key_filter).select(key)
            for table in processed_tables
            if table in self
        ]
        return (
            materialize(
                requests_df.dropDuplicates([key]).join(
                    union_all(seen_dfs), key, "left_anti"
                )
            )
            if seen_dfs
            else requests_df
        )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Stage changes, write them concurrently and commit them atomically. Nothing is committed on error."""
        txn = Transaction(self)
        yield txn
        txn.flush()
        if (txn.listings, txn.progress) == (self.listings, self.progress):
            return
        tables = {name: asdict(manifest) for name, manifest in txn.listings.items()}
        commit = json.dumps({"tables": tables, "progress": txn.progress}, indent=1)
        files.create_text(
            self.spark.sparkContext, self._commit_path(self.version + 1), commit
        )
        changed_tables = [
            name
            for name, manifest in txn.listings.items()
            if manifest != self.listings.get(name)
        ]
        logger.info(
            "Commit %d of %s: %s",
            self.version + 1,
            self.root,
            ", ".join(changed_tables) or "progress",
        )
        self.version, self.listings, self.progress = (
            self.version + 1,
            txn.listings,
            txn.progress,
        )

    def publish(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite one table in its own commit and return the new snapshot."""
        with self.transaction() as txn:
            txn.replace(name, df, file_format)
        return self.table(name)

    def adopt(self, data_dir: str, *tables: str) -> Store:
        """Register any missing ``tables`` from the files in ``data_dir``, without copying data."""
        with self.transaction() as txn:
            for table in tables:
                if table not in self:
                    txn.link(table, data_dir)
        return self

    def compact(self) -> None:
        """Rewrite each table that has deltas into a single folder that any Parquet reader can read."""
        with self.transaction() as txn:
            for name, manifest in self.listings.items():
                if manifest.changes:
                    txn.replace(name, self.table(name))

    def unused_folders(self) -> list[str]:
        """List the table folders that the latest commit does not reference, for cleanup by a retention policy."""
        sc, unused = self.spark.sparkContext, []
        for name, manifest in self.listings.items():
            table_root, referenced_paths = f"{self.root}/{name}/_versions", [
                *manifest.folders,
                *manifest.changes,
            ]
            entries = (
                files.list_names(sc, table_root) if files.exists(sc, table_root) else []
            )
            folders = [f"{table_root}/{entry}" for entry in entries]
            unused += [
                folder
                for folder in folders
                if not any(path.startswith(folder) for path in referenced_paths)
            ]
        return unused

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no directory listing is needed."""
        version, step = 0, 1
        while step:
            if files.exists(self.spark.sparkContext, self._commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


class Transaction:
    """The staged changes of one commit. ``progress`` holds job-specific state and is committed with the tables."""

    def __init__(self, store: Store):
        self._store = store
        self.root = store.root
        self.listings = copy.deepcopy(store.listings)
        self.progress = dict(store.progress)
        self._writes: list[Callable[[], None]] = []

    def link(self, name: str, data_dir: str) -> None:
        """Point a table at its existing files in a data folder or another store."""
        source = Store(self._store.spark, data_dir)
        default_manifest = TableManifest(
            dict(schemas.TABLES[name]), [table_path(source.root, name)]
        )
        self.listings[name] = source.listings.get(name, default_manifest)

    def replace(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: str | None = None,
    ) -> None:
        """Create or overwrite a table with ``df``."""
        self.listings[name] = TableManifest(
            dict(df.dtypes), [], file_format, partition_by
        )
        self.append(name, df)

    def replace_partitions(
        self, name: str, partition_values: set[str], df: DataFrame
    ) -> None:
        """Overwrite the given partitions of a table with ``df``, which may be empty."""
        manifest = self.listings[name]
        manifest.folders[:] = [
            folder
            for folder in manifest.folders
            if folder.rpartition("=")[2] not in partition_values
        ]
        self.append(name, df)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows with new keys to a table, creating it if necessary."""
        manifest = self.listings.setdefault(name, TableManifest(dict(df.dtypes)))
        if manifest.changes:
            self.merge(name, manifest.key, df)
            return
        if not manifest.partition_by:
            self._fold(name, manifest.folders, manifest.scan)
        self._write(name, df.select(*_cast_columns(manifest.columns)), manifest.folders)

    def merge(
        self,
        name: str,
        key: Sequence[str],
        df: DataFrame,
        gone: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` by key and delete the keys in ``gone``. Keys must be unique across both inputs."""
        if name not in self.listings:
            self.replace(name, df)
            return
        manifest = self.listings[name]
        manifest.key = list(key)
        self._fold(name, manifest.changes, manifest.latest)
        changes_df = df.select(
            *_cast_columns(manifest.columns), lit(False).alias("_gone")
        )
        if gone is not None:
            changes_df = changes_df.unionByName(
                gone.select(*key, lit(True).alias("_gone")), allowMissingColumns=True
            )
        self._write(name, changes_df, manifest.changes)

    def flush(self) -> None:
        """Run the pending writes. They are not visible to readers of the store until the commit."""
        writes, self._writes = self._writes, []
        run_concurrently(self._store.spark, writes)

    def table(self, name: str) -> DataFrame:
        """Read a table, including this transaction's uncommitted changes."""
        self.flush()
        return self.listings[name].read(self._store.spark)

    def _fold(
        self,
        name: str,
        folders: list[str],
        read: Callable[[SparkSession, list[str]], DataFrame],
    ) -> None:
        """Compact the newest folders while they share a compaction level, which limits write amplification."""
        while len(folders) > FOLDED_TOGETHER and _parse_compaction_level(
            folders[-FOLDED_TOGETHER]
        ) == _parse_compaction_level(folders[-1]):
            self.flush()
            to_compact, folders[-FOLDED_TOGETHER:] = folders[-FOLDED_TOGETHER:], []
            self._write(
                name,
                read(self._store.spark, to_compact),
                folders,
                _parse_compaction_level(to_compact[0]) + 1,
            )

    def _write(
        self, name: str, df: DataFrame, manifest_folders: list[str], level: int = 0
    ) -> None:
        store, manifest = self._store, self.listings[name]
        if manifest_folders is manifest.changes:
            df = (df.orderBy(*manifest.key) if level else df).withColumn(
                "_turn", lit(len(manifest_folders))
            )
        # Plain file readers skip underscore-prefixed folders, so they cannot mix data from different versions.
        folder = f"{store.root}/{name}/_versions/commit={store.version + 1:010d}_{uuid.uuid4().hex[:12]}_{level}"
        writer = df.write.format(manifest.file_format).options(
            **FORMAT_OPTIONS[manifest.file_format]
        )

        def write_partitions() -> None:
            writer.partitionBy(manifest.partition_by).save(folder)
            entries = files.list_names(store.spark.sparkContext, folder)
            manifest_folders.extend(
                f"{folder}/{entry}" for entry in entries if "=" in entry
            )

        if manifest.partition_by:
            self._writes.append(write_partitions)
        else:
            manifest_folders.append(folder)
            self._writes.append(lambda: writer.save(folder))


def _parse_compaction_level(folder: str) -> int:
    return int(folder.rpartition("_")[2])


def _cast_columns(columns: dict[str, str]) -> list[Column]:
    return [col(name).cast(data_type) for name, data_type in columns.items()]
