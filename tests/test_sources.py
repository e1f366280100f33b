"""Tests for the store and exact round trips through every format. The edge-case strings are synthetic."""

import dataclasses
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from tests.support import (
    list_data_files,
    make_df,
    collect_rows,
    make_shop,
    stopping_before_commit_of,
)
from tillhouse.session import changed_settings
from tillhouse.sources.documents import build_document_fragments, read_entries
from tillhouse.sources.shop import Shop
from tillhouse.sources.store import Store
from tillhouse.sources.tables import JSON_WRITE_OPTIONS, read_json, read_table


@pytest.fixture
def notes(spark):
    return lambda *rows: make_df(spark, "id bigint, note string", rows)


def test_changes_apply_in_order(spark, tmp_path, notes):
    store = Store(spark, tmp_path)
    first_snapshot = store.publish("notes", notes((1, "a"), (2, "b"), (3, "c")))
    with store.transaction() as txn:
        txn.append("notes", notes((4, "d")))
        txn.merge("notes", ["id"], notes((1, "A"), (5, "e")), gone=notes((2,), (4,)))
    with store.transaction() as txn:
        txn.append("notes", notes((2, "back")))
        txn.merge("notes", ["id"], notes((1, None)), gone=notes((5,)))
    assert collect_rows(Store(spark, tmp_path).table("notes")) == [
        (1, None),
        (2, "back"),
        (3, "c"),
    ]
    assert collect_rows(first_snapshot) == [(1, "a"), (2, "b"), (3, "c")]


def test_small_commits_are_merged_and_can_be_compacted(
    spark, tmp_path, notes, monkeypatch
):
    monkeypatch.setattr("tillhouse.sources.store.FOLDED_TOGETHER", 2)
    store = Store(spark, tmp_path)
    store.publish("notes", notes(*[(note_id, "old") for note_id in range(11)]))
    for note_id in range(1, 9):
        with store.transaction() as txn:
            txn.append("log", notes((note_id, "seen")))
            txn.merge(
                "notes", ["id"], notes((0, f"turn {note_id}")), gone=notes((note_id,))
            )
    # The base folder is followed by folders of four commits, two commits and the latest one. Only same-tier folders merge.
    for folders in (store.listings["log"].folders, store.listings["notes"].changes):
        assert [folder[-1] for folder in folders] == ["0", "2", "1", "0"]
    expected = [(0, "turn 8"), (9, "old"), (10, "old")]
    assert collect_rows(store.table("log"), "id") == [
        (note_id,) for note_id in range(1, 9)
    ]
    assert collect_rows(store.table("notes")) == expected

    store.compact()
    active_folders = [*store.listings["notes"].folders, *store.listings["log"].folders]
    assert collect_rows(spark.read.parquet(active_folders[0])) == expected
    assert sorted(active_folders + store.unused_folders()) == sorted(
        f"file:{path}" for path in tmp_path.glob("*/*/commit=*")
    )


def test_plain_parquet_reader_cannot_mix_table_versions(spark, tmp_path, notes):
    for _ in range(2):
        Store(spark, tmp_path).publish("notes", notes((1, "a")))
    assert spark.read.schema("id bigint").parquet(str(tmp_path / "notes")).count() == 0
    assert pq.read_table(tmp_path / "notes").num_rows == 0


def test_multi_table_transactions_are_atomic(spark, tmp_path, notes):
    store = Store(spark, tmp_path)
    store.publish("notes", notes((1, "a")))
    with pytest.raises(Exception, match="disk full"), store.transaction() as txn:
        txn.append("notes", notes((2, "b")))
        txn.replace(
            "other",
            spark.range(1).select(raise_error("disk full").cast("int").alias("id")),
        )
    with stopping_before_commit_of("notes"):
        store.publish("notes", notes((3, "c")))
    reopened = Store(spark, tmp_path)
    assert (
        reopened.version,
        list(reopened.listings),
        collect_rows(reopened.table("notes")),
    ) == (1, ["notes"], [(1, "a")])


def test_stale_writer_cannot_commit(spark, tmp_path, notes):
    stale_store = Store(spark, tmp_path)
    Store(spark, tmp_path).publish("notes", notes((1, "first")))
    with pytest.raises(FileExistsError):
        stale_store.publish("notes", notes((1, "second")))
    assert collect_rows(Store(spark, tmp_path).table("notes")) == [(1, "first")]


def test_reopened_store_loads_latest_commit(spark, tmp_path):
    for version in range(1, 20):
        with Store(spark, tmp_path).transaction() as txn:
            txn.progress["number"] = version
        reopened = Store(spark, tmp_path)
        assert reopened.version == reopened.progress["number"] == version


def test_store_can_be_read_and_adopted_as_data_directory(spark, tmp_path, odd_dir):
    store = Store(spark, tmp_path / "one").adopt(odd_dir, "categories")
    with store.transaction() as txn:
        txn.merge(
            "categories",
            ["category_id"],
            make_shop(spark, categories=[(0, "Renamed")]).categories,
        )
    expected = [
        (0, "Renamed"),
        *collect_rows(read_table(spark, odd_dir, "categories"))[1:],
    ]
    assert collect_rows(Shop.open(spark, store.root).categories) == expected
    assert (
        collect_rows(
            Store(spark, tmp_path / "two")
            .adopt(store.root, "categories")
            .table("categories")
        )
        == expected
    )


def test_documents_round_trip_as_json_lines_across_file_splits(
    spark, tmp_path, everything_hot
):
    edge_cases = ['say "hi"', "a\\b\n\t", '{"kind":[', "]}}", "雑貨\u2028", ""]
    documents = {subject: {"first": [], "second": []} for subject in edge_cases}
    documents["long"] = {
        "first": [{"text": text} for text in edge_cases * 2_000],
        "second": [{"text": "last"}],
    }
    documents["short"] = {"first": [], "second": [{"text": "b"}, {"text": "a"}]}
    entry_rows = {
        name: [
            (subject, *indexed)
            for subject, document in documents.items()
            for indexed in enumerate(document[name])
        ]
        for name in ("first", "second")
    }
    subjects = make_df(spark, "subject string", [(subject,) for subject in documents])
    entries = {
        name: make_df(spark, "s string, p int, e struct<text:string>", rows[::-1])
        for name, rows in entry_rows.items()
    }
    store = Store(spark, tmp_path)
    store.publish(
        "documents", build_document_fragments("test", subjects, entries), "text"
    )

    lines = [
        line
        for path in list_data_files(store, "documents")
        for line in path.read_bytes().splitlines()
    ]
    expected = [
        {"kind": "test", "subject": subject, "document": documents[subject]}
        for subject in sorted(documents)
    ]
    assert list(map(json.loads, lines)) == expected
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        loaded_entries = read_entries(
            spark, store.listings["documents"].folders, "text string"
        ).where("is_entry")
    actual = (
        loaded_entries.orderBy("member", "subject", "place")
        .select("subject", "entry.text")
        .collect()
    )
    assert actual == [
        (subject, entry["text"])
        for rows in entry_rows.values()
        for subject, _, entry in rows
    ]


def test_requests_round_trip_through_json(spark, tmp_path, odd_dir):
    requests = read_table(spark, odd_dir, "order_requests")
    requests.write.options(**JSON_WRITE_OPTIONS).json(str(tmp_path / "requests"))
    assert collect_rows(
        read_json(spark, str(tmp_path / "requests"), "order_requests")
    ) == collect_rows(requests)
