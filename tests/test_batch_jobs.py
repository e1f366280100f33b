"""Tests for batch job outputs, recovery after interruption, and idempotent reruns."""

import json
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.odd_shop import generate_edge_case_tables
from tests.support import (
    START,
    assert_equals_sql,
    list_data_files,
    read_json_lines,
    collect_rows,
    stopping_before_commit_of,
    wallet,
    write_data_dir,
)
from tillhouse.analytics.quality import store_integrity_audit
from tillhouse.equivalent_sql import equivalent_sql
from tillhouse.jobs import (
    accounts,
    catalog,
    close,
    fulfilment,
    orders,
    reports,
    warehouse,
)
from tillhouse.sources import schemas
from tillhouse.sources.store import Store


def read_store_tables(spark, store_dir, *tables):
    store = Store(spark, store_dir)
    return {
        table: collect_rows(store.table(table)) for table in tables or store.listings
    }


@pytest.mark.parametrize(
    ("job", "written_table", "commits_before_stop"),
    [
        (orders.place_orders, "placed_orders", 0),
        (fulfilment.fulfil_orders, "event_verdicts", 0),
        (reports.settle_orders, "payouts", 0),
        (accounts.replay_account_requests, "account_verdicts", 0),
        (warehouse.product_statistics_merge, "product_report", 1),
    ],
)
def test_interrupted_job_recovers_and_rerun_is_idempotent(
    spark, tmp_path, odd_dir, job, written_table, commits_before_stop
):
    with stopping_before_commit_of(written_table, commits_before_stop):
        job(spark, odd_dir, tmp_path)
    job(spark, odd_dir, tmp_path)
    recovered_tables = read_store_tables(spark, tmp_path)
    assert_equals_sql(job(spark, odd_dir, tmp_path), equivalent_sql(job), odd_dir)
    assert read_store_tables(spark, tmp_path) == recovered_tables


def test_import_processes_only_new_files(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path / "data", products=[(7, "Rake", "9.00")], categories=[(3, "Garden")]
    )
    uploads_dir = tmp_path / "uploads"
    store_dir = tmp_path / "store"
    uploads_dir.mkdir()
    (uploads_dir / "1.csv").write_text("GARDEN|New In,Hoe,4.5\n")
    (uploads_dir / "2.csv").write_text("Lost,Spade,1\nLost,HOE,2\n")
    catalog.catalog_import(spark, data_dir, store_dir, str(uploads_dir))
    (uploads_dir / "10.csv").write_text("NEW IN,Spade,1\n")
    catalog.catalog_import(spark, data_dir, store_dir, str(uploads_dir))
    tables = read_store_tables(spark, store_dir)
    assert [row[:2] for row in tables["products"]] == [
        (7, "Rake"),
        (8, "Hoe"),
        (9, "Spade"),
    ]
    assert tables["categories"] == [(3, "Garden"), (4, "New In")]
    assert tables["product_categories"] == [(1, 8, 3), (2, 8, 4), (3, 9, 4)]
    assert tables["upload_verdicts"] == [
        (1, True, None, None, 1, 1),
        (2, False, 1, "Product HOE already exists.", 0, 0),
        (10, True, None, None, 1, 0),
    ]


def test_import_records_verdicts_for_empty_files_and_nonstandard_names(spark, tmp_path):
    data_dir = write_data_dir(tmp_path / "data")
    uploads_dir = tmp_path / "uploads"
    uploads_dir.mkdir()
    batches = [
        {
            "2.csv": b"",
            "spring.csv": b"A,Hoe,1",
            "9.csv": b"A,Hoe,2",
            "latin.csv": b"A,cr\xe8me,1",
        },
        {"a+b %41": b"", "09.csv": b"A,Rake,3"},
    ]
    for batch in batches:
        for name, content in batch.items():
            (uploads_dir / name).write_bytes(content)
        catalog.catalog_import(spark, data_dir, tmp_path / "store", str(uploads_dir))
    store = Store(spark, tmp_path / "store")
    verdicts_df = store.table("upload_verdicts").join(
        store.table("upload_files"), "upload_id"
    )
    assert [
        verdict[1:]
        for verdict in collect_rows(verdicts_df, "upload_id", "file_name", "accepted")
    ] == [
        ("2.csv", True),
        ("9.csv", True),
        ("spring.csv", False),
        ("09.csv", True),
        ("a+b %41", True),
    ]
    assert collect_rows(store.table("quarantined_files"), "file_name", "content") == [
        ("latin.csv", b"A,cr\xe8me,1")
    ]


def test_large_totals_and_deposits_are_exact_and_required_columns_are_not_null(
    spark, tmp_path
):
    def make_order_request(product_id):
        body = json.dumps(
            {
                "requests": [{"id": product_id, "quantity": 2 * 10**9}],
                "address": wallet(1),
            }
        )
        return (product_id, "bo@shop.example", START, body)

    data_dir = write_data_dir(
        tmp_path / "data",
        products=[(1, "Yacht", "9000000.00"), (2, "Island", "9000000000000.00")],
        shop_orders=[(0, "5.25", "CREATED", START, "al@shop.example")],
        order_requests=[make_order_request(1), make_order_request(2)],
        order_events=[
            (i, START, "bo@shop.example", "pay", str(i), wallet(1)) for i in (1, 2)
        ],
    )
    close.shop_batch_close(spark, data_dir, tmp_path / "store")
    store = Store(spark, tmp_path / "store")
    assert collect_rows(store.table("shop_orders"), "price") == [
        (5.25,),
        (18 * 10**15,),
        (18 * 10**21,),
    ]
    assert collect_rows(store.table("escrows"), "order_id", "paid", "amount") == [
        (1, True, 18 * 10**15),
        (2, False, 0),
    ]
    assert collect_rows(store.table("event_verdicts"), "seq", "message") == [
        (1, None),
        (2, "Insufficient funds."),
    ]
    for table in (*schemas.CATALOG_TABLES, *schemas.ORDER_TABLES):
        assert not any(
            None in row
            for row in collect_rows(
                store.table(table).drop("contract", "courier_address")
            )
        )


def test_deleted_account_is_purged_from_current_files(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path / "data",
        shop_users=[
            (1, "Gone@shop.example", "G", "G"),
            (2, "stays@shop.example", "S", "S"),
        ],
        user_roles=[(1, 1, 1), (2, 2, 1)],
        request_log=[(1, START, "delete", "gone@shop.example")],
    )
    accounts.delete_users(spark, data_dir, tmp_path / "store")
    store = Store(spark, tmp_path / "store")
    for table in schemas.ACCOUNT_TABLES:
        assert not store.listings[table].changes
        assert collect_rows(
            spark.read.parquet(*store.listings[table].folders), "user_id"
        ) == [(2,)]


def test_place_orders_appends_rows_and_replaces_orphaned_escrow(spark, tmp_path):
    body = json.dumps({"requests": [{"id": 7, "quantity": 2}], "address": wallet(1)})
    data_dir = write_data_dir(
        tmp_path / "data",
        products=[(7, "Rake", "9.00")],
        escrows=[(1, wallet(5), wallet(6), wallet(7), True, True, True, 99)],
        order_requests=[
            (1, "bo@shop.example", START, "{"),
            (2, "bo@shop.example", START, body),
        ],
    )
    orders.place_orders(spark, data_dir, tmp_path / "store", owner_address=wallet(2))
    tables = read_store_tables(spark, tmp_path / "store")
    assert tables["shop_orders"] == [(1, 18, "CREATED", START, "bo@shop.example", None)]
    assert tables["order_lines"] == [(1, 7, 1, 2)]
    assert tables["escrows"] == [
        (1, wallet(1), wallet(2), None, False, False, False, 0)
    ]
    assert tables["refused_orders"] == [
        (1, "bo@shop.example", START, "{", "Field requests is missing.")
    ]


def test_batch_close_resumes_from_interrupted_stage(spark, tmp_path, odd_dir):
    stage_tables = ["upload_verdicts", "placed_orders", "event_verdicts", "payouts"]
    for table in stage_tables[1:]:
        with stopping_before_commit_of(table):
            close.shop_batch_close(spark, odd_dir, tmp_path)
    result_df = close.shop_batch_close(spark, odd_dir, tmp_path)
    assert_equals_sql(result_df, equivalent_sql(close.shop_batch_close), odd_dir)
    store = Store(spark, tmp_path)
    assert [len(store.listings[table].folders) for table in stage_tables] == [
        1,
        1,
        1,
        1,
    ]

    final_dir = write_data_dir(
        tmp_path / "final",
        **read_store_tables(
            spark, tmp_path, *schemas.CATALOG_TABLES, *schemas.ORDER_TABLES
        ),
    )
    assert_equals_sql(
        store.table("payouts"), equivalent_sql(reports.settle_orders), final_dir
    )
    assert_equals_sql(
        store.table("product_statistics"),
        equivalent_sql(reports.product_statistics),
        final_dir,
    )
    names_sql = f"SELECT list(name ORDER BY rank) AS statistics FROM ({equivalent_sql(reports.category_statistics)})"
    assert_equals_sql(
        store.table("category_statistics").select("statistics"), names_sql, final_dir
    )


def test_rerun_overwrites_published_reports(spark, tmp_path, odd_dir):
    def read_report(name):
        return read_json_lines(Store(spark, tmp_path / "out"), name)

    products = collect_rows(
        reports.product_statistics(spark, odd_dir, tmp_path / "out")
    )
    ranking = collect_rows(
        reports.category_statistics(spark, odd_dir, tmp_path / "out")
    )
    assert read_report("product_statistics") == [
        dict(zip(("name", "sold", "waiting"), row)) for row in products
    ]
    assert read_report("category_statistics") == [
        {"statistics": [name for _, name, _ in ranking]}
    ]
    for job in (reports.product_statistics, reports.category_statistics):
        job(spark, write_data_dir(tmp_path / "empty"), tmp_path / "out")
    assert (read_report("product_statistics"), read_report("category_statistics")) == (
        [],
        [{"statistics": []}],
    )


def test_large_reports_preserve_format_and_order(spark, tmp_path, everything_hot):
    names = [str(i) for i in range(1, 60_001)]
    ranking_df = (
        spark.range(1, 60_001)
        .select("id", col("id").cast("string"))
        .toDF("rank", "name")
    )
    store = Store(spark, tmp_path)
    with store.transaction() as txn:
        reports.publish_category_report(txn, ranking_df)
        reports.publish_product_report(txn, ranking_df)
    assert read_json_lines(store, "category_statistics") == [{"statistics": names}]
    assert [
        entry["name"] for entry in read_json_lines(store, "product_statistics")
    ] == sorted(names)


def test_order_history_is_sorted_per_customer_across_files(
    spark, tmp_path, everything_hot
):
    emails = ["A@shop.example", *["reseller@shop.example"] * 9]
    order_rows = [
        (-i, "1.00", "CREATED", START, emails[i % 10]) for i in range(250_000)
    ]
    reports.order_history(
        spark,
        write_data_dir(tmp_path / "data", shop_orders=order_rows),
        tmp_path / "out",
    )
    store = Store(spark, tmp_path / "out")
    assert len(list_data_files(store, "order_history")) > 1
    order_numbers = [
        order["order_no"] for order in read_json_lines(store, "order_history")
    ]
    assert order_numbers == [*range(1, 25_001), *range(1, 225_001)]


def test_search_accepts_filter_parameters(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path / "data",
        products=[(1, "Oak rake", "9.00"), (2, "Oak lamp", "5.00")],
        categories=[(1, "Garden"), (2, "Tools")],
        product_categories=[(1, 1, 1), (2, 1, 2), (3, 2, 2)],
    )
    catalog.catalog_search(
        spark, data_dir, tmp_path / "out", name="o_k", category="GARD"
    )
    store = Store(spark, tmp_path / "out")
    (products_file,), (categories_file,) = list_data_files(
        store, "found_products"
    ), list_data_files(store, "found_categories")
    assert json.loads(products_file.read_text()) == {
        "product_id": 1,
        "name": "Oak rake",
        "price": 9,
        "categories": ["Garden", "Tools"],
    }
    assert json.loads(categories_file.read_text()) == {
        "category_id": 1,
        "name": "Garden",
    }


def test_merge_duplicate_categories_is_idempotent(spark, tmp_path, odd_dir):
    catalog.merge_duplicate_categories(spark, odd_dir, tmp_path)
    merged_tables = read_store_tables(spark, tmp_path)
    assert [row for row in merged_tables["category_id_map"] if row[0] != row[1]] == [
        (3, 0),
        (9, 6),
        (12, 6),
        (15, 6),
    ]
    catalog.merge_duplicate_categories(spark, odd_dir, tmp_path)
    assert read_store_tables(spark, tmp_path) == merged_tables


def test_month_reload_overwrites_only_its_partition(spark, tmp_path):
    def write_input(status, *order_months):
        order_rows = [
            (month, "1.00", status, datetime(2025, month, 9), "a@shop.example")
            for month in order_months
        ]
        lines = [(1, 7, 1, 1), (2, 7, 2, 1), (3, 7, 3, 1), (4, 404, 3, 1)]
        return write_data_dir(
            tmp_path / status,
            products=[(7, "Rake", "9.00")],
            shop_orders=order_rows,
            order_lines=lines,
        )

    store_dir = tmp_path / "store"
    warehouse.sales_table_load(spark, write_input("CREATED", 1, 2, 3), store_dir)
    files_before = set(list_data_files(Store(spark, store_dir), "sales"))
    sales_df = warehouse.sales_table_load(
        spark, write_input("PENDING", 1, 2, 3), store_dir, date(2025, 2, 14)
    )
    assert collect_rows(sales_df, "line_id", "status") == [
        (1, "CREATED"),
        (2, "PENDING"),
        (3, "CREATED"),
    ]
    assert {
        path.parent.name
        for path in files_before
        ^ set(list_data_files(Store(spark, store_dir), "sales"))
    } == {"month=2025-02-01"}
    remaining_df = warehouse.sales_table_load(
        spark, write_input("COMPLETE", 2, 3), store_dir, date(2025, 1, 1)
    )
    assert collect_rows(remaining_df, "line_id") == [(2,), (3,)]
    quarantine_df = Store(spark, store_dir).table("sales_quarantine")
    assert collect_rows(quarantine_df, "line_id", "has_order", "has_product") == [
        (1, False, True),
        (4, True, False),
    ]


def test_late_run_backfills_missed_months_and_reloads_previously_open_month(
    spark, tmp_path
):
    def write_input(status, last_month):
        months = range(1, last_month + 1)
        order_rows = [
            (month, "1.00", status, datetime(2025, month, 9), "a@shop.example")
            for month in months
        ]
        lines = [(month, 7, month, 1) for month in months]
        return write_data_dir(
            tmp_path / status,
            products=[(7, "Rake", "9.00")],
            shop_orders=order_rows,
            order_lines=lines,
        )

    warehouse.sales_table_load(spark, write_input("CREATED", 2), tmp_path / "store")
    sales_df = warehouse.sales_table_load(
        spark, write_input("COMPLETE", 4), tmp_path / "store"
    )
    assert collect_rows(sales_df, "line_id", "status") == [
        (1, "CREATED"),
        (2, "COMPLETE"),
        (3, "COMPLETE"),
        (4, "COMPLETE"),
    ]


def test_rejected_requests_and_integrity_violations_are_written_to_separate_tables(
    spark, tmp_path, odd_dir
):
    decisions = collect_rows(
        accounts.authorize_requests(spark, odd_dir, tmp_path), "request_id", "outcome"
    )
    store_integrity_audit(spark, odd_dir, tmp_path)
    store = Store(spark, tmp_path)
    assert collect_rows(store.table("refused_calls"), "request_id", "outcome") == [
        row for row in decisions if row[1] != "ok"
    ]
    violations = collect_rows(store.table("integrity_offenders"))
    assert [row_id for check, row_id in violations if check == "category_name"] == [
        9,
        15,
    ]
    invalid_line_ids = sorted(
        line[0] for line in generate_edge_case_tables(0)["order_lines"] if line[3] < 1
    )
    assert [
        row_id for check, row_id in violations if check == "line_quantity"
    ] == invalid_line_ids
