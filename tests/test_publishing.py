"""Test the response document and change feed jobs."""

from tests.support import (
    START,
    read_json_lines,
    collect_rows,
    stopping_before_commit_of,
    wallet,
    write_data_dir,
)
from tillhouse.jobs.change_feed import apply_changes, store_change_feed
from tillhouse.jobs.responses import (
    SEARCH_DOCUMENTS,
    STATUS_DOCUMENTS,
    response_documents,
)
from tillhouse.operators.search import Search
from tillhouse.sources.schemas import STORED_TABLES
from tillhouse.sources.store import Store
from tillhouse.sources.tables import read_table

NAME = 'Oak "rake"\\\n雑貨'


def test_writes_complete_document_per_search_and_customer_and_overwrites_on_rerun(
    spark, tmp_path
):
    def read_documents(table):
        return {
            line["subject"]: line["document"]
            for line in read_json_lines(Store(spark, tmp_path / "out"), table)
        }

    data_dir = write_data_dir(
        tmp_path / "data",
        products=[(2, NAME, "9.50"), (1, "Oak lamp", "5.00")],
        categories=[(1, "Tools"), (2, "Garden")],
        product_categories=[(1, 2, 1), (2, 2, 2)],
        shop_orders=[
            (8, "0", "CREATED", START, "al@shop.example"),
            (7, "19", "PENDING", START, "AL@shop.example"),
        ],
        order_lines=[(1, 2, 7, 2)],
        shop_users=[
            (1, "New@shop.example", "N", "N"),
            (2, "courier@shop.example", "C", "C"),
        ],
        user_roles=[(1, 1, 1), (2, 2, 3)],
    )
    summary_df = response_documents(
        spark, data_dir, tmp_path / "out", [Search("oak"), Search("no such thing")]
    )
    rake = {"categories": ["Garden", "Tools"], "name": NAME, "price": 9.5}
    timestamp = "2025-07-01T00:00:00Z"
    lamp = {"categories": [], "id": 1, "name": "Oak lamp", "price": 5}
    assert read_documents(SEARCH_DOCUMENTS) == {
        "1": {"categories": ["Tools", "Garden"], "products": [lamp, {**rake, "id": 2}]},
        "2": {"categories": [], "products": []},
    }
    orders = [
        {
            "products": [{**rake, "quantity": 2}],
            "price": 19,
            "status": "PENDING",
            "timestamp": timestamp,
        },
        {"products": [], "price": 0, "status": "CREATED", "timestamp": timestamp},
    ]
    assert read_documents(STATUS_DOCUMENTS) == {
        "al@shop.example": {"orders": orders},
        "new@shop.example": {"orders": []},
    }
    assert collect_rows(summary_df) == [
        ("search", "1", 2, 14.5, 2, "Oak lamp", NAME),
        ("search", "2", 0, 0, 0, None, None),
        ("status", "al@shop.example", 2, 19, 1, timestamp, timestamp),
        ("status", "new@shop.example", 0, 0, 0, None, None),
    ]
    response_documents(
        spark, data_dir, tmp_path / "out", [Search("lamp")], "NEW@shop.example"
    )
    assert (
        list(read_documents(SEARCH_DOCUMENTS)),
        list(read_documents(STATUS_DOCUMENTS)),
    ) == (["1"], ["new@shop.example"])


def test_applying_change_feed_reproduces_new_snapshot(spark, tmp_path):
    escrow = (wallet(1), wallet(2), None, False, False, False, 0)
    old_dir = write_data_dir(
        tmp_path / "earlier",
        products=[(1, "Rake", "9.00"), (2, "Hoe", "4.00"), (3, "Gone", "1.00")],
        escrows=[(1, *escrow), (2, *escrow)],
    )
    new_dir = write_data_dir(
        tmp_path / "changed",
        products=[(1, "Rake", "9.00"), (2, "hoe", "4.01"), (4, "New", "2.00")],
        escrows=[
            (1, *escrow),
            (2, wallet(1), wallet(2), wallet(3), True, False, False, 0),
        ],
    )
    new_store = Store(spark, tmp_path / "later").adopt(new_dir, *STORED_TABLES)
    products_df = new_store.table("products")
    new_store.publish(
        "products",
        products_df.withColumn("price", products_df.price.cast("decimal(38,2)")),
    )

    with stopping_before_commit_of("products_changes"):
        store_change_feed(spark, old_dir, tmp_path / "feed", later_dir=new_store.root)
    assert not Store(spark, tmp_path / "feed").listings
    assert collect_rows(
        store_change_feed(spark, old_dir, tmp_path / "feed", later_dir=new_store.root)
    ) == [
        ("escrows", 2, "update", ["courier_address", "paid"]),
        ("products", 2, "update", ["price", "product_name"]),
        ("products", 3, "delete", []),
        ("products", 4, "insert", []),
    ]
    feed_store = Store(spark, tmp_path / "feed")
    for table in ("products", "escrows", "shop_users"):
        merged_df = apply_changes(
            read_table(spark, old_dir, table), feed_store.table(f"{table}_changes")
        )
        assert collect_rows(merged_df) == collect_rows(new_store.table(table))
    assert (
        collect_rows(
            store_change_feed(
                spark, new_dir, tmp_path / "feed", later_dir=new_store.root
            )
        )
        == []
    )
