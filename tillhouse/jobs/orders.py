"""Jobs that validate, price and place orders."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import TOTAL_TYPE
from tillhouse.operators import orders
from tillhouse.plans.lineage import materialize, scratch_path
from tillhouse.sources.schemas import ORDER_TABLES
from tillhouse.sources.shop import Shop
from tillhouse.sources.store import Store, Transaction
from tillhouse.sources.tables import JSON_WRITE_OPTIONS, read_json, read_table


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the order requests item by item and report the first error for each request."""
    shop = Shop.open(spark, data_dir)
    return orders.validate_orders(shop, shop.order_requests).select(
        "request_id", "accepted", "message"
    )


def price_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price the valid order requests from the catalog, item by item."""
    shop = Shop.open(spark, data_dir)
    return orders.price_orders(orders.validate_orders(shop, shop.order_requests))


def place_orders(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    requests_dir: str | None = None,
    owner_address: str | None = None,
) -> DataFrame:
    """Create orders, order lines and unpaid escrows from a directory of JSON requests, and return the new orders.

    Without ``requests_dir`` the archived ``order_requests`` are first exported as JSON to a temporary directory.
    """
    if requests_dir is None:
        requests_dir = scratch_path(spark, "requests")
        read_table(spark, data_dir, "order_requests").write.options(
            **JSON_WRITE_OPTIONS
        ).json(requests_dir)
    store = Store(spark, store_dir).adopt(data_dir, "products", *ORDER_TABLES)
    apply_order_requests(
        store, read_json(spark, requests_dir, "order_requests"), owner_address
    )
    return store.table("placed_orders")


def apply_order_requests(
    store: Store, requests: DataFrame, owner_address: str | None = None
) -> None:
    """Place or reject all unprocessed order requests in a single commit."""
    shop = Shop(store.table)
    requests = store.unseen(requests, "request_id", "placed_orders", "refused_orders")
    validated = materialize(orders.validate_orders(shop, requests))
    placed_orders = orders.place_orders(shop, validated, owner_address)
    with store.transaction() as txn:
        add_orders(txn, placed_orders)
        txn.append("refused_orders", orders.refused_requests(validated, requests))
        txn.append("placed_orders", placed_orders.placed)


def add_orders(txn: Transaction, placed_orders: orders.PlacedOrders) -> None:
    """Append orders and order lines, and upsert escrows, replacing any orphaned escrow with the same order id.

    ``shop_orders.price`` is widened to hold any total. Spark reads the existing files with the wider type.
    """
    txn.listings["shop_orders"].columns["price"] = TOTAL_TYPE
    txn.append("shop_orders", placed_orders.shop_orders)
    txn.append("order_lines", placed_orders.order_lines)
    txn.merge("escrows", ["order_id"], placed_orders.escrows)
