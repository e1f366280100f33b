"""Jobs that publish reports from the stored tables. A rerun atomically replaces the previous output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, sort_array, struct

from tillhouse.operators import history, settlement, statistics
from tillhouse.sources.shop import Shop
from tillhouse.sources.store import Store, Transaction


def product_statistics(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the owner's product report: units sold and units awaiting delivery, sorted by name."""
    store = Store(spark, store_dir)
    with store.transaction() as txn:
        publish_product_report(
            txn, statistics.product_statistics(Shop.open(spark, data_dir))
        )
    return store.table("product_statistics")


def category_statistics(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the owner's category report: every category name, ranked by delivered units."""
    ranking = statistics.category_statistics(Shop.open(spark, data_dir))
    with Store(spark, store_dir).transaction() as txn:
        publish_category_report(txn, ranking)
    return ranking


def order_history(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    email: str | None = None,
) -> DataFrame:
    """Export orders as nested JSON, sequenced per customer and optionally filtered by ``email``."""
    orders = history.order_history(Shop.open(spark, data_dir), email)
    return Store(spark, store_dir).publish("order_history", orders, "json")


def orders_to_deliver(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish all orders awaiting courier pick-up as JSON."""
    pending_orders = history.orders_to_deliver(Shop.open(spark, data_dir))
    return Store(spark, store_dir).publish("orders_to_deliver", pending_orders, "json")


def settle_orders(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append the 80/20 owner and courier split of each delivered order to the payouts table, once per order."""
    store = Store(spark, store_dir)
    with store.transaction() as txn:
        txn.append(
            "payouts", get_unsettled_payouts(store, Shop.open(spark, data_dir).escrows)
        )
    return store.table("payouts")


def get_unsettled_payouts(store: Store, escrows: DataFrame) -> DataFrame:
    """Return the payouts for delivered orders that are not yet in the payouts table."""
    return store.unseen(settlement.settle_orders(escrows), "order_id", "payouts")


def publish_product_report(txn: Transaction, report: DataFrame) -> None:
    """Write one JSON line ``{"name", "sold", "waiting"}`` per product, globally sorted by name."""
    txn.replace("product_statistics", report.orderBy("name"), "json")


def publish_category_report(txn: Transaction, ranking: DataFrame) -> None:
    """Write a single JSON document ``{"statistics": [name, ...]}`` in rank order.

    Collecting the names into one row is safe because the number of categories does not grow with sales volume.
    """
    names = sort_array(collect_list(struct("rank", "name")))["name"]
    txn.replace(
        "category_statistics", ranking.select(names.alias("statistics")), "json"
    )
