"""Derived tables maintained by incremental loads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    lead,
    lit,
    row_number,
    struct,
    zeroifnull,
)

from tillhouse.functions.money import TOTAL_TYPE
from tillhouse.functions.times import to_day, month_start
from tillhouse.operators import lifecycle, statistics
from tillhouse.operators.categories import get_product_details
from tillhouse.operators.history import customer_orders
from tillhouse.plans.lineage import materialize
from tillhouse.plans.narrowing import KeyFilter
from tillhouse.plans.skew import skew_join
from tillhouse.sources.shop import Shop
from tillhouse.sources.store import Store

_OPEN_MONTH = "open month of sales"


def sales_table_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Maintain a table of order lines enriched with order, product and category data, partitioned by month.

    Each run loads all missing months. It then reloads the latest month, whose orders can still change, and
    the month that was latest in the previous run. If ``month`` is given, runs after the initial load reload
    only that month. Lines with an unknown order or product go to ``sales_quarantine``.
    """
    shop = Shop.open(spark, data_dir)
    store = Store(spark, store_dir)
    orders = customer_orders(shop).withColumn("month", month_start("created_at"))
    product_details = materialize(get_product_details(shop))
    source_months = {
        row.month.isoformat() for row in orders.select("month").distinct().collect()
    }
    latest_month = max(source_months, default=None)
    if "sales" not in store:
        with store.transaction() as txn:
            txn.replace(
                "sales",
                build_sales_lines(shop.order_lines, orders, product_details),
                partition_by="month",
            )
            txn.progress[_OPEN_MONTH] = latest_month
    loaded_months = {
        folder.rpartition("=")[2] for folder in store.listings["sales"].folders
    }
    with store.transaction() as txn:
        if month:
            months_to_load = {month.replace(day=1).isoformat()}
        else:
            months_to_load = (
                source_months - loaded_months
                | {latest_month, store.progress.get(_OPEN_MONTH)}
            ) - {None}
            txn.progress[_OPEN_MONTH] = latest_month
        reloaded = build_sales_lines(
            shop.order_lines,
            orders.where(col("month").cast("string").isin(*months_to_load)),
            product_details,
        )
        txn.replace_partitions("sales", months_to_load, reloaded)
        txn.replace("sales_quarantine", _find_orphan_lines(shop))
    return store.table("sales")


def build_sales_lines(
    lines: DataFrame, orders: DataFrame, product_details: DataFrame
) -> DataFrame:
    """Build sales rows for orders with a ``month`` column, rebalanced for evenly sized files within each month."""
    lines_with_orders = skew_join(
        lines, orders.select("order_id", "month", "email", "status"), ["order_id"]
    )
    return (
        skew_join(lines_with_orders, product_details, ["product_id"], hot=lines)
        .select(
            "line_id",
            "month",
            "order_id",
            "email",
            "status",
            "product_id",
            col("name").alias("product_name"),
            "categories",
            "quantity",
            (col("price") * col("quantity")).cast(TOTAL_TYPE).alias("line_amount"),
        )
        .hint("rebalance", "month")
    )


def product_statistics_merge(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutover: date = date(2025, 6, 1),
) -> DataFrame:
    """Update the product report by merging in orders before and since ``cutover``, then new deliveries.

    Loads have at-least-once semantics: the open load of recent orders is resubmitted at the end of each run.
    """
    shop = Shop.open(spark, data_dir)
    store = Store(spark, store_dir)
    is_historical = to_day("created_at") < cutover
    historical_units = statistics.units_by_product(
        shop.order_lines, shop.shop_orders.where(is_historical)
    )
    recent_units = statistics.units_by_product(
        shop.order_lines, shop.shop_orders.where(~is_historical)
    )
    deliveries = lifecycle.replay_order_events(shop, shop.order_events).where(
        lifecycle.is_event(lifecycle.DELIVER)
    )
    completed_orders = deliveries.where("accepted").select("order_id")
    delivered_lines = skew_join(
        shop.order_lines.drop("line_id"), completed_orders, ["order_id"], "left_semi"
    )
    delivery_deltas = statistics.sold_by_product(delivered_lines).withColumn(
        "waiting", -col("sold")
    )
    for load_id, units in (
        (1, historical_units),
        (2, recent_units),
        (3, delivery_deltas),
        (2, recent_units),
    ):
        merge_units(store, "product_report", load_id, units, shop.products)
    return store.table("product_report")


def merge_units(
    store: Store,
    table_name: str,
    load_id: int,
    units: DataFrame,
    products: DataFrame,
    key_filter: KeyFilter | None = None,
) -> None:
    """Add one load of ``(product_id, sold, waiting)`` to a report table, upserting only the affected rows.

    Load ids must increase. The last id is committed with the rows, which makes the merge idempotent.
    Pass a ``key_filter`` on the load's products to avoid reading the other rows.
    """
    progress_key = f"last load of {table_name}"
    if progress_key in store.progress and store.progress[progress_key] >= load_id:
        return
    updates = products.select("product_id", col("product_name").alias("name")).join(
        units, "product_id"
    )
    if table_name in store:
        existing = store.table(table_name, key_filter).select(
            "product_id", struct("sold", "waiting").alias("before")
        )
        updates = updates.join(existing, "product_id", "left").withColumns(
            {
                name: col(name) + zeroifnull(f"before.{name}")
                for name in ("sold", "waiting")
            }
        )
    with store.transaction() as txn:
        txn.merge(
            table_name,
            ["product_id"],
            updates.drop("before").withColumn("last_load", lit(load_id)),
        )
        txn.progress[progress_key] = load_id


def order_status_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write each order's status history with a validity interval per version (SCD Type 2)."""
    shop = Shop.open(spark, data_dir)
    versions = build_order_versions(
        shop, lifecycle.replay_order_events(shop, shop.order_events)
    )
    return Store(spark, store_dir).publish("order_status_history", versions)


def build_order_versions(shop: Shop, replayed_events: DataFrame) -> DataFrame:
    """Build up to four versions per order: version 0 is the stored state, and each accepted event adds the next."""
    initial_states = shop.shop_orders.join(shop.escrows, "order_id", "left").select(
        "order_id",
        lit(None).alias("seq"),
        "status",
        "paid",
        col("created_at").alias("valid_from"),
    )
    is_payment = lifecycle.is_event(lifecycle.PAY)
    transitions = replayed_events.where("accepted").select(
        "order_id", "seq", "status_after", is_payment, "ts"
    )
    order_window = Window.partitionBy("order_id").orderBy(asc_nulls_first("seq"))
    return initial_states.union(transitions).select(
        "order_id",
        (row_number().over(order_window) - 1).alias("version"),
        "seq",
        "status",
        F.max("paid").over(order_window).alias("paid"),
        "valid_from",
        lead("valid_from").over(order_window).alias("valid_to"),
        lead("seq").over(order_window).isNull().alias("is_current"),
    )


def _find_orphan_lines(shop: Shop) -> DataFrame:
    orders = shop.shop_orders.select("order_id", lit(True).alias("has_order"))
    products = shop.products.select("product_id", lit(True).alias("has_product"))
    flagged_lines = skew_join(shop.order_lines, orders, ["order_id"], "left")
    flagged_lines = skew_join(
        flagged_lines, products, ["product_id"], "left", hot=shop.order_lines
    ).fillna(False)
    return flagged_lines.where(~col("has_order") | ~col("has_product"))
