"""Queries for customer order history and orders awaiting courier pickup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    lower,
    sort_array,
    struct,
)

from tillhouse.functions.times import format_iso_seconds
from tillhouse.operators.categories import get_product_details
from tillhouse.plans.lineage import materialize
from tillhouse.plans.ordering import number_rows
from tillhouse.plans.skew import skew_join
from tillhouse.sources.schemas import CREATED
from tillhouse.sources.shop import Shop


def customer_orders(shop: Shop) -> DataFrame:
    """Return orders with ``email`` lowercased for use as the customer key."""
    return shop.shop_orders.withColumn("email", lower("email"))


def order_history(
    shop: Shop, email: str | None = None, in_order: bool = True
) -> DataFrame:
    """Return all orders, or one customer's, with nested lines and a per-customer sequence number ``order_no``.

    Totals are as of order placement, while lines show current catalog prices. Rows are sorted by ``email``
    and ``order_no``. Sorting and nesting share a single shuffle of the enriched lines.
    With ``in_order=False`` the same rows are returned unsorted, which avoids joining the email onto each line.
    """
    orders = customer_orders(shop).drop("contract")
    lines = shop.order_lines
    if email is not None:
        orders = orders.where(col("email") == lower(lit(email)))
    orders = materialize(number_rows(orders, "order_no", ["order_id"], ["email"]))
    product_details = materialize(get_product_details(shop))
    line = struct(
        "line_id", struct("categories", "name", "price", "quantity").alias("product")
    )
    header = struct(
        "order_id",
        "price",
        "status",
        format_iso_seconds("created_at").alias("timestamp"),
    )
    keys = ["email", "order_no"]
    columns = ["head.order_id", *keys, "head.price", "head.status", "head.timestamp"]
    if not in_order:
        enriched_lines = skew_join(
            lines, product_details, ["product_id"], deal_by=["line_id"]
        )
        # Shuffle the lines before nesting them, because arrays compress far worse than flat rows.
        by_order = enriched_lines.repartition("order_id").groupBy("order_id")
        nested = by_order.agg(
            sort_array(collect_list(line))["product"].alias("products")
        )
        orders_with_lines = orders.withColumn("head", header).join(
            nested.hint("merge"), "order_id", "left"
        )
        return orders_with_lines.select(
            *columns, coalesce("products", array()).alias("products")
        )
    customer_lines = skew_join(
        lines, orders.select("order_id", *keys), ["order_id"]
    ).drop("order_id")
    enriched_lines = skew_join(
        customer_lines, product_details, ["product_id"], hot=lines, deal_by=["line_id"]
    )
    return (
        enriched_lines.select(*keys, line.alias("line"))
        .unionByName(
            orders.select(*keys, header.alias("head")), allowMissingColumns=True
        )
        .repartitionByRange(*keys)
        .groupBy(*keys)
        .agg(
            F.max("head").alias("head"),
            sort_array(collect_list("line"))["product"].alias("products"),
        )
        .select(
            "head.order_id",
            *keys,
            "head.price",
            "head.status",
            "head.timestamp",
            "products"
        )
        .sortWithinPartitions(*keys)
    )


def orders_to_deliver(shop: Shop) -> DataFrame:
    """Return ``(id, email)`` for orders awaiting pickup, regardless of payment status."""
    return shop.shop_orders.where(col("status") == CREATED).select(
        col("order_id").alias("id"), "email"
    )
