"""Product and category sales reports for the shop owner."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tillhouse.functions.rules import sum_if
from tillhouse.plans.ordering import number_rows
from tillhouse.plans.skew import skew_join
from tillhouse.sources.schemas import COMPLETE
from tillhouse.sources.shop import Shop


def units_by_product(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return ``(product_id, sold, waiting)``: the units in delivered and undelivered orders."""
    is_delivered = col("delivered")
    quantity = col("quantity")
    order_statuses = orders.select(
        "order_id", (col("status") == COMPLETE).alias("delivered")
    )
    return (
        skew_join(lines.drop("line_id"), order_statuses, ["order_id"])
        .groupBy("product_id")
        .agg(
            sum_if(is_delivered, quantity).alias("sold"),
            sum_if(~is_delivered, quantity).alias("waiting"),
        )
    )


def delivered_lines(shop: Shop) -> DataFrame:
    """Return the lines of delivered orders, each with its order's ``created_at``."""
    orders = shop.shop_orders.where(col("status") == COMPLETE)
    return skew_join(
        shop.order_lines.drop("line_id"),
        orders.select("order_id", "created_at"),
        ["order_id"],
    )


def sold_by_product(lines: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Sum line quantities per product, returning ``(product_id, *group_by, sold)``."""
    return lines.groupBy("product_id", *group_by).agg(F.sum("quantity").alias("sold"))


def product_statistics(shop: Shop, units: DataFrame | None = None) -> DataFrame:
    """Return ``(name, sold, waiting)`` for every product ever ordered.

    ``units`` is an optional precomputed result of ``units_by_product``.
    """
    units = (
        units_by_product(shop.order_lines, shop.shop_orders) if units is None else units
    )
    return totals_by_name(
        units.join(
            shop.products.withColumnRenamed("product_name", "name"), "product_id"
        )
    )


def totals_by_name(units: DataFrame) -> DataFrame:
    """Sum ``sold`` and ``waiting`` per ``name``, which is how the report identifies a product."""
    return units.groupBy("name").agg(
        F.sum("sold").alias("sold"), F.sum("waiting").alias("waiting")
    )


def sold_by_category(
    shop: Shop, lines: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Sum line quantities into ``(name, *group_by, completed)``, counting each once per product-category link.

    Lines are pre-aggregated by product so that they do not fan out in the join to the links.
    """
    product_sales = sold_by_product(lines, group_by).join(
        shop.products, "product_id", "left_semi"
    )
    return (
        skew_join(
            shop.product_categories.drop("link_id"), product_sales, ["product_id"]
        )
        .groupBy("category_id", *group_by)
        .agg(F.sum("sold").alias("sold"))
        .join(shop.categories, "category_id")
        .groupBy(col("category_name").alias("name"), *group_by)
        .agg(F.sum("sold").alias("completed"))
    )


def rank_categories(totals: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Prepend a ``rank`` column that numbers rows by ``completed`` descending, then ``name``."""
    return number_rows(
        totals, "rank", [desc("completed"), "name"], partition_by
    ).select("rank", *totals.columns)


def category_totals(shop: Shop, units: DataFrame | None = None) -> DataFrame:
    """Return ``(name, completed)``: delivered units per category name, including categories with no sales."""
    category_names = shop.categories.select(
        col("category_name").alias("name")
    ).distinct()
    lines = (
        delivered_lines(shop)
        if units is None
        else units.select("product_id", col("sold").alias("quantity"))
    )
    category_sales = sold_by_category(shop, lines)
    return category_names.join(category_sales, "name", "left").fillna(0, ["completed"])


def category_statistics(shop: Shop, units: DataFrame | None = None) -> DataFrame:
    """Return ``(rank, name, completed)`` for every category name, ranked by delivered units.

    ``units`` is an optional precomputed result of ``units_by_product``.
    """
    return rank_categories(category_totals(shop, units))
