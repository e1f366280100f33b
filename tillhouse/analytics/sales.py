"""Sales reports by product, category and time period."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    datediff,
    desc,
    explode,
    expr,
    lag,
    lit,
    sequence,
    when,
    zeroifnull,
)

from tillhouse.analytics.periods import fill_missing_days, last_day
from tillhouse.functions.money import as_total
from tillhouse.functions.times import to_day, month_start
from tillhouse.operators import statistics
from tillhouse.operators.categories import (
    get_product_details,
    get_product_category_names,
)
from tillhouse.plans.lineage import materialize
from tillhouse.plans.ordering import top_k, with_preceding_aggregates
from tillhouse.plans.sizing import MB, limit_broadcast_size, small_tasks
from tillhouse.plans.skew import skew_join
from tillhouse.sources.shop import Shop

TOP_PRODUCTS = 10
IDLE_DAYS = 90
# A product qualifies for a class if higher-ranked products account for less than this percentage of total revenue.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95

# Keep the broadcast threshold low: arrays of category names are many times larger in memory than on disk.
_PRODUCT_BROADCAST_BYTES = 2 * MB


def orders_with_units(shop: Shop, orders: DataFrame) -> DataFrame:
    """Add ``units``, the total quantity across each order's lines."""
    units = shop.order_lines.groupBy("order_id").agg(F.sum("quantity").alias("units"))
    return orders.join(units, "order_id", "left").fillna(0, ["units"])


def roll_up_categories(shop: Shop) -> DataFrame:
    """Aggregate delivered units, revenue and orders by category and month, with subtotals and a grand total."""
    product_details = materialize(get_product_details(shop).drop("name"))
    with small_tasks(shop.order_lines), limit_broadcast_size(
        product_details.sparkSession, _PRODUCT_BROADCAST_BYTES
    ):
        monthly_sales = materialize(_aggregate_monthly_sales(shop, product_details))
    rolled_up = monthly_sales.groupingSets(
        [["category_name", "month"], ["category_name"]], "category_name", "month"
    ).agg(
        F.sum("units").alias("units"),
        as_total(F.sum("revenue")).alias("revenue"),
        F.sum("order_count").alias("order_count"),
    )
    has_category = col("category_name").isNotNull()
    has_month = col("month").isNotNull()
    level = (
        when(has_category & has_month, "category_month")
        .when(has_category, "category")
        .when(has_month, "month")
    )
    return rolled_up.select(level.otherwise("total").alias("level"), "*")


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered sales by category and month, without double-counting multi-category products in subtotals."""
    return roll_up_categories(Shop.open(spark, data_dir))


def rank_best_sellers(shop: Shop, count: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top ``count`` products by delivered units in each category, with their share of its units."""
    units_sold = statistics.sold_by_product(statistics.delivered_lines(shop)).where(
        col("sold") > 0
    )
    category_products = materialize(
        get_product_category_names(shop)
        .join(units_sold, "product_id")
        .join(shop.products.drop("price"), "product_id")
    )
    totals = category_products.groupBy("category_name").agg(
        F.sum("sold").alias("total")
    )
    top_products = top_k(
        category_products,
        ["category_name"],
        [desc("sold"), "product_name", "product_id"],
        count,
    )
    return top_products.join(totals, "category_name").select(
        "category_name",
        "rank",
        "product_id",
        "product_name",
        "sold",
        (col("sold") / col("total")).alias("share"),
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten best-selling products in each category."""
    return rank_best_sellers(Shop.open(spark, data_dir))


def rank_categories_by_month(shop: Shop) -> DataFrame:
    """Rank categories for every month in the order history. ``movement`` is the month-over-month rank change."""
    month = month_start("created_at")
    months = shop.shop_orders.select(
        sequence(F.min(month), F.max(month), expr("INTERVAL 1 MONTH"))
    ).scalar()
    names = shop.categories.select(col("category_name").alias("name")).distinct()
    category_months = names.withColumn("months", months).select(
        "name", explode("months").alias("month")
    )
    units_sold = statistics.sold_by_category(
        shop, statistics.delivered_lines(shop).withColumn("month", month), ["month"]
    )
    totals = materialize(
        category_months.join(units_sold, ["name", "month"], "left").fillna(
            0, ["completed"]
        )
    )
    rank = col("rank").cast("int")
    rank_change = lag(rank).over(Window.partitionBy("name").orderBy("month")) - rank
    return statistics.rank_categories(totals, ["month"]).select(
        col("name").alias("category_name"),
        "month",
        "completed",
        rank.alias("rank"),
        rank_change.alias("movement"),
    )


def category_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly category rankings and each category's change in rank."""
    return rank_categories_by_month(Shop.open(spark, data_dir))


def summarize_daily_sales(shop: Shop) -> DataFrame:
    """Aggregate orders, value and units for every day in the order history, with three trend metrics for value."""
    daily = orders_with_units(shop, shop.shop_orders).groupBy(
        to_day("created_at").alias("day")
    )
    daily = daily.agg(
        F.count("*").alias("orders"),
        F.sum("price").alias("price"),
        F.sum("units").alias("units"),
    )
    # Unpartitioned windows are safe here: there is one row per calendar day, regardless of order volume.
    day_window = Window.orderBy("day")
    total_price = as_total("price")
    total_price_7d_ago = lag(total_price, 7).over(day_window)
    return fill_missing_days(daily).select(
        "day",
        zeroifnull("orders").alias("order_count"),
        total_price.alias("total_price"),
        zeroifnull("units").alias("units"),
        avg(total_price.cast("double"))
        .over(day_window.rowsBetween(-6, 0))
        .alias("average_7d"),
        (total_price - total_price_7d_ago).alias("change_7d"),
        F.sum(total_price).over(day_window).alias("running_total"),
    )


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily orders, units and value, with a 7-day moving average, week-over-week change and running total."""
    return summarize_daily_sales(Shop.open(spark, data_dir))


def classify_products_by_revenue(shop: Shop) -> DataFrame:
    """Compute each product's delivered revenue, rank, cumulative revenue and ABC class."""
    units_sold = statistics.sold_by_product(statistics.delivered_lines(shop))
    revenue = as_total(col("price") * col("sold")).alias("revenue")
    product_revenue = materialize(
        shop.products.join(units_sold, "product_id", "left").select(
            "product_id", revenue
        )
    )
    aggregates = {
        "products_before": (F.sum, lit(1)),
        "revenue_before": (F.sum, col("revenue")),
    }
    ranked = with_preceding_aggregates(
        product_revenue, [], [desc("revenue"), "product_id"], aggregates
    )
    preceding_revenue = as_total("revenue_before")
    total = col("total")
    abc_class = when(preceding_revenue * 100 < total * CLASS_A_PERCENT, "A").when(
        preceding_revenue * 100 < total * CLASS_B_PERCENT, "B"
    )
    return ranked.withColumn(
        "total", product_revenue.select(F.sum("revenue")).scalar()
    ).select(
        "product_id",
        "revenue",
        (zeroifnull("products_before") + 1).alias("rank"),
        (preceding_revenue + col("revenue")).alias("cumulative_revenue"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product as A, B or C based on cumulative delivered revenue."""
    return classify_products_by_revenue(Shop.open(spark, data_dir))


def find_idle_products(shop: Shop, days: int = IDLE_DAYS) -> DataFrame:
    """Find products that were last ordered at least ``days`` days before the latest order, or never ordered."""
    product_orders = shop.order_lines.select("product_id", "order_id").distinct()
    order_times = shop.shop_orders.select("order_id", "created_at")
    history = skew_join(
        product_orders, order_times, ["order_id"], hot=shop.order_lines
    ).groupBy("product_id")
    history = history.agg(
        F.max("created_at").alias("last_ordered_at"), F.count("*").alias("order_count")
    )
    idle_days = datediff(last_day(shop.shop_orders), to_day("last_ordered_at"))
    return (
        shop.products.join(
            history.withColumn("idle_days", idle_days), "product_id", "left"
        )
        .where(col("idle_days").isNull() | (col("idle_days") >= days))
        .select(
            "product_id", "product_name", "last_ordered_at", "idle_days", "order_count"
        )
        .fillna(0, ["order_count"])
    )


def idle_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products not ordered for 90 days, including never-ordered products, which the product report omits."""
    return find_idle_products(Shop.open(spark, data_dir))


def _aggregate_monthly_sales(shop: Shop, product_details: DataFrame) -> DataFrame:
    # Also emit each line once with a null category, so that the subtotals count it exactly once.
    lines = skew_join(
        statistics.delivered_lines(shop),
        product_details,
        ["product_id"],
        hot=shop.order_lines,
    )
    lines = lines.withColumn(
        "category_name", explode(array_append("categories", lit(None)))
    )
    per_order = lines.groupBy(
        "category_name", month_start("created_at").alias("month"), "order_id"
    ).agg(
        F.sum("quantity").alias("units"),
        F.sum(col("price") * col("quantity")).alias("revenue"),
    )
    return per_order.groupBy("category_name", "month").agg(
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.count("*").alias("order_count"),
    )
