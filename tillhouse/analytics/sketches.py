"""Approximate aggregations using sketches that merge map-side, for metrics too expensive to compute exactly."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    lower,
    sequence,
    trim,
    when,
    xxhash64,
)

from tillhouse.analytics.periods import fill_missing_days
from tillhouse.analytics.searches import get_logged_searches
from tillhouse.functions.money import PRICE_TYPE
from tillhouse.functions.times import to_day, month_start
from tillhouse.operators.categories import get_product_category_names
from tillhouse.plans.lineage import materialize
from tillhouse.plans.skew import skew_join
from tillhouse.sources.shop import Shop
from tillhouse.sources.store import Store

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
ACTIVITY_PERIODS = (1, 7, 30)

# A KLL sketch of this size has a rank error below 0.1%.
KLL_K = 4096
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Tracking this many terms bounds the count error at 0.03% of all searches, so every term with a 0.5% share
# passes the threshold and none below 0.4% does. At most 1 / 0.4% terms can qualify.
MAX_TRACKED_TERMS = 10_000
MIN_TERM_SHARE = 0.0045
MAX_FREQUENT_TERMS = 250


def estimate_category_buyers(shop: Shop) -> DataFrame:
    """Count order lines and estimate monthly and cumulative distinct customers for each category and month."""
    orders = shop.shop_orders.select(
        "order_id",
        month_start("created_at").alias("month"),
        _customer_hash().alias("customer"),
    )
    lines = skew_join(
        shop.order_lines.select("order_id", "product_id"), orders, ["order_id"]
    )
    lines = skew_join(
        lines,
        materialize(get_product_category_names(shop)),
        ["product_id"],
        hot=shop.order_lines,
    )
    # Pre-aggregate to deduplicate customers before the slower sketch aggregation.
    per_customer = lines.groupBy("category_name", "month", "customer").count()
    monthly = per_customer.groupBy("category_name", "month").agg(
        F.sum("count").alias("line_count"),
        hll_sketch_agg("customer", HLL_LOG_REGISTERS).alias("sketch"),
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("category_name").orderBy("month")
    )
    return monthly.select(
        "category_name",
        "month",
        "line_count",
        hll_sketch_estimate("sketch").alias("buyers"),
        hll_sketch_estimate(cumulative_sketch).alias("buyers_to_date"),
    )


def category_buyers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers ordering from each category in each month."""
    return estimate_category_buyers(Shop.open(spark, data_dir))


def build_daily_sketches(shop: Shop) -> DataFrame:
    """Return ``(day, order_count, sketch)``, with a bounded-size HyperLogLog sketch of each day's customers."""
    return shop.shop_orders.groupBy(to_day("created_at").alias("day")).agg(
        count("*").alias("order_count"),
        hll_sketch_agg(_customer_hash(), HLL_LOG_REGISTERS).alias("sketch"),
    )


def active_customers(daily_sketches: DataFrame) -> DataFrame:
    """Estimate active customers over trailing 1-, 7- and 30-day windows, using only the daily sketches."""
    exploded_sketches = daily_sketches.withColumn(
        "days_ago", explode(sequence(lit(0), lit(max(ACTIVITY_PERIODS) - 1)))
    )
    sketch_by_period = {
        days: when(col("days_ago") < days, col("sketch")) for days in ACTIVITY_PERIODS
    }
    estimates = [
        hll_sketch_estimate(hll_union_agg(sketch_by_period[days])).alias(
            f"active_{days}d"
        )
        for days in sketch_by_period
    ]
    active_counts = exploded_sketches.groupBy(
        date_add("day", "days_ago").alias("day")
    ).agg(*estimates)
    return (
        fill_missing_days(daily_sketches.select("day", "order_count"))
        .join(active_counts, "day", "left")
        .fillna(0)
    )


def active_customers_approx(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store daily customer sketches and use them to estimate daily, 7-day and 30-day active customers."""
    daily_sketches = build_daily_sketches(Shop.open(spark, data_dir))
    return active_customers(
        Store(spark, store_dir).publish("daily_customers", daily_sketches)
    )


def estimate_order_value_quantiles(shop: Shop) -> DataFrame:
    """Count orders and estimate p50, p90 and p99 prices by month and status. Each estimate is an actual order price."""
    # Use integer cents to preserve all 18 digits of a price; a sketch of doubles would lose precision.
    sketch = kll_sketch_agg_bigint((col("price") * 100).cast("bigint"), KLL_K)
    groups = shop.shop_orders.groupBy(
        month_start("created_at").alias("month"), "status"
    )
    estimates = [
        (
            kll_sketch_get_quantile_bigint("sketch", lit(rank)).cast("decimal(20,0)")
            / 100
        )
        .cast(PRICE_TYPE)
        .alias(name)
        for name, rank in QUANTILES.items()
    ]
    aggregated = groups.agg(count("*").alias("order_count"), sketch.alias("sketch"))
    return aggregated.select("month", "status", "order_count", *estimates)


def order_value_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order totals by month and status."""
    return estimate_order_value_quantiles(Shop.open(spark, data_dir))


def estimate_frequent_search_terms(shop: Shop) -> DataFrame:
    """Return product terms that appear in roughly 0.5% or more of searches, with estimated counts."""
    terms = (
        get_logged_searches(shop)
        .select(trim(lower("name_filter")).alias("term"))
        .where(col("term") != "")
    )
    top_terms = expr(f"approx_top_k(term, {MAX_FREQUENT_TERMS}, {MAX_TRACKED_TERMS})")
    summary = terms.select(count("*").alias("total"), top_terms.alias("leaders"))
    return (
        summary.select("total", inline("leaders").alias("term", "searches"))
        .where(col("searches") >= col("total") * MIN_TERM_SHARE)
        .drop("total")
    )


def frequent_search_terms_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most searched product terms, with approximate counts."""
    return estimate_frequent_search_terms(Shop.open(spark, data_dir))


def _customer_hash() -> Column:
    """Hash the lowercased email, both to reduce shuffle size and because sketches skip empty strings."""
    return xxhash64(lower("email"))
