"""Order fulfillment metrics: rejections, delivery times and backlog aging."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    lower,
    regexp_replace,
    when,
)

from tillhouse.analytics.periods import with_age
from tillhouse.analytics.sales import orders_with_units
from tillhouse.functions.money import as_total
from tillhouse.functions.text import normalize_wallet
from tillhouse.functions.times import to_day, diff_seconds
from tillhouse.operators import lifecycle, orders
from tillhouse.plans.lineage import materialize
from tillhouse.plans.ordering import exact_quantiles
from tillhouse.plans.skew import skew_join
from tillhouse.sources.schemas import COMPLETE, PENDING
from tillhouse.sources.shop import Shop

# Inclusive upper bound of each age bucket, in days. The oldest bucket is open-ended.
AGE_BUCKETS = {"0-1": 1, "2-7": 7, "8-30": 30, "31-90": 90}
OLDEST_AGE_BUCKET = "91+"


def summarize_daily_outcomes(shop: Shop) -> DataFrame:
    """Count attempts and distinct callers by day sent, request type and reason (with item numbers stripped)."""
    requests = orders.validate_orders(shop, shop.order_requests).select(
        "ts",
        "email",
        lit("order"),
        regexp_replace("message", r" for request number \d+", ""),
    )
    events = lifecycle.replay_order_events(shop, shop.order_events).select(
        "ts", "email", "event_type", "message"
    )
    reason = coalesce("message", lit("accepted"))
    outcome_counts = materialize(
        events.union(requests)
        .groupBy(
            to_day("ts").alias("day"),
            col("event_type").alias("kind"),
            reason.alias("reason"),
        )
        .agg(
            count("*").alias("attempts"),
            count_distinct(lower("email")).alias("callers"),
        )
    )
    totals = outcome_counts.groupBy("day", "kind").agg(F.sum("attempts").alias("total"))
    share = col("attempts") / col("total")
    return skew_join(outcome_counts, totals, ["day", "kind"]).select(
        *outcome_counts.columns, share.alias("share")
    )


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of rejection reasons for order requests, payments, pickups and deliveries."""
    return summarize_daily_outcomes(Shop.open(spark, data_dir))


def summarize_delivery_times(event_results: DataFrame) -> DataFrame:
    """Compute pickups, deliveries and exact delivery time quantiles per courier wallet from replayed events."""
    picked_up = lifecycle.get_order_milestones(event_results).where(
        col("pick_up").isNotNull()
    )
    trips = materialize(
        picked_up.select(
            normalize_wallet("pick_up.courier_address").alias("wallet"),
            diff_seconds(col("pick_up.ts"), col("deliver.ts"))
            .cast("double")
            .alias("seconds"),
        )
    )
    counts = trips.groupBy("wallet").agg(
        count("*").alias("pickups"), count("seconds").alias("deliveries")
    )
    quantiles = exact_quantiles(
        trips,
        ["wallet"],
        "seconds",
        median_seconds=Fraction(1, 2),
        p90_seconds=Fraction(9, 10),
    )
    return counts.join(quantiles.drop("size"), "wallet", "left")


def courier_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pickup count and the time from pickup to confirmed delivery for each courier wallet."""
    shop = Shop.open(spark, data_dir)
    return summarize_delivery_times(
        lifecycle.replay_order_events(shop, shop.order_events)
    )


def summarize_open_orders_by_age(shop: Shop) -> DataFrame:
    """Aggregate incomplete orders by fulfillment stage and age bucket."""
    open_orders = with_age(shop.shop_orders).where(col("status") != COMPLETE)
    stage = when(col("status") == PENDING, "in_delivery").when(
        col("paid"), "awaiting_pickup"
    )
    age_bucket = coalesce(
        *[
            when(col("age") <= max_days, label)
            for label, max_days in AGE_BUCKETS.items()
        ],
        lit(OLDEST_AGE_BUCKET)
    )
    return (
        orders_with_units(shop, open_orders)
        .join(shop.escrows, "order_id", "left")
        .groupBy(
            stage.otherwise("awaiting_payment").alias("stage"),
            age_bucket.alias("age_band"),
        )
        .agg(
            count("*").alias("order_count"),
            as_total(F.sum("price")).alias("total_price"),
            F.sum("units").alias("units"),
            F.min("created_at").alias("oldest_at"),
        )
    )


def backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report open orders by fulfillment stage and age, with their total value and units."""
    return summarize_open_orders_by_age(Shop.open(spark, data_dir))
