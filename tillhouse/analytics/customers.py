"""Customer analytics: RFM scores, cohort retention, repeat purchases and orphaned orders."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    datediff,
    explode,
    lag,
    lit,
    lower,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from tillhouse.analytics.periods import last_day, with_age
from tillhouse.functions.money import as_total, integer_divide
from tillhouse.functions.rules import sum_if
from tillhouse.functions.times import to_day, month_start, diff_months
from tillhouse.operators.history import customer_orders
from tillhouse.plans.lineage import materialize, materialize_with_metrics
from tillhouse.plans.ordering import with_preceding_aggregates
from tillhouse.plans.skew import skew_join
from tillhouse.sources.schemas import COMPLETE
from tillhouse.sources.shop import Shop

TOP_SCORE = 5


def score_customers(shop: Shop) -> DataFrame:
    """Score each customer's recency, order count and completed-order spend by the fraction of customers ranked lower."""
    rfm = (
        with_age(customer_orders(shop))
        .groupBy("email")
        .agg(
            F.min("age").alias("recency_days"),
            count("*").alias("order_count"),
            as_total(sum_if(col("status") == COMPLETE, col("price"))).alias("spent"),
        )
    )
    customers, metrics = materialize_with_metrics(rfm, customers=count("*"))
    measures = {
        "recency_score": as_total(-col("recency_days")),
        "frequency_score": as_total("order_count"),
        "spending_score": col("spent"),
    }
    unpivoted = customers.withColumns(measures).unpivot(
        [], list(measures), "measure", "merit"
    )
    histogram = materialize(unpivoted.groupBy("measure", "merit").count())
    cumulative = with_preceding_aggregates(
        histogram, ["measure"], ["merit"], {"worse": (F.sum, col("count"))}
    )
    score = (
        integer_divide(zeroifnull("worse") * TOP_SCORE, max(metrics["customers"], 1))
        + 1
    )
    # Collect the minimum value for each score (at most 15 rows) to avoid joining the histogram back.
    cutoffs = (
        cumulative.groupBy("measure", score.alias("score"))
        .agg(F.min("merit").alias("merit"))
        .collect()
    )
    for measure, value in measures.items():
        eligible_scores = [
            when(value >= cutoff.merit, cutoff.score)
            for cutoff in cutoffs
            if cutoff.measure == measure
        ]
        customers = customers.withColumn(
            measure, array_max(array(lit(1), *eligible_scores))
        )
    return customers


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and completed-order spend (RFM)."""
    return score_customers(Shop.open(spark, data_dir))


def compute_cohort_retention(shop: Shop) -> DataFrame:
    """Return monthly active customers, order value and retention for each cohort, defined by first order month."""
    monthly = customer_orders(shop).groupBy(
        "email", month_start("created_at").alias("month")
    )
    monthly = monthly.agg(F.sum("price").alias("price"))
    # There is one row per customer and calendar month, so window partitions stay small even for the largest customers.
    monthly = monthly.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("email"))
    )
    cohort = col("cohort_month")
    activity = monthly.groupBy(
        "cohort_month", diff_months(cohort, col("month")).alias("month_offset")
    )
    activity = materialize(
        activity.agg(count("*").alias("customers"), F.sum("price").alias("price"))
    )
    cohorts = activity.where(col("month_offset") == 0).withColumn(
        "last_day", last_day(shop.shop_orders)
    )
    month_spine = cohorts.select(
        "cohort_month",
        explode(sequence(lit(0), diff_months(cohort, col("last_day")))).alias(
            "month_offset"
        ),
        col("customers").alias("cohort_size"),
    )
    return month_spine.join(activity, ["cohort_month", "month_offset"], "left").select(
        *month_spine.columns,
        zeroifnull("customers").alias("active_customers"),
        as_total("price").alias("total_price"),
        (zeroifnull("customers") / col("cohort_size")).alias("retention"),
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each month's new customers order again in each later month, and their order value."""
    return compute_cohort_retention(Shop.open(spark, data_dir))


def summarize_repeat_purchases(shop: Shop) -> DataFrame:
    """Return each product's buyer count, repeat buyer count and lower median of days between purchases."""
    orders = customer_orders(shop).select("order_id", "email", "created_at")
    lines = skew_join(shop.order_lines, orders, ["order_id"], deal_by=["product_id"])
    purchases = lines.select(
        "product_id", "email", to_day("created_at").alias("day")
    ).distinct()
    # The date range bounds both windows' partition sizes: one row per purchase day, and one per gap length.
    purchase_window = Window.partitionBy("product_id", "email").orderBy("day")
    purchase_gaps = purchases.select(
        "product_id",
        datediff("day", lag("day").over(purchase_window)).alias("gap"),
        row_number().over(purchase_window).alias("purchase_no"),
    )
    histogram = purchase_gaps.groupBy("product_id", "gap").agg(
        count_if(col("purchase_no") == 1).alias("buyers"),
        count_if(col("purchase_no") == 2).alias("repeat_buyers"),
        count("gap").alias("gaps"),
    )
    product_window = Window.partitionBy("product_id")
    reaches_median = F.sum("gaps").over(product_window.orderBy("gap")) * 2 >= F.sum(
        "gaps"
    ).over(product_window)
    return (
        histogram.withColumn("reaches_half", reaches_median)
        .groupBy("product_id")
        .agg(
            *[F.sum(name).alias(name) for name in ("buyers", "repeat_buyers", "gaps")],
            F.min(when(col("reaches_half"), col("gap"))).alias("median_gap_days"),
        )
    )


def reorder_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's repeat buyer count and median reorder interval in days."""
    return summarize_repeat_purchases(Shop.open(spark, data_dir))


def summarize_orphaned_orders(shop: Shop) -> DataFrame:
    """Return order totals for each customer who has orders but no account."""
    users = shop.shop_users.select(lower("email").alias("email"))
    orphaned = skew_join(
        customer_orders(shop), users, ["email"], "left_anti", deal_by=["order_id"]
    )
    orders = orphaned.join(shop.escrows, "order_id", "left")
    return orders.groupBy("email").agg(
        count("*").alias("order_count"),
        count_if(col("status") != COMPLETE).alias("open_orders"),
        as_total(F.sum("price")).alias("total_price"),
        sum_if(col("paid") & ~col("delivered"), col("amount")).alias("held"),
        F.max("created_at").alias("last_order_at"),
    )


def orders_without_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders for emails with no account, since deleting a user does not delete their orders."""
    return summarize_orphaned_orders(Shop.open(spark, data_dir))
