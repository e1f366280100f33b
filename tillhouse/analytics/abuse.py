"""Detect suspicious account behaviour. The score ranks accounts for review and is not proof of abuse."""

import functools
import operator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_distinct,
    count_if,
    greatest,
    lit,
    lower,
    when,
)

from tillhouse.analytics.lookalikes import get_wallet_links
from tillhouse.analytics.searches import get_logged_searches
from tillhouse.functions.text import parse_integer
from tillhouse.functions.times import to_day
from tillhouse.operators.history import customer_orders
from tillhouse.operators.lifecycle import DELIVER, PAY
from tillhouse.plans.lineage import materialize
from tillhouse.plans.skew import skew_join
from tillhouse.sources.shop import Shop
from tillhouse.sources.tables import union_all


class Signal(NamedTuple):
    """Scoring parameters for an abuse signal.

    A signal is reported as a reason once it reaches the ``alarm`` threshold. It contributes half of ``weight``
    at the threshold and approaches the full ``weight`` as its value grows.
    """

    alarm: int
    weight: float


# Households share wallets and legitimate customers leave orders unpaid, so those two signals have lower weights.
SIGNALS = {
    "peak_daily_searches": Signal(alarm=25, weight=0.9),
    "credential_failures": Signal(alarm=8, weight=0.9),
    "foreign_orders": Signal(alarm=3, weight=0.9),
    "wallet_sharers": Signal(alarm=4, weight=0.5),
    "excess_unpaid_orders": Signal(alarm=5, weight=0.5),
}


def compute_abuse_signals(shop: Shop) -> DataFrame:
    """Return one row per email with a search, an order event or an order, with a count for each signal."""
    email = lower("email").alias("email")
    daily_searches = (
        get_logged_searches(shop)
        .where(col("email").isNotNull())
        .groupBy(email, to_day("ts"))
        .count()
    )
    failed_seq = when(col("credential_error").isNotNull(), col("seq"))

    attempts = shop.order_events.where(col("event_type").isin(PAY, DELIVER))
    attempted_orders = attempts.select(
        email, parse_integer(col("order_ref")).alias("order_id")
    ).distinct()
    owners = customer_orders(shop).select("order_id", col("email").alias("owner"))
    non_owner_attempts = attempted_orders.join(owners, "order_id").where(
        col("email") != col("owner")
    )

    wallet_links = materialize(get_wallet_links(shop))
    links_with_counts = skew_join(
        wallet_links, wallet_links.groupBy("wallet").count(), ["wallet"]
    )
    orders = customer_orders(shop).join(shop.escrows, "order_id", "left")
    excess_unpaid = greatest(count_if(~col("paid")) - count_if("paid"), lit(0))

    counts = {
        "peak_daily_searches": daily_searches.groupBy("email").agg(F.max("count")),
        "credential_failures": shop.order_events.groupBy(email).agg(
            count_distinct(failed_seq)
        ),
        "foreign_orders": non_owner_attempts.groupBy("email").count(),
        "wallet_sharers": links_with_counts.groupBy("email").agg(F.max("count") - 1),
        "excess_unpaid_orders": orders.groupBy("email").agg(excess_unpaid),
    }
    stacked = union_all(
        df.toDF("email", "value").withColumn("signal", lit(name))
        for name, df in counts.items()
    )
    return (
        stacked.groupBy("email").pivot("signal", list(SIGNALS)).max("value").fillna(0)
    )


def score_accounts(signals: DataFrame) -> DataFrame:
    """Add a ``score`` from 0 to 1 and its ``reasons``, treating the signals as independent evidence."""
    risks = [
        signal.weight * (1 - 1 / (1 + (col(name) / signal.alarm) ** 2))
        for name, signal in SIGNALS.items()
    ]
    score = 1 - functools.reduce(operator.mul, [1 - risk for risk in risks])
    reasons = array(
        *[when(col(name) >= signal.alarm, name) for name, signal in SIGNALS.items()]
    )
    return signals.withColumns({"score": score, "reasons": array_compact(reasons)})


def suspicious_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts for scraping, credential guessing, attempts on others' orders, shared wallets and non-payment."""
    return score_accounts(compute_abuse_signals(Shop.open(spark, data_dir)))
