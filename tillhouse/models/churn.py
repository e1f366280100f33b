"""Predict customer churn (no order in the next 90 days) from order recency and frequency."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, log1p, when

from tillhouse.analytics.periods import with_age
from tillhouse.models import logistic
from tillhouse.operators.history import customer_orders
from tillhouse.sources.shop import Shop
from tillhouse.sources.store import Store

HORIZON_DAYS = 90
MODEL_TABLE = "churn_model"


def build_customer_features(orders: DataFrame, days_back: int = 0) -> DataFrame:
    """Build customer features as of ``days_back`` days ago, plus the ``churned`` label, from ``(email, age)`` rows."""
    age_at_cutoff = when(col("age") >= days_back, col("age") - days_back)
    customers = orders.groupBy("email").agg(
        count(age_at_cutoff).alias("past_orders"),
        count_if(age_at_cutoff < HORIZON_DAYS).alias("recent_orders"),
        F.min(age_at_cutoff).alias("quiet_days"),
        F.max(age_at_cutoff).alias("known_days"),
        (F.min("age") >= days_back).alias("churned"),
    )
    return customers.where(col("past_orders") > 0)


def train_churn_model(store: Store, customers: DataFrame) -> None:
    """Train and save the model, using customer features computed as of one prediction horizon earlier."""
    with store.transaction() as txn:
        logistic.save(
            txn,
            MODEL_TABLE,
            logistic.fit(customers, _feature_columns(), col("churned")),
        )


def score_churn_risk(store: Store, customers: DataFrame) -> DataFrame:
    """Add a ``risk`` column to the customer features, using the model saved in the store."""
    return logistic.with_risk(
        logistic.load(store, MODEL_TABLE), customers, _feature_columns()
    )


def customer_churn_risk(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Predict customer churn as of 90 days ago, using only the data available at that time."""
    orders = with_age(customer_orders(Shop.open(spark, data_dir)))
    store = Store(spark, store_dir)
    train_churn_model(
        store,
        build_customer_features(
            orders.where(col("age") >= HORIZON_DAYS), 2 * HORIZON_DAYS
        ),
    )
    scored = score_churn_risk(store, build_customer_features(orders, HORIZON_DAYS))
    return scored.select("email", "past_orders", "churned", "risk")


def _feature_columns() -> list[Column]:
    active_days = col("known_days") - col("quiet_days") + HORIZON_DAYS
    missed_orders = col("quiet_days") * col("past_orders") / active_days
    return [
        log1p(feature)
        for feature in (
            "past_orders",
            "recent_orders",
            "quiet_days",
            "known_days",
            missed_orders,
        )
    ]
