"""Predict non-payment risk from order size and the customer's payment history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, greatest, lit, log, log1p

from tillhouse.analytics.periods import with_age
from tillhouse.models import logistic
from tillhouse.operators.history import customer_orders
from tillhouse.plans.lineage import materialize
from tillhouse.plans.skew import skew_join
from tillhouse.sources.shop import Shop
from tillhouse.sources.store import Store

# An order's payment status is considered final after this many days.
SETTLED_DAYS = 90
# Pseudo-counts that smooth each customer's payment history, so a short history does not give extreme odds.
PRIOR_UNPAID, PRIOR_PAID = 0.5, 2.5

MODEL = "unpaid_order_model"
RECORDS = "payment_records"


def build_order_features(shop: Shop) -> DataFrame:
    """Return ``(order_id, email, price, age, lines)``, the only order attributes that scoring may use."""
    line_counts = shop.order_lines.groupBy("order_id").agg(count("*").alias("lines"))
    orders = with_age(customer_orders(shop)).select("order_id", "email", "price", "age")
    return orders.join(line_counts, "order_id", "left").fillna(0, ["lines"])


def train_unpaid_risk_model(store: Store, settled_orders: DataFrame) -> None:
    """Train on order features labeled with ``unpaid``, then save the model and per-customer payment history."""
    unpaid = col("unpaid")
    history = settled_orders.groupBy("email").agg(
        count_if(unpaid).alias("left"), count_if(~unpaid).alias("paid")
    )
    with store.transaction() as txn:
        txn.replace(RECORDS, history)
        # Exclude each order's own label from its payment history (leave-one-out) to avoid target leakage.
        training_df = skew_join(
            settled_orders, txn.table(RECORDS), ["email"]
        ).withColumns(
            {
                "left": col("left") - unpaid.cast("int"),
                "paid": col("paid") - (~unpaid).cast("int"),
            }
        )
        logistic.save(txn, MODEL, logistic.fit(training_df, _feature_columns(), unpaid))


def score_unpaid_risk(store: Store, orders: DataFrame) -> DataFrame:
    """Add a ``risk`` column to the order features using the saved model."""
    with_history = skew_join(orders, store.table(RECORDS), ["email"], "left").fillna(
        0, ["left", "paid"]
    )
    return logistic.with_risk(
        logistic.load(store, MODEL), with_history, _feature_columns()
    ).select(*orders.columns, "risk")


def unpaid_order_risk(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Train on orders at least 90 days old and score the non-payment risk of more recent orders."""
    shop = Shop.open(spark, data_dir)
    store = Store(spark, store_dir)
    labels = shop.escrows.select("order_id", (~col("paid")).alias("unpaid"))
    orders = materialize(build_order_features(shop).join(labels, "order_id"))
    is_settled = col("age") >= SETTLED_DAYS
    train_unpaid_risk_model(store, orders.where(is_settled))
    return score_unpaid_risk(store, orders.where(~is_settled)).select(
        "order_id", "unpaid", "risk"
    )


def _feature_columns() -> list[Column]:
    return [
        log1p(greatest(col("price").cast("double"), lit(0.0))),
        log1p("lines"),
        log((col("left") + PRIOR_UNPAID) / (col("paid") + PRIOR_PAID)),
    ]
