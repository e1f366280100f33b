"""K-means customer segmentation on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillhouse.analytics.periods import with_age
from tillhouse.functions.money import as_total
from tillhouse.operators.history import customer_orders
from tillhouse.plans.lineage import materialize_with_metrics
from tillhouse.sources.shop import Shop

NUM_SEGMENTS = 5
RFM_FEATURES = ("recency_days", "order_count", "total_price")
_CUSTOMERS_PER_TASK, _MIN_TASKS = 100_000, 4


def segment_customers(shop: Shop, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each customer's RFM features and ``segment``, clustering on log-transformed, standardized values."""
    rfm_df = (
        with_age(customer_orders(shop))
        .groupBy("email")
        .agg(
            F.min("age").alias("recency_days"),
            count("*").alias("order_count"),
            as_total(F.sum("price")).alias("total_price"),
        )
    )
    log_features = [
        log1p(greatest(F.col(feature).cast("double"), lit(0.0)))
        for feature in RFM_FEATURES
    ]
    customers, metrics = materialize_with_metrics(rfm_df, count=count("*"))
    # Round away floating-point differences caused by summation order.
    stats = [
        struct(F.round(avg(col), 9), F.round(stddev_pop(col), 9))
        for col in log_features
    ]
    stats = customers.select(*stats).first()
    if not any(std for _, std in stats):
        return customers.withColumn("segment", lit(0))

    z_scores = array(
        *[
            (col - mean) / std if std else lit(0.0)
            for col, (mean, std) in zip(log_features, stats)
        ]
    )
    features_df = customers.withColumn("features", array_to_vector(z_scores))
    # Seeded initialization samples by partition and row position, so both must depend only on the data.
    partitioned = features_df.repartition(
        max(_MIN_TASKS, metrics["count"] // _CUSTOMERS_PER_TASK), "email"
    )
    estimator = KMeans(k=num_segments, seed=0, tol=0.01, predictionCol="segment")
    return (
        estimator.fit(partitioned.sortWithinPartitions("email"))
        .transform(features_df)
        .drop("features")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, number of orders and order value."""
    return segment_customers(Shop.open(spark, data_dir))
