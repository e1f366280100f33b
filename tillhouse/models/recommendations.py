"""Item-to-item recommendations based on products that are frequently ordered together.

The model is a short list of related products per product. Scoring joins it to each customer's purchases, so
the cost scales with order volume, whereas matrix factorization would score every customer-product pair.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    every,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    sort_array,
    struct,
)

from tillhouse.analytics.baskets import rank_related_products
from tillhouse.analytics.periods import with_age
from tillhouse.operators.history import customer_orders
from tillhouse.plans.baskets import gather_baskets
from tillhouse.plans.lineage import materialize
from tillhouse.plans.ordering import number_rows, top_k
from tillhouse.plans.sizing import small_tasks, spread
from tillhouse.plans.skew import find_hot_keys, skew_join
from tillhouse.sources.shop import Shop
from tillhouse.sources.store import Store
from tillhouse.sources.tables import union_all

NUM_RECOMMENDATIONS = 10
MAX_RELATED_PRODUCTS = 10
HOLDOUT_DAYS = 60

# Scores are scaled by this factor and summed as integers, so the ranking never depends on summation order.
_SCORE_SCALE = 1_000_000
_RANKS_PER_ROW = 1_000


def train_recommender(store: Store, purchases: DataFrame) -> None:
    """Compute and save related products and popularity ranks from ``(order_id, email, product_id)`` order lines."""
    related = rank_related_products(gather_baskets(purchases), MAX_RELATED_PRODUCTS)
    buyer_counts = purchases.groupBy("product_id").agg(
        count_distinct("email").alias("buyers")
    )
    with store.transaction() as txn:
        txn.replace(
            "product_companions",
            related.select("product_id", "other_product_id", "confidence"),
        )
        txn.replace(
            "product_popularity",
            number_rows(buyer_counts, "place", [desc("buyers"), "product_id"]),
        )


def recommend(
    store: Store, purchases: DataFrame, k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each customer's top ``k`` unpurchased products as ``(email, rank, product_id, score)``.

    Uses the saved model. Short lists are padded with the most popular products, which get negative scores.
    """
    purchased = materialize(
        purchases.groupBy("email", "product_id").agg(count("*").alias("times"))
    )
    related = materialize(_collect_related_products(store.table("product_companions")))
    hot_products = find_hot_keys(
        purchased, ["product_id"], fan_out=MAX_RELATED_PRODUCTS
    )
    hot_customers = find_hot_keys(purchased, ["email"], fan_out=MAX_RELATED_PRODUCTS)
    regular_df, skewed_df = (
        hot_customers.split(purchased) if hot_customers else (purchased, None)
    )
    # Scoring and ranking share one shuffle of the unexploded arrays. Only hot customers are scored across tasks.
    candidate_dfs = [
        skew_join(
            regular_df, related, ["product_id"], "left", hot_products
        ).repartition("email")
    ]
    if hot_customers:
        candidate_dfs.append(
            skew_join(spread(skewed_df), related, ["product_id"], "left", hot_products)
        )
    order_by = [desc("score"), "product_id"]
    top_products = materialize(
        union_all(
            top_k(_score_unpurchased_products(df), ["email"], order_by, k)
            for df in candidate_dfs
        )
    )

    needs_fallback = (
        purchased.groupBy("email")
        .count()
        .join(top_products.where(col("rank") == k), "email", "left_anti")
    )
    needs_fallback = materialize(needs_fallback)
    excluded = purchased.select("email", "product_id").union(
        top_products.select("email", "product_id")
    )
    excluded = skew_join(
        excluded, needs_fallback.select("email"), ["email"], "left_semi", hot_customers
    )
    fallback_products = (
        _explode_ranks(
            needs_fallback.select("email", (col("count") + k).alias("last_place"))
        )
        .join(store.table("product_popularity"), "place")
        .join(excluded, ["email", "product_id"], "left_anti")
        .select("email", "product_id", -col("place").cast("double"))
    )
    ranked = top_k(
        top_products.drop("rank").union(fallback_products), ["email"], order_by, k
    )
    return ranked.select("email", "rank", "product_id", "score")


def product_recommendations(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Train on orders at least 60 days old and recommend ten new products to each customer."""
    shop = Shop.open(spark, data_dir)
    store = Store(spark, store_dir)
    orders = with_age(customer_orders(shop)).where(col("age") >= HOLDOUT_DAYS)
    lines = shop.order_lines.select("order_id", "product_id")
    lines = skew_join(
        lines, shop.products.select("product_id"), ["product_id"], "left_semi"
    )
    lines = skew_join(
        lines, orders.select("order_id", "email"), ["order_id"], hot=shop.order_lines
    )
    with small_tasks(shop.order_lines):
        purchases = materialize(lines.select("order_id", "email", "product_id"))
        train_recommender(store, purchases)
        return recommend(store, purchases)


def _collect_related_products(related: DataFrame) -> DataFrame:
    """Return one row per product, with related product ids in ``others`` and scaled confidences in ``parts``."""
    scaled_confidence = ceil(col("confidence") * _SCORE_SCALE).cast("int")
    related_product = struct(
        col("other_product_id").alias("others"), scaled_confidence.alias("parts")
    )
    grouped = related.groupBy("product_id").agg(
        sort_array(collect_list(related_product)).alias("all")
    )
    return grouped.select("product_id", "all.others", "all.parts")


def _score_unpurchased_products(df: DataFrame) -> DataFrame:
    """Return ``(email, product_id, score)`` for related products that the customer has not purchased."""
    # Append the purchased product to its own array. Its null confidence marks it as already purchased.
    product_ids = concat(coalesce("others", array()), array("product_id"))
    candidates = df.withColumns(
        {"others": product_ids, "parts": coalesce("parts", array())}
    )
    candidates = candidates.select(
        "email", "times", inline(arrays_zip("others", "parts"))
    )
    scored = candidates.groupBy("email", col("others").alias("product_id")).agg(
        (F.sum(col("times") * col("parts")) / _SCORE_SCALE).alias("score"),
        every(isnotnull("parts")).alias("is_new"),
    )
    return scored.where("is_new").drop("is_new")


def _explode_ranks(customers: DataFrame) -> DataFrame:
    """Generate one row per ``place`` from 1 to ``last_place``, exploding in two steps to limit array size."""
    chunks = customers.withColumn(
        "start", explode(sequence(lit(1), "last_place", lit(_RANKS_PER_ROW)))
    )
    chunk_end = least(col("start") + _RANKS_PER_ROW - 1, "last_place")
    return chunks.select("email", explode(sequence("start", chunk_end)).alias("place"))
