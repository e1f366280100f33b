"""Identify customers who may be the same person or household, using shared wallets and purchase similarity."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    xxhash64,
)

from tillhouse.functions.fingerprints import set_fingerprint
from tillhouse.functions.text import normalize_wallet
from tillhouse.operators.history import customer_orders
from tillhouse.plans.components import connected_components
from tillhouse.plans.copies import expand_group_pairs
from tillhouse.plans.lineage import materialize
from tillhouse.plans.sizing import spread
from tillhouse.plans.skew import find_hot_keys, skew_join
from tillhouse.sources.shop import Shop

MIN_PRODUCTS = 5
MIN_SIMILARITY = Fraction(1, 2)
# MinHash LSH bands and hashes per band. A pair exactly at the threshold has a 1% chance of sharing no band.
BANDS, BAND_MINIMA = 72, 4
# Expected join fan-out per LSH bucket, used to detect hot buckets.
_EXPECTED_MATCHES = 100


def get_wallet_links(shop: Shop) -> DataFrame:
    """Return the distinct ``(email, wallet)`` pairs from orders joined to their escrows."""
    orders = customer_orders(shop).join(shop.escrows, "order_id")
    return orders.select(
        "email", normalize_wallet("customer_address").alias("wallet")
    ).distinct()


def cluster_by_wallet(links: DataFrame) -> DataFrame:
    """Cluster emails by shared wallets, labeling each with its cluster's smallest email and size."""
    links = materialize(links)
    # Link each email only to the wallet's smallest email, so even a widely shared wallet yields a star graph.
    wallet_holders = materialize(
        links.groupBy("wallet").agg(F.min("email").alias("holder"))
    )
    components = connected_components(
        skew_join(links, wallet_holders, ["wallet"])
        .drop("wallet")
        .toDF("node", "other")
    )
    wallet_counts = links.select("email", lit(0).alias("wallets")).union(
        wallet_holders.select("holder", lit(1))
    )
    members = materialize(
        wallet_counts.groupBy("email")
        .agg(F.sum("wallets").alias("wallets"))
        .join(components.withColumnRenamed("node", "email"), "email", "left")
        .withColumn("component", coalesce("component", "email"))
    )
    clusters = members.groupBy("component").agg(
        F.min("email").alias("cluster"),
        count("*").alias("cluster_emails"),
        F.sum("wallets").alias("cluster_wallets"),
    )
    return skew_join(members.drop("wallets"), clusters, ["component"]).drop("component")


def wallet_account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer emails that are connected through shared wallets, to find households and multiple accounts."""
    return cluster_by_wallet(get_wallet_links(Shop.open(spark, data_dir)))


def similar_customers(shop: Shop) -> DataFrame:
    """Find pairs of customers with at least five products each and a Jaccard similarity of at least 0.5.

    Similarity scores are exact. Up to about 1% of pairs are missed, but identical product sets always match.
    """
    orders = customer_orders(shop).select("order_id", "email")
    lines = skew_join(
        shop.order_lines.select("order_id", "product_id"), orders, ["order_id"]
    )
    customer_products = materialize(lines.select("email", "product_id").distinct())
    customers = customer_products.groupBy("email").agg(
        set_fingerprint("product_id").alias("products")
    )
    customers = materialize(customers.where(col("products.size") >= MIN_PRODUCTS))
    # Deduplicate identical product sets before matching, then expand the matches back to customers.
    product_sets = customers.groupBy("products").agg(
        F.min("email").alias("email"), count("*").alias("copies")
    )
    product_sets = materialize(
        product_sets.withColumns(
            {"id": monotonically_increasing_id(), "size": col("products.size")}
        )
    )

    items = materialize(
        skew_join(
            customer_products, product_sets.select("email", "id", "size"), ["email"]
        ).drop("email")
    )
    pairs = _verify_candidates(find_candidate_pairs(items), items)
    exact_matches = (
        product_sets.where(col("copies") > 1)
        .select("id", "id", "size", lit(1.0))
        .toDF(*pairs.columns)
    )
    members = customers.join(product_sets.select("products", "id"), "products").select(
        "id", col("email").alias("member")
    )
    return expand_group_pairs(pairs.union(exact_matches), members).withColumnsRenamed(
        {"one": "email", "other": "other_email"}
    )


def similar_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customers who have ordered largely the same products."""
    return similar_customers(Shop.open(spark, data_dir))


def find_candidate_pairs(items: DataFrame) -> DataFrame:
    """Return ``(id, size, other_id, other_size)`` for sets in ``(id, size, product_id)`` rows that share an LSH bucket.

    Sets collide only if every MinHash value in a band matches, so a few shared best-sellers rarely produce a candidate.
    """
    min_hashes = [
        F.min(xxhash64("product_id", "band", lit(hash_index)))
        for hash_index in range(BAND_MINIMA)
    ]
    buckets = materialize(
        items.hint("rebalance", "id")
        .withColumn("band", explode(sequence(lit(1), lit(BANDS))))
        .groupBy("id", "size", "band")
        .agg(xxhash64(*min_hashes).alias("bucket"))
        .drop("band")
    )
    other_buckets = buckets.toDF("other_id", "other_size", "bucket")
    collisions = skew_join(
        buckets,
        other_buckets,
        ["bucket"],
        hot=find_hot_keys(buckets, ["bucket"], _EXPECTED_MATCHES),
    )
    passes_size_filter = _is_similar(least("size", "other_size"))
    return (
        collisions.where((col("id") < col("other_id")) & passes_size_filter)
        .drop("bucket")
        .distinct()
    )


def _verify_candidates(candidates: DataFrame, items: DataFrame) -> DataFrame:
    other_items = items.select(col("id").alias("other_id"), "product_id")
    intersection_size = col("shared_products")
    return (
        spread(candidates)
        .join(items.drop("size"), "id")
        .join(other_items, ["other_id", "product_id"], "left_semi")
        .groupBy("id", "other_id", "size", "other_size")
        .agg(count("*").alias("shared_products"))
        .where(_is_similar(intersection_size))
        .select(
            "id",
            "other_id",
            intersection_size,
            (intersection_size / _union_size(intersection_size)).alias("similarity"),
        )
    )


def _is_similar(intersection_size: Column) -> Column:
    return (
        intersection_size * MIN_SIMILARITY.denominator
        >= _union_size(intersection_size) * MIN_SIMILARITY.numerator
    )


def _union_size(intersection_size: Column) -> Column:
    return col("size") + col("other_size") - intersection_size
