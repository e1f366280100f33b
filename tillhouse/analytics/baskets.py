"""Market basket analysis: product co-occurrence and frequent itemsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
)

from tillhouse.plans.baskets import (
    PAIR_COLUMNS,
    Baskets,
    generate_product_pairs,
    gather_baskets,
    count_pairs,
)
from tillhouse.plans.lineage import materialize
from tillhouse.plans.sizing import hint_exploded_join
from tillhouse.sources.shop import Shop
from tillhouse.sources.tables import union_all

TOP_RELATED_PRODUCTS = 10
MIN_COOCCURRENCES = 2
MIN_SUPPORT_COUNT = 20
MAX_ITEMSET_SIZE = 4

# An itemset is stored as a prefix array and a last product, so itemsets that share a prefix can be combined.
_ITEMSET_COLUMNS = ["stem", "last"]


def rank_related_products(
    baskets: Baskets, top_n: int = TOP_RELATED_PRODUCTS
) -> DataFrame:
    """Return each product's top co-occurring products, with the confidence and lift of each association rule."""
    support = materialize(
        baskets.members.groupBy("product_id").agg(count("*").alias("own"))
    )
    pairs = count_pairs(baskets, MIN_COOCCURRENCES, top_n)
    confidence = col("together") / col("own")
    return (
        pairs.join(support, PAIR_COLUMNS[0])
        .join(support.toDF(PAIR_COLUMNS[1], "other"), PAIR_COLUMNS[1])
        .select(
            "product_id",
            "rank",
            "other_product_id",
            "together",
            confidence.alias("confidence"),
            (confidence * baskets.count / col("other")).alias("lift"),
        )
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products most often ordered with each product, with confidence and lift."""
    return rank_related_products(gather_baskets(Shop.open(spark, data_dir).order_lines))


def find_frequent_itemsets(
    baskets: Baskets,
    min_baskets: int = MIN_SUPPORT_COUNT,
    max_size: int = MAX_ITEMSET_SIZE,
) -> DataFrame:
    """Return every itemset of two to ``max_size`` products that occurs in at least ``min_baskets`` baskets.

    Candidates grow by one product per step, and only from two frequent itemsets in the same basket that differ
    in their last product. MLlib's FP-growth has no itemset size limit and mines a hot product in a single task.
    """
    pairs = materialize(_find_frequent_pairs(baskets, min_baskets))
    itemsets = [pairs.select(*_ITEMSET_COLUMNS, "baskets")]
    occurrences = _find_pair_occurrences(baskets, pairs)
    for _ in range(2, max_size):
        suffixes = occurrences.groupBy("order_id", "stem").agg(
            sort_array(collect_list("last")).alias("products")
        )
        candidates = generate_product_pairs(
            materialize(suffixes.where(size("products") > 1)), "order_id", "stem"
        ).select(
            "order_id",
            array_append("stem", col(PAIR_COLUMNS[0])).alias("stem"),
            col(PAIR_COLUMNS[1]).alias("last"),
        )
        support_counts = candidates.groupBy(*_ITEMSET_COLUMNS).agg(
            count("*").alias("baskets")
        )
        itemsets.append(
            materialize(support_counts.where(col("baskets") >= min_baskets))
        )
        occurrences = candidates.join(itemsets[-1], _ITEMSET_COLUMNS, "left_semi")
    return union_all(itemsets).select(
        sort_array(array_append("stem", col("last"))).alias("product_ids"),
        (size("stem") + 1).alias("set_size"),
        "baskets",
        try_divide("baskets", lit(baskets.count)).alias("support"),
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two to four products that are often ordered together, as candidates for bundles."""
    return find_frequent_itemsets(
        gather_baskets(Shop.open(spark, data_dir).order_lines)
    )


def _find_frequent_pairs(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return frequent pairs with the lower-degree product as the prefix, which keeps the suffix lists short."""
    pairs = materialize(count_pairs(baskets, min_baskets))
    degrees = materialize(
        pairs.groupBy(PAIR_COLUMNS[0]).agg(
            struct(count("*"), PAIR_COLUMNS[0]).alias("degree")
        )
    )
    with_degrees = pairs.join(degrees, PAIR_COLUMNS[0]).join(
        degrees.toDF(PAIR_COLUMNS[1], "other_degree"), PAIR_COLUMNS[1]
    )
    return with_degrees.where(col("degree") < col("other_degree")).select(
        array(PAIR_COLUMNS[0]).alias("stem"),
        col(PAIR_COLUMNS[1]).alias("last"),
        col("together").alias("baskets"),
        least(*PAIR_COLUMNS).alias(PAIR_COLUMNS[0]),
        greatest(*PAIR_COLUMNS).alias(PAIR_COLUMNS[1]),
    )


def _find_pair_occurrences(baskets: Baskets, pairs: DataFrame) -> DataFrame:
    basket_pairs = generate_product_pairs(baskets.ordinary, "order_id")
    occurrences = basket_pairs.join(hint_exploded_join(pairs), PAIR_COLUMNS).select(
        "order_id", *_ITEMSET_COLUMNS
    )
    if not baskets.any_wide:
        return occurrences
    wide_items = baskets.members.where("wide").drop("wide")
    prefix_matches = wide_items.select(
        "order_id", array("product_id").alias("stem")
    ).join(pairs, "stem")
    pair_matches = prefix_matches.join(
        wide_items.toDF("order_id", "last"), ["order_id", "last"], "left_semi"
    )
    return occurrences.union(pair_matches.select("order_id", *_ITEMSET_COLUMNS))
