"""Suggest categories from product names using a decision list (Yarowsky, ACL 1994).

Each word has one rule, which predicts the most frequent category among products with that word. A product uses
its highest-confidence matching rule. Products are split into cross-validation folds, and each fold's rules are
trained only on the other folds, so a miscategorized product's label cannot leak into its own prediction.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    when,
    zeroifnull,
)

from tillhouse.operators.categories import collect_category_lists
from tillhouse.plans.lineage import materialize
from tillhouse.plans.sizing import hint_exploded_join
from tillhouse.sources.shop import Shop
from tillhouse.sources.store import Store

FOLDS = 8
# Sentinel fold whose rules are trained on all folds and applied to uncategorized products.
ALL_FOLDS = FOLDS
RULES_TABLE = "category_rules"


def learn_category_rules(products: DataFrame) -> DataFrame:
    """Learn ``(word, fold, suggested, confidence)`` rules from ``product_name``, ``categories`` and ``fold``."""
    out_of_fold_counts = array(
        *[count_if(col("fold") != fold) for fold in range(FOLDS + 1)]
    )
    # The null category acts as a wildcard, giving the total number of labelled products that contain the word.
    labelled = _with_words(products.where(size("categories") > 0))
    word_categories = labelled.withColumn(
        "category", explode(array_append("categories", lit(None)))
    )
    counts = word_categories.groupBy("word", "category").agg(
        out_of_fold_counts.alias("counts")
    )
    counts = counts.select(
        "word", "category", posexplode("counts").alias("fold", "products")
    )
    rules = (
        counts.where(col("products") > 0)
        .groupBy("word", "fold")
        .agg(
            F.max(
                when(col("category").isNotNull(), struct("products", "category"))
            ).alias("best"),
            F.max("products").alias("with_word"),
        )
    )
    # Smooth with one negative pseudo-count to avoid overconfident rules for rare words.
    confidence = col("best.products") / (col("with_word") + 1)
    return rules.select(
        "word",
        "fold",
        col("best.category").alias("suggested"),
        confidence.alias("confidence"),
    )


def suggest_categories(rules: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``(product_id, suggested, confidence)``, using the ``ALL_FOLDS`` rules if there is no ``fold`` column."""
    if "fold" not in products.columns:
        products = products.withColumn("fold", lit(ALL_FOLDS))
    matched_rules = _with_words(products).join(
        hint_exploded_join(rules), ["word", "fold"]
    )
    best_rules = matched_rules.groupBy("product_id").agg(
        F.max(struct("confidence", "suggested")).alias("rule")
    )
    return best_rules.select("product_id", "rule.suggested", "rule.confidence")


def category_suggestions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Predict categories from product names to label uncategorized products and flag miscategorized ones."""
    shop = Shop.open(spark, data_dir)
    fold = when(col("categories").isNull(), ALL_FOLDS).otherwise(
        pmod(F.hash("product_id"), lit(FOLDS))
    )
    products = materialize(
        shop.products.join(
            collect_category_lists(shop), "product_id", "left"
        ).withColumn("fold", fold)
    )
    rules = Store(spark, store_dir).publish(RULES_TABLE, learn_category_rules(products))
    matches_label = coalesce(array_contains("categories", col("suggested")), lit(False))
    return products.join(
        suggest_categories(rules, products), "product_id", "left"
    ).select(
        "product_id",
        zeroifnull(array_size("categories")).alias("label_count"),
        "suggested",
        zeroifnull("confidence").alias("confidence"),
        when(col("categories").isNotNull(), matches_label).alias("agrees"),
    )


def _with_words(products: DataFrame) -> DataFrame:
    """Explode each name into its distinct words, plus an empty word that falls back to the most frequent category."""
    words = regexp_extract_all(lower("product_name"), lit(r"[\p{L}\p{N}]+"), 0)
    return products.withColumn("word", explode(array_append(array_distinct(words), "")))
