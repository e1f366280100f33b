"""Product category lookups and category deduplication."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    lower,
    sort_array,
    struct,
    trim,
)

from tillhouse.plans.lineage import materialize
from tillhouse.plans.skew import skew_join
from tillhouse.sources.shop import Shop


@dataclass(frozen=True)
class CategoryMerge:
    """The canonical categories, the remapped product links, and the mapping from old to canonical ids."""

    categories: DataFrame
    links: DataFrame
    id_map: DataFrame


def get_product_category_names(shop: Shop) -> DataFrame:
    """Return distinct ``(product_id, category_name)`` pairs. Links to unknown categories are ignored."""
    return (
        shop.product_categories.join(shop.categories, "category_id")
        .select("product_id", "category_name")
        .distinct()
    )


def collect_category_lists(shop: Shop) -> DataFrame:
    """Return ``(product_id, categories)`` with the sorted, distinct category names of each linked product."""
    joined = shop.product_categories.join(shop.categories, "category_id")
    return joined.groupBy("product_id").agg(
        sort_array(collect_set("category_name")).alias("categories")
    )


def get_product_details(shop: Shop) -> DataFrame:
    """Return ``(product_id, name, price, categories)`` for every product. The array may be empty but is never null."""
    return shop.products.join(
        collect_category_lists(shop), "product_id", "left"
    ).select(
        "product_id",
        col("product_name").alias("name"),
        "price",
        coalesce("categories", array()).alias("categories"),
    )


def merge_duplicate_categories(shop: Shop) -> CategoryMerge:
    """Merge categories whose names match after lowercasing and trimming, keeping the one with the lowest id."""
    normalized = shop.categories.withColumn("name_key", trim(lower("category_name")))
    canonical = normalized.groupBy("name_key").agg(
        F.min(struct("category_id", "category_name")).alias("survivor")
    )
    id_map = materialize(
        skew_join(
            normalized.select("name_key", col("category_id").alias("old_category_id")),
            canonical,
            ["name_key"],
        ).select("old_category_id", "survivor.*")
    )
    links = (
        shop.product_categories.withColumnRenamed("category_id", "old_category_id")
        .join(id_map, "old_category_id")
        .groupBy("product_id", "category_id", "category_name")
        .agg(F.min("link_id").alias("link_id"), count("*").alias("merged_links"))
    )
    categories = id_map.where(col("old_category_id") == col("category_id")).drop(
        "old_category_id"
    )
    return CategoryMerge(categories, links, id_map.drop("category_name"))
