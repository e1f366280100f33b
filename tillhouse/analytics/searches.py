"""Search log analytics: query frequency, result counts and search-to-order attribution."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    explode_outer,
    lit,
    lower,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tillhouse.plans.concurrency import run_concurrently
from tillhouse.plans.lineage import materialize
from tillhouse.plans.ordering import with_preceding_aggregates
from tillhouse.plans.sizing import hint_exploded_join, small_tasks, spread
from tillhouse.plans.text_index import match_filters
from tillhouse.sources.shop import Shop

ATTRIBUTION_WINDOW = timedelta(minutes=30)
FILTER_COLUMNS = ["name_filter", "category_filter"]

# Tie-break order for equal timestamps. Searches sort between the window bounds, making both bounds inclusive.
_WINDOW_START, _SEARCH, _ORDER = 0, 1, 2
# Minimum row fan-out per product name: each is indexed by many substrings and matched by many filters.
_NAME_FAN_OUT = 8


def get_logged_searches(shop: Shop) -> DataFrame:
    """Return search requests deduplicated by ``request_id``, with their two filters as columns."""
    searches = shop.request_log.where(col("route") == "search")
    return searches.select("request_id", "ts", "email", "filters.*").dropDuplicates(
        ["request_id"]
    )


def count_search_results(shop: Shop) -> DataFrame:
    """Count the searches, matching products and matching categories for each distinct pair of filters."""
    filters = [lower(coalesce(name, lit(""))).alias(name) for name in FILTER_COLUMNS]
    searches = materialize(
        get_logged_searches(shop).groupBy(*filters).agg(count("*").alias("searches"))
    )
    with small_tasks(shop.products, _NAME_FAN_OUT):
        return materialize(_with_result_counts(shop, searches))


def search_log_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every logged search against the catalog, to show what customers look for and what returns no results."""
    return count_search_results(Shop.open(spark, data_dir))


def attribute_orders_to_searches(
    shop: Shop, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Return the customer's search count and latest search in the ``window`` before each order request.

    Searches and window bounds are merged into one timeline per customer. The count is the difference between
    the running totals at the two bounds, which avoids a range join between orders and searches.
    """
    email = lower("email").alias("email")
    searches = (
        get_logged_searches(shop)
        .where(col("email").isNotNull())
        .select(
            email,
            "ts",
            lit(_SEARCH).alias("kind"),
            "request_id",
            struct("ts", "request_id", *FILTER_COLUMNS).alias("search"),
        )
    )
    orders = shop.order_requests.select(email, "ts", "request_id").distinct()
    bounds = orders.withColumn("kind", explode(lit([_WINDOW_START, _ORDER])))
    is_order = col("kind") == _ORDER
    bounds = bounds.withColumn(
        "ts", when(is_order, col("ts")).otherwise(col("ts") - window)
    )
    timeline = materialize(searches.unionByName(bounds, allowMissingColumns=True))

    aggregates = {
        "searches": (F.sum, (col("kind") == _SEARCH).cast("int")),
        "last": (F.max, col("search")),
    }
    bounds = with_preceding_aggregates(
        timeline, ["email"], ["ts", "kind", "request_id"], aggregates
    ).where(col("kind") != _SEARCH)
    attributed_orders = bounds.groupBy("request_id").agg(
        F.sum(when(is_order, 1).otherwise(-1) * zeroifnull("searches")).alias(
            "searches_before"
        ),
        F.max(
            when(is_order & (col("last.ts") >= col("ts") - window), col("last"))
        ).alias("last"),
    )
    return attributed_orders.select(
        "request_id",
        "searches_before",
        col("last.request_id").alias("search_id"),
        "last.name_filter",
        "last.category_filter",
    )


def search_to_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order request to the customer's last search in the preceding 30 minutes."""
    return attribute_orders_to_searches(Shop.open(spark, data_dir))


def _with_result_counts(shop: Shop, searches: DataFrame) -> DataFrame:
    has_category_filter = col("category_filter") != ""
    name_matches, category_matches = run_concurrently(
        searches.sparkSession,
        [
            lambda: _count_matches_by_category_set(shop, searches),
            lambda: _match_categories(shop, searches.where(has_category_filter)),
        ],
    )

    # A name match counts toward the search with no category filter and any whose filter matches one of its categories.
    exploded_matches = (
        spread(name_matches)
        .withColumn("category_id", explode_outer("category_ids"))
        .drop("category_ids")
    )
    results = exploded_matches.withColumn("category_filter", lit("")).unionByName(
        exploded_matches.join(
            hint_exploded_join(category_matches), ["name_filter", "category_id"]
        )
    )
    product_counts = (
        results.drop("category_id")
        .distinct()
        .groupBy(*FILTER_COLUMNS)
        .agg(F.sum("products").alias("product_count"))
    )
    category_counts = results.groupBy(*FILTER_COLUMNS).agg(
        count_distinct("category_id").alias("category_count")
    )
    return (
        searches.join(product_counts, FILTER_COLUMNS, "left")
        .join(category_counts, FILTER_COLUMNS, "left")
        .fillna(0)
    )


def _count_matches_by_category_set(shop: Shop, searches: DataFrame) -> DataFrame:
    """Count matching products per name filter and category set. The smallest product ID identifies each set."""
    links = shop.product_categories.join(shop.categories, "category_id", "left_semi")
    category_sets = links.groupBy("product_id").agg(
        sort_array(collect_set("category_id")).alias("category_ids")
    )
    names = shop.products.select(
        col("product_id").alias("id"), lower("product_name").alias("text")
    )
    # Attach categories before matching to avoid a join on the much larger set of matches.
    names = materialize(
        names.join(category_sets.withColumnRenamed("product_id", "id"), "id", "left")
    )
    matches = match_filters(
        searches.select("name_filter").distinct().toDF("filter"), names
    )
    match_counts = matches.groupBy(
        col("filter").alias("name_filter"), "category_ids"
    ).agg(F.min("id").alias("shelving"), count("*").alias("products"))
    return materialize(match_counts)


def _match_categories(shop: Shop, searches: DataFrame) -> DataFrame:
    names = shop.categories.select(
        col("category_id").alias("id"), lower("category_name").alias("text")
    )
    matches = match_filters(
        searches.select("category_filter").distinct().toDF("filter"), names
    )
    matches = matches.select("filter", "id").toDF("category_filter", "category_id")
    return materialize(
        searches.select(*FILTER_COLUMNS).join(matches, "category_filter")
    )
