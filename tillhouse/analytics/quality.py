"""Data quality checks for errors in the stored tables that are not prevented at write time."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    lower,
    regexp_replace,
    struct,
    trim,
    when,
    zeroifnull,
)

from tillhouse.functions.fingerprints import set_fingerprint
from tillhouse.functions.money import as_total
from tillhouse.functions.times import diff_seconds
from tillhouse.operators.categories import get_product_category_names
from tillhouse.operators.history import customer_orders
from tillhouse.plans.copies import expand_group_pairs
from tillhouse.plans.edit_distance import find_similar_pairs
from tillhouse.plans.lineage import materialize
from tillhouse.plans.ordering import exact_quantiles, with_preceding_aggregates
from tillhouse.plans.skew import skew_join
from tillhouse.sources.schemas import COMPLETE, CREATED, PENDING, id_column
from tillhouse.sources.shop import Shop
from tillhouse.sources.store import Store
from tillhouse.sources.tables import union_all

TOLERANCE_CENTS = 10
RESUBMISSION_SECONDS = 600
OUTLIER_FACTOR = 10
MIN_CATEGORY_MEMBERS = 5


def find_mismatched_totals(shop: Shop) -> DataFrame:
    """Find orders with no lines, an unpriced line, or a total that differs from the line total by over ten cents."""
    prices = shop.products.select("product_id", "price")
    priced_lines = skew_join(
        shop.order_lines.drop("line_id"), prices, ["product_id"], "left"
    )
    line_totals = priced_lines.groupBy("order_id").agg(
        count("*").alias("line_count"),
        count_if(col("price").isNull()).alias("unpriced_lines"),
        F.sum(col("price") * col("quantity")).alias("line_total"),
    )
    comparison = shop.shop_orders.join(line_totals, "order_id", "left").select(
        "order_id",
        zeroifnull("line_count").alias("line_count"),
        zeroifnull("unpriced_lines").alias("unpriced_lines"),
        col("price").alias("stored_price"),
        as_total("line_total").alias("line_total"),
        as_total(col("price") - as_total("line_total")).alias("difference"),
    )
    exceeds_tolerance = F.abs("difference") * 100 > TOLERANCE_CENTS
    return comparison.where(
        (col("line_count") == 0) | (col("unpriced_lines") > 0) | exceeds_tolerance
    )


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose stored total no longer matches their lines, for example after a partial write."""
    return find_mismatched_totals(Shop.open(spark, data_dir))


def find_integrity_violations(shop: Shop) -> dict[str, dict[str, DataFrame]]:
    """Return the rows that fail each integrity check, keyed by table and then by check name."""

    def find_orphans(table: str, parent_table: str) -> DataFrame:
        foreign_key = id_column(parent_table)
        return skew_join(
            shop[table],
            shop[parent_table].select(foreign_key),
            [foreign_key],
            "left_anti",
            deal_by=shop[table].columns[:1],
        )

    def find_duplicates(table: str, *keys: Column | str) -> DataFrame:
        row_id = id_column(table)
        return shop[table].join(
            shop[table].groupBy(*keys).agg(F.min(row_id).alias(row_id)),
            row_id,
            "left_anti",
        )

    return {
        "order_lines": {
            "line_product": find_orphans("order_lines", "products"),
            "line_order": find_orphans("order_lines", "shop_orders"),
            "line_quantity": shop.order_lines.where(col("quantity") < 1),
        },
        "product_categories": {
            "link_product": find_orphans("product_categories", "products"),
            "link_category": find_orphans("product_categories", "categories"),
            "link_pair": find_duplicates(
                "product_categories", "product_id", "category_id"
            ),
        },
        "escrows": {"escrow_order": find_orphans("escrows", "shop_orders")},
        "user_roles": {"role_user": find_orphans("user_roles", "shop_users")},
        "products": {
            "product_name": find_duplicates("products", lower("product_name"))
        },
        "categories": {
            "category_name": find_duplicates("categories", lower("category_name"))
        },
        "shop_users": {"user_email": find_duplicates("shop_users", lower("email"))},
        "shop_orders": {
            "order_status": shop.shop_orders.where(
                ~col("status").isin(CREATED, PENDING, COMPLETE)
            )
        },
    }


def store_integrity_audit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Check foreign key and uniqueness constraints, which files do not enforce, and write each violating row's ID."""
    shop = Shop.open(spark, data_dir)
    checks = find_integrity_violations(shop)
    violations = union_all(
        rows.select(
            lit(name).alias("check_name"), col(id_column(table)).alias("row_id")
        )
        for table, table_checks in checks.items()
        for name, rows in table_checks.items()
    )
    failed_counts = (
        Store(spark, store_dir)
        .publish("integrity_offenders", violations)
        .groupBy("check_name")
        .count()
    )
    row_counts = union_all(
        shop[table].select(
            lit(list(table_checks)).alias("checks"), count("*").alias("checked")
        )
        for table, table_checks in checks.items()
    )
    checked_counts = row_counts.select(explode("checks").alias("check_name"), "checked")
    return checked_counts.join(
        failed_counts.toDF("check_name", "failed"), "check_name", "left"
    ).fillna(0, ["failed"])


def find_resubmitted_orders(
    shop: Shop, within_seconds: int = RESUBMISSION_SECONDS
) -> DataFrame:
    """Find orders placed at most ``within_seconds`` after the customer's last order of the same products and quantities."""
    items = shop.order_lines.groupBy("order_id", "product_id").agg(
        F.sum("quantity").alias("quantity")
    )
    baskets = items.groupBy("order_id").agg(
        set_fingerprint("product_id", "quantity").alias("basket")
    )
    orders = materialize(
        customer_orders(shop)
        .select("order_id", "email", "created_at")
        .join(baskets, "order_id")
    )
    sort_keys = ["created_at", "order_id"]
    with_previous = with_preceding_aggregates(
        orders,
        ["email", "basket"],
        sort_keys,
        {"previous": (F.max, struct(*sort_keys))},
    )
    gap = diff_seconds(col("previous.created_at"), col("created_at"))
    return with_previous.where(gap <= within_seconds).select(
        "order_id",
        "email",
        col("previous.order_id").alias("previous_order_id"),
        gap.cast("bigint").alias("gap_seconds"),
    )


def double_submitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that repeat the same customer's basket within ten minutes."""
    return find_resubmitted_orders(Shop.open(spark, data_dir))


def find_near_duplicate_products(shop: Shop) -> DataFrame:
    """Find all product pairs whose names are within an edit distance of two, ignoring case and extra spaces."""
    normalized_name = trim(regexp_replace(lower("product_name"), " +", " "))
    products = shop.products.select(
        "product_id", "price", normalized_name.alias("text")
    )
    names = materialize(
        products.groupBy("text").agg(
            F.min("product_id").alias("id"), count("*").alias("copies")
        )
    )
    members = products.join(names, "text").select(
        "id", struct("product_id", "price").alias("member")
    )
    exact_matches = names.where(col("copies") > 1).select(
        "id", col("id").alias("other_id"), lit(0).alias("distance")
    )
    return expand_group_pairs(
        find_similar_pairs(names.select("id", "text")).unionByName(exact_matches),
        members,
    ).select(
        "one.product_id",
        col("other.product_id").alias("other_product_id"),
        "distance",
        (col("one.price") == col("other.price")).alias("same_price"),
    )


def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that were probably listed twice under nearly the same name."""
    return find_near_duplicate_products(Shop.open(spark, data_dir))


def find_price_outliers(shop: Shop) -> DataFrame:
    """Find products priced above 10x or below 0.1x the lower median price of any of their categories."""
    category_products = materialize(
        get_product_category_names(shop).join(
            shop.products.drop("product_name"), "product_id"
        )
    )
    medians = exact_quantiles(
        category_products, ["category_name"], "price", median_price=Fraction(1, 2)
    )
    price = col("price")
    median = col("median_price")
    direction = when(price > median * OUTLIER_FACTOR, "high").when(
        price * OUTLIER_FACTOR < median, "low"
    )
    return (
        skew_join(
            category_products,
            medians.where(col("size") >= MIN_CATEGORY_MEMBERS),
            ["category_name"],
        )
        .select(
            "category_name",
            "product_id",
            "price",
            "median_price",
            direction.alias("direction"),
        )
        .where(col("direction").isNotNull())
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag prices far from their category's median, such as those with a misplaced decimal point."""
    return find_price_outliers(Shop.open(spark, data_dir))
