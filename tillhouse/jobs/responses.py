"""Export shop responses as complete, ready-to-serve JSON documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    lit,
    lower,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.money import TOTAL_TYPE, as_total
from tillhouse.jobs.catalog import DEFAULT_SEARCHES
from tillhouse.operators import history, search
from tillhouse.operators.search import Search
from tillhouse.plans.concurrency import run_concurrently
from tillhouse.plans.sizing import small_tasks
from tillhouse.sources.documents import build_document_fragments, read_entries
from tillhouse.sources.schemas import CUSTOMER, ROLE_CODES
from tillhouse.sources.shop import Shop
from tillhouse.sources.store import Store
from tillhouse.sources.tables import create_literal_df

SEARCH_DOCUMENTS = "search_documents"
STATUS_DOCUMENTS = "status_documents"

# The product and order fields needed for the summary.
_ENTRY_SCHEMA = f"name string, timestamp string, price {TOTAL_TYPE}, products array<struct<quantity:int>>"


def response_documents(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    searches: Sequence[Search] = (*DEFAULT_SEARCHES, Search(name="no such thing")),
    email: str | None = None,
) -> DataFrame:
    """Publish one JSON document per search and one per customer (or only for ``email``), even if it has no entries.

    Reads the documents back and returns a summary of each: the number of top-level ``entries``, their total price,
    the first and last entry, and ``details``, which counts a search's categories or the products in a customer's orders.
    """
    shop = Shop.open(spark, data_dir)
    store = Store(spark, store_dir)
    with small_tasks(shop.order_lines), store.transaction() as txn:
        fragment_dfs = run_concurrently(
            spark,
            [
                lambda: search_documents(shop, searches),
                lambda: status_documents(shop, email),
            ],
        )
        for name, fragment_df in zip(
            (SEARCH_DOCUMENTS, STATUS_DOCUMENTS), fragment_dfs
        ):
            txn.replace(name, fragment_df, "text")

    folders = [
        *store.listings[SEARCH_DOCUMENTS].folders,
        *store.listings[STATUS_DOCUMENTS].folders,
    ]
    is_category = col("is_entry") & (col("member") == "categories")
    is_result_entry = col("is_entry") & ~is_category
    label = when(
        is_result_entry,
        struct("place", coalesce("entry.name", "entry.timestamp").alias("text")),
    )
    return (
        read_entries(spark, folders, _ENTRY_SCHEMA)
        .groupBy("kind", "subject")
        .agg(
            count_if(is_result_entry).alias("entries"),
            as_total(F.sum("entry.price")).alias("total_price"),
            (
                count_if(is_category) + zeroifnull(F.sum(array_size("entry.products")))
            ).alias("details"),
            F.min(label)["text"].alias("first_entry"),
            F.max(label)["text"].alias("last_entry"),
        )
    )


def search_documents(shop: Shop, searches: Sequence[Search]) -> DataFrame:
    """Build ``{"categories": [name, ...], "products": [...]}`` in id order. The subject is the 1-based search number."""
    search_numbers = [(str(number),) for number in range(1, len(searches) + 1)]
    subject = col("search_no").cast("string")
    product_id = col("product_id")
    product = struct("categories", product_id.alias("id"), "name", "price")
    array_fields = {
        "categories": search.search_categories(shop, searches).select(
            subject, "category_id", "name"
        ),
        "products": search.search_products(shop, searches).select(
            subject, product_id, product
        ),
    }
    subjects = create_literal_df(
        shop.products.sparkSession, {"subject": "string"}, search_numbers
    )
    return build_document_fragments("search", subjects, array_fields)


def status_documents(shop: Shop, email: str | None = None) -> DataFrame:
    """Build ``{"orders": [...]}`` for each lower-cased email that has an order or a customer account."""
    customer_roles = shop.user_roles.where(col("role_code") == ROLE_CODES[CUSTOMER])
    emails = shop.shop_users.join(customer_roles, "user_id", "left_semi").select(
        "email"
    )
    subjects = (
        emails.union(shop.shop_orders.select("email"))
        .select(lower("email").alias("subject"))
        .distinct()
    )
    if email is not None:
        subjects = subjects.where(col("subject") == lower(lit(email)))
    order = struct("products", "price", "status", "timestamp")
    orders = history.order_history(shop, email, in_order=False).select(
        "email", "order_no", order
    )
    return build_document_fragments("status", subjects, {"orders": orders})
