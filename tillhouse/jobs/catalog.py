"""Jobs that import, validate, search and deduplicate the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, sort_array, struct

from tillhouse.jobs.upload_files import Arrivals, new_arrivals
from tillhouse.operators import catalog, categories, search
from tillhouse.operators.search import Search
from tillhouse.plans.lineage import materialize, scratch_path
from tillhouse.sources.schemas import CATALOG_TABLES
from tillhouse.sources.shop import Shop
from tillhouse.sources.store import Store, Transaction
from tillhouse.sources.tables import read_table
from tillhouse.sources.uploads import read_files, with_receipts, write_upload_folder

# Searches to run when no filter is provided. They cover each filter type and each wildcard once.
DEFAULT_SEARCHES = (
    Search(),
    Search(name="lamp"),
    Search(category="garden"),
    Search(name="o_k", category="KITCHEN"),
    Search(name="CRÈME%er"),
    Search(name=r"100\%"),
)


def catalog_import(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    uploads_dir: str | None = None,
) -> DataFrame:
    """Import a directory of CSV catalogs, accepting or rejecting each file as a whole, and return the new products.

    Files named ``<upload_id>.csv`` are processed in id order, then all others in name order. Files that are not
    UTF-8 go to ``quarantined_files``. Without ``uploads_dir`` the archived ``catalog_uploads`` are extracted first.
    """
    if uploads_dir is None:
        uploads_dir = scratch_path(spark, "uploads")
        write_upload_folder(Shop.open(spark, data_dir).catalog_uploads, uploads_dir)
    store = Store(spark, store_dir).adopt(data_dir, *CATALOG_TABLES)
    arrivals = new_arrivals(store, read_files(spark, uploads_dir))
    apply_uploads(store, with_receipts(arrivals.uploads, uploads_dir), arrivals)
    return store.table("imported_products")


def apply_uploads(
    store: Store, uploads: DataFrame, arrivals: Arrivals | None = None
) -> None:
    """Process new uploads and atomically commit their validation results, catalog rows and source file records."""
    imported = catalog.load_catalog(
        Shop(store.table), store.unseen(uploads, "upload_id", "upload_verdicts")
    )
    category_ids = imported.product_categories.groupBy("product_id").agg(
        sort_array(collect_list(struct("link_id", "category_id")))["category_id"].alias(
            "category_ids"
        )
    )
    imported_products = imported.products.join(category_ids, "product_id").select(
        "product_id",
        "upload_id",
        col("product_name").alias("name"),
        "price",
        "category_ids",
    )
    with store.transaction() as txn:
        add_to_catalog(txn, imported)
        txn.append("upload_verdicts", imported.verdicts)
        txn.append("imported_products", imported_products)
        if arrivals:
            arrivals.record(txn)


def add_to_catalog(txn: Transaction, imported: catalog.CatalogImport) -> None:
    """Append the imported rows to the three catalog tables."""
    txn.append("products", imported.products)
    txn.append("categories", imported.categories)
    txn.append("product_categories", imported.product_categories)


def parse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the uploaded catalogs into numbered records and flag the malformed ones."""
    return catalog.parse_catalog(read_table(spark, data_dir, "catalog_uploads"))


def validate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each upload independently against the stored products and report its first error."""
    shop = Shop.open(spark, data_dir)
    return catalog.validate_catalog(shop, shop.catalog_uploads)


def upload_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all invalid records in each upload, so that a file can be corrected in a single pass."""
    shop = Shop.open(spark, data_dir)
    return catalog.upload_errors(shop, shop.catalog_uploads)


def resolve_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which of the uploads' category names an import would reuse and which it would create."""
    shop = Shop.open(spark, data_dir)
    return catalog.resolve_categories(shop, catalog.parse_catalog(shop.catalog_uploads))


def catalog_search(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    name: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Search by product ``name`` and ``category``, and write the matching products and categories as JSON."""
    shop = Shop.open(spark, data_dir)
    searches = _resolve_searches(name, category)
    store = Store(spark, store_dir)
    with store.transaction() as txn:
        txn.replace(
            "found_products",
            search.search_products(shop, searches),
            "json",
            "search_no",
        )
        txn.replace(
            "found_categories",
            search.search_categories(shop, searches),
            "json",
            "search_no",
        )
    return store.table("found_products")


def search_categories(
    spark: SparkSession,
    data_dir: str,
    name: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """List the categories that match the search and contain a matching product."""
    return search.search_categories(
        Shop.open(spark, data_dir), _resolve_searches(name, category)
    )


def merge_duplicate_categories(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge categories that differ only in case or surrounding spaces, and deduplicate their product links."""
    store = Store(spark, store_dir).adopt(data_dir, "categories", "product_categories")
    merged = categories.merge_duplicate_categories(Shop(store.table))
    links = materialize(merged.links)
    with store.transaction() as txn:
        txn.replace("categories", merged.categories)
        txn.replace(
            "product_categories", links.select("link_id", "product_id", "category_id")
        )
        txn.replace("category_id_map", _merge_previous_id_map(store, merged.id_map))
    return links


def _merge_previous_id_map(store: Store, id_map: DataFrame) -> DataFrame:
    """Carry over id mappings from previous runs, remapping any whose target category has since been merged."""
    if "category_id_map" not in store:
        return id_map
    old_map = (
        store.table("category_id_map")
        .join(id_map, "old_category_id", "left_anti")
        .toDF("old_category_id", "via")
    )
    return id_map.unionByName(
        old_map.join(id_map.toDF("via", "category_id"), "via").drop("via")
    )


def _resolve_searches(name: str | None, category: str | None) -> tuple[Search, ...]:
    return (
        DEFAULT_SEARCHES
        if name is None and category is None
        else (Search(name or "", category or ""),)
    )
