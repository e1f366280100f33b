"""Streaming job that incrementally updates the product sales report."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.warehouse import merge_units
from tillhouse.operators import statistics
from tillhouse.plans.narrowing import build_key_filter
from tillhouse.sources.shop import Shop
from tillhouse.sources.store import Store
from tillhouse.streaming.inbox import Inbox, replay_inbox
from tillhouse.streaming.state import bootstrap_sorted_tables


def product_statistics_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    inbox: Inbox | None = None,
) -> DataFrame:
    """Maintain the product report as order lines arrive, updating only the affected products."""
    store = bootstrap_sorted_tables(
        Store(spark, store_dir), data_dir, "order_id", "shop_orders"
    )
    bootstrap_sorted_tables(store, data_dir, "product_id", "products")
    inbox = inbox or replay_inbox(store, Shop.open(spark, data_dir).order_lines)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = batch_df.dropDuplicates(["line_id"])
        units_df = statistics.units_by_product(
            lines_df, store.table("shop_orders", build_key_filter(lines_df, "order_id"))
        )
        product_filter = build_key_filter(lines_df, "product_id")
        merge_units(
            store,
            "live_product_report",
            batch_id,
            units_df,
            store.table("products", product_filter),
            product_filter,
        )

    inbox.run(store, "product sales", inbox.read(spark, "order_lines"), process_batch)
    return statistics.totals_by_name(store.table("live_product_report"))
