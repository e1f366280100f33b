"""End-to-end jobs that process all request types: batch close and point-in-time replay."""

import functools
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from tillhouse.jobs.accounts import write_account_tables
from tillhouse.jobs.catalog import add_to_catalog, apply_uploads
from tillhouse.jobs.fulfilment import apply_events, upsert_order_changes
from tillhouse.jobs.orders import add_orders, apply_order_requests
from tillhouse.jobs.reports import (
    publish_category_report,
    publish_product_report,
    get_unsettled_payouts,
)
from tillhouse.operators import statistics
from tillhouse.operators.replay import ACCESS_DENIED, replay_shop
from tillhouse.plans.lineage import materialize
from tillhouse.sources.schemas import CATALOG_TABLES, ORDER_TABLES, STORED_TABLES
from tillhouse.sources.shop import Shop
from tillhouse.sources.store import Store
from tillhouse.sources.tables import union_all


def shop_batch_close(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    owner_address: str | None = None,
) -> DataFrame:
    """Close a period: import catalogs, place orders, apply events, then settle and publish both reports.

    The period consists of the requests in ``data_dir``. Each stage is one commit, and a rerun skips the stages
    already completed for this period. Returns every product with its final ``sold`` and ``waiting`` counts.
    """
    period = Shop.open(spark, data_dir)
    store = Store(spark, store_dir).adopt(data_dir, *CATALOG_TABLES, *ORDER_TABLES)
    stages = (
        functools.partial(apply_uploads, store, period.catalog_uploads),
        functools.partial(
            apply_order_requests, store, period.order_requests, owner_address
        ),
        functools.partial(apply_events, store, period.order_events),
        functools.partial(settle_and_report, store),
    )
    progress_key = f"stages closed of {data_dir}"
    product_units = None
    for stage_number, stage in enumerate(stages, start=1):
        if store.progress.get(progress_key, 0) < stage_number:
            product_units = stage()
            with store.transaction() as txn:
                txn.progress[progress_key] = stage_number

    shop = Shop(store.table)
    if product_units is None:
        product_units = statistics.units_by_product(shop.order_lines, shop.shop_orders)
    imported = store.table("imported_products").join(
        period.catalog_uploads, "upload_id", "left_semi"
    )
    return (
        shop.products.select("product_id", col("product_name").alias("name"))
        .join(
            imported.select("product_id", lit(True).alias("is_new")),
            "product_id",
            "left",
        )
        .join(product_units, "product_id", "left")
        .fillna({"is_new": False, "sold": 0, "waiting": 0})
    )


def settle_and_report(store: Store) -> DataFrame:
    """Commit the outstanding payouts and the product and category reports for the store's current tables.

    Returns the per-product unit counts used by both reports, so that lines and orders are joined only once.
    """
    shop = Shop(store.table)
    product_units = materialize(
        statistics.units_by_product(shop.order_lines, shop.shop_orders)
    )
    with store.transaction() as txn:
        txn.append("payouts", get_unsettled_payouts(store, shop.escrows))
        publish_product_report(txn, statistics.product_statistics(shop, product_units))
        publish_category_report(
            txn, statistics.category_statistics(shop, product_units)
        )
    return product_units


def shop_point_in_time_replay(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime | None = None,
    owner_address: str | None = None,
) -> DataFrame:
    """Rebuild all stored tables as of a timestamp by replaying the four logs, interleaved and with access checks.

    Every run starts from the tables in ``data_dir`` and makes one commit, with request results in ``replay_verdicts``.
    Returns ``(subject, measure, total)``: row counts per table and outcome counts per log.
    """
    replay = replay_shop(Shop.open(spark, data_dir), as_of, owner_address)
    store = Store(spark, store_dir)
    with store.transaction() as txn:
        for name in STORED_TABLES:
            txn.link(name, data_dir)
        write_account_tables(txn, replay.accounts)
        add_to_catalog(txn, replay.catalog)
        add_orders(txn, replay.placement)
        upsert_order_changes(txn, replay.fulfilment)
        txn.replace("replay_verdicts", replay.verdicts)

    message = col("message")
    outcome = (
        when(message.isNull(), "accepted")
        .when(message == ACCESS_DENIED, "denied")
        .otherwise("refused")
    )
    label_dfs = [
        store.table(name).select(lit(name), lit("rows")) for name in STORED_TABLES
    ]
    label_dfs.append(store.table("replay_verdicts").select("log", outcome))
    labels = union_all(df.toDF("subject", "measure") for df in label_dfs)
    return labels.groupBy("subject", "measure").agg(count("*").alias("total"))
