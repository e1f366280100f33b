"""Streaming jobs that process order requests, catalog uploads and account requests.

Each job deduplicates against its own verdict tables, so duplicate rows and replayed micro-batches are skipped.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lower, max_by

from tillhouse.jobs.catalog import apply_uploads
from tillhouse.jobs.upload_files import new_arrivals
from tillhouse.operators import accounts, orders
from tillhouse.plans.lineage import materialize
from tillhouse.plans.narrowing import build_key_filter
from tillhouse.sources.schemas import CATALOG_TABLES
from tillhouse.sources.shop import Shop
from tillhouse.sources.store import Store
from tillhouse.sources.tables import read_table
from tillhouse.streaming.inbox import Inbox, replay_inbox
from tillhouse.streaming.state import bootstrap_sorted_tables
from tillhouse.streaming.uploads import with_empty_files


def order_intake_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    inbox: Inbox | None = None,
) -> DataFrame:
    """Validate and price order requests as they arrive, writing accepted and rejected ones to separate tables."""
    store = bootstrap_sorted_tables(
        Store(spark, store_dir), data_dir, "product_id", "products"
    )
    inbox = inbox or replay_inbox(
        store, read_table(spark, data_dir, "order_requests"), "json"
    )

    def process_batch(requests_df: DataFrame, _: int) -> None:
        new_requests_df = store.unseen(
            requests_df, "request_id", "accepted_requests", "refused_requests"
        )
        validated_df = materialize(
            orders.validate_orders(Shop(store.table), new_requests_df)
        )
        with store.transaction() as txn:
            txn.append(
                "accepted_requests",
                validated_df.where("accepted").drop("accepted", "message"),
            )
            txn.append(
                "refused_requests",
                orders.refused_requests(validated_df, new_requests_df),
            )

    inbox.run(store, "order intake", inbox.read(spark, "order_requests"), process_batch)
    all_requests_df = store.table("accepted_requests").unionByName(
        store.table("refused_requests"), allowMissingColumns=True
    )
    is_accepted = col("message").isNull().alias("accepted")
    return all_requests_df.select(
        "request_id", "email", "ts", is_accepted, "message", "price", "item_count"
    )


def catalog_import_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    inbox: Inbox | None = None,
) -> DataFrame:
    """Import uploads as they arrive, validating each against the catalog as updated by earlier uploads.

    An inbox with the format "csv" holds the raw uploaded files, like the input folder of ``catalog_import``.
    """
    store = Store(spark, store_dir).adopt(data_dir, *CATALOG_TABLES)
    inbox = inbox or replay_inbox(store, read_table(spark, data_dir, "catalog_uploads"))

    def process_file_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_files = new_arrivals(store, with_empty_files(store, batch_df, batch_id))
        apply_uploads(store, new_files.uploads, new_files)

    if inbox.file_format == "csv":
        inbox.run(store, "catalog files", inbox.read_files(spark), process_file_batch)
    else:
        uploads_df = inbox.read(spark, "catalog_uploads")
        inbox.run(
            store,
            "catalog imports",
            uploads_df,
            lambda batch_df, _: apply_uploads(store, batch_df),
        )
    return store.table("upload_verdicts")


def account_requests_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    inbox: Inbox | None = None,
) -> DataFrame:
    """Process sign-ups and deletions as they arrive, allowing at most one active account per email."""
    store = Store(spark, store_dir)
    if "live_emails" not in store:
        emails_df = (
            read_table(spark, data_dir, "shop_users")
            .select(_normalize_email())
            .distinct()
        )
        store.publish("live_emails", emails_df.orderBy("email"))
    inbox = inbox or replay_inbox(
        store, accounts.mask_passwords(read_table(spark, data_dir, "request_log"))
    )

    def process_batch(log_df: DataFrame, _: int) -> None:
        requests_df = accounts.mask_passwords(
            log_df.where(accounts.is_sign_up() | accounts.is_deletion())
        )
        email_filter = build_key_filter(
            requests_df.select(lower(accounts.target_email()).alias("email")), "email"
        )
        shop = Shop.empty(spark).replacing(
            shop_users=store.table("live_emails", email_filter)
        )
        verdicts_df = accounts.replay_account_requests(
            shop, store.unseen(requests_df, "request_id", "account_decisions")
        )
        verdicts_df = materialize(
            verdicts_df.select(
                "request_id", "route", _normalize_email(), "accepted", "message"
            )
        )
        is_active = max_by(accounts.is_sign_up(), "request_id")
        status_df = (
            verdicts_df.where("accepted").groupBy("email").agg(is_active.alias("live"))
        )
        with store.transaction() as txn:
            txn.append("account_decisions", verdicts_df)
            txn.merge(
                "live_emails",
                ["email"],
                status_df.where("live"),
                gone=status_df.where(~col("live")),
            )

    inbox.run(
        store, "account requests", inbox.read(spark, "request_log"), process_batch
    )
    return store.table("account_decisions")


def _normalize_email() -> Column:
    return lower("email").alias("email")
