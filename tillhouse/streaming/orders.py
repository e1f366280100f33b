"""Following orders as payments, pick-ups and deliveries arrive.

The state of every order is its row in the store's ``shop_orders`` and ``escrows``. Each micro-batch goes
through the batch operator, which splits a hot order over many tasks where keyed state could not, and its
verdicts, the changed rows and any live view of them are one commit.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, lit, struct, zeroifnull

from tillhouse.functions.rules import is_true
from tillhouse.functions.text import normalize_wallet
from tillhouse.jobs.fulfilment import EventBatch, applying_events
from tillhouse.jobs.reports import publish_category_report
from tillhouse.operators import history, lifecycle, settlement, statistics
from tillhouse.plans.lineage import materialize
from tillhouse.plans.narrowing import build_key_filter
from tillhouse.sources.shop import Shop
from tillhouse.sources.store import Store, Transaction
from tillhouse.sources.tables import create_literal_df, read_table
from tillhouse.streaming.inbox import Inbox, replay_inbox
from tillhouse.streaming.state import bootstrap_sorted_tables

PICKUP_SLA = timedelta(hours=24)

_PENDING_PICKUP_COLUMNS = {
    "order_id": "bigint",
    "paid_at": "timestamp_ntz",
    "deadline": "timestamp_ntz",
}


def track_orders(
    store: Store, inbox: Inbox, *views: Callable[[Store, EventBatch], None]
) -> None:
    """Apply the inbox's order events to the store. Each of ``views`` adds its own changes to every commit."""

    def on_batch(events: DataFrame, _: int) -> None:
        with applying_events(store, events) as batch:
            for update in views:
                update(store, batch)

    name = ", ".join(["order events", *[update.__name__ for update in views]])
    inbox.run(store, name, inbox.read(store.spark, "order_events"), on_batch)


def track_orders_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    inbox: Inbox | None = None,
) -> DataFrame:
    """Give each payment, pick-up and delivery its verdict as it arrives. A verdict is never revised."""
    store, inbox = _open_store_and_inbox(spark, data_dir, store_dir, inbox)
    track_orders(store, inbox)
    return store.table("event_verdicts").select(
        "seq", "event_type", "accepted", "message", "order_id", "status_after"
    )


def payouts_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    inbox: Inbox | None = None,
) -> DataFrame:
    """Enter the owner's and the courier's payout in a ledger, exactly once, as each delivery is confirmed."""
    store, inbox = _open_store_and_inbox(spark, data_dir, store_dir, inbox)
    track_orders(store, inbox, update_payout_ledger)
    return store.table("payout_ledger")


def update_payout_ledger(_: Store, batch: EventBatch) -> None:
    """Add two payouts for each delivery of the batch."""
    settled = settlement.settle_orders(batch.changes.escrows).join(
        _get_accepted_deliveries(batch), "order_id"
    )
    payouts = [
        struct(
            lit(party).alias("party"),
            "seq",
            normalize_wallet(f"{party}_address").alias("wallet"),
            col(f"{party}_share").alias("payout"),
        )
        for party in ("owner", "courier")
    ]
    batch.pending.append(
        "payout_ledger", settled.select("order_id", inline(array(*payouts)))
    )


def courier_queue_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    inbox: Inbox | None = None,
) -> DataFrame:
    """Keep the couriers' work list live: mark orders when they are paid, remove them when they are picked up."""
    store, inbox = _open_store_and_inbox(spark, data_dir, store_dir, inbox)
    if "courier_queue" not in store:
        shop = Shop(store.table)
        paid = shop.escrows.select(col("order_id").alias("id"), "paid")
        queue = history.orders_to_deliver(shop).join(paid, "id", "left").fillna(False)
        store.publish(
            "courier_queue",
            queue.withColumn("paid_at", lit(None).cast("timestamp_ntz")).orderBy("id"),
        )
    track_orders(store, inbox, update_courier_queue)
    return store.table("courier_queue")


def update_courier_queue(store: Store, batch: EventBatch) -> None:
    """Apply the batch's payments and pick-ups to the work list."""
    moved = lifecycle.get_order_milestones(batch.verdicts).withColumnRenamed(
        "order_id", "id"
    )
    picked_up = col("pick_up").isNotNull()
    payments = moved.where(col("pay").isNotNull() & ~picked_up)
    paid = store.table("courier_queue", build_key_filter(payments, "id")).join(
        payments, "id"
    )
    marked = paid.withColumns({"paid": lit(True), "paid_at": col("pay.ts")})
    batch.pending.merge("courier_queue", ["id"], marked, gone=moved.where(picked_up))


def category_statistics_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    inbox: Inbox | None = None,
) -> DataFrame:
    """Keep the category ranking live as deliveries are confirmed. ``gained`` is what the stream has added."""
    store, inbox = _open_store_and_inbox(
        spark, data_dir, store_dir, inbox, "order_lines"
    )
    bootstrap_sorted_tables(
        store, data_dir, "product_id", "products", "product_categories"
    ).adopt(data_dir, "categories")
    if "category_ranking" not in store:
        totals = statistics.category_totals(Shop(store.table))
        with store.transaction() as pending:
            _publish_ranking(
                pending, totals.withColumn("gained", lit(0).cast("bigint"))
            )
    track_orders(store, inbox, update_category_ranking)
    return store.table("category_ranking")


def update_category_ranking(store: Store, batch: EventBatch) -> None:
    """Add the units of the batch's deliveries to their categories and publish the new ranking."""
    deliveries = _get_accepted_deliveries(batch)
    lines = store.table("order_lines", build_key_filter(deliveries, "order_id")).join(
        deliveries, "order_id", "left_semi"
    )
    lines = materialize(lines.select("product_id", "quantity"))
    shop = Shop.narrowed(store, build_key_filter(lines, "product_id")).replacing(
        categories=store.table("categories")
    )
    gains = statistics.sold_by_category(shop, lines).toDF("name", "gain")
    totals = store.table("category_ranking").join(gains, "name", "left")
    raised = [
        (col(name) + zeroifnull("gain")).alias(name) for name in ("completed", "gained")
    ]
    _publish_ranking(batch.pending, totals.select("name", *raised))


def late_pickup_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    inbox: Inbox | None = None,
) -> DataFrame:
    """Raise an alert for each order that is not picked up within 24 hours of its payment."""
    store, inbox = _open_store_and_inbox(spark, data_dir, store_dir, inbox)
    if "late_pickups" not in store:
        with store.transaction() as pending:
            pending.replace(
                "late_pickups",
                create_literal_df(
                    spark, {**_PENDING_PICKUP_COLUMNS, "picked_at": "timestamp_ntz"}, []
                ),
            )
            pending.replace(
                "awaited_pickups", create_literal_df(spark, _PENDING_PICKUP_COLUMNS, [])
            )
    track_orders(store, inbox, update_late_pickups)
    return store.table("late_pickups")


def update_late_pickups(store: Store, batch: EventBatch) -> None:
    """Raise, complete and withdraw alerts.

    The clock is the latest ``ts`` of any event so far, so an order needs no event of its own to fall due. A
    pick-up that was sent in time withdraws the alert, however late it arrives.
    """
    before = lit(store.progress.get("event clock")).cast("timestamp_ntz")
    clock = batch.events.select(greatest(F.max("ts"), before).cast("string")).first()[0]
    batch.pending.progress["event clock"] = clock

    accepted = batch.verdicts.where("accepted")
    payments = accepted.where(lifecycle.is_event(lifecycle.PAY)).select(
        "order_id", "ts", col("ts") + PICKUP_SLA, lit(True)
    )
    pick_ups = accepted.where(lifecycle.is_event(lifecycle.PICK_UP)).select(
        "order_id", col("ts").alias("picked_at")
    )
    deadline = col("deadline")
    picked_up = col("picked_at").isNotNull()
    overdue = deadline < lit(clock).cast("timestamp_ntz")
    in_time = is_true(col("picked_at") <= deadline)
    falls_due = overdue & (deadline >= before)
    # The deadline is part of the key, so that both kinds of news can be looked up without reading the rest.
    fallen_due = store.table("awaited_pickups", lambda rows: rows.where(falls_due))
    fetched = store.table(
        "awaited_pickups", build_key_filter(pick_ups, "order_id")
    ).where(~is_true(falls_due))
    watched = (
        fallen_due.union(fetched).withColumn("just_paid", lit(False)).union(payments)
    )
    news = materialize(
        watched.join(pick_ups, "order_id", "left").where(
            col("just_paid") | picked_up | falls_due
        )
    )

    waiting = news.where(col("just_paid") & ~picked_up)
    withdrawn = news.where(in_time & (deadline < before))
    collected = news.where(picked_up & ~col("just_paid"))
    batch.pending.merge(
        "awaited_pickups", ["order_id", "deadline"], waiting, gone=collected
    )
    batch.pending.merge(
        "late_pickups", ["order_id"], news.where(overdue & ~in_time), gone=withdrawn
    )


def _open_store_and_inbox(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    inbox: Inbox | None,
    *more_tables: str,
) -> tuple[Store, Inbox]:
    store = bootstrap_sorted_tables(
        Store(spark, store_dir),
        data_dir,
        "order_id",
        "shop_orders",
        "escrows",
        *more_tables,
    )
    return store, inbox or replay_inbox(
        store, read_table(spark, data_dir, "order_events")
    )


def _get_accepted_deliveries(batch: EventBatch) -> DataFrame:
    return batch.verdicts.where(
        col("accepted") & lifecycle.is_event(lifecycle.DELIVER)
    ).select("order_id", "seq")


def _publish_ranking(pending: Transaction, totals: DataFrame) -> None:
    ranking = statistics.rank_categories(totals)
    pending.replace("category_ranking", ranking)
    publish_category_report(pending, ranking)
