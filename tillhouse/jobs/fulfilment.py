"""Jobs that apply payment, pick-up and delivery events to the stored orders and escrows."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from tillhouse.operators import Rules, lifecycle
from tillhouse.plans.lineage import materialize
from tillhouse.plans.narrowing import build_key_filter
from tillhouse.sources.shop import Shop
from tillhouse.sources.store import Store, Transaction
from tillhouse.sources.tables import read_table


@dataclass(frozen=True)
class EventBatch:
    """A batch's raw events, validation results for the new ones, resulting row changes and open transaction."""

    events: DataFrame
    verdicts: DataFrame
    changes: lifecycle.OrderChanges
    pending: Transaction


def fulfil_orders(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply the event log and return each order's final state and number of ``applied`` events."""
    store = _process_order_events(
        spark, data_dir, store_dir, lifecycle.replay_order_events
    )
    applied_counts = (
        store.table("event_verdicts").where("accepted").groupBy("order_id").count()
    )
    return (
        store.table("shop_orders")
        .join(store.table("escrows"), "order_id", "left")
        .join(applied_counts, "order_id", "left")
        .withColumn("applied", zeroifnull("count").cast("int"))
        .select(
            "order_id",
            "status",
            "paid",
            "picked",
            "delivered",
            "amount",
            "courier_address",
            "applied",
        )
    )


def pay_orders(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply only payment events, accepting at most one per order, and return their results."""
    results = _process_order_events(
        spark, data_dir, store_dir, lifecycle.pay_orders
    ).table("event_verdicts")
    return results.where(lifecycle.is_event(lifecycle.PAY)).select(
        "seq", "accepted", "message", "order_id", "amount"
    )


def pick_up_orders(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply only pick-up events, assigning each paid order to its first valid courier, and return their results."""
    results = _process_order_events(
        spark, data_dir, store_dir, lifecycle.pick_up_orders
    ).table("event_verdicts")
    pick_ups = results.where(lifecycle.is_event(lifecycle.PICK_UP))
    return pick_ups.select("seq", "accepted", "message", "order_id", "courier_address")


def confirm_deliveries(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply only delivery confirmations, completing each order at most once, and return their results."""
    results = _process_order_events(
        spark, data_dir, store_dir, lifecycle.confirm_deliveries
    ).table("event_verdicts")
    return results.where(lifecycle.is_event(lifecycle.DELIVER)).select(
        "seq", "accepted", "message", "order_id"
    )


def replay_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event log in order and return each event's result, without modifying any table."""
    shop = Shop.open(spark, data_dir)
    return lifecycle.replay_order_events(shop, shop.order_events).select(
        "seq", "event_type", "accepted", "message"
    )


@contextmanager
def applying_events(
    store: Store, events: DataFrame, rules: Rules = lifecycle.replay_order_events
) -> Iterator[EventBatch]:
    """Process new events and yield the batch. The caller's writes to its transaction are committed with it."""
    new_events = store.unseen(events, "seq", "event_verdicts")
    shop = Shop.narrowed(
        store,
        build_key_filter(
            new_events.select(lifecycle.referenced_order_id()), "order_id"
        ),
    )
    results = materialize(rules(shop, new_events))
    with store.transaction() as txn:
        batch = EventBatch(
            events, results, lifecycle.build_order_changes(shop, results), txn
        )
        upsert_order_changes(txn, batch.changes)
        txn.append("event_verdicts", results)
        yield batch


def apply_events(
    store: Store, events: DataFrame, rules: Rules = lifecycle.replay_order_events
) -> None:
    """Process new events and atomically commit their results and row changes."""
    with applying_events(store, events, rules):
        pass


def upsert_order_changes(txn: Transaction, changes: lifecycle.OrderChanges) -> None:
    """Upsert changed orders and escrows into their tables by ``order_id``."""
    txn.merge("shop_orders", ["order_id"], changes.shop_orders)
    txn.merge("escrows", ["order_id"], changes.escrows)


def _process_order_events(
    spark: SparkSession, data_dir: str, store_dir: str | None, rules: Rules
) -> Store:
    store = Store(spark, store_dir).adopt(data_dir, "shop_orders", "escrows")
    apply_events(store, read_table(spark, data_dir, "order_events"), rules)
    return store
