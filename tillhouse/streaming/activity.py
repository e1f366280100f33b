"""Streaming jobs for traffic monitoring, credential failure alerts and sessionization."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    when,
    window,
)

from tillhouse.functions.rules import is_true
from tillhouse.operators import access, accounts
from tillhouse.plans.lineage import materialize
from tillhouse.plans.narrowing import build_key_filter
from tillhouse.plans.ordering import with_preceding_aggregates
from tillhouse.sources.store import Store
from tillhouse.sources.tables import read_table
from tillhouse.streaming.inbox import Inbox, replay_inbox

FAILURE_ALERT_THRESHOLD = 5
ALERT_WINDOW = "10 minutes"
ALERT_SLIDE = "5 minutes"
SESSION_GAP = timedelta(minutes=30)

_SESSION_KEY = ["email", "started_at"]


def detect_credential_failure_bursts(events_df: DataFrame) -> DataFrame:
    """Return sliding windows in which a user had at least five wallet credential failures. Works on batches and streams."""
    failures_df = events_df.where(col("credential_error").isNotNull()).select(
        "seq", "ts", lower("email").alias("email")
    )
    windows = failures_df.dropDuplicates(["seq"]).groupBy(
        "email", window("ts", ALERT_WINDOW, ALERT_SLIDE)
    )
    counts_df = windows.agg(
        count("*").alias("failures"),
        F.min("ts").alias("first_at"),
        F.max("ts").alias("last_at"),
    )
    return counts_df.where(col("failures") >= FAILURE_ALERT_THRESHOLD).select(
        "email",
        col("window.start").alias("window_start"),
        "failures",
        "first_at",
        "last_at",
    )


def credential_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    inbox: Inbox | None = None,
) -> DataFrame:
    """Detect users with bursts of wallet credential failures in sliding ten-minute windows."""
    store = Store(spark, store_dir)
    inbox = inbox or replay_inbox(store, read_table(spark, data_dir, "order_events"))
    bursts_df = detect_credential_failure_bursts(inbox.read(spark, "order_events"))
    return _upsert_streaming_aggregate(
        store, inbox, "credential_alerts", ["email", "window_start"], bursts_df
    )


def aggregate_hourly_traffic(log_df: DataFrame) -> DataFrame:
    """Count requests, missing tokens and expired tokens per route and event-time hour. Works on batches and streams."""
    requests_df = log_df.select(
        "request_id", "ts", "route", access.token_error().alias("fault")
    )
    counts_df = (
        requests_df.dropDuplicates(["request_id"])
        .groupBy("route", window("ts", "1 hour"))
        .agg(
            count("*").alias("requests"),
            count_if(col("fault") == access.NO_TOKEN).alias("without_token"),
            count_if(col("fault") == access.EXPIRED).alias("expired"),
        )
    )
    return counts_df.select(
        "route",
        col("window.start").alias("hour_start"),
        "requests",
        "without_token",
        "expired",
    )


def route_traffic_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    inbox: Inbox | None = None,
) -> DataFrame:
    """Maintain hourly request counts per route, including counts of missing and expired tokens."""
    store = Store(spark, store_dir)
    inbox = inbox or _replay_request_log(store, data_dir)
    traffic_df = aggregate_hourly_traffic(inbox.read(spark, "request_log"))
    return _upsert_streaming_aggregate(
        store, inbox, "route_traffic", ["route", "hour_start"], traffic_df
    )


def merge_sessions(intervals_df: DataFrame) -> DataFrame:
    """Merge each user's activity intervals that are less than 30 minutes apart into sessions.

    An interval is a session or a single request. ``session_window`` would keep a request after exactly 30
    minutes in the previous session, and would sort all requests of a skewed key, such as a crawler, in one task.
    """
    agg_exprs = [
        F.max("ended_at").alias("ended_at"),
        *[F.sum(name).alias(name) for name in ("requests", "searches")],
    ]
    intervals_df = materialize(intervals_df.groupBy(*_SESSION_KEY).agg(*agg_exprs))
    session_start = when(
        ~is_true(col("started_at") < col("active_until") + SESSION_GAP),
        col("started_at"),
    )
    sessionized_df = with_preceding_aggregates(
        intervals_df,
        ["email"],
        ["started_at"],
        {"active_until": (F.max, col("ended_at"))},
        {"opened_at": (F.max, session_start)},
    )
    return sessionized_df.groupBy(
        "email", coalesce(session_start, "opened_at").alias("started_at")
    ).agg(*agg_exprs)


def user_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    inbox: Inbox | None = None,
) -> DataFrame:
    """Sessionize each signed-in user's requests as they arrive. A late request may merge two sessions."""
    store = Store(spark, store_dir)
    inbox = inbox or _replay_request_log(store, data_dir)
    signed_in_df = inbox.read(spark, "request_log").where(col("email").isNotNull())
    requests_df = signed_in_df.select(
        "request_id",
        lower("email").alias("email"),
        col("ts").alias("started_at"),
        col("ts").alias("ended_at"),
        lit(1).alias("requests"),
        (col("route") == "search").cast("int").alias("searches"),
    )
    inbox.run(
        store,
        "sessions",
        requests_df,
        lambda batch_df, _: _update_sessions(store, batch_df),
    )
    return store.table("sessions")


def _update_sessions(store: Store, requests_df: DataFrame) -> None:
    requests_df = store.unseen(requests_df, "request_id", "counted_calls").distinct()
    intervals_df = requests_df.drop("request_id")
    reopened_df = intervals_df.limit(0)
    if "sessions" in store:
        lookback_df = requests_df.groupBy("email").agg(
            (F.min("started_at") - SESSION_GAP).alias("since")
        )
        existing_df = store.table("sessions", build_key_filter(requests_df, "email"))
        reopened_df = materialize(
            existing_df.join(lookback_df, "email").where(col("ended_at") > col("since"))
        )
    sessions_df = merge_sessions(intervals_df.unionByName(reopened_df.drop("since")))
    with store.transaction() as txn:
        txn.merge(
            "sessions",
            _SESSION_KEY,
            sessions_df,
            gone=reopened_df.join(sessions_df, _SESSION_KEY, "left_anti"),
        )
        txn.append("counted_calls", requests_df.select("request_id"))


def _upsert_streaming_aggregate(
    store: Store, inbox: Inbox, table: str, key: Sequence[str], aggregate_df: DataFrame
) -> DataFrame:
    """Upsert the groups that each micro-batch updates. Rows hold running totals, so replaying a batch is idempotent."""

    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        with store.transaction() as txn:
            txn.merge(table, key, updates_df)

    inbox.run(store, table, aggregate_df, upsert_batch, output_mode="update")
    return store.table(table)


def _replay_request_log(store: Store, data_dir: str) -> Inbox:
    return replay_inbox(
        store, accounts.mask_passwords(read_table(store.spark, data_dir, "request_log"))
    )
