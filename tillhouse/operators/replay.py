"""Point-in-time reconstruction of the shop from the stored tables and the four request logs.

Requests are replayed in timestamp order. Ties are broken by log (account requests, uploads, order requests,
then order events) and then by ID. Each log depends only on those before it, so it is processed as one
batch, with rows carrying the time from which an account, product or order existed.
"""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    lit,
    lower,
    struct,
    when,
)

from tillhouse.functions.rules import is_true
from tillhouse.operators import accounts, catalog, lifecycle, orders
from tillhouse.operators.access import token_error
from tillhouse.plans.concurrency import run_concurrently
from tillhouse.plans.lineage import materialize
from tillhouse.plans.ordering import (
    max_id_subquery,
    number_rows,
    with_preceding_aggregates,
)
from tillhouse.plans.skew import skew_join
from tillhouse.sources.schemas import COURIER, CUSTOMER
from tillhouse.sources.shop import Shop

ACCESS_DENIED = "Access denied."


@dataclass(frozen=True)
class ReplayResult:
    """The changes to each part of the shop, in the order they apply, and ``(log, id, ts, message)`` per request."""

    accounts: accounts.AccountChanges
    catalog: catalog.CatalogImport
    placement: orders.PlacedOrders
    fulfilment: lifecycle.OrderChanges
    verdicts: DataFrame


def replay_shop(
    shop: Shop, as_of: datetime | None = None, owner_address: str | None = None
) -> ReplayResult:
    """Replay requests sent at or before ``as_of``, or all requests if it is None.

    Account deletion requires a valid token. Orders and events are logged without a token, so the caller must
    have an account with the required role at request time.
    """
    spark = shop.request_log.sparkSession
    time_filter = _sent_at_or_before(as_of)
    (account_changes, account_verdicts), (
        catalog_import,
        new_products,
        upload_verdicts,
    ) = run_concurrently(
        spark,
        [
            lambda: _replay_accounts(shop, shop.request_log.where(time_filter)),
            lambda: _replay_uploads(shop, shop.catalog_uploads.where(time_filter)),
        ],
    )

    role_timeline = materialize(_build_role_timeline(shop, account_changes.verdicts))
    events = shop.order_events.where(time_filter & lifecycle.is_lifecycle_event())
    event_role = when(lifecycle.is_event(lifecycle.PICK_UP), COURIER).otherwise(
        CUSTOMER
    )
    requests, events = run_concurrently(
        spark,
        [
            lambda: _renumber_chronologically(
                _authorize_by_role(
                    shop.order_requests.where(time_filter), role_timeline, lit(CUSTOMER)
                )
            ),
            lambda: _renumber_chronologically(
                _authorize_by_role(events, role_timeline, event_role)
            ),
        ],
    )

    is_available = col("listed_at").isNull() | (col("listed_at") <= col("ts"))
    shop = shop.replacing(
        products=shop.products.unionByName(new_products, allowMissingColumns=True)
    )
    validated = materialize(
        orders.validate_orders(shop, requests.where("admitted"), is_available)
    )
    placement = orders.place_orders(shop, validated, owner_address)

    shop = shop.replacing(
        shop_orders=shop.shop_orders.unionByName(placement.shop_orders),
        escrows=_with_new_escrows(shop, placement.escrows),
    )
    masked_events = _mask_future_order_ids(
        events.where("admitted"), placement.shop_orders
    )
    event_results = materialize(lifecycle.replay_order_events(shop, masked_events))

    verdicts = (
        account_verdicts.union(upload_verdicts)
        .union(_build_verdicts("order_requests", requests, validated))
        .union(_build_verdicts("order_events", events, event_results))
    )
    return ReplayResult(
        account_changes,
        catalog_import,
        placement,
        lifecycle.build_order_changes(shop, event_results),
        verdicts,
    )


def _sent_at_or_before(as_of: datetime | None) -> Column:
    if as_of is None:
        return lit(True)
    as_of_utc = as_of.astimezone(UTC).replace(tzinfo=None) if as_of.tzinfo else as_of
    return col("ts") <= lit(as_of_utc.isoformat()).cast("timestamp_ntz")


def _replay_accounts(
    shop: Shop, log: DataFrame
) -> tuple[accounts.AccountChanges, DataFrame]:
    requests = accounts.mask_passwords(
        log.where(accounts.is_sign_up() | (col("route") == accounts.DELETE_ROUTE))
    )
    requests = _renumber_chronologically(
        requests.dropDuplicates(["request_id"]).drop("filters", "token_roles")
    )
    authorized = requests.where(accounts.is_sign_up() | token_error().isNull())
    changes = accounts.build_account_changes(
        shop, accounts.replay_account_requests(shop, authorized)
    )
    return changes, _build_verdicts("request_log", requests, changes.verdicts)


def _replay_uploads(
    shop: Shop, uploads: DataFrame
) -> tuple[catalog.CatalogImport, DataFrame, DataFrame]:
    uploads = _renumber_chronologically(uploads)
    catalog_import = catalog.load_catalog(shop, uploads)
    new_products = catalog_import.products.join(
        uploads.select("upload_id", col("ts").alias("listed_at")), "upload_id"
    )
    return (
        catalog_import,
        new_products.drop("upload_id"),
        _build_verdicts("catalog_uploads", uploads, catalog_import.verdicts),
    )


def _build_role_timeline(shop: Shop, account_verdicts: DataFrame) -> DataFrame:
    """Return ``(caller, ts, turn, roles)`` per role change. Stored accounts have a null ``ts`` and sort first."""
    changes = account_verdicts.where("accepted").select(
        lower("email").alias("caller"),
        "ts",
        col("request_id").alias("turn"),
        array_compact(array("role")).alias("roles"),
    )
    stored_roles = accounts.roles_by_email(shop).withColumnRenamed("email", "caller")
    return changes.unionByName(stored_roles, allowMissingColumns=True)


def _authorize_by_role(
    log: DataFrame, role_timeline: DataFrame, role: Column
) -> DataFrame:
    """Deduplicate a log and add ``admitted``: whether the caller had ``role`` at request time."""
    key = log.columns[0]
    requests = log.dropDuplicates([key]).withColumn("caller", lower("email"))
    grant = when(col(key).isNull(), struct("ts", "turn", "roles"))
    merged = materialize(requests.unionByName(role_timeline, allowMissingColumns=True))
    with_latest_grant = with_preceding_aggregates(
        merged, ["caller"], ["ts", key, "turn"], {"grant": (F.max, grant)}
    )
    is_authorized = is_true(array_contains("grant.roles", role))
    return with_latest_grant.where(col(key).isNotNull()).select(
        *log.columns, is_authorized.alias("admitted")
    )


def _with_new_escrows(shop: Shop, new_escrows: DataFrame) -> DataFrame:
    """Upsert new escrows. New order IDs exceed the stored maximum, so only orphaned escrows above it can conflict."""
    is_orphan = is_true(col("order_id") > max_id_subquery(shop.shop_orders, "order_id"))
    unmatched_orphans = shop.escrows.where(is_orphan).join(
        new_escrows, "order_id", "left_anti"
    )
    return (
        shop.escrows.where(~is_orphan)
        .unionByName(unmatched_orphans)
        .unionByName(new_escrows)
    )


def _mask_future_order_ids(events: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Invalidate ``order_ref`` on events sent before the referenced order was created."""
    creation_times = new_orders.select("order_id", "created_at")
    joined = skew_join(
        events.select("*", lifecycle.referenced_order_id()),
        creation_times,
        ["order_id"],
        "left",
        deal_by=["seq"],
    )
    order_ref = when(col("ts") < col("created_at"), "not yet placed").otherwise(
        col("order_ref")
    )
    return joined.withColumn("order_ref", order_ref).select(*events.columns)


def _renumber_chronologically(log: DataFrame) -> DataFrame:
    """Renumber a log's key by timestamp, since operators process rows in key order. Keep the original as ``id``."""
    key = log.columns[0]
    numbered = number_rows(log.withColumnRenamed(key, "id"), key, ["ts", "id"])
    return materialize(numbered.select(*log.columns, "id"))


def _build_verdicts(log_name: str, log: DataFrame, results: DataFrame) -> DataFrame:
    key = log.columns[0]
    message = when(col("accepted").isNull(), ACCESS_DENIED).otherwise(col("message"))
    joined = log.join(results.select(key, "accepted", "message"), key, "left")
    return joined.select(
        lit(log_name).alias("log"), "id", "ts", message.alias("message")
    )
