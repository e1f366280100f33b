"""The order lifecycle state machine: unpaid, paid, picked up, delivered.

State only moves forward, and rejected events have no effect. The state before an event can therefore be derived
from three cumulative flags over the order's earlier events, without iterating over them.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tillhouse.functions.money import whole_units
from tillhouse.functions.rules import Rule, first_failure, is_blank, is_true, translate
from tillhouse.functions.text import is_wallet, parse_integer, normalize_wallet
from tillhouse.plans.ordering import with_preceding_aggregates
from tillhouse.plans.skew import find_hot_keys
from tillhouse.sources.schemas import COMPLETE, CREATED, PENDING
from tillhouse.sources.shop import Shop

PAY = "pay"
PICK_UP = "pick_up"
DELIVER = "deliver"
STATUS_AFTER = {PAY: CREATED, PICK_UP: PENDING, DELIVER: COMPLETE}

# Error messages for rejected events. Clients match the exact text, so do not add a period to ALREADY_DELIVERED.
MISSING_ORDER_ID = "Missing order id."
INVALID_ORDER_ID = "Invalid order id."
INVALID_ACCOUNT = "Invalid customer account."
ALREADY_PAID = "Transfer already complete."
INSUFFICIENT_FUNDS = "Insufficient funds."
MISSING_ADDRESS = "Missing address."
INVALID_ADDRESS = "Invalid address."
NOT_PAID = "Transfer not complete."
ALREADY_PICKED_UP = "Already picked up."
NOT_PICKED_UP = "Delivery not complete."
ALREADY_DELIVERED = "Already delivered"

# Maps each step to whether earlier events completed it, on top of the order's stored state.
CompletedSteps = dict[str, Column]


@dataclass(frozen=True)
class OrderChanges:
    """The updated order and escrow rows produced by accepted events."""

    shop_orders: DataFrame
    escrows: DataFrame


def is_event(event_type: str) -> Column:
    """Return true for events, or their validation results, of the given type."""
    return col("event_type") == event_type


def is_lifecycle_event() -> Column:
    """Return true for events that can change an order's state. Other types get no validation result."""
    return col("event_type").isin(PAY, PICK_UP, DELIVER)


def referenced_order_id() -> Column:
    """Parse the order id that an event references, returning null if it is missing or malformed."""
    return parse_integer(col("order_ref")).alias("order_id")


def replay_order_events(shop: Shop, events: DataFrame) -> DataFrame:
    """Validate each distinct payment, pickup and delivery event as if processed in ``seq`` order.

    Every result has ``accepted`` and ``message``. Accepted events also have ``order_id``, ``status_after``
    and, depending on the type, the ``amount`` paid or the ``courier_address``.
    """
    order_ref = col("order_ref")
    address = col("address")
    events = events.where(is_lifecycle_event()).withColumn(
        "order_id", referenced_order_id()
    )
    distinct_events = events.distinct().withColumns(
        {
            "no_order_id": is_blank(order_ref) | (order_ref == "0"),
            "signer": when(~is_event(PICK_UP), normalize_wallet(address)),
            "courier_address": when(is_event(PICK_UP), address),
        }
    )
    initial_state = (
        _get_open_orders(shop)
        .join(shop.escrows, "order_id")
        .select(
            "order_id",
            "price",
            "status",
            "paid",
            "picked",
            "delivered",
            normalize_wallet("customer_address").alias("customer"),
        )
    )

    # A step is complete once an earlier event of that type passes validation, given only the preceding steps.
    taken = dict.fromkeys(_EVENT_VALIDATORS, lit(False))
    step_aggs = []
    for step, validator in _EVENT_VALIDATORS.items():
        step_aggs.append(
            {f"after_{step}": (F.max, is_event(step) & validator(taken).isNull())}
        )
        taken[step] = is_true(col(f"after_{step}"))
    message = translate(
        col("event_type"),
        {step: validator(taken) for step, validator in _EVENT_VALIDATORS.items()},
    )
    hot_keys = find_hot_keys(events, ["order_id"])
    with_state = with_preceding_aggregates(
        distinct_events,
        ["order_id"],
        ["seq"],
        *step_aggs,
        start=initial_state,
        hot=hot_keys,
    )

    accepted = col("message").isNull()
    return with_state.withColumn("message", message).select(
        "seq",
        "ts",
        "email",
        "event_type",
        accepted.alias("accepted"),
        "message",
        when(accepted, col("order_id")).alias("order_id"),
        when(accepted, translate(col("event_type"), STATUS_AFTER)).alias(
            "status_after"
        ),
        when(accepted & is_event(PAY), whole_units(col("price"))).alias("amount"),
        when(accepted, col("courier_address")).alias("courier_address"),
    )


def pay_orders(shop: Shop, events: DataFrame) -> DataFrame:
    """Return validation results for the payments in ``events``, ignoring other event types."""
    return replay_order_events(shop, events.where(is_event(PAY)))


def pick_up_orders(shop: Shop, events: DataFrame) -> DataFrame:
    """Return validation results for the pickups in ``events``, ignoring other event types."""
    return replay_order_events(shop, events.where(is_event(PICK_UP)))


def confirm_deliveries(shop: Shop, events: DataFrame) -> DataFrame:
    """Return validation results for the delivery confirmations in ``events``, ignoring other event types."""
    return replay_order_events(shop, events.where(is_event(DELIVER)))


def get_order_milestones(verdicts: DataFrame) -> DataFrame:
    """Pivot accepted events to one row per order, with nullable ``pay``, ``pick_up`` and ``deliver`` structs."""
    event = struct("seq", "ts", "amount", "courier_address")
    step_aggs = [
        F.max(when(is_event(step), event)).alias(step)
        for step in (PAY, PICK_UP, DELIVER)
    ]
    return verdicts.where("accepted").groupBy("order_id").agg(*step_aggs)


def build_order_changes(shop: Shop, verdicts: DataFrame) -> OrderChanges:
    """Return the final state of the orders and escrows updated by accepted events."""
    milestones = get_order_milestones(verdicts)
    paid, picked, delivered = (
        col(step).isNotNull() for step in (PAY, PICK_UP, DELIVER)
    )
    orders = (
        _get_open_orders(shop)
        .join(milestones.where(picked | delivered), "order_id")
        .withColumn("status", when(delivered, COMPLETE).otherwise(PENDING))
    )
    is_finished = is_true(col("paid") & col("picked") & col("delivered"))
    escrows = (
        shop.escrows.where(~is_finished)
        .join(milestones, "order_id")
        .withColumns(
            {
                "paid": col("paid") | paid,
                "picked": col("picked") | picked,
                "delivered": col("delivered") | delivered,
                "amount": coalesce(col(PAY)["amount"], "amount"),
                "courier_address": coalesce(
                    col(PICK_UP)["courier_address"], "courier_address"
                ),
            }
        )
    )
    return OrderChanges(
        orders.select(*shop.shop_orders.columns), escrows.select(*shop.escrows.columns)
    )


def _get_open_orders(shop: Shop) -> DataFrame:
    """Return orders that can still change state. Events for any other order are rejected as if it did not exist."""
    return shop.shop_orders.where(col("status").isin(CREATED, PENDING))


def _payment_error(taken: CompletedSteps) -> Column:
    return first_failure(
        *_order_status_rules(CREATED, taken),
        *_customer_signature_rules(),
        (col("paid") | taken[PAY], ALREADY_PAID),
        (~col("funds_ok") | whole_units(col("price")).isNull(), INSUFFICIENT_FUNDS),
    )


def _pick_up_error(taken: CompletedSteps) -> Column:
    return first_failure(
        *_order_status_rules(CREATED, taken),
        (is_blank(col("courier_address")), MISSING_ADDRESS),
        (~is_wallet(col("courier_address")), INVALID_ADDRESS),
        (~(col("paid") | taken[PAY]), NOT_PAID),
        (col("picked"), ALREADY_PICKED_UP),
    )


def _delivery_error(taken: CompletedSteps) -> Column:
    return first_failure(
        *_order_status_rules(PENDING, taken),
        *_customer_signature_rules(),
        (~(col("picked") | taken[PICK_UP]), NOT_PICKED_UP),
        (col("delivered"), ALREADY_DELIVERED),
        (~col("funds_ok"), INSUFFICIENT_FUNDS),
    )


def _order_status_rules(expected_status: str, taken: CompletedSteps) -> list[Rule]:
    status = (
        when(taken[DELIVER], COMPLETE)
        .when(taken[PICK_UP], PENDING)
        .otherwise(col("status"))
    )
    return [
        (col("no_order_id"), MISSING_ORDER_ID),
        (~status.eqNullSafe(expected_status), INVALID_ORDER_ID),
    ]


def _customer_signature_rules() -> list[Rule]:
    return [
        (col("credential_error").isNotNull(), col("credential_error")),
        (~col("signer").eqNullSafe(col("customer")), INVALID_ACCOUNT),
    ]


_EVENT_VALIDATORS = {
    PAY: _payment_error,
    PICK_UP: _pick_up_error,
    DELIVER: _delivery_error,
}
