"""Role-based access control. Roles are not hierarchical: the owner has no customer or courier permissions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, col, lower, struct, when

from tillhouse.functions.rules import first_failure, is_true, translate
from tillhouse.operators.accounts import (
    is_deletion,
    replay_account_requests,
    roles_by_email,
)
from tillhouse.plans.lineage import materialize
from tillhouse.plans.ordering import with_preceding_aggregates
from tillhouse.plans.skew import skew_join
from tillhouse.sources.schemas import COURIER, CUSTOMER, OWNER
from tillhouse.sources.shop import Shop

TOKEN_LIFETIME = timedelta(hours=1)

# The role required by each protected route.
ROUTE_ROLES = {
    "update": OWNER,
    "product_statistics": OWNER,
    "category_statistics": OWNER,
    "search": CUSTOMER,
    "order": CUSTOMER,
    "status": CUSTOMER,
    "pay": CUSTOMER,
    "delivered": CUSTOMER,
    "orders_to_deliver": COURIER,
    "pick_up_order": COURIER,
}

NO_TOKEN = "no_token"
EXPIRED = "expired"
WRONG_ROLE = "wrong_role"
OK = "ok"


def token_error() -> Column:
    """Return ``no_token`` or ``expired`` for a ``request_log`` row, or null if its token is valid."""
    return first_failure(
        (col("email").isNull() | col("token_issued_at").isNull(), NO_TOKEN),
        (col("ts") >= col("token_issued_at") + TOKEN_LIFETIME, EXPIRED),
    )


def authorize_requests(log: DataFrame) -> DataFrame:
    """Authorize protected calls by token only, returning ``(request_id, route, required_role, allowed, outcome)``."""
    outcome = coalesce(
        token_error(), when(_token_has_required_role(), OK).otherwise(WRONG_ROLE)
    )
    decisions = _filter_protected_calls(log).select(
        "request_id",
        "route",
        "required_role",
        (outcome == OK).alias("allowed"),
        outcome.alias("outcome"),
    )
    return decisions.distinct()


def review_access(shop: Shop, log: DataFrame) -> DataFrame:
    """Audit protected calls against stored accounts, flagging tokens that claim a role the account lacks."""
    calls = _filter_protected_calls(log).select(
        "request_id",
        lower("email").alias("email"),
        "required_role",
        _token_has_required_role().alias("claimed"),
    )
    allowed = is_true(array_contains("roles", col("required_role")))
    return skew_join(
        calls.distinct(), roles_by_email(shop), ["email"], "left", hot=calls
    ).select(
        "request_id",
        "email",
        "required_role",
        col("roles").isNotNull().alias("known"),
        allowed.alias("allowed"),
        (col("claimed") & ~allowed).alias("unbacked_claim"),
    )


def find_calls_after_deletion(shop: Shop, log: DataFrame) -> DataFrame:
    """Return authorized calls whose token predates the account's latest prior deletion, along with that deletion.

    Tokens are never revoked, so they remain valid for the rest of their one-hour lifetime.
    """
    email = lower("email").alias("email")
    accepted_deletions = replay_account_requests(shop, log).where(
        col("accepted") & is_deletion()
    )
    deletions = accepted_deletions.select(
        "request_id", email, struct("request_id", "ts").alias("deletion")
    )
    authorized = _filter_protected_calls(log).where(
        token_error().isNull() & _token_has_required_role()
    )
    calls = authorized.select(
        "request_id", email, "route", "ts", "token_issued_at"
    ).distinct()
    timeline = materialize(calls.unionByName(deletions, allowMissingColumns=True))
    with_last_deletion = with_preceding_aggregates(
        timeline, ["email"], ["request_id"], {"last": (F.max, col("deletion"))}
    )
    return with_last_deletion.where(col("token_issued_at") <= col("last.ts")).select(
        *calls.columns,
        col("last.request_id").alias("deletion_id"),
        col("last.ts").alias("deleted_at")
    )


def _filter_protected_calls(log: DataFrame) -> DataFrame:
    route = col("route")
    return log.where(route.isin(*ROUTE_ROLES)).withColumn(
        "required_role", translate(route, ROUTE_ROLES)
    )


def _token_has_required_role() -> Column:
    return is_true(array_contains("token_roles", col("required_role")))
