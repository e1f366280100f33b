"""Account sign-ups, deletions and profiles. Emails are compared in lowercase, and passwords are never stored."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode_outer,
    length,
    lit,
    lower,
    repeat,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.rules import first_failure, is_blank, is_true, translate
from tillhouse.functions.text import is_email
from tillhouse.plans.lineage import materialize, materialize_with_metrics
from tillhouse.plans.narrowing import build_key_filter
from tillhouse.plans.ordering import (
    max_id_subquery,
    number_rows,
    with_preceding_aggregates,
)
from tillhouse.plans.skew import find_hot_keys
from tillhouse.sources.schemas import COURIER, CUSTOMER, ROLE_CODES
from tillhouse.sources.shop import Shop

SIGN_UP_ROLES = {"register_customer": CUSTOMER, "register_courier": COURIER}
DELETE_ROUTE = "delete"
SIGN_UP_FIELDS = ("forename", "surname", "email", "password")
MIN_PASSWORD_LENGTH = 8

# Error messages for rejected requests.
MISSING_FIELD = "Field %s is missing."
INVALID_EMAIL = "Invalid email."
INVALID_PASSWORD = "Invalid password."
EMAIL_TAKEN = "Email already exists."
UNKNOWN_USER = "Unknown user."


@dataclass(frozen=True)
class AccountChanges:
    """The inserts and deletes that accepted requests produce for ``shop_users`` and ``user_roles``.

    In ``verdicts``, a sign-up has the ``user_id`` it created. A deletion of stored accounts has their
    lowest ``user_id`` and the number of deleted role rows in ``links_removed``.
    """

    verdicts: DataFrame
    new_users: DataFrame
    new_roles: DataFrame
    erased_users: DataFrame
    erased_roles: DataFrame


def is_sign_up() -> Column:
    """Return true for requests to create a customer or courier account."""
    return col("route").isin(*SIGN_UP_ROLES)


def is_deletion() -> Column:
    """Return true for requests by a signed-in user to delete their account."""
    return (col("route") == DELETE_ROUTE) & col("email").isNotNull()


def target_email() -> Column:
    """Return the email of the account being created or deleted."""
    return when(is_sign_up(), col("signup.email")).otherwise(col("email"))


def mask_passwords(log: DataFrame) -> DataFrame:
    """Mask passwords with asterisks so the log is safe to copy. Validation depends only on their length."""
    masked_password = repeat(lit("*"), length("signup.password"))
    return log.withColumn(
        "signup", col("signup").withField("password", masked_password)
    )


def replay_account_requests(shop: Shop, log: DataFrame) -> DataFrame:
    """Validate each distinct sign-up and deletion in ``log`` as if processed in ``request_id`` order.

    An account always exists after a well-formed sign-up and never after a deletion, whether or not the
    request was accepted. Each result therefore depends only on the previous such request for that email.
    """
    requests = _prevalidate_requests(log)
    hot_keys = find_hot_keys(requests, ["email_key"])
    existing_emails = shop.shop_users.select(
        lower("email").alias("email_key"), lit(True).alias("stored")
    )
    existing_emails = existing_emails.transform(
        build_key_filter(requests, "email_key")
    ).distinct()
    state_after = when(
        col("form_fault").isNull(), struct("request_id", is_sign_up().alias("live"))
    )
    with_state = with_preceding_aggregates(
        requests.distinct(),
        ["email_key"],
        ["request_id"],
        {"previous": (F.max, state_after)},
        start=existing_emails,
        hot=hot_keys,
    )
    has_account = is_true(coalesce("previous.live", "stored"))
    conflict = first_failure(
        (is_sign_up() & has_account, EMAIL_TAKEN),
        (~is_sign_up() & ~has_account, UNKNOWN_USER),
    )
    message = coalesce("form_fault", conflict)
    return with_state.select(
        "request_id",
        "ts",
        "route",
        "email",
        "forename",
        "surname",
        translate(col("route"), SIGN_UP_ROLES).alias("role"),
        message.isNull().alias("accepted"),
        message.alias("message"),
    )


def register_users(shop: Shop, log: DataFrame) -> DataFrame:
    """Return validation results for the sign-ups in ``log``, ignoring deletions."""
    return replay_account_requests(shop, log.where(is_sign_up()))


def delete_users(shop: Shop, log: DataFrame) -> DataFrame:
    """Return validation results for the deletions in ``log``, ignoring sign-ups."""
    return replay_account_requests(shop, log.where(is_deletion()))


def build_account_changes(shop: Shop, verdicts: DataFrame) -> AccountChanges:
    """Assign accepted sign-ups sequential ids after the current maximum, and find the rows to delete."""
    is_insert = col("accepted") & is_sign_up()
    is_delete = col("accepted") & ~is_sign_up()
    verdicts, metrics = materialize_with_metrics(
        verdicts.withColumn("email_key", lower("email")), creations=count_if(is_insert)
    )
    with_ids = verdicts.where(~is_insert).withColumns(
        dict.fromkeys(("user_id", "link_id"), lit(None).cast("bigint"))
    )
    if metrics["creations"]:
        with_ids = with_ids.unionByName(_assign_ids(shop, verdicts.where(is_insert)))

    account = struct(
        "request_id", "user_id", "email", "forename", "surname", "link_id", "role"
    )
    last_accepted = (
        with_ids.where("accepted")
        .groupBy("email_key")
        .agg(F.max(account).alias("last"))
    )
    new_accounts = last_accepted.select("last.*").where(col("user_id").isNotNull())

    first_deletions = (
        with_ids.where(is_delete)
        .groupBy("email_key")
        .agg(F.min("request_id").alias("request_id"))
    )
    existing_users = shop.shop_users.select(
        "user_id", lower("email").alias("email_key")
    )
    deleted_users = materialize(
        existing_users.join(first_deletions, "email_key").select(
            "request_id", "user_id"
        )
    )
    # Also delete orphaned role rows that a new account would otherwise inherit by reusing a user id.
    user_ids_to_clear = deleted_users.select("user_id").union(
        with_ids.where(is_insert).select("user_id")
    )

    deletion_summary = (
        deleted_users.join(shop.user_roles, "user_id", "left")
        .groupBy("request_id")
        .agg(
            F.min("user_id").alias("erased_id"), count("link_id").alias("links_removed")
        )
    )
    results = with_ids.join(deletion_summary, "request_id", "left").select(
        "request_id",
        "ts",
        "route",
        "email",
        "role",
        "accepted",
        "message",
        coalesce("user_id", "erased_id").alias("user_id"),
        zeroifnull("links_removed").alias("links_removed"),
    )
    return AccountChanges(
        verdicts=results,
        new_users=new_accounts.select("user_id", "email", "forename", "surname"),
        new_roles=new_accounts.select(
            "link_id", "user_id", translate(col("role"), ROLE_CODES).alias("role_code")
        ),
        erased_users=deleted_users.select("user_id"),
        erased_roles=shop.user_roles.join(
            user_ids_to_clear, "user_id", "left_semi"
        ).select("link_id"),
    )


def user_profiles(shop: Shop) -> DataFrame:
    """Return every user with their sorted, distinct role names in ``roles``. This is the data in a token's claims."""
    role = translate(
        col("role_code"), {code: name for name, code in ROLE_CODES.items()}
    )
    roles = shop.user_roles.groupBy("user_id").agg(
        sort_array(collect_set(role)).alias("roles")
    )
    return shop.shop_users.join(roles, "user_id", "left").withColumn(
        "roles", coalesce("roles", array())
    )


def roles_by_email(shop: Shop) -> DataFrame:
    """Return ``(email, roles)`` for each lowercased account email, merging roles across case variants."""
    email_roles = user_profiles(shop).select(
        lower("email").alias("email"), explode_outer("roles").alias("role")
    )
    return email_roles.groupBy("email").agg(collect_set("role").alias("roles"))


def _assign_ids(shop: Shop, creations: DataFrame) -> DataFrame:
    tables = {"user_id": shop.shop_users, "link_id": shop.user_roles}
    ids = {
        column: max_id_subquery(table, column) + col("number")
        for column, table in tables.items()
    }
    return materialize(
        number_rows(creations, "number", ["request_id"]).withColumns(ids).drop("number")
    )


def _prevalidate_requests(log: DataFrame) -> DataFrame:
    """Apply row-level validation. The password is dropped here, before any shuffle or write."""
    signup = when(is_sign_up(), col("signup"))
    validation_error = first_failure(
        *[(is_blank(signup[name]), MISSING_FIELD % name) for name in SIGN_UP_FIELDS],
        (~is_email(signup["email"]), INVALID_EMAIL),
        (length(signup["password"]) < MIN_PASSWORD_LENGTH, INVALID_PASSWORD),
    )
    email = target_email()
    return log.where(is_sign_up() | is_deletion()).select(
        "request_id",
        "ts",
        "route",
        email.alias("email"),
        lower(email).alias("email_key"),
        signup["forename"].alias("forename"),
        signup["surname"].alias("surname"),
        when(is_sign_up(), validation_error).alias("form_fault"),
    )
