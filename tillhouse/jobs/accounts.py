"""Jobs that maintain the account tables and audit logged API calls against them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, lower, sort_array

from tillhouse.operators import Rules, access, accounts
from tillhouse.plans.lineage import materialize
from tillhouse.sources.schemas import ACCOUNT_TABLES
from tillhouse.sources.shop import Shop
from tillhouse.sources.store import Store, Transaction
from tillhouse.sources.tables import read_table


def register_users(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Create one account per email from the valid sign-ups and return the result of each request."""
    store = _process_account_requests(
        spark, data_dir, store_dir, accounts.register_users
    )
    sign_ups = store.table("account_verdicts").where(accounts.is_sign_up())
    return sign_ups.select(
        "request_id", "email", "role", "accepted", "message", "user_id"
    )


def delete_users(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Delete accounts and roles on request, retaining the users' orders, and return the result of each request."""
    store = _process_account_requests(spark, data_dir, store_dir, accounts.delete_users)
    deletions = (
        store.table("account_verdicts")
        .where(accounts.is_deletion())
        .withColumn("email", lower("email"))
    )
    return deletions.select(
        "request_id", "email", "accepted", "message", "user_id", "links_removed"
    )


def replay_account_requests(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Replay sign-ups and deletions in order, letting deleted emails re-register, and return the active accounts."""
    store = _process_account_requests(
        spark, data_dir, store_dir, accounts.replay_account_requests
    )
    roles = (
        store.table("user_roles")
        .groupBy("user_id")
        .agg(sort_array(collect_set("role_code")).alias("codes"))
    )
    registrations = store.table("account_verdicts").where(
        col("accepted") & accounts.is_sign_up()
    )
    return (
        store.table("shop_users")
        .join(roles, "user_id", "left")
        .join(
            registrations.groupBy("user_id").agg(
                F.max("request_id").alias("created_by")
            ),
            "user_id",
            "left",
        )
        .withColumn("role_codes", coalesce("codes", array()))
        .select("user_id", "email", "forename", "surname", "role_codes", "created_by")
    )


def write_account_tables(txn: Transaction, changes: accounts.AccountChanges) -> None:
    """Overwrite both account tables so that deleted accounts do not remain in their current data files."""
    users = txn.table("shop_users").join(changes.erased_users, "user_id", "left_anti")
    roles = txn.table("user_roles").join(changes.erased_roles, "link_id", "left_anti")
    txn.replace("shop_users", users.unionByName(changes.new_users))
    txn.replace("user_roles", roles.unionByName(changes.new_roles))


def user_profiles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Export every user's profile and role names as JSON."""
    profiles = accounts.user_profiles(Shop.open(spark, data_dir))
    return Store(spark, store_dir).publish("user_profiles", profiles, "json")


def authorize_requests(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Check each call's token for the role its route requires, and write denied calls to a separate table."""
    decisions = materialize(
        access.authorize_requests(read_table(spark, data_dir, "request_log"))
    )
    Store(spark, store_dir).publish(
        "refused_calls", decisions.where(~col("allowed")).drop("allowed")
    )
    return decisions


def access_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag logged calls whose token claims a role that the stored account lacks."""
    shop = Shop.open(spark, data_dir)
    return access.review_access(shop, shop.request_log)


def calls_after_deletion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls that were authorized with the token of an already deleted account."""
    shop = Shop.open(spark, data_dir)
    return access.find_calls_after_deletion(shop, shop.request_log)


def _process_account_requests(
    spark: SparkSession, data_dir: str, store_dir: str | None, rules: Rules
) -> Store:
    """Process new account requests and commit their results atomically with both account tables."""
    store = Store(spark, store_dir).adopt(data_dir, *ACCOUNT_TABLES)
    shop = Shop(store.table)
    request_log = read_table(spark, data_dir, "request_log")
    requests = accounts.mask_passwords(
        request_log.where(accounts.is_sign_up() | accounts.is_deletion())
    )
    changes = accounts.build_account_changes(
        shop, rules(shop, store.unseen(requests, "request_id", "account_verdicts"))
    )
    with store.transaction() as txn:
        write_account_tables(txn, changes)
        txn.append("account_verdicts", changes.verdicts)
    return store
