"""Escrow cash flow reports and reconciliation against orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    when,
    zeroifnull,
)

from tillhouse.functions.money import as_total, courier_share, owner_share, whole_units
from tillhouse.functions.rules import sum_if
from tillhouse.functions.text import normalize_wallet
from tillhouse.functions.times import month_start
from tillhouse.plans.lineage import materialize
from tillhouse.plans.ordering import with_preceding_aggregates
from tillhouse.plans.skew import skew_join
from tillhouse.sources.schemas import COMPLETE, CREATED, PENDING
from tillhouse.sources.shop import Shop


def build_courier_statements(shop: Shop) -> DataFrame:
    """Compute earned and expected (in-transit) payouts per courier wallet. Equal earnings share a rank."""
    delivered = col("delivered")
    share = courier_share(col("amount"))
    courier_escrows = shop.escrows.where(
        (col("picked") | delivered) & col("courier_address").isNotNull()
    )
    statements = materialize(
        courier_escrows.groupBy(
            normalize_wallet("courier_address").alias("wallet")
        ).agg(
            count_if(delivered).alias("deliveries"),
            sum_if(delivered, share).alias("earned"),
            count_if(~delivered).alias("under_way"),
            sum_if(~delivered, share).alias("expected"),
        )
    )
    histogram = statements.groupBy("earned").count()
    ranks = with_preceding_aggregates(
        histogram, [], [desc("earned")], {"richer": (F.sum, col("count"))}
    )
    return skew_join(statements, ranks, ["earned"]).select(
        *statements.columns, (zeroifnull("richer") + 1).alias("rank")
    )


def courier_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deliveries, earnings and expected earnings for each courier wallet."""
    return build_courier_statements(Shop.open(spark, data_dir))


def summarize_wallet_flows(shop: Shop) -> DataFrame:
    """Sum the amounts deposited, still held in escrow and received for each wallet, across all roles."""
    amount = col("amount")
    paid = col("paid")
    delivered = col("delivered")
    party_columns = ["customer_address", "owner_address", "courier_address"]
    escrow_parties = shop.escrows.unpivot(
        ["amount", "paid", "delivered"], party_columns, "party", "address"
    ).dropna()
    is_customer, is_owner, is_courier = (
        col("party") == party for party in party_columns
    )
    flows = escrow_parties.groupBy(normalize_wallet("address").alias("wallet")).agg(
        sum_if(is_customer & paid, amount).alias("deposited"),
        sum_if(is_customer & paid & ~delivered, amount).alias("held"),
        sum_if(is_owner & delivered, owner_share(amount)).alias("received_as_owner"),
        sum_if(is_courier & delivered, courier_share(amount)).alias(
            "received_as_courier"
        ),
    )
    return flows.withColumn(
        "net", col("received_as_owner") + col("received_as_courier") - col("deposited")
    )


def wallet_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each wallet's escrow deposits and payouts, for reconciling its balance."""
    return summarize_wallet_flows(Shop.open(spark, data_dir))


def summarize_monthly_cash_flow(shop: Shop) -> DataFrame:
    """Aggregate paid orders by month, splitting deposits into held funds, payouts and rounding remainders."""
    amount = col("amount")
    delivered = col("delivered")
    paid_orders = shop.shop_orders.join(shop.escrows.where("paid"), "order_id")
    return paid_orders.groupBy(month_start("created_at").alias("month")).agg(
        count("*").alias("paid_orders"),
        as_total(F.sum("price")).alias("billed"),
        F.sum(amount).alias("deposited"),
        as_total(F.sum(col("price") % 1)).alias("dropped_cents"),
        sum_if(~delivered, amount).alias("held"),
        sum_if(delivered, owner_share(amount)).alias("owner_paid"),
        sum_if(delivered, courier_share(amount)).alias("courier_paid"),
        sum_if(delivered, amount - owner_share(amount) - courier_share(amount)).alias(
            "stranded"
        ),
    )


def escrow_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly escrow cash flow: amounts billed, deposited, lost to truncated cents, held and paid out."""
    return summarize_monthly_cash_flow(Shop.open(spark, data_dir))


def find_escrow_mismatches(shop: Shop) -> DataFrame:
    """Return one row per mismatch between an order and its escrow."""
    paid = col("paid")
    picked = col("picked")
    delivered = col("delivered")
    implied_status = when(delivered, COMPLETE).when(picked, PENDING).otherwise(CREATED)
    joined = shop.shop_orders.join(
        shop.escrows.withColumn("implied_status", implied_status), "order_id", "full"
    )
    has_order = col("status").isNotNull()
    issue_conditions = {
        "no_escrow": col("implied_status").isNull(),
        "no_order": ~has_order,
        "status_mismatch": col("status") != col("implied_status"),
        "skipped_step": has_order & ((delivered & ~picked) | (picked & ~paid)),
        "wrong_amount": has_order
        & (col("amount") != when(paid, whole_units(col("price"))).otherwise(0)),
    }
    issue = explode(
        array(*[when(condition, name) for name, condition in issue_conditions.items()])
    )
    order_issues = joined.select(
        "order_id", issue.alias("issue"), "status", "implied_status", "amount"
    )
    return order_issues.where(col("issue").isNotNull())


def escrow_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile orders against their escrows and report the mismatches."""
    return find_escrow_mismatches(Shop.open(spark, data_dir))
