"""Tests for physical plan properties that cannot be verified from results on small datasets."""

import re

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.support import collect_rows
from tillhouse.analytics import customers, sales
from tillhouse.jobs.change_feed import diff_snapshots
from tillhouse.operators import accounts, history, orders, search, statistics
from tillhouse.plans.narrowing import build_key_filter
from tillhouse.session import changed_settings
from tillhouse.sources.shop import Shop
from tillhouse.sources.store import Store


@pytest.fixture
def shop(spark, odd_dir):
    return Shop.open(spark, odd_dir)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_reports_prune_columns_and_push_down_filters(shop, plan_of):
    assert "ReadSchema: struct<order_id:bigint,status:string>" in plan_of(
        statistics.product_statistics(shop)
    )
    assert "EqualTo(status,COMPLETE)" in plan_of(statistics.category_totals(shop))
    assert "EqualTo(status,CREATED)" in plan_of(history.orders_to_deliver(shop))


def test_selecting_only_validation_message_skips_item_aggregation(shop, plan_of):
    assert "collect_list" not in plan_of(
        orders.validate_orders(shop, shop.order_requests).select("message")
    )


def test_top_n_limit_is_applied_before_shuffle(shop, plan_of):
    assert "row_number(), 10, Partial" in plan_of(sales.rank_best_sellers(shop))


def test_lines_to_orders_join_salts_skewed_order(spark, everything_hot):
    id_col = col("id")
    order_id = when(id_col % 3 > 0, id_col).otherwise(0).alias("order_id")
    lines_df = spark.range(90_000).select(
        order_id, id_col.alias("product_id"), lit(1).alias("quantity")
    )
    orders_df = (
        spark.range(90_000)
        .select(id_col, lit("COMPLETE"), id_col)
        .toDF("order_id", "status", "created_at")
    )
    with changed_settings(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        joined_df = statistics.delivered_lines(
            Shop.empty(spark).replacing(order_lines=lines_df, shop_orders=orders_df)
        )
        partition_counts = collect_rows(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    # Without salting, one partition would get the skewed order's 30,000 lines plus 7,500 other lines.
    assert partition_counts[-1][0] <= 20_000


def test_salted_joins_prune_unused_columns(
    spark, odd_dir, shop, everything_hot, plan_of
):
    for df, unused_column in (
        (statistics.product_statistics(shop), "line_id"),
        (customers.orders_without_account(spark, odd_dir), "contract"),
        (orders.validate_orders(shop, shop.order_requests), "product_name"),
    ):
        plan = plan_of(df)
        assert "_salt" in plan and unused_column not in plan


def test_order_history_shuffles_enriched_lines_once(shop, plan_of):
    exchanges = re.findall(
        r"\) Exchange\nInput .*\nArguments: \w+", plan_of(history.order_history(shop))
    )
    (lines_exchange,) = [
        exchange
        for exchange in exchanges
        if re.search(r"\b(line|products|categories)#", exchange)
    ]
    assert lines_exchange.endswith("rangepartitioning")


def test_key_filter_is_pushed_down_before_changes_are_merged(
    spark, tmp_path, everything_hot, plan_of
):
    store = Store(spark, tmp_path)
    store.publish("notes", spark.range(1_000).withColumn("turn", lit(0)))
    for version in (1, 2):
        with store.transaction() as txn:
            txn.merge(
                "notes",
                ["id"],
                spark.range(0, 1_000, version + 1).withColumn("turn", lit(version)),
            )
    filtered_df = store.table("notes", build_key_filter(spark.range(5, 9), "id"))
    plan = plan_of(filtered_df)
    num_scans = plan.count(") Scan parquet")
    assert "Window" in plan and "LeftAnti" in plan and num_scans == 3
    assert (
        len(re.findall(r"PushedFilters: .*GreaterThanOrEqual\(id,5\)", plan))
        == num_scans
    )
    assert (
        len(
            re.findall(
                r"LeftSemi BuildRight \(\d+\)\W+Filter \(\d+\)\W+Scan parquet", plan
            )
        )
        == num_scans
    )
    assert collect_rows(filtered_df) == [(5, 0), (6, 2), (7, 0), (8, 1)]


def test_unchanged_rows_are_filtered_before_column_diffs_are_computed(shop, plan_of):
    conditions = re.findall(
        r"Condition : .*", plan_of(diff_snapshots(shop.order_lines, shop.order_lines))
    )
    assert conditions and not [
        condition for condition in conditions if "array" in condition
    ]
