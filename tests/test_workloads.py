"""Tests for shuffle volume, data collected to the driver and per-task load. All rows are synthetic."""

import uuid
from contextlib import contextmanager, suppress

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import START, collect_rows, make_shop, wallet
from tillhouse.analytics import centrality, sales, searches
from tillhouse.jobs.close import settle_and_report
from tillhouse.models import recommendations
from tillhouse.operators import history, lifecycle
from tillhouse.plans import sizing
from tillhouse.plans.baskets import gather_baskets
from tillhouse.plans.lineage import materialize
from tillhouse.plans.narrowing import build_key_filter
from tillhouse.plans.ordering import number_rows
from tillhouse.session import changed_settings
from tillhouse.sources import schemas
from tillhouse.sources.shop import Shop
from tillhouse.sources.store import Store

PRODUCTS, ORDERS, LINES = 200, 5_000, 40_000


@contextmanager
def recording_stages(spark):
    """Yield a list that is populated on exit with the metrics of the stages submitted inside the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    status_store, attempts = jvm_sc.statusStore(), {}
    for job_id in jvm_sc.statusTracker().getJobIdsForTag(tag):
        stage_ids = set(sc.statusTracker().getJobInfo(job_id).stageIds)
        for stage_id in stage_ids:
            # Long sessions evict skipped stages first. Those did no work, but every stage that ran must be present.
            with suppress(Py4JJavaError):
                attempts[stage_id] = status_store.lastStageAttempt(stage_id)
        num_completed = sum(
            attempts[stage_id].status().name() == "COMPLETE"
            for stage_id in stage_ids & attempts.keys()
        )
        assert (
            num_completed >= status_store.job(job_id).numCompletedStages()
        ), "Spark has forgotten a stage that ran"
    stages.extend(attempts.values())


def shuffle_record_counts(stages):
    return [stage.shuffleWriteRecords() for stage in stages]


@pytest.fixture(scope="module")
def shop(spark):
    def build_table(name, num_rows, *exprs):
        columns = zip(exprs, schemas.TABLES[name].items())
        cast_exprs = [
            f"CAST({expr} AS {data_type}) AS {column}"
            for expr, (column, data_type) in columns
        ]
        return name, materialize(
            spark.range(num_rows, numPartitions=2).selectExpr(*cast_exprs)
        )

    status = "IF(id < 10, 'CREATED', 'COMPLETE')"
    email = "concat(id % 997, '@shop.example')"
    tables = [
        build_table(
            "products", PRODUCTS, "id", "concat('lamp ', md5(string(id)))", "2"
        ),
        build_table("categories", 4, "id", "concat('shelf ', id)"),
        build_table("product_categories", 2 * PRODUCTS, "id", "id div 2", "id % 4"),
        build_table(
            "shop_orders", ORDERS, "id", "16", status, "'2025-07-01'", email, "NULL"
        ),
        build_table(
            "order_lines",
            LINES,
            "id",
            f"pmod(hash(id), {PRODUCTS})",
            f"id % {ORDERS}",
            "1",
        ),
        build_table(
            "escrows",
            ORDERS,
            "id",
            "'customer'",
            "'owner'",
            "NULL",
            "true",
            "id >= 10",
            "id >= 10",
            "16",
        ),
    ]
    return Shop.empty(spark).replacing(**dict(tables))


@pytest.fixture
def no_broadcasts(spark):
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_rollup_task_count_scales_with_input_size(
    spark, shop, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(
        sizing,
        "_SMALL_TASK_INPUT_BYTES",
        sizing.input_bytes(shop.order_lines) // 20,
        raising=False,
    )
    monkeypatch.setattr(sizing, "_SMALL_TASK_SHUFFLE_BYTES", 1_000, raising=False)
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    ):
        original_conf = spark.conf.getAll
        with recording_stages(spark) as stages:
            rows = collect_rows(
                sales.roll_up_categories(shop), "level", "units", "order_count"
            )
        assert spark.conf.getAll == original_conf
    assert rows[-1] == ("total", LINES - 80, ORDERS - 10)
    assert {
        stage.numTasks() for stage in stages if stage.shuffleReadRecords() > ORDERS
    } == {20}


def test_page_rank_shuffles_baskets_once(spark, shop, no_broadcasts):
    baskets = gather_baskets(
        shop.order_lines.selectExpr("order_id", "product_id % 20 AS product_id")
    )
    with recording_stages(spark) as stages:
        scores = collect_rows(centrality.compute_page_rank(baskets), "score")
    assert sum(score for (score,) in scores) == pytest.approx(1, rel=1e-3)
    assert [count for count in shuffle_record_counts(stages) if count >= ORDERS] == [
        ORDERS
    ]


def test_logged_searches_shuffle_neither_postings_nor_hits(spark, shop):
    filters = ["l", "a", "m", "p", "la", "am", "mp", "lam", "amp", "lamp", "l%p", "l_m"]
    log_rows = [
        (i, START, "search", None, None, None, None, (name, None))
        for i, name in enumerate(filters)
    ]
    shop_with_log = shop.replacing(
        request_log=make_shop(spark, request_log=log_rows).request_log
    )
    with changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "3k"}
    ), recording_stages(spark) as stages:
        actual = collect_rows(
            searches.count_search_results(shop_with_log),
            "product_count",
            "category_count",
        )
    assert actual == [(PRODUCTS, 4)] * len(filters)
    assert max(shuffle_record_counts(stages)) < PRODUCTS * len(filters) / 2


def test_recommend_does_not_shuffle_a_row_per_related_product(spark, shop, request):
    purchases = materialize(shop.order_lines.join(shop.shop_orders, "order_id"))
    store = Store(spark)
    recommendations.train_recommender(store, purchases)
    with recording_stages(spark) as stages:
        rows = collect_rows(recommendations.recommend(store, purchases))
    assert len(rows) == 997 * 10 and max(shuffle_record_counts(stages)) < 2 * LINES
    request.getfixturevalue("everything_hot")
    assert collect_rows(recommendations.recommend(store, purchases)) == rows


def test_number_rows_shuffles_input_once(spark, shop, everything_hot):
    with recording_stages(spark) as stages:
        numbered = collect_rows(
            number_rows(shop.order_lines, "place", ["line_id"]), "line_id", "place"
        )
    assert numbered == [(line_id, line_id + 1) for line_id in range(LINES)]
    assert sum(shuffle_record_counts(stages)) < 1.1 * LINES


def test_build_order_changes_does_not_shuffle_completed_orders(
    spark, shop, no_broadcasts
):
    pickups = [
        (order_id, START, "a@shop.example", "pick_up", str(order_id), wallet(1))
        for order_id in (1, 11)
    ]
    event_results = materialize(
        lifecycle.replay_order_events(
            shop, make_shop(spark, order_events=pickups).order_events
        )
    )
    assert collect_rows(event_results, "seq", "message") == [
        (1, None),
        (11, lifecycle.INVALID_ORDER_ID),
    ]
    with recording_stages(spark) as stages:
        changes = lifecycle.build_order_changes(shop, event_results)
        assert collect_rows(changes.shop_orders, "order_id", "status") == [
            (1, "PENDING")
        ]
        assert collect_rows(changes.escrows, "order_id", "picked") == [(1, True)]
    assert sum(shuffle_record_counts(stages)) < 100


def test_unordered_history_returns_same_rows_with_one_fewer_shuffle(
    spark, shop, no_broadcasts
):
    shop = shop.replacing(order_lines=shop.order_lines.where("order_id > 0"))
    with recording_stages(spark) as stages:
        unordered = collect_rows(history.order_history(shop, in_order=False))
    assert unordered == collect_rows(history.order_history(shop))
    assert (
        len([count for count in shuffle_record_counts(stages) if count > LINES / 2])
        == 2
    )


def test_key_filter_does_not_collect_oversized_string_key_sets(spark, no_broadcasts):
    names = spark.range(20_000).selectExpr("id", "repeat(md5(string(id)), 20) AS name")
    assert build_key_filter(names, "name")(names) is names
    assert collect_rows(
        build_key_filter(names.where("id < 2"), "name")(names), "id"
    ) == [(0,), (1,)]


def test_closing_reports_share_one_shuffle_of_order_lines(spark, shop, no_broadcasts):
    store = Store(spark)
    with store.transaction() as txn:
        for name in (*schemas.CATALOG_TABLES, *schemas.ORDER_TABLES):
            txn.replace(name, shop[name])
    with recording_stages(spark) as stages:
        settle_and_report(store)
    assert shuffle_record_counts(stages).count(LINES) == 1
    assert (
        sum(sold for (sold,) in collect_rows(store.table("product_statistics"), "sold"))
        == LINES - 80
    )
