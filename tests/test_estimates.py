"""Compare sketch estimates and graph metrics with exact results."""

import random
from collections import Counter
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest

from tests.support import (
    START,
    at,
    connect_duckdb,
    collect_rows,
    make_shop,
    wallet,
    write_data_dir,
)
from tillhouse.analytics import abuse, centrality, communities, lookalikes, sketches
from tillhouse.equivalent_sql import equivalent_sql
from tillhouse.plans.baskets import gather_baskets
from tillhouse.session import changed_settings
from tillhouse.sources.tables import read_table

EDGES_SQL = """
    WITH members AS (SELECT DISTINCT order_id, product_id FROM order_lines)
    SELECT one.product_id, other.product_id, count(*) FROM members AS one JOIN members AS other USING (order_id)
    WHERE one.product_id <> other.product_id GROUP BY ALL HAVING count(*) >= ?
"""


def assert_counts_are_close(actual, expected, num_exact_columns):
    assert [row[:num_exact_columns] for row in actual] == [
        row[:num_exact_columns] for row in expected
    ]
    for actual_row, expected_row in zip(actual, expected):
        for estimate, exact in zip(
            actual_row[num_exact_columns:],
            expected_row[num_exact_columns:],
            strict=True,
        ):
            assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_category_buyers(spark, any_dir):
    expected = connect_duckdb(any_dir).sql("""
        WITH filed AS (
            SELECT DISTINCT line_id, category_name,
                   date_trunc('month', created_at)::DATE AS month, lower(email) AS email
            FROM order_lines JOIN shop_orders USING (order_id)
            JOIN product_categories USING (product_id) JOIN categories USING (category_id)
        )
        SELECT category_name, month, count(*) AS lines, count(DISTINCT email) AS buyers,
               (SELECT count(DISTINCT email) FROM filed WHERE category_name = own.category_name AND month <= own.month)
        FROM filed AS own GROUP BY category_name, month
    """)
    assert_counts_are_close(
        collect_rows(sketches.category_buyers_approx(spark, any_dir)),
        collect_rows(expected.to_arrow_table()),
        3,
    )


def test_active_customers(spark, any_dir):
    expected = connect_duckdb(any_dir).sql("""
        SELECT day, count(*) FILTER (placed = day), count(DISTINCT email) FILTER (placed = day),
               count(DISTINCT email) FILTER (placed > day - 7), count(DISTINCT email)
        FROM (
            SELECT unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY))::DATE AS day
            FROM shop_orders
        )
        LEFT JOIN (SELECT created_at::DATE AS placed, lower(email) AS email FROM shop_orders)
            ON placed BETWEEN day - 29 AND day
        GROUP BY day
    """)
    assert_counts_are_close(
        collect_rows(sketches.active_customers_approx(spark, any_dir)),
        collect_rows(expected.to_arrow_table()),
        2,
    )


def test_quantiles_are_observed_prices_within_rank_error(spark):
    count = 30_000
    max_price = Decimal("9999999999999999.99")
    completed_orders = [
        (i, max_price - i * 7919 % count, "COMPLETE", START, "a@shop.example")
        for i in range(count)
    ]
    created_order = (
        -1,
        "-0.01",
        "CREATED",
        datetime(2025, 7, 31, 23, 59),
        "a@shop.example",
    )
    actual = collect_rows(
        sketches.estimate_order_value_quantiles(
            make_shop(spark, shop_orders=[*completed_orders, created_order])
        )
    )
    assert actual[0][:3] == (START.date(), "COMPLETE", count)
    for estimate, quantile in zip(actual[0][3:], (0.5, 0.9, 0.99), strict=True):
        rank = count - (max_price - estimate)
        assert rank % 1 == 0 and abs(int(rank) - quantile * count) <= 0.005 * count + 1
    assert actual[1] == (START.date(), "CREATED", 1, *[Decimal("-0.01")] * 3)


def test_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    counts = {"lamp": 6000, "oak": 300, "rake": 239} | {
        f"typo {i}": 1 for i in range(53_461)
    }
    terms = [f" {term.upper()}" for term in Counter(counts).elements()] + [
        None,
        "",
        "  ",
    ] * 500
    log = [
        (i * 7919 % 65_537, START, "search", None, None, None, None, (term, None))
        for i, term in enumerate(terms)
    ]
    actual = dict(
        collect_rows(
            sketches.estimate_frequent_search_terms(
                make_shop(spark, request_log=log + log[6300:6539])
            )
        )
    )
    assert actual == {
        "lamp": pytest.approx(6000, abs=60),
        "oak": pytest.approx(300, abs=60),
    }


def test_sketches_return_no_rows_for_empty_input(spark, empty_dir):
    assert collect_rows(sketches.order_value_quantiles_approx(spark, empty_dir)) == []
    assert collect_rows(sketches.frequent_search_terms_approx(spark, empty_dir)) == []


def test_centrality_matches_exact_page_rank(spark, any_dir):
    edges = connect_duckdb(any_dir).execute(EDGES_SQL, [1]).fetchall()
    index = {
        product: i for i, product in enumerate(sorted({edge[0] for edge in edges}))
    }
    weights = np.zeros((len(index), len(index)))
    for src, dst, weight in edges:
        weights[index[src], index[dst]] = weight
    strengths = weights.sum(axis=0)
    expected = np.linalg.solve(
        np.eye(len(index)) - 0.85 * weights / strengths,
        np.full(len(index), 0.15) / len(index),
    )

    baskets = gather_baskets(
        read_table(spark, any_dir, "order_lines"), max_ordinary_lines=5
    )
    actual = collect_rows(centrality.compute_page_rank(baskets))
    assert [row[:2] for row in actual] == list(zip(index, strengths))
    assert [row[2] for row in actual] == pytest.approx(expected, rel=0.001)
    assert sum(row[2] for row in actual) == pytest.approx(expected.sum(), abs=1e-9)


def test_similar_customers_approx_has_perfect_precision_and_high_recall(spark, any_dir):
    actual = set(collect_rows(lookalikes.similar_customers_approx(spark, any_dir)))
    expected = set(
        connect_duckdb(any_dir)
        .sql(equivalent_sql(lookalikes.similar_customers))
        .fetchall()
    )
    assert actual <= expected and len(actual) >= 0.95 * len(expected)
    assert all(similarity < 1 for *_, similarity in expected - actual)


def test_communities_stay_within_connected_components(spark, any_dir):
    edges = connect_duckdb(any_dir).execute(EDGES_SQL, [3]).fetchall()
    actual = collect_rows(communities.product_communities(spark, any_dir))
    strengths = Counter()
    components = {src: {src} for src, _, _ in edges}
    for src, dst, weight in edges:
        strengths[src] += weight
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    assert [row[:2] for row in actual] == sorted(strengths.items())
    for product, _, community, size in actual:
        members = [row[0] for row in actual if row[2] == community]
        assert (community, size) == (
            min(members),
            len(members),
        ) and community in components[product]


def test_communities_meet_modularity_threshold_and_are_deterministic(spark, sample_dir):
    actual = collect_rows(communities.product_communities(spark, sample_dir))
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_rows(communities.product_communities(spark, sample_dir)) == actual
        )
    membership = {row[0]: row[2] for row in actual}
    volumes = Counter()
    for _, strength, community, _ in actual:
        volumes[community] += strength
    internal_weight = sum(
        weight
        for src, dst, weight in connect_duckdb(sample_dir)
        .execute(EDGES_SQL, [3])
        .fetchall()
        if membership[src] == membership[dst]
    )
    assert (
        internal_weight / volumes.total()
        - sum((volume / volumes.total()) ** 2 for volume in volumes.values())
        >= 0.3
    )


def test_bulk_orders_of_best_sellers_do_not_merge_communities(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(8)
    # Five clusters of 60 co-purchased products, plus bulk orders that span all clusters.
    orders = [rng.sample(range(i % 5, 300, 5), 30) for i in range(500)]
    orders += [range(257)] * 3 + [range(20, 280)]
    pairs = [
        (product_id, order_id)
        for order_id, product_ids in enumerate(orders)
        for product_id in product_ids
    ]
    data_dir = write_data_dir(
        tmp_path,
        order_lines=[(line_id, *pair, 1) for line_id, pair in enumerate(pairs)],
    )

    actual = collect_rows(communities.product_communities(spark, data_dir))
    membership = {row[0]: row[2] for row in actual}
    volumes = Counter()
    internal_weight = 0
    for src, dst, weight in connect_duckdb(data_dir).execute(EDGES_SQL, [3]).fetchall():
        volumes[membership[src]] += weight
        internal_weight += weight * (membership[src] == membership[dst])
    assert (
        internal_weight / volumes.total()
        - sum((volume / volumes.total()) ** 2 for volume in volumes.values())
        >= 0.3
    )

    monkeypatch.setattr(
        communities,
        "gather_baskets",
        lambda lines_df: gather_baskets(lines_df, max_ordinary_lines=300),
    )
    assert collect_rows(communities.product_communities(spark, data_dir)) == actual


def test_each_abuse_pattern_scores_higher_than_normal_activity(spark):
    # The accounts and abuse patterns are synthetic.
    buyers = (
        [("plain", 1, True)] * 3
        + [("debtor", 2, False)] * 6
        + [(f"twin{i}", 3, True) for i in range(5)]
    )
    searchers = ["CRAWLER"] * 90 + ["plain"] * 3
    failed_payments = [("guesser", "pay", "404", None, "Invalid credentials.")] * 20
    failed_payments += [("plain", "pay", "0", None, "Missing keys.")]
    non_owner_events = [("prier", "deliver", str(i)) for i in range(8)]
    non_owner_events += [("rider", "pick_up", str(i)) for i in range(8)]
    shop = make_shop(
        spark,
        shop_orders=[
            (i, "1.00", "CREATED", START, email)
            for i, (email, _, _) in enumerate(buyers)
        ],
        escrows=[
            (i, wallet(wallet_id), wallet(0), None, paid)
            for i, (_, wallet_id, paid) in enumerate(buyers)
        ],
        request_log=[
            (i, at(minutes=i), "search", email) for i, email in enumerate(searchers)
        ]
        * 10,
        order_events=[
            (seq, START, *event)
            for seq, event in enumerate(failed_payments + non_owner_events)
        ]
        * 10,
    )
    actual = collect_rows(
        abuse.score_accounts(abuse.compute_abuse_signals(shop)),
        "score",
        "email",
        "reasons",
    )
    assert [row[1:] for row in actual[:2]] == [("rider", []), ("plain", [])]
    assert {email: reasons for _, email, reasons in actual[2:]} == {
        "crawler": ["peak_daily_searches"],
        "guesser": ["credential_failures"],
        "prier": ["foreign_orders"],
        "debtor": ["excess_unpaid_orders"],
        **{f"twin{i}": ["wallet_sharers"] for i in range(5)},
    }
    assert actual[0][0] == 0 and actual[-1][0] < 1
