"""Tests for model holdout accuracy, data leakage, and handling of edge-case or missing rows."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from tests.odd_shop import generate_edge_case_tables
from tests.support import (
    START,
    connect_duckdb,
    make_df,
    collect_rows,
    make_shop,
    write_data_dir,
)
from tillhouse.models import (
    categorizer,
    churn,
    forecast,
    recommendations,
    segments,
    unpaid_orders,
)
from tillhouse.session import changed_settings
from tillhouse.sources.store import Store

ORDERS_WITH_AGE_SQL = """(
    SELECT * REPLACE (lower(email) AS email), max(created_at::DATE) OVER () - created_at::DATE AS age FROM shop_orders
)"""
PURCHASES_SQL = f"""
    SELECT DISTINCT email, product_id FROM {ORDERS_WITH_AGE_SQL} JOIN order_lines USING (order_id) JOIN products USING (product_id)
"""


def query_rows(data_dir, query):
    return collect_rows(connect_duckdb(data_dir).sql(query).to_arrow_table())


def roc_auc(predictions_df, label_col):
    scored = predictions_df.toPandas()
    positives = scored[label_col].sum()
    negatives = (~scored[label_col]).sum()
    return (
        scored.risk.rank()[scored[label_col]].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)


def test_unpaid_risk_meets_auc_threshold(spark, sample_dir):
    assert roc_auc(unpaid_orders.unpaid_order_risk(spark, sample_dir), "unpaid") >= 0.67


def test_unpaid_risk_has_no_leakage_from_holdout_outcomes(spark, tmp_path, odd_dir):
    actual = collect_rows(unpaid_orders.unpaid_order_risk(spark, odd_dir))
    holdout_labels = dict(
        query_rows(
            odd_dir,
            f"SELECT order_id, NOT paid FROM {ORDERS_WITH_AGE_SQL} JOIN escrows USING (order_id) WHERE age < 90",
        )
    )
    assert [row[:2] for row in actual] == list(holdout_labels.items())
    assert all(0 <= risk <= 1 for _, _, risk in actual)

    tables = generate_edge_case_tables(0)
    tables["escrows"] = [
        (*row[:4], not row[4], False, False, 1) if row[0] in holdout_labels else row
        for row in tables["escrows"]
    ]
    tables["shop_orders"] = [
        (*row[:2], "PENDING", *row[3:]) if row[0] in holdout_labels else row
        for row in tables["shop_orders"]
    ]
    rescored = collect_rows(
        unpaid_orders.unpaid_order_risk(spark, write_data_dir(tmp_path, **tables))
    )
    assert rescored == [
        (order_id, not unpaid, risk) for order_id, unpaid, risk in actual
    ]


def test_churn_risk_meets_auc_threshold(spark, sample_dir):
    assert roc_auc(churn.customer_churn_risk(spark, sample_dir), "churned") >= 0.8


def test_churn_risk_has_no_leakage_from_holdout_orders(spark, tmp_path, odd_dir):
    actual = collect_rows(churn.customer_churn_risk(spark, odd_dir))
    customers_sql = f"""
        SELECT email, count(*) FILTER (age >= 90) AS past, min(age) >= 90 FROM {ORDERS_WITH_AGE_SQL} GROUP BY email HAVING past > 0
    """
    assert [row[:3] for row in actual] == query_rows(odd_dir, customers_sql)

    tables = generate_edge_case_tables(0)
    holdout_start = datetime(2025, 4, 2)
    tables["shop_orders"] = [
        (*row[:4], "new@shop.example") if row[3] >= holdout_start else row
        for row in tables["shop_orders"]
    ]
    rescored = collect_rows(
        churn.customer_churn_risk(spark, write_data_dir(tmp_path, **tables))
    )
    assert rescored == [
        (email, past_orders, True, risk) for email, past_orders, _, risk in actual
    ]


def test_unpaid_risk_defaults_to_half_without_training_data(spark, tmp_path):
    tables = {
        "shop_orders": [(1, "5.00", "CREATED", START, "a@shop.example")],
        "escrows": [(1, "a", "b", None, False)],
    }
    assert collect_rows(
        unpaid_orders.unpaid_order_risk(spark, write_data_dir(tmp_path, **tables))
    ) == [(1, True, 0.5)]


def test_segments_have_low_inertia_and_are_deterministic(spark, sample_dir):
    actual = collect_rows(segments.customer_segments(spark, sample_dir))
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert collect_rows(segments.customer_segments(spark, sample_dir)) == actual
    expected_rfm = query_rows(
        sample_dir,
        f"SELECT email, min(age), count(*), sum(price) FROM {ORDERS_WITH_AGE_SQL} GROUP BY email",
    )
    assert [row[:4] for row in actual] == expected_rfm
    log_rfm = np.log1p(pd.DataFrame([row[1:4] for row in actual], dtype=float))
    features = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    labels = np.array([row[4] for row in actual])
    assert set(labels) == set(range(5))
    assert (
        (features - features.groupby(labels).transform("mean")) ** 2
    ).to_numpy().sum() <= 0.35 * features.size


@pytest.mark.parametrize("customers", [0, 1, 7])
def test_identical_customers_share_a_segment(spark, customers):
    shop = make_shop(
        spark,
        shop_orders=[
            (i, "-1.00", "", START, f"{i}@shop.example") for i in range(customers)
        ],
    )
    assert (
        collect_rows(segments.segment_customers(shop), "segment") == [(0,)] * customers
    )


def test_recommendations_exclude_past_purchases_and_are_complete_and_ranked(
    spark, any_dir, sample_dir
):
    actual = (
        recommendations.product_recommendations(spark, any_dir)
        .toPandas()
        .sort_values(["email", "rank"])
    )
    train, holdout = (
        connect_duckdb(any_dir).sql(f"{PURCHASES_SQL} WHERE {predicate}").df()
        for predicate in ("age >= 60", "age < 60")
    )
    popular = (
        train.groupby("product_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    recs_by_email = dict(list(actual.groupby("email")))
    baseline = []
    assert set(recs_by_email) <= set(train.email)
    for email, purchased in train.groupby("email").product_id:
        candidates, customer_recs = popular[
            ~popular.isin(purchased)
        ], recs_by_email.get(email, actual[:0])
        assert list(customer_recs["rank"]) == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert (
            customer_recs.product_id.is_unique
            and customer_recs.product_id.isin(candidates).all()
        )
        assert (
            customer_recs.score.is_monotonic_decreasing
            and np.isfinite(customer_recs.score).all()
        )
        baseline += [(email, product_id) for product_id in candidates[:10]]
    if any_dir == sample_dir:
        assert len(actual.merge(holdout)) >= 1.2 * len(
            pd.DataFrame(baseline, columns=holdout.columns).merge(holdout)
        )


def test_suggestions_match_most_labels_and_saved_rules_classify_new_products(
    spark, tmp_path, sample_dir
):
    actual = categorizer.category_suggestions(spark, sample_dir, tmp_path).toPandas()
    assert actual.agrees.dropna().mean() >= 0.6
    assert actual.confidence.between(0, 1).all() and actual.suggested.notna().all()
    assert (actual.agrees.isna() == (actual.label_count == 0)).all()
    new_products_df = make_df(
        spark,
        "product_id bigint, product_name string",
        [(1, "Unheard-of LEASH"), (2, "")],
    )
    suggestions = collect_rows(
        categorizer.suggest_categories(
            Store(spark, tmp_path).table(categorizer.RULES_TABLE), new_products_df
        )
    )
    assert suggestions[0][1] == "Dogs" and suggestions[1][2] < suggestions[0][2]


def test_suggestions_have_no_leakage_from_own_labels(spark, tmp_path):
    tables = {
        "products": [(i, f"word{i} word{i}", "1.00") for i in range(40)],
        "categories": [(i, f"only {i}") for i in range(40)],
    }
    unique_labels_dir = write_data_dir(
        tmp_path / "all", **tables, product_categories=[(i,) * 3 for i in range(40)]
    )
    assert set(
        collect_rows(
            categorizer.category_suggestions(spark, unique_labels_dir),
            "label_count",
            "agrees",
        )
    ) == {(1, False)}
    single_label_dir = write_data_dir(
        tmp_path / "one",
        **tables,
        product_categories=[(0, 0, 0), (1, 0, 0), (2, 1, 404)],
    )
    actual = collect_rows(
        categorizer.category_suggestions(spark, single_label_dir),
        "product_id",
        "label_count",
        "suggested",
        "agrees",
    )
    assert actual == [
        (0, 1, None, False),
        *[(i, 0, "only 0", None) for i in range(1, 40)],
    ]


def test_forecast_covers_the_last_four_weeks(spark, any_dir, sample_dir):
    forecast_rows = collect_rows(forecast.category_demand_forecast(spark, any_dir))
    baseline_sql = f"""
        WITH units AS (
            SELECT category_name, age, sum(quantity) AS units FROM {ORDERS_WITH_AGE_SQL} JOIN order_lines USING (order_id)
            JOIN (SELECT DISTINCT product_id, category_name FROM product_categories JOIN categories USING (category_id))
                USING (product_id)
            GROUP BY ALL
        )
        SELECT names.category_name, (SELECT max(created_at)::DATE FROM shop_orders) - back::INT AS day,
               coalesce(actual.units, 0)::BIGINT AS actual, coalesce(last_week.units, 0)::BIGINT AS repeated
        FROM (SELECT DISTINCT category_name, unnest(range(28)) AS back FROM categories) AS names
        LEFT JOIN units AS actual ON (actual.category_name, actual.age) = (names.category_name, back)
        LEFT JOIN units AS last_week ON (last_week.category_name, last_week.age) = (names.category_name, 28 + back % 7)
        WHERE day IS NOT NULL
    """
    baseline_rows = query_rows(any_dir, baseline_sql)
    assert [row[:3] for row in forecast_rows] == [row[:3] for row in baseline_rows]
    assert all(0 <= row[3] < np.inf for row in forecast_rows)
    if any_dir == sample_dir:
        assert sum(abs(row[2] - row[3]) for row in forecast_rows) < sum(
            abs(row[2] - row[3]) for row in baseline_rows
        )


def test_forecast_captures_weekly_seasonality_and_ignores_holdout_days(spark):
    days = pd.date_range(end=START, periods=28 + 21).to_pydatetime()
    quantities = [
        (6 if day.weekday() == 6 else 2) if i < 21 else 1000
        for i, day in enumerate(days)
    ]
    shop = make_shop(
        spark,
        categories=[(1, "Garden"), (2, "Unused")],
        product_categories=[(1, 1, 1), (2, 1, 1)],
        shop_orders=[
            (i, "1.00", "CREATED", day, "a@shop.example") for i, day in enumerate(days)
        ],
        order_lines=[(i, 1, i, quantity) for i, quantity in enumerate(quantities)],
    )
    for name, day, _, units in collect_rows(forecast.backtest_demand(shop)):
        assert units == pytest.approx(
            0 if name == "Unused" else 6 if day.weekday() == 6 else 2
        )


def test_forecast_captures_yearly_seasonality_and_growth(spark):
    days = pd.date_range("2024-01-01", "2025-06-30").to_pydatetime()
    seasonal_sales = [
        (1, day, (3000 if day.month == 5 else 1000) * (day.year - 2023)) for day in days
    ]
    new_product_sales = [(2, day, 500) for day in days if day >= datetime(2024, 6, 1)]
    sales = list(enumerate(seasonal_sales + new_product_sales))
    shop = make_shop(
        spark,
        categories=[(1, "Cycling"), (2, "New In")],
        product_categories=[(1, 1, 1), (2, 2, 2)],
        shop_orders=[
            (i, "1.00", "CREATED", day, "a@shop.example") for i, (_, day, _) in sales
        ],
        order_lines=[
            (i, product_id, i, quantity) for i, (product_id, _, quantity) in sales
        ],
    )
    actual, predicted = zip(
        *collect_rows(forecast.backtest_demand(shop), "actual_units", "forecast_units")
    )
    assert predicted == pytest.approx(actual, rel=0.06)


def test_forecast_trains_on_all_prior_history(spark):
    days = pd.date_range("2021-01-01", "2025-06-30").to_pydatetime()
    sales_with_old_sunday_peaks = [
        (day, 500 if day.year < 2023 and day.weekday() == 6 else 100) for day in days
    ]
    shop = make_shop(
        spark,
        categories=[(1, "Garden")],
        product_categories=[(1, 1, 1)],
        shop_orders=[
            (i, "1.00", "CREATED", day, "a@shop.example") for i, day in enumerate(days)
        ],
        order_lines=[
            (i, 1, i, units) for i, (_, units) in enumerate(sales_with_old_sunday_peaks)
        ],
    )
    units_by_weekday = {
        day.weekday(): units
        for _, day, _, units in collect_rows(forecast.backtest_demand(shop))
    }
    assert units_by_weekday[6] > 2 * units_by_weekday[0]
