"""Test reports on small edge-case datasets against hand-computed expected values.

All customers and wallets are synthetic.
"""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import START, at, collect_rows, wallet, write_data_dir
from tillhouse.analytics import (
    customers,
    lookalikes,
    operations,
    payments,
    quality,
    sales,
    searches,
)
from tillhouse.jobs import accounts, catalog, orders, warehouse

AL = "al@shop.example"
BO = "bo@shop.example"
CY = "cy@shop.example"
BUYER, OWNER, COURIER = map(wallet, range(3))
MAY, JUNE, JULY = (date(2025, month, 1) for month in (5, 6, 7))


@pytest.fixture
def report(spark, tmp_path):
    return lambda job, **tables: collect_rows(
        job(spark, write_data_dir(tmp_path, **tables))
    )


def order(order_id, price="1.00", status="COMPLETE", email=AL, **offset):
    return (order_id, price, status, at(**offset), email)


def lines(*items):
    """Build order line rows from ``(order_id, product_id, quantity)`` tuples."""
    return [
        (line_id, product_id, order_id, quantity)
        for line_id, (order_id, product_id, quantity) in enumerate(items)
    ]


def links(*pairs):
    """Build product-category rows from ``(product_id, category_id)`` pairs."""
    return [(link_id, *pair) for link_id, pair in enumerate(pairs)]


def make_products(*prices):
    """Build product rows with the given prices and sequential IDs starting at 1."""
    return [
        (product_id, f"P{product_id:02d}", price)
        for product_id, price in enumerate(prices, start=1)
    ]


def make_escrow(order_id, steps, amount=0, courier=COURIER):
    """Build an escrow row with the first ``steps`` stages (payment, pickup, delivery) completed."""
    return (
        order_id,
        BUYER,
        OWNER,
        courier if steps > 1 else None,
        steps > 0,
        steps > 1,
        steps > 2,
        amount,
    )


def event(seq, event_type, order_id, email=AL, **offset):
    return (
        seq,
        at(**offset),
        email,
        event_type,
        str(order_id),
        COURIER if event_type == "pick_up" else BUYER,
    )


def make_order_request(request_id, *items, email=AL, **offset):
    line_items = [
        {"id": product_id, "quantity": quantity} for product_id, quantity in items
    ]
    return (
        request_id,
        email,
        at(**offset),
        json.dumps({"requests": line_items, "address": BUYER}),
    )


def search(request_id, name, category=None, email=AL, **offset):
    return (
        request_id,
        at(**offset),
        "search",
        email,
        None,
        None,
        None,
        (name, category),
    )


def test_user_profiles(report):
    users = [(1, "Al@shop.example", "Al", " "), (2, BO, "Bo", "B")]
    roles = [(1, 1, 2), (2, 1, 3), (3, 1, 1), (4, 1, 1), (5, 2, 9), (6, 404, 1)]
    assert report(accounts.user_profiles, shop_users=users, user_roles=roles) == [
        (*users[0], ["courier", "customer", "owner"]),
        (*users[1], []),
    ]


def test_access_review(report):
    calls = [
        ("update", AL.upper(), []),
        ("search", AL, ["customer"]),
        ("pay", BO, ["customer"]),
    ]
    calls += [("status", None, None), ("delete", AL, [])]
    log = [(request_id, START, *call) for request_id, call in enumerate(calls)]
    assert report(
        accounts.access_review,
        request_log=log * 2,
        shop_users=[(1, AL)],
        user_roles=[(1, 1, 2)],
    ) == [
        (0, AL, "owner", True, True, False),
        (1, AL, "customer", True, False, True),
        (2, BO, "customer", False, False, True),
        (3, None, "customer", False, False, False),
    ]


def test_calls_after_deletion(report):
    def make_call(request_id, route, sent_minute, issued_minute):
        return (
            request_id,
            at(minutes=sent_minute),
            route,
            AL,
            ["customer"],
            at(minutes=issued_minute),
        )

    log = [
        make_call(1, "search", 5, 0),
        make_call(2, "delete", 10, 0),
        make_call(3, "status", 59, 0),
        make_call(4, "status", 61, 0),
    ]
    log += [make_call(5, "search", 20, 11), make_call(6, "update", 20, 0)]
    assert report(
        accounts.calls_after_deletion, request_log=log, shop_users=[(1, AL)]
    ) == [(3, AL, "status", at(minutes=59), START, 2, at(minutes=10))]


def test_resolve_categories(report):
    uploads = [
        (2, START, "NEW|garden,B,free"),
        (1, START, "GARDEN|New||new,A,1\nLost,two fields"),
    ]
    assert report(
        catalog.resolve_categories,
        catalog_uploads=uploads,
        categories=[(9, "garden"), (4, "Garden")],
    ) == [
        ("", None, True, "", 1, 1),
        ("garden", 4, False, "Garden", 2, 2),
        ("new", None, True, "New", 3, 2),
    ]


def test_upload_errors(report):
    uploads = [
        (1, START, "A,Hoe,1\nA,HOE,2\n\nA,Axe,0\nA,p01,3\nA,hoe,4"),
        (2, START, "A,Hoe,1"),
    ]
    assert report(
        catalog.upload_errors, catalog_uploads=uploads, products=make_products("1.00")
    ) == [
        (1, 1, "Product HOE already exists."),
        (1, 2, "Incorrect number of values on line 2."),
        (1, 3, "Incorrect price on line 3."),
        (1, 4, "Product p01 already exists."),
        (1, 5, "Product hoe already exists."),
    ]


def test_price_orders(report):
    requests = [make_order_request(1, (2.9, "3"), (True, 1), (2, 1))] * 2 + [
        make_order_request(2, (1, 1), (404, 1))
    ]
    actual = report(
        orders.price_orders,
        order_requests=requests,
        products=make_products("0.99", "2.50"),
    )
    items = [
        (0, 2, 3, 2.5, 7.5),
        (1, 1, 1, Decimal("0.99"), Decimal("0.99")),
        (2, 2, 1, 2.5, 2.5),
    ]
    assert actual == [(1, *item, Decimal("10.99"), 10) for item in items]


def test_validate_orders_with_duplicate_json_keys_and_parser_limits(report):
    body = make_order_request(0, (1, 1))[3]
    nested_fields = [f'"note": {"[" * depth}{"]" * depth}' for depth in (900, 1_100)]
    extra_fields = ['"requests": []', *nested_fields, f'"note": {"1" * 1_100}']
    requests = [
        (request_id, AL, START, f"{{{field}, {body[1:]}")
        for request_id, field in enumerate(extra_fields)
    ]
    messages = [
        row[2]
        for row in report(
            orders.validate_orders,
            order_requests=requests,
            products=make_products("1.00"),
        )
    ]
    assert messages == [
        None,
        None,
        "Field requests is missing.",
        "Field requests is missing.",
    ]


def test_courier_earnings(report):
    escrows = [
        make_escrow(1, 3, 9),
        make_escrow(2, 3, 9, COURIER.upper()),
        make_escrow(3, 2, 14, COURIER[2:]),
        make_escrow(4, 1, 99),
    ]
    escrows += [make_escrow(5, 3, 10, wallet(3)), make_escrow(6, 2, 4, wallet(4))]
    assert report(payments.courier_earnings, escrows=escrows) == [
        (COURIER[2:], 2, 2, 1, 2, 1),
        (wallet(3)[2:], 1, 2, 0, 0, 1),
        (wallet(4)[2:], 0, 0, 1, 0, 3),
    ]


def test_wallet_statement(report):
    assert report(
        payments.wallet_statement,
        escrows=[
            make_escrow(1, 3, 19),
            make_escrow(2, 2, 7),
            make_escrow(3, 3, 10, BUYER),
        ],
    ) == [
        (BUYER[2:], 36, 7, 0, 2, -34),
        (OWNER[2:], 0, 0, 23, 0, 23),
        (COURIER[2:], 0, 0, 0, 3, 3),
    ]


def test_escrow_ledger(report):
    order_rows = [
        order(1, "19.75"),
        order(2, "7.50", days=30),
        order(3, "3.00"),
        order(4, "5.00", microseconds=-1),
    ]
    escrows = [
        make_escrow(1, 3, 19),
        make_escrow(2, 2, 7),
        make_escrow(3, 0),
        make_escrow(4, 3, 5),
        make_escrow(404, 3, 50),
    ]
    assert report(payments.escrow_ledger, shop_orders=order_rows, escrows=escrows) == [
        (JUNE, 1, 5, 5, 0, 0, 4, 1, 0),
        (JULY, 2, 27.25, 26, 1.25, 7, 15, 3, 1),
    ]


def test_escrow_reconciliation(report):
    order_rows = [
        order(1, "9.99"),
        order(2),
        order(4, "9.99", "CREATED"),
        order(5, status="CREATED"),
    ]
    escrows = [
        make_escrow(1, 3, 9),
        make_escrow(3, 1, 2),
        (4, BUYER, OWNER, COURIER, False, True, False, 9),
        make_escrow(5, 0),
    ]
    assert report(
        payments.escrow_reconciliation, shop_orders=order_rows, escrows=escrows
    ) == [
        (2, "no_escrow", "COMPLETE", None, None),
        (3, "no_order", None, "CREATED", 2),
        *[
            (4, issue, "CREATED", "PENDING", 9)
            for issue in ("skipped_step", "status_mismatch", "wrong_amount")
        ],
    ]


def test_order_total_reconciliation(report):
    order_rows = [
        order(order_id, price)
        for order_id, price in enumerate(
            ["6.10", "5.90", "6.11", "5.89", "0.00", "6.00"]
        )
    ]
    line_rows = lines(
        *[(order_id, 1, 2) for order_id in (0, 1, 2, 3, 5, 404)], (5, 404, 1)
    )
    actual = report(
        quality.order_total_reconciliation,
        shop_orders=order_rows,
        order_lines=line_rows,
        products=make_products("3"),
    )
    assert actual == [
        (2, 1, 0, Decimal("6.11"), 6, Decimal("0.11")),
        (3, 1, 0, Decimal("5.89"), 6, Decimal("-0.11")),
        (4, 0, 0, 0, 0, 0),
        (5, 2, 1, 6, 6, 0),
    ]


def test_orders_without_account(report):
    order_rows = [
        order(1, email=AL.upper()),
        order(2, "2.00", email=BO),
        order(3, "3.00", "PENDING", BO.upper(), days=2),
    ]
    tables = {
        "shop_users": [(1, AL)],
        "escrows": [make_escrow(2, 3, 2), make_escrow(3, 2, 3)],
    }
    actual = report(
        customers.orders_without_account,
        shop_orders=[*order_rows, order(4, "4.00", "complete", BO)],
        **tables,
    )
    assert actual == [(BO, 3, 2, 9, 3, at(days=2))]


def test_double_submitted_orders(report):
    offset_seconds = {
        1: 0,
        2: 600,
        3: 1200.000001,
        4: 1201.9,
        5: 1201,
        7: 1202,
        8: 1202,
    }
    order_rows = [
        order(order_id, seconds=offset) for order_id, offset in offset_seconds.items()
    ] + [order(6, email=BO)]
    line_rows = lines(
        (1, 1, 2), (2, 1, 1), (2, 1, 1), (3, 1, 2), (4, 1, 2), (5, 1, 3), (6, 1, 2)
    )
    actual = report(
        quality.double_submitted_orders, shop_orders=order_rows, order_lines=line_rows
    )
    assert actual == [(2, AL, 1, 600), (4, AL, 3, 1)]


def test_price_outliers(report):
    category_links = links(
        *[(product, 1) for product in range(1, 7)],
        *[(product, 2) for product in (1, 3, 4, 6, 6)],
    )
    tables = {
        "categories": [(1, "Six"), (2, "Four")],
        "product_categories": category_links,
    }
    assert report(
        quality.price_outliers,
        products=make_products("0.99", "1", "10", "50", "100", "100.01"),
        **tables,
    ) == [
        ("Six", 1, Decimal("0.99"), 10, "low"),
        ("Six", 6, Decimal("100.01"), 10, "high"),
    ]


def test_order_status_history(report):
    events = [
        event(1, "pick_up", 1),
        event(2, "pay", 1, hours=5),
        event(3, "pay", 1),
        event(4, "pick_up", 1, hours=2),
    ]
    tables = {
        "shop_orders": [order(1, status="CREATED"), order(2)],
        "escrows": [make_escrow(1, 0)],
    }
    assert report(
        warehouse.order_status_history, order_events=events * 2, **tables
    ) == [
        (1, 0, None, "CREATED", False, START, at(hours=5), False),
        (1, 1, 2, "CREATED", True, at(hours=5), at(hours=2), False),
        (1, 2, 4, "PENDING", True, at(hours=2), None, True),
        (2, 0, None, "COMPLETE", None, START, None, True),
    ]


def test_rejection_summary(report):
    requests = [
        make_order_request(1, (1, 1)),
        make_order_request(2, (9, 1)),
        make_order_request(3, (1, 1), (9, 1), email=AL.upper()),
    ]
    tables = {
        "products": make_products("1"),
        "order_events": [event(1, "pay", 404, microseconds=-1)] * 2,
    }
    assert report(
        operations.rejection_summary,
        order_requests=[*requests, make_order_request(4, (9, 1), email=BO)],
        **tables,
    ) == [
        (date(2025, 6, 30), "pay", "Invalid order id.", 1, 1, 1.0),
        (JULY, "order", "Invalid product.", 3, 2, 0.75),
        (JULY, "order", "accepted", 1, 1, 0.25),
    ]


def test_courier_delivery_times(report):
    durations = [-5, 1, 2, 3, 4.5, 6, 7, 8, 9.25, 1000]
    events = [event(order_id, "pick_up", order_id) for order_id in range(1, 12)] + [
        event(99, "deliver", 12, seconds=5)
    ]
    events += [
        event(20 + order_id, "deliver", order_id, seconds=seconds)
        for order_id, seconds in enumerate(durations, 1)
    ]
    order_rows = [order(order_id, status="CREATED") for order_id in range(1, 12)] + [
        order(12, status="PENDING")
    ]
    escrows = [make_escrow(order_id, 1) for order_id in range(1, 12)] + [
        make_escrow(12, 2)
    ]
    actual = report(
        operations.courier_delivery_times,
        order_events=events,
        shop_orders=order_rows,
        escrows=escrows,
    )
    assert actual == [(COURIER[2:], 11, 10, 4.5, 9.25)]


def test_backlog_aging(report):
    order_rows = [
        order(age, status="CREATED", days=-age) for age in (1, 2, 7, 8, 30, 31, 90, 91)
    ]
    order_rows += [
        order(100, hours=23),
        order(101, "2.00", "PENDING"),
        order(102, "3.00", "CREATED"),
    ]
    tables = {
        "escrows": [make_escrow(102, 1), make_escrow(1, 0)],
        "order_lines": lines((2, 1, 4), (2, 2, 1), (7, 1, 2)),
    }
    assert report(operations.backlog_aging, shop_orders=order_rows, **tables) == [
        ("awaiting_payment", "0-1", 1, 1, 0, at(days=-1)),
        ("awaiting_payment", "2-7", 2, 2, 7, at(days=-7)),
        ("awaiting_payment", "31-90", 2, 2, 0, at(days=-90)),
        ("awaiting_payment", "8-30", 2, 2, 0, at(days=-30)),
        ("awaiting_payment", "91+", 1, 1, 0, at(days=-91)),
        ("awaiting_pickup", "0-1", 1, 3, 0, START),
        ("in_delivery", "0-1", 1, 2, 0, START),
    ]


def test_search_log_results(report):
    log = [
        search(1, "P_1"),
        search(2, "p_1", ""),
        search(3, None, "AR"),
        search(4, "1\\"),
        search(5, None),
    ]
    tables = {
        "categories": [(1, "Garden"), (2, "Garden"), (3, "Tools")],
        "products": make_products("1", "1", "1"),
    }
    category_links = links((1, 1), (1, 1), (1, 3), (2, 2))
    assert report(
        searches.search_log_results,
        request_log=log * 2,
        product_categories=category_links,
        **tables,
    ) == [
        ("", "", 1, 3, 3),
        ("", "ar", 1, 2, 2),
        ("1\\", "", 1, 0, 0),
        ("p_1", "", 2, 1, 2),
    ]


def test_search_to_order_attribution(report):
    log = [
        search(1, "early", minutes=-30, microseconds=-1),
        search(2, "first", minutes=-30),
        search(3, "tied"),
    ]
    log += [
        search(4, "Last", email=AL.upper()),
        search(5, "late", microseconds=1),
        search(6, "nobody", email=None),
    ]
    requests = [make_order_request(1), make_order_request(2, email=BO)]
    actual = report(
        searches.search_to_order_attribution,
        request_log=log * 2,
        order_requests=requests,
    )
    assert actual == [(1, 3, 4, "Last", None), (2, 0, None, None, None)]


def test_category_sales_rollup(report):
    assert report(
        sales.category_sales_rollup,
        products=make_products("2", "10"),
        categories=[(1, "A"), (2, "A"), (3, "B")],
        product_categories=links((1, 1), (1, 2), (1, 3)),
        shop_orders=[order(1), order(2, days=-1), order(3, status="PENDING")],
        order_lines=lines((1, 1, 3), (1, 2, 1), (2, 2, 2), (3, 1, 9), (1, 404, 9)),
    ) == [
        ("category", "A", None, 3, 6, 1),
        ("category", "B", None, 3, 6, 1),
        ("category_month", "A", JULY, 3, 6, 1),
        ("category_month", "B", JULY, 3, 6, 1),
        ("month", None, JUNE, 2, 20, 1),
        ("month", None, JULY, 4, 16, 1),
        ("total", None, None, 6, 36, 2),
    ]


def test_top_products_per_category(report):
    actual = report(
        sales.top_products_per_category,
        products=make_products(*"1" * 12),
        categories=[(1, "A"), (2, "Unsold")],
        product_categories=links(
            *[(product_id, 1) for product_id in range(1, 13)], (11, 1), (12, 2)
        ),
        shop_orders=[order(1), order(2, status="PENDING")],
        order_lines=lines(
            *[(1, product_id, 1) for product_id in range(1, 11)],
            (1, 11, 6),
            (2, 12, 50),
        ),
    )
    ties = [
        ("A", product_id + 1, product_id, f"P{product_id:02d}", 1, 1 / 16)
        for product_id in range(1, 10)
    ]
    assert actual == [("A", 1, 11, "P11", 6, 6 / 16), *ties]


def test_category_rank_movement(report):
    assert report(
        sales.category_rank_movement,
        products=make_products("1", "1"),
        categories=[(1, "B"), (2, "a")],
        product_categories=links((1, 1), (2, 2), (2, 2)),
        shop_orders=[order(1, days=-31), order(2, status="CREATED")],
        order_lines=lines((1, 1, 3), (1, 2, 2), (2, 2, 9)),
    ) == [
        ("B", MAY, 3, 2, None),
        ("B", JUNE, 0, 1, 1),
        ("B", JULY, 0, 1, 0),
        ("a", MAY, 4, 1, None),
        ("a", JUNE, 0, 2, -1),
        ("a", JULY, 0, 2, 0),
    ]


def test_daily_sales_trend(report):
    order_rows = [
        order(1, "400"),
        order(2, "20", "CREATED", hours=23),
        order(3, "7", days=7),
    ]
    actual = report(
        sales.daily_sales_trend,
        shop_orders=order_rows,
        order_lines=lines((1, 1, 2), (1, 2, 3), (404, 1, 9)),
    )
    zero_sales_days = [
        (date(2025, 7, day), 0, 0, 0, 420 / day, None, 420) for day in range(2, 8)
    ]
    assert actual == [
        (JULY, 2, 420, 5, 420, None, 420),
        *zero_sales_days,
        (date(2025, 7, 8), 1, 7, 0, 1, -413, 427),
    ]


def test_product_abc_classes(report):
    tables = {
        "shop_orders": [order(1)],
        "order_lines": lines((1, 1, 2), (1, 2, 1), (1, 3, 1), (1, 4, 1)),
    }
    assert report(
        sales.product_abc_classes,
        products=make_products("20", "40", "15", "5", "9"),
        **tables,
    ) == [
        (1, 40, 1, 40, "A"),
        (2, 40, 2, 80, "A"),
        (3, 15, 3, 95, "B"),
        (4, 5, 4, 100, "C"),
        (5, 0, 5, 100, "C"),
    ]


def test_idle_products(report):
    order_rows = [
        order(1),
        order(2, days=-89),
        order(3, status="CREATED", days=-89, microseconds=-1),
        order(4, days=-200),
    ]
    line_rows = lines((2, 1, 1), (3, 2, 1), (3, 2, 1), (4, 2, 1), (404, 3, 1))
    assert report(
        sales.idle_products,
        products=make_products("1", "1", "1"),
        shop_orders=order_rows,
        order_lines=line_rows,
    ) == [
        (2, "P02", datetime(2025, 4, 2, 23, 59, 59, 999_999), 90, 2),
        (3, "P03", None, None, 0),
    ]


def test_customer_value(report):
    order_rows = [
        order(1, "5"),
        order(2, "9", "PENDING", AL.upper(), days=-9),
        order(3, "8", email=BO, microseconds=-1),
    ]
    assert report(
        customers.customer_value,
        shop_orders=[*order_rows, order(4, "9", "CREATED", CY, days=-1)],
    ) == [
        (AL, 0, 2, 5, 4, 4, 2),
        (BO, 1, 1, 8, 1, 1, 4),
        (CY, 1, 1, 0, 1, 1, 1),
    ]


def test_cohort_retention(report):
    order_rows = [
        order(1, days=-31),
        order(2, "2", email=BO, days=-61),
        order(3, "4", "CREATED", AL.upper()),
    ]
    assert report(
        customers.cohort_retention,
        shop_orders=[*order_rows, order(4, "8"), order(5, "16", email=CY)],
    ) == [
        (MAY, 0, 2, 2, 3, 1.0),
        (MAY, 1, 2, 0, 0, 0.0),
        (MAY, 2, 2, 1, 12, 0.5),
        (JULY, 0, 1, 1, 16, 1.0),
    ]


def test_reorder_intervals(report):
    order_rows = [
        order(1),
        order(2, hours=23),
        order(3, email=AL.upper(), days=1),
        order(4, days=11),
        order(5, email=BO),
    ]
    line_rows = lines(
        *[(order_id, 1, 1) for order_id in (1, 2, 3, 4, 5, 404)], (1, 2, 1), (2, 2, 1)
    )
    actual = report(
        customers.reorder_intervals, shop_orders=order_rows, order_lines=line_rows
    )
    assert actual == [(1, 2, 1, 2, 1), (2, 1, 0, 0, None)]


def test_similar_customers(report):
    purchases = {
        AL: range(6),
        BO: range(6),
        CY: range(2, 8),
        "d": range(-3, 4),
        "e": range(4),
        "f": range(4),
    }
    order_rows = [
        order(order_id, email=email) for order_id, email in enumerate(purchases)
    ]
    line_rows = lines(
        *[
            (order_id, product_id, 1)
            for order_id, product_ids in enumerate(purchases.values())
            for product_id in product_ids
        ]
    )
    assert report(
        lookalikes.similar_customers_approx,
        shop_orders=order_rows,
        order_lines=line_rows,
    ) == [
        (AL, BO, 6, 1.0),
        (AL, CY, 4, 0.5),
        (BO, CY, 4, 0.5),
    ]
