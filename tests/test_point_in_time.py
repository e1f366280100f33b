"""Test point-in-time replay of the four interleaved logs. All users, wallets and passwords are synthetic."""

import json
from datetime import timedelta

import pytest

from tests.odd_shop import LOG_START, generate_edge_case_tables
from tests.one_by_one import replay_sequentially
from tests.support import START, at, collect_rows, wallet, write_data_dir
from tillhouse.jobs.close import shop_point_in_time_replay
from tillhouse.sources.store import Store

OLD = "old@shop.example"
NEW = "new@shop.example"
RIDER = "rider@shop.example"
DENIED = "Access denied."


def make_signup_request(request_id, minute, role, email):
    return (
        request_id,
        at(minutes=minute),
        f"register_{role}",
        None,
        None,
        None,
        ("A", "B", email, "made-up-secret"),
    )


def order(request_id, minute, email, product_id):
    body = json.dumps(
        {"requests": [{"id": product_id, "quantity": 2}], "address": wallet(1)}
    )
    return (request_id, email, at(minutes=minute), body)


def event(seq, minute, email, event_type, order_id):
    return (seq, at(minutes=minute), email, event_type, str(order_id), wallet(1))


# (request, expected message) pairs. IDs are deliberately out of timestamp order.
LOGS = {
    "request_log": [
        (make_signup_request(2, 10, "customer", NEW), None),
        (make_signup_request(1, 11, "courier", NEW), "Email already exists."),
        (make_signup_request(3, 50, "courier", RIDER), None),
        ((4, at(minutes=61), "delete", OLD, ["customer"], START), DENIED),
        ((5, at(minutes=70), "delete", OLD, ["customer"], at(minutes=65)), None),
    ],
    "catalog_uploads": [
        ((1, at(minutes=21), "Garden,HOE,1"), "Product HOE already exists."),
        ((2, at(minutes=20), "Garden,Hoe,2.75"), None),
    ],
    "order_requests": [
        (order(1, 5, NEW, 1), DENIED),
        (order(2, 15, NEW, 2), "Invalid product for request number 0."),
        (order(3, 65, OLD.upper(), 1), None),
        (order(4, 20, NEW, 2), None),
        (order(5, 70, OLD, 1), DENIED),
        (order(6, 55, RIDER, 1), DENIED),
    ],
    "order_events": [
        (event(1, 19, NEW, "pay", 1), "Invalid order id."),
        (event(2, 45, RIDER, "pick_up", 1), DENIED),
        (event(3, 50, RIDER, "pick_up", 1), None),
        (event(4, 20, NEW, "pay", 1), None),
        (event(5, 51, NEW, "pick_up", 1), DENIED),
        (event(6, 80, NEW, "deliver", 1), None),
    ],
}


@pytest.fixture
def data_dir(tmp_path):
    logs = {name: [row for row, _ in cases] for name, cases in LOGS.items()}
    logs_with_duplicates = {
        name: rows if name == "catalog_uploads" else rows * 2
        for name, rows in logs.items()
    }
    seed_tables = {
        "products": [(1, "Rake", "9.00")],
        "shop_users": [(1, OLD, "O", "O")],
        "user_roles": [(1, 1, 1)],
    }
    return write_data_dir(tmp_path / "data", **seed_tables, **logs_with_duplicates)


def test_requests_are_evaluated_against_point_in_time_state(spark, tmp_path, data_dir):
    summary = collect_rows(
        shop_point_in_time_replay(
            spark, data_dir, tmp_path / "store", owner_address=wallet(2)
        )
    )
    store = Store(spark, tmp_path / "store")
    expected = sorted(
        (name, row[0], message)
        for name, cases in LOGS.items()
        for row, message in cases
    )
    assert (
        collect_rows(store.table("replay_verdicts"), "log", "id", "message") == expected
    )
    assert collect_rows(store.table("shop_users"), "user_id", "email") == [
        (2, NEW),
        (3, RIDER),
    ]
    assert collect_rows(store.table("shop_orders"), "order_id", "status") == [
        (1, "COMPLETE"),
        (2, "CREATED"),
    ]
    assert {
        ("order_lines", "rows", 2),
        ("order_requests", "denied", 3),
        ("order_events", "refused", 1),
    } < set(summary)


def test_replay_as_of_earlier_timestamp(spark, tmp_path, data_dir):
    shop_point_in_time_replay(
        spark, data_dir, tmp_path / "store", at(minutes=20), wallet(2)
    )
    store = Store(spark, tmp_path / "store")
    assert collect_rows(store.table("shop_users"), "email") == [(NEW,), (OLD,)]
    assert collect_rows(store.table("products"), "product_id", "product_name") == [
        (1, "Rake"),
        (2, "Hoe"),
    ]
    assert collect_rows(store.table("escrows")) == [
        (1, wallet(1), wallet(2), None, True, False, False, 5)
    ]


def test_edge_case_requests_match_sequential_replay(spark, tmp_path, odd_dir):
    as_of = LOG_START + timedelta(hours=60)
    shop_point_in_time_replay(spark, odd_dir, tmp_path, as_of, wallet(2))
    store = Store(spark, tmp_path)
    expected = replay_sequentially(generate_edge_case_tables(0), as_of, wallet(2))
    verdicts = collect_rows(store.table("replay_verdicts"), "log", "id", "message")
    outcomes = {None: "accepted", DENIED: "denied"}
    assert {
        (log, key): outcomes.get(message, "refused") for log, key, message in verdicts
    } == expected.outcomes
    assert (
        len({(log, outcome) for (log, _), outcome in expected.outcomes.items()}) == 11
    )
    for name, rows in expected.tables.items():
        assert collect_rows(store.table(name)) == sorted(
            tuple(row.values()) for row in rows.values()
        ), name
