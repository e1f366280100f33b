"""Test a small shop scenario from catalog upload through delivery against explicit expected values.

The customer, wallets and passwords are synthetic.
"""

import json

import pytest

from tests.support import START, collect_rows, make_shop, wallet
from tillhouse.operators import access, accounts, search, settlement

CATALOG = """\
Category0,Product0,27.34
Category0,Product1,41.44
Category1|Category2,Product2,29.89
Category2,Product3,37.36
Category6,Product4,13.64
Category3,Product5,26.33
Category5,Product6,20.09
Category4,Product7,47.75
Category4,Product8,15.47
Category0,Product9,41.3
Category0|Category1|Category2,Product10,17.98
"""
BASKETS = [[(1, 2), (2, 3)], [(1, 2), (2, 8)], [(5, 22), (7, 22)], [(6, 30)]]
EMAIL = "jane@shop.example"
CUSTOMER, COURIER, OWNER, STRANGER = map(wallet, range(4))


def body(*items, **extra_fields):
    return json.dumps({"requests": list(items), **extra_fields})


def item(product_id, quantity):
    return {"id": product_id, "quantity": quantity}


def collect_messages(verdicts_df):
    return [
        message
        for _, message in collect_rows(verdicts_df, verdicts_df.columns[0], "message")
    ]


def test_deposits_are_split_80_to_20(spark):
    splits = [
        (179, 143, 35, 1),
        (385, 308, 77, 0),
        (386, 308, 77, 1),
        (742, 593, 148, 1),
        (789, 631, 157, 1),
    ]
    splits.append((2**63 - 1, 7378697629483820645, 1844674407370955161, 1))
    escrows = [
        (order_id, CUSTOMER, OWNER, COURIER, True, True, True, split[0])
        for order_id, split in enumerate(splits)
    ]
    settled_df = settlement.settle_orders(make_shop(spark, escrows=escrows).escrows)
    assert (
        collect_rows(settled_df, "amount", "owner_share", "courier_share", "remainder")
        == splits
    )


def test_account_signups_and_deletions(spark):
    malformed_emails = [" ", "john", "john@", "john@shop", "john@shop.", "john@shop.a"]
    cases = [
        (None, "Field forename is missing."),
        ((" ", None, None, None), "Field surname is missing."),
        ((" ", " ", "", None), "Field email is missing."),
        ((" ", " ", " ", ""), "Field password is missing."),
        *[
            (("John", "Doe", email, " "), "Invalid email.")
            for email in malformed_emails
        ],
        (("John", "Doe", "john@shop.example", "1234567"), "Invalid password."),
        (("John", "Doe", "OWNER@shop.example", "12345678"), "Email already exists."),
        (("John", "Doe", "john@shop.example", "12345678"), None),
        ("JOHN@shop.example", None),
        ("john@shop.example", "Unknown user."),
        (("Jon", "Doe", "John@shop.example", "12345678"), None),
    ]
    log = [
        (
            (request_id, START, "delete", payload)
            if isinstance(payload, str)
            else (request_id, START, "register_courier", None, None, None, payload)
        )
        for request_id, (payload, _) in enumerate(cases)
    ]
    shop = make_shop(
        spark,
        request_log=log,
        shop_users=[(1, "owner@shop.example", "O", "O")],
        user_roles=[(5, 1, 2)],
    )
    changes = accounts.build_account_changes(
        shop, accounts.replay_account_requests(shop, shop.request_log)
    )
    assert collect_messages(changes.verdicts) == [message for _, message in cases]
    assert collect_rows(changes.new_users) == [(3, "John@shop.example", "Jon", "Doe")]
    assert collect_rows(changes.new_roles) == [(7, 3, 3)]


def test_owner_is_authorized_only_for_owner_routes(spark):
    log = [
        (request_id, START, route, "owner@shop.example", ["owner"], START)
        for request_id, route in enumerate(access.ROUTE_ROLES)
    ]
    decisions = collect_rows(
        access.authorize_requests(make_shop(spark, request_log=log).request_log),
        "route",
        "allowed",
    )
    assert [route for route, allowed in decisions if allowed] == [
        "category_statistics",
        "product_statistics",
        "update",
    ]
