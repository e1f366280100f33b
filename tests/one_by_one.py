"""A brute-force reference implementation that stores tables in dictionaries and processes requests sequentially."""

import csv
import io
import json
import re
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from tests.support import arrow_table
from tillhouse.sources import schemas

LOG_PRECEDENCE = ("request_log", "catalog_uploads", "order_requests", "order_events")
ACCEPTED = "accepted"
REFUSED = "refused"
DENIED = "denied"


class ReferenceShop:
    """An in-memory shop. ``tables`` holds each table's rows by id; ``outcomes`` maps ``(log, id)`` to its outcome."""

    def __init__(self, tables, owner_address):
        self.tables = {
            name: _index_by_id(name, tables[name]) for name in schemas.STORED_TABLES
        }
        self.last_ids = {
            name: max(rows, default=0) for name, rows in self.tables.items()
        }
        self.owner_address = owner_address
        self.outcomes = {}

    def request_log(self, request):
        if request["route"] == "delete":
            issued_at = request["token_issued_at"]
            if (
                request["email"] is None
                or issued_at is None
                or request["ts"] - issued_at >= timedelta(hours=1)
            ):
                return DENIED
            user_ids = self._named("shop_users", "email", request["email"])
            self._drop_user_rows("shop_users", user_ids)
            self._drop_user_rows("user_roles", user_ids)
            return ACCEPTED if user_ids else REFUSED
        if not request["route"].startswith("register_"):
            return None
        form = request["signup"] or {"email": None}
        is_valid = all(form.values()) and len(form["password"]) >= 8
        is_valid = is_valid and re.fullmatch(
            r"[^@\s]+@([A-Za-z0-9-]+\.)+[A-Za-z]{2,}", form["email"], re.ASCII
        )
        if not is_valid or self._named("shop_users", "email", form["email"]):
            return REFUSED
        user_id = self._add(
            "shop_users", form["email"], form["forename"], form["surname"]
        )
        self._drop_user_rows("user_roles", [user_id])
        self._add(
            "user_roles", user_id, 1 if request["route"] == "register_customer" else 3
        )
        return ACCEPTED

    def catalog_uploads(self, upload):
        if upload["csv_text"] is None:
            return REFUSED
        # Mask bare carriage returns, which Python's CSV reader would treat as record terminators.
        text = re.sub("\r(?!\n)", "\v", upload["csv_text"])
        records = [
            [field.replace("\v", "\r") for field in record]
            for record in csv.reader(io.StringIO(text))
        ]
        if not all(len(record) == 3 and _parse_price(record[2]) for record in records):
            return REFUSED
        names = {name.lower() for _, name, _ in records}
        if len(names) < len(records) or any(
            self._named("products", "product_name", name) for name in names
        ):
            return REFUSED
        for categories, name, price in records:
            product_id = self._add("products", name, _parse_price(price))
            for category in categories.split("|"):
                category_ids = self._named("categories", "category_name", category) or [
                    self._add("categories", category)
                ]
                self._add("product_categories", product_id, min(category_ids))
        return ACCEPTED

    def order_requests(self, request):
        if not self._holds_role(request["email"], 1):
            return DENIED
        try:
            body = json.loads(request["body"])
            items = [
                (_parse_integer(item["id"]), _parse_integer(item["quantity"]))
                for item in body["requests"]
            ]
            total = sum(
                self.tables["products"][product_id]["price"] * quantity
                for product_id, quantity in items
            )
        except (KeyError, TypeError, ValueError):
            return REFUSED
        in_range = all(
            product_id > 0 and 0 < quantity < 2**31 for product_id, quantity in items
        )
        if not (items and in_range and _is_wallet(body["address"])):
            return REFUSED
        order_id = self._add(
            "shop_orders", total, "CREATED", request["ts"], request["email"], None
        )
        for product_id, quantity in items:
            self._add("order_lines", product_id, order_id, quantity)
        self.last_ids["escrows"] = order_id - 1
        self._add(
            "escrows", body["address"], self.owner_address, None, False, False, False, 0
        )
        return ACCEPTED

    def order_events(self, event):
        event_type = event["event_type"]
        if event_type not in ("pay", "pick_up", "deliver"):
            return None
        if not self._holds_role(event["email"], 3 if event_type == "pick_up" else 1):
            return DENIED
        order_id = (
            None if event["order_ref"] == "0" else _parse_integer(event["order_ref"])
        )
        order = self.tables["shop_orders"].get(order_id)
        escrow = self.tables["escrows"].get(order_id)
        if not order or not escrow:
            return REFUSED
        signers = {
            (address or "").lower().removeprefix("0x")
            for address in (event["address"], escrow["customer_address"])
        }
        is_authorized = (
            len(signers) == 1
            and event["credential_error"] is None
            and event["funds_ok"] is not False
        )
        match (
            event_type,
            order["status"],
            escrow["paid"],
            escrow["picked"],
            escrow["delivered"],
        ):
            case ("pay", "CREATED", False, _, _) if is_authorized:
                escrow.update(paid=True, amount=int(order["price"]))
            case ("pick_up", "CREATED", True, False, _) if _is_wallet(event["address"]):
                escrow.update(picked=True, courier_address=event["address"])
                order.update(status="PENDING")
            case ("deliver", "PENDING", _, True, False) if is_authorized:
                escrow.update(delivered=True)
                order.update(status="COMPLETE")
            case _:
                return REFUSED
        return ACCEPTED

    def _add(self, table, *values):
        row_id = self.last_ids[table] = self.last_ids[table] + 1
        self.tables[table][row_id] = dict(
            zip(schemas.TABLES[table], (row_id, *values), strict=True)
        )
        return row_id

    def _named(self, table, column, name):
        return [
            row_id
            for row_id, row in self.tables[table].items()
            if row[column].lower() == name.lower()
        ]

    def _drop_user_rows(self, table, user_ids):
        self.tables[table] = {
            key: row
            for key, row in self.tables[table].items()
            if row["user_id"] not in user_ids
        }

    def _holds_role(self, email, role_code):
        user_ids = self._named("shop_users", "email", email)
        return any(
            row["user_id"] in user_ids and row["role_code"] == role_code
            for row in self.tables["user_roles"].values()
        )


def replay_sequentially(
    tables: dict[str, list[tuple]], as_of: datetime, owner_address: str
) -> ReferenceShop:
    """Replay requests in timestamp order up to and including ``as_of``, and return the resulting shop."""
    shop = ReferenceShop(tables, owner_address)
    timeline = [
        (request["ts"], precedence, key, log, request)
        for precedence, log in enumerate(LOG_PRECEDENCE)
        for key, request in _index_by_id(log, tables[log]).items()
        if request["ts"] <= as_of
    ]
    for _, _, key, log, request in sorted(timeline):
        if outcome := getattr(shop, log)(request):
            shop.outcomes[log, key] = outcome
    return shop


def _index_by_id(table, rows):
    return {
        row[schemas.id_column(table)]: row
        for row in arrow_table(table, rows).to_pylist()
    }


def _parse_price(text):
    if (
        not re.fullmatch(r" *[+-]?[\d.]+([eE][+-]?\d+)? *", text)
        or not 0 < float(text) < 1e16
    ):
        return None
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def _parse_integer(value):
    is_number = (
        isinstance(value, (int, float))
        or isinstance(value, str)
        and re.fullmatch(r" *[+-]?\d+ *", value)
    )
    return int(value) if is_number else None


def _is_wallet(address):
    return isinstance(address, str) and re.fullmatch("(0[xX])?[0-9a-fA-F]{40}", address)
