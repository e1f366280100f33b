"""Generators for a small shop dataset dominated by edge cases and conflicting requests.

All data is synthetic, including the people, wallets, passwords and malformed CSV and JSON.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import wallet

# Start of the one-hour daylight saving time gap in New York.
LOG_START = datetime(2025, 3, 9, 2)

EMAILS = [
    f"{name}@shop.example"
    for name in (
        "ana",
        "ANA",
        "bo",
        "cy",
        "Cy",
        "dee",
        "émile",
        "ÉMILE",
        "flo",
        "gus",
        "hal",
    )
]
PASSWORD = "made-up-secret"
EDGE_CASE_EMAILS = [
    "",
    " ana@shop.example",
    "no-at-sign",
    "a@b.c",
    "ana@shop.example\n",
    "a b@shop.example",
]
CATEGORY_NAMES = ["", " ", "Garden", "garden", " Garden", "Garden", "Kitchen", "Été"]
CATEGORY_NAMES += ["100% wool", "a_b", "雑貨", "😀", "～"]
WORDS = ["oak", "OAK", "ork", "lamp", "Lamp", "crème", "mixer"]
WORDS += ["100%", "a\\b", 'say "hi"', "it's", "x,y", "😀", "(.*)", " "]
FILTERS = [
    None,
    "",
    "lamp",
    "OAK",
    "o_k",
    "%",
    "_",
    "__%_",
    "oak%lamp",
    "100\\%",
    "100\\",
    "a\\\\b",
    "\\o\\ak",
]
FILTERS += [
    "😀",
    "_ 😀",
    "(.*)",
    ".",
    "e",
    "rd",
    "GARDEN",
    "a\\_b",
    "crème mixer",
    " ",
    "%" * 40 + "z",
    "\n",
]
PRICES = ["1.5", "20", ".99", "3.", " 7.005 ", "+2e1", "1E-2", "0.005"]
BAD_PRICES = [
    "",
    "x",
    "0",
    "-1",
    "0.004",
    "nan",
    "inf",
    "1e16",
    "1_0",
    "1e-999999999",
    "1,5",
    "2d",
]
BAD_NUMBERS = [None, False, 0, 0.0, "", [], {}, "0", -1, 0.5]
BAD_NUMBERS += ["x", " ", "2.7", "1e1", [1], {"n": 1}, 2**31, 2**63, 1e30, "1\n"]
BAD_BODIES = [
    None,
    "",
    "{",
    "[]",
    "7",
    "null",
    '{"requests":[]}',
    '{"requests":{"id":1}}',
    '{"requests":"[1]"}',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all twelve tables, keyed by table name."""
    rng = random.Random(seed)
    products = _generate_products(rng)
    product_ids = [row[0] for row in products]
    orders = _generate_orders(rng)
    escrows = _generate_escrows(rng, orders)
    return {
        "products": products,
        "categories": [(i * 3, name) for i, name in enumerate(CATEGORY_NAMES)],
        "product_categories": [
            (
                link_id,
                rng.choice([*product_ids[3:], 999]),
                rng.choice([0, 6, 6, 9, 12, 15, 18, 18, 21, 24, 27, 33, 500]),
            )
            for link_id in range(-3, 90)
        ],
        "shop_orders": orders,
        "order_lines": _generate_order_lines(rng, orders, product_ids),
        "escrows": escrows,
        "shop_users": [
            (10 * i, email, " ", "Ünal") for i, email in enumerate([*EMAILS[:7], ""])
        ],
        "user_roles": [
            (
                link_id,
                rng.choice([0, 10, 20, 30, 40, 50, 71, 72]),
                rng.choice([1, 1, 2, 3, 3, 9]),
            )
            for link_id in range(22)
        ],
        "catalog_uploads": [
            (i * 7, _random_timestamp(rng, i * 4), _random_upload(rng, products))
            for i in range(-2, 60)
        ],
        "order_requests": _with_duplicates(
            rng,
            [
                (
                    i * 5,
                    _random_email(rng),
                    _random_timestamp(rng, i * 2),
                    _random_request_body(rng, product_ids),
                )
                for i in range(120)
            ],
        ),
        "order_events": _with_duplicates(
            rng, [_random_event(rng, i, escrows) for i in range(-5, 600)]
        ),
        "request_log": _with_duplicates(
            rng, [_random_logged_request(rng, i) for i in range(400)]
        ),
    }


def _random_email(rng: random.Random) -> str:
    return rng.choice(EMAILS if rng.random() < 0.9 else EDGE_CASE_EMAILS)


def _random_timestamp(rng: random.Random, step: int) -> datetime:
    """Return a coarse-grained timestamp so that ties and boundary values are common. Some arrive a day late."""
    jitter = timedelta(
        minutes=rng.choice([0, 0, 5, 30, 60, -1440]),
        microseconds=rng.choice([0, 0, 0, 1]),
    )
    return LOG_START + timedelta(hours=step // 20 * 6) + jitter


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Return a copy of ``rows`` with random duplicates, each inserted somewhere after its original."""
    rows = list(rows)
    for _ in range(len(rows) // 8):
        index = rng.randrange(len(rows))
        rows.insert(rng.randint(index + 1, len(rows)), rows[index])
    return rows


def _generate_products(rng: random.Random) -> list[tuple]:
    prices = [
        "0.00",
        "0.09",
        "0.99",
        "1.00",
        "9.99",
        "10.00",
        "10.01",
        "12.50",
        "100.01",
        "1234567.89",
    ]
    ids = [-4, 0, *range(1, 37), 2**40]
    return [
        (
            product_id,
            " ".join(rng.choices(WORDS, k=rng.randint(0, 3))),
            rng.choice(prices),
        )
        for product_id in ids
    ]


def _generate_orders(rng: random.Random) -> list[tuple]:
    base_times = [
        datetime(2024, 2, 29),
        datetime(2024, 11, 3, 1),
        LOG_START,
        datetime(2025, 4, 1),
        datetime(2025, 5, 31, 23, 50),
    ]
    base_times += [
        datetime(2025, 6, 30) - timedelta(days=age)
        for age in (0, 1, 2, 7, 8, 31, 89, 91)
    ]
    return [
        (
            order_id,
            rng.choice(
                ["0.99", "4.10", "179.00", "386.20", "-7.50", "999999999999.99"]
            ),
            rng.choice(
                ["CREATED"] * 5 + ["PENDING"] * 2 + ["COMPLETE"] * 5 + ["complete", ""]
            ),
            rng.choice(base_times)
            + timedelta(seconds=rng.choice([0, 0, 0.5, 600, 600.5])),
            _random_email(rng),
            rng.choice([None, "", f" {wallet(7)} "]),
        )
        for order_id in range(-1, 130)
    ]


def _generate_order_lines(
    rng: random.Random, orders: list[tuple], product_ids: list[int]
) -> list[tuple]:
    lines = []
    for order_id in [row[0] for row in orders] + [131, 9_999]:
        common_items = rng.choice([[(1, 2)], [(1, 1), (1, 1)]]) + [
            (product, 1) for product in (2, 3, 4, 5)
        ]
        random_items = [
            (rng.choice([*product_ids, 999]), rng.choice([1, 1, 2, 0, -3, 2**31 - 1]))
            for _ in range(4)
        ]
        lines += [
            (product, order_id, quantity)
            for product, quantity in rng.choice(
                [common_items, random_items[: rng.randint(0, 4)]]
            )
        ]
    rng.shuffle(lines)
    return [(2**33 + 2 * i, *line) for i, line in enumerate(lines)]


def _random_address_variant(rng: random.Random, address: str) -> str:
    return rng.choice([address, address.upper(), address.lower().removeprefix("0x")])


def _generate_escrows(rng: random.Random, orders: list[tuple]) -> list[tuple]:
    escrows = []
    for order_id, _, status, *_ in [
        *orders,
        (131, None, "PENDING"),
        (8_888, None, "COMPLETE"),
    ]:
        completed_steps = {"CREATED": rng.choice([0, 0, 1]), "PENDING": 2}.get(
            status, 3
        )
        flags = [
            step < completed_steps if rng.random() < 0.9 else step >= completed_steps
            for step in range(3)
        ]
        courier_address = rng.choice(
            [None, _random_address_variant(rng, wallet(rng.randint(1, 4)))]
        )
        amount = rng.choice([0, 4, 179, 385, -7, 2**55 + 3])
        if rng.random() < 0.93:
            escrows.append(
                (
                    order_id,
                    _random_address_variant(rng, wallet(rng.randint(10, 700))),
                    wallet(9),
                    courier_address,
                    *flags,
                    amount,
                )
            )
    return escrows


def _random_upload(rng: random.Random, products: list[tuple]) -> str | None:
    def format_csv_field(text: str) -> str:
        needs_quotes = (
            any(char in text for char in ",\n")
            or text.startswith('"')
            or rng.random() < 0.2
        )
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def random_record() -> str:
        categories = "|".join(
            rng.choices(
                [*CATEGORY_NAMES, "New", "NEW", f"new {rng.randint(1, 9)}"],
                k=rng.randint(1, 3),
            )
        )
        new_name = rng.choice(
            ["item {}", "ITEM {}", "item {}", 'two\nlines, "{}"', "lone\r{}"]
        ).format(rng.randint(1, 40))
        name = rng.choice(products)[1].upper() if rng.random() < 0.04 else new_name
        price = rng.choice(BAD_PRICES if rng.random() < 0.08 else PRICES)
        record = ",".join(map(format_csv_field, (categories, name, price)))
        return (
            rng.choice(["", "a,b", record + ",", 'a,"open,1', 'a,"b"c"d,1'])
            if rng.random() < 0.08
            else record
        )

    line_ending = rng.choice(["\n", "\r\n"])
    text = line_ending.join(
        random_record() for _ in range(rng.randint(1, 4))
    ) + rng.choice([line_ending, ""])
    return (
        rng.choice([None, "", "\n", 'a,unclosed,"1']) if rng.random() < 0.12 else text
    )


def _random_request_body(rng: random.Random, product_ids: list[int]) -> str | None:
    def fuzz_number(value: int) -> object:
        variants = [value, value, str(value), f" +{value} ", value + 0.75, True]
        return rng.choice(BAD_NUMBERS if rng.random() < 0.1 else variants)

    def random_item() -> object:
        product_id = rng.choice([*product_ids, 999, *range(2**40 + 1, 2**40 + 30, 5)])
        item = {
            "id": fuzz_number(product_id),
            "quantity": fuzz_number(rng.choice([1, 3, 2**31 - 1])),
        }
        return (
            rng.choice([None, 5, "gift wrap", {}, {"ID": 1, "quantity": 1}])
            if rng.random() < 0.04
            else item
        )

    invalid_addresses = [
        None,
        "",
        0,
        10**39,
        [],
        [wallet(1)],
        "0x12",
        wallet(1) + "\n",
        True,
    ]
    address = (
        rng.choice(invalid_addresses)
        if rng.random() < 0.15
        else _random_address_variant(rng, wallet(5))
    )
    text = json.dumps(
        {
            "requests": [random_item() for _ in range(rng.randint(1, 3))],
            "address": address,
            "note": "é\\",
        }
    )
    malformed_bodies = [
        *BAD_BODIES,
        text[:-1],
        text + "x",
        f"[{text}]",
        f"{text},{text}",
    ]
    return rng.choice(malformed_bodies) if rng.random() < 0.15 else text


def _random_event(rng: random.Random, index: int, escrows: list[tuple]) -> tuple:
    order_id, customer_address, *_ = rng.choice(
        [*escrows[:40], *[(new_id, wallet(5)) for new_id in (130, 131, 135, 150)]]
    )
    edge_case_refs = [
        None,
        "",
        "0",
        "00",
        "x",
        f"{order_id}.0",
        f"{order_id}\n",
        "9" * 30,
        "7777",
        "8888",
    ]
    valid_refs = [str(order_id), str(order_id), f" {order_id} ", f"{order_id:+04d}"]
    failure_rate = 0.9 if index < 40 else 0.1
    return (
        index * 3,
        _random_timestamp(rng, index // 2),
        _random_email(rng) if rng.random() < 0.5 else EMAILS[0],
        rng.choice(["pay", "pick_up", "deliver"] * 6 + ["refund", "PAY"]),
        rng.choice(edge_case_refs if rng.random() < 0.1 else valid_refs),
        (
            rng.choice([None, "", "0x12", wallet(3), f" {wallet(3)}"])
            if rng.random() < 0.15
            else _random_address_variant(rng, customer_address)
        ),
        (
            rng.choice(["Missing keys.", "Invalid credentials.", ""])
            if rng.random() < failure_rate
            else None
        ),
        rng.choice([True, True, True, None, False]),
    )


def _random_logged_request(rng: random.Random, index: int) -> tuple:
    def maybe_blank(text: str) -> str | None:
        return rng.choice([None, "", " "]) if rng.random() < 0.06 else text

    routes = ["search"] * 8 + ["register_customer"] * 3
    routes += ["register_courier", "delete", "delete", "update", "pay", "Search"]
    sent_at = _random_timestamp(rng, index // 2)
    password = rng.choice([PASSWORD] * 6 + ["1234567", "😀😀😀😀", "😀" * 8])
    signup = (
        maybe_blank("Ann"),
        maybe_blank("Öz"),
        maybe_blank(_random_email(rng)),
        maybe_blank(password),
    )
    return (
        index * 2,
        sent_at,
        rng.choice([*routes, "orders_to_deliver"]),
        None if rng.random() < 0.1 else _random_email(rng),
        rng.choice(
            [
                None,
                [],
                ["customer"],
                ["customer"],
                ["owner", "courier"],
                [None, "Customer"],
            ]
        ),
        rng.choice(
            [
                None,
                *[
                    sent_at - timedelta(minutes=minutes)
                    for minutes in (-5, 1, 20, 59, 60)
                ],
            ]
        ),
        None if rng.random() < 0.05 else signup,
        (
            None
            if rng.random() < 0.05
            else (rng.choice(FILTERS), rng.choice([None, "", *FILTERS]))
        ),
    )
