"""Schemas for the shop's tables. All readers use an explicit schema, and each table's first column is its id."""

from tillhouse.functions.money import PRICE_TYPE

# An order is CREATED (paid or not) until it is picked up, PENDING while in transit and COMPLETE once delivered.
CREATED = "CREATED"
PENDING = "PENDING"
COMPLETE = "COMPLETE"

CUSTOMER = "customer"
OWNER = "owner"
COURIER = "courier"
ROLE_CODES = {CUSTOMER: 1, OWNER: 2, COURIER: 3}

STORED_TABLES = {
    "products": {"product_id": "bigint", "product_name": "string", "price": PRICE_TYPE},
    "categories": {"category_id": "bigint", "category_name": "string"},
    "product_categories": {
        "link_id": "bigint",
        "product_id": "bigint",
        "category_id": "bigint",
    },
    "shop_orders": {
        "order_id": "bigint",
        "price": PRICE_TYPE,
        "status": "string",
        "created_at": "timestamp_ntz",
        "email": "string",
        "contract": "string",
    },
    "order_lines": {
        "line_id": "bigint",
        "product_id": "bigint",
        "order_id": "bigint",
        "quantity": "int",
    },
    "escrows": {
        "order_id": "bigint",
        "customer_address": "string",
        "owner_address": "string",
        "courier_address": "string",
        "paid": "boolean",
        "picked": "boolean",
        "delivered": "boolean",
        "amount": "bigint",
    },
    "shop_users": {
        "user_id": "bigint",
        "email": "string",
        "forename": "string",
        "surname": "string",
    },
    "user_roles": {"link_id": "bigint", "user_id": "bigint", "role_code": "int"},
}

# Raw requests. The id defines arrival order, and rows with the same id are duplicates.
REQUEST_TABLES = {
    "catalog_uploads": {
        "upload_id": "bigint",
        "ts": "timestamp_ntz",
        "csv_text": "string",
    },
    "order_requests": {
        "request_id": "bigint",
        "email": "string",
        "ts": "timestamp_ntz",
        "body": "string",
    },
    "order_events": {
        "seq": "bigint",
        "ts": "timestamp_ntz",
        "email": "string",
        "event_type": "string",
        "order_ref": "string",
        "address": "string",
        "credential_error": "string",
        "funds_ok": "boolean",
    },
    "request_log": {
        "request_id": "bigint",
        "ts": "timestamp_ntz",
        "route": "string",
        "email": "string",
        "token_roles": "array<string>",
        "token_issued_at": "timestamp_ntz",
        "signup": "struct<forename:string,surname:string,email:string,password:string>",
        "filters": "struct<name_filter:string,category_filter:string>",
    },
}

TABLES = {**STORED_TABLES, **REQUEST_TABLES}

CATALOG_TABLES = ("products", "categories", "product_categories")
ORDER_TABLES = ("shop_orders", "order_lines", "escrows")
ACCOUNT_TABLES = ("shop_users", "user_roles")


def ddl(table_name: str) -> str:
    """Return a table's schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in TABLES[table_name].items()
    )


def id_column(table_name: str) -> str:
    """Return the name of a table's id column."""
    return next(iter(TABLES[table_name]))
