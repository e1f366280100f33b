"""Order requests: JSON bodies of the form ``{"requests": [{"id": ..., "quantity": ...}], "address": ...}``."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    format_string,
    inline,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillhouse.functions.json_values import (
    ALLOW_DUPLICATE_KEYS_CONF,
    as_integer,
    elements,
    is_missing,
    member,
    parse_json_document,
    raw_string_content,
)
from tillhouse.functions.money import TOTAL_TYPE
from tillhouse.functions.rules import first_failure, is_true
from tillhouse.functions.text import is_wallet
from tillhouse.plans.lineage import materialize
from tillhouse.plans.narrowing import build_key_filter
from tillhouse.plans.ordering import max_id_subquery, with_preceding_aggregates
from tillhouse.plans.skew import skew_join
from tillhouse.session import changed_settings
from tillhouse.sources.schemas import CREATED
from tillhouse.sources.shop import Shop

# Validation error messages. Item-level messages end in ITEM_SUFFIX; item numbers are zero-based.
MISSING_ITEMS = "Field requests is missing."
MISSING_PRODUCT_ID = "Product id is missing"
MISSING_QUANTITY = "Product quantity is missing"
INVALID_PRODUCT_ID = "Invalid product id"
INVALID_QUANTITY = "Invalid product quantity"
UNKNOWN_PRODUCT = "Invalid product"
ITEM_SUFFIX = " for request number %d."
MISSING_ADDRESS = "Field address is missing."
INVALID_ADDRESS = "Invalid address."

# The zero address, used as a placeholder in a new shop that has not set an owner wallet.
UNSET_OWNER = "0x" + "0" * 40

_REQUEST_COLUMNS = ("email", "address", "address_fault")


@dataclass(frozen=True)
class PlacedOrders:
    """Accepted requests as orders with nested lines, plus the rows to insert into the three order tables."""

    placed: DataFrame
    shop_orders: DataFrame
    order_lines: DataFrame
    escrows: DataFrame


def validate_orders(
    shop: Shop, requests: DataFrame, is_available: Column | None = None
) -> DataFrame:
    """Deduplicate, validate and price requests, returning ``(request_id, email, ts, address, accepted, message)``.

    Accepted requests also get ``price``, ``item_count`` and ``items``, an array of ``(item_no, product_id,
    quantity, unit_price)``. Spark prunes any columns the caller does not use. ``is_available`` is an
    optional extra predicate on the product columns and the request's ``ts``.
    """
    with changed_settings(requests.sparkSession, ALLOW_DUPLICATE_KEYS_CONF):
        items = materialize(_explode_items(requests.dropDuplicates(["request_id"])))
    catalog = shop.products.drop("product_name").transform(
        build_key_filter(items, "product_id")
    )
    catalog = catalog.withColumnRenamed("price", "unit_price")
    items = skew_join(
        items, catalog, ["product_id"], "left", deal_by=["request_id", "item_no"]
    )
    is_valid_product = col("unit_price").isNotNull() & (
        lit(True) if is_available is None else is_available
    )
    item_error = coalesce("item_fault", when(~is_valid_product, UNKNOWN_PRODUCT))
    item_message = concat(item_error, format_string(ITEM_SUFFIX, "item_no"))
    failure = when(
        item_error.isNotNull(), struct("item_no", item_message.alias("message"))
    )
    aggregated = items.groupBy("request_id", "ts").agg(
        *[F.max(name).alias(name) for name in _REQUEST_COLUMNS],
        F.min(failure).alias("failure"),
        count("item_no").cast("int").alias("item_count"),
        F.sum(col("unit_price") * col("quantity")).cast(TOTAL_TYPE).alias("price"),
        sort_array(
            collect_list(struct("item_no", "product_id", "quantity", "unit_price"))
        ).alias("items"),
    )
    message = coalesce(
        when(col("item_count") == 0, MISSING_ITEMS), "failure.message", "address_fault"
    )
    return aggregated.select(
        "request_id",
        "email",
        "ts",
        "address",
        message.isNull().alias("accepted"),
        message.alias("message"),
        *[
            when(message.isNull(), col(name)).alias(name)
            for name in ("price", "item_count", "items")
        ],
    )


def refused_requests(validated: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the original rows of rejected requests, deduplicated and with their error ``message``."""
    messages = validated.where(~col("accepted")).select("request_id", "message")
    return requests.dropDuplicates(["request_id"]).join(messages, "request_id")


def price_orders(validated: DataFrame) -> DataFrame:
    """Return one row per item of each accepted request, with the line amount, order total and amount due."""
    total = col("price")
    return validated.select("request_id", "price", inline("items")).select(
        "request_id",
        "item_no",
        "product_id",
        "quantity",
        "unit_price",
        (col("unit_price") * col("quantity")).cast(TOTAL_TYPE).alias("line_amount"),
        total.alias("order_total"),
        (total - total % 1).cast("decimal(38,0)").alias("amount_due"),
    )


def place_orders(
    shop: Shop, validated: DataFrame, owner_address: str | None = None
) -> PlacedOrders:
    """Convert each accepted request into a CREATED order, one line per item and an unpaid escrow.

    IDs continue from the maximum stored IDs, in request and item order. The escrow owner defaults to that of
    the latest stored escrow, then to ``UNSET_OWNER``. The new orders' ``price`` has enough precision for any total.
    """
    accepted = validated.where("accepted")
    offset_aggs = {
        "orders_before": (F.sum, lit(1)),
        "lines_before": (F.sum, col("item_count")),
    }
    offsets = with_preceding_aggregates(
        accepted.select("request_id", "item_count"), [], ["request_id"], offset_aggs
    )
    numbered = accepted.join(offsets, "request_id").withColumn(
        "first_line_id",
        max_id_subquery(shop.order_lines, "line_id") + zeroifnull("lines_before") + 1,
    )

    def build_order_line(item: Column) -> Column:
        line_id = col("first_line_id") + item["item_no"]
        return struct(
            line_id.alias("line_id"),
            *[item[name].alias(name) for name in ("product_id", "quantity")],
        )

    placed = materialize(
        numbered.select(
            (
                max_id_subquery(shop.shop_orders, "order_id")
                + zeroifnull("orders_before")
                + 1
            ).alias("order_id"),
            "request_id",
            "email",
            col("ts").alias("created_at"),
            lit(CREATED).alias("status"),
            "price",
            col("address").alias("customer_address"),
            transform("items", build_order_line).alias("lines"),
        )
    )
    contract = lit(None).cast("string").alias("contract")
    orders = placed.select(
        "order_id", "price", "status", "created_at", "email", contract
    )
    lines = placed.select("order_id", inline("lines")).select(
        "line_id", "product_id", "order_id", "quantity"
    )
    return PlacedOrders(
        placed, orders, lines, _build_unpaid_escrows(shop, placed, owner_address)
    )


def _build_unpaid_escrows(
    shop: Shop, placed: DataFrame, owner_address: str | None
) -> DataFrame:
    latest_owner = (
        shop.escrows.orderBy(desc("order_id")).limit(1).select("owner_address").scalar()
    )
    owner = (
        lit(owner_address)
        if owner_address
        else coalesce(latest_owner, lit(UNSET_OWNER))
    )
    return placed.select(
        "order_id",
        "customer_address",
        owner.alias("owner_address"),
        lit(None).cast("string").alias("courier_address"),
        *[lit(False).alias(flag) for flag in ("paid", "picked", "delivered")],
        lit(0).cast("bigint").alias("amount"),
    )


def _explode_items(requests: DataFrame) -> DataFrame:
    """Explode requests into one row per item, flagging errors that need no catalog lookup.

    A request without items yields one row with a null ``item_no``. Request-level columns are populated
    on the first row only, to avoid shuffling them once per item.
    """
    document = col("document")
    item = col("item")
    address = col("address")
    address_error = first_failure(
        (is_missing(col("raw_address")), MISSING_ADDRESS),
        (address.isNull(), INVALID_ADDRESS),
    )
    items = (
        requests.withColumn("document", parse_json_document(col("body")))
        .withColumns(
            {
                "listed": elements(document, "requests"),
                "raw_address": member(document, "address"),
            }
        )
        .withColumn("address", raw_string_content(col("raw_address")))
        .withColumn("address", when(is_wallet(address), address))
        .withColumn("address_fault", address_error)
        .select("*", posexplode_outer("listed").alias("item_no", "item"))
        .withColumns(
            {"raw_id": member(item, "id"), "raw_quantity": member(item, "quantity")}
        )
        .withColumn("product_id", as_integer(col("raw_id")))
        .withColumn("quantity", as_integer(col("raw_quantity")).try_cast("int"))
    )
    item_error = first_failure(
        (is_missing(col("raw_id")), MISSING_PRODUCT_ID),
        (is_missing(col("raw_quantity")), MISSING_QUANTITY),
        (~is_true(col("product_id") > 0), INVALID_PRODUCT_ID),
        (~is_true(col("quantity") > 0), INVALID_QUANTITY),
    )
    is_first = zeroifnull("item_no") == 0
    return items.select(
        "request_id",
        "ts",
        "item_no",
        "product_id",
        "quantity",
        item_error.alias("item_fault"),
        *[when(is_first, col(name)).alias(name) for name in _REQUEST_COLUMNS],
    )
