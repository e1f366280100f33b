"""Column expressions for prices, deposits and the payout split between owner and courier."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, lit, when

PRICE_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"

# Tenths of a deposit that each party receives on delivery.
OWNER_TENTHS = 8
COURIER_TENTHS = 2

DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def parse_price(text: Column) -> Column:
    """Parse a price, rounding half up to cents. Returns null unless the result is positive and fits ``PRICE_TYPE``."""
    # Check the range as a double first, because casting extreme exponents to decimal is very slow.
    is_in_range = text.rlike(DECIMAL_PATTERN) & text.try_cast("double").between(
        0.001, 1e17
    )
    price = when(is_in_range, text.try_cast(PRICE_TYPE))
    return when(price > 0, price)


def as_total(amount: Column | str) -> Column:
    """Cast an amount to the decimal type used in reports, treating null as 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def whole_units(price: Column) -> Column:
    """Truncate a price to the amount deposited in escrow. Returns null on bigint overflow."""
    return price.try_cast("bigint")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide using exact arithmetic, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def owner_share(amount: Column) -> Column:
    """Return the owner's share of a deposit, truncated to an integer."""
    return _share_in_tenths(amount, OWNER_TENTHS)


def courier_share(amount: Column) -> Column:
    """Return the courier's share of a deposit, truncated to an integer."""
    return _share_in_tenths(amount, COURIER_TENTHS)


def _share_in_tenths(amount: Column, tenths: int) -> Column:
    # Divide before multiplying to avoid overflow for any 64-bit amount.
    return integer_divide(amount, 10) * tenths + integer_divide(
        amount % 10 * tenths, 10
    )
