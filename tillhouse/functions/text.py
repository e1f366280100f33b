"""Validation and normalization of emails, wallet addresses and numeric strings."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, substr, when

# Accepted formats, anchored with \z because $ would also match before a trailing newline.
EMAIL_PATTERN = r"\A[^@\s]++@(?:[A-Za-z0-9-]++\.)++[A-Za-z]{2,}\z"
WALLET_PATTERN = r"\A(?:0[xX])?[0-9a-fA-F]{40}\z"
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"


def is_email(text: Column) -> Column:
    """Return true for a well-formed email whose top-level domain has at least two letters."""
    return text.rlike(EMAIL_PATTERN)


def is_wallet(text: Column) -> Column:
    """Return true for exactly 40 hex digits with an optional ``0x`` or ``0X`` prefix."""
    return text.rlike(WALLET_PATTERN)


def normalize_wallet(address: Column | str) -> Column:
    """Normalize a wallet address for comparison by lowercasing it and removing the ``0x`` prefix."""
    lowercased = lower(address)
    return when(lowercased.startswith("0x"), substr(lowercased, lit(3))).otherwise(
        lowercased
    )


def parse_integer(text: Column) -> Column:
    """Parse a bigint, allowing a sign and surrounding spaces. Returns null on invalid input or overflow."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
