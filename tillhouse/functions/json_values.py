"""Helpers for loosely typed JSON, parsed as variants to distinguish ``0``, ``"0"`` and ``false``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    size,
    substr,
    substring_index,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tillhouse.functions.text import parse_integer

# Keep the last value for a duplicate object key. By default, Spark rejects the whole document.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Serialized variant values that are treated as missing.
_EMPTY_VALUES = ("null", "false", '""', "[]", "{}", "0", "0.0", "-0.0")


def parse_json_document(text: Column) -> Column:
    """Parse ``text`` as a variant, returning null unless it contains exactly one JSON value."""
    # The parser ignores trailing content after the first value. Wrapping the text in an object forces it to
    # consume all input, and the sentinel is only in the expected position if the text was exactly one value.
    sentinel = xxhash64(text)
    wrapped = concat(
        lit('{"value":['), text, lit('],"end":'), sentinel.cast("string"), lit("}")
    )
    parsed = try_variant_get(
        try_parse_json(wrapped), "$", "struct<value:array<variant>,end:bigint>"
    )
    return when(
        (parsed["end"] == sentinel) & (size(parsed["value"]) == 1),
        get(parsed["value"], 0),
    )


def elements(document: Column, field_name: str) -> Column:
    """Extract an array field from a JSON object, returning null if it is absent or not an array."""
    return try_variant_get(document, f"$.{field_name}", "array<variant>")


def member(document: Column, field_name: str) -> Column:
    """Extract a field as normalized JSON text for the functions below, returning null if it is absent."""
    return to_json(try_variant_get(document, f"$.{field_name}", "variant"))


def is_missing(value: Column) -> Column:
    """Return true if the value is absent, null, false, numeric zero or empty."""
    return value.isNull() | value.isin(*_EMPTY_VALUES)


def raw_string_content(value: Column) -> Column:
    """Strip the enclosing quotes from a JSON string without unescaping it. Returns null for other types."""
    return when(value.startswith('"'), substr(value, lit(2), length(value) - 2))


def as_integer(value: Column) -> Column:
    """Cast a number (truncated), ``true`` (as 1) or an integer string to bigint. Returns null otherwise."""
    return (
        when(value.startswith('"'), parse_integer(raw_string_content(value)))
        .when(value == "true", 1)
        .when(value.contains("E"), value.try_cast("double").try_cast("bigint"))
        .otherwise(substring_index(value, ".", 1).try_cast("bigint"))
    )
