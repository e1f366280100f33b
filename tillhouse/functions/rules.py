"""Conditional expressions and ordered validation rules."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

Rule = tuple[Column, Column | str]


def first_failure(*rules: Rule) -> Column:
    """Return the message of the first ``(is_invalid, message)`` rule whose condition is true, or null if all pass."""
    (is_invalid, message), *remaining_rules = rules
    first_error = when(is_invalid, message)
    for is_invalid, message in remaining_rules:
        first_error = first_error.when(is_invalid, message)
    return first_error


def translate(value: Column, mapping: Mapping) -> Column:
    """Look up ``value`` in a small constant mapping, returning null if there is no match."""
    return first_failure(*[(value == key, result) for key, result in mapping.items()])


def is_blank(text: Column) -> Column:
    """Return true for null or an empty string. Whitespace does not count as blank."""
    return text.isNull() | (text == "")


def is_true(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return coalesce(condition, lit(False))


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows that satisfy ``condition``, counting other rows as 0."""
    return F.sum(when(condition, value).otherwise(0))
