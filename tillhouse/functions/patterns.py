"""Pattern matching for search filters.

Names are matched case-insensitively against the pattern ``%filter%``: ``%`` matches any sequence of
characters, ``_`` matches one character, and a backslash escapes the next character, even the trailing ``%``.

Filters are untrusted user input, and Spark's ``LIKE`` rejects a backslash before an ordinary character
and suffers catastrophic backtracking on patterns with many ``%``. Filters are therefore translated to
regular expressions with one atomic group per ``%``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rlike,
    transform,
    when,
)

_LIKE_TO_REGEX_RULES = (
    (r"(?s)(\\[\\%_])|\\(.)", "$1$2"),  # Keep a backslash only before \, % and _
    (r"[.^$|?*+()\[\]{}]", r"\\$0"),
    (r"\G((?:\\.|[^\\_]++)*+)_", "$1."),
    (r"\G((?:\\.|[^\\%]++)*+)%++", "$1)(?>.*?"),
)


def filter_to_regex(search_filter: Column) -> Column:
    """Convert a lowercase search filter to a regular expression."""
    regex_body = concat(search_filter, lit("%"))
    for pattern, replacement in _LIKE_TO_REGEX_RULES:
        regex_body = regexp_replace(regex_body, pattern, replacement)
    return concat(lit(r"(?s)\A(?>.*?"), regex_body, lit(r"\z)"))


def is_literal_filter(search_filter: Column) -> Column:
    """Return true if the filter has no wildcards or escapes and only needs a substring match."""
    return ~search_filter.rlike(r"[%_\\]")


def literal_runs(search_filter: Column) -> Column:
    """Extract the literal substrings between a filter's wildcards. A matching name contains all of them."""
    segments = regexp_extract_all(search_filter, lit(r"(?s)(?:\\.|[^\\%_]++)++"), 0)
    return transform(
        segments, lambda segment: regexp_replace(segment, r"(?s)\\(.)", "$1")
    )


def matches(name: Column | str, search_filter: str) -> Column:
    """Return true if ``name`` matches a constant search filter, ignoring case."""
    text = lower(name)
    pattern = lower(lit(search_filter))
    return when(is_literal_filter(pattern), text.contains(pattern)).otherwise(
        rlike(text, filter_to_regex(pattern))
    )
