"""Compare column functions with Python's standard parsers. The malformed inputs are synthetic."""

import csv
import fnmatch
import io
import itertools
import json
import re
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, rlike, to_json

from tests.support import make_df, collect_rows
from tillhouse.functions import json_values, money, patterns, text, times


def evaluate(spark, column_fn, inputs):
    input_df = make_df(spark, "number int, text string", list(enumerate(inputs)))
    return [
        value
        for _, value in collect_rows(
            input_df.select("number", column_fn(col("text")).alias("value"))
        )
    ]


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def test_filters_match_fnmatch_on_all_short_inputs(spark):
    def filter_to_glob(search_filter):
        tokens = re.findall(r"\\.|.", f"%{search_filter}%", re.DOTALL)
        return "".join({"%": "*", "_": "?"}.get(token, token[-1]) for token in tokens)

    def find_matching_names(search_filter):
        return F.filter(
            lit(names),
            lambda name: rlike(name, patterns.filter_to_regex(search_filter)),
        )

    names = generate_all_strings("a%\\😀\n", 3)
    filters = generate_all_strings("a%_\\😀.", 4)
    actual = evaluate(spark, find_matching_names, filters)
    assert actual == [
        fnmatch.filter(names, filter_to_glob(search_filter))
        for search_filter in filters
    ]
    for literals, matched_names in zip(
        evaluate(spark, patterns.literal_runs, filters), actual
    ):
        assert all(literal in name for literal in literals for name in matched_names)


def test_filter_with_many_wildcards_does_not_backtrack(spark):
    names = ["a" * 250, "A" * 250 + "B"]
    assert evaluate(
        spark, lambda name: patterns.matches(name, "a%" * 60 + "b"), names
    ) == [False, True]


def test_filter_to_regex_handles_very_long_filters(spark):
    filters = ["a%b_\\." * 20_000, "%" * 100_000 + "a", "_" * 100_000]
    assert evaluate(
        spark,
        lambda pattern: rlike(lit("ab"), patterns.filter_to_regex(pattern)),
        filters,
    ) == [False, True, False]


def test_parse_price(spark):
    valid = {
        "1": "1.00",
        " +.5 ": "0.50",
        "2.675": "2.68",
        "0.005": "0.01",
        "1.5E2": "150.00",
        "3.": "3.00",
    }
    valid |= {
        "9999999999999999.994": "9999999999999999.99",
        "1.004" + "9" * 60: "1.00",
        "0" * 60 + "7": "7.00",
    }
    invalid = [
        None,
        "",
        "0",
        "0.004",
        "-1",
        "nan",
        "inf",
        "1_0",
        "1,5",
        "1f",
        "0x10",
        "1\n",
        "9999999999999999.995",
    ]
    invalid += ["1e999999999", "1e-999999999", "١"]
    actual = evaluate(spark, money.parse_price, [*valid, *invalid])
    assert actual == [*map(Decimal, valid.values()), *[None] * len(invalid)]


def test_parse_integer(spark):
    cases = {
        " +07 ": 7,
        "-3": -3,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "1.0": None,
        "1\n": None,
        "": None,
    }
    assert evaluate(spark, text.parse_integer, cases) == list(cases.values())


def test_parse_json_document_requires_exactly_one_value(spark):
    valid = ['{"a": [1]}', ' {"a": "]"} \n', "[]", "7"]
    invalid = [
        None,
        "",
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{'a': 1}",
        '{}],"end":0}',
        '{"a": 1,}',
    ]
    actual = evaluate(
        spark,
        lambda body: to_json(json_values.parse_json_document(body)),
        valid + invalid,
    )
    assert [value and json.loads(value) for value in actual] == [
        *map(json.loads, valid),
        *[None] * len(invalid),
    ]


def test_as_integer_coerces_json_values(spark):
    def parse_json_integer(value):
        document = json_values.parse_json_document(format_string('{"n": %s}', value))
        return json_values.as_integer(json_values.member(document, "n"))

    cases = {
        "7": 7,
        "-2.9": -2,
        "0.0000001": 0,
        "1e3": 1000,
        "2.5e10": 25 * 10**9,
        "true": 1,
        '" +08 "': 8,
    }
    cases |= {'"\\u0031"': 1, f"{2**63 - 1}.5": 2**63 - 1}
    cases |= dict.fromkeys(
        [
            str(2**63),
            "1e19",
            "1e999",
            '"2.7"',
            '"1e3"',
            '"1\\n"',
            "[1.5]",
            '{"E": 1}',
            "false",
            "null",
        ]
    )
    assert evaluate(spark, parse_json_integer, cases) == list(cases.values())


def test_time_functions_ignore_session_time_zone_dst_gap(spark):
    timestamps_df = make_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(datetime(2025, 3, 9, 2, 30, 0, 750_000), datetime(2025, 3, 9, 4))],
    )
    result_df = timestamps_df.select(
        times.format_iso_seconds("a"), times.diff_seconds(col("a"), col("b"))
    )
    assert collect_rows(result_df) == [("2025-03-09T02:30:00Z", Decimal("5399.25"))]
