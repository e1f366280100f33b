"""Test PII detection against reference regexes and disclosure against hand-computed scores. All PII is fake."""

import math
import random
import re

import pyarrow as pa
import pytest

from tests.llm.texts import EDGE_CASE_ROWS, make_documents, sort_rows, random_words
from tests.support import collect_rows
from tillhouse.llm.identifiers import DETECTORS, make_name_detector
from tillhouse.llm.sanitisation import (
    SanitisationPolicy,
    find_disclosing_terms,
    find_personal_data,
    sanitise,
)
from tillhouse.llm.words import hash_words

FRAGMENTS = [
    "ada",
    "@",
    "x.example",
    "_",
    ".",
    "-",
    " ",
    "+1",
    " (555) ",
    "010-9999",
    "255",
    "256",
    "10.0.",
    "0.1",
]
FRAGMENTS += [
    "0007",
    "4111 1111 1111 1111",
    "4111-1111-1111-1112",
    "😀",
    "٣",
    "\n",
    "bo@x.example",
]


def reference_spans(text):
    def reversed_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)][::-1]

    def is_valid_card_number(match):
        doubled = [
            2 * digit - 9 * (digit > 4) for digit in reversed_digits(match)[1::2]
        ]
        return (
            12 <= len(reversed_digits(match)) <= 19
            and sum(reversed_digits(match)[::2] + doubled) % 10 == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(reversed_digits(match)) <= 15,
        ),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_identifier_spans_match_reference(spark):
    rng = random.Random(6)
    rows = [(doc_id, "".join(rng.choices(FRAGMENTS, k=12))) for doc_id in range(1_500)]
    non_pii_rows = [
        *EDGE_CASE_ROWS,
        (2_000, "a" * 300_000 + " @"),
        (2_001, "7" * 300_000 + ".1.1.1 " + "7" * 300_000),
    ]
    findings = find_personal_data(make_documents(spark, rows + non_pii_rows)).collect()
    expected = [(doc_id, reference_spans(text)) for doc_id, text in rows] + [
        (doc_id, []) for doc_id, _ in non_pii_rows
    ]
    identifiers = [
        (row.doc_id, [span[:3] for span in row.spans if span.kind != "term"])
        for row in findings
    ]
    assert sort_rows(identifiers) == sort_rows(expected)
    assert {span[0] for _, spans in expected for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


@pytest.fixture(scope="module")
def gossip(spark):
    """Build 200 documents, 20 with an email address. "Qzarina" occurs only with it, "Bakerloo" also once without it."""
    rng = random.Random(7)
    rows = [
        (doc_id, f"😀 Qzarina of Bakerloo, ADA@x.example wrote note{doc_id}")
        for doc_id in range(20)
    ]
    rows += [(20, "We met at bakerloo."), *[(21, "Lonely 10.0.0.1")] * 3]
    rows += [
        (doc_id, " ".join(["of wrote notes ada x example", *random_words(rng, 20)]))
        for doc_id in range(24, 189)
    ]
    return make_documents(spark, rows + EDGE_CASE_ROWS)


def test_disclosure_is_mutual_information_over_information_content(gossip):
    terms = ["qzarina", "qz*", "bakerloo"]
    qzarina_hash, prefix_hash, bakerloo_hash = (
        hash_words(pa.array(terms)).view("int64").tolist()
    )
    expected = {
        qzarina_hash: 1,
        prefix_hash: 1,
        bakerloo_hash: math.log((20 / 21) / (20 / 200)) / math.log(200 / 20),
    }
    assert dict(collect_rows(find_disclosing_terms(gossip))) == pytest.approx(expected)


def test_disclosing_terms_are_generalised_if_safe_and_otherwise_redacted(
    gossip, everything_hot
):
    sanitised_texts = {
        doc_id: f"😀 [TERM] of ba*, [EMAIL] wrote note{doc_id}" for doc_id in range(20)
    }
    sanitised_texts |= {20: "We met at ba*.", 21: "Lonely [IP]"}
    expected = [
        (row.doc_id, sanitised_texts.get(row.doc_id, row.text), *row[2:])
        for row in gossip.collect()
    ]
    assert sort_rows(sanitise(gossip).collect()) == sort_rows(expected)


def test_policy_supports_custom_name_detector_and_taxonomy(gossip):
    policy = SanitisationPolicy(
        [*DETECTORS, make_name_detector("name", ["We Met"])],
        taxonomy={"qzarina": "wrote"},
    )
    texts = dict(collect_rows(sanitise(gossip, policy), "doc_id", "text"))
    assert (texts[0], texts[20]) == (
        "😀 wrote of ba*, [EMAIL] wrote note0",
        "[NAME] at ba*.",
    )


def test_disclosure_is_independent_of_distance_to_identifier(spark):
    # The nicknames and email address are fake.
    filler = "and so on " * 20
    near = f"Qzarina {filler} Jubjub ada@x.example"
    far = f"Qzarina Jubjub {filler} ada@x.example"
    rows = [
        (doc_id, f"{text} note{doc_id}")
        for doc_id, text in enumerate([near, near, far, far])
    ]
    rows += [(doc_id, f"{filler} ada x example notes") for doc_id in range(4, 200)]
    documents = make_documents(spark, rows)
    hashes = (
        hash_words(pa.array(["qzarina", "qz*", "jubjub", "ju*"])).view("int64").tolist()
    )
    assert dict(collect_rows(find_disclosing_terms(documents))) == pytest.approx(
        dict.fromkeys(hashes, 1)
    )
    assert (
        dict(collect_rows(sanitise(documents), "doc_id", "text"))[3]
        == f"[TERM] [TERM] {filler} [EMAIL] note3"
    )


def test_batched_counting_does_not_change_disclosure_scores(gossip, monkeypatch):
    baseline = collect_rows(find_disclosing_terms(gossip))
    monkeypatch.setattr("tillhouse.llm.sanitisation._FIRST_PORTION", 30)
    assert collect_rows(find_disclosing_terms(gossip)) == baseline


def test_empty_input_returns_no_rows(spark):
    assert sanitise(make_documents(spark, [])).collect() == []
