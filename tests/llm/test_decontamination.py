"""Test containment search against a brute-force pairwise comparison."""

import random

import pytest
import regex

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_random_words,
    sort_rows,
    random_words,
)
from tests.support import make_df
from tillhouse.llm.decontamination import (
    ContainmentRule,
    decontaminate,
    find_contamination,
)


def brute_force_contamination(rows, items, min_percent):
    def tokenize(text):
        return regex.findall(r"[\pL\pN\pM]+", (text or "").lower())

    def make_shingles(tokens, width):
        return set(zip(*[tokens[shift:] for shift in range(width)]))

    for doc_id, text in set(rows):
        doc_shingles = {
            width: make_shingles(tokenize(text), width) for width in range(6)
        }
        for item_id, item in set(items):
            width = min(len(tokenize(item)), 5)
            item_shingles = make_shingles(tokenize(item), width)
            n_shared = len(item_shingles & doc_shingles[width])
            if item_shingles and 100 * n_shared >= min_percent * len(item_shingles):
                yield doc_id, item_id, len(item_shingles), n_shared, n_shared / len(
                    item_shingles
                )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    items = [random_words(rng, size) for size in (3, 5, 6, 14, 20, 21, 37, 70, 300)]
    texts = []
    for item in items:
        middle = len(item) // 2
        texts += [
            [*random_words(rng, 4_000), *item, *random_words(rng, 4_000)],
            [f"“{word.upper()}”," for word in item],
            [*random_words(rng, 30), *replace_random_words(rng, item, 1)],
            [*item[:middle], *random_words(rng, 500), *item[middle:]],
            *[
                [*item[:-n_dropped], *random_words(rng, 50)]
                for n_dropped in (1, 2, 3, 8)
            ],
        ]
    texts += [[*random_words(rng, 40), *items[4]] for _ in range(40)] + [
        random_words(rng, 200) for _ in range(10)
    ]
    item_rows = [(item_id, " ".join(item)) for item_id, item in enumerate(items)]
    edge_case_items = [
        item_rows[3],
        (None, item_rows[4][1]),
        (3, "the very same"),
        (50, None),
        (51, " ?! "),
    ]
    return [
        (doc_id, " ".join(text)) for doc_id, text in enumerate(texts)
    ] + EDGE_CASE_ROWS, item_rows + edge_case_items


@pytest.mark.parametrize("min_percent", [80, 40])
def test_find_contamination_matches_brute_force(
    spark, corpus, everything_hot, min_percent
):
    rows, items = corpus
    benchmark = make_df(spark, "item_id bigint, text string", items)
    rule = ContainmentRule(min_percent=min_percent)
    expected = sort_rows(brute_force_contamination(rows, items, min_percent))
    assert (
        sort_rows(
            find_contamination(make_documents(spark, rows), benchmark, rule).collect()
        )
        == expected
    )
    assert 0.8 in {containment for *_, containment in expected}


def test_decontaminate_returns_clean_rows_unchanged(spark, corpus):
    rows, items = corpus
    documents = make_documents(spark, rows)
    clean_rows = [
        row
        for row in documents.collect()
        if not any(brute_force_contamination([row[:2]], items, 80))
    ]
    result_df = decontaminate(
        documents, make_df(spark, "item_id bigint, text string", items)
    )
    assert (result_df.columns, sort_rows(result_df.collect())) == (
        documents.columns,
        sort_rows(clean_rows),
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "a b")]), (EDGE_CASE_ROWS, []), ([(1, None)], [(1, "a b")])],
)
def test_empty_documents_or_benchmark_yield_no_matches(spark, rows, items):
    assert find_contamination(
        make_documents(spark, rows),
        make_df(spark, "item_id bigint, text string", items),
    ).isEmpty()
