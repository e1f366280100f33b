"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_random_words,
    sort_rows,
    random_words,
    reference_component_ids,
)
from tillhouse.llm.near_duplicates import (
    SimilarityRule,
    drop_near_duplicates,
    min_max_signatures,
    near_duplicate_groups,
)


def brute_force_duplicate_groups(rows, width):
    def make_shingles(text):
        tokens = (text or "").encode().lower().split()
        return {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, 1))
            if tokens
        }

    shingle_sets = [make_shingles(text) for _, text in rows]
    edges = [
        (i, j)
        for i, j in itertools.combinations(range(len(rows)), 2)
        if shingle_sets[i]
        and 100 * len(shingle_sets[i] & shingle_sets[j])
        >= 80 * len(shingle_sets[i] | shingle_sets[j])
    ]
    doc_ids = [doc_id for doc_id, _ in rows]
    component_ids = reference_component_ids(doc_ids, edges)
    return [
        (doc_id, len(shingles), component_id, doc_id == component_id)
        for doc_id, shingles, component_id in zip(doc_ids, shingle_sets, component_ids)
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    base = random_words(rng, 150)
    boilerplate = random_words(rng, 80)
    edit_chain = [random_words(rng, 150)]
    short_text = random_words(rng, 11)
    for _ in range(40):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 3))
    texts = (
        [replace_random_words(rng, base, rng.randint(0, 12)) for _ in range(150)]
        + edit_chain
        + [short_text, short_text[:9], short_text[3:]]
    )
    texts += [[*boilerplate, *random_words(rng, rng.randint(5, 30))] for _ in range(50)]
    texts += (
        [base] * 60
        + [random_words(rng, 5_000)] * 2
        + [["Word"], ["wORD "], ["É"], ["é"]]
    )
    return [
        *zip(rng.sample(range(1_000), len(texts)), map(" ".join, texts)),
        *EDGE_CASE_ROWS,
    ]


@pytest.mark.parametrize("rule", [SimilarityRule(2, tile_sets=7), SimilarityRule(5)])
def test_groups_match_brute_force(spark, rows, everything_hot, rule):
    actual = near_duplicate_groups(make_documents(spark, rows), rule).collect()
    assert sort_rows(actual) == sort_rows(
        brute_force_duplicate_groups(rows, rule.shingle_words)
    )


def test_keeps_one_row_per_group(spark, rows):
    documents = make_documents(spark, [*rows, (9005, "twice the very SAME row")])
    deduped_df = drop_near_duplicates(documents)
    expected = {
        row
        for row, (*_, is_representative) in zip(
            rows, brute_force_duplicate_groups(rows, 5)
        )
        if is_representative
    }
    assert deduped_df.columns == documents.columns
    assert sort_rows(row[:1] for row in deduped_df.collect()) == sort_rows(
        row[:1] for row in expected
    )


def test_identical_rows_are_deduplicated_before_text_shuffle(
    spark, everything_hot, capsys
):
    deduped_df = drop_near_duplicates(make_documents(spark, [(1, "a b c")] * 50))
    deduped_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.index("LeftSemi")
        < plan.index("Exchange hashpartitioning(row_key")
        < plan.index("partial_first")
    )
    assert [row.text for row in deduped_df.collect()] == ["a b c"]


@pytest.mark.parametrize("few", [[], [(1, None), (2, None)], [(2, "a b"), (1, "c d")]])
def test_handles_input_without_near_duplicates(spark, few):
    assert sort_rows(
        near_duplicate_groups(make_documents(spark, few)).collect()
    ) == sort_rows(brute_force_duplicate_groups(few, 5))


def test_min_max_signatures_are_unbiased_with_lower_variance_than_minhash():
    n_trials, n_hashes = 4_000, 16
    unions = np.random.default_rng(9).integers(
        2**64, size=(n_trials, 6), dtype=np.uint64
    )
    left_signatures, right_signatures = (
        min_max_signatures(
            np.arange(n_trials + 1) * 5, shingle_sets.ravel(), n_hashes // 2
        )
        for shingle_sets in (unions[:, :5], unions[:, 1:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    similarity = 4 / 6
    assert estimates.mean() == pytest.approx(similarity, abs=0.01)
    assert estimates.var() < 0.9 * similarity * (1 - similarity) / n_hashes
