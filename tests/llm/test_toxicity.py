"""Tests for the block-max index (against brute force) and the classifier (on held-out texts). Insults are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_random_words,
    random_words,
)
from tests.support import make_df
from tillhouse.llm import arrays
from tillhouse.llm.block_max import BlockMaxIndex, SparseVectors
from tillhouse.llm.toxicity import KnnConfig, score_toxicity

INSULTS = ["grumph", "snarlax", "blegh", "zorkface"]


def random_unit_vectors(rng, count, levels):
    matrix = rng.integers(1, levels + 1, (count, 40)) * (rng.random((count, 40)) < 0.06)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)


def to_sparse_vectors(matrix):
    return SparseVectors(
        arrays.counts_to_offsets((matrix > 0).sum(axis=1)),
        np.nonzero(matrix)[1],
        matrix[matrix > 0],
    )


@pytest.mark.parametrize(("rows", "levels"), [(3, 9), (2_000, 1), (2_000, 9)])
def test_index_returns_exact_nearest_neighbors(rows, levels, monkeypatch):
    rng, scored_counts = np.random.default_rng(3), []
    vectors = random_unit_vectors(rng, rows, levels)
    queries = random_unit_vectors(rng, 200, levels)
    vectors = vectors[np.lexsort(np.argsort(vectors, axis=1).T)]
    index = BlockMaxIndex(to_sparse_vectors(vectors), 40, block_rows=8)
    score_fn = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda *args: scored_counts.append(len(args[1])) or score_fn(*args),
    )

    actual, cosines = index.nearest(to_sparse_vectors(queries), 3)
    exact_cosines = (queries @ vectors.T).round(10)
    expected = np.argsort(-exact_cosines, axis=1, kind="stable")[:, :3]
    assert cosines == pytest.approx(
        np.take_along_axis(exact_cosines, expected, axis=1), abs=1e-9
    )
    assert (actual == expected)[cosines > 0].all()
    assert rows == 3 or sum(scored_counts) < 0.3 * 200 * rows / 8


@pytest.mark.parametrize("max_examples", [30_000, 350])
def test_classifies_held_out_texts_with_evidence(spark, max_examples):
    rng = random.Random(4)
    texts = [
        random_words(rng, rng.randint(10, 300))
        + rng.choices(INSULTS, k=3 * (doc_id % 6 == 0))
        for doc_id in range(600)
    ]
    # Forty near-duplicates of one toxic text must not make its benign words score as toxic.
    texts += [
        replace_random_words(rng, texts[0][:-3], 1) + texts[0][-3:] for _ in range(40)
    ]
    is_toxic = [any(word in INSULTS for word in text) for text in texts]
    labels = [
        (doc_id, int(toxic)) for doc_id, toxic in enumerate(is_toxic) if doc_id % 5 != 1
    ] + [(9001, 0), (1, None)]
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    rows += [(-1, rows[6][1].upper()), (-2, " ".join(texts[0][:-3])), *EDGE_CASE_ROWS]

    labels_df = make_df(spark, "doc_id bigint, toxic int", labels)
    actual = score_toxicity(
        make_documents(spark, rows), labels_df, KnnConfig(max_examples=max_examples)
    ).collect()
    by_id = {row.doc_id: row for row in actual}
    assert len(actual) == len(rows) and all(0 <= row.score <= 1 for row in actual)
    assert [by_id[doc_id].score >= 0.5 for doc_id in range(1, 600, 5)] == is_toxic[
        1:600:5
    ]
    assert (
        by_id[-1][1:] == by_id[6][1:]
        and by_id[-2].score < 0.5
        and by_id[9001][1:] == (0, [], [])
    )
    assert set(by_id[6].terms) == set(texts[6][-3:]) and len(by_id[6].evidence) == 3
    assert all(
        is_toxic[neighbor.example_id] and neighbor.example_id % 5 != 1
        for neighbor in by_id[6].evidence
    )


def test_retains_all_discriminative_terms(spark):
    # 2,100 synthetic insults in 21 groups, with eight toxic texts generated from each group.
    rng = random.Random(5)
    insult_groups = [
        [f"grumph{i:04}" for i in range(start, start + 100)]
        for start in range(0, 2_100, 100)
    ]
    toxic_texts = [rng.sample(group, 100) for group in insult_groups for _ in range(8)]
    rows = [
        (i, " ".join(text))
        for i, text in enumerate(
            toxic_texts + [random_words(rng, 20) for _ in range(1_000)]
        )
    ]
    labels_df = make_df(
        spark,
        "doc_id bigint, toxic int",
        [(i, int(i < len(toxic_texts))) for i, _ in rows],
    )
    actual = score_toxicity(make_documents(spark, rows), labels_df).collect()
    assert len({term for row in actual for term in row.terms}) == 2_100
    assert {row.doc_id for row in actual if row.score >= 0.5} == set(
        range(len(toxic_texts))
    )


@pytest.mark.parametrize(
    ("rows", "labels", "score"),
    [
        ([], [(1, 1)], None),
        (EDGE_CASE_ROWS, [], 0),
        (EDGE_CASE_ROWS, [(9005, 1)], 1),
        (EDGE_CASE_ROWS, [(9001, 0)], 0),
    ],
)
def test_score_is_constant_with_fewer_than_two_classes(spark, rows, labels, score):
    actual = score_toxicity(
        make_documents(spark, rows), make_df(spark, "doc_id bigint, toxic int", labels)
    ).collect()
    assert [row.score for row in actual] == [score] * len(rows)
