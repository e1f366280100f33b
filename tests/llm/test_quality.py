"""Test the quality classifier on held-out texts and against a single-batch fit. Low-quality texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import EDGE_CASE_ROWS, make_documents, sort_rows, random_words
from tests.support import make_df
from tillhouse.llm import quality

TEXT_CORRUPTIONS = [
    lambda words: [f"{word.upper()}!!" for word in words],
    lambda words: words[:3] * (len(words) // 3),
    lambda words: [f"{len(word) * 977} |" for word in words],
]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(10)
    texts = [random_words(rng, rng.randint(30, 400)) for _ in range(400)]
    return [
        (doc_id, " ".join(text if doc_id % 4 else TEXT_CORRUPTIONS[doc_id % 3](text)))
        for doc_id, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def labels(spark):
    label_rows = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)] + [
        (9001, 0),
        (9002, 0),
        (301, None),
        (None, 0),
    ]
    return make_df(spark, "doc_id bigint, quality int", label_rows)


def test_filter_drops_held_out_low_quality_texts_and_keeps_good_ones(
    spark, rows, labels
):
    documents = make_documents(
        spark, [*rows, (-1, rows[301][1]), (-1, rows[304][1]), *EDGE_CASE_ROWS]
    )
    filtered_df = quality.keep_good_documents(documents, labels, 0.7)
    good_texts = {text for doc_id, text in rows if doc_id % 4}
    assert filtered_df.columns == documents.columns
    assert sort_rows(
        row for row in filtered_df.collect() if row.doc_id in range(-1, 9004)
    ) == sort_rows(row for row in documents.collect() if row.text in good_texts)


def test_aggregated_normal_equations_yield_ridge_solution(
    spark, rows, labels, everything_hot
):
    model = quality.fit_quality_model(
        quality.extract_quality_features(make_documents(spark, rows + rows[:9])), labels
    )
    features = model.features(
        quality.compute_text_statistics(pa.array([text for _, text in rows[:300]]))
    )
    gradient = (
        features.T @ (features @ model.weights - (np.arange(300) % 4 > 0))
        + 0.1 * model.weights
    )
    assert np.abs(gradient).max() < 1e-8


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(11).normal(size=(50, 6))
    features = quality.FourierFeatures.draw(
        np.zeros(6), np.ones(6), quality.KernelRidge(8_192, bandwidth=2)
    )(points)
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert np.abs(features @ features.T - kernel).max() < 0.05


@pytest.mark.parametrize(
    ("few", "marks", "score"),
    [
        ([], [(1, 0)], None),
        (EDGE_CASE_ROWS, [], 1),
        (EDGE_CASE_ROWS, [(9005, 0)], 0),
        ([(1, None)], [(1, 1)], 1),
    ],
)
def test_score_is_constant_with_fewer_than_two_classes(spark, few, marks, score):
    scores_df = quality.score_quality(
        make_documents(spark, few), make_df(spark, "doc_id bigint, quality int", marks)
    )
    assert [row.score for row in scores_df.collect()] == [score] * len(few)
