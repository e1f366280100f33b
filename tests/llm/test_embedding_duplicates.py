"""Test graph-based similarity search against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.texts import sort_rows, reference_component_ids
from tests.support import make_df
from tillhouse.llm import embedding_duplicates, pruned_graph
from tillhouse.llm.embedding_duplicates import (
    GraphIndexConfig,
    RecallTooLow,
    embedding_duplicate_groups,
)

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def unit(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def vectors_at_cosine(rng, points, cosine):
    """For each unit vector, return a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.normal(size=points.shape)
    return cosine * points + math.sqrt(1 - cosine**2) * unit(
        noise - np.vecdot(noise, points)[:, None] * points
    )


def collect_duplicate_groups(spark, rows, **index_options):
    embeddings = make_df(spark, SCHEMA, rows).withColumns(
        {name: lit(name) for name in ("vector", "node", "n_links")}
    )
    return (
        embedding_duplicate_groups(embeddings, 0.93, GraphIndexConfig(**index_options))
        .orderBy("vec_id")
        .collect()
    )


def test_high_recall_and_no_false_positives_across_shards_and_tiles(
    spark, everything_hot
):
    rng = np.random.default_rng(14)
    base = unit(rng.normal(size=(700, 32)))
    dense_cluster = vectors_at_cosine(rng, np.tile(base[0], (500, 1)), 0.99)
    above_threshold = vectors_at_cosine(rng, base[:150], 0.935)
    below_threshold = vectors_at_cosine(rng, base[150:300], 0.925)
    points = np.vstack(
        [base, above_threshold, below_threshold, dense_cluster, base[[5] * 40]]
    )
    labels = (np.arange(len(points)) % 50 == 7).astype(int)
    is_link = (
        (points @ points.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(points), dtype=bool)
    )
    exact_counts = is_link.sum(axis=1)
    component_ids = reference_component_ids(range(len(points)), np.argwhere(is_link))

    actual = collect_duplicate_groups(
        spark,
        list(zip(range(len(points)), (3 * points).tolist(), labels.tolist())),
        shard_vectors=200,
    )
    counts = np.array([row.n_links for row in actual])
    assert (counts <= exact_counts).all() and all(
        component_ids[row.component_id] == component_ids[row.vec_id] for row in actual
    )
    assert (
        counts.sum() >= 0.99 * exact_counts.sum()
        and counts[exact_counts == 1].mean() >= 0.9
    )
    assert actual[0].audited_recall == pytest.approx(
        (counts[exact_counts > 0] / exact_counts[exact_counts > 0]).mean(), abs=0.01
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    singletons = [(vector, 1) for vector in invalid_vectors * 2] + [
        ([1.0, 0.0], None)
    ] * 2
    singletons += [([1.0, 0.0], 2), ([1.0, 0.0, 0.0], 1)]
    duplicates = [
        (40, [1.0, 0.0], 1),
        (40, [1.0, 0.0], 1),
        (41, [1e300, 1e299], 1),
        (None, [1e-300, 0.0], 1),
    ]
    actual = collect_duplicate_groups(
        spark,
        [(vec_id, *row) for vec_id, row in enumerate(singletons)]
        + duplicates
        + [(42, [-1.0, 0.0], 1)],
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(len(singletons)), 42]]
    expected += [(vec_id, 3, 40, vec_id == 40) for vec_id, *_ in duplicates]
    assert sort_rows(row[:4] for row in actual) == sort_rows(expected)
    assert collect_duplicate_groups(spark, []) == []


def test_failed_recall_audit_retries_with_wider_search(spark):
    rng = np.random.default_rng(15)
    base = unit(rng.normal(size=(300, 32)))
    rows = [
        (vec_id, point, 0)
        for vec_id, point in enumerate(
            np.vstack([base, vectors_at_cosine(rng, base, 0.935)]).tolist()
        )
    ]
    with pytest.raises(RecallTooLow):
        collect_duplicate_groups(spark, rows, shard_vectors=100, overlap=1, attempts=1)
    assert (
        np.mean(
            [
                row.n_links
                for row in collect_duplicate_groups(
                    spark, rows, shard_vectors=100, overlap=1
                )
            ]
        )
        >= 0.95
    )


def test_recall_audit_keeps_sampling_until_rare_links_are_found(spark, monkeypatch):
    rng = np.random.default_rng(17)
    original_search = embedding_duplicates._search
    base = unit(rng.normal(size=(400, 32)))
    points = np.vstack([base, vectors_at_cosine(rng, base[:1], 0.95)])

    def search_only_if_widened(nodes, min_cosine, index):
        return original_search(nodes, min_cosine, index).where(
            lit(index.overlap > GraphIndexConfig().overlap)
        )

    monkeypatch.setattr(embedding_duplicates, "_search", search_only_if_widened)
    actual = collect_duplicate_groups(
        spark,
        [(vec_id, point, 0) for vec_id, point in enumerate(points.tolist())],
        audited_vectors=20,
    )
    assert [
        (row.vec_id, row.component_id, row.audited_recall)
        for row in actual
        if row.n_links
    ] == [
        (0, 0, 1),
        (400, 0, 1),
    ]


def test_audited_recall_is_null_without_links(spark):
    assert [
        row.audited_recall
        for row in collect_duplicate_groups(
            spark, [(1, [1.0, 0.0], 0), (2, [0.0, 1.0], 0)]
        )
    ] == [None, None]


def test_robust_prune_drops_candidates_occluded_by_a_nearer_neighbour():
    angles = np.radians([0, 10, 12, -20, 170])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    edges = pruned_graph.robust_prune(
        points, np.array([0]), np.array([[4, 3, 2, 1, 1, 0, -1]]), 4, 1.2
    )
    assert edges.tolist() == [[1, 3, 4, -1]]


def test_range_search_from_medoid_finds_neighbours_of_unseen_queries():
    rng = np.random.default_rng(16)
    points = unit(rng.normal(size=(2_000, 64))).astype(np.float32)
    graph = pruned_graph.build_graph(points, 16, 24, 1.2)
    matches = pruned_graph.range_search(
        points, graph, vectors_at_cosine(rng, points, 0.95).astype(np.float32), 24, 0.93
    )
    assert matches.sum() == matches.trace() >= 0.9 * len(points)
