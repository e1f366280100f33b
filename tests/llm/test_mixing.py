"""Test the cube method's sampling invariants and check source targets against iterative redistribution."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.texts import EDGE_CASE_ROWS, make_documents, sort_rows
from tests.support import make_df, collect_rows
from tillhouse.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    run_flight_phase,
    run_landing_phase,
    mix_sources,
    plan_mix,
)
from tillhouse.plans.skew import HOT_KEY_ROWS_SETTING
from tillhouse.session import changed_settings


def reference_source_targets(sizes, weights):
    targets, remaining, uncapped_sources = {}, sum(sizes.values()), set(sizes)
    while True:
        shares = {
            source: remaining
            * weights[source]
            / sum(map(weights.get, uncapped_sources))
            for source in uncapped_sources
        }
        capped = {
            source: 3 * sizes[source]
            for source in uncapped_sources
            if shares[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets, remaining, uncapped_sources = (
            targets | capped,
            remaining - sum(capped.values()),
            uncapped_sources - set(capped),
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    sources = (
        ["hot"] * 700
        + ["Zed"] * 90
        + ["é"] * 60
        + [None] * 120
        + ["", "rare", "rare", "null"] * 8
    )
    text_rows = [
        (doc_id, "w " * rng.randrange(200), source)
        for doc_id, source in enumerate(sources)
    ]
    return [*text_rows, (-1, None, "void")]


@pytest.mark.parametrize(
    "sizes", [[90, 40, 40, 40, 12, 7, 3, 0], [5, 5, 5, 900, 5, 5, 5, 5], [0] * 8]
)
def test_flight_phase_preserves_totals_and_inclusion_probabilities(sizes):
    sizes, probs = np.array(sizes), np.array([0.2, 0.5, 0.9, 0.3, 0.5, 0.7, 0.1, 0.4])
    outcomes = np.array(
        [
            run_flight_phase(sizes, probs, draws)
            for draws in np.random.default_rng(13).random((4_000, 8))
        ]
    )
    assert (np.abs(outcomes - outcomes.round()) > 1e-9).sum(axis=1).max() <= 2
    assert outcomes.sum(axis=1) == pytest.approx(
        probs.sum()
    ) and outcomes @ sizes == pytest.approx(probs @ sizes)
    assert outcomes.mean(axis=0) == pytest.approx(probs, abs=0.03)


def test_very_long_document_is_resolved_before_landing_phase():
    rng = np.random.default_rng(14)
    sizes = np.append(rng.lognormal(5.5, 1, 255).astype(int), 20_000)
    probs = np.full(256, 0.5)
    size_errors = [
        (run_landing_phase(sizes, run_flight_phase(sizes, probs, draws)) - probs)
        @ sizes
        for draws in rng.random((30, 256))
    ]
    assert np.abs(size_errors).max() < 100


def test_sources_meet_word_and_document_count_targets(spark, rows, everything_hot):
    documents = make_documents(spark, rows, ", source string")
    config = MixConfig(cell_documents=16)
    weights = assign_cyclic_weights(documents, (1, 2, 3))
    plan_by_doc_id = {
        row.doc_id: row for row in plan_mix(documents, weights, config).collect()
    }
    assert sort_rows(
        plan_mix(documents.repartition(5), weights, config).collect()
    ) == sort_rows(plan_by_doc_id.values())

    rows_by_source = defaultdict(list)
    for doc_id, text, source in rows:
        assert plan_by_doc_id[doc_id].size == len((text or "").split())
        rows_by_source[source].append(plan_by_doc_id[doc_id])
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    targets = reference_source_targets(
        sizes,
        dict(zip(["", "Zed", "hot", "null", "rare", "void", "é", None], [1, 2, 3] * 3)),
    )
    assert 0 < targets["rare"] == 3 * sizes["rare"] and targets["hot"] < sizes["hot"]
    for source, source_rows in rows_by_source.items():
        rate = targets[source] / max(sizes[source], 1)
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in source_rows
        )
        assert all(
            abs(row.copies - rate) < 1 and row.copies <= 3 for row in source_rows
        )
        assert (
            abs(sum(row.copies * row.size for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2
        )
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 2


def test_mixed_row_counts_match_plan(spark, rows):
    edge_cases = [
        (*row, source) for row in EDGE_CASE_ROWS for source in ("odd", None)
    ] + [(5_000, "a b c", "hot")] * 300
    documents = make_documents(spark, rows + edge_cases, ", source string")
    weights = make_df(
        spark,
        "source string, weight double",
        [("hot", 1), (None, 1), ("odd", 5), ("Zed", 0), ("gone", 9)],
    )
    planned_copies = Counter()
    for doc_id, copies in collect_rows(
        plan_mix(documents, weights), "doc_id", "copies"
    ):
        planned_copies[doc_id] += copies
    mixed = mix_sources(documents, weights).collect()
    assert (
        Counter(row.doc_id for row in mixed) == planned_copies
        and 0 < planned_copies[5_000] < 300
    )
    assert set(mixed) <= set(documents.collect()) and {row.source for row in mixed} == {
        "hot",
        "odd",
        None,
    }


def test_hot_key_is_split_across_partitions_without_changing_result(spark, rows):
    documents = make_documents(
        spark, rows + [(5_000, "a b c", "Zed")] * 1_000, ", source string"
    )
    weights = make_df(spark, "source string, weight double", [("hot", 4), ("Zed", 1)])
    baseline = collect_rows(mix_sources(documents, weights), "doc_id")
    with changed_settings(spark, {HOT_KEY_ROWS_SETTING: "100"}):
        mixed = (
            mix_sources(documents, weights)
            .select("doc_id", spark_partition_id().alias("task"))
            .toArrow()
        )
    rows_per_partition = Counter(
        partition_id for doc_id, partition_id in collect_rows(mixed) if doc_id == 5_000
    )
    assert collect_rows(mixed, "doc_id") == baseline
    assert (
        rows_per_partition.total() > 1_000
        and max(rows_per_partition.values()) < 0.6 * rows_per_partition.total()
    )


@pytest.mark.parametrize(
    ("few", "plan"),
    [
        ([], []),
        ([(1, None, None)], [(1, 0, 0, 0, 0)]),
        ([(1, "a b", "s")], [(1, 2, 2, 2, 1)]),
    ],
)
def test_plan_mix_handles_empty_and_single_row_corpora(spark, few, plan):
    documents = make_documents(spark, few, ", source string")
    assert (
        collect_rows(plan_mix(documents, assign_cyclic_weights(documents, (1, 2, 3))))
        == plan
    )
