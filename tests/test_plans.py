"""Test distributed primitives against brute-force results, mostly on code paths used only for very large tables."""

import itertools
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, spark_partition_id, struct

from tests.support import make_df, collect_rows
from tillhouse.analytics.baskets import find_frequent_itemsets
from tillhouse.plans import ordering, skew
from tillhouse.plans.baskets import (
    gather_baskets,
    count_pairs,
    build_cooccurrence_graph,
)
from tillhouse.plans.claims import find_rejected_claimants
from tillhouse.plans.components import connected_components
from tillhouse.plans.edit_distance import find_similar_pairs
from tillhouse.plans.lineage import CHECKPOINT_SETTING, LoopCheckpointer, materialize
from tillhouse.plans.narrowing import build_key_filter
from tillhouse.session import changed_settings


@pytest.fixture
def lopsided(spark):
    rng = random.Random(1)
    keys = ["hot"] * 400 + [None] * 60 + [f"rare {i // 2}" for i in range(100)]
    rows = [
        (key, turn, rng.choice([None, *range(-5, 30)]))
        for turn, key in enumerate(rng.sample(keys, len(keys)))
    ]
    return make_df(spark, "key string, turn int, value int", rows)


def test_materialize_defaults_to_warehouse_dir(spark):
    (checkpoint_file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    base_dir = spark.conf.get(CHECKPOINT_SETTING, None) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )
    assert base_dir.removeprefix("file:") in checkpoint_file


def test_hot_key_detection_respects_row_threshold(spark, lopsided):
    assert not skew.find_hot_keys(lopsided, ["key"])
    with changed_settings(spark, {skew.HOT_KEY_ROWS_SETTING: "50"}):
        hot_keys = skew.find_hot_keys(lopsided, ["key"])
    assert collect_rows(hot_keys.split(lopsided)[1].select("key").distinct()) == [
        (None,),
        ("hot",),
    ]


def test_hot_keys_are_estimated_once_per_table_and_key(
    spark, tmp_path, everything_hot, lopsided
):
    def count_estimator_calls(df, key):
        with mock.patch.object(skew, "_hottest", wraps=skew._hottest) as estimator_spy:
            assert skew.find_hot_keys(df, [key]).split(df)[1].count()
        return estimator_spy.call_count

    path = str(tmp_path / "rows")
    lopsided.write.parquet(path)
    assert count_estimator_calls(spark.read.parquet(path), "key") == 1
    assert (
        count_estimator_calls(
            spark.read.parquet(path).select("turn", F.col("key").alias("renamed")),
            "renamed",
        )
        == 0
    )
    assert count_estimator_calls(spark.read.parquet(path), "value") == 1
    assert (
        count_estimator_calls(spark.read.parquet(path).where("turn < 100"), "key") == 1
    )
    lopsided.write.parquet(path, mode="append")
    assert count_estimator_calls(spark.read.parquet(path), "key") == 1


def test_hot_key_limit_scales_with_shuffle_partitions(spark):
    df = spark.range(15_000).select((F.col("id") % 3_000).alias("key"))
    with changed_settings(
        spark, {skew.HOT_KEY_ROWS_SETTING: "5", "spark.sql.shuffle.partitions": "20000"}
    ):
        assert skew.find_hot_keys(df, ["key"]).table.count() == 3_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, everything_hot, lopsided, how):
    lookup_df = make_df(
        spark,
        "key string, note int",
        [("hot", 1), ("hot", 2), ("rare 3", 3), (None, 4), ("unused", 5)],
    )
    assert collect_rows(
        skew.skew_join(lopsided, lookup_df, ["key"], how)
    ) == collect_rows(lopsided.join(lookup_df, "key", how))


def test_skew_join_spreads_hot_key_across_partitions(spark, everything_hot, lopsided):
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = skew.skew_join(lopsided, lopsided.groupBy("key").count(), ["key"])
        key_partition_counts = Counter(
            collect_rows(joined_df.select("key", spark_partition_id()))
        )
    assert max(key_partition_counts.values()) <= 200


def test_key_filter_prunes_large_table_to_small_batch_keys(spark):
    batch_df = spark.range(-1, 3)
    small_df = spark.range(10)
    large_df = spark.range(5_000_000)
    assert (
        build_key_filter(batch_df, "id")(small_df) is small_df
        and build_key_filter(large_df, "id")(large_df) is large_df
    )
    assert collect_rows(build_key_filter(batch_df, "id")(large_df)) == [
        (0,),
        (1,),
        (2,),
    ]
    sparse_keys_df = spark.range(-3, 70).select(
        (F.col("id") * F.col("id") * F.col("id")).alias("id")
    )
    assert collect_rows(build_key_filter(sparse_keys_df, "id")(large_df)) == [
        (i**3,) for i in range(70)
    ]


@pytest.mark.parametrize(
    ("keep", "present"), [(1, [False, False, True]), (2, [False, True, True])]
)
def test_loop_checkpointer_retains_only_latest_checkpoints(spark, keep, present):
    checkpointer = LoopCheckpointer(keep)
    files = [
        checkpointer.advance(spark.range(3, numPartitions=1), size=F.count("*"))[
            0
        ].inputFiles()
        for _ in range(3)
    ]
    assert [Path.from_uri(file).exists() for (file,) in files] == present


@pytest.mark.parametrize("keys", [["key"], []])
def test_preceding_aggregates_match_window_functions(everything_hot, lopsided, keys):
    base_aggs = {
        "total": (F.sum, F.col("value")),
        "previous": (F.max, struct((-F.col("turn")).alias("turn"), "value")),
    }
    derived_aggs = {"peak_total": (F.max, F.col("total"))}
    window = (
        Window.partitionBy(*keys)
        .orderBy(desc("turn"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = lopsided
    for name, (agg_func, column) in {**base_aggs, **derived_aggs}.items():
        expected_df = expected_df.withColumn(name, agg_func(column).over(window))
    assert collect_rows(
        ordering.with_preceding_aggregates(
            lopsided, keys, [desc("turn")], base_aggs, derived_aggs
        )
    ) == collect_rows(expected_df)


def test_rows_are_numbered_without_gaps(everything_hot, lopsided):
    numbered_df = ordering.number_rows(lopsided, "id", ["turn"], after=2**40)
    assert collect_rows(numbered_df, "turn", "id") == [
        (turn, 2**40 + turn + 1) for turn in range(560)
    ]


def test_exact_quantiles(everything_hot, lopsided):
    non_null_keys_df = lopsided.dropna(subset="key")
    values_by_key = defaultdict(list)
    for key, value in collect_rows(non_null_keys_df.dropna(), "key", "value"):
        values_by_key[key].append(value)
    quantiles = {"median": Fraction(1, 2), "high": Fraction(9, 10)}
    expected = [
        (
            key,
            len(values),
            *[
                values[math.ceil(quantile * len(values)) - 1]
                for quantile in quantiles.values()
            ],
        )
        for key, values in values_by_key.items()
    ]
    assert (
        collect_rows(
            ordering.exact_quantiles(non_null_keys_df, ["key"], "value", **quantiles)
        )
        == expected
    )


def test_rejected_claimants_match_sequential_allocation(spark, everything_hot):
    rng = random.Random(2)
    items_by_claimant = {
        i: {f"item {rng.randint(1, 120)}" for _ in range(rng.randint(1, 3))}
        for i in range(-50, 100)
    }
    items_by_claimant |= {200 + i: {f"chain {i}", f"chain {i + 1}"} for i in range(150)}
    allocated, rejected = set(), []
    for claimant, items in items_by_claimant.items():
        if allocated & items:
            rejected.append((claimant,))
        else:
            allocated |= items
    claims = [
        (claimant, item)
        for claimant, items in items_by_claimant.items()
        for item in items
    ]
    assert (
        collect_rows(
            find_rejected_claimants(
                make_df(spark, "claimant bigint, item string", claims)
            )
        )
        == rejected
    )


def test_connected_components_of_path_and_star_graphs(spark):
    edges = [(node, node + 1) for node in range(300)] + [
        (1000, leaf) for leaf in range(1001, 1200)
    ]
    edges += [(2000, 2001), (2001, 2000), (3000, 3000)]
    nodes_by_component = defaultdict(list)
    for node, component in collect_rows(
        connected_components(make_df(spark, "node bigint, other bigint", edges))
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(301)),
        list(range(1000, 1200)),
        [2000, 2001],
    ]


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [row]
        for col, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[col] + (source_char != target_char),
                    prev_costs[col + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize("max_comparisons", [1, 32])
def test_similar_pairs_match_brute_force(spark, max_comparisons):
    rng = random.Random(3)

    def apply_random_edits(text):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "a", "é", "😀"])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    base_texts = [
        "",
        "ab",
        "abcd",
        "aaaaaaa",
        "oak lamp 😀 x1",
        "crème brûlée torch, 雑貨 edition",
    ]
    texts = list(
        enumerate(
            sorted(
                {
                    apply_random_edits(base_text)
                    for base_text in base_texts
                    for _ in range(70)
                }
            )
        )
    )
    distances = [
        (i, j, edit_distance(left, right))
        for (i, left), (j, right) in itertools.combinations(texts, 2)
    ]
    actual_df = find_similar_pairs(
        make_df(spark, "id bigint, text string", texts), max_comparisons
    )
    assert collect_rows(actual_df) == [pair for pair in distances if pair[2] <= 2]


@pytest.fixture(scope="module")
def mixed_baskets(spark):
    """Build a mix of ordinary and wide baskets, three of which contain nearly every product."""
    rng = random.Random(4)
    contents = [rng.choices(range(25), k=rng.randint(1, 10)) for _ in range(70)]
    contents += [list(range(30)), list(range(30)), list(range(3, 32))]
    lines = [
        (order_id, product)
        for order_id, products in enumerate(contents)
        for product in products
    ]
    baskets = gather_baskets(
        make_df(spark, "order_id bigint, product_id bigint", lines),
        max_ordinary_lines=7,
    )
    return [sorted(set(products)) for products in contents], baskets


@pytest.mark.parametrize(("min_together", "partners"), [(2, 3), (3, None)])
def test_pair_counts_with_wide_baskets(
    everything_hot, mixed_baskets, min_together, partners
):
    contents, baskets = mixed_baskets
    counts = Counter(
        pair for products in contents for pair in itertools.permutations(products, 2)
    )
    ranked_pairs = sorted(
        (left, -count, right)
        for (left, right), count in counts.items()
        if count >= min_together
    )
    expected = [
        (left, right, -negated_count)
        for _, product_pairs in itertools.groupby(
            ranked_pairs, key=lambda pair: pair[0]
        )
        for left, negated_count, right in itertools.islice(product_pairs, partners)
    ]
    actual_df = count_pairs(baskets, min_together, partners)
    assert baskets.count == len(contents)
    assert collect_rows(
        actual_df, "product_id", "other_product_id", "together"
    ) == sorted(expected)


@pytest.mark.parametrize("min_together", [3, 6])
def test_class_graph_weights_match_product_cooccurrence_counts(
    mixed_baskets, min_together
):
    contents, baskets = mixed_baskets
    counts = Counter(
        pair for products in contents for pair in itertools.permutations(products, 2)
    )
    products_df, edges_df, blocks = build_cooccurrence_graph(baskets, min_together)
    node_by_product = dict(collect_rows(products_df, "product_id", "node"))
    strengths = Counter()
    weights = Counter()
    for (left, right), count in counts.items():
        if count >= min_together:
            strengths[left] += count
            weights[node_by_product[left], node_by_product[right]] += count
    assert dict(collect_rows(products_df, "product_id", "strength")) == strengths
    actual_weights = Counter(
        {(src, dst): weight for src, dst, weight in collect_rows(edges_df)}
    )
    if blocks:
        overlap_counts = {
            (left, right): count for left, right, count in blocks.overlaps.collect()
        }
        for left, right in itertools.permutations(blocks.holdings.collect(), 2):
            if count := overlap_counts.get((left["class"], right["class"])):
                actual_weights[left.node, right.node] += left.held * right.held * count
    assert dict(actual_weights) == weights


def test_full_catalog_orders_collapse_to_single_node(spark):
    lines_df = spark.range(300_000).select(
        (F.col("id") % 3).alias("order_id"), expr("id div 3").alias("product_id")
    )
    products_df, edges_df, _ = build_cooccurrence_graph(gather_baskets(lines_df), 3)
    assert collect_rows(edges_df) == [(0, 0, 3 * 100_000 * 99_999)]
    assert collect_rows(products_df.groupBy("node", "strength").count()) == [
        (0, 3 * 99_999, 100_000)
    ]


def test_frequent_itemsets_with_wide_baskets(mixed_baskets):
    contents, baskets = mixed_baskets
    counts = Counter(
        itemset
        for products in contents
        for size in (2, 3, 4)
        for itemset in itertools.combinations(products, size)
    )
    actual = {
        tuple(itemset): count
        for itemset, count in collect_rows(
            find_frequent_itemsets(baskets, 5), "product_ids", "baskets"
        )
    }
    assert actual == {itemset: count for itemset, count in counts.items() if count >= 5}
    assert {len(itemset) for itemset in actual} == {2, 3, 4}


def test_count_pairs_avoids_pair_explosion_for_very_wide_baskets(spark):
    lines_df = spark.range(200_000).select(
        (F.col("id") % 2).alias("order_id"), expr("id div 2").alias("product_id")
    )
    top_pairs_df = count_pairs(gather_baskets(lines_df), 2, partners=1)
    assert collect_rows(
        top_pairs_df.groupBy("other_product_id", "together").count()
    ) == [(0, 2, 99_999), (1, 2, 1)]
