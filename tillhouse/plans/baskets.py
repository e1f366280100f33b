"""Exact product co-occurrence counts for orders of any size.

Pairs are enumerated only for narrow baskets, which bounds the work per order line by a constant. Products
that appear in exactly the same wide baskets form an equivalence class, and overlaps are counted between
classes, only for the class pairs that can affect the result.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    isnull,
    least,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.fingerprints import set_fingerprint
from tillhouse.plans.blocks import Blocks
from tillhouse.plans.lineage import materialize, materialize_with_metrics
from tillhouse.plans.ordering import top_k
from tillhouse.plans.sizing import spread
from tillhouse.plans.skew import find_hot_keys, skew_join

# A basket is wide if its order has more lines than this.
MAX_NARROW_BASKET_LINES = 256

PAIR_COLUMNS = ["product_id", "other_product_id"]
_CLASS_PAIR_COLUMNS = ["class", "other_class"]


@dataclass(frozen=True)
class Baskets:
    """The distinct products in each of ``count`` orders.

    ``parts`` has columns ``(order_id, products, wide)``, with ``products`` sorted. A narrow basket is one row;
    a wide basket is split across rows to keep each array small.
    """

    parts: DataFrame
    count: int
    any_wide: bool

    @property
    def ordinary(self) -> DataFrame:
        """``(order_id, products)`` for the narrow baskets."""
        return self.parts.where(~col("wide")).drop("wide")

    @property
    def members(self) -> DataFrame:
        """``(order_id, wide, product_id)`` for every product in every basket."""
        return self.parts.select(
            "order_id", "wide", explode("products").alias("product_id")
        )


def gather_baskets(
    lines: DataFrame, max_ordinary_lines: int = MAX_NARROW_BASKET_LINES
) -> Baskets:
    """Group order lines into baskets."""
    part_counts = lines.groupBy("order_id").agg(
        ceil(F.count("*") / max_ordinary_lines).alias("part_count")
    )
    wide_orders, wide_metrics = materialize_with_metrics(
        part_counts.where(col("part_count") > 1), count=F.count("*")
    )
    part = pmod(xxhash64("product_id"), "part_count")
    parts = (
        skew_join(lines, wide_orders, ["order_id"], "left")
        .groupBy("order_id", part.alias("part"))
        .agg(sort_array(collect_set("product_id")).alias("products"))
        .select("order_id", "products", col("part").isNotNull().alias("wide"))
    )
    parts, narrow_metrics = materialize_with_metrics(
        parts, count=count_if(~col("wide"))
    )
    return Baskets(
        parts,
        narrow_metrics["count"] + wide_metrics["count"],
        wide_metrics["count"] > 0,
    )


def generate_product_pairs(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return ``passthrough_columns`` and ``PAIR_COLUMNS`` for each pair in the small, sorted ``products`` array."""
    exploded = spread(df.where(size("products") > 1)).select(
        "*", posexplode("products").alias("place", PAIR_COLUMNS[0])
    )
    subsequent_products = F.slice("products", col("place") + 2, size("products"))
    return exploded.select(
        *passthrough_columns,
        PAIR_COLUMNS[0],
        explode(subsequent_products).alias(PAIR_COLUMNS[1])
    )


def count_pairs(
    baskets: Baskets, min_together: int, partners: int | None = None
) -> DataFrame:
    """Return ``(product_id, other_product_id, together)`` for pairs in at least ``min_together`` baskets.

    Pairs appear in both directions. If ``partners`` is set, keep only that many of each product's most
    frequent pairs, with ties broken by ID, and add a ``rank`` column.
    """
    if baskets.any_wide:
        pairs = _expand_class_counts(
            _count_with_classes(baskets, min_together), partners
        )
    else:
        pairs = _symmetrize_pairs(
            _count_narrow_basket_pairs(baskets).where(col("together") >= min_together),
            PAIR_COLUMNS,
        )
    return (
        pairs
        if partners is None
        else top_k(
            pairs, PAIR_COLUMNS[:1], [desc("together"), PAIR_COLUMNS[1]], partners
        )
    )


def build_cooccurrence_graph(
    baskets: Baskets, min_together: int
) -> tuple[DataFrame, DataFrame, Blocks | None]:
    """Build the graph of ``count_pairs`` without enumerating pairs that occur only in wide baskets.

    Returns ``(product_id, node, strength)`` for each product with an edge, the edges ``(node, other, weight)`` in both
    directions, and any blocks, whose weights add to those of the edges. Each product is a node, except that members
    of a class with no narrow-basket edge are merged into one node, since they all have the same edges. That node
    takes its smallest product ID, and its internal edges become a self-loop.
    """
    if not baskets.any_wide:
        edges = materialize(
            count_pairs(baskets, min_together).toDF("node", "other", "weight")
        )
        edges_by_node = edges.groupBy(col("node").alias("product_id"), "node")
        return edges_by_node.agg(F.sum("weight").alias("strength")), edges, None

    counts = _count_with_classes(baskets, min_together)
    overlaps = materialize(counts.frequent)
    class_sizes = counts.classes.groupBy(col("class").alias("other_class")).count()
    neighbour_count = col("count") - (col("class") == col("other_class")).cast("int")
    class_weights = (
        overlaps.join(class_sizes, "other_class")
        .groupBy("class")
        .agg(F.sum(col("shared") * neighbour_count).alias("weight"))
    )
    unmerged_nodes = counts.listed.select(
        "product_id", col("product_id").alias("node")
    ).distinct()
    members = skew_join(
        counts.classes, class_weights.where(col("weight") > 0), ["class"]
    ).join(unmerged_nodes, "product_id", "left")
    members, member_metrics = materialize_with_metrics(members, count=F.count("*"))
    representatives = materialize(
        members.where(isnull("node"))
        .groupBy("class")
        .agg(F.min("product_id").alias("first"))
    )
    members = skew_join(members, representatives, ["class"], "left").withColumn(
        "node", coalesce("node", "first")
    )
    node_class_counts = materialize(
        members.groupBy("node", "class").agg(F.count("*").alias("held"))
    )

    # Blocks already cover the overlap of frequent class pairs, so an explicit edge adds only the residual weight.
    residual_weight = col("together") - when(
        col("shared") >= min_together, col("shared")
    ).otherwise(0)
    explicit_edges = counts.listed.select(*PAIR_COLUMNS, residual_weight).toDF(
        "node", "other", "weight"
    )
    product_count = col("held")
    self_loops = node_class_counts.where(product_count > 1).select(
        "node", "node", col("class.size") * product_count * (product_count - 1)
    )
    weights = members.select("product_id", "node", "weight").union(
        explicit_edges.select("node", "node", "weight")
    )
    return (
        weights.groupBy("product_id", "node").agg(F.sum("weight").alias("strength")),
        explicit_edges.union(self_loops),
        Blocks(node_class_counts, overlaps) if member_metrics["count"] else None,
    )


@dataclass(frozen=True)
class _ClassCounts:
    """Pairs that meet the minimum support, in both directions.

    ``listed`` has the product pairs that share a narrow basket; ``shared`` is the wide-basket part of ``together``.
    ``frequent`` has the pairs of ``classes`` that meet the minimum support from wide baskets alone.
    """

    classes: DataFrame
    listed: DataFrame
    frequent: DataFrame


def _count_narrow_basket_pairs(baskets: Baskets) -> DataFrame:
    return (
        generate_product_pairs(baskets.ordinary)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.count("*").alias("together"))
    )


def _count_with_classes(baskets: Baskets, min_together: int) -> _ClassCounts:
    narrow_pairs = materialize(_count_narrow_basket_pairs(baskets))
    wide_members = baskets.members.where("wide").drop("wide")
    classes = materialize(
        wide_members.groupBy("product_id").agg(
            set_fingerprint("order_id").alias("class")
        )
    )
    pairs_with_classes = narrow_pairs.join(classes, PAIR_COLUMNS[0]).join(
        classes.toDF(PAIR_COLUMNS[1], "other_class"), PAIR_COLUMNS[1]
    )
    pairs_with_classes = pairs_with_classes.withColumns(
        {
            "class": least(*_CLASS_PAIR_COLUMNS),
            "other_class": greatest(*_CLASS_PAIR_COLUMNS),
        }
    )
    basket_classes = materialize(
        wide_members.join(classes, "product_id").select("order_id", "class").distinct()
    )
    candidates = (
        pairs_with_classes.select(*_CLASS_PAIR_COLUMNS)
        .union(_find_frequent_candidates(basket_classes, min_together))
        .distinct()
    )
    # Fingerprints sort by size first, so ``class`` is the side with fewer baskets to scan.
    candidate_baskets = candidates.join(basket_classes, "class")
    shared_baskets = candidate_baskets.join(
        basket_classes.toDF("order_id", "other_class"),
        ["order_id", "other_class"],
        "left_semi",
    )
    overlaps = materialize(
        shared_baskets.groupBy(*_CLASS_PAIR_COLUMNS).agg(F.count("*").alias("shared"))
    )

    wide_counts = pairs_with_classes.join(overlaps, _CLASS_PAIR_COLUMNS).select(
        *PAIR_COLUMNS, "shared"
    )
    total_count = col("together") + zeroifnull("shared")
    explicit_pairs = (
        narrow_pairs.join(wide_counts, PAIR_COLUMNS, "left")
        .where(total_count >= min_together)
        .withColumn("together", total_count)
    )
    frequent_class_pairs = _symmetrize_pairs(
        overlaps.where(col("shared") >= min_together), _CLASS_PAIR_COLUMNS
    ).distinct()
    return _ClassCounts(
        classes,
        materialize(_symmetrize_pairs(explicit_pairs, PAIR_COLUMNS)),
        frequent_class_pairs,
    )


def _expand_class_counts(counts: _ClassCounts, partners: int | None) -> DataFrame:
    other_classes = counts.classes.toDF(PAIR_COLUMNS[1], "other_class")
    if partners is None:
        class_partners = counts.frequent.join(other_classes, "other_class")
    else:
        # All products in a class have the same wide-basket partners. Keep one extra, as self-pairs are dropped below.
        class_partners = counts.frequent.join(
            top_k(other_classes, ["other_class"], PAIR_COLUMNS[1:], partners + 1),
            "other_class",
        )
        class_partners = top_k(
            class_partners, ["class"], [desc("shared"), PAIR_COLUMNS[1]], partners + 1
        )
    wide_pairs = skew_join(counts.classes, class_partners, ["class"]).where(
        col(PAIR_COLUMNS[0]) != col(PAIR_COLUMNS[1])
    )
    all_pairs = counts.listed.drop("shared").union(
        wide_pairs.select(*PAIR_COLUMNS, "shared")
    )
    return all_pairs.groupBy(*PAIR_COLUMNS).agg(F.max("together").alias("together"))


def _find_frequent_candidates(
    basket_classes: DataFrame, min_together: int
) -> DataFrame:
    """Generate candidate class pairs by prefix filtering.

    Two classes that share n baskets must share one that is not among the n - 1 largest baskets of either.
    """
    with_basket_sizes = skew_join(
        basket_classes, basket_classes.groupBy("order_id").count(), ["order_id"]
    )
    largest_baskets = top_k(
        with_basket_sizes, ["class"], [desc("count"), "order_id"], min_together - 1
    )
    prefix_baskets = materialize(
        basket_classes.join(largest_baskets, ["order_id", "class"], "left_anti")
    )
    hot_keys = find_hot_keys(
        prefix_baskets, ["order_id"], fan_out=MAX_NARROW_BASKET_LINES
    )
    candidates = skew_join(
        spread(prefix_baskets),
        prefix_baskets.toDF("order_id", "other_class"),
        ["order_id"],
        hot=hot_keys,
    )
    return candidates.where(col("class") <= col("other_class")).select(
        *_CLASS_PAIR_COLUMNS
    )


def _symmetrize_pairs(pairs: DataFrame, pair_columns: list[str]) -> DataFrame:
    left, right = pair_columns
    reversed_pair = struct(col(right).alias(left), col(left).alias(right))
    return pairs.select(
        inline(array(struct(left, right), reversed_pair)),
        *pairs.drop(*pair_columns).columns
    )
