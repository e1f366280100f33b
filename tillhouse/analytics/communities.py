"""Product community detection using the Louvain method (Blondel et al., 2008) with parallel moves."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, struct, when, xxhash64

from tillhouse.plans.baskets import gather_baskets, build_cooccurrence_graph
from tillhouse.plans.blocks import Blocks, BlockWeights
from tillhouse.plans.lineage import (
    LoopCheckpointer,
    materialize,
    materialize_with_metrics,
)
from tillhouse.plans.skew import HotKeys, find_hot_keys, skew_join
from tillhouse.sources.shop import Shop

MIN_EDGE_WEIGHT = 3
# Sweeps and levels continue while each adds more than this fraction of the modularity gained so far.
MIN_GAIN = 0.05
# Each sweep skips one in this many nodes, so that neighbours do not keep swapping communities.
SKIP_ONE_IN = 5


def louvain(
    nodes: DataFrame, edges: DataFrame, blocks: Blocks | None = None
) -> DataFrame:
    """Add ``community`` to ``(node, strength)``, given edges ``(node, other, weight)`` in both directions and ``blocks``.

    Self-loops count only towards node strength. Weights are integers and ties are broken by id, so the result
    does not depend on partitioning or on which weights are given as blocks.
    """
    checkpointer = LoopCheckpointer()
    nodes, node_metrics = materialize_with_metrics(nodes, weight=F.sum("strength"))
    edges, _ = checkpointer.advance(
        edges.where(col("node") != col("other")), edges=count("*")
    )
    levels, total_gain = [], 0.0
    while True:
        assignment, gain = _optimize_modularity(
            nodes, edges, blocks, node_metrics["weight"] or 1, total_gain
        )
        levels.append(assignment)
        if gain <= MIN_GAIN * total_gain:
            break
        nodes, community_edges = _contract_graph(assignment, edges)
        edges, edge_metrics = checkpointer.advance(community_edges, edges=count("*"))
        if blocks:
            blocks = blocks.contracted(assignment)
        elif not edge_metrics["edges"]:
            break
        total_gain += gain

    members = levels[0]
    for level in levels[1:]:
        merged = skew_join(
            members,
            level.select("node", "community").toDF("community", "merged"),
            ["community"],
        )
        members = merged.select("node", "strength", col("merged").alias("community"))
    return members


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of products that sell together, as candidates for new categories."""
    products, edges, blocks = build_cooccurrence_graph(
        gather_baskets(Shop.open(spark, data_dir).order_lines), MIN_EDGE_WEIGHT
    )
    nodes = products.groupBy("node").agg(F.sum("strength").alias("strength"))
    assignment = materialize(
        louvain(nodes, edges, blocks).select("node", col("community").alias("group"))
    )
    members = materialize(skew_join(products, assignment, ["node"]).drop("node"))
    communities = members.groupBy("group").agg(
        F.min("product_id").alias("community"), count("*").alias("community_size")
    )
    return skew_join(members, communities, ["group"]).drop("group")


def _optimize_modularity(
    nodes: DataFrame,
    edges: DataFrame,
    blocks: Blocks | None,
    total_strength: int,
    prior_gain: float,
) -> tuple[DataFrame, float]:
    """Run sweeps from singleton communities. Return the best assignment and the modularity it adds to ``prior_gain``."""
    assignments = [nodes.withColumn("community", col("node"))]
    gains = []
    hot_nodes = find_hot_keys(edges, ["node"])
    block_weights = BlockWeights(blocks) if blocks else None
    # Gains increase until the last sweep, so the best assignment is one of the two before the latest, unscored one.
    checkpointer = LoopCheckpointer(keep=3)
    while len(gains) < 2 or gains[-1] - gains[-2] > MIN_GAIN * (prior_gain + gains[-2]):
        updated = _move_nodes(
            assignments[-1],
            edges,
            block_weights,
            hot_nodes,
            total_strength,
            salt=len(gains),
        )
        updated, metrics = checkpointer.advance(updated, fit=F.sum("fit"))
        gains.append(round((metrics["fit"] or 0) / total_strength, 9))
        assignments.append(updated.drop("fit"))
    return max(zip(assignments, gains), key=lambda pair: pair[1])


def _move_nodes(
    nodes: DataFrame,
    edges: DataFrame,
    block_weights: BlockWeights | None,
    hot_nodes: HotKeys,
    total_strength: int,
    salt: int,
) -> DataFrame:
    """Move each node that is active in this sweep to the neighbouring community with the highest modularity gain.

    ``fit`` is a node's gain in its previous community, so its sum scores the assignment before the sweep.
    """
    community_weights = (
        skew_join(edges, nodes.select("node", "community"), ["node"], hot=hot_nodes)
        .select(col("other").alias("node"), "community", "weight")
        .union(nodes.select("node", "community", lit(0)))
    )
    communities = nodes.groupBy("community").agg(
        F.sum("strength").alias("mass"), count("*").alias("size")
    )
    if block_weights:
        community_weights = block_weights.added_to(
            community_weights, nodes, communities
        )
    else:
        community_weights = community_weights.groupBy("node", "community").agg(
            F.sum("weight").alias("weight")
        )
    candidates = skew_join(community_weights, communities, ["community"], hot=nodes)
    candidates = skew_join(
        candidates,
        nodes.withColumnRenamed("community", "home"),
        ["node"],
        hot=hot_nodes,
    )

    is_current = col("community") == col("home")
    other_members_strength = col("mass") - when(is_current, col("strength")).otherwise(
        0
    )
    gain = col("weight") - col("strength") / total_strength * other_members_strength
    # Between two singletons, only the lower-strength node moves; otherwise they would swap and never merge.
    is_target_stronger = (col("mass") > col("strength")) | (
        (col("mass") == col("strength")) & (col("community") < col("home"))
    )
    is_active = pmod(xxhash64(lit(salt), "node"), lit(SKIP_ONE_IN)) != 0
    allowed_moves = candidates.where(
        is_current | (is_active & ((col("size") > 1) | is_target_stronger))
    )
    return allowed_moves.groupBy("node", "strength").agg(
        F.max(struct(gain, is_current, "community"))["community"].alias("community"),
        F.max(when(is_current, gain)).alias("fit"),
    )


def _contract_graph(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Collapse each community into a single node and return the resulting nodes and edges."""
    assignment = nodes.select("node", "community")
    community_edges = (
        skew_join(
            skew_join(edges, assignment, ["node"]),
            assignment.toDF("other", "other_community"),
            ["other"],
            hot=edges,
        )
        .where(col("community") != col("other_community"))
        .groupBy("community", "other_community")
        .agg(F.sum("weight"))
    )
    community_nodes = nodes.groupBy("community").agg(F.sum("strength"))
    return materialize(community_nodes.toDF("node", "strength")), community_edges.toDF(
        "node", "other", "weight"
    )
