"""Implicit edges between product classes, with weights computed from member counts instead of enumerated pairs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.fingerprints import set_fingerprint
from tillhouse.plans.lineage import LoopCheckpointer, materialize
from tillhouse.plans.ordering import top_k, with_preceding_aggregates
from tillhouse.plans.skew import skew_join


@dataclass(frozen=True)
class Blocks:
    """Implicit edges between distinct nodes.

    ``holdings`` has ``(node, class, held)``: each node's product count per class. ``overlaps`` has
    ``(class, other_class, shared)``, in both directions: the edge weight between any two products of those classes.
    """

    holdings: DataFrame
    overlaps: DataFrame

    def contracted(self, nodes: DataFrame) -> Blocks:
        """Return the blocks with each community in ``(node, community)`` contracted to a single node."""
        return Blocks(
            materialize(
                _aggregate_by_community(self.holdings, nodes).withColumnRenamed(
                    "community", "node"
                )
            ),
            self.overlaps,
        )


class BlockWeights:
    """Block edge weights between nodes and communities.

    Nodes with identical class counts share a ``kind``, so their weights are computed only once.
    """

    def __init__(self, blocks: Blocks):
        self._holdings = blocks.holdings
        self._pulls = LoopCheckpointer()
        node_kinds = blocks.holdings.groupBy("node").agg(
            set_fingerprint("class", "held").alias("kind")
        )
        node_class_counts = materialize(blocks.holdings.join(node_kinds, "node"))
        adjacent_classes = skew_join(
            node_class_counts.drop("node").distinct(),
            blocks.overlaps,
            ["class"],
            hot=node_class_counts,
        )
        by_class = adjacent_classes.groupBy("kind", col("other_class").alias("class"))
        self._reach = materialize(
            by_class.agg(F.sum(col("held") * col("shared")).alias("each"))
        )
        by_node = skew_join(node_class_counts, self._reach, ["kind", "class"]).groupBy(
            "node", "kind"
        )
        self._kinds = materialize(
            by_node.agg(F.sum(col("held") * col("each")).alias("own"))
        )

    def added_to(
        self, weights: DataFrame, nodes: DataFrame, communities: DataFrame
    ) -> DataFrame:
        """Sum the ``(node, community, weight)`` rows of ``weights`` and add the blocks' contribution.

        Communities connected to a node only through blocks are included whenever they could be its best move.
        """
        block_weights = (
            skew_join(
                _aggregate_by_community(self._holdings, nodes),
                self._reach,
                ["class"],
                hot=self._holdings,
            )
            .groupBy("kind", "community")
            .agg(F.sum(col("held") * col("each")).alias("pull"))
        )
        block_weights, _ = self._pulls.advance(
            skew_join(block_weights, communities, ["community"], hot=nodes),
            count=count("*"),
        )
        block_nodes = nodes.withColumnRenamed("community", "home").join(
            self._kinds, "node"
        )
        weights = weights.union(
            _select_min_weight_community(block_nodes, block_weights).withColumn(
                "weight", lit(0)
            )
        )
        weights = (
            weights.groupBy("node", "community")
            .agg(F.sum("weight").alias("weight"))
            .join(block_nodes, "node", "left")
        )
        weights = skew_join(
            weights,
            block_weights,
            ["kind", "community"],
            "left",
            hot=block_nodes.withColumnRenamed("home", "community"),
        )
        self_weight = when(col("community") == col("home"), col("own")).otherwise(0)
        return weights.select(
            "node",
            "community",
            (col("weight") + zeroifnull("pull") - self_weight).alias("weight"),
        )


def _aggregate_by_community(
    node_class_counts: DataFrame, nodes: DataFrame
) -> DataFrame:
    return (
        node_class_counts.join(nodes, "node")
        .groupBy("community", "class")
        .agg(F.sum("held").alias("held"))
    )


def _select_min_weight_community(
    block_nodes: DataFrame, block_weights: DataFrame
) -> DataFrame:
    """Return candidate moves as ``(node, community)``.

    Among eligible communities with equal block weight to a node, the one with the lowest ``mass`` gives
    the largest modularity gain.
    """
    group_keys = ["kind", "pull"]
    # Keep two candidates, since one may be the node's current community.
    top_communities = top_k(
        block_weights.where(col("size") > 1), group_keys, ["mass", desc("community")], 2
    )
    non_singleton_moves = skew_join(block_nodes, top_communities, ["kind"]).select(
        "node", "community"
    )

    # A node may only join a singleton of higher strength, so sort by descending strength and take the nearest preceding one.
    singletons = block_weights.where(col("size") == 1)
    probes = skew_join(block_nodes, singletons.select(*group_keys).distinct(), ["kind"])
    combined = probes.select(*group_keys, -col("strength"), "home", lit(False), "node")
    combined = combined.union(
        singletons.select(
            *group_keys, -col("mass"), "community", lit(True), "community"
        )
    )
    sort_keys = ["weakness", "community", "is_offer", "node"]
    candidate = when(col("is_offer"), struct("weakness", "community"))
    with_nearest = with_preceding_aggregates(
        combined.toDF(*group_keys, *sort_keys),
        group_keys,
        sort_keys,
        {"ahead": (F.max, candidate)},
    )
    return non_singleton_moves.union(
        with_nearest.where(~col("is_offer") & isnotnull("ahead")).select(
            "node", "ahead.community"
        )
    )
