"""Connected components by random contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from tillhouse.plans.lineage import LoopCheckpointer, materialize
from tillhouse.plans.skew import skew_join

# A star graph of any size contracts in two passes with the same salt. Changing the salt then keeps paths shrinking.
_PASSES_PER_HASH = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node in the ``(node, other)`` edges, ignoring self-loops.

    A component is labelled with the ID of one of its nodes. Each pass maps every node to the node with the
    smallest hash among itself and its neighbours. This roughly halves a path of any length, so the number
    of passes is logarithmic in the longest path.
    """
    mappings, checkpointer = [], LoopCheckpointer()
    for iteration in itertools.count():
        edges, metrics = checkpointer.advance(
            _symmetrize_edges(edges), edges=count("*")
        )
        if not metrics["edges"]:
            break
        salt = iteration // _PASSES_PER_HASH
        node_key, neighbour_key = (
            struct(
                xxhash64(lit(salt), endpoint).alias("hash"), col(endpoint).alias("id")
            )
            for endpoint in ("node", "other")
        )
        mapping = materialize(
            edges.groupBy("node").agg(
                F.min(least(node_key, neighbour_key))["id"].alias("component")
            )
        )
        mappings.append(mapping)
        relabelled = skew_join(
            skew_join(edges, mapping, ["node"]),
            mapping.toDF("other", "other_component"),
            ["other"],
            hot=edges,
        )
        edges = relabelled.select("component", "other_component").toDF("node", "other")

    components = edges.toDF("node", "component")
    for mapping in reversed(mappings):
        resolved = skew_join(
            mapping, components.toDF("component", "final"), ["component"], "left"
        )
        components = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("other").alias("node"), col("node").alias("other"))
    non_loop_edges = edges.where(col("node") != col("other"))
    return non_loop_edges.select(
        inline(array(struct("node", "other"), reversed_edge))
    ).distinct()
