"""PageRank on the product co-occurrence graph.

The graph is never materialized. A product's weighted sum over its neighbours equals the sum of its basket totals
minus its own contribution, so each iteration is linear in the number of order lines, regardless of basket size.
Ordinary baskets are hash-partitioned into blocks once and cached. An iteration shuffles one value per product and
block in each direction, and no order lines. Only wide baskets, which are too large for one task, are summed via joins.

With ``flow = score / strength`` the PageRank system is symmetric and positive definite. The conjugate
gradient method solves it in a fraction of the iterations that power iteration needs.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    size,
    zeroifnull,
)

from tillhouse.plans.baskets import Baskets, gather_baskets
from tillhouse.plans.lineage import LoopCheckpointer, materialize_with_metrics
from tillhouse.plans.sizing import small_tasks
from tillhouse.plans.skew import HotKeys, find_hot_keys, skew_join
from tillhouse.sources.shop import Shop

DAMPING = 0.85
# Maximum relative error of any score. It is verified from the residuals, not assumed.
TOLERANCE = 0.001
MAX_ITERATIONS = 100
# The error bound approximates the true flows with the current ones, so it must fall slightly below the tolerance.
_SAFETY_MARGIN = 0.9
# Approximate maximum number of products in a block of baskets, including duplicates.
_ITEMS_PER_BLOCK = 3_000_000
# Blocks are hash-partitioned. Extra partitions reduce collisions between blocks.
_PARTITIONS_PER_BLOCK = 3


def compute_page_rank(
    baskets: Baskets, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return ``(product_id, strength, score)`` for every product that shares an order with another."""
    ordinary = baskets.ordinary.where(isnotnull("order_id") & (size("products") > 1))
    (num_items,) = ordinary.select(zeroifnull(F.sum(size("products")))).first()
    num_blocks = max(
        ordinary.sparkSession.sparkContext.defaultParallelism,
        num_items // _ITEMS_PER_BLOCK + 1,
    )
    blocks = ordinary.select(
        pmod(F.hash("order_id"), lit(num_blocks)).alias("block"), "products"
    )
    # Caching preserves the partitioning, which writing to files would lose.
    blocks = blocks.repartition(num_blocks * _PARTITIONS_PER_BLOCK, "block").persist()
    try:
        blocks.count()
        return _solve(baskets, blocks, damping, tolerance)
    finally:
        blocks.unpersist()


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by their PageRank centrality in the co-occurrence graph."""
    lines = Shop.open(spark, data_dir).order_lines
    with small_tasks(lines):
        baskets = gather_baskets(lines)
    return compute_page_rank(baskets)


def _solve(
    baskets: Baskets, blocks: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    nodes, graph_metrics = materialize_with_metrics(
        _nodes(baskets, blocks), size=count("*"), strength=F.sum("strength")
    )
    if not graph_metrics["size"]:
        return nodes.drop("blocks").withColumn("score", lit(0.0))

    strength, flow, residual, direction, matvec = map(
        col, ("strength", "flow", "residual", "direction", "image")
    )
    teleport = (1 - damping) / graph_metrics["size"]
    min_flow = 0.0
    state = nodes.withColumn("flow", lit(1 / graph_metrics["strength"]))
    state = state.withColumn("residual", teleport - (1 - damping) * strength * flow)
    state = state.withColumn("direction", residual / strength)
    hot_products = find_hot_keys(baskets.members.where("wide"), ["product_id"])
    checkpointer = LoopCheckpointer()
    for _ in range(MAX_ITERATIONS):
        # If no residual exceeds e * residual_scale, each score's relative error is at most e * (1 + min_flow / flow).
        residual_scale = teleport + (1 - damping) * min_flow * strength
        state, metrics = checkpointer.advance(
            _with_matrix_vector_product(baskets, blocks, state, damping, hot_products),
            residual=F.sum(residual * residual / strength),
            mixed=F.sum(residual * matvec / strength),
            image=F.sum(matvec * matvec / strength),
            curvature=F.sum(direction * matvec),
            error=F.max(F.abs(residual) / residual_scale),
            least_flow=F.min(flow),
        )
        if (
            metrics["least_flow"] > 0
            and metrics["error"] * (1 + min_flow / metrics["least_flow"])
            <= _SAFETY_MARGIN * tolerance
        ):
            return state.select(
                "product_id", "strength", (flow * strength).alias("score")
            )
        min_flow = max(metrics["least_flow"], 0.0)
        # Derive the next residual norm from these metrics to avoid a second pass per iteration.
        alpha = metrics["residual"] / metrics["curvature"]
        beta = (
            1
            + alpha
            * (alpha * metrics["image"] - 2 * metrics["mixed"])
            / metrics["residual"]
        )
        state = state.withColumns(
            {"flow": flow + alpha * direction, "residual": residual - alpha * matvec}
        )
        state = state.withColumn(
            "direction", residual / strength + beta * direction
        ).drop("image")
    raise ArithmeticError(
        f"PageRank did not come within {tolerance} in {MAX_ITERATIONS} iterations"
    )


def _nodes(baskets: Baskets, blocks: DataFrame) -> DataFrame:
    """Return ``(product_id, strength, blocks)`` for each product with an edge, listing the blocks that contain it."""
    items = blocks.select(
        "block",
        (size("products") - 1).alias("total"),
        explode("products").alias("product_id"),
    )
    partial_sums = items.groupBy("block", "product_id").agg(
        F.sum("total").alias("total")
    )
    if baskets.any_wide:
        sizes = (
            baskets.parts.where("wide")
            .groupBy("order_id")
            .agg((F.sum(size("products")) - 1).alias("total"))
        )
        partial_sums = partial_sums.unionByName(
            _sum_over_wide_baskets(baskets, sizes), allowMissingColumns=True
        )
    nodes = partial_sums.groupBy("product_id").agg(
        F.sum("total").alias("strength"), collect_list("block").alias("blocks")
    )
    return nodes.where(col("strength") > 0)


def _with_matrix_vector_product(
    baskets: Baskets,
    blocks: DataFrame,
    state: DataFrame,
    damping: float,
    hot_products: HotKeys,
) -> DataFrame:
    """Add ``image``, the product of the matrix ``strength - damping * weights`` and the ``direction`` vector."""
    block_directions = state.select(
        explode("blocks").alias("block"), "product_id", "direction"
    )
    block_directions = block_directions.repartition(
        blocks.rdd.getNumPartitions(), "block"
    )
    cogrouped = blocks.groupBy("block").cogroup(block_directions.groupBy("block"))
    sums = cogrouped.applyInArrow(_sum_over_block, "product_id bigint, total double")
    self_weight = lit(0)
    if baskets.any_wide:
        directions = state.select("product_id", "direction")
        wide_items = skew_join(
            baskets.members.where("wide"), directions, ["product_id"], hot=hot_products
        )
        totals = wide_items.groupBy("order_id").agg(F.sum("direction").alias("total"))
        sums = sums.unionByName(
            _sum_over_wide_baskets(baskets, totals), allowMissingColumns=True
        )
        self_weight = zeroifnull(F.sum("baskets"))
    sums = sums.groupBy("product_id").agg(
        F.sum("total").alias("total"), self_weight.alias("own_parts")
    )
    neighbour_sum = col("total") - col("own_parts") * col("direction")
    matvec = col("strength") * col("direction") - damping * neighbour_sum
    return state.join(sums.hint("merge"), "product_id").select(
        *state.columns, matvec.alias("image")
    )


def _sum_over_block(baskets: pa.Table, directions: pa.Table) -> pa.Table:
    """Sum ``direction`` over the other products in each product's baskets, within a single block."""
    products = baskets["products"].combine_chunks()
    product_ids = directions["product_id"].combine_chunks()
    basket_idx = pc.list_parent_indices(products).to_numpy()
    product_idx = pc.index_in(products.flatten(), product_ids).to_numpy()
    item_directions = directions["direction"].to_numpy()[product_idx]
    neighbour_sums = (
        np.bincount(basket_idx, item_directions)[basket_idx] - item_directions
    )
    return pa.table(
        {
            "product_id": product_ids.cast(pa.int64()),
            "total": np.bincount(product_idx, neighbour_sums, len(product_ids)),
        }
    )


def _sum_over_wide_baskets(baskets: Baskets, totals: DataFrame) -> DataFrame:
    parts = baskets.parts.where("wide").join(totals, "order_id")
    items = parts.select(explode("products").alias("product_id"), "total")
    return items.groupBy("product_id").agg(
        F.sum("total").alias("total"), count("*").alias("baskets")
    )
