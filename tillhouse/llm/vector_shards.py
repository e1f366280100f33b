"""Shard vectors into overlapping, size-bounded clusters by recursively splitting oversized clusters."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillhouse.llm import arrays
from tillhouse.plans.lineage import materialize, materialize_with_metrics
from tillhouse.plans.skew import hot_keys_from_counts, skew_join
from tillhouse.sources.tables import union_all

# K-means settings for each split: maximum number of clusters, approximate sample size and number of iterations.
_MAX_CLUSTERS = 256
_SAMPLE_VECTORS = 4_096
_PASSES = 5
# A cluster that retains more than this fraction of its parent is considered too dense to split further.
_DENSE_FRACTION = 0.9


def build_overlapping_shards(
    vectors: DataFrame, max_shard_size: int, overlap: int, min_cosine: float
) -> DataFrame:
    """Split the oversized shards in ``(node, shard, vector)`` rows and add each final shard's ``size``.

    Each split assigns a vector to its nearest cluster, or to up to ``overlap`` clusters if a neighbour with similarity
    ``min_cosine`` could lie across a cluster boundary. Only dense clusters remain larger than ``max_shard_size``.
    """
    final_shards = []
    members = vectors.withColumn("parent_size", lit(math.inf))
    while True:
        must_split = (col("size") > max_shard_size) & (
            col("size") <= _DENSE_FRACTION * col("parent_size")
        )
        shard_sizes = members.groupBy("shard", "parent_size").agg(
            count("*").alias("size")
        )
        shards, metrics = materialize_with_metrics(
            shard_sizes.select("shard", "size", must_split.alias("splits")),
            splits=count_if("splits"),
        )
        hot_keys = hot_keys_from_counts(shards, ["shard"], "size")
        sized = skew_join(
            members.drop("parent_size"),
            shards,
            ["shard"],
            hot=hot_keys,
            deal_by=["node"],
        )
        final_shards.append(sized.where(~col("splits")).drop("splits"))
        if not metrics["splits"]:
            return union_all(final_shards)
        members = materialize(
            _split_shards(
                sized.where("splits").drop("splits"),
                max_shard_size,
                overlap,
                min_cosine,
            )
        )


def to_unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert non-zero, finite vectors to a float64 matrix with L2-normalized rows."""
    vectors = arrays.lists_to_matrix(column).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _split_shards(
    members: DataFrame, max_shard_size: int, overlap: int, min_cosine: float
) -> DataFrame:
    def fit(sample: pa.Table) -> pa.Table:
        num_clusters = min(
            math.ceil(2 * overlap * sample["size"][0].as_py() / max_shard_size),
            _MAX_CLUSTERS,
        )
        centers = _fit_cluster_centers(
            to_unit_vectors(sample.sort_by("node")["vector"]), num_clusters, min_cosine
        )
        return sample.select(["shard", "size"])[:1].append_column(
            "centers", [[centers.ravel()]]
        )

    def assign(chunk: pa.Table, model: pa.Table) -> pa.Table:
        if not chunk.num_rows:
            return chunk.rename_columns({"part": "cluster"})
        points = to_unit_vectors(chunk["vector"])
        centers = arrays.from_lists(model["centers"])[1].reshape(-1, points.shape[1])
        rows, cluster_ids = _assign_clusters(points, centers, overlap, min_cosine)
        return (
            chunk.take(rows)
            .drop_columns("part")
            .append_column("cluster", [cluster_ids])
        )

    sample = members.where(
        pmod(xxhash64("node", "shard"), col("size")) < _SAMPLE_VECTORS
    )
    models = materialize(
        sample.groupBy("shard").applyInArrow(
            fit, "shard bigint, size bigint, centers array<double>"
        )
    )
    # Salt each shard into chunks for cluster assignment, and replicate its centers to every chunk.
    num_chunks = ceil(col("size") / max_shard_size)
    chunks = members.withColumn("part", pmod(xxhash64("node"), num_chunks))
    replicated_models = models.withColumn(
        "part", explode(sequence(lit(0), num_chunks - 1))
    )
    cogrouped = chunks.groupBy("shard", "part").cogroup(
        replicated_models.groupBy("shard", "part")
    )
    assigned = cogrouped.applyInArrow(
        assign, chunks.withColumnRenamed("part", "cluster").schema
    )
    child_shards = assigned.withColumn("shard", xxhash64("shard", "cluster")).drop(
        "cluster"
    )
    return child_shards.withColumnRenamed("size", "parent_size")


def _fit_cluster_centers(
    points: np.ndarray, num_clusters: int, min_cosine: float
) -> np.ndarray:
    """Run spherical k-means, merging centers with similarity of at least ``min_cosine`` to keep dense groups intact."""
    centers = np.random.default_rng(0).permutation(points)[:num_clusters]
    for _ in range(_PASSES):
        sums = np.zeros_like(centers)
        np.add.at(sums, (points @ centers.T).argmax(axis=1), points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centers = np.divide(sums, norms, out=centers, where=norms > 0)
        centers = centers[~np.tril(centers @ centers.T >= min_cosine, -1).any(axis=1)]
    return centers


def _assign_clusters(
    points: np.ndarray, centers: np.ndarray, overlap: int, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    cosines = points @ centers.T
    nearest = np.argsort(-cosines, axis=1)[:, :overlap]
    margins = cosines.max(axis=1, keepdims=True) - np.take_along_axis(
        cosines, nearest, axis=1
    )
    center_distances = np.sqrt(np.maximum(2 - 2 * centers @ centers.T, 0))[
        nearest[:, :1], nearest
    ]
    # If a boundary separates two neighbours, one is no farther from it than half their distance along its normal.
    # That projected distance has standard deviation distance / sqrt(dimension); allow ``overlap`` standard deviations.
    max_projected_distance = math.sqrt(2 - 2 * min_cosine) * min(
        1, overlap / math.sqrt(points.shape[1])
    )
    rows, ranks = np.nonzero(margins <= center_distances * max_projected_distance / 2)
    return rows, nearest[rows, ranks]
