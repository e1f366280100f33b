"""Detect near-duplicate embeddings using a flat proximity graph with robust pruning.

Identical vectors are deduplicated into one node. Nodes are partitioned into overlapping shards (``vector_shards``),
a graph is built per shard (``pruned_graph``), and each node's edges are merged across shards. Every node is then
queried in each of its shards over the merged edges, and candidates are verified in double precision. Tasks emit
only link counts and a spanning forest. To audit recall, nodes are sampled and compared with all rows until enough
of them have links. If recall on that sample is too low, the search is retried with a wider index.
"""

from __future__ import annotations

import dataclasses
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    first,
    flatten,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm import arrays, pruned_graph
from tillhouse.llm.groups import UnionFind, assign_component_ids
from tillhouse.llm.tasks import share
from tillhouse.llm.vector_shards import build_overlapping_shards, to_unit_vectors
from tillhouse.plans.lineage import LoopCheckpointer, materialize
from tillhouse.plans.skew import skew_join
from tillhouse.sources.tables import create_literal_df

logger = logging.getLogger(__name__)

# The search also traverses points within this multiple of the link threshold angle.
_PRUNING_FACTOR = 1.25
_AUDIT_BATCH_SIZE = 256
# Audit samples are broadcast. The sample size doubles each round, up to this multiple of the initial size.
_MAX_SAMPLE_GROWTH = 8


class RecallTooLow(RuntimeError):
    """Raised when audited recall is still below the minimum after the last attempt."""


@dataclass(frozen=True)
class GraphIndexConfig:
    """Parameters for the graph index and its recall audit.

    A shard holds up to ``shard_vectors`` vectors, and each split assigns a vector to up to ``overlap`` shards. A graph
    has ``degree`` edges per node, is pruned with ``alpha`` and is searched with beam width ``beam``. The audit samples
    about ``audited_vectors`` vectors, then continues until ``audited_linked`` of them have links or none remain.
    Mean recall over the sampled vectors with links must be at least ``min_recall``.
    """

    shard_vectors: int = 2_048
    overlap: int = 3
    degree: int = 16
    beam: int = 24
    alpha: float = 1.2
    audited_vectors: int = 2_000
    min_recall: float = 0.95
    attempts: int = 3
    audited_linked: int = 100

    def widened(self) -> GraphIndexConfig:
        """Return a config with larger overlap, degree and beam width, for better recall at a higher cost."""
        return dataclasses.replace(
            self, overlap=self.overlap + 2, degree=2 * self.degree, beam=2 * self.beam
        )


def embedding_duplicate_groups(
    embeddings: DataFrame,
    min_cosine: float,
    index: GraphIndexConfig = GraphIndexConfig(),
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept, audited_recall)`` for each ``(vec_id, embedding, label)`` row.

    Rows are linked if they have the same non-null label and vector dimension, and the search finds them with a
    cosine similarity of at least ``min_cosine``. Vectors that are null, empty, zero, or contain a null or non-finite
    value are never linked. ``n_links`` counts other linked rows, including exact duplicates. ``component_id`` is the
    smallest ``vec_id`` in the row's connected component, and ``kept`` flags the rows with that id. ``audited_recall``
    is null if no two distinct vectors are similar enough to be linked, leaving nothing to measure.
    """
    fingerprinted = embeddings.select(
        "vec_id", _fingerprint(), _blocking_key(), col("embedding").alias("vector")
    )
    nodes = materialize(
        fingerprinted.where(col("fingerprint").isNotNull())
        .groupBy("fingerprint", "space")
        .agg(
            F.min("vec_id").alias("first_id"),
            count("*").alias("weight"),
            first("vector").alias("vector"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    ground_truth = _sample_ground_truth(nodes, min_cosine, index)
    for _ in range(index.attempts):
        search_results = materialize(_search(nodes, min_cosine, index))
        link_counts = search_results.groupBy("node").agg(F.sum("links").alias("links"))
        node_recalls = (
            ground_truth.join(link_counts, "node", "left")
            .select(zeroifnull("links") / col("expected"))
            .toDF("share")
        )
        recall = node_recalls.select(avg("share")).first()[0]
        logger.info("Audited recall %s with %s", recall, index)
        if recall is None or recall >= index.min_recall:
            break
        index = index.widened()
    else:
        raise RecallTooLow(
            f"The audited recall is {recall:.3f} after {index.attempts} attempts."
        )

    n_links = (col("weight") - 1 + zeroifnull("links")).alias("n_links")
    nodes_with_counts = nodes.join(link_counts, "node", "left").select(
        "node", "first_id", "fingerprint", n_links
    )
    components = assign_component_ids(
        nodes_with_counts, search_results.select("node", col("root").alias("other"))
    )
    component_id = coalesce("component_id", "vec_id")
    return skew_join(
        fingerprinted.select("vec_id", "fingerprint"),
        components,
        ["fingerprint"],
        "left",
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
        lit(recall).cast("double").alias("audited_recall"),
    )


def _fingerprint() -> Column:
    """Return a 128-bit hash of a row's label and vector, or null if the row cannot be linked."""
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    hashes = [
        xxhash64(lit(salt), "label", "embedding").alias(salt)
        for salt in ("high", "low")
    ]
    return when(is_valid, struct(*hashes)).alias("fingerprint")


def _blocking_key() -> Column:
    """Hash the label and vector dimension. Only rows with the same key are compared."""
    return xxhash64("label", size("embedding")).alias("space")


def _search(nodes: DataFrame, min_cosine: float, index: GraphIndexConfig) -> DataFrame:
    """Return ``(node, links, root)`` for every tile in which a node has links.

    A dense cluster that exceeds the shard size is split into parts, each with its own graph. A tile is a pair of
    parts: one supplies the queries (``asking``) and the other is searched (``asked``).
    """
    vectors = nodes.select("node", col("space").alias("shard"), "weight", "vector")
    shards = build_overlapping_shards(
        vectors, index.shard_vectors, index.overlap, min_cosine
    )
    num_parts = ceil(col("size") / index.shard_vectors)
    members = shards.withColumn("part", pmod(xxhash64("node"), num_parts))
    merged_edges = (
        members.groupBy("shard", "part")
        .applyInArrow(
            lambda part: _build_shard_graph(part, index),
            "node bigint, shard bigint, edges array<bigint>",
        )
        .groupBy("node")
        .agg(
            collect_list("shard").alias("shards"),
            flatten(collect_list("edges")).alias("edges"),
        )
        .withColumn("edges", array_distinct("edges"))
    )
    replicated = members.join(merged_edges.hint("merge"), "node").withColumn(
        "other", explode(sequence(lit(0), num_parts - 1))
    )
    tiles = replicated.withColumns(
        {"asking": least("part", "other"), "asked": greatest("part", "other")}
    )
    return tiles.groupBy("shard", "asking", "asked").applyInArrow(
        lambda tile: _link_tile(tile, min_cosine, index),
        "node bigint, links bigint, root bigint",
    )


def _build_shard_graph(part: pa.Table, index: GraphIndexConfig) -> pa.Table:
    part = part.sort_by("node")
    points = to_unit_vectors(part["vector"]).astype(np.float32)
    graph = pruned_graph.build_graph(points, index.degree, index.beam, index.alpha)
    edges = arrays.to_lists(
        arrays.counts_to_offsets((graph >= 0).sum(axis=1)),
        part["node"].to_numpy()[graph[graph >= 0]],
    )
    return part.select(["node", "shard"]).append_column("edges", edges)


def _link_tile(tile: pa.Table, min_cosine: float, index: GraphIndexConfig) -> pa.Table:
    tile = tile.sort_by("node")
    query_rows, target_rows = (
        np.flatnonzero(pc.equal(tile["part"], tile[side]))
        for side in ("asking", "asked")
    )
    is_self_join = tile["asking"][0] == tile["asked"][0]
    nodes = tile["node"].to_numpy()
    weights = tile["weight"].to_numpy()
    points = to_unit_vectors(tile["vector"])
    link_counts = np.zeros(len(nodes), np.int64)
    forest = UnionFind(nodes)
    if len(query_rows) and len(target_rows):
        points_f32 = points.astype(np.float32)
        search_cosine = math.cos(
            min(_PRUNING_FACTOR * math.acos(min_cosine) + 0.01, math.pi)
        )
        queries = None if is_self_join else points_f32[query_rows]
        is_candidate = pruned_graph.range_search(
            points_f32[target_rows],
            _build_local_graph(tile.take(target_rows)),
            queries,
            index.beam,
            search_cosine,
        )
        if is_self_join:
            is_candidate = np.triu(is_candidate | is_candidate.T, 1)
        _deduplicate_shard_pairs(is_candidate, tile, query_rows, target_rows)
        is_linked = pruned_graph.filter_pairs_by_cosine(
            points[query_rows], points[target_rows], is_candidate, min_cosine
        )
        for row in np.flatnonzero(is_linked.any(axis=1)):
            query_row = query_rows[row]
            neighbours = target_rows[is_linked[row]]
            link_counts[query_row] += weights[neighbours].sum()
            link_counts[neighbours] += weights[query_row]
            forest.join(query_row, neighbours)
    return pa.table({"node": nodes, "links": link_counts, "root": forest.roots}).filter(
        link_counts > 0
    )


def _build_local_graph(part: pa.Table) -> np.ndarray:
    """Build padded adjacency lists from the merged edges within ``part``, which must be sorted by node."""
    nodes = part["node"].to_numpy()
    offsets, targets = arrays.from_lists(part["edges"])
    target_rows = np.minimum(np.searchsorted(nodes, targets), len(nodes) - 1)
    local_edges = np.flatnonzero(nodes[target_rows] == targets)
    degrees = np.diff(np.searchsorted(local_edges, offsets))
    graph = np.full((len(nodes), degrees.max()), -1)
    graph[np.arange(graph.shape[1]) < degrees[:, None]] = target_rows[local_edges]
    return graph


def _deduplicate_shard_pairs(
    pair_mask: np.ndarray, tile: pa.Table, asking: np.ndarray, asked: np.ndarray
) -> None:
    """Clear, in place, the pairs that also share a lower-numbered shard, so that each link is counted once."""
    offsets, shards = arrays.from_lists(tile["shards"])
    is_lower_shard = shards < tile["shard"][0].as_py()
    lower_shards, columns = np.unique(shards[is_lower_shard], return_inverse=True)
    is_member = np.zeros((tile.num_rows, len(lower_shards)), np.float32)
    is_member[arrays.parent_indices(offsets)[is_lower_shard], columns] = 1
    rows = np.flatnonzero(pair_mask.any(axis=1))
    pair_mask[rows] &= is_member[asking[rows]] @ is_member[asked].T == 0


def _sample_ground_truth(
    nodes: DataFrame, min_cosine: float, index: GraphIndexConfig
) -> DataFrame:
    """Return ``(node, expected)`` for a sample of at least ``index.audited_linked`` linked nodes, or all if fewer exist."""
    num_nodes = nodes.count()
    checkpointer = LoopCheckpointer()
    hash_bucket = pmod(xxhash64("fingerprint"), lit(num_nodes))
    ground_truth = create_literal_df(
        nodes.sparkSession, {"node": "bigint", "expected": "bigint"}, []
    )
    offset = 0
    num_linked = 0
    sample_size = index.audited_vectors
    while sample_size and offset < num_nodes and num_linked < index.audited_linked:
        counts = _count_exact_links(
            nodes,
            nodes.where(hash_bucket.between(offset, offset + sample_size - 1)),
            min_cosine,
        )
        ground_truth, metrics = checkpointer.advance(
            ground_truth.union(counts), linked=count("*")
        )
        offset = offset + sample_size
        num_linked = metrics["linked"]
        sample_size = min(2 * sample_size, _MAX_SAMPLE_GROWTH * index.audited_vectors)
    return ground_truth


def _count_exact_links(
    nodes: DataFrame, sample: DataFrame, min_cosine: float
) -> DataFrame:
    """Return ``(node, expected)`` link counts for the sampled nodes with links, by brute-force comparison with all rows."""
    broadcast_sample = share(
        nodes.sparkSession, sample.select("node", "space", "vector").toArrow()
    )

    def count_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        queries = broadcast_sample.value
        blocking_keys = queries["space"].to_numpy()
        link_counts = np.zeros(queries.num_rows, np.int64)
        for batch in batches:
            for key in np.intersect1d(blocking_keys, batch["space"]):
                targets = batch.filter(pc.equal(batch["space"], key))
                query_rows = np.flatnonzero(blocking_keys == key)
                points = to_unit_vectors(targets["vector"])
                for chunk in np.array_split(
                    query_rows, math.ceil(len(query_rows) / _AUDIT_BATCH_SIZE)
                ):
                    is_linked = (
                        to_unit_vectors(queries["vector"].take(chunk)) @ points.T
                        >= min_cosine
                    )
                    is_linked &= (
                        queries["node"].to_numpy()[chunk, None]
                        != targets["node"].to_numpy()
                    )
                    link_counts[chunk] += is_linked @ targets["weight"].to_numpy()
        yield pa.record_batch(
            {"node": queries["node"].to_numpy(), "expected": link_counts}
        ).filter(link_counts > 0)

    partial_counts = nodes.select("node", "space", "weight", "vector").mapInArrow(
        count_partition_links, "node bigint, expected bigint"
    )
    return partial_counts.groupBy("node").agg(F.sum("expected").alias("expected"))
