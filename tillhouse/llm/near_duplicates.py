"""Near-duplicate detection using min-max hashing (Ji et al., ICDM 2013), verified on the full shingle sets.

A signature stores both the minimum and the maximum hash under each permutation. Each matches between two sets with
probability equal to their Jaccard similarity, so half as many permutations as MinHash give an unbiased estimate with
slightly lower variance. Signatures are split into LSH bands, and sets that match on a band share a bucket.

Candidate pairs are never materialized. Identical sets are first deduplicated into one node. Each node is then compared
with its representative (``home``), the most central node in its buckets, which resolves a near-duplicate cluster of
any size with one comparison per member. The remaining pairs in a bucket are compared exactly, in tiles of bounded size.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm import arrays, words
from tillhouse.llm.bloom import BloomFilter
from tillhouse.llm.corpus import pack_documents, row_key, select_texts
from tillhouse.llm.groups import UnionFind, assign_component_ids
from tillhouse.llm.tasks import map_texts
from tillhouse.plans.lineage import materialize, materialize_with_metrics
from tillhouse.plans.skew import skew_join

# Permutations per band. Each contributes a minimum and a maximum hash.
_BAND_PERMUTATIONS = 3
# A set takes one tile slot per this many shingles, rounded up.
_SHINGLES_PER_SLOT = 1_024


@dataclass(frozen=True)
class SimilarityRule:
    """Two documents match if the Jaccard similarity of their shingle sets is at least ``min_percent`` percent.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. ``miss_chance`` is the probability that a pair exactly at the
    threshold shares no bucket (a false negative). ``tile_sets`` is the number of sets on each side of a tile.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_chance: float = 1e-5
    tile_sets: int = 256

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to keep the false negative rate within ``miss_chance``."""
        band_match_prob = (self.min_percent / 100) ** (2 * _BAND_PERMUTATIONS)
        return (
            1
            if band_match_prob == 1
            else math.ceil(math.log(self.miss_chance) / math.log1p(-band_match_prob))
        )

    def links(
        self,
        intersection_size: Column | np.ndarray,
        size: Column | int,
        other_size: Column | np.ndarray,
    ) -> Column | np.ndarray:
        """Return whether sets with the given sizes and ``intersection_size`` meet the Jaccard threshold."""
        return 100 * intersection_size >= self.min_percent * (
            size + other_size - intersection_size
        )


def near_duplicate_groups(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every row of ``documents``.

    ``component_id`` is the minimum ``doc_id`` in the row's connected component, including the row itself, and
    ``kept`` flags the rows with that id. A text without words matches nothing. A null id is used only if the
    component has no non-null id.
    """
    return _assign_groups(documents, rule).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each near-duplicate group. Identical rows are deduplicated too."""
    candidates = _assign_groups(documents, rule).where("kept")
    ungrouped_key = when(col("group").isNull(), col("row_key"))
    retained_keys = materialize(
        candidates.groupBy("group", ungrouped_key)
        .agg(F.min("row_key").alias("row_key"))
        .select("row_key")
    )
    # Deduplicate before the join so that each task shuffles a heavily duplicated row only once.
    return (
        pack_documents(documents)
        .dropDuplicates(["row_key"])
        .join(retained_keys, "row_key", "left_semi")
        .select("document.*")
    )


def min_max_signatures(
    offsets: np.ndarray, shingles: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Return one signature row per set, holding its minimum and maximum hash under each permutation in order."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    non_empty = np.flatnonzero(np.diff(offsets))
    signatures = np.zeros((len(offsets) - 1, num_permutations, 2), np.uint32)
    for index, multiplier in enumerate(
        arrays.permutation_multipliers(num_permutations, np.uint32)
    ):
        permuted = values * multiplier
        signatures[non_empty, index, 0] = np.minimum.reduceat(
            permuted, offsets[non_empty]
        )
        signatures[non_empty, index, 1] = np.maximum.reduceat(
            permuted, offsets[non_empty]
        )
    return signatures.reshape(len(signatures), -1)


def _assign_groups(documents: DataFrame, rule: SimilarityRule) -> DataFrame:
    texts = select_texts(documents, "doc_id", row_key())
    sketch_schema = "n_shingles bigint, fingerprint binary, buckets array<bigint>"
    sketches = materialize(
        map_texts(texts, lambda batch: _compute_sketches(batch, rule), sketch_schema)
    )
    nodes = materialize(
        sketches.where(col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min(xxhash64("row_key")).alias("holder"),
            first("buckets").alias("buckets"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    candidates = _compare_with_representatives(
        _find_candidates(nodes, texts, rule), rule
    )
    representative_edges = candidates.where("side.settled").select(
        "node", col("side.home").alias("other")
    )
    groups = assign_component_ids(
        nodes.drop("holder", "buckets"),
        representative_edges.unionByName(_find_remaining_edges(candidates, rule)),
    )

    grouped = skew_join(sketches.drop("buckets"), groups, ["fingerprint"], "left")
    component_id = coalesce("component_id", "doc_id")
    return grouped.withColumns(
        {"component_id": component_id, "kept": component_id.eqNullSafe(col("doc_id"))}
    )


def _find_candidates(
    nodes: DataFrame, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return ``(node, home, buckets, shingles)`` for nodes that share a bucket, omitting singleton buckets."""
    memberships = nodes.select("node", explode("buckets").alias("bucket"))
    collisions = materialize(
        skew_join(
            memberships,
            memberships.groupBy("bucket").count().where(col("count") > 1),
            ["bucket"],
        )
    )
    # The node with the largest total bucket size is the most representative of its group.
    centralities = collisions.groupBy("node").agg(
        F.sum("count").alias("centrality"), collect_list("bucket").alias("buckets")
    )
    bucket_leaders = (
        centralities.select(
            explode("buckets").alias("bucket"),
            struct("centrality", "node").alias("leader"),
        )
        .groupBy("bucket")
        .agg(F.max("leader").alias("leader"))
    )
    representatives = (
        skew_join(collisions.drop("count"), bucket_leaders, ["bucket"])
        .groupBy("node")
        .agg(
            F.max("leader")["node"].alias("home"),
            collect_list("bucket").alias("buckets"),
        )
    )
    candidates, metrics = materialize_with_metrics(
        representatives.join(nodes.select("node", "fingerprint", "holder"), "node"),
        count=count("*"),
    )
    candidate_texts, _ = BloomFilter(candidates, col("holder"), metrics["count"]).split(
        texts, xxhash64("row_key")
    )
    shingle_sets = map_texts(
        candidate_texts.select(xxhash64("row_key").alias("holder"), "text"),
        lambda batch: _compute_shingle_columns(batch, rule),
        "fingerprint binary, shingles array<bigint>",
    )
    join_keys = ["holder", "fingerprint"]
    return materialize(
        candidates.join(shingle_sets.dropDuplicates(join_keys), join_keys).drop(
            *join_keys
        )
    )


def _compare_with_representatives(
    candidates: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Add a ``side`` struct: each node's representative (``home``) and whether it is or matches that node (``settled``)."""
    representative_sets = candidates.select(
        col("node").alias("home"), col("shingles").alias("home_shingles")
    )
    members = candidates.where(col("node") != col("home")).select(
        "node", "home", "shingles"
    )
    intersection_size = F.size(array_intersect("shingles", "home_shingles")).cast(
        "bigint"
    )
    is_match = rule.links(
        intersection_size, F.size("shingles").cast("bigint"), F.size("home_shingles")
    )
    unmatched = skew_join(
        members, representative_sets, ["home"], deal_by=["node"]
    ).where(~is_match)
    unmatched_flags = materialize(unmatched.select("node", lit(True).alias("loose")))
    side = struct("home", col("loose").isNull().alias("settled"))
    return candidates.join(unmatched_flags, "node", "left").select(
        "node", side.alias("side"), "buckets", "shingles"
    )


def _find_remaining_edges(candidates: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return edges connecting the matching nodes in each bucket, skipping pairs that matched the same representative."""
    num_slots = ceil(F.size("shingles") / _SHINGLES_PER_SLOT).alias("places")
    memberships = materialize(
        candidates.select("node", "side", num_slots, explode("buckets").alias("bucket"))
    )
    bucket_sides = memberships.select("bucket", col("side").alias("other")).distinct()
    side, other_side = col("side"), col("other")
    block_key = xxhash64(least(side, other_side), greatest(side, other_side)).alias(
        "meeting"
    )
    block_members = materialize(
        skew_join(memberships, bucket_sides, ["bucket"])
        .where((side != other_side) | ~side["settled"])
        .select(
            "node",
            "places",
            block_key,
            (side <= other_side).alias("left"),
            (side >= other_side).alias("right"),
        )
        .distinct()
    )
    grid_shapes = block_members.groupBy("meeting").agg(
        _strip_count("left", rule).alias("rows"),
        _strip_count("right", rule).alias("columns"),
    )
    assignments = skew_join(block_members, grid_shapes, ["meeting"]).select(
        "node", "meeting", inline(_tile_assignments())
    )
    tiles = assignments.join(
        candidates.select("node", "shingles").hint("merge"), "node"
    ).groupBy("meeting", "row", "column")
    return tiles.applyInArrow(
        lambda tile: _link_tile(tile, rule), "node bigint, other bigint"
    )


def _strip_count(side_col: str, rule: SimilarityRule) -> Column:
    """Return the number of tile rows or columns to partition one side of a comparison block into."""
    return least(
        ceil(F.sum(when(col(side_col), col("places"))) / rule.tile_sets),
        count_if(side_col),
    )


def _tile_assignments() -> Column:
    """Return a node's tiles in a comparison block: one grid row for a left node, one grid column for a right node.

    A side compared with itself needs only the tiles on and above the diagonal.
    """
    node_row, node_column = (
        pmod(xxhash64("node"), col(count_col)) for count_col in ("rows", "columns")
    )
    left_tiles = transform(
        sequence(lit(0), col("columns") - 1),
        lambda column: _tile_assignment(node_row, column, True),
    )
    right_tiles = transform(
        sequence(lit(0), col("rows") - 1),
        lambda row: _tile_assignment(row, node_column, False),
    )
    self_join_tiles = F.filter(
        concat(left_tiles, right_tiles), lambda tile: tile["row"] <= tile["column"]
    )
    return (
        when(~col("right"), left_tiles)
        .when(~col("left"), right_tiles)
        .otherwise(self_join_tiles)
    )


def _tile_assignment(row: Column, column: Column, is_left: bool) -> Column:
    return struct(
        row.alias("row"), column.alias("column"), lit(is_left).alias("is_left")
    )


def _link_tile(tile: pa.Table, rule: SimilarityRule) -> pa.Table:
    """Compare a tile's left sets with its right sets and return a spanning forest of the matches."""
    tile = tile.sort_by("is_left")
    num_right = tile.num_rows - int(tile["is_left"].to_numpy().sum())
    offsets, shingles = arrays.from_lists(tile["shingles"])
    unique_shingles, codes = np.unique(shingles, return_inverse=True)
    sizes = np.diff(offsets)
    right_codes = codes[: offsets[num_right]]
    forest = UnionFind(tile["node"].to_numpy())
    for left_index in range(num_right, tile.num_rows):
        if forest.is_joined(left_index, np.arange(num_right)):
            continue
        in_left_set = np.zeros(len(unique_shingles), bool)
        in_left_set[codes[offsets[left_index] : offsets[left_index + 1]]] = True
        intersection_sizes = np.add.reduceat(
            in_left_set[right_codes], offsets[:num_right], dtype=np.int64
        )
        forest.join(
            left_index,
            np.flatnonzero(
                rule.links(intersection_sizes, sizes[left_index], sizes[:num_right])
            ),
        )
    return forest.edges()


def _compute_shingle_sets(
    texts: pa.Array, rule: SimilarityRule
) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Return each text's sorted distinct shingles, as offsets and values, and a 128-bit fingerprint of each set."""
    tokens = words.split_on_whitespace(texts)
    offsets, shingles = words.distinct(
        *words.shingles(tokens.offsets, tokens.hashes(), rule.shingle_words)
    )
    return (
        offsets,
        shingles,
        [
            xxhash.xxh3_128_digest(shingle_set.tobytes())
            for shingle_set in np.split(shingles, offsets[1:-1])
        ],
    )


def _compute_shingle_columns(texts: pa.Array, rule: SimilarityRule) -> list:
    offsets, shingles, fingerprints = _compute_shingle_sets(texts, rule)
    return [fingerprints, arrays.to_lists(offsets, shingles)]


def _compute_sketches(texts: pa.Array, rule: SimilarityRule) -> list:
    offsets, shingles, fingerprints = _compute_shingle_sets(texts, rule)
    signatures = min_max_signatures(offsets, shingles, rule.bands * _BAND_PERMUTATIONS)
    buckets = np.tile(
        arrays.permutation_multipliers(rule.bands, np.uint64), (len(texts), 1)
    )
    for values in signatures.reshape(len(texts), rule.bands, -1).transpose(2, 0, 1):
        buckets = arrays.mix_hash64(buckets + values)
    return [np.diff(offsets), fingerprints, arrays.matrix_to_lists(buckets)]
