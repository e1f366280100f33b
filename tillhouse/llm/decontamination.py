"""Detect short benchmark items in long documents using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is near zero for a short item in a long text. Items are therefore
partitioned by size, as in LSH Ensemble (Zhu et al., VLDB 2016). For each partition, a document is split into
windows of the partition's maximum item size. An item's MinHash value then collides with a window's with a known
probability, regardless of document length or where the item's shingles occur, and each partition uses enough
hash functions to make false negatives unlikely. Every candidate is verified against the full shingle sets.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    explode,
    monotonically_increasing_id,
    size,
    zeroifnull,
)

from tillhouse.llm import arrays, words
from tillhouse.llm.bloom import BloomFilter, LocalBloomFilter
from tillhouse.llm.corpus import row_key, select_texts, join_results
from tillhouse.llm.tasks import map_texts
from tillhouse.plans.lineage import materialize, materialize_with_metrics
from tillhouse.plans.sizing import MB
from tillhouse.plans.skew import skew_join

# Size partitions hold items of up to 16, 32, 64, ... shingles.
_MIN_WINDOW_SIZE = 16


@dataclass(frozen=True)
class ContainmentRule:
    """A document contains an item if it has at least ``min_percent`` of the item's distinct shingles.

    Shingles consist of ``shingle_words`` terms, ignoring case and punctuation; a shorter item is a single shingle.
    ``miss_chance`` bounds the probability that candidate generation misses a contained item.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_chance: float = 1e-6

    def hashes_needed(self, item_size: int, window_size: int) -> int:
        """Return the number of hash functions needed to meet ``miss_chance``. Both sizes are in shingles."""
        collision_probability = (
            self.min_percent / 100 * item_size / (item_size + window_size)
        )
        return math.ceil(
            math.log(self.miss_chance) / math.log1p(-collision_probability)
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
) -> DataFrame:
    """Return ``(doc_id, item_id, item_shingles, shared_shingles, containment)`` for each item a document contains.

    ``benchmark`` has ``item_id`` and ``text``, and can be any size. Items and documents without terms never
    match. Duplicate rows in either table are reported once.
    """
    return _find_matches(documents, benchmark, rule).drop("row_key")


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
) -> DataFrame:
    """Return the rows of ``documents`` that contain no benchmark item."""
    contaminated = materialize(
        _find_matches(documents, benchmark, rule).select("row_key").distinct()
    )
    return join_results(documents, contaminated, "left_anti").select("document.*")


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, rule: ContainmentRule
) -> DataFrame:
    items, totals = _sketch_benchmark(benchmark, rule)
    # There is one partition per shingle width and power-of-two window size.
    partitions = [
        tuple(row)
        for row in items.groupBy("width", "window").agg(F.max(size("minima"))).collect()
    ]
    minhash_filter = BloomFilter(items, explode("minima"), totals["minima"]).shared()
    shingle_filter = BloomFilter(
        items, explode("shingles"), totals["shingles"]
    ).shared()

    probed = map_texts(
        select_texts(documents, "doc_id", row_key()),
        lambda texts: _probe_bloom_filters(
            texts, partitions, minhash_filter.value, shingle_filter.value
        ),
        "minima array<bigint>, found array<bigint>",
        MB // 2,
    )
    candidate_docs = materialize(
        probed.where(size("minima") > 0).dropDuplicates(["row_key"])
    )
    collisions = skew_join(
        candidate_docs.select("row_key", explode("minima").alias("minimum")),
        materialize(items.select("item", explode("minima").alias("minimum"))),
        ["minimum"],
    )
    candidate_pairs = materialize(collisions.select("row_key", "item").distinct())
    pairs_with_docs = candidate_pairs.join(candidate_docs.drop("minima"), "row_key")
    overlaps = skew_join(
        pairs_with_docs,
        items.select("item", "item_id", "shingles"),
        ["item"],
        hot=candidate_pairs,
    ).select(
        "row_key",
        "doc_id",
        "item_id",
        size("shingles").cast("bigint").alias("item_shingles"),
        size(array_intersect("found", "shingles"))
        .cast("bigint")
        .alias("shared_shingles"),
    )
    matches = overlaps.where(
        100 * col("shared_shingles") >= rule.min_percent * col("item_shingles")
    )
    return matches.withColumn(
        "containment", col("shared_shingles") / col("item_shingles")
    )


def _sketch_benchmark(
    benchmark: DataFrame, rule: ContainmentRule
) -> tuple[DataFrame, dict]:
    sketches = map_texts(
        select_texts(benchmark, "item_id").distinct(),
        lambda texts: _sketch_items(texts, rule),
        "width int, window bigint, shingles array<bigint>, minima array<bigint>",
    )
    return materialize_with_metrics(
        sketches.where(col("width") > 0).withColumn(
            "item", monotonically_increasing_id()
        ),
        minima=zeroifnull(F.sum(size("minima"))),
        shingles=zeroifnull(F.sum(size("shingles"))),
    )


def _sketch_items(texts: pa.Array, rule: ContainmentRule) -> list[tuple]:
    terms = words.terms(texts)
    sketches = []
    for hashes in np.split(terms.hashes(), terms.offsets[1:-1]):
        if not len(hashes):
            sketches.append((0, 0, [], []))
            continue
        width = min(len(hashes), rule.shingle_words)
        unique_shingles = np.unique(
            words.shingles(np.array([0, len(hashes)]), hashes, width)[1]
        )
        window_size = max(
            _MIN_WINDOW_SIZE, 1 << (len(unique_shingles) - 1).bit_length()
        )
        multipliers = _hash_functions(
            window_size, rule.hashes_needed(len(unique_shingles), window_size)
        )
        minhashes = np.array(
            [(unique_shingles * multiplier).min() for multiplier in multipliers]
        )
        sketches.append(
            (
                width,
                window_size,
                unique_shingles.view(np.int64),
                minhashes.view(np.int64),
            )
        )
    return list(zip(*sketches))


def _probe_bloom_filters(
    texts: pa.Array,
    partitions: list[tuple],
    minhash_filter: LocalBloomFilter,
    shingle_filter: LocalBloomFilter,
) -> list[pa.Array]:
    """Return each text's window MinHash values and shingles that pass the benchmark Bloom filters."""
    terms = words.terms(texts)
    hashes = terms.hashes()
    minhash_hits, shingle_hits = [], []
    for width in {width for width, _, _ in partitions}:
        offsets, shingles = words.shingles(terms.offsets, hashes, width)
        hit_indices = shingle_filter.passing(shingles)
        shingle_hits.append(
            (np.searchsorted(offsets, hit_indices, "right") - 1, shingles[hit_indices])
        )
        for _, window_size, hash_count in (
            partition for partition in partitions if partition[0] == width
        ):
            window_offsets = arrays.counts_to_offsets(
                -(-np.diff(offsets) // window_size)
            )
            text_indices = arrays.parent_indices(window_offsets)
            starts = (
                offsets[text_indices]
                + (np.arange(len(text_indices)) - window_offsets[text_indices])
                * window_size
            )
            for multiplier in _hash_functions(window_size, hash_count):
                minhashes = np.minimum.reduceat(shingles * multiplier, starts)
                hit_indices = minhash_filter.passing(minhashes)
                minhash_hits.append((text_indices[hit_indices], minhashes[hit_indices]))
    return [
        _group_by_text(minhash_hits, len(texts)),
        _group_by_text(shingle_hits, len(texts)),
    ]


def _hash_functions(window_size: int, count: int) -> np.ndarray:
    """Return the multipliers of a size partition's first ``count`` hash functions. Size partitions never share one."""
    return arrays.permutation_multipliers(count, np.uint64) * np.uint64(
        2 * window_size + 1
    )


def _group_by_text(
    chunks: list[tuple[np.ndarray, np.ndarray]], num_texts: int
) -> pa.ListArray:
    text_indices = np.concatenate(
        [np.empty(0, np.int64), *(chunk[0] for chunk in chunks)]
    )
    values = np.concatenate([np.empty(0, np.uint64), *(chunk[1] for chunk in chunks)])
    return arrays.to_lists(
        arrays.counts_to_offsets(np.bincount(text_indices, minlength=num_texts)),
        values[np.argsort(text_indices)],
    )
