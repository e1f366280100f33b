"""Exact substring deduplication: remove every long repeated passage using a bucketed suffix array.

Sorting suffixes makes identical passages adjacent (Lee et al., ACL 2022), but a full suffix array is many times larger
than the corpus. Instead, suffixes are partitioned so that all copies of a passage share a bucket (``suffix_buckets``),
and each task sorts its buckets sequentially with a difference-cover sample (``suffix_sort``). Bucket sizes are computed
first, so text is only shuffled for buckets that can contain a duplicate. A bucket too large for one task is treated as
a separate corpus and recursively repartitioned with longer anchors. Whole texts with the same SHA-256 are treated as
duplicates; everything else is compared byte by byte.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    first,
    get,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tillhouse.llm import arrays, words
from tillhouse.llm.bloom import BloomFilter
from tillhouse.llm.corpus import select_texts
from tillhouse.llm.suffix_buckets import RUNS_SCHEMA, compute_bucket_runs
from tillhouse.llm.suffix_sort import sort_suffixes
from tillhouse.llm.tasks import map_texts
from tillhouse.plans.lineage import materialize, materialize_with_metrics
from tillhouse.plans.sizing import MB
from tillhouse.plans.skew import hot_keys_from_counts, skew_join

# The anchor search window shrinks by this factor on each bucketing pass.
_WINDOW_SHRINK_FACTOR = 8
# Small buckets are grouped into blocks of about this many anchors, and sorted in batches of up to this many bytes.
_BLOCK_ANCHORS, _SORT_BYTES = 512, MB // 2


@dataclass(frozen=True)
class PassageConfig:
    """``min_bytes`` is the minimum passage length. Buckets with over ``bucket_anchors`` anchors are repartitioned."""

    min_bytes: int = 400
    bucket_anchors: int = 2_048

    @property
    def windows(self) -> list[int]:
        """Window size for each pass. At size 1 a bucket holds a single passage, which the final pass deduplicates."""
        windows = [self.min_bytes * 3 // 4 + 1]
        while windows[-1] > 1:
            windows.append(max(windows[-1] // _WINDOW_SHRINK_FACTOR, 1))
        return [*windows, 1]


def remove_repeated_passages(
    documents: DataFrame, config: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return ``(doc_id, n_bytes, removed, kept)`` for every row, treating texts as UTF-8 bytes.

    A byte is removed if it is part of a passage that also occurs elsewhere, either in another row (including duplicate
    rows) or in the same text (including overlaps). All occurrences are removed, and passages never span two texts.
    ``removed`` lists the merged ``(start, end)`` spans, end exclusive. ``kept`` holds the remaining bytes, and may
    contain partial multi-byte characters.
    """
    text_bytes = coalesce(col("text").cast("string"), lit("")).cast("binary")
    texts = select_texts(
        documents, "doc_id", xxhash64("doc_id").alias("holder"), text=text_bytes
    )
    texts = texts.withColumn("digest", _text_digest())
    distinct_texts, spans = _find_repeats(texts, config, config.windows)
    removals, metrics = materialize_with_metrics(_merge_spans(spans), count=count("*"))

    bloom_key = xxhash64("digest")
    candidates, unaffected = BloomFilter(removals, bloom_key, metrics["count"]).split(
        texts, bloom_key
    )
    hot_keys = hot_keys_from_counts(distinct_texts, ["digest"], "copies")
    joined = skew_join(
        candidates, removals, ["digest"], "left", hot=hot_keys, deal_by=["holder"]
    )
    return (
        joined.unionByName(unaffected, allowMissingColumns=True)
        .withColumn("removed", coalesce("removed", array()))
        .select(
            "doc_id",
            length("text").cast("bigint").alias("n_bytes"),
            "removed",
            _remaining_bytes().alias("kept"),
        )
    )


def _find_repeats(
    texts: DataFrame, config: PassageConfig, windows: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct texts and their unmerged repeated spans ``(digest, start, end)``.

    ``texts`` has columns ``(holder, digest, text)``, where ``holder`` is a hash that salts rows with identical text.
    Each text is read from the row with the smallest ``holder``.
    """
    prefix_len, window = config.min_bytes, windows[0]
    texts = texts.select("holder", "digest", "text").where(length("text") >= prefix_len)
    with_runs = map_texts(
        texts.withColumn("end", length("text")),
        lambda batch: [compute_bucket_runs(batch, prefix_len, window)],
        f"runs {RUNS_SCHEMA}",
    )
    distinct_texts = materialize(
        with_runs.groupBy("digest", "end")
        .agg(
            count("*").alias("copies"),
            F.min("holder").alias("holder"),
            first("runs").alias("runs"),
        )
        .withColumn("number", monotonically_increasing_id())
    )
    runs = distinct_texts.select("number", inline("runs"))
    is_oversized = (col("size") > config.bucket_anchors) & lit(len(windows) > 1)
    buckets, metrics = materialize_with_metrics(
        runs.groupBy("bucket")
        .agg(F.sum("anchors").alias("size"))
        .where(col("size") > 1),
        anchors=zeroifnull(F.sum("size")),
        crowded=count_if(is_oversized),
    )
    candidate_runs = skew_join(
        runs.drop("anchors"),
        buckets,
        ["bucket"],
        hot=hot_keys_from_counts(buckets, ["bucket"], "size"),
    )
    chunks = _extract_chunks(
        texts,
        distinct_texts,
        candidate_runs.withColumn("crowded", is_oversized).drop("size"),
        prefix_len,
    )

    block_id = pmod(xxhash64("bucket"), lit(metrics["anchors"] // _BLOCK_ANCHORS + 1))
    blocks = (
        chunks.where(~col("crowded"))
        .drop("crowded")
        .withColumn("block", block_id)
        .groupBy("block")
    )
    spans = blocks.applyInArrow(
        lambda block: _find_repeats_in_block(block, prefix_len),
        "digest binary, start int, end int",
    )
    spans = spans.unionByName(
        distinct_texts.where(col("copies") > 1).select(
            "digest", lit(0).alias("start"), "end"
        )
    )
    if metrics["crowded"]:
        spans = spans.unionByName(
            _find_repeats_in_chunks(chunks.where("crowded"), config, windows[1:])
        )
    return distinct_texts, spans


def _find_repeats_in_chunks(
    chunks: DataFrame, config: PassageConfig, windows: Sequence[int]
) -> DataFrame:
    """Search chunks as standalone texts, then map their repeated spans back to offsets in the source texts."""
    salt = xxhash64("digest", "start").alias("holder")
    chunk_texts = chunks.select(
        col("digest").alias("whole"), col("start").alias("origin"), salt, "text"
    )
    texts = materialize(chunk_texts.withColumn("digest", _text_digest()))
    chunk_spans = materialize(_merge_spans(_find_repeats(texts, config, windows)[1]))
    joined = skew_join(
        texts.select("whole", "origin", "digest"), chunk_spans, ["digest"]
    )
    source_bounds = [
        (col("origin") + col(name)).alias(name) for name in ("start", "end")
    ]
    return joined.select("whole", "origin", inline("removed")).select(
        col("whole").alias("digest"), *source_bounds
    )


def _extract_chunks(
    texts: DataFrame, distinct_texts: DataFrame, runs: DataFrame, prefix_len: int
) -> DataFrame:
    """Return ``(digest, bucket, crowded, start, text)`` per run, with only the bytes needed to compare its suffixes."""
    run = struct("bucket", "crowded", "start", "suffixes")
    runs_by_text = runs.groupBy("number").agg(collect_list(run).alias("runs"))
    keyed_runs, metrics = materialize_with_metrics(
        runs_by_text.join(
            distinct_texts.select("number", "holder", "digest"), "number"
        ).drop("number"),
        count=count("*"),
    )
    join_keys = ["holder", "digest"]
    candidates, _ = BloomFilter(keyed_runs, col("holder"), metrics["count"]).split(
        texts, col("holder")
    )
    chunk = substring("text", col("start") + 1, col("suffixes") + prefix_len - 1)
    with_text = (
        candidates.dropDuplicates(join_keys)
        .join(keyed_runs, join_keys)
        .select("digest", "text", inline("runs"))
    )
    return with_text.select("digest", "bucket", "crowded", "start", chunk.alias("text"))


def _find_repeats_in_block(chunks: pa.Table, prefix_len: int) -> pa.Table:
    chunks = chunks.sort_by("bucket").combine_chunks()
    bucket_offsets = arrays.run_offsets(chunks["bucket"].to_numpy())
    byte_offsets = arrays.counts_to_offsets(
        pc.binary_length(chunks["text"]).to_numpy()
    )[bucket_offsets[:-1]]
    batch_bounds = itertools.pairwise(
        bucket_offsets[arrays.run_offsets(byte_offsets // _SORT_BYTES)]
    )
    return pa.concat_tables(
        _find_repeated_spans(chunks[start:stop], prefix_len)
        for start, stop in batch_bounds
    )


def _find_repeated_spans(chunks: pa.Table, prefix_len: int) -> pa.Table:
    """Sort the suffixes of complete buckets and return the spans where adjacent suffixes share a prefix.

    Identical chunks are deduplicated before sorting.
    """
    encoded = chunks["text"].combine_chunks().dictionary_encode()
    utf8 = words.Utf8Buffer.of(encoded.dictionary)
    codes = encoded.indices.to_numpy()
    counts = np.diff(utf8.offsets) - prefix_len
    starts = arrays.concat_ranges(utf8.offsets[:-1], counts)
    chunk_ids = np.repeat(np.arange(len(counts)), counts)
    order, runs = sort_suffixes(utf8.data, starts, prefix_len)
    is_repeated = np.empty(len(starts), bool)
    is_repeated[order] = np.repeat(
        np.add.reduceat(np.bincount(codes)[chunk_ids[order]], runs[:-1]) > 1,
        np.diff(runs),
    )

    segments = arrays.run_offsets(chunk_ids, is_repeated)
    first_idx = segments[:-1][is_repeated[segments[:-1]]]
    last_idx = segments[1:][is_repeated[segments[:-1]]] - 1
    span_offsets = np.searchsorted(chunk_ids[first_idx], np.arange(len(counts) + 1))
    span_counts = np.diff(span_offsets)[codes]
    rows = np.repeat(np.arange(len(codes)), span_counts)
    spans = arrays.concat_ranges(span_offsets[codes], span_counts)
    shifts = (chunks["start"].to_numpy() - utf8.offsets[codes])[rows]
    bounds = np.array(
        [
            shifts + starts[first_idx[spans]],
            shifts + starts[last_idx[spans]] + prefix_len,
        ],
        np.int32,
    )
    return pa.table([chunks["digest"].take(rows), *bounds], ["digest", "start", "end"])


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into ``(digest, removed)``.

    Starts and ends are sorted independently, so there is a gap wherever a start exceeds the previous end.
    """
    bounds = spans.groupBy("digest").agg(
        *[sort_array(collect_list(name)).alias(name) for name in ("start", "end")]
    )
    starts = F.filter(
        "start", lambda start, i: coalesce(start > get("end", i - 1), lit(True))
    )
    ends = F.filter(
        "end", lambda end, i: coalesce(get("start", i + 1) > end, lit(True))
    )
    return bounds.select(
        "digest", arrays_zip(starts.alias("start"), ends.alias("end")).alias("removed")
    )


def _remaining_bytes() -> Column:
    starts = array_prepend("removed.end", 0)
    ends = array_append("removed.start", length("text"))
    # array_join supports strings but not binary values. The casts preserve the underlying bytes.
    parts = zip_with(
        starts,
        ends,
        lambda start, end: substring("text", start + 1, end - start).cast("string"),
    )
    return array_join(parts, "").cast("binary")


def _text_digest() -> Column:
    return unhex(sha2("text", 256))
