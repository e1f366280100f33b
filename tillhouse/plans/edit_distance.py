"""Find all pairs of strings within edit distance 2 without a cross join.

Split the shorter string of a pair into five segments. Two edits affect at most two segments, so the other three
appear unchanged in the longer string at nearly the same offsets. Strings are therefore bucketed by each
combination of three segments. If a bucket is oversized, e.g. for names that differ only in a model code, its
strings share those three segments and the same step is applied to the remainder. There are no false negatives.
"""

import itertools
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    call_function,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    substr,
    when,
    xxhash64,
)

from tillhouse.plans.lineage import materialize, materialize_with_metrics
from tillhouse.plans.sizing import hint_exploded_join, spread
from tillhouse.sources.tables import union_all

MAX_EDITS = 2
NUM_SEGMENTS = 5
# Split a bucket further if each of its entries would need more than this many comparisons.
MAX_COMPARISONS = 256


def find_similar_pairs(
    texts_df: DataFrame, max_comparisons: int = MAX_COMPARISONS
) -> DataFrame:
    """Return ``(id, other_id, distance)`` with ``id < other_id``, given ``(id, text)`` rows with distinct texts."""
    # Each entry represents a string as a candidate match for strings with ``length`` remaining characters. It is
    # an ``anchor`` if it can be the shorter side of a pair. Only pairs that include an anchor are compared.
    length_diff = explode(sequence(lit(0), least(lit(MAX_EDITS), length("text"))))
    entries_df = (
        spread(texts_df)
        .withColumn("parity", _parity_signature(col("text")))
        .withColumn("surplus", length_diff)
    )
    entries_df = entries_df.select(
        "id",
        "parity",
        lit(0).cast("bigint").alias("bucket"),
        (length("text") - col("surplus")).alias("length"),
        col("text").alias("rest"),
        (col("surplus") == 0).alias("anchor"),
    )
    candidate_dfs = []
    while True:
        entries_df, metrics = materialize_with_metrics(
            _filter_shared_buckets(_split_buckets(entries_df), max_comparisons),
            crowded=count_if("crowded"),
        )
        candidate_dfs.append(_compare_candidates(entries_df.where(~col("crowded"))))
        if not metrics["crowded"]:
            break
        entries_df = spread(entries_df.where("crowded"))

    pairs_df = (
        union_all(candidate_dfs)
        .distinct()
        .join(texts_df, "id")
        .join(texts_df.toDF("other_id", "other_text"), "other_id")
    )
    distance = levenshtein("text", "other_text", MAX_EDITS)
    return pairs_df.select("id", "other_id", distance.alias("distance")).where(
        col("distance") >= 0
    )


def _enumerate_edit_layouts(length_diff: int) -> Iterator[tuple[int, int, int]]:
    """Yield each pair of segments that may contain the edits, with each possible shift of the text between them."""
    for first, second in itertools.combinations(range(NUM_SEGMENTS), 2):
        shifts = (
            [0]
            if second == first + 1
            else [shift for shift in (-1, 0, 1) if abs(length_diff - shift) <= 1]
        )
        yield from ((first, second, shift) for shift in shifts)


def _split_buckets(entries_df: DataFrame) -> DataFrame:
    def segment_offset(segment: Column) -> Column:
        return (segment * col("length") / NUM_SEGMENTS).cast("int")

    def substring(start: Column, end: Column) -> Column:
        return substr("rest", start + 1, end - start)

    layouts = array(
        *[
            lit([list(layout) for layout in _enumerate_edit_layouts(diff)])
            for diff in range(MAX_EDITS + 1)
        ]
    )
    length_diff = col("surplus")
    layouts_df = entries_df.withColumn("surplus", length("rest") - col("length"))
    layouts_df = layouts_df.withColumn("layout", explode(get(layouts, length_diff)))
    first, second, shift = (col("layout")[index] for index in range(3))
    start = segment_offset(first)
    end = segment_offset(first + 1) + shift
    next_start = segment_offset(second) + shift
    next_end = segment_offset(second + 1) + length_diff
    unedited_parts = (
        substring(lit(0), start),
        substring(end, next_start),
        substr("rest", next_end + 1),
    )
    return layouts_df.where((start <= end) & (next_start <= next_end)).select(
        "id",
        "parity",
        xxhash64("bucket", "length", first, second, *unedited_parts).alias("bucket"),
        (end - start + next_end - next_start - length_diff).alias("length"),
        concat(substring(start, end), substring(next_start, next_end)).alias("rest"),
        (col("anchor") & (shift == 0)).alias("anchor"),
    )


def _filter_shared_buckets(entries_df: DataFrame, max_comparisons: int) -> DataFrame:
    bucket_sizes_df = entries_df.groupBy("bucket").agg(
        count_if("anchor").alias("anchors"), count("*").alias("entries")
    )
    shared_buckets_df = materialize(
        bucket_sizes_df.where((col("anchors") > 0) & (col("entries") > 1)).drop(
            "entries"
        )
    )
    # With only two characters remaining, nearly every pair in a bucket matches, so splitting cannot help.
    is_oversized = (col("anchors") > max_comparisons) & (col("length") > MAX_EDITS)
    return entries_df.join(hint_exploded_join(shared_buckets_df), "bucket").select(
        *entries_df.columns, is_oversized.alias("crowded")
    )


def _parity_signature(text: Column) -> Column:
    """Build a 64-bit signature for prefiltering pairs. Each character flips one bit, so an edit changes at most two."""

    def flip_bit(acc: Column, character: Column) -> Column:
        return acc.bitwiseXOR(
            call_function(
                "shiftleft", lit(1).cast("bigint"), pmod(F.hash(character), 64)
            )
        )

    return aggregate(
        regexp_extract_all(text, lit("(?s)."), 0), lit(0).cast("bigint"), flip_bit
    )


def _compare_candidates(entries_df: DataFrame) -> DataFrame:
    anchors_df = entries_df.where("anchor").select(
        "bucket",
        *[col(name).alias(f"other_{name}") for name in ("id", "parity", "rest")],
    )
    is_unique_pair = when(col("anchor"), col("id") < col("other_id")).otherwise(
        col("id") != col("other_id")
    )
    passes_prefilter = (
        bit_count(col("parity").bitwiseXOR(col("other_parity"))) <= 2 * MAX_EDITS
    )
    is_match = when(
        passes_prefilter & is_unique_pair,
        levenshtein("rest", "other_rest", MAX_EDITS) >= 0,
    )
    matches_df = entries_df.join(anchors_df, "bucket").where(is_match)
    return matches_df.select(
        least("id", "other_id").alias("id"),
        greatest("id", "other_id").alias("other_id"),
    )
