"""Match search filters against names using an inverted n-gram index instead of a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    exists,
    explode,
    flatten,
    length,
    lit,
    regexp_extract_all,
    rlike,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.patterns import (
    filter_to_regex,
    is_literal_filter,
    literal_runs,
)
from tillhouse.plans.lineage import materialize
from tillhouse.plans.sizing import hint_exploded_join, fits_broadcast, spread
from tillhouse.plans.skew import hot_keys_from_counts, skew_join

# Indexed n-gram sizes. Each filter uses the largest size that fits its literal text.
NGRAM_SIZES = (6, 3, 2, 1)


def match_filters(filters_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Return ``filter`` and the columns of ``names_df`` for each pair of a distinct ``filter`` and a matching ``text``.

    ``names_df`` must have a unique ``id``; filters and texts must be lowercase. A matching name must contain every
    n-gram of the filter's literal text, so each filter is checked only against names containing its rarest n-gram.
    """
    postings_df = spread(names_df).withColumn(
        "gram", explode(_name_ngrams(col("text")))
    )
    postings_df = postings_df.withColumn("gram", xxhash64("gram"))
    filter_ngrams_df = filters_df.withColumn("runs", literal_runs(col("filter")))
    filter_ngrams_df = filter_ngrams_df.select(
        "filter", explode(_filter_ngrams()).alias("gram")
    )
    filter_ngrams_df = materialize(
        filter_ngrams_df.withColumn("gram", xxhash64("gram"))
    )

    frequencies_df = _count_ngram_frequencies(
        postings_df, materialize(filter_ngrams_df.select("gram").distinct())
    )
    rarest_ngram = F.min(struct(zeroifnull("count").alias("names"), "gram"))
    anchors_df = (
        filter_ngrams_df.join(frequencies_df, "gram", "left")
        .groupBy("filter")
        .agg(rarest_ngram.alias("rarest"))
    )
    anchors_df = materialize(
        anchors_df.where(col("rarest.names") > 0).select(
            "filter",
            "rarest.gram",
            when(
                ~is_literal_filter(col("filter")), filter_to_regex(col("filter"))
            ).alias("regex"),
        )
    )
    if fits_broadcast(anchors_df):
        candidates_df = postings_df.join(broadcast(anchors_df), "gram")
    else:
        # Spark estimates the postings at their pre-explode size and would broadcast them without the merge hint.
        hot_ngrams = hot_keys_from_counts(frequencies_df, ["gram"], "count")
        candidates_df = skew_join(
            postings_df.select("id", "gram"),
            anchors_df.hint("merge"),
            ["gram"],
            hot=hot_ngrams,
        )
        candidates_df = candidates_df.join(hint_exploded_join(names_df), "id")
    text = col("text")
    is_match = when(col("regex").isNull(), text.contains(col("filter"))).otherwise(
        rlike(text, "regex")
    )
    return candidates_df.where(is_match).select("filter", *names_df.columns)


def _count_ngram_frequencies(postings_df: DataFrame, ngrams_df: DataFrame) -> DataFrame:
    """Count the names containing each given n-gram. Postings are aggregated map-side, so only counts are shuffled."""
    if fits_broadcast(ngrams_df):
        return materialize(
            postings_df.join(broadcast(ngrams_df), "gram", "left_semi")
            .groupBy("gram")
            .count()
        )
    return materialize(
        postings_df.groupBy("gram").count().join(ngrams_df.hint("merge"), "gram")
    )


def _ngrams(text: Column, size: int) -> Column:
    return regexp_extract_all(text, lit(f"(?s)(?=(.{{{size}}}))."), 1)


def _name_ngrams(text: Column) -> Column:
    """Return a name's distinct n-grams, plus the empty string so that wildcard-only filters can match."""
    return array_distinct(
        concat(*[_ngrams(text, size) for size in NGRAM_SIZES], array(lit("")))
    )


def _filter_ngrams() -> Column:
    def extract_ngrams(size: int) -> Column:
        ngrams = flatten(transform("runs", lambda run: _ngrams(run, size)))
        return when(
            exists("runs", lambda run: length(run) >= size), array_distinct(ngrams)
        )

    return coalesce(*[extract_ngrams(size) for size in NGRAM_SIZES], array(lit("")))
