"""Tests for the helpers shared by several operators."""

import re

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, xxhash64

from tests.support import make_df, collect_rows
from tillhouse.llm import words
from tillhouse.llm.bloom import BloomFilter
from tillhouse.llm.calibration import Calibration
from tillhouse.llm.corpus import get_binary_labels, bounded_sample
from tillhouse.llm.tasks import slice_text_batches

TEXTS = st.lists(st.text("abAÉé 1\t\x0b\x1c —'😀", max_size=12), min_size=1, max_size=5)


def listed(tokens):
    return [
        tokens.occurrences[start:stop].to_pylist()
        for start, stop in zip(tokens.offsets, tokens.offsets[1:])
    ]


@given(TEXTS)
def test_words_and_terms_match_reference_regexes(texts):
    expected_words = [
        re.findall(r"[^\x20\x09-\x0D]+", text.replace("A", "a")) for text in texts
    ]
    assert listed(words.split_on_whitespace(pa.array(texts))) == expected_words
    assert words.count_whitespace_words(pa.array(texts)).tolist() == [
        len(doc_words) for doc_words in expected_words
    ]
    assert listed(words.terms(pa.array(texts))) == [
        regex.findall(r"[\pL\pN\pM]+", text.lower()) for text in texts
    ]


@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_are_equal_iff_shingles_are_equal(texts, width):
    tokens = words.split_on_whitespace(pa.array(texts))
    shingles = [
        tuple(doc_words[start : start + width])
        for doc_words in filter(None, listed(tokens))
        for start in range(max(len(doc_words) - width + 1, 1))
    ]
    hashes = words.shingles(tokens.offsets, tokens.hashes(), width)[1].tolist()
    assert (
        len(set(zip(shingles, hashes, strict=True)))
        == len(set(shingles))
        == len(set(hashes))
    )


def test_word_hashes_match_spark_xxhash64(spark):
    sample_words = ["", "a", "雑貨", "x" * 100]
    hashed_df = make_df(
        spark, "word string", [(word,) for word in sample_words]
    ).select("word", xxhash64("word"))
    assert dict(collect_rows(hashed_df)) == dict(
        zip(
            sample_words,
            words.hash_words(pa.array(sample_words)).view(np.int64).tolist(),
        )
    )


def test_batch_slices_are_bounded_and_preserve_all_rows():
    texts = ["a" * size for size in (10, 5_000, 0, 700, 700, 700, 0)]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_text_batches([pa.record_batch({"text": texts})], 1_000)
    ]
    assert sum(slices, []) == texts and all(
        len("".join(batch[:-1])) < 1_000 for batch in slices
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(50_000).select("id", xxhash64("id").alias("key"))
    bloom = BloomFilter(keys.where("id < 10000"), col("key"), 10_000)
    matched_ids, unmatched_ids = (
        {key for (key,) in collect_rows(df, "id")}
        for df in bloom.split(keys, col("key"))
    )
    assert (
        matched_ids >= set(range(10_000))
        and len(matched_ids) < 10_020
        and len(matched_ids) + len(unmatched_ids) == 50_000
    )
    assert (
        set(
            bloom.shared().value.passing(
                keys.toArrow()["key"].to_numpy().view(np.uint64)
            )
        )
        == matched_ids
    )


def test_calibration_pools_adjacent_violators():
    curve = Calibration.fit(
        np.array([4, 1, 2, 3, 3]),
        np.array([2, 0, 1, 0, 0]),
        np.array([2, 5, 1, 1, 2]),
        default=0,
    )
    assert curve(np.array([-9, 1, 2, 3, 3.5, 9])).tolist() == [
        0,
        0,
        0.25,
        0.25,
        0.625,
        1,
    ]


def test_binary_labels_exclude_null_invalid_and_conflicting_values(spark):
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 7),
        (5, 0),
        (5, None),
    ]
    assert collect_rows(
        get_binary_labels(
            make_df(spark, "doc_id bigint, toxic int", label_rows), "toxic"
        )
    ) == [(1, 1), (5, 0)]


def test_bounded_sample_respects_limit_and_keeps_all_rows_of_small_input(spark):
    assert 80 <= bounded_sample(spark.range(5_000), "id", 100).count() <= 100
    assert bounded_sample(spark.range(100), "id", 100).count() == 100
