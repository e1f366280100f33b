"""Test suffix sorting and passage removal against brute-force substring enumeration."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_random_words,
    sort_rows,
    random_words,
)
from tillhouse.llm.repeated_passages import PassageConfig, remove_repeated_passages
from tillhouse.llm.suffix_buckets import compute_bucket_runs
from tillhouse.llm.suffix_sort import DIFFERENCE_COVERS, sort_suffixes


def brute_force_repeated_passages(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    substring_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        is_repeated = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if substring_counts[text[start : start + length]] > 1:
                is_repeated[start : start + length] = True
        spans = (
            np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, len(text), spans, np.frombuffer(text, np.uint8)[
            ~is_repeated
        ].tobytes()


def repetitive_bytes(rng, length):
    """Repeat a random block with rare mutations so that suffixes share long common prefixes."""
    block = rng.choices(b"\x00\x01\xff", k=rng.randint(1, 90))
    return bytes(
        rng.choice(b"\x00\x80") if rng.random() < 0.002 else byte
        for byte in (block * length)[:length]
    )


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("depth", [1, 2, 5, 13, 30, 61, 113, 170, 400])
def test_suffixes_are_sorted_and_grouped_by_prefix(depth):
    rng = random.Random(depth)
    for _ in range(5):
        text = repetitive_bytes(rng, 3_000)
        starts = np.array(rng.sample(range(len(text) - depth + 1), 2_000))
        order, run_offsets = sort_suffixes(text, starts, depth)
        prefixes = [text[start : start + depth] for start in starts[order]]
        assert sorted(order) == list(range(2_000)) and prefixes == sorted(prefixes)
        assert np.diff(run_offsets).tolist() == [
            len(list(group)) for _, group in itertools.groupby(prefixes)
        ]


@pytest.mark.parametrize("window", [1, 9, 31])
def test_each_suffix_is_in_one_run_and_equal_prefixes_share_a_bucket(window):
    rng, bucket_by_prefix = random.Random(window), {}
    random_bytes = rng.randbytes(40_000)
    texts = [
        random_bytes,
        random_bytes[7:47],
        random_bytes[20_001:],
        repetitive_bytes(rng, 9_000),
    ]
    for text, runs in zip(
        texts, compute_bucket_runs(pa.array(texts), 40, window).to_pylist()
    ):
        assignments = [
            (run["start"] + offset, run["bucket"])
            for run in runs
            for offset in range(run["suffixes"])
        ]
        assert [start for start, _ in assignments] == list(range(len(text) - 39))
        assert all(
            bucket_by_prefix.setdefault(text[start : start + 40], bucket) == bucket
            for start, bucket in assignments
        )


@pytest.mark.parametrize(
    "passages", [PassageConfig(), PassageConfig(40, bucket_anchors=4)]
)
def test_passage_removal_matches_brute_force(spark, everything_hot, passages):
    rng = random.Random(17)
    length = passages.min_bytes

    def random_hex(size):
        return rng.randbytes(size).hex()[:size]

    base = random_words(rng, 600)
    hot_passage = random_hex(3 * length)
    at_threshold = random_hex(length)
    too_short = random_hex(length - 1)
    split_passage = random_hex(length)
    texts = [" ".join(replace_random_words(rng, base, 4)) for _ in range(6)] + [
        random_hex(70) + hot_passage + random_hex(90) for _ in range(40)
    ]
    texts += [f"<{at_threshold}>", at_threshold, f"({too_short})", f"[{too_short}]"]
    texts += [
        split_passage,
        random_hex(length) + split_passage[:9],
        split_passage[9:] + random_hex(length),
    ]
    texts += [
        "y" * length,
        "z" * (length + 1),
        "ab" * length + random_hex(length),
        random_hex(9) + random_hex(length + 5) * 2,
    ]
    texts += [
        f"é{too_short[::-1]}é",
        f"©{too_short[::-1]}è",
        *[random_hex(2 * length)] * 30,
        random_hex(50_000),
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        *[(None, random_hex(length))] * 2,
        (0, random_hex(length)),
    ]

    result_rows = remove_repeated_passages(
        make_documents(spark, rows), passages
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(list, row.removed)), bytes(row.kept))
        for row in result_rows
    ]
    assert sort_rows(actual) == sort_rows(brute_force_repeated_passages(rows, length))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []
