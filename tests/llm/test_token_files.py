"""Tests for token files: lossless round trips and the ORC layout as seen by the native reader."""

import os
import random
import struct
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.orc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5
from tokenizers import Tokenizer

from tests.llm.texts import EDGE_CASE_ROWS, make_documents, sort_rows, random_words
from tests.support import collect_rows
from tillhouse.llm.encoding import Encoder
from tillhouse.llm.token_files import (
    OrcLayout,
    read_token_files,
    with_checksums,
    write_token_files,
)

WORD_LEVEL, BYTE_LEVEL = (
    os.path.join(os.environ["TOKENIZER_DIR"], name)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
)
FRAGMENTS = [*"aZ .,'_=<\n\t\x00\x1c\x85 ̸́　İΣ雑😀7", "'s", "word", "<|endoftext|>"]


@pytest.mark.parametrize(
    ("path", "by_words"), [(WORD_LEVEL, True), (BYTE_LEVEL, False)]
)
def test_encoder_matches_reference_tokenizer(path, by_words):
    tokenizer = Tokenizer.from_file(path)
    encoder = Encoder(Path(path).read_text(), 1, cached_words=500)
    assert encoder.by_words == by_words

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_token_ids_match(texts):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
        ]
        assert encoder(pa.array(texts)).to_pylist() == expected

    assert_token_ids_match()


def test_round_trip_returns_contiguous_stream_ordered_by_id(
    spark, tmp_path, everything_hot
):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(WORD_LEVEL)
    rows = [
        (
            rng.randrange(-(10**12), 10**12),
            " ".join(random_words(rng, rng.randrange(300))),
        )
        for _ in range(80)
    ]
    rows += [*EDGE_CASE_ROWS, *[(7, f"one hot id, text {i % 9}") for i in range(50)]]
    write_token_files(make_documents(spark, rows), str(tmp_path), WORD_LEVEL, 1)

    tokens_df = read_token_files(spark, str(tmp_path)).orderBy("start")
    actual = tokens_df.collect()
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    assert sort_rows((row.doc_id, row.tokens) for row in actual) == sort_rows(expected)
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *[row.start + len(row.tokens) for row in actual[:-1]],
    ]
    assert [
        (row.n_tokens, row.ids_crc32) for row in with_checksums(tokens_df).collect()
    ] == [
        (len(row.tokens), zlib.crc32(struct.pack(f"<{len(row.tokens)}I", *row.tokens)))
        for row in actual
    ]
    parts = [
        pyarrow.orc.read_table(path)
        for path in sorted(tmp_path.glob("documents/*.orc"))
    ]
    assert len(parts) > 1 and pa.concat_tables(parts)["tokens"].to_pylist() == [
        row.tokens for row in actual
    ]


def test_heavily_duplicated_row_is_spread_across_tasks(spark, tmp_path, everything_hot):
    write_token_files(
        make_documents(spark, [(1, "a"), *[(2, "b c")] * 900, (3, "d")]),
        str(tmp_path),
        WORD_LEVEL,
        1,
    )
    assert (
        max(
            pyarrow.orc.ORCFile(path).nrows for path in tmp_path.glob("documents/*.orc")
        )
        < 450
    )
    expected = [(1, 0), *[(2, start) for start in range(2, 2_702, 3)], (3, 2_702)]
    assert (
        collect_rows(read_token_files(spark, str(tmp_path)), "doc_id", "start")
        == expected
    )


def test_files_have_stripes_and_lookup_skips_rows_by_index_and_bloom_filter(
    spark, tmp_path
):
    documents = spark.range(0, 40_000, 2).select(
        col("id").alias("doc_id"), md5(F.hex("id")).alias("text")
    )
    layout = OrcLayout(stripe_bytes=64 << 10, bloom_error_rate=0.0001)
    write_token_files(documents, str(tmp_path), WORD_LEVEL, 1, layout)
    files = [pyarrow.orc.ORCFile(path) for path in tmp_path.glob("documents/*.orc")]
    assert sum(file.nstripes for file in files) > len(files)
    assert {(file.row_index_stride, file.file_version) for file in files} == {
        (1_000, "0.12")
    }

    def count_matched_and_scanned_rows(doc_id):
        lookup_df = spark.read.orc(str(tmp_path / "documents")).where(
            col("doc_id") == doc_id
        )
        num_matched = len(lookup_df.collect())
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return num_matched, scan.metrics().apply("numOutputRows").value()

    num_matched, num_scanned = count_matched_and_scanned_rows(12_344)
    assert num_matched == 1 and num_scanned <= 1_000
    assert count_matched_and_scanned_rows(12_345) == (0, 0)
    assert [
        row.doc_id
        for row in read_token_files(spark, str(tmp_path), [12_344, 12_345]).collect()
    ] == [12_344]


def test_empty_corpus_is_readable_and_not_overwritten(spark, tmp_path):
    write_token_files(make_documents(spark, []), str(tmp_path), WORD_LEVEL, 1)
    assert with_checksums(read_token_files(spark, str(tmp_path))).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            make_documents(spark, [(1, "a")]), str(tmp_path), WORD_LEVEL, 1
        )
