"""Small test corpora. All words, identifiers and credentials in this package are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

_SYLLABLES = "ba do fi gu ke la mo ni pé ra su tö vi wa".split()

# Rows that every operator must handle: null and duplicate ids, duplicate rows, blank and very long texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "😀"),
    (9005, "Twice the very same row"),
    (9005, "Twice the very same row"),
    (9005, "the same id with another text"),
    (None, "a text without an id"),
    (None, None),
    (-(2**63), "x" * 200_000),
    (2**63 - 1, "雑貨 ÉCOLE İstanbul\x00 á " * 3),
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row_key document score label size copies unit stratum spans blob digest kept count weight _salt".split()


def random_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words of one to four syllables."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def replace_random_words(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced."""
    edited = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited[index] = f"edit{rng.randrange(10**9)}"
    return edited


def make_documents(
    spark: SparkSession, rows: Sequence[tuple], extra_columns_ddl: str = ""
) -> DataFrame:
    """Build a multi-partition ``(doc_id, text, ...)`` DataFrame with extra columns to expose name collisions."""
    documents = make_df(
        spark, f"doc_id bigint, text string{extra_columns_ddl}", rows
    ).repartition(3)
    return documents.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows deterministically, even if they contain nulls or mixed types."""
    return sorted(map(tuple, rows), key=repr)


def reference_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest non-null id in each row's connected component. ``edges`` are pairs of row indices."""
    components = [{index} for index in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for index in merged:
                components[index] = merged
    return [
        min((ids[index] for index in members if ids[index] is not None), default=None)
        for members in components
    ]
