"""JSON Lines documents of any size: ``{"kind": ..., "subject": ..., "document": {"name": [...], ...}}``.

A document is never collected into a single row. Its entries are sorted and streamed to the file as tab-terminated
fragments. JSON parsers treat the tabs as whitespace, while ``read_entries`` uses them as delimiters.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    isnotnull,
    isnull,
    lag,
    lit,
    ltrim,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    rtrim,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillhouse.plans.lineage import materialize
from tillhouse.plans.ordering import with_preceding_aggregates
from tillhouse.sources.tables import FRAGMENT_OPTIONS, union_all

_ENTRY_COLUMNS = ("subject", "place", "entry")
# The low bits of ``monotonically_increasing_id`` hold the row index within a partition.
_ROWS_PER_TASK = 1 << 33


def build_document_fragments(
    kind: str, subjects_df: DataFrame, members: Mapping[str, DataFrame]
) -> DataFrame:
    """Build fragments, to be written in "text" format, for one document per distinct ``subject``, sorted by subject.

    ``members`` maps each JSON member name to ``(subject, place, entry)`` rows. A member with no rows becomes ``[]``.
    """
    fragment_dfs = []
    for index, (name, entries_df) in enumerate(members.items()):
        envelope = to_json(struct(lit(kind).alias("kind"), "subject"))
        prefix = (
            lit("],")
            if index
            else concat(rtrim(envelope, lit("}")), lit(',"document":{'))
        )
        member_header = concat(prefix, lit(f"{json.dumps(name)}:["))
        # ``to_json`` only serializes arrays and objects, so wrap the entry in an array and strip the brackets.
        entry_json = regexp_replace(to_json(array("entry")), r"\A\[|\]\z", "")
        fragment_dfs.append(
            subjects_df.select("subject", lit(2 * index), lit(None), member_header)
        )
        fragment_dfs.append(
            entries_df.toDF(*_ENTRY_COLUMNS).select(
                "subject", lit(2 * index + 1), "place", entry_json
            )
        )
    fragment_dfs.append(
        subjects_df.select("subject", lit(2 * len(members)), lit(None), lit("]}}"))
    )

    sort_cols = ["subject", "part", "place"]
    materialized_df = materialize(
        union_all(df.toDF(*sort_cols, "text") for df in fragment_dfs),
        compression="zstd",
    )
    partitioned_df = materialized_df.repartitionByRange("subject")
    needs_comma = lag("part").over(
        Window.partitionBy("subject").orderBy("part", "place")
    ) == col("part")
    sorted_df = partitioned_df.withColumn(
        "comma", when(needs_comma, ",")
    ).sortWithinPartitions(*sort_cols)
    needs_newline = (col("row") % _ROWS_PER_TASK > 0) & (col("part") == 0)
    value = concat_ws("", when(needs_newline, "\n"), "comma", "text")
    return sorted_df.withColumn("row", monotonically_increasing_id()).select(
        value.alias("value")
    )


def read_entries(
    spark: SparkSession, folders: Sequence[str], entry_schema: str
) -> DataFrame:
    """Read documents as ``(kind, subject, member, place, is_entry, entry)``. ``place`` increases within a document.

    Returns one row per entry, parsed with ``entry_schema``, plus one row per array, including empty arrays.
    """
    text = ltrim(col("value"), lit("\n,"))
    is_document_start = text.startswith('{"kind":') & text.endswith("[")
    is_array_start = text.endswith("[")
    envelope = from_json(concat(text, lit("]}}")), "kind string, subject string")
    fragments_df = materialize(
        spark.read.options(**FRAGMENT_OPTIONS)
        .text(list(folders))
        .where(text != "]}}")
        .select(
            xxhash64("_metadata.file_path").alias("file"),
            struct(
                "_metadata.file_block_start", monotonically_increasing_id().alias("row")
            ).alias("place"),
            when(is_document_start, envelope).alias("of"),
            when(is_array_start, regexp_extract(text, r'"(\w+)":\[\z', 1)).alias(
                "member"
            ),
            when(~is_array_start, from_json(text, entry_schema)).alias("entry"),
        )
    )
    forward_fill_step = {
        f"last_{name}": (F.max, when(isnotnull(name), struct("place", name)))
        for name in ("of", "member")
    }
    filled_df = with_preceding_aggregates(
        fragments_df, ["file"], ["place"], forward_fill_step
    ).withColumn("of", coalesce("of", "last_of.of"))
    member = coalesce("member", "last_member.member").alias("member")
    return filled_df.select(
        "of.*", member, "place", isnull("member").alias("is_entry"), "entry"
    )
