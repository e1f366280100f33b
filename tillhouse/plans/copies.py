"""Similarity joins treat each group of duplicates as one record. This module expands their results to member pairs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least

from tillhouse.plans.lineage import materialize
from tillhouse.plans.sizing import spread


def expand_group_pairs(group_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand group pairs ``(id, other_id)`` into member pairs ``(one, other)`` with ``one < other``.

    Extra columns of ``group_pairs`` are preserved. ``members`` has columns ``(id, member)``. A group paired
    with itself yields each pair of its members once.
    """
    members = materialize(members)
    left_expanded = spread(group_pairs.join(members, "id"))
    expanded = left_expanded.join(members.toDF("other_id", "other_member"), "other_id")
    is_unique_pair = (col("id") != col("other_id")) | (
        col("member") < col("other_member")
    )
    return expanded.where(is_unique_pair).select(
        least("member", "other_member").alias("one"),
        greatest("member", "other_member").alias("other"),
        *group_pairs.drop("id", "other_id").columns,
    )
