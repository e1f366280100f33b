"""Skew-tolerant row numbers, running totals, lag values and quantiles.

A window function sorts each group in a single task, so only non-skewed groups use one directly. A hot group, or a
whole table, is range-partitioned instead. Each partition is scanned independently and then combined with the
aggregates of the preceding partitions.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tillhouse.plans.lineage import materialize
from tillhouse.plans.skew import HotKeys, find_hot_keys, skew_join

SortOrder = Sequence[Column | str]
Aggregates = Mapping[str, tuple[Callable[[Column], Column], Column]]

# Functions that merge two partial results of each supported aggregate. Null means "no rows".
_COMBINERS = {
    F.sum: lambda left, right: coalesce(left + right, left, right),
    F.max: greatest,
}
_RANGE_COLUMN = "_range"
# The low bits of ``monotonically_increasing_id`` hold the row index within a partition.
_ROWS_PER_TASK = 1 << 33


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    *steps: Aggregates,
    start: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row.

    Each step maps new column names to ``(F.sum or F.max, value)`` and may reference columns from earlier steps.
    The first row of a group gets null. ``order_by`` must be unique within a group; with no ``keys`` the whole
    table is one group. To get the previous row, take the maximum of a struct that starts with ``order_by``.

    ``start`` has at most one row per key, such as stored state. It is left-joined first, in the same shuffle.
    """
    if not keys:
        return _scan_in_ranges(df, keys, order_by, steps)
    hot = find_hot_keys(df, keys) if hot is None else hot
    regular_df, skewed_df = hot.split(df) if hot else (df, None)
    if start is not None:
        regular_df = regular_df.join(start, list(keys), "left")
    for step in steps:
        regular_df = regular_df.withColumns(
            _aggregate_over_window(step, _preceding_window(keys, order_by))
        )
    if not hot:
        return regular_df
    if start is not None:
        # This broadcasts one row per hot key.
        skewed_df = skewed_df.join(broadcast(hot.split(start)[1]), list(keys), "left")
    return regular_df.unionByName(_scan_in_ranges(skewed_df, keys, order_by, steps))


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: SortOrder,
    keys: Sequence[str] = (),
    after: Column | int = 0,
) -> DataFrame:
    """Add the bigint column ``output_col`` with consecutive row numbers per group, starting at ``after + 1``."""
    count_step = {output_col: (F.sum, lit(1))}
    if keys:
        numbered_df = with_preceding_aggregates(df, keys, order_by, count_step)
    else:
        # Number the rows of each sorted partition during the write to avoid a second shuffle for a window.
        position_cols = {
            _RANGE_COLUMN: spark_partition_id(),
            output_col: monotonically_increasing_id() % _ROWS_PER_TASK,
        }
        partitioned_df = materialize(
            df.repartitionByRange(*order_by)
            .sortWithinPartitions(*order_by)
            .withColumns(position_cols)
        )
        has_multiple_ranges = len(partitioned_df.inputFiles()) > 1
        numbered_df = (
            _add_range_prefix_aggregates(
                partitioned_df, partitioned_df, keys, count_step
            )
            if has_multiple_ranges
            else partitioned_df
        ).drop(_RANGE_COLUMN)
    return numbered_df.withColumn(output_col, zeroifnull(output_col) + 1 + after)


def max_id_subquery(df: DataFrame, id_col: str) -> Column:
    """Return a scalar subquery for the maximum id, or 0 if the table is empty."""
    return df.select(zeroifnull(F.max(id_col))).scalar()


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows per group, numbered in ``rank_col``. Spark limits each group before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= k)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, **quantiles: Fraction
) -> DataFrame:
    """Return each group's non-null count as ``size`` and, for each quantile q, the value at rank ceil(q * size)."""
    histogram_df = materialize(
        df.where(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    hot = find_hot_keys(histogram_df, keys)
    group_sizes_df = histogram_df.groupBy(*keys).agg(F.sum("count").alias("size"))
    cumulative_df = with_preceding_aggregates(
        histogram_df, keys, [value_col], {"smaller": (F.sum, col("count"))}, hot=hot
    )
    cumulative_count = zeroifnull("smaller") + col("count")
    quantile_exprs = [
        F.min(
            when(
                cumulative_count * q.denominator >= col("size") * q.numerator,
                col(value_col),
            )
        ).alias(name)
        for name, q in quantiles.items()
    ]
    return (
        skew_join(cumulative_df, group_sizes_df, keys, hot=hot)
        .groupBy(*keys, "size")
        .agg(*quantile_exprs)
    )


def _scan_in_ranges(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, steps: Sequence[Aggregates]
) -> DataFrame:
    # Range boundaries vary between evaluations, so materialize the partition assignment first.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _RANGE_COLUMN, spark_partition_id()
        )
    )
    has_multiple_ranges = len(partitioned_df.inputFiles()) > 1
    for index, step in enumerate(steps):
        if has_multiple_ranges and index > 0:
            partitioned_df = materialize(partitioned_df)
        partial_df = partitioned_df.withColumns(
            _aggregate_over_window(
                step, _preceding_window([_RANGE_COLUMN, *keys], order_by)
            )
        )
        partitioned_df = (
            _add_range_prefix_aggregates(partial_df, partitioned_df, keys, step)
            if has_multiple_ranges
            else partial_df
        )
    return partitioned_df.drop(_RANGE_COLUMN)


def _add_range_prefix_aggregates(
    partial_df: DataFrame,
    partitioned_df: DataFrame,
    keys: Sequence[str],
    step: Aggregates,
) -> DataFrame:
    totals_df = partitioned_df.groupBy(_RANGE_COLUMN, *keys).agg(
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in step.items()]
    )
    prefix_window = _preceding_window(keys, [_RANGE_COLUMN])
    join_key = struct(_RANGE_COLUMN, *keys)
    prefix_df = totals_df.select(
        join_key.alias("_piece"),
        struct(
            *[
                agg_fn(name).over(prefix_window).alias(name)
                for name, (agg_fn, _) in step.items()
            ]
        ).alias("_carry"),
    )
    combined_cols = {
        name: _COMBINERS[agg_fn](col("_carry")[name], col(name))
        for name, (agg_fn, _) in step.items()
    }
    # Groups are contiguous, so the broadcast has at most (shuffle partitions + hot keys) rows.
    joined_df = partial_df.join(broadcast(prefix_df), join_key == col("_piece"))
    return joined_df.withColumns(combined_cols).drop("_piece", "_carry")


def _preceding_window(keys: Sequence[str], order_by: SortOrder) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_over_window(step: Aggregates, window: WindowSpec) -> dict[str, Column]:
    return {name: agg_fn(value).over(window) for name, (agg_fn, value) in step.items()}
