"""Mix sources to target weights using the cube method of balanced sampling (Deville and Tillé, Biometrika 2004).

If a source's target is 1.4 times its size, each document gets one copy, plus a second with probability 0.4.
Independent draws would miss the target by about the square root of the source's size. Instead, the inclusion
probabilities follow a random walk in the null space of two constraints, the source's word count and document count,
until they reach 0 or 1. The walk is a martingale, so each document's inclusion probability is preserved.

This *flight phase* runs on small cells and leaves at most two undecided documents per cell. These are pooled and the
phase is repeated (Chauvet, 2009), so the *landing phase* rounds at most two documents regardless of source size.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    col,
    explode,
    floor,
    isnan,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm import words
from tillhouse.llm.corpus import row_key, select_texts
from tillhouse.llm.tasks import map_texts
from tillhouse.plans.lineage import materialize, materialize_with_metrics
from tillhouse.plans.ordering import number_rows, with_preceding_aggregates
from tillhouse.plans.sizing import shuffle_partition_count
from tillhouse.plans.skew import HotKeys, hot_keys_from_counts, skew_join
from tillhouse.sources.tables import union_all

# Probabilities within this tolerance of 0 or 1 are treated as decided.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MixConfig:
    """Sampling settings for a source mix.

    ``share`` is the target word count as a multiple of the corpus's, and ``max_copies`` caps the copies per document.
    ``cell_documents`` is the average number of documents per flight-phase cell and must be at least 4.
    """

    share: float = 1.0
    max_copies: int = 3
    seed: int = 0
    cell_documents: int = 256


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``weights`` round-robin to sources in code point order, nulls last."""
    numbered = number_rows(
        materialize(documents.select("source").distinct()),
        "place",
        [asc_nulls_last("source")],
    )
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source",
        lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def plan_mix(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return ``(doc_id, size, source_size, target, copies)`` for every row of ``documents``.

    ``documents`` must also have a ``source`` column. ``size`` is the word count, splitting on ASCII whitespace.
    Targets are proportional to each source's ``weight`` in ``weights``. Null is treated as a regular source, and
    sources without a positive weight get no copies. Each target is capped at ``max_copies`` times the source's size,
    and the excess is redistributed. A source deviates from its target by at most half the size of its longest
    document. The plan is deterministic for the same rows and seed.
    """
    plan, _ = _plan_copies(documents, weights, config)
    return plan.select("doc_id", "size", "source_size", "target", "copies")


def mix_sources(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the rows of ``documents``, each replicated to the number of copies that ``plan_mix`` assigns it."""
    plan, hot_units = _plan_copies(documents, weights, config)
    copy_counts = (
        plan.where(col("copies") > 0)
        .groupBy("unit")
        .agg(F.sum("copies").alias("copies"))
    )
    deduplicated = documents.select(
        _sampling_unit_key(), struct("*").alias("document")
    ).dropDuplicates(["unit"])
    return _replicate_rows(
        deduplicated.join(copy_counts, "unit"), "copies", hot_units
    ).select("document.*")


def run_flight_phase(
    sizes: np.ndarray, probs: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Move all but at most two probabilities to 0 or 1, preserving their sum and their size-weighted sum.

    Each step consumes one of the uniform ``draws`` and decides at least one document. The longest undecided document
    gets the largest update while many others can still offset it, which leaves short ones for the landing phase.
    """
    probs = probs.copy()
    for draw in draws:
        undecided = np.flatnonzero(_is_fractional(probs))
        if len(undecided) <= 2:
            break
        direction = _balanced_direction(sizes[undecided])
        forward = _max_step_size(probs[undecided], direction)
        backward = _max_step_size(probs[undecided], -direction)
        probs[undecided] += direction * (
            forward if draw * (forward + backward) < backward else -backward
        )
    return probs


def run_landing_phase(sizes: np.ndarray, probs: np.ndarray) -> np.ndarray:
    """Round the remaining probabilities to minimize the word count error, breaking ties by document count error."""
    undecided = np.flatnonzero(_is_fractional(probs))
    rounded = probs.copy()

    def compute_errors(rounding: tuple[int, ...]) -> tuple[float, float]:
        errors = rounding - probs[undecided]
        return abs(errors @ sizes[undecided]), abs(errors.sum())

    rounded[undecided] = min(
        itertools.product((0, 1), repeat=len(undecided)), key=compute_errors
    )
    return rounded


def _plan_copies(
    documents: DataFrame, weights: DataFrame, config: MixConfig
) -> tuple[DataFrame, HotKeys]:
    """Return the ``copies`` of every row, and the hot sampling units that have too many duplicates for one task."""
    texts = select_texts(documents, "doc_id", _sampling_unit_key(), _stratum_key())
    word_counts = map_texts(
        texts, lambda batch: [words.count_whitespace_words(batch)], "size bigint"
    )
    units = materialize(
        word_counts.groupBy("unit", "stratum", "doc_id", "size").count()
    )
    sources, max_documents = _compute_source_targets(units, weights, config)
    hot_strata = hot_keys_from_counts(sources, ["stratum"], "documents")
    hot_units = hot_keys_from_counts(units, ["unit"], "count")

    # Number the duplicate rows so that each gets its own random draws.
    rows = _replicate_rows(
        skew_join(units, sources, ["stratum"], hot=hot_strata), "count", hot_units
    )
    sampling_rate = least(
        zeroifnull(try_divide("target", "source_size")), lit(config.max_copies)
    )
    num_cells = ceil(col("documents") / config.cell_documents)
    row_hash = xxhash64(lit(config.seed), "unit", "repeat")
    undecided = rows.withColumns(
        {
            "copies": floor(sampling_rate),
            "chance": sampling_rate % 1,
            "luck": row_hash,
            "cells": num_cells,
            "cell": pmod(row_hash, num_cells),
        }
    ).drop("count", "repeat", "documents")

    decided, fan_in = [], config.cell_documents // 2
    for level in itertools.count():
        flight_result = materialize(_run_flight_phase_per_cell(undecided, level))
        decided.append(flight_result.where(col("chance") == 0))
        if max_documents <= config.cell_documents * fan_in**level:
            return union_all(decided), hot_units
        merged_cells = {
            "cells": ceil(col("cells") / fan_in),
            "cell": floor(col("cell") / fan_in),
        }
        undecided = flight_result.where(col("chance") > 0).withColumns(merged_cells)


def _replicate_rows(units: DataFrame, count_col: str, hot_units: HotKeys) -> DataFrame:
    """Replicate each row ``count_col`` times, numbered in ``repeat``. Hot units are salted across all partitions."""

    def explode_copies(df: DataFrame, start: Column, step: int) -> DataFrame:
        return df.select(
            *units.columns,
            explode(sequence(start, count_col, lit(step))).alias("repeat")
        )

    if not hot_units:
        return explode_copies(units, lit(1), 1)
    regular_rows, hot_rows = hot_units.split(units)
    num_partitions = shuffle_partition_count(units.sparkSession)
    salted = hot_rows.withColumn(
        "share", explode(sequence(lit(1), least(count_col, lit(num_partitions))))
    )
    repartitioned = salted.repartition(num_partitions, "unit", "share")
    return explode_copies(regular_rows, lit(1), 1).unionByName(
        explode_copies(repartitioned, col("share"), num_partitions)
    )


def _compute_source_targets(
    units: DataFrame, weights: DataFrame, config: MixConfig
) -> tuple[DataFrame, int]:
    """Return ``(stratum, documents, source_size, target)`` and the maximum document count of any source."""
    positive_weights = weights.where((col("weight") > 0) & ~isnan("weight"))
    stratum_weights = positive_weights.groupBy(_stratum_key()).agg(
        F.max("weight").alias("weight")
    )
    totals = units.groupBy("stratum").agg(
        F.sum("count").alias("documents"),
        F.sum(col("size") * col("count")).alias("source_size"),
    )
    sources, metrics = materialize_with_metrics(
        totals.join(stratum_weights, "stratum", "left").withColumn(
            "cap", col("source_size") * config.max_copies
        ),
        words=zeroifnull(F.sum("source_size")),
        most_documents=zeroifnull(F.max("documents")),
        capacity=zeroifnull(F.sum(when(col("weight").isNotNull(), col("cap")))),
    )
    # Water-filling: sources reach their caps in order of cap / weight. Treating each source in turn as the first
    # uncapped one gives a candidate number of words per unit of weight, and the largest candidate is the solution.
    cap_ratio_desc = [(col("cap") / col("weight")).desc(), "stratum"]
    running_sums = {
        "roomier_cap": (F.sum, col("cap")),
        "roomier_weight": (F.sum, col("weight")),
    }
    ranked = with_preceding_aggregates(
        sources.where(col("weight").isNotNull()), [], cap_ratio_desc, running_sums
    )
    capped_words = metrics["capacity"] - zeroifnull("roomier_cap") - col("cap")
    uncapped_weight = zeroifnull("roomier_weight") + col("weight")
    words_per_weight = ranked.select(
        F.max((metrics["words"] * config.share - capped_words) / uncapped_weight)
    ).scalar()
    target = least(
        col("cap").cast("double"), zeroifnull(col("weight") * words_per_weight)
    )
    targets = sources.select(
        "stratum", "documents", "source_size", target.alias("target")
    )
    return materialize(targets), metrics["most_documents"]


def _run_flight_phase_per_cell(df: DataFrame, level: int) -> DataFrame:
    """Run the flight phase on each cell. Decided rows get ``chance`` 0, with any extra copy added to ``copies``."""

    def sample_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("luck")
        sizes, probs, draws = (
            cell[name].to_numpy() for name in ("size", "chance", "draw")
        )
        probs = run_flight_phase(sizes, probs, draws)
        if cell["cells"][0].as_py() == 1:
            probs = run_landing_phase(sizes, probs)
        updated_columns = {
            "copies": cell["copies"].to_numpy() + (probs >= 1 - _TOLERANCE),
            "chance": np.where(_is_fractional(probs), probs, 0.0),
        }
        return pa.table(
            {name: updated_columns.get(name, cell[name]) for name in columns}
        )

    columns = df.columns
    draw = shiftrightunsigned(xxhash64("luck", lit(level)), 11) / 2.0**53
    return (
        df.withColumn("draw", draw)
        .groupBy("stratum", "cell")
        .applyInArrow(sample_cell, df.schema.toNullable())
    )


def _stratum_key() -> Column:
    """Encode the source as a non-null join key."""
    return to_json(array("source")).alias("stratum")


def _sampling_unit_key() -> Column:
    return row_key().withField("source_hash", xxhash64(_stratum_key())).alias("unit")


def _is_fractional(probs: np.ndarray) -> np.ndarray:
    return (probs > _TOLERANCE) & (probs < 1 - _TOLERANCE)


def _balanced_direction(sizes: np.ndarray) -> np.ndarray:
    """Project the longest document's basis vector onto the null space of both constraints.

    That projection is zero if all other documents have the same size, in which case one of them is used instead.
    """
    deviations = sizes - sizes.mean()
    pivot = (
        sizes.argmax() if np.count_nonzero(sizes > sizes.min()) > 1 else sizes.argmin()
    )
    direction = -1 / len(sizes) - deviations * (
        deviations[pivot] / (deviations @ deviations or 1)
    )
    direction[pivot] += 1
    return direction


def _max_step_size(probs: np.ndarray, direction: np.ndarray) -> float:
    """Return the largest step along ``direction`` that keeps all probabilities within [0, 1]."""
    return 1 / (direction / ((direction > 0) - probs)).max()
