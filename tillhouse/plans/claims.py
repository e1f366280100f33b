"""First-come, first-served allocation in which each claimant gets either all of their items or none."""

import itertools
from collections.abc import Iterator
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillhouse.plans.lineage import (
    LoopCheckpointer,
    materialize,
    materialize_with_metrics,
)
from tillhouse.plans.skew import skew_join

WON, LOST, OPEN = "won", "lost", "open"


def find_rejected_claimants(claims: DataFrame) -> DataFrame:
    """Return the claimants rejected when distinct ``(claimant, item)`` rows are processed in ascending claimant order.

    A claimant is rejected if any of their items went to an earlier claimant. Rejected claimants get nothing,
    which can unblock later ones, so outcomes form dependency chains. Each pass range-partitions the conflicting
    claims by claimant, and each task resolves the chains within its partition. The first partition is always
    fully resolved, so there are never more passes than partitions, and usually two or three.
    """
    rejected = claims.select("claimant").limit(0)
    checkpointer = LoopCheckpointer()
    while True:
        conflicts, metrics = checkpointer.advance(
            _find_conflicting_claims(claims), claims=count("*")
        )
        if not metrics["claims"]:
            return rejected
        sorted_claims = conflicts.repartitionByRange("claimant").sortWithinPartitions(
            "claimant"
        )
        outcomes, metrics = materialize_with_metrics(
            sorted_claims.mapInPandas(
                _resolve_claims_in_range, "claimant bigint, outcome string"
            ),
            open=count_if(col("outcome") == OPEN),
        )
        accepted, newly_rejected, unresolved = (
            outcomes.where(col("outcome") == outcome) for outcome in (WON, LOST, OPEN)
        )
        rejected = rejected.union(newly_rejected.select("claimant"))
        if not metrics["open"]:
            return rejected
        pending_claims = conflicts.join(unresolved, "claimant", "left_semi")
        allocated_items = conflicts.join(accepted, "claimant", "left_semi").select(
            "item"
        )
        rejected = materialize(
            rejected.union(
                pending_claims.join(allocated_items, "item", "left_semi")
                .select("claimant")
                .distinct()
            )
        )
        remaining_claims = pending_claims.join(
            rejected, "claimant", "left_anti"
        ).select("claimant", "item")
        claims, metrics = checkpointer.advance(remaining_claims, claims=count("*"))
        if not metrics["claims"]:
            return rejected


def _find_conflicting_claims(claims: DataFrame) -> DataFrame:
    item_stats = claims.groupBy("item").agg(
        F.min("claimant").alias("earliest"), count("*").alias("rivals")
    )
    return skew_join(claims, item_stats.where(col("rivals") > 1), ["item"]).select(
        "claimant", "item", "earliest"
    )


def _resolve_claims_in_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Resolve the claims in one sorted partition. Outcomes that depend on an earlier partition stay ``OPEN``."""
    rows = itertools.chain.from_iterable(
        batch.itertuples(index=False, name=None) for batch in batches
    )
    allocated_items = set()
    pending_items = set()
    outcomes = []
    for claimant, claimant_rows in itertools.groupby(rows, key=itemgetter(0)):
        _, items, earliest_claimants = zip(*claimant_rows)
        range_start = outcomes[0][0] if outcomes else claimant
        if not allocated_items.isdisjoint(items):
            outcome = LOST
        elif min(earliest_claimants) < range_start or not pending_items.isdisjoint(
            items
        ):
            outcome = OPEN
            pending_items.update(items)
        else:
            outcome = WON
            allocated_items.update(items)
        outcomes.append((claimant, outcome))
    if outcomes:
        yield pd.DataFrame(outcomes, columns=["claimant", "outcome"])
