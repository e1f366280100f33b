"""A bounded-size Bloom filter that drops non-matching rows before a shuffle.

It is only used as a prefilter for an exact join. Beyond about 20 million keys it saturates and its false
positive rate rises, which affects performance but not correctness.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    zeroifnull,
)

from tillhouse.llm.tasks import share

MIN_SLOTS, MAX_SLOTS = 1 << 17, 1 << 21
# Each key sets four bits in one 64-bit slot. Its low 24 bits select the bit positions, and the next bits select the slot.
_BIT_SHIFTS, _SLOT_SHIFT = (0, 6, 12, 18), 24


class BloomFilter:
    """A Bloom filter over the 64-bit hashes in the ``key`` column of ``df``, sized for about ``count`` keys."""

    def __init__(self, df: DataFrame, key: Column, count: int):
        self._size = min(max(1 << count.bit_length(), MIN_SLOTS), MAX_SLOTS)
        by_slot = df.select(key.alias("key")).groupBy(
            self._slot(col("key")).alias("_slot")
        )
        self._slots = by_slot.agg(bit_or(_bits(col("key"))).alias("_bits"))

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose ``key`` may be in the set and rows whose key definitely is not."""
        keyed = df.withColumn("_key", key)
        joined = keyed.join(
            broadcast(self._slots), self._slot(col("_key")) == col("_slot"), "left"
        )
        might_contain = (
            _bits(col("_key")).bitwiseAND(bitwise_not(zeroifnull("_bits"))) == 0
        )
        return joined.where(might_contain).select(*df.columns), joined.where(
            ~might_contain
        ).select(*df.columns)

    def shared(self) -> Broadcast:
        """Broadcast the filter as a ``LocalBloomFilter`` for use inside tasks."""
        populated = self._slots.toArrow()
        slots = np.zeros(self._size, np.int64)
        slots[populated["_slot"].to_numpy()] = populated["_bits"].to_numpy()
        return share(self._slots.sparkSession, LocalBloomFilter(slots.view(np.uint64)))

    def _slot(self, key: Column) -> Column:
        return shiftrightunsigned(key, _SLOT_SHIFT).bitwiseAND(self._size - 1)


@dataclass(frozen=True)
class LocalBloomFilter:
    """An in-memory copy of a ``BloomFilter`` for use inside a task."""

    slots: np.ndarray

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned ``keys`` that may be in the set."""
        slots = self.slots[(keys.view(np.int64) >> _SLOT_SHIFT) & (len(self.slots) - 1)]
        indices = np.flatnonzero(slots != 0)
        for shift in _BIT_SHIFTS:
            bit = (keys[indices] >> np.uint64(shift)) & np.uint64(63)
            indices = indices[(slots[indices] >> bit) & np.uint64(1) != 0]
        return indices


def _bits(key: Column) -> Column:
    positions = [
        shiftrightunsigned(key, shift).bitwiseAND(63).cast("int")
        for shift in _BIT_SHIFTS
    ]
    masks = [
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    ]
    return functools.reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
