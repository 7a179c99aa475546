"""Filters small enough for every task that tell most unwanted keys apart from wanted ones."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of a filter, 8 MB. A fuller filter lets more unwanted keys through, which costs time and changes no result.
FILTER_BITS = 1 << 26
PAGE_BITS = 1 << 15  # bits that Spark's bitmap aggregate holds


class KeyFilter:
    """Bloom filter over well-mixed 64-bit keys, with two bits for each."""

    def __init__(self, keys: DataFrame, size: int = FILTER_BITS):
        """Set the bits of the column ``key`` in Spark and gather the filter of ``size`` bits, a power of two."""
        both = F.array(*(F.expr(f"shiftrightunsigned(key, {shift}) & {size - 1}") for shift in (0, 32)))
        pages = (
            keys.select(F.explode(both).alias("bit"))
            .groupBy(F.expr(f"bit div {PAGE_BITS}").alias("page"))
            .agg(F.expr(f"bitmap_construct_agg(bit % {PAGE_BITS})").alias("bits"))
        )
        self.bits = np.zeros((size // PAGE_BITS, PAGE_BITS // 8), dtype=np.uint8)
        for row in pages.collect():
            self.bits[row["page"]] = np.frombuffer(row["bits"], dtype=np.uint8)

    def has(self, keys: np.ndarray) -> np.ndarray:
        bits, found = self.bits.ravel(), np.ones(len(keys), dtype=bool)
        for shift in (0, 32):
            bit = keys >> np.uint64(shift) & np.uint64(len(bits) * 8 - 1)
            found &= (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        return found
