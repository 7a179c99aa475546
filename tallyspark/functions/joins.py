"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size of a side that is broadcast on request.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a frame's optimised plan (no job is run)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def small_side(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Mark a join side for broadcast only when its estimated size is within ``limit_bytes``.

    Beyond the limit the frame is returned unmarked, so Spark plans a shuffle
    join (and adaptive execution may still broadcast it from measured sizes).
    """
    return F.broadcast(df) if estimated_bytes(df) <= limit_bytes else df


def growing_side(df: DataFrame) -> DataFrame:
    """Mark a join side that grows with the data, so that it is shuffled and never broadcast.

    Spark judges a table by the size of its files. Repetitive tables, such as
    master data, can take up a hundred times as much memory once they are read.
    """
    return df.hint("merge")


def input_bytes(df: DataFrame) -> int:
    """Estimated size of all tables that a frame reads (no job is run); sources of unknown size count as empty."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    unknown = int(df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes())
    return sum(size for size in sizes if size < unknown)
