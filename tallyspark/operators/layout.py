"""File layout of tables: compaction and clustering.

Both rewrite a table to a new location with the same multiset of rows; the
caller swaps the new location in (see
:func:`tallyspark.sinks.catalog.swap_location`).
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.joins import small_side
from tallyspark.functions.text import qcol
from tallyspark.sources.files import _fs

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Ranks per clustering column are numbers of so many bits, and their limits come from about so many rows.
RANK_BITS = 8
RANKED_ROWS = 20_000


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes stored under a path, as the file system reports them."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def compact(
    df: DataFrame, target: str, input_bytes: int, partition_by: list[str] | None = None, target_file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Rewrite rows into fewer, larger files at ``target``.

    Without partition columns the rows go to ``ceil(bytes / target)`` files.
    With partition columns each partition value gets at most
    ``ceil(bytes_of_that_value / target)`` files: rows are spread by the value
    and a hash bucket whose range is proportional to the value's share of the
    rows (a small aggregate of row counts per value decides the ranges).
    """
    n_total = max(1, math.ceil(input_bytes / target_file_bytes))
    if not partition_by:
        df.repartition(n_total).write.mode("overwrite").parquet(target)
        return
    keys = [qcol(c) for c in partition_by]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
    total_rows = counts.agg(F.sum("__rows")).first()[0] or 0
    bytes_per_row = input_bytes / total_rows if total_rows else 0
    files = counts.select(
        *keys, F.greatest(F.lit(1), F.ceil(F.col("__rows") * F.lit(bytes_per_row) / F.lit(target_file_bytes))).cast("int").alias("__files")
    )
    n_parts = max(1, int(files.agg(F.sum("__files")).first()[0] or 1))
    named = files.select("__files", *[qcol(c).alias("__of_" + c) for c in partition_by])
    same = reduce(and_, [qcol(c).eqNullSafe(F.col("__of_" + c)) for c in partition_by])
    salted = df.join(small_side(named), same).withColumn(
        "__bucket", F.pmod(F.xxhash64(*[qcol(c) for c in df.columns]), F.col("__files"))
    )
    (
        salted.repartition(n_parts, *keys, F.col("__bucket"))
        .select(*[qcol(c) for c in df.columns])
        .write.mode("overwrite")
        .partitionBy(*partition_by)
        .parquet(target)
    )


def cluster_by(
    df: DataFrame, target: str, column: str, input_bytes: int, target_file_bytes: int = TARGET_FILE_BYTES, min_files: int = 1
) -> None:
    """Rewrite rows sorted by ``column`` into files with non-overlapping value ranges.

    Rows are range-partitioned on ``column`` and a hash of the row, so a hot
    value may span a file boundary instead of filling one oversized file, and
    sorted within each file so that min/max statistics let readers skip files
    and row groups.
    """
    n = max(min_files, math.ceil(input_bytes / target_file_bytes))
    tie = F.xxhash64(*[qcol(c) for c in df.columns]).alias("__tie")
    (
        df.withColumn("__tie", tie)
        .repartitionByRange(n, qcol(column), F.col("__tie"))
        .sortWithinPartitions(qcol(column), F.col("__tie"))
        .drop("__tie")
        .write.mode("overwrite")
        .parquet(target)
    )


def _rank(column: str, limits: list) -> Column:
    """How many of the sorted ``limits`` are at most the column's value, by binary search; 0 for a missing value."""
    if not limits:
        return F.lit(0)
    middle = len(limits) // 2
    above = _rank(column, limits[middle + 1 :]) + (middle + 1)
    return F.when(qcol(column) >= F.lit(limits[middle]), above).otherwise(_rank(column, limits[:middle]))


def curve_position(df: DataFrame, columns: list[str]) -> Column:
    """Position of a row on a curve that keeps rows together which are near each other in all ``columns``.

    Each value is replaced by its rank among equally large ranges of the
    column's values, and the ranks' bits are interleaved, highest first. The
    ranges come from a bounded number of rows; they shape the files and
    nothing else.
    """
    rows = df.select(*map(qcol, columns))
    share = min(1.0, RANKED_ROWS / max(1, rows.count()))
    seen = rows.sample(share, seed=1).limit(2 * RANKED_ROWS).collect()
    position = F.lit(0).cast("long")
    for place, column in enumerate(columns):
        values = sorted(row[place] for row in seen if row[place] is not None)
        steps = 1 << RANK_BITS
        limits = sorted({values[len(values) * i // steps] for i in range(1, steps)}) if values else []
        # equal shares of the rows lie between the limits, so a frequent value leaves its neighbours fewer ranks
        rank = _rank(column, limits) * (steps // (len(limits) + 1))
        for bit in range(RANK_BITS):
            at = bit * len(columns) + len(columns) - 1 - place
            position = position.bitwiseOR(F.shiftleft(F.shiftright(rank, bit).bitwiseAND(1).cast("long"), at))
    return position


def cluster_by_columns(
    df: DataFrame, target: str, columns: list[str], input_bytes: int, target_file_bytes: int = TARGET_FILE_BYTES, min_files: int = 1
) -> None:
    """Rewrite rows so that a filter on any one of ``columns`` can skip most files.

    The rows are laid out along a curve through all columns at once, so each
    file covers a narrow range of every column. At most seven columns.
    """
    n = max(min_files, math.ceil(input_bytes / target_file_bytes))
    order = ["__place", *columns, "__tie"]
    placed = df.withColumns({"__place": curve_position(df, columns), "__tie": F.xxhash64(*[qcol(c) for c in df.columns])})
    (
        placed.repartitionByRange(n, *map(qcol, order))
        .sortWithinPartitions(*map(qcol, order))
        .drop("__place", "__tie")
        .write.mode("overwrite")
        .parquet(target)
    )
