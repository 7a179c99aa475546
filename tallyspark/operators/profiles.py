"""Comparing what the columns of two layers hold most often, from small stored profiles.

A profile lists the most frequent values of each column with estimated counts.
It is taken in one pass by sketches that merge, and its size does not depend on
the layer's. Two layers are then compared without reading either again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import compare_text, qcol

# A sketch that tracks so many values is off by less than 0.05% of the rows.
TRACKED = 8000
# Values listed per column: all that at least 0.1% of the rows hold are among them.
LISTED = 2000
# Sketches are first merged in so many groups, so that no task merges those of all partitions.
GROUPS = 64


def profile(df: DataFrame, exclude: list[str] | None = None) -> DataFrame:
    """The most frequent values of every column, as comparison text, with NULL as a value.

    Columns: ``column_name``, ``value``, ``count`` (estimated within 0.05% of the
    rows) and ``rows``, the exact number of rows. An empty table has no profile rows.
    """
    fields = [f for f in df.schema if f.name not in (exclude or [])]
    texts = df.select(*[compare_text(qcol(f.name), f.dataType).alias(f"c{i}") for i, f in enumerate(fields)])
    names = [f"c{i}" for i in range(len(fields))]
    group = F.pmod(F.spark_partition_id(), F.lit(GROUPS)).alias("part")
    sketches = texts.groupBy(group).agg(F.count("*").alias("rows"), *[F.expr(f"approx_top_k_accumulate({c}, {TRACKED})").alias(c) for c in names])
    # grouped by a constant, so that an empty table gives no row instead of a sketch of nothing
    merged = sketches.groupBy(F.lit(0).alias("all")).agg(F.sum("rows").alias("rows"), *[F.expr(f"approx_top_k_combine({c}, {TRACKED})").alias(c) for c in names])
    lists = [F.struct(F.lit(f.name).alias("column_name"), F.expr(f"approx_top_k_estimate({c}, {LISTED})").alias("top")) for f, c in zip(fields, names)]
    return (
        merged.select("rows", F.inline(F.array(*lists)))
        .select("column_name", "rows", F.inline("top").alias("value", "count"))
        .select("column_name", "value", "count", "rows")
    )


def compare_profiles(source: DataFrame, dest: DataFrame, share: float = 0.01) -> DataFrame:
    """Values that at least ``share`` of either layer's rows hold in a column, with both estimated counts.

    Every such value appears; one whose share is lower by a tenth or more does
    not, for shares from 1% up. A value that a profile does not list counts 0.
    """
    both = source.withColumn("side", F.lit(0)).unionByName(dest.withColumn("side", F.lit(1)))
    count = lambda side: F.coalesce(F.sum(F.when(F.col("side") == side, F.col("count"))), F.lit(0)).cast("long")
    # halfway between the two limits, so that an estimate may be off either way
    frequent = F.max(F.col("count") >= F.col("rows") * F.lit(0.95 * share))
    found = both.groupBy("column_name", "value").agg(count(0).alias("source_count"), count(1).alias("destination_count"), frequent.alias("frequent"))
    return found.where("frequent").drop("frequent")
