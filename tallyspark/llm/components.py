"""Connected components of a large graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.store import remove_written
from tallyspark.session import work_path


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node of its neighbourhood."""
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("near")).union(
        edges.select(F.col("low").alias("node"), F.col("high").alias("near"))
    )
    lowest = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("lowest"))
    return (
        both.where("near > node")
        .join(lowest, "node")
        .select(F.col("near").alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    turned = edges.join(lowest, "high").where("low > lowest").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
    return lowest.select("high", F.col("lowest").alias("low")).union(turned).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Name every node's component after its smallest node.

    ``edges`` has two integer columns ``a`` and ``b``; direction, repeats and
    self-links do not matter, and links with a missing end are ignored. The
    result has one row ``(node, component)`` for each node that a link joins
    to another; an empty edge table gives an empty result.

    Every round replaces the graph by one with the same components and
    shorter paths, until each node hangs directly on the smallest one. A hub
    is never gathered in one place: minima are pre-aggregated, and the join
    back is one that adaptive execution can split. Each round is written to
    the shared work folder and the one before it is removed.
    """
    spark = edges.sparkSession
    current = (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
    )
    path, seen = None, None
    while True:
        target = work_path(spark, "components")
        (current if path is None else _small_star(_large_star(current))).write.parquet(target)
        current = spark.read.schema("high long, low long").parquet(target)
        if path is not None:
            remove_written(spark, path)
        path = target
        state = current.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if state == seen or state[0] == 0:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        seen = state
