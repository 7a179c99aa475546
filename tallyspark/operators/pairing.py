"""Pairing rows of two tables that have no common key and differ in a few columns."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.joins import small_side
from tallyspark.functions.text import qcol
from tallyspark.session import work_path


def _digest(columns: list[str]) -> Column:
    """128 bits that tell rows apart by ``columns``; a missing value differs from an empty one."""
    values = [part for c in columns for part in (qcol(c), qcol(c).isNull())]
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *reversed(values)).alias("b"))


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def surplus_rows(source: DataFrame, dest: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that one side holds more often, each copy on its own, with ``_side`` 0 for the source and 1 for the destination.

    Equal rows of the two sides cancel out one for one. Counts per distinct
    row are compared first; only rows with different counts are read again.
    """
    both = source.withColumn("_side", F.lit(0)).unionByName(dest.withColumn("_side", F.lit(1))).withColumn("_row", _digest(columns))
    more = F.sum(1 - 2 * F.col("_side"))
    unequal = both.groupBy("_row").agg(more.alias("_more")).where("_more <> 0").select(F.col("_row").alias("_of_row"), "_more")
    left = both.join(unequal, F.col("_row") == F.col("_of_row")).where((F.col("_more") > 0) == (F.col("_side") == 0))
    copy = F.row_number().over(Window.partitionBy("_row").orderBy(F.lit(0)))
    return left.withColumn("_copy", copy).where(F.col("_copy") <= F.abs("_more")).drop("_copy", "_more", "_of_row", "_row")


def pair_rows(source: DataFrame, dest: DataFrame, columns: list[str], most_changes: int = 2) -> DataFrame:
    """Pair each surplus row with one of the other side that differs in as few columns as possible.

    Both sides have ``columns`` as comparable text and an ``id``. Rows that
    differ in ``k`` columns agree in all others, so each row is looked up under
    every choice of ``k`` columns left out, for ``k`` from one up. Rows of both
    sides that meet are paired in turn, never all with all, and a row that meets
    several takes one. This is repeated until no two free rows meet: then no
    free row could have had a nearer partner.

    Returns ``source_id``, ``dest_id`` and ``changed_columns``, comma-joined in
    the order of ``columns``; a row without partner has a missing id and no
    changed columns.
    """
    rows = _stored(surplus_rows(source, dest, columns).withColumn("_n", F.monotonically_increasing_id()), "surplus")
    free, pairs = rows.select("_n", "_side", *columns), None
    for changes in range(1, most_changes + 1):
        left_out = list(combinations(columns, changes))
        keys = [F.struct(F.lit(i).alias("choice"), _digest([c for c in columns if c not in out]).alias("rest")) for i, out in enumerate(left_out)]
        looked_up = _stored(free.select("_n", "_side", F.explode(F.array(*keys)).alias("key")), "lookups")
        while True:
            meeting = looked_up.groupBy("key").agg(F.min("_side").alias("lo"), F.max("_side").alias("hi")).where("lo <> hi").select("key")
            turn = F.row_number().over(Window.partitionBy("key", "_side").orderBy("_n"))
            placed = looked_up.join(meeting, "key", "left_semi").withColumn("turn", turn)
            side = lambda number, name: placed.where(F.col("_side") == number).select("key", "turn", F.col("_n").alias(name))
            offers = side(0, "s").join(side(1, "d"), ["key", "turn"])
            # each source row keeps one offer, then each destination row; the least pair of all always stays
            chosen = offers.groupBy("s").agg(F.min("d").alias("d")).groupBy("d").agg(F.min("s").alias("s")).select("s", "d")
            chosen = _stored(chosen, "pairs")
            if chosen.isEmpty():
                break
            pairs = chosen if pairs is None else pairs.union(chosen)
            taken = small_side(chosen.select(F.explode(F.array("s", "d")).alias("_n")))
            looked_up = _stored(looked_up.join(taken, "_n", "left_anti"), "lookups")
            free = free.join(taken, "_n", "left_anti")
        free = _stored(free, "free-rows")
    named = lambda name: rows.select(F.col("_n").alias(name[0]), F.col("id").alias(f"{name}_id"), *(qcol(c).alias(f"_{name}_{c}") for c in columns))
    alone = free.select("_n").join(rows, "_n").select(
        F.when(F.col("_side") == 0, F.col("id")).alias("source_id"),
        F.when(F.col("_side") == 1, F.col("id")).alias("dest_id"),
        F.lit(None).cast("string").alias("changed_columns"),
    )
    if pairs is None:
        return alone
    differs = [F.when(~qcol(f"_source_{c}").eqNullSafe(qcol(f"_dest_{c}")), F.lit(c)) for c in columns]
    return (
        pairs.join(named("source"), "s").join(named("dest"), "d")
        .select("source_id", "dest_id", F.concat_ws(",", *differs).alias("changed_columns"))
        .union(alone)
    )
