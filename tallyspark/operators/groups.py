"""Grouped and windowed analytics.

Hot groups are expected: one account, company code or engagement may hold a
large share of all rows. Operators therefore prefer aggregations, whose
partial (map-side) stage shrinks a hot group before any shuffle, over windows
partitioned by a low-cardinality key, which would put a whole hot group into
one task. A window is kept only where Spark applies a per-partition limit
before the shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.text import fresh_name, qcol
from tallyspark.session import work_path


def group_collect(df: DataFrame, keys: list[str], value: str, alias: str) -> DataFrame:
    """The values of each group as one ascending list, duplicates and NULLs kept (NULLs first)."""
    wrapped = F.sort_array(F.collect_list(F.struct(qcol(value).alias("v"))))
    return df.groupBy(*[qcol(k) for k in keys]).agg(F.transform(wrapped, lambda s: s["v"]).alias(alias))


def group_max(df: DataFrame, keys: list[str], value: str, alias: str) -> DataFrame:
    """The greatest non-NULL value of each group (NULL if none)."""
    return df.groupBy(*[qcol(k) for k in keys]).agg(F.max(qcol(value)).alias(alias))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column as one quoted, comma-separated text.

    One row: ``value_list`` such as ``'A','B'`` (values sorted by plain string
    order, not trimmed) and ``n_values``. The distinct step runs distributed;
    only the distinct values are gathered into the one output row.
    """
    d = df.select(qcol(column).alias("v")).distinct()
    items = F.array_sort(F.collect_list(F.col("v")))
    quoted = F.transform(items, lambda x: F.concat(F.lit("'"), x, F.lit("'")))
    return d.agg(F.concat_ws(",", quoted).alias("value_list"), F.count("v").cast("long").alias("n_values"))


def number_rows(df: DataFrame, keys: list[str], order: list[Column], alias: str = "rn") -> DataFrame:
    """A sequence number from 1 within each group, by the given order.

    Every row gets its position in the whole table, sorted by group and order,
    and the position of its group's first row is taken off. The sort splits
    large groups over many tasks, so a group's size does not matter.
    """
    position = fresh_name("__position", df.columns)
    placed = global_row_number(df, [*[qcol(k) for k in keys], *order], position)
    firsts = placed.groupBy(*[qcol(k).alias("__first_" + k) for k in keys]).agg(F.min(position).alias("__first"))
    same = reduce(and_, [qcol(k).eqNullSafe(F.col("__first_" + k)) for k in keys])
    number = (F.col(position) - F.col("__first") + 1).cast("int").alias(alias)
    return placed.join(firsts, same).select(*[qcol(c) for c in df.columns], number)


def lowest_per_group(df: DataFrame, key: str, value: str, tie: str, columns: list[str]) -> DataFrame:
    """For each group, the row with the smallest ``value`` (NULLs last), ties by smallest ``tie``.

    Computed as a ``min`` over a struct, so the partial aggregation keeps one
    candidate per group and task before the shuffle; a hot group costs no more
    than a small one.
    """
    others = [c for c in columns if c not in (key,)]
    best = F.min(
        F.struct(
            qcol(value).isNull().alias("__null_last"),
            qcol(value).alias("__v"),
            qcol(tie).alias("__tie"),
            *[qcol(c).alias(c) for c in others],
        )
    ).alias("best")
    out = df.groupBy(qcol(key)).agg(best)
    return out.select(qcol(key), *[F.col("best")[c].alias(c) for c in others])


def top_per_group(df: DataFrame, key: str, order: list[Column], k: int = 1) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (ascending order gives the lowest).

    Spark plans ``row_number() <= k`` with a per-partition group limit before
    the shuffle, which keeps hot groups small.
    """
    rn = fresh_name("__rn", df.columns)
    w = Window.partitionBy(qcol(key)).orderBy(*order)
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) <= k).drop(rn)


def group_stats(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per group: sum and count of non-NULL values and their mean as double."""
    return df.groupBy(qcol(key)).agg(
        F.sum(qcol(value)).alias("__sum"),
        F.count(qcol(value)).alias("__cnt"),
        F.try_divide(F.sum(qcol(value)).cast("double"), F.count(qcol(value)).cast("double")).alias("__avg"),
    )


def with_group_average(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Every row with the mean of the non-NULL values of its group beside it.

    The means come from an aggregation (partial stage first) joined back on the
    key; adaptive execution broadcasts the aggregate when its measured size is
    small and splits skewed join partitions otherwise.
    """
    stats = group_stats(df, key, value).select(qcol(key).alias("__k"), F.col("__avg").alias(alias))
    j = df.join(stats, qcol(key).eqNullSafe(F.col("__k")), "left")
    return j.select(*[qcol(c) for c in df.columns], F.col(alias))


def above_group_average(df: DataFrame, key: str, value: str) -> DataFrame:
    """Rows whose value is strictly above their group's mean, compared exactly.

    A row is kept iff ``value * count > sum`` in decimals, which avoids the
    rounding of a computed mean.
    """
    stats = group_stats(df, key, value).select(qcol(key).alias("__k"), "__sum", "__cnt")
    j = df.join(stats, qcol(key).eqNullSafe(F.col("__k")), "inner")
    v = qcol(value)
    return j.filter(v.isNotNull() & (v * F.col("__cnt").cast("decimal(20,0)") > F.col("__sum"))).drop(
        "__k", "__sum", "__cnt"
    )


def global_row_number(df: DataFrame, order: list[Column], alias: str) -> DataFrame:
    """Number all rows from 1 in a total order without a single-task window.

    The rows are range-partitioned and sorted once, and written to the shared
    work folder with their partition and their position in it. The sizes of
    the partitions before (one small row each) are then added to the position.
    Two runs of the sort may split the rows differently, so sizes and
    positions must come from the same written rows.
    """
    spark = df.sparkSession
    pos = fresh_name("__pos", df.columns + [alias])
    part = fresh_name("__part", df.columns + [pos, alias])
    path = work_path(spark, "numbered")
    df.orderBy(*order).withColumn(pos, F.monotonically_increasing_id()).withColumn(part, F.shiftright(F.col(pos), 33)).write.parquet(path)
    placed = spark.read.parquet(path)
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(part).agg(F.count(F.lit(1)).alias("__n")).select(
        part, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off")
    )
    # one row per partition: a proven bound, so always broadcast
    within = F.col(pos).bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(offsets), part).select(
        *[qcol(c) for c in df.columns], (F.col("__off") + within + 1).cast("long").alias(alias)
    )
