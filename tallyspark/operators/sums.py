"""Running sums over groups and tables too large for one task, and what follows from them."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.joins import small_side
from tallyspark.functions.text import qcol
from tallyspark.session import work_path


def running_sum(df: DataFrame, value: str, order: list, groups: list[str] | None = None, name: str = "running") -> DataFrame:
    """Add the sum of ``value`` over the row and all rows before it in its group.

    ``order`` lists the columns or sort expressions that order the rows; they
    should leave no ties. The rows are range-partitioned by group and order and
    written, so a group of any size is spread over many tasks. Each part adds
    up its own rows and starts from what the parts before it hold of the group;
    only one row per part and group is needed for that.
    """
    groups = groups or []
    spark = df.sparkSession
    keys = [qcol(g).asc_nulls_first() for g in groups]
    order = [qcol(o) if isinstance(o, str) else o for o in order]
    path = work_path(spark, "running-sum")
    parts = df.repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id())
    parts.write.parquet(path)
    stored = spark.read.parquet(path)
    totals = stored.groupBy("_part", *map(qcol, groups)).agg(F.sum(qcol(value)).alias("_total"))
    before = Window.partitionBy(*map(qcol, groups)).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        F.col("_part").alias("_of_part"),
        *(qcol(g).alias(f"_of_{g}") for g in groups),
        F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"),
    )
    # groups that begin and end within one part need no start
    starts = starts.where("_before <> 0")
    same = reduce(and_, [qcol(g).eqNullSafe(qcol(f"_of_{g}")) for g in groups], F.col("_part") == F.col("_of_part"))
    within = Window.partitionBy("_part", *map(qcol, groups)).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = stored.withColumn("_within", F.sum(qcol(value)).over(within)).join(small_side(starts), same, "left")
    total = F.col("_within") + F.coalesce("_before", F.lit(0))
    return summed.select(*map(qcol, df.columns), total.alias(name))


def peak_per_day(runs: DataFrame, start: str = "start_time", end: str = "end_time") -> DataFrame:
    """The greatest number of runs under way at once on each day, and the first moment with that number.

    A run is under way from its start to its end, both included. Runs without
    an end, or with one before their start, are left out. Returns ``run_day``,
    ``peak_runs`` and ``peak_at``.
    """
    whole = runs.where(qcol(end) >= qcol(start)).select(qcol(start).alias("start"), qcol(end).alias("end"))
    # a run that crosses midnight is also under way at that moment, though nothing starts or ends then
    nights = whole.where(F.to_date("end") > F.to_date("start")).select(
        F.explode(F.expr("sequence(date_add(to_date(start), 1), to_date(end))")).alias("day")
    )
    nights = nights.distinct().select(F.col("day").cast("timestamp_ntz").alias("at"), F.lit(0).alias("started"), F.lit(0).alias("ended"))
    moments = (
        whole.select(F.col("start").alias("at"), F.lit(1).alias("started"), F.lit(0).alias("ended"))
        .union(whole.select(F.col("end").alias("at"), F.lit(0).alias("started"), F.lit(1).alias("ended")))
        .union(nights)
        .groupBy("at")
        .agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
        .withColumn("change", F.col("started") - F.col("ended"))
    )
    # runs that end at a moment still count at it
    at_once = running_sum(moments, "change", ["at"]).withColumn("runs", F.col("running") + F.col("ended"))
    peak = F.max_by(F.struct("runs", "at"), F.struct("runs", -F.unix_micros(F.col("at").cast("timestamp"))))
    return (
        at_once.groupBy(F.to_date("at").alias("run_day")).agg(peak.alias("peak"))
        .select("run_day", F.col("peak.runs").alias("peak_runs"), F.col("peak.at").alias("peak_at"))
    )


def open_items(lines: DataFrame, account: list[str], amount: str, order: list[str]) -> DataFrame:
    """Clear the positive and negative amounts of each account against each other and return what stays open.

    Both sides are used up in the given order, missing values last, until one
    has nothing left. Amounts that are missing or zero take no part. Returns
    the lines that are not cleared in full, with ``open_amount``, the part
    left, in the sign of the amount. ``order`` should leave no ties within an
    account and sign.
    """
    used = lines.where(qcol(amount) != 0).withColumn("_side", F.signum(qcol(amount)).cast("int")).withColumn("_size", F.abs(qcol(amount)))
    ordered = running_sum(used, "_size", [qcol(c).asc_nulls_last() for c in order], [*account, "_side"], "_until")
    side = lambda sign: F.coalesce(F.sum(F.when(F.col("_side") == sign, F.col("_size"))), F.lit(0))
    sums = used.groupBy(*(qcol(c).alias(f"_of_{c}") for c in account)).agg(side(1).alias("_debits"), side(-1).alias("_credits"))
    same = reduce(and_, [qcol(c).eqNullSafe(qcol(f"_of_{c}")) for c in account])
    cleared = F.least("_debits", "_credits")
    left = F.least(F.col("_until") - cleared, F.col("_size"))
    kind = lines.schema[amount].dataType
    return ordered.join(sums.where("_debits <> _credits"), same).where(F.col("_until") > cleared).select(
        *map(qcol, lines.columns), (left * F.col("_side")).cast(kind).alias("open_amount")
    )
