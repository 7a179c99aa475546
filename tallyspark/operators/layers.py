"""Comparisons of two layers that need not be equal: amounts within a tolerance, and renamed columns."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyspark.functions.text import compare_text, qcol

DIFFERENCE_TYPE = "decimal(38,4)"


def amount_tieout(src: DataFrame, dst: DataFrame, keys: list[str], amounts: dict[str, str], tolerance: str = "0.01") -> DataFrame:
    """Compare amounts by key and classify every key of either layer.

    ``amounts`` maps each amount column to the name of its difference
    (destination minus source). Text keys lose their outer spaces; NULL equals
    NULL but not ''. Rows of one layer that agree in key and amounts count
    once. ``status`` is 'source_only', 'destination_only', 'ambiguous' (a layer
    holds different amounts for the key), 'equal', 'within_tolerance' (no
    difference above ``tolerance``) or 'changed'. One-sided and ambiguous keys
    have no differences. Both layers meet in one aggregation on the key.
    """

    def side(df: DataFrame, is_source: bool) -> DataFrame:
        named = [(F.trim(qcol(k)) if isinstance(df.schema[k].dataType, StringType) else qcol(k)).alias(k) for k in keys]
        values = F.struct(*[qcol(a).cast(DIFFERENCE_TYPE).alias(a) for a in amounts])
        nothing = F.lit(None)
        return df.select(*named, (values if is_source else nothing).alias("__s"), (nothing if is_source else values).alias("__d"))

    least_and_most = [f(c).alias(f"{c}_{name}") for c in ("__s", "__d") for name, f in (("lo", F.min), ("hi", F.max))]
    g = side(src, True).unionByName(side(dst, False)).groupBy(*[qcol(k) for k in keys]).agg(*least_and_most)
    s, d = F.col("__s_lo"), F.col("__d_lo")
    single = s.eqNullSafe(F.col("__s_hi")) & d.eqNullSafe(F.col("__d_hi"))
    differences = {a: (d[a] - s[a]).cast(DIFFERENCE_TYPE) for a in amounts}
    close = reduce(and_, [F.coalesce(F.abs(x) <= F.lit(tolerance).cast(DIFFERENCE_TYPE), s[a].eqNullSafe(d[a])) for a, x in differences.items()])
    status = (
        F.when(d.isNull(), "source_only")
        .when(s.isNull(), "destination_only")
        .when(~single, "ambiguous")
        .when(s.eqNullSafe(d), "equal")
        .when(close, "within_tolerance")
        .otherwise("changed")
    )
    return g.select(*[qcol(k) for k in keys], *[F.when(single, x).alias(amounts[a]) for a, x in differences.items()], status.alias("status"))


def _value_counts(df: DataFrame, column: str, count: str) -> DataFrame:
    """How often each column holds each value, as comparison text; NULLs are left out."""
    pairs = F.array(*[F.struct(F.lit(f.name).alias(column), compare_text(qcol(f.name), f.dataType).alias("value")) for f in df.schema])
    return (
        df.select(F.inline(pairs))
        .where("value is not null")
        .groupBy(column, "value")
        .agg(F.count(F.lit(1)).alias(count))
    )


def match_columns(src: DataFrame, dst: DataFrame) -> DataFrame:
    """For each source column, the destination column that shares most values with it.

    Two columns share, for each value, the smaller of its two numbers of
    occurrences. Names play no part, except that ties go to the smallest one.
    Columns: ``source_column``, ``destination_column`` (NULL if no value is
    shared), ``shared_values`` and ``source_values`` (its values that are not
    NULL). Values are counted before they meet, so a value brings at most one
    row per column to the join, however often it occurs.
    """
    ours, theirs = _value_counts(src, "source_column", "__n"), _value_counts(dst, "destination_column", "__m")
    shared = (
        ours.join(theirs, "value")
        .groupBy("source_column", "destination_column")
        .agg(F.sum(F.least("__n", "__m")).alias("shared_values"))
    )
    best = Window.partitionBy("source_column").orderBy(F.desc("shared_values"), "destination_column")
    chosen = shared.withColumn("__rank", F.row_number().over(best)).where("__rank = 1").drop("__rank")
    totals = ours.groupBy("source_column").agg(F.sum("__n").alias("source_values"))
    names = src.sparkSession.createDataFrame([(c,) for c in src.columns], "source_column string")
    return names.join(totals, "source_column", "left").join(chosen, "source_column", "left").select(
        "source_column",
        "destination_column",
        F.coalesce("shared_values", F.lit(0)).cast("long").alias("shared_values"),
        F.coalesce("source_values", F.lit(0)).cast("long").alias("source_values"),
    )

