"""Repairing a migrated layer line by line, without writing it again.

A repair is a folder beside the layer: the keys it replaces or removes, and
the source's rows for the replaced ones. Reading the layer puts them in place
of the layer's own rows. What a repair writes therefore follows the number of
lines that differ, and the layer's files stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.text import compare_text, qcol
from tallyspark.operators.compare import keeps_raw, uneven_keys
from tallyspark.session import work_path
from tallyspark.sources.files import list_entries, path_exists, read_table


def _as_compared(df: DataFrame, key: str, record: DataFrame) -> Column:
    """The key of ``df`` in the form in which the record of repaired keys has it."""
    dtype = df.schema[key].dataType
    return qcol(key) if keeps_raw(dtype, record.schema[key].dataType) else compare_text(qcol(key), dtype)


def _repairs(spark: SparkSession, folder: str) -> list[str]:
    """Complete repairs in the order in which they were made; the record of keys is written last."""
    return [e.path for e in list_entries(spark, folder) if path_exists(spark, f"{e.path}/keys/_SUCCESS")]


def repair_record(spark: SparkSession, folder: str) -> DataFrame | None:
    """Every repaired key with its ``action``, 'replaced' or 'removed', and the number of its ``repair``; None without any."""
    found = [spark.read.parquet(f"{path}/keys").withColumn("repair", F.lit(n)) for n, path in enumerate(_repairs(spark, folder), 1)]
    return reduce(DataFrame.unionByName, found) if found else None


def read_repaired(spark: SparkSession, path: str, folder: str, key: str) -> DataFrame:
    """The layer at ``path`` with all repairs kept in ``folder``, in the layer's own columns and types.

    A key's rows come from its latest repair, or from the layer if it has none.
    """
    layer = read_table(spark, path)
    record = repair_record(spark, folder)
    if record is None:
        return layer
    parts = [layer] + [spark.read.parquet(f"{p}/rows") for p in _repairs(spark, folder)]
    rows = reduce(DataFrame.unionByName, [p.withColumn("__part", F.lit(n)) for n, p in enumerate(parts)])
    latest = record.groupBy(qcol(key).alias("__key")).agg(F.max("repair").alias("__latest"))
    joined = rows.join(latest, _as_compared(rows, key, record).eqNullSafe(F.col("__key")), "left")
    return joined.where(F.col("__part") == F.coalesce("__latest", F.lit(0))).select(*map(qcol, layer.columns))


def repair_layer(source: DataFrame, path: str, folder: str, key: str, exclude: Iterable[str] = ()) -> DataFrame:
    """Take over the source's rows for every key whose rows differ, and return the repaired layer.

    A key is sound if both layers hold the same multiset of rows for it, as
    comparison text by column name, the columns in ``exclude`` aside. Sound keys
    keep the layer's rows unchanged. The others get exactly the source's rows,
    excluded columns included; keys that the source lacks are removed. If every
    key is sound, nothing is written to ``folder``. An interrupted repair leaves
    rows that no reader looks at, and can be run again.
    """
    spark = source.sparkSession
    layer = read_repaired(spark, path, folder, key)
    uneven, _, _ = uneven_keys(source, layer, key, exclude)
    action = F.when(F.col("source_rows") > 0, "replaced").otherwise("removed").alias("action")
    found = work_path(spark, "differing-keys")
    uneven.select(qcol(key), action).write.parquet(found)
    record = spark.read.parquet(found)
    if record.isEmpty():
        return layer
    target = f"{folder.rstrip('/')}/{len(list_entries(spark, folder)):08d}"
    replaced = record.where("action = 'replaced'").select(qcol(key).alias("__key"))
    rows = source.join(replaced, _as_compared(source, key, record).eqNullSafe(F.col("__key")), "left_semi")
    rows.select(*[qcol(f.name).cast(f.dataType).alias(f.name) for f in layer.schema]).write.parquet(f"{target}/rows")
    record.write.parquet(f"{target}/keys")
    return read_repaired(spark, path, folder, key)
