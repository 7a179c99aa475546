"""Fetching whole documents from a large table by way of a directory of where they lie.

The directory says for each document which files hold rows of it and how large
the greatest amount there is. It is much smaller than the table, is written
once, and answers which documents matter and which files to open for them.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.text import qcol
from tallyspark.operators.digests import plain_path
from tallyspark.sources.files import _fs


def _same(columns: list[str]) -> Column:
    """Columns equal those of the other side, which begin with 'of_'; NULL equals NULL."""
    return reduce(and_, [qcol(c).eqNullSafe(qcol(f"of_{c}")) for c in columns])


def write_directory(spark: SparkSession, path: str, document: list[str], amount: str, target: str) -> DataFrame:
    """Write the directory of the Parquet table at ``path`` to ``target``.

    One row per document (its ``document`` columns) and ``file``, with the
    ``largest`` absolute amount there, NULL if it has none.
    """
    rows = spark.read.parquet(path).select(*map(qcol, document), F.abs(qcol(amount)).alias("largest"), "_metadata.file_path")
    found = rows.groupBy(*map(qcol, document), "file_path").agg(F.max("largest").alias("largest"))
    found.withColumn("file", plain_path(F.col("file_path"))).drop("file_path").write.parquet(target)
    return spark.read.parquet(target)


def holding_largest(directory: DataFrame, document: list[str], within: str) -> DataFrame:
    """The documents with the greatest absolute amount of their ``within`` group; ties give all of them."""
    top = directory.groupBy(qcol(within).alias(f"of_{within}")).agg(F.max("largest").alias("top"))
    return directory.join(top, _same([within]) & (F.col("largest") == F.col("top"))).select(*map(qcol, document)).distinct()


def fetch_documents(spark: SparkSession, path: str, directory: DataFrame, wanted: DataFrame) -> DataFrame:
    """All rows of the ``wanted`` documents, repeats included; only files that hold one of them are opened."""
    keys = wanted.columns
    named = wanted.select(*[qcol(c).alias(f"of_{c}") for c in keys])
    files = [r["file"] for r in directory.join(named, _same(keys), "left_semi").select("file").distinct().collect()]
    table = spark.read.parquet(path)
    if not files:
        return table.where("false")
    fs, root = _fs(spark, path)
    # a partition column stands in the folder names, so a folder is given as the root
    base = {"basePath": path} if fs.getFileStatus(root).isDirectory() else {}
    rows = spark.read.schema(table.schema).options(**base).parquet(*files).select(*map(qcol, table.columns))
    return rows.join(named, _same(keys), "left_semi")
