"""Intermediate tables that outlive the executors that made them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.joins import small_side
from tallyspark.session import work_path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return it read back.

    Later stages start from the written files, so a lost executor costs a
    re-read and never the work behind the table.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_written(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run got from ``work_path`` and no longer reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def text_key() -> Column:
    """A short hash that tells apart rows sharing a doc_id but not a text."""
    return F.xxhash64("text")


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``(doc_id, text_key)`` is not in ``dropped``, columns unchanged.

    The dropped side is broadcast only while its size allows; beyond that
    Spark joins both sides by key. A missing doc_id matches a missing one.
    """
    gone = dropped.select(F.col("doc_id").alias("_gone_id"), F.col("text_key").alias("_gone_key"))
    match = docs["doc_id"].eqNullSafe(F.col("_gone_id")) & (F.xxhash64(docs["text"]) == F.col("_gone_key"))
    return docs.join(small_side(gone), match, "left_anti")
