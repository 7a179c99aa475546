"""Exact de-duplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A new batch is compared
with it by a sort-merge anti-join that needs no shuffle of the index, and the
digests that are new are appended.
"""

from __future__ import annotations

import hashlib
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.store import text_key, without_rows, written
from tallyspark.session import work_path
from tallyspark.sources.files import list_entries


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and nothing else changed; a missing text is empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def open_index(spark: SparkSession, path: str, buckets: int) -> str:
    """Register the digest index kept at ``path``, new or existing, and return its table name.

    The number of ``buckets`` is fixed when the index is first opened. It is
    part of the data folder's name, from which later calls take it.
    """
    stored = [e.name for e in list_entries(spark, path) if e.name.startswith("buckets-")]
    buckets = int(stored[0].split("-")[1]) if stored else buckets
    path = f"{path.rstrip('/')}/buckets-{buckets}"
    name = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, doc_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    return name


def deduplicate(docs: DataFrame, index_path: str | None = None, buckets: int | None = None) -> DataFrame:
    """Decide for every document whether it stays, and record new texts in the index.

    Of equal texts in a batch the row with the largest doc_id stays; a text
    that an earlier batch brought stays with that batch's document. Without
    ``index_path`` a new index is started in the shared work folder. Running a
    batch again, for instance after a failure, gives the same answer.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the document
    that stays), ``group_size`` (rows of the batch with this text), ``kept``,
    ``text_sha256`` and ``text_key``. A missing text counts as empty. A group
    whose rows all lack a doc_id has no keep_id and its rows are kept. Other
    columns are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = open_index(spark, index_path or work_path(spark, "digest-index"), buckets)
    digests = written(
        docs.select("doc_id", text_key().alias("text_key"), F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("digest")), "digests"
    )
    groups = digests.groupBy("digest").agg(F.max("doc_id").alias("doc_id"), F.count("*").alias("group_size"))
    fresh = groups.join(spark.table(index).select("digest").hint("merge"), "digest", "left_anti")
    stored = int(spark.sql(f"DESCRIBE TABLE EXTENDED {index}").where("col_name = 'Num Buckets'").first()["data_type"])
    fresh.select("digest", "doc_id").repartition(stored, "digest").write.insertInto(index)
    # written first, so that nothing but the copies themselves meets in the last join and adaptive execution can split them
    stays = written(
        groups.select("digest", "group_size").join(spark.table(index).withColumnRenamed("doc_id", "keep_id"), "digest"), "digest-groups"
    )
    return digests.join(stays, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.expr("doc_id <=> keep_id").alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_key",
    )


def distinct_documents(docs: DataFrame, index_path: str | None = None, buckets: int | None = None) -> DataFrame:
    """Keep one row of each text, columns unchanged.

    Rows that repeat both doc_id and text are reduced to one of them.
    """
    decided = written(deduplicate(docs, index_path, buckets), "exact-decisions")
    repeated = written(
        decided.where("kept").groupBy("doc_id", "text_sha256").agg(F.count("*").alias("n"), F.collect_set("text_key").alias("keys"))
        .where("n > 1").select("doc_id", "text_sha256", F.explode("keys").alias("text_key")),
        "repeated-rows",
    )
    once = without_rows(docs, decided.where("not kept").select("doc_id", "text_key"))
    if repeated.isEmpty():
        return once
    again = (
        once.join(
            repeated.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("text_sha256").alias("_text")),
            once["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(once["text"]) == F.col("_key")),
        )
        .dropDuplicates(["_id", "_text"])
        .select(*(once[c] for c in once.columns))
    )
    return without_rows(once, repeated).unionByName(again)
