"""Finding where two large layers differ without reading again what has not changed.

A layer is summed up by digests: per data file and key, the number of rows and
two sums of row hashes, which do not depend on the order of the rows. The
digests are kept. At the next comparison only new and changed files are read;
the keys' digests follow from those of the files and are compared from the top
down, ranges of keys first.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.joins import small_side
from tallyspark.functions.text import compare_text, qcol
from tallyspark.session import work_path
from tallyspark.sources.files import _fs

# Ranges of keys whose digests are compared before those of single keys.
RANGES = 1024

_SUMS = ["rows", "first", "second"]


def _data_files(spark: SparkSession, path: str) -> DataFrame:
    """Name, size and time of change of every data file under ``path``; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    shown = ~F.element_at(F.split("path", "/"), -1).rlike("^[_.]")
    return files.where(shown).select(F.col("path").alias("file"), F.col("length").alias("size"), F.unix_millis("modificationTime").alias("changed"))


def plain_path(path) -> Column:
    """A file's path as the file system lists it; Spark's metadata column has it as a URI."""
    return F.regexp_replace(F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), "^file:/+", "file:/")


def _row_sums(rows: DataFrame, columns: list[str]) -> list:
    """Number of rows and two sums of their hashes, as exact decimals; missing and empty values differ."""
    types = {f.name: f.dataType for f in rows.schema}
    values = [part for c in sorted(columns) for part in (compare_text(qcol(c), types[c]), qcol(c).isNull())]
    whole = lambda h: F.sum(h.cast("decimal(20, 0)"))
    return [F.count("*").alias("rows"), whole(F.xxhash64(*values)).alias("first"), whole(F.xxhash64(F.lit(1), *reversed(values))).alias("second")]


def file_digests(spark: SparkSession, path: str, key: str, exclude: list[str], memory: str) -> tuple[DataFrame, int]:
    """Digests of a Parquet layer per file and ``key``, and how many files had to be read for them.

    ``memory`` is the folder that keeps the digests between comparisons, one
    new sub-folder for each, with a record of what was compared. Files that it
    knows with the same size and time of change are not opened.
    """
    layer = spark.read.parquet(path)
    columns = [c for c in layer.columns if c not in exclude]
    about = json.dumps([key, sorted(columns)])
    fs, folder = _fs(spark, memory)
    kept = sorted(s.getPath().toString() for s in fs.listStatus(folder)) if fs.exists(folder) else []
    kept = [k for k in kept if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(k + "/_SUCCESS"))]
    known = spark.read.parquet(kept[-1]).where(F.col("about") == about) if kept else None
    same = ["file", "size", "changed"]
    if known is None:
        still, fresh, count = None, layer, len(layer.inputFiles())
    else:
        listed = work_path(spark, "data-files")
        _data_files(spark, path).write.parquet(listed)
        now = spark.read.parquet(listed)
        still = known.join(small_side(now), same, "left_semi").select(*same, "about", "key", *_SUMS)
        paths = [row["file"] for row in now.join(still.select(same).distinct(), same, "left_anti").collect()]
        # a key that is a partition column stands in the folder names, so the layer's root is given
        fresh = spark.read.schema(layer.schema).option("basePath", path).parquet(*paths) if paths else None
        count = len(paths)
    if count:
        file = [
            plain_path(F.col("_metadata.file_path")).alias("file"),
            F.col("_metadata.file_size").alias("size"),
            F.unix_millis("_metadata.file_modification_time").alias("changed"),
        ]
        sums = fresh.groupBy(*file, qcol(key).alias("key")).agg(*_row_sums(fresh, columns))
        sums = sums.select(*same, F.lit(about).alias("about"), "key", *_SUMS)
        still = sums if still is None else still.union(sums)
    elif still is None:
        still = spark.createDataFrame([], layer.select(qcol(key).alias("key")).schema).selectExpr(
            "'' file", "0L size", "0L changed", "'' about", "key", "0L rows", "0BD first", "0BD second"
        )
    target = f"{memory.rstrip('/')}/{len(kept):08d}-{work_path(spark, 'd').rsplit('-', 1)[1]}"
    still.write.parquet(target)
    return spark.read.parquet(target), count


def locate_differences(
    spark: SparkSession, source: str, dest: str, key: str, exclude: list[str], source_memory: str, dest_memory: str
) -> DataFrame:
    """Say for every value of ``key`` whether two Parquet layers hold the same rows, as comparison text by column name.

    Returns ``key``, ``source_rows``, ``destination_rows`` and ``status``:
    ``equal``, ``different``, ``source_only`` or ``destination_only``. Layers
    whose files are laid out by ``key`` are read again only where it changed.
    """
    sides = []
    for path, memory in ((source, source_memory), (dest, dest_memory)):
        digests, _ = file_digests(spark, path, key, exclude, memory)
        sides.append(digests.groupBy("key").agg(*(F.sum(c).alias(c) for c in _SUMS)))
    place = F.pmod(F.xxhash64("key"), F.lit(RANGES)).alias("range")
    both = sides[0].withColumn("side", F.lit(0)).union(sides[1].withColumn("side", F.lit(1)))
    of = lambda side, c: F.coalesce(F.sum(F.when(F.col("side") == side, F.col(c))), F.lit(0))
    equal = lambda: (of(0, "rows") == of(1, "rows")) & (of(0, "first") == of(1, "first")) & (of(0, "second") == of(1, "second"))
    ranges = both.groupBy(place).agg(equal().alias("range_equal"))
    keys = both.groupBy("key", place).agg(of(0, "rows").alias("source_rows"), of(1, "rows").alias("destination_rows"), equal().alias("same"))
    status = (
        F.when(F.col("destination_rows") == 0, "source_only")
        .when(F.col("source_rows") == 0, "destination_only")
        .when(F.col("range_equal") | F.col("same"), "equal")
        .otherwise("different")
    )
    return keys.join(ranges, "range").select(F.col("key").alias(key), "source_rows", "destination_rows", status.alias("status"))
