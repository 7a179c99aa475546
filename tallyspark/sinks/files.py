"""Writers: CSV folders, single-file exports, Parquet and lineage cuts.

Single-file exports (hand-over files, reports) are written by one task into a
staging folder that this run creates, then the one part file is renamed to the
target path and the staging folder removed. They suit report-sized output; bulk
data should be exported as folders of part files.
"""

from __future__ import annotations

import json
import math
import re
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tallyspark.functions.joins import input_bytes
from tallyspark.functions.text import qcol
from tallyspark.session import work_path
from tallyspark.sources.files import (
    CSV_NULL,
    TABLE_NOTE,
    TEXT_SEPARATORS,
    _fs,
    csv_options,
    extension,
    path_exists,
    read_csv,
    table_note,
)

# Input that one task of a partitioned write takes on.
WRITE_TASK_BYTES = 512 * 1024 * 1024
# Rows of one CSV part file. Fields may hold line breaks, so a file can only be read by one task.
CSV_FILE_ROWS = 500_000


def write_csv(
    df: DataFrame, path: str, mode: str = "overwrite", sep: str = ",", null_value: str = CSV_NULL, single_part: bool = False
) -> None:
    """A folder of CSV part files, each with a header, in the library's dialect.

    '' is written as ``""`` and NULL as ``\\N``; nothing is trimmed, so the
    folder reads back losslessly with :func:`tallyspark.sources.files.read_csv`
    and the table's schema. ``single_part`` gathers the rows into one part
    file (one writer task), for report-sized output.
    """
    out = df.repartition(1) if single_part else df
    rows = 0 if single_part else CSV_FILE_ROWS
    out.write.mode(mode).options(**csv_options(sep, null_value), maxRecordsPerFile=rows).option("emptyValue", '""').csv(path)


def _rename_overwrite(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``, replacing ``dst`` in one file-system rename."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    dst_path = jvm.org.apache.hadoop.fs.Path(dst)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst_path.toUri(), conf)
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    parent = dst_path.getParent()
    fs = dst_path.getFileSystem(conf)
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    fc.rename(jvm.org.apache.hadoop.fs.Path(src), dst_path, opts)


def _single_part(spark: SparkSession, folder: str, suffix: str) -> str:
    fs, p = _fs(spark, folder)
    parts = [s.getPath().toString() for s in fs.listStatus(p) if s.getPath().getName().startswith("part-")]
    parts = [x for x in parts if x.endswith(suffix) or suffix == ""]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {folder}, found {len(parts)}")
    # a checksum side file of the staged part (local file systems) stays behind
    jvm = spark.sparkContext._jvm
    part = jvm.org.apache.hadoop.fs.Path(parts[0])
    crc = jvm.org.apache.hadoop.fs.Path(part.getParent(), "." + part.getName() + ".crc")
    if fs.exists(crc):
        fs.delete(crc, False)
    return parts[0]


def _remove_own(spark: SparkSession, folder: str) -> None:
    """Remove a staging folder created by this run."""
    fs, p = _fs(spark, folder)
    fs.delete(p, True)


def write_single_csv(df: DataFrame, target_file: str, sep: str = ",", null_value: str = CSV_NULL, order: list | None = None) -> None:
    """Exactly one CSV file, header once, at ``target_file``, with its rows sorted by ``order`` if given.

    The rows are stored as Parquet by many tasks, since one task must then read
    them all and Parquet is the smallest to read. That task writes the file
    under the shared work folder, from where it is renamed over the target; no
    folder is left behind at the target.
    """
    spark = df.sparkSession
    gathered, stage = work_path(spark, "single-csv-rows"), work_path(spark, "single-csv")
    try:
        df.write.parquet(gathered)
        rows = spark.read.schema(df.schema).parquet(gathered).coalesce(1)
        (
            (rows.sortWithinPartitions(*order) if order else rows)
            .write.mode("overwrite")
            .options(**csv_options(sep, null_value))
            .option("emptyValue", '""')
            .csv(stage)
        )
        _rename_overwrite(spark, _single_part(spark, stage, ".csv"), target_file)
    finally:
        _remove_own(spark, gathered)
        _remove_own(spark, stage)


def append_single_csv(
    new_rows: DataFrame, target_file: str, schema: StructType, sep: str = ",", null_value: str = CSV_NULL
) -> None:
    """Append rows to a single-file CSV export, keeping one file with one header.

    Existing and new rows are unioned by column name (duplicates kept), the
    result is staged as one file and then renamed over the target, so the file
    being read is never overwritten while it is read.
    """
    spark = new_rows.sparkSession
    old = read_csv(spark, target_file, schema=schema, sep=sep, null_value=null_value)
    both = old.unionByName(new_rows.select([qcol(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]))
    write_single_csv(both, target_file, sep=sep, null_value=null_value)


def write_single_text(df: DataFrame, target_file: str, sep: str = "#|#") -> None:
    """One text file: a header line of column names, then one line per row.

    Fields are joined by ``sep`` (multi-character allowed), nothing is quoted,
    NULL is written as an empty field and numbers in plain decimal.
    """
    spark = df.sparkSession
    order = "__line_order"
    header = spark.createDataFrame([(0, sep.join(df.columns))], f"{order} int, value string")
    body = df.select(
        F.lit(1).alias(order),
        F.concat_ws(sep, *[F.coalesce(qcol(c).cast("string"), F.lit("")) for c in df.columns]).alias("value"),
    )
    stage = work_path(spark, "single-text")
    try:
        (
            header.unionByName(body)
            .repartition(1)
            .sortWithinPartitions(order)
            .select("value")
            .write.mode("overwrite")
            .text(stage)
        )
        _rename_overwrite(spark, _single_part(spark, stage, ".txt"), target_file)
    finally:
        _remove_own(spark, stage)


def write_tasks(df: DataFrame) -> int:
    """Tasks for a write that follow the size of what ``df`` reads, and at least the session's shuffle partitions."""
    by_size = math.ceil(input_bytes(df) / WRITE_TASK_BYTES)
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), by_size)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Parquet with a save mode and optional partition columns.

    With partition columns the rows are first gathered by them, so that each
    folder is written by one task. Folders that are too large for that are
    split over several.
    """
    if partition_by:
        rows = df.hint("rebalance", write_tasks(df), *partition_by)
        rows.write.mode(mode).partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode(mode).parquet(path)


def write_evolving(df: DataFrame, path: str, overwrite_schema: bool = False) -> DataFrame:
    """Write that evolves the schema of an existing Parquet table.

    By default the rows are appended (old files are not rewritten) and the
    table is read back with ``mergeSchema``, so old rows read new columns as
    NULL. With ``overwrite_schema`` the table is replaced with the new schema.
    """
    spark = df.sparkSession
    if overwrite_schema:
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)
    df.write.mode("append").parquet(path)
    return spark.read.option("mergeSchema", "true").parquet(path)


def materialize(df: DataFrame, schema_name: str, table_name: str, target_path: str | None = None) -> DataFrame:
    """Write a result as Parquet, read it back and register view ``<schema>_<table>``.

    The returned frame's lineage starts at the written files, which cuts long
    plans and makes later stages survive lost executors without recomputing
    the whole history. The default location is a new folder under the shared
    checkpoint folder.
    """
    spark = df.sparkSession
    target = target_path or work_path(spark, f"materialize-{schema_name}_{table_name}")
    df.write.mode("overwrite").parquet(target)
    out = spark.read.parquet(target)
    out.createOrReplaceTempView(f"{schema_name}_{table_name}")
    return out


def _write_note(spark: SparkSession, path: str, schema: StructType, partition_by: list[str]) -> None:
    fs, note = _fs(spark, f"{path.rstrip('/')}/{TABLE_NOTE}")
    stream = fs.create(note, True)
    try:
        stream.write(bytearray(json.dumps({"schema": schema.jsonValue(), "partition_by": partition_by}).encode()))
    finally:
        stream.close()


def _with_new_columns(known: StructType, added: StructType) -> StructType:
    """The columns of a table once rows with the columns ``added`` join it."""
    types = {f.name: f.dataType for f in known}
    changed = [f.name for f in added if types.get(f.name, f.dataType) != f.dataType]
    if changed:
        raise ValueError(f"columns have other types than in the table: {changed}")
    return StructType([*known, *(f for f in added if f.name not in types)])


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    single_file: bool = False,
) -> None:
    """Write a table in the format that the target's extension names, in any case.

    ``.parquet`` and ``.delta`` (needs the Delta Lake package) are what they
    say, as are ``.orc`` and ``.json``; ``.csv`` and ``.txt`` are text in the
    library's lossless dialect, separated by commas and pipes. A missing or
    unknown extension is an error, and nothing is written.
    :func:`tallyspark.sources.files.read_table` needs only the path to read the
    table back.

    ``mode`` is ``overwrite``, ``append``, ``ignore`` or ``error``. Rows appended
    to a Parquet table may bring new columns, which earlier rows read as NULL;
    no existing file is touched. ``partition_by`` is for Parquet and Delta; a
    partition column can't hold '', which a folder name can't tell from NULL.
    ``single_file`` writes one ``.csv`` file at exactly ``path``.
    :func:`replace_partition` overwrites part of a table.
    """
    spark, ext, partition_by = df.sparkSession, extension(path), list(partition_by or [])
    if ext not in ("parquet", "delta", "orc", "json", "csv", "txt"):
        raise ValueError(f"unsupported file extension: {path}")
    if single_file:
        if ext != "csv" or mode != "overwrite" or partition_by:
            raise ValueError("a single file is a .csv that is written whole")
        write_single_csv(df, path)
        return
    if partition_by and ext not in ("parquet", "delta"):
        raise ValueError(f"a .{ext} table has no partitions")
    if ext in ("delta", "orc", "json"):
        merge = {"mergeSchema": "true"} if ext == "delta" and mode == "append" else {}
        df.write.mode(mode).format(ext).options(**merge).partitionBy(*partition_by).save(path)
        return
    exists = path_exists(spark, path)
    if exists and mode == "ignore":
        return
    schema = df.schema
    if exists and mode == "append":
        note = table_note(spark, path)
        if note is None:
            raise ValueError(f"not a table of this writer: {path}")
        if partition_by and partition_by != note[1]:
            raise ValueError(f"the table is partitioned by {note[1]}")
        schema, partition_by = _with_new_columns(note[0], schema), note[1]
        if ext != "parquet" and set(df.columns) != set(note[0].names):
            raise ValueError("rows appended to a text table must have its columns")
        df = df.select(*[qcol(c) for c in schema.names if c in df.columns])
    texts = [c for c in partition_by if isinstance(df.schema[c].dataType, StringType)]
    if texts and not df.where(reduce(or_, [qcol(c) == "" for c in texts])).isEmpty():
        raise ValueError(f"a partition column holds an empty text: {texts}")
    if exists and mode == "append":
        _write_note(spark, path, schema, partition_by)
    if ext == "parquet":
        write_parquet(df, path, mode, partition_by)
    else:
        write_csv(df, path, mode, TEXT_SEPARATORS[ext])
    if not exists or mode != "append":
        _write_note(spark, path, schema, partition_by)


def replace_partition(df: DataFrame, path: str, column: str, value: int | str) -> None:
    """Replace the rows of a Parquet table in which ``column`` is ``value`` with those of ``df``.

    The table must be partitioned by ``column`` alone, so the other partitions
    are neither read nor written. If any new row has another value, or the
    columns differ, that is an error and the table stays as it is. Without new
    rows the partition becomes empty. ``df`` may read from the table itself.
    """
    spark = df.sparkSession
    schema, partition_by = table_note(spark, path) or (None, None)
    if partition_by != [column]:
        raise ValueError(f"not partitioned by {column} alone: {path}")
    if not re.fullmatch(r"[\w.-]+", str(value)):
        raise ValueError(f"not a plain partition value: {value!r}")
    if set(df.columns) != set(schema.names) or _with_new_columns(schema, df.schema) != schema:
        raise ValueError("the new rows must have the table's columns")
    stage = work_path(spark, "replacement")
    try:
        df.write.parquet(stage)
        rows = spark.read.schema(df.schema).parquet(stage)
        if not rows.where(~qcol(column).eqNullSafe(F.lit(value))).isEmpty():
            raise ValueError(f"new rows lie outside {column} = {value}")
        rows.drop(column).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={value}")
    finally:
        _remove_own(spark, stage)
