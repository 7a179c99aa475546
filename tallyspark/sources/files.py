"""Readers: tables by extension, CSV and delimited text, folder listings.

A table is a file or folder named ``<name>.<ext>``; the lower-cased extension
picks the format. Listings go through the Hadoop FileSystem of the path, so
the same code works on HDFS, object stores and local disks. Listing a folder
is metadata work on the driver; sizes of many files are gathered with the
distributed ``binaryFile`` source instead.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyspark.functions.text import qcol

# The CSV dialect used for lossless exports and reads: a header row, ',' as
# separator, '"' as quote and as escape (doubled quotes), NULL written as \N,
# '' written as "", no trimming, fields may span lines, microsecond timestamps.
CSV_NULL = "\\N"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Separators of the text tables that the library writes, by extension.
TEXT_SEPARATORS = {"csv": ",", "txt": "|"}
# A larger single CSV file is read by many tasks.
CSV_TASK_BYTES = 128 * 1024 * 1024


def csv_options(sep: str = ",", null_value: str | None = CSV_NULL) -> dict[str, str]:
    """Options shared by the CSV reader and writer so both use one dialect."""
    opts = {
        "header": "true",
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "multiLine": "true",
        "encoding": "UTF-8",
        "timestampFormat": TIMESTAMP_FORMAT,
        "timestampNTZFormat": TIMESTAMP_FORMAT,
        "dateFormat": "yyyy-MM-dd",
    }
    if null_value is not None:
        opts["nullValue"] = null_value
    return opts


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    sep: str = ",",
    null_value: str | None = CSV_NULL,
    infer_schema: bool = False,
    persist: bool = False,
    **options: str,
) -> DataFrame:
    """Read CSV with a header in the library's dialect.

    With a declared ``schema`` nothing is inferred, so quotes, commas, line
    breaks, '' and NULL survive a round trip with :func:`tallyspark.sinks.files.write_csv`.
    Further reader ``options`` (``encoding``, ``quote``, ``escape``,
    ``multiLine``, ``ignoreLeadingWhiteSpace``, ...) override the dialect.

    A large single file in the library's dialect is read by many tasks. With
    other options, or quotes that the dialect would not write, one task reads it.
    """
    reader = spark.read.options(**csv_options(sep, null_value)).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_schema:
        reader = reader.option("inferSchema", "true")
    paths = [path] if isinstance(path, str) else list(path)
    df = reader.csv(paths)
    if len(paths) == 1 and len(sep) == 1 and not options and _file_bytes(spark, paths[0]) > CSV_TASK_BYTES:
        records = _csv_records(spark, paths[0], sep)
        if records is not None:
            df = records.select(F.from_csv("text", _ddl(df.schema), csv_options(sep, null_value)).alias("row")).select("row.*")
    return df.cache() if persist else df


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema)


def _file_bytes(spark: SparkSession, path: str) -> int:
    """Size of the file at ``path``; 0 for a folder or a pattern."""
    fs, p = _fs(spark, path)
    return int(fs.getFileStatus(p).getLen()) if fs.exists(p) and fs.getFileStatus(p).isFile() else 0


def _csv_records(spark: SparkSession, path: str, sep: str) -> DataFrame | None:
    """The records of one CSV file after its header, in the column ``text``, read in blocks by many tasks.

    A line break within quotes belongs to a field, so whether a line begins a
    record depends on all quotes before it. A first pass finds, for each block,
    whether its quotes are well-formed if it begins within a field and if not.
    It needs only the lines with quotes or carriage returns. Returns None if
    they are not well-formed, since only a parser of the whole file can tell the
    records apart then.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select("value", F.col("_metadata.file_block_start").alias("block"))
    opened, gap = '"[^"]*+(?:""[^"]*+)*+', re.escape(sep)
    field = f'(?:{opened}"|[^"\r{gap}]*+)'
    well_formed = re.compile(f"(?:{field}{gap})*+(?:{field}|{opened})")

    def survey(batches):
        found: dict[int, list] = {}
        for batch in batches:
            for block, line in zip(batch["block"].to_pylist(), batch["value"].to_pylist()):
                seen = found.setdefault(block, [0, True, True])
                for within in (0, 1):
                    # a line within a field reads like one that opens the field itself
                    seen[1 + within] = seen[1 + within] and bool(well_formed.fullmatch('"' * ((seen[0] + within) % 2) + line))
                seen[0] += line.count('"') % 2
        rows = [{"block": block, "odd": odd, "outside": outside, "within": within} for block, (odd, outside, within) in found.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("block", pa.int64()), ("odd", pa.int64()), ("outside", pa.bool_()), ("within", pa.bool_())]))

    # first and last block of each record that lies in several
    spans: list[tuple[int, int]] = []
    record = None
    quoted = lines.where(F.col("value").contains('"') | F.col("value").contains("\r"))
    for row in sorted(quoted.mapInArrow(survey, "block long, odd long, outside boolean, within boolean").collect()):
        if not row["outside" if record is None else "within"]:
            return None
        if row["odd"]:
            if record is not None:
                spans.append((record, row["block"]))
            record = row["block"] if (record is None) == (row["odd"] % 2 == 1) else None
    if record is not None:
        return None

    def join_lines(batches):
        block, record, held, within, header = None, None, [], 0, False
        for batch in batches:
            blocks = batch["block"].to_numpy()
            for start, stop in pairwise([*np.flatnonzero(np.diff(blocks, prepend=-1)), len(blocks)]):
                found = batch["value"][start:stop]
                if blocks[start] != block:
                    if held:
                        yield _record_parts(["\n".join(held)], block if record is None else record, block)
                    block, held, header = int(blocks[start]), [], blocks[start] == 0
                    # the record that is still open where the block starts
                    record = next((first for first, last in spans if first < block <= last), None)
                    within = int(record is not None)
                # a record ends with the line that closes its quotes
                quotes = np.cumsum(pc.count_substring(found, '"')) + within
                ends, within = np.flatnonzero(quotes % 2 == 0) + 1, quotes[-1] % 2
                if not len(ends):
                    held += found.to_pylist()
                    continue
                if not header:
                    yield _record_parts(["\n".join(held + found[: ends[0]].to_pylist())], record, block)
                yield _record_parts(pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found), "\n"))
                record, held, header = None, found[ends[-1] :].to_pylist(), False
        if held:
            yield _record_parts(["\n".join(held)], block if record is None else record, block)

    columns = "record long, block long, text string"
    records = lines.mapInArrow(join_lines, columns).where("record is null").select("text")
    if spans:
        # records that lie in several blocks are put together again from these blocks alone
        in_spans = reduce(or_, [F.col("block").between(first, last) for first, last in spans])
        in_order = F.array_sort(F.collect_list(F.struct("block", "text")))
        cut = lines.where(in_spans).mapInArrow(join_lines, columns).where("record is not null").groupBy("record")
        records = records.union(cut.agg(F.array_join(F.transform(in_order, lambda part: part["text"]), "\n").alias("text")).select("text"))
    return records.where("text <> ''")


def _record_parts(texts: pa.Array | list[str], record: int | None = None, block: int | None = None) -> pa.RecordBatch:
    at = [pa.repeat(pa.scalar(x, pa.int64()), len(texts)) for x in (record, block)]
    return pa.RecordBatch.from_arrays([*at, pa.array(texts, pa.string())], names=["record", "block", "text"])


def read_delimited_text(spark: SparkSession, path: str | list[str], sep: str = "|") -> DataFrame:
    """Delimited text with a header, quoting off, every column a string.

    An empty field reads as NULL; outer spaces are kept.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return (
        spark.read.option("header", "true")
        .option("sep", sep)
        .option("quote", "\u0000")
        .option("escape", "\u0000")
        .option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .csv(paths)
    )


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def shared_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Within this block Spark lists many folders in four tasks for each core, not in one task for each folder."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def read_parquet(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One logical table from one Parquet path or a list of them, in one scan."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not paths:
        raise ValueError("no paths given")
    with shared_listing_tasks(spark):
        return spark.read.parquet(*paths)


def extension(path: str) -> str:
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return name.rsplit(".", 1)[-1].lower() if "." in name else ""


# What the table writer notes down in a table's folder: all columns with their types, and the partition columns.
TABLE_NOTE = "_table.json"


def table_note(spark: SparkSession, path: str) -> tuple[StructType, list[str]] | None:
    """Columns and partition columns that the table writer noted in the table's folder, or None without a note."""
    fs, note = _fs(spark, f"{path.rstrip('/')}/{TABLE_NOTE}")
    if not fs.exists(note):
        return None
    stream = fs.open(note)
    try:
        found = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    return StructType.fromJson(found["schema"]), found["partition_by"]


def read_table(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read a table, choosing the format from the lower-cased extension.

    ``.parquet``, ``.csv``, ``.txt``, ``.delta`` (needs the Delta Lake package),
    ``.orc`` and ``.json``. Any other extension raises ``ValueError``.

    A folder that :func:`tallyspark.sinks.files.write_table` wrote comes back
    with the columns and types it had, those added later included, and no file
    is opened to find them out. Text from elsewhere is read as delivered:
    ``.txt`` is pipe-delimited unless ``sep`` is given, and has no quoting.
    """
    ext = extension(path)
    if ext not in ("parquet", "csv", "txt", "delta", "orc", "json"):
        raise ValueError(f"unsupported file extension: {path}")
    if ext in ("delta", "orc", "json"):
        return spark.read.format(ext).load(path)
    note = table_note(spark, path)
    if ext == "parquet":
        if note is None:
            return spark.read.parquet(path)
        schema = note[0]
        return spark.read.schema(schema).parquet(path).select(*map(qcol, schema.names))
    if note is not None:
        options = {"schema": note[0], "sep": TEXT_SEPARATORS[ext]} | options
    elif ext == "txt":
        return read_delimited_text(spark, path, **options)
    return read_csv(spark, path, **options)


# --------------------------------------------------------------------------
# listings


@dataclass(frozen=True)
class Entry:
    name: str
    path: str
    is_dir: bool
    size: int


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_entries(spark: SparkSession, folder: str) -> list[Entry]:
    """The direct children of a folder (names as listed, case kept)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        sp = st.getPath()
        out.append(Entry(sp.getName(), sp.toString(), bool(st.isDirectory()), int(st.getLen())))
    return sorted(out, key=lambda e: e.name)


def folder_views(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Expose every ``.parquet`` or ``.delta`` child of a folder as a session view.

    Views are named after the child's stem (name without extension); other
    children, such as notes or ``_SUCCESS`` markers, are skipped. Returns the
    frames by view name.
    """
    views: dict[str, DataFrame] = {}
    for e in list_entries(spark, folder):
        ext = extension(e.name)
        if ext not in ("parquet", "delta"):
            continue
        stem = e.name.rsplit(".", 1)[0]
        df = read_table(spark, e.path)
        df.createOrReplaceTempView(stem)
        views[stem] = df
    return views


def table_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Data files and bytes of every table folder under ``folder``.

    One row per child folder: ``table_name, data_files, total_bytes``. Files
    are counted at any depth, skipping names starting with '_' or '.'. The
    listing is a distributed ``binaryFile`` scan that never reads contents.
    """
    root = folder.rstrip("/")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length")
    )
    # the first path component under the root names the table
    rel = F.regexp_extract(F.col("path"), r"^.*?" + _regex_escape(_strip_scheme(root)) + r"/([^/]+)/(.*)$", 1)
    rest = F.regexp_extract(F.col("path"), r"^.*?" + _regex_escape(_strip_scheme(root)) + r"/([^/]+)/(.*)$", 2)
    parts = F.split(rest, "/")
    hidden = F.exists(parts, lambda s: s.startswith("_") | s.startswith("."))
    return (
        files.select(rel.alias("table_name"), hidden.alias("hidden"), "length")
        .filter((F.col("table_name") != "") & ~F.col("hidden"))
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("data_files"), F.sum("length").cast("long").alias("total_bytes"))
    )


def _strip_scheme(path: str) -> str:
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path


def _regex_escape(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch not in "/_" else ch for ch in s)


# --------------------------------------------------------------------------
# manifest-driven loads


def succeeded_paths(manifest: DataFrame, root: str, file_name: str, status: str = "Succeeded") -> DataFrame:
    """Paths ``<root>/<engagement_id>/<file_name>`` of extractions whose status is exactly ``status``.

    Status compares exactly, so 'succeeded' or 'Succeeded ' do not count. One
    row per distinct engagement with such an extraction.
    """
    return (
        manifest.filter(F.col("status") == status)
        .select("engagement_id")
        .distinct()
        .select(F.concat_ws("/", F.lit(root.rstrip("/")), F.col("engagement_id"), F.lit(file_name)).alias("path"))
    )


def load_succeeded(
    spark: SparkSession, manifest: DataFrame, root: str, file_name: str, status: str = "Succeeded"
) -> DataFrame:
    """Rows of every extraction recorded with status exactly ``status``, read in one scan.

    The paths ``<root>/<engagement_id>/<file_name>`` of engagements with such
    an extraction are built with Spark and read together; a missing file is an
    error. Rows stay whose (engagement_id, extraction_id) qualifies, repeats
    kept.
    Only the path list reaches the driver.
    """
    paths = [r["path"] for r in succeeded_paths(manifest, root, file_name, status).collect()]
    good = manifest.filter(F.col("status") == status).select("engagement_id", "extraction_id").distinct()
    if not paths:
        raise FileNotFoundError(f"no extraction files under {root}")
    try:
        rows = read_parquet(spark, paths)
    except AnalysisException:
        # Spark looks up all paths at once; only after a failure is each looked up here, to name the missing ones
        missing = [p for p in paths if not path_exists(spark, p)]
        if not missing:
            raise
        raise FileNotFoundError(f"{len(missing)} extraction files are recorded as {status} but missing, such as {missing[0]}") from None
    return rows.join(good, ["engagement_id", "extraction_id"], "left_semi")


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A whole database table, read in parallel ranges of a numeric column.

    The ranges cover all values: the first range also takes values below
    ``lower_bound`` and NULL, the last takes values above ``upper_bound``.
    Bounds, when not given, come from one ``min``/``max`` query pushed to the
    database.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None:
        b = spark.read.jdbc(
            url,
            f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
            properties=props,
        ).first()
        got = {k.lower(): v for k, v in b.asDict().items()} if b else {}
        lower_bound = int(got.get("lo") or 0)
        upper_bound = int(got.get("hi") or 0)
    if upper_bound <= lower_bound:
        upper_bound = lower_bound + 1
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=props,
    )
