"""Reconciliation of a source and a destination table.

Tables are compared as bags of rows with no key. Every value is compared as
trimmed text (see :func:`tallyspark.functions.text.compare_text`), columns pair
up by name, and NULL equals NULL but differs from ''.

Row and column multisets are compared with signed counts instead of
``exceptAll`` loops: source rows carry ``(1, 0)`` and destination rows
``(0, 1)``, both sides are unioned by name and summed per distinct value. The
partial (map-side) aggregation absorbs frequent values, so a hot row or a hot
column value does not become one huge shuffle partition, and the number of
shuffles does not grow with the number of columns.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tallyspark.functions.joins import small_side
from tallyspark.functions.text import compare_text, fresh_name, qcol

REPORT_SCHEMA = StructType(
    [
        StructField("TableName", StringType(), nullable=False),
        StructField("CountMatch", StringType(), True),
        StructField("SourceCount", StringType(), True),
        StructField("DestCount", StringType(), True),
        StructField("SchemaMatch", StringType(), True),
        StructField("DataTypeMatch", StringType(), True),
        StructField("DataMatch", StringType(), True),
        StructField("DataMatchingColumns", StringType(), True),
        StructField("DataMismatchingColumns", StringType(), True),
        StructField("ExcludedColumns", StringType(), True),
        StructField("BatchRunTime", StringType(), True),
    ]
)

# Status texts written to the report; they are output values, spelled as the
# report's readers expect them.
SOURCE_NOT_FOUND = "Source Table not found"
DEST_NOT_FOUND = "Destination Table not found"
COUNT_SOURCE_MISSING = "Couldnt continue due to Source Table not found"
COUNT_DEST_MISSING = "Couldnt continue due to Destination Table not found"
SCHEMA_TABLE_MISSING = "Couldnt compare schema due to Table not found"
TYPES_SCHEMA_MISMATCH = "Couldnt compare data types due to mismatching schema."
DATA_NOT_COMPARED = "Didnt compare due to Schema or Count mismatch"

BATCH_TIME_FORMAT = "%d%b%Y %H:%M:%S %p"


def batch_run_time(now: _dt.datetime | None = None) -> str:
    """The report's run-time text, e.g. ``09Jan2027 10:04:05 AM``."""
    return (now or _dt.datetime.now()).strftime(BATCH_TIME_FORMAT)


# --------------------------------------------------------------------------
# counts and structure


def compare_counts(src: DataFrame, dst: DataFrame) -> DataFrame:
    """One row: ``source_count``, ``dest_count``, ``count_match``.

    Both counts come from one job over a side-tagged union that reads no
    columns, so Parquet scans only touch row-group metadata and row counts.
    """
    tagged = src.select(F.lit(True).alias("is_src")).unionByName(
        dst.select(F.lit(False).alias("is_src"))
    )
    out = tagged.agg(
        F.count_if(F.col("is_src")).alias("source_count"),
        F.count_if(~F.col("is_src")).alias("dest_count"),
    )
    return out.select(
        "source_count",
        "dest_count",
        (F.col("source_count") == F.col("dest_count")).alias("count_match"),
    )


def column_name_rows(src_columns: list[str], dst_columns: list[str]) -> list[tuple[str, bool, bool]]:
    """Every column name of either side (case-sensitive) with presence flags."""
    names = list(dict.fromkeys(list(src_columns) + list(dst_columns)))
    s, d = set(src_columns), set(dst_columns)
    return [(n, n in s, n in d) for n in names]


def compare_column_names(spark: SparkSession, src: DataFrame, dst: DataFrame) -> DataFrame:
    """One row per column name of either table: ``column_name, in_source, in_destination``.

    Names compare case-sensitively and order is ignored; the schemas match iff
    every row has both flags true. Only schemas are inspected.
    """
    schema = StructType(
        [
            StructField("column_name", StringType(), False),
            StructField("in_source", BooleanType(), False),
            StructField("in_destination", BooleanType(), False),
        ]
    )
    return spark.createDataFrame(column_name_rows(src.columns, dst.columns), schema)


def type_rows(src: DataFrame, dst: DataFrame) -> list[tuple[str, str, str, bool]]:
    """Stored Spark type names of the columns present on both sides."""
    st = {f.name: f.dataType.simpleString() for f in src.schema.fields}
    dt = {f.name: f.dataType.simpleString() for f in dst.schema.fields}
    return [(n, st[n], dt[n], st[n] == dt[n]) for n in dst.columns if n in st]


def compare_types(spark: SparkSession, src: DataFrame, dst: DataFrame) -> DataFrame:
    """One row per shared column: ``column_name, source_type, dest_type, type_match``.

    Types are the original stored types, before any conversion to text;
    nullability is ignored.
    """
    schema = StructType(
        [
            StructField("column_name", StringType(), False),
            StructField("source_type", StringType(), False),
            StructField("dest_type", StringType(), False),
            StructField("type_match", BooleanType(), False),
        ]
    )
    return spark.createDataFrame(type_rows(src, dst), schema)


def exclusions_from_parameters(params: DataFrame, table_name: str, routine_id: str = "compare") -> DataFrame:
    """An exclusion table (``tableName, columnName, isToBeExcluded``) from a control parameter.

    The parameter ``EXCLUDE_COLUMNS`` of the routine (looked up case-blind,
    least value if repeated) lists column names separated by commas; each
    becomes one flagged row for ``table_name``.
    """
    value = params.groupBy(F.upper("routine_id").alias("r"), F.upper("name").alias("n")).agg(
        F.min("parameter_value").alias("v")
    ).filter((F.col("r") == routine_id.upper()) & (F.col("n") == "EXCLUDE_COLUMNS"))
    names = F.transform(F.split("v", ","), lambda x: F.trim(x))
    return value.select(
        F.lit(table_name).alias("tableName"),
        F.explode(names).alias("columnName"),
        F.lit(1).alias("isToBeExcluded"),
    ).filter(F.col("columnName") != "")


def excluded_columns(exclusions: DataFrame, table_name: str) -> list[str]:
    """Column names flagged ``isToBeExcluded = 1`` for one table, sorted.

    ``exclusions`` has columns ``tableName, columnName, isToBeExcluded``. The
    table name must match exactly, extension included. The configuration
    table is small; only the matching names reach the driver.
    """
    rows = (
        exclusions.filter((F.col("isToBeExcluded") == 1) & (F.col("tableName") == table_name))
        .groupBy("tableName")
        .agg(F.sort_array(F.collect_list("columnName")).alias("cols"))
        .collect()
    )
    return list(rows[0]["cols"]) if rows else []


def exclusion_lookup(exclusions: DataFrame):
    """A function from table name to its sorted excluded columns, read once from an exclusion table.

    The exclusion table (``tableName, columnName, isToBeExcluded``) is
    configuration, so it is gathered in one small job and shared by every
    table of a folder comparison. Names match exactly, extension included.
    """
    rows = (
        exclusions.filter(F.col("isToBeExcluded") == 1)
        .groupBy("tableName")
        .agg(F.sort_array(F.collect_list("columnName")).alias("cols"))
        .collect()
    )
    table = {r["tableName"]: list(r["cols"]) for r in rows}
    return lambda name: list(table.get(name, []))


# --------------------------------------------------------------------------
# row and column multisets


def _compared_columns(src: DataFrame, dst: DataFrame, exclude: Iterable[str]) -> list[str]:
    exclude = set(exclude)
    missing = [c for c in dst.columns if c not in set(src.columns)]
    extra = [c for c in src.columns if c not in set(dst.columns)]
    if missing or extra:
        raise ValueError(f"column names differ: only in destination {missing}, only in source {extra}")
    return [c for c in dst.columns if c not in exclude]


def keeps_raw(a: DataType, b: DataType) -> bool:
    """Whether grouping raw values gives the same groups as grouping their comparison text.

    True for equal types whose text form is one-to-one with the value: numbers
    other than floating point (where -0.0 and 0.0 group together but render
    differently), decimals, dates, timestamps without time zone, booleans,
    binary. Text needs trimming, nested values render as JSON, and two instants
    share one text in the hour when clocks go back, so those are compared as text.
    """
    if a != b:
        return False
    return not isinstance(a, (StringType, FloatType, DoubleType, TimestampType, ArrayType, MapType, StructType))


def _side_exprs(df: DataFrame, columns: list[str], raw: set[str]) -> list:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [qcol(c).alias(c) if c in raw else compare_text(qcol(c), types[c]).alias(c) for c in columns]


def signed_union(
    src: DataFrame, dst: DataFrame, columns: list[str], raw_ok: bool = True
) -> tuple[DataFrame, str, str, set[str]]:
    """Comparable rows of both sides with per-side count columns ``(1,0)`` / ``(0,1)``.

    Columns of one type on both sides that :func:`keeps_raw` allows stay raw
    (smaller to shuffle and cheaper to hash); the others become comparison
    text. Returns the union, the two count column names and the raw columns.
    """
    ns = fresh_name("__n_source", columns)
    nd = fresh_name("__n_dest", columns + [ns])
    st = {f.name: f.dataType for f in src.schema.fields}
    dt = {f.name: f.dataType for f in dst.schema.fields}
    raw = {c for c in columns if raw_ok and keeps_raw(st[c], dt[c])}
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    s = src.select(*_side_exprs(src, columns, raw), one.alias(ns), zero.alias(nd))
    d = dst.select(*_side_exprs(dst, columns, raw), zero.alias(ns), one.alias(nd))
    return s.unionByName(d), ns, nd, raw


def row_counts(src: DataFrame, dst: DataFrame, columns: list[str]) -> tuple[DataFrame, str, str, set[str]]:
    """Distinct comparable rows with their copy counts on each side."""
    u, ns, nd, raw = signed_union(src, dst, columns)
    g = u.groupBy([qcol(c) for c in columns]).agg(F.sum(ns).alias(ns), F.sum(nd).alias(nd))
    return g, ns, nd, raw


def as_text(df: DataFrame, columns: list[str], raw: set[str]) -> list:
    """The comparison text of grouped columns (raw ones are rendered now)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return [compare_text(qcol(c), types[c]).alias(c) if c in raw else qcol(c) for c in columns]


def _row_summary(g: DataFrame, ns: str, nd: str) -> DataFrame:
    s, d = F.col(ns), F.col(nd)
    return g.agg(
        F.coalesce(F.sum(F.greatest(s - d, F.lit(0))), F.lit(0)).cast("long").alias("only_in_source"),
        F.coalesce(F.sum(F.greatest(d - s, F.lit(0))), F.lit(0)).cast("long").alias("only_in_dest"),
        F.count_if((s > 0) & (d == 0)).cast("long").alias("distinct_source_missing"),
    ).withColumn("data_match", (F.col("only_in_source") == 0) & (F.col("only_in_dest") == 0))


def compare_rows(src: DataFrame, dst: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Whole-row multiset comparison; one row.

    ``only_in_source`` / ``only_in_dest`` sum the surplus copies of each
    distinct normalised row; ``distinct_source_missing`` counts distinct source
    rows absent from the destination (the lenient one-way test);
    ``data_match`` is true iff both surpluses are zero.
    """
    cols = _compared_columns(src, dst, exclude)
    g, ns, nd, _ = row_counts(src, dst, cols)
    return _row_summary(g, ns, nd)


def row_differences(src: DataFrame, dst: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """The normalised rows one side holds more often than the other.

    Columns: the compared columns as text, ``side`` ('source' or
    'destination') and ``surplus`` = |n_source - n_dest|.
    """
    cols = _compared_columns(src, dst, exclude)
    g, ns, nd, raw = row_counts(src, dst, cols)
    s, d = F.col(ns), F.col(nd)
    in_source_order = [c for c in src.columns if c in set(cols)]
    return g.filter(s != d).select(
        *as_text(g, in_source_order, raw),
        F.when(s > d, F.lit("source")).otherwise(F.lit("destination")).alias("side"),
        F.abs(s - d).cast("long").alias("surplus"),
    )


def _value_summary(long_df: DataFrame, ns: str, nd: str) -> DataFrame:
    per_value = long_df.groupBy("column_name", "value").agg(F.sum(ns).alias(ns), F.sum(nd).alias(nd))
    s, d = F.col(ns), F.col(nd)
    return per_value.groupBy("column_name").agg(
        F.sum(F.greatest(s - d, F.lit(0))).cast("long").alias("only_in_source"),
        F.sum(F.greatest(d - s, F.lit(0))).cast("long").alias("only_in_dest"),
    )


def _unpivot(df: DataFrame, ids: list[str], columns: list[str]) -> DataFrame:
    return df.unpivot(
        ids=[qcol(c) for c in ids],
        values=[qcol(c) for c in columns],
        variableColumnName="column_name",
        valueColumnName="value",
    )


def _uneven_values(g: DataFrame, ns: str, nd: str, columns: list[str], raw: set[str]) -> DataFrame:
    """Column values, as text, of the grouped rows that one side holds more often than the other."""
    uneven = g.filter(F.col(ns) != F.col(nd))
    return _unpivot(uneven.select(ns, nd, *as_text(g, columns, raw)), [ns, nd], columns)


def _finish_columns(spark: SparkSession, summary: DataFrame, columns: list[str]) -> DataFrame:
    """Left-join the per-column sums to the full column list (in order)."""
    order = spark.createDataFrame(
        [(i, c) for i, c in enumerate(columns)], "column_pos int, column_name string"
    )
    out = small_side(order).join(summary, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce("only_in_source", F.lit(0)).cast("long").alias("only_in_source"),
        F.coalesce("only_in_dest", F.lit(0)).cast("long").alias("only_in_dest"),
        ((F.coalesce("only_in_source", F.lit(0)) == 0) & (F.coalesce("only_in_dest", F.lit(0)) == 0)).alias(
            "column_match"
        ),
        "column_pos",
    )


def compare_columns(spark: SparkSession, src: DataFrame, dst: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Per-column value multisets, ignoring which row holds a value.

    One row per non-excluded destination column: ``column_name``,
    ``only_in_source``, ``only_in_dest``, ``column_match``. Values swapped
    between rows still match. Rows that both sides hold equally often add the
    same to both counts of each value, so they are cancelled as whole rows and
    only the others are taken apart into values. Two empty tables give every
    column as matching with zero counts.
    """
    cols = _compared_columns(src, dst, exclude)
    if not cols:
        return spark.createDataFrame(
            [], "column_name string, only_in_source bigint, only_in_dest bigint, column_match boolean"
        )
    g, ns, nd, raw = row_counts(src, dst, cols)
    summary = _value_summary(_uneven_values(g, ns, nd, cols, raw), ns, nd)
    return _finish_columns(spark, summary, cols).orderBy("column_pos").drop("column_pos")


def uneven_keys(src: DataFrame, dst: DataFrame, key: str, exclude: Iterable[str] = ()) -> tuple[DataFrame, DataFrame, set[str]]:
    """Keys whose rows are not the same multiset on both sides, and all distinct rows with their counts.

    Returns the keys with ``source_rows`` and ``destination_rows``, then the
    distinct rows (``source_rows`` and ``destination_rows`` of each) and their
    columns that are not comparison text yet. Copies are counted before the
    rows meet, so a frequent row costs no more than a rare one.
    """
    cols = [key, *(c for c in _compared_columns(src, dst, exclude) if c != key)]
    g, ns, nd, raw = row_counts(src, dst, cols)
    rows = g.withColumnsRenamed({ns: "source_rows", nd: "destination_rows"})
    keys = (
        rows.groupBy(qcol(key))
        .agg(
            F.sum("source_rows").alias("source_rows"),
            F.sum("destination_rows").alias("destination_rows"),
            F.bool_or(F.col("source_rows") != F.col("destination_rows")).alias("__uneven"),
        )
        .where("__uneven")
        .drop("__uneven")
    )
    return keys, rows, raw


def judged_keys(src: DataFrame, dst: DataFrame, key: str, exclude: Iterable[str] = ()) -> DataFrame:
    """Every key whose rows differ between the sides, with the values of each column.

    Columns: the key as compared, ``source_rows``, ``destination_rows``,
    ``columns`` (for each compared column its ``name`` and the sorted distinct
    values of either side, ``source`` and ``dest``) and ``change``:
    'source_only', 'destination_only', 'changed' (a column's values differ),
    'copies' (only the numbers of rows do) or NULL (the same values in other
    combinations). Only rows of such keys reach the lists of values.
    """
    keys, rows, raw = uneven_keys(src, dst, key, exclude)
    cols = [c for c in rows.columns if c not in (key, "source_rows", "destination_rows")]
    wanted = keys.select(qcol(key).alias("__key"))
    uneven = rows.join(wanted, qcol(key).eqNullSafe(F.col("__key")), "left_semi")
    text = uneven.select(qcol(key), *as_text(uneven, cols, raw), "source_rows", "destination_rows")

    def values(column: str, side: str) -> Column:
        found = F.collect_set(F.when(F.col(side) > 0, F.struct(qcol(column).alias("v"))))
        return F.transform(F.sort_array(found), lambda x: x["v"])

    sides = [
        F.struct(F.lit(c).alias("name"), values(c, "source_rows").alias("source"), values(c, "destination_rows").alias("dest"))
        for c in cols
    ]
    g = text.groupBy(qcol(key)).agg(
        F.array(*sides).alias("columns"), F.sum("source_rows").alias("source_rows"), F.sum("destination_rows").alias("destination_rows")
    )
    change = (
        F.when(F.col("destination_rows") == 0, "source_only")
        .when(F.col("source_rows") == 0, "destination_only")
        .when(F.exists("columns", lambda c: ~c["source"].eqNullSafe(c["dest"])), "changed")
        .when(F.col("source_rows") != F.col("destination_rows"), "copies")
    )
    return g.withColumn("change", change)


def keyed_differences(src: DataFrame, dst: DataFrame, key: str, exclude: Iterable[str] = ()) -> DataFrame:
    """Which columns changed for each key, and the values on both sides.

    Columns: the key, ``column_name``, ``change``, ``source_values``,
    ``destination_values``, ``source_rows`` and ``destination_rows``. A key may
    have several rows on a side; its values of a column are then the distinct
    ones, sorted, NULL first. ``change`` is 'changed' for each column whose
    values differ. Keys on one side only give one row 'source_only' or
    'destination_only', and keys that differ only in their number of rows one
    row 'copies'.
    """
    changed = F.transform(
        F.filter("columns", lambda c: ~c["source"].eqNullSafe(c["dest"])),
        lambda c: F.struct(c["name"].alias("column_name"), c["source"].alias("source_values"), c["dest"].alias("destination_values")),
    )
    nothing = F.lit(None)
    whole = F.array(
        F.struct(
            nothing.cast("string").alias("column_name"),
            nothing.cast("array<string>").alias("source_values"),
            nothing.cast("array<string>").alias("destination_values"),
        )
    )
    events = F.when(F.col("change") == "changed", changed).otherwise(whole)
    return (
        judged_keys(src, dst, key, exclude)
        .where("change is not null")
        .select(qcol(key).cast(src.schema[key].dataType).alias(key), F.explode(events).alias("e"), "change", "source_rows", "destination_rows")
        .select(qcol(key), "e.column_name", "change", "e.source_values", "e.destination_values", "source_rows", "destination_rows")
    )


# --------------------------------------------------------------------------
# the report row


def error_report_row(table_name: str, error: BaseException, exclusions: list[str], run_time: str) -> tuple:
    """Report row for a table that could not be opened or read."""
    msg = f"Error: {type(error).__name__}"
    return (table_name, msg, None, None, msg, msg, msg, None, None, ",".join(exclusions), run_time)


def report_values(
    spark: SparkSession,
    src: DataFrame | None,
    dst: DataFrame | None,
    table_name: str,
    exclusions: Iterable[str] = (),
    run_time: str | None = None,
    strict: bool = True,
    exclude_from_rows: bool = False,
) -> tuple:
    """Compute one report row as a tuple in :data:`REPORT_SCHEMA` order.

    Gates follow the report's rules: counts need both sides; types need equal
    column-name sets; the row and column checks need equal names and counts.
    Counts cost one job; the row and column checks share one job in which the
    whole-row aggregation is computed once and reused by the per-column sums.

    ``strict=True`` compares whole-row multisets both ways; ``strict=False``
    only asks that every distinct source row occurs in the destination.
    Exclusions apply to the column check, and to the row check as well when
    ``exclude_from_rows`` is true.
    """
    exclusions = list(exclusions)
    run_time = run_time or batch_run_time()
    excluded_text = ",".join(exclusions)
    has_src, has_dst = src is not None, dst is not None

    src_count = dst_count = None
    if has_src and has_dst:
        c = compare_counts(src, dst).first()
        src_count, dst_count = c["source_count"], c["dest_count"]
    elif has_src:
        src_count = src.count()
    elif has_dst:
        dst_count = dst.count()

    if not has_dst:
        count_match = COUNT_DEST_MISSING
    elif not has_src:
        count_match = COUNT_SOURCE_MISSING
    else:
        count_match = "Yes" if src_count == dst_count else "No"

    names_match = has_src and has_dst and set(src.columns) == set(dst.columns)
    schema_match = SCHEMA_TABLE_MISSING if not (has_src and has_dst) else ("Yes" if names_match else "No")
    if names_match:
        types_match = "Yes" if all(t[3] for t in type_rows(src, dst)) else "No"
    else:
        types_match = TYPES_SCHEMA_MISMATCH

    data_match = matching = mismatching = DATA_NOT_COMPARED
    if names_match and count_match == "Yes":
        data_match, matching, mismatching = _data_verdicts(
            spark, src, dst, exclusions, strict, exclude_from_rows
        )

    return (
        table_name,
        count_match,
        str(src_count) if has_src else SOURCE_NOT_FOUND,
        str(dst_count) if has_dst else DEST_NOT_FOUND,
        schema_match,
        types_match,
        data_match,
        matching,
        mismatching,
        excluded_text,
        run_time,
    )


def _data_verdicts(spark, src, dst, exclusions, strict, exclude_from_rows) -> tuple[str, str, str]:
    excl = set(exclusions)
    row_cols = [c for c in dst.columns if not (exclude_from_rows and c in excl)]
    col_cols = [c for c in dst.columns if c not in excl]
    if not row_cols:
        # every column excluded: the row check has nothing to compare
        return "Yes", "", ""
    g, ns, nd, raw = row_counts(src, dst, row_cols)
    rows = _row_summary(g, ns, nd).select(
        F.lit("__rows__").alias("column_name"),
        F.col("only_in_source"),
        F.col("only_in_dest"),
        F.col("distinct_source_missing"),
    )
    parts = rows
    if col_cols:
        rest = g
        if col_cols != row_cols:
            # a column left out of the comparison may differ in every row; without it most rows are equal again
            rest = g.groupBy([qcol(c) for c in col_cols]).agg(F.sum(ns).alias(ns), F.sum(nd).alias(nd))
        cols = _value_summary(_uneven_values(rest, ns, nd, col_cols, raw), ns, nd).select(
            "column_name", "only_in_source", "only_in_dest", F.lit(None).cast("long").alias("distinct_source_missing")
        )
        parts = rows.unionByName(cols)
    # one job; the whole-row aggregation appears twice in the plan and its
    # shuffle is reused
    got = {r["column_name"]: r for r in parts.collect()}
    r = got["__rows__"]
    if strict:
        ok = r["only_in_source"] == 0 and r["only_in_dest"] == 0
    else:
        ok = r["distinct_source_missing"] == 0
    good, bad = [], []
    for c in col_cols:
        cr = got.get(c)
        same = cr is None or (cr["only_in_source"] == 0 and cr["only_in_dest"] == 0)
        (good if same else bad).append(c)
    return ("Yes" if ok else "No"), ",".join(good), ",".join(bad)


def compare_report(
    spark: SparkSession,
    src: DataFrame | None,
    dst: DataFrame | None,
    table_name: str,
    exclusions: Iterable[str] = (),
    run_time: str | None = None,
    strict: bool = True,
    exclude_from_rows: bool = False,
) -> DataFrame:
    """One report row (eleven string columns) for a table pair; ``None`` marks a missing side."""
    vals = report_values(spark, src, dst, table_name, exclusions, run_time, strict, exclude_from_rows)
    return spark.createDataFrame([vals], REPORT_SCHEMA)


def table_pairs(spark: SparkSession, source_names: list[str], dest_names: list[str]) -> DataFrame:
    """Pair folder entries by exact name: ``table_name, in_source, in_destination``.

    Only names containing '.' are kept (tables are named ``<name>.<ext>``).
    The listings are folder metadata; the pairing itself is a full outer join.
    """
    s = spark.createDataFrame([(n,) for n in source_names if "." in n], "table_name string").distinct()
    d = spark.createDataFrame([(n,) for n in dest_names if "." in n], "table_name string").distinct()
    s = s.withColumn("in_source", F.lit(True))
    d = d.withColumn("in_destination", F.lit(True))
    return s.join(d, "table_name", "full").select(
        "table_name",
        F.coalesce("in_source", F.lit(False)).alias("in_source"),
        F.coalesce("in_destination", F.lit(False)).alias("in_destination"),
    )


__all__ = [
    "REPORT_SCHEMA",
    "batch_run_time",
    "compare_counts",
    "compare_column_names",
    "compare_types",
    "compare_rows",
    "row_differences",
    "compare_columns",
    "compare_report",
    "report_values",
    "error_report_row",
    "excluded_columns",
    "table_pairs",
]
