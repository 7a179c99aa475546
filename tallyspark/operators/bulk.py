"""Compare two folders of tables name by name.

Both folders are listed once. Every entry name containing '.' becomes one
report row, including tables present on one side only. Tables are compared
concurrently (independent Spark jobs submitted from a bounded thread pool), a
table that cannot be opened or read gets an error row, and all rows are
returned as one frame so that the report is appended in one write.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators.compare import (
    REPORT_SCHEMA,
    batch_run_time,
    error_report_row,
    report_values,
    table_pairs,
)
from tallyspark.sinks.catalog import append_report
from tallyspark.sources.files import list_entries, read_table


def compare_folders(
    spark: SparkSession,
    source_root: str,
    dest_root: str,
    exclusions: Iterable[str] | Callable[[str], list[str]] = (),
    run_time: str | None = None,
    strict: bool = True,
    exclude_from_rows: bool = False,
    max_parallel: int = 4,
) -> DataFrame:
    """One report row per table name found in either folder.

    ``exclusions`` is a list applied to every table or a function from table
    name to its list (for example built with
    :func:`tallyspark.operators.compare.excluded_columns`).
    """
    run_time = run_time or batch_run_time()
    src_entries = {e.name: e for e in list_entries(spark, source_root)}
    dst_entries = {e.name: e for e in list_entries(spark, dest_root)}
    names = sorted(n for n in set(src_entries) | set(dst_entries) if "." in n)
    excl_of = exclusions if callable(exclusions) else (lambda _n, _e=list(exclusions): list(_e))

    def one(name: str) -> tuple:
        excl = excl_of(name)
        try:
            src = read_table(spark, src_entries[name].path) if name in src_entries else None
            dst = read_table(spark, dst_entries[name].path) if name in dst_entries else None
        except Exception as e:  # the run continues past tables that fail to open; a failed comparison ends it
            return error_report_row(name, e, excl, run_time)
        return report_values(spark, src, dst, name, excl, run_time, strict, exclude_from_rows)

    with ThreadPoolExecutor(max_workers=max(1, max_parallel)) as pool:
        rows = list(pool.map(one, names))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def record_folder_comparison(
    spark: SparkSession, source_root: str, dest_root: str, prefix: str, layer: str, database: str | None = None, **options
) -> DataFrame:
    """Compare two folders and append all report rows to the layer's report table in one write.

    ``options`` are those of :func:`compare_folders`. Returns the appended rows.
    """
    rows = compare_folders(spark, source_root, dest_root, **options)
    append_report(spark, rows, prefix, layer, database)
    return rows


def folder_pairs(spark: SparkSession, source_root: str, dest_root: str) -> DataFrame:
    """Entries of two folders paired by name, with the side(s) holding each."""
    return table_pairs(
        spark,
        [e.name for e in list_entries(spark, source_root)],
        [e.name for e in list_entries(spark, dest_root)],
    )
