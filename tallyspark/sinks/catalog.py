"""Catalog sinks: the reconciliation report, registered tables, location swaps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources.files import Entry, list_entries, path_exists, shared_listing_tasks


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def report_table_name(prefix: str, layer: str) -> str:
    """``tbl_<prefix>_<layer>`` with '-' and '/' turned into '_'."""
    return f"tbl_{prefix}_{layer}".replace("-", "_").replace("/", "_")


def default_report_database(now=None) -> str:
    """A report database named after the current hour, e.g. ``data_comparison_09Jan2027_10_AM``."""
    import datetime as _dt

    return "data_comparison_" + (now or _dt.datetime.now()).strftime("%d%b%Y_%H_%p")


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(database)}{loc}")


def append_report(
    spark: SparkSession,
    rows: DataFrame,
    prefix: str,
    layer: str,
    database: str | None = None,
    database_location: str | None = None,
) -> str:
    """Append report rows to ``<database>.tbl_<prefix>_<layer>``; returns the table name.

    The database (by default named after the current hour, see
    :func:`default_report_database`) and table are created when absent. Rows are appended, never
    overwritten; report columns the stored table lacks are added to it first
    so that earlier rows read them as NULL.
    """
    database = database or default_report_database()
    ensure_database(spark, database, database_location)
    table = f"{_q(database)}.{_q(report_table_name(prefix, layer))}"
    if _known_or_found(spark, database, report_table_name(prefix, layer)):
        have = set(spark.table(table).columns)
        new = [f for f in rows.schema.fields if f.name not in have]
        if new:
            cols = ", ".join(f"{_q(f.name)} {f.dataType.simpleString()}" for f in new)
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
        stored = spark.table(table).columns
        missing = [c for c in stored if c not in rows.columns]
        for c in missing:
            rows = rows.withColumn(c, F.lit(None).cast("string"))
        rows.select(*[_q(c) for c in stored]).write.insertInto(table)
    else:
        rows.write.mode("append").format("parquet").saveAsTable(table)
    return table


def _known_or_found(spark: SparkSession, database: str, name: str) -> bool:
    """Whether the catalog has the table, or can take up its files.

    A catalog that lives no longer than its session forgets the table, but the
    files stay in the database's folder. They are registered again with all
    columns that any of them has.
    """
    if spark.catalog.tableExists(f"{database}.{name}"):
        return True
    path = f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{name.lower()}"
    if not path_exists(spark, path) or not any(e.name.startswith("part-") for e in list_entries(spark, path)):
        return False
    schema = spark.read.option("mergeSchema", "true").parquet(path).schema
    spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet", schema=schema)
    return True


def register_table(spark: SparkSession, name: str, path: str, source: str = "parquet") -> DataFrame:
    """Register files at ``path`` as an external catalog table and recover its partitions."""
    spark.catalog.createTable(name, path=path, source=source)
    _recover(spark, name)
    return spark.table(name)


def register_folder(spark: SparkSession, folder: str, database: str) -> list[str]:
    """Register every table sub-folder of ``folder`` as ``<database>.<sub-folder>``.

    Partitioned folders are recovered so that reads through the catalog see all
    rows. Returns the qualified names.
    """
    ensure_database(spark, database)
    names = []
    for e in list_entries(spark, folder):
        if not e.is_dir or e.name.startswith(("_", ".")):
            continue
        name = f"{database}.{e.name.split('.', 1)[0]}"
        register_table(spark, name, e.path)
        names.append(name)
    return names


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    """Names of the columns that a catalog table is partitioned by."""
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def swap_location(spark: SparkSession, table: str, new_location: str, partition_by: list[str] | None = None) -> None:
    """Point a catalog table at a newly written location, partitioned there by ``partition_by``.

    Rewrites (compaction, clustering, selective replacement) write a complete
    new copy first and swap it in afterwards, so readers never see a half
    written table. The previous files are left for the owner to retire.

    The partitions of a partitioned table are registered one by one and would
    go on pointing at the old files. Such a table is therefore registered anew,
    with its declared column types, under another name, and the two trade names
    once the new one is complete. The former entry goes if its files are its
    owner's; that of a managed table stays, since its files would go with it.
    """
    partition_by = partition_by or []
    if not partition_by and not partition_columns(spark, table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{new_location}'")
        spark.catalog.refreshTable(table)
        return
    suffix = uuid.uuid4().hex[:8]
    fresh, former = f"{table}_next_{suffix}", f"{table}_former_{suffix}"
    columns = ", ".join(f"{_q(f.name)} {f.dataType.simpleString()}" for f in spark.table(table).schema)
    partitioned = f"PARTITIONED BY ({', '.join(map(_q, partition_by))})" if partition_by else ""
    spark.sql(f"CREATE TABLE {fresh} ({columns}) USING parquet {partitioned} LOCATION '{new_location}'")
    _recover(spark, fresh)
    managed = spark.catalog.getTable(table).tableType == "MANAGED"
    spark.sql(f"ALTER TABLE {table} RENAME TO {former}")
    spark.sql(f"ALTER TABLE {fresh} RENAME TO {table}")
    if not managed:
        spark.sql(f"DROP TABLE {former}")


def _recover(spark: SparkSession, table: str) -> None:
    """Discover partition folders of a partitioned table; unpartitioned ones need nothing."""
    if spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter("col_name = '# Partition Information'").isEmpty():
        return
    with shared_listing_tasks(spark):
        spark.catalog.recoverPartitions(table)


__all__ = [
    "Entry",
    "append_report",
    "ensure_database",
    "partition_columns",
    "register_folder",
    "register_table",
    "report_table_name",
    "swap_location",
]
