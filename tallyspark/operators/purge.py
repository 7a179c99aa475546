"""Removal of one engagement's data from the tables of a purge worklist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.text import qcol
from tallyspark.session import work_path
from tallyspark.sinks.catalog import partition_columns
from tallyspark.sinks.files import write_parquet


def purge_engagement(
    spark: SparkSession, worklist: DataFrame, engagement_id: str, database: str, column: str = "engagement_id"
) -> DataFrame:
    """Delete an engagement's rows from every worklist table, in hierarchy order.

    ``worklist`` has ``schema_name, table_name, hierarchy_id`` (as built by
    :func:`tallyspark.operators.control.purge_worklist`); the catalog table
    ``<database>.<schema>_<table>`` is overwritten in place with its other rows,
    so that no file of the table holds the engagement any more. These rows are
    first written to the shared work folder; a table whose overwrite was
    interrupted can be restored from there. Tables the catalog lacks are
    reported and skipped. The worklist is a small control list; the rewrites
    are ordinary distributed jobs. Returns one row per table: ``table_name``,
    ``hierarchy_id``, ``status``, ``rows_before``, ``rows_after``.
    """
    items = (
        worklist.groupBy("schema_name", "table_name")
        .agg(F.min("hierarchy_id").alias("hierarchy_id"))
        .orderBy("hierarchy_id", "schema_name", "table_name")
        .collect()
    )
    out = []
    for it in items:
        name = f"{it['schema_name']}_{it['table_name']}"
        qualified = f"{database}.{name}"
        if not spark.catalog.tableExists(qualified):
            out.append((name, it["hierarchy_id"], "absent", None, None))
            continue
        table = spark.table(qualified)
        if column not in table.columns:
            out.append((name, it["hierarchy_id"], "no engagement column", None, None))
            continue
        before = table.count()
        target = work_path(spark, f"purged-{name}")
        partition_by = partition_columns(spark, qualified)
        write_parquet(table.filter(~F.col(column).eqNullSafe(F.lit(engagement_id))), target, partition_by=partition_by)
        kept = spark.read.schema(table.schema).parquet(target).select(*map(qcol, table.columns))
        kept.write.option("partitionOverwriteMode", "static").insertInto(qualified, overwrite=True)
        spark.catalog.refreshTable(qualified)
        after = spark.table(qualified).count()
        out.append((name, it["hierarchy_id"], "purged", before, after))
    return spark.createDataFrame(
        out, "table_name string, hierarchy_id int, status string, rows_before bigint, rows_after bigint"
    )
