"""Catalog jobs: typed tables from the dictionary, report appends with new columns."""

from __future__ import annotations

import csv
import uuid

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import compare as cmp
from tallyspark.operators.purge import purge_engagement
from tallyspark.plans import control
from tallyspark.plans.ledger import execution_log
from tallyspark.sinks.catalog import append_report, ensure_database, register_table


def test_tables_from_dictionary(spark, mid_dir, scratch_dir):
    database = "dict_" + uuid.uuid4().hex[:8]
    out = control.tables_from_dictionary(spark, mid_dir, database=database, location=scratch_dir + "/db")
    schema = {(r["schema_name"], r["table_name"]): r["column_list"] for r in control.dictionary_schema(spark, mid_dir).collect()}
    got = {}
    for r in out.orderBy("table_name", "position").collect():
        got.setdefault(r["table_name"], []).append(f"{r['column_name']} {r['data_type']}")
    assert set(got) == {f"{s}_{t}" for s, t in schema}
    for (s, t), cols in schema.items():
        assert ", ".join(got[f"{s}_{t}"]) == cols
        assert spark.table(f"{database}.{s}_{t}").count() == 0
        assert spark.table(f"{s}_{t}").count() == 0  # the session view
    # a second run keeps the existing tables and creates nothing
    again = control.tables_from_dictionary(spark, mid_dir, database=database, location=scratch_dir + "/db")
    assert again.count() == 0


def test_append_report_adds_missing_columns(spark, scratch_dir):
    database = "rep_" + uuid.uuid4().hex[:8]
    narrow = spark.createDataFrame([("a.parquet", "Yes")], "TableName string, CountMatch string")
    append_report(spark, narrow, "recon", "curated-l1", database, scratch_dir + "/db")
    row = spark.createDataFrame([("b.parquet",) + ("x",) * 10], cmp.REPORT_SCHEMA)
    table = append_report(spark, row, "recon", "curated-l1", database, scratch_dir + "/db")
    stored = spark.table(table)
    assert table.endswith("`tbl_recon_curated_l1`")
    assert stored.columns[:2] == ["TableName", "CountMatch"] and set(cmp.REPORT_SCHEMA.names) <= set(stored.columns)
    assert stored.filter(F.col("TableName") == "a.parquet").first()["DataMatch"] is None
    assert stored.count() == 2


def test_dictionary_tables_drop_first_and_partition(spark, mid_dir, scratch_dir):
    database = "dict_" + uuid.uuid4().hex[:8]
    location = scratch_dir + "/db2"
    control.tables_from_dictionary(spark, mid_dir, database=database, location=location)
    names = [r["schema_name"] + "_" + r["table_name"] for r in control.dictionary_schema(spark, mid_dir).collect()]
    target = sorted(names)[0]
    first_col = spark.table(f"{database}.{target}").columns[0]
    out = control.tables_from_dictionary(
        spark, mid_dir, database=database, location=location, drop_existing=True, partition_by={target: [first_col]}
    )
    # dropping keeps the (empty) location, so the table is adopted again from its files
    assert set(out.select("table_name").distinct().toPandas().table_name) == set(names)
    assert spark.table(f"{database}.{target}").count() == 0


def test_a_new_catalog_takes_up_the_report_it_finds(spark, scratch_dir):
    # two databases over one folder: the second knows none of the tables that the first has written there
    row = lambda name: spark.createDataFrame([(name,) + ("x",) * 10], cmp.REPORT_SCHEMA)
    for name in ("a.parquet", "b.parquet"):
        append_report(spark, row(name).drop("BatchRunTime") if name == "a.parquet" else row(name), "Recon", "x", "rep_" + uuid.uuid4().hex[:8], scratch_dir + "/shared")
    table = append_report(spark, row("c.parquet"), "Recon", "x", "rep_" + uuid.uuid4().hex[:8], scratch_dir + "/shared")
    assert sorted(r.TableName for r in spark.table(table).collect()) == ["a.parquet", "b.parquet", "c.parquet"]


@pytest.mark.parametrize("partition_by", [[], ["period"], ["engagement_id"]])
def test_purged_rows_leave_no_file(spark, scratch_dir, partition_by):
    database, path = "purge_" + uuid.uuid4().hex[:8], scratch_dir + "/old"
    rows = spark.createDataFrame([("E1", 1, "a"), ("E2", 1, "b"), (None, 2, "c"), ("E1", 3, "d")], "engagement_id string, period int, note string")
    rows.repartition(3).write.partitionBy(*partition_by).parquet(path)
    ensure_database(spark, database, scratch_dir + "/db")
    register_table(spark, f"{database}.s_t", path)
    worklist = spark.createDataFrame([("s", "t", 1)], "schema_name string, table_name string, hierarchy_id int")
    done = purge_engagement(spark, worklist, "E1", database).first()
    assert (done.status, done.rows_before, done.rows_after) == ("purged", 4, 2)
    assert sorted(r.note for r in spark.table(f"{database}.s_t").collect()) == ["b", "c"]
    assert sorted(r.note for r in spark.read.parquet(path).collect()) == ["b", "c"]


def test_exported_run_summary_is_sorted(spark, mid_dir, scratch_dir):
    execution_log(spark, mid_dir, scratch_dir)
    with open(f"{scratch_dir}/execution_log_summary.csv", newline="", encoding="utf-8") as file:
        rows = list(csv.DictReader(file, escapechar="\\"))
    times = [r["start_time"] for r in rows]
    assert times == sorted(times) and len(times) == spark.read.parquet(f"{mid_dir}/run_log.parquet").count()
