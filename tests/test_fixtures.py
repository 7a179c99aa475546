"""Small worked examples: marks per student and department, and a CSV export and append."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tallyspark.operators import changes as chg
from tallyspark.operators import groups as grp
from tallyspark.sinks.files import append_single_csv, write_single_csv
from tallyspark.sources.files import read_csv

MARKS = "id bigint, name string, marks bigint"
DEPT = "name string, dept string, marks bigint"


def test_collect_and_number(spark):
    small = spark.createDataFrame([(1, "a", 50), (1, "a", 60), (1, "a", 50)], MARKS)
    lists = grp.group_collect(small, ["id", "name"], "marks", "all_marks").collect()
    assert lists[0]["all_marks"] == [50, 50, 60]
    numbered = grp.number_rows(small, ["marks"], [F.col("id")], "rn").collect()
    assert sorted((r["marks"], r["rn"]) for r in numbered) == [(50, 1), (50, 2), (60, 1)]


def test_max_and_lowest(spark):
    marks = spark.createDataFrame([(1, "a", 50), (1, "a", 60), (1, "a", 50), (1, "b", 70), (1, "b", 90)], MARKS)
    assert sorted(tuple(r) for r in grp.group_max(marks, ["name"], "marks", "m").collect()) == [("a", 60), ("b", 90)]
    low = grp.top_per_group(marks, "name", [F.col("marks").asc()], 1).select("name", "marks").collect()
    assert sorted(tuple(r) for r in low) == [("a", 50), ("b", 70)]


def test_group_average_and_above(spark):
    dept = spark.createDataFrame([("a", "X", 50), ("b", "X", 60), ("c", "Y", 80), ("d", "Y", 70), ("e", "Y", 90)], DEPT)
    avg = {r["dept"]: r["avg"] for r in grp.with_group_average(dept, "dept", "marks", "avg").collect()}
    assert avg == {"X": 55.0, "Y": 80.0}
    above = sorted(r["name"] for r in grp.above_group_average(dept, "dept", "marks").collect())
    assert above == ["b", "e"]


def test_merge_then_average(spark):
    dept = spark.createDataFrame([("a", "X", 50), ("b", "X", 60), ("c", "Y", 80), ("d", "Y", 70), ("e", "Y", 90)], DEPT)
    updates = spark.createDataFrame([("a", "X", 90)], DEPT)
    merged = chg.merge_update(dept, updates, ["name"], ["marks"])
    avg = {r["dept"]: r["avg"] for r in grp.with_group_average(merged, "dept", "marks", "avg").collect()}
    assert avg == {"X": 75.0, "Y": 80.0}
    above = sorted(r["name"] for r in grp.above_group_average(merged, "dept", "marks").collect())
    assert above == ["a", "e"]


def test_single_csv_then_append(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "a", 60), (1, "b", 50)], MARKS)
    target = os.path.join(scratch_dir, "marks.csv")
    write_single_csv(rows, target)
    with open(target, encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "id,name,marks" and len(lines) == 3
    append_single_csv(rows, target, rows.schema)
    with open(target, encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines.count("id,name,marks") == 1 and len(lines) == 5
    assert read_csv(spark, target, schema=rows.schema).count() == 4
