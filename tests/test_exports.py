"""Exports read back equal to their sources."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tallyspark.sinks import files as sinks
from tallyspark.sinks.files import replace_partition, write_table
from tallyspark.sources import files as src
from tallyspark.sources.files import read_csv, read_table


def test_csv_edge_values_round_trip(spark, scratch_dir):
    from tallyspark.sinks.files import write_csv
    from tallyspark.sources.files import read_csv

    rows = [(1, 'say "hi"'), (2, ""), (3, None), (4, " p "), (5, "a,b\nc")]
    df = spark.createDataFrame(rows, "k int, v string")
    write_csv(df, scratch_dir + "/csv")
    back = read_csv(spark, scratch_dir + "/csv", schema=df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_single_part(spark, scratch_dir):
    from tallyspark.sinks.files import write_csv
    from tallyspark.sources.files import read_csv

    df = spark.range(50).selectExpr("id", "cast(id % 7 as string) as v").repartition(4)
    target = scratch_dir + "/one"
    write_csv(df, target, single_part=True)
    parts = [f for f in os.listdir(target) if f.startswith("part-")]
    assert len(parts) == 1
    assert read_csv(spark, target, schema=df.schema).count() == 50


def test_unknown_extension_is_refused(spark, scratch_dir):
    for name in ("runs", "runs.docx"):
        with pytest.raises(ValueError):
            write_table(spark.range(1), f"{scratch_dir}/{name}")
        assert not os.path.exists(f"{scratch_dir}/{name}")


ODD_TEXTS = ["", None, " p ", "007", "a|b", "a,b", 'say "hi"', '"', "two\nlines", "two\r\nlines", "\\", "é"]


@pytest.mark.parametrize("name", ["t.parquet", "t.csv", "t.txt", "t.TXT"])
def test_tables_survive_writer_and_reader(spark, scratch_dir, name):
    df = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "x int, y string")
    for mode, times in (("overwrite", 1), ("append", 2), ("ignore", 2), ("overwrite", 1)):
        write_table(df, f"{scratch_dir}/{name}", mode=mode)
        back = read_table(spark, f"{scratch_dir}/{name}")
        assert back.dtypes == df.dtypes
        assert sorted(back.collect(), key=lambda r: r.x) == [r for r in df.collect() for _ in range(times)]


def test_single_file_keeps_every_text(spark, scratch_dir):
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(ODD_TEXTS)], "x string, y string")
    write_table(df, f"{scratch_dir}/one.csv", single_file=True)
    assert os.path.isfile(f"{scratch_dir}/one.csv")
    assert sorted(read_table(spark, f"{scratch_dir}/one.csv").collect(), key=lambda r: int(r.x)) == df.collect()


@pytest.mark.parametrize("block_bytes", [20, 90, 1000])
def test_large_single_file_is_read_by_many_tasks(spark, scratch_dir, monkeypatch, block_bytes):
    texts = [*ODD_TEXTS, "long\n\n" * 30, '"\n"', 'a "b",\n"c"\n', ",", "\n"]
    df = spark.createDataFrame([(i, t, u) for i, t in enumerate(texts) for u in ("x", None, 'y\n"')], "x int, y string, z string")
    sinks.write_single_csv(df, f"{scratch_dir}/one.csv")
    monkeypatch.setattr(src, "CSV_TASK_BYTES", 10)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(block_bytes))
    try:
        back = read_csv(spark, f"{scratch_dir}/one.csv", schema=df.schema)
        assert back.schema == df.schema and back.rdd.getNumPartitions() > 1
        assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
        assert read_table(spark, f"{scratch_dir}/one.csv").columns == df.columns
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_records_of_a_large_single_file_are_joined_in_one_scan(spark, scratch_dir, monkeypatch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*ODD_TEXTS, "long\n" * 9, "end"])], "x int, y string")
    sinks.write_single_csv(df, f"{scratch_dir}/one.csv")
    monkeypatch.setattr(src, "CSV_TASK_BYTES", 0)
    batch_rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch_rows)
    spark.conf.set(batch_rows, "4")
    try:
        back = read_csv(spark, f"{scratch_dir}/one.csv", schema=df.schema)
        assert sorted(back.collect(), key=lambda r: r.x) == df.collect()
        plan = back._jdf.queryExecution().toString().partition("== Physical Plan ==")[2]
        assert plan.count("FileScan text") == 1 and "Exchange" not in plan
    finally:
        spark.conf.set(batch_rows, before)


def test_rows_are_appended_to_a_large_single_file(spark, scratch_dir, monkeypatch):
    df = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "x int, y string")
    sinks.write_single_csv(df.where("x < 9"), f"{scratch_dir}/one.csv")
    monkeypatch.setattr(src, "CSV_TASK_BYTES", 0)
    read, found = src._csv_records, []
    monkeypatch.setattr(src, "_csv_records", lambda *given: found.append(read(*given)) or found[-1])
    sinks.append_single_csv(df.where("x >= 9").select("y", "x"), f"{scratch_dir}/one.csv", df.schema)
    assert sorted(read_csv(spark, f"{scratch_dir}/one.csv", schema=df.schema).collect(), key=lambda r: r.x) == df.collect()
    assert len(found) == 2 and None not in found


@pytest.mark.parametrize("text", ['a,b\n5" pipe,x\n6" pipe,"y\nz"\n', 'a,b\r\n1,"2"\r\n3,4\r\n', 'a,b\n1,"x" y\n2,"z\n'])
def test_large_file_with_other_quotes_reads_as_delivered(spark, scratch_dir, monkeypatch, text):
    with open(f"{scratch_dir}/t.csv", "w", encoding="utf-8", newline="") as file:
        file.write(text)
    expected = read_csv(spark, f"{scratch_dir}/t.csv").collect()
    monkeypatch.setattr(src, "CSV_TASK_BYTES", 0)
    assert read_csv(spark, f"{scratch_dir}/t.csv").collect() == expected


def test_partition_values_keep_their_text(spark, scratch_dir):
    df = spark.createDataFrame([("007", 1), (" a/b ", 2), (None, 3), ("7", 4)], "p string, v int")
    write_table(df, f"{scratch_dir}/t.parquet", partition_by=["p"])
    back = read_table(spark, f"{scratch_dir}/t.parquet")
    assert back.columns == ["p", "v"] and sorted(back.collect(), key=lambda r: r.v) == df.collect()
    with pytest.raises(ValueError):
        write_table(df.fillna(""), f"{scratch_dir}/t.parquet", partition_by=["p"])
    assert read_table(spark, f"{scratch_dir}/t.parquet").count() == 4


def test_new_columns_leave_old_files_alone(spark, scratch_dir):
    path = f"{scratch_dir}/t.parquet"
    write_table(spark.range(3), path)
    before = {f: os.stat(f"{path}/{f}").st_mtime_ns for f in os.listdir(path) if f.startswith("part-")}
    write_table(spark.range(3, 5).selectExpr("id", "'x' as note"), path, mode="append")
    assert before.items() <= {f: os.stat(f"{path}/{f}").st_mtime_ns for f in os.listdir(path)}.items()
    assert sorted((r.id, r.note) for r in read_table(spark, path).collect()) == [(0, None), (1, None), (2, None), (3, "x"), (4, "x")]
    with pytest.raises(ValueError):
        write_table(spark.createDataFrame([("5",)], "id string"), path, mode="append")


def test_partition_is_replaced_alone(spark, scratch_dir):
    path = f"{scratch_dir}/t.parquet"
    df = spark.createDataFrame([(2023, 1), (2024, 2), (2024, 3)], "y int, v int")
    rows = lambda: sorted(tuple(r) for r in read_table(spark, path).collect())
    write_table(df, path, partition_by=["y"])
    with pytest.raises(ValueError):
        replace_partition(df, path, "y", 2024)
    assert rows() == [(2023, 1), (2024, 2), (2024, 3)]
    replace_partition(read_table(spark, path).where("y = 2024").selectExpr("y", "v * 10 as v"), path, "y", 2024)
    assert rows() == [(2023, 1), (2024, 20), (2024, 30)]
    replace_partition(df.where("false"), path, "y", 2024)
    assert rows() == [(2023, 1)]


def test_large_csv_exports_are_cut_into_files(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(sinks, "CSV_FILE_ROWS", 10)
    rows = spark.range(0, 95, 1, 1).selectExpr("id", "concat('a', char(10), id) AS text")
    for single_part, files in ((False, 10), (True, 1)):
        path = f"{scratch_dir}/{files}"
        sinks.write_csv(rows, path, single_part=single_part)
        back = read_csv(spark, path, schema=rows.schema)
        assert len(back.inputFiles()) == files
        assert sorted(back.collect()) == sorted(rows.collect())


def test_rows_of_a_single_csv_are_gathered_by_many_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(sinks, "work_path", lambda spark, name: f"{scratch_dir}/{name}")
    monkeypatch.setattr(sinks, "_remove_own", lambda spark, folder: None)
    rows = spark.range(0, 100, 1, 4).selectExpr("id", "concat('a', char(10), id) AS text")
    sinks.write_single_csv(rows, f"{scratch_dir}/out.csv", order=["id"])
    assert len(spark.read.parquet(f"{scratch_dir}/single-csv-rows").inputFiles()) == 4
    assert read_csv(spark, f"{scratch_dir}/out.csv", schema=rows.schema).collect() == rows.collect()


def test_single_csv_without_rows_has_a_header(spark, scratch_dir):
    sinks.write_single_csv(spark.range(0), f"{scratch_dir}/none.csv")
    with open(f"{scratch_dir}/none.csv") as file:
        assert file.read() == "id\n"


def test_each_partition_folder_is_written_by_one_task(spark, scratch_dir):
    rows = spark.range(20_000).selectExpr("id", "concat('k', id % 50) AS k").repartition(8)
    sinks.write_parquet(rows, f"{scratch_dir}/t", partition_by=["k"])
    back = spark.read.parquet(f"{scratch_dir}/t")
    assert back.count() == back.select("id").distinct().count() == 20_000
    assert len(back.inputFiles()) == 50


def test_succeeded_extractions_are_looked_up_all_at_once(spark, scratch_dir, monkeypatch):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "engagement_id string, extraction_id long")
    for name in "ab":
        rows.where(F.col("engagement_id") == name).write.parquet(f"{scratch_dir}/{name}/t.parquet")
    manifest = spark.createDataFrame([("a", 1, "Succeeded"), ("b", 3, "Succeeded"), ("c", 4, "Failed")], "engagement_id string, extraction_id long, status string")
    looked_up = []
    exists = src.path_exists
    monkeypatch.setattr(src, "path_exists", lambda *a: looked_up.append(a) or exists(*a))
    assert sorted(map(tuple, src.load_succeeded(spark, manifest, scratch_dir, "t.parquet").collect())) == [("a", 1), ("b", 3)]
    assert not looked_up
    with pytest.raises(FileNotFoundError, match="1 extraction files .*/c/t.parquet"):
        src.load_succeeded(spark, manifest.withColumn("status", F.lit("Succeeded")), scratch_dir, "t.parquet")
