"""No row is lost, kept or changed by mistake: large groups, partitioned tables, late versions, odd values."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from tallyspark.functions.numbers import to_amount
from tallyspark.functions.times import standardize_time
from tallyspark.operators import groups, layout
from tallyspark.operators.bulk import record_folder_comparison
from tallyspark.operators.purge import purge_engagement
from tallyspark.operators.validation import file_measures, parse_lines
from tallyspark.plans import balances
from tallyspark.plans.control import run_validation_rules
from tallyspark.sinks import catalog
from tallyspark.sources.files import load_succeeded
from tallyspark.streaming.jobs import latest_run_status


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_one_large_group_gets_every_number_once(spark, adaptive):
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        n = 400_000
        rows = spark.range(n).select(F.lit("same").alias("k"), F.xxhash64("id").alias("v"), "id")
        numbered = groups.number_rows(rows, ["k"], [F.col("v"), F.col("id")])
        got = numbered.agg(F.count("*"), F.count_distinct("rn"), F.min("rn"), F.max("rn")).first()
        assert tuple(got) == (n, n, 1, n)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_groups_with_null_keys_are_numbered_from_one(spark):
    rows = spark.createDataFrame([(None, 2), (None, 1), ("a", 5), ("a", 4), ("b", 9)], "k string, v int")
    got = {(r.k, r.v): r.rn for r in groups.number_rows(rows, ["k"], [F.col("v")]).collect()}
    assert got == {(None, 1): 1, (None, 2): 2, ("a", 4): 1, ("a", 5): 2, ("b", 9): 1}


def _partitioned(spark, scratch_dir, rows, schema, column):
    database, path = "parts_" + uuid.uuid4().hex[:8], f"{scratch_dir}/table"
    catalog.ensure_database(spark, database, f"{scratch_dir}/db")
    name = f"{database}.ledger_lines"
    spark.createDataFrame(rows, schema).write.partitionBy(column).parquet(path)
    fields = ", ".join(schema.split(", "))
    spark.sql(f"CREATE TABLE {name} ({fields}) USING parquet PARTITIONED BY ({column}) LOCATION '{path}'")
    spark.catalog.recoverPartitions(name)
    return database, name


def test_purge_empties_a_partitioned_table_of_the_engagement(spark, scratch_dir):
    rows = [(1, "001"), (2, "002"), (3, "002")]
    database, name = _partitioned(spark, scratch_dir, rows, "line_id long, engagement_id string", "engagement_id")
    work = spark.createDataFrame([("ledger", "lines", 1)], "schema_name string, table_name string, hierarchy_id int")
    result = purge_engagement(spark, work, "002", database).first()
    assert (result["rows_before"], result["rows_after"]) == (3, 1)
    assert [tuple(r) for r in spark.table(name).collect()] == [(1, "001")]
    assert catalog.partition_columns(spark, name) == ["engagement_id"]


def test_replace_in_a_partitioned_table(spark, scratch_dir):
    _, name = _partitioned(spark, scratch_dir, [(1, 2023), (2, 2024)], "amount long, fiscal_year int", "fiscal_year")
    new = spark.createDataFrame([(5, 2024)], "amount long, fiscal_year int")
    balances.replace_in_table(spark, name, new, F.col("fiscal_year") == 2024)
    assert sorted(map(tuple, spark.table(name).collect())) == [(1, 2023), (5, 2024)]


def test_compaction_keeps_rows_without_partition_value(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "v int, p string")
    layout.compact(rows, f"{scratch_dir}/out", 1000, ["p"])
    assert sorted(spark.read.parquet(f"{scratch_dir}/out").select("v").toPandas()["v"]) == [1, 2, 3]


def test_a_version_that_lands_later_is_applied(spark, mid_dir, scratch_dir):
    snapshots = spark.read.parquet(f"{mid_dir}/balance_snapshots.parquet")
    for last in (4, 5):
        folder = f"{scratch_dir}/upto{last}"
        snapshots.where(F.col("version") <= last).write.parquet(f"{folder}/balance_snapshots.parquet")
        current = balances.apply_balance_changes(spark, folder, state_dir=f"{scratch_dir}/state")
        want = snapshots.where(F.col("version") == last).drop("version", "written_at").distinct()
        got = current.drop("written_at")
        assert got.count() == want.count()
        assert got.exceptAll(want).isEmpty()


def test_line_breaks_and_oversized_amounts_are_not_values(spark):
    rows = spark.createDataFrame([("13:45\n", "12.50\n"), ("13:45", "12.50"), ("1:45 PM\n", "9" * 40)], "t string, a string")
    got = rows.select(standardize_time(F.col("t")), to_amount(F.col("a")).cast("string")).collect()
    assert [tuple(r) for r in got] == [(None, None), ("13:45:00", "12.50"), (None, None)]


def test_group_mean_is_not_rounded(spark):
    rows = spark.createDataFrame([("a", "0.01"), ("a", "0.00"), ("a", "0.00")], "k string, v string").withColumn(
        "v", F.col("v").cast("decimal(32,2)")
    )
    assert groups.with_group_average(rows, "k", "v", "mean").first()["mean"] == pytest.approx(0.01 / 3, abs=1e-12)


def test_a_recorded_extraction_without_its_file_is_an_error(spark, scratch_dir):
    manifest = spark.createDataFrame([("E1", 1, "Succeeded")], "engagement_id string, extraction_id long, status string")
    with pytest.raises(FileNotFoundError):
        load_succeeded(spark, manifest, scratch_dir, "journal.parquet")


def test_streams_read_their_own_table_as_file_or_folder(spark, small_dir, scratch_dir):
    runs = spark.read.parquet(f"{small_dir}/run_log.parquet")
    runs.repartition(3).write.parquet(f"{scratch_dir}/run_log.parquet")
    runs.withColumn("log_id", F.lit("other table")).withColumn("start_time", F.lit("2099-01-01").cast("timestamp_ntz")).write.parquet(
        f"{scratch_dir}/run_log_archive.parquet"
    )
    folder, single = (sorted(map(str, latest_run_status(spark, d).collect())) for d in (scratch_dir, small_dir))
    assert folder == single


def test_checks_without_settings_are_skipped_and_absent_columns_fail(spark, mid_dir):
    lines, files = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("journal_lines", "input_files"))
    settings = {"CHECK_MANDATORY.COLUMNS": "amount,cost_center"}
    parsed = parse_lines(lines, files, settings)
    assert "posting_date" not in parsed.columns  # no routine can parse it a second time
    found = file_measures(parsed, files, settings).collect()
    unset = {r.routine_name for r in found if r.violations is None}
    assert unset == {"check_duplicates", "check_date_range", "check_currency"}
    assert all(r.violations == r.rows for r in found if r.routine_name == "check_mandatory")


def test_runs_at_one_time_keep_their_results_apart(spark, small_dir, scratch_dir):
    sizes = {run_validation_rules(spark, small_dir, "2027-01-09 10:00:00", f"{scratch_dir}/log").count() for _ in range(2)}
    assert len(sizes) == 1


def test_folder_report_is_stored(spark, small_dir, scratch_dir):
    for side in ("a", "b"):
        spark.range(3).write.parquet(f"{scratch_dir}/{side}/t.parquet")
    rows = record_folder_comparison(spark, f"{scratch_dir}/a", f"{scratch_dir}/b", "x", "y", "stored_reports")
    assert rows.count() == spark.table("stored_reports.tbl_x_y").count() == 1
