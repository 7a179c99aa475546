"""Repairs of a migrated layer, and the sign-off per engagement."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import compare, repairs
from tallyspark.plans import recon
from tallyspark.session import read_table
from tests.helpers import assert_same_rows

CASES = [
    (recon.repaired_journal, recon.REPAIRED_JOURNAL_SQL),
    (recon.migration_signoff, recon.MIGRATION_SIGNOFF_SQL),
    (recon.journal_line_differences, recon.LINE_DIFFERENCES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_repaired_journal_equals_its_source_and_needs_no_second_repair(spark, small_dir, scratch_dir):
    folder = f"{scratch_dir}/repairs"
    repaired = recon.repaired_journal(spark, small_dir, folder)
    assert compare.row_differences(read_table(spark, small_dir, "journal_staged"), repaired, exclude=["loaded_at"]).isEmpty()
    recon.repaired_journal(spark, small_dir, folder)
    assert len(os.listdir(folder)) == 1


def test_repair_writes_only_what_differs(spark, scratch_dir):
    layer, folder = f"{scratch_dir}/layer.parquet", f"{scratch_dir}/repairs"
    columns = "k string, v int, at int"
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    kept = [(f"k{i} ", i, 0) for i in range(50)]
    spark.createDataFrame([*kept, ("copies", 1, 0), ("extra", 1, 0), ("wrong", 1, 0)], columns).write.parquet(layer)
    good = [*((k.strip(), v, 9) for k, v, _ in kept), ("copies", 1, 9), ("copies", 1, 9), ("wrong", 2, 9), ("missing", None, 9)]
    source = spark.createDataFrame(good, columns)
    repaired = repairs.repair_layer(source, layer, folder, "k", ["at"])
    assert rows(repaired.na.fill(-1)) == sorted([*kept, ("copies", 1, 9), ("copies", 1, 9), ("wrong", 2, 9), ("missing", -1, 9)])
    record = {r.k: r.action for r in repairs.repair_record(spark, folder).collect()}
    assert record == {"copies": "replaced", "wrong": "replaced", "missing": "replaced", "extra": "removed"}
    assert spark.read.parquet(f"{folder}/00000000/rows").count() == 4
    # the source moves on: a repaired line changes again, another goes
    later = source.where("k <> 'missing'").withColumn("v", F.when(F.col("k") == "wrong", 3).otherwise(F.col("v")))
    assert rows(repairs.repair_layer(later, layer, folder, "k", ["at"])) == sorted([*kept, ("copies", 1, 9), ("copies", 1, 9), ("wrong", 3, 9)])
    assert spark.read.parquet(f"{folder}/00000001/rows").count() == 1
