"""Versioned balance jobs against SQL, plus the change-replay property."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import balances as bal
from tests.helpers import assert_same_rows, rows_of

CASES = [
    (bal.balance_change_feed, bal.CHANGE_FEED_SQL),
    (bal.balance_incremental_changes, bal.INCREMENTAL_CHANGES_SQL),
    (bal.merge_next_version, bal.MERGE_UPDATE_SQL),
    (bal.balances_as_of, bal.SNAPSHOT_AS_OF_SQL),
    (bal.balance_history, bal.SNAPSHOT_HISTORY_SQL),
    (bal.compact_balances, bal.SAME_ROWS_SQL),
    (bal.cluster_balances, bal.SAME_ROWS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_balance_job_matches_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_balance_job_on_odd_tables(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_apply_matches_latest_version(spark, mid_dir, odd_dir):
    for d in (mid_dir, odd_dir):
        assert_same_rows(bal.apply_balance_changes(spark, d), d, bal.APPLY_CHANGE_FEED_SQL)


def test_apply_resumes_without_reapplying(spark, mid_dir, scratch_dir):
    first = bal.apply_balance_changes(spark, mid_dir, state_dir=scratch_dir)
    marks = spark.read.parquet(f"{scratch_dir}/bookmark").count()
    again = bal.apply_balance_changes(spark, mid_dir, state_dir=scratch_dir)
    assert spark.read.parquet(f"{scratch_dir}/bookmark").count() == marks
    assert sorted(rows_of(first)) == sorted(rows_of(again))


def test_conflicting_rows_raise(spark):
    from tallyspark.operators.changes import change_feed

    df = spark.createDataFrame(
        [(0, "k", 1), (1, "k", 2), (1, "k", 3)], "version int, key string, v int"
    )
    with pytest.raises(Exception):
        change_feed(df, ["key"], ["v"], [0, 1]).collect()


def test_replace_where_rejects_rows_outside(spark):
    from tallyspark.operators.changes import replace_where

    old = spark.createDataFrame([(2023, 1), (2024, 2), (None, 3)], "y int, v int")
    new = spark.createDataFrame([(2024, 9)], "y int, v int")
    out = replace_where(old, new, F.col("y") == 2024)
    assert sorted(rows_of(out), key=str) == sorted([(2023, 1), (None, 3), (2024, 9)], key=str)
    bad = spark.createDataFrame([(2023, 9)], "y int, v int")
    with pytest.raises(Exception):
        replace_where(old, bad, F.col("y") == 2024).collect()


def test_cluster_files_have_disjoint_ranges(spark, mid_dir, scratch_dir):
    from tallyspark.operators.layout import cluster_by

    df = spark.read.parquet(f"{mid_dir}/balance_snapshots.parquet")
    cluster_by(df, scratch_dir + "/c", "gl_account", input_bytes=1, target_file_bytes=1, min_files=4)
    files = bal.data_files(spark, scratch_dir + "/c")
    ranges = []
    for f in files:
        r = spark.read.parquet(f).agg(F.min("gl_account"), F.max("gl_account")).first()
        if r[0] is not None:
            ranges.append((r[0], r[1]))
    ranges.sort()
    for (a_lo, a_hi), (b_lo, b_hi) in zip(ranges, ranges[1:]):
        assert a_hi <= b_lo
