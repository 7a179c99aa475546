"""Streaming jobs end equal to their batch definitions, and resume from checkpoints."""

from __future__ import annotations

import os

from tallyspark.plans import balances as bal
from tallyspark.plans import ledger
from tallyspark.streaming import jobs
from tests.helpers import assert_same_rows, rows_of

ARRIVALS_SQL = jobs.ARRIVALS_SQL
RUN_STATUS_SQL = jobs.RUN_STATUS_SQL


def test_arrivals(spark, mid_dir, scratch_dir):
    assert_same_rows(jobs.arrivals_per_day(spark, mid_dir, scratch_dir), mid_dir, ARRIVALS_SQL)
    # a restart over the same files counts nothing twice
    assert_same_rows(jobs.arrivals_per_day(spark, mid_dir, scratch_dir), mid_dir, ARRIVALS_SQL)


def test_run_status(spark, odd_dir, scratch_dir):
    assert_same_rows(jobs.latest_run_status(spark, odd_dir, scratch_dir), odd_dir, RUN_STATUS_SQL)


def test_ingest_stream_equals_batch(spark, mid_dir, scratch_dir):
    streamed = jobs.ingest_stream(spark, mid_dir, scratch_dir)
    batch = ledger.ingest_journal_extract(spark, mid_dir)
    assert sorted(rows_of(streamed), key=str) == sorted(rows_of(batch), key=str)
    again = jobs.ingest_stream(spark, mid_dir, scratch_dir)
    assert again.count() == streamed.count()


def test_change_feed_stream(spark, mid_dir, scratch_dir):
    from tallyspark.plans.balances import COMPARED, KEYS

    out = jobs.change_feed_stream(spark, mid_dir, KEYS, COMPARED, scratch_dir)
    assert_same_rows(out, mid_dir, bal.CHANGE_FEED_SQL)


def _split_table(src_dir, dst_dir, table, parts, seed):
    """Write a table as several files (rows shuffled, so arrivals are out of order)."""
    import pyarrow.parquet as pq

    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    idx = list(range(t.num_rows))
    import random

    random.Random(seed).shuffle(idx)
    t = t.take(idx)
    step = (t.num_rows + parts - 1) // parts
    for i in range(parts):
        name = f"{table}.parquet" if i == 0 else f"{table}_{i}.parquet"
        pq.write_table(t.slice(i * step, step), os.path.join(dst_dir, name))


def test_streams_over_several_batches_with_restart(spark, mid_dir, scratch_dir):
    import shutil

    data = os.path.join(scratch_dir, "data")
    os.makedirs(data)
    _split_table(mid_dir, data, "journal_lines", 3, 7)
    _split_table(mid_dir, data, "run_log", 3, 11)
    # a stop after the first files: later files land afterwards
    later = os.path.join(scratch_dir, "later")
    os.makedirs(later)
    for name in ("journal_lines_2.parquet", "run_log_2.parquet"):
        shutil.move(os.path.join(data, name), os.path.join(later, name))
    state_a, state_b = os.path.join(scratch_dir, "a"), os.path.join(scratch_dir, "b")
    jobs.arrivals_per_day(spark, data, state_a, files_per_batch=1)
    jobs.latest_run_status(spark, data, state_b, files_per_batch=1)
    for name in ("journal_lines_2.parquet", "run_log_2.parquet"):
        shutil.move(os.path.join(later, name), os.path.join(data, name))
    assert_same_rows(jobs.arrivals_per_day(spark, data, state_a, files_per_batch=1), mid_dir, ARRIVALS_SQL)
    assert_same_rows(jobs.latest_run_status(spark, data, state_b, files_per_batch=1), mid_dir, RUN_STATUS_SQL)


def test_change_feed_stream_version_by_version(spark, mid_dir, scratch_dir):
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    from tallyspark.plans.balances import COMPARED, KEYS

    data = os.path.join(scratch_dir, "data")
    os.makedirs(data)
    t = pq.read_table(os.path.join(mid_dir, "balance_snapshots.parquet"))
    versions = sorted(set(t.column("version").to_pylist()))
    # each version lands as its own file, in version order; the stream stops after three
    for i, v in enumerate(versions):
        name = "balance_snapshots.parquet" if i == 0 else f"balance_snapshots_{i:02d}.parquet"
        path = os.path.join(data if i < 3 else scratch_dir, name)
        pq.write_table(t.filter(pc.equal(t.column("version"), v)), path)
    state = os.path.join(scratch_dir, "state")
    jobs.change_feed_stream(spark, data, KEYS, COMPARED, state, files_per_batch=1)
    for i in range(3, len(versions)):
        name = f"balance_snapshots_{i:02d}.parquet"
        os.replace(os.path.join(scratch_dir, name), os.path.join(data, name))
    out = jobs.change_feed_stream(spark, data, KEYS, COMPARED, state, files_per_batch=1)
    assert_same_rows(out, mid_dir, bal.CHANGE_FEED_SQL)


def test_ingest_stream_several_batches(spark, mid_dir, scratch_dir):
    import shutil

    data = os.path.join(scratch_dir, "data")
    os.makedirs(data)
    _split_table(mid_dir, data, "journal_lines", 4, 3)
    shutil.copy(os.path.join(mid_dir, "input_files.parquet"), os.path.join(data, "input_files.parquet"))
    later = os.path.join(scratch_dir, "later")
    os.makedirs(later)
    shutil.move(os.path.join(data, "journal_lines_3.parquet"), os.path.join(later, "journal_lines_3.parquet"))
    state = os.path.join(scratch_dir, "state")
    jobs.ingest_stream(spark, data, state, files_per_batch=1)
    shutil.move(os.path.join(later, "journal_lines_3.parquet"), os.path.join(data, "journal_lines_3.parquet"))
    streamed = jobs.ingest_stream(spark, data, state, files_per_batch=1)
    assert_same_rows(streamed, mid_dir, ledger.INGEST_SQL)


def test_versions_that_land_in_parts(spark, small_dir, scratch_dir):
    from tallyspark.plans.balances import COMPARED, KEYS

    data = os.path.join(scratch_dir, "data")
    os.makedirs(data)
    _split_table(small_dir, data, "balance_snapshots", 3, 5)
    out = jobs.change_feed_stream(spark, data, KEYS, COMPARED, os.path.join(scratch_dir, "state"), files_per_batch=1)
    assert_same_rows(out, small_dir, bal.CHANGE_FEED_SQL)


def test_migration_lag_with_restart(spark, mid_dir, odd_dir, scratch_dir):
    assert_same_rows(jobs.migration_lag(spark, odd_dir), odd_dir, jobs.MIGRATION_LAG_SQL)
    data, later = os.path.join(scratch_dir, "data"), os.path.join(scratch_dir, "journal_staged_2.parquet")
    os.makedirs(data)
    for table in ("journal_staged", "journal_migrated"):
        _split_table(mid_dir, data, table, 3, 7)
    os.replace(os.path.join(data, "journal_staged_2.parquet"), later)
    jobs.migration_lag(spark, data, scratch_dir + "/state", files_per_batch=1)
    os.replace(later, os.path.join(data, "journal_staged_2.parquet"))
    for _ in range(2):
        assert_same_rows(jobs.migration_lag(spark, data, scratch_dir + "/state", files_per_batch=1), mid_dir, jobs.MIGRATION_LAG_SQL)
