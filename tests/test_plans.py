"""Physical plans: no Python evaluation, scans that do not grow with columns, pruned reads."""

from __future__ import annotations

from tallyspark.operators import compare as cmp
from tallyspark.operators import validation
from tallyspark.plans import deliveries, ledger, recon
from tallyspark.session import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_column_check_scans_each_side_once(spark, mid_dir):
    df = recon.compare_journal_columns(spark, mid_dir)
    plan = _plan(df)
    assert plan.count("FileScan parquet") == 2
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_column_check_shuffles_do_not_grow_with_columns(spark):
    narrow = spark.range(100).selectExpr("id", "id % 3 AS a")
    wide = spark.range(100).selectExpr("id", *[f"id % {i + 2} AS c{i}" for i in range(12)])
    n1 = _plan(cmp.compare_columns(spark, narrow, narrow)).count("Exchange")
    n2 = _plan(cmp.compare_columns(spark, wide, wide)).count("Exchange")
    assert n1 == n2


def test_group_max_reads_two_columns(spark, mid_dir):
    plan = _plan(ledger.account_max_amount(spark, mid_dir))
    assert "ReadSchema: struct<gl_account:string,amount:decimal(32,2)>" in plan


def test_standardize_dates_pushes_filter(spark, mid_dir):
    plan = _plan(ledger.standardize_posting_dates(spark, mid_dir))
    assert "PushedFilters: [IsNotNull(date_format), EqualTo(date_format,DD.MM.YYYY)" in plan


def test_lowest_per_group_and_means_use_no_window(spark, mid_dir):
    for job in (ledger.lowest_amount_per_account, ledger.company_average_amount, ledger.above_company_average):
        assert "Window" not in _plan(job(spark, mid_dir))


def _broadcasts_master_data(df) -> bool:
    broadcast = [line for line in _plan(df).splitlines() if "BroadcastHashJoin" in line]
    return any("company_code" in line or "entered_by" in line for line in broadcast)


def test_master_data_is_not_broadcast(spark, mid_dir):
    assert not _broadcasts_master_data(deliveries.master_data_exceptions(spark, mid_dir))


def test_validation_does_not_broadcast_master_data(spark, mid_dir):
    lines, files, *others = (
        read_table(spark, mid_dir, t) for t in ("journal_lines", "input_files", "account_master", "user_master", "balance_snapshots")
    )
    assert not _broadcasts_master_data(validation.reference_measures(validation.parse_lines(lines, files, {}), *others, 6))
