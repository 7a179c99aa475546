"""Validation routines: one run-log row per selected rule and loaded file, counts checked in pandas."""

from __future__ import annotations

import pandas as pd

from tallyspark.plans import control


def test_rows_per_rule_and_file(spark, mid_dir):
    out = control.run_validation_rules(spark, mid_dir, run_time="2027-01-09 10:00:00")
    rules = control.selected_rules(spark, mid_dir).toPandas()
    lines = pd.read_parquet(f"{mid_dir}/journal_lines.parquet")
    files = pd.read_parquet(f"{mid_dir}/input_files.parquet")
    loaded = files[files.file_id.isin(set(lines.file_id))]
    expected = rules.merge(loaded, on="file_type")
    got = out.toPandas()
    assert len(got) == len(expected)
    assert got.log_id.is_unique
    assert set(got.status) <= {"Succeeded", "Warning", "Failed", "Skipped"}
    assert list(out.columns) == list(pd.read_parquet(f"{mid_dir}/run_log.parquet").columns)
    # mandatory violations of one file, recounted
    params = pd.read_parquet(f"{mid_dir}/control_parameters.parquet")
    assert not params.empty
    mand = got[got.routine_name == "check_mandatory"]
    for r in mand.head(3).itertuples():
        fl = lines[lines.file_id == r.file_id]
        cols = ["company_code", "gl_account", "posting_date", "amount"]
        bad = fl[cols].apply(lambda s: s.isna() | (s.astype(str).str.strip(" ") == "")).any(axis=1).sum()
        assert r.comments.startswith(f"{bad} of {len(fl)} rows")


def test_master_data_and_balances_are_checked(spark, mid_dir):
    got = control.run_validation_rules(spark, mid_dir).toPandas()
    known = set(pd.read_parquet(f"{mid_dir}/account_master.parquet").extraction_id)
    files = pd.read_parquet(f"{mid_dir}/input_files.parquet").set_index("file_id")
    accounts = got[got.routine_name == "check_account_exists"]
    for r in accounts.itertuples():
        assert (r.status == "Skipped") == (files.extraction_id[r.file_id] not in known)
    assert "Skipped" not in set(got[got.routine_name == "check_balance_tieout"].status)
