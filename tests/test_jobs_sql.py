"""Jobs compared with their SQL statements at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from tallyspark.plans import balances as bal
from tallyspark.plans import control as ctl
from tallyspark.plans import deliveries as dlv
from tallyspark.plans import ledger as led
from tallyspark.plans import recon
from tests.helpers import assert_same_rows

CASES = [
    (led.standardize_posting_dates, led.STANDARDIZE_DATES_SQL),
    (led.standardize_entry_times, led.STANDARDIZE_TIMES_SQL),
    (led.standardize_amounts, led.STANDARDIZE_NUMBERS_SQL),
    (led.mapped_posting_dates, led.MAPPED_DATES_SQL),
    (led.detect_file_date_formats, led.DETECT_DATE_FORMAT_SQL),
    (led.posting_dates_in_file_format, led.MAPPED_DATE_FORMAT_SQL),
    (led.dedupe_redelivered_lines, led.DEDUPE_SQL),
    (led.ingest_journal_extract, led.INGEST_SQL),
    (led.empty_journal_files, led.EMPTY_TABLES_SQL),
    (led.control_total_check, led.CONTROL_TOTAL_SQL),
    (led.placeholder_journal_row, led.PLACEHOLDER_SQL),
    (led.unpivot_run_results, led.UNPIVOT_RESULTS_SQL),
    (led.document_line_items, led.GROUP_COLLECT_SQL),
    (led.account_max_amount, led.GROUP_MAX_SQL),
    (led.engagement_filter_list, led.DISTINCT_VALUES_SQL),
    (led.number_document_lines, led.NUMBER_ROWS_SQL),
    (led.lowest_amount_per_account, led.TOP_PER_GROUP_SQL),
    (led.company_average_amount, led.GROUP_AVERAGE_SQL),
    (led.above_company_average, led.ABOVE_GROUP_AVERAGE_SQL),
    (led.late_postings, led.LATE_POSTINGS_SQL),
    (led.journal_balance_tieout, led.TIEOUT_SQL),
    (led.weekend_postings, led.WEEKEND_POSTINGS_SQL),
    (led.material_lines, led.MATERIAL_LINES_SQL),
    (led.duplicate_postings, led.DUPLICATE_POSTINGS_SQL),
    (led.execution_log, led.EXECUTION_LOG_SQL),
    (ctl.resolve_parameters, ctl.LOOKUP_PARAMETERS_SQL),
    (ctl.expanded_scope, ctl.EXPAND_SCOPE_SQL),
    (ctl.scope_closure, ctl.SCOPE_CLOSURE_SQL),
    (ctl.required_tables, ctl.REQUIRED_TABLES_SQL),
    (ctl.journal_import_rules, ctl.RULES_FOR_FILE_TYPE_SQL),
    (ctl.selected_rules, ctl.SELECT_RULES_SQL),
    (ctl.ordered_routines, ctl.ORDERED_ROUTINES_SQL),
    (ctl.purge_worklist, ctl.PURGE_WORKLIST_SQL),
    (ctl.dictionary_schema, ctl.DICTIONARY_SCHEMA_SQL),
    (ctl.file_column_mapping, ctl.MAPPED_COLUMNS_SQL),
    (dlv.extraction_readiness, dlv.EXTRACTION_READINESS_SQL),
    (dlv.master_data_exceptions, dlv.MASTER_DATA_EXCEPTIONS_SQL),
    (bal.balance_spans, bal.BALANCE_SPANS_SQL),
    (recon.balance_layer_tieout, recon.BALANCE_LAYER_TIEOUT_SQL),
    (recon.renamed_journal_columns, recon.RENAMED_COLUMNS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_job_matches_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_job_matches_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_number_rows_with_chosen_order(spark, mid_dir):
    from pyspark.sql import functions as F

    from tallyspark.operators import groups
    from tallyspark.session import read_table

    df = read_table(spark, mid_dir, "journal_staged")
    out = groups.number_rows(
        df, ["engagement_id", "document_number"], [F.col("line_item"), F.col("line_id"), F.col("loaded_at")], "rn"
    ).select("line_id", "engagement_id", "document_number", "line_item", "rn")
    assert_same_rows(out, mid_dir, led.NUMBER_ROWS_SQL)
