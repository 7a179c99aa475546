"""Date, time and ingestion jobs against row-by-row Python statements of their rules."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest

from tallyspark.plans import ledger
from tests import bruteforce as bf
from tests.helpers import _norm, rows_of


def _pdf(data_dir, table):
    return pd.read_parquet(f"{data_dir}/{table}.parquet")


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT else v


def _same(df, expected_rows):
    got = Counter(rows_of(df))
    want = Counter(tuple(_norm(x) for x in r) for r in expected_rows)
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_fixture_dates():
    assert bf.parse_date("1.2.2020", "DD.MM.YYYY") == bf.parse_date("01.02.2020", "DD.MM.YYYY")
    assert bf.parse_date("31.02.2020", "DD.MM.YYYY") is None
    assert str(bf.parse_date("2-Jan-2020", "DD-MMM-YYYY")) == "2020-01-02"
    assert str(bf.parse_date("20200102", "YYYYMMDD")) == "2020-01-02"
    assert str(bf.parse_candidates("04/08/2024")) == "2024-04-08"


@pytest.mark.parametrize(
    "text,want",
    [
        ("12:15:30 AM", "00:15:30"), ("12:15:30 PM", "12:15:30"), ("1:15:30 pm", "13:15:30"),
        ("13:45", "13:45:00"), ("13.45.00", "13:45:00"), ("134500", "13:45:00"), ("9:05", "09:05:00"),
        ("905", "09:05:00"), (None, "00:00:00"), ("", "00:00:00"), ("1:30 PM", "13:30:00"),
        ("1345", "13:45:00"), ("90507", "09:05:07"), ("25:00:00", None), ("noon", None),
    ],
)
def test_time_cases(spark, text, want):
    from pyspark.sql import functions as F

    from tallyspark.functions.times import standardize_time

    got = spark.createDataFrame([(text,)], "t string").select(standardize_time(F.col("t"))).first()[0]
    assert got == want == bf.standardize_time(text)


def test_mapped_dates(spark, data_dir):
    lines = _pdf(data_dir, "journal_lines")
    want = [(r.line_id, bf.parse_candidates(_none(r.posting_date))) for r in lines.itertuples()]
    _same(ledger.mapped_posting_dates(spark, data_dir), want)


def test_mapped_date_format(spark, data_dir):
    lines = _pdf(data_dir, "journal_lines").merge(_pdf(data_dir, "input_files")[["file_id", "date_format"]], on="file_id")
    want = [
        (str(r.line_id), r.file_id, bf.render_date(bf.parse_candidates(_none(r.posting_date)), _none(r.date_format)))
        for r in lines.itertuples()
    ]
    _same(ledger.posting_dates_in_file_format(spark, data_dir), want)


def test_detect_date_format(spark, data_dir):
    lines = _pdf(data_dir, "journal_lines")
    files = _pdf(data_dir, "input_files")
    want = []
    for f in files[files.file_type == "JOURNAL"].itertuples():
        texts = [_none(t) for t in lines[lines.file_id == f.file_id].posting_date]
        if not texts:
            continue
        nonblank = sum(1 for t in texts if t is not None and t.strip(" ") != "")
        counts = [sum(1 for t in texts if bf.parse_date(t, p) is not None) for p in bf.CANDIDATES]
        best_n = max(counts)
        best = bf.CANDIDATES[counts.index(best_n)] if best_n > 0 else None
        share = (best_n / nonblank) if nonblank else None
        want.append((f.file_id, _none(f.date_format), nonblank, best, share))
    _same(ledger.detect_file_date_formats(spark, data_dir), want)


def test_ingest(spark, data_dir):
    lines = _pdf(data_dir, "journal_lines").drop_duplicates("line_id")
    files = _pdf(data_dir, "input_files")[["file_id", "date_format", "decimal_separator"]]
    known = lines.merge(files, on="file_id")
    want = []
    for r in known.itertuples():
        want.append(
            (
                r.line_id, r.file_id, r.engagement_id, r.extraction_id, _none(r.company_code), _none(r.document_number),
                None if pd.isna(r.line_item) else int(r.line_item), _none(r.gl_account),
                bf.parse_date(_none(r.posting_date), _none(r.date_format)), bf.standardize_time(_none(r.entry_time)),
                bf.to_amount(bf.standardize_number(_none(r.amount), r.decimal_separator)), _none(r.dc_indicator),
                _none(r.currency), _none(r.entered_by), _none(r.description), r.received_at.to_pydatetime(),
            )
        )
    _same(ledger.ingest_journal_extract(spark, data_dir), want)
