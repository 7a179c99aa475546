"""Client headers, histories, tie-outs and merges on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tallyspark.operators import changes, layers
from tallyspark.operators.deliveries import ambiguous_headers, map_client_lines
from tallyspark.plans.deliveries import load_client_lines

FILES = "file_id string, date_format string, decimal_separator string"
MAPPING = "file_id string, source_column string, target_column string"
ROWS = "line_id long, file_id string, fields map<string,string>"


def test_lines_under_client_headers(spark, scratch_dir):
    files = spark.createDataFrame([("f1", "DD.MM.YYYY", ","), ("f2", None, "."), ("f3", None, ".")], FILES)
    mapping = spark.createDataFrame(
        [
            ("f1", "[Datum]", "postingDate"), ("f1", "Betrag", "amount"), ("f1", "Text", "linetext"), ("f1", "Konto", "glAccount"),
            ("f1", "Konto 2", "glAccount"), ("f2", "Date", "postingDate"), ("f2", "Date", "entryTime"), ("f3", "Time", "entryTime"),
        ],
        MAPPING,
    )
    rows = spark.createDataFrame(
        [
            (1, "f1", {"Datum": "3.2.2023", "Betrag": "1.234,50", "Text": "rent", "Konto 2": "400"}),
            (1, "f1", {"Datum": "3.2.2023", "Betrag": "1.234,50", "Text": "rent", "Konto 2": "400"}),
            (2, "f2", {"Date": "2023-01-01"}),
            (3, "f3", {"Time": None}),
            (4, "f3", {}),
        ],
        ROWS,
    )
    got = {r["line_id"]: r for r in load_client_lines(rows, files, mapping, scratch_dir).collect()}
    assert sorted(got) == [1, 3, 4]
    assert got[1]["postingDate"] == dt.date(2023, 2, 3) and got[1]["amount"] == Decimal("1234.50")
    assert got[1]["lineText"] is None and got[1]["glAccount"] == "400" and got[1]["entryTime"] is None
    assert got[3]["entryTime"] == "00:00:00" and got[4]["entryTime"] is None
    rejected = [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/rejected").collect()]
    assert rejected == [("f2", "Date", ["entryTime", "postingDate"])] == [tuple(r) for r in ambiguous_headers(mapping).collect()]


def test_copies_are_removed_from_typed_lines_only(spark):
    rows, files, mapping = (spark.createDataFrame([], schema) for schema in (ROWS, FILES, MAPPING))
    plan = map_client_lines(rows, files, mapping)._jdf.queryExecution().analyzed().toString()
    assert "Deduplicate [line_id" in plan
    assert "fields#" not in plan.split("Deduplicate [line_id")[0] and "try_element_at" in plan.split("Deduplicate [line_id")[1]


def test_spans_restart_after_a_deletion_or_a_change(spark):
    rows = [(1, "a", 5), (1, "a", 5), (2, "a", 5), (4, "a", 5), (7, "a", 6), (9, "a", 5), (2, None, 1), (7, "b", None), (9, "b", None)]
    snaps = spark.createDataFrame(rows, "version int, k string, total int")
    spans = changes.state_spans(snaps, ["k"], ["total"], [1, 2, 4, 7, 9])
    assert {tuple(r) for r in spans.collect()} == {
        ("a", 5, 1, 4), ("a", 6, 7, 7), ("a", 5, 9, None), (None, 1, 2, 2), ("b", None, 7, None),
    }
    gap = changes.state_spans(snaps.where("k = 'a' and version <> 2"), ["k"], ["total"], [1, 2, 4, 7, 9])
    assert ("a", 5, 1, 1) in {tuple(r) for r in gap.collect()}
    assert changes.state_spans(snaps.limit(0), ["k"], ["total"], []).count() == 0


def test_two_states_in_one_version_are_an_error(spark):
    snaps = spark.createDataFrame([(1, "a", 5), (1, "a", 6)], "version int, k string, total int")
    with pytest.raises(Exception, match="two different rows"):
        changes.state_spans(snaps, ["k"], ["total"], [1]).collect()


def test_tieout_classifies_every_key(spark):
    src = [("a ", "1.00"), ("b", "1.00"), ("c", "1.00"), ("d", "1.00"), ("d", "2.00"), ("e", "1.00"), (None, "1.00")]
    dst = [("a", "1.00"), ("b", "1.01"), ("c", "1.0101"), ("d", "1.00"), ("", "1.00")]
    make = lambda rows: spark.createDataFrame([(k, Decimal(v)) for k, v in rows], "k string, total decimal(34,4)")
    out = layers.amount_tieout(make(src), make(dst), ["k"], {"total": "difference"}).collect()
    assert {r["k"]: r["status"] for r in out} == {
        "a": "equal", "b": "within_tolerance", "c": "changed", "d": "ambiguous", "e": "source_only", None: "source_only", "": "destination_only",
    }
    assert {r["k"]: r["difference"] for r in out if r["difference"] is not None} == {
        "a": Decimal(0), "b": Decimal("0.01"), "c": Decimal("0.0101"),
    }


def test_columns_are_matched_by_values(spark):
    src = spark.createDataFrame([(1, "x", None), (2, "x", None), (3, "y", None)], "id int, name string, nothing string")
    dst = spark.createDataFrame([("1", " x", "x"), ("2", "x", "q"), ("9", "y", "q")], "nothing string, z string, id string")
    assert {tuple(r) for r in layers.match_columns(src, dst).collect()} == {("id", "nothing", 2, 3), ("name", "z", 3, 3), ("nothing", None, 0, 0)}


def test_merge_conflicts_count_for_matched_keys_only(spark):
    schema = "k string, total int, note string"
    target = spark.createDataFrame([("a", 1, "old"), ("b", 1, "old")], schema)
    unmatched = spark.createDataFrame([("a", None, "new"), ("z", 2, "new"), ("z", 3, "new")], schema)
    merged = changes.merge_update(target, unmatched, ["k"], ["total"])
    assert {tuple(r) for r in merged.collect()} == {("a", None, "old"), ("b", 1, "old")}
    # these two agree in the updated column and still differ
    conflicting = spark.createDataFrame([("a", 2, "one"), ("a", 2, "two")], schema)
    with pytest.raises(Exception, match="two different rows"):
        changes.merge_update(target, conflicting, ["k"], ["total"]).collect()
