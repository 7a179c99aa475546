"""Journal layer reconciliation against its SQL statements, plus edge cases."""

from __future__ import annotations

import pytest

from tallyspark.operators import compare as cmp
from tallyspark.plans import recon
from tests.helpers import assert_same_rows

CASES = [
    (recon.compare_journal_counts, recon.COMPARE_COUNTS_SQL),
    (recon.compare_journal_column_names, recon.COMPARE_COLUMN_NAMES_SQL),
    (recon.compare_journal_types, recon.COMPARE_TYPES_SQL),
    (recon.compare_journal_rows, recon.COMPARE_ROWS_SQL),
    (recon.journal_row_differences, recon.ROW_DIFFERENCES_SQL),
    (recon.journal_line_differences, recon.LINE_DIFFERENCES_SQL),
    (recon.compare_journal_columns, recon.COMPARE_COLUMNS_SQL),
    (recon.normalized_journal, recon.NORMALIZED_JOURNAL_SQL),
    (recon.journal_exclusions, recon.JOURNAL_EXCLUSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_journal_jobs_match_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_journal_jobs_on_odd_tables(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_surplus_sums_agree(spark, mid_dir):
    rows = recon.compare_journal_rows(spark, mid_dir).first()
    diff = recon.journal_row_differences(spark, mid_dir)
    sums = {r["side"]: r["s"] for r in diff.groupBy("side").agg({"surplus": "sum"}).withColumnRenamed("sum(surplus)", "s").collect()}
    assert sums.get("source", 0) == rows["only_in_source"]
    assert sums.get("destination", 0) == rows["only_in_dest"]


def test_journal_report(spark, mid_dir):
    row = recon.compare_journal_layers(spark, mid_dir, run_time="01Jan2025 10:00:00 AM", database="recon_test").first()
    cols = recon.compare_journal_columns(spark, mid_dir).collect()
    counts = recon.compare_journal_counts(spark, mid_dir).first()
    assert row["TableName"] == "journal_line.parquet"
    assert row["CountMatch"] == ("Yes" if counts["count_match"] else "No")
    assert row["SchemaMatch"] == "Yes"
    assert row["DataTypeMatch"] == "No"  # line_item is int on one side, bigint on the other
    # loaded_at differs on every row and is compared in the whole-row check
    assert row["DataMatch"] == "No"
    bad = {r["column_name"] for r in cols if not r["column_match"]}
    assert set(filter(None, row["DataMismatchingColumns"].split(","))) == bad
    assert row["ExcludedColumns"] == "loaded_at"
    stored = spark.table("recon_test.tbl_recon_journal").count()
    recon.compare_journal_layers(spark, mid_dir, run_time="x", database="recon_test")
    assert spark.table("recon_test.tbl_recon_journal").count() == stored + 1


def _pair(spark, a, b, schema_a, schema_b=None):
    return spark.createDataFrame(a, schema_a), spark.createDataFrame(b, schema_b or schema_a)


def _report(spark, src, dst, **kw):
    return cmp.report_values(spark, src, dst, "t.parquet", kw.pop("excl", []), "now", **kw)


def test_row_order_null_and_padding(spark):
    s, d = _pair(spark, [(1, " a "), (2, "b"), (None, None)], [(None, None), (2, "b"), (1, "a")], "k int, v string")
    r = _report(spark, s, d)
    assert r[1:7] == ("Yes", "1" if False else "3", "3", "Yes", "Yes", "Yes")
    assert r[7] == "k,v" and r[8] == ""


def test_both_empty(spark):
    s, d = _pair(spark, [], [], "k int, v string")
    r = _report(spark, s, d)
    assert r[1] == "Yes" and r[6] == "Yes" and r[7] == "k,v" and r[8] == ""
    cols = cmp.compare_columns(spark, s, d).collect()
    assert [(c.column_name, c.only_in_source, c.only_in_dest, c.column_match) for c in cols] == [
        ("k", 0, 0, True),
        ("v", 0, 0, True),
    ]


def test_null_differs_from_blank(spark):
    s, d = _pair(spark, [(1, None)], [(1, "")], "k int, v string")
    r = _report(spark, s, d)
    assert r[6] == "No" and r[8] == "v"


def test_swapped_values_match_per_column(spark):
    s, d = _pair(spark, [(1, "a"), (2, "b")], [(1, "b"), (2, "a")], "k int, v string")
    r = _report(spark, s, d)
    assert r[6] == "No" and r[7] == "k,v" and r[8] == ""


def test_counts_differ_skip_data(spark):
    s, d = _pair(spark, [(1,), (2,)], [(1,)], "k int")
    r = _report(spark, s, d)
    assert r[1] == "No" and r[6] == r[7] == r[8] == cmp.DATA_NOT_COMPARED


def test_names_differ(spark):
    s, d = _pair(spark, [(1,)], [(1,)], "id int", "ID int")
    r = _report(spark, s, d)
    assert r[4] == "No" and r[5] == cmp.TYPES_SCHEMA_MISMATCH and r[6] == cmp.DATA_NOT_COMPARED


def test_missing_sides(spark):
    s = spark.createDataFrame([(1,)], "k int")
    r = _report(spark, s, None)
    assert r[1] == cmp.COUNT_DEST_MISSING and r[2] == "1" and r[3] == cmp.DEST_NOT_FOUND
    assert r[4] == cmp.SCHEMA_TABLE_MISSING
    r = _report(spark, None, s)
    assert r[1] == cmp.COUNT_SOURCE_MISSING and r[2] == cmp.SOURCE_NOT_FOUND
    r = _report(spark, None, None)
    assert r[1] == cmp.COUNT_DEST_MISSING


def test_duplicates_strict_and_lenient(spark):
    s, d = _pair(spark, [(1,), (1,), (2,)], [(1,), (2,), (3,)], "k int")
    assert _report(spark, s, d)[6] == "No"
    assert _report(spark, s, d, strict=False)[6] == "Yes"


def test_column_order_and_types(spark):
    s = spark.createDataFrame([(1, "a")], "k int, v string")
    d = spark.createDataFrame([("a", "1")], "v string, k string")
    r = _report(spark, s, d)
    assert r[4] == "Yes" and r[5] == "No" and r[6] == "Yes"


def test_exclusions(spark):
    s, d = _pair(spark, [(1, "a")], [(1, "b")], "k int, v string")
    r = _report(spark, s, d, excl=["v"])
    assert r[6] == "No" and r[7] == "k" and r[8] == "" and r[9] == "v"
    r = _report(spark, s, d, excl=["v"], exclude_from_rows=True)
    assert r[6] == "Yes"


def test_nested_values(spark):
    s, d = _pair(spark, [(1, [1, 2], {"b": 1, "a": 2})], [(1, [1, 2], {"a": 2, "b": 1})], "k int, a array<int>, m map<string,int>")
    assert _report(spark, s, d)[6] == "Yes"


def test_awkward_names(spark):
    s, d = _pair(spark, [(1, "x")], [(1, "x ")], "`a.b` int, `c``d` string")
    r = _report(spark, s, d)
    assert r[6] == "Yes" and r[7] == "a.b,c`d"


def test_folder_compare_continues_past_unreadable_tables(spark, scratch_dir):
    import os

    from tallyspark.operators.bulk import compare_folders

    src, dst = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "dst")
    good = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    good.write.parquet(os.path.join(src, "good.parquet"))
    good.write.parquet(os.path.join(dst, "good.parquet"))
    # deliberately corrupted bytes, made up for this test
    for folder in (src, dst):
        with open(os.path.join(folder, "broken.parquet"), "wb") as fh:
            fh.write(b"not a parquet file")
    rows = {r["TableName"]: r for r in compare_folders(spark, src, dst, [], "now").collect()}
    assert rows["good.parquet"]["DataMatch"] == "Yes"
    bad = rows["broken.parquet"]
    assert bad["CountMatch"].startswith("Error: ") and bad["DataMatch"] == bad["CountMatch"]
    assert bad["SourceCount"] is None and bad["DataMatchingColumns"] is None


def test_folder_compare_with_exclusion_table(spark, scratch_dir):
    import os

    from tallyspark.operators.bulk import compare_folders

    src, dst = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "dst")
    spark.createDataFrame([(1, "a", "t1")], "k int, v string, ts string").write.parquet(os.path.join(src, "x.parquet"))
    spark.createDataFrame([(1, "a", "t2")], "k int, v string, ts string").write.parquet(os.path.join(dst, "x.parquet"))
    config = spark.createDataFrame(
        [("x.parquet", "ts", 1), ("x.parquet", "v", 0), ("y.parquet", "k", 1)], "tableName string, columnName string, isToBeExcluded int"
    )
    lookup = cmp.exclusion_lookup(config)
    assert lookup("x.parquet") == ["ts"] and lookup("z.parquet") == []
    row = compare_folders(spark, src, dst, lookup, "now").first()
    assert row["ExcludedColumns"] == "ts" and row["DataMismatchingColumns"] == "" and row["DataMatch"] == "No"


def test_folder_compare_reads_text_tables_with_headers(spark, scratch_dir):
    import os

    from tallyspark.operators.bulk import compare_folders

    src, dst = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "dst")
    for folder in (src, dst):
        os.makedirs(folder)
        with open(os.path.join(folder, "rates.csv"), "w", encoding="utf-8") as fh:
            fh.write("code,rate\nEUR,1.0\nUSD,1.1\n")
        with open(os.path.join(folder, "users.txt"), "w", encoding="utf-8") as fh:
            fh.write("user|name\nU1|a\nU2|b\n")
    rows = {r["TableName"]: r for r in compare_folders(spark, src, dst, [], "now").collect()}
    assert rows["rates.csv"]["SourceCount"] == "2" and rows["rates.csv"]["DataMatch"] == "Yes"
    assert rows["users.txt"]["SourceCount"] == "2" and rows["users.txt"]["DataMatchingColumns"] == "user,name"


def test_equal_layers_send_no_rows_to_the_value_comparison(spark, mid_dir):
    layer = spark.read.parquet(f"{mid_dir}/journal_staged.parquet")
    columns = [c for c in layer.columns if c != "loaded_at"]
    g, ns, nd, raw = cmp.row_counts(layer, layer, columns)
    assert cmp._uneven_values(g, ns, nd, columns, raw).isEmpty()
