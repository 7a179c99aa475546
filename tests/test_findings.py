"""Keys, pairs, open items, busy moments, digests and layout against plain statements of each."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import digests, documents, keys, pairing, profiles
from tallyspark.plans import findings
from tallyspark.session import read_table
from tests.helpers import assert_same_rows

CASES = [
    (findings.open_journal_items, findings.OPEN_ITEMS_SQL),
    (findings.busiest_moments, findings.BUSIEST_MOMENTS_SQL),
    (findings.journal_by_account_and_date, findings.JOURNAL_ROWS_SQL),
    (findings.largest_posting_documents, findings.LARGEST_POSTING_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_either_column_skips_most_files(spark, mid_dir):
    table = findings.journal_by_account_and_date(spark, mid_dir)
    for column in ("gl_account", "posting_date"):
        files = table.groupBy(F.input_file_name().alias("file")).agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
        total = files.count()
        values = sorted(row[0] for row in table.select(column).dropna().collect())
        value = values[len(values) // 3]
        assert files.where((F.col("lo") <= F.lit(value)) & (F.col("hi") >= F.lit(value))).count() < total / 2


def _minimal_keys(rows):
    rows = list(set(rows))
    unique = lambda cols: len({tuple(r[c] for c in cols) for r in rows}) == len(rows)
    found = []
    for size in range(1, len(rows[0]) + 1):
        for cols in combinations(range(len(rows[0])), size):
            if not any(set(k) <= set(cols) for k in found) and unique(cols):
                found.append(cols)
    return {",".join(f"k{c}" for c in cols) for cols in found}


def test_keys_match_a_full_search(spark):
    rnd = random.Random(4)
    for rows, width, values in [(40, 6, 4), (200, 6, 3), (30, 5, 9), (1, 3, 2)]:
        table = [tuple(rnd.choice([None, *range(values)]) for _ in range(width)) for _ in range(rows)]
        df = spark.createDataFrame(table + table[:3], ", ".join(f"k{i} int" for i in range(width)))
        assert {r.key_columns for r in keys.find_keys(df, first_rows=20).collect()} == _minimal_keys(table)


def test_keys_are_settled_without_a_pass_for_each(spark, monkeypatch):
    found = []
    search = keys._agreements
    monkeypatch.setattr(keys, "_agreements", lambda rows, candidate: found.append(search(rows, candidate)) or found[-1])
    rnd = random.Random(6)
    table = [tuple(rnd.randrange(6) for _ in range(6)) for _ in range(60)]
    df = spark.createDataFrame(table, ", ".join(f"k{i} int" for i in range(6)))
    assert {r.key_columns for r in keys.find_keys(df, first_rows=20).collect()} == _minimal_keys(table)
    assert found and all(found)


def test_rows_that_share_only_a_hash_do_not_refute_a_key(spark):
    # a missing value leaves the hash as it is, so both rows have the same one
    df = spark.createDataFrame([(1, None, 0), (None, 1, 0), (1, 1, 0), (None, None, 0)], "k0 int, k1 int, k2 int")
    assert [tuple(r) for r in keys.find_keys(df).collect()] == [("k0,k1", 2)]


def _differing(a, b):
    return sum(x != y for x, y in zip(a, b))


def test_changed_rows_are_paired_stably(spark):
    rnd = random.Random(8)
    columns = [f"c{i}" for i in range(6)]
    source = [tuple(str(rnd.randint(0, 3)) for _ in columns) for _ in range(150)]
    dest = []
    for row in source:
        row = list(row)
        for _ in range(rnd.choice([0, 0, 1, 2, 3])):
            row[rnd.randrange(6)] = rnd.choice(["", None, "9", "1"])
        dest.append(tuple(row))
    side = lambda rows, first: spark.createDataFrame([(first + i, *r) for i, r in enumerate(rows)], "id long, " + ", ".join(f"{c} string" for c in columns))
    got = pairing.pair_rows(side(source, 0), side(dest, 1000), columns).collect()
    row = {i: r for i, r in enumerate(source)} | {1000 + i: r for i, r in enumerate(dest)}
    left = [r.source_id for r in got if r.source_id is not None], [r.dest_id for r in got if r.dest_id is not None]
    assert len(set(left[0])) == len(left[0]) == len(left[1]) == len(set(left[1]))
    assert not {row[i] for i in left[0]} & {row[i] for i in left[1]}
    apart = {i: 3 for i in left[0] + left[1]}
    for r in got:
        if r.source_id is not None and r.dest_id is not None:
            pair = row[r.source_id], row[r.dest_id]
            assert r.changed_columns == ",".join(c for c, x, y in zip(columns, *pair) if x != y)
            apart[r.source_id] = apart[r.dest_id] = _differing(*pair)
            assert apart[r.source_id] in (1, 2)
        else:
            assert r.changed_columns is None
    assert all(_differing(row[s], row[d]) >= min(apart[s], apart[d]) for s in left[0] for d in left[1])


def test_only_changed_files_are_read_again(spark, mid_dir, scratch_dir):
    source, dest, memory = (f"{scratch_dir}/{name}" for name in ("source", "dest", "memory"))
    for table, path in (("journal_staged", source), ("journal_migrated", dest)):
        read_table(spark, mid_dir, table).repartition("extraction_id").write.partitionBy("extraction_id").parquet(path)
    assert_same_rows(findings.differing_extractions(spark, source, dest, memory), mid_dir, findings.DIFFERING_EXTRACTIONS_SQL)
    before = {r.extraction_id: r.status for r in findings.differing_extractions(spark, source, dest, memory).collect()}
    _, read = digests.file_digests(spark, dest, "extraction_id", ["loaded_at"], f"{memory}/destination")
    assert read == 0
    # one extraction is loaded again from the source
    extraction = next(k for k, status in before.items() if status == "different")
    again = read_table(spark, mid_dir, "journal_staged").where(F.col("extraction_id") == extraction).drop("extraction_id")
    again.coalesce(1).write.mode("overwrite").parquet(f"{dest}/extraction_id={extraction}")
    _, read = digests.file_digests(spark, dest, "extraction_id", ["loaded_at"], f"{memory}/destination")
    assert read == 1
    after = {r.extraction_id: r.status for r in findings.differing_extractions(spark, source, dest, memory).collect()}
    assert after == before | {extraction: "equal"}


def test_first_comparison_needs_no_separate_list_of_files(spark, scratch_dir, monkeypatch):
    spark.range(6).selectExpr("id % 3 AS k", "id AS size").write.partitionBy("k").parquet(f"{scratch_dir}/layer")
    with monkeypatch.context() as patch:
        patch.delattr(digests, "_data_files")
        found, read = digests.file_digests(spark, f"{scratch_dir}/layer", "k", [], f"{scratch_dir}/memory")
    assert sorted((r.key, r.rows) for r in found.groupBy("key").agg(F.sum("rows").alias("rows")).collect()) == [(0, 2), (1, 2), (2, 2)]
    assert read == len(spark.read.parquet(f"{scratch_dir}/layer").inputFiles())
    assert digests.file_digests(spark, f"{scratch_dir}/layer", "k", [], f"{scratch_dir}/memory")[1] == 0


def test_only_files_with_a_wanted_document_are_opened(spark, scratch_dir):
    path = f"{scratch_dir}/t.parquet"
    rows = [(e, d if d else None, e * 100 + d if d != 3 else None) for e in range(8) for d in range(6) for _ in range(2)]
    df = spark.createDataFrame(rows, "e int, d int, amount int").repartitionByRange(24, "e", "d")
    df.write.parquet(path)
    directory = documents.write_directory(spark, path, ["e", "d"], "amount", f"{scratch_dir}/directory")
    got = documents.fetch_documents(spark, path, directory, documents.holding_largest(directory, ["e", "d"], "e"))
    assert sorted(map(tuple, got.collect())) == [(e, 5, e * 100 + 5) for e in range(8) for _ in range(2)]
    opened = [f for f in got.inputFiles() if "/t.parquet/" in f]
    assert len(opened) <= 8 < len(spark.read.parquet(path).inputFiles())
    missing = spark.createDataFrame([(1, None), (9, 9)], "e int, d int")
    assert [tuple(r) for r in documents.fetch_documents(spark, path, directory, missing).collect()] == [(1, None, 100)] * 2
    assert documents.fetch_documents(spark, path, directory, missing.where("e = 9")).isEmpty()


def test_frequent_values_keep_their_bounds(spark):
    rnd = random.Random(5)
    n = 60_000
    sides = [[(rnd.choice(["", None, " a", "a"]), str(int(rnd.paretovariate(0.6))), str(i)) for i in range(n)] for _ in range(2)]
    stored = [profiles.profile(spark.createDataFrame(rows, "a string, b string, c string").repartition(7)) for rows in sides]
    assert all(p.count() <= 3 * profiles.LISTED for p in stored)
    got = {(r.column_name, r.value): (r.source_count, r.destination_count) for r in profiles.compare_profiles(*stored).collect()}
    exact = [Counter((c, v and v.strip(" ")) for row in rows for c, v in zip("abc", row)) for rows in sides]
    for value in exact[0].keys() | exact[1].keys():
        counts = [e[value] for e in exact]
        assert value in got or max(counts) < 0.01 * n
        assert value not in got or (max(counts) >= 0.009 * n and all(abs(x - y) <= 0.001 * n for x, y in zip(got[value], counts)))
    empty = profiles.profile(spark.createDataFrame([], "a string"))
    assert profiles.compare_profiles(empty, empty).isEmpty()
