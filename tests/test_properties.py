"""Property tests on small generated tables.

Generated rows mix NULLs, blanks, padded text and repeated rows; each
property is checked against a plain-Python statement of the rule.
"""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyspark.operators import changes as chg
from tallyspark.operators import compare as cmp

TEXT = st.sampled_from([None, "", " ", "a", " a", "a ", "b", "A", "\ta"])
NUM = st.one_of(st.none(), st.integers(min_value=-3, max_value=3))
ROWS = st.lists(st.tuples(NUM, TEXT), min_size=0, max_size=12)
SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _norm(v):
    if v is None:
        return None
    return str(v).strip(" ")


def _counts(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


@SETTINGS
@given(src=ROWS, dst=ROWS)
def test_rows_and_columns_match_counter_arithmetic(spark, src, dst):
    s = spark.createDataFrame(src, "k int, v string")
    d = spark.createDataFrame(dst, "k int, v string")
    got = cmp.compare_rows(s, d).first()
    cs, cd = _counts(src), _counts(dst)
    assert got["only_in_source"] == sum((cs - cd).values())
    assert got["only_in_dest"] == sum((cd - cs).values())
    assert got["distinct_source_missing"] == sum(1 for r in cs if r not in cd)
    cols = {r["column_name"]: r for r in cmp.compare_columns(spark, s, d).collect()}
    for i, name in enumerate(["k", "v"]):
        vs = Counter(_norm(r[i]) for r in src)
        vd = Counter(_norm(r[i]) for r in dst)
        assert cols[name]["only_in_source"] == sum((vs - vd).values())
        assert cols[name]["only_in_dest"] == sum((vd - vs).values())


@SETTINGS
@given(rows=ROWS, seed=st.randoms())
def test_reordered_rows_and_columns_match(spark, rows, seed):
    shuffled = list(rows)
    seed.shuffle(shuffled)
    s = spark.createDataFrame(rows, "k int, v string")
    d = spark.createDataFrame([(v, k) for k, v in shuffled], "v string, k int")
    values = cmp.report_values(spark, s, d, "t.parquet", [], "now")
    assert values[1] == "Yes" and values[4] == "Yes" and values[6] == "Yes"


@SETTINGS
@given(src=ROWS, dst=ROWS)
def test_swapping_sides_swaps_counts(spark, src, dst):
    s = spark.createDataFrame(src, "k int, v string")
    d = spark.createDataFrame(dst, "k int, v string")
    a = cmp.compare_rows(s, d).first()
    b = cmp.compare_rows(d, s).first()
    assert (a["only_in_source"], a["only_in_dest"]) == (b["only_in_dest"], b["only_in_source"])


KEYS = st.sampled_from([None, "x", "y", "z"])
VERSION_ROWS = st.dictionaries(KEYS, st.integers(min_value=0, max_value=3), max_size=4)


@SETTINGS
@given(old=VERSION_ROWS, new=VERSION_ROWS)
def test_applying_the_feed_replays_the_next_version(spark, old, new):
    rows = [(0, k, v) for k, v in old.items()] + [(1, k, v) for k, v in new.items()]
    snaps = spark.createDataFrame(rows, "version int, key string, amount int")
    feed = chg.change_feed(snaps, ["key"], ["amount"], [0, 1])
    current = spark.createDataFrame([(k, v) for k, v in old.items()], "key string, amount int")
    applied = chg.apply_changes(current, feed.filter("_commit_version = 1"), ["key"])
    assert sorted(applied.collect(), key=str) == sorted([(k, v) for k, v in new.items()], key=str)
    kinds = Counter(r["_change_type"] for r in feed.collect())
    assert kinds["insert"] == len(set(new) - set(old))
    assert kinds["delete"] == len(set(old) - set(new))
    changed = sum(1 for k in set(old) & set(new) if old[k] != new[k])
    assert kinds["update_preimage"] == kinds["update_postimage"] == changed


@SETTINGS
@given(v0=VERSION_ROWS, v1=VERSION_ROWS, v2=VERSION_ROWS)
def test_batched_apply_equals_version_by_version(spark, v0, v1, v2):
    rows = [(0, k, v) for k, v in v0.items()] + [(1, k, v) for k, v in v1.items()] + [(2, k, v) for k, v in v2.items()]
    snaps = spark.createDataFrame(rows, "version int, key string, amount int")
    feed = chg.change_feed(snaps, ["key"], ["amount"], [0, 1, 2])
    start = spark.createDataFrame([(k, v) for k, v in v0.items()], "key string, amount int")
    batched = chg.apply_change_batches(start, feed, ["key"])
    assert sorted(batched.collect(), key=str) == sorted([(k, v) for k, v in v2.items()], key=str)
