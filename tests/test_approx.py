"""Approximate counts stay within 5 % of exact counts (checked in SQL)."""

from __future__ import annotations

from tallyspark.plans import ledger
from tests.helpers import duck


def test_distinct_users_close_to_exact(spark, mid_dir):
    got = {r["engagement_id"]: (r["lines"], r["users"]) for r in ledger.distinct_users_per_engagement(spark, mid_dir).collect()}
    _, exact = duck(mid_dir, "SELECT engagement_id, count(*), count(DISTINCT entered_by) FROM journal_lines GROUP BY 1")
    assert len(got) == len(exact)
    for eng, lines, users in exact:
        assert got[eng][0] == lines
        assert abs(got[eng][1] - users) <= 0.05 * users


def test_profile_close_to_exact(spark, mid_dir):
    got = {r["column_name"]: (r["non_null"], r["approx_distinct"]) for r in ledger.profile_extract_columns(spark, mid_dir).collect()}
    cols = list(got)
    sql = " UNION ALL ".join(
        f"SELECT '{c}', count({c}), count(DISTINCT {c}) FROM journal_lines" for c in cols
    )
    _, exact = duck(mid_dir, sql)
    for c, n, d in exact:
        assert got[c][0] == n
        assert abs(got[c][1] - d) <= 0.05 * d


def test_run_duration_quantiles_ranks(spark, mid_dir):
    got = {r["routine_name"]: r for r in ledger.run_duration_quantiles(spark, mid_dir).collect()}
    _, durs = duck(
        mid_dir,
        "SELECT routine_name, list(epoch_us(end_time) - epoch_us(start_time) ORDER BY 1) FROM run_log "
        "WHERE end_time IS NOT NULL AND end_time >= start_time GROUP BY 1",
    )
    for name, ds in durs:
        ds = sorted(d / 1e6 for d in ds)
        n = len(ds)
        assert got[name]["n_runs"] == n
        for q, col in ((0.5, "median_seconds"), (0.95, "p95_seconds")):
            v = got[name][col]
            ranks = [i + 1 for i, d in enumerate(ds) if abs(d - v) < 1e-6]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
