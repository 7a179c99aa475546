"""Comparison helpers: Spark results against SQL run in DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck(data_dir: str, sql: str, tables: list[str] | None = None):
    """Run ``sql`` in DuckDB with every Parquet table of ``data_dir`` as a view."""
    con = duckdb.connect()
    names = tables or [f[: -len(".parquet")] for f in os.listdir(data_dir) if f.endswith(".parquet")]
    for t in names:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same_rows(df, data_dir: str, sql: str):
    """The Spark frame and the SQL give the same columns and the same multiset of rows."""
    cols, expected = duck(data_dir, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = Counter(rows_of(df))
    want = Counter(tuple(_norm(x) for x in r) for r in expected)
    only_got = got - want
    only_want = want - got
    assert not only_got and not only_want, (
        f"{sum(only_got.values())} rows only in Spark, e.g. {list(only_got)[:3]}; "
        f"{sum(only_want.values())} only in SQL, e.g. {list(only_want)[:3]}"
    )
