"""Finding the minimal sets of columns that identify a table's rows.

Two rows that agree in some columns prove that these columns, and any part of
them, are no key. A key must therefore hold a column from outside each such
agreement. The smallest sets that do are the candidates; they are checked on all
rows, many in one pass, and one that fails yields new agreements, which lead to
better candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import qcol
from tallyspark.session import work_path

# Rows in which most agreements are found before all rows are read.
FIRST_ROWS = 100_000
# Candidates checked in one pass. Each adds a hash of every row to what the pass shuffles.
PASS_CANDIDATES = 16


def minimal_hitting_sets(sets: set[int], columns: int) -> list[int]:
    """All minimal non-empty sets that share a member with each of ``sets``; sets are written as bits."""
    if not sets:
        return [1 << c for c in range(columns)]
    found = {0}
    for wanted in sorted(sets, key=int.bit_count):
        hit = {s for s in found if s & wanted}
        wider = {s | 1 << c for s in found - hit for c in range(columns) if wanted >> c & 1}
        found = hit | {s for s in wider if not any(h & s == h for h in hit)}
    return sorted(s for s in found if not any(o != s and o & s == o for o in found))


def _agreements(rows: DataFrame, candidate: int) -> set[int]:
    """Sets of columns in which two different rows agree that agree in all columns of ``candidate``; none for a key.

    Of the rows that agree, only the least and the greatest are compared, so a
    group of any size is reduced before it is shuffled.
    """
    columns = rows.columns
    key = [qcol(c) for i, c in enumerate(columns) if candidate >> i & 1]
    whole = F.struct(*map(qcol, columns))
    groups = rows.groupBy(*key).agg(F.min(whole).alias("_least"), F.max(whole).alias("_most")).where("_least <> _most")
    equal = lambda c: F.col("_least").getField(c).eqNullSafe(F.col("_most").getField(c))
    bits = sum((F.when(equal(c), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(columns)), F.lit(0))
    return {row[0] for row in groups.select(bits.alias("bits")).distinct().collect()}


def _doubtful(rows: DataFrame, candidates: list[int]) -> list[int]:
    """Those of ``candidates`` in whose columns two rows have the same hash; the others are keys for certain."""
    hashes = [F.xxhash64(*[qcol(c) for i, c in enumerate(rows.columns) if candidate >> i & 1]) for candidate in candidates]
    repeated = (
        rows.select(F.posexplode(F.array(*hashes)).alias("candidate", "hash"))
        .groupBy("candidate", "hash")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
    )
    return [candidates[row[0]] for row in repeated.select("candidate").distinct().sort("candidate").collect()]


def find_keys(df: DataFrame, first_rows: int = FIRST_ROWS) -> DataFrame:
    """Every minimal set of columns in which no two different rows of ``df`` agree.

    Missing values agree with each other, and rows that repeat in full count
    once. Returns ``key_columns``, the names joined by commas in the table's
    order, and ``column_count``. There is always a key: all columns together.
    In a table of at most one distinct row each single column is one. Columns
    must be comparable (no maps), and there can be at most 30.
    """
    spark, names = df.sparkSession, df.columns
    if len(names) > 30:
        raise ValueError(f"{len(names)} columns are too many to search")
    path = work_path(spark, "distinct-rows")
    plain = [f"c{i}" for i in range(len(names))]
    df.toDF(*plain).distinct().write.parquet(path)
    rows = spark.read.parquet(path)
    every = (1 << len(names)) - 1
    outside: set[int] = set()
    # agreements among some rows hold for the table too, and spare most passes over all of it
    for part in (rows.limit(first_rows), rows):
        checked: set[int] = set()
        while True:
            candidates = [c for c in minimal_hitting_sets(outside, len(names)) if c not in checked]
            if not candidates:
                break
            for start in range(0, len(candidates), PASS_CANDIDATES):
                batch = [c for c in candidates[start : start + PASS_CANDIDATES] if all(c & missing for missing in outside)]
                doubtful = _doubtful(part, batch) if batch else []
                checked.update(set(batch) - set(doubtful))
                for candidate in doubtful:
                    if all(candidate & missing for missing in outside):
                        outside |= {every & ~agreed for agreed in _agreements(part, candidate)}
                        checked.add(candidate)
    keys = [[n for i, n in enumerate(names) if key >> i & 1] for key in minimal_hitting_sets(outside, len(names))]
    return spark.createDataFrame([(",".join(key), len(key)) for key in keys], "key_columns string, column_count int")
