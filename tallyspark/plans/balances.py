"""Jobs over the versioned balance table (``balance_snapshots``).

Every version of the table is a full snapshot; the business key is
(engagement_id, company_code, gl_account, fiscal_year, fiscal_period,
currency). ``*_SQL`` constants state expected results in plain SQL over the
same tables, for the tests.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import changes as chg
from tallyspark.operators import layout
from tallyspark.session import read_table, table_path, work_path
from tallyspark.sinks.catalog import ensure_database, partition_columns, register_table, swap_location
from tallyspark.sinks.files import write_parquet
from tallyspark.sources.files import list_entries, path_exists

TABLE = "balance_snapshots"
KEYS = ["engagement_id", "company_code", "gl_account", "fiscal_year", "fiscal_period", "currency"]
AMOUNTS = ["debit_total", "credit_total", "closing_balance"]
COMPARED = AMOUNTS + ["execution_group_id"]


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def versions_of(snapshots: DataFrame) -> list[int]:
    """The versions present (a small aggregate)."""
    return sorted(r[0] for r in snapshots.select("version").distinct().collect())


def balance_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row changes between consecutive versions of the balance snapshots."""
    snaps = _snapshots(spark, data_dir)
    return chg.change_feed(snaps, KEYS, COMPARED, versions_of(snaps))


_FEED_COLS = (
    "engagement_id, company_code, gl_account, fiscal_year, fiscal_period, currency, "
    "debit_total, credit_total, closing_balance, execution_group_id, written_at"
)
_KEY_JOIN = " AND ".join(f"o.{k} IS NOT DISTINCT FROM n.{k}" for k in KEYS)
_CHANGED = " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in COMPARED)

CHANGE_FEED_SQL = f"""
WITH r AS (SELECT version, {", ".join(KEYS + COMPARED)}, max(written_at) AS written_at FROM {TABLE} GROUP BY ALL),
vs AS (SELECT version, lead(version) OVER (ORDER BY version) AS nv FROM (SELECT DISTINCT version FROM r)),
o AS (SELECT r.*, vs.nv AS cv FROM r JOIN vs ON r.version = vs.version WHERE vs.nv IS NOT NULL),
n AS (SELECT r.*, r.version AS cv FROM r WHERE r.version > (SELECT min(version) FROM r)),
j AS (SELECT o.*, n.* FROM o FULL OUTER JOIN n ON o.cv = n.cv AND {_KEY_JOIN})
SELECT {_FEED_COLS}, '_' AS _change_type, 0 AS _commit_version FROM r WHERE false
UNION ALL
SELECT {", ".join("n." + c for c in _FEED_COLS.split(", "))}, 'insert', n.cv::INTEGER
  FROM n WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.cv = n.cv AND {_KEY_JOIN})
UNION ALL
SELECT {", ".join("o." + c for c in _FEED_COLS.split(", "))}, 'delete', o.cv::INTEGER
  FROM o WHERE NOT EXISTS (SELECT 1 FROM n WHERE o.cv = n.cv AND {_KEY_JOIN})
UNION ALL
SELECT {", ".join("o." + c for c in _FEED_COLS.split(", "))}, 'update_preimage', o.cv::INTEGER
  FROM o JOIN n ON o.cv = n.cv AND {_KEY_JOIN} WHERE {_CHANGED}
UNION ALL
SELECT {", ".join("n." + c for c in _FEED_COLS.split(", "))}, 'update_postimage', n.cv::INTEGER
  FROM o JOIN n ON o.cv = n.cv AND {_KEY_JOIN} WHERE {_CHANGED}
"""


def balance_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshots as a history: one row per span of versions in which a balance stood unchanged."""
    snaps = _snapshots(spark, data_dir)
    return chg.state_spans(snaps, KEYS, COMPARED, versions_of(snaps))


BALANCE_SPANS_SQL = f"""
WITH places AS (SELECT version, row_number() OVER (ORDER BY version) AS place FROM (SELECT DISTINCT version FROM {TABLE})),
states AS (SELECT DISTINCT version, place, {", ".join(KEYS + COMPARED)} FROM {TABLE} JOIN places USING (version)),
runs AS (SELECT *, place - row_number() OVER (PARTITION BY {", ".join(KEYS + COMPARED)} ORDER BY version) AS run FROM states)
SELECT {", ".join(KEYS + COMPARED)}, min(version) AS valid_from,
  nullif(max(version), (SELECT max(version) FROM {TABLE})) AS valid_to
FROM runs GROUP BY {", ".join(KEYS + COMPARED)}, run
"""

BOOKMARK_MIN = 2
BOOKMARK_MAX = 5
ENGAGEMENT = "ENG-FF00A7"


def balance_incremental_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance changes after bookmark version 2 up to 5 for one engagement's extractions."""
    snaps = _snapshots(spark, data_dir).filter(F.col("version").between(BOOKMARK_MIN, BOOKMARK_MAX))
    feed = chg.change_feed(snaps, KEYS, COMPARED, versions_of(snaps))
    bookmarks = spark.createDataFrame(
        [(TABLE, BOOKMARK_MIN, BOOKMARK_MAX)], "table_name string, min_version_id bigint, max_version_id bigint"
    )
    manifest = read_table(spark, data_dir, "extraction_manifest")
    ids = manifest.filter(F.col("engagement_id") == ENGAGEMENT).select(F.col("extraction_id").alias("id"))
    return chg.incremental_changes(feed, bookmarks, TABLE, ids)


INCREMENTAL_CHANGES_SQL = f"""
SELECT * FROM ({CHANGE_FEED_SQL}) f
WHERE _commit_version > {BOOKMARK_MIN} AND _commit_version <= {BOOKMARK_MAX}
  AND _change_type <> 'update_preimage'
  AND execution_group_id IN (SELECT extraction_id FROM extraction_manifest WHERE engagement_id = '{ENGAGEMENT}')
"""


def apply_balance_changes(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, start_version: int = 2
) -> DataFrame:
    """Keep a current balances table in step by applying the change feed.

    State lives under ``state_dir``: one folder per applied state of the
    current table, and an append-only bookmark of applied versions. The
    changes of all versions after the bookmark, also those that landed since
    the last run, are derived and applied in one pass (each key takes its
    latest event), the
    new table is written and then the bookmark recorded, so a rerun after a
    stop resumes after the last bookmarked version and applies none twice.
    Returns the current table.
    """
    state_dir = state_dir or work_path(spark, "current-balances")
    snaps = _snapshots(spark, data_dir)
    cols = [c for c in snaps.columns if c != "version"]
    marks = f"{state_dir}/bookmark"
    applied = (
        [r[0] for r in spark.read.parquet(marks).select("version").collect()] if path_exists(spark, marks) else []
    )
    if not applied:
        start = chg.unique_rows(
            snaps.filter(F.col("version") == start_version).drop("version"), KEYS, ignore=["written_at"]
        )
        start.write.mode("overwrite").parquet(f"{state_dir}/current/version_{start_version}")
        _mark(spark, marks, start_version)
        applied = [start_version]
    last = max(applied)
    pending = [x for x in versions_of(snaps) if x > last]
    if pending:
        # all pending versions in one pass: each key takes its latest event
        feed = chg.change_feed(snaps.filter(F.col("version") >= last), KEYS, COMPARED, [last, *pending])
        cur = spark.read.parquet(f"{state_dir}/current/version_{last}")
        target = max(pending)
        chg.apply_change_batches(cur, feed, KEYS).select(*cols).write.mode("overwrite").parquet(
            f"{state_dir}/current/version_{target}"
        )
        _mark(spark, marks, target)
        last = target
    return spark.read.parquet(f"{state_dir}/current/version_{last}").select(*cols)


def _mark(spark: SparkSession, marks: str, version: int) -> None:
    spark.createDataFrame([(version,)], "version int").write.mode("append").parquet(marks)


_LATEST_BY_KEY = " AND ".join(f"{{0}}.{k} IS NOT DISTINCT FROM r.{k}" for k in KEYS)

# The feed leaves unchanged keys out, so a row keeps the write time of its last insert or update.
APPLY_CHANGE_FEED_SQL = f"""
WITH feed AS ({CHANGE_FEED_SQL}),
r AS (SELECT DISTINCT {_FEED_COLS.replace(", written_at", "")} FROM {TABLE} WHERE version = (SELECT max(version) FROM {TABLE})),
e AS (SELECT {", ".join(KEYS)}, arg_max(written_at, _commit_version) AS written_at FROM feed
      WHERE _commit_version > 2 AND _change_type IN ('insert', 'update_postimage') GROUP BY ALL),
f AS (SELECT {", ".join(KEYS)}, max(written_at) AS written_at FROM {TABLE} WHERE version = 2 GROUP BY ALL)
SELECT r.*, coalesce(e.written_at, f.written_at) AS written_at
FROM r LEFT JOIN e ON {_LATEST_BY_KEY.format("e")} LEFT JOIN f ON {_LATEST_BY_KEY.format("f")}
"""


def merge_next_version(spark: SparkSession, data_dir: str, target_version: int = 4) -> DataFrame:
    """Matched rows of one version updated from the next version's amounts."""
    snaps = _snapshots(spark, data_dir)
    target = snaps.filter(F.col("version") == target_version).distinct()
    source = snaps.filter(F.col("version") == target_version + 1).distinct()
    return chg.merge_update(target, source, KEYS, AMOUNTS)


MERGE_UPDATE_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM {TABLE} WHERE version = 4),
s AS (SELECT DISTINCT * FROM {TABLE} WHERE version = 5)
SELECT t.version, t.engagement_id, t.company_code, t.gl_account, t.fiscal_year, t.fiscal_period, t.currency,
  CASE WHEN s.engagement_id IS NOT NULL THEN s.debit_total ELSE t.debit_total END AS debit_total,
  CASE WHEN s.engagement_id IS NOT NULL THEN s.credit_total ELSE t.credit_total END AS credit_total,
  CASE WHEN s.engagement_id IS NOT NULL THEN s.closing_balance ELSE t.closing_balance END AS closing_balance,
  t.execution_group_id, t.written_at
FROM t LEFT JOIN s ON {" AND ".join(f"t.{k} = s.{k}" for k in KEYS)}
"""


def balances_as_of(spark: SparkSession, data_dir: str, version: int = 3) -> DataFrame:
    """The balance table as it stood at a version (version 3 by default)."""
    return chg.snapshot_as_of(_snapshots(spark, data_dir), version)


SNAPSHOT_AS_OF_SQL = f"SELECT * EXCLUDE (version) FROM {TABLE} WHERE version = 3"


def balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per version: rows, distinct business keys and latest write time."""
    return chg.snapshot_history(_snapshots(spark, data_dir), KEYS, "written_at")


SNAPSHOT_HISTORY_SQL = f"""
SELECT version, count(*)::BIGINT AS row_count,
  count(DISTINCT ({", ".join(KEYS)}))::BIGINT AS key_count, max(written_at) AS last_written_at
FROM {TABLE} GROUP BY version
"""


# --------------------------------------------------------------------------
# table rewrites that swap a new location in


def _catalog_table(spark: SparkSession, path: str, database: str | None = None) -> str:
    """Register the table at ``path`` as an external catalog table of a fresh name."""
    database = database or "balances"
    ensure_database(spark, database)
    name = f"{database}.{TABLE}_{uuid.uuid4().hex[:8]}"
    register_table(spark, name, path)
    return name


def _table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def compact_table(spark: SparkSession, table: str, partition_by: list[str] | None = None, target: str | None = None) -> str:
    """Rewrite a catalog table into fewer, larger files and swap the new location in."""
    location = _table_location(spark, table)
    target = target or work_path(spark, "compacted")
    layout.compact(spark.table(table), target, layout.stored_bytes(spark, location), partition_by)
    swap_location(spark, table, target, partition_by)
    return target


def cluster_table(spark: SparkSession, table: str, column: str, target: str | None = None) -> str:
    """Rewrite a catalog table clustered by ``column`` and swap the new location in."""
    location = _table_location(spark, table)
    target = target or work_path(spark, "clustered")
    layout.cluster_by(spark.table(table), target, column, layout.stored_bytes(spark, location))
    swap_location(spark, table, target)
    return target


def replace_in_table(spark: SparkSession, table: str, new_rows: DataFrame, predicate, target: str | None = None) -> str:
    """Replace the rows of a catalog table that satisfy ``predicate`` with ``new_rows``.

    The result (old rows outside the predicate plus the new rows) is written
    to a new location and swapped in; a new row outside the predicate fails
    the write, so nothing is swapped.
    """
    target = target or work_path(spark, "replaced")
    layout_columns = partition_columns(spark, table)
    write_parquet(chg.replace_where(spark.table(table), new_rows, predicate), target, partition_by=layout_columns)
    swap_location(spark, table, target, layout_columns)
    return target


def compact_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balance table compacted into ~128 MB files per version partition, read back."""
    name = _catalog_table(spark, table_path(data_dir, TABLE))
    compact_table(spark, name, partition_by=["version"])
    return spark.table(name).select(*_snapshots(spark, data_dir).columns)


def cluster_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balance table clustered by account, read back from its new location."""
    name = _catalog_table(spark, table_path(data_dir, TABLE))
    cluster_table(spark, name, "gl_account")
    return spark.table(name)


SAME_ROWS_SQL = f"SELECT * FROM {TABLE}"


def balance_change_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balance change feed emitted as each snapshot version lands."""
    from tallyspark.streaming.jobs import change_feed_stream

    return change_feed_stream(spark, data_dir, KEYS, COMPARED)


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """Data file paths under a folder, at any depth (names starting with '_' or '.' skipped)."""
    out = []
    for e in list_entries(spark, folder):
        if e.name.startswith(("_", ".")):
            continue
        out.extend(data_files(spark, e.path) if e.is_dir else [e.path])
    return out
