"""Jobs that explain a ledger or a migration: keys, pairs of changed rows, open items, busy hours, layout.

Each takes a session and the folder holding the tables. ``*_SQL`` constants
state expected results over the same tables, for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.text import normalize_trim
from tallyspark.operators import documents, keys, layout, pairing, profiles, sums
from tallyspark.operators.digests import locate_differences
from tallyspark.plans.recon import JOURNAL_COMPARED
from tallyspark.session import read_table, table_path, work_path
from tallyspark.sinks.catalog import ensure_database, register_table, swap_location

ACCOUNT = ["engagement_id", "company_code", "gl_account", "currency"]


def balance_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every minimal set of columns that identifies a balance row, its write time aside."""
    return keys.find_keys(read_table(spark, data_dir, "balance_snapshots").drop("written_at"))


def changed_journal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journal rows that the migration changed, paired with their originals without using the line number."""
    columns = [c for c in JOURNAL_COMPARED if c != "line_id"]

    def side(table: str) -> DataFrame:
        rows = read_table(spark, data_dir, table)
        return normalize_trim(rows, [*columns, "line_id"]).withColumn("id", F.col("line_id").cast("long")).drop("line_id")

    return pairing.pair_rows(side("journal_staged"), side("journal_migrated"), columns).select(
        F.col("source_id").alias("source_line_id"), F.col("dest_id").alias("destination_line_id"), "changed_columns"
    )


def open_journal_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays open on which journal line once each account's debits and credits are cleared, oldest first."""
    lines = read_table(spark, data_dir, "journal_staged").select("line_id", *ACCOUNT, "posting_date", "amount").distinct()
    return sums.open_items(lines, ACCOUNT, "amount", ["posting_date", "line_id"])


OPEN_ITEMS_SQL = """
WITH l AS (SELECT DISTINCT line_id, engagement_id, company_code, gl_account, currency, posting_date, amount FROM journal_staged WHERE amount <> 0),
a AS (SELECT engagement_id, company_code, gl_account, currency,
  coalesce(sum(amount) FILTER (amount > 0), 0) AS debits, coalesce(-sum(amount) FILTER (amount < 0), 0) AS credits FROM l GROUP BY ALL),
r AS (SELECT *, sum(abs(amount)) OVER (PARTITION BY engagement_id, company_code, gl_account, currency, amount > 0
  ORDER BY posting_date NULLS LAST, line_id) AS until FROM l)
SELECT r.line_id, r.engagement_id, r.company_code, r.gl_account, r.currency, r.posting_date, r.amount,
  (sign(r.amount) * least(until - least(debits, credits), abs(r.amount)))::DECIMAL(32, 2) AS open_amount
FROM r JOIN a ON r.engagement_id IS NOT DISTINCT FROM a.engagement_id AND r.company_code IS NOT DISTINCT FROM a.company_code
  AND r.gl_account IS NOT DISTINCT FROM a.gl_account AND r.currency IS NOT DISTINCT FROM a.currency
WHERE until > least(debits, credits)
"""


def busiest_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The greatest number of routine runs under way at once on each day, and when it was first reached."""
    return sums.peak_per_day(read_table(spark, data_dir, "run_log"))


BUSIEST_MOMENTS_SQL = """
WITH r AS (SELECT start_time AS s, end_time AS e FROM run_log WHERE end_time >= start_time),
m AS (SELECT s AS t FROM r UNION SELECT unnest(generate_series(date_trunc('day', s) + INTERVAL 1 DAY, e, INTERVAL 1 DAY)) FROM r),
c AS (SELECT t, count(*) AS n FROM m JOIN r ON r.s <= t AND t <= r.e GROUP BY t)
SELECT t::DATE AS run_day, max(n)::BIGINT AS peak_runs, arg_min(t, (-n, t)) AS peak_at FROM c GROUP BY ALL
"""


def journal_by_account_and_date(spark: SparkSession, data_dir: str, min_files: int = 64) -> DataFrame:
    """The staged journal laid out so that a filter on an account or on a posting date skips most files, read back."""
    path, target = table_path(data_dir, "journal_staged"), work_path(spark, "clustered")
    ensure_database(spark, "journal")
    name = f"journal.{target.rsplit('/', 1)[1].replace('-', '_')}"
    table = register_table(spark, name, path)
    size = layout.stored_bytes(spark, path)
    layout.cluster_by_columns(table, target, ["gl_account", "posting_date"], size, min_files=min_files)
    swap_location(spark, name, target)
    return spark.table(name)


JOURNAL_ROWS_SQL = "SELECT * FROM journal_staged"


def differing_extractions(spark: SparkSession, source: str, dest: str, memory: str) -> DataFrame:
    """Which extractions differ between the journal layers at ``source`` and ``dest``.

    What is learnt about each layer is kept under ``memory``, so a later call
    reads only the files that have changed.
    """
    return locate_differences(spark, source, dest, "extraction_id", ["loaded_at"], f"{memory}/source", f"{memory}/destination")


DIFFERING_EXTRACTIONS_SQL = f"""
WITH u AS (
  SELECT extraction_id, {", ".join(f"trim(CAST({c} AS VARCHAR), ' ') AS c{i}" for i, c in enumerate(JOURNAL_COMPARED))}, 1 AS s, 0 AS d FROM journal_staged
  UNION ALL
  SELECT extraction_id, {", ".join(f"trim(CAST({c} AS VARCHAR), ' ')" for c in JOURNAL_COMPARED)}, 0, 1 FROM journal_migrated),
g AS (SELECT extraction_id, {", ".join(f"c{i}" for i in range(len(JOURNAL_COMPARED)))}, sum(s) AS s, sum(d) AS d FROM u GROUP BY ALL)
SELECT extraction_id, sum(s)::BIGINT AS source_rows, sum(d)::BIGINT AS destination_rows,
  CASE WHEN sum(d) = 0 THEN 'source_only' WHEN sum(s) = 0 THEN 'destination_only' WHEN bool_and(s = d) THEN 'equal' ELSE 'different' END AS status
FROM g GROUP BY extraction_id
"""


DOCUMENT = ["engagement_id", "document_number"]


def largest_posting_documents(spark: SparkSession, data_dir: str, directory: str | None = None) -> DataFrame:
    """The whole journal documents that hold an engagement's largest posting, as audit evidence."""
    path = table_path(data_dir, "journal_staged")
    found = documents.write_directory(spark, path, DOCUMENT, "amount", directory or work_path(spark, "document-directory"))
    return documents.fetch_documents(spark, path, found, documents.holding_largest(found, DOCUMENT, "engagement_id"))


LARGEST_POSTING_DOCUMENTS_SQL = """
SELECT j.* FROM journal_staged j WHERE EXISTS (
  SELECT 1 FROM (SELECT engagement_id, document_number FROM journal_staged
    QUALIFY abs(amount) = max(abs(amount)) OVER (PARTITION BY engagement_id)) w
  WHERE w.engagement_id IS NOT DISTINCT FROM j.engagement_id AND w.document_number IS NOT DISTINCT FROM j.document_number)
"""


def frequent_journal_values(spark: SparkSession, data_dir: str, memory: str | None = None) -> DataFrame:
    """What the journal layers' columns hold most often, from one profile stored per layer under ``memory``."""
    memory = memory or work_path(spark, "profiles")
    stored = []
    for table in ("journal_staged", "journal_migrated"):
        profiles.profile(read_table(spark, data_dir, table), exclude=["loaded_at"]).write.parquet(f"{memory}/{table}")
        stored.append(spark.read.parquet(f"{memory}/{table}"))
    return profiles.compare_profiles(*stored)
