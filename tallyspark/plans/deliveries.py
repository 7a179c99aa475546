"""Jobs that judge and load whole deliveries.

Each job takes a session and the folder holding the tables as
``<folder>/<table>.parquet``. ``*_SQL`` constants state the expected result in
plain SQL over the same tables, for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import deliveries as dlv
from tallyspark.session import read_table, work_path


def extraction_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide for every extraction whether its journal may be analysed."""
    tables = (read_table(spark, data_dir, t) for t in ("extraction_manifest", "input_files", "journal_lines", "run_log"))
    return dlv.extraction_readiness(*tables)


EXTRACTION_READINESS_SQL = """
WITH m AS (SELECT engagement_id, extraction_id, bool_or(status = 'Succeeded') AS extracted FROM extraction_manifest GROUP BY ALL),
failed AS (
  SELECT file_id FROM run_log
  QUALIFY row_number() OVER (PARTITION BY file_id, validation_id ORDER BY start_time DESC, log_id DESC) = 1 AND status = 'Failed'
),
c AS (
  SELECT m.*,
    (SELECT count(*) FROM input_files f WHERE f.file_type = 'JOURNAL'
       AND f.engagement_id = m.engagement_id AND f.extraction_id = m.extraction_id) AS journal_files,
    (SELECT count(*) FROM input_files f WHERE f.file_type = 'JOURNAL' AND f.file_id NOT IN (SELECT file_id FROM journal_lines)
       AND f.engagement_id = m.engagement_id AND f.extraction_id = m.extraction_id) AS empty_files,
    (SELECT count(*) FROM failed JOIN input_files f USING (file_id)
       WHERE f.engagement_id = m.engagement_id AND f.extraction_id = m.extraction_id) AS failed_checks
  FROM m
)
SELECT *, CASE WHEN NOT extracted THEN 'not_extracted' WHEN journal_files = 0 THEN 'no_journal' WHEN empty_files > 0 THEN 'incomplete'
  WHEN failed_checks > 0 THEN 'failed_checks' ELSE 'ready' END AS status
FROM c
"""


def master_data_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List journal lines on unknown or blocked accounts, or by unknown or inactive users."""
    return dlv.master_data_exceptions(*(read_table(spark, data_dir, t) for t in ("journal_staged", "account_master", "user_master")))


MASTER_DATA_EXCEPTIONS_SQL = """
WITH l AS (SELECT DISTINCT line_id, engagement_id, extraction_id, company_code, gl_account, entered_by, posting_date, amount FROM journal_staged),
a AS (SELECT extraction_id, company_code, gl_account, bool_or(coalesce(is_blocked, false)) AS blocked FROM account_master GROUP BY ALL),
issues AS (
  SELECT l.*, CASE WHEN a.blocked IS NULL THEN 'unknown_account' WHEN a.blocked THEN 'blocked_account' END AS issue
  FROM l LEFT JOIN a USING (extraction_id, company_code, gl_account)
  WHERE l.extraction_id IN (SELECT extraction_id FROM account_master)
  UNION ALL
  SELECT l.*, CASE
    WHEN NOT EXISTS (SELECT 1 FROM user_master u WHERE u.extraction_id = l.extraction_id AND u.user_name = l.entered_by) THEN 'unknown_user'
    WHEN posting_date IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM user_master u WHERE u.extraction_id = l.extraction_id AND u.user_name = l.entered_by
        AND coalesce(u.valid_from, l.posting_date) <= l.posting_date AND coalesce(u.valid_to, l.posting_date) >= l.posting_date
    ) THEN 'inactive_user' END
  FROM l WHERE l.extraction_id IN (SELECT extraction_id FROM user_master)
)
SELECT line_id, issue, engagement_id, extraction_id, company_code, gl_account, entered_by, posting_date, amount
FROM issues WHERE issue IS NOT NULL
"""


def load_client_lines(rows: DataFrame, files: DataFrame, mapping: DataFrame, target: str | None = None) -> DataFrame:
    """Load rows under client headers into one typed table and read it back.

    The lines go to ``<target>/journal`` and the rejected files, with the header
    at fault, to ``<target>/rejected`` (a new folder under the shared
    checkpoint folder by default).
    """
    spark = rows.sparkSession
    target = target or work_path(spark, "client-extracts")
    lines = dlv.map_client_lines(rows, files, mapping)
    lines.write.mode("overwrite").parquet(f"{target}/journal")
    dlv.ambiguous_headers(mapping).write.mode("overwrite").parquet(f"{target}/rejected")
    return spark.read.schema(lines.schema).parquet(f"{target}/journal")
