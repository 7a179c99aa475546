"""Jobs over delivered journal extracts and the staged journal.

Each job takes a session and the folder holding the tables as
``<folder>/<table>.parquet``. ``*_SQL`` constants state the expected result in
plain SQL over the same tables, for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.dates import (
    CANDIDATE_PATTERNS,
    MONTH_ABBREVIATIONS,
    format_date,
    parse_date,
    parse_date_candidates,
)
from tallyspark.functions.numbers import standardize_number
from tallyspark.functions.times import standardize_time
from tallyspark.operators import groups as grp
from tallyspark.operators import ledger as led
from tallyspark.operators.control import dictionary_date_columns, parameter_value
from tallyspark.session import read_table, table_path, work_path
from tallyspark.sinks.files import write_single_csv


# The delivered extract's layout: every business field as text, as extracted.
JOURNAL_LINES_SCHEMA = (
    "line_id bigint, file_id string, engagement_id string, extraction_id bigint, company_code string, "
    "document_number string, line_item int, gl_account string, posting_date string, entry_time string, "
    "amount string, dc_indicator string, currency string, entered_by string, description string, "
    "received_at timestamp_ntz"
)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "journal_lines")


def read_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered extract read with its declared layout (no schema taken from the files)."""
    return spark.read.schema(JOURNAL_LINES_SCHEMA).parquet(table_path(data_dir, "journal_lines"))


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "input_files")


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "journal_staged")


# --------------------------------------------------------------------------
# standardisation


def standardize_posting_dates(spark: SparkSession, data_dir: str, declared: str = "DD.MM.YYYY") -> DataFrame:
    """Posting dates of lines from files declaring ``declared``, parsed into dates."""
    files = _files(spark, data_dir).filter(F.col("date_format") == declared).select("file_id")
    lines = _lines(spark, data_dir).join(files, "file_id", "left_semi")
    return lines.select(
        "line_id",
        F.col("posting_date").alias("posting_date_text"),
        parse_date(F.col("posting_date"), declared).alias("posting_date"),
    )


STANDARDIZE_DATES_SQL = r"""
WITH t AS (
  SELECT l.line_id, l.posting_date AS posting_date_text, trim(l.posting_date, ' ') AS s
  FROM journal_lines l SEMI JOIN input_files f ON l.file_id = f.file_id AND f.date_format = 'DD.MM.YYYY'
)
SELECT line_id, posting_date_text,
  CASE WHEN regexp_full_match(s, '(\d{1,2})\.(\d{1,2})\.(\d{4})') THEN
    try_strptime(regexp_extract(s, '^(\d{1,2})\.(\d{1,2})\.(\d{4})$', 3) || '-' ||
                 lpad(regexp_extract(s, '^(\d{1,2})\.(\d{1,2})\.(\d{4})$', 2), 2, '0') || '-' ||
                 lpad(regexp_extract(s, '^(\d{1,2})\.(\d{1,2})\.(\d{4})$', 1), 2, '0'), '%Y-%m-%d')::DATE
  END AS posting_date
FROM t
"""


def standardize_entry_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw entry time of the extract as ``HH:mm:ss`` (NULL when unreadable)."""
    return _lines(spark, data_dir).select(
        "line_id", F.col("entry_time").alias("entry_time_text"), standardize_time(F.col("entry_time")).alias("entry_time")
    )


_AMPM = r"(\d{1,2})(?::(\d{2})(?::(\d{2}))?)? ?([AaPp][Mm])"
_COLON = r"(\d{1,2})(?::(\d{2})(?::(\d{2}))?)?"
_DOT = r"(\d{1,2})(?:\.(\d{2})(?:\.(\d{2}))?)?"


def _g(rx: str, i: int) -> str:
    return f"coalesce(try_cast(nullif(regexp_extract(s, '^{rx}$', {i}), '') AS INTEGER), 0)"


STANDARDIZE_TIMES_SQL = rf"""
WITH t AS (SELECT line_id, entry_time AS entry_time_text, trim(entry_time, ' ') AS s FROM journal_lines),
p AS (
  SELECT *, CASE WHEN length(s) % 2 = 1 THEN '0' || s ELSE s END AS padded,
    CASE
      WHEN regexp_full_match(s, '{_AMPM}') THEN 'a'
      WHEN regexp_full_match(s, '{_COLON}') THEN 'c'
      WHEN regexp_full_match(s, '{_DOT}') THEN 'd'
      WHEN regexp_full_match(s, '\d+') THEN 'n'
    END AS kind
  FROM t
),
v AS (
  SELECT *,
    CASE kind WHEN 'a' THEN {_g(_AMPM, 1)} WHEN 'c' THEN {_g(_COLON, 1)} WHEN 'd' THEN {_g(_DOT, 1)}
              WHEN 'n' THEN CASE WHEN length(padded) <= 6 THEN CAST(substr(padded, 1, 2) AS INTEGER) END END AS h,
    CASE kind WHEN 'a' THEN {_g(_AMPM, 2)} WHEN 'c' THEN {_g(_COLON, 2)} WHEN 'd' THEN {_g(_DOT, 2)}
              WHEN 'n' THEN CASE WHEN length(padded) >= 4 THEN CAST(substr(padded, 3, 2) AS INTEGER) ELSE 0 END END AS m,
    CASE kind WHEN 'a' THEN {_g(_AMPM, 3)} WHEN 'c' THEN {_g(_COLON, 3)} WHEN 'd' THEN {_g(_DOT, 3)}
              WHEN 'n' THEN CASE WHEN length(padded) >= 6 THEN CAST(substr(padded, 5, 2) AS INTEGER) ELSE 0 END END AS sec,
    upper(regexp_extract(s, '^{_AMPM}$', 4)) = 'PM' AS pm
  FROM p
)
SELECT line_id, entry_time_text,
  CASE
    WHEN s IS NULL OR s = '' THEN '00:00:00'
    WHEN h IS NULL OR m > 59 OR sec > 59 THEN NULL
    WHEN kind = 'a' THEN CASE WHEN h BETWEEN 1 AND 12 THEN
      printf('%02d:%02d:%02d', (CASE WHEN h = 12 THEN 0 ELSE h END) + (CASE WHEN pm THEN 12 ELSE 0 END), m, sec) END
    WHEN h <= 23 THEN printf('%02d:%02d:%02d', h, m, sec)
  END AS entry_time
FROM v
"""


def standardize_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw amounts rewritten to plain decimal-point text with each file's decimal mark."""
    lines = led.with_file_meta(_lines(spark, data_dir), _files(spark, data_dir), "inner")
    return lines.select(
        "line_id",
        F.col("amount").alias("amount_text"),
        standardize_number(F.col("amount"), F.col("decimal_separator")).alias("amount_std"),
    )


STANDARDIZE_NUMBERS_SQL = """
SELECT l.line_id, l.amount AS amount_text,
  nullif(trim(replace(replace(l.amount, CASE WHEN f.decimal_separator = '.' THEN ',' ELSE '.' END, ''),
                      f.decimal_separator, '.'), ' '), '') AS amount_std
FROM journal_lines l JOIN input_files f ON l.file_id = f.file_id
"""


def mapped_posting_dates(spark: SparkSession, data_dir: str, file_type: str = "JOURNAL") -> DataFrame:
    """The dictionary-typed date column of the extract, read with the candidate patterns.

    The extract column is the one whose name matches a dictionary column of
    type 'date' for the file type (``postingDate`` matches ``posting_date``).
    """
    lines = _lines(spark, data_dir)
    cols = dictionary_date_columns(read_table(spark, data_dir, "column_dictionary"), file_type, lines.columns)
    return lines.select("line_id", *[parse_date_candidates(F.col(c)).alias(c) for c in cols])


def posting_dates_in_file_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's posting date rendered in its file's declared pattern, for export."""
    lines = led.with_file_meta(_lines(spark, data_dir), _files(spark, data_dir), "inner")
    return lines.select(
        F.col("line_id").cast("string").alias("line_id"),
        "file_id",
        format_date(parse_date_candidates(F.col("posting_date")), F.col("date_format")).alias("posting_date_out"),
    )


def _sql_date(text: str, pattern: str) -> str:
    """A SQL expression parsing ``text`` with a declared pattern (same token rules)."""
    if pattern in ("yyyyMMdd", "YYYYMMDD"):
        rx, order = r"(\d{4})(\d{2})(\d{2})", ["Y", "M", "D"]
    else:
        p, rx, order, i = pattern.replace("yyyy", "YYYY").replace("dd", "DD"), "", [], 0
        while i < len(p):
            for token, part, tag in (("YYYY", r"(\d{4})", "Y"), ("MMM", r"([A-Za-z]{3})", "N"), ("MM", r"(\d{1,2})", "M"), ("DD", r"(\d{1,2})", "D")):
                if p.startswith(token, i):
                    rx, i = rx + part, i + len(token)
                    order.append(tag)
                    break
            else:
                rx, i = rx + ("\\" + p[i] if not p[i].isalnum() else p[i]), i + 1
    group = {tag: f"regexp_extract({text}, '^{rx}$', {n + 1})" for n, tag in enumerate(order)}
    months = ", ".join(f"'{m}'" for m in MONTH_ABBREVIATIONS)
    month = f"CAST(list_position([{months}], {group['N']}) AS VARCHAR)" if "N" in group else group["M"]
    iso = f"{group['Y']} || '-' || lpad({month}, 2, '0') || '-' || lpad({group['D']}, 2, '0')"
    return f"CASE WHEN regexp_full_match({text}, '{rx}') THEN try_strptime({iso}, '%Y-%m-%d')::DATE END"


MAPPED_DATES_SQL = f"""
SELECT line_id, coalesce({", ".join(_sql_date("trim(posting_date, ' ')", p) for p in CANDIDATE_PATTERNS)}) AS posting_date
FROM journal_lines
"""

MAPPED_DATE_FORMAT_SQL = f"""
WITH d AS (
  SELECT l.line_id, l.file_id, f.date_format AS fmt,
    coalesce({", ".join(_sql_date("trim(l.posting_date, ' ')", p) for p in CANDIDATE_PATTERNS)}) AS d
  FROM journal_lines l JOIN input_files f ON l.file_id = f.file_id
)
SELECT CAST(line_id AS VARCHAR) AS line_id, file_id,
  CASE WHEN d IS NULL THEN NULL
       WHEN fmt IN ('yyyyMMdd', 'YYYYMMDD') THEN strftime(d, '%Y%m%d')
       ELSE replace(replace(replace(replace(coalesce(fmt, 'YYYY-MM-DD'),
              'YYYY', lpad(CAST(year(d) AS VARCHAR), 4, '0')),
              'MMM', strftime(d, '%b')),
              'MM', lpad(CAST(month(d) AS VARCHAR), 2, '0')),
              'DD', lpad(CAST(day(d) AS VARCHAR), 2, '0'))
  END AS posting_date_out
FROM d
"""


_CANDIDATE_COUNTS = ", ".join(
    f"count({_sql_date('s', p)})::BIGINT AS c{i}" for i, p in enumerate(CANDIDATE_PATTERNS)
)
_BEST = "greatest(" + ", ".join(f"c{i}" for i in range(len(CANDIDATE_PATTERNS))) + ")"

DETECT_DATE_FORMAT_SQL = f"""
WITH c AS (
  SELECT file_id, count(*) FILTER (WHERE s IS NOT NULL AND s <> '')::BIGINT AS nonblank, {_CANDIDATE_COUNTS}
  FROM (SELECT file_id, trim(posting_date, ' ') AS s FROM journal_lines) GROUP BY file_id
)
SELECT f.file_id, f.date_format AS declared_format, c.nonblank,
  CASE WHEN {_BEST} = 0 THEN NULL
       {" ".join(f"WHEN c{i} = {_BEST} THEN '{p}'" for i, p in enumerate(CANDIDATE_PATTERNS))} END AS best_format,
  CASE WHEN c.nonblank = 0 THEN NULL ELSE {_BEST} / c.nonblank END::DOUBLE AS parsed_share
FROM input_files f JOIN c ON f.file_id = c.file_id
WHERE f.file_type = 'JOURNAL'
"""


def detect_file_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per journal file, the candidate pattern that reads most of its posting dates."""
    return led.detect_date_formats(_lines(spark, data_dir), _files(spark, data_dir), CANDIDATE_PATTERNS)


# --------------------------------------------------------------------------
# ingestion and file checks


def ingest_journal_extract(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Typed, de-duplicated staged journal from the raw extract.

    Writes the staged table (Parquet, partitioned by engagement) and the
    quarantine of lines from unknown files under ``target`` (a new folder under
    the shared checkpoint folder by default), replacing earlier output, and
    returns the staged table read back.
    """
    target = target or work_path(spark, "staged-journal")
    staged, quarantine = led.ingest_lines(read_delivered_lines(spark, data_dir), _files(spark, data_dir))
    led.write_staged(staged, f"{target}/journal")
    quarantine.write.mode("overwrite").parquet(f"{target}/quarantine")
    out = spark.read.schema(staged.schema).parquet(f"{target}/journal")
    return out.select(*staged.columns)


def _time_sql(col: str) -> str:
    """The time-of-day rules as one SQL expression over ``col`` (see the time statement)."""
    t = f"trim({col}, ' ')"
    padded = f"(CASE WHEN length({t}) % 2 = 1 THEN '0' || {t} ELSE {t} END)"

    def clock(rx: str, sep: str) -> str:
        h = f"CAST(regexp_extract({t}, '^{rx}$', 1) AS INTEGER)"
        m = f"coalesce(try_cast(nullif(regexp_extract({t}, '^{rx}$', 2), '') AS INTEGER), 0)"
        sec = f"coalesce(try_cast(nullif(regexp_extract({t}, '^{rx}$', 3), '') AS INTEGER), 0)"
        return h, m, sec

    ah, am, asec = clock(_AMPM, ":")
    ch, cm, csec = clock(_COLON, ":")
    dh, dm, dsec = clock(_DOT, ".")
    pm = f"upper(regexp_extract({t}, '^{_AMPM}$', 4)) = 'PM'"
    nh = f"CAST(substr({padded}, 1, 2) AS INTEGER)"
    nm = f"(CASE WHEN length({padded}) >= 4 THEN CAST(substr({padded}, 3, 2) AS INTEGER) ELSE 0 END)"
    ns = f"(CASE WHEN length({padded}) >= 6 THEN CAST(substr({padded}, 5, 2) AS INTEGER) ELSE 0 END)"
    fmt = "printf('%02d:%02d:%02d', {h}, {m}, {s})"
    return rf"""CASE
      WHEN {t} IS NULL OR {t} = '' THEN '00:00:00'
      WHEN regexp_full_match({t}, '{_AMPM}') THEN CASE WHEN {ah} BETWEEN 1 AND 12 AND {am} <= 59 AND {asec} <= 59
        THEN {fmt.format(h=f"(CASE WHEN {ah} = 12 THEN 0 ELSE {ah} END) + (CASE WHEN {pm} THEN 12 ELSE 0 END)", m=am, s=asec)} END
      WHEN regexp_full_match({t}, '{_COLON}') THEN CASE WHEN {ch} <= 23 AND {cm} <= 59 AND {csec} <= 59
        THEN {fmt.format(h=ch, m=cm, s=csec)} END
      WHEN regexp_full_match({t}, '{_DOT}') THEN CASE WHEN {dh} <= 23 AND {dm} <= 59 AND {dsec} <= 59
        THEN {fmt.format(h=dh, m=dm, s=dsec)} END
      WHEN regexp_full_match({t}, '\d+') AND length({padded}) <= 6 THEN CASE WHEN {nh} <= 23 AND {nm} <= 59 AND {ns} <= 59
        THEN {fmt.format(h=nh, m=nm, s=ns)} END
    END"""


_MONTH_LIST = "[" + ", ".join(f"'{m}'" for m in MONTH_ABBREVIATIONS) + "]"

INGEST_SQL = rf"""
WITH spec AS (
  SELECT file_id, decimal_separator, fmt, norm,
    CASE WHEN fmt IN ('yyyyMMdd', 'YYYYMMDD') THEN '(\d{{4}})(\d{{2}})(\d{{2}})'
         ELSE replace(replace(replace(replace(regexp_replace(norm, '([^A-Za-z0-9])', '\\\1', 'g'),
              'YYYY', '(\d{{4}})'), 'MMM', '([A-Za-z]{{3}})'), 'MM', '(\d{{1,2}})'), 'DD', '(\d{{1,2}})') END AS rx,
    1 + (instr(norm, 'MM') < instr(norm, 'YYYY'))::INT + (instr(norm, 'DD') < instr(norm, 'YYYY'))::INT AS yi,
    1 + (instr(norm, 'YYYY') < instr(norm, 'MM'))::INT + (instr(norm, 'DD') < instr(norm, 'MM'))::INT AS mi,
    1 + (instr(norm, 'YYYY') < instr(norm, 'DD'))::INT + (instr(norm, 'MM') < instr(norm, 'DD'))::INT AS di,
    instr(norm, 'MMM') > 0 AS named
  FROM (SELECT file_id, decimal_separator, coalesce(date_format, 'YYYY-MM-DD') AS fmt,
               replace(replace(coalesce(date_format, 'YYYY-MM-DD'), 'yyyy', 'YYYY'), 'dd', 'DD') AS norm
        FROM input_files)
),
l AS (SELECT DISTINCT * FROM journal_lines),
g AS (
  SELECT l.*, spec.decimal_separator AS dec, spec.named, trim(l.posting_date, ' ') AS s, spec.rx,
    CASE spec.yi WHEN 1 THEN regexp_extract(trim(l.posting_date, ' '), '^' || spec.rx || '$', 1)
                 WHEN 2 THEN regexp_extract(trim(l.posting_date, ' '), '^' || spec.rx || '$', 2)
                 ELSE regexp_extract(trim(l.posting_date, ' '), '^' || spec.rx || '$', 3) END AS y,
    CASE spec.mi WHEN 1 THEN regexp_extract(trim(l.posting_date, ' '), '^' || spec.rx || '$', 1)
                 WHEN 2 THEN regexp_extract(trim(l.posting_date, ' '), '^' || spec.rx || '$', 2)
                 ELSE regexp_extract(trim(l.posting_date, ' '), '^' || spec.rx || '$', 3) END AS m,
    CASE spec.di WHEN 1 THEN regexp_extract(trim(l.posting_date, ' '), '^' || spec.rx || '$', 1)
                 WHEN 2 THEN regexp_extract(trim(l.posting_date, ' '), '^' || spec.rx || '$', 2)
                 ELSE regexp_extract(trim(l.posting_date, ' '), '^' || spec.rx || '$', 3) END AS d
  FROM l JOIN spec ON l.file_id = spec.file_id
),
n AS (
  SELECT *, nullif(trim(replace(replace(amount, CASE WHEN dec = '.' THEN ',' ELSE '.' END, ''), dec, '.'), ' '), '') AS a
  FROM g
)
SELECT line_id, file_id, engagement_id, extraction_id, company_code, document_number, line_item, gl_account,
  CASE WHEN regexp_full_match(s, rx) THEN try_strptime(
    y || '-' || lpad(CASE WHEN named THEN CAST(list_position({_MONTH_LIST}, m) AS VARCHAR) ELSE m END, 2, '0')
      || '-' || lpad(d, 2, '0'), '%Y-%m-%d')::DATE END AS posting_date,
  {_time_sql("entry_time")} AS entry_time,
  CASE WHEN regexp_full_match(a, '-?\d+(\.\d{{1,2}})?') THEN CAST(a AS DECIMAL(32,2)) END AS amount,
  dc_indicator, currency, entered_by, description, received_at
FROM n
"""


def dedupe_redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw extract with re-delivered copies removed, one row per line id."""
    return led.dedupe_lines(_lines(spark, data_dir))


DEDUPE_SQL = "SELECT DISTINCT * FROM journal_lines"


def empty_journal_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journal files that brought no lines or declared zero records."""
    return led.empty_files(_files(spark, data_dir), _lines(spark, data_dir))


EMPTY_TABLES_SQL = """
SELECT f.file_id,
  EXISTS (SELECT 1 FROM journal_lines l WHERE l.file_id = f.file_id) AS has_rows,
  coalesce(f.record_count = 0, false) AS declared_empty
FROM input_files f WHERE f.file_type = 'JOURNAL'
"""


def control_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared record counts of journal files against the lines received."""
    return led.file_control_totals(_files(spark, data_dir), _lines(spark, data_dir))


CONTROL_TOTAL_SQL = """
WITH r AS (SELECT file_id, count(*) AS received_rows, count(DISTINCT line_id) AS distinct_lines
           FROM journal_lines GROUP BY file_id),
k AS (SELECT file_id FROM input_files WHERE file_type = 'JOURNAL' UNION SELECT file_id FROM r)
SELECT k.file_id, f.record_count AS declared,
  coalesce(r.received_rows, 0)::BIGINT AS received_rows,
  coalesce(r.distinct_lines, 0)::BIGINT AS distinct_lines,
  CASE WHEN f.file_id IS NULL THEN 'unknown_file'
       WHEN f.record_count IS NULL THEN 'no_control_total'
       WHEN f.record_count = coalesce(r.distinct_lines, 0) THEN 'match'
       ELSE 'mismatch' END AS status
FROM k LEFT JOIN input_files f ON k.file_id = f.file_id LEFT JOIN r ON k.file_id = r.file_id
"""


def placeholder_journal_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged journal plus one 'unknown member' row with line id -1."""
    return led.placeholder_row(_staged(spark, data_dir), {"line_id": -1})


PLACEHOLDER_SQL = """
SELECT * FROM journal_staged
UNION ALL
SELECT -1::BIGINT, 'NONE', 0::BIGINT, 'NONE', 'NONE', 0::INTEGER, 'NONE', DATE '1900-01-01', 'NONE',
       0::DECIMAL(32,2), 'NONE', 'NONE', 'NONE', 'NONE', TIMESTAMP '1900-01-01 00:00:00'
"""


def unpivot_run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, routine and comments of each run as tagged key/value rows with a global number."""
    runs = read_table(spark, data_dir, "run_log")
    return led.unpivot_tagged(runs, ["status", "routine_name", "comments"], ["start_time", "log_id"], "VR9001", "RUNLOG")


UNPIVOT_RESULTS_SQL = """
WITH n AS (SELECT row_number() OVER (ORDER BY start_time, log_id) AS group_slno, status, routine_name, comments
           FROM run_log)
SELECT group_slno::BIGINT AS group_slno, 'VR9001' AS validation_id, 'RUNLOG' AS validation_object,
       'RUNLOG' AS file_type, result_key, result_value
FROM (
  SELECT group_slno, 'status' AS result_key, status AS result_value FROM n
  UNION ALL SELECT group_slno, 'routine_name', routine_name FROM n
  UNION ALL SELECT group_slno, 'comments', comments FROM n
)
"""


# --------------------------------------------------------------------------
# grouped analytics on the staged journal


def document_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sorted line numbers of each journal document, duplicates kept."""
    return grp.group_collect(_staged(spark, data_dir), ["engagement_id", "document_number"], "line_item", "line_items")


GROUP_COLLECT_SQL = """
SELECT engagement_id, document_number, list(line_item ORDER BY line_item ASC NULLS FIRST) AS line_items
FROM journal_staged GROUP BY engagement_id, document_number
"""


def account_max_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest amount booked on each general-ledger account."""
    return grp.group_max(_staged(spark, data_dir), ["gl_account"], "amount", "max_amount")


GROUP_MAX_SQL = "SELECT gl_account, max(amount) AS max_amount FROM journal_staged GROUP BY gl_account"


def engagement_filter_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract's distinct engagements as one quoted, comma-separated filter text."""
    return grp.distinct_values(_lines(spark, data_dir), "engagement_id")


DISTINCT_VALUES_SQL = """
SELECT string_agg('''' || engagement_id || '''', ',' ORDER BY engagement_id) AS value_list,
       count(*)::BIGINT AS n_values
FROM (SELECT DISTINCT engagement_id FROM journal_lines)
"""


def number_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines numbered within each journal document by line item, line id and load time."""
    df = _staged(spark, data_dir)
    out = grp.number_rows(
        df, ["engagement_id", "document_number"], [F.col("line_item"), F.col("line_id"), F.col("loaded_at")], "rn"
    )
    return out.select("line_id", "engagement_id", "document_number", "line_item", "rn")


NUMBER_ROWS_SQL = """
SELECT line_id, engagement_id, document_number, line_item,
  row_number() OVER (PARTITION BY engagement_id, document_number
                     ORDER BY line_item NULLS FIRST, line_id NULLS FIRST, loaded_at NULLS FIRST)::INTEGER AS rn
FROM journal_staged
"""


def lowest_amount_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each account, the journal line with the lowest amount (NULL amounts last, ties by line id)."""
    return grp.lowest_per_group(_staged(spark, data_dir), "gl_account", "amount", "line_id", ["gl_account", "line_id", "amount"])


TOP_PER_GROUP_SQL = """
SELECT gl_account, line_id, amount FROM (
  SELECT gl_account, line_id, amount,
    row_number() OVER (PARTITION BY gl_account ORDER BY amount ASC NULLS LAST, line_id) AS rn
  FROM journal_staged)
WHERE rn = 1
"""


def company_average_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every journal line with the mean amount of its company code beside it."""
    df = _staged(spark, data_dir).select("line_id", "company_code", "amount")
    return grp.with_group_average(df, "company_code", "amount", "avg_amount")


GROUP_AVERAGE_SQL = """
SELECT line_id, company_code, amount,
  avg(amount) OVER (PARTITION BY company_code)::DOUBLE AS avg_amount
FROM journal_staged
"""


def above_company_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journal lines whose amount is strictly above their company code's mean."""
    df = _staged(spark, data_dir).select("line_id", "company_code", "amount")
    return grp.above_group_average(df, "company_code", "amount")


ABOVE_GROUP_AVERAGE_SQL = """
WITH s AS (SELECT company_code, sum(amount) AS s, count(amount) AS n FROM journal_staged GROUP BY company_code)
SELECT j.line_id, j.company_code, j.amount
FROM journal_staged j JOIN s ON j.company_code IS NOT DISTINCT FROM s.company_code
WHERE j.amount IS NOT NULL AND j.amount * s.n > s.s
"""


def late_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per engagement and posting month, and those loaded after the allowed days."""
    days = parameter_value(read_table(spark, data_dir, "control_parameters"), "JET", "LATE_POSTING_DAYS")
    return led.late_postings(_staged(spark, data_dir), int(days))


LATE_POSTINGS_SQL = """
WITH p AS (SELECT CAST(min(parameter_value) AS INTEGER) AS n FROM control_parameters
           WHERE upper(routine_id) = 'JET' AND upper(name) = 'LATE_POSTING_DAYS')
SELECT engagement_id, date_trunc('month', posting_date)::DATE AS posting_month,
  count(*)::BIGINT AS n_lines,
  count(*) FILTER (WHERE loaded_at > CAST(last_day(posting_date) + p.n AS TIMESTAMP))::BIGINT AS late_lines
FROM journal_staged, p WHERE posting_date IS NOT NULL
GROUP BY engagement_id, date_trunc('month', posting_date)
"""


def weekend_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines posted on the JET routine's weekend days, per engagement and company code."""
    days = parameter_value(read_table(spark, data_dir, "control_parameters"), "JET", "WEEKEND_DAYS") or "Sat,Sun"
    return led.weekend_postings(_staged(spark, data_dir), days.split(","))


WEEKEND_POSTINGS_SQL = """
WITH p AS (SELECT string_split(min(parameter_value), ',') AS days FROM control_parameters
           WHERE upper(routine_id) = 'JET' AND upper(name) = 'WEEKEND_DAYS')
SELECT engagement_id, company_code, count(*)::BIGINT AS n_lines,
  count(*) FILTER (WHERE list_contains(p.days, strftime(posting_date, '%a')))::BIGINT AS weekend_lines,
  sum(amount) FILTER (WHERE list_contains(p.days, strftime(posting_date, '%a')))::DECIMAL(38,2) AS weekend_amount
FROM journal_staged, p WHERE posting_date IS NOT NULL
GROUP BY engagement_id, company_code
"""


def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lines booking one amount on one account and day under several documents."""
    return led.duplicate_postings(_staged(spark, data_dir))


DUPLICATE_POSTINGS_SQL = """
SELECT engagement_id, company_code, gl_account, posting_date, amount,
  count(*)::BIGINT AS n_lines, count(DISTINCT document_number)::BIGINT AS n_documents
FROM journal_staged WHERE posting_date IS NOT NULL AND amount IS NOT NULL
GROUP BY engagement_id, company_code, gl_account, posting_date, amount
HAVING count(DISTINCT document_number) > 1
"""


def material_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lines whose absolute amount reaches the REV routine's materiality."""
    limit = parameter_value(read_table(spark, data_dir, "control_parameters"), "REV", "MATERIALITY")
    return led.material_lines(_staged(spark, data_dir), limit)


MATERIAL_LINES_SQL = """
SELECT line_id, engagement_id, company_code, gl_account, posting_date, amount, entered_by FROM journal_staged
WHERE abs(amount) >= (SELECT CAST(min(parameter_value) AS DECIMAL(32,2)) FROM control_parameters
                      WHERE upper(routine_id) = 'REV' AND upper(name) = 'MATERIALITY')
"""


def journal_balance_tieout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journal totals per account and period tied out against the latest balance snapshot."""
    balances = read_table(spark, data_dir, "balance_snapshots")
    latest = balances.agg(F.max("version")).first()[0]
    return led.journal_balance_tieout(_staged(spark, data_dir), balances, latest)


TIEOUT_SQL = """
WITH j AS (
  SELECT engagement_id, company_code, gl_account, year(posting_date)::INTEGER AS fiscal_year,
         month(posting_date)::INTEGER AS fiscal_period, sum(amount)::DECIMAL(38,2) AS journal_total
  FROM journal_staged WHERE posting_date IS NOT NULL AND amount IS NOT NULL GROUP BY ALL),
b AS (
  SELECT engagement_id, company_code, gl_account, fiscal_year, fiscal_period,
         sum(closing_balance)::DECIMAL(38,2) AS balance_total
  FROM (SELECT DISTINCT * FROM balance_snapshots WHERE version = (SELECT max(version) FROM balance_snapshots))
  GROUP BY ALL)
SELECT coalesce(j.engagement_id, b.engagement_id) AS engagement_id,
  coalesce(j.company_code, b.company_code) AS company_code,
  coalesce(j.gl_account, b.gl_account) AS gl_account,
  coalesce(j.fiscal_year, b.fiscal_year) AS fiscal_year,
  coalesce(j.fiscal_period, b.fiscal_period) AS fiscal_period,
  j.journal_total, b.balance_total,
  (j.journal_total - b.balance_total)::DECIMAL(38,2) AS difference,
  CASE WHEN b.balance_total IS NULL THEN 'journal_only' WHEN j.journal_total IS NULL THEN 'balance_only'
       WHEN j.journal_total = b.balance_total THEN 'match' ELSE 'mismatch' END AS status
FROM j FULL OUTER JOIN b ON j.engagement_id = b.engagement_id AND j.company_code = b.company_code
  AND j.gl_account = b.gl_account AND j.fiscal_year = b.fiscal_year AND j.fiscal_period = b.fiscal_period
"""


def distinct_users_per_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per engagement (exact) and an estimate of its distinct entering users."""
    return (
        _lines(spark, data_dir)
        .groupBy("engagement_id")
        .agg(F.count(F.lit(1)).alias("lines"), led.approx_distinct(F.col("entered_by"), "string").cast("long").alias("users"))
    )


def profile_extract_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact non-NULL counts and approximate distinct counts of every extract column."""
    return led.profile_columns(_lines(spark, data_dir))


def run_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th-percentile run duration (seconds) of each routine."""
    runs = read_table(spark, data_dir, "run_log").filter(
        F.col("end_time").isNotNull() & (F.col("end_time") >= F.col("start_time"))
    )
    secs = F.timestamp_diff("MICROSECOND", F.col("start_time"), F.col("end_time")).cast("double") / 1e6
    q = F.percentile_approx(secs, [0.5, 0.95], 10000)
    return (
        runs.groupBy("routine_name")
        .agg(F.count(F.lit(1)).alias("n_runs"), q.alias("q"))
        .select("routine_name", "n_runs", F.col("q")[0].alias("median_seconds"), F.col("q")[1].alias("p95_seconds"))
    )


def execution_log(spark: SparkSession, data_dir: str, export_dir: str | None = None) -> DataFrame:
    """The ordered run log with its summary and export views, each exported as one CSV file.

    Detail: every run with ``seq`` numbered by process, start, end (NULL last)
    and log id. Summary: ordered by start and end with ``routine_name`` as
    ``objectName``. Export: every column but ``log_id``.
    """
    runs = read_table(spark, data_dir, "run_log")
    detail = grp.global_row_number(
        runs,
        [F.col("process_id"), F.col("start_time"), F.col("end_time").asc_nulls_last(), F.col("log_id")],
        "seq",
    ).select(*runs.columns, "seq")
    summary = runs.withColumnRenamed("routine_name", "objectName")
    export = runs.drop("log_id")
    out = export_dir or work_path(spark, "execution-log")
    write_single_csv(detail, f"{out}/execution_log_detail.csv", order=["seq"])
    by_time = [F.col("start_time"), F.col("end_time").asc_nulls_last(), F.col("log_id")]
    write_single_csv(summary, f"{out}/execution_log_summary.csv", order=by_time)
    write_single_csv(export, f"{out}/execution_log.csv")
    return detail


EXECUTION_LOG_SQL = """
SELECT *, row_number() OVER (ORDER BY process_id, start_time, end_time NULLS LAST, log_id)::BIGINT AS seq
FROM run_log
"""
