"""Preparation and checks of delivered journal extracts.

Raw journal lines arrive as text with one delivering file each
(``file_id``); the file's row in ``input_files`` declares its date pattern and
decimal mark. Lines are typed by joining that per-file metadata onto them, so
every line is parsed with its own file's conventions in one projection.
``input_files`` has one row per file and is far smaller than the lines; the
join is left to adaptive execution, which broadcasts it when its measured size
allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.dates import CANDIDATE_PATTERNS, parse_date, parse_date_spec, pattern_spec
from tallyspark.functions.numbers import standardize_number, to_amount
from tallyspark.functions.text import fresh_name, qcol
from tallyspark.functions.times import standardize_time
from tallyspark.sinks.files import write_tasks

FILE_META = ["file_id", "date_format", "decimal_separator"]


def with_file_meta(lines: DataFrame, files: DataFrame, how: str = "inner") -> DataFrame:
    """Lines with their file's conventions beside them.

    Adds ``date_format``, ``decimal_separator`` and ``date_spec`` (the parsed
    form of the date pattern, computed once per file before the join).
    """
    meta = files.select(*FILE_META, pattern_spec(F.col("date_format")).alias("date_spec"))
    return lines.join(meta, "file_id", how)


def standardize_dates(df: DataFrame, columns: list[str], pattern: Column | str | None = "YYYY-MM-DD") -> DataFrame:
    """Parse text columns into dates in place, keeping the column order."""
    cols = set(columns)
    return df.select([parse_date(qcol(c), pattern).alias(c) if c in cols else qcol(c) for c in df.columns])


def standardize_times(df: DataFrame, columns: list[str]) -> DataFrame:
    """Normalise time text columns to ``HH:mm:ss`` in place, keeping the column order."""
    cols = set(columns)
    return df.select([standardize_time(qcol(c)).alias(c) if c in cols else qcol(c) for c in df.columns])


def standardize_numbers(
    df: DataFrame, columns: list[str], decimal_mark: Column | str = ".", thousands_mark: Column | str | None = None
) -> DataFrame:
    """Rewrite number text columns to plain decimal-point text in place."""
    cols = set(columns)
    return df.select(
        [standardize_number(qcol(c), decimal_mark, thousands_mark).alias(c) if c in cols else qcol(c) for c in df.columns]
    )


def dedupe_lines(lines: DataFrame, key: str = "line_id") -> DataFrame:
    """One row per key; rows sharing a key are copies, so the kept row is determined."""
    return lines.dropDuplicates([key])


def type_journal_lines(lines_with_meta: DataFrame, columns: list[str]) -> DataFrame:
    """Typed journal lines: dates by the file's pattern, ``HH:mm:ss`` times, decimal amounts.

    The date pattern arrives per line in ``date_spec`` (translated once per
    file); the regular-expression cache of each task absorbs the few distinct
    patterns, which measured faster than branching over constant patterns.
    """
    conv = {
        "posting_date": parse_date_spec(F.col("posting_date"), F.col("date_spec")),
        "entry_time": standardize_time(F.col("entry_time")),
        "amount": to_amount(standardize_number(F.col("amount"), F.col("decimal_separator"))),
    }
    return lines_with_meta.select([conv[c].alias(c) if c in conv else qcol(c) for c in columns])


def ingest_lines(lines: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into a typed, de-duplicated staged frame and a quarantine frame.

    Lines of known files are de-duplicated on ``line_id`` (repeats are whole
    copies) and typed with their file's conventions. Lines naming a file that
    ``files`` lacks go to the quarantine frame with their raw values.
    """
    columns = lines.columns
    known = with_file_meta(dedupe_lines(lines), files, "inner")
    staged = type_journal_lines(known, columns)
    quarantine = lines.join(files.select("file_id"), "file_id", "left_anti").select(*columns)
    return staged, quarantine


def write_staged(staged: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write a staged table partitioned by engagement, replacing earlier output.

    Rows are range-partitioned on (engagement_id, line_id): a hot engagement
    spans several tasks, while small engagements share one, so each task
    writes few partition folders and files stay large.
    """
    n = partitions or write_tasks(staged)
    (
        staged.repartitionByRange(n, "engagement_id", "line_id")
        .write.mode("overwrite")
        .partitionBy("engagement_id")
        .parquet(path)
    )


def file_control_totals(files: DataFrame, lines: DataFrame, file_type: str = "JOURNAL") -> DataFrame:
    """Declared record counts against received lines, per file.

    One row per file of ``file_type`` or file named by a line: ``declared``,
    ``received_rows`` (repeats included), ``distinct_lines`` and ``status``
    ('unknown_file', 'no_control_total', 'match' or 'mismatch'). The distinct
    count is planned as an aggregation on (file, line) first, so a file holding
    a large share of the lines is spread over many tasks.
    """
    received = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("received_rows"), F.count_distinct("line_id").alias("distinct_lines")
    )
    meta = files.select("file_id", "file_type", F.col("record_count").alias("declared"), F.lit(True).alias("__known"))
    j = received.join(meta, "file_id", "full").filter(
        (F.col("file_type") == file_type) | F.col("received_rows").isNotNull()
    )
    dist = F.coalesce(F.col("distinct_lines"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("__known").isNull(), F.lit("unknown_file"))
        .when(F.col("declared").isNull(), F.lit("no_control_total"))
        .when(F.col("declared") == dist, F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return j.select(
        "file_id",
        F.col("declared").cast("long").alias("declared"),
        F.coalesce(F.col("received_rows"), F.lit(0)).cast("long").alias("received_rows"),
        dist.alias("distinct_lines"),
        status.alias("status"),
    )


def empty_files(files: DataFrame, lines: DataFrame, file_type: str = "JOURNAL") -> DataFrame:
    """Per delivered file of ``file_type``: whether it brought lines, and whether it declared zero."""
    present = lines.select("file_id").distinct().withColumn("__has", F.lit(True))
    f = files.filter(F.col("file_type") == file_type).select("file_id", "record_count")
    return f.join(present, "file_id", "left").select(
        "file_id",
        F.coalesce(F.col("__has"), F.lit(False)).alias("has_rows"),
        F.coalesce(F.col("record_count") == 0, F.lit(False)).alias("declared_empty"),
    )


def detect_date_formats(
    lines: DataFrame, files: DataFrame, candidates: list[str] = CANDIDATE_PATTERNS, file_type: str = "JOURNAL"
) -> DataFrame:
    """Which candidate pattern reads most of each file's posting dates.

    One row per file of ``file_type`` with at least one line: ``declared_format``,
    ``nonblank`` lines, ``best_format`` (ties to the earlier candidate, NULL if
    none reads any) and ``parsed_share``. One aggregation counts every
    candidate at once.
    """
    t = F.trim(F.col("posting_date"))
    aggs = [F.count_if(t.isNotNull() & (t != "")).alias("nonblank")]
    aggs += [F.count_if(parse_date(F.col("posting_date"), p).isNotNull()).alias(f"__c{i}") for i, p in enumerate(candidates)]
    per_file = lines.groupBy("file_id").agg(*aggs)
    scored = F.array(
        *[F.struct(F.col(f"__c{i}").alias("n"), F.lit(-i).alias("neg_i"), F.lit(p).alias("p")) for i, p in enumerate(candidates)]
    )
    best = F.array_max(scored)
    f = files.filter(F.col("file_type") == file_type).select("file_id", F.col("date_format").alias("declared_format"))
    j = f.join(per_file, "file_id", "inner")
    return j.select(
        "file_id",
        "declared_format",
        F.col("nonblank").cast("long").alias("nonblank"),
        F.when(best["n"] > 0, best["p"]).alias("best_format"),
        F.when(F.col("nonblank") > 0, F.when(best["n"] > 0, best["n"]).otherwise(F.lit(0)) / F.col("nonblank")).alias(
            "parsed_share"
        ),
    )


def late_postings(staged: DataFrame, allowed_days: int) -> DataFrame:
    """Lines loaded later than ``allowed_days`` after their posting month's end.

    One row per (engagement_id, posting_month): ``n_lines`` and ``late_lines``
    (loaded after the start of the day ``allowed_days`` after month end).
    """
    d = F.col("posting_date")
    deadline = F.date_add(F.last_day(d), allowed_days).cast("timestamp_ntz")
    return (
        staged.filter(d.isNotNull())
        .groupBy("engagement_id", F.trunc(d, "month").alias("posting_month"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.col("loaded_at").cast("timestamp_ntz") > deadline).cast("long").alias("late_lines"),
        )
    )


def journal_balance_tieout(staged: DataFrame, balances: DataFrame, latest_version: int) -> DataFrame:
    """Journal totals per account and period against the latest balance snapshot.

    Journal side: lines with a posting date and amount, summed per
    (engagement, company, account, year, month). Balance side: the distinct
    rows of ``latest_version`` with closing balances summed over currencies.
    One row per key on either side with the totals, their difference and a
    status ('journal_only', 'balance_only', 'match', 'mismatch').
    """
    keys = ["engagement_id", "company_code", "gl_account", "fiscal_year", "fiscal_period"]
    j = (
        staged.filter(F.col("posting_date").isNotNull() & F.col("amount").isNotNull())
        .groupBy(
            "engagement_id",
            "company_code",
            "gl_account",
            F.year("posting_date").alias("fiscal_year"),
            F.month("posting_date").alias("fiscal_period"),
        )
        .agg(F.sum("amount").cast("decimal(38,2)").alias("journal_total"))
    )
    b = (
        balances.filter(F.col("version") == latest_version)
        .distinct()
        .groupBy(*keys)
        .agg(F.sum("closing_balance").cast("decimal(38,2)").alias("balance_total"))
    )
    out = j.join(b, keys, "full")
    diff = (F.col("journal_total") - F.col("balance_total")).cast("decimal(38,2)")
    status = (
        F.when(F.col("balance_total").isNull(), F.lit("journal_only"))
        .when(F.col("journal_total").isNull(), F.lit("balance_only"))
        .when(diff == 0, F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return out.select(*keys, "journal_total", "balance_total", diff.alias("difference"), status.alias("status"))


def weekend_postings(staged: DataFrame, weekend_days: list[str]) -> DataFrame:
    """Lines posted on weekend days, per engagement and company code.

    ``weekend_days`` are English day abbreviations ('Sat', 'Sun'). One row per
    (engagement_id, company_code) with a dated line: ``n_lines``,
    ``weekend_lines`` and ``weekend_amount`` (sum of their amounts).
    """
    day = F.date_format(F.col("posting_date"), "EEE")
    on_weekend = day.isin([d.strip() for d in weekend_days])
    return (
        staged.filter(F.col("posting_date").isNotNull())
        .groupBy("engagement_id", "company_code")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(on_weekend).cast("long").alias("weekend_lines"),
            F.sum(F.when(on_weekend, F.col("amount"))).cast("decimal(38,2)").alias("weekend_amount"),
        )
    )


def duplicate_postings(staged: DataFrame) -> DataFrame:
    """Possible duplicate postings: one amount on one account and day under several documents.

    One row per (engagement_id, company_code, gl_account, posting_date,
    amount) with a date and an amount that more than one document_number
    books: ``n_lines`` (repeats included) and ``n_documents``. The distinct
    document count is planned as an aggregation on the key and document
    first, so a hot key is spread before its final count.
    """
    keys = ["engagement_id", "company_code", "gl_account", "posting_date", "amount"]
    return (
        staged.filter(F.col("posting_date").isNotNull() & F.col("amount").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("document_number").alias("n_documents"))
        .filter(F.col("n_documents") > 1)
    )


def material_lines(staged: DataFrame, materiality: str) -> DataFrame:
    """Lines whose absolute amount reaches the materiality threshold (compared in decimals)."""
    limit = F.lit(materiality).cast("decimal(32,2)")
    return staged.filter(F.abs(F.col("amount")) >= limit).select(
        "line_id", "engagement_id", "company_code", "gl_account", "posting_date", "amount", "entered_by"
    )


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop every column whose values are all NULL or blank after trimming.

    One aggregation counts the non-blank values of every column; a table with
    no rows keeps all its columns. Values are untouched.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.trim(qcol(c).cast("string")) != "").alias(f"__c{i}") for i, c in enumerate(df.columns)],
    ).first()
    if counts["__rows"] == 0:
        return df
    keep = [c for i, c in enumerate(df.columns) if counts[f"__c{i}"] > 0]
    return df.select(*[qcol(c) for c in keep])


def approx_distinct(c: Column, dtype: str, lg_k: int = 14) -> Column:
    """Approximate distinct count of non-NULL values with an HLL sketch.

    The sketch state is one compact binary object per group (relative
    standard error about 1.04 / sqrt(2^lg_k), 0.8 % for the default), merged
    across tasks; types the sketch lacks are counted through their text.
    """
    if dtype in ("int", "bigint"):
        v = c
    else:
        # the sketch skips empty input, so every text gets a one-character prefix
        v = F.concat(F.lit("\u0001"), c.cast("string"))
    return F.hll_sketch_estimate(F.hll_sketch_agg(v, lg_k))


def profile_columns(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per column: exact non-NULL count and approximate distinct count.

    A single pass with one global aggregation (no shuffle of rows); every
    column contributes one counter and one HLL sketch.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    aggs = []
    for i, c in enumerate(df.columns):
        aggs.append(F.count(qcol(c)).alias(f"__n{i}"))
        aggs.append(approx_distinct(qcol(c), types[c], lg_k).alias(f"__d{i}"))
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("non_null"), F.col(f"__d{i}").alias("approx_distinct"))
            for i, c in enumerate(df.columns)
        ]
    )
    return one.select(F.inline(rows)).select(
        "column_name", F.col("non_null").cast("long"), F.col("approx_distinct").cast("long")
    )


def unknown_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines naming a file that ``files`` lacks."""
    return lines.join(files.select("file_id"), "file_id", "left_anti")


def placeholder_row(df: DataFrame, values: dict | None = None, run_id: str | None = None) -> DataFrame:
    """Append one 'unknown member' row.

    An explicit value wins, then ``run_id`` for a column named ``analysisID``,
    then the type default: 'NONE' for text, 0 for numbers, 1900-01-01 for
    dates, 1900-01-01 00:00:00 for timestamps, false for booleans; NULL for
    other types.
    """
    values = dict(values or {})
    exprs = []
    for f in df.schema.fields:
        t = f.dataType.simpleString()
        if f.name in values:
            v = F.lit(values[f.name])
        elif f.name == "analysisID" and run_id is not None:
            v = F.lit(run_id)
        elif t in ("string",) or t.startswith(("varchar", "char")):
            v = F.lit("NONE")
        elif t in ("tinyint", "smallint", "int", "bigint", "float", "double") or t.startswith("decimal"):
            v = F.lit(0)
        elif t == "date":
            v = F.lit("1900-01-01")
        elif t in ("timestamp", "timestamp_ntz"):
            v = F.lit("1900-01-01 00:00:00")
        elif t == "boolean":
            v = F.lit(False)
        else:
            v = F.lit(None)
        exprs.append(v.cast(f.dataType).alias(f.name))
    extra = df.sparkSession.range(1).select(*exprs)
    return df.unionByName(extra)


def unpivot_tagged(
    df: DataFrame, columns: list[str], order: list[str], validation_id: str, file_type: str
) -> DataFrame:
    """Chosen columns become tagged key/value text rows with a global row number.

    Each row gets ``group_slno``, its position from 1 in ``order`` over the
    whole table (``order`` must not be empty), then yields one row per chosen
    column: ``result_key`` the column name and ``result_value`` its text (NULL
    kept). ``validation_object`` repeats ``file_type``.
    """
    from tallyspark.operators.groups import global_row_number

    if not order:
        raise ValueError("unpivot_tagged needs at least one order column")
    slno = fresh_name("group_slno", df.columns)
    numbered = global_row_number(df.select(*[qcol(c) for c in dict.fromkeys(columns + order)]), [qcol(c) for c in order], slno)
    texts = numbered.select(F.col(slno), *[qcol(c).cast("string").alias(c) for c in columns])
    long = texts.unpivot(ids=[slno], values=[qcol(c) for c in columns], variableColumnName="result_key", valueColumnName="result_value")
    return long.select(
        F.col(slno).alias("group_slno"),
        F.lit(validation_id).alias("validation_id"),
        F.lit(file_type).alias("validation_object"),
        F.lit(file_type).alias("file_type"),
        "result_key",
        "result_value",
    )

