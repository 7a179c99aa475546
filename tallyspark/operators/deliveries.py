"""Checks and loads of whole deliveries: readiness, master data, and extracts under client headers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.dates import parse_date_spec
from tallyspark.functions.joins import growing_side
from tallyspark.functions.numbers import standardize_number, to_amount
from tallyspark.functions.times import standardize_time
from tallyspark.operators.ledger import with_file_meta

EXTRACTION = ["engagement_id", "extraction_id"]

# Dictionary columns of a journal line, in table order, with their types.
JOURNAL_COLUMNS = {
    "companyCode": "string",
    "documentNumber": "string",
    "lineItem": "int",
    "glAccount": "string",
    "postingDate": "date",
    "entryTime": "string",
    "amount": "decimal(32,2)",
    "debitCreditIndicator": "string",
    "currency": "string",
    "enteredBy": "string",
    "lineText": "string",
}


def extraction_readiness(manifest: DataFrame, files: DataFrame, lines: DataFrame, runs: DataFrame, file_type: str = "JOURNAL") -> DataFrame:
    """Whether each extraction of the manifest is complete and passed its checks.

    ``extracted`` needs one manifest row with status 'Succeeded'.
    ``journal_files`` counts the extraction's files of ``file_type``,
    ``empty_files`` those without lines, and ``failed_checks`` the pairs of file
    and rule whose latest run failed, over files of every type. ``status``
    names the first obstacle, or is 'ready'.
    """
    wanted = manifest.groupBy(*EXTRACTION).agg(F.max(F.col("status") == "Succeeded").alias("extracted"))
    filled = lines.select("file_id").distinct().withColumn("__filled", F.lit(True))
    latest = runs.groupBy("file_id", "validation_id").agg(F.max_by("status", F.struct("start_time", "log_id")).alias("status"))
    failed = latest.where("status = 'Failed'").groupBy("file_id").agg(F.count(F.lit(1)).alias("__failed"))
    is_journal = F.col("file_type") == file_type
    per_extraction = (
        files.select("file_id", "file_type", *EXTRACTION)
        .join(filled, "file_id", "left")
        .join(failed, "file_id", "left")
        .groupBy(*EXTRACTION)
        .agg(
            F.count_if(is_journal).alias("journal_files"),
            F.count_if(is_journal & F.col("__filled").isNull()).alias("empty_files"),
            F.sum("__failed").alias("failed_checks"),
        )
    )
    counts = ["journal_files", "empty_files", "failed_checks"]
    joined = wanted.join(per_extraction, EXTRACTION, "left").select(
        *EXTRACTION, "extracted", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts]
    )
    status = (
        F.when(~F.col("extracted"), "not_extracted")
        .when(F.col("journal_files") == 0, "no_journal")
        .when(F.col("empty_files") > 0, "incomplete")
        .when(F.col("failed_checks") > 0, "failed_checks")
        .otherwise("ready")
    )
    return joined.withColumn("status", status)


def master_data_exceptions(staged: DataFrame, accounts: DataFrame, users: DataFrame) -> DataFrame:
    """Journal lines whose account or user the extraction's own master data does not support.

    One row per line and ``issue``: 'unknown_account', 'blocked_account',
    'unknown_user' or 'inactive_user' (the posting date lies in none of the
    user's spans). An extraction without account or user master rows is not
    checked for them. Copies of a line count once; they are removed among the
    exceptions, which are few, and not among all lines.
    """
    known_accounts = accounts.groupBy("extraction_id", "company_code", "gl_account").agg(
        F.max(F.coalesce("is_blocked", F.lit(False))).alias("__blocked")
    )
    known_users = users.groupBy("extraction_id", F.col("user_name").alias("entered_by")).agg(
        F.collect_set(F.struct("valid_from", "valid_to")).alias("__spans")
    )
    checked = staged
    for master, flag in ((accounts, "__has_accounts"), (users, "__has_users")):
        checked = checked.join(master.select("extraction_id").distinct().withColumn(flag, F.lit(True)), "extraction_id", "left")
    checked = checked.join(growing_side(known_accounts), ["extraction_id", "company_code", "gl_account"], "left").join(
        growing_side(known_users), ["extraction_id", "entered_by"], "left"
    )
    day = F.col("posting_date")

    def holds(span: Column) -> Column:
        return F.coalesce(span["valid_from"] <= day, F.lit(True)) & F.coalesce(span["valid_to"] >= day, F.lit(True))

    account_issue = F.when(F.col("__blocked").isNull(), "unknown_account").when(F.col("__blocked"), "blocked_account")
    user_issue = F.when(F.col("__spans").isNull(), "unknown_user").when(
        day.isNotNull() & ~F.exists("__spans", holds), "inactive_user"
    )
    issues = F.array_compact(F.array(F.when(F.col("__has_accounts"), account_issue), F.when(F.col("__has_users"), user_issue)))
    return checked.select(
        "line_id", F.explode(issues).alias("issue"), *EXTRACTION, "company_code", "gl_account", "entered_by", "posting_date", "amount"
    ).dropDuplicates(["line_id", "issue"])


def plain_header(header: Column) -> Column:
    """A client header without the brackets that some mappings put around it."""
    return F.regexp_replace(header, r"^\[(.*)\]$", "$1")


def _mapped_headers(mapping: DataFrame) -> DataFrame:
    """Distinct ``(file_id, header, target_column)`` of the journal's dictionary columns; names match exactly."""
    return mapping.where(F.col("target_column").isin(list(JOURNAL_COLUMNS))).select(
        "file_id", plain_header(F.col("source_column")).alias("header"), "target_column"
    ).distinct()


def ambiguous_headers(mapping: DataFrame) -> DataFrame:
    """Files that cannot be loaded: ``file_id``, the ``header`` at fault and the ``columns`` it is mapped to."""
    found = _mapped_headers(mapping).groupBy("file_id", "header").agg(F.sort_array(F.collect_set("target_column")).alias("columns"))
    return found.where(F.size("columns") > 1)


def map_client_lines(rows: DataFrame, files: DataFrame, mapping: DataFrame) -> DataFrame:
    """Typed journal lines, under dictionary names, from rows under their clients' own headers.

    ``rows`` has ``line_id``, ``file_id`` and ``fields``, a map from header to
    text. A column is filled from the headers that the file's mapping gives it,
    and NULL if there are none. Dates, times and amounts follow the file's
    declared conventions. Files with an ambiguous header give no rows. Copies
    of a line count once; they are removed from the typed lines, which are far
    smaller than rows that carry their headers. The mapping is gathered per file
    before it meets the rows, so the rows are shuffled once, whatever the number
    of columns.
    """
    headers = _mapped_headers(mapping).groupBy("file_id").agg(
        *[F.collect_set(F.when(F.col("target_column") == c, F.col("header"))).alias(f"__{c}") for c in JOURNAL_COLUMNS]
    )
    rejected = ambiguous_headers(mapping).select("file_id").distinct()
    known = with_file_meta(rows, files.join(rejected, "file_id", "left_anti"))
    joined = known.join(headers, "file_id", "left")

    def value(column: str) -> Column:
        return F.get(F.array_compact(F.transform(f"__{column}", lambda h: F.try_element_at("fields", h))), F.lit(0))

    def delivered(column: str) -> Column:
        return F.exists(f"__{column}", lambda h: F.map_contains_key("fields", h))

    typed = {
        "postingDate": parse_date_spec(value("postingDate"), F.col("date_spec")),
        "entryTime": F.when(delivered("entryTime"), standardize_time(value("entryTime"))),
        "amount": to_amount(standardize_number(value("amount"), F.col("decimal_separator"))),
    }
    return joined.select(
        "line_id", "file_id", *[typed.get(c, value(c).try_cast(t)).alias(c) for c, t in JOURNAL_COLUMNS.items()]
    ).dropDuplicates(["line_id"])
