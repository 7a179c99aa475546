"""Validation routines run against delivered files, recorded as run-log rows.

Each selected rule names a routine (``check_mandatory``, ``check_duplicates``,
...) and may carry ``threshold=N``: the percentage of a file's rows allowed to
violate it. A routine is measured for every loaded file of the rule's file
type; the measurements of all routines come from three aggregations over the
lines (per file and month, rolled up per file; per file and duplicate key),
each with a partial stage before its shuffle, so the cost does not grow with the number
of rules. Results have the run log's columns:

* 'Succeeded' when nothing violates,
* 'Warning' when violations stay within the threshold,
* 'Failed' otherwise,
* 'Skipped' for routines without settings, or without the master data or
  balances that they need.

Routine settings come from the control parameters (looked up case-blind):
``check_mandatory.COLUMNS`` and ``check_duplicates.KEY`` name dictionary
columns (``companyCode`` names ``company_code``), ``check_date_range``
``LOWER_BOUND``/``UPPER_BOUND`` bound posting dates, ``check_currency.ALLOWED``
lists currency codes and ``check_row_count.TOLERANCE`` bounds the difference
between declared and received lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.dates import parse_date_spec
from tallyspark.functions.joins import growing_side, small_side
from tallyspark.functions.numbers import standardize_number, to_amount
from tallyspark.functions.text import name_key, qcol
from tallyspark.operators.control import lookup_parameters
from tallyspark.operators.ledger import dedupe_lines, journal_balance_tieout, with_file_meta

# Columns of the lines that some routine reads whatever the settings are.
CHECKED_COLUMNS = {"line_id", "file_id", "extraction_id", "engagement_id", "company_code", "gl_account", "entered_by", "currency"}
STATUS_IDS = {"Succeeded": 2, "Failed": 3, "Skipped": 4, "Warning": 5}


def _columns_named(names: str | None, columns: list[str]) -> tuple[list[str], list[str]]:
    """Extract columns named by a comma list of dictionary names (case and '_' ignored), and the names without one."""
    wanted = [n.strip() for n in (names or "").split(",") if n.strip()]
    by = {name_key(c): c for c in columns}
    return [by[name_key(n)] for n in wanted if name_key(n) in by], [n for n in wanted if name_key(n) not in by]


def routine_settings(params: DataFrame) -> dict[str, str | None]:
    """The resolved routine parameters (a small control table) as ``ROUTINE.NAME`` keys."""
    rows = lookup_parameters(params).filter(F.col("routine_id").startswith("CHECK_")).collect()
    return {f"{r['routine_id']}.{r['name']}": r["parameter_value"] for r in rows}


def parse_lines(lines: DataFrame, files: DataFrame, settings: dict[str, str | None]) -> DataFrame:
    """Lines of known files, repeats included, with ``parsed_date`` and ``parsed_amount`` beside the text.

    Other columns than the routines read are left out. Write the result before
    checking it: every routine then reads it without parsing a line again.
    """
    named = (settings.get(name) for name in ("CHECK_MANDATORY.COLUMNS", "CHECK_DUPLICATES.KEY"))
    read = CHECKED_COLUMNS.union(*(_columns_named(names, lines.columns)[0] for names in named))
    return with_file_meta(lines, files, "inner").select(
        *(qcol(c) for c in lines.columns if c in read),
        parse_date_spec(F.col("posting_date"), F.col("date_spec")).alias("parsed_date"),
        to_amount(standardize_number(F.col("amount"), F.col("decimal_separator"))).alias("parsed_amount"),
    )


def file_measures(lines: DataFrame, files: DataFrame, settings: dict[str, str | None]) -> DataFrame:
    """Violations of every measured routine per file, in long form, from lines that :func:`parse_lines` returned.

    Columns: ``file_id, routine_name, rows, violations, note``. A routine
    whose settings are absent has no violations count, since nothing was checked.
    """
    cols = lines.columns
    mandatory, absent = _columns_named(settings.get("CHECK_MANDATORY.COLUMNS"), cols)
    key, no_key = _columns_named(settings.get("CHECK_DUPLICATES.KEY"), cols)
    if no_key:
        raise ValueError(f"the duplicate check's key names columns that the lines lack: {', '.join(no_key)}")
    lower = settings.get("CHECK_DATE_RANGE.LOWER_BOUND")
    upper = settings.get("CHECK_DATE_RANGE.UPPER_BOUND")
    allowed = [c.strip() for c in (settings.get("CHECK_CURRENCY.ALLOWED") or "").split(",") if c.strip()]
    tolerance = int(settings.get("CHECK_ROW_COUNT.TOLERANCE") or 0)

    def blank(c: str) -> Column:
        return qcol(c).isNull() | (F.trim(qcol(c).cast("string")) == "")

    missing = F.lit(bool(absent))  # a column that the extract lacks is missing in every row
    for c in mandatory:
        missing = missing | blank(c)
    posted = F.col("parsed_date")
    out_of_range = posted.isNull()
    if lower:
        out_of_range = out_of_range | (posted < F.lit(lower).cast("date"))
    if upper:
        out_of_range = out_of_range | (posted > F.lit(upper).cast("date"))
    bad_currency = ~F.coalesce(F.trim(F.col("currency")).isin(allowed), F.lit(False)) if allowed else F.lit(False)

    # one pass over the lines, counted per file and month, and rolled up per file
    flags = lines.select(
        "file_id",
        F.trunc(posted, "month").alias("__month"),
        missing.alias("__missing"),
        out_of_range.alias("__out_of_range"),
        F.col("parsed_amount").isNull().alias("__bad_amount"),
        bad_currency.alias("__bad_currency"),
    )
    by_month = flags.groupBy("file_id", "__month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("__missing").alias("check_mandatory"),
        F.count_if("__out_of_range").alias("check_date_range"),
        F.count_if("__bad_amount").alias("check_numeric"),
        F.count_if("__bad_currency").alias("check_currency"),
    )
    per_file = by_month.groupBy("file_id").agg(
        *[F.sum(c).alias(c) for c in ("rows", "check_mandatory", "check_date_range", "check_numeric", "check_currency")],
        F.count("__month").alias("__months"),
        F.min("__month").alias("__first"),
        F.max("__month").alias("__last"),
    )
    # distinct lines and duplicate keys from one aggregation over de-duplicated lines
    by_key = (
        lines.select("line_id", "file_id", *[qcol(k) for k in key])
        .dropDuplicates(["line_id"])
        .groupBy("file_id", *[qcol(k) for k in key])
        .agg(F.count(F.lit(1)).alias("__n"))
        .groupBy("file_id")
        .agg(
            F.sum("__n").alias("distinct_lines"),
            F.sum(F.when(F.col("__n") > 1, F.col("__n")).otherwise(F.lit(0))).alias("check_duplicates")
            if key
            else F.lit(0).alias("check_duplicates"),
        )
    )
    declared = files.select("file_id", F.col("record_count").alias("__declared"))
    m = per_file.join(by_key, "file_id", "left").join(declared, "file_id", "left")
    span = F.months_between(F.col("__last"), F.col("__first")).cast("int") + 1
    gaps = F.coalesce(span - F.col("__months"), F.lit(0))
    count_off = F.abs(F.col("__declared") - F.col("distinct_lines"))
    measures = [
        ("check_mandatory", F.col("check_mandatory"), F.lit(f"columns {','.join([*mandatory, *absent])}")),
        ("check_duplicates", F.coalesce(F.col("check_duplicates"), F.lit(0)), F.lit(f"key {','.join(key)}")),
        ("check_date_range", F.col("check_date_range"), F.lit(f"posting dates {lower} to {upper}")),
        ("check_numeric", F.col("check_numeric"), F.lit("amounts")),
        ("check_currency", F.col("check_currency"), F.lit("currency codes")),
        (
            "check_row_count",
            F.when(F.col("__declared").isNull() | (count_off <= tolerance), F.lit(0)).otherwise(count_off),
            F.when(F.col("__declared").isNull(), F.lit("no control total")).otherwise(
                F.concat(F.lit("declared "), F.col("__declared").cast("string"), F.lit(", received "), F.col("distinct_lines").cast("string"))
            ),
        ),
        ("check_period_gaps", gaps, F.lit("months without lines")),
    ]
    unset = {
        "check_mandatory": not (mandatory or absent),
        "check_duplicates": not key,
        "check_date_range": not (lower or upper),
        "check_currency": not allowed,
    }
    long = F.array(
        *[
            F.struct(
                F.lit(n).alias("routine_name"),
                (F.lit(None) if unset.get(n) else v).cast("long").alias("violations"),
                (F.lit("no settings") if unset.get(n) else note).alias("note"),
            )
            for n, v, note in measures
        ]
    )
    return m.select("file_id", F.col("rows").cast("long").alias("rows"), F.inline(long))


def reference_measures(
    lines: DataFrame, accounts: DataFrame, users: DataFrame, balances: DataFrame, latest_version: int
) -> DataFrame:
    """Violations per file of the routines that need other tables, with the input and form of :func:`file_measures`.

    A line violates ``check_account_exists`` or ``check_user_exists`` if the
    master data of its extraction lacks its account or user, and
    ``check_balance_tieout`` if the journal total of its account and period
    differs from the latest balance. Without master data for the extraction
    there is no count.
    """
    staged = dedupe_lines(lines).withColumns(
        {
            "posting_date": F.col("parsed_date"),
            "amount": F.col("parsed_amount"),
            "gl_account": F.lpad(F.trim("gl_account"), 10, "0"),  # extracts may drop an account's leading zeros
            "entered_by": F.trim("entered_by"),
        }
    )

    def listed(master: DataFrame, columns: list[str], flag: str) -> DataFrame:
        return master.select("extraction_id", *columns).distinct().withColumn(flag, F.lit(True))

    off = journal_balance_tieout(staged, balances, latest_version).where("status <> 'match'")
    period = ["engagement_id", "company_code", "gl_account", "fiscal_year", "fiscal_period"]
    account, user = ["company_code", "gl_account"], ["entered_by"]
    checked = (
        staged.withColumns({"fiscal_year": F.year("posting_date"), "fiscal_period": F.month("posting_date")})
        .join(growing_side(off.select(*period).withColumn("__off", F.lit(True))), period, "left")
        .join(listed(accounts, [], "__accounts"), "extraction_id", "left")
        .join(growing_side(listed(accounts, account, "__account")), ["extraction_id", *account], "left")
        .join(listed(users, [], "__users"), "extraction_id", "left")
        .join(growing_side(listed(users.withColumnRenamed("user_name", "entered_by"), user, "__user")), ["extraction_id", *user], "left")
    )
    per_file = checked.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.when(F.max("__accounts"), F.count_if(F.col("__account").isNull())).alias("accounts"),
        F.when(F.max("__users"), F.count_if(F.col("__user").isNull())).alias("users"),
        F.count("__off").alias("balances"),
    )
    routines = {
        "check_account_exists": ("accounts", "accounts in the master data"),
        "check_user_exists": ("users", "users in the master data"),
        "check_balance_tieout": ("balances", "journal totals against the latest balances"),
    }
    long = [
        F.struct(F.lit(name).alias("routine_name"), F.col(count).cast("long").alias("violations"), F.lit(note).alias("note"))
        for name, (count, note) in routines.items()
    ]
    return per_file.select("file_id", "rows", F.inline(F.array(*long)))


def run_rules(
    rules: DataFrame,
    lines: DataFrame,
    files: DataFrame,
    settings: dict[str, str | None],
    table_names: DataFrame,
    run_id: str,
    run_time: str,
    references: DataFrame | None = None,
) -> DataFrame:
    """Run-log rows for every selected rule on every loaded file of its file type.

    ``rules`` are the selected validation rules, ``lines`` come from
    :func:`parse_lines` with the same ``settings``, and ``table_names`` maps
    ``file_type`` to the ``table_name`` the run log records. Loaded files are
    those with at least one line. ``run_id`` makes the log ids of one run
    distinct from another's; ``run_time`` stamps start and end. Routines that
    need other tables are skipped unless ``references`` brings their measures
    (see :func:`reference_measures`).
    """
    measures = file_measures(lines, files, settings)
    if references is not None:
        measures = measures.unionByName(references)
    loaded = files.join(lines.select("file_id").distinct(), "file_id", "left_semi").select(
        "file_id", "file_name", "file_type"
    )
    pairs = small_side(rules).join(loaded, "file_type", "inner")
    j = pairs.join(measures, ["file_id", "routine_name"], "left").join(small_side(table_names), "file_type", "left")
    threshold = F.regexp_extract(F.coalesce(F.col("parameter_value"), F.lit("")), r"threshold=(\d+)", 1)
    limit = F.when(threshold != "", threshold.cast("double"))
    share = F.when(F.col("rows") > 0, F.col("violations") * 100.0 / F.col("rows"))
    status = (
        F.when(F.col("violations").isNull(), F.lit("Skipped"))
        .when(F.col("violations") == 0, F.lit("Succeeded"))
        .when(limit.isNotNull() & (share <= limit), F.lit("Warning"))
        .otherwise(F.lit("Failed"))
    )
    ids = F.create_map(*[x for k, v in STATUS_IDS.items() for x in (F.lit(k), F.lit(v))])
    comment = F.when(
        F.col("violations").isNull(), F.concat(F.lit("not checked: "), F.coalesce("note", F.lit("no data for this routine")))
    ).otherwise(
        F.concat(F.col("violations").cast("string"), F.lit(" of "), F.col("rows").cast("string"), F.lit(" rows; "), F.col("note"))
    )
    stamp = F.lit(run_time).cast("timestamp_ntz")
    log_id = F.concat(F.lit(f"{run_id}-"), F.sha2(F.concat_ws("|", F.col("file_id"), F.col("validation_id")), 256))
    return j.select(
        log_id.alias("log_id"),
        "file_id",
        "file_name",
        "file_type",
        F.coalesce(F.col("table_name"), F.lower("file_type")).alias("table_name"),
        "process_id",
        "validation_id",
        "routine_name",
        ids[status].cast("int").alias("status_id"),
        status.alias("status"),
        stamp.alias("start_time"),
        stamp.alias("end_time"),
        comment.alias("comments"),
    )
