"""Date parsing and rendering with the declared patterns of delivered files.

Delivered files declare date patterns in a notation of their own: ``YYYY`` a
four-digit year, ``MM`` a month and ``DD`` a day of one or two digits, ``MMM``
an English month abbreviation ('Jan'), while ``yyyyMMdd`` and ``YYYYMMDD`` mean
exactly eight digits. A NULL pattern means ``YYYY-MM-DD``.

The pattern may be a literal or a column (one pattern per file, joined onto
its lines). The translation to a regular expression is itself a Spark
expression, so per-row patterns need no driver round trip and literal patterns
are constant-folded by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_PATTERN = "YYYY-MM-DD"

# English month abbreviations, January to December.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Candidate patterns tried, in this order, when a column's pattern is unknown.
CANDIDATE_PATTERNS = ["YYYY-MM-DD", "DD.MM.YYYY", "yyyyMMdd", "MM/DD/YYYY", "DD-MMM-YYYY"]

EIGHT_DIGIT_PATTERNS = ("yyyyMMdd", "YYYYMMDD")


def _as_col(pattern: Column | str | None) -> Column:
    if pattern is None:
        return F.lit(None).cast("string")
    return F.lit(pattern) if isinstance(pattern, str) else pattern


def _lit_replace(c: Column, search: str, repl: str) -> Column:
    return F.replace(c, F.lit(search), F.lit(repl))


def pattern_regex(pattern: Column | str | None) -> Column:
    """The anchored regular expression a declared pattern stands for."""
    p = F.coalesce(_as_col(pattern), F.lit(DEFAULT_PATTERN))
    norm = _lit_replace(_lit_replace(p, "yyyy", "YYYY"), "dd", "DD")
    escaped = F.regexp_replace(norm, r"([^A-Za-z0-9])", r"\\$1")
    body = escaped
    names = "(" + "|".join(MONTH_ABBREVIATIONS) + ")"
    for token, rx in (("YYYY", r"(\d{4})"), ("MMM", names), ("MM", r"(\d{1,2})"), ("DD", r"(\d{1,2})")):
        body = _lit_replace(body, token, rx)
    generic = F.concat(F.lit("^"), body, F.lit(r"\z"))
    return F.when(p.isin(*EIGHT_DIGIT_PATTERNS), F.lit(r"^(\d{4})(\d{2})(\d{2})\z")).otherwise(generic)


def _group_order(pattern: Column | str | None) -> tuple[Column, Column, Column, Column]:
    """Capture-group numbers of year, month and day, and whether the month is a name."""
    p = F.coalesce(_as_col(pattern), F.lit(DEFAULT_PATTERN))
    norm = _lit_replace(_lit_replace(p, "yyyy", "YYYY"), "dd", "DD")
    py, pm, pd = F.instr(norm, "YYYY"), F.instr(norm, "MM"), F.instr(norm, "DD")

    def rank(x: Column, a: Column, b: Column) -> Column:
        return F.lit(1) + (a < x).cast("int") + (b < x).cast("int")

    ok = (py > 0) & (pm > 0) & (pd > 0)
    named = F.instr(norm, "MMM") > 0
    return (
        F.when(ok, rank(py, pm, pd)),
        F.when(ok, rank(pm, py, pd)),
        F.when(ok, rank(pd, py, pm)),
        named,
    )


def pattern_spec(pattern: Column | str | None) -> Column:
    """Everything needed to parse with a declared pattern, as one struct.

    Fields: ``rx`` (anchored regular expression), ``iso`` (replacement that
    rewrites a match as year-month-day, e.g. ``$3-$2-$1``) and ``named`` (month
    given as a name). Computing it once per file, on the small file table,
    keeps the per-line expression short.
    """
    yi, mi, di, named = _group_order(pattern)
    iso = F.concat(F.lit("$"), yi.cast("string"), F.lit("-$"), mi.cast("string"), F.lit("-$"), di.cast("string"))
    return F.struct(pattern_regex(pattern).alias("rx"), iso.alias("iso"), named.alias("named"))


def parse_date_spec(text: Column, spec: Column) -> Column:
    """Parse text with a pattern struct from :func:`pattern_spec` (see :func:`parse_date`).

    One regular-expression match decides, one replacement reorders the fields
    as year-month-day, and a strict date parse rejects impossible dates.
    """
    t = F.trim(text)
    iso = F.call_function("regexp_replace", t, spec["rx"], spec["iso"])
    matched = F.call_function("regexp_like", t, spec["rx"])
    by_name = F.try_to_date(iso, "y-MMM-d")
    by_number = F.try_to_date(iso, "y-M-d")
    return F.when(matched, F.when(spec["named"], by_name).otherwise(by_number)).cast("date")


def parse_date(text: Column, pattern: Column | str | None = DEFAULT_PATTERN) -> Column:
    """Parse text with a declared pattern into a date.

    The text, trimmed of outer spaces, must match the whole pattern and be a
    real calendar date; otherwise, and for blank or NULL text, the result is
    NULL. Never raises, whatever the ANSI setting.
    """
    return parse_date_spec(text, pattern_spec(pattern))


def parse_date_candidates(text: Column, patterns: list[str] = CANDIDATE_PATTERNS) -> Column:
    """The first successful parse among ``patterns``, tried in order."""
    return F.coalesce(*[parse_date(text, p) for p in patterns])


def spark_date_format(pattern: Column | str | None) -> Column:
    """Spark datetime pattern for rendering a declared pattern.

    ``YYYY`` becomes a four-digit year, ``MM`` and ``DD`` two digits, ``MMM`` the
    English abbreviation; NULL renders as ``YYYY-MM-DD``.
    """
    p = F.coalesce(_as_col(pattern), F.lit(DEFAULT_PATTERN))
    return _lit_replace(_lit_replace(p, "YYYY", "yyyy"), "DD", "dd")


def format_date(date: Column, pattern: Column | str | None) -> Column:
    """Render a date in a declared pattern (NULL date gives NULL)."""
    return F.call_function("date_format", date, spark_date_format(pattern))
