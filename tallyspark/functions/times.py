"""Normalisation of time-of-day text to ``HH:mm:ss``.

Accepted forms, after trimming outer spaces:

* 12-hour clock with a trailing AM/PM (any case, optional space):
  ``H[:mm[:ss]]`` with hour 1-12; 12 AM is hour 0, 1-11 PM add 12;
* 24-hour clock ``H[:mm[:ss]]`` or ``H[.mm[.ss]]`` with hour 0-23;
* digits only: a leading zero is added to odd lengths, then ``HH``, ``HHmm``
  or ``HHmmss``.

Minutes and seconds are two digits, 0-59; missing ones are 00. NULL or blank
text gives ``00:00:00``; anything else gives NULL. All branches are built-in
expressions, so the whole conversion stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIDNIGHT = "00:00:00"

# Accepted forms; hour, minute and second ranges are part of the expressions. \z is the very end: $ also matches before a
# final line break.
_AMPM = r"^(0?[1-9]|1[0-2])(?::([0-5]\d)(?::([0-5]\d))?)? ?([AaPp][Mm])\z"
_CLOCK = r"^([01]?\d|2[0-3])(?::([0-5]\d)(?::([0-5]\d))?)?\z"
_DOTTED = r"^([01]?\d|2[0-3])(?:\.([0-5]\d)(?:\.([0-5]\d))?)?\z"
_DIGITS = r"^([01]\d|2[0-3])([0-5]\d)?([0-5]\d)?\z"


def _canonical(clock: Column) -> Column:
    """``H[:mm[:ss]]`` (already validated) as ``HH:mm:ss``: missing fields become 00."""
    padded = F.concat(clock, F.lit(":00:00"))
    fields = F.regexp_replace(padded, r"^(\d{1,2}):(\d{2}):(\d{2}).*$", "0$1:$2:$3")
    return F.substring(fields, -8, 8)


def standardize_time(text: Column) -> Column:
    """``HH:mm:ss`` text for a time-of-day value, NULL when it cannot be read.

    Each accepted form is recognised by one regular expression that also
    checks the field ranges, then rewritten by one replacement, so a value
    costs a handful of regular-expression operations.
    """
    t = F.trim(text)
    body = F.regexp_replace(t, r" ?[AaPp][Mm]$", "")
    hour12 = F.regexp_extract(t, r"^(\d{1,2})", 1).cast("int") % 12
    pm = F.upper(F.substring(t, -2, 2)) == "PM"
    ampm = F.concat(
        F.lpad((hour12 + F.when(pm, F.lit(12)).otherwise(F.lit(0))).cast("string"), 2, "0"),
        F.substring(_canonical(body), 3, 6),
    )
    odd = F.length(t) % 2 == 1
    digits = F.when(odd, F.concat(F.lit("0"), t)).otherwise(t)
    from_digits = F.regexp_replace(F.concat(digits, F.lit("0000")), r"^(\d{2})(\d{2})(\d{2}).*$", "$1:$2:$3")
    return (
        F.when(t.isNull() | (t == ""), F.lit(MIDNIGHT))
        .when(t.rlike(_AMPM), ampm)
        .when(t.rlike(_CLOCK), _canonical(t))
        .when(t.rlike(_DOTTED), _canonical(F.translate(t, ".", ":")))
        .when(t.rlike(r"^\d+\z") & digits.rlike(_DIGITS), from_digits)
    )
