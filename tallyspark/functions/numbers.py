"""Number text clean-up with declared decimal and thousands marks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain amount: optional '-', digits, and optionally '.' with one or two digits.
PLAIN_AMOUNT = r"^-?\d+(\.\d{1,2})?\z"


def _as_col(x: Column | str) -> Column:
    return F.lit(x) if isinstance(x, str) else x


def other_mark(decimal_mark: Column | str) -> Column:
    """The thousands mark implied by a decimal mark: the other of '.' and ','."""
    d = _as_col(decimal_mark)
    return F.when(d == ".", F.lit(",")).otherwise(F.lit("."))


def standardize_number(text: Column, decimal_mark: Column | str = ".", thousands_mark: Column | str | None = None) -> Column:
    """Plain decimal-point text, not validated.

    Removes every thousands mark, then turns every decimal mark into '.', then
    trims outer spaces; '' becomes NULL. 'n/a' stays 'n/a'.
    """
    d = _as_col(decimal_mark)
    th = other_mark(d) if thousands_mark is None else _as_col(thousands_mark)
    no_thousands = F.replace(text, th, F.lit(""))
    pointed = F.replace(no_thousands, d, F.lit("."))
    out = F.trim(pointed)
    return F.when(out != "", out)


def to_amount(std_text: Column, precision: int = 32, scale: int = 2) -> Column:
    """Cast standardised text to a decimal when it is a plain amount, else NULL."""
    return F.when(std_text.rlike(PLAIN_AMOUNT), std_text.try_cast(f"decimal({precision},{scale})"))
