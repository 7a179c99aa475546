"""Plain-Python statements of the date, time and amount rules, row by row.

They restate the rules independently of the Spark expressions so that the
jobs can be checked on whole tables.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
CANDIDATES = ["YYYY-MM-DD", "DD.MM.YYYY", "yyyyMMdd", "MM/DD/YYYY", "DD-MMM-YYYY"]


def _pattern_regex(pattern: str):
    if pattern in ("yyyyMMdd", "YYYYMMDD"):
        return re.compile(r"([0-9]{4})([0-9]{2})([0-9]{2})"), ["Y", "M", "D"]
    p = pattern.replace("yyyy", "YYYY").replace("dd", "DD")
    out, order, i = "", [], 0
    while i < len(p):
        if p.startswith("YYYY", i):
            out, i = out + "([0-9]{4})", i + 4
            order.append("Y")
        elif p.startswith("MMM", i):
            out, i = out + "([A-Za-z]{3})", i + 3
            order.append("N")
        elif p.startswith("MM", i):
            out, i = out + "([0-9]{1,2})", i + 2
            order.append("M")
        elif p.startswith("DD", i):
            out, i = out + "([0-9]{1,2})", i + 2
            order.append("D")
        else:
            out, i = out + re.escape(p[i]), i + 1
    return re.compile(out), order


def parse_date(text, pattern):
    if text is None:
        return None
    t = text.strip(" ")
    if t == "":
        return None
    rx, order = _pattern_regex(pattern or "YYYY-MM-DD")
    m = rx.fullmatch(t)
    if not m:
        return None
    vals = dict(zip(order, m.groups()))
    if "N" in vals:
        if vals["N"] not in MONTHS:
            return None
        month = MONTHS.index(vals["N"]) + 1
    else:
        month = int(vals["M"])
    try:
        return dt.date(int(vals["Y"]), month, int(vals["D"]))
    except (ValueError, KeyError):
        return None


def parse_candidates(text):
    for p in CANDIDATES:
        d = parse_date(text, p)
        if d is not None:
            return d
    return None


def render_date(d, pattern):
    if d is None:
        return None
    p = pattern or "YYYY-MM-DD"
    if p in ("yyyyMMdd", "YYYYMMDD"):
        return f"{d.year:04d}{d.month:02d}{d.day:02d}"
    out = p.replace("YYYY", f"{d.year:04d}").replace("MMM", MONTHS[d.month - 1])
    return out.replace("MM", f"{d.month:02d}").replace("DD", f"{d.day:02d}")


def standardize_time(text):
    if text is None or text.strip(" ") == "":
        return "00:00:00"
    t = text.strip(" ")

    def fmt(h, m, s, hmax):
        if h > hmax or m > 59 or s > 59:
            return None
        return f"{h:02d}:{m:02d}:{s:02d}"

    m = re.fullmatch(r"([0-9]{1,2})(?::([0-9]{2})(?::([0-9]{2}))?)? ?([AaPp][Mm])", t)
    if m:
        h = int(m.group(1))
        if not 1 <= h <= 12:
            return None
        h = (0 if h == 12 else h) + (12 if m.group(4).upper() == "PM" else 0)
        return fmt(h, int(m.group(2) or 0), int(m.group(3) or 0), 23)
    for sep in (":", r"\."):
        m = re.fullmatch(rf"([0-9]{{1,2}})(?:{sep}([0-9]{{2}})(?:{sep}([0-9]{{2}}))?)?", t)
        if m:
            return fmt(int(m.group(1)), int(m.group(2) or 0), int(m.group(3) or 0), 23)
    if re.fullmatch(r"[0-9]+", t):
        p = "0" + t if len(t) % 2 else t
        if len(p) > 6:
            return None
        return fmt(int(p[0:2]), int(p[2:4] or 0), int(p[4:6] or 0), 23)
    return None


def standardize_number(text, decimal_mark):
    if text is None:
        return None
    thousands = "," if decimal_mark == "." else "."
    out = text.replace(thousands, "").replace(decimal_mark, ".").strip(" ")
    return out or None


def to_amount(std):
    if std is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", std):
        return None
    return Decimal(std).quantize(Decimal("0.01"))
