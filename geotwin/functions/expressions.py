"""Column expressions with the missing-value rules the scores rely on.

Spark's ``sum`` and ``least`` skip NULLs, but a panel total or a distance
must be missing as soon as one of its terms is.  Division by zero must give
NULL rather than raise (ANSI mode) or give infinity.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Monday 2025-01-06 00:00 UTC: calendar week 1 of the lead tables starts here.
CALENDAR_START = _dt.datetime(2025, 1, 6, tzinfo=_dt.timezone.utc)

_MICROS_PER_WEEK = 7 * 24 * 3600 * 1_000_000

# A standard deviation below this fraction of |mean| is rounding noise: treat it as 0.
RELATIVE_SD_FLOOR = 1e-12


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_sum(c: str | Column) -> Column:
    """Aggregate sum that is NULL when any input row is NULL (or none exist)."""
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def strict_least(a: str | Column, b: str | Column) -> Column:
    """The smaller of two values, NULL when either is NULL."""
    a, b = _col(a), _col(b)
    return F.when(a.isNotNull() & b.isNotNull(), F.least(a, b))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when den is 0 or either side is NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def calendar_week(ts: str | Column, start: _dt.datetime = CALENDAR_START) -> Column:
    """1-based week number of a timestamp counted from ``start`` in 7-day steps."""
    start_us = int(start.timestamp()) * 1_000_000
    elapsed = F.unix_micros(_col(ts)) - F.lit(start_us)
    return (F.floor(elapsed / F.lit(_MICROS_PER_WEEK)) + 1).cast("int")


def clean_text(c: str | Column) -> Column:
    """Trim white space at both ends and lower-case; NULL stays NULL."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def round_score(c: str | Column, digits: int | None = 6) -> Column:
    """Round a score for reporting; adding 0.0 turns -0.0 into 0.0.

    Spark rounds through decimal text.  Only values next to a tie, or too large
    for exact steps, need that; for others the nearest step is the same number.
    """
    c = _col(c)
    if digits is None:
        return c
    scaled = c.cast("double") * F.lit(10.0**digits)
    steps = F.rint(scaled)
    clear = (F.abs(scaled) < F.lit(2.0**40)) & (F.abs(scaled - steps) < F.lit(0.499))
    return F.when(clear, steps / F.lit(10.0**digits)).otherwise(F.round(c, digits)) + F.lit(0.0)


def syntactic_name(c: str | Column) -> Column:
    """Rewrite a header into a syntactic column name (before de-duplication).

    Every character other than an ASCII letter, digit, '.' or '_' becomes
    '.', and a name that starts with a digit or '_' (or is empty) gains the
    prefix 'X'.
    """
    dotted = F.regexp_replace(_col(c), r"[^A-Za-z0-9._]", ".")
    return F.when(dotted.rlike(r"^([0-9_]|$)"), F.concat(F.lit("X"), dotted)).otherwise(dotted)
