"""Strict parsing of text fields with column expressions only.

Nothing here raises on bad input: invalid values become null so that the
caller can route the row to a rejects output.  ``try_cast`` is used
throughout because ANSI mode makes a plain cast of bad text fail the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or more ASCII digits and nothing else.  ``\A`` and ``\z`` anchor at the
# very ends: Java's ``$`` would also match before a trailing line break.
DIGITS = r"\A[0-9]+\z"
# dd/MM/yyyy:HH:mm:ss, two-digit fields and a four-digit year.
ACCESS_TIME = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def strict_long(text: Column) -> Column:
    """The value of an unsigned decimal that fits a signed 64-bit long, else null."""
    return F.when(text.rlike(DIGITS), text.try_cast("bigint"))


def _field(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).try_cast("int")


def access_time_seconds(text: Column) -> Column:
    """Epoch seconds of ``dd/MM/yyyy:HH:mm:ss`` read as UTC, or null.

    The date must exist in the calendar (no roll-over of day 32 or 30
    February) and the time of day must lie within 00:00:00 to 23:59:59.
    Once the shape matches, every field sits at a fixed position, so the
    fields are plain substrings and the checks are integer arithmetic.
    """
    shaped = text.rlike(ACCESS_TIME)
    day, month, year = _field(text, 1, 2), _field(text, 4, 2), _field(text, 7, 4)
    hh, mm, ss = _field(text, 12, 2), _field(text, 15, 2), _field(text, 18, 2)
    month_ok = (month >= 1) & (month <= 12)
    first_of_month = F.make_date(year, F.when(month_ok, month).otherwise(F.lit(1)), F.lit(1))
    date_ok = month_ok & (day >= 1) & (day <= F.dayofmonth(F.last_day(first_of_month)))
    clock_ok = (hh <= 23) & (mm <= 59) & (ss <= 59)
    days = F.unix_date(first_of_month).cast("bigint") + day - F.lit(1)
    seconds = days * F.lit(86400) + hh * F.lit(3600) + mm * F.lit(60) + ss
    return F.when(shaped, F.when(date_ok & clock_ok, seconds))
