"""Time arithmetic on epoch numbers and time-zone-independent display.

All window and day arithmetic works on epoch seconds or milliseconds, so
results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# Offset of the marketing day: days start at midnight UTC+8.
DAY_OFFSET_SECONDS = 8 * 3600


def to_ts(epoch_seconds: Column) -> Column:
    """Epoch seconds as a timestamp."""
    return F.timestamp_seconds(epoch_seconds)


def to_ts_millis(epoch_millis: Column) -> Column:
    return F.timestamp_millis(epoch_millis)


def day_index(epoch_seconds: Column, offset_seconds: int = DAY_OFFSET_SECONDS) -> Column:
    """Day number for days starting at midnight of UTC + ``offset_seconds``."""
    return F.floor((epoch_seconds + F.lit(offset_seconds)) / F.lit(SECONDS_PER_DAY))


def day_start_seconds(day: Column, offset_seconds: int = DAY_OFFSET_SECONDS) -> Column:
    return day * F.lit(SECONDS_PER_DAY) - F.lit(offset_seconds)


def _pad(col: Column, width: int) -> Column:
    return F.lpad(col.cast("string"), width, "0")


def format_utc_millis(epoch_millis: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` in UTC, whatever the session zone."""
    ms = epoch_millis.cast("bigint")
    day = F.floor(ms / F.lit(86_400_000))
    in_day = ms - day * F.lit(86_400_000)
    date = F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd")
    return F.concat(
        date, F.lit(" "),
        _pad(F.floor(in_day / 3_600_000), 2), F.lit(":"),
        _pad(F.floor(in_day / 60_000) % 60, 2), F.lit(":"),
        _pad(F.floor(in_day / 1000) % 60, 2), F.lit("."),
        _pad(in_day % 1000, 3),
    )
