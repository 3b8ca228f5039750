"""Timestamps: parsing analyzer dates and times, site time and calendar keys.

All timestamps are ``timestamp_ntz`` wall-clock values; none of these
expressions depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# DATE as yyyy-mm-dd, or M/d/yyyy (month first).
DATE_SHAPE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4})$"
US_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
# TIME as H:MM:SS with an optional fraction of 1 to 6 digits.
CLOCK = r"^[0-9]{1,2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def parse_timestamp(date: Column, time: Column) -> Column:
    """UTC timestamp from the DATE and TIME texts; null when either is null,
    has another shape, or names an instant that does not exist (the cast
    rejects month 13, day 32, hour 24, second 60 and the like).

    Three regular-expression steps and one cast, so the parse stays cheap
    even where the optimizer evaluates it twice (filter and projection).
    """
    iso_date = F.regexp_replace(date, US_DATE, "$3-$1-$2")
    text = F.concat(iso_date, F.lit(" "), time)
    shaped = date.rlike(DATE_SHAPE) & time.rlike(CLOCK)
    return F.when(shaped, text.try_cast("timestamp_ntz"))


def shift_hours(ts: Column, hours: Column) -> Column:
    """``ts`` plus a signed, possibly fractional, number of hours (exact to
    the microsecond; no daylight saving)."""
    seconds = (hours * F.lit(3600)).cast("decimal(18,6)")
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def floor_minutes(ts: Column, minutes: int) -> Column:
    """Start of the ``minutes``-long bucket holding ``ts``. For lengths that
    divide a day the buckets are aligned to midnight."""
    return F.window(ts, f"{minutes} minutes").start


def day_of(ts: Column) -> Column:
    return F.to_date(ts)


def month_key(ts: Column) -> Column:
    """Calendar month of a timestamp as yyyy-MM."""
    return F.date_format(F.to_date(ts), "yyyy-MM")


def month_start(ts: Column) -> Column:
    """00:00 on the first day of the month holding ``ts``."""
    return F.trunc(F.to_date(ts), "month").cast("timestamp_ntz")
