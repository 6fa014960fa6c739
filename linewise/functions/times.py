"""Time parsing and UTC calendar arithmetic.

Every helper works on instants and returns UTC calendar values, whatever the
session time zone is, by computing from epoch seconds instead of relying on
the session's zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# year/month/day hour:minute, month, day and hour one or two digits.
LOGIN_TIME_PATTERN = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2}) ([0-9]{1,2}):([0-9]{2})\z"

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wall_clock_utc(text: Column | str) -> Column:
    """Read ``yyyy/M/d H:mm`` as a UTC wall-clock time.

    Zero-padded month, day and hour are accepted; anything else, including
    impossible dates such as February 30, an hour of 24 or the year 0000,
    gives null.  The shape is checked by one pattern match; Spark's strict
    date parser then checks the calendar.  An explicit ``+0000`` offset is
    appended to the text, so the instant does not depend on the session time
    zone and no zone lookup runs per row.
    """
    t = _col(text)
    shape_ok = t.rlike(LOGIN_TIME_PATTERN) & ~t.startswith("0000/")
    parsed = F.try_to_timestamp(F.concat(t, F.lit(" +0000")), F.lit("y/M/d H:mm Z"))
    return F.when(shape_ok, parsed)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    secs = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(secs / 86400).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """The first day of the instant's UTC month."""
    return F.trunc(utc_day(ts), "month")


def utc_hour_start(ts: Column | str) -> Column:
    """The instant truncated to the start of its UTC hour."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Exact microseconds from ``start`` to ``end``."""
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def whole_minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end``, rounded down."""
    d = micros_between(start, end)
    return ((d - F.pmod(d, F.lit(MICROS_PER_MINUTE))) / MICROS_PER_MINUTE).cast("bigint")
