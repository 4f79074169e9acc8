"""Instants, wall clocks and durations.

All expressions here are independent of the session time zone: instants are
parsed from text that carries its own offset, or built from epoch arithmetic
when the text is a UTC wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 local time with an optional fraction and a UTC offset.
OFFSET_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?([+-][0-9]{2}:[0-9]{2}|Z)\z"
)
OFFSET_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_offset_timestamp(c: Column | str) -> Column:
    """``2022-04-17T21:30:00.000-07:00`` to the instant it names; anything else NULL."""
    c = _col(c)
    return F.when(
        c.rlike(OFFSET_TIMESTAMP_PATTERN), F.try_to_timestamp(c, F.lit(OFFSET_TIMESTAMP_FORMAT))
    )


def local_wall_clock(c: Column | str) -> Column:
    """The local wall-clock time of an offset timestamp, offset dropped (timestamp_ntz)."""
    c = _col(c)
    offset = F.when(F.endswith(c, F.lit("Z")), 1).otherwise(6)
    clock = F.substring(c, F.lit(1), F.length(c) - offset)
    return F.when(parse_offset_timestamp(c).isNotNull(), clock.try_cast("timestamp_ntz"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day, 0-23, of an instant in UTC, whatever the session zone."""
    seconds = F.unix_seconds(_col(ts))
    return (F.pmod(seconds, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole seconds; NULL when either is NULL."""
    return F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))


def at_minute_of_day(day: Column | str, minutes: Column | str) -> Column:
    """The UTC instant at ``minutes`` after midnight of a date."""
    seconds = F.unix_date(_col(day)).cast("bigint") * SECONDS_PER_DAY + _col(minutes) * 60
    return F.timestamp_seconds(seconds)


def roll_overnight(departure: Column | str, arrival: Column | str) -> Column:
    """Move an arrival one day later unless it is after the departure."""
    dep, arr = _col(departure), _col(arrival)
    return F.when(arr <= dep, arr + F.expr("INTERVAL 1 DAY")).otherwise(arr)


def undirected_pair(a: Column | str, b: Column | str) -> Column:
    """Two-item array sorted ascending with NULL last, so A-B equals B-A."""
    return F.array_sort(F.array(_col(a), _col(b)))
