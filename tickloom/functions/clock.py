"""Date and time arithmetic in the collectors' wall-clock time.

Timestamps are TIMESTAMP_NTZ. Spark's ``date_trunc``, ``date_format`` and ``unix_timestamp`` convert
these through the session time zone, which shifts any timestamp in a daylight-saving gap. This
module uses interval arithmetic instead, so results never depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone, tzinfo

from pyspark.sql import Column
from pyspark.sql.functions import col, convert_timezone, expr, floor, lit

MINUTE = 60
HOUR = 3600
DAY = 86400

COLLECTOR_ZONE = timezone(timedelta(hours=8))

# Daily cutoff time for the nightly summary.
CLOSING_TIME = timedelta(hours=23, minutes=55)

# Using 0001-01-01 as the origin keeps offsets non-negative, so casts round down.
_ORIGIN = datetime(1, 1, 1)
_UNIX_EPOCH = (datetime(1970, 1, 1) - _ORIGIN).days * DAY


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def wall_clock_now(zone: tzinfo = COLLECTOR_ZONE) -> datetime:
    """Return the current time in ``zone`` as a naive datetime, truncated to seconds."""
    return datetime.now(zone).replace(tzinfo=None, microsecond=0)


def moment(value: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal; ``lit`` would interpret the value in the system time zone."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_array(days: Iterable[date]) -> Column:
    """Build an array literal from any number of dates in a single Spark call."""
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return expr(f"cast(array({date_literals}) AS array<date>)")


def interval_seconds(seconds: int) -> Column:
    """Build an interval literal from a number of seconds."""
    return lit(timedelta(seconds=seconds))


def date_of(time: Column | str) -> Column:
    """Return the calendar date of a wall-clock timestamp."""
    return _to_column(time).cast("date")


def start_of_day(time: Column | str) -> Column:
    """Return midnight at the start of the day for a date or timestamp."""
    return date_of(time).cast("timestamp_ntz")


def closing_time(time: Column | str) -> Column:
    """Return the nightly summary cutoff for the date of ``time``."""
    return start_of_day(time) + lit(CLOSING_TIME)


def to_whole_seconds(time: Column | str) -> Column:
    """Return seconds since 0001-01-01, rounded down. Multiples of ``DAY`` fall on midnight."""
    return (_to_column(time) - moment(_ORIGIN)).cast("long")


def from_whole_seconds(seconds: Column) -> Column:
    """Convert seconds since 0001-01-01 to a timestamp; the inverse of :func:`to_whole_seconds`."""
    return moment(_ORIGIN) + seconds.cast("interval second")


def time_bucket(time: Column | str, width: int) -> Column:
    """Return the index of the ``width``-second bucket containing ``time``."""
    return floor(to_whole_seconds(time) / width)


def floor_time(time: Column | str, width: int = 1) -> Column:
    """Return the start of the ``width``-second bucket containing ``time``."""
    return from_whole_seconds(time_bucket(time, width) * width)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end`` as a double, including fractional seconds."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)").cast("double")


def epoch_seconds(time: Column | str, zone: tzinfo = COLLECTOR_ZONE) -> Column:
    """Convert a wall-clock timestamp in ``zone`` (a fixed offset or ``ZoneInfo``) to Unix time."""
    offset = zone.utcoffset(None)
    if offset is None:
        utc = convert_timezone(lit(str(zone)), lit("UTC"), time)
        return to_whole_seconds(utc) - _UNIX_EPOCH
    return to_whole_seconds(time) - (_UNIX_EPOCH + int(offset.total_seconds()))


def from_epoch_seconds(seconds: Column | str, zone: tzinfo = COLLECTOR_ZONE) -> Column:
    """Convert Unix time to wall-clock time in ``zone``; the inverse of :func:`epoch_seconds`."""
    utc = from_whole_seconds(_to_column(seconds) + _UNIX_EPOCH)
    offset = zone.utcoffset(None)
    if offset is None:
        return convert_timezone(lit("UTC"), lit(str(zone)), utc)
    return utc + lit(offset)
