"""Epoch-based time arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in seconds.
REPORT_PERIOD = 10
MINUTE = 60
HOUR = 3600
DAY = 86400

MICROS_PER_SECOND = 1_000_000

_UTC_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?Z\z"


def period_number(ts: Column | str, seconds: int) -> Column:
    """Return the number of complete periods between the epoch and ``ts``."""
    return F.floor(F.unix_seconds(ts) / seconds)


def period_start(ts: Column | str, seconds: int) -> Column:
    """Return the inclusive start of the epoch-aligned period containing ``ts``."""
    return F.timestamp_seconds(period_number(ts, seconds) * seconds)


def period_end(ts: Column | str, seconds: int) -> Column:
    """Return the exclusive end of the epoch-aligned period containing ``ts``."""
    return F.timestamp_seconds((period_number(ts, seconds) + 1) * seconds)


def utc_date(ts: Column | str) -> Column:
    """Return the calendar date of ``ts`` in UTC."""
    return F.date_from_unix_date(period_number(ts, DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND


def parse_utc_time(text: Column | str) -> Column:
    """Parse an ISO 8601 UTC timestamp like ``2025-03-10T21:00:00.000Z``; null for anything else."""
    return F.regexp_extract(text, _UTC_TIME_PATTERN, 0).try_cast("timestamp")
