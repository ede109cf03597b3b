"""Event-time parsing and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zoneless event-time text: date, time and an optional 1-6 digit fraction.
EVENT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def parse_event_time(text: Column) -> Column:
    """``reg_ts`` text read as UTC and truncated to milliseconds; null when invalid.

    Impossible dates, ISO ``T``/``Z`` forms, day-first text, seven-digit
    fractions and surrounding spaces all give null instead of failing.
    """
    return F.date_trunc("millisecond", F.try_to_timestamp(text, F.lit(EVENT_TIME_PATTERN)))


def parse_event_time_exact(text: Column) -> Column:
    """As :func:`parse_event_time` but keeping all microseconds."""
    return F.try_to_timestamp(text, F.lit(EVENT_TIME_PATTERN))


def format_event_time(ts: Column) -> Column:
    """Timestamp printed with six fraction digits, or none when they are all zero."""
    full = F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.regexp_replace(full, r"\.000000$", "")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
