"""Parsing and formatting of action times and day keys.

Action times are wall-clock text ``yyyy-MM-dd H:mm:ss``: the hour has one or two
digits (0-23), minute and second two digits, and the day must be real.  Anything
else is not a time.  Times become ``TIMESTAMP_NTZ`` so no zone shifts them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted action-time text: day, one space, 1-2 digit hour 0-23, two-digit minute and second.
ACTION_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) ([01]?\d|2[0-3]):([0-5]\d):([0-5]\d)\z"
# Accepted day text of the date column.
DAY_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})\z"

# Time-key formats of the scheduled reports, by granularity; hours are always two digits.
TIME_KEY_FORMATS = {
    "day": "yyyy-MM-dd",
    "daykey": "yyyyMMdd",
    "hour": "yyyy-MM-dd_HH",
    "minute": "yyyyMMddHHmm",
    "second": "yyyy-MM-dd HH:mm:ss",
}


def parse_action_time(text: Column) -> Column:
    """``TIMESTAMP_NTZ`` of an action-time text, NULL when it does not parse.

    The pattern and a day check guard the parse, so the parser never meets text
    it would reject and never runs on rows that fail the pattern.
    """
    valid = text.rlike(ACTION_TIME_PATTERN) & F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd").isNotNull()
    return F.when(valid, F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd H:mm:ss")))


def parse_day(text: Column) -> Column:
    """``DATE`` of ``yyyy-MM-dd`` text naming a real day, else NULL."""
    return F.when(text.rlike(DAY_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def time_key(ts: Column, granularity: str) -> Column:
    try:
        pattern = TIME_KEY_FORMATS[granularity]
    except KeyError:
        raise ValueError(f"granularity must be one of {sorted(TIME_KEY_FORMATS)}, got {granularity!r}") from None
    return F.date_format(ts, pattern)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``."""
    return F.timestamp_diff("SECOND", start, end)
