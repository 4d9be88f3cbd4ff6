"""SQL expressions for TIMESTAMP_NTZ values, all independent of the session time zone."""

import math

from rainloom.functions.sql import double

HOUR_SECONDS = 3600
ONE_HOUR = "INTERVAL 1 HOUR"

_FIRST_DAY = "TIMESTAMP_NTZ'0001-01-01'"
_LAST_DAY = "TIMESTAMP_NTZ'9999-12-31'"

# Accepted formats for dates (yyyy-MM-dd) and times (HH:mm or HH:mm:ss).
DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
TIME_PATTERN = r"^([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?\z"

# Period of each calendar field, used for cyclical encoding.
CYCLE_LENGTHS = {"hour": 24, "month": 12, "dayofyear": 365.25}


def parse_timestamp(date: str, time: str) -> str:
    """Parse date and time strings into a timestamp, or null if either is malformed or invalid."""
    is_well_formed = (
        f"{date} RLIKE r'{DATE_PATTERN}' AND {time} RLIKE r'{TIME_PATTERN}'"
    )
    return f"IF({is_well_formed}, try_cast(concat({date}, ' ', {time}) AS TIMESTAMP_NTZ), NULL)"


def second_number(timestamp: str) -> str:
    """Return the whole seconds since 0001-01-01, so the result is never negative."""
    return f"CAST({timestamp} - {_FIRST_DAY} AS BIGINT)"


def hour_number(timestamp: str) -> str:
    return f"({second_number(timestamp)} div {HOUR_SECONDS})"


def hours_between(start: str, end: str) -> str:
    """Return the number of whole hours from `start` to `end`."""
    return f"(CAST({end} - {start} AS BIGINT) div {HOUR_SECONDS})"


def plus_hours(timestamp: str, hours: str | int) -> str:
    return f"({timestamp} + {ONE_HOUR} * ({hours}))"


def reversed_time(timestamp: str) -> str:
    """Reflect a timestamp within the supported date range, reversing sort order while preserving intervals."""
    return f"({_LAST_DAY} - ({timestamp} - {_FIRST_DAY}))"


def month_number(timestamp: str) -> str:
    """Return the year and month as a yyyyMM integer, such as 202412."""
    return f"(year({timestamp}) * 100 + month({timestamp}))"


def cycle_angle(timestamp: str, field: str) -> str:
    """Encode a calendar field as an angle in radians, so the end of its cycle wraps around to the start."""
    return f"({double(2 * math.pi)} * {field}({timestamp}) / {double(CYCLE_LENGTHS[field])})"
