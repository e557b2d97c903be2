"""Spark SQL expressions for UTC calendar periods, independent of the session time zone."""

from __future__ import annotations

SECONDS_PER_DAY = 86_400


def utc_day(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"


def utc_week(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the Monday of its UTC week."""
    return f"trunc({utc_day(timestamp)}, 'week')"
