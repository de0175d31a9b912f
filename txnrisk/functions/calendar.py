"""Calendar parts of a timestamp under the project's two calendars.

``sunday1`` is the ETL's numbering (Sunday = 1 ... Saturday = 7, weekend =
days 6 and 7, i.e. Friday and Saturday).  ``monday0`` is the producer's and
the scoring form's numbering (Monday = 0 ... Sunday = 6, weekend = Saturday
and Sunday).  Flags are 0, never NULL, when the timestamp is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDARS = ("sunday1", "monday0")
_WEEKEND_DAYS = {"sunday1": (6, 7), "monday0": (5, 6)}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _check(calendar: str) -> None:
    if calendar not in CALENDARS:
        raise ValueError(f"calendar must be one of {CALENDARS}, got {calendar!r}")


def hour_of(ts: Column | str) -> Column:
    """Hour of day, 0-23, of a timestamp (session time zone, UTC)."""
    return F.hour(_col(ts))


def month_of(ts: Column | str) -> Column:
    """Calendar month, 1-12, of a timestamp."""
    return F.month(_col(ts))


def day_of_week(ts: Column | str, calendar: str = "sunday1") -> Column:
    """Day of week: Sunday = 1 ... Saturday = 7 (``sunday1``) or Monday = 0 ... Sunday = 6 (``monday0``)."""
    _check(calendar)
    return F.dayofweek(_col(ts)) if calendar == "sunday1" else F.weekday(_col(ts))


def is_weekend(ts: Column | str, calendar: str = "sunday1") -> Column:
    """1 on Friday/Saturday under ``sunday1``, Saturday/Sunday under ``monday0``, else 0."""
    _check(calendar)
    return F.when(day_of_week(ts, calendar).isin(*_WEEKEND_DAYS[calendar]), 1).otherwise(0)


def is_night(ts: Column | str, start: int = 22, end: int = 5) -> Column:
    """1 from ``start``:00:00 until ``end``:59:59 (both boundary hours count)."""
    h = hour_of(ts)
    return F.when((h >= start) | (h <= end), 1).otherwise(0)
