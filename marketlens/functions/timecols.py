"""Time arithmetic on naive (``timestamp_ntz``) columns.

Differences are taken in microseconds with ``timestamp_diff``, which for naive
timestamps ignores the session time zone, so daylight-saving changes never shift a
duration.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_US_PER_HOUR = 3_600_000_000
_US_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit_ntz(value: str | dt.date | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal; a date means its midnight."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast(T.TimestampNTZType())


def lit_date(value: str | dt.date) -> Column:
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast(T.DateType())


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def days_between(start: str | Column, end: str | Column) -> Column:
    """Fractional days from ``start`` to ``end``; NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(_US_PER_DAY)


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Fractional hours from ``start`` to ``end``; NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(_US_PER_HOUR)


def month_start(ts: str | Column) -> Column:
    """First day (a date) of the calendar month of ``ts``."""
    return F.trunc(F.to_date(_col(ts)), "month")


def hour_start(ts: str | Column) -> Column:
    """``ts`` truncated to its clock hour, still ``timestamp_ntz``."""
    return F.date_trunc("hour", _col(ts))
