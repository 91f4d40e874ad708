"""Row filters: soft deletes, business days, trailing windows, validity.

Day tests are written as half-open ranges on the raw timestamp
(``ts >= day AND ts < day + 1``) rather than ``to_date(ts) = day`` so the
Parquet scan receives them as pushed filters and skips row groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _ts(d: dt.date) -> Column:
    return F.lit(dt.datetime(d.year, d.month, d.day))


def active(col: str = "Active") -> Column:
    """True for rows that are not soft-deleted; NULL flags count as deleted."""
    return F.coalesce(F.col(col), F.lit(False))


def on_day(col: str, day: dt.date) -> Column:
    """Timestamp ``col`` falls on calendar day ``day``."""
    return (F.col(col) >= _ts(day)) & (F.col(col) < _ts(day + dt.timedelta(days=1)))


def between_days(col: str, first: dt.date, last: dt.date) -> Column:
    """Timestamp ``col`` falls on a day from ``first`` to ``last``, both included."""
    return (F.col(col) >= _ts(first)) & (F.col(col) < _ts(last + dt.timedelta(days=1)))


def between_midnights(col: str, begin: dt.date, end: dt.date) -> Column:
    """``begin 00:00 <= col <= end 00:00``: a timestamp compared with two
    dates.  Later times on ``end`` are left to the next day's window."""
    return (F.col(col) >= _ts(begin)) & (F.col(col) <= _ts(end))


def trailing_days(col: str, as_of: dt.date, days: int) -> Column:
    """``col`` is on or after ``as_of - days``; no upper bound."""
    return F.col(col) >= _ts(as_of - dt.timedelta(days=days))


def trailing_months(col: str, as_of: dt.date, months: int) -> Column:
    """``col`` is on or after ``as_of`` minus ``months`` calendar months."""
    return F.col(col) >= F.add_months(F.lit(as_of), -months).cast("timestamp_ntz")


def unexpired(col: str, as_of: dt.date) -> Column:
    """End date not before ``as_of``; a NULL end date does not qualify."""
    return F.col(col) >= _ts(as_of)


def open_ended(col: str) -> Column:
    """Validity interval without an end."""
    return F.col(col).isNull()
