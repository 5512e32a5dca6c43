"""Calendar helpers: run-date bounds, month starts and lagged quarter labels."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | _dt.date | None) -> _dt.date:
    """A run date given as a date or ISO text; ``None`` means today."""
    if value is None:
        return _dt.date.today()
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def year_start(as_of: str | _dt.date | None, years_back: int) -> _dt.date:
    """1 January of ``year(as_of) - years_back``."""
    return _dt.date(as_date(as_of).year - years_back, 1, 1)


def year_start_timestamp(as_of: str | _dt.date | None, years_back: int) -> Column:
    """The same bound as a timestamp literal.

    Comparing the raw issue timestamp with midnight of that day is equivalent to
    comparing its date part, and unlike ``year(to_date(ts))`` it reaches the
    Parquet scan as a pushed filter.
    """
    start = year_start(as_of, years_back)
    return F.lit(_dt.datetime(start.year, start.month, start.day)).cast("timestamp_ntz")


def issue_date(ts: Column) -> Column:
    """Date part of an issue or import timestamp."""
    return F.to_date(ts)


def month_start(d: Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(d), "month")


def lagged_quarter_label(d: Column) -> Column:
    """Label of the quarter two before the quarter of ``d``, like '2025 Q3'.

    January-March of year Y gives 'Y-1 Q3', April-June 'Y-1 Q4', July-September
    'Y Q1' and October-December 'Y Q2': the quarter of the date six months
    earlier.
    """
    lag = F.add_months(F.to_date(d), -6)
    return F.concat(F.year(lag).cast("string"), F.lit(" Q"), F.quarter(lag).cast("string"))
