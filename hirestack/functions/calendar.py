"""Calendar expressions on UTC instants.

Year filters are written as half-open ranges of instants, ``[Y-01-01, Y+1-01-01)`` in UTC,
so that Parquet and JDBC sources receive them as pushed-down range predicates; wrapping the
column in ``year()`` would defeat pushdown. Year and quarter extraction always follow UTC,
whatever the session time zone is.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def year_bounds(year: int) -> tuple[datetime, datetime]:
    """Start of ``year`` and of the next year, as UTC instants."""
    return (datetime(year, 1, 1, tzinfo=timezone.utc),
            datetime(year + 1, 1, 1, tzinfo=timezone.utc))


def _is_ntz(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, T.TimestampNTZType)


def in_year(df: DataFrame, year: int, column: str = "datetime") -> Column:
    """Predicate: ``column`` lies in calendar year ``year`` (UTC); null is in no year."""
    start, end = year_bounds(year)
    if _is_ntz(df, column):
        start, end = start.replace(tzinfo=None), end.replace(tzinfo=None)
    c = F.col(column)
    return (c >= F.lit(start)) & (c < F.lit(end))


def _as_utc_wall_clock(c: Column) -> Column:
    session = SparkSession.getActiveSession()
    tz = session.conf.get("spark.sql.session.timeZone") if session else "UTC"
    if tz in ("UTC", "Etc/UTC", "GMT", "Z", "+00:00"):
        return c
    return F.to_utc_timestamp(c, tz)


def utc_year(c: Column | str) -> Column:
    """Calendar year of an instant in UTC."""
    c = F.col(c) if isinstance(c, str) else c
    return F.year(_as_utc_wall_clock(c))


def utc_quarter(c: Column | str) -> Column:
    """Calendar quarter (1-4) of an instant in UTC: ``(month + 2) div 3``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.quarter(_as_utc_wall_clock(c))


def utc_date(c: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    c = F.col(c) if isinstance(c, str) else c
    return F.to_date(_as_utc_wall_clock(c))


def utc_month(c: Column | str) -> Column:
    """First day of an instant's calendar month in UTC."""
    return F.trunc(utc_date(c), "month")
