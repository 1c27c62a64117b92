"""Time columns computed in UTC whatever the session time zone is.

``to_date`` and ``hour`` follow ``spark.sql.session.timeZone``; reports here
are defined on UTC calendar days, so they derive days and hours from the
epoch microseconds of the instant instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str = "time") -> Column:
    """UTC calendar date of an instant (NULL for NULL)."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str = "time") -> Column:
    """Hour of the UTC day, 0-23."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / (3600 * MICROS_PER_SECOND)),
                  24).cast("int")


def floor_to_seconds(ts: Column | str, seconds: int) -> Column:
    """Start of the ``seconds``-long UTC-aligned window holding ``ts``."""
    step = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / step) * step)


def utc_midnight(day: str | dt.date) -> dt.datetime:
    """The instant 00:00:00Z of a date given as ``YYYY-MM-DD`` or a date."""
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def to_date(day: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(day) if isinstance(day, str) else day


def in_date_range(df, start: str | dt.date, end: str | dt.date, ts: str = "time"):
    """Rows with ``start 00:00Z <= time <= end 00:00Z`` (a closed range whose
    upper bound is the first instant of the end day; NULL time is out).

    If the frame carries ``day`` or ``month`` columns (the stored snapshot
    layouts partition by one of them) the same bound is added on them so the
    scan prunes partitions; the ``time`` test stays and keeps the result exact.
    """
    cond = (F.col(ts) >= F.lit(utc_midnight(start))) & (F.col(ts) <= F.lit(utc_midnight(end)))
    if "day" in df.columns:
        cond = cond & F.col("day").between(F.lit(to_date(start)), F.lit(to_date(end)))
    if "month" in df.columns:
        first = to_date(start).replace(day=1)
        cond = cond & F.col("month").between(F.lit(first), F.lit(to_date(end).replace(day=1)))
    return df.filter(cond)
