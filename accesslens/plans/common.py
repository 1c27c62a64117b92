"""Defaults and helpers shared by the report modules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.session import scratch_dir

# Date range of the per-site analysis notebook (upper bound is midnight).
NOTEBOOK_START = "2024-10-01"
NOTEBOOK_END = "2024-10-31"

# Default date range of the dashboard: the first of the month to "today".
DASHBOARD_START = "2024-10-01"
DASHBOARD_END = "2024-10-20"

def month_to_date(today: dt.date | None = None) -> tuple[str, str]:
    """The dashboard's default range: the first of the current month to
    today (UTC). The end bound is midnight, so today itself is only in with
    its first instant."""
    today = today or dt.datetime.now(dt.timezone.utc).date()
    return today.replace(day=1).isoformat(), today.isoformat()


# Paths whose fetchers are taken for robots.
ROBOT_PATHS = ["/robots.txt", "/rss.xml"]

BYTES_PER_MEGABYTE = 1_000_000


def count_rows(name: str = "count") -> Column:
    return F.count(F.lit(1)).alias(name)


def megabytes_sum(name: str = "megabytes") -> Column:
    """Sum of per-row megabytes; 0.0 when every byte value is NULL."""
    return F.coalesce(F.sum(F.col("body_bytes_sent") / BYTES_PER_MEGABYTE),
                      F.lit(0.0)).alias(name)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back, so
    that several later steps neither compute it anew nor depend on one executor."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
