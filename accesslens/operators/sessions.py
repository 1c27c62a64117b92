"""Cut each visitor's requests into sessions separated by idle gaps, without
putting any one visitor's whole history into one task.

The textbook form, ``lag(time) OVER (PARTITION BY visitor ORDER BY time)``,
sends every row of a visitor to one task; a crawler holding a tenth of the
log would then be sorted by one core. Here rows are first summed up per
visitor and period. A period is never longer than the gap, so no session can
start inside one after another has been there: only the periods' first and
last times, one small row each, are put in order. The result is exact for any
period; a shorter one only means more of these rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VISITOR = ["site", "remote_addr", "http_user_agent"]
DEFAULT_GAP_SECONDS = 1800
DEFAULT_BUCKET_SECONDS = 900
DAY_MICROS = 86_400_000_000


def _period(gap_seconds: int, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros("time") / (min(gap_seconds, bucket_seconds) * 1_000_000))


def _opened(periods: DataFrame, visitor: list[str], gap_seconds: int) -> DataFrame:
    """``periods`` with their ``session_start``, given the first and last time
    (``_lo``, ``_hi``) of each."""
    by_visitor = Window.partitionBy(*visitor).orderBy("_period")
    before = F.lag("_hi").over(by_visitor)
    opens = before.isNull() | (F.col("_lo") - before > gap_seconds * 1_000_000)
    return periods.withColumn("_opened", F.when(opens, F.col("_lo"))).withColumn(
        "session_start", F.timestamp_micros(F.max("_opened").over(by_visitor))).drop("_opened")


def _with_starts(rows: DataFrame, periods: DataFrame, visitor: list[str], gap_seconds: int) -> DataFrame:
    """``rows`` with the ``session_start`` of their visitor's period."""
    starts = _opened(periods, visitor, gap_seconds).select(*visitor, "_period", "session_start")
    same = [rows[c].eqNullSafe(starts[c]) for c in [*visitor, "_period"]]
    return rows.join(starts, same).select(rows["*"], starts["session_start"]).drop("_period")


def assign_sessions(rows: DataFrame, visitor: Sequence[str] = VISITOR,
                    gap_seconds: int = DEFAULT_GAP_SECONDS,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Rows with a non-NULL ``time`` plus ``session_start`` (timestamp).

    Visitor columns are compared with NULL equal to NULL. A new session
    starts when the gap to the visitor's previous row is more than
    ``gap_seconds`` (exactly ``gap_seconds`` stays in the session).
    """
    v = list(visitor)
    timed = rows.filter(F.col("time").isNotNull()).withColumn("_period", _period(gap_seconds, bucket_seconds))
    t = F.unix_micros("time")
    periods = timed.groupBy(*v, "_period").agg(F.min(t).alias("_lo"), F.max(t).alias("_hi"))
    return _with_starts(timed, periods, v, gap_seconds)


def session_bounds(rows: DataFrame, visitor: Sequence[str] = VISITOR,
                   gap_seconds: int = DEFAULT_GAP_SECONDS,
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """What :func:`sessions` returns, without ``distinct_paths``.

    Only that column needs the paths of several periods side by side. Without
    it the rows are shuffled once by visitor and period, and then one row of
    each period by visitor.
    """
    v = list(visitor)
    t = F.unix_micros("time")
    nulls_last = F.col("path").isNull()
    paths = (rows.filter(F.col("time").isNotNull())
             .select(*v, "path", t.alias("_t"), _period(gap_seconds, bucket_seconds).alias("_period"))
             .repartition(*v, "_period").groupBy(*v, "_period", "path")
             .agg(F.count(F.lit(1)).alias("_n"), F.min("_t").alias("_lo"), F.max("_t").alias("_hi")))
    periods = paths.groupBy(*v, "_period").agg(
        F.sum("_n").alias("_n"), F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"),
        F.min(F.struct(F.col("_lo"), nulls_last, F.col("path"))).alias("_entry"),
        F.min(F.struct(-F.col("_hi"), nulls_last, F.col("path"))).alias("_exit"))
    return _opened(periods, v, gap_seconds).groupBy(*v, "session_start").agg(
        F.timestamp_micros(F.max("_hi")).alias("session_end"), F.sum("_n").alias("requests"),
        F.min("_entry")["path"].alias("entry_path"), F.min("_exit")["path"].alias("exit_path"))


def sessions(rows: DataFrame, visitor: Sequence[str] = VISITOR,
             gap_seconds: int = DEFAULT_GAP_SECONDS,
             bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One row per session: visitor columns, ``session_start``,
    ``session_end``, ``requests``, ``distinct_paths`` (non-NULL), and the
    ``entry_path`` / ``exit_path`` (earliest / latest row; on equal times the
    smallest path in byte order, NULL last).

    Rows are shuffled once, by visitor and day, and summed up and cut into
    sessions there. Only sessions that come within the gap of a day's first or
    last moment can go on in another day: their paths, each once a day, are
    shuffled again to put the parts together.
    """
    v = list(visitor)
    gap, t = gap_seconds * 1_000_000, F.unix_micros("time")
    paths = (rows.select(*v, "path", t.alias("_t"), (t - F.pmod(t, F.lit(DAY_MICROS))).alias("_day"),
                         _period(gap_seconds, bucket_seconds).alias("_period"))
             .filter(F.col("_day").isNotNull()).repartition(*v, "_day").groupBy(*v, "_day", "_period", "path")
             .agg(F.count(F.lit(1)).alias("_n"), F.min("_t").alias("_lo"), F.max("_t").alias("_hi")))

    in_day = Window.partitionBy(*v, "_day").orderBy("_lo")
    whole_day = in_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.max("_hi").over(in_day.rowsBetween(Window.unboundedPreceding, -1))
    opened = F.when(before.isNull() | (F.col("_lo") - before > gap), F.col("_lo"))
    parts = paths.drop("_period").withColumn("_opened", opened).withColumns({
        "_period": F.max("_opened").over(in_day),  # from here on the part of a session that lies in this day
        "_last_period": F.max("_opened").over(whole_day), "_last": F.max("_hi").over(whole_day)})
    goes_on = (F.col("_period") - F.col("_day") <= gap) | (
        (F.col("_period") == F.col("_last_period")) & (F.col("_day") + DAY_MICROS - F.col("_last") <= gap))

    within = _per_path(parts.where(~goes_on), [*v, "_day", "_period"])
    within = _per_session(within, [*v, "_day", "_period"]).withColumn("session_start", F.timestamp_micros("_period"))
    open_paths = _per_path(parts.where(goes_on), [*v, "_day", "_period"]).repartition(*v, "_period")
    periods = open_paths.groupBy(*v, "_period").agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
    across = _per_path(_with_starts(open_paths, periods, v, gap_seconds), [*v, "session_start"])
    columns = [*v, "session_start", "session_end", "requests", "distinct_paths", "entry_path", "exit_path"]
    return within.select(*columns).unionByName(_per_session(across, [*v, "session_start"]).select(*columns))


def _per_path(rows: DataFrame, session: list[str]) -> DataFrame:
    """Requests (``_n``), first and last time (``_lo``, ``_hi``) of each path of a session."""
    return rows.groupBy(*session, "path").agg(
        F.sum("_n").alias("_n"), F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))


def _per_session(paths: DataFrame, session: list[str]) -> DataFrame:
    """One row per session from what :func:`_per_path` returns."""
    nulls_last = F.col("path").isNull()
    return paths.groupBy(*session).agg(
        F.timestamp_micros(F.max("_hi")).alias("session_end"),
        F.sum("_n").alias("requests"),
        F.count("path").alias("distinct_paths"),
        F.min(F.struct(F.col("_lo"), nulls_last, F.col("path")))["path"].alias("entry_path"),
        F.min(F.struct(-F.col("_hi"), nulls_last, F.col("path")))["path"].alias("exit_path"))
