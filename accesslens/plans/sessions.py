"""Visit sessions: a visitor (site, address, agent) idle for more than 30
minutes starts a new session. See ``operators.sessions`` for how this stays
balanced when one visitor holds a large share of the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions.timecols import utc_day
from accesslens.operators.sessions import session_bounds, sessions
from accesslens.plans.common import count_rows
from accesslens.sources.tables import read_log_snapshot


def _requests(log: DataFrame) -> DataFrame:
    return log.select("site", "remote_addr", "http_user_agent", "time", "path")


def sessionize_visits(log: DataFrame) -> DataFrame:
    return sessions(_requests(log)).select("site", "remote_addr", "http_user_agent", "session_start",
                                 "session_end", "requests", "distinct_paths")


_SESSIONS_SQL = """
WITH r AS (SELECT site, remote_addr, http_user_agent, time, path, epoch_us(time) AS t
           FROM log_snapshot WHERE time IS NOT NULL),
l AS (SELECT *, lag(t) OVER w AS prev FROM r
      WINDOW w AS (PARTITION BY site, remote_addr, http_user_agent ORDER BY t)),
s AS (SELECT *, CASE WHEN prev IS NULL OR t - prev > 1800000000 THEN 1 ELSE 0 END AS st FROM l),
g AS (SELECT *, sum(st) OVER (PARTITION BY site, remote_addr, http_user_agent ORDER BY t
                              ROWS UNBOUNDED PRECEDING) AS sid FROM s),
sessions AS (
  SELECT site, remote_addr, http_user_agent, min(time) AS session_start, max(time) AS session_end,
         count(*) AS requests, count(DISTINCT path) AS distinct_paths,
         first(path ORDER BY t ASC, path ASC NULLS LAST) AS entry_path,
         first(path ORDER BY t DESC, path ASC NULLS LAST) AS exit_path
  FROM g GROUP BY site, remote_addr, http_user_agent, sid)
"""

SESSIONIZE_VISITS_SQL = _SESSIONS_SQL + """
SELECT site, remote_addr, http_user_agent, session_start, session_end, requests, distinct_paths
FROM sessions
"""


def session_summary_daily(log: DataFrame) -> DataFrame:
    s = session_bounds(_requests(log))
    duration = (F.unix_micros("session_end") - F.unix_micros("session_start")) / 1e6
    return (s.groupBy("site", utc_day("session_start").alias("day"))
            .agg(count_rows("sessions"), F.avg(duration).alias("avg_duration_s"),
                 F.avg("requests").alias("avg_requests"),
                 F.count_if(F.col("requests") == 1).alias("single_request")))


SESSION_SUMMARY_DAILY_SQL = _SESSIONS_SQL + """
SELECT site, CAST(session_start AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS sessions,
       avg((epoch_us(session_end) - epoch_us(session_start)) / 1e6) AS avg_duration_s,
       avg(requests) AS avg_requests, count(*) FILTER (WHERE requests = 1) AS single_request
FROM sessions GROUP BY ALL
"""


def session_entry_pages(log: DataFrame) -> DataFrame:
    return (session_bounds(_requests(log)).groupBy("site", F.col("entry_path").alias("path"))
            .agg(count_rows("sessions")))


SESSION_ENTRY_PAGES_SQL = _SESSIONS_SQL + """
SELECT site, entry_path AS path, count(*) AS sessions FROM sessions GROUP BY ALL
"""


def session_exit_pages(log: DataFrame) -> DataFrame:
    return (session_bounds(_requests(log)).groupBy("site", F.col("exit_path").alias("path"))
            .agg(count_rows("sessions"),
                 F.count_if(F.col("requests") == 1).alias("single_request")))


SESSION_EXIT_PAGES_SQL = _SESSIONS_SQL + """
SELECT site, exit_path AS path, count(*) AS sessions,
       count(*) FILTER (WHERE requests = 1) AS single_request
FROM sessions GROUP BY ALL
"""


def run_sessionize_visits(spark: SparkSession, folder: str) -> DataFrame:
    return sessionize_visits(read_log_snapshot(spark, folder))


def run_session_summary_daily(spark: SparkSession, folder: str) -> DataFrame:
    return session_summary_daily(read_log_snapshot(spark, folder))


def run_session_entry_pages(spark: SparkSession, folder: str) -> DataFrame:
    return session_entry_pages(read_log_snapshot(spark, folder))


def run_session_exit_pages(spark: SparkSession, folder: str) -> DataFrame:
    return session_exit_pages(read_log_snapshot(spark, folder))
