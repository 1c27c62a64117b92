"""Live reports over arriving log lines.

Each function turns a stream of raw lines (``site, file_name, line_no,
line``) into a streaming aggregation; damaged lines are skipped line by
line. Windows are aligned to UTC epoch boundaries. No watermark is set:
late and out-of-order lines still count in their window, and the state
kept is one entry per window, path or address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.functions.request import split_request
from accesslens.plans.common import ROBOT_PATHS
from accesslens.session import scratch_dir
from accesslens.sources.rawlog import parse_lines
from accesslens.sources.robots import RobotSet, seeded_robots
from accesslens.sources.tables import read_log_snapshot
from accesslens.streaming.sinks import read_latest, write_complete_stream
from accesslens.streaming.sources import line_feed_stream


def parsed_stream(lines: DataFrame) -> DataFrame:
    """Well-formed lines with their nine fields and the request's ``path``."""
    parsed = parse_lines(lines).filter(~F.col("damaged"))
    return parsed.withColumn("path", split_request("request")[1])


def requests_per_minute(lines: DataFrame) -> DataFrame:
    p = parsed_stream(lines).filter(F.col("time").isNotNull())
    return (p.groupBy("site", F.window("time", "1 minute").alias("w"))
            .agg(F.count(F.lit(1)).alias("requests"))
            .select("site", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "requests"))


def server_error_alerts(lines: DataFrame, threshold: int = 5) -> DataFrame:
    p = parsed_stream(lines).filter(F.col("time").isNotNull())
    return (p.groupBy("site", F.window("time", "5 minutes").alias("w"))
            .agg(F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
                 F.count(F.lit(1)).alias("requests"))
            .filter(F.col("server_errors") >= threshold)
            .select("site", F.col("w.start").alias("window_start"), "server_errors", "requests"))


def new_paths(lines: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Paths in arriving lines that the snapshot of the site never had."""
    known = snapshot.select("site", "path").where(F.col("path").isNotNull()).distinct()
    p = (parsed_stream(lines).filter(F.col("path").isNotNull() & (F.col("path") != ""))
         .join(known, ["site", "path"], "left_anti"))
    return p.groupBy("site", "path").agg(F.min("time").alias("first_seen"),
                                         F.count(F.lit(1)).alias("requests"))


def page_counts_hourly(lines: DataFrame) -> DataFrame:
    p = (parsed_stream(lines).filter(F.col("time").isNotNull() & F.col("path").isNotNull()
                                     & (F.col("path") != "")))
    return (p.groupBy("site", F.window("time", "1 hour").alias("w"), "path")
            .agg(F.count(F.lit(1)).alias("count"))
            .select("site", F.col("w.start").alias("window_start"), "path", "count"))


def top_pages(counts: DataFrame, k: int = 10) -> DataFrame:
    """Batch step: keep the ``k`` largest counts per site and hour."""
    w = Window.partitionBy("site", "window_start").orderBy(F.col("count").desc(),
                                                           F.col("path").asc())
    return counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).drop("_r")


def robot_addresses(lines: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Addresses newly fetching a robot path (none of its snapshot rows did)."""
    known = (snapshot.filter(F.col("path").isin(ROBOT_PATHS) & F.col("remote_addr").isNotNull())
             .select("site", "remote_addr").distinct())
    p = (parsed_stream(lines)
         .filter(F.col("path").isin(ROBOT_PATHS) & F.col("remote_addr").isNotNull())
         .join(known, ["site", "remote_addr"], "left_anti"))
    return p.groupBy("site", "remote_addr").agg(F.min("time").alias("first_fetch"),
                                                F.count(F.lit(1)).alias("fetches"))


def remember_robots(found: DataFrame, robots: RobotSet, feed: str = "live") -> DataFrame:
    """Batch step: put the addresses found so far into the set that the reports
    use. A batch that runs again replaces what its feed put there before."""
    robots.put(feed, found)
    return found


# --------------------------------------------------------------------------
# Runners: the log_lines table read as a stream, run until all lines are in.

_SCHEMAS = {
    "requests_per_minute": "site string, window_start timestamp, window_end timestamp, "
                           "requests bigint",
    "server_error_alerts": "site string, window_start timestamp, server_errors bigint, "
                           "requests bigint",
    "new_paths": "site string, path string, first_seen timestamp, requests bigint",
    "top_pages_hourly": "site string, window_start timestamp, path string, count bigint",
    "robot_addresses": "site string, remote_addr string, first_fetch timestamp, fetches bigint",
}


def _run(spark: SparkSession, name: str, stream: DataFrame, finish=None) -> DataFrame:
    work = scratch_dir(spark, f"stream-{name}")
    write_complete_stream(stream, f"{work}/out", f"{work}/checkpoint", finish=finish)
    return read_latest(spark, f"{work}/out", _SCHEMAS[name])


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return line_feed_stream(spark, folder, glob="log_lines.parquet")


def run_stream_requests_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, "requests_per_minute", requests_per_minute(_lines(spark, folder)))


def run_stream_server_error_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, "server_error_alerts", server_error_alerts(_lines(spark, folder)))


def run_stream_new_paths(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, "new_paths",
                new_paths(_lines(spark, folder), read_log_snapshot(spark, folder)))


def run_stream_top_pages_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, "top_pages_hourly", page_counts_hourly(_lines(spark, folder)),
                finish=top_pages)


def run_stream_robot_addresses(spark: SparkSession, folder: str) -> DataFrame:
    log = read_log_snapshot(spark, folder)
    robots = seeded_robots(spark, f"{scratch_dir(spark, 'robots')}/set", log)
    return _run(spark, "robot_addresses", robot_addresses(_lines(spark, folder), log),
                finish=lambda found: remember_robots(found, robots))
