"""Reports over the raw log lines: typed parse, quarantine, request split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.functions.request import split_request
from accesslens.session import scratch_dir
from accesslens.sources.rawlog import damaged_lines, parsed_log_lines
from accesslens.sources.tables import read_log_lines


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """One typed row per well-formed line (``site, file_name, line_no`` + 9 fields)."""
    return parsed_log_lines(lines)


def validate_log_lines(lines: DataFrame) -> DataFrame:
    """The quarantine: every line that does not parse, unchanged."""
    return damaged_lines(lines).select("site", "file_name", "line_no", "line")


def split_request_line(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, request, method, path, protocol`` per parsed line."""
    parsed = parsed_log_lines(lines)
    method, path, protocol = split_request("request")
    return parsed.select("file_name", "line_no", "request", method.alias("method"),
                         path.alias("path"), protocol.alias("protocol"))


def write_quarantine(lines: DataFrame, path: str) -> DataFrame:
    """Write damaged lines to a Parquet quarantine table and return it."""
    validate_log_lines(lines).write.mode("errorifexists").parquet(path)
    return lines.sparkSession.read.parquet(path)


def run_parse_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return parse_log_lines(read_log_lines(spark, folder))


def run_validate_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return write_quarantine(read_log_lines(spark, folder), scratch_dir(spark, "quarantine"))


def run_split_request_line(spark: SparkSession, folder: str) -> DataFrame:
    return split_request_line(read_log_lines(spark, folder))
