"""Read the three tables the library works on from a folder of Parquet files.

``folder`` may be any Hadoop path (``s3a://``, ``abfss://``, ``hdfs://`` or a
local directory). Each table is ``<folder>/<name>.parquet``, a file or a
directory of part files. Nothing is read eagerly: column pruning and filter
push-down happen when a report uses the frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_log_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The parsed access log of all sites (``site`` plus 11 snapshot columns)."""
    return read_table(spark, folder, "log_snapshot")


def read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CSV log lines: site, file_name, line_no, line."""
    return read_table(spark, folder, "log_lines")


def read_sites(spark: SparkSession, folder: str) -> DataFrame:
    """The site dimension: site, host, own_prefixes, title (a handful of rows)."""
    return read_table(spark, folder, "sites")
