"""Streaming sources of raw log lines.

Two delivery forms are read the same way downstream:

* a *line feed*: Parquet files with ``site, file_name, line_no, line``
  (one log file's lines inside one Parquet file), e.g. the ``log_lines``
  table dropped by a collector - :func:`line_feed_stream`;
* raw log files, one text file per rotated log - :func:`raw_file_stream`.

The file source remembers in its checkpoint which files it has read, so a
restarted query reads every file once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.schema import LOG_LINES_SCHEMA


def line_feed_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files, or folders of part files, that match ``glob``."""
    reader = spark.readStream.schema(LOG_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # The last letter in brackets makes any name a pattern: a stream takes a
    # single file only as a match of one.
    pattern = glob if any(c in glob for c in "*?[{") else f"{glob[:-1]}[{glob[-1]}]"
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def raw_file_stream(spark: SparkSession, folder: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Text log files under ``folder/<site>/``; only ``\\n`` ends a line."""
    reader = (spark.readStream.format("text").option("lineSep", "\n")
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(folder).select(F.col("value").alias("line"),
                                     F.col("_metadata.file_path").alias("_path"))
    parts = F.split(F.col("_path"), "/")
    folder_name = F.element_at(parts, -2)
    return raw.select(folder_name.alias("site"),
                      F.concat_ws("/", folder_name, F.element_at(parts, -1)).alias("file_name"),
                      F.lit(None).cast("long").alias("line_no"), "line")
