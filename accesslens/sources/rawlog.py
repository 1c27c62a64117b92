"""Parse raw access-log lines (CSV text) with the fixed nine-field schema.

Lines arrive as a string column (``site, file_name, line_no, line``), either
from the ``log_lines`` table or from raw files read with
:func:`read_log_files`. Each line is parsed on its own with Spark's
``from_csv`` (JVM side, no Python per row):

* comma separated, fields optionally quoted with ``"``, a doubled quote
  inside a quoted field is one quote; commas and carriage returns inside
  quotes belong to the field;
* an empty field, quoted or not, is NULL;
* ``time`` is ISO-8601 with a UTC offset and kept as the instant;
  ``status`` is a smallint and ``body_bytes_sent`` an int.

A line is *damaged* when it does not give exactly nine fields or a non-empty
time, status or byte count does not convert; Spark reports such a line in a
corrupt-record column. A file holding any damaged line is left out whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.functions.request import split_request
from accesslens.functions.timecols import utc_day
from accesslens.schema import RAW_FIELDS, SNAPSHOT_COLUMNS

_CORRUPT = "_corrupt"
_PARSE_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in RAW_FIELDS]
    + [T.StructField(_CORRUPT, T.StringType(), True)])

# Reader options for one log line.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

LINE_KEYS = ["site", "file_name", "line_no"]


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """All input columns plus the nine typed fields and ``damaged``."""
    parsed = F.from_csv(F.col(line_col), _PARSE_SCHEMA.simpleString(), CSV_OPTIONS)
    out = lines.withColumn("_p", parsed)
    damaged = F.col(f"_p.{_CORRUPT}").isNotNull() | (F.col(line_col) == "")
    return out.select("*", *[F.col(f"_p.{n}").alias(n) for n, _ in RAW_FIELDS],
                      damaged.alias("damaged")).drop("_p")


def parsed_log_lines(lines: DataFrame) -> DataFrame:
    """One typed row per well-formed line, keyed by file and line number."""
    return (parse_lines(lines).filter(~F.col("damaged"))
            .select(*[c for c in LINE_KEYS if c in lines.columns],
                    *[n for n, _ in RAW_FIELDS]))


def damaged_lines(lines: DataFrame) -> DataFrame:
    """Every line that does not parse: ``site, file_name, line_no, line``."""
    return parse_lines(lines).filter(F.col("damaged")).select(*lines.columns)


def rejected_files(lines: DataFrame) -> DataFrame:
    """``site, file_name`` of every file holding at least one damaged line."""
    return damaged_lines(lines).select("site", "file_name").distinct()


def file_summary(lines: DataFrame) -> DataFrame:
    """One row per delivered file: ``site, file_name, damaged`` (whether any of
    its lines is), ``max_micros`` (largest line time, epoch microseconds), its
    number of ``lines`` with the sum of their hashes, ``content``, which tell
    whether a file is the same as before, and the ``days`` (UTC) of its lines."""
    by_day = (parse_lines(lines).groupBy("site", "file_name", utc_day("time").alias("day"))
              .agg(F.max("damaged").alias("damaged"), F.max(F.unix_micros("time")).alias("max_micros"),
                   F.count(F.lit(1)).alias("lines"),
                   F.sum(F.xxhash64("line_no", "line").cast("decimal(20,0)")).alias("content")))
    return by_day.groupBy("site", "file_name").agg(
        F.max("damaged").alias("damaged"), F.max("max_micros").alias("max_micros"), F.sum("lines").alias("lines"),
        F.sum("content").cast("decimal(30,0)").alias("content"), F.collect_set("day").alias("days"))


def accepted_lines(lines: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """Parsed lines of files without a damaged line (whole files left out).
    ``rejected`` has the ``file_name`` of the others, if already known."""
    rejected = rejected_files(lines) if rejected is None else rejected
    return (parse_lines(lines).join(rejected.select("file_name"), "file_name", "left_anti")
            .filter(~F.col("damaged")))


def to_snapshot_rows(parsed: DataFrame) -> DataFrame:
    """Parsed lines in the snapshot layout: ``site`` then the 11 columns."""
    method, path, protocol = split_request("request")
    return (parsed.withColumns({"method": method, "path": path, "protocol": protocol})
            .select("site", *SNAPSHOT_COLUMNS))


def read_log_files(spark: SparkSession, path: str, site: str | None = None) -> DataFrame:
    """Raw log files under ``path`` as ``site, file_name, line_no, line``.

    ``site`` defaults to the name of each file's parent folder
    (``<site>/access-<server>.log-YYYYMMDD``). Only ``\\n`` ends a line, so a
    quoted carriage return stays inside its field. Text files carry no line
    numbers, so ``line_no`` is NULL here.
    """
    raw = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
           .text(path).select(F.col("value").alias("line"),
                              F.col("_metadata.file_path").alias("_path")))
    parts = F.split(F.col("_path"), "/")
    folder = F.element_at(parts, -2)
    return raw.select(
        (F.lit(site) if site else folder).alias("site"),
        F.concat_ws("/", folder, F.element_at(parts, -1)).alias("file_name"),
        F.lit(None).cast("long").alias("line_no"), "line")
