"""Schemas of the raw log, the parsed snapshot and the site table."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine logged fields of one access-log line, in file order.
RAW_FIELDS = [
    ("remote_addr", T.StringType()),
    ("remote_user", T.StringType()),
    ("time", T.TimestampType()),
    ("request", T.StringType()),
    ("status", T.ShortType()),
    ("body_bytes_sent", T.IntegerType()),
    ("http_referer", T.StringType()),
    ("http_user_agent", T.StringType()),
    ("http_x_forwarded_for", T.StringType()),
]

# Snapshot columns: the raw fields without ``request``, then its three parts.
SNAPSHOT_COLUMNS = [
    "remote_addr", "remote_user", "time", "status", "body_bytes_sent",
    "http_referer", "http_user_agent", "http_x_forwarded_for",
    "method", "path", "protocol",
]
# The snapshot as stored for several sites: ``site`` first.
SITE_SNAPSHOT_COLUMNS = ["site"] + SNAPSHOT_COLUMNS
# What later log formats also note. A snapshot has these columns once such rows
# were added; its older rows have NULL there.
LATER_FIELDS = {"response_ms": T.IntegerType()}

# Raw log lines as delivered: one row per line with its file position.
LOG_LINES_SCHEMA = T.StructType([
    T.StructField("site", T.StringType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])
