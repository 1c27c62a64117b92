"""The per-site analysis notebook: all-time rankings and counts per site.

Every report takes the parsed log (``site`` plus the snapshot columns) and
returns one small frame per site. Rankings keep the largest counts with the
key as tie-breaker (byte order, NULL last) so results are deterministic.
Each ``*_SQL`` constant states the same report in SQL over tables named
``log_snapshot`` and ``sites``; the tests run it in DuckDB as an
independent check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.functions.agents import BROWSER_LABELS, OS_LABELS, claims_mozilla, label_match
from accesslens.functions.referers import starts_with_any
from accesslens.functions.timecols import in_date_range
from accesslens.operators.exclusion import not_in_per_site
from accesslens.operators.labels import label_counts
from accesslens.operators.topk import count_top_k, top_k_per_group
from accesslens.plans.common import (BYTES_PER_MEGABYTE, NOTEBOOK_END, NOTEBOOK_START,
                                     ROBOT_PATHS, count_rows)
from accesslens.sources.tables import read_log_snapshot, read_sites

SNAPSHOT_OUT = ["site", "remote_addr", "remote_user", "time", "status", "body_bytes_sent",
                "http_referer", "http_user_agent", "http_x_forwarded_for",
                "method", "path", "protocol"]


# --------------------------------------------------------------------------
# Preview

def log_preview(log: DataFrame, n: int = 50) -> DataFrame:
    """Any ``n`` rows of each site (all of them if fewer).

    Each site has a limit of its own, which every input partition applies while
    it reads. Nothing is sorted, and only ``n`` rows per site and partition move.
    """
    rows = log.select(*SNAPSHOT_OUT)
    sites = [r[0] for r in rows.select("site").distinct().collect()]
    parts = [rows.where(F.col("site").eqNullSafe(F.lit(site))).limit(n) for site in sites]
    return reduce(DataFrame.unionByName, parts) if parts else rows


# --------------------------------------------------------------------------
# Popular pages

def popular_pages_range(log: DataFrame, start: str = NOTEBOOK_START,
                        end: str = NOTEBOOK_END, k: int = 50) -> DataFrame:
    """The ``k`` most requested paths per site in ``[start, end 00:00Z]``."""
    return count_top_k(in_date_range(log, start, end), ["site"], "path", k)


POPULAR_PAGES_RANGE_SQL = """
SELECT site, path, count FROM (
  SELECT site, path, count(*) AS count
  FROM log_snapshot
  WHERE time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND time <= TIMESTAMPTZ '2024-10-31 00:00:00+00'
  GROUP BY site, path)
QUALIFY row_number() OVER (PARTITION BY site ORDER BY count DESC, path ASC NULLS LAST) <= 50
"""


def robot_set(log: DataFrame) -> DataFrame:
    """``(site, remote_addr)`` of every row, any time, that fetched a robot path."""
    return log.filter(F.col("path").isin(ROBOT_PATHS)).select("site", "remote_addr")


def popular_pages_no_robots(log: DataFrame, start: str = NOTEBOOK_START, end: str = NOTEBOOK_END,
                            k: int = 50, robots: DataFrame | None = None) -> DataFrame:
    """Top ``k`` paths per site in the range, by Mozilla agents, leaving out
    (with SQL ``NOT IN`` rules) every address that ever fetched a robot path.
    ``robots`` takes a stored set (``accesslens.sources.robots``), which spares
    the second scan of the log and knows what live streams found.

    Candidates are pre-aggregated to ``(site, address, path)`` counts before
    the anti join, so a crawler's millions of rows shrink to its distinct
    paths before anything is shuffled.
    """
    candidates = (in_date_range(log, start, end)
                  .filter(claims_mozilla())
                  .groupBy("site", "remote_addr", "path").agg(count_rows("n")))
    kept = not_in_per_site(candidates, robot_set(log) if robots is None else robots, "site", "remote_addr")
    counts = kept.groupBy("site", "path").agg(F.sum("n").alias("count"))
    order = [F.col("count").desc(), F.col("path").asc_nulls_last()]
    return top_k_per_group(counts, ["site"], order, k)


POPULAR_PAGES_NO_ROBOTS_SQL = """
SELECT site, path, count FROM (
  SELECT l.site, l.path, count(*) AS count
  FROM log_snapshot l
  WHERE l.time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND l.time <= TIMESTAMPTZ '2024-10-31 00:00:00+00'
    AND l.http_user_agent LIKE 'Mozilla%'
    AND l.remote_addr NOT IN (
      SELECT r.remote_addr FROM log_snapshot r
      WHERE r.site = l.site AND (r.path = '/robots.txt' OR r.path = '/rss.xml'))
  GROUP BY l.site, l.path)
QUALIFY row_number() OVER (PARTITION BY site ORDER BY count DESC, path ASC NULLS LAST) <= 50
"""


# --------------------------------------------------------------------------
# Data sent

def total_megabytes(log: DataFrame) -> DataFrame:
    """Total body bytes per site / 1e6 (NULL when every byte value is NULL).

    Bytes are summed as 64-bit integers and divided once, as the notebook does.
    """
    return log.groupBy("site").agg(
        (F.sum(F.col("body_bytes_sent").cast("long")) / BYTES_PER_MEGABYTE).alias("total_mb"))


TOTAL_MEGABYTES_SQL = """
SELECT site, CAST(sum(body_bytes_sent) AS BIGINT) / 1000000 AS total_mb
FROM log_snapshot GROUP BY site
"""


def megabytes_by_path_top(log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` paths per site with the most bytes sent, in megabytes."""
    sizes = log.groupBy("site", "path").agg(
        (F.sum(F.col("body_bytes_sent").cast("long")) / BYTES_PER_MEGABYTE).alias("data_size"))
    order = [F.col("data_size").desc_nulls_last(), F.col("path").asc_nulls_last()]
    return top_k_per_group(sizes, ["site"], order, k)


MEGABYTES_BY_PATH_TOP_SQL = """
SELECT site, path, data_size FROM (
  SELECT site, path, CAST(sum(body_bytes_sent) AS BIGINT) / 1000000 AS data_size
  FROM log_snapshot GROUP BY site, path)
QUALIFY row_number() OVER (PARTITION BY site
  ORDER BY data_size DESC NULLS LAST, path ASC NULLS LAST) <= 20
"""


# --------------------------------------------------------------------------
# Agents

def top_user_agents(log: DataFrame, k: int = 20) -> DataFrame:
    return count_top_k(log, ["site"], "http_user_agent", k)


TOP_USER_AGENTS_SQL = """
SELECT site, http_user_agent, count FROM (
  SELECT site, http_user_agent, count(*) AS count FROM log_snapshot GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY site ORDER BY count DESC, http_user_agent ASC NULLS LAST) <= 20
"""


def browser_counts(log: DataFrame) -> DataFrame:
    """Non-bot requests per site for each browser label, in one pass."""
    labels = [(name, label_match(text)) for name, text in BROWSER_LABELS]
    return label_counts(log, ["site"], labels, "browser")


BROWSER_COUNTS_SQL = """
SELECT site, b.browser, count(*) FILTER (WHERE http_user_agent LIKE '%' || b.needle || '%'
                                           AND http_user_agent NOT LIKE '%bot%') AS count
FROM log_snapshot,
     (VALUES ('Firefox', 'Firefox'), ('Chrome', 'Chrome'), ('Safari', 'Safari'), ('Edge', 'Edge'))
       AS b(browser, needle)
GROUP BY site, b.browser
"""


def os_counts(log: DataFrame) -> DataFrame:
    """Non-bot requests per site for each operating-system label, in one pass."""
    labels = [(name, label_match(text)) for name, text in OS_LABELS]
    return label_counts(log, ["site"], labels, "os")


OS_COUNTS_SQL = """
SELECT site, o.os, count(*) FILTER (WHERE http_user_agent LIKE '%' || o.needle || '%'
                                      AND http_user_agent NOT LIKE '%bot%') AS count
FROM log_snapshot,
     (VALUES ('Linux', 'Linux'), ('Windows', 'Windows'), ('macOS', 'Mac'),
             ('Android', 'Android'), ('iOS', 'iOS')) AS o(os, needle)
GROUP BY site, o.os
"""


def non_mozilla_agents(log: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` agents per site that do not start with 'Mozilla' (NULL out)."""
    return count_top_k(log.filter(~claims_mozilla()), ["site"], "http_user_agent", k)


NON_MOZILLA_AGENTS_SQL = """
SELECT site, http_user_agent, count FROM (
  SELECT site, http_user_agent, count(*) AS count FROM log_snapshot
  WHERE http_user_agent NOT LIKE 'Mozilla%' GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY site ORDER BY count DESC, http_user_agent ASC NULLS LAST) <= 20
"""


# --------------------------------------------------------------------------
# Referers

def top_referers(log: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` referers per site, '-' and NULL left out."""
    return count_top_k(log.filter(F.col("http_referer") != "-"), ["site"], "http_referer", k)


TOP_REFERERS_SQL = """
SELECT site, http_referer, count FROM (
  SELECT site, http_referer, count(*) AS count FROM log_snapshot
  WHERE http_referer != '-' GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY site ORDER BY count DESC, http_referer ASC NULLS LAST) <= 20
"""


def external_referers_top(log: DataFrame, sites: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` referers per site that start with none of its own prefixes.

    Referers are counted first and the prefix test runs once per distinct
    referer after joining the (small) site table.
    """
    counts = (log.filter(F.col("http_referer") != "-")
              .groupBy("site", "http_referer").agg(count_rows("count")))
    external = (counts.join(sites.select("site", "own_prefixes"), "site")
                .filter(~starts_with_any(F.col("http_referer"), F.col("own_prefixes")))
                .drop("own_prefixes"))
    order = [F.col("count").desc(), F.col("http_referer").asc_nulls_last()]
    return top_k_per_group(external, ["site"], order, k)


EXTERNAL_REFERERS_TOP_SQL = """
SELECT site, http_referer, count FROM (
  SELECT l.site, l.http_referer, count(*) AS count
  FROM log_snapshot l JOIN sites s ON l.site = s.site
  WHERE l.http_referer != '-'
    AND NOT EXISTS (SELECT 1 FROM unnest(s.own_prefixes) AS t(p) WHERE starts_with(l.http_referer, t.p))
  GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY site ORDER BY count DESC, http_referer ASC NULLS LAST) <= 20
"""


# --------------------------------------------------------------------------
# Protocols, methods, broken pages

def protocol_counts(log: DataFrame, k: int = 5) -> DataFrame:
    return count_top_k(log, ["site"], "protocol", k)


PROTOCOL_COUNTS_SQL = """
SELECT site, protocol, count FROM (
  SELECT site, protocol, count(*) AS count FROM log_snapshot GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY site ORDER BY count DESC, protocol ASC NULLS LAST) <= 5
"""


def method_counts(log: DataFrame, k: int = 10) -> DataFrame:
    return count_top_k(log, ["site"], "method", k)


METHOD_COUNTS_SQL = """
SELECT site, method, count FROM (
  SELECT site, method, count(*) AS count FROM log_snapshot GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY site ORDER BY count DESC, method ASC NULLS LAST) <= 10
"""


def broken_pages_top(log: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` paths per site answered with 404."""
    return count_top_k(log.filter(F.col("status") == 404), ["site"], "path", k)


BROKEN_PAGES_TOP_SQL = """
SELECT site, path, count FROM (
  SELECT site, path, count(*) AS count FROM log_snapshot WHERE status = 404 GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY site ORDER BY count DESC, path ASC NULLS LAST) <= 20
"""


# --------------------------------------------------------------------------
# The notebook as one long table

REPORT_SCHEMA = ["site", "section", "rank", "label", "value"]


def _section(df: DataFrame, section: str, label: str, value: str, order) -> DataFrame:
    w = Window.partitionBy("site").orderBy(*order)
    return df.select(
        "site", F.lit(section).alias("section"),
        F.row_number().over(w).cast("int").alias("rank"),
        F.col(label).cast("string").alias("label"),
        F.col(value).cast("double").alias("value"))


def site_notebook_report(log: DataFrame, sites: DataFrame, start: str = NOTEBOOK_START,
                         end: str = NOTEBOOK_END, preview_rows: int = 50) -> DataFrame:
    """Every section of the per-site notebook as rows of one long table:
    ``site, section, rank, label, value``. The preview section labels each row
    with ``time path`` and has no value; the total has an empty label."""
    by_count = [F.col("value").desc(), F.col("label").asc_nulls_last()]
    preview = log_preview(log, preview_rows).select(
        "site", F.concat_ws(" ", F.col("time").cast("string"), F.col("path")).alias("label"),
        F.lit(None).cast("double").alias("value"))
    parts = [
        _section(preview, "preview", "label", "value", [F.col("label").asc_nulls_last()]),
        _section(popular_pages_range(log, start, end).withColumnsRenamed(
            {"path": "label", "count": "value"}), "popular_pages", "label", "value", by_count),
        _section(popular_pages_no_robots(log, start, end).withColumnsRenamed(
            {"path": "label", "count": "value"}), "popular_pages_no_robots", "label", "value",
            by_count),
        _section(total_megabytes(log).withColumn("label", F.lit("")).withColumnRenamed(
            "total_mb", "value"), "total_megabytes", "label", "value", [F.lit(0)]),
        _section(megabytes_by_path_top(log).withColumnsRenamed(
            {"path": "label", "data_size": "value"}), "megabytes_by_path", "label", "value",
            [F.col("value").desc_nulls_last(), F.col("label").asc_nulls_last()]),
        _section(top_user_agents(log).withColumnsRenamed(
            {"http_user_agent": "label", "count": "value"}), "user_agents", "label", "value",
            by_count),
        _section(browser_counts(log).withColumnsRenamed(
            {"browser": "label", "count": "value"}), "browsers", "label", "value", by_count),
        _section(os_counts(log).withColumnsRenamed(
            {"os": "label", "count": "value"}), "operating_systems", "label", "value", by_count),
        _section(non_mozilla_agents(log).withColumnsRenamed(
            {"http_user_agent": "label", "count": "value"}), "non_mozilla_agents", "label",
            "value", by_count),
        _section(top_referers(log).withColumnsRenamed(
            {"http_referer": "label", "count": "value"}), "referers", "label", "value", by_count),
        _section(external_referers_top(log, sites).withColumnsRenamed(
            {"http_referer": "label", "count": "value"}), "external_referers", "label", "value",
            by_count),
        _section(protocol_counts(log).withColumnsRenamed(
            {"protocol": "label", "count": "value"}), "protocols", "label", "value", by_count),
        _section(method_counts(log).withColumnsRenamed(
            {"method": "label", "count": "value"}), "methods", "label", "value", by_count),
        _section(broken_pages_top(log).withColumnsRenamed(
            {"path": "label", "count": "value"}), "broken_pages", "label", "value", by_count),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------
# Runners: read the tables from a folder and run one report.

def run_log_preview(spark: SparkSession, folder: str) -> DataFrame:
    return log_preview(read_log_snapshot(spark, folder))


def run_popular_pages_range(spark: SparkSession, folder: str) -> DataFrame:
    return popular_pages_range(read_log_snapshot(spark, folder))


def run_popular_pages_no_robots(spark: SparkSession, folder: str) -> DataFrame:
    return popular_pages_no_robots(read_log_snapshot(spark, folder))


def run_total_megabytes(spark: SparkSession, folder: str) -> DataFrame:
    return total_megabytes(read_log_snapshot(spark, folder))


def run_megabytes_by_path_top(spark: SparkSession, folder: str) -> DataFrame:
    return megabytes_by_path_top(read_log_snapshot(spark, folder))


def run_top_user_agents(spark: SparkSession, folder: str) -> DataFrame:
    return top_user_agents(read_log_snapshot(spark, folder))


def run_browser_counts(spark: SparkSession, folder: str) -> DataFrame:
    return browser_counts(read_log_snapshot(spark, folder))


def run_os_counts(spark: SparkSession, folder: str) -> DataFrame:
    return os_counts(read_log_snapshot(spark, folder))


def run_non_mozilla_agents(spark: SparkSession, folder: str) -> DataFrame:
    return non_mozilla_agents(read_log_snapshot(spark, folder))


def run_top_referers(spark: SparkSession, folder: str) -> DataFrame:
    return top_referers(read_log_snapshot(spark, folder))


def run_external_referers_top(spark: SparkSession, folder: str) -> DataFrame:
    return external_referers_top(read_log_snapshot(spark, folder), read_sites(spark, folder))


def run_protocol_counts(spark: SparkSession, folder: str) -> DataFrame:
    return protocol_counts(read_log_snapshot(spark, folder))


def run_method_counts(spark: SparkSession, folder: str) -> DataFrame:
    return method_counts(read_log_snapshot(spark, folder))


def run_broken_pages_top(spark: SparkSession, folder: str) -> DataFrame:
    return broken_pages_top(read_log_snapshot(spark, folder))


def run_site_notebook_report(spark: SparkSession, folder: str) -> DataFrame:
    return site_notebook_report(read_log_snapshot(spark, folder), read_sites(spark, folder))
