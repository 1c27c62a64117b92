"""The interactive dashboard: reports over one date range per site.

All reports start from :func:`filtered_log_range`, the rows with
``start 00:00Z <= time <= end 00:00Z``. On the stored snapshot layouts the
range also prunes ``month`` or ``day`` partitions. Referer reports count per distinct
referer first and run the own-host test once per distinct referer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions.referers import matches_own_host
from accesslens.functions.timecols import in_date_range, to_date, utc_day, utc_midnight
from accesslens.operators.topk import top_k_per_group
from accesslens.plans.common import DASHBOARD_END, DASHBOARD_START, count_rows, megabytes_sum, month_to_date
from accesslens.plans.notebook import SNAPSHOT_OUT
from accesslens.sources.tables import read_log_snapshot, read_sites

_RANGE = ("time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' "
          "AND time <= TIMESTAMPTZ '2024-10-20 00:00:00+00'")


def filtered_log_range(log: DataFrame, start: str = DASHBOARD_START,
                       end: str = DASHBOARD_END) -> DataFrame:
    """Every row of each site in the closed range, duplicates kept."""
    return in_date_range(log, start, end).select(*SNAPSHOT_OUT)


FILTERED_LOG_RANGE_SQL = f"""
SELECT site, remote_addr, remote_user, time, status, body_bytes_sent, http_referer,
       http_user_agent, http_x_forwarded_for, method, path, protocol
FROM log_snapshot WHERE {_RANGE}
"""


def pages_per_day(log: DataFrame, start: str = DASHBOARD_START,
                  end: str = DASHBOARD_END) -> DataFrame:
    """Requests per site and UTC day in the range, ordered by site and day."""
    return (in_date_range(log, start, end)
            .groupBy("site", utc_day("time").alias("day")).agg(count_rows())
            .orderBy("site", "day"))


PAGES_PER_DAY_SQL = f"""
SELECT site, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS count
FROM log_snapshot WHERE {_RANGE} GROUP BY ALL ORDER BY site, day
"""


def popular_pages_all(log: DataFrame, start: str = DASHBOARD_START,
                      end: str = DASHBOARD_END) -> DataFrame:
    """Requests per site and path in the range, most requested first."""
    return (in_date_range(log, start, end).groupBy("site", "path").agg(count_rows())
            .orderBy(F.col("count").desc(), F.col("path").asc_nulls_last()))


POPULAR_PAGES_ALL_SQL = f"""
SELECT site, path, count(*) AS count FROM log_snapshot WHERE {_RANGE}
GROUP BY ALL ORDER BY count DESC, path
"""


def megabytes_by_path_all(log: DataFrame, start: str = DASHBOARD_START,
                          end: str = DASHBOARD_END) -> DataFrame:
    """Megabytes per site and path in the range (0.0 when all bytes are NULL)."""
    return (in_date_range(log, start, end).groupBy("site", "path").agg(megabytes_sum())
            .orderBy(F.col("megabytes").desc()))


MEGABYTES_BY_PATH_ALL_SQL = f"""
SELECT site, path, coalesce(sum(body_bytes_sent / 1000000), 0.0) AS megabytes
FROM log_snapshot WHERE {_RANGE} GROUP BY ALL
"""


def total_megabytes_range(log: DataFrame, sites: DataFrame, start: str = DASHBOARD_START,
                          end: str = DASHBOARD_END) -> DataFrame:
    """Megabytes per site of the site table in the range; 0.0 without rows."""
    per_site = in_date_range(log, start, end).groupBy("site").agg(megabytes_sum("mb"))
    return (sites.select("site").join(per_site, "site", "left")
            .select("site", F.coalesce("mb", F.lit(0.0)).alias("megabytes")))


TOTAL_MEGABYTES_RANGE_SQL = f"""
SELECT s.site, coalesce(sum(l.body_bytes_sent / 1000000), 0.0) AS megabytes
FROM sites s LEFT JOIN (SELECT * FROM log_snapshot WHERE {_RANGE}) l ON l.site = s.site
GROUP BY s.site
"""


def beside_month_before(log: DataFrame, today: str | dt.date | None = None) -> DataFrame:
    """Log rows of the month up to ``today`` (``now`` is true) and of the same
    days of the month before."""
    start, end = month_to_date(None if today is None else to_date(today))
    last = to_date(start) - dt.timedelta(days=1)
    before = last.replace(day=1), last.replace(day=min(last.day, to_date(end).day))
    rows = in_date_range(log, before[0], end).withColumn("now", F.col("time") >= F.lit(utc_midnight(start)))
    return rows.where(F.col("now") | (F.col("time") <= F.lit(utc_midnight(before[1]))))


def month_to_date_report(log: DataFrame, sites: DataFrame, today: str | dt.date | None = None) -> DataFrame:
    """The month up to ``today`` (by default the current date) beside the same
    days of the month before, for every site of the site table."""
    rows = beside_month_before(log, today)
    # One row per address first, so that distinct addresses need no second pass.
    clients = rows.groupBy("site", "now", "remote_addr").agg(
        count_rows("requests"), megabytes_sum(), F.count_if(F.col("status") == 404).alias("not_found"))
    measures = {"requests": F.sum("requests"), "megabytes": F.sum("megabytes"),
                "addresses": F.count("remote_addr"), "not_found": F.sum("not_found")}
    months = clients.groupBy("site", "now").agg(*(m.alias(name) for name, m in measures.items()))
    both = months.groupBy("site").agg(*(
        F.max(F.when(F.col("now") == now, F.col(name))).alias(prefix + name)
        for name in measures for prefix, now in (("", True), ("prev_", False))))
    return sites.select("site").join(both, "site", "left").na.fill(0)


MONTH_TO_DATE_REPORT_SQL = """
WITH r AS (
  SELECT site, remote_addr, status, body_bytes_sent / 1000000 AS mb,
         time BETWEEN '2024-10-01T00:00:00Z' AND '2024-10-20T00:00:00Z' AS now,
         time BETWEEN '2024-09-01T00:00:00Z' AND '2024-09-20T00:00:00Z' AS prev
  FROM log_snapshot),
m AS (
  SELECT site, count(*) FILTER (now) AS requests, count(*) FILTER (prev) AS prev_requests,
         sum(mb) FILTER (now) AS megabytes, sum(mb) FILTER (prev) AS prev_megabytes,
         count(DISTINCT remote_addr) FILTER (now) AS addresses,
         count(DISTINCT remote_addr) FILTER (prev) AS prev_addresses,
         count(*) FILTER (now AND status = 404) AS not_found,
         count(*) FILTER (prev AND status = 404) AS prev_not_found
  FROM r GROUP BY site)
SELECT s.site, coalesce(requests, 0) AS requests, coalesce(prev_requests, 0) AS prev_requests,
       coalesce(megabytes, 0.0) AS megabytes, coalesce(prev_megabytes, 0.0) AS prev_megabytes,
       coalesce(addresses, 0) AS addresses, coalesce(prev_addresses, 0) AS prev_addresses,
       coalesce(not_found, 0) AS not_found, coalesce(prev_not_found, 0) AS prev_not_found
FROM sites s LEFT JOIN m ON m.site = s.site
"""


def run_month_to_date_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report as of the dashboard's last day."""
    return month_to_date_report(read_log_snapshot(spark, folder), read_sites(spark, folder), DASHBOARD_END)


CHANGE_DIMENSIONS = ["path", "http_referer", "http_user_agent", "remote_addr", "status"]


def traffic_change_drivers(log: DataFrame, today: str | dt.date | None = None, k: int = 10) -> DataFrame:
    """Which pages, referers, agents, clients and statuses gained or lost most
    requests in the month up to ``today`` against the same days of the month
    before: ``site, dimension, value, requests, prev_requests, change``, the
    ``k`` largest changes of each dimension, ties by value."""
    values = F.array(*(F.struct(F.lit(c).alias("dimension"), F.col(c).cast("string").alias("value"))
                       for c in CHANGE_DIMENSIONS))
    counts = (beside_month_before(log, today).select("site", "now", F.inline(values))
              .groupBy("site", "dimension", "value")
              .agg(F.count_if("now").alias("requests"), F.count_if(~F.col("now")).alias("prev_requests"))
              .withColumn("change", F.col("requests") - F.col("prev_requests")).where("change != 0"))
    order = [F.abs("change").desc(), F.col("value").asc_nulls_last()]
    return top_k_per_group(counts, ["site", "dimension"], order, k)


TRAFFIC_CHANGE_DRIVERS_SQL = " UNION ALL ".join(f"""
SELECT site, '{c}' AS dimension, CAST({c} AS VARCHAR) AS value,
       count(*) FILTER (time >= '2024-10-01T00:00:00Z') AS requests,
       count(*) FILTER (time < '2024-10-01T00:00:00Z') AS prev_requests, requests - prev_requests AS change
FROM log_snapshot
WHERE time BETWEEN '2024-10-01T00:00:00Z' AND '2024-10-20T00:00:00Z'
   OR time BETWEEN '2024-09-01T00:00:00Z' AND '2024-09-20T00:00:00Z'
GROUP BY site, {c} HAVING change != 0
QUALIFY row_number() OVER (PARTITION BY site ORDER BY abs(change) DESC, value NULLS LAST) <= 10
""" for c in CHANGE_DIMENSIONS)


def run_traffic_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """The changes as of the dashboard's last day."""
    return traffic_change_drivers(read_log_snapshot(spark, folder), DASHBOARD_END)


def user_agents_range(log: DataFrame, start: str = DASHBOARD_START,
                      end: str = DASHBOARD_END) -> DataFrame:
    return (in_date_range(log, start, end).groupBy("site", "http_user_agent")
            .agg(count_rows()).orderBy(F.col("count").desc()))


USER_AGENTS_RANGE_SQL = f"""
SELECT site, http_user_agent, count(*) AS count FROM log_snapshot WHERE {_RANGE} GROUP BY ALL
"""


def _referer_counts(log: DataFrame, sites: DataFrame, start: str, end: str) -> DataFrame:
    counts = (in_date_range(log, start, end).filter(F.col("http_referer").isNotNull())
              .groupBy("site", "http_referer").agg(count_rows()))
    return (counts.join(sites.select("site", "host"), "site")
            .withColumn("_own", matches_own_host(F.col("http_referer"), F.col("host"))))


def external_referrals(log: DataFrame, sites: DataFrame, start: str = DASHBOARD_START,
                       end: str = DASHBOARD_END) -> DataFrame:
    """Referer counts in the range that do not match the site's loose own-host
    pattern ``^https?://<host>`` ('-' counts as external, NULL nowhere)."""
    return (_referer_counts(log, sites, start, end).filter(~F.col("_own"))
            .select("site", "http_referer", "count").orderBy(F.col("count").desc()))


EXTERNAL_REFERRALS_SQL = f"""
SELECT l.site, l.http_referer, count(*) AS count
FROM log_snapshot l JOIN sites s ON l.site = s.site
WHERE {_RANGE} AND l.http_referer IS NOT NULL
  AND NOT regexp_matches(l.http_referer, '^https?://' || s.host)
GROUP BY ALL
"""


def internal_referrals(log: DataFrame, sites: DataFrame, start: str = DASHBOARD_START,
                       end: str = DASHBOARD_END) -> DataFrame:
    """Referer counts in the range that match the site's own-host pattern."""
    return (_referer_counts(log, sites, start, end).filter(F.col("_own"))
            .select("site", "http_referer", "count").orderBy(F.col("count").desc()))


INTERNAL_REFERRALS_SQL = f"""
SELECT l.site, l.http_referer, count(*) AS count
FROM log_snapshot l JOIN sites s ON l.site = s.site
WHERE {_RANGE} AND l.http_referer IS NOT NULL
  AND regexp_matches(l.http_referer, '^https?://' || s.host)
GROUP BY ALL
"""


def broken_pages_range(log: DataFrame, start: str = DASHBOARD_START,
                       end: str = DASHBOARD_END) -> DataFrame:
    return (in_date_range(log, start, end).filter(F.col("status") == 404)
            .groupBy("site", "path").agg(count_rows()).orderBy(F.col("count").desc()))


BROKEN_PAGES_RANGE_SQL = f"""
SELECT site, path, count(*) AS count FROM log_snapshot WHERE {_RANGE} AND status = 404
GROUP BY ALL
"""


def site_dashboard(log: DataFrame, sites: DataFrame, start: str = DASHBOARD_START,
                   end: str = DASHBOARD_END, site: str | None = None) -> DataFrame:
    """The dashboard's tables as one long frame ``site, section, label, value``.

    ``site`` restricts it to one site (the dashboard's site picker); None
    renders every site. The filtered log itself is summarised by its row
    count (section ``rows``); each other section is one dashboard table.
    """
    if site is not None:
        log = log.filter(F.col("site") == site)
        sites = sites.filter(F.col("site") == site)
    base = in_date_range(log, start, end)

    def section(df: DataFrame, name: str, label, value: str) -> DataFrame:
        return df.select("site", F.lit(name).alias("section"),
                         label.cast("string").alias("label"),
                         F.col(value).cast("double").alias("value"))

    parts = [
        section(base.groupBy("site").agg(count_rows()), "rows", F.lit(""), "count"),
        section(pages_per_day(base, start, end), "pages_per_day", F.col("day"), "count"),
        section(popular_pages_all(base, start, end), "popular_pages", F.col("path"), "count"),
        section(megabytes_by_path_all(base, start, end), "megabytes_by_path", F.col("path"),
                "megabytes"),
        section(total_megabytes_range(base, sites, start, end), "total_megabytes", F.lit(""),
                "megabytes"),
        section(user_agents_range(base, start, end), "user_agents", F.col("http_user_agent"),
                "count"),
        section(external_referrals(base, sites, start, end), "external_referrals",
                F.col("http_referer"), "count"),
        section(internal_referrals(base, sites, start, end), "internal_referrals",
                F.col("http_referer"), "count"),
        section(broken_pages_range(base, start, end), "broken_pages", F.col("path"), "count"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_filtered_log_range(spark: SparkSession, folder: str) -> DataFrame:
    return filtered_log_range(read_log_snapshot(spark, folder))


def run_pages_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return pages_per_day(read_log_snapshot(spark, folder))


def run_popular_pages_all(spark: SparkSession, folder: str) -> DataFrame:
    return popular_pages_all(read_log_snapshot(spark, folder))


def run_megabytes_by_path_all(spark: SparkSession, folder: str) -> DataFrame:
    return megabytes_by_path_all(read_log_snapshot(spark, folder))


def run_total_megabytes_range(spark: SparkSession, folder: str) -> DataFrame:
    return total_megabytes_range(read_log_snapshot(spark, folder), read_sites(spark, folder))


def run_user_agents_range(spark: SparkSession, folder: str) -> DataFrame:
    return user_agents_range(read_log_snapshot(spark, folder))


def run_external_referrals(spark: SparkSession, folder: str) -> DataFrame:
    return external_referrals(read_log_snapshot(spark, folder), read_sites(spark, folder))


def run_internal_referrals(spark: SparkSession, folder: str) -> DataFrame:
    return internal_referrals(read_log_snapshot(spark, folder), read_sites(spark, folder))


def run_broken_pages_range(spark: SparkSession, folder: str) -> DataFrame:
    return broken_pages_range(read_log_snapshot(spark, folder))


def run_site_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return site_dashboard(read_log_snapshot(spark, folder), read_sites(spark, folder))
