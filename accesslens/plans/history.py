"""Reports over the whole history: per day, per hour, per path, per client.

Everything is a grouped aggregation with partial (map-side) aggregation;
windows only run over small per-site daily tables, never over raw rows.
Distinct counts of addresses are computed as two aggregations (first the
distinct ``(group, address)`` pairs, then a count), which spreads a crawler
address over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.functions.agents import BOT_MARKER, BROWSER_LABELS, label_match
from accesslens.functions.referers import (ascii_lower, first_matching_prefix, referer_host,
                                           starts_with_any)
from accesslens.functions.timecols import utc_day, utc_hour
from accesslens.operators.labels import label_counts
from accesslens.operators.pagerank import DEFAULT_MAX_LOCAL_EDGES, pagerank
from accesslens.operators.topk import top_k_per_group
from accesslens.plans.common import count_rows, megabytes_sum
from accesslens.plans.notebook import robot_set
from accesslens.sources.tables import read_log_snapshot, read_sites

_DAY = "CAST(time AT TIME ZONE 'UTC' AS DATE)"


def _dated(log: DataFrame) -> DataFrame:
    """Rows with a time, plus their UTC ``day``."""
    return log.filter(F.col("time").isNotNull()).withColumn("day", utc_day("time"))


def daily_requests(log: DataFrame) -> DataFrame:
    """``site, day, requests`` for days with rows (a small table)."""
    return _dated(log).groupBy("site", "day").agg(count_rows("requests"))


# --------------------------------------------------------------------------

def daily_site_summary(log: DataFrame) -> DataFrame:
    """Requests, bytes, distinct clients, 404s and 5xx per site and UTC day."""
    dated = _dated(log)
    per_addr = dated.groupBy("site", "day", "remote_addr").agg(
        count_rows("requests"),
        F.sum(F.col("body_bytes_sent").cast("long")).alias("bytes"),
        F.count_if(F.col("status") == 404).alias("not_found"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"))
    return per_addr.groupBy("site", "day").agg(
        F.sum("requests").alias("requests"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"),
        F.count("remote_addr").alias("distinct_addrs"),
        F.sum("not_found").alias("not_found"),
        F.sum("server_errors").alias("server_errors"))


DAILY_SITE_SUMMARY_SQL = f"""
SELECT site, {_DAY} AS day, count(*) AS requests,
       coalesce(CAST(sum(body_bytes_sent) AS BIGINT), 0) AS bytes,
       count(DISTINCT remote_addr) AS distinct_addrs,
       count(*) FILTER (WHERE status = 404) AS not_found,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors
FROM log_snapshot WHERE time IS NOT NULL GROUP BY ALL
"""


def hourly_traffic(log: DataFrame) -> DataFrame:
    """Requests per site and UTC hour of day, with the hour's share."""
    hours = (log.filter(F.col("time").isNotNull())
             .groupBy("site", utc_hour("time").alias("hour")).agg(count_rows("requests")))
    total = F.sum("requests").over(Window.partitionBy("site"))
    return hours.withColumn("share", F.col("requests") / total)


HOURLY_TRAFFIC_SQL = """
WITH h AS (SELECT site, CAST(hour(time AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS requests
           FROM log_snapshot WHERE time IS NOT NULL GROUP BY ALL)
SELECT site, hour, requests, requests / sum(requests) OVER (PARTITION BY site) AS share FROM h
"""


def status_class_daily(log: DataFrame) -> DataFrame:
    return (_dated(log)
            .groupBy("site", "day", F.floor(F.col("status") / 100).cast("int").alias("status_class"))
            .agg(count_rows("requests")))


STATUS_CLASS_DAILY_SQL = f"""
SELECT site, {_DAY} AS day, CAST(floor(status / 100) AS INTEGER) AS status_class,
       count(*) AS requests
FROM log_snapshot WHERE time IS NOT NULL GROUP BY ALL
"""


def unique_addresses_daily(log: DataFrame) -> DataFrame:
    """Exact distinct client addresses per site and UTC day."""
    pairs = _dated(log).groupBy("site", "day", "remote_addr").agg(F.lit(1).alias("_one"))
    return pairs.groupBy("site", "day").agg(F.count("remote_addr").alias("addresses"))


UNIQUE_ADDRESSES_DAILY_SQL = f"""
SELECT site, {_DAY} AS day, count(DISTINCT remote_addr) AS addresses
FROM log_snapshot WHERE time IS NOT NULL GROUP BY ALL
"""


def new_vs_returning_daily(log: DataFrame) -> DataFrame:
    """Per site and day, addresses seen for the first time vs. seen before."""
    active = (_dated(log).filter(F.col("remote_addr").isNotNull())
              .groupBy("site", "remote_addr", "day").agg(F.lit(1).alias("_one")))
    first = active.groupBy("site", "remote_addr").agg(F.min("day").alias("first_day"))
    return (active.join(first, ["site", "remote_addr"])
            .groupBy("site", "day").agg(
                F.count_if(F.col("day") == F.col("first_day")).alias("new_addrs"),
                F.count_if(F.col("day") > F.col("first_day")).alias("returning_addrs")))


NEW_VS_RETURNING_DAILY_SQL = f"""
WITH a AS (SELECT DISTINCT site, remote_addr, {_DAY} AS day FROM log_snapshot
           WHERE time IS NOT NULL AND remote_addr IS NOT NULL),
     f AS (SELECT site, remote_addr, min(day) AS first_day FROM a GROUP BY ALL)
SELECT a.site, a.day, count(*) FILTER (WHERE a.day = f.first_day) AS new_addrs,
       count(*) FILTER (WHERE a.day > f.first_day) AS returning_addrs
FROM a JOIN f USING (site, remote_addr) GROUP BY ALL
"""


def day_over_day_change(log: DataFrame) -> DataFrame:
    """Requests per site and day against the calendar day before."""
    daily = daily_requests(log)
    prev = daily.select("site", F.date_add("day", 1).alias("day"),
                        F.col("requests").alias("prev"))
    return (daily.join(prev, ["site", "day"], "left")
            .select("site", "day", "requests",
                    F.coalesce("prev", F.lit(0)).cast("long").alias("prev_requests"))
            .withColumn("change", F.col("requests") - F.col("prev_requests"))
            .withColumn("change_ratio", F.when(F.col("prev_requests") != 0,
                                               F.col("change") / F.col("prev_requests"))))


DAY_OVER_DAY_CHANGE_SQL = f"""
WITH d AS (SELECT site, {_DAY} AS day, count(*) AS requests FROM log_snapshot
           WHERE time IS NOT NULL GROUP BY ALL)
SELECT d.site, d.day, d.requests, coalesce(p.requests, 0) AS prev_requests,
       d.requests - coalesce(p.requests, 0) AS change,
       CASE WHEN coalesce(p.requests, 0) = 0 THEN NULL
            ELSE (d.requests - p.requests) / p.requests END AS change_ratio
FROM d LEFT JOIN d p ON p.site = d.site AND p.day = d.day - INTERVAL 1 DAY
"""


def rolling_7day_requests(log: DataFrame) -> DataFrame:
    """Requests over the seven calendar days ending on each day with rows."""
    daily = daily_requests(log).withColumn("_d", F.unix_date("day"))
    w = Window.partitionBy("site").orderBy("_d").rangeBetween(-6, 0)
    return (daily.withColumn("requests_7d", F.sum("requests").over(w))
            .withColumn("avg_7d", F.col("requests_7d") / 7).drop("_d"))


ROLLING_7DAY_REQUESTS_SQL = f"""
WITH d AS (SELECT site, {_DAY} AS day, count(*) AS requests FROM log_snapshot
           WHERE time IS NOT NULL GROUP BY ALL)
SELECT site, day, requests,
       sum(requests) OVER (PARTITION BY site ORDER BY day
                           RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS requests_7d,
       sum(requests) OVER (PARTITION BY site ORDER BY day
                           RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) / 7 AS avg_7d
FROM d
"""


def traffic_anomaly_days(log: DataFrame, baseline_days: int = 28,
                         threshold: float = 3.0) -> DataFrame:
    """Days whose requests lie more than ``threshold`` population standard
    deviations from the mean of the ``baseline_days`` calendar days before.

    Missing days inside a site's span count as 0; the calendar is built per
    site with ``sequence`` (one row per site-day, a small table).
    """
    daily = daily_requests(log)
    span = daily.groupBy("site").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select("site", F.explode(F.sequence("lo", "hi")).alias("day"),
                           F.col("lo"))
    full = (calendar.join(daily, ["site", "day"], "left")
            .withColumn("requests", F.coalesce("requests", F.lit(0)).cast("long"))
            .withColumn("_i", F.datediff("day", "lo")))
    w = Window.partitionBy("site").orderBy("_i").rowsBetween(-baseline_days, -1)
    stats = (full.withColumn("baseline_mean", F.avg("requests").over(w))
             .withColumn("baseline_std", F.stddev_pop("requests").over(w)))
    return (stats.filter((F.col("_i") >= baseline_days) & (F.col("baseline_std") > 0))
            .withColumn("z", (F.col("requests") - F.col("baseline_mean")) / F.col("baseline_std"))
            .filter(F.abs(F.col("requests") - F.col("baseline_mean"))
                    > threshold * F.col("baseline_std"))
            .select("site", "day", "requests", "baseline_mean", "baseline_std", "z"))


TRAFFIC_ANOMALY_DAYS_SQL = f"""
WITH d AS (SELECT site, {_DAY} AS day, count(*) AS requests FROM log_snapshot
           WHERE time IS NOT NULL GROUP BY ALL),
     span AS (SELECT site, min(day) AS lo, max(day) AS hi FROM d GROUP BY site),
     cal AS (SELECT site, lo, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day
             FROM span),
     f AS (SELECT cal.site, cal.day, cal.day - cal.lo AS i, coalesce(d.requests, 0) AS requests
           FROM cal LEFT JOIN d USING (site, day)),
     s AS (SELECT *, avg(requests) OVER w AS baseline_mean, stddev_pop(requests) OVER w AS baseline_std
           FROM f WINDOW w AS (PARTITION BY site ORDER BY i ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT site, day, requests, baseline_mean, baseline_std,
       (requests - baseline_mean) / baseline_std AS z
FROM s WHERE i >= 28 AND baseline_std > 0 AND abs(requests - baseline_mean) > 3 * baseline_std
"""


# --------------------------------------------------------------------------
# Paths

def utc_week_start(day_col):
    """Monday of the ISO week holding a date (1970-01-01 was a Thursday)."""
    d = F.unix_date(day_col)
    return F.date_from_unix_date(d - F.pmod(d + 3, F.lit(7)))


def path_weekly_trend(log: DataFrame) -> DataFrame:
    """Requests per site, path and UTC ISO week (Monday start) against the
    week before, to flag rising and fading pages: ``prev_requests`` is 0
    when the path had no rows that week; ``change_ratio`` is NULL then."""
    weekly = (_dated(log).groupBy("site", "path", utc_week_start(F.col("day")).alias("week"))
              .agg(count_rows("requests")))
    prev = weekly.select(F.col("site").alias("_site"), F.col("path").alias("_path"),
                         F.date_add("week", 7).alias("_week"), F.col("requests").alias("_prev"))
    cond = [F.col("site") == F.col("_site"), F.col("path").eqNullSafe(F.col("_path")),
            F.col("week") == F.col("_week")]
    return (weekly.join(prev, cond, "left")
            .select("site", "path", "week", "requests",
                    F.coalesce("_prev", F.lit(0)).cast("long").alias("prev_requests"))
            .withColumn("change", F.col("requests") - F.col("prev_requests"))
            .withColumn("change_ratio", F.when(F.col("prev_requests") != 0,
                                               F.col("change") / F.col("prev_requests"))))


PATH_WEEKLY_TREND_SQL = """
WITH w AS (SELECT site, path, CAST(date_trunc('week', time AT TIME ZONE 'UTC') AS DATE) AS week,
                  count(*) AS requests
           FROM log_snapshot WHERE time IS NOT NULL GROUP BY ALL)
SELECT w.site, w.path, w.week, w.requests, coalesce(p.requests, 0) AS prev_requests,
       w.requests - coalesce(p.requests, 0) AS change,
       CASE WHEN coalesce(p.requests, 0) = 0 THEN NULL
            ELSE (w.requests - p.requests) / p.requests END AS change_ratio
FROM w LEFT JOIN w p ON p.site = w.site AND p.path IS NOT DISTINCT FROM w.path
                    AND p.week = w.week - INTERVAL 7 DAY
"""


def path_first_seen(log: DataFrame) -> DataFrame:
    return log.groupBy("site", "path").agg(
        F.min("time").alias("first_seen"), F.max("time").alias("last_seen"),
        count_rows("requests"),
        F.count_if(F.col("status").between(200, 299)).alias("ok_requests"))


PATH_FIRST_SEEN_SQL = """
SELECT site, path, min(time) AS first_seen, max(time) AS last_seen, count(*) AS requests,
       count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS ok_requests
FROM log_snapshot GROUP BY ALL
"""


def path_daily_counts(log: DataFrame) -> DataFrame:
    return _dated(log).groupBy("site", "day", "path").agg(count_rows())


PATH_DAILY_COUNTS_SQL = f"""
SELECT site, {_DAY} AS day, path, count(*) AS count FROM log_snapshot
WHERE time IS NOT NULL GROUP BY ALL
"""


def path_error_rates(log: DataFrame) -> DataFrame:
    return (log.groupBy("site", "path").agg(
        count_rows("requests"),
        F.count_if(F.col("status") == 404).alias("not_found"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"))
        .withColumn("error_rate",
                    (F.col("not_found") + F.col("server_errors")) / F.col("requests")))


PATH_ERROR_RATES_SQL = """
SELECT site, path, count(*) AS requests,
       count(*) FILTER (WHERE status = 404) AS not_found,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       (count(*) FILTER (WHERE status = 404)
        + count(*) FILTER (WHERE status BETWEEN 500 AND 599)) / count(*) AS error_rate
FROM log_snapshot GROUP BY ALL
"""


def broken_pages_with_referers(log: DataFrame) -> DataFrame:
    return (log.filter(F.col("status") == 404)
            .groupBy("site", "path", "http_referer").agg(count_rows()))


BROKEN_PAGES_WITH_REFERERS_SQL = """
SELECT site, path, http_referer, count(*) AS count FROM log_snapshot
WHERE status = 404 GROUP BY ALL
"""


def protocol_share_daily(log: DataFrame) -> DataFrame:
    groups = _dated(log).groupBy("site", "day", "protocol").agg(count_rows("requests"))
    total = F.sum("requests").over(Window.partitionBy("site", "day"))
    return groups.withColumn("share", F.col("requests") / total)


PROTOCOL_SHARE_DAILY_SQL = f"""
WITH g AS (SELECT site, {_DAY} AS day, protocol, count(*) AS requests FROM log_snapshot
           WHERE time IS NOT NULL GROUP BY ALL)
SELECT site, day, protocol, requests,
       requests / sum(requests) OVER (PARTITION BY site, day) AS share FROM g
"""


# --------------------------------------------------------------------------
# Robots and agents

def bot_traffic_share_daily(log: DataFrame, robots: DataFrame | None = None) -> DataFrame:
    """Per site and day: rows, rows with a 'bot' agent, rows from robot-file
    fetchers (addresses that fetched a robot path at any time, or those of the
    stored set ``robots``)."""
    per_addr = _dated(log).groupBy("site", "day", "remote_addr").agg(
        count_rows("requests"),
        F.count_if(F.col("http_user_agent").contains(BOT_MARKER)).alias("bot_agent"))
    robots = robot_set(log) if robots is None else robots
    robots = (robots.filter(F.col("remote_addr").isNotNull()).distinct()
              .withColumn("_robot", F.lit(True)))
    return (per_addr.join(robots, ["site", "remote_addr"], "left")
            .groupBy("site", "day").agg(
                F.sum("requests").alias("requests"),
                F.sum("bot_agent").alias("bot_agent"),
                F.coalesce(F.sum(F.when(F.col("_robot"), F.col("requests"))), F.lit(0))
                .cast("long").alias("robot_addr"))
            .withColumn("bot_share", F.col("bot_agent") / F.col("requests")))


BOT_TRAFFIC_SHARE_DAILY_SQL = f"""
WITH r AS (SELECT DISTINCT site, remote_addr FROM log_snapshot
           WHERE path IN ('/robots.txt', '/rss.xml') AND remote_addr IS NOT NULL)
SELECT l.site, CAST(l.time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE l.http_user_agent LIKE '%bot%') AS bot_agent,
       count(r.remote_addr) AS robot_addr,
       count(*) FILTER (WHERE l.http_user_agent LIKE '%bot%') / count(*) AS bot_share
FROM log_snapshot l LEFT JOIN r ON l.site = r.site AND l.remote_addr = r.remote_addr
WHERE l.time IS NOT NULL GROUP BY ALL
"""


def browser_share_daily(log: DataFrame) -> DataFrame:
    labels = [(name, label_match(text)) for name, text in BROWSER_LABELS]
    return label_counts(_dated(log), ["site", "day"], labels, "browser")


BROWSER_SHARE_DAILY_SQL = f"""
SELECT site, {_DAY} AS day, b.browser,
       count(*) FILTER (WHERE http_user_agent LIKE '%' || b.needle || '%'
                          AND http_user_agent NOT LIKE '%bot%') AS count
FROM log_snapshot,
     (VALUES ('Firefox', 'Firefox'), ('Chrome', 'Chrome'), ('Safari', 'Safari'), ('Edge', 'Edge'))
       AS b(browser, needle)
WHERE time IS NOT NULL GROUP BY ALL
"""


# --------------------------------------------------------------------------
# Clients and users

def top_client_addresses(log: DataFrame, k: int = 20) -> DataFrame:
    per = log.groupBy("site", "remote_addr").agg(count_rows("requests"), megabytes_sum())
    order = [F.col("requests").desc(), F.col("remote_addr").asc_nulls_last()]
    return top_k_per_group(per, ["site"], order, k)


TOP_CLIENT_ADDRESSES_SQL = """
SELECT site, remote_addr, requests, megabytes FROM (
  SELECT site, remote_addr, count(*) AS requests,
         coalesce(sum(body_bytes_sent / 1000000), 0.0) AS megabytes
  FROM log_snapshot GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY site ORDER BY requests DESC, remote_addr ASC NULLS LAST) <= 20
"""


def client_requests(log: DataFrame) -> DataFrame:
    """Requests per originating client: the first forwarded-for entry when a
    proxy reported one, else the connecting address."""
    xff = F.col("http_x_forwarded_for")
    proxied = xff.isNotNull() & (xff != "-") & (xff != "unknown")
    client = F.when(proxied, F.trim(F.substring_index(xff, ",", 1))).otherwise(F.col("remote_addr"))
    return (log.select("site", client.alias("client"), proxied.alias("_via"))
            .groupBy("site", "client").agg(count_rows("requests"),
                                            F.count_if("_via").alias("via_proxy")))


CLIENT_REQUESTS_SQL = """
SELECT site,
       CASE WHEN http_x_forwarded_for IS NOT NULL AND http_x_forwarded_for NOT IN ('-', 'unknown')
            THEN trim(split_part(http_x_forwarded_for, ',', 1)) ELSE remote_addr END AS client,
       count(*) AS requests,
       count(*) FILTER (WHERE http_x_forwarded_for IS NOT NULL
                          AND http_x_forwarded_for NOT IN ('-', 'unknown')) AS via_proxy
FROM log_snapshot GROUP BY ALL
"""


def remote_user_requests(log: DataFrame) -> DataFrame:
    return (log.filter(F.col("remote_user") != "-")
            .groupBy("site", "remote_user").agg(
                count_rows("requests"), megabytes_sum(),
                F.min("time").alias("first_time"), F.max("time").alias("last_time")))


REMOTE_USER_REQUESTS_SQL = """
SELECT site, remote_user, count(*) AS requests,
       coalesce(sum(body_bytes_sent / 1000000), 0.0) AS megabytes,
       min(time) AS first_time, max(time) AS last_time
FROM log_snapshot WHERE remote_user != '-' GROUP BY ALL
"""


# --------------------------------------------------------------------------
# Referers and navigation

def external_landing_pages(log: DataFrame, sites: DataFrame) -> DataFrame:
    """Paths reached from referers outside the site's own prefixes: landings
    and distinct referers per path. Counted per (path, referer) first, so the
    prefix test runs once per distinct pair."""
    pairs = (log.filter(F.col("http_referer") != "-")
             .groupBy("site", "path", "http_referer").agg(count_rows("n")))
    external = (pairs.join(sites.select("site", "own_prefixes"), "site")
                .filter(~starts_with_any(F.col("http_referer"), F.col("own_prefixes"))))
    return external.groupBy("site", "path").agg(F.sum("n").alias("landings"),
                                                 F.count(F.lit(1)).alias("referers"))


EXTERNAL_LANDING_PAGES_SQL = """
SELECT l.site, l.path, count(*) AS landings, count(DISTINCT l.http_referer) AS referers
FROM log_snapshot l JOIN sites s ON l.site = s.site
WHERE l.http_referer != '-'
  AND NOT EXISTS (SELECT 1 FROM unnest(s.own_prefixes) AS t(p) WHERE starts_with(l.http_referer, t.p))
GROUP BY ALL
"""


def referer_host_counts(log: DataFrame, sites: DataFrame) -> DataFrame:
    """Requests per lower-cased referer host, other than the site's own host."""
    counts = (log.filter(F.col("http_referer") != "-")
              .groupBy("site", "http_referer").agg(count_rows("n")))
    hosts = (counts.withColumn("referer_host", referer_host(F.col("http_referer")))
             .filter(F.col("referer_host").isNotNull())
             .join(sites.select("site", "host"), "site")
             .filter(F.col("referer_host") != ascii_lower(F.col("host"))))
    return hosts.groupBy("site", "referer_host").agg(F.sum("n").alias("requests"))


REFERER_HOST_COUNTS_SQL = """
WITH h AS (
  SELECT l.site, s.host,
         lower(regexp_extract(l.http_referer, '^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#:]*)', 1)) AS referer_host
  FROM log_snapshot l JOIN sites s ON l.site = s.site
  WHERE l.http_referer != '-'
    AND regexp_matches(l.http_referer, '^[A-Za-z][A-Za-z0-9+.\\-]*://'))
SELECT site, referer_host, count(*) AS requests FROM h
WHERE referer_host != lower(host) GROUP BY site, referer_host
"""


def internal_navigation(log: DataFrame, sites: DataFrame) -> DataFrame:
    """Rows whose referer starts with an own prefix: ``site, from_path,
    to_path`` where ``from_path`` is the referer minus the first matching
    prefix ('' becomes '/')."""
    counts = (log.filter(F.col("path").isNotNull() & (F.col("path") != "")
                         & F.col("http_referer").isNotNull())
              .groupBy("site", "http_referer", "path").agg(count_rows("n")))
    with_prefix = (counts.join(sites.select("site", "own_prefixes"), "site")
                   .withColumn("_p", first_matching_prefix(F.col("http_referer"),
                                                           F.col("own_prefixes")))
                   .filter(F.col("_p").isNotNull()))
    rest = F.expr("substr(http_referer, char_length(_p) + 1)")
    return with_prefix.select(
        "site", F.when(rest == "", F.lit("/")).otherwise(rest).alias("from_path"),
        F.col("path").alias("to_path"), "n")


def internal_navigation_pairs(log: DataFrame, sites: DataFrame) -> DataFrame:
    return (internal_navigation(log, sites).groupBy("site", "from_path", "to_path")
            .agg(F.sum("n").alias("count")))


INTERNAL_NAVIGATION_PAIRS_SQL = """
WITH m AS (
  SELECT l.site, l.http_referer, l.path,
         (SELECT p FROM unnest(s.own_prefixes) WITH ORDINALITY AS t(p, i)
          WHERE starts_with(l.http_referer, p) ORDER BY i LIMIT 1) AS pre
  FROM log_snapshot l JOIN sites s ON l.site = s.site
  WHERE l.path IS NOT NULL AND l.path != '' AND l.http_referer IS NOT NULL)
SELECT site,
       CASE WHEN substr(http_referer, length(pre) + 1) = '' THEN '/'
            ELSE substr(http_referer, length(pre) + 1) END AS from_path,
       path AS to_path, count(*) AS count
FROM m WHERE pre IS NOT NULL GROUP BY ALL
"""


# --------------------------------------------------------------------------

def visitor_cohorts(log: DataFrame) -> DataFrame:
    """Of the addresses first seen on a site in a week (from Monday, UTC), how
    many come back in each later week, and their share."""
    weeks = (_dated(log).where("remote_addr IS NOT NULL")
             .select("site", "remote_addr", F.trunc("day", "week").alias("week")).distinct())
    first = F.min("week").over(Window.partitionBy("site", "remote_addr"))
    counts = (weeks.withColumn("first_week", first)
              .groupBy("site", "first_week", (F.date_diff("week", "first_week") / 7).cast("int").alias("weeks_later"))
              .agg(count_rows("addresses")))
    # In its first week a cohort is complete, so that is its largest count.
    cohort = F.max("addresses").over(Window.partitionBy("site", "first_week"))
    return counts.withColumn("share", F.col("addresses") / cohort)


VISITOR_COHORTS_SQL = f"""
WITH w AS (
  SELECT DISTINCT site, remote_addr, CAST(date_trunc('week', {_DAY}) AS DATE) AS week
  FROM log_snapshot WHERE time IS NOT NULL AND remote_addr IS NOT NULL),
f AS (SELECT site, remote_addr, min(week) AS first_week FROM w GROUP BY ALL),
n AS (SELECT site, first_week, count(*) AS n FROM f GROUP BY ALL)
SELECT w.site, f.first_week, CAST((w.week - f.first_week) / 7 AS INT) AS weeks_later,
       count(*) AS addresses, count(*) / any_value(n.n) AS share
FROM w JOIN f ON w.site IS NOT DISTINCT FROM f.site AND w.remote_addr = f.remote_addr
JOIN n ON n.site IS NOT DISTINCT FROM f.site AND n.first_week = f.first_week
GROUP BY ALL
"""


# --------------------------------------------------------------------------
# Runners

def _log(spark, folder):
    return read_log_snapshot(spark, folder)


def run_daily_site_summary(spark: SparkSession, folder: str) -> DataFrame:
    return daily_site_summary(_log(spark, folder))


def run_hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_traffic(_log(spark, folder))


def run_status_class_daily(spark: SparkSession, folder: str) -> DataFrame:
    return status_class_daily(_log(spark, folder))


def run_unique_addresses_daily(spark: SparkSession, folder: str) -> DataFrame:
    return unique_addresses_daily(_log(spark, folder))


def run_new_vs_returning_daily(spark: SparkSession, folder: str) -> DataFrame:
    return new_vs_returning_daily(_log(spark, folder))


def run_day_over_day_change(spark: SparkSession, folder: str) -> DataFrame:
    return day_over_day_change(_log(spark, folder))


def run_rolling_7day_requests(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_7day_requests(_log(spark, folder))


def run_traffic_anomaly_days(spark: SparkSession, folder: str) -> DataFrame:
    return traffic_anomaly_days(_log(spark, folder))


def run_visitor_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return visitor_cohorts(_log(spark, folder))


def run_path_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    return path_first_seen(_log(spark, folder))


def run_path_weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return path_weekly_trend(_log(spark, folder))


def run_path_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    return path_daily_counts(_log(spark, folder))


def run_path_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    return path_error_rates(_log(spark, folder))


def run_broken_pages_with_referers(spark: SparkSession, folder: str) -> DataFrame:
    return broken_pages_with_referers(_log(spark, folder))


def run_protocol_share_daily(spark: SparkSession, folder: str) -> DataFrame:
    return protocol_share_daily(_log(spark, folder))


def run_bot_traffic_share_daily(spark: SparkSession, folder: str) -> DataFrame:
    return bot_traffic_share_daily(_log(spark, folder))


def run_browser_share_daily(spark: SparkSession, folder: str) -> DataFrame:
    return browser_share_daily(_log(spark, folder))


def run_top_client_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return top_client_addresses(_log(spark, folder))


def run_client_requests(spark: SparkSession, folder: str) -> DataFrame:
    return client_requests(_log(spark, folder))


def run_remote_user_requests(spark: SparkSession, folder: str) -> DataFrame:
    return remote_user_requests(_log(spark, folder))


def run_external_landing_pages(spark: SparkSession, folder: str) -> DataFrame:
    return external_landing_pages(_log(spark, folder), read_sites(spark, folder))


def run_referer_host_counts(spark: SparkSession, folder: str) -> DataFrame:
    return referer_host_counts(_log(spark, folder), read_sites(spark, folder))


def run_internal_navigation_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return internal_navigation_pairs(_log(spark, folder), read_sites(spark, folder))



def internal_link_pagerank(log: DataFrame, sites: DataFrame, max_local_edges: int | None = None
                           ) -> DataFrame:
    """PageRank (damping 0.85) of pages over internal navigation edges,
    weighted by request counts, self-loops kept; ranks per site sum to 1."""
    edges = (internal_navigation_pairs(log, sites)
             .select("site", F.col("from_path").alias("src"), F.col("to_path").alias("dst"),
                     F.col("count").cast("double").alias("w")))
    return pagerank(edges, max_local_edges=max_local_edges or DEFAULT_MAX_LOCAL_EDGES)


def run_internal_link_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return internal_link_pagerank(_log(spark, folder), read_sites(spark, folder))
