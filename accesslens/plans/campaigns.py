"""Reports on the log that also notes response times, from weeks in which tagged
links were shared: which campaigns bring traffic, which clients send more
requests than they should, and which pages are slow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.functions.timecols import utc_day
from accesslens.plans.common import count_rows, stored
from accesslens.sources.tables import read_table

BURST_LIMIT = 60
BURST_SECONDS = 60
FOLLOW_UP_DAYS = 7


def query_parameter(path: Column, name: str) -> Column:
    """The value, as written, of the first parameter with exactly that name in
    a path's query string; NULL if there is none."""
    query = F.when(F.instr(path, "?") > 0, F.substring(path, F.instr(path, "?") + 1, F.length(path)))
    own = F.get(F.filter(F.split(query, "&", -1), lambda p: (p == name) | p.startswith(f"{name}=")), F.lit(0))
    return F.substring(own, F.lit(len(name) + 2), F.length(own))


def referer_campaigns(log: DataFrame) -> DataFrame:
    """Requests per site, utm_source and utm_campaign of the requested path."""
    return (log.select("site", query_parameter(F.col("path"), "utm_source").alias("utm_source"),
                       query_parameter(F.col("path"), "utm_campaign").alias("utm_campaign"))
            .where("utm_source IS NOT NULL OR utm_campaign IS NOT NULL")
            .groupBy("site", "utm_source", "utm_campaign").agg(count_rows("requests")))


REFERER_CAMPAIGNS_SQL = """
WITH parts AS (
  SELECT site, string_split(substr(path, instr(path, '?') + 1), '&') AS p
  FROM campaign_log WHERE instr(path, '?') > 0),
tags AS (
  SELECT site,
         list_filter(p, lambda x: split_part(x, '=', 1) = 'utm_source')[1] AS s,
         list_filter(p, lambda x: split_part(x, '=', 1) = 'utm_campaign')[1] AS c
  FROM parts)
SELECT site, substr(s, 12) AS utm_source, substr(c, 14) AS utm_campaign, count(*) AS requests
FROM tags WHERE s IS NOT NULL OR c IS NOT NULL GROUP BY ALL
"""


def burst_clients(log: DataFrame, limit: int = BURST_LIMIT, seconds: int = BURST_SECONDS) -> DataFrame:
    """Addresses with more than ``limit`` requests to a site within some span
    of ``seconds``: their largest number in any span, and when they first
    exceeded the limit.

    The fullest span can always be moved to end at a request, so it is enough
    to count back from each. Requests are summed per instant, then windowed per
    address and period of the span's length; each period also gets the one
    before it. So no task ever sorts an address's whole history.
    """
    span = seconds * 1_000_000
    instants = (log.where("time IS NOT NULL AND remote_addr IS NOT NULL")
                .groupBy("site", "remote_addr", F.unix_micros("time").alias("at")).agg(F.count("*").alias("n")))
    period = F.floor(F.col("at") / span)
    placed = instants.select("*", F.posexplode(F.array(period, period + 1)).alias("later", "period"))
    back = Window.partitionBy("site", "remote_addr", "period").orderBy("at").rangeBetween(1 - span, 0)
    return (placed.withColumn("recent", F.sum("n").over(back)).where((F.col("later") == 0) & (F.col("recent") > limit))
            .groupBy("site", "remote_addr")
            .agg(F.max("recent").alias("peak_requests"), F.timestamp_micros(F.min("at")).alias("first_exceeded")))


BURST_CLIENTS_SQL = f"""
WITH w AS (
  SELECT site, remote_addr, time, count(*) OVER (
    PARTITION BY site, remote_addr ORDER BY epoch_us(time)
    RANGE BETWEEN {BURST_SECONDS * 1_000_000 - 1} PRECEDING AND CURRENT ROW) AS recent
  FROM campaign_log WHERE time IS NOT NULL AND remote_addr IS NOT NULL)
SELECT site, remote_addr, max(recent) AS peak_requests, min(time) AS first_exceeded
FROM w WHERE recent > {BURST_LIMIT} GROUP BY ALL
"""


def slow_pages(log: DataFrame) -> DataFrame:
    """Median, 95th percentile and largest response time per site and page (the
    path without its query string). Percentiles are values that occur."""
    of = lambda share: F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY response_ms)").cast("int")
    return (log.where("response_ms IS NOT NULL")
            .groupBy("site", F.substring_index("path", "?", 1).alias("page"))
            .agg(count_rows("requests"), of(0.5).alias("p50_ms"), of(0.95).alias("p95_ms"),
                 F.max("response_ms").alias("max_ms")))


SLOW_PAGES_SQL = """
WITH r AS (
  SELECT site, split_part(path, '?', 1) AS page, response_ms FROM campaign_log WHERE response_ms IS NOT NULL),
c AS (
  SELECT *, count(*) OVER (PARTITION BY site, page ORDER BY response_ms) AS upto,
         count(*) OVER (PARTITION BY site, page) AS n FROM r)
SELECT site, page, count(*) AS requests, min(response_ms) FILTER (upto * 100 >= n * 50) AS p50_ms,
       min(response_ms) FILTER (upto * 100 >= n * 95) AS p95_ms, max(response_ms) AS max_ms
FROM c GROUP BY ALL
"""


def campaign_follow_up(log: DataFrame, days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """``site, utm_source, utm_campaign, clicks, clients, follow_ups``: what the
    clients of each campaign requested afterwards without its tags.

    Such a request is credited to the client's latest click on the same site, at
    most ``days`` before. Of clicks at the same time the first by source, then
    campaign, gets it (NULL last). Requests are summed per client and instant;
    one task puts a client's day in order, and the days pass on their last click.
    """
    tags = {name: query_parameter(F.col("path"), name) for name in ("utm_source", "utm_campaign")}
    rows = log.where("time IS NOT NULL AND remote_addr IS NOT NULL").select(
        "site", "remote_addr", "time", *(c.alias(name) for name, c in tags.items()))
    is_click = F.col("utm_source").isNotNull() | F.col("utm_campaign").isNotNull()
    order = F.struct(F.col("utm_source").isNull(), "utm_source", F.col("utm_campaign").isNull(), "utm_campaign")
    instants = rows.groupBy("site", "remote_addr", "time").agg(
        F.min(F.when(is_click, order)).alias("tags"), F.count_if(~is_click).alias("plain"))
    click = F.when(F.col("tags").isNotNull(), F.struct("time", "tags"))
    instants = stored(instants.select("*", click.alias("click"), utc_day("time").alias("day")), "client-instants")

    last_of_day = instants.groupBy("site", "remote_addr", "day").agg(F.max("click").alias("last"))
    by_day = Window.partitionBy("site", "remote_addr").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = last_of_day.select("site", "remote_addr", "day", F.max("last").over(by_day).alias("earlier"))
    in_day = Window.partitionBy("site", "remote_addr", "day").orderBy("time")
    credited = (instants.withColumn("latest", F.max("click").over(in_day)).where("plain > 0")
                .join(earlier, ["site", "remote_addr", "day"])
                .select("site", "time", "plain", F.coalesce("latest", "earlier").alias("to"))
                .where(F.unix_micros("time") - F.unix_micros("to.time") <= days * 86_400_000_000))
    follow_ups = credited.select("site", "to.tags.utm_source", "to.tags.utm_campaign", F.lit(0).alias("clicks"),
                                 F.lit(0).alias("clients"), F.col("plain").alias("follow_ups"))
    clicks = (rows.where(is_click).groupBy("site", "utm_source", "utm_campaign", "remote_addr").agg(count_rows("clicks"))
              .select("site", "utm_source", "utm_campaign", "clicks", F.lit(1).alias("clients"), F.lit(0).alias("follow_ups")))
    return clicks.unionByName(follow_ups).groupBy("site", "utm_source", "utm_campaign").agg(
        *(F.sum(c).alias(c) for c in ("clicks", "clients", "follow_ups")))


CAMPAIGN_FOLLOW_UP_SQL = f"""
WITH parts AS (
  SELECT site, remote_addr, time,
         CASE WHEN instr(path, '?') > 0 THEN string_split(substr(path, instr(path, '?') + 1), '&') END AS p
  FROM campaign_log WHERE time IS NOT NULL AND remote_addr IS NOT NULL),
r AS (
  SELECT site, remote_addr, time,
         substr(list_filter(p, lambda x: split_part(x, '=', 1) = 'utm_source')[1], 12) AS s,
         substr(list_filter(p, lambda x: split_part(x, '=', 1) = 'utm_campaign')[1], 14) AS c FROM parts),
clicks AS (SELECT * FROM r WHERE s IS NOT NULL OR c IS NOT NULL),
first_clicks AS (
  SELECT * FROM clicks
  QUALIFY row_number() OVER (PARTITION BY site, remote_addr, time ORDER BY s NULLS LAST, c NULLS LAST) = 1),
credited AS (
  SELECT f.site, f.s, f.c, count(*) AS n
  FROM (SELECT * FROM r WHERE s IS NULL AND c IS NULL) q ASOF JOIN first_clicks f
    ON q.site = f.site AND q.remote_addr = f.remote_addr AND q.time >= f.time
  WHERE epoch_us(q.time) - epoch_us(f.time) <= {FOLLOW_UP_DAYS} * 86400000000 GROUP BY ALL),
sums AS (SELECT site, s, c, count(*) AS clicks, count(DISTINCT remote_addr) AS clients FROM clicks GROUP BY ALL)
SELECT a.site, a.s AS utm_source, a.c AS utm_campaign, clicks, clients, coalesce(n, 0) AS follow_ups
FROM sums a LEFT JOIN credited b ON a.site = b.site AND a.s IS NOT DISTINCT FROM b.s AND a.c IS NOT DISTINCT FROM b.c
"""


def run_campaign_follow_up(spark: SparkSession, folder: str) -> DataFrame:
    return campaign_follow_up(read_table(spark, folder, "campaign_log"))


def run_slow_pages(spark: SparkSession, folder: str) -> DataFrame:
    return slow_pages(read_table(spark, folder, "campaign_log"))


def run_referer_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    return referer_campaigns(read_table(spark, folder, "campaign_log"))


def run_burst_clients(spark: SparkSession, folder: str) -> DataFrame:
    return burst_clients(read_table(spark, folder, "campaign_log"))
