"""What the snapshot holds: marks, spans, dirt, robots, and its maintenance
jobs (de-duplication, day partitioning)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions.timecols import utc_day
from accesslens.plans.common import ROBOT_PATHS, count_rows, megabytes_sum
from accesslens.schema import SITE_SNAPSHOT_COLUMNS
from accesslens.session import scratch_dir
from accesslens.sources.store import SnapshotStore, site_marks
from accesslens.sources.tables import read_log_snapshot, read_sites


def snapshot_high_water_mark(log: DataFrame) -> DataFrame:
    return log.groupBy("site").agg(
        F.max("time").alias("mark"), count_rows("rows"),
        F.count_if(F.col("time").isNull()).alias("null_time_rows"))


SNAPSHOT_HIGH_WATER_MARK_SQL = """
SELECT site, max(time) AS mark, count(*) AS rows,
       count(*) FILTER (WHERE time IS NULL) AS null_time_rows
FROM log_snapshot GROUP BY site
"""


def robot_addresses(log: DataFrame) -> DataFrame:
    """Addresses per site that fetched the robots file or the feed."""
    return (log.filter(F.col("path").isin(ROBOT_PATHS))
            .groupBy("site", "remote_addr")
            .agg(count_rows("fetches"), F.min("time").alias("first_fetch")))


ROBOT_ADDRESSES_SQL = """
SELECT site, remote_addr, count(*) AS fetches, min(time) AS first_fetch
FROM log_snapshot WHERE path IN ('/robots.txt', '/rss.xml') GROUP BY ALL
"""


def snapshot_quality_report(log: DataFrame) -> DataFrame:
    """Dirty-row counts per site. Rows are first grouped over all 12 columns, then
    summed per site. Most rows are unique, so they are dealt out before they are
    grouped: a task that grouped what it reads would spill nearly all of it."""
    grouped = log.repartition("site", "time", "remote_addr", "path").groupBy(*SITE_SNAPSHOT_COLUMNS).agg(count_rows("n"))
    n = F.col("n")
    return grouped.groupBy("site").agg(
        F.sum(n).alias("rows"),
        (F.sum(n) - F.count(F.lit(1))).alias("duplicate_rows"),
        F.coalesce(F.sum(F.when(F.col("time").isNull(), n)), F.lit(0)).alias("null_time"),
        F.coalesce(F.sum(F.when(F.col("remote_addr").isNull(), n)), F.lit(0)).alias("null_addr"),
        F.coalesce(F.sum(F.when(F.col("method") == "", n)), F.lit(0)).alias("unparsed_requests"),
        F.coalesce(F.sum(F.when(F.col("method").isNull(), n)), F.lit(0)).alias("null_requests"),
        F.coalesce(F.sum(F.when(F.col("http_user_agent") == "-", n)), F.lit(0)).alias("dash_agent"))


SNAPSHOT_QUALITY_REPORT_SQL = """
WITH d AS (SELECT site, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM log_snapshot) GROUP BY site)
SELECT l.site, count(*) AS rows, count(*) - any_value(d.distinct_rows) AS duplicate_rows,
       count(*) FILTER (WHERE time IS NULL) AS null_time,
       count(*) FILTER (WHERE remote_addr IS NULL) AS null_addr,
       count(*) FILTER (WHERE method = '') AS unparsed_requests,
       count(*) FILTER (WHERE method IS NULL) AS null_requests,
       count(*) FILTER (WHERE http_user_agent = '-') AS dash_agent
FROM log_snapshot l JOIN d ON l.site = d.site GROUP BY l.site
"""


def log_time_span(log: DataFrame) -> DataFrame:
    per_day = (log.groupBy("site", utc_day("time").alias("day"))
               .agg(count_rows("n"), F.min("time").alias("lo"), F.max("time").alias("hi")))
    return per_day.groupBy("site").agg(
        F.min("lo").alias("first_time"), F.max("hi").alias("last_time"),
        F.count("day").alias("days_with_rows"), F.sum("n").alias("rows"))


LOG_TIME_SPAN_SQL = """
SELECT site, min(time) AS first_time, max(time) AS last_time,
       count(DISTINCT CAST(time AT TIME ZONE 'UTC' AS DATE)) AS days_with_rows, count(*) AS rows
FROM log_snapshot GROUP BY site
"""


def site_comparison(log: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per site of the site table: volume, data, distinct pages and
    clients, and the 404 share. Distinct counts run as separate two-step
    aggregations so no single task sees a site's whole address set."""
    totals = log.groupBy("site").agg(count_rows("requests"), megabytes_sum(),
                                     F.count_if(F.col("status") == 404).alias("_nf"))
    paths = (log.groupBy("site", "path").agg(F.lit(1).alias("_x"))
             .groupBy("site").agg(F.count("path").alias("distinct_paths")))
    addrs = (log.groupBy("site", "remote_addr").agg(F.lit(1).alias("_x"))
             .groupBy("site").agg(F.count("remote_addr").alias("distinct_addrs")))
    out = (sites.select("site", "host").join(totals, "site", "left")
           .join(paths, "site", "left").join(addrs, "site", "left"))
    req = F.coalesce("requests", F.lit(0)).cast("long")
    return out.select(
        "site", "host", req.alias("requests"),
        F.coalesce("megabytes", F.lit(0.0)).alias("megabytes"),
        F.coalesce("distinct_paths", F.lit(0)).cast("long").alias("distinct_paths"),
        F.coalesce("distinct_addrs", F.lit(0)).cast("long").alias("distinct_addrs"),
        F.when(req > 0, F.col("_nf") / req).alias("not_found_share"))


SITE_COMPARISON_SQL = """
SELECT s.site, s.host, count(l.site) AS requests,
       coalesce(sum(l.body_bytes_sent / 1000000), 0.0) AS megabytes,
       count(DISTINCT l.path) AS distinct_paths, count(DISTINCT l.remote_addr) AS distinct_addrs,
       CASE WHEN count(l.site) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE l.status = 404) / count(l.site) END AS not_found_share
FROM sites s LEFT JOIN log_snapshot l ON l.site = s.site GROUP BY s.site, s.host
"""


# --------------------------------------------------------------------------
# Maintenance jobs

def dedupe_snapshot(spark: SparkSession, snapshot: DataFrame, store: SnapshotStore) -> DataFrame:
    """Write the distinct rows as a new version flagged de-duplicated (later
    appends then only add their own distinct rows)."""
    seg = store.write_segment(snapshot.select(*SITE_SNAPSHOT_COLUMNS), distinct=True)
    version = store.publish([seg], site_marks(store.latest_rows(seg)), deduped=True,
                            note="de-duplicated snapshot")
    return store.read(version).select(*SITE_SNAPSHOT_COLUMNS)


DEDUPE_SNAPSHOT_SQL = "SELECT DISTINCT * FROM log_snapshot"


def partition_snapshot_by_day(spark: SparkSession, snapshot: DataFrame,
                              store: SnapshotStore) -> DataFrame:
    """Rewrite the snapshot partitioned by ``site`` and UTC ``day`` (rows and
    duplicates unchanged); date-range reports on it prune day folders."""
    seg = store.write_segment(snapshot.select(*SITE_SNAPSHOT_COLUMNS), layout="day")
    version = store.publish([seg], site_marks(store.read_segment(seg, "day")), deduped=False,
                            note="partitioned by site and day", layout="day")
    return store.read(version).select(*SITE_SNAPSHOT_COLUMNS, "day")


PARTITION_SNAPSHOT_BY_DAY_SQL = """
SELECT *, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day FROM log_snapshot
"""


def compact_store(store: SnapshotStore, max_segments: int = 1) -> bool:
    """Merge the current version's segments into one when there are more
    than ``max_segments`` (each nightly append adds one). Rows, marks and
    the de-duplicated flag stay as they are; the old segments remain for
    readers of older versions. True if a new version was published."""
    current = store.current()
    if current is None or len(current.segments) <= max_segments:
        return False
    seg = store.write_segment(store.read(current).select(*current.columns))
    marks = {s: current.mark_of(s) for s in current.marks}
    store.publish([seg], marks, deduped=current.deduped,
                  note=f"compacted {len(current.segments)} segments", after=current.number)
    return True


def run_snapshot_high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_high_water_mark(read_log_snapshot(spark, folder))


def run_robot_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return robot_addresses(read_log_snapshot(spark, folder))


def run_snapshot_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_quality_report(read_log_snapshot(spark, folder))


def run_log_time_span(spark: SparkSession, folder: str) -> DataFrame:
    return log_time_span(read_log_snapshot(spark, folder))


def run_site_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return site_comparison(read_log_snapshot(spark, folder), read_sites(spark, folder))


def run_dedupe_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    store = SnapshotStore(spark, scratch_dir(spark, "dedupe"))
    return dedupe_snapshot(spark, read_log_snapshot(spark, folder), store)


def run_partition_snapshot_by_day(spark: SparkSession, folder: str) -> DataFrame:
    store = SnapshotStore(spark, scratch_dir(spark, "by-day"), layout="day")
    return partition_snapshot_by_day(spark, read_log_snapshot(spark, folder), store)
