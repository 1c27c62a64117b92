"""The usual ways through a site: pages that many visits read one after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.operators.sessions import VISITOR, assign_sessions
from accesslens.plans.common import count_rows, stored
from accesslens.sources.tables import read_table

LONGEST = 3
LEAST_VISITS = 5
LEAST_SHARE = 0.05


def page_steps(log: DataFrame) -> DataFrame:
    """(site, visit, page, time) of what people read: the path without its query
    string, and the visit that the request belongs to. Rows without a time or
    page, without an agent or with one that calls itself a bot are left out."""
    pages = log.select(*VISITOR, "time", F.substring_index("path", "?", 1).alias("page")).where(
        (F.col("page") != "") & ~F.col("http_user_agent").contains("bot"))
    # Fields of a structure compare with NULL equal to NULL.
    visit = F.struct("remote_addr", "http_user_agent", "session_start").alias("visit")
    return assign_sessions(pages).select("site", visit, "page", "time").distinct()


def frequent_sequences(log: DataFrame, longest: int = LONGEST, least_visits: int = LEAST_VISITS,
                       least_share: float = LEAST_SHARE) -> DataFrame:
    """``site, page1, page2, ..., visits, share``: all sequences of two to
    ``longest`` pages that enough visits hold.

    A visit holds a sequence if it has requests of these pages at ever later
    times; others may lie between. ``share`` is of the site's visits with at
    least two different times. Shorter sequences leave unused columns NULL.

    Sequences grow page by page. For each visit only the earliest time at which
    it completes a sequence matters: the visit holds a longer one if it has the
    next page after that. A part of a frequent sequence is frequent itself, so
    rare pages and sequences are dropped at each step, and what is left of a
    visit is small however long it was.
    """
    steps = stored(page_steps(log), "page-steps")
    spans = stored(steps.groupBy("site", "visit", "page").agg(F.min("time").alias("first"), F.max("time").alias("last")),
                   "page-spans")
    totals = stored(spans.groupBy("site", "visit").agg(F.min("first").alias("first"), F.max("last").alias("last"))
                    .where("first < last").groupBy("site").agg(count_rows("total")), "visits")

    def frequent(held: DataFrame) -> DataFrame:
        """The sequences (site, pages) that enough visits hold."""
        share = F.col("visits") / F.col("total")
        return (held.groupBy("site", "pages").agg(count_rows("visits")).join(totals, "site")
                .select("site", "pages", "visits", share.alias("share"))
                .where((F.col("visits") >= least_visits) & (F.col("share") >= least_share)))

    done = spans.select("site", "visit", F.array("page").alias("pages"), F.col("first").alias("reached"))
    common = stored(frequent(done), "frequent-pages")
    done = done.join(common, ["site", "pages"], "left_semi")
    spans = spans.join(common.select("site", F.col("pages")[0].alias("page")), ["site", "page"], "left_semi")
    found = []
    for length in range(2, longest + 1):
        held = (done.join(spans, ["site", "visit"]).where("last > reached")
                .select("site", "visit", F.concat("pages", F.array("page")).alias("pages"), "page", "reached"))
        found.append(stored(frequent(held), "frequent-sequences"))
        if length < longest:
            done = stored(held.join(found[-1], ["site", "pages"], "left_semi").join(steps, ["site", "visit", "page"])
                          .where("time > reached").groupBy("site", "visit", "pages").agg(F.min("time").alias("reached")),
                          "sequences-in-visits")
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.select("site", *(F.get("pages", F.lit(i)).alias(f"page{i + 1}") for i in range(longest)), "visits", "share")


FREQUENT_PAGE_SEQUENCES_SQL = f"""
WITH r AS (
  SELECT site, remote_addr, http_user_agent, epoch_us(time) AS t, split_part(path, '?', 1) AS page
  FROM campaign_log WHERE time IS NOT NULL AND split_part(path, '?', 1) != '' AND NOT contains(http_user_agent, 'bot')),
g AS (
  SELECT *, t - lag(t) OVER (PARTITION BY site, remote_addr, http_user_agent ORDER BY t) AS gap FROM r),
v AS (
  SELECT *, count(*) FILTER (gap IS NULL OR gap > 1800000000) OVER (
    PARTITION BY site, remote_addr, http_user_agent ORDER BY t) AS number FROM g),
s AS (
  SELECT DISTINCT site, page, t, dense_rank() OVER (ORDER BY site, remote_addr, http_user_agent, number) AS visit FROM v),
totals AS (
  SELECT site, count(*) AS total FROM (SELECT site, visit FROM s GROUP BY ALL HAVING min(t) < max(t)) GROUP BY site),
held AS (
  SELECT DISTINCT a.site, a.visit, a.page AS page1, b.page AS page2, NULL AS page3
  FROM s a JOIN s b ON a.visit = b.visit AND a.t < b.t
  UNION ALL
  SELECT DISTINCT a.site, a.visit, a.page, b.page, c.page
  FROM s a JOIN s b ON a.visit = b.visit AND a.t < b.t JOIN s c ON b.visit = c.visit AND b.t < c.t)
SELECT site, page1, page2, page3, count(*) AS visits, count(*) / any_value(total) AS share
FROM held JOIN totals USING (site) GROUP BY site, page1, page2, page3
HAVING count(*) >= {LEAST_VISITS} AND count(*) / any_value(total) >= {LEAST_SHARE}
"""


def run_frequent_page_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return frequent_sequences(read_table(spark, folder, "campaign_log"))
