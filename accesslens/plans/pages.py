"""Reports that help to look after a site's pages: what to read next, where
broken links should lead, and how long pages were broken."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.functions.agents import claims_mozilla
from accesslens.functions.timecols import utc_day
from accesslens.operators.topk import top_k_per_group
from accesslens.plans.common import count_rows, stored
from accesslens.plans.notebook import robot_set
from accesslens.sources.tables import read_log_snapshot

# A reader of more different pages than this is dealt to several tasks.
READER_SLICE = 1000


# --------------------------------------------------------------------------
# Related pages

def related_pages(log: DataFrame, k: int = 10) -> DataFrame:
    """For each page of a site the ``k`` others with the most common readers.

    Readers are the addresses, robots left out, that got the page with a
    Mozilla agent and status 200. Pages with the same set of readers behave
    alike, so they are compared as one: thousands of pages that only one busy
    address has read cost no more than a single one. The pages of a very
    active reader are compared in slices, each in its own task.
    """
    reads = (log.where((F.col("status") == 200) & claims_mozilla() & F.col("remote_addr").isNotNull()
                       & (F.col("path") != ""))
             .select("site", "remote_addr", "path").distinct()
             .join(robot_set(log).distinct(), ["site", "remote_addr"], "left_anti"))
    reads = stored(reads, "page-readers")
    alike = F.struct(F.count("*").alias("readers"), F.bit_xor(F.xxhash64("remote_addr")).alias("a"),
                     F.sum(F.hash("remote_addr").cast("long")).alias("b"))
    pages = stored(reads.groupBy("site", "path").agg(alike.alias("group")), "page-groups")
    first = top_k_per_group(pages, ["site", "group"], [F.col("path").asc()], k + 1)
    examples = first.groupBy("site", "group").agg(F.array_sort(F.collect_list("path")).alias("paths"))
    examples = stored(examples, "page-examples")

    # One page stands for its group.
    heads = examples.select("site", F.col("paths")[0].alias("path"), "group")
    read = reads.join(heads, ["site", "path"]).select("site", "remote_addr", "group")
    slices = F.floor(F.count("*").over(Window.partitionBy("site", "remote_addr")) / READER_SLICE).cast("int") + 1
    read = stored(read.withColumn("slices", slices), "page-reads")
    left = read.select("site", "remote_addr", "group", F.pmod(F.hash("group"), F.col("slices")).alias("slice"))
    right = read.select("site", "remote_addr", F.col("group").alias("related"),
                        F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    common = (left.join(right, ["site", "remote_addr", "slice"]).groupBy("site", "group", "related")
              .agg(count_rows("readers")))

    # k + 1, because a page may stand in its own list.
    paths = examples.withColumnRenamed("group", "related")
    best = top_k_per_group(common.join(paths, ["site", "related"]), ["site", "group"],
                           [F.col("readers").desc(), F.col("paths")[0].asc()], k + 1)
    listed = best.select("site", "group", "readers", F.explode("paths").alias("related_path"))
    order = [F.col("readers").desc(), F.col("related_path").asc()]
    listed = top_k_per_group(listed, ["site", "group"], order, k + 1)
    others = pages.join(listed, ["site", "group"]).where("path != related_path")
    return top_k_per_group(others, ["site", "path"], order, k).select("site", "path", "related_path", "readers")


RELATED_PAGES_SQL = """
WITH robots AS (SELECT DISTINCT site, remote_addr FROM log_snapshot
                WHERE path IN ('/robots.txt', '/rss.xml') AND remote_addr IS NOT NULL),
reads AS (SELECT DISTINCT site, remote_addr, path FROM log_snapshot l
          WHERE status = 200 AND http_user_agent LIKE 'Mozilla%' AND remote_addr IS NOT NULL AND path != ''
            AND NOT EXISTS (SELECT 1 FROM robots r WHERE r.site = l.site AND r.remote_addr = l.remote_addr))
SELECT a.site, a.path, b.path AS related_path, count(*) AS readers
FROM reads a JOIN reads b ON a.site = b.site AND a.remote_addr = b.remote_addr AND a.path != b.path
GROUP BY a.site, a.path, b.path
QUALIFY row_number() OVER (PARTITION BY a.site, a.path ORDER BY count(*) DESC, b.path) <= 10
"""


# --------------------------------------------------------------------------
# Where broken links should lead

MOST_EDITS = 3
LETTERS_PER_EDIT = 5
GRAM = 3


def page_name(path: Column) -> Column:
    """A path as it is compared: lower case, without query and closing slash."""
    return F.regexp_replace(F.lower(F.substring_index(path, "?", 1)), "/+$", "")


def grams(name: Column) -> Column:
    """The different runs of three characters in a name, its ends marked."""
    padded = F.concat(F.lit("\x02\x02"), name, F.lit("\x03\x03"))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(name) + 2),
                                        lambda i: padded.substr(i, F.lit(GRAM))))


def allowed_edits(length: Column) -> Column:
    return F.least(F.lit(MOST_EDITS), F.floor(length / LETTERS_PER_EDIT)).cast("int")


def near_names(broken: DataFrame, live: DataFrame) -> DataFrame:
    """(site, name, near, edits): all pairs of a broken and a live name that
    differ in at most one of five characters, three in all.

    One edit changes at most three of a name's character runs. So two names
    that are near share one of the few rarest runs of each, and only names that
    meet there are compared. Runs that most names have are never looked up.
    """
    names = broken.select("site", "name", F.lit(True).alias("is_broken")).unionByName(
        live.select("site", "name", F.lit(False).alias("is_broken")))
    runs = stored(names.select("*", F.explode(grams(F.col("name"))).alias("gram")), "name-runs")
    common = runs.groupBy("site", "gram").agg(count_rows("n"))
    # The other name may be longer by the edits and so allow one more.
    wanted = GRAM * allowed_edits(F.length("name") + MOST_EDITS) + 1
    rare = (runs.join(common, ["site", "gram"]).groupBy("site", "name", "is_broken")
            .agg(F.array_sort(F.collect_list(F.struct("n", "gram"))).alias("runs"))
            .select("site", "name", "is_broken", F.explode(F.slice("runs", F.lit(1), wanted)).alias("run"))
            .select("site", "name", "is_broken", "run.gram"))
    rare = stored(rare, "rare-runs")
    met = (rare.where("is_broken").drop("is_broken")
           .join(rare.where("not is_broken").select("site", F.col("name").alias("near"), "gram"), ["site", "gram"])
           .where(F.abs(F.length("name") - F.length("near")) <= MOST_EDITS).select("site", "name", "near").distinct())
    edits = F.levenshtein("name", "near", MOST_EDITS)
    allowed = allowed_edits(F.greatest(F.length("name"), F.length("near")))
    return met.withColumn("edits", edits).where(F.col("edits").between(0, allowed))


def redirect_suggestions(log: DataFrame) -> DataFrame:
    """For each page whose latest answer is 404, the live page to send its
    visitors to: ``site, path, requests, suggestion, reason, edits``.

    A live page was last answered with 200. Preferred is the page with the most
    similar name (``spelling``), then one that ends in the same last part in
    another folder (``moved``); among equals the one most requested, then the
    first by name. Without either, suggestion and reason are NULL. ``requests``
    counts the 404 answers, so the links worth mending come first.
    """
    answered = log.where((F.col("path") != "") & F.col("status").isin(200, 404))
    pages = answered.groupBy("site", "path").agg(
        F.count_if(F.col("status") == 404).alias("broken"), F.count_if(F.col("status") == 200).alias("good"),
        F.max(F.struct("time", "status")).alias("latest")).withColumn("name", page_name(F.col("path")))
    pages = stored(pages, "answered-pages")
    broken = pages.where("latest.status = 404").select("site", "path", "name", F.col("broken").alias("requests"))
    best = F.min(F.struct((-F.col("good")).alias("minus"), "path")).alias("best")
    live = stored(pages.where("latest.status = 200").groupBy("site", "name").agg(best), "live-pages")

    similar = (near_names(broken.select("site", "name").distinct(), live)
               .join(live.withColumnRenamed("name", "near"), ["site", "near"])
               .groupBy("site", "name").agg(F.min(F.struct("edits", "best")).alias("similar")))
    last = F.substring_index("name", "/", -1)
    ends = live.withColumn("last", last).where(F.length("last") >= LETTERS_PER_EDIT).groupBy("site", "last").agg(
        F.min("best").alias("moved"))
    found = (broken.join(similar, ["site", "name"], "left").withColumn("last", last)
             .join(ends, ["site", "last"], "left"))
    reason = F.when(F.col("similar").isNotNull(), "spelling").when(F.col("moved").isNotNull(), "moved")
    return found.select("site", "path", "requests", F.coalesce("similar.best.path", "moved.path").alias("suggestion"),
                        reason.alias("reason"), F.col("similar.edits").alias("edits"))


# --------------------------------------------------------------------------
# Outages

def broken_since(log: DataFrame) -> DataFrame:
    """Every outage of a page: ``site, path, broken_since, last_good, repaired, requests``.

    An outage holds the 404 answers between two good ones (status 200 to 399).
    The answers of one day are put in order by one task; what a day needs to
    know of others is its last good time before and its first after.
    """
    good, broken = F.col("status").between(200, 399), F.col("status") == 404
    usable = log.where(F.col("time").isNotNull() & (F.col("path") != "") & (good | broken))
    pages = usable.where(broken).select("site", "path").distinct()
    times = (usable.join(pages, ["site", "path"], "left_semi").groupBy("site", "path", "time")
             .agg(F.max(F.when(good, F.col("time"))).alias("good"), F.count_if(broken).alias("broken"))
             .withColumn("day", utc_day("time")))
    times = stored(times, "page-times")
    days = times.groupBy("site", "path", "day").agg(F.max("good").alias("last"), F.min("good").alias("first"))
    by_day = Window.partitionBy("site", "path").orderBy("day")
    days = days.select(
        "site", "path", "day", F.max("last").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.min("first").over(by_day.rowsBetween(1, Window.unboundedFollowing)).alias("after"))
    in_day = Window.partitionBy("site", "path", "day").orderBy("time")
    last = F.max("good").over(in_day.rowsBetween(Window.unboundedPreceding, -1))
    following = F.min("good").over(in_day.rowsBetween(0, Window.unboundedFollowing))
    return (times.withColumns({"last": last, "next": following}).where("broken > 0").join(days, ["site", "path", "day"])
            .groupBy("site", "path", F.coalesce("last", "before").alias("last_good"))
            .agg(F.min("time").alias("broken_since"), F.min(F.coalesce("next", "after")).alias("repaired"),
                 F.sum("broken").alias("requests"))
            .select("site", "path", "broken_since", "last_good", "repaired", "requests"))


BROKEN_SINCE_SQL = """
WITH answers AS (SELECT site, path, time, status FROM log_snapshot WHERE time IS NOT NULL AND path != ''),
good AS (SELECT DISTINCT site, path, time FROM answers WHERE status BETWEEN 200 AND 399),
broken AS (SELECT b.site, b.path, b.time, max(g.time) AS last_good
           FROM (SELECT *, row_number() OVER () AS n FROM answers WHERE status = 404) b
           LEFT JOIN good g ON g.site = b.site AND g.path = b.path AND g.time < b.time
           GROUP BY b.site, b.path, b.time, b.n),
outages AS (SELECT site, path, last_good, min(time) AS broken_since, count(*) AS requests FROM broken GROUP BY ALL)
SELECT o.site, o.path, o.broken_since, o.last_good, min(g.time) AS repaired, o.requests
FROM outages o LEFT JOIN good g ON g.site = o.site AND g.path = o.path AND (o.last_good IS NULL OR g.time > o.last_good)
GROUP BY ALL
"""


def run_related_pages(spark: SparkSession, folder: str) -> DataFrame:
    return related_pages(read_log_snapshot(spark, folder))


def run_redirect_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    return redirect_suggestions(read_log_snapshot(spark, folder))


def run_broken_since(spark: SparkSession, folder: str) -> DataFrame:
    return broken_since(read_log_snapshot(spark, folder))
