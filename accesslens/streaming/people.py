"""Live page counts for people only.

An address counts as a person until it fetches the robots file or the feed.
Then its earlier requests have to be taken back, whenever they came. So each
micro-batch is first stored as visits (site, address, page, number); the page
counts change by the visits of people in the batch, less all earlier visits of
addresses that this batch shows to be robots. A batch costs as much as it
brings; earlier visits are read only for new robots.

All that a batch writes is named after it. A batch that runs again replaces its
own tables and looks only at those of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions.agents import claims_mozilla
from accesslens.plans.common import ROBOT_PATHS
from accesslens.session import scratch_dir
from accesslens.sources.robots import RobotSet, seeded_robots
from accesslens.sources.tables import read_log_snapshot
from accesslens.streaming.reports import parsed_stream
from accesslens.streaming.sources import line_feed_stream

VISITS = "site string, remote_addr string, path string, requests long, epoch long"
PAGES = "site string, path string, requests long, epoch long"


class HumanPages:
    """Page counts kept in ``root``; robots go to, and come from, ``robots``."""

    def __init__(self, spark: SparkSession, root: str, robots: RobotSet, feed: str = "people"):
        self.spark, self.root, self.robots, self.feed = spark, root.rstrip("/"), robots, feed

    def _write(self, rows: DataFrame, table: str, epoch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{table}/epoch={epoch}")

    def apply(self, lines: DataFrame, epoch: int) -> None:
        """Count one micro-batch of well-formed lines."""
        asks_as_robot = F.col("path").isin(ROBOT_PATHS)
        visits = (lines.where("remote_addr IS NOT NULL AND path != ''").groupBy("site", "remote_addr", "path")
                  .agg(F.count_if(claims_mozilla()).alias("requests"))
                  .where((F.col("requests") > 0) | asks_as_robot))
        self._write(visits, "visits", epoch)
        visits = self.spark.read.schema(VISITS).parquet(f"{self.root}/visits")
        batch, earlier = visits.where(F.col("epoch") == epoch), visits.where(F.col("epoch") < epoch)

        part = f"{self.feed}-{epoch}"
        known, address = self.robots.read(without=part), ["site", "remote_addr"]
        self.robots.put(part, batch.where(asks_as_robot).join(known, address, "left_anti"))
        new = self.robots.part(part)
        more = batch.join(self.robots.read(), address, "left_anti")
        less = earlier.join(new, address, "left_semi").withColumn("requests", -F.col("requests"))
        changes = more.unionByName(less).groupBy("site", "path").agg(F.sum("requests").alias("requests"))
        self._write(changes.where("requests != 0"), "pages", epoch)

    def read(self) -> DataFrame:
        """``site, path, requests`` of all pages that people asked for so far."""
        pages = self.spark.read.schema(PAGES).parquet(f"{self.root}/pages")
        return pages.groupBy("site", "path").agg(F.sum("requests").alias("requests")).where("requests > 0")


def count_human_pages(lines: DataFrame, pages: HumanPages, checkpoint: str, available_now: bool = True):
    """Keep ``pages`` up to date with a stream of raw lines."""
    query = (parsed_stream(lines).writeStream.foreachBatch(pages.apply)
             .option("checkpointLocation", checkpoint))
    handle = (query.trigger(availableNow=True) if available_now else query).start()
    if available_now:
        handle.awaitTermination()
    return handle


def run_stream_human_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the ``log_lines`` table's files as they are read, after the robots of the stored log."""
    work = scratch_dir(spark, "human-pages")
    robots = seeded_robots(spark, f"{work}/robots", read_log_snapshot(spark, folder))
    pages = HumanPages(spark, f"{work}/pages", robots)
    lines = line_feed_stream(spark, folder, glob="log_lines.parquet", max_files_per_trigger=16)
    count_human_pages(lines, pages, f"{work}/checkpoint")
    return pages.read()
