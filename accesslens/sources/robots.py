"""The stored set of client addresses taken for robots.

Reports leave out every address that ever fetched the robots file or the feed.
Kept as a table, the set need not be read from the whole log each time, and
live streams can add to it what they find. Every writer has a part of its own
and replaces only that, so a batch that runs again does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.plans.common import ROBOT_PATHS

SCHEMA = "site string, remote_addr string, part string"


class RobotSet:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def put(self, part: str, addresses: DataFrame) -> None:
        """Store ``site, remote_addr`` as the named part of the set."""
        (addresses.select("site", "remote_addr").distinct()
         .write.mode("overwrite").parquet(f"{self.root}/part={part}"))

    def read(self, without: str | None = None) -> DataFrame:
        """The distinct ``site, remote_addr`` of all parts, or of all but one."""
        found = self.spark.read.schema(SCHEMA).parquet(self.root)
        if without is not None:
            found = found.where(found["part"] != without)
        return found.select("site", "remote_addr").distinct()

    def part(self, name: str) -> DataFrame:
        """What one writer has put into the set."""
        return self.spark.read.schema("site string, remote_addr string").parquet(f"{self.root}/part={name}")


def seeded_robots(spark: SparkSession, root: str, log: DataFrame) -> RobotSet:
    """A new set with the robots of a log. A row without an address stays in it:
    by SQL's NOT IN rule it empties the reports of its site."""
    robots = RobotSet(spark, root)
    robots.put("log", log.where(log["path"].isin(ROBOT_PATHS)))
    return robots
