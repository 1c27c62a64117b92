"""A stored daily summary of the log, brought up to date after each ingest.

Reports over long ranges read the summary (requests and bytes by site, day,
path and status) instead of the log. A refresh reads only the rows that the
store gained since the last one: whole new segments, or, if the store was
rewritten meanwhile, the rows after each site's former high-water mark. It
writes anew only the days that have such rows; a small manifest, published
like the store's own, notes which run has the valid rows of a day.

Exact duplicate rows count once, as they do in a de-duplicated store. If late
lines came by a stream and the store was rewritten before the next refresh,
``rebuild`` makes the summary afresh. De-duplicate an adopted snapshot before the
first refresh: else that refresh and the next append both compare all its rows.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions.timecols import utc_day
from accesslens.plans.common import count_rows
from accesslens.plans.ingest import adopt_snapshot, after_mark, nightly_ingest, published
from accesslens.plans.quality import dedupe_snapshot
from accesslens.schema import SITE_SNAPSHOT_COLUMNS
from accesslens.session import scratch_dir
from accesslens.sources.store import SnapshotStore, Version
from accesslens.sources.tables import read_log_lines, table_path

KEYS = ["site", "day", "path", "status"]
SUMMARY = "day date, path string, status smallint, requests long, bytes long, run string, site string"


def summarise(rows: DataFrame) -> DataFrame:
    """``site, day, path, status, requests, bytes`` of distinct log rows."""
    return rows.groupBy("site", utc_day("time").alias("day"), "path", "status").agg(
        count_rows("requests"), F.coalesce(F.sum("body_bytes_sent"), F.lit(0)).cast("long").alias("bytes"))


class DailyRollup:
    """The summary of a store, kept in the store's ``rollup`` folder."""

    def __init__(self, store: SnapshotStore):
        self.store, self.spark = store, store.spark
        self.root = f"{store.root}/rollup"

    def _state(self) -> dict | None:
        newest = self.store.newest("rollup/versions")
        return json.loads(self.store._read_text(f"rollup/versions/v{newest:08d}.json")) if newest else None

    def _gained(self, state: dict | None, version: Version) -> DataFrame:
        """The store's rows that the summary doesn't have yet."""
        if state is None:
            rows = self.store.read(version)
        elif set(state["segments"]) <= set(version.segments):
            rows = self.store.read(version, [s for s in version.segments if s not in state["segments"]])
        else:
            marks = {s: dt.datetime.fromisoformat(m) if m else None for s, m in state["marks"].items()}
            rows = self.store.read(version).where(after_mark(marks) | ~F.col("site").isin(list(marks)))
        rows = rows.select(*SITE_SNAPSHOT_COLUMNS)
        # Dealt out first, because a task can't hold the distinct rows of all that it reads.
        return rows if version.deduped else rows.repartition("site", "time", "remote_addr", "path").distinct()

    def refresh(self) -> list[tuple[str, dt.date | None]]:
        """Add what the store gained; return the site-days that were written."""
        version, state = self.store.current(), self._state()
        if version is None or (state and state["version"] == version.number):
            return []
        run = uuid.uuid4().hex
        gained = f"{self.root}/gained/{run}"
        summarise(self._gained(state, version)).write.parquet(gained)
        gained = self.spark.read.schema("site string, day date, path string, status smallint, "
                                        "requests long, bytes long").parquet(gained)
        # One row per site and calendar day at most.
        touched = [(r.site, r.day) for r in gained.select("site", "day").distinct().collect()]
        days = {(s, d): r for s, d, r in state["days"]} if state else {}
        if touched:
            old = self._read([(s, d and d.isoformat(), days.get((s, d and d.isoformat()))) for s, d in touched])
            merged = gained.unionByName(old).groupBy(*KEYS).agg(
                F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"))
            (merged.hint("rebalance", "site").sortWithinPartitions("site", "day", "path")
             .write.partitionBy("site").parquet(f"{self.root}/days/run={run}"))
            days |= {(s, d and d.isoformat()): run for s, d in touched}
        self._publish(version, [[*k, r] for k, r in days.items()], state)
        return touched

    def rebuild(self) -> None:
        """Make the summary afresh from the store's current version."""
        version, state = self.store.current(), self._state()
        run = uuid.uuid4().hex
        rows = self._gained(None, version)
        summarise(rows).write.partitionBy("site").parquet(f"{self.root}/days/run={run}")
        written = self.spark.read.schema(SUMMARY).parquet(f"{self.root}/days").where(F.col("run") == run)
        days = [[r.site, r.day and r.day.isoformat(), run] for r in written.select("site", "day").distinct().collect()]
        self._publish(version, days, state)

    def _publish(self, version: Version, days: list, state: dict | None) -> None:
        number = (state["number"] if state else 0) + 1
        self.store._create_text(f"rollup/versions/v{number:08d}.json", json.dumps({
            "number": number, "version": version.number, "segments": version.segments, "marks": version.marks,
            "days": days}))

    def _read(self, days: list) -> DataFrame:
        """The rows of the given (site, day, run); a day without a run has none yet."""
        days = [d for d in days if d[2]]
        columns = [*KEYS, "requests", "bytes"]
        if not days:
            return self.spark.createDataFrame([], SUMMARY).select(*columns)
        wanted = self.spark.createDataFrame(days, "s string, d string, r string")
        rows = self.spark.read.schema(SUMMARY).parquet(f"{self.root}/days")
        return rows.join(F.broadcast(wanted), (rows["run"] == F.col("r")) & (rows["site"] == F.col("s"))
                         & rows["day"].eqNullSafe(F.col("d").cast("date")), "left_semi").select(*columns)

    def read(self) -> DataFrame:
        """The summary: ``site, day, path, status, requests, bytes``."""
        state = self._state()
        return self._read(state["days"] if state else [])


def run_refresh_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the snapshot, append the night's lines and bring the summary up to date."""
    store = SnapshotStore(spark, scratch_dir(spark, "rollup"))
    adopt_snapshot(spark, store, table_path(folder, "log_snapshot"))
    dedupe_snapshot(spark, published(store), store)
    rollup = DailyRollup(store)
    rollup.refresh()
    nightly_ingest(spark, read_log_lines(spark, folder), store, bootstrap_missing=False)
    rollup.refresh()
    return rollup.read()
