"""Continuous ingest: append each arriving log file to the snapshot once.

Unlike the nightly job there is no time mark: late lines, lines at the mark
and lines without a time are kept. What keeps the snapshot free of
duplicates is that each micro-batch is grouped together with the published
rows of the days that it has lines of, found while its files are checked.

Each micro-batch becomes one segment named after its feed and batch id (two
feeds into one store both count from 0) and is published as a new store version, so a batch that is retried after a
failure either finds itself already published (and does nothing) or
rewrites its own segment - every file is applied exactly once. The file
source's checkpoint remembers which files were read across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.schema import SITE_SNAPSHOT_COLUMNS
from accesslens.session import scratch_dir
from accesslens.sources.rawlog import accepted_lines, file_summary, to_snapshot_rows
from accesslens.sources.store import SnapshotStore, VersionTaken, from_micros, site_marks
from accesslens.sources.tables import read_log_snapshot
from accesslens.streaming.sources import line_feed_stream


def seed_store(store: SnapshotStore, snapshot: DataFrame) -> None:
    """Publish the distinct rows of an existing snapshot as the base version."""
    if store.current() is not None:
        return
    seg = store.write_segment(snapshot.select(*SITE_SNAPSHOT_COLUMNS), distinct=True)
    store.publish([seg], site_marks(store.latest_rows(seg)), deduped=True,
                  note="stream ingest base")


def feed_of(batch: DataFrame) -> str:
    """The id of the stream that a micro-batch belongs to. Its checkpoint keeps
    it over restarts; a new checkpoint gets a new one."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def append_batch(store: SnapshotStore, batch: DataFrame, batch_id: int, feed: str) -> bool:
    """Apply one micro-batch of raw lines; True if a version was published. If
    another run publishes meanwhile, the batch is compared with its rows too."""
    while True:
        try:
            return _append(store, batch, batch_id, feed)
        except VersionTaken:
            continue


def _append(store: SnapshotStore, batch: DataFrame, batch_id: int, feed: str) -> bool:
    seg_id = f"b{feed}-{batch_id:012d}"
    current = store.current()
    if current is not None and seg_id in current.segments:
        return False
    files = store.read_files(store.write_files(file_summary(batch), seg_id))
    rows = to_snapshot_rows(accepted_lines(batch, files.where("damaged"))).withColumn("stored", F.lit(False))
    if current is not None:
        days = [r[0] for r in files.where("NOT damaged").select(F.explode("days")).distinct().collect()]
        months = {d.replace(day=1) for d in days}  # by month, whole folders are skipped
        existing = store.read(current).where((F.col("month").isin(months) & F.col("day").isin(days)) | F.col("month").isNull())
        rows = rows.unionByName(existing.select(*SITE_SNAPSHOT_COLUMNS, F.lit(True).alias("stored")))
    # Equal rows meet in one shuffle, and a group with a stored row adds nothing. Rows are
    # dealt out first, because a task can't hold the distinct rows of all that it reads.
    rows = (rows.repartition("site", "time", "remote_addr", "path").groupBy(*SITE_SNAPSHOT_COLUMNS)
            .agg(F.max("stored").alias("stored")).where("NOT stored"))
    store.write_segment(rows, seg=seg_id, mode="overwrite")
    marks = {s: (current.mark_of(s) if current else None)
             for s in (current.marks if current else {})}
    latest = files.where("NOT damaged").groupBy("site").agg(F.max("max_micros").alias("mark"))
    for r in latest.where("mark IS NOT NULL").collect():
        m = from_micros(r["mark"])
        if marks.get(r["site"]) is None or m > marks[r["site"]]:
            marks[r["site"]] = m
    segments = (list(current.segments) if current else []) + [seg_id]
    # A batch adds no duplicates, but those of an adopted snapshot are still there.
    store.publish(segments, marks, deduped=current.deduped if current else True, files=seg_id,
                  note=f"stream batch {batch_id}", after=current.number if current else 0)
    return True


def start_stream_ingest(lines: DataFrame, store: SnapshotStore, checkpoint: str,
                        available_now: bool = True):
    """Run the ingest over a stream of raw lines into ``store``."""
    query = (lines.writeStream
             .foreachBatch(lambda batch, batch_id: append_batch(store, batch, batch_id, feed_of(batch)))
             .option("checkpointLocation", checkpoint))
    query = query.trigger(availableNow=True) if available_now else query
    handle = query.start()
    if available_now:
        handle.awaitTermination()
    return handle


def run_ingest_stream_files(spark: SparkSession, folder: str) -> DataFrame:
    """Seed a store with the snapshot, stream the ``log_lines`` table's files
    into it, then restart the stream to show no file is read twice."""
    work = scratch_dir(spark, "stream-ingest")
    store = SnapshotStore(spark, f"{work}/store")
    seed_store(store, read_log_snapshot(spark, folder))
    for _ in range(2):
        start_stream_ingest(line_feed_stream(spark, folder, glob="log_lines.parquet"),
                            store, f"{work}/checkpoint")
    return store.read().select(*SITE_SNAPSHOT_COLUMNS)
