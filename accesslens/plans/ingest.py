"""Nightly ingest: raw log lines -> de-duplicated Parquet snapshot.

Rules kept from the original job:

* **Bootstrap** (a site without snapshot): every line of every undamaged file
  becomes a row, exact duplicates kept.
* **Append** (a site with snapshot): only lines whose ``time`` is strictly
  after the site's high-water mark (its largest snapshot time) are added,
  then the whole result is de-duplicated over all 12 columns. Lines at the
  mark second, older lines and NULL times are dropped for good.
* A file with any damaged line is left out whole and listed.

At scale the append does not have to rewrite the snapshot every night: new
rows have ``time > mark`` and old rows do not, so the two sets are disjoint
and ``distinct(old + new) = distinct(old) + distinct(new)``. Once a version
is known to be de-duplicated, a night only writes ``distinct(new)`` as a new
segment; the first append after a bootstrap rewrites once.
"""

from __future__ import annotations

import datetime as dt
import time as _time
from dataclasses import dataclass

from pyspark import InheritableThread
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions.request import split_request
from accesslens.schema import LATER_FIELDS, SITE_SNAPSHOT_COLUMNS
from accesslens.session import scratch_dir, setting
from accesslens.sources.rawlog import accepted_lines, file_summary, parse_lines, read_log_files, to_snapshot_rows
from accesslens.sources.store import SnapshotStore, Version, VersionTaken, from_micros, site_marks
from accesslens.sources.tables import read_log_lines, read_log_snapshot, read_table, table_path


# How often a run starts again because others published in between.
MOST_TRIES = 5


def after_mark(marks: dict[str, dt.datetime | None], site: str = "site",
               ts: str = "time") -> Column:
    """``time > mark`` of the row's site; false for sites without a mark.

    The marks are literals (one per site), so the filter reaches the scan.
    """
    cond = F.lit(False)
    for s, mark in sorted(marks.items()):
        if mark is not None:
            cond = F.when(F.col(site) == s, F.col(ts) > F.lit(mark)).otherwise(cond)
    return F.coalesce(cond, F.lit(False))


@dataclass
class IngestResult:
    version: Version
    files: DataFrame
    wrote_segment: bool

    @property
    def rejected_files(self) -> list[str]:
        """Names of the files left out, read to the driver when asked for."""
        return sorted(r[0] for r in self.files.where("damaged").select("file_name").distinct().collect())


class StopRequested(RuntimeError):
    """Raised by the ``stop_after_write`` drill hook."""


def nightly_ingest(spark: SparkSession, lines: DataFrame, store: SnapshotStore,
                   bootstrap_missing: bool = True, stop_after_write: bool = False
                   ) -> IngestResult:
    """One nightly run over ``lines`` against the store's current version.

    Sites without snapshot rows are bootstrapped when ``bootstrap_missing``;
    sites with rows get the append. The new version is published only after
    its data is completely written. A run without new rows publishes the same
    rows again, with its own list of files. If another run publishes meanwhile,
    this one starts again from the newer version. What a run has written before
    it was stopped is published by the next one over the same lines.
    """
    for _ in range(MOST_TRIES - 1):
        try:
            return _ingest(spark, lines, store, bootstrap_missing, stop_after_write)
        except VersionTaken:
            continue
    return _ingest(spark, lines, store, bootstrap_missing, stop_after_write)


def _ingest(spark: SparkSession, lines: DataFrame, store: SnapshotStore, bootstrap_missing: bool,
            stop_after_write: bool) -> IngestResult:
    current = store.current()
    marks = {s: (current.mark_of(s) if current else None)
             for s in (current.marks if current else {})}
    known = sorted(marks)
    summary = store.write_files(file_summary(lines))
    files = store.read_files(summary)
    accepted = to_snapshot_rows(accepted_lines(lines, files.where("damaged")))
    new = accepted.filter(after_mark(marks))
    boot = None
    if bootstrap_missing:
        boot = accepted.filter(~F.col("site").isin(known)) if known else accepted
    kept = list(current.segments) if current is not None and current.deduped else []
    written = _new_marks(files, marks, bootstrap_missing)
    run = _run_name(current, files, bootstrap_missing)
    added = store.finished(run)
    if not added:
        if current is not None and current.deduped:
            # The latest time of each site's files tells whether any line is new.
            payload, wanted = new, any(m and marks.get(s) and m > marks[s] for s, m in written.items())
        else:
            payload, wanted = new, current is not None or boot is None
            if current is not None:
                payload = store.read(current).select(*current.columns).unionByName(new, allowMissingColumns=True)
        # Rows of new sites keep their duplicates, so they get a segment of their own.
        booting = boot is not None and (current is None or not files.where(
            ~F.col("damaged") & ~F.col("site").isin(known)).isEmpty())
        if wanted:
            added.append(store.write_segment(payload, distinct=True))
        if booting:
            added.append(store.write_segment(boot))
        if added:
            store.note_finished(run, added)
    parts = kept + added
    if stop_after_write:
        raise StopRequested(f"stopped before publishing segment {parts[-1]}")
    new_marks = dict(marks)
    for s, m in written.items():
        candidates = [x for x in (new_marks.get(s), m) if x is not None]
        new_marks[s] = max(candidates) if candidates else None
    booted = boot is not None and bool(set(written) - set(known))
    version = store.publish(parts, new_marks, deduped=not booted, files=summary, note="nightly ingest",
                            after=current.number if current else 0)
    return IngestResult(version, files, bool(added))


def _run_name(current: Version | None, files: DataFrame, bootstrap_missing: bool) -> str:
    """A name that runs share if they add the same lines to the same version."""
    each = F.xxhash64("site", "file_name", "lines", "content").cast("decimal(20,0)")
    content = files.agg(F.sum(each)).first()[0]
    return f"v{current.number if current else 0:08d}-{'all' if bootstrap_missing else 'known'}-{content}"


def _new_marks(files: DataFrame, marks, bootstrap_missing: bool) -> dict:
    """The largest line time of each site's accepted files. Sites whose rows all
    lack a time get no mark, and neither do new sites unless they are bootstrapped."""
    rows = files.where("NOT damaged").groupBy("site").agg(F.max("max_micros").alias("mark")).collect()
    return {r["site"]: from_micros(r["mark"]) for r in rows
            if (marks[r["site"]] is not None if r["site"] in marks else bootstrap_missing)}


def nightly_job(spark: SparkSession, log_location: str, store_location: str,
                log_format: str = "files") -> IngestResult:
    """The scheduled entry point: ingest the logs at ``log_location`` into the
    store at ``store_location`` (bootstrap sites without snapshot, append
    the rest) and publish.

    ``log_format`` is ``files`` for rotated text files laid out as
    ``<site>/access-<server>.log-YYYYMMDD`` or ``lines`` for a Parquet table
    of ``site, file_name, line_no, line``.
    """
    if log_format == "files":
        lines = read_log_files(spark, log_location)
    elif log_format == "lines":
        lines = spark.read.parquet(log_location)
    else:
        raise ValueError(f"unknown log format {log_format!r}")
    return nightly_ingest(spark, lines, SnapshotStore(spark, store_location))


def adopt_snapshot(spark: SparkSession, store: SnapshotStore, snapshot_path: str) -> Version:
    """Publish an existing snapshot as the store's first version."""
    snap = spark.read.parquet(snapshot_path)
    return store.adopt(snapshot_path, site_marks(snap), deduped=False)


def published(store: SnapshotStore) -> DataFrame:
    """The current snapshot in the 12-column layout (``site`` first)."""
    return store.read().select(*SITE_SNAPSHOT_COLUMNS)


# --------------------------------------------------------------------------
# Weeks that another system has parsed, in a wider format

def append_parsed(store: SnapshotStore, rows: DataFrame) -> Version:
    """Add parsed log rows to the store's snapshot by the rule of the nightly
    append: only those strictly after their site's high-water mark, each once.

    ``rows`` may have columns of later formats. The snapshot has them from then
    on, NULL in its older rows, and rows that differ there only are all kept.
    Reports go on by column names. The new version is published once its data
    is complete; without new rows the current one stays.
    """
    while True:
        try:
            return _append_parsed(store, rows)
        except VersionTaken:
            continue


def _append_parsed(store: SnapshotStore, rows: DataFrame) -> Version:
    current = store.current()
    if current is None:
        raise ValueError("the store has no snapshot yet")
    later = [c for c in LATER_FIELDS if c in rows.columns]
    marks = {s: current.mark_of(s) for s in current.marks}
    new = rows.select(*SITE_SNAPSHOT_COLUMNS, *later).where(after_mark(marks))
    if new.isEmpty() and current.deduped and set(later) <= set(current.later):
        return current
    # Old and new rows are disjoint by time, so a snapshot without duplicates is left as it is.
    added = store.write_segment(new, distinct=True)
    parts = [*current.segments, added]
    if not current.deduped:
        old = store.write_segment(store.read(current).select(*current.columns), distinct=True)
        parts = [old, added]
    latest = site_marks(store.read_segment(added))
    return store.publish(parts, marks | latest, deduped=True, note="later weeks", after=current.number, later=later)


# --------------------------------------------------------------------------
# Replaying delivered nights in order

ROTATION_DATE = r"(\d{8})$"
MOST_OPEN_NIGHTS = "64"


def rotation_dates(lines: DataFrame) -> list[str]:
    """Distinct rotation dates (YYYYMMDD at the end of file names), sorted.
    One value per night comes back to the driver."""
    d = F.regexp_extract("file_name", ROTATION_DATE, 1)
    return sorted(r[0] for r in lines.select(d.alias("d")).distinct().collect() if r[0])


def replay_nights(spark: SparkSession, lines: DataFrame, store: SnapshotStore
                  ) -> list[IngestResult]:
    """Run the nightly ingest once per rotation date, in date order, each run
    using the mark the previous one left (as the daily timer would).

    The lines are first stored in a folder for each night, so that a night reads
    its own lines only.
    """
    folder = scratch_dir(spark, "nights")
    dated = lines.withColumn("_night", F.regexp_extract("file_name", ROTATION_DATE, 1)).where("_night != ''")
    # With a file open for each night, a task needn't sort its lines by night first.
    with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", MOST_OPEN_NIGHTS):
        dated.write.partitionBy("_night").parquet(folder)
    nights = spark.read.schema(dated.schema).parquet(folder)
    return [nightly_ingest(spark, nights.where(F.col("_night") == d).select(*lines.columns), store, bootstrap_missing=False)
            for d in rotation_dates(lines)]


# --------------------------------------------------------------------------
# Recovery drill: stop a run, run again

def _cancel_during_write(spark: SparkSession, work, group: str, delay_s: float) -> bool:
    """Run ``work`` in a thread under a job group and cancel the group after
    ``delay_s`` seconds. True if the work was interrupted."""
    outcome = {}

    def target():
        spark.sparkContext.setJobGroup(group, "ingest drill", interruptOnCancel=True)
        try:
            work()
            outcome["done"] = True
        except Exception as exc:
            outcome["error"] = exc

    t = InheritableThread(target=target)
    t.start()
    _time.sleep(delay_s)
    spark.sparkContext.cancelJobGroup(group)
    t.join()
    return "done" not in outcome


def rerun_after_stop(spark: SparkSession, lines: DataFrame, store: SnapshotStore,
                     cancel_after_s: float = 1.0) -> list[str]:
    """Stop the nightly ingest twice (a cancelled Spark job during the run,
    then a stop after the data is written but before publishing), check the
    published version did not move, then run it to the end twice. Returns
    a log of what happened."""
    log = []
    before = store.version_numbers()
    interrupted = _cancel_during_write(
        spark, lambda: nightly_ingest(spark, lines, store, bootstrap_missing=False), "accesslens-drill", cancel_after_s)
    log.append(f"cancelled run interrupted={interrupted}")
    if interrupted and store.version_numbers() != before:
        raise AssertionError("a stopped run published a version")
    before = store.version_numbers()
    try:
        nightly_ingest(spark, lines, store, bootstrap_missing=False, stop_after_write=True)
    except StopRequested as stop:
        log.append(str(stop))
    if store.version_numbers() != before:
        raise AssertionError("a stopped run published a version")
    nightly_ingest(spark, lines, store, bootstrap_missing=False)
    log.append("full run published")
    second = nightly_ingest(spark, lines, store, bootstrap_missing=False)
    log.append(f"second run wrote_segment={second.wrote_segment}")
    return log


# --------------------------------------------------------------------------
# Late lines

def late_lines_dropped(snapshot: DataFrame, lines: DataFrame) -> DataFrame:
    """Parsed lines of accepted files that the append drops (time NULL, not
    after the site's mark, or site without mark), flagged ``in_snapshot``
    when an equal row (all 12 columns, NULL equal to NULL) is stored.

    The equality join only looks at snapshot rows from the earliest late
    time on, which on the stored layouts prunes to the last folders.
    """
    marks = site_marks(snapshot)
    rows = accepted_lines(lines).withColumns(
        dict(zip(["method", "path", "protocol"], split_request("request"))))
    late = rows.filter(~after_mark(marks))
    lo = late.agg(F.min("time")).collect()[0][0]
    cand = snapshot.select(*SITE_SNAPSHOT_COLUMNS)
    if lo is not None:
        cand = cand.filter(F.col("time").isNull() | (F.col("time") >= F.lit(lo)))
    cand = cand.distinct().withColumn("_hit", F.lit(True))
    cond = [late[c].eqNullSafe(cand[c]) for c in SITE_SNAPSHOT_COLUMNS]
    return (late.join(cand, cond, "left")
            .select(late["site"], late["file_name"], late["line_no"], late["time"],
                    F.coalesce(cand["_hit"], F.lit(False)).alias("in_snapshot")))


# --------------------------------------------------------------------------
# Audit

def ingest_audit(snapshot: DataFrame, lines: DataFrame) -> DataFrame:
    """What the append does with every line: per file its lines, how many are
    damaged, rejected with their file, late (not after the site's mark),
    repeated or added. Of equal lines the first by file and line number is the
    one added."""
    parsed = parse_lines(lines).withColumns(dict(zip(["method", "path", "protocol"], split_request("request"))))
    parsed = parsed.withColumn("late", ~after_mark(site_marks(snapshot)))
    files = parsed.groupBy("site", "file_name").agg(
        F.count("*").alias("lines"), F.count_if("damaged").alias("damaged"), F.count_if("late").alias("late"))
    broken = parsed.where("damaged").select("file_name").distinct()
    fresh = parsed.where("NOT late").join(broken, "file_name", "left_anti")
    added = (fresh.groupBy(*SITE_SNAPSHOT_COLUMNS).agg(F.min(F.struct("file_name", "line_no")).alias("first"))
             .groupBy("site", "first.file_name").agg(F.count("*").alias("added")))
    rejected = F.when(F.col("broken"), F.col("lines")).otherwise(0)
    late = F.when(F.col("broken"), 0).otherwise(F.col("late"))
    return (files.join(broken.withColumn("broken", F.lit(True)), "file_name", "left")
            .join(added, ["site", "file_name"], "left").na.fill(0, ["added"]).na.fill(False, ["broken"])
            .select("site", "file_name", "lines", "damaged", rejected.alias("rejected"), late.alias("late"),
                    (F.col("lines") - rejected - late - F.col("added")).alias("repeated"), "added"))


# --------------------------------------------------------------------------
# Runners over a folder of tables (the store goes to the checkpoint root)

def _store(spark: SparkSession, purpose: str) -> SnapshotStore:
    return SnapshotStore(spark, scratch_dir(spark, purpose))


def run_ingest_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, "bootstrap")
    nightly_ingest(spark, read_log_lines(spark, folder), store)
    return published(store)


def run_ingest_incremental(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, "incremental")
    adopt_snapshot(spark, store, table_path(folder, "log_snapshot"))
    nightly_ingest(spark, read_log_lines(spark, folder), store, bootstrap_missing=False)
    return published(store)


def run_nightly_ingest(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, "nightly")
    adopt_snapshot(spark, store, table_path(folder, "log_snapshot"))
    nightly_ingest(spark, read_log_lines(spark, folder), store)
    return published(store)


def run_ingest_rerun_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, "rerun")
    adopt_snapshot(spark, store, table_path(folder, "log_snapshot"))
    rerun_after_stop(spark, read_log_lines(spark, folder), store)
    return published(store)


def run_ingest_replay_nightly_files(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, "replay")
    adopt_snapshot(spark, store, table_path(folder, "log_snapshot"))
    replay_nights(spark, read_log_lines(spark, folder), store)
    return published(store)


def run_catch_up_history(spark: SparkSession, folder: str) -> DataFrame:
    """The whole history: the snapshot, the nightly files, then the later weeks
    that also note response times."""
    store = _store(spark, "catch-up")
    adopt_snapshot(spark, store, table_path(folder, "log_snapshot"))
    nightly_ingest(spark, read_log_lines(spark, folder), store, bootstrap_missing=False)
    version = append_parsed(store, read_table(spark, folder, "campaign_log"))
    return store.read(version).select(*version.columns)


def run_late_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    return late_lines_dropped(read_log_snapshot(spark, folder), read_log_lines(spark, folder))


def run_ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_audit(read_log_snapshot(spark, folder), read_log_lines(spark, folder))
