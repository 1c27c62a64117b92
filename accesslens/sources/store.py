"""A versioned snapshot store with atomic publish.

The snapshot is never rewritten in place. Data lives in immutable
*segments* (Parquet folders partitioned by ``site`` and a time period); a
*version* is a small JSON manifest naming the segments that make up the
snapshot plus its per-site high-water marks. Publishing writes the segment
first and the manifest last, and a manifest is created only if its name is
still free, so:

* readers always see a complete old or new version, never a partial one;
* a run stopped at any point leaves at most unreferenced segments behind,
  and the previous version stays readable and unchanged;
* if it had finished its segments, the next run over the same files publishes
  them instead of writing them again;
* a new version never overwrites the folder it reads from;
* of two runs that build on the same version, one publishes and the other is
  told so and starts again from what the first left.

Layout under ``root``::

    segments/<id>/site=<s>/month=<yyyy-mm-01>/part-*.parquet   (layout "month")
    segments/<id>/site=<s>/day=<yyyy-mm-dd>/part-*.parquet     (layout "day")
    versions/v00000001.json      {"segments": [...], "marks": {...}, ...}
    finished/<run>.json          segments that a run has written, published or not

The default ``month`` layout keeps the number of folders small and sorts rows
by time inside every file, so a date-range filter on ``time`` (pushed to the
Parquet reader) skips row groups of other days; ``day`` folders prune days
by directory. Readers get both ``day`` and ``month`` columns either way.

Works on any Hadoop file system (HDFS, S3A, ABFS, local) through the
session's Hadoop configuration.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.functions.timecols import utc_day
from accesslens.schema import LATER_FIELDS, SITE_SNAPSHOT_COLUMNS

LAYOUTS = ("month", "day")
# Spark's name for the folder of rows without a time.
NO_PERIOD = "__HIVE_DEFAULT_PARTITION__"

_DATA_FIELDS = [
    T.StructField("remote_addr", T.StringType()),
    T.StructField("remote_user", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("status", T.ShortType()),
    T.StructField("body_bytes_sent", T.IntegerType()),
    T.StructField("http_referer", T.StringType()),
    T.StructField("http_user_agent", T.StringType()),
    T.StructField("http_x_forwarded_for", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("protocol", T.StringType()),
]


def stored_schema(layout: str, later: Sequence[str] = ()) -> T.StructType:
    """Schema of a segment: the 11 columns, those of ``later`` formats, then
    partition columns."""
    return T.StructType(_DATA_FIELDS + [T.StructField(c, LATER_FIELDS[c]) for c in later] + [T.StructField("site", T.StringType()),
                                        T.StructField(layout, T.DateType())])


def with_periods(df: DataFrame) -> DataFrame:
    """Add ``day`` (UTC date of ``time``) and ``month`` (its first day)."""
    out = df if "day" in df.columns else df.withColumn("day", utc_day("time"))
    return out if "month" in out.columns else out.withColumn("month", F.trunc("day", "month"))


def laid_out(rows: DataFrame, layout: str, distinct: bool = False) -> DataFrame:
    """The rows of a segment, dealt out and sorted as its files hold them."""
    rows = rows.select(*SITE_SNAPSHOT_COLUMNS, *(c for c in LATER_FIELDS if c in rows.columns))
    if distinct:
        rows = rows.repartitionByRange("site", "time", "remote_addr", "path").distinct()
    out = with_periods(rows).drop("month" if layout == "day" else "day")
    return (out if distinct else out.hint("rebalance", "site", layout)).sortWithinPartitions("site", layout, "time")


class VersionTaken(RuntimeError):
    """Another run published a version since this one read the store."""


FILE_SUMMARY = "site string, file_name string, damaged boolean, max_micros long, lines long, content decimal(30,0), days array<date>"


@dataclass
class Version:
    number: int
    segments: list[str]
    marks: dict[str, str | None]
    deduped: bool
    files: str | None = None
    note: str = ""
    layout: str = "day"
    later: list[str] = field(default_factory=list)

    @property
    def columns(self) -> list[str]:
        """The columns of the snapshot's rows."""
        return [*SITE_SNAPSHOT_COLUMNS, *self.later]

    def mark_of(self, site: str) -> dt.datetime | None:
        v = self.marks.get(site)
        return dt.datetime.fromisoformat(v) if v else None

    def to_json(self) -> str:
        return json.dumps({"version": self.number, "segments": self.segments,
                           "marks": self.marks, "deduped": self.deduped,
                           "files": self.files, "note": self.note,
                           "layout": self.layout, "later": self.later},
                          indent=1, sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "Version":
        d = json.loads(text)
        return Version(d["version"], d["segments"], d["marks"], d["deduped"],
                       d.get("files"), d.get("note", ""), d.get("layout", "day"), d.get("later", []))


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str, layout: str = "month"):
        if layout not in LAYOUTS:
            raise ValueError(f"layout must be one of {LAYOUTS}")
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)
        current = self.current()
        self.layout = current.layout if current is not None else layout

    # -- file-system helpers --------------------------------------------------
    def _p(self, rel: str):
        return self._Path(f"{self.root}/{rel}")

    def _read_text(self, rel: str) -> str:
        stream = self._fs.open(self._p(rel))
        try:
            reader = self.spark._jvm.java.io.BufferedReader(
                self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def _create_text(self, rel: str, text: str) -> None:
        """Create a small file whole or not at all; fails if it exists (the
        publish race guard). It is written under another name and renamed."""
        folder, _, name = rel.rpartition("/")
        draft, target = self._p(f"{folder}/.{uuid.uuid4().hex}-{name}"), self._p(rel)
        out = self._fs.create(draft, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        conf = self.spark._jsc.hadoopConfiguration()
        no_overwrite = self.spark._sc._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        hadoop.FileContext.getFileContext(self._fs.getUri(), conf).rename(
            self._fs.makeQualified(draft), self._fs.makeQualified(target), no_overwrite)

    # -- versions --------------------------------------------------------------
    def newest(self, folder: str) -> int:
        """The number of the newest manifest in a folder under the root, 0 if none."""
        return max(self.version_numbers(folder), default=0)

    def version_numbers(self, folder: str = "versions") -> list[int]:
        d = self._p(folder)
        if not self._fs.exists(d):
            return []
        names = [s.getPath().getName() for s in self._fs.listStatus(d)]
        return sorted(int(n[1:9]) for n in names if n.startswith("v") and n.endswith(".json"))

    def current(self) -> Version | None:
        newest = self.newest("versions")
        return self.version(newest) if newest else None

    def version(self, number: int) -> Version:
        return Version.from_json(self._read_text(f"versions/v{number:08d}.json"))

    def segment_path(self, seg: str) -> str:
        return seg if "/" in seg else f"{self.root}/segments/{seg}"

    def read(self, version: Version | None = None, segments: list[str] | None = None) -> DataFrame | None:
        """The published snapshot: ``site``, the 11 columns, those of later formats
        that it has, ``day``, ``month``; or only some of its segments."""
        version = version or self.current()
        if version is None:
            return None
        frames = [self.read_segment(s, version.layout, version.later) for s in (version.segments if segments is None else segments)]
        if not frames:
            empty = self.spark.createDataFrame([], stored_schema("day", version.later))
            return with_periods(empty).select(*version.columns, "day", "month")
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def read_segment(self, seg: str, layout: str | None = None, later: Sequence[str] = ()) -> DataFrame:
        layout = layout or self.layout
        columns = [*SITE_SNAPSHOT_COLUMNS, *later]
        if seg.startswith("external:"):
            data = self.spark.read.parquet(seg[len("external:"):])
            data = data.withColumns({c: F.lit(None).cast(LATER_FIELDS[c]) for c in later if c not in data.columns})
            return with_periods(data.select(*columns)).select(*columns, "day", "month")
        path = self.segment_path(seg)
        data = (self.spark.read.schema(stored_schema(layout, later)).option("basePath", path)
                .parquet(path))
        return with_periods(data).select(*columns, "day", "month")

    def latest_rows(self, seg: str) -> DataFrame:
        """The rows of a segment that this store wrote, without folders of periods in
        which no site has its latest time: enough to find the high-water marks."""
        sites = [s.getPath() for s in self._fs.listStatus(self._Path(self.segment_path(seg))) if s.isDirectory()]
        periods = [[p.getPath().getName().partition("=")[2] for p in self._fs.listStatus(s)] for s in sites]
        latest = {max(dated) for names in periods if (dated := [n for n in names if n != NO_PERIOD])}
        column = F.col(self.layout)
        return self.read_segment(seg).where(column.isin([dt.date.fromisoformat(d) for d in latest]) | column.isNull())

    # -- writing ---------------------------------------------------------------
    def write_segment(self, rows: DataFrame, seg: str | None = None,
                      layout: str | None = None, mode: str = "errorifexists",
                      distinct: bool = False) -> str:
        """Write rows (``site`` + 11 columns, and those of later formats that they
        have) as a segment; return its id. ``distinct`` writes equal rows once.

        The ``rebalance`` hint lets AQE split a hot site-period into several
        files and merge small ones, so file sizes stay even whatever the
        skew; rows are sorted by time inside each file. Distinct rows are dealt
        out by ranges of time instead: equal rows meet there, so that finding
        them and laying out the files takes one shuffle.
        """
        layout = layout or self.layout
        seg = seg or f"s{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"
        (laid_out(rows, layout, distinct)
         .write.mode(mode).option("compression", "zstd")
         .partitionBy("site", layout).parquet(self.segment_path(seg)))
        return seg

    def write_files(self, summary: DataFrame, name: str | None = None) -> str:
        """Store what a run found about each file it read; return the name."""
        name = name or uuid.uuid4().hex
        summary.write.mode("overwrite").parquet(f"{self.root}/files/{name}")
        return name

    def read_files(self, name: str) -> DataFrame:
        """What :func:`file_summary` found about each file that a run read."""
        return self.spark.read.schema(FILE_SUMMARY).parquet(f"{self.root}/files/{name}")

    def note_finished(self, run: str, segments: list[str]) -> None:
        """Note that ``run`` has completely written ``segments``."""
        try:
            self._create_text(f"finished/{run}.json", json.dumps(segments))
        except Py4JJavaError:
            if not self._fs.exists(self._p(f"finished/{run}.json")):
                raise

    def finished(self, run: str) -> list[str]:
        """The segments that ``run`` has written, if they are all still there."""
        if not self._fs.exists(self._p(f"finished/{run}.json")):
            return []
        segments = json.loads(self._read_text(f"finished/{run}.json"))
        whole = all(self._fs.exists(self._Path(f"{self.segment_path(s)}/_SUCCESS")) for s in segments)
        return segments if whole else []

    def publish(self, segments: list[str], marks: dict[str, dt.datetime | None],
                deduped: bool, files: str | None = None,
                note: str = "", layout: str | None = None, after: int | None = None,
                later: Sequence[str] = ()) -> Version:
        """Make ``segments`` the current snapshot by creating the next manifest.
        ``files`` names the summary of the files that the run read. ``after`` is
        the version that the run built on (0: none); if there is a newer one by
        now, its rows would be lost, so :class:`VersionTaken` is raised. ``later``
        names columns of later formats, which newer versions keep."""
        newest = self.newest("versions")
        after = newest if after is None else after
        if newest != after:
            raise VersionTaken(f"version {newest} appeared after version {after} was read")
        number = after + 1
        known = self.version(after).later if after else []
        version = Version(number, list(segments),
                          {k: (v.isoformat() if v else None) for k, v in sorted(marks.items())},
                          deduped, files, note, layout or self.layout,
                          [*known, *(c for c in later if c not in known)])
        try:
            self._create_text(f"versions/v{number:08d}.json", version.to_json())
        except Py4JJavaError as e:
            if number in self.version_numbers():
                raise VersionTaken(f"version {number} appeared meanwhile") from e
            raise
        return version

    def adopt(self, snapshot_path: str, marks: dict[str, dt.datetime | None],
              deduped: bool = False) -> Version:
        """Publish an existing Parquet snapshot (``site`` + 11 columns) as the
        first version without copying it."""
        return self.publish([f"external:{snapshot_path}"], marks, deduped,
                            note="adopted existing snapshot")


def site_marks(snapshot: DataFrame) -> dict[str, dt.datetime | None]:
    """Largest non-NULL ``time`` per site that has rows (NULL if none).

    One row per site comes back to the driver; the marks become literal
    filters on the new lines, which Spark pushes down to the scan.
    """
    rows = snapshot.groupBy("site").agg(
        F.unix_micros(F.max("time")).alias("mark")).collect()
    return {r["site"]: from_micros(r["mark"]) for r in rows}


def from_micros(micros: int | None) -> dt.datetime | None:
    """An aware UTC datetime from epoch microseconds (exact, zone-independent)."""
    if micros is None:
        return None
    return (dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
            + dt.timedelta(microseconds=int(micros)))
