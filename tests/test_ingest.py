import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from accesslens.plans import ingest as ig
from accesslens.plans import lines as ln
from accesslens.schema import SITE_SNAPSHOT_COLUMNS
from accesslens.sources.store import SnapshotStore
from accesslens.sources.tables import read_log_lines, read_log_snapshot, table_path
from tests import brute


def collect(df, cols):
    return brute.norm(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_parse_and_validate_match_python_model(spark, request, which):
    folder = request.getfixturevalue(which)
    raw = brute.load_lines(folder)
    lines = read_log_lines(spark, folder)
    want_ok = {(f, n) for s, f, n, l in raw if brute.parse(l) is not None}
    want_bad = {(f, n) for s, f, n, l in raw if brute.parse(l) is None}
    got_ok = {(r[0], r[1]) for r in ln.parse_log_lines(lines).select("file_name", "line_no").collect()}
    got_bad = {(r[0], r[1]) for r in ln.validate_log_lines(lines).select("file_name", "line_no").collect()}
    assert got_ok == want_ok
    assert got_bad == want_bad


def test_split_matches_python_model(spark, odd):
    raw = brute.load_lines(odd)
    want = Counter()
    for s, f, n, l in raw:
        v = brute.parse(l)
        if v is not None:
            want[(f, n) + tuple(brute.split(v[3]))] += 1
    got = Counter(tuple(r) for r in ln.split_request_line(read_log_lines(spark, odd))
                  .select("file_name", "line_no", "method", "path", "protocol").collect())
    assert got == want


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_incremental_matches_python_model(spark, request, which, tmp_dir):
    folder = request.getfixturevalue(which)
    want = brute.norm(brute.incremental(brute.load_snapshot(folder), brute.load_lines(folder)))
    store = SnapshotStore(spark, tmp_dir)
    ig.adopt_snapshot(spark, store, table_path(folder, "log_snapshot"))
    res = ig.nightly_ingest(spark, read_log_lines(spark, folder), store, bootstrap_missing=False)
    _, bad = brute.accepted(brute.load_lines(folder))
    assert res.rejected_files == bad
    assert collect(ig.published(store), SITE_SNAPSHOT_COLUMNS) == want
    # A second run over the same lines changes nothing.
    again = ig.nightly_ingest(spark, read_log_lines(spark, folder), store, bootstrap_missing=False)
    assert not again.wrote_segment
    # It is a version of its own all the same, which knows its rejected files.
    assert again.version.number == res.version.number + 1
    assert again.rejected_files == bad
    assert collect(ig.published(store), SITE_SNAPSHOT_COLUMNS) == want


def test_bootstrap_keeps_duplicates(spark, sf0001, tmp_dir):
    acc, _ = brute.accepted(brute.load_lines(sf0001))
    want = brute.norm(brute.snapshot_row(s, v) for s, f, n, v in acc)
    store = SnapshotStore(spark, tmp_dir)
    ig.nightly_ingest(spark, read_log_lines(spark, sf0001), store)
    assert collect(ig.published(store), SITE_SNAPSHOT_COLUMNS) == want


def test_late_lines(spark, odd):
    snap = brute.load_snapshot(odd)
    m = brute.marks(snap)
    snapset = set(snap)
    acc, _ = brute.accepted(brute.load_lines(odd))
    want = Counter()
    for s, f, n, v in acc:
        if v[2] is None or m.get(s) is None or v[2] <= m[s]:
            want[(s, f, n, brute.snapshot_row(s, v) in snapset)] += 1
    got = Counter(tuple(r) for r in ig.late_lines_dropped(
        read_log_snapshot(spark, odd), read_log_lines(spark, odd))
        .select("site", "file_name", "line_no", "in_snapshot").collect())
    assert got == want


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_audit_matches_python_model(spark, request, which):
    folder = request.getfixturevalue(which)
    snap, lines = brute.load_snapshot(folder), brute.load_lines(folder)
    marks, (good, bad) = brute.marks(snap), brute.accepted(lines)
    want = {(s, f): Counter() for s, f, n, l in lines}
    for s, f, n, l in lines:
        want[s, f].update(lines=1, damaged=brute.parse(l) is None, rejected=f in bad)
    seen = set()
    for s, f, n, v in sorted(good, key=lambda x: (x[1].encode(), x[2])):
        row = brute.snapshot_row(s, v)
        late = v[2] is None or marks.get(s) is None or v[2] <= marks[s]
        want[s, f]["late" if late else "repeated" if row in seen else "added"] += 1
        if not late:
            seen.add(row)
    names = ["lines", "damaged", "rejected", "late", "repeated", "added"]
    got = ig.ingest_audit(read_log_snapshot(spark, folder), read_log_lines(spark, folder)).collect()
    assert {(r.site, r.file_name): [r[c] for c in names] for r in got} == {
        k: [v[c] for c in names] for k, v in want.items()}
    assert len(got) == len(want)


def test_rerun_after_stop_equals_clean_run(spark, sf0001, tmp_dir):
    folder = sf0001
    clean = SnapshotStore(spark, tmp_dir + "/clean")
    ig.adopt_snapshot(spark, clean, table_path(folder, "log_snapshot"))
    ig.nightly_ingest(spark, read_log_lines(spark, folder), clean)
    drill = SnapshotStore(spark, tmp_dir + "/drill")
    ig.adopt_snapshot(spark, drill, table_path(folder, "log_snapshot"))
    ig.rerun_after_stop(spark, read_log_lines(spark, folder), drill, cancel_after_s=0.2)
    assert (collect(ig.published(drill), SITE_SNAPSHOT_COLUMNS)
            == collect(ig.published(clean), SITE_SNAPSHOT_COLUMNS))


def made_up_log(spark, folder):
    """A store with a small snapshot that has an equal row twice, and lines of two nights. All made up."""
    stored = [(site, "10.0.0.1", "-", dt.datetime(2024, 10, 20, 1, i // 2), 200, 5, "-", "agent", "-", "GET", f"/{i // 2}", "HTTP/1.1")
              for site in ("blog", "forum") for i in range(6)]
    schema = ", ".join(f"{c} {'timestamp' if c == 'time' else 'smallint' if c == 'status' else 'int' if c == 'body_bytes_sent' else 'string'}"
                       for c in SITE_SNAPSHOT_COLUMNS)
    spark.createDataFrame(stored, schema).write.parquet(folder + "/log.parquet")
    lines = [(site, f"{site}/access-a.log-202410{night}", i, f"10.0.0.{i},-,2024-10-{night}T03:00:0{i}+00:00,GET /{i} HTTP/1.1,200,7,-,agent,-")
             for site in ("blog", "forum", "new") for night in (20, 21) for i in range(4)]
    store = SnapshotStore(spark, folder + "/store")
    ig.adopt_snapshot(spark, store, folder + "/log.parquet")
    return store, spark.createDataFrame(lines, "site string, file_name string, line_no long, line string")


def test_finished_segments_of_a_stopped_run_are_published(spark, tmp_dir):
    store, lines = made_up_log(spark, tmp_dir + "/stopped")
    for some in (lines, lines.where("line_no < 3")):
        with pytest.raises(ig.StopRequested):
            ig.nightly_ingest(spark, some, store, stop_after_write=True)
    written = set(os.listdir(store.segment_path("")))
    assert len(written) == 4 and len(store.version_numbers()) == 1  # new sites have a segment of their own
    result = ig.nightly_ingest(spark, lines, store)
    assert result.wrote_segment and set(result.version.segments) < written
    assert set(os.listdir(store.segment_path(""))) == written
    clean, lines = made_up_log(spark, tmp_dir + "/clean")
    ig.nightly_ingest(spark, lines, clean)
    rows = collect(ig.published(store), SITE_SNAPSHOT_COLUMNS)
    assert rows == collect(ig.published(clean), SITE_SNAPSHOT_COLUMNS) and sum(rows.values()) == 2 * 3 + 24
    assert store.current().marks == clean.current().marks


def test_a_run_without_new_lines_reads_each_once(spark, tmp_dir):
    store, lines = made_up_log(spark, tmp_dir)
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(line):
        read.add(1)
        return line

    lines = lines.withColumn("line", counted.asNondeterministic()("line"))
    assert ig.nightly_ingest(spark, lines, store, bootstrap_missing=False).wrote_segment
    rows, before = collect(ig.published(store), SITE_SNAPSHOT_COLUMNS), read.value
    assert not ig.nightly_ingest(spark, lines, store, bootstrap_missing=False).wrote_segment
    assert read.value - before == lines.count()
    assert collect(ig.published(store), SITE_SNAPSHOT_COLUMNS) == rows


def test_a_night_reads_only_its_lines(spark, tmp_dir, monkeypatch):
    plans, ingest = [], ig.nightly_ingest

    def noted(spark, lines, *args, **options):
        plans.append(lines._jdf.queryExecution().executedPlan().toString())
        return ingest(spark, lines, *args, **options)

    monkeypatch.setattr(ig, "nightly_ingest", noted)
    store, lines = made_up_log(spark, tmp_dir)
    assert len(ig.replay_nights(spark, lines, store)) == len(plans) == 2
    assert all("PartitionFilters: [isnotnull(_night" in p for p in plans)
    assert ig.published(store).count() == 2 * 3 + 16


def test_replay_matches_python_model(spark, sf0001, tmp_dir):
    snap = brute.load_snapshot(sf0001)
    lines = brute.load_lines(sf0001)
    nights = sorted({f[-8:] for s, f, n, l in lines})
    table = set(snap)
    m = brute.marks(snap)
    for d in nights:
        ok, _bad = brute.accepted([x for x in lines if x[1].endswith(d)])
        new = {brute.snapshot_row(s, v) for s, f, n, v in ok
               if m.get(s) is not None and v[2] is not None and v[2] > m[s]}
        table |= new
        m = brute.marks(table)
    store = SnapshotStore(spark, tmp_dir)
    ig.adopt_snapshot(spark, store, table_path(sf0001, "log_snapshot"))
    ig.replay_nights(spark, read_log_lines(spark, sf0001), store)
    assert collect(ig.published(store), SITE_SNAPSHOT_COLUMNS) == brute.norm(table)


def test_mark_filter_is_strict(spark):
    mark = dt.datetime(2024, 10, 20, 1, 59, 59, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(
        [("blog", dt.datetime(2024, 10, 20, 1, 59, 59)), ("blog", dt.datetime(2024, 10, 20, 2, 0)),
         ("blog", None), ("forum", dt.datetime(2030, 1, 1))], "site string, time timestamp")
    kept = df.filter(ig.after_mark({"blog": mark})).collect()
    assert [(r.site, r.time) for r in kept] == [("blog", dt.datetime(2024, 10, 20, 2, 0))]


def test_compaction_keeps_rows(spark, sf0001, tmp_dir):
    from accesslens.plans.quality import compact_store
    store = SnapshotStore(spark, tmp_dir)
    ig.adopt_snapshot(spark, store, table_path(sf0001, "log_snapshot"))
    lines = read_log_lines(spark, sf0001)
    night = r"(\d{8})$"
    dates = ig.rotation_dates(lines)
    for d in dates[:3]:
        ig.nightly_ingest(spark, lines.filter(F.regexp_extract("file_name", night, 1) == d), store)
    before = store.current()
    assert len(before.segments) >= 2
    want = collect(ig.published(store), SITE_SNAPSHOT_COLUMNS)
    assert compact_store(store)
    after = store.current()
    assert len(after.segments) == 1 and after.marks == before.marks
    assert collect(ig.published(store), SITE_SNAPSHOT_COLUMNS) == want
