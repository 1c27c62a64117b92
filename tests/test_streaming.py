from collections import Counter

from accesslens.schema import SITE_SNAPSHOT_COLUMNS
from accesslens.streaming import ingest as si
from accesslens.streaming import reports as sr
from tests import brute


def _parsed(folder):
    out = []
    for s, f, n, l in brute.load_lines(folder):
        v = brute.parse(l)
        if v is not None:
            out.append((s, f, n, v, brute.split(v[3])[1]))
    return out


def test_requests_per_minute(spark, sf0001):
    want = Counter()
    for s, f, n, v, path in _parsed(sf0001):
        if v[2] is not None:
            start = v[2].replace(second=0, microsecond=0)
            want[(s, start.replace(tzinfo=None))] += 1
    got = sr.run_stream_requests_per_minute(spark, sf0001)
    rows = {(r.site, r.window_start): (r.requests, r.window_end) for r in got.collect()}
    assert {k: v[0] for k, v in rows.items()} == dict(want)
    assert all((end - start).total_seconds() == 60 for (s, start), (n, end) in rows.items())


def test_server_error_alerts(spark, odd):
    import datetime as dt
    errs, reqs = Counter(), Counter()
    for s, f, n, v, path in _parsed(odd):
        if v[2] is None:
            continue
        t = v[2].replace(tzinfo=None)
        start = t - dt.timedelta(minutes=t.minute % 5, seconds=t.second, microseconds=t.microsecond)
        reqs[(s, start)] += 1
        if v[4] is not None and 500 <= v[4] <= 599:
            errs[(s, start)] += 1
    want = {k: (e, reqs[k]) for k, e in errs.items() if e >= 5}
    got = {(r.site, r.window_start): (r.server_errors, r.requests)
           for r in sr.run_stream_server_error_alerts(spark, odd).collect()}
    assert got == want


def test_new_paths_and_robots(spark, sf0001):
    snap = brute.load_snapshot(sf0001)
    known = {(r[0], r[10]) for r in snap}
    robots = {(r[0], r[1]) for r in snap if r[10] in ("/robots.txt", "/rss.xml") and r[1] is not None}
    paths, fetch = {}, {}
    for s, f, n, v, path in _parsed(sf0001):
        t = v[2].replace(tzinfo=None) if v[2] else None
        if path not in (None, "") and (s, path) not in known:
            lo, c = paths.get((s, path), (None, 0))
            paths[(s, path)] = (min([x for x in (lo, t) if x is not None], default=None), c + 1)
        if path in ("/robots.txt", "/rss.xml") and v[0] is not None and (s, v[0]) not in robots:
            lo, c = fetch.get((s, v[0]), (None, 0))
            fetch[(s, v[0])] = (min([x for x in (lo, t) if x is not None], default=None), c + 1)
    got = {(r.site, r.path): (r.first_seen, r.requests)
           for r in sr.run_stream_new_paths(spark, sf0001).collect()}
    assert got == paths
    got = {(r.site, r.remote_addr): (r.first_fetch, r.fetches)
           for r in sr.run_stream_robot_addresses(spark, sf0001).collect()}
    assert got == fetch


def test_top_pages_hourly(spark, sf0001):
    counts = Counter()
    for s, f, n, v, path in _parsed(sf0001):
        if v[2] is not None and path not in (None, ""):
            counts[(s, v[2].replace(minute=0, second=0, microsecond=0, tzinfo=None), path)] += 1
    groups = {}
    for (s, h, p), c in counts.items():
        groups.setdefault((s, h), []).append((-c, p))
    want = set()
    for (s, h), items in groups.items():
        for c, p in sorted(items)[:10]:
            want.add((s, h, p, -c))
    got = {(r.site, r.window_start, r.path, r["count"])
           for r in sr.run_stream_top_pages_hourly(spark, sf0001).collect()}
    assert got == want


def test_stream_ingest_keeps_late_lines_and_dedupes(spark, sf0001):
    snap = brute.load_snapshot(sf0001)
    acc, _ = brute.accepted(brute.load_lines(sf0001))
    want = brute.norm(set(snap) | {brute.snapshot_row(s, v) for s, f, n, v in acc})
    got = si.run_ingest_stream_files(spark, sf0001)
    assert brute.norm(tuple(r[c] for c in SITE_SNAPSHOT_COLUMNS)
                      for r in got.collect()) == want


def test_stream_restart_reads_no_file_twice(spark, sf0001, tmp_dir):
    from accesslens.sources.store import SnapshotStore
    from accesslens.sources.tables import read_log_snapshot
    from accesslens.streaming.sources import line_feed_stream
    store = SnapshotStore(spark, tmp_dir + "/store")
    si.seed_store(store, read_log_snapshot(spark, sf0001))
    ckpt = tmp_dir + "/checkpoint"
    si.start_stream_ingest(line_feed_stream(spark, sf0001, glob="log_lines.parquet"), store, ckpt)
    after_first = store.version_numbers()
    si.start_stream_ingest(line_feed_stream(spark, sf0001, glob="log_lines.parquet"), store, ckpt)
    assert store.version_numbers() == after_first
    assert len(after_first) == 2


def test_marks_of_a_new_store_come_from_its_latest_folders(spark, tmp_dir):
    import datetime as dt
    from accesslens.sources.store import SnapshotStore
    # Made-up rows: sites that end in different months, one without any time, one with an odd name.
    months = {"blog": (8, 10, None), "forum": (7, 8), "void": (None,), "a=b/c %": (9,)}
    at = dt.datetime(2024, 1, 5, 1, tzinfo=dt.timezone.utc)
    types = {"time": "timestamp", "status": "smallint", "body_bytes_sent": "int"}
    rows = [(site, None, None, m and at.replace(month=m), *[None] * 8) for site, some in months.items() for m in some]
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in SITE_SNAPSHOT_COLUMNS)
    for layout in ("month", "day"):
        store = SnapshotStore(spark, f"{tmp_dir}/{layout}", layout)
        si.seed_store(store, spark.createDataFrame(rows, schema))
        version = store.current()
        assert {s: version.mark_of(s) for s in version.marks} == {
            "blog": at.replace(month=10), "forum": at.replace(month=8), "void": None, "a=b/c %": at.replace(month=9)}
        assert sorted((r.site, r.time and r.time.month) for r in store.latest_rows(version.segments[0]).where("time IS NOT NULL").collect()) == [
            ("a=b/c %", 9), ("blog", 8), ("blog", 10), ("forum", 8)]  # July has no site's latest time
    empty = SnapshotStore(spark, f"{tmp_dir}/empty")
    si.seed_store(empty, spark.createDataFrame([], schema))
    assert empty.current().marks == {}


def test_batch_meets_stored_rows_in_one_shuffle(spark, tmp_dir, monkeypatch):
    import datetime as dt
    from accesslens.sources.store import SnapshotStore
    # All rows and lines are made up; one line is cut short, so that its file is damaged.
    hour = dt.datetime(2024, 10, 20, 1, tzinfo=dt.timezone.utc)
    types = {"time": "timestamp", "status": "smallint", "body_bytes_sent": "int"}
    stored = [("blog", "10.0.0.1", None, time, 200, None, None, "agent", None, "GET", "/a", "HTTP/1.1")
              for time in (hour, hour.replace(month=8), None)] * 2
    rows = spark.createDataFrame(stored, ", ".join(f"{c} {types.get(c, 'string')}" for c in SITE_SNAPSHOT_COLUMNS))
    line = "10.0.0.1,,{},GET /{} HTTP/1.1,200,,,agent,".format
    lines = [("blog", file, i, text) for file, texts in {
        "blog/good": [line(t, path) for t in ("2024-10-20T01:00:00+00:00", "2024-09-01T01:00:00+00:00", "") for path in "abb"],
        "blog/bad": [line("2024-10-21T01:00:00+00:00", "c"), "10.0.0.1,,"]}.items() for i, text in enumerate(texts)]
    store = SnapshotStore(spark, f"{tmp_dir}/store")
    si.seed_store(store, rows)
    plans, write = [], store.write_segment

    def noted(rows, *args, **options):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return write(rows, *args, **options)

    monkeypatch.setattr(store, "write_segment", noted)
    schema = "site string, file_name string, line_no long, line string"
    assert si.append_batch(store, spark.createDataFrame(lines, schema), 0, "feed")
    new = [("blog", "10.0.0.1", None, time, 200, None, None, "agent", None, "GET", path, "HTTP/1.1")
           for time, path in ((hour, "/b"), (hour.replace(month=9, day=1), "/a"), (hour.replace(month=9, day=1), "/b"), (None, "/b"))]
    assert brute.norm(map(tuple, store.read().select(*SITE_SNAPSHOT_COLUMNS).collect())) == brute.norm(set(stored) | set(new))
    assert plans[0].count("Exchange hashpartitioning") == 1
    assert si.append_batch(store, spark.createDataFrame(lines[:0], schema), 1, "feed")
    assert si.append_batch(store, spark.createDataFrame(lines, schema), 2, "feed")
    assert store.read().count() == 3 + len(new)


def test_two_feeds_fill_one_adopted_store(spark, sf0001, tmp_dir):
    from accesslens.sources.store import SnapshotStore, site_marks
    from accesslens.sources.tables import read_log_snapshot, read_table
    from accesslens.streaming.sources import line_feed_stream
    old = read_log_snapshot(spark, sf0001).select(*SITE_SNAPSHOT_COLUMNS)
    old.write.parquet(tmp_dir + "/old")
    store = SnapshotStore(spark, tmp_dir + "/store")
    store.adopt(tmp_dir + "/old", site_marks(old))
    lines = read_table(spark, sf0001, "log_lines")
    for name, part in (("a", lines.where("site = 'blog'")), ("b", lines.where("site != 'blog'"))):
        part.write.parquet(f"{tmp_dir}/{name}/log_lines.parquet")
        si.start_stream_ingest(line_feed_stream(spark, f"{tmp_dir}/{name}", glob="log_lines.parquet"),
                               store, f"{tmp_dir}/checkpoint-{name}")
    accepted, _ = brute.accepted(brute.load_lines(sf0001))
    want = brute.norm(set(brute.load_snapshot(sf0001)) | {brute.snapshot_row(s, v) for s, f, n, v in accepted})
    got = store.read().select(*SITE_SNAPSHOT_COLUMNS)
    assert brute.norm(tuple(r) for r in got.distinct().collect()) == want
    assert got.count() > len(want) and not store.current().deduped


def test_line_feed_reads_a_file_and_a_folder_alike(spark, sf0001, tmp_dir):
    from accesslens.sources.tables import read_log_lines
    from accesslens.streaming.reports import run_stream_requests_per_minute
    read_log_lines(spark, sf0001).repartition(3).write.parquet(f"{tmp_dir}/log_lines.parquet")
    one, many = (sorted(map(str, run_stream_requests_per_minute(spark, f).collect())) for f in (sf0001, tmp_dir))
    assert one and one == many


def test_half_written_manifest_is_not_published(spark, tmp_dir):
    import os
    from accesslens.sources.store import SnapshotStore
    store = SnapshotStore(spark, f"{tmp_dir}/store")
    store._create_text("versions/v00000001.json", "{}")
    try:
        store._create_text("versions/v00000001.json", "other")
        raise AssertionError("an existing version was replaced")
    except Exception as e:
        assert "exist" in str(e).lower()
    open(f"{tmp_dir}/store/versions/.draft-v00000002.json", "w").close()  # what a killed job leaves
    assert store.version_numbers() == [1]
    assert os.path.getsize(f"{tmp_dir}/store/versions/v00000001.json") == 2
