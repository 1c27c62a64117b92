"""The stored daily summary and runs that publish at the same time."""

import datetime as dt
from collections import defaultdict

import pytest

from accesslens.plans import ingest as ig
from accesslens.plans.rollup import DailyRollup, run_refresh_daily_rollup
from accesslens.sources.store import SnapshotStore, VersionTaken
from accesslens.sources.tables import read_log_lines
from accesslens.streaming.ingest import append_batch
from tests import brute


def fresh_summary(rows):
    out = defaultdict(lambda: [0, 0])
    for r in set(rows):
        r = dict(zip(brute.SNAP, r))
        day = r["time"] and r["time"].date()
        entry = out[r["site"], day, r["path"], r["status"]]
        entry[0] += 1
        entry[1] += r["body_bytes_sent"] or 0
    return {(*k, *v) for k, v in out.items()}


def utc(row):
    return tuple(v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in row)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_refresh_equals_a_fresh_summary(spark, request, which, tmp_dir):
    folder = request.getfixturevalue(which)
    store = SnapshotStore(spark, tmp_dir + "/store")
    ig.adopt_snapshot(spark, store, f"{folder}/log_snapshot.parquet")
    marks = {s: store.current().mark_of(s) for s in store.current().marks}
    rollup, lines = DailyRollup(store), read_log_lines(spark, folder)
    rollup.refresh()
    before = set(map(tuple, rollup.read().collect()))
    ig.nightly_ingest(spark, lines, store, bootstrap_missing=False)
    touched = rollup.refresh()
    after = list(map(tuple, rollup.read().collect()))
    assert len(after) == len(set(after))
    assert set(after) == fresh_summary(map(utc, ig.published(store).collect()))
    assert touched and all(day >= marks[site].date() for site, day in touched)
    assert {r for r in before if (r[0], r[1]) not in touched} == {r for r in after if (r[0], r[1]) not in touched}
    ig.nightly_ingest(spark, lines, store, bootstrap_missing=False)
    assert rollup.refresh() == [] and set(map(tuple, rollup.read().collect())) == set(after)
    rollup.rebuild()
    assert set(map(tuple, rollup.read().collect())) == set(after)


def test_rows_are_compared_once_for_summary_and_append(spark, tmp_dir, monkeypatch):
    # A made-up snapshot: every row twice, some without time, path, status or bytes.
    day = dt.datetime(2024, 10, 20, 1, tzinfo=dt.timezone.utc)
    stored = [(site, "10.0.0.1", None, time, status, size, "-", "agent", None, "GET", path, "HTTP/1.1")
              for site in ("blog", "forum") for time in (day, None) for status, size in ((200, 5), (None, None))
              for path in ("/a", "", None)] * 2
    types = {"time": "timestamp", "status": "smallint", "body_bytes_sent": "int"}
    spark.createDataFrame(stored, ", ".join(f"{c} {types.get(c, 'string')}" for c in brute.SNAP)).write.parquet(
        f"{tmp_dir}/log_snapshot.parquet")
    lines = [("blog", "blog/access-a.log-20241021", i, f"10.0.0.2,-,2024-10-2{i // 2}T03:00:00+00:00,GET /a HTTP/1.1,200,7,-,agent,-")
             for i in range(4)]
    spark.createDataFrame(lines, "site string, file_name string, line_no long, line string").write.parquet(
        f"{tmp_dir}/log_lines.parquet")
    plans, gained = [], DailyRollup._gained

    def noted(*args):
        rows = gained(*args)
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return rows

    monkeypatch.setattr(DailyRollup, "_gained", noted)
    got = list(map(tuple, run_refresh_daily_rollup(spark, tmp_dir).collect()))
    new = [("blog", "10.0.0.2", "-", day.replace(day=d, hour=3), 200, 7, "-", "agent", "-", "GET", "/a", "HTTP/1.1") for d in (20, 21)]
    assert len(got) == len(set(got)) and set(got) == fresh_summary(stored + new)
    assert len(plans) == 2 and not any("Exchange" in p for p in plans)


def test_stream_publishes_during_a_nightly_run(spark, sf0001, tmp_dir, monkeypatch):
    lines = read_log_lines(spark, sf0001)
    stream, night = lines.where("site = 'blog'"), lines.where("site != 'blog'")
    store = SnapshotStore(spark, tmp_dir + "/store")
    ig.adopt_snapshot(spark, store, f"{sf0001}/log_snapshot.parquet")
    write, waiting = store.write_segment, [True]

    def slow_write(*args, **kwargs):
        if waiting:
            waiting.clear()
            append_batch(store, stream, 0, "feed")
        return write(*args, **kwargs)

    monkeypatch.setattr(store, "write_segment", slow_write)
    ig.nightly_ingest(spark, night, store, bootstrap_missing=False)
    accepted, _ = brute.accepted(brute.load_lines(sf0001))
    rows = {brute.snapshot_row(s, v) for s, f, n, v in accepted}
    old = brute.load_snapshot(sf0001)
    mark = {s: max(r[3] for r in old if r[0] == s and r[3]) for s in {r[0] for r in old}}
    want = set(old) | {r for r in rows if r[0] == "blog" or (r[3] and r[0] in mark and r[3] > mark[r[0]])}
    assert brute.norm(map(tuple, ig.published(store).collect())) == brute.norm(want)
    with pytest.raises(VersionTaken):
        store.publish([], {}, True, after=1)
