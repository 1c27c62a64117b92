import datetime as dt

import pytest

from accesslens.operators.sessions import assign_sessions, sessions
from accesslens.plans import quality as qu
from accesslens.plans import sessions as se
from accesslens.sources.tables import read_log_snapshot, read_sites
from tests.oracle import assert_same

CASES = [
    ("sessionize_visits", lambda l, s: se.sessionize_visits(l), se.SESSIONIZE_VISITS_SQL),
    ("session_summary_daily", lambda l, s: se.session_summary_daily(l), se.SESSION_SUMMARY_DAILY_SQL),
    ("session_entry_pages", lambda l, s: se.session_entry_pages(l), se.SESSION_ENTRY_PAGES_SQL),
    ("session_exit_pages", lambda l, s: se.session_exit_pages(l), se.SESSION_EXIT_PAGES_SQL),
    ("snapshot_high_water_mark", lambda l, s: qu.snapshot_high_water_mark(l),
     qu.SNAPSHOT_HIGH_WATER_MARK_SQL),
    ("robot_addresses", lambda l, s: qu.robot_addresses(l), qu.ROBOT_ADDRESSES_SQL),
    ("snapshot_quality_report", lambda l, s: qu.snapshot_quality_report(l),
     qu.SNAPSHOT_QUALITY_REPORT_SQL),
    ("log_time_span", lambda l, s: qu.log_time_span(l), qu.LOG_TIME_SPAN_SQL),
    ("site_comparison", lambda l, s: qu.site_comparison(l, s), qu.SITE_COMPARISON_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_against_sql(spark, request, which, name, build, sql):
    folder = request.getfixturevalue(which)
    assert_same(build(read_log_snapshot(spark, folder), read_sites(spark, folder)), sql, folder)


def _t(minutes):
    return dt.datetime(2024, 10, 1) + dt.timedelta(minutes=minutes)


@pytest.mark.parametrize("bucket", [1, 60, 900, 86400])
def test_sessions_independent_of_bucket_size(spark, bucket):
    # Invented visitors: one with a gap of exactly 30 minutes (same session),
    # one with 30 min + 1 s (new session), duplicates, NULL address and agent.
    rows = [("blog", "a", "x", _t(0), "/1"), ("blog", "a", "x", _t(30), "/2"),
            ("blog", "a", "x", _t(30), "/2"), ("blog", "a", "x", _t(61) + dt.timedelta(seconds=1), "/3"),
            ("blog", None, None, _t(0), "/n"), ("blog", None, None, _t(500), "/m"),
            ("blog", "b", "x", _t(5), None), ("blog", "b", "x", None, "/gone")]
    for i in range(40):
        rows.append(("blog", "c", "y", _t(20 * i), f"/c{i % 3}"))
    df = spark.createDataFrame(rows, "site string, remote_addr string, http_user_agent string, "
                                     "time timestamp, path string")
    got = [(r.remote_addr, r.path, r.session_start)
           for r in assign_sessions(df, bucket_seconds=bucket).collect()]
    assert ("a", "/3", _t(61) + dt.timedelta(seconds=1)) in got
    assert ("a", "/2", _t(0)) in got
    assert (None, "/m", _t(500)) in got
    assert {s for a, p, s in got if a == "c"} == {_t(0)}
    assert len(got) == len(rows) - 1


@pytest.mark.parametrize("bucket", [7, 900, 86400])
def test_sessions_go_on_over_midnight(spark, bucket):
    # Invented visitors: one active for more than two days, one that stops and
    # comes back around midnight, one without address.
    day = 24 * 60
    rows = [("blog", "a", "x", _t(25 * i), f"/{i % 7}") for i in range(130)]
    rows += [("blog", "b", "x", _t(m), p) for m, p in [
        (day - 40, "/1"), (day - 15, "/2"), (day - 15, None), (day + 15, "/1"), (day + 46, "/3"),
        (2 * day - 1, "/4"), (2 * day + 30, "/5"), (2 * day + 300, "/6"), (2 * day + 300, "/6")]]
    rows += [("blog", None, None, _t(day), "/n"), ("blog", None, None, _t(day - 30), "/n"), ("blog", "b", "x", None, "/gone")]
    log = spark.createDataFrame(rows, "site string, remote_addr string, http_user_agent string, "
                                      "time timestamp, path string")
    got = {(r.remote_addr, r.session_start): (r.session_end, r.requests, r.distinct_paths, r.entry_path, r.exit_path)
           for r in sessions(log, bucket_seconds=bucket).collect()}
    assert got == {
        ("a", _t(0)): (_t(25 * 129), 130, 7, "/0", "/3"),
        ("b", _t(day - 40)): (_t(day + 15), 4, 2, "/1", "/1"),
        ("b", _t(day + 46)): (_t(day + 46), 1, 1, "/3", "/3"),
        ("b", _t(2 * day - 1)): (_t(2 * day - 1), 1, 1, "/4", "/4"),
        ("b", _t(2 * day + 30)): (_t(2 * day + 30), 1, 1, "/5", "/5"),
        ("b", _t(2 * day + 300)): (_t(2 * day + 300), 2, 1, "/6", "/6"),
        (None, _t(day - 30)): (_t(day), 2, 1, "/n", "/n")}
