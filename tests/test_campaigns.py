"""Campaign and burst reports against SQL and against small made-up logs."""

import datetime as dt

import pytest

from accesslens.plans import campaigns as ca
from tests.oracle import assert_same

START = dt.datetime(2024, 11, 11, 12, 0, 30)


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("run,sql", [(ca.run_referer_campaigns, ca.REFERER_CAMPAIGNS_SQL),
                                     (ca.run_burst_clients, ca.BURST_CLIENTS_SQL),
                                     (ca.run_slow_pages, ca.SLOW_PAGES_SQL),
                                     (ca.run_campaign_follow_up, ca.CAMPAIGN_FOLLOW_UP_SQL)])
def test_against_sql(spark, request, which, run, sql):
    folder = request.getfixturevalue(which)
    assert_same(run(spark, folder), sql, folder)


def test_campaign_parameters(spark):
    # Made-up paths: order, empty and missing values, repeats, look-alikes, a second "?".
    paths = ["/a?utm_source=x&utm_campaign=c", "/b?utm_campaign=c&utm_source=x", "/?utm_source", "/?utm_source=",
             "/?utm_source=1&utm_source=2", "/?my_utm_source=x", "/?UTM_SOURCE=x", "/?q=1?utm_source=x",
             "/?utm_campaign=a=b?c", "/plain", None]
    rows = ca.referer_campaigns(spark.createDataFrame([("s", p) for p in paths], "site string, path string")).collect()
    assert {(r.utm_source, r.utm_campaign): r.requests for r in rows} == {
        ("x", "c"): 2, ("", None): 2, ("1", None): 1, (None, "a=b?c"): 1}


def test_burst_limits(spark):
    # Made-up clients with a limit of 3 requests in 60 seconds.
    at = {"allowed": [0, 1, 2, 60], "over": [0, 50, 58, 59, 61], "ties": [200] * 4, "crosses": [20, 29, 31, 79]}
    rows = [("s", who, START + dt.timedelta(seconds=t)) for who, times in at.items() for t in times]
    rows += [("s", None, START)] * 5 + [("s", "no time", None)] * 5 + [("other", "allowed", START)]
    got = ca.burst_clients(spark.createDataFrame(rows, "site string, remote_addr string, time timestamp"), limit=3)
    assert {(r.remote_addr, r.peak_requests, (r.first_exceeded - START).seconds) for r in got.collect()} == {
        ("over", 4, 59), ("ties", 4, 200), ("crosses", 4, 79)}


def test_follow_ups(spark):
    # Made-up clients: times are seconds after the start, a week has 604,800.
    week = 604_800
    visits = {"a": [(0, "/?utm_source=x"), (0, "/plain"), (5, "/?utm_source=y&utm_campaign=c"), (5, "/?utm_campaign=a"),
                    (6, None), (5 + week, "/late"), (6 + week, "/too-late")],
              "b": [(0, "/before"), (86_400, "/?utm_source=x"), (90_000, "/?my_utm_source=x"), (90_000, "/?my_utm_source=x")],
              None: [(0, "/?utm_source=x"), (1, "/plain")]}
    rows = [("s", who, START + dt.timedelta(seconds=t), path) for who, all in visits.items() for t, path in all]
    rows += [("other", "a", START, "/elsewhere"), ("s", "a", None, "/?utm_source=x")]
    got = ca.campaign_follow_up(spark.createDataFrame(rows, "site string, remote_addr string, time timestamp, path string"))
    assert {(r.utm_source, r.utm_campaign): (r.clicks, r.clients, r.follow_ups) for r in got.collect()} == {
        ("x", None): (2, 2, 3), ("y", "c"): (1, 1, 2), (None, "a"): (1, 1, 0)}
