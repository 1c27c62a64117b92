"""Edge semantics of the reports on small rows built here (all made up)."""

import datetime as dt

from accesslens.functions.request import split_request
from accesslens.plans import dashboard as db
from accesslens.plans import notebook as nb

COLS = ("site string, remote_addr string, remote_user string, time timestamp, status smallint, "
        "body_bytes_sent int, http_referer string, http_user_agent string, "
        "http_x_forwarded_for string, method string, path string, protocol string")


def row(path="/", t=dt.datetime(2024, 10, 5), agent="Mozilla/5.0", referer="-", status=200,
        size=100, addr="192.0.2.1", site="blog"):
    return (site, addr, "-", t, status, size, referer, agent, "-", "GET", path, "HTTP/1.1")


def frame(spark, rows):
    return spark.createDataFrame(rows, COLS)


def sites(spark):
    return spark.createDataFrame(
        [("blog", "blog.example.org",
          ["https://blog.example.org", "http://blog.example.org", "http://192.0.2.10"], "Blog")],
        "site string, host string, own_prefixes array<string>, title string")


def test_upper_bound_is_midnight(spark):
    log = frame(spark, [row("/in", t=dt.datetime(2024, 10, 20, 0, 0, 0)),
                        row("/out", t=dt.datetime(2024, 10, 20, 0, 0, 1)),
                        row("/first", t=dt.datetime(2024, 10, 1, 0, 0, 0)),
                        row("/null", t=None)])
    got = {r.path for r in db.filtered_log_range(log).collect()}
    assert got == {"/in", "/first"}


def test_browser_labels_overlap_and_bots(spark):
    log = frame(spark, [
        row(agent="Mozilla/5.0 (Windows NT 10.0) Chrome/130.0 Safari/537.36"),
        row(agent="Mozilla/5.0 (compatible; Googlebot/2.1) Chrome/130.0"),
        row(agent="Mozilla/5.0 (compatible; SearchBot/1.0) Chrome/130.0"),
        row(agent=None),
        row(agent="Mozilla/5.0 Edg/120.0")])
    got = {r.browser: r["count"] for r in nb.browser_counts(log).collect()}
    assert got == {"Firefox": 0, "Chrome": 2, "Safari": 1, "Edge": 0}


def test_os_labels(spark):
    log = frame(spark, [row(agent="Mozilla/5.0 (Linux; Android 14)"),
                        row(agent="Mozilla/5.0 (iPhone; CPU iPhone OS 17_0 like Mac OS X)")])
    got = {r.os: r["count"] for r in nb.os_counts(log).collect()}
    assert got == {"Linux": 1, "Windows": 0, "macOS": 1, "Android": 1, "iOS": 0}


def test_referers_dash_and_null(spark):
    log = frame(spark, [row(referer="-"), row(referer=None),
                        row(referer="https://blogXexample.org.evil/"),
                        row(referer="https://blog.example.org.evil.test/"),
                        row(referer="HTTPS://BLOG.EXAMPLE.ORG/"),
                        row(referer="https://elsewhere.example/")])
    top = {r.http_referer for r in nb.top_referers(log).collect()}
    assert "-" not in top and None not in top
    ext_top = {r.http_referer for r in nb.external_referers_top(log, sites(spark)).collect()}
    assert ext_top == {"https://blogXexample.org.evil/", "HTTPS://BLOG.EXAMPLE.ORG/",
                       "https://elsewhere.example/"}
    ext = {r.http_referer for r in db.external_referrals(log, sites(spark)).collect()}
    internal = {r.http_referer for r in db.internal_referrals(log, sites(spark)).collect()}
    assert ext == {"-", "HTTPS://BLOG.EXAMPLE.ORG/", "https://elsewhere.example/"}
    assert internal == {"https://blogXexample.org.evil/", "https://blog.example.org.evil.test/"}


def test_null_bytes(spark):
    log = frame(spark, [row("/nil", size=None), row("/nil", size=None), row("/x", size=2_000_000)])
    by_path = {r.path: r.megabytes for r in db.megabytes_by_path_all(log).collect()}
    assert by_path == {"/nil": 0.0, "/x": 2.0}
    top = {r.path: r.data_size for r in nb.megabytes_by_path_top(log).collect()}
    assert top == {"/nil": None, "/x": 2.0}
    empty = frame(spark, [row(size=None)])
    assert nb.total_megabytes(empty).collect()[0].total_mb is None
    assert db.total_megabytes_range(frame(spark, [row(t=dt.datetime(2023, 1, 1))]),
                                    sites(spark)).collect()[0].megabytes == 0.0


def test_top_k_tie_goes_to_smaller_key(spark):
    rows = [row(f"/p{i:02d}") for i in range(60)]
    got = [r.path for r in nb.popular_pages_range(frame(spark, rows)).collect()]
    assert sorted(got) == [f"/p{i:02d}" for i in range(50)]


def test_request_split(spark):
    df = spark.createDataFrame([("GET /a b HTTP/1.1",), ("-",), ("",), ("GET /",), (None,),
                                ("G\rET /a H/1",), ("get /x HTTP/1.0",)], "request string")
    m, p, q = split_request("request")
    got = [tuple(r) for r in df.select(m, p, q).collect()]
    assert got == [("GET /a", "b", "HTTP/1.1"), ("", "", ""), ("", "", ""), ("", "", ""),
                   (None, None, None), ("G\rET", "/a", "H/1"), ("get", "/x", "HTTP/1.0")]


def test_month_to_date_default():
    from accesslens.plans.common import month_to_date
    assert month_to_date(dt.date(2024, 10, 20)) == ("2024-10-01", "2024-10-20")
    assert month_to_date(dt.date(2024, 3, 1)) == ("2024-03-01", "2024-03-01")


def test_client_from_forwarded_for(spark):
    from accesslens.plans import history as hi
    # Made-up proxy chains and addresses from documentation ranges.
    rows = []
    for addr, xff in [("192.0.2.1", " 203.0.113.5 , 10.0.0.1"), ("192.0.2.1", "unknown"),
                      ("192.0.2.1", "-"), ("192.0.2.2", None), (None, None),
                      ("192.0.2.3", "203.0.113.5")]:
        r = list(row(addr=addr))
        r[8] = xff
        rows.append(tuple(r))
    got = {(r.client, r.requests, r.via_proxy) for r in hi.client_requests(frame(spark, rows)).collect()}
    assert got == {("203.0.113.5", 2, 2), ("192.0.2.1", 2, 0), ("192.0.2.2", 1, 0), (None, 1, 0)}
