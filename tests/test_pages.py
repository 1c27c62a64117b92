"""Related pages, redirects and outages against SQL and plain Python."""

from collections import Counter

import pytest

from accesslens.plans import pages
from accesslens.sources.tables import read_log_snapshot
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_related_pages(spark, request, which, monkeypatch):
    monkeypatch.setattr(pages, "READER_SLICE", 5)
    folder = request.getfixturevalue(which)
    assert_same(pages.run_related_pages(spark, folder), pages.RELATED_PAGES_SQL, folder)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_broken_since(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(pages.run_broken_since(spark, folder), pages.BROKEN_SINCE_SQL, folder)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_names_misses_none(spark, sf0001):
    log = read_log_snapshot(spark, sf0001).where("path != ''").withColumn("name", pages.page_name("path"))
    broken, live = (log.where(f"status = {s}").select("site", "name").distinct() for s in (404, 200))
    got = {tuple(r) for r in pages.near_names(broken, live).collect()}
    names = [sorted(set(map(tuple, df.collect()))) for df in (broken, live)]
    want = {(s, a, b, d) for s, a in names[0] for t, b in names[1] if s == t and abs(len(a) - len(b)) <= 3
            and (d := distance(a, b)) <= min(3, max(len(a), len(b)) // 5)}
    assert got == want and len(want) > 10


def test_suggestions(spark):
    rows = [("/blog/hello-world/", 200)] * 3 + [("/old/hello-wrld", 404), ("/blog/helo-world", 404), ("/x/hello-world", 404),
                                                ("/wp-login.php", 404), ("/now-fine", 404), ("/blog/helo-world", 404)]
    rows = [("blog", path, status, i) for i, (path, status) in enumerate(rows)] + [("blog", "/now-fine", 200, 99)]
    log = spark.createDataFrame(rows, "site string, path string, status smallint, time long").selectExpr(
        "site", "path", "status", "timestamp_seconds(time) AS time")
    got = {r.path: (r.requests, r.suggestion, r.reason) for r in pages.redirect_suggestions(log).collect()}
    assert got == {"/old/hello-wrld": (1, None, None), "/wp-login.php": (1, None, None),
                   "/blog/helo-world": (2, "/blog/hello-world/", "spelling"),
                   "/x/hello-world": (1, "/blog/hello-world/", "moved")}


def test_each_broken_page_has_one_row(spark, odd):
    rows = pages.run_redirect_suggestions(spark, odd).collect()
    assert max(Counter((r.site, r.path) for r in rows).values()) == 1 and any(r.suggestion for r in rows)
