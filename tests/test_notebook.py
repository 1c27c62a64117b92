import pytest

from accesslens.plans import notebook as nb
from accesslens.sources.tables import read_log_snapshot, read_sites
from tests.oracle import assert_same

CASES = [
    ("popular_pages_range", lambda log, sites: nb.popular_pages_range(log), nb.POPULAR_PAGES_RANGE_SQL),
    ("popular_pages_no_robots", lambda log, sites: nb.popular_pages_no_robots(log),
     nb.POPULAR_PAGES_NO_ROBOTS_SQL),
    ("total_megabytes", lambda log, sites: nb.total_megabytes(log), nb.TOTAL_MEGABYTES_SQL),
    ("megabytes_by_path_top", lambda log, sites: nb.megabytes_by_path_top(log),
     nb.MEGABYTES_BY_PATH_TOP_SQL),
    ("top_user_agents", lambda log, sites: nb.top_user_agents(log), nb.TOP_USER_AGENTS_SQL),
    ("browser_counts", lambda log, sites: nb.browser_counts(log), nb.BROWSER_COUNTS_SQL),
    ("os_counts", lambda log, sites: nb.os_counts(log), nb.OS_COUNTS_SQL),
    ("non_mozilla_agents", lambda log, sites: nb.non_mozilla_agents(log), nb.NON_MOZILLA_AGENTS_SQL),
    ("top_referers", lambda log, sites: nb.top_referers(log), nb.TOP_REFERERS_SQL),
    ("external_referers_top", lambda log, sites: nb.external_referers_top(log, sites),
     nb.EXTERNAL_REFERERS_TOP_SQL),
    ("protocol_counts", lambda log, sites: nb.protocol_counts(log), nb.PROTOCOL_COUNTS_SQL),
    ("method_counts", lambda log, sites: nb.method_counts(log), nb.METHOD_COUNTS_SQL),
    ("broken_pages_top", lambda log, sites: nb.broken_pages_top(log), nb.BROKEN_PAGES_TOP_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_against_sql(spark, request, which, name, build, sql):
    folder = request.getfixturevalue(which)
    log = read_log_snapshot(spark, folder)
    sites = read_sites(spark, folder)
    assert_same(build(log, sites), sql, folder)


def test_preview_is_subset(spark, odd):
    from collections import Counter
    log = read_log_snapshot(spark, odd)
    out = nb.log_preview(log)
    assert out.columns == nb.SNAPSHOT_OUT
    per_site = Counter(r["site"] for r in out.collect())
    sizes = {r["site"]: r["count"] for r in log.groupBy("site").count().collect()}
    assert per_site == {s: min(50, n) for s, n in sizes.items()}
    full = Counter(tuple(r) for r in log.select(*nb.SNAPSHOT_OUT).collect())
    got = Counter(tuple(r) for r in out.collect())
    assert not (got - full)


def test_notebook_report_has_every_section(spark, sf0001):
    out = nb.site_notebook_report(read_log_snapshot(spark, sf0001), read_sites(spark, sf0001))
    sections = {r["section"] for r in out.select("section").distinct().collect()}
    assert len(sections) == 14


def _robots_case(spark, rows):
    # Made-up rows: address, path, agent, time inside the notebook range.
    import datetime as dt
    t = dt.datetime(2024, 10, 5)
    return spark.createDataFrame(
        [("blog", a, t, p, "Mozilla/5.0") for a, p in rows],
        "site string, remote_addr string, time timestamp, path string, http_user_agent string")


def test_not_in_with_null_in_set_empties_site(spark):
    df = _robots_case(spark, [(None, "/robots.txt"), ("1", "/a"), ("2", "/b")])
    assert nb.popular_pages_no_robots(df).count() == 0


def test_null_address_kept_only_when_set_empty(spark):
    with_set = _robots_case(spark, [("9", "/robots.txt"), (None, "/a"), ("1", "/b")])
    got = {r.path for r in nb.popular_pages_no_robots(with_set).collect()}
    assert got == {"/b"}
    no_set = _robots_case(spark, [(None, "/a"), ("1", "/b")])
    got = {r.path for r in nb.popular_pages_no_robots(no_set).collect()}
    assert got == {"/a", "/b"}
