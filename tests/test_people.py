"""Live counts of people's page requests, for any order of arriving lines."""

import re
from collections import Counter

import pytest

from accesslens.plans import notebook
from accesslens.sources.robots import seeded_robots
from accesslens.sources.tables import read_log_lines, read_log_snapshot
from accesslens.streaming import people
from accesslens.streaming.reports import parsed_stream
from accesslens.streaming.reports import remember_robots, robot_addresses
from tests import brute

ROBOT = ("/robots.txt", "/rss.xml")


def expected(folder):
    lines = [(s, v) for s, _, _, text in brute.load_lines(folder) if (v := brute.parse(text)) is not None]
    rows = [(s, v[0], v[7], brute.split(v[3])[1]) for s, v in lines]
    place = [brute.SNAP.index(c) for c in ("site", "remote_addr", "path")]
    seen = [tuple(r[i] for i in place) for r in brute.load_snapshot(folder)] + [(s, a, p) for s, a, _, p in rows]
    robots = {(s, a) for s, a, p in seen if p in ROBOT and a is not None}
    return Counter((s, p) for s, a, agent, p in rows
                   if p and a is not None and (s, a) not in robots and re.match("Mozilla", agent or ""))


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_counts(spark, request, which):
    folder = request.getfixturevalue(which)
    got = people.run_stream_human_pages(spark, folder).collect()
    assert {(r.site, r.path): r.requests for r in got} == expected(folder) and len(got) > 20


def test_order_and_repeated_batches_do_not_matter(spark, sf0001, tmp_dir):
    lines = parsed_stream(read_log_lines(spark, sf0001))
    log = read_log_snapshot(spark, sf0001).where("path NOT IN ('/robots.txt', '/rss.xml')")
    parts = [lines.where(f"line_no % 3 = {i}") for i in range(3)]
    results = []
    for name, order in (("a", (0, 1, 2)), ("b", (2, 0, 1))):
        pages = people.HumanPages(spark, f"{tmp_dir}/{name}", seeded_robots(spark, f"{tmp_dir}/{name}-robots", log))
        for epoch, i in enumerate(order):
            pages.apply(parts[i], epoch)
        pages.apply(parts[order[2]], 2)
        results.append(set(map(tuple, pages.read().collect())))
    assert results[0] == results[1] and results[0]


def test_reports_leave_out_robots_found_live(spark, tmp_dir):
    day = "timestamp '2024-10-05 10:00:00+00'"
    log = spark.sql(f"SELECT 'blog' AS site, a AS remote_addr, '/x' AS path, {day} AS time, 'Mozilla' AS http_user_agent "
                    "FROM VALUES ('10.0.0.1'), ('10.0.0.2') AS t(a)")
    robots = seeded_robots(spark, f"{tmp_dir}/robots", log)
    assert notebook.popular_pages_no_robots(log, robots=robots.read()).first()["count"] == 2
    line = '10.0.0.1,-,2024-10-06T10:00:00Z,GET /robots.txt HTTP/1.1,200,5,-,bot,-'
    lines = spark.createDataFrame([("blog", "f", 1, line)], "site string, file_name string, line_no long, line string")
    remember_robots(robot_addresses(lines, log), robots)
    assert notebook.popular_pages_no_robots(log, robots=robots.read()).first()["count"] == 1
