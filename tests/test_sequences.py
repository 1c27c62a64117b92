"""Frequent page sequences against SQL and a small made-up log."""

import datetime as dt

import pytest

from accesslens.plans import sequences
from tests.oracle import assert_same

START = dt.datetime(2024, 11, 11, 12)


@pytest.mark.parametrize("which", ["sf0001", "sf001", "odd"])
def test_against_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(sequences.run_frequent_page_sequences(spark, folder), sequences.FREQUENT_PAGE_SEQUENCES_SQL, folder)


def test_order_and_repeats(spark):
    # Made-up visits, as (seconds, page): equal times give no order, and the
    # page in the middle must lie strictly between the others.
    visits = [[(0, "/a?q=1"), (5, "/b"), (9, "/a")], [(0, "/b"), (0, "/a"), (7, "/b"), (7, "/a")],
              [(0, "/a"), (1801, "/b")], [(0, "/c")], [(0, "/b"), (1800, "/a"), (1801, "")]]
    rows = [("s", None if i == 1 else str(i), "Mozilla", START + dt.timedelta(seconds=t), page)
            for i, visit in enumerate(visits) for t, page in visit]
    rows += [("s", "0", "a bot", START + dt.timedelta(seconds=6), "/c"), ("s", "0", "Mozilla", None, "/c")]
    log = spark.createDataFrame(rows, "site string, remote_addr string, http_user_agent string, time timestamp, path string")
    got = {(r.page1, r.page2, r.page3): r.visits
           for r in sequences.frequent_sequences(log, least_visits=1, least_share=0.1).collect()}
    assert got == {("/a", "/b", None): 2, ("/b", "/a", None): 3, ("/a", "/a", None): 2, ("/b", "/b", None): 1,
                   ("/a", "/b", "/a"): 1}
