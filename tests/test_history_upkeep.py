"""Later weeks in a wider format, and the erasure of a user."""

import duckdb
import pytest

from accesslens.plans import erasure
from accesslens.plans import ingest as ig
from accesslens.plans import notebook, quality
from accesslens.sources.store import SnapshotStore
from accesslens.sources.tables import read_log_lines, read_table
from tests import brute
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_catch_up(spark, request, which):
    folder = request.getfixturevalue(which)
    old = set(brute.incremental(brute.load_snapshot(folder), brute.load_lines(folder)))
    mark = brute.marks(old)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    later = con.sql(f"SELECT {', '.join(brute.SNAP)}, response_ms FROM '{folder}/campaign_log.parquet'").fetchall()
    new = {r for r in later if r[3] and mark.get(r[0]) and r[3] > mark[r[0]]}
    got = ig.run_catch_up_history(spark, folder)
    assert got.columns == [*brute.SNAP, "response_ms"]
    assert new and brute.norm(map(tuple, got.collect())) == brute.norm({(*r, None) for r in old} | new)


def test_a_wider_store_goes_on(spark, sf0001, tmp_dir):
    lines, weeks = read_log_lines(spark, sf0001), read_table(spark, sf0001, "campaign_log")
    store = SnapshotStore(spark, tmp_dir + "/store")
    ig.adopt_snapshot(spark, store, f"{sf0001}/log_snapshot.parquet")
    first = ig.append_parsed(store, weeks)
    rows = store.read().count()
    assert ig.append_parsed(store, weeks).number == first.number
    ig.nightly_ingest(spark, lines, store, bootstrap_missing=False)
    assert quality.compact_store(store) and store.current().later == ["response_ms"]
    assert store.read().count() == rows
    assert store.read().where("response_ms IS NOT NULL").count() > 0
    assert notebook.popular_pages_range(store.read()).count() > 0
    assert "response_ms" not in store.read(store.version(1)).columns


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_forget_user(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(erasure.run_forget_user(spark, folder), erasure.FORGET_USER_SQL, folder)


def test_no_version_keeps_the_user(spark, sf0001, tmp_dir):
    store = SnapshotStore(spark, tmp_dir + "/store")
    ig.adopt_snapshot(spark, store, f"{sf0001}/log_snapshot.parquet")
    ig.nightly_ingest(spark, read_log_lines(spark, sf0001), store, bootstrap_missing=False)
    ig.append_parsed(store, read_table(spark, sf0001, "campaign_log"))
    user = store.read(store.version(1)).where("remote_user != '-'").groupBy("remote_user").count().orderBy("count").tail(1)[0][0]
    clean = erasure.forget_user(store, tmp_dir + "/clean", user)
    assert clean.version_numbers() == store.version_numbers() == [1, 2, 3]
    for number in (1, 2, 3):
        old, new = store.version(number), clean.version(number)
        assert (new.marks, new.deduped, new.later) == (old.marks, old.deduped, old.later)
        gone = store.read(old).where(f"remote_user = '{user}'").count()
        assert gone and store.read(old).count() - gone == clean.read(new).count()
    written = spark.read.option("recursiveFileLookup", True).parquet(tmp_dir + "/clean/segments")
    assert written.where(f"remote_user = '{user}'").count() == 0
    again = ig.nightly_ingest(spark, read_log_lines(spark, sf0001), clean, bootstrap_missing=False)
    assert not again.wrote_segment and clean.read().where(f"remote_user = '{user}'").count() == 0
