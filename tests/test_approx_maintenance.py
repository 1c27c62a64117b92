from collections import Counter

from pyspark.sql import functions as F

from accesslens.functions.timecols import utc_day
from accesslens.plans import approx as ap
from accesslens.plans import quality as qu
from accesslens.schema import SITE_SNAPSHOT_COLUMNS
from accesslens.sources.store import SnapshotStore
from accesslens.sources.tables import read_log_snapshot


def test_unique_addresses_within_bound(spark, odd):
    log = read_log_snapshot(spark, odd)
    exact = {(r.site, r.day): r.n for r in log.filter("time IS NOT NULL")
             .groupBy("site", utc_day("time").alias("day"))
             .agg(F.count_distinct("remote_addr").alias("n")).collect()}
    got = ap.approx_unique_addresses_daily(log).collect()
    assert len(got) == len(exact)
    for r in got:
        n = exact[(r.site, r.day)]
        assert abs(r.addresses_estimate - n) <= 0.05 * n


def test_distinct_paths_within_bound(spark, odd):
    log = read_log_snapshot(spark, odd)
    exact = {r.site: r.n for r in log.groupBy("site")
             .agg(F.count_distinct("path").alias("n")).collect()}
    for r in ap.approx_distinct_paths(log).collect():
        assert abs(r.paths_estimate - exact[r.site]) <= 0.05 * exact[r.site]


def test_quantiles_within_rank_bound(spark, odd):
    log = read_log_snapshot(spark, odd)
    values = {}
    for r in log.filter("body_bytes_sent IS NOT NULL").select("site", "body_bytes_sent").collect():
        values.setdefault(r.site, []).append(r.body_bytes_sent)
    for r in ap.approx_body_bytes_quantiles(log).collect():
        vals = sorted(values[r.site])
        n = len(vals)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert v in vals
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_pages_meets_bounds(spark, odd):
    log = read_log_snapshot(spark, odd)
    rows = log.filter("path IS NOT NULL AND path != ''").groupBy("site", "path").count().collect()
    totals = Counter()
    for r in log.groupBy("site").count().collect():
        totals[r.site] = r["count"]
    exact = {(r.site, r.path): r["count"] for r in rows}
    got = {(r.site, r.path): r.count_estimate for r in ap.approx_top_pages(log).collect()}
    for (site, path), n in exact.items():
        if n >= 0.02 * totals[site]:
            assert (site, path) in got
    for key, est in got.items():
        assert exact[key] >= 0.01 * totals[key[0]]
        assert abs(est - exact[key]) <= 0.01 * exact[key]
    per_site = Counter(site for site, _ in got)
    assert per_site and max(per_site.values()) <= 50


def test_all_of_many_equally_popular_pages_are_kept(spark):
    log = spark.range(3000).selectExpr("'blog' AS site", "concat('/', id % 30) AS path")
    assert ap.approx_top_pages(log).count() == 30


def test_dedupe_and_partition_jobs(spark, odd, tmp_dir):
    log = read_log_snapshot(spark, odd)
    want = Counter(tuple(r) for r in log.select(*SITE_SNAPSHOT_COLUMNS).distinct().collect())
    out = qu.dedupe_snapshot(spark, log, SnapshotStore(spark, tmp_dir + "/d"))
    assert Counter(tuple(r) for r in out.select(*SITE_SNAPSHOT_COLUMNS).collect()) == want
    store = SnapshotStore(spark, tmp_dir + "/p")
    by_day = qu.partition_snapshot_by_day(spark, log, store)
    assert store.current().deduped is False
    want_all = Counter(tuple(r) for r in log.select(*SITE_SNAPSHOT_COLUMNS,
                                                      utc_day("time").alias("day")).collect())
    assert Counter(tuple(r) for r in by_day.select(*SITE_SNAPSHOT_COLUMNS, "day").collect()) == want_all
