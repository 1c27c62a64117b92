import numpy as np

from accesslens.operators.pagerank import distributed_pagerank, pagerank
from accesslens.plans import history as hi
from accesslens.sources.tables import read_log_snapshot, read_sites


def _dense(edges, nodes, d=0.85):
    """Closed-form stationary vector of the same chain, for comparison."""
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, t, w in edges:
        m[idx[s], idx[t]] += w
    out = m.sum(axis=1)
    p = np.where(out[:, None] > 0, m / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / n)
    g = d * p + (1 - d) / n
    vals, vecs = np.linalg.eig(g.T)
    v = np.real(vecs[:, np.argmin(np.abs(vals - 1))])
    return dict(zip(nodes, v / v.sum()))


def test_small_graph_both_paths(spark):
    # A made-up graph with a dangling node, a self-loop and two sites.
    edges = [("a", "/", "/x", 3.0), ("a", "/x", "/", 1.0), ("a", "/x", "/y", 1.0),
             ("a", "/y", "/y", 2.0), ("a", "/", "/z", 1.0), ("b", "/p", "/q", 1.0)]
    df = spark.createDataFrame(edges, "site string, src string, dst string, w double")
    local = {(r.site, r.path): r.rank for r in pagerank(df).collect()}
    dist = {(r.site, r.path): r.rank for r in distributed_pagerank(df).collect()}
    want_a = _dense([(s, t, w) for site, s, t, w in edges if site == "a"], ["/", "/x", "/y", "/z"])
    for node, v in want_a.items():
        assert abs(local[("a", node)] - v) < 1e-8
        assert abs(dist[("a", node)] - v) < 1e-8
    assert abs(sum(v for (s, _), v in local.items() if s == "b") - 1) < 1e-9


def test_site_ranks_sum_to_one(spark, sf0001):
    out = hi.internal_link_pagerank(read_log_snapshot(spark, sf0001), read_sites(spark, sf0001))
    sums = out.groupBy("site").sum("rank").collect()
    assert sums and all(abs(r[1] - 1) < 1e-9 for r in sums)
