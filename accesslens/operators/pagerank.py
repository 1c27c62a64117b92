"""Weighted PageRank per group (site) with uniform teleport and dangling mass.

``rank'(v) = (1 - d) / N + d * (sum_{u->v} rank(u) * w(u,v) / out(u)
                                + dangling / N)``

iterated from ``1 / N`` until the total absolute change of a group is below
``tol``. Two execution paths give the same answer:

* groups whose edge count is at most ``max_local_edges`` (checked with an
  aggregate first) are solved in one task each with ``applyInPandas`` and a
  numpy power iteration - a bounded amount of data per task;
* larger groups run as a distributed DataFrame iteration: a join of ranks
  with edges pre-partitioned by source, an aggregation by target, and a
  ``checkpoint()`` every few steps to cut the lineage (stored under the
  session's ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.session import ship_package

DAMPING = 0.85
TOLERANCE = 1e-10
MAX_ITERATIONS = 1000
DEFAULT_MAX_LOCAL_EDGES = 2_000_000

OUT_SCHEMA = "site string, path string, rank double"


def _local_pagerank(pdf: pd.DataFrame, damping: float, tol: float) -> pd.DataFrame:
    site = pdf["site"].iloc[0]
    nodes = pd.Index(pd.unique(pd.concat([pdf["src"], pdf["dst"]], ignore_index=True)))
    n = len(nodes)
    src = nodes.get_indexer(pdf["src"])
    dst = nodes.get_indexer(pdf["dst"])
    w = pdf["w"].to_numpy(dtype=float)
    out = np.bincount(src, weights=w, minlength=n)
    dangling = out == 0
    p = w / out[src]
    r = np.full(n, 1.0 / n)
    for _ in range(MAX_ITERATIONS):
        flow = np.bincount(dst, weights=r[src] * p, minlength=n)
        nxt = (1 - damping) / n + damping * (flow + r[dangling].sum() / n)
        change = np.abs(nxt - r).sum()
        r = nxt
        if change < tol:
            break
    return pd.DataFrame({"site": site, "path": nodes.astype(str), "rank": r})


def pagerank(edges: DataFrame, damping: float = DAMPING, tol: float = TOLERANCE,
             max_local_edges: int = DEFAULT_MAX_LOCAL_EDGES) -> DataFrame:
    """``edges``: ``site, src, dst, w`` (one row per distinct edge, w > 0).
    Returns ``site, path, rank`` for every node; ranks of a site sum to 1."""
    ship_package(edges.sparkSession)
    sizes = edges.groupBy("site").agg(F.count(F.lit(1)).alias("_e"))
    tagged = edges.join(sizes, "site")
    small = tagged.filter(F.col("_e") <= max_local_edges).drop("_e")
    large_sites = [r[0] for r in sizes.filter(F.col("_e") > max_local_edges)
                   .select("site").collect()]
    local = small.groupBy("site").applyInPandas(
        lambda pdf: _local_pagerank(pdf, damping, tol), OUT_SCHEMA)
    if not large_sites:
        return local
    large = tagged.filter(F.col("site").isin(large_sites)).drop("_e")
    return local.unionByName(distributed_pagerank(large, damping, tol))


def distributed_pagerank(edges: DataFrame, damping: float = DAMPING,
                         tol: float = TOLERANCE) -> DataFrame:
    """The DataFrame form, for graphs too large for one task."""
    nodes = (edges.select("site", F.col("src").alias("node"))
             .unionByName(edges.select("site", F.col("dst").alias("node"))).distinct())
    counts = nodes.groupBy("site").agg(F.count(F.lit(1)).alias("n"))
    nodes = nodes.join(counts, "site").checkpoint()
    out = edges.groupBy("site", "src").agg(F.sum("w").alias("_out"))
    links = (edges.join(out, ["site", "src"])
             .select("site", "src", "dst", (F.col("w") / F.col("_out")).alias("p"))
             .repartition("site", "src").checkpoint())
    has_out = out.select("site", F.col("src").alias("node"), F.lit(True).alias("_has_out"))
    ranks = nodes.select("site", "node", "n", (F.lit(1.0) / F.col("n")).alias("rank"))
    ranks = ranks.join(has_out, ["site", "node"], "left").checkpoint()
    for _ in range(MAX_ITERATIONS):
        # ``ranks`` feeds three branches of the step, so the step is
        # materialised before the next one; otherwise the plan would triple
        # in size with every iteration.
        flow = (links.join(ranks.select("site", F.col("node").alias("src"), "rank"),
                           ["site", "src"])
                .groupBy("site", F.col("dst").alias("node"))
                .agg(F.sum(F.col("rank") * F.col("p")).alias("_flow")))
        dangling = (ranks.filter(F.col("_has_out").isNull()).groupBy("site")
                    .agg(F.sum("rank").alias("_dang")))
        nxt = (ranks.join(flow, ["site", "node"], "left").join(dangling, "site", "left")
               .select("site", "node", "n", "_has_out",
                       F.col("rank").alias("_old"),
                       ((1 - damping) / F.col("n") + damping * (
                           F.coalesce("_flow", F.lit(0.0))
                           + F.coalesce("_dang", F.lit(0.0)) / F.col("n"))).alias("rank"))
               .checkpoint())
        worst = (nxt.groupBy("site").agg(F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("c"))
                 .agg(F.max("c")).collect()[0][0])
        ranks = nxt.drop("_old")
        if worst is None or worst < tol:
            break
    return ranks.select("site", F.col("node").alias("path"), "rank")
