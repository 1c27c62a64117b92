"""Connected components of a graph too large for one machine.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond"): every step re-hangs a node's neighbours
on the smallest of them, until each component is a star around its smallest
node. Minima are aggregated before the shuffle, so a node with very many
neighbours costs one row per task; nothing is collected to the driver but a
count and a checksum per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that has a link to another node.

    ``links`` has two bigint columns, in any order and direction; repeated
    links, links of a node to itself and links with a null do no harm. The
    root is the smallest node of the component and has its own row.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
    before = None
    while True:
        edges = stored(edges.distinct(), "components")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if now == before or now[0] == 0:
            break
        before = now
        edges = _small_star(_large_star(edges))
    roots = edges.select(F.col("to").alias("node")).distinct()
    return (edges.select("node", F.col("to").alias("root"))
            .unionByName(roots.select("node", F.col("node").alias("root"))))


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest one in reach."""
    both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
    least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
    larger = edges.select(F.col("to").alias("node"), F.col("node").alias("up"))
    return (larger.join(least, "node").select(F.col("up").alias("node"), F.col("least").alias("to"))
            .distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("node").agg(F.min("to").alias("least"))
    smaller = (edges.join(least, "node").where(F.col("to") != F.col("least"))
               .select(F.col("to").alias("node"), F.col("least").alias("to")))
    return smaller.unionByName(least.select("node", F.col("least").alias("to")))
