"""Mix sources of documents to target weights.

Every source gets a share of the mixture by its weight, at most a given number
of times its own size. The mixture is then drawn in blocks: each source's
documents fall into pseudo-random blocks, whole passes over the source take
every block, and what is left of the target takes further blocks and, of one
last block, single documents. A splitting tree deals these draws out to the
output shards: at each node the two halves share every source's draws by the
multivariate hypergeometric distribution, which is exactly how a full shuffle
would part them. Shards are then shuffled locally.

Only one row per source and one per block (their number is bounded) reach the
driver. All draws follow from hashes and a seed, so reruns agree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.common import WORD, stored
from accesslens.session import ship_package
from accesslens.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MOST_PASSES = 2.0
BLOCKS = 4096
LEAST_ROWS = 256
MOST_BROADCAST_ROWS = 100_000
SHARDS = 64
SEED = 17


def fair_targets(sizes: np.ndarray, weights: np.ndarray, total: float, most: float) -> np.ndarray:
    """Share ``total`` by weight; a target over ``most`` times its size stops
    there and the excess is shared again among the others."""
    caps = most * np.asarray(sizes, float)
    targets = np.zeros(len(caps))
    open_ = np.ones(len(caps), bool)
    left = min(float(total), caps.sum())
    while open_.any():
        share = left * weights / weights[open_].sum()
        full = open_ & (share >= caps)
        if not full.any():
            targets[open_] = share[open_]
            break
        targets[full] = caps[full]
        left -= caps[full].sum()
        open_ &= ~full
    return targets


def split_draws(draws: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Part each source's number of draws among ``shards`` shards of (nearly)
    equal numbers of draws; returns a matrix (shard, source)."""
    if shards == 1:
        return draws[None, :]
    left = shards // 2
    part = rng.multivariate_hypergeometric(draws, int(draws.sum()) * left // shards, method="marginals")
    return np.vstack([split_draws(part, left, rng), split_draws(draws - part, shards - left, rng)])


def source_targets(sources: DataFrame, weights=WEIGHTS, share=TOTAL_SHARE, most=MOST_PASSES) -> pd.DataFrame:
    """One row per source in code point order, null last, with its target.
    The weights repeat in this order."""
    rows = sources.toPandas()
    rows["order"] = [(s is None, s or "") for s in rows["source"]]
    rows = rows.sort_values("order", ignore_index=True).drop(columns="order")
    w = np.resize(np.asarray(weights, float), len(rows))
    rows["target"] = fair_targets(rows["size"].to_numpy(), w, share * rows["size"].sum(), most)
    return rows


def _fill(block: pd.DataFrame, left: float) -> np.ndarray:
    """Which documents of a shuffled block to take to come nearest to ``left``
    words: each that still fits, then the smallest other if it brings us nearer."""
    take = np.zeros(len(block), bool)
    sizes = block["size"].to_numpy()
    for i, size in enumerate(sizes):
        if 0 < size <= left:
            take[i] = True
            left -= size
    rest = np.flatnonzero(~take & (sizes > 0))
    if len(rest) and sizes[rest].min() - left < left:
        take[rest[sizes[rest].argmin()]] = True
    return take


@dataclass
class Mixture:
    """What the mixture takes. ``sources``: id, source, source_size, target,
    blocks. ``draws``: the shards of each block's whole draws, and whether
    single documents of it are taken besides. ``singles``: those documents."""

    sources: DataFrame
    draws: DataFrame
    singles: DataFrame
    seed: int

    def of(self, rows: DataFrame) -> DataFrame:
        """Add source_size, target and ``shards`` to rows with source and key:
        one shard for each time that the mixture takes the row."""
        known = _small(self.sources).withColumnRenamed("source", "of")
        placed = _with_block(rows.join(known, rows["source"].eqNullSafe(known["of"])), self.seed)
        drawn = placed.join(_small(self.draws), ["id", "block"], "left").drop("of", "blocks", "block")
        none = F.array().cast("array<int>")
        whole = F.coalesce("shards", none)
        plain = drawn.where(~F.coalesce("split", F.lit(False))).withColumn("shards", whole)
        split = drawn.where("split").join(self.singles, ["id", "key"], "left").withColumn(
            "shards", F.concat(whole, F.when(F.col("extra").isNull(), none).otherwise(F.array("extra"))))
        return plain.drop("id", "split").unionByName(split.drop("id", "split", "extra"))


def _small(table: DataFrame) -> DataFrame:
    """Broadcast a table made on the driver if it is short enough; one row per
    source or block seldom is not."""
    return F.broadcast(table) if table.count() <= MOST_BROADCAST_ROWS else table


def _with_block(rows: DataFrame, seed: int) -> DataFrame:
    return rows.withColumn("block", F.pmod(F.xxhash64("key", F.lit(seed)), F.col("blocks")).cast("int"))


def plan_mixture(sized: DataFrame, shards: int = SHARDS, weights=WEIGHTS, share: float = TOTAL_SHARE,
                 most: float = MOST_PASSES, blocks: int = BLOCKS, seed: int = SEED) -> Mixture:
    """Decide which rows the mixture takes, and into which shards.

    ``sized`` has source, size (words) and key (a hash of the row). Rows with
    equal keys are taken together. Rows without words are taken in whole
    passes only. Small sources get fewer blocks, so that single documents can
    fill a target closely.
    """
    spark = sized.sparkSession
    ship_package(spark)
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")),
                             weights, share, most)
    part = np.maximum(sources["size"] / max(1, sources["size"].sum()),
                      sources["rows"] / max(1, sources["rows"].sum()))
    sources["blocks"] = 1 + np.minimum(blocks * part, sources["rows"] / LEAST_ROWS).astype(int)
    sources["id"] = range(len(sources))
    table = spark.createDataFrame(
        [(int(i), s, int(n), float(t), int(b)) for i, s, n, t, b in
         zip(*(sources[c] for c in ("id", "source", "size", "target", "blocks")))],
        "id int, source string, source_size long, target double, blocks int")
    known = _small(table).select("id", "blocks", F.col("source").alias("of"))
    placed = _with_block(sized.join(known, sized["source"].eqNullSafe(known["of"])), seed)
    totals = placed.groupBy("id", "block").agg(F.sum("size").alias("size")).toPandas()
    draws, last = _draw_blocks(sources, totals, shards, np.random.default_rng(seed))
    edge = spark.createDataFrame(last, "id int, block int, left double, extra int")

    def choose(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["order", "key"], ignore_index=True)
        return block[_fill(block, block["left"].iloc[0])][["id", "key", "extra"]]

    singles = (placed.join(edge, ["id", "block"]).groupBy("id", "key", "left", "extra")
               .agg(F.sum("size").alias("size")).withColumn("order", F.xxhash64("key", F.lit(seed + 1)))
               .groupBy("id").applyInPandas(choose, "id int, key long, extra int"))
    return Mixture(table, spark.createDataFrame(draws, "id int, block int, shards array<int>, split boolean"),
                   singles, seed)


def _draw_blocks(sources: pd.DataFrame, totals: pd.DataFrame, shards: int, rng: np.random.Generator):
    """The shards of each block's draws, and per source the block of which
    single documents fill the ``left`` words up to the target."""
    plans, last = [], []
    for source in sources.itertuples():
        own = totals[totals["id"] == source.id].sort_values("block")
        own = own.iloc[rng.permutation(len(own))]
        size = float(own["size"].sum())
        passes = int(source.target // size) if size else 1
        reach = own["size"].cumsum().to_numpy()
        left = source.target - passes * size
        whole = int(np.searchsorted(reach, left, side="right")) if size else 0
        blocks = own["block"].tolist()
        if whole < len(own) and left > 0:
            last.append((source.id, blocks[whole], left - (reach[whole - 1] if whole else 0.0)))
        plans.append(blocks * passes + blocks[:whole])
    numbers = np.array([len(p) for p in plans]) + np.isin(sources["id"], [x[0] for x in last])
    parts = split_draws(numbers, shards, rng)
    out: dict[tuple[int, int], list[int]] = {}
    extra = {}
    for source, plan in zip(sources["id"], plans):
        to = np.repeat(np.arange(shards), parts[:, source])
        rng.shuffle(to)
        for block, shard in zip(plan, to.tolist()):
            out.setdefault((source, block), []).append(shard)
        if len(to) > len(plan):
            extra[source] = int(to[-1])
    split = {(i, b) for i, b, _ in last}
    return ([(int(i), int(b), out.get((i, b), []), (i, b) in split) for i, b in {**out, **dict.fromkeys(split)}],
            [(int(i), int(b), float(x), extra[i]) for i, b, x in last])


def _sized(docs: DataFrame, *columns: Column | str) -> DataFrame:
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select(*columns, "source", words.alias("size"), F.xxhash64("doc_id", "text").alias("key"))


def mixture_digest(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, size (words; null text: 0), source_size,
    target (of its source, in words) and taken (words that the mixture takes
    of it, repeats counted). A null source is a source of its own; an empty
    table gives an empty result."""
    sized = stored(_sized(docs, "doc_id"), "mixture-sizes")
    return plan_mixture(sized).of(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))


def mix(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """The mixture itself: the rows of ``docs``, each as often as it is taken,
    placed by shard and in random order within each."""
    sized = stored(_sized(docs), "mixture-sizes")
    rows = docs.select(F.struct("*").alias("doc"), "source", F.xxhash64("doc_id", "text").alias("key"))
    taken = plan_mixture(sized, shards, seed=seed).of(rows)
    copies = taken.select("doc", "key", F.posexplode("shards").alias("copy", "shard"))
    return (copies.repartition("shard").sortWithinPartitions("shard", F.xxhash64("key", "copy", F.lit(seed)))
            .select("doc.*"))


def run_mixture_digest(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document the mixture of all sources takes."""
    return mixture_digest(read_table(spark, folder, "documents"))
