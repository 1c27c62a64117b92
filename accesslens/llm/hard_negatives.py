"""Hard negatives for contrastive training: vectors of another class that score
nearly as high with an anchor as its positives do.

Vectors lie in buckets of similar length. A bucket keeps, for each coordinate
of the vectors' directions, its vectors sorted by that coordinate. An anchor
that needs a score of at least t can only meet directions within a certain
angle, so each of its largest coordinates (its focus) leaves a range of values
that partners may have there. Vectors in all these ranges are scored exactly.

Anchors are the queries: groups of them are sent to every bucket, and a task
handles one group and one bucket. Scores are sums of whole numbers and exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.llm.common import stored
from accesslens.session import ship_package
from accesslens.sources.tables import read_table

BUCKET_ROWS = 4096
GROUP_ANCHORS = 4096
FOCUS = 6
SCALE = 256
FOUND = "anchor long, band int, id long, score double"


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of vectors as rows; shorter ones end in zeros."""
    sizes = np.asarray(vectors.combine_chunks().value_lengths())
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = np.asarray(vectors.combine_chunks().flatten())
    return out


class Bucket:
    """Vectors of similar length with a sorted list for each coordinate."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        lengths = np.linalg.norm(vectors, axis=1)
        self.longest = lengths.max(initial=0)
        self.directions = vectors / np.maximum(lengths, 1)[:, None]
        self.order = np.argsort(self.directions, axis=0)
        self.sorted = np.take_along_axis(self.directions, self.order, axis=0)

    def candidates(self, anchor: np.ndarray, least: float) -> np.ndarray:
        """Places of all vectors that may score ``least`` or more, and few others."""
        length = np.linalg.norm(anchor)
        if least <= 0:
            return np.arange(len(self.vectors))
        if least > length * self.longest * (1 + 1e-9):
            return np.zeros(0, np.int64)
        reach = np.arccos(min(1.0, least / (length * self.longest)))
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        angle = np.arccos(np.clip(anchor[focus] / length, -1, 1))
        low = np.cos(np.minimum(np.pi, angle + reach)) - 1e-7
        high = np.cos(np.maximum(0, angle - reach)) + 1e-7
        first = [np.searchsorted(self.sorted[:, f], x) for f, x in zip(focus, low)]
        last = [np.searchsorted(self.sorted[:, f], x, "right") for f, x in zip(focus, high)]
        best = int(np.argmin(np.subtract(last, first)))
        found = self.order[first[best]:last[best], focus[best]]
        for i, f in enumerate(focus):
            if i != best and last[i] - first[i] < len(self.vectors):
                value = self.directions[found, f]
                found = found[(value >= low[i]) & (value <= high[i])]
        return found


def best_of(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores, ties by the smaller id."""
    at = np.arange(len(scores))
    if len(scores) > most:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - most)[len(scores) - most])
    return at[np.lexsort((ids[at], -scores[at]))[:most]]


def search_bucket(anchors: pa.Table, rows: pa.Table, most: int, same: bool, width: int) -> pa.Table:
    """For each anchor and each of its bands (lowest and highest score), the
    best rows of the bucket with the same label, or with another one."""
    out = []
    if anchors.num_rows and rows.num_rows:
        bucket = Bucket(matrix(rows.column("vector"), width))
        queries = matrix(anchors.column("vector"), width)
        if bucket.longest * np.linalg.norm(queries, axis=1).max() >= 2**53:
            raise ValueError("the vectors' inner products are too large to be exact")
        ids, labels = np.asarray(rows.column("vec_id")), np.asarray(rows.column("label"))
        asked = (anchors.column(c).to_pylist() for c in ("anchor", "label", "bands"))
        for anchor, label, bands, query in zip(*asked, queries):
            at = bucket.candidates(query, min(b["low"] for b in bands))
            at = at[(labels[at] == label) == same]
            scores = bucket.vectors[at] @ query
            for number, band in enumerate(bands):
                inside = np.flatnonzero((scores >= band["low"]) & (scores <= band["high"]))
                best = inside[best_of(scores[inside], ids[at[inside]], most)]
                out.append((np.full(len(best), anchor), np.full(len(best), number), ids[at[best]], scores[best]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [[]] * 4
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.float64()))],
                    ["anchor", "band", "id", "score"])


def top_scores(anchors: DataFrame, rows: DataFrame, buckets: tuple[int, int], groups: int, most: int, same: bool,
               width: int) -> DataFrame:
    """(anchor, band, id, score, rank): the ``most`` best rows in the buckets from
    the first to the last given one."""

    def search(queries: pa.Table, bucket: pa.Table) -> pa.Table:
        return search_bucket(queries, bucket, most, same, width)

    first, last = map(F.lit, buckets)
    # Both sides need keys of one type: equal numbers of other types are sent to other tasks.
    queries = anchors.select("*", F.pmod("anchor", F.lit(groups)).cast("int").alias("group"),
                             F.explode(F.sequence(first, last)).alias("bucket"))
    rows = rows.where(F.col("bucket").between(first, last)).select(
        "vec_id", "label", "vector", "bucket", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    found = (queries.groupBy("bucket", "group").cogroup(rows.groupBy("bucket", "group"))
             .applyInArrow(search, FOUND))
    order = Window.partitionBy("anchor", "band").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90, scale: int = SCALE) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, label and vector; other columns are ignored. Each
    component x counts as floor(scale * x). An anchor's positives are its
    best-scoring other rows with the same label. For each, the negatives are
    the best rows of other labels that score from ``low`` to ``high`` percent
    of the positive; a positive below zero has none. Ties go to the smaller vec_id.

    Rows with a null or a component that isn't finite take no part. A shorter
    vector counts as if it ended in zeros. Rows that repeat a vec_id are rows
    of their own: each is an anchor, and each can be found.
    """
    ship_package(vectors.sparkSession)
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
                           & finite & ~F.exists("vector", F.isnan))
    whole = usable.select("vec_id", "label", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), F.transform(
        "vector", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
    whole = whole.withColumn("square", F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    count = usable.count()
    # Equal lengths are spread by a hash, so that no bucket gets too many.
    rows = stored(whole.repartitionByRange(count // BUCKET_ROWS + 1, F.desc("square"), F.xxhash64("vec_id", "vector"))
                  .withColumn("bucket", F.spark_partition_id()), "vector-buckets")
    last, width, total = rows.agg(F.max("bucket"), F.max(F.size("vector")), F.count_if("is_anchor")).first()
    last, width, groups = last or 0, width or 0, total // GROUP_ANCHORS + 1
    any_score = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    anchors = stored(rows.where("is_anchor").select(
        F.monotonically_increasing_id().alias("anchor"), F.col("vec_id").alias("anchor_id"), "label", "vector",
        "square", any_score.alias("bands")), "vector-anchors")

    # An anchor may find itself, so one more is kept. The longest vectors come
    # first: what they reach is the least that others must.
    most = positives + 1
    near = stored(top_scores(anchors, rows, (0, 0), groups, most, True, width), "vector-first")
    if last:
        least = near.where(F.col("rank") == most).select("anchor", F.col("score").alias("least"))
        others = anchors.join(least, "anchor", "left").withColumn("bands", F.array(F.struct(
            F.coalesce("least", F.lit(float("-inf"))).alias("low"), F.lit(float("inf")).alias("high")))).drop("least")
        near = near.unionByName(top_scores(others, rows, (1, last), groups, most, True, width))
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    near = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    best = F.array_sort(F.collect_list(F.struct("rank", "id", F.col("score").cast("long").alias("score"))))
    itself = F.filter("best", lambda x: (x.id == F.col("anchor_id")) & (x.score == F.col("square").cast("long")))
    chosen = F.slice(F.filter("best", lambda x: ~x.rank.eqNullSafe(F.get(itself, F.lit(0)).rank)), 1, positives)
    down = lambda x: (x - F.pmod(x, F.lit(100))) / 100
    found = (anchors.drop("bands").join(near.groupBy("anchor").agg(best.alias("best")), "anchor")
             .withColumn("positives", chosen).where(F.size("positives") > 0))
    bands = F.transform("positives", lambda p: F.struct(
        (-down(-low * p.score)).alias("low"), down(high * p.score).alias("high")))
    queries = stored(found.select("anchor", "anchor_id", "label", "vector", "positives", bands.alias("bands")),
                     "vector-positives")
    far = top_scores(queries.drop("positives", "anchor_id"), rows, (0, last), groups, negatives, False, width)
    pairs = queries.select("anchor", "anchor_id", F.posexplode("positives").alias("band", "positive"))
    return far.join(pairs, ["anchor", "band"]).select(
        "anchor_id", F.col("positive.id").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"), F.col("score").cast("long").alias("negative_score"))


def run_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Negatives for every hundredth vector. Every seventh vector gets the next
    label, so that some near vectors count as another class."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", label.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)
