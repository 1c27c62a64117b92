"""Near-duplicate documents by SimHash, found with covering codes.

A document's fingerprint has a bit for each bit of a 64-bit hash: set if over
half of the document's shingles have it set. Two fingerprints are linked if
few bits differ, and linked documents form groups.

Links are found by anchor points: the code words of a product of perfect
codes cover all 64-bit values, each value within the covering radius of one.
Two fingerprints within ``distance`` of each other have a middle point within
half the distance of both, so both are within the covering radius plus half
the threshold of the middle point's anchor. Replicating every fingerprint to
those anchors (17 on average for two bits) brings all linked pairs together.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.common import stored
from accesslens.llm.components import components
from accesslens.session import ship_package
from accesslens.sources.tables import read_table

SHINGLE_WORDS = 3
DISTANCE = 2
HASH_SEED = 42

# Perfect cyclic codes whose lengths add up to 64 bits: length, generator
# polynomial, covering radius (two binary Golay codes, a Hamming code and a
# repetition code).
CODES = ((23, 0b110001110101, 3), (23, 0b110001110101, 3), (15, 0b10011, 1), (3, 0b111, 1))

# Anchors with more fingerprints than this are split: their fingerprints meet
# at single points of the space instead, where at most 65 can meet.
LARGEST_GROUP = 256


def simhash(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """The unsigned fingerprint of one UTF-8 text (no words: 0)."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    if len(tokens) < words:
        shingles = [b" ".join(tokens)]
    else:
        shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words))))
    total = max(1, len(tokens) - words + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, total)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, 4096):
        block = hashes[start:start + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a (signed) bigint."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        values = [simhash(t.as_py(), words) for t in texts.cast(pa.binary())]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return of(text)


@lru_cache
def _corrections(length: int, generator: int, radius: int) -> np.ndarray:
    """By syndrome, the error that takes a word to its code word."""
    table = np.zeros(1 << (generator.bit_length() - 1), np.uint64)
    errors = [sum(1 << i for i in at) for n in range(radius + 1) for at in combinations(range(length), n)]
    errors = np.array(errors, np.uint64)
    table[_syndromes(errors, length, generator)] = errors
    return table


def _syndromes(words: np.ndarray, length: int, generator: int) -> np.ndarray:
    """Remainders of the words, read as polynomials, by the generator."""
    degree = generator.bit_length() - 1
    rest = words.copy()
    for i in range(length - 1, degree - 1, -1):
        rest ^= ((rest >> np.uint64(i)) & np.uint64(1)) * np.uint64(generator << (i - degree))
    return rest


def nearest_anchor(points: np.ndarray) -> np.ndarray:
    """The code word that covers each 64-bit point."""
    out, shift = points.copy(), 0
    for length, generator, radius in CODES:
        part = (points >> np.uint64(shift)) & np.uint64((1 << length) - 1)
        out ^= _corrections(length, generator, radius)[_syndromes(part, length, generator)] << np.uint64(shift)
        shift += length
    return out


def _ball(radius: int) -> np.ndarray:
    return np.array([sum(1 << i for i in at) for n in range(radius + 1)
                     for at in combinations(range(64), n)], np.uint64)


def anchors(fingerprints: np.ndarray, distance: int) -> list[np.ndarray]:
    """For each fingerprint, the anchors of all points within half the distance."""
    near = np.sort(nearest_anchor(fingerprints[:, None] ^ _ball((distance + 1) // 2)), axis=1)
    new = np.ones(near.shape, bool)
    new[:, 1:] = near[:, 1:] != near[:, :-1]
    return [row[keep] for row, keep in zip(near, new)]


def group_links(fingerprints: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint, the smallest one reachable through links in the group."""
    near = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance
    root = np.arange(len(fingerprints))
    while True:
        reach = np.where(near, root, len(root)).min(axis=1)
        if (reach == root).all():
            return fingerprints[root]
        root = reach


def near_links(fingerprints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within
    ``distance`` bits of each other, directly or through others."""

    @F.pandas_udf("array<long>")
    def to_anchors(x: pd.Series) -> pd.Series:
        parts = np.array_split(x.to_numpy(np.int64).view(np.uint64), len(x) // 1000 + 1)
        return pd.Series([a.view(np.int64) for p in parts for a in anchors(p, distance)])

    @F.pandas_udf("array<long>")
    def to_points(x: pd.Series) -> pd.Series:
        ball = _ball((distance + 1) // 2)
        return pd.Series([(np.uint64(p) ^ ball).view(np.int64) for p in x.to_numpy(np.int64).view(np.uint64)])

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def link(groups: pd.Series) -> pd.Series:
        out = []
        for g in groups:
            g = np.asarray(g, np.int64)
            to = group_links(g.view(np.uint64), distance).view(np.int64)
            out.append([{"a": int(a), "b": int(b)} for a, b in zip(g, to) if a != b])
        return pd.Series(out)

    def linked(replicas: DataFrame) -> DataFrame:
        groups = replicas.groupBy("anchor").agg(F.collect_list("fingerprint").alias("group"))
        return groups.select(F.inline(link("group")))

    at_anchors = fingerprints.select("fingerprint", F.explode(to_anchors("fingerprint")).alias("anchor"))
    sizes = at_anchors.groupBy("anchor").count().where("count > 1")
    met = stored(at_anchors.join(sizes, "anchor"), "simhash-anchors")
    crowded = met.where(F.col("count") > LARGEST_GROUP).select("fingerprint").distinct()
    at_points = crowded.select("fingerprint", F.explode(to_points("fingerprint")).alias("anchor"))
    return linked(met.where(F.col("count") <= LARGEST_GROUP)).unionByName(linked(at_points))


def near_groups(fingerprints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """(fingerprint, group): the distinct fingerprints that have a near one,
    and a value that all of their group share."""
    found = components(near_links(fingerprints.select("fingerprint").distinct(), distance))
    return found.select(F.col("node").alias("fingerprint"), F.col("root").alias("group"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id,
    the smallest doc_id that chains of links lead to.

    Texts without words, nulls too, have the fingerprint 0 and are linked like
    any other. Equal texts always share a component. Rows that repeat a doc_id
    each keep their row. A null doc_id is never the smallest unless a
    component has no other.
    """
    ship_package(docs.sparkSession)
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), words).alias("fingerprint")),
                    "simhash-fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = near_groups(first, distance)
    grouped = first.join(groups, "fingerprint", "left").withColumn(
        "group", F.coalesce("group", "fingerprint"))
    least = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    found = grouped.join(least, "group").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_each(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the
    smallest doc_id, nulls last; of rows that repeat this doc_id, any one."""
    ship_package(docs.sparkSession)
    rows = stored(docs.select(F.struct("*").alias("doc"), fingerprint(F.col("text"), words).alias("fingerprint"),
                              F.monotonically_increasing_id().alias("row")), "simhash-rows")
    rank = F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", "row")
    first = rows.groupBy("fingerprint").agg(F.min(rank).alias("first"))
    groups = near_groups(first, distance)
    kept = (first.join(groups, "fingerprint", "left")
            .groupBy(F.coalesce("group", "fingerprint")).agg(F.min("first").alias("first"))
            .select("first.row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
