"""Find benchmark items inside training documents, however long those are.

Containment, the share of an item's word shingles that a document holds, says
whether an item leaked. MinHash estimates resemblance, which is tiny between a
short item and a long document. So items are partitioned by size, and for each
size class documents are cut into overlapping windows about as long as the
items: an item then resembles the window that holds it, and one equal MinHash
value makes the pair a candidate. Items of a few shingles would be lost in such
a window; they are looked up by the shingles themselves. Candidates are verified
by exact containment of the item's shingles in the whole document.

The items are the stated query set: they are broadcast in blocks of bounded
size, and every block meets all documents in a pass of its own without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.words import (find_words, mixed, piece_hashes, prefix_sums, run_hashes, text_chunks,
                                  within_text)
from accesslens.session import ship_package
from accesslens.sources.tables import read_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
HASHES = 32
# Windows are made of steps of this many shingles; size classes grow by half.
STEP = 8
# Items of at most so many shingles are looked up directly.
DIRECT = 8
BLOCK_ITEMS = 20_000
BLOCK_BYTES = 32 << 20

# Letters lower-cased, digits kept, other ASCII characters blank; bytes of
# non-ASCII characters stay as they are.
PLAIN = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower()], np.uint8)


def shingles(data: np.ndarray, splits: np.ndarray, length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of several texts, and the number of them before each text."""
    data = PLAIN[data]
    starts, ends, counts = find_words(data, splits)
    runs = run_hashes(piece_hashes(prefix_sums(data.astype(np.uint64) + np.uint64(1)), starts, ends), length)
    ok = within_text(counts, length, len(runs))
    return runs[ok], np.concatenate([[0], np.cumsum(ok)])[np.minimum(counts, len(runs))]


def permuted(values: np.ndarray, j: int) -> np.ndarray:
    """The ``j``-th hash function of MinHash."""
    return (values ^ np.uint64(j + 1)) * np.uint64(2 * j * 0x5851F42D4C957F2D + 0x2545F4914F6CDD1D & (1 << 64) - 1)


@dataclass
class Items:
    """A block of benchmark items: ids, shingle sets, some shingles of each short
    item, sorted, with its number, and for each size class of the others the
    window length and the items' MinHash values, sorted by value."""

    ids: list
    sets: list[np.ndarray]
    short: tuple[np.ndarray, np.ndarray]
    classes: list[tuple[int, np.ndarray, np.ndarray]]


def index_items(ids: list, texts: list[str | None], length: int = SHINGLE_WORDS,
                least_share: float = CONTAINMENT) -> Items:
    sets = []
    for _, data, splits in text_chunks(pa.array(texts, pa.string())):
        values, at = shingles(data, splits, length)
        sets += [np.unique(values[a:b]) for a, b in zip(at[:-1], at[1:])]
    # A text that lacks no more of an item than allowed has one of these shingles.
    some = [(h, i) for i, s in enumerate(sets) if len(s) <= DIRECT
            for h in s[:len(s) - math.ceil(least_share * len(s) - 1e-9) + 1]]
    some.sort()
    short = np.array([h for h, _ in some], np.uint64), np.array([i for _, i in some], np.int64)
    classes, least = [], DIRECT + 1
    most = max((len(s) for s in sets), default=0)
    while least <= most:
        upto = max(least, least * 3 // 2)
        own = [i for i, s in enumerate(sets) if least <= len(s) <= upto]
        if own:
            keys = np.array([[mixed(permuted(sets[i], j).min()[None])[0] + np.uint64(j) for j in range(HASHES)]
                             for i in own], np.uint64).ravel()
            of = np.repeat(own, HASHES)
            order = np.argsort(keys)
            classes.append((upto, keys[order], of[order]))
        least = upto + 1
    return Items(ids, sets, short, classes)


def look_up(wanted: np.ndarray, keys: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``wanted`` that equal one of the sorted keys, each with the
    items ``of`` all keys that it equals."""
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    left = np.searchsorted(keys, wanted, "left")
    hit = np.flatnonzero(keys[np.minimum(left, len(keys) - 1)] == wanted)
    left, count = left[hit], np.searchsorted(keys, wanted[hit], "right") - left[hit]
    which = np.repeat(left - np.cumsum(count) + count, count) + np.arange(count.sum())
    return np.repeat(hit, count), of[which]


def candidates(values: np.ndarray, at: np.ndarray, items: Items) -> np.ndarray:
    """Pairs (text, item) that share a MinHash value in some window, or a
    shingle if the item is short."""
    n = -(-len(values) // STEP)
    if not n:
        return np.zeros((0, 2), np.int64)
    starts = np.arange(n) * STEP
    at_shingle, item = look_up(values, *items.short)
    found = [np.stack([np.searchsorted(at, at_shingle, "right") - 1, item], axis=1)]
    for j in range(HASHES):
        steps = np.minimum.reduceat(permuted(values, j), starts)
        for upto, keys, of in items.classes:
            size = -(-upto // STEP) + 1
            stride = max(1, size // 2)
            span = size + stride - 1
            low = steps
            done = 1
            while done < span:
                more = min(done, span - done)
                low = np.minimum(low, np.append(low[more:], np.full(min(more, n), low[-1], np.uint64))[:n])
                done += more
            low = mixed(low[::stride]) + np.uint64(j)
            window, item = look_up(low, keys, of)
            begin = window * stride * STEP
            # A window may reach over several short texts; each is a candidate.
            first = np.searchsorted(at, begin, "right") - 1
            last = np.searchsorted(at, np.minimum(begin + span * STEP, len(values)) - 1, "right") - 1
            texts = last - first + 1
            each = np.repeat(first, texts) + np.arange(texts.sum()) - np.repeat(np.cumsum(texts) - texts, texts)
            found.append(np.stack([each, np.repeat(item, texts)], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def contained(texts: pa.Array, items: Items, least: float, length: int) -> Iterator[tuple[int, int, float]]:
    """(text number, item number, containment) of every verified pair."""
    for first, data, splits in text_chunks(texts):
        values, at = shingles(data, splits, length)
        for text, item in candidates(values, at, items):
            own = items.sets[item]
            share = np.isin(own, values[at[text]:at[text + 1]]).mean()
            if share >= least:
                yield first + int(text), int(item), float(share)


def item_blocks(benchmark: DataFrame, length: int, least: float) -> Iterator[Items]:
    """The items in blocks of bounded number and size, streamed to the driver."""
    ids, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
        if len(ids) >= BLOCK_ITEMS or size >= BLOCK_BYTES:
            yield index_items(ids, texts, length, least)
            ids, texts, size = [], [], 0
    if ids:
        yield index_items(ids, texts, length, least)


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = CONTAINMENT,
               length: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, item_id, containment) for every document that holds at least
    ``least`` of an item's ``length``-word shingles.

    Case and punctuation do not count. Items and documents of fewer words than
    a shingle, null or empty ones among them, match nothing. Repeated rows each
    give their matches.
    """
    spark = docs.sparkSession
    ship_package(spark)
    schema = "doc_id long, item_id long, containment double"

    def against(items: Items) -> DataFrame:
        shared = spark.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = shared.value
            for batch in batches:
                rows = list(contained(batch.column(1), block, least, length))
                yield pa.record_batch([
                    batch.column(0).cast(pa.int64()).take(pa.array([r[0] for r in rows], pa.int64())),
                    pa.array([block.ids[r[1]] for r in rows], pa.int64()),
                    pa.array([r[2] for r in rows], pa.float64())], ["doc_id", "item_id", "containment"])

        return docs.select("doc_id", "text").mapInArrow(search, schema)

    blocks = [against(items) for items in item_blocks(benchmark, length, least)]
    return reduce(DataFrame.unionByName, blocks) if blocks else spark.createDataFrame([], schema)


def without_leaks(docs: DataFrame, benchmark: DataFrame, least: float = CONTAINMENT,
                  length: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item."""
    ship_package(docs.sparkSession)
    out = docs
    for items in item_blocks(benchmark, length, least):
        out = out.where(_holds_none(docs.sparkSession.sparkContext.broadcast(items), least, length)("text"))
    return out


def _holds_none(shared: Broadcast, least: float, length: int) -> Callable[[str], Column]:

    @F.arrow_udf("boolean")
    def clean(texts: pa.Array) -> pa.Array:
        ok = np.ones(len(texts), bool)
        ok[[text for text, _, _ in contained(texts, shared.value, least, length)]] = False
        return pa.array(ok)

    return clean


def run_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that hold a benchmark item, with the item."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
