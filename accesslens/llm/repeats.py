"""Find passages that occur more than once in a corpus, of any token kind.

A window is ``length`` successive tokens of one text. The question is which
windows have the same tokens as another one, and no row is made for most of
them. Each window is known by its seed: the piece of ``seed`` tokens in it with
the smallest hash. Equal windows have equal seeds at equal places, and
neighbouring windows mostly share theirs, so they travel as one run.

1. Runs whose seed occurs nowhere else are done: none of their windows repeats.
2. Runs with the same tokens throughout repeat as a whole.
3. Where runs share a seed but differ, at the edges of passages, a window can
   only repeat if the seed goes on alike to the side where most of it lies.
4. The single windows that are left are compared, for one of each distinct run
   or, where only earlier documents count, for all its copies in the first.

Every step counts before it shuffles and joins the counts back, so that a
passage in a third of all documents is never gathered in one place, and no
pairs are formed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.common import stored
from accesslens.llm.words import piece_hashes, prefix_sums, text_chunks

# Tokens handled at once; longer texts are done in overlapping pieces.
BLOCK = 1 << 22
PLACE = np.uint64((1 << 24) - 1)
HALF = np.uint64(32)

# Values and splits (tokens before each text) of a chunk of texts.
Tokenizer = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Windows:
    """Windows of ``length`` tokens, known by seeds of ``seed`` tokens.

    ``side`` tokens, at most half of the others, are compared on either side of
    a seed before single windows are. It pays for windows much longer than
    their seeds; with 0 the step lets everything pass.
    """

    tokens: Tokenizer
    length: int
    seed: int
    side: int = 0


def seed_runs(values: np.ndarray, splits: np.ndarray, kind: Windows) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with a common seed: first window, number of windows,
    place of the seed in the first, seed hash, hash of all tokens from the
    first window to the last, and half-hashes of both sides of the seed."""
    for base in range(0, len(values) - kind.length + 1, BLOCK):
        part = values[base:base + BLOCK + kind.length - 1]
        sums = prefix_sums(part)
        at = np.arange(len(part) - kind.seed + 1)
        seeds = piece_hashes(sums, at, at + kind.seed)
        least, width, span = (seeds & ~PLACE) | at.astype(np.uint64), 1, kind.length - kind.seed + 1
        while width < span:
            step = min(width, span - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        place = (least & PLACE).astype(np.int64)
        windows = np.arange(len(place))
        text = np.searchsorted(splits, windows + base, "right")
        inside = splits[np.minimum(text, len(splits) - 1)] >= windows + base + kind.length
        new = np.ones(len(place), bool)
        new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(place)))
        keep = inside[first]
        first, count = first[keep], count[keep]
        at = place[first]
        right = piece_hashes(sums, at + kind.seed, np.minimum(at + kind.seed + kind.side, len(part)))
        left = piece_hashes(sums, np.maximum(at - kind.side, 0), at)
        yield (first + base, count, at - first, seeds[at],
               piece_hashes(sums, first, first + count + kind.length - 1),
               (right >> HALF << HALF) | (left >> HALF))


def _find_runs(docs: DataFrame, kind: Windows) -> DataFrame:
    """(row, doc, start, n, lead, seed, run, sides) of all runs; ``start`` counts tokens."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids = batch.column(0), batch.column(1)
            for first, data, offsets in text_chunks(batch.column(2)):
                values, splits = kind.tokens(data, offsets)
                for start, n, lead, *hashes in seed_runs(values, splits, kind):
                    text = np.searchsorted(splits, start, "right") - 1
                    which = pa.array(text + first)
                    yield pa.record_batch(
                        [rows.take(which), ids.take(which), pa.array((start - splits[text]).astype(np.int32)),
                         pa.array(n.astype(np.int32)), pa.array(lead.astype(np.int32)),
                         *(pa.array(h.view(np.int64)) for h in hashes)],
                        ["row", "doc", "start", "n", "lead", "seed", "run", "sides"])

    return docs.mapInArrow(find, "row long, doc long, start int, n int, lead int, seed long, run long, sides long")


def _by_row(runs: DataFrame) -> DataFrame:
    """(row, starts, ns): the runs of each row, once even if the row is repeated."""
    return (runs.groupBy("row").agg(F.collect_set(F.struct("start", "n")).alias("runs"))
            .select("row", F.col("runs.start").alias("starts"), F.col("runs.n").alias("ns")))


def _possible_windows(runs: DataFrame, kind: Windows) -> DataFrame:
    """(row, start, n): the windows of distinct runs that may repeat, because
    the side of the seed that they reach far into has an equal elsewhere."""
    to_right = F.greatest(F.lit(0), F.least("n", F.col("lead") - (kind.length - kind.seed - kind.side)))
    side = lambda half, start, n: F.struct(
        F.xxhash64("seed", half).alias("key"), start.alias("start"), n.alias("n"))
    right = side(F.shiftrightunsigned("sides", 32), F.col("start") + to_right, F.col("n") - to_right)
    left = side(-1 - F.col("sides").bitwiseAND(F.lit((1 << 32) - 1)), F.col("start"), to_right)
    sides = stored(runs.select("row", F.inline(F.array(right, left))), "repeat-sides")
    shared = sides.groupBy("key").count().where("count > 1")
    return stored(sides.where("n > 0").join(shared, "key").select("row", "start", "n"), "repeat-possible")


def _single_windows(texts: DataFrame, runs: DataFrame, kind: Windows) -> DataFrame:
    """(row, doc, start, window): the hash of every window of the given runs."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row, doc, text, starts, ns = (batch.column(c)[i:i + 1] for c in range(5))
                (_, data, offsets), = text_chunks(text)
                sums = prefix_sums(kind.tokens(data, offsets)[0])
                starts, ns = (np.asarray(x.flatten(), np.int64) for x in (starts, ns))
                at = np.repeat(starts - np.cumsum(ns) + ns, ns) + np.arange(ns.sum())
                windows = piece_hashes(sums, at, at + kind.length).view(np.int64)
                same = np.zeros(len(at), np.int64)
                yield pa.record_batch([row.take(pa.array(same)), doc.take(pa.array(same)),
                                       pa.array(at.astype(np.int32)), pa.array(windows)],
                                      ["row", "doc", "start", "window"])

    return texts.join(_by_row(runs), "row").select("row", "doc", "text", "starts", "ns").mapInArrow(
        find, "row long, doc long, start int, window long")


def repeated_runs(docs: DataFrame, kind: Windows, earlier: bool) -> DataFrame:
    """(row, start, n): ``n`` successive windows from token ``start`` on that
    all repeat.

    ``docs`` has row, doc and text; only equal rows may share their ``row``.
    With ``earlier`` a window counts if an equal one lies in a text with a
    smaller ``doc``; a null doc is larger than all others. Otherwise any other
    place counts, in the same text too.
    """
    order = F.coalesce("doc", F.lit((1 << 63) - 1)) if earlier else F.col("row")
    repeats = order > F.col("first") if earlier else F.col("count") > 1
    tally = [F.count("*").alias("count")] + [F.min(order).alias("first")] * earlier
    runs = _find_runs(docs, kind)
    seeds = runs.groupBy("seed").agg(*tally, (F.min("run") == F.max("run")).alias("same")).where("count > 1")
    seeds = stored(seeds, "repeat-seeds")  # so that Spark can split a seed that very many texts have
    met = stored(runs.join(seeds, "seed"), "repeat-runs")
    whole = met.where("same").where(repeats).select("row", "start", "n")

    place = F.struct("row", "start")
    differ = met.where("not same").drop("count", "first", "same")
    contents = differ.groupBy("run").agg(*tally, *[F.min(place).alias("place")] * (not earlier))
    differ = stored(differ.join(contents, "run"), "repeat-edges")
    equal = differ.where(repeats).select("row", "start", "n")
    # Copies in the first document don't clear each other, so each needs its windows checked.
    left = differ.where(order == F.col("first") if earlier else place == F.col("place"))

    # Not stored: the texts are shuffled once, for both uses here and the caller's.
    windows = _single_windows(docs, _possible_windows(left, kind), kind)
    known = windows.groupBy("window").agg(*tally).where("count > 1")
    single = windows.join(known, "window").where(repeats).select("row", "start", F.lit(1).alias("n"))
    return whole.unionByName(equal).unionByName(single)


def covered(size: int, starts: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``size`` tokens lie in one of the windows."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + counts - 1 + length, -1)
    return np.cumsum(change)[:size] > 0


def identified(docs: DataFrame) -> DataFrame:
    """(row, doc, text) of a table. ``row`` is a hash of the other two: unlike a
    number it is the same in every scan, however the files are split. Equal
    rows share it, and what is found for one holds for all."""
    return docs.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").alias("doc"), "text")


def edit_texts(texts: DataFrame, runs: DataFrame, edit: Callable[[bytes, np.ndarray, np.ndarray], dict],
               schema: str) -> DataFrame:
    """Apply ``edit`` (text, starts and numbers of repeated windows) to every
    text; its result follows the doc_id."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, starts, ns in zip(batch.column(1).cast(pa.binary()), batch.column(2), batch.column(3)):
                starts, ns = (np.array(x.as_py() or [], np.int64) for x in (starts, ns))
                out.append(edit(text.as_py() or b"", starts, ns))
            columns = [pa.array([o[k] for o in out]) for k in out[0]] if out else []
            if out:
                yield pa.record_batch([batch.column(0), *columns], ["doc_id", *out[0]])

    joined = texts.join(_by_row(runs), "row", "left").select("doc", "text", "starts", "ns")
    return joined.mapInArrow(apply, f"doc_id long, {schema}")
