"""How probable a text is, by context-tree weighting over bytes.

The model predicts a text byte by byte, each byte as eight yes-or-no
decisions, from up to ``depth`` bytes before it. Every context of every length
keeps Krichevsky-Trofimov estimates of its decisions, and the estimates of all
lengths are mixed: a context's own estimate counts for as much as it coded the
training texts better than the longer contexts below it did.

Texts are dealt into chunks. A chunk sends each different run of bytes that it
holds once, with its count in training texts; runs that end in the same two
bytes of context meet in one task, at most 256**(depth - 1) of them, and get
their probability there. The chunk gets back what its own runs need. Only the
sums for contexts of no or one byte, at most 65,280, pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.common import stored, utf8_size
from accesslens.llm.words import BYTE_VALUE, find_words, piece_hashes, prefix_sums, text_chunks
from accesslens.session import setting, ship_package
from accesslens.sources.tables import read_table

DEPTH = 5
CHUNK_TEXT = 32 << 20
BLOCK_TEXT = 1 << 18  # a block takes about a hundred times its size while it is handled
# Executors send a chunk to Python in parts of this size; each lies outside the heap while it is sent.
BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = str(2 << 20)
GROUPS = 1024  # of two-byte contexts; each group's runs are handled at once
END = 0xFF  # no byte of UTF-8; stands before a text and after it
END_WORD = np.uint64(END)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function for positive numbers (Stirling's series)."""
    shift = np.ones_like(x)
    for i in range(8):
        shift *= np.minimum(x, 1e9) + i
    y = np.where(x < 1e9, x + 8, x)
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - 1 / (1680 * y**7)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series - np.where(x < 1e9, np.log(shift), 0)


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability that the Krichevsky-Trofimov estimator gives to a
    sequence of so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def own_weight(own: np.ndarray, below: np.ndarray) -> np.ndarray:
    """The share of a context's own estimate against the longer contexts'."""
    return 1 / (1 + np.exp(np.clip(below - own, -700, 700)))


class Decisions:
    """All contexts of one length at one of the eight decisions of a byte."""

    def __init__(self, runs: np.ndarray, counts: np.ndarray, step: int):
        node = runs >> np.uint64(8 - step)
        new = np.ones(len(runs), bool)
        new[1:] = node[1:] != node[:-1]
        self.first = np.flatnonzero(new)
        self.of_run = np.cumsum(new) - 1
        self.bit = ((runs >> np.uint64(7 - step)) & np.uint64(1)).astype(np.int64)
        self.ones = np.add.reduceat(counts * self.bit, self.first)
        self.total = np.add.reduceat(counts, self.first)
        self.own = log_estimate(self.total - self.ones, self.ones)

    def chance(self) -> np.ndarray:
        """By run, the estimated probability of the decision that it takes."""
        ones, total = self.ones[self.of_run], self.total[self.of_run]
        return (np.where(self.bit == 1, ones, total - ones) + 0.5) / (total + 1)


def _lengths(runs: np.ndarray, counts: np.ndarray, depth: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs with contexts of ``depth`` down to two bytes: the sorted runs, their
    counts, and for each run of the length before its place here."""
    out = [(runs, counts, np.arange(len(runs)))]
    for length in range(depth - 1, 1, -1):
        short, at = np.unique(out[-1][0] & np.uint64((1 << 8 * (length + 1)) - 1), return_inverse=True)
        out.append((short, np.bincount(at, out[-1][1], len(short)).astype(np.int64), at))
    return out


def weigh(runs: np.ndarray, counts: np.ndarray, depth: int
          ) -> Iterator[tuple[np.ndarray, Decisions, np.ndarray, np.ndarray]]:
    """For each decision, from the longest contexts up to those of two bytes: a
    run of each two-byte context, the contexts' estimates, the log-probability
    mixed from these and all below, and by given run the mixed probability of
    the way it takes, -1 where training has met none of its contexts."""
    lengths = _lengths(runs, counts, depth)
    for step in range(8):
        longer, known, mixed, weighted, to = None, None, None, None, np.arange(len(runs))
        for short, n, at in lengths:
            here, to = Decisions(short, n, step), at[to]
            chance = here.chance()[to]
            if longer is None:
                weighted, mixed = here.own, chance
            else:
                below = np.bincount(here.of_run[at[longer.first]], weighted, len(here.first))
                share = own_weight(here.own, below)[here.of_run[to]]
                # A longer context that training never met has nothing to say.
                mixed = np.where(known, share * chance + (1 - share) * mixed, chance)
                weighted = np.logaddexp(here.own, below) - np.log(2)
            longer, known = here, here.total[here.of_run[to]] > 0
        yield short[here.first], here, weighted, np.where(known, mixed, -1)


def _by_last_byte(runs: np.ndarray, step: int) -> np.ndarray:
    """The place of a run in a table by last context byte and decision."""
    decision = (np.uint64(1 << step) | ((runs & np.uint64(255)) >> np.uint64(8 - step)))
    return ((((runs >> np.uint64(8)) & np.uint64(255)) << np.uint64(8)) | decision).astype(np.int64)


class ShortContexts:
    """Estimates for contexts of one byte and of none, from sums over all longer ones."""

    def __init__(self, rows: list):
        zeros, ones, below = np.zeros((3, 256, 256))
        for r in rows:
            at = divmod(r["place"], 256)
            zeros[at], ones[at], below[at] = r["zeros"], r["ones"], r["below"]
        own = log_estimate(zeros, ones)
        weighted = np.logaddexp(own, below) - np.log(2)
        self.share = own_weight(own, below)
        self.zeros, self.ones = zeros, ones
        self.no_zeros, self.no_ones = zeros.sum(axis=0), ones.sum(axis=0)
        self.no_share = own_weight(log_estimate(self.no_zeros, self.no_ones), weighted.sum(axis=0))

    def mix(self, runs: np.ndarray, step: int, chance: np.ndarray) -> np.ndarray:
        """Mix these estimates into ``chance``, which is -1 where longer contexts are unknown."""
        last, decision = np.divmod(_by_last_byte(runs, step), 256)
        one = ((runs >> np.uint64(7 - step)) & np.uint64(1)) == 1

        def estimate(zeros, ones):
            return (np.where(one, ones, zeros) + 0.5) / (zeros + ones + 1)

        zeros, ones = self.zeros[last, decision], self.ones[last, decision]
        share = np.where(chance < 0, 1, self.share[last, decision])
        chance = share * estimate(zeros, ones) + (1 - share) * chance
        share = np.where(zeros + ones == 0, 1, self.no_share[decision])
        return share * estimate(self.no_zeros[decision], self.no_ones[decision]) + (1 - share) * chance


def byte_runs(data: np.ndarray, splits: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte and each text's end with the ``depth`` bytes before it, as one
    number, and the text that it belongs to."""
    sizes = np.diff(splits)
    text = np.repeat(np.arange(len(sizes)), sizes + 1)
    at = np.arange(len(text)) + (text + 1) * depth
    line = np.full(len(text) + len(sizes) * depth, END, np.uint8)
    ends = np.cumsum(sizes + 1) - 1
    inside = np.ones(len(text), bool)
    inside[ends] = False
    line[at[inside]] = data
    runs = np.zeros(len(line), np.uint64)
    for back in range(depth + 1):
        runs[back:] |= line[:len(line) - back].astype(np.uint64) << np.uint64(8 * back)
    return runs[at], text


def token_hashes(data: np.ndarray, splits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, and the text of each."""
    starts, ends, before = find_words(data, splits)
    words = piece_hashes(prefix_sums(BYTE_VALUE[data]), starts, ends)
    n = len(splits) - 1
    return (np.append(words, np.full(n, END_WORD)),
            np.append(np.repeat(np.arange(n), np.diff(before)), np.arange(n)))


def _blocks(table: pa.Table | pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Lower-case texts of ``BLOCK_TEXT`` bytes (a longer text comes alone) and at most 65,536 at once."""
    texts = table.column("text")
    for part in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        for start in range(0, len(part), 1 << 16):
            for first, data, splits in text_chunks(part.slice(start, 1 << 16), BLOCK_TEXT):
                yield start + first, LOWER[data], splits


def _tally(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different keys and the sums of their weights."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(weights[order], first) if len(keys) else weights


def _add(parts: list, keys: np.ndarray, weights: np.ndarray) -> None:
    """Collect sums by key; new parts are merged into the first when they outgrow it, to save memory."""
    parts.append((keys, weights))
    if sum(len(k) for k, _ in parts[1:]) > len(parts[0][0]):
        parts[:] = [_tally(*map(np.concatenate, zip(*parts)))]


def count_chunk(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    """(chunk, word, key, n) for a chunk of texts: how often training texts have
    each word and byte run; n is 0 for those that only other texts have."""
    found = {False: [], True: []}
    chunk = None
    for batch in batches:
        chunk = batch.column("chunk")[0]
        for first, data, splits in _blocks(batch):
            learn = ~np.asarray(batch.column("held_out").slice(first, len(splits) - 1))
            runs, text = byte_runs(data, splits, depth)
            runs = np.sort((runs << np.uint64(1)) | learn[text].astype(np.uint64))
            keys, used = runs >> np.uint64(1), (runs & np.uint64(1)).astype(np.int64)
            new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            _add(found[False], keys[new], np.add.reduceat(used, new))
            words, text = token_hashes(data, splits)
            _add(found[True], *_tally(words, learn[text].astype(np.int64)))
    for word, parts in found.items():
        keys, n = _tally(*map(np.concatenate, zip(*parts)))
        for at in range(0, len(keys), 100_000):
            k = keys[at:at + 100_000]
            yield pa.record_batch([pa.array([chunk.as_py()] * len(k), pa.int32()), pa.array(np.full(len(k), word)),
                                   pa.array(k.view(np.int64)), pa.array(n[at:at + 100_000])],
                                  ["chunk", "word", "key", "n"])


def score_chunk(texts: pa.Table, facts: pa.Table, depth: int, tokens: int, different: int) -> pa.Table:
    """Score the texts of a chunk with what the corpus knows of its runs and words."""
    word = np.asarray(facts.column("word"))
    keys, values = np.asarray(facts.column("key")).view(np.uint64), np.asarray(facts.column("value"))
    known = {}
    for kind in (False, True):
        k, v = keys[word == kind], values[word == kind]
        order = np.argsort(k)
        known[kind] = k[order], v[order]
    out = {"n_tokens": [], "n_known": [], "base_score": [], "score": [], "n_symbols": []}
    for _, data, splits in _blocks(texts):
        n = len(splits) - 1
        runs, text = byte_runs(data, splits, depth)
        packed = np.sort((runs << np.uint64(16)) | text.astype(np.uint64))
        runs = packed >> np.uint64(16)
        new = np.flatnonzero(np.append(True, runs[1:] != runs[:-1]))
        value = known[False][1][np.searchsorted(known[False][0], runs[new])]
        value = np.repeat(value, np.diff(np.append(new, len(runs))))
        out["score"].append(np.bincount((packed & np.uint64(0xFFFF)).astype(np.int64), value, n) / np.log(10))
        out["n_symbols"].append(np.diff(splits) + 1)
        words, text = token_hashes(data, splits)
        count = known[True][1][np.searchsorted(known[True][0], words)]
        out["n_tokens"].append(np.bincount(text, minlength=n))
        out["n_known"].append(np.bincount(text, count > 0, n).astype(np.int64))
        out["base_score"].append(np.bincount(text, np.log10((count + 1) / (tokens + different + 1)), n))
    return pa.table({"doc_id": texts.column("doc_id"), "held_out": texts.column("held_out"),
                     **{k: np.concatenate(v) for k, v in out.items()}})


def text_scores(docs: DataFrame, held_out: Column, depth: int = DEPTH) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens (words and the text's
    end), n_known (those that training texts have), train_tokens, base_score
    (log10-probability by single words, with one added to each count), score
    (by the context tree) and bits_per_byte, the code length that it gives.

    The model learns from the documents that ``held_out`` is not true for, and
    scores all. Letters A to Z count as lower case. A null text is empty: its
    end is all there is to predict. Rows that repeat count each time, and
    without training texts every byte is as likely as any other. Other columns
    of ``docs`` have no influence.
    """
    if not 2 <= depth <= 5:
        raise ValueError("depth must be 2 to 5")
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(utf8_size(F.col("text")))).first()[0] or 0
    chunk = F.pmod(F.xxhash64("doc_id"), F.lit(size // CHUNK_TEXT + 1)).cast("int")
    texts = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text", chunk.alias("chunk"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count_chunk(batches, depth)

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, counts = _sorted_runs(batches)
        for step, (first, top, weighted, _) in enumerate(weigh(runs, counts, depth)):
            place, at = np.unique(_by_last_byte(first, step), return_inverse=True)
            sums = [np.bincount(at, x, len(place)) for x in (top.total - top.ones, top.ones, weighted)]
            yield pa.record_batch([pa.array(place), *map(pa.array, sums)], ["place", "zeros", "ones", "below"])

    with setting(docs.sparkSession, BATCH_SIZE, BATCH_BYTES):
        counts = stored(texts.groupBy("chunk").applyInArrow(count, "chunk int, word boolean, key long, n long"),
                        "context-counts")
    totals = stored(counts.groupBy("word", "key").agg(F.sum("n").alias("n")), "context-totals")
    tokens, different = totals.where("word").agg(F.sum("n"), F.count_if(F.col("n") > 0)).first()
    context = F.shiftrightunsigned("key", 8).bitwiseAND(F.lit(0xFFFF))
    runs = totals.where("not word").groupBy(F.pmod(F.xxhash64(context), F.lit(GROUPS)).alias("group"))
    sums = (runs.applyInArrow(summary, "place long, zeros double, ones double, below double")
            .groupBy("place").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "below"))))
    short = docs.sparkSession.sparkContext.broadcast(ShortContexts(sums.collect()))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, counts = _sorted_runs(batches)
        value = np.zeros(len(runs))
        for step, (*_, chance) in enumerate(weigh(runs, counts, depth)):
            value += np.log(short.value.mix(runs, step, chance))
        yield pa.record_batch([pa.array(np.zeros(len(runs), bool)), pa.array(runs.view(np.int64)), pa.array(value)],
                              ["word", "key", "value"])

    facts = runs.applyInArrow(predict, "word boolean, key long, value double").unionByName(
        totals.where("word").select("word", "key", F.col("n").cast("double").alias("value")))
    needed = counts.select("chunk", "word", "key").join(facts, ["word", "key"]).select("chunk", "word", "key", "value")

    def score(texts: pa.Table, facts: pa.Table) -> pa.Table:
        return score_chunk(texts, facts, depth, tokens or 0, different or 0)

    scored = texts.groupBy("chunk").cogroup(needed.groupBy("chunk")).applyInArrow(
        score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, "
               "n_known long, base_score double, score double, n_symbols long")
    with setting(docs.sparkSession, BATCH_SIZE, BATCH_BYTES):
        scored = stored(scored, "text-scores")
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens or 0).cast("long").alias("train_tokens"),
        "base_score", "score", (-F.col("score") / F.log10(F.lit(2.0)) / F.col("n_symbols")).alias("bits_per_byte"))


def _sorted_runs(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    table = pa.Table.from_batches(list(batches))
    runs = np.asarray(table.column("key")).view(np.uint64)
    order = np.argsort(runs)
    return runs[order], np.asarray(table.column("n"))[order]


def seventh_held_out() -> Column:
    """True for about one in seven documents, by a checksum of the doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2


def run_text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model learned from six sevenths of them."""
    return text_scores(read_table(spark, folder, "documents"), seventh_held_out())
