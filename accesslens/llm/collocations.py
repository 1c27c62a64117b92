"""Phrases whose words come together more often than chance has it.

The words of each shard of the corpus become numbers and get an FM-index: its
entries are ordered by the words that follow, so that all places of a phrase
are one interval, and the column of preceding words (the Burrows-Wheeler
transform) splits an interval into those of all phrases one word longer. An
interval of m + 1 words knows both phrases of m words that it extends, one to
the left and one to the right.

A phrase can't be more frequent than its parts. So shards first count words,
then pairs of frequent words, then the phrases all of whose pairs are frequent,
and Spark adds up each count over the shards before the next step. A shard
gets back only the frequent words and pairs that it has. Counts travel packed:
a shard deals what it has into parts by hash and sends each part one row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.llm.common import stored
from accesslens.llm.words import BYTE_VALUE, find_words, mixed, piece_hashes, prefix_sums, text_chunks
from accesslens.session import ship_package
from accesslens.sources.tables import read_table

SHARD_TEXT = 4 << 20
HASHED_WORDS = 1 << 17
PART_PAIRS = 1 << 21  # pairs are added up in parts of so many at most, on average
PART_WORDS = 32 << 20  # and words in parts of so many bytes
WORD_COST = 8  # bytes a word takes besides its letters
NO_LANGUAGE = "und"
LONGEST = 5
LEAST = 100
MOST = 2000

ENDS_PIECE = np.zeros(256, bool)
ENDS_PIECE[list(b".,;:!?\n\v\f\r")] = True
PLAIN = np.arange(256, dtype=np.uint8)  # lower case, and a space for what ends a piece
PLAIN[65:91] += 32
PLAIN[ENDS_PIECE] = 32


class WordIndex:
    """The places of all phrases of one length in a sequence of numbered words,
    in which 0 separates pieces. ``at`` has the places, ordered by phrase, and
    ``first`` where each phrase's interval begins."""

    def __init__(self, words: np.ndarray, frequent: np.ndarray):
        self.words, self.length = words, 0
        self.at, self.first = np.arange(1, len(words)), np.zeros(1, np.int64)
        self.known = np.ones(len(words), bool)
        self.extend()
        self.keep(frequent[words[self.at[self.first]]])

    def extend(self) -> None:
        """Go on to phrases one word longer, by the word before each place.
        Only phrases both of whose shorter parts were kept are followed."""
        interval = np.zeros(len(self.at), np.int64)
        interval[self.first[1:]] = 1
        interval = np.cumsum(interval)
        left = self.at - 1
        follow = self.known[left] & (self.words[left] > 0)
        left, interval = left[follow], interval[follow]
        before = self.words[left].astype(np.uint64)
        order = np.sort((before << np.uint64(32)) | np.arange(len(left), dtype=np.uint64))
        order = (order & np.uint64(0xFFFFFFFF)).astype(np.int64)
        self.at, before, interval = left[order], before[order], interval[order]
        new = np.ones(len(order), bool)
        new[1:] = (before[1:] != before[:-1]) | (interval[1:] != interval[:-1])
        self.first = np.flatnonzero(new)
        self.length += 1

    def counts(self) -> np.ndarray:
        return np.diff(np.append(self.first, len(self.at)))

    def phrases(self) -> np.ndarray:
        """The words of each phrase, a row each."""
        return self.words[self.at[self.first][:, None] + np.arange(self.length)]

    def keep(self, which: np.ndarray) -> None:
        """Forget all other phrases."""
        counts = self.counts()
        self.at = self.at[np.repeat(which, counts)]
        self.first = (np.cumsum(counts * which) - counts)[which]
        self.known = np.zeros(len(self.words), bool)
        self.known[self.at] = True


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words, some at a time to save memory."""
    out = np.empty(len(starts), np.uint64)
    for i in range(0, len(starts), HASHED_WORDS):
        first, last = starts[i:i + HASHED_WORDS], ends[i:i + HASHED_WORDS]
        sums = prefix_sums(BYTE_VALUE[data[first[0]:last[-1]]])
        out[i:i + HASHED_WORDS] = piece_hashes(sums, first - first[0], last - first[0])
    return out


def _taken(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given pieces of UTF-8 text as an Arrow array."""
    sizes = ends - starts
    offsets = np.append(0, np.cumsum(sizes))
    at = np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data[at].tobytes()))


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers with all their first bytes first: zeros then lie together and compress."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type = np.int32) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _packed_sorted(numbers: np.ndarray) -> bytes:
    """Sorted numbers, by their distances."""
    return _packed(np.diff(numbers, prepend=0))


def _unpacked_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.int64))


def _joined(packed: pa.ChunkedArray, unpack: Callable[[bytes], np.ndarray] = _unpacked) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int32), *(unpack(x.as_py()) for x in packed)])


def _dealt(hashes: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """The number of each part and, in order, the places of the hashes that fall to it."""
    part = (hashes % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    found, first = np.unique(part[order], return_index=True)
    return zip(found.tolist(), np.split(order, first[1:]))


def index_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(shard, lang, size, cost, words, counts, sequence) for each language in a
    few megabytes of texts, with ``size`` words, whose distinct ``words`` take
    ``cost`` bytes; a word's number is its place in ``words``, from 1."""
    shard = TaskContext.get().partitionId() << 32
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        lang_of = np.asarray(langs.indices)
        for first, raw, splits in text_chunks(batch.column("text"), SHARD_TEXT):
            data = PLAIN[raw]
            starts, ends, before = find_words(data, splits)
            text = np.repeat(np.arange(len(splits) - 1), np.diff(before))
            piece = np.searchsorted(np.flatnonzero(ENDS_PIECE[raw]), starts) + text
            hashes = _hashes(data, starts, ends)
            lang = lang_of[first + text]
            for code in np.unique(lang):
                at = np.flatnonzero(lang == code)
                _, example, number, counts = np.unique(hashes[at], return_index=True, return_inverse=True,
                                                       return_counts=True)
                gaps = np.cumsum(np.append(1, np.diff(piece[at]) != 0))
                sequence = np.zeros(len(at) + gaps[-1] + 1, np.int32)
                sequence[np.arange(len(at)) + gaps] = number + 1
                words = _taken(data, starts[at[example]], ends[at[example]])
                shard += 1
                yield pa.record_batch([
                    pa.array([shard]), pa.array([langs.dictionary[int(code)].as_py()]), pa.array([len(at)]),
                    pa.array([int((ends - starts)[at[example]].sum()) + WORD_COST * len(words)]),
                    pa.LargeListArray.from_arrays([0, len(words)], words).cast(pa.list_(pa.string())),
                    pa.array([_packed(counts.astype(np.int32))]), pa.array([_packed(sequence)])],
                    ["shard", "lang", "size", "cost", "words", "counts", "sequence"])


def deal_words(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """(shard, lang, part, places, words, n) for the words of each shard, a row for each part of them."""
    for batch in batches:
        for shard, lang, words, counts in zip(*(batch.column(x) for x in ("shard", "lang", "words", "counts"))):
            texts, counts = words.values.cast(pa.large_binary()), _unpacked(counts.as_py())
            _, offsets, data = texts.buffers()
            edges = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
            hashes = _hashes(np.frombuffer(data, np.uint8), edges[:-1], edges[1:])
            dealt = list(_dealt(hashes, parts))
            yield pa.record_batch([
                pa.array([shard.as_py()] * len(dealt)), pa.array([lang.as_py()] * len(dealt)),
                pa.array([part for part, _ in dealt]), pa.array([_packed_sorted(at + 1) for _, at in dealt]),
                pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *(len(at) for _, at in dealt)]), pa.int32()),
                    words.values.take(pa.array(np.concatenate([at for _, at in dealt])))),
                pa.array([_packed(counts[at]) for _, at in dealt])],
                ["shard", "lang", "part", "places", "words", "n"])


def add_words(part: pa.Table, least: int, parts: int) -> pa.Table:
    """The frequent words of a part and their numbers: for each shard those that
    it has (shard, places, numbers), and in a row without a shard all of them
    (lang, word, number, n)."""
    langs = part.column("lang").combine_chunks().dictionary_encode()
    words = pc.list_flatten(part.column("words")).cast(pa.large_string()).combine_chunks().dictionary_encode()
    of_shard = [_unpacked_sorted(x.as_py()) for x in part.column("places")]
    sizes = [len(x) for x in of_shard]
    keys = np.asarray(words.indices).astype(np.int64) * len(langs.dictionary)
    keys += np.repeat(np.asarray(langs.indices), sizes)
    keys, at = np.unique(keys, return_inverse=True)
    totals = np.bincount(at, _joined(part.column("n")), len(keys)).astype(np.int64)
    frequent = totals >= least
    # Parts take turns, so that numbers have few gaps and 32 bits are enough.
    numbers = np.where(frequent, (np.cumsum(frequent) - 1) * parts + part.column("part")[0].as_py(), -1)
    here = np.split(numbers[at], np.cumsum(sizes)[:-1])
    known = [(shard, _packed_sorted(places[found >= 0]), _packed(found[found >= 0].astype(np.int32)))
             for shard, places, found in zip(part.column("shard").to_pylist(), of_shard, here) if (found >= 0).any()]
    word, lang = np.divmod(keys[frequent], len(langs.dictionary))
    row = lambda last, kind: pa.array([*(None for _ in known), last], pa.list_(kind))
    return pa.table({
        "shard": pa.array([*(shard for shard, _, _ in known), None], pa.int64()),
        "places": pa.array([*(x for _, x, _ in known), None], pa.binary()),
        "numbers": pa.array([*(x for _, _, x in known), None], pa.binary()),
        "lang": row(langs.dictionary.take(pa.array(lang)).to_pylist(), pa.string()),
        "word": row(words.dictionary.take(pa.array(word)).to_pylist(), pa.string()),
        "number": row(numbers[frequent], pa.int64()),
        "n": row(totals[frequent], pa.int64())})


def _frequent_words(facts: pa.Table) -> pa.Table:
    """(place, first) for each frequent word of a shard: its place there and its number."""
    known = facts.filter(facts.column("places").is_valid())
    return pa.table({"place": _joined(known.column("places"), _unpacked_sorted),
                     "first": _joined(known.column("numbers"))})


def _open(index: pa.Table, facts: pa.Table) -> tuple[WordIndex, np.ndarray]:
    """A shard's index of frequent words, and what number the corpus gives each."""
    words = _unpacked(index.column("sequence")[0].as_py())
    numbers = np.full(words.max(initial=0) + 1, -1, np.int64)
    numbers[np.asarray(facts.column("place"))] = np.asarray(facts.column("first"))
    return WordIndex(words, numbers >= 0), numbers


def count_pairs(index: pa.Table, facts: pa.Table, parts: int) -> pa.Table:
    """(shard, part, pairs, n) for a shard's pairs of frequent words, a row for each part of them."""
    rows = {"shard": [], "part": [], "pairs": [], "n": []}
    if index.num_rows and facts.num_rows:
        places, numbers = _open(index, facts)
        places.extend()
        pairs = numbers[places.phrases()]
        pairs, counts = (pairs[:, 0] << 32) | pairs[:, 1], places.counts().astype(np.int32)
        order = np.argsort(pairs)
        pairs, counts = pairs[order], counts[order]
        for number, at in _dealt(mixed(pairs.view(np.uint64)), parts):
            rows["shard"].append(index.column("shard")[0].as_py())
            rows["part"].append(number)
            rows["pairs"].append(_packed_sorted(pairs[at]))
            rows["n"].append(_packed(counts[at]))
    return pa.table(rows, pa.schema([("shard", pa.int64()), ("part", pa.int64()), ("pairs", pa.binary()),
                                     ("n", pa.binary())]))


def add_pairs(part: pa.Table, least: int) -> pa.Table:
    """The frequent pairs of a part: for each shard those that it has (shard,
    pairs), and in a row without a shard all of them with their counts (found, n)."""
    of_shard = [_unpacked_sorted(x.as_py()) for x in part.column("pairs")]
    counts = _joined(part.column("n"))
    pairs, at = np.unique(np.concatenate(of_shard), return_inverse=True)
    totals = np.bincount(at, counts, len(pairs)).astype(np.int64)
    frequent = totals >= least
    here = np.split(frequent[at], np.cumsum([len(x) for x in of_shard])[:-1])
    known = [(shard, _packed_sorted(x[which])) for shard, x, which in
             zip(part.column("shard").to_pylist(), of_shard, here) if which.any()]
    return pa.table({
        "shard": pa.array([*(shard for shard, _ in known), None], pa.int64()),
        "pairs": pa.array([*(x for _, x in known), None], pa.binary()),
        "found": pa.array([*(None for _ in known), pairs[frequent]], pa.list_(pa.int64())),
        "n": pa.array([*(None for _ in known), totals[frequent]], pa.list_(pa.int64()))})


def count_phrases(index: pa.Table, facts: pa.Table, pairs: np.ndarray, longest: int, parts: int) -> pa.Table:
    """(part, phrases, n) for a shard's phrases of three and more words whose
    pairs are all frequent, a row for each part of them. Shorter phrases are
    filled up with -1."""
    rows = {"part": [], "phrases": [], "n": []}
    if index.num_rows and len(pairs):
        places, numbers = _open(index, facts)
        places.extend()
        here = numbers[places.phrases()]
        places.keep(np.isin((here[:, 0] << 32) | here[:, 1], pairs))
        phrases, counts = [np.zeros((0, longest), np.int32)], [np.zeros(0, np.int32)]
        for length in range(3, longest + 1):
            places.extend()
            phrases.append(np.full((len(places.first), longest), -1, np.int32))
            phrases[-1][:, :length] = numbers[places.phrases()]
            counts.append(places.counts().astype(np.int32))
            places.keep(np.ones(len(places.first), bool))
        phrases, counts = np.concatenate(phrases), np.concatenate(counts)
        hashes = np.zeros(len(phrases), np.uint64)
        for words in phrases.T:
            hashes = mixed(hashes + words.astype(np.uint64))
        for number, at in _dealt(hashes, parts):
            rows["part"].append(number)
            rows["phrases"].append(_packed(phrases[at].T.ravel()))
            rows["n"].append(_packed(counts[at]))
    return pa.table(rows, pa.schema([("part", pa.int64()), ("phrases", pa.binary()), ("n", pa.binary())]))


def add_phrases(part: pa.Table, least: int, longest: int) -> pa.Table:
    """(phrase, n) for the frequent phrases of a part."""
    words = np.concatenate([_unpacked(x.as_py()).reshape(longest, -1) for x in part.column("phrases")], axis=1)
    order = np.lexsort(words)
    words, new = words[:, order], np.ones(len(order), bool)
    new[1:] = (words[:, 1:] != words[:, :-1]).any(axis=0)
    totals = np.add.reduceat(_joined(part.column("n"))[order], np.flatnonzero(new), dtype=np.int64)
    phrases = words[:, new][:, totals >= least].T
    edges = np.cumsum(np.append(0, (phrases >= 0).sum(axis=1)))
    return pa.table({"phrase": pa.ListArray.from_arrays(pa.array(edges, pa.int32()),
                                                        pa.array(phrases[phrases >= 0], pa.int64())),
                     "n": totals[totals >= least]})


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """The words that a language has ``least`` times or more (lang, word, number,
    n, total: all words of the language), and the phrases (phrase: the numbers
    of its words; n) of up to ``longest`` words that are as frequent."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    index = stored(texts.mapInArrow(
        index_words, "shard long, lang string, size long, cost long, words array<string>, counts binary, "
                     "sequence binary"), "word-index")
    size, cost = index.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum("cost"), F.lit(0))).first()
    parts, word_parts = size // PART_PAIRS + 1, cost // PART_WORDS + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return deal_words(batches, word_parts)

    def add_up_words(part: pa.Table) -> pa.Table:
        return add_words(part, least, word_parts)

    found = stored(index.select("shard", "lang", "words", "counts")
                   .mapInArrow(deal, "shard long, lang string, part long, places binary, words array<string>, n binary")
                   .groupBy("part").applyInArrow(
                       add_up_words, "shard long, places binary, numbers binary, lang array<string>, "
                                     "word array<string>, number array<long>, n array<long>"), "frequent-words")
    totals = index.groupBy("lang").agg(F.sum("size").alias("total"))
    words = (found.where("shard is null").select(F.inline(F.arrays_zip("lang", "word", "number", "n")))
             .join(totals, "lang"))
    facts = found.where("shard is not null").select("shard", "places", "numbers")
    index = index.select("shard", "sequence")

    def count(index: pa.Table, facts: pa.Table) -> pa.Table:
        return count_pairs(index, _frequent_words(facts), parts)

    def add(part: pa.Table) -> pa.Table:
        return add_pairs(part, least)

    pairs = stored(index.groupBy("shard").cogroup(facts.groupBy("shard"))
                   .applyInArrow(count, "shard long, part long, pairs binary, n binary")
                   .groupBy("part").applyInArrow(add, "shard long, pairs binary, found array<long>, n array<long>"),
                   "frequent-pairs")
    known = pairs.where("shard is not null").select("shard", "pairs")

    def count_longer(index: pa.Table, facts: pa.Table) -> pa.Table:
        frequent = _joined(facts.column("pairs").drop_null(), _unpacked_sorted)
        return count_phrases(index, _frequent_words(facts), frequent, longest, parts)

    def add_longer(part: pa.Table) -> pa.Table:
        return add_phrases(part, least, longest)

    longer = (index.groupBy("shard").cogroup(facts.unionByName(known, allowMissingColumns=True).groupBy("shard"))
              .applyInArrow(count_longer, "part long, phrases binary, n binary")
              .groupBy("part").applyInArrow(add_longer, "phrase array<long>, n long"))
    single = words.select(F.array("number").alias("phrase"), "n")
    double = pairs.where("shard is null").select(F.explode(F.arrays_zip("found", "n")).alias("pair")).select(
        F.array(F.shiftright("pair.found", 32), F.col("pair.found").bitwiseAND((1 << 32) - 1)).alias("phrase"), "pair.n")
    return words, stored(single.unionByName(double).unionByName(longer), "frequent-phrases")


def _exact(x: Column) -> Column:
    return x.cast("decimal(14,0)")


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, most: int = MOST) -> DataFrame:
    """The ``most`` best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Letters A to Z count as lower case. Texts are cut into pieces at
    ``. , ; : ! ?`` and line ends, and no phrase runs from one piece into the
    next. A phrase of two to ``longest`` words that occurs ``a`` times, ``least``
    or more, is cut in two parts that occur ``l`` and ``r`` times; its score is
    1000 a n / (l r), rounded down, with n words in the language, at the cut
    where it is lowest. A phrase that is always part of the same longer one is
    left out. Ties go to the more frequent phrase, then to the first by bytes.

    Texts without a language count as ``und``. Null and empty texts have no
    phrases, repeated rows count each time, and other columns are ignored.
    """
    words, phrases = frequent_phrases(docs, least, longest)
    size = F.size("phrase")
    part = lambda name, count: phrases.select(F.col("phrase").alias(name), F.col("n").alias(count))
    places = F.explode(F.sequence(F.lit(1), size - 1))
    cuts = (phrases.where(size > 1).select("phrase", F.col("n").alias("a"), places.alias("k"))
            .withColumn("left", F.slice("phrase", F.lit(1), F.col("k")))
            .withColumn("right", F.slice("phrase", F.col("k") + 1, size - F.col("k")))
            .join(part("left", "l"), "left").join(part("right", "r"), "right")
            .join(words.select(F.col("number").alias("head"), "lang", F.col("total").alias("all")),
                  F.col("head") == F.col("phrase")[0]))
    cuts = cuts.select("phrase", "lang", "a", "k", "l", "r", F.col("all").alias("n"), (
        F.lit(1000).cast("decimal(4,0)") * _exact(F.col("a")) * _exact(F.col("all"))).alias("over"), (
        _exact(F.col("l")) * _exact(F.col("r"))).alias("under"))
    lowest = (cuts.withColumn("score", F.expr("over div under")).groupBy("phrase", "lang", "a", "n")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    longer = phrases.where(size > 2).select("n", F.explode(F.array(
        F.slice("phrase", F.lit(1), size - 1), F.slice("phrase", F.lit(2), size - 1))).alias("phrase"))
    swallowed = longer.groupBy("phrase").agg(F.max("n").alias("a"))
    kept = lowest.join(swallowed, ["phrase", "a"], "left_anti")
    named = (kept.select("phrase", "lang", "a", "n", "cut", F.posexplode("phrase").alias("place", "number"))
             .join(words.select("number", "word"), "number").groupBy("phrase", "lang", "a", "n", "cut")
             .agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words")))
    text = F.array_join(F.col("words.word"), " ")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (named.select("lang", text.alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= most)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def run_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of all documents, by language."""
    return collocations(read_table(spark, folder, "documents"))
