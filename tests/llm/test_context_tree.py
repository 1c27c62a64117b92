"""Context-tree scores on small made-up texts, against the recursive definition."""

import math
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from accesslens.llm import context_tree
from accesslens.sources.tables import read_table
from tests.conftest import data_root

# Invented texts, with nulls, empty and repeated ones, other scripts and white space only.
TEXTS = ["the cat sat on the mat. ", "the cat sat", "The dog\tsat", None, "", " \n", "éß 本 the", "a" * 50, "the cat sat"]
SCHEMA = "doc_id long, text string, chunk string, word int"


def held_out(i):
    return zlib.crc32(str(i).encode()) % 7 == 2


def lower(text):
    return bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode())


def tree_scores(rows, depth):
    """By text, its natural log-probability: every context of every length
    weighs its own estimate against the product of the longer ones."""
    counts, longer = defaultdict(lambda: [0, 0]), defaultdict(set)

    def decisions(text):
        line = b"\xff" * depth + lower(text) + b"\xff"
        for i in range(depth, len(line)):
            for step in range(8):
                yield line[i - depth:i], (1 << step) | (line[i] >> (8 - step)), (line[i] >> (7 - step)) & 1

    for i, text in rows:
        for context, node, bit in decisions(text) if not held_out(i) else ():
            for n in range(depth + 1):
                counts[context[depth - n:], node][bit] += 1
                if n:
                    longer[context[depth - n + 1:], node].add(context[depth - n:])

    def own(key):
        zeros, ones = counts[key]
        return (math.lgamma(zeros + .5) + math.lgamma(ones + .5) - math.lgamma(zeros + ones + 1) - math.log(math.pi))

    def weighted(context, node):
        if len(context) == depth:
            return own((context, node))
        below = sum(weighted(c, node) for c in longer[context, node])
        return math.log((math.exp(own((context, node))) + math.exp(below)) / 2)

    def chance(context, node, bit, n=0):
        key = context[depth - n:], node
        mine = (counts[key][bit] + .5) / (sum(counts[key]) + 1)
        if n == depth or not sum(counts[context[depth - n - 1:], node]):
            return mine
        below = sum(weighted(c, node) for c in longer[key])
        share = math.exp(own(key)) / (math.exp(own(key)) + math.exp(below))
        return share * mine + (1 - share) * chance(context, node, bit, n + 1)

    return [sum(math.log(chance(*d)) for d in decisions(text)) for _, text in rows]


def word_scores(rows):
    tokens = [lower(t).split() + [None] for _, t in rows]
    seen = Counter(w for (i, _), ts in zip(rows, tokens) if not held_out(i) for w in ts)
    total, different = sum(seen.values()), len(seen)
    return [(len(ts), sum(seen[w] > 0 for w in ts), total,
             sum(math.log10((seen[w] + 1) / (total + different + 1)) for w in ts)) for ts in tokens]


@pytest.mark.parametrize("depth", [2, 4])
def test_scores(spark, monkeypatch, depth):
    monkeypatch.setattr(context_tree, "CHUNK_TEXT", 60)
    rows = [(i, t) for i, t in enumerate(TEXTS * 2)] + [(3, "the"), (3, "the")]
    docs = spark.createDataFrame([(*r, "c", 1) for r in rows], SCHEMA)
    got = context_tree.text_scores(docs, context_tree.seventh_held_out(), depth).collect()
    want = [(i, held_out(i), *w, t / math.log(10))
            for (i, _), w, t in zip(rows, word_scores(rows), tree_scores(rows, depth))]
    order = lambda r: (r[0], r[6])
    assert any(r[1] for r in want) and len(got) == len(want)
    for g, w in zip(sorted(map(tuple, got), key=order), sorted(want, key=order)):
        assert g[:5] == w[:5] and g[5:7] == pytest.approx(w[5:7], rel=1e-9)


def test_counting_takes_little_memory():
    rng = np.random.default_rng(2)
    texts = ["".join(map(chr, rng.integers(97, 101, 4000))) for _ in range(1000)]
    columns = [pa.array([0] * len(texts), pa.int32()), pa.array([False] * len(texts)), pa.array(texts)]
    batch = pa.record_batch(columns, ["chunk", "held_out", "text"])
    tracemalloc.start()
    rows = [np.asarray(x.column("n")).sum() for x in context_tree.count_chunk(iter([batch]), 5)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(rows) == 4_001_000 + 2000 and peak < 40e6


def test_no_texts_or_none_to_learn_from(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert context_tree.text_scores(empty, context_tree.seventh_held_out()).collect() == []
    docs = spark.createDataFrame([(1, "ab", "", 0)], SCHEMA)
    row, = context_tree.text_scores(docs, F.lit(True)).collect()
    assert row.n_known == 0 and row.bits_per_byte == pytest.approx(8)


def test_better_than_single_words_on_held_out_texts(spark):
    docs = read_table(spark, f"{data_root()}/sf0.1", "documents")
    scores = context_tree.text_scores(docs, context_tree.seventh_held_out())
    base, tree, bits = scores.where("held_out").agg(F.sum("base_score"), F.sum("score"), F.avg("bits_per_byte")).first()
    assert tree > base and bits < 4
