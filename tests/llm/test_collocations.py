"""Collocations against plain counting."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from accesslens.llm import collocations
from accesslens.sources.tables import read_table

SCHEMA = "text string, lang string, phrase string, n int"


def expected(rows, least, most):
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = tuple(re.findall("[^ \t]+", piece))
            total[lang] += len(words)
            for size in range(1, 6):
                counts.update((lang, words[i:i + size]) for i in range(len(words) - size + 1))
    chosen = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    inside = {(lang, p[i:j]) for (lang, p), a in chosen.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) and counts[lang, p[i:j]] == a}
    by_lang = defaultdict(list)
    for (lang, p), a in chosen.items():
        if (lang, p) not in inside:
            l_r = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
            score, k = min((1000 * a * total[lang] // (l * r), k) for k, (l, r) in enumerate(l_r))
            by_lang[lang].append((-score, -a, " ".join(p).encode(), *l_r[k], total[lang]))
    return sorted((lang, i + 1, p.decode(), -a, l, r, n, -s) for lang, found in by_lang.items()
                  for i, (s, a, p, l, r, n) in enumerate(sorted(found)[:most]))


@pytest.mark.parametrize("shard", [300, 1 << 24])
def test_counts_over_shards(spark, monkeypatch, shard):
    monkeypatch.setattr(collocations, "SHARD_TEXT", shard)
    rng = random.Random(4)
    words = ["a", "b", "B", "éé", "x-y", "new", "york", "city", "the", " "]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n"])
                     for _ in range(rng.randint(0, 60))), rng.choice(["en", "de", None, "und"])) for _ in range(80)]
    rows += [("New York City hall", "en")] * 9 + [(None, "en"), ("", None), (" .", "fr"), ("the " * 400, "en")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    got = sorted(map(tuple, collocations.collocations(docs, least=5, most=40).collect()))
    assert got == expected(rows, 5, 40) and len(got) > 60


def test_shards_send_pairs_in_a_few_bytes():
    rng = np.random.default_rng(3)
    facts = pa.table({"place": np.arange(1, 2001), "first": np.arange(2000)[::-1]})
    sent, counts = [], Counter()
    for shard in range(3):
        words = np.pad(rng.zipf(1.3, 50_000) % 2000 + 1, 1).astype(np.int32)  # 0 stands at both ends
        counts.update(zip((2000 - words[1:-2]).tolist(), (2000 - words[2:-1]).tolist()))
        index = pa.table({"shard": [shard], "sequence": [collocations._packed(words)]})
        sent.append(collocations.count_pairs(index, facts, 4))
    sent = pa.concat_tables(sent)
    assert sent.num_rows == 12
    found = {}
    for part in range(4):
        *_, last = collocations.add_pairs(sent.filter(pc.equal(sent["part"], part)), 5).to_pylist()
        found |= {divmod(pair, 1 << 32): n for pair, n in zip(last["found"], last["n"])}
    assert found == {pair: n for pair, n in counts.items() if n >= 5} and len(found) > 1000


def test_shards_send_words_in_a_few_rows():
    rng = random.Random(5)
    shards, counts = [], Counter()
    for shard in range(6):
        lang, words = rng.choice(["de", "en"]), rng.sample([f"é{i}" for i in range(3000)], 2000)
        n = [rng.randint(1, 4) for _ in words]
        counts.update({(lang, word): k for word, k in zip(words, n)})
        shards.append({"shard": shard, "lang": lang, "words": words, "counts": collocations._packed(np.array(n, np.int32))})
    sent = pa.Table.from_batches(collocations.deal_words(iter(pa.Table.from_pylist(shards).to_batches()), 4))
    assert sent.num_rows == 24
    found, places = {}, {shard["shard"]: {} for shard in shards}
    for part in range(4):
        *known, last = collocations.add_words(sent.filter(pc.equal(sent["part"], part)), 9, 4).to_pylist()
        found |= {number: (*key, n) for *key, number, n in zip(*(last[x] for x in ("lang", "word", "number", "n")))}
        for row in known:
            places[row["shard"]] |= zip(collocations._unpacked_sorted(row["places"]), collocations._unpacked(row["numbers"]))
    assert sorted(found.values()) == sorted((*key, n) for key, n in counts.items() if n >= 9) and len(found) > 500
    for shard in shards:
        here = {at: (shard["lang"], word) for at, word in enumerate(shard["words"], 1) if counts[shard["lang"], word] >= 9}
        assert {at: found[number][:2] for at, number in places[shard["shard"]].items()} == here


def test_shards_send_longer_phrases_in_a_few_rows():
    rng = np.random.default_rng(6)
    facts = pa.table({"place": np.arange(1, 11), "first": np.arange(10)})
    pairs = np.array([a << 32 | b for a in range(10) for b in range(10)])
    sent, counts = [], Counter()
    for shard in range(3):
        words = np.pad(rng.integers(1, 11, 5000), 1).astype(np.int32)  # 0 stands at both ends
        plain = (words[1:-1] - 1).tolist()
        counts.update(tuple(plain[i:i + size]) for size in (3, 4, 5) for i in range(len(plain) - size + 1))
        index = pa.table({"shard": [shard], "sequence": [collocations._packed(words)]})
        sent.append(collocations.count_phrases(index, facts, pairs, 5, 4))
    sent = pa.concat_tables(sent)
    assert sent.num_rows == 12
    found = [row for part in range(4)
             for row in collocations.add_phrases(sent.filter(pc.equal(sent["part"], part)), 4, 5).to_pylist()]
    assert sorted((tuple(r["phrase"]), r["n"]) for r in found) == sorted((p, n) for p, n in counts.items() if n >= 4)
    assert {len(r["phrase"]) for r in found} >= {3, 4}


def test_nothing_frequent(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert collocations.collocations(spark.createDataFrame([("a b", "en", "", 0)], SCHEMA)).collect() == []


def test_given_documents(spark, odd):
    rows = [(r.text, r.lang) for r in read_table(spark, odd, "documents").collect()]
    assert sorted(map(tuple, collocations.run_collocations(spark, odd).collect())) == expected(rows, 100, 2000)
