"""The corpus operators on small made-up rows, odd ones among them, compared
with plain Python."""

import hashlib
import itertools
import random
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from accesslens.llm import (common, decontamination, mixing, quality_rules, sharding, simhash,
                            site_quality, substring_dedup, suffix_dedup, warc)
from accesslens.session import scratch_dir

SCHEMA = "doc_id long, text string, lang string, source string, row string, size long"


def make_rows():
    """Invented texts with shared passages, copies, ties, nulls and a long one."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 6)))
    passage = " ".join(word() for _ in range(60))
    texts = [" ".join(word() for _ in range(rng.randint(20, 90))) for _ in range(25)]
    texts += [t + "\n" + passage for t in texts[:6]] + [passage + "\t" + passage]
    texts += [texts[0], texts[0], texts[1] + " more", None, None, "", " \n ", "one", "a b", "x " * 300]
    texts.append(" ".join(word() for _ in range(30_000)))
    rows = [(i, t, "en", ["s1", "s2", "s3", None][i % 4], "r", 7) for i, t in enumerate(texts)]
    return rows + [rows[0], (None, texts[2], None, None, None, None), (5, texts[9], "en", "s1", "r", 7)]


@pytest.fixture(scope="module")
def rows():
    return make_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    path = scratch_dir(spark, "test-docs")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def collected(df):
    return Counter(map(tuple, df.collect()))


def without_earlier_passages(rows):
    order = lambda i: float("inf") if i is None else i
    first = {}
    for i, text, *_ in sorted(rows, key=lambda r: order(r[0])):
        words = (text or "").encode().split()
        for j in range(len(words) - 12):
            first.setdefault(tuple(words[j:j + 13]), order(i))
    expected = Counter()
    for i, text, *_ in rows:
        words = (text or "").encode().split()
        gone = {k for j in range(len(words) - 12) if first[tuple(words[j:j + 13])] < order(i) for k in range(j, j + 13)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        expected[(i, len(words), len(gone), hashlib.sha256(kept).hexdigest())] += 1
    return expected


def test_repeated_passages(docs, rows):
    assert collected(substring_dedup.remove_repeated_passages(docs)) == without_earlier_passages(rows)


def test_passage_repeated_within_the_later_document(spark):
    rng = random.Random(6)
    text = lambda n: " ".join("".join(rng.choice("abcdefg") for _ in range(5)) for _ in range(n))
    rows = []
    for i in range(0, 40, 2):
        passage, around = text(13 + i), (text(20), text(20))
        again = f"{around[0]} {passage} {around[1]}"
        rows += [(i, f"{text(20)} {passage} {text(20)}"), (i + 1, f"{again} {text(9)} {again}"), (i + 1, again)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert collected(substring_dedup.remove_repeated_passages(frame)) == without_earlier_passages(rows)


def test_repeated_bytes(docs, rows):
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    count = Counter(t[j:j + 200] for _, t in texts for j in range(len(t) - 199))
    expected = Counter()
    for i, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for j in range(len(t) - 199):
            if count[t[j:j + 200]] > 1:
                gone[j:j + 200] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected[(i, len(t), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())] += 1
    assert collected(suffix_dedup.remove_repeated_bytes(docs)) == expected


def test_near_duplicates(docs, rows):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [(i, fingerprint(t)) for i, t, *_ in rows]
    group = {p: p for _, p in prints}
    for _ in group:
        for a in group:
            group[a] = min(group[b] for b in group if (a ^ b).bit_count() <= 2)
    least = {}
    for i, p in prints:
        least[group[p]] = min(x for x in (i, least.get(group[p])) if x is not None)
    expected = Counter((i, f"{p:016x}", least[group[p]]) for i, p in prints)
    assert collected(simhash.near_duplicates(docs)) == expected
    kept = simhash.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(least.values())


def test_links_through_crowded_anchors(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LARGEST_GROUP", 2)
    rng = np.random.default_rng(1)
    near = [int(1 << a | 1 << b) for a, b in rng.integers(0, 62, (60, 2))]
    far = rng.integers(0, 1 << 62, 40).tolist()
    df = spark.createDataFrame([(x,) for x in near + far], "fingerprint long")
    links = simhash.near_groups(df).collect()
    group = dict(map(tuple, links))
    for a in near + far:
        for b in near + far:
            if (a ^ b).bit_count() <= 2 and a != b:
                assert group[a] == group[b]


def test_shards_only_grow(docs, rows):
    found = sharding.shard_manifest(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.grown_shard in (r.shard, 8)
    for shard in range(8):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_many_shards(spark):
    keys = spark.range(3000)
    moved = keys.select(sharding.jump_shard(F.col("id"), 200).alias("a"), sharding.jump_shard(F.col("id"), 201).alias("b"))
    assert moved.where("a != b and b != 200").count() == 0
    assert 0 < moved.where("a != b").count() < 60
    assert moved.agg(F.min("a"), F.max("a")).first() == (0, 199)


def test_rule_measures(docs, rows):
    expected = Counter()
    for i, text, *_ in rows:
        words = (text or "").encode().split()
        runs = Counter(tuple(words[j:j + 3]) for j in range(len(words) - 2))
        again = {k for j in range(len(words) - 2) if runs[tuple(words[j:j + 3])] > 1 for k in range(j, j + 3)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\r\v\f")]
        chars = sum(len(w.decode()) for w in words)
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        expected[(i, len(words), chars, 0, len(lines) - len(set(lines)), len(again), failed)] += 1
    found = quality_rules.apply_rules(docs)
    assert collected(found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                  "base_failed")) == expected
    assert found.where("base_failed and kept").count() == 0


def test_leaks(spark):
    rng = random.Random(5)
    text = lambda n: " ".join("".join(rng.choice("abcdefg") for _ in range(4)) for _ in range(n))
    items = [text(n) for n in (5, 12, 30, 59, 200)] + [None, "too short"]
    docs = [text(20_000), *(f"{text(300)} {item.upper()}, {text(7000)}" for item in items[:5]), None, "", items[3][:60]]
    found = decontamination.find_leaks(
        spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i + 1, i) for i in range(5)]


def words_of(text):
    return "".join(c if c.isalnum() or ord(c) > 127 else " " for c in (text or "").lower()).split()


def test_leaks_against_every_pair(spark):
    """Made-up items, mostly very short, whole or with words changed."""
    rng = random.Random(6)
    text = lambda n: " ".join("".join(rng.choice("abcdefg") for _ in range(4)) for _ in range(n))
    items = [text(n) for n in [5] * 60 + [6] * 30 + [7, 8, 9, 10, 11, 12, 13, 14, 20] * 5] + ["", None, "a b c d"]
    items.append(items[0])
    docs = []
    for item in items[:-4]:
        changed = item.split()
        changed[-1] = "changed"
        docs += [f"{text(rng.randint(0, 200))} {one} {text(rng.randint(0, 200))}" for one in (item, " ".join(changed))]
    docs += [None, "", items[3], docs[0]]
    shingles = lambda x: {tuple(w[i:i + 5]) for w in [words_of(x)] for i in range(len(w) - 4)}
    own = [shingles(x) for x in items]
    wanted = {(d, i) for d, x in enumerate(docs) for has in [shingles(x)] for i, s in enumerate(own)
              if s and len(s & has) >= 0.8 * len(s)}
    frame = spark.createDataFrame([(i, x, "more") for i, x in enumerate(docs)], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = [(r.doc_id, r.item_id) for r in decontamination.find_leaks(frame, benchmark).collect()]
    assert len(found) == len(set(found)) and set(found) == wanted
    clean = decontamination.without_leaks(frame, benchmark)
    assert clean.columns == frame.columns
    assert {r.doc_id for r in clean.collect()} == set(range(len(docs))) - {d for d, _ in wanted}


def test_mixture(docs, rows):
    found = mixing.mixture_digest(docs).collect()
    assert len(found) == len(rows)
    assert collected(mixing.mixture_digest(docs)) == Counter(map(tuple, found))
    assert all(r.taken <= 2 * r["size"] for r in found)
    assert sum({r.target for r in found}) == pytest.approx(1.5 * sum(r["size"] for r in found))
    assert mixing.mix(docs).columns == docs.columns


def test_targets_stop_and_share_the_rest():
    targets = mixing.fair_targets(np.array([10, 100, 100]), np.array([5.0, 2.0, 1.0]), 210, 2)
    assert targets.tolist() == pytest.approx([20, 190 * 2 / 3, 190 / 3])


def test_archives(spark):
    page = "<p>" + "é" * 600
    pages = [(1, "http://example.org/a b", page), (7, "u", page), (3, None, page), (4, "u", "short"), (5, "u", "short"),
             (6, "u", None), (None, "u", "no id"), (8, "http://example.org/" + "a" * 2_300_000, "long url")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: tuple(r)[1:] for r in warc.archive_round_trip(frame, scratch_dir(spark, "test-warc")).collect()}
    for i, _, html in pages:
        data = (html or "").encode()
        to = 7 if i in (1, 3) else None
        assert found[i] == (len(data), hashlib.sha1(data).hexdigest(), "revisit" if to else "response", to)


def test_an_archive_with_missing_records_fails(spark):
    folder = scratch_dir(spark, "test-warc")
    archives = warc.write_archives(spark.createDataFrame([(1, "u", "a")], "page_id long, url string, html string"), folder)
    assert warc.read_archives(archives, whole=True).count() == 1
    with pytest.raises(Exception, match="1 records instead of 2"):
        warc.read_archives(archives.withColumn("records", F.col("records") + 1), whole=True).collect()


@pytest.mark.parametrize("packed", [True, False])
def test_damaged_archive(packed):
    """Records deliberately corrupted for the test are skipped and reported."""
    import io
    parts = [warc.format_record(f"id{i}", "u", bytes([65 + i]) * 3000) for i in range(5)]
    parts = [warc.pack(p) if packed else p for p in parts]
    parts[1] = parts[1][:len(parts[1]) // 2]
    parts[3] = parts[3][:-30] + b"?" * 10 + parts[3][-20:]
    found = list(warc.read_records(io.BytesIO(b"".join(parts))))
    assert [r["record_id"] for r in found if "problem" not in r] == ["id0", "id2", "id4"]
    ends = np.cumsum([0, *map(len, parts)])
    assert [(r["start"], r["end"]) for r in found if "problem" in r] == [(ends[1], ends[2]), (ends[3], ends[4])]


def test_site_quality(spark):
    rng = random.Random(4)
    good = lambda: " ".join(rng.choice(["river", "stone", "garden", "letter", "window"]) + str(rng.randint(0, 99)) for _ in range(60))
    text = lambda bad: good() + " spamword" * 3 if bad else good()
    docs = [(i, text(i % 3 == 0), "en", f"s{i % 5}") for i in range(400)] + [(900, None, None, None)]
    labels = [(i, int(i % 3 != 0), 0) for i in range(0, 200)] + [(None, 1, 0), (3, None, 1)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")
    labelled = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = {r.doc_id: r.kept for r in site_quality.rate_documents(frame, labelled).collect()}
    held_out = range(200, 400)
    assert sum(found[i] == (i % 3 != 0) for i in held_out) >= 195
    assert site_quality.keep_good(frame, labelled.limit(0)).count() == len(docs)


def test_quality_reads_whole_words(spark):
    """Made-up texts whose bad words differ from good ones only after the first
    letters, stand behind a quote, or have no spaces around them."""
    rng = random.Random(5)
    plain = lambda: " ".join(rng.choice(["river", "stone", "garden", "letter", "window"]) for _ in range(40))
    kinds = [("interesting", "interfering"), ("say 'good'", "say 'vile'"), ("\u6cb3\u77f3\u5712\u4fe1\u7a93", "\u6cb3\u77f3\u60aa\u8a9e\u7a93")]
    docs = [(i, f"{plain()} {kinds[i % 3][i // 3 % 2]} {plain()}", "en", "s") for i in range(600)]
    labels = [(i, 1, i // 3 % 2) for i in range(300)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")
    found = site_quality.rate_documents(frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert all(r.kept == (r.doc_id // 3 % 2 == 0) for r in found.collect())


def test_stored_tables_leave_no_shuffle_files(spark):
    files = lambda: [f.getName() for f in spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles())
        if f.getName().startswith("shuffle_")]
    before = set(files())
    numbers = common.stored(spark.range(1000).repartition(7, "id"), "numbers")
    for _ in range(50):
        if not set(files()) - before:
            break
        time.sleep(0.1)
    assert not set(files()) - before
    assert numbers.count() == 1000
