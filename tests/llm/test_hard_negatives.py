"""Hard negatives against a comparison of all vectors with each other."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from accesslens.llm import hard_negatives
from accesslens.sources.tables import read_table

SCHEMA = "vec_id long, label int, vector array<float>, bucket string, score int"


def expected(rows, every):
    rows = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for n, (anchor, label, vector) in enumerate(rows):
        if anchor % every:
            continue
        scored = sorted((-dot(vector, v), i, other) for m, (i, other, v) in enumerate(rows) if m != n)
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 30 * -minus <= 100 * -s[0] <= 90 * -minus][:10]
            out += [(anchor, positive, k + 1, i, -minus, -s) for k, (s, i, _) in enumerate(near)]
    return sorted(out)


def found(spark, rows, every):
    df = spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, hard_negatives.hard_negatives(df, F.col("vec_id") % every == 0).collect()))


def test_all_kinds_of_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", 40)
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 7)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 8))
    rows = [(i, int(rng.integers(3)), (rng.choice([.2, 1, 3]) * (centres[i % 6] + rng.normal(size=8) / 3)).tolist())
            for i in range(180)]
    rows += [(i + 200, i % 3, rows[i][2]) for i in range(20)] + rows[:5] + [(5, 1, rows[7][2])]
    rows += [(300, None, [1.0]), (305, 1, None), (310, 1, [1.0, None]), (315, 1, [math.nan] * 8),
             (320, 1, [math.inf] * 8), (325, 2, []), (330, 1, [0.0] * 8), (335, 0, [2.0, 1.0]), (340, 9, [1.0] * 8)]
    assert found(spark, rows, 5) == expected(rows, 5)


def test_groups_meet_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", 20)
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 10)
    rng = np.random.default_rng(3)
    rows = [(i, i % 3, rng.normal(size=4).tolist()) for i in range(120)]
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        assert found(spark, rows, 4) == expected(rows, 4)
    finally:
        spark.conf.set(setting, before)


def test_few_rows(spark):
    assert found(spark, [], 1) == []
    assert found(spark, [(1, 1, [1.0])], 1) == []


def test_ranges_lose_nothing_and_leave_out_much():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16)) * 100
    vectors = np.repeat(centres, 100, axis=0) + rng.normal(size=(3000, 16)) * 20
    vectors = np.floor(1000 * vectors / np.linalg.norm(vectors, axis=1)[:, None])
    bucket, scored = hard_negatives.Bucket(vectors), 0
    for anchor in vectors[::50]:
        scores = vectors @ anchor
        least = np.sort(scores)[-20]
        at = bucket.candidates(anchor, least)
        assert set(np.flatnonzero(scores >= least)) <= set(at)
        scored += len(at)
    assert scored < 0.3 * 60 * len(vectors)


def test_given_vectors(spark, sf001):
    rows = [(r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, r.embedding)
            for r in read_table(spark, sf001, "embeddings").collect()]
    assert sorted(map(tuple, hard_negatives.run_hard_negatives(spark, sf001).collect())) == expected(rows, 100)
