"""Whitening and hard negatives against plain versions."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives, vector_search, whitening
from tessera.llm.vector_search import integer_weights

VECTORS = "vec_id long, label int, weights array<double>"


def plain_components(x, k):
    n, s = len(x), x.sum(axis=0)
    centred = x - s / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:k], vectors[:, ::-1][:, :k]
    return centred @ vectors / np.sqrt(values), values / np.trace(centred.T @ centred / n)


def test_components_match_a_full_decomposition(spark):
    rng = np.random.default_rng(4)
    x = np.floor(rng.standard_normal((400, 40)) * np.linspace(30, 300, 40)).astype(int) + 100000
    rows = [(i, row) for i, row in enumerate(x.astype(float).tolist())]
    # Odd rows: no vector, and one too large to sum exactly.
    odd = [(1000, None), (1001, [1e30] * 40)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, weights array<double>").repartition(3)
    got = whitening.whiten(vectors.withColumn("n", F.lit("kept out")), k=3, block_size=9).collect()
    assert len(got) == 400 * 3
    expected, explained = plain_components(x, 3)
    deviations = [sum((400 * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(axis=0))) for row in x]
    for r in got:
        assert r.n == 400 and r.deviation == deviations[r.vec_id]
        assert abs(abs(r.whitened) - abs(expected[r.vec_id, r.component - 1])) < 1e-9
        assert abs(r.explained / explained[r.component - 1] - 1) < 1e-12 and r.identity_error < 1e-9
    signs = {c: {math.copysign(1, r.whitened * expected[r.vec_id, c - 1]) for r in got if r.component == c} for c in (1, 2, 3)}
    assert all(len(s) == 1 for s in signs.values())


def test_components_of_odd_tables(spark):
    def whitened(rows):
        return whitening.whiten(spark.createDataFrame(rows, "vec_id long, weights array<double>")).collect()

    assert whitened([]) == [] and whitened([(1, None)]) == [] and whitened([(1, [])]) == []
    assert whitened([(1, [5.0, 7.0])] * 3) == []
    # A short vector counts as one with zeros; repeated rows and ids count one by one.
    got = whitened([(1, [4.0]), (1, [4.0, 0.0]), (None, [0.0, 0.0])])
    assert [r.component for r in got] == [1, 1, 1] and sorted(r.deviation for r in got) == [16, 16, 64]
    assert sorted(abs(round(r.whitened, 9)) for r in got) == [0.707106781, 0.707106781, 1.414213562]


@pytest.fixture
def many_tasks(spark):
    """Shuffles keep their partitions, as on tables too large to merge them."""
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "23"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("size", [30, 10 ** 8])
def test_nearest_vectors_are_found_over_many_tasks(spark, many_tasks, size):
    rng = random.Random(size)
    rows = {i: [rng.randint(-size, size) for _ in range(5)] for i in range(120)}
    vectors = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows.items()], "vec_id long, weights array<double>")
    expected = set()
    for q in range(0, 120, 20):
        scores = {i: sum(a * b for a, b in zip(rows[q], v)) for i, v in rows.items() if i != q}
        best = sorted(scores, key=lambda i: (-scores[i], i))[:4]
        expected |= {(q, rank, i, scores[i]) for rank, i in enumerate(best, 1)}
    got = vector_search.top_k(vectors, vectors.where("vec_id % 20 = 0"), 4, shard_vectors=50, query_block=3)
    assert {tuple(r) for r in got.collect()} == expected


def plain_negatives(rows, anchors, positives, negatives):
    found = set()
    rows = {i: (label, w) for i, label, w in rows}
    for a in anchors:
        label, w = rows[a]
        scores = {i: int(sum(p * q for p, q in zip(w, v))) for i, (_, v) in rows.items() if i != a}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if rows[i][0] == label][:positives]:
            near = [i for i in order if rows[i][0] != label and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            found |= {(a, p, r + 1, i, scores[p], scores[i]) for r, i in enumerate(near[:negatives])}
    return found


@pytest.mark.parametrize("spread", [2, 400])
def test_hard_negatives_match_a_plain_version(spark, spread):
    rng = random.Random(spread)
    centres = [[rng.randint(-spread, spread) for _ in range(6)] for _ in range(4)]
    rows = [(i, rng.randint(0, 3), [float(c + rng.randint(-spread, spread)) for c in rng.choice(centres)]) for i in range(300)]
    rows += [(300, 1, [0.0] * 6), (301, 1, rows[0][2]), (302, 2, rows[0][2])]
    odd = [(None, 1, [1.0] * 6), (400, None, [1.0] * 6), (500, 1, None), (302, 3, [9.0] * 6)]
    vectors = spark.createDataFrame(rows + odd + rows[:5], VECTORS).withColumn("angles", F.lit("kept out"))
    got = hard_negatives.hard_negatives(vectors, "vec_id % 10 = 0", shard_rows=100, anchor_block=13)
    assert {tuple(r) for r in got.collect()} == plain_negatives(rows, range(0, 301, 10), 5, 3)
    assert hard_negatives.hard_negatives(vectors.limit(0), "vec_id % 10 = 0").collect() == []


def test_hard_negatives_are_found_over_many_tasks(spark, many_tasks):
    rng = random.Random(3)
    rows = [(i, i % 3, [float(rng.randint(0, 30)) for _ in range(4)]) for i in range(90)]
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, VECTORS), "vec_id % 10 = 0", shard_rows=40, anchor_block=4)
    assert {tuple(r) for r in got.collect()} == plain_negatives(rows, range(0, 90, 10), 5, 3)


def test_bounds_hold_every_score():
    rng = np.random.default_rng(1)
    a, b = np.floor(rng.standard_normal((50, 8)) * 40), np.floor(rng.standard_normal((300, 8)) * 40)
    b[0], b[1], b[2] = 0, a[0], -a[0]
    references = hard_negatives.reference_directions(b, 5)
    low, high = hard_negatives.score_bounds(*hard_negatives.angles(a, references), *hard_negatives.angles(b, references))
    scores = a @ b.T
    assert (low <= scores).all() and (scores <= high).all() and (high - low).mean() < 0.9 * 2 * np.abs(scores).max() * 3


def test_embeddings_with_unusable_entries_take_no_part(spark):
    rows = [(1, [0.5, 0.25]), (2, [0.5, None]), (3, [float("nan"), 0.1]), (4, None), (5, [float("inf"), 0.0])]
    got = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select("vec_id", integer_weights("embedding", 1024).alias("w"))
    assert {r.vec_id: r.w for r in got.collect()} == {1: [512.0, 256.0], 2: None, 3: None, 4: None, 5: None}
