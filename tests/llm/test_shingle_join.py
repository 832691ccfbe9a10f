"""The shingle join against a plain comparison of all pairs."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import shingle_join

DOCS = "doc_id long, text string"


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set())


def plain_groups(rows):
    sets = [(i, plain_set(t)) for i, t in rows]
    group = {i: i for i, _ in sets}
    pairs = [(i, j) for i, a in sets for j, b in sets if i < j and a and b and 100 * len(a & b) >= 85 * len(a | b)]
    for _ in sets:
        for i, j in pairs:
            group[i] = group[j] = min(group[i], group[j])
    return {(i, len(s), group[i]) for i, s in sets}


def edited_texts(rng, n):
    """Made-up texts: chains of edits of a few originals that share one passage, and texts of their own."""
    words = [f"w{i}" for i in range(400)]
    passage = rng.choices(words, k=25)
    texts = [rng.choices(words, k=rng.randint(3, 90)) + passage for _ in range(6)]
    while len(texts) < n:
        text = list(rng.choice(texts[-12:]))
        for _ in range(rng.randint(0, 3)):
            text[rng.randrange(len(text))] = rng.choice(words)
        texts.append(text if rng.random() < 0.8 else rng.choices(words, k=rng.randint(1, 12)))
    return [" ".join(t) for t in texts]


@pytest.mark.parametrize("group_texts", [512, 7])
def test_groups_match_a_comparison_of_all_pairs(spark, group_texts):
    rng = random.Random(group_texts)
    texts = edited_texts(rng, 250)
    # Odd rows: no text, no words, few words, equal sets in another order, other white space and case.
    texts += [None, "", " \n\t", "one", "One", "one two three", "a b c d a b c d a", "a b c d a b c d a b", "É x y z", "é x y z",
              "a\x0bb\x0cc  d", "A B C D", "x y z", " ".join(map(str, range(30000)))]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, DOCS).withColumn("node", F.lit("kept out")).repartition(3)
    got = {tuple(r) for r in shingle_join.shingle_groups(docs, group_texts=group_texts).collect()}
    assert got == plain_groups(rows)


def test_groups_of_odd_tables(spark):
    def groups(rows):
        return sorted(map(tuple, shingle_join.shingle_groups(spark.createDataFrame(rows, DOCS)).collect()), key=repr)

    assert groups([]) == []
    assert groups([(3, None), (4, None)]) == [(3, 0, 3), (4, 0, 4)]
    assert groups([(2, "a b c d"), (2, "a b c d"), (1, "A b c d"), (None, "a b c d")]) == [(1, 1, 1), (2, 1, 1), (2, 1, 1), (None, 1, None)]


def test_similar_sets_share_a_prefix_token_under_every_order():
    rng = np.random.default_rng(2)
    common = rng.integers(0, 4, shingle_join.COUNT_CELLS).astype(np.uint8)
    for size in (1, 2, 7, 100):
        for _ in range(50):
            a = np.unique(rng.integers(0, 2 ** 63, size).astype(np.uint64))
            b = rng.permutation(a)[: -(-85 * len(a) // 100)]
            assert all(len(np.intersect1d(*(shingle_join.prefix(s, common, order) for s in (a, b)))) for order in range(5))


def test_only_pairs_that_may_be_linked_are_competitive():
    rng = np.random.default_rng(5)
    common = rng.integers(0, 4, shingle_join.COUNT_CELLS).astype(np.uint8)
    sets = []
    for size in (1, 3, 20, 400):
        passage = rng.integers(0, 2 ** 63, size // 5).astype(np.uint64)
        for _ in range(6):  # a text with the passage, and edits of it around the limit
            own = np.concatenate([passage, rng.integers(0, 2 ** 63, size - len(passage)).astype(np.uint64)])
            sets += [np.unique(np.concatenate([own[n:], rng.integers(0, 2 ** 63, n).astype(np.uint64)]))
                     for n in (0, size // 30, size // 13, size // 12, size // 3)]
    orders = [[shingle_join.prefix_places(s, common, order) for s in sets] for order in (1, 2)]
    passed = shingle_join.competitive(np.array([len(s) for s in sets]), orders)
    linked = shingle_join.linked_sets(sets)
    np.fill_diagonal(linked, False)
    assert linked.any() and passed[linked].all()
    # Long texts that share no more than a passage are told apart.
    long = np.arange(len(sets) - 30, len(sets))
    assert not any(passed[a, b] for a in long for b in long if (a - long[0]) // 5 != (b - long[0]) // 5)


def test_packed_places_are_whole_and_small():
    rng = np.random.default_rng(8)
    common = np.zeros(shingle_join.COUNT_CELLS, np.uint8)
    for size in (1, 30, 3000):
        places = shingle_join.prefix_places(np.unique(rng.integers(0, 2 ** 63, size).astype(np.uint64)), common, 1)
        assert np.array_equal(shingle_join.unpacked(shingle_join.packed(places)), places)
    assert len(shingle_join.packed(places)) < places.nbytes / 2


def test_postings_are_shuffled_once(spark):
    rows = [(1, 100, [5, 6]), (2, 101, [6, 7]), (3, 100, [8]), (4, 900, [5, 6]), (5, 120, [7])]
    groups = shingle_join._groups(spark.createDataFrame(rows, "node long, size long, tokens array<long>"), 85)
    assert {tuple(r) for r in groups.collect()} == {(1, 1), (1, 2), (2, 2), (2, 5)}
    plan = groups._jdf.queryExecution().executedPlan().toString()
    # By token, and once more for the distinct members.
    assert plan.split("Initial Plan")[-1].count("Exchange hashpartitioning") == 2


def test_texts_that_no_join_needs_are_left_out(spark):
    texts = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"))
    ids = texts.where("doc_id % 10 = 3").select("doc_id")
    marked = {r.doc_id for r in shingle_join._marked(texts, ids).where("marked").collect()}
    assert marked >= set(range(3, 20000, 10)) and len(marked) < 2100
    assert {r.doc_id for r in shingle_join._without(texts, ids).collect()} == {i for i in range(20000) if i % 10 != 3}
