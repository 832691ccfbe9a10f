import random
from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.operators import corpus as co
from tessera.operators import postings as po
from tessera.operators import similarity as si
from tessera.operators import tokens as tk

CORPUS = {
    "a.txt": "The cat and the dog.\nCat-nap 42",
    "b.txt": "dog dog bird\nthe bird",
    "c.txt": "Don't -- cat|bird café",
    "d.txt": "",
    "e.txt": "fish fish fish",
}
STOP = ["the", "and"]
VOCAB = ["cat", "dog", "bird", "fish"]


@pytest.fixture(scope="module")
def fixture_postings(spark):
    docs = spark.createDataFrame([(f"c/{k}", k, v) for k, v in CORPUS.items()],
                                 "path string, doc_id string, content string")
    counts = tk.split_term_counts(co.corpus_lines(docs), STOP)
    vocab = spark.createDataFrame([(w,) for w in VOCAB], "term string")
    return po.tf_postings(counts, vocab)


def test_fixture_weights_and_scores(fixture_postings):
    w = {(r.term, r.doc_id): Fraction(r.n, r.doc_len) for r in fixture_postings.collect()}
    assert w == {("cat", "a.txt"): Fraction(2, 6), ("cat", "c.txt"): Fraction(1, 5),
                 ("dog", "a.txt"): Fraction(1, 6), ("dog", "b.txt"): Fraction(2, 4),
                 ("bird", "b.txt"): Fraction(2, 4), ("bird", "c.txt"): Fraction(1, 5),
                 ("fish", "e.txt"): Fraction(3, 3)}
    got = {(r.doc_a, r.doc_b): r.similarity for r in si.pair_similarity(fixture_postings, 2).collect()}
    assert got == {("a.txt", "b.txt"): 2 / 24, ("a.txt", "c.txt"): 2 / 30, ("b.txt", "c.txt"): 2 / 20}
    top = [(r.rank, r.doc_a, r.doc_b) for r in si.top_pairs(fixture_postings, 2, 2).collect()]
    assert top == [(1, "b.txt", "c.txt"), (2, "a.txt", "b.txt")]


def _random_postings(rng, n_docs, n_terms, ids):
    rows = []
    for d in range(n_docs):
        terms = rng.sample(range(n_terms), rng.randint(0, min(6, n_terms)))
        length = rng.randint(1, 40)
        for t in terms:
            rows.append((f"t{t}", ids[d], rng.randint(1, 9), length + 10))
    return rows


def _brute(rows):
    by_doc = {}
    lens = {}
    for term, doc, n, ln in rows:
        by_doc.setdefault(doc, {})[term] = n
        lens[doc] = ln
    out = {}
    docs = sorted(by_doc)
    for i, a in enumerate(docs):
        for b in docs[i + 1:]:
            shared = set(by_doc[a]) & set(by_doc[b])
            if shared:
                dot = sum(by_doc[a][t] * by_doc[b][t] for t in shared)
                out[(a, b)] = (len(shared), dot / (lens[a] * lens[b]))
    return out


@pytest.mark.parametrize("per_block", [1, 3, 1000])
def test_blocked_product_matches_brute_force(spark, per_block):
    rng = random.Random(per_block)
    # Made-up ids with ':' , quotes, spaces and non-ASCII letters; code-point order decides.
    ids = [f"d{i}" for i in range(25)] + ["a:b", "o'k", "é", "Z z", "z"]
    rows = _random_postings(rng, len(ids), 12, ids)
    df = spark.createDataFrame(rows, "term string, doc_id string, n long, doc_len long")
    got = {(r.doc_a, r.doc_b): (r.n_shared, r.similarity) for r in si.pair_similarity(df, per_block).collect()}
    assert got == _brute(rows)
    best = {r.doc_id: (r.match_id, r.similarity) for r in si.best_matches(df, per_block).collect()}
    want = {}
    for (a, b), (_, s) in _brute(rows).items():
        for x, y in ((a, b), (b, a)):
            if x not in want or (-s, y) < (-want[x][1], want[x][0]):
                want[x] = (y, s)
    assert best == want
    top = [(r.doc_a, r.doc_b, r.similarity) for r in si.top_pairs(df, 7, per_block).collect()]
    ranked = sorted(((a, b, s) for (a, b), (_, s) in _brute(rows).items()), key=lambda x: (-x[2], x[0], x[1]))
    assert top == ranked[:7]


def test_numeric_ids_order_as_numbers(spark):
    rows = [("x", 9, 1, 2), ("x", 10, 1, 2), ("y", 10, 1, 2), ("y", 100, 1, 2)]
    df = spark.createDataFrame(rows, "term string, doc_id long, n long, doc_len long")
    got = sorted((r.doc_a, r.doc_b) for r in si.pair_similarity(df, 1).collect())
    assert got == [(9, 10), (10, 100)]


def test_dense_matrix_properties(spark):
    rng = random.Random(3)
    ids = [f"d{i}" for i in range(9)]
    rows = _random_postings(rng, 9, 5, ids)
    post = spark.createDataFrame(rows, "term string, doc_id string, n long, doc_len long")
    lengths = spark.createDataFrame([(d, 10 + i) for i, d in enumerate(ids)] + [("empty", 0)],
                                    "doc_id string, len_squash long")
    post = post.drop("doc_len").join(lengths.withColumnRenamed("len_squash", "doc_len"), "doc_id")
    dense = si.dense_similarity(lengths, post, docs_per_block=2).collect()
    n = 10
    assert len(dense) == n * (n - 1)
    m = {(r.doc_a, r.doc_b): r.similarity for r in dense}
    assert all(m[(a, b)] == m[(b, a)] for a, b in m)
    sparse = {(r.doc_a, r.doc_b): r.similarity for r in si.pair_similarity(post, 2).collect()}
    nonzero = {(a, b): s for (a, b), s in m.items() if s != 0 and a < b}
    assert nonzero == sparse
    rows_ = {r.doc_id: r.scores for r in si.similarity_rows(
        si.dense_similarity(lengths, post, docs_per_block=3), lengths).collect()}
    assert len(rows_) == n and all(len(v) == n - 1 for v in rows_.values())


@pytest.mark.parametrize("per_block", [1, 4, 100])
def test_score_rows_are_gathered_from_lists(spark, per_block):
    rng = random.Random(per_block)
    ids = ["b", "a:b", "é", "Z z", "z", "", "o'k", "d10", "d9"]
    rows = _random_postings(rng, len(ids), 5, ids)
    post = spark.createDataFrame(rows, "term string, doc_id string, n long, doc_len long")
    lengths = spark.createDataFrame([(d, max([n for _, e, _, n in rows if e == d], default=0)) for d in ids],
                                    "doc_id string, len_squash long")
    lists = si.dense_similarity(lengths, post, docs_per_block=per_block, as_lists=True)
    assert lists.count() == len(ids) * -(-len(ids) // per_block)
    scores = {pair: s for pair, (_, s) in _brute(rows).items()}
    want = {d: [scores.get((min(d, e), max(d, e)), 0.0) for e in sorted(ids) if e != d] for d in ids}
    assert {r.doc_id: r.scores for r in si.similarity_rows(lists, lengths).collect()} == want


def test_dense_index_counts_cells(spark):
    lengths = spark.createDataFrame([("a", 4), ("b", 0)], "doc_id string, len_squash long")
    counts = spark.createDataFrame([("a", "x", 2), ("a", "q", 2)], "doc_id string, term string, n long")
    vocab = spark.createDataFrame([("x", 5, 1), ("y", 1, 2)], "term string, score long, rank int")
    got = {(r.doc_id, r.term): (r.rank, r.weight) for r in po.dense_index(lengths, counts, vocab).collect()}
    assert got == {("a", "x"): (1, 0.5), ("a", "y"): (2, 0.0), ("b", "x"): (1, 0.0), ("b", "y"): (2, 0.0)}


def test_weighted_similarity_sums_repeats_and_ignores_nulls(spark):
    rows = [("t", "a", 0.5), ("t", "a", 0.25), ("t", "b", 2.0), ("u", "a", None), ("u", "c", 1.0)]
    df = spark.createDataFrame(rows, "term string, doc_id string, weight double")
    got = {(r.doc_a, r.doc_b): r.similarity for r in si.weighted_pair_similarity(df, 1).collect()}
    assert got == {("a", "b"): 1.5, ("a", "c"): 0.0}


def test_posting_list_lengths_sum_to_shared_terms(fixture_postings):
    pl = po.posting_list_lengths(fixture_postings)
    total_pairs = pl.agg(F.sum("n_pairs")).first()[0]
    shared = si.pair_similarity(fixture_postings, 2).agg(F.sum("n_shared")).first()[0]
    assert total_pairs == shared == 3


def test_inverted_index_has_one_row_per_term(spark):
    df = spark.range(60_000).selectExpr("'t' AS term", "concat('d', id) AS doc_id", "0.1D AS weight")
    assert [(r.term, r.n) for r in po.inverted_index(df).selectExpr("term", "size(postings) AS n").collect()] == [("t", 60_000)]


def test_similarity_rows_of_a_single_document(spark):
    docs = spark.createDataFrame([("a", 3)], "doc_id string, len_squash long")
    post = spark.createDataFrame([("t", "a", 3, 3)], "term string, doc_id string, n long, doc_len long")
    assert [tuple(r) for r in si.similarity_rows(si.dense_similarity(docs, post), docs).collect()] == [("a", [])]


def test_pruned_top_pairs_equal_unpruned(spark):
    rng = random.Random(21)
    rows = []
    for d in range(300):
        length = rng.choice([5, 20, 200])
        for t in rng.sample(range(40), rng.randint(1, 5)):
            rows.append((f"t{t}", d, rng.randint(1, 4), length))
    df = spark.createDataFrame(rows, "term string, doc_id long, n long, doc_len long")
    for k in (1, 10, 50):
        a = [tuple(r) for r in si.top_pairs(df, k, docs_per_block=40).collect()]
        b = [tuple(r) for r in si.rank_top(si.pair_similarity(df), k).collect()]
        assert a == b and len(a) == k


def test_large_counts_use_exact_integer_products(spark):
    # Counts large enough that float64 sums of products could lose integers (bound above 2**53).
    rng = random.Random(5)
    rows = []
    for d in range(6):
        for t in range(60):
            rows.append((f"t{t}", f"d{d}", rng.randint(10**6, 2 * 10**7), 10**9 + d))
    df = spark.createDataFrame(rows, "term string, doc_id string, n long, doc_len long")
    got = {(r.doc_a, r.doc_b): r.similarity for r in si.pair_similarity(df, 2).collect()}
    by = {}
    for t, d, n, ln in rows:
        by.setdefault(d, {})[t] = (n, ln)
    for (a, b), s in got.items():
        dot = sum(by[a][t][0] * by[b][t][0] for t in by[a])
        assert s == float(dot) / float(by[a]["t0"][1] * by[b]["t0"][1])
    assert len(got) == 15


@pytest.mark.parametrize("per_block", [2, 5, 1000])
def test_best_earlier_matches_against_brute_force(spark, per_block):
    rng = random.Random(per_block + 3)
    ids = [f"d{i:02d}" for i in range(20)]
    arrived = {d: rng.randint(0, 8) for d in ids}
    rows = _random_postings(rng, len(ids), 8, ids)
    cand = spark.createDataFrame([(t, d, n, ln, arrived[d]) for t, d, n, ln in rows],
                                 "term string, doc_id string, n long, doc_len long, arrived long")
    new_ids = ids[::3]
    queries = cand.where(F.col("doc_id").isin(new_ids))
    got = {(r.doc_id, r.rank): (r.match_id, r.similarity)
           for r in si.best_earlier_matches(queries, cand, 3, per_block).collect()}
    by, lens = {}, {}
    for t, d, n, ln in rows:
        by.setdefault(d, {})[t] = n
        lens[d] = ln
    want = {}
    for a in new_ids:
        if a not in by:
            continue
        c = []
        for b in by:
            if b != a and arrived[b] < arrived[a]:
                dot = sum(by[a][t] * by[b].get(t, 0) for t in by[a])
                if set(by[a]) & set(by[b]):
                    c.append((-(dot / (lens[a] * lens[b])), b))
        for r, (s, b) in enumerate(sorted(c)[:3]):
            want[(a, r + 1)] = (b, -s)
    assert got == want


@pytest.mark.parametrize("threshold", [0.0001, 0.01, 0.05])
def test_pairs_at_least_equal_filtered_pairs(spark, threshold):
    rng = random.Random(8)
    ids = [f"d{i}" for i in range(40)]
    rows = _random_postings(rng, len(ids), 10, ids)
    df = spark.createDataFrame(rows, "term string, doc_id string, n long, doc_len long")
    got = {(r.doc_a, r.doc_b): r.similarity for r in si.pairs_at_least(df, threshold, 7).collect()}
    want = {k: s for k, (_, s) in _brute(rows).items() if s >= threshold}
    assert got == want


def test_top_partners_against_brute_force(spark):
    rng = random.Random(13)
    ids = [f"d{i:02d}" for i in range(25)]
    rows = _random_postings(rng, len(ids), 9, ids)
    df = spark.createDataFrame(rows, "term string, doc_id string, n long, doc_len long")
    got = {(r.doc_id, r.rank): (r.match_id, r.similarity) for r in si.top_partners(df, 2, 6).collect()}
    want = {}
    for a in {d for _, d, _, _ in rows}:
        cands = sorted((-s, b if a == x else x) for (x, b), (_, s) in _brute(rows).items() if a in (x, b))
        for r, (s, b) in enumerate(cands[:2]):
            want[(a, r + 1)] = (b, -s)
    assert got == want


def test_dense_index_fills_every_gap(spark):
    rng = random.Random(3)
    vocab = [(f"t{r}", r) for r in range(1, 12)]
    counts = [(d, f"t{t}", rng.randint(1, 5)) for d in range(6) for t in rng.sample(range(15), rng.randint(0, 9))]
    lengths = [(d, sum(n for e, _, n in counts if e == d)) for d in range(8)]
    cells = po.dense_index(spark.createDataFrame(lengths, "doc_id long, len_squash long"),
                           spark.createDataFrame(counts, "doc_id long, term string, n long"),
                           spark.createDataFrame(vocab, "term string, rank int"))
    n = {(d, t): k for d, t, k in counts}
    assert sorted(map(tuple, cells.collect())) == sorted(
        (d, t, r, n.get((d, t), 0) / size if size else 0.0) for d, size in lengths for t, r in vocab)
    none = spark.createDataFrame([], "term string, rank int")
    assert po.dense_index(spark.createDataFrame(lengths, "doc_id long, len_squash long"),
                          spark.createDataFrame(counts, "doc_id long, term string, n long"), none).count() == 0


def _group(n_docs):
    rows = pd.DataFrame({"bi": 0, "bj": 1, "doc_id": [f"d{i}" for i in range(n_docs)], "doc_len": 4, "term": "t", "value": 2.0})
    return rows.assign(blk=[i % 2 for i in range(n_docs)])


@pytest.mark.parametrize(("mode", "per_pair"), [("dense", 2), ("sparse", 1)])
def test_a_group_returns_its_pairs_a_few_at_a_time(mode, per_pair):
    group = _group(1000)
    parts = [len(part) for part in si._kernel(mode, True, None)(iter([group[:300], group[300:]]))]
    assert sum(parts) == 500 * 500 * per_pair and max(parts) <= si.CELLS_PER_STEP


def test_score_rows_are_not_broadcast(spark, capsys):
    post = spark.createDataFrame([("t", "a", 3), ("t", "b", 1)], "term string, doc_id string, n long")
    lengths = spark.createDataFrame([("a", 3), ("b", 4)], "doc_id string, len_squash long")
    si.similarity_rows(si.dense_similarity(lengths, post, as_lists=True), lengths).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_postings_are_not_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(si, "rank_top", lambda pairs, k: pairs)
    rows = [(f"t{d % 7}", f"d{d}", 1 + d % 3, 10) for d in range(60)]
    si.top_pairs(spark.createDataFrame(rows, "term string, doc_id string, n long, doc_len long"), 3).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "BroadcastHashJoin" in line]
    assert joins and not [line for line in joins if "doc_id" in line or "BuildLeft" in line]


def test_stored_counts_are_not_broadcast_to_add_lengths(spark, capsys):
    counts = spark.createDataFrame([("a", "x", 2), ("b", "q", 2)], "doc_id string, term string, n long")
    lengths = spark.createDataFrame([("a", 4), ("b", 2)], "doc_id string, len_squash long")
    post = po.postings_with_lengths(counts, lengths, "len_squash", F.broadcast(spark.createDataFrame([("x",)], "term string")))
    post.explain()
    assert "SortMergeJoin [doc_id" in capsys.readouterr().out
    assert [tuple(r) for r in post.collect()] == [("x", "a", 2, 4, 0.5)]


def test_term_lists_of_the_dense_index_are_not_broadcast(spark, capsys):
    lengths = spark.createDataFrame([("a", 4), ("b", 0)], "doc_id string, len_squash long")
    counts = spark.createDataFrame([("a", "x", 2), ("a", "q", 2)], "doc_id string, term string, n long")
    po.dense_index(lengths, counts, spark.createDataFrame([("x", 5, 1)], "term string, score long, rank int")).explain()
    assert "SortMergeJoin [doc_id" in capsys.readouterr().out
