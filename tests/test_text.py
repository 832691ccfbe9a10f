import random
import re

import pytest
from pyspark.sql import functions as F

from tessera.functions import text as tx
from tessera.operators import corpus as co
from tessera.operators import tokens as tk
from tessera.operators import vocabulary as vo

CORPUS = {
    "a.txt": "The cat and the dog.\nCat-nap 42",
    "b.txt": "dog dog bird\nthe bird",
    "c.txt": "Don't -- cat|bird café",
    "d.txt": "",
    "e.txt": "fish fish fish",
}
STOP = ["the", "and"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(f"corpus/x/{k}", k, v) for k, v in CORPUS.items()],
                                 "path string, doc_id string, content string")


def test_tokenizers(spark):
    df = spark.createDataFrame([("Don't -- cat|bird café",)], "t string")
    (r,) = df.select(tx.split_tokens("t").alias("s"), tx.squash_tokens("t").alias("q")).collect()
    assert r.s == ["don", "t", "cat", "bird", "caf"]
    assert r.q == ["dont", "", "cat|bird", "caf"]


def test_lines_match_python_splitlines(spark):
    texts = ["", "a", "a\n", "a\n\n", "\n", "a\r\nb\rc\x0bd\x0ce\x1cf\x1dg\x1eh\x85i j k\n\nl\n",
             "x\r\r\ny", "\x1f not a break"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.l for r in df.select("i", tx.split_lines("t").alias("l")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == t.splitlines(), repr(t)


def test_squash_matches_python_split(spark):
    # Made-up text mixing case, punctuation, non-ASCII letters and odd white space.
    text = "A\tb C d\x1ce\x1ff　G|H İstanbul KELVINK 1,5 -- x​y"
    (r,) = spark.createDataFrame([(text,)], "t string").select(tx.squash_tokens("t").alias("q")).collect()
    assert r.q == [re.sub("[^a-z0-9|]", "", p.lower()) for p in text.split()]


def _first_removed(tokens, stop):
    out, seen = [], set()
    for t in tokens:
        if t in stop and t not in seen:
            seen.add(t)
            continue
        out.append(t)
    return out


def test_first_occurrence_stop_removal_matches_brute_force(spark):
    rng = random.Random(7)
    words = ["the", "and", "cat", "dog", "a", "b"]
    lines = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 12))) for _ in range(200)]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, line string")
    stop = ["the", "and", "a"]
    got = {r.i: r.k for r in df.select("i", tx.drop_stop_words(tx.split_tokens("line"), stop).alias("k")).collect()}
    for i, l in enumerate(lines):
        assert got[i] == _first_removed(l.split(), set(stop))
    # The signed counting shortcut gives the same counts as removing tokens one by one.
    counts = tk.split_term_counts(df.withColumn("doc_id", F.col("i") % 7), stop)
    brute = {}
    for i, l in enumerate(lines):
        for t in _first_removed(l.split(), set(stop)):
            brute[(i % 7, t)] = brute.get((i % 7, t), 0) + 1
    assert {(r.doc_id, r.term): r.n for r in counts.collect()} == brute


def test_stop_modes_on_fixture(docs):
    lines = co.corpus_lines(docs)
    first = {(r.doc_id, r.term): r.n for r in tk.split_term_counts(lines, STOP).collect()}
    allm = {(r.doc_id, r.term): r.n for r in tk.split_term_counts(lines, STOP, "all").collect()}
    assert first[("a.txt", "the")] == 1 and ("a.txt", "the") not in allm
    assert sum(n for (d, _), n in first.items() if d == "a.txt") == 6
    assert sum(n for (d, _), n in allm.items() if d == "a.txt") == 5


def test_doc_lengths_include_empty_documents(docs):
    lines = co.corpus_lines(docs)
    split = tk.split_term_counts(lines, STOP)
    squash = tk.squash_term_counts(docs)
    got = {r.doc_id: (r.len_split, r.len_squash) for r in tk.doc_lengths(docs, split, squash).collect()}
    assert got == {"a.txt": (6, 7), "b.txt": (4, 5), "c.txt": (5, 4), "d.txt": (0, 0), "e.txt": (3, 3)}


def test_vocabulary_orders(spark, docs):
    stop = spark.createDataFrame([(w,) for w in STOP], "word string")
    counts = tk.squash_term_counts(docs)
    peak = [r.term for r in vo.top_vocabulary(counts, stop, 100, "max").orderBy("rank").collect()]
    total = [r.term for r in vo.top_vocabulary(counts, stop, 100, "sum").orderBy("rank").collect()]
    assert peak == ["fish", "bird", "dog", "", "caf", "cat", "catnap", "cat|bird", "dont"]
    assert total == ["dog", "fish", "bird", "", "caf", "cat", "catnap", "cat|bird", "dont"]


def test_latest_versions_ignore_late_older_delivery(spark):
    import datetime as dt
    t = dt.datetime
    rows = [("p/x.txt", t(2020, 1, 2), "new"), ("p/x.txt", t(2020, 1, 1), "old"),
            ("p/x.txt", t(2020, 1, 2), "new"), ("q/x.txt", t(2020, 1, 1), "other")]
    df = spark.createDataFrame(rows, "path string, modified_at timestamp, content string")
    got = {r.path: (r.doc_id, r.content, r.n_deliveries) for r in co.latest_versions(df).collect()}
    assert got == {"p/x.txt": ("x.txt", "new", 3), "q/x.txt": ("x.txt", "other", 1)}
    (c,) = co.base_name_collisions(co.latest_versions(df)).collect()
    assert (c.doc_id, c.n_paths, c.paths) == ("x.txt", 2, ["p/x.txt", "q/x.txt"])
    by_path = {r.doc_id for r in co.latest_versions(df, id_from="path").collect()}
    assert by_path == {"p/x.txt", "q/x.txt"}


def test_vocabulary_file_lines_round_trip(spark):
    # Made-up word-list lines, including odd ones the reader must cope with.
    lines = ["(u'cat', 3)", "('dog', 2)", "", "no quote here", "(u\"don't\", 12)", "(u' spaced', 1)", "(u'cut"]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    got = sorted(r.term for r in vo.vocabulary_from_lines(df).collect())
    assert got == sorted(["cat", "dog", "t\", 12)", " spaced", "cut"])
    vocab = spark.createDataFrame([("cat", 3, 1), ("o|k", 2, 2)], "term string, score long, rank int")
    back = vo.vocabulary_from_lines(vo.vocabulary_file_lines(vocab).select("line"))
    assert sorted(r.term for r in back.collect()) == ["cat", "o|k"]


def test_first_occurrence_removal_on_very_long_lines(spark):
    rng = random.Random(17)
    words = ["the", "and", "cat", "dog", "a", "b", "of"]
    lines = [" ".join(rng.choice(words) for _ in range(n)) for n in (999, 1000, 1001, 4000)]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, line string")
    stop = ["the", "and", "a", "of"]
    toks = df.select("i", tx.split_tokens("line").alias("t"))
    got = {r.i: r.k for r in toks.select("i", tx.drop_stop_words(F.col("t"), stop).alias("k")).collect()}
    for i, l in enumerate(lines):
        assert got[i] == _first_removed(l.split(), set(stop))


def test_long_stop_lists_are_joined(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)]
    lines = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 30))) for _ in range(60)]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i long, line string")
    stop = spark.range(200_000).select(F.concat(F.lit("w"), F.col("id") * 2).alias("word"))
    left = {i: _first_removed(l.split(), {w for w in words if int(w[1:]) % 2 == 0}) for i, l in enumerate(lines)}
    rows = tk.split_token_rows(df, stop, ("i",)).collect()
    assert sorted((r.i, r.token_no, r.token) for r in rows) == sorted(
        (i, k, t) for i, kept in left.items() for k, t in enumerate(kept, 1))
    counts = tk.split_term_counts(df, stop, doc_col="i").collect()
    assert {(r.doc_id, r.term): r.n for r in counts} == {(i, t): kept.count(t) for i, kept in left.items() for t in kept}


def test_unknown_stop_mode_is_refused(docs):
    with pytest.raises(ValueError):
        tk.split_term_counts(co.corpus_lines(docs), STOP, "last")


def test_document_terms_are_counted_inside_each_row(spark, capsys):
    rng = random.Random(11)
    words = ["the", "and", "Cat", "dog", "a1", "café", "--"]
    texts = ["\n".join(" ".join(rng.choices(words, k=rng.randint(0, 9))) for _ in range(rng.randint(1, 5))) for _ in range(40)]
    docs = spark.createDataFrame([*enumerate(texts), (40, ""), (41, None)], "doc_id long, content string")
    counted = tk.document_term_counts(docs, STOP)
    counted.explain()
    assert "Exchange" not in capsys.readouterr().out
    for some in (docs, docs.withColumn("doc_id", F.col("doc_id") % 9)):
        rows = tk.document_term_counts(some, STOP).collect()
        want = {(r.doc_id, r.term): r.n for r in tk.split_term_counts(co.corpus_lines(some, id_cols=("doc_id",)), STOP).collect()}
        assert {(r.doc_id, e.term): e.n for r in rows for e in r.terms or []} == want
        assert all(r.doc_len == sum(e.n for e in r.terms) for r in rows if r.terms)
