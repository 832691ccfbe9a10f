import os
import random

import pyarrow.parquet as pq
import pytest

from tessera.operators import vocabulary as vo
from tessera.plans import flight_jobs, text_jobs
from tessera.streaming import corpus as sc
from tessera.streaming import flights as sf
from tessera.streaming import logs

from conftest import assert_same_rows, norm_rows


def _split_table(src, dest, parts, shuffle_seed=None):
    """Write the rows of one table file as ``parts`` files, in a shuffled order if asked."""
    t = pq.read_table(src)
    if shuffle_seed is not None:
        import numpy as np
        t = t.take(np.random.default_rng(shuffle_seed).permutation(t.num_rows))
    os.makedirs(dest, exist_ok=True)
    step = -(-t.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), name)
        names.append(name)
    return names


def test_delay_stream_in_batches_with_restart(spark, sf001, tmp_path):
    land = str(tmp_path / "land")
    names = _split_table(os.path.join(sf001, "flight_lines.parquet"), str(tmp_path / "all"), 4)
    os.makedirs(land)
    out = str(tmp_path / "out")
    os.rename(names[0], os.path.join(land, "a.parquet"))
    sf.run_delay_rate_stream(spark, land, out, max_files_per_trigger=1)
    for i, n in enumerate(names[1:]):
        os.rename(n, os.path.join(land, f"b{i}.parquet"))
    got = sf.run_delay_rate_stream(spark, land, out, max_files_per_trigger=1)
    assert_same_rows(got, flight_jobs.DELAY_RATE_ORIGIN_MONTH_SQL, sf001)
    again = sf.run_delay_rate_stream(spark, land, out, max_files_per_trigger=1)
    assert norm_rows(again.collect()) == norm_rows(got.collect())


def test_incremental_merge_counts_each_line_once(spark, sf001, tmp_path):
    land = str(tmp_path / "land")
    _split_table(os.path.join(sf001, "flight_lines.parquet"), land, 3, shuffle_seed=5)
    # The same lines delivered again in a later file must not count twice.
    _split_table(os.path.join(sf001, "flight_lines.parquet"), str(tmp_path / "land" / "again"), 1)
    got = sf.run_delay_rate_stream(spark, land + "/*.parquet", str(tmp_path / "out"), dedupe=True,
                                   max_files_per_trigger=1)
    assert_same_rows(got, flight_jobs.DELAY_RATE_DISTINCT_LINES_SQL, sf001)


@pytest.fixture(scope="module")
def corpus_run(spark, sf001, tmp_path_factory):
    tmp = tmp_path_factory.mktemp("corpus")
    land = str(tmp / "land")
    _split_table(os.path.join(sf001, "corpus_files.parquet"), land, 5, shuffle_seed=11)
    vocab = vo.vocabulary_from_lines(spark.read.parquet(os.path.join(sf001, "vocab_lines.parquet")))
    stop = text_jobs.stop_table(spark, sf001)
    root = str(tmp / "out")
    sc.ingest_corpus(spark, land, root, stop, vocab, max_files_per_trigger=1)
    return root


def test_stream_corpus_matches_batch(spark, sf001, corpus_run):
    want = text_jobs.corpus_latest_versions(spark, sf001)
    got = sc.current_versions(spark, corpus_run)
    assert norm_rows(got.collect()) == norm_rows(want.collect())


def test_stream_term_counts_match_batch(spark, sf001, corpus_run):
    assert norm_rows(sc.current_counts(spark, corpus_run).collect()) == \
        norm_rows(text_jobs.term_counts_split(spark, sf001).collect())


def test_incremental_index_matches_batch(spark, sf001, corpus_run):
    got = sc.current_index(spark, corpus_run).select("term", "doc_id", "n", "doc_len", "weight")
    assert norm_rows(got.collect()) == norm_rows(text_jobs.tf_postings(spark, sf001).collect())


def test_new_document_matches_against_brute_force(spark, tmp_path):
    import datetime as dt
    from collections import Counter

    import pyarrow as pa

    from tessera.streaming import matches as sm

    # Made-up deliveries arriving in three files, in time order.
    words = ["alpha", "beta", "gamma", "delta", "omega", "sigma"]
    rng = random.Random(2)
    docs = []
    for i in range(12):
        text = "\n".join(" ".join(rng.choice(words) for _ in range(rng.randint(1, 8))) for _ in range(3))
        docs.append((f"c/x/doc{i:02d}.txt", dt.datetime(2020, 1, 1) + dt.timedelta(hours=i), text))
    land = tmp_path / "land"
    land.mkdir()
    for f in range(3):
        part = docs[f * 4:(f + 1) * 4]
        name = str(land / f"d{f}.parquet")
        pq.write_table(pa.table({"path": [p for p, _, _ in part], "modified_at": [t for _, t, _ in part],
                                 "content": [c for _, _, c in part]}), name)
        # The stream takes files in modification-time order: make that the delivery order.
        os.utime(name, (1_600_000_000 + 100 * f, 1_600_000_000 + 100 * f))
    vocab = spark.createDataFrame([(w,) for w in words[:5]], "term string")
    got = sm.run_new_document_matches(spark, str(land), str(tmp_path / "out"), ["the"], vocab, k=2,
                                      max_files_per_trigger=1)
    got = {(r.doc_id, r.rank): (r.match_id, r.similarity) for r in got.collect()}
    counts = {p.split("/")[-1]: Counter(c.split()) for p, _, c in docs}
    lens = {d: sum(c.values()) for d, c in counts.items()}
    want = {}
    names = sorted(counts)
    for i, a in enumerate(names):
        cands = []
        for b in names[:i]:
            dot = sum(counts[a][w] * counts[b][w] for w in words[:5])
            if dot:
                cands.append((-(dot / (lens[a] * lens[b])), b))
        for r, (s, b) in enumerate(sorted(cands)[:2]):
            want[(a, r + 1)] = (b, -s)
    assert got == want


def test_newest_version_wins_in_the_hour_the_clocks_go_back(spark, tmp_path):
    import datetime as dt

    import pyarrow as pa

    land = tmp_path / "land"
    land.mkdir()
    # Made-up deliveries: 01:30 before the change and 01:10 after it, by local clocks.
    times = [dt.datetime(2020, 11, 1, 5, 30, tzinfo=dt.timezone.utc), dt.datetime(2020, 11, 1, 6, 10, tzinfo=dt.timezone.utc)]
    for i, (when, text) in enumerate(zip(times, ("older", "newer"))):
        pq.write_table(pa.table({"path": ["c/x/a.txt"], "modified_at": pa.array([when], pa.timestamp("us", "UTC")),
                                 "content": [text]}), str(land / f"{i}.parquet"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        sc.ingest_corpus(spark, str(land), str(tmp_path / "out"), [], None, max_files_per_trigger=1)
        assert [r.content for r in sc.current_versions(spark, str(tmp_path / "out")).collect()] == ["newer"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_only_newer_versions_win_and_texts_stay_out_of_python_workers(spark, capsys):
    rows = [("a", 3, "a3"), ("a", 2, "a2"), ("b", 1, "b1"), ("c", 5, "c5"), ("c", 5, "c5"), ("d", 1, "d1")]
    times = ["path", "timestamp_seconds(t) AS modified_at"]
    sent = spark.createDataFrame(rows, "path string, t long, content string").selectExpr(*times, "content")
    stored = spark.createDataFrame([("a", 2), ("b", 4), ("c", 5)], "path string, t long").selectExpr(*times)
    found = sc.newest_versions(sent, stored)
    assert {(r.path, r.content, r.n_deliveries, r.is_new) for r in found.collect()} == {
        ("a", "a3", 2, True), ("b", "b1", 1, False), ("c", "c5", 2, False), ("d", "d1", 1, True)}
    found.explain()
    assert "Pandas" not in capsys.readouterr().out


def test_a_replaced_document_loses_its_old_match(spark, tmp_path):
    import datetime as dt

    import pyarrow as pa

    from tessera.streaming import matches as sm

    land = tmp_path / "land"
    land.mkdir()
    # Made-up deliveries: b first matches a, then is replaced by text that matches nothing.
    for i, (name, text) in enumerate([("a", "alpha beta"), ("b", "alpha"), ("b", "omega")]):
        path = str(land / f"{i}.parquet")
        pq.write_table(pa.table({"path": [f"c/{name}.txt"], "modified_at": [dt.datetime(2020, 1, 1 + i)],
                                 "content": [text]}), path)
        os.utime(path, (1_600_000_000 + 100 * i, 1_600_000_000 + 100 * i))
        vocab = spark.createDataFrame([("alpha",), ("beta",)], "term string")
        got = sm.run_new_document_matches(spark, str(land), str(tmp_path / "out"), [], vocab).collect()
        assert [(r.doc_id, r.match_id) for r in got] == ([("b.txt", "a.txt")] if i == 1 else [])


def test_streams_send_few_rows_to_a_worker_at_a_time(spark):
    name, seen = "spark.sql.execution.arrow.maxRecordsPerBatch", []
    before = spark.conf.get(name)

    class Writer:
        """Stands for a stream: notes the setting it is started with."""
        def option(self, *_):
            return self

        def trigger(self, **_):
            return self

        def start(self):
            seen.append(int(spark.conf.get(name)))
            return self

        def awaitTermination(self):
            pass

    logs.run_available(spark, Writer(), "unused")
    assert seen == [logs.STREAM_BATCH_ROWS] and spark.conf.get(name) == before
