import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.operators import ordering
from tessera.operators import postings as po
from tessera.plans import index_jobs, score_jobs
from tessera.sources import files, stored

from conftest import assert_same_rows

FORMATS = ["text", "avro", "parquet", "parquet_snappy"]


@pytest.fixture(scope="module")
def records(spark):
    # Made-up index entries, with ids that need care: '+', '%', ' ', ':' and non-ASCII.
    rows = [("cat", {"a.txt": 0.25, "b.txt": 1e-05, "x y%.txt": 0.5}),
            ("dog", {"a+b.txt": 0.125, "c:d.txt": 1.0, "é.txt": 3.0e-9})]
    return spark.createDataFrame(rows, "term string, postings map<string,double>")


def _long(records):
    return sorted((r.term, r.doc_id, r.weight) for r in
                  records.select("term", F.explode("postings").alias("doc_id", "weight")).collect())


@pytest.mark.parametrize("fmt", FORMATS)
def test_index_round_trip(spark, records, tmp_path, fmt):
    path = str(tmp_path / fmt)
    stored.write_index(spark, records, path, fmt)
    back = sorted((r.term, r.doc_id, r.weight) for r in stored.read_index_rows(spark, path, fmt).collect())
    assert back == _long(records)
    with pytest.raises(files.OutputExistsError):
        stored.write_index(spark, records, path, fmt)


@pytest.mark.parametrize("fmt,codec", [("parquet", "UNCOMPRESSED"), ("parquet_snappy", "SNAPPY")])
def test_parquet_codec_in_footer(spark, records, tmp_path, fmt, codec):
    path = str(tmp_path / fmt)
    stored.write_index(spark, records, path, fmt)
    for f in glob.glob(os.path.join(path, "*.parquet")):
        md = pq.ParquetFile(f).metadata
        for g in range(md.num_row_groups):
            rg = md.row_group(g)
            assert {rg.column(c).compression for c in range(rg.num_columns)} == {codec}
    assert spark.read.parquet(path).columns == ["_1", "_2"]


def test_text_index_rejects_unquotable_ids(spark, tmp_path):
    recs = spark.createDataFrame([("t", {"ok": 1.0, "o'k": 2.0, "b\\s": 3.0})], "term string, postings map<string,double>")
    path = str(tmp_path / "ix")
    stored.write_index(spark, recs, path, "text")
    assert [(r.doc_id, r.weight) for r in stored.read_index_rows(spark, path, "text").collect()] == [("ok", 1.0)]
    assert sorted(r.doc_id for r in stored.unwritable_postings(recs).collect()) == ["b\\s", "o'k"]


@pytest.mark.parametrize("fmt", FORMATS)
def test_score_round_trip(spark, tmp_path, fmt):
    pairs = spark.createDataFrame([("a.txt", "b.txt", 0.1), ("a:1", "b", 1e-05)],
                                  "doc_a string, doc_b string, similarity double")
    path = str(tmp_path / fmt)
    stored.write_scores(spark, pairs, path, fmt)
    back = sorted((r.pair_key, r.similarity) for r in stored.read_score_rows(spark, path, fmt).collect())
    assert back == [("a.txt:b.txt", 0.1), ("a:1:b", 1e-05)]


def test_text_line_reader_cases(spark):
    # Made-up stored lines: good ones, one without u prefixes, blank, cut-off and escaped lines.
    lines = ["(u'cat', {u'a.txt': 0.25, u'b.txt': 1e-05})", "('dog', {'a': 1.5E+2})", "(u'e', {})",
             "", "   ", "(u'cut', {u'a.txt': 0.2", "(u'esc', {u'o\\'k': 0.1})"]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    rows = sorted((r.term, r.doc_id, r.weight) for r in stored.index_lines_to_rows(df).collect())
    assert rows == [("cat", "a.txt", 0.25), ("cat", "b.txt", 1e-05), ("dog", "a", 150.0)]
    from tessera.functions import stored_text as st
    reasons = [r.x for r in df.select(st.index_line_reason("line").alias("x")).collect()]
    assert reasons == [None, None, None, "blank", "blank", "malformed", "escape"]


def test_positions_match_brute_force(spark):
    rows = [(f"k{i % 37}", float(i % 11)) for i in range(500)]
    df = spark.createDataFrame(rows, "pair_key string, similarity double").distinct()
    got = ordering.with_positions(df, [F.desc("similarity"), F.asc("pair_key")], "position").collect()
    want = sorted({(k, s) for k, s in rows}, key=lambda x: (-x[1], x[0]))
    assert sorted((r.position, r.pair_key, r.similarity) for r in got) == \
        [(i + 1, k, s) for i, (k, s) in enumerate(want)]


@pytest.mark.parametrize("name", ["score_text_scan", "sorted_scores", "stride_sample_scores",
                                  "pairs_with_sampled_scores", "top_pairs_from_stored_scores"])
def test_score_jobs_match_reference_sql(spark, sf001, name):
    assert_same_rows(getattr(score_jobs, name)(spark, sf001), getattr(score_jobs, name.upper() + "_SQL"), sf001)


@pytest.mark.parametrize("name", ["index_text_scan", "index_store_scan"])
def test_index_scans_match_reference_sql(spark, sf001, name):
    assert_same_rows(getattr(index_jobs, name)(spark, sf001), getattr(index_jobs, name.upper() + "_SQL"), sf001)


def test_odd_score_lines(spark, odd_dir):
    assert_same_rows(score_jobs.sorted_scores(spark, odd_dir), score_jobs.SORTED_SCORES_SQL, odd_dir)


def test_bucketed_index_divides_a_common_term(spark):
    rows = spark.range(5000).selectExpr("'the' AS term", "string(id) AS doc_id", "double(id) AS weight")
    index = po.bucketed_index(rows, 50)
    assert index.count() == 50 and index.where("size(postings) > 200").isEmpty()
    assert po.explode_index(index).exceptAll(rows).isEmpty() and po.explode_index(index).count() == 5000


def test_index_merge_prefers_new_side(spark):
    old = spark.createDataFrame([("t", "a", 1.0), ("t", "a", 2.0), ("t", "b", 5.0)], "term string, doc_id string, weight double")
    new = spark.createDataFrame([("t", "a", None), ("u", "c", 4.0)], "term string, doc_id string, weight double")
    got = sorted(tuple(r) for r in index_jobs.merge_index_rows(old, new).collect())
    assert got == [("t", "a", 0.0), ("t", "b", 5.0), ("u", "c", 4.0)]


def test_index_build_round_trips(spark, sf001):
    from tessera.plans import text_jobs
    want = sorted((r.term, r.doc_id, r.weight) for r in text_jobs.tf_postings(spark, sf001).collect())
    for fmt in ("avro", "parquet_snappy"):
        got = sorted((r.term, r.doc_id, r.weight) for r in index_jobs.build_index(spark, sf001, fmt).collect())
        assert got == want


def test_stopped_build_leaves_nothing_and_rerun_completes(spark, sf001, tmp_path, monkeypatch):
    out = str(tmp_path / "index_out")
    real = stored.write_index

    def stop_midway(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(stored, "write_index", stop_midway)
    with pytest.raises(RuntimeError):
        index_jobs.build_index(spark, sf001, "text", output=out)
    assert not os.path.exists(out)
    monkeypatch.setattr(stored, "write_index", real)
    rows = index_jobs.build_index(spark, sf001, "text", output=out).count()
    assert rows > 0 and os.path.isdir(os.path.join(out, "rejected"))
    with pytest.raises(files.OutputExistsError):
        index_jobs.build_index(spark, sf001, "text", output=out)


@pytest.mark.parametrize("fmt", ["text", "avro"])
def test_similarity_from_stored_index_paths(spark, records, tmp_path, fmt):
    from tessera.operators import similarity as si
    path = str(tmp_path / f"ix_{fmt}")
    stored.write_index(spark, records, path, fmt)
    out = str(tmp_path / f"scores_{fmt}")
    got = sorted((r.doc_a, r.doc_b, round(r.similarity, 12))
                 for r in index_jobs.similarity_from_index(spark, path, fmt, output=out).collect())
    rows = records.select("term", F.explode("postings").alias("doc_id", "weight"))
    want = sorted((r.doc_a, r.doc_b, round(r.similarity, 12)) for r in si.weighted_pair_similarity(rows).collect())
    assert got == want and got
    back = stored.read_score_rows(spark, os.path.join(out, "scores"), fmt).collect()
    assert len(back) == len(got)


def test_long_index_lines_are_read_and_other_endings_refused(spark):
    long_line = "(u't', {" + ", ".join(f"u'd{i}': 0.5" for i in range(50_000)) + "})"
    short = "(u'a', {u'd': 0.5})"
    lines = spark.createDataFrame([(long_line,), (short,), (short + "\r",), (short + "\u2028",)], "line string")
    rows = stored.index_lines_to_rows(lines)
    assert rows.groupBy("term").count().orderBy("term").collect() == [("a", 1), ("t", 50_000)]
    scores = spark.createDataFrame([("(u'a:b', 0.5)",), ("(u'a:b', 0.5)\r",)], "line string")
    assert stored.score_lines_to_rows(scores).count() == 1


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_positions_do_not_depend_on_shuffle_reuse(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        df = spark.range(5000).select((F.xxhash64("id") % 50).alias("similarity"), F.col("id").alias("pair_key"))
        got = ordering.with_positions(df, [F.desc("similarity"), F.asc("pair_key")]).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    expected = sorted(got, key=lambda r: (-r.similarity, r.pair_key))
    assert [r.position for r in expected] == list(range(1, 5001))


def test_a_brace_inside_a_term_starts_no_entries(spark):
    lines = spark.createDataFrame([("(u'a{b', {u': 5': 0.25})",), ("(u'{', {u'x{': 1, 'y}': 2e-1})",)], "line string")
    rows = stored.index_lines_to_rows(lines).collect()
    assert sorted(map(tuple, rows)) == [("a{b", ": 5", 0.25), ("{", "x{", 1.0), ("{", "y}", 0.2)]


def test_terms_are_taken_once_a_line(spark, capsys):
    stored.index_lines_to_rows(spark.createDataFrame([("(u'a', {u'd': 1.0})",)], "line string")).explain()
    plan = capsys.readouterr().out
    assert "Generate" in plan and "regexp_extract" not in plan[:plan.index("Generate")]


def test_text_scores_are_stored_compressed(spark, tmp_path):
    path = str(tmp_path / "scores")
    stored.write_scores(spark, spark.createDataFrame([("a", "b", 0.5)], "doc_a string, doc_b string, similarity double"), path, "text")
    assert glob.glob(f"{path}/*.txt.gz") and not glob.glob(f"{path}/*.txt")
    assert [r.value for r in spark.read.text(path).collect()] == ["(u'a:b', 0.5)"]
