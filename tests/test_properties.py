"""Properties that hold whatever the data or the partitioning, and checks on the physical plans."""

import re

import pytest
from pyspark.sql import functions as F

from tessera.plans import flight_jobs, index_jobs, score_jobs, text_jobs

from conftest import norm_rows


@pytest.mark.parametrize("parts", ["1", "2", "8"])
def test_results_do_not_depend_on_partitioning(spark, sf001, parts):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        got = {
            "pairs": norm_rows(text_jobs.pair_similarity(spark, sf001).collect()),
            "top": norm_rows(text_jobs.top_similar_pairs(spark, sf001).collect()),
            "rates": norm_rows(flight_jobs.worst_month_per_origin(spark, sf001).collect()),
            "sorted": norm_rows(score_jobs.sorted_scores(spark, sf001).collect()),
        }
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    want = {
        "pairs": norm_rows(text_jobs.pair_similarity(spark, sf001).collect()),
        "top": norm_rows(text_jobs.top_similar_pairs(spark, sf001).collect()),
        "rates": norm_rows(flight_jobs.worst_month_per_origin(spark, sf001).collect()),
        "sorted": norm_rows(score_jobs.sorted_scores(spark, sf001).collect()),
    }
    spark.conf.set("spark.sql.shuffle.partitions", old)
    assert got == want


def test_document_weights_sum_to_at_most_one(spark, sf001):
    post = text_jobs.tf_postings(spark, sf001)
    sums = post.groupBy("doc_id").agg(F.sum("weight").alias("s"), F.min("weight").alias("lo"))
    assert sums.where((F.col("s") > 1.0 + 1e-12) | (F.col("lo") <= 0)).count() == 0


def test_similarities_positive_and_pairs_ordered(spark, sf001):
    pairs = text_jobs.pair_similarity(spark, sf001)
    assert pairs.where((F.col("similarity") <= 0) | (F.col("doc_a") >= F.col("doc_b"))).count() == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


PLANS = {
    "delay_rate_origin_month": lambda s, d: flight_jobs.ops.delay_rate(flight_jobs.ops.parse_flights(
        flight_jobs._lines(s, d))),
    "term_counts_split": text_jobs.term_counts_split,
    "tf_postings": text_jobs.tf_postings,
    "vocabulary_top_peak": text_jobs.vocabulary_top_peak,
    "sorted_scores": score_jobs.sorted_scores,
    "index_text_scan": index_jobs.index_text_scan,
}


@pytest.mark.parametrize("name", sorted(PLANS))
def test_plans_have_no_row_wise_python_and_no_global_window(spark, sf001, name):
    plan = _plan(PLANS[name](spark, sf001))
    assert "BatchEvalPython" not in plan
    # A window with no partition key runs in one task; none may sit over unbounded input.
    for m in re.finditer(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert m.group(1).strip() != "" or "TakeOrderedAndProject" in plan or "GlobalLimit" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(flight_jobs.delay_rate_standin(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan) or re.findall(r"(struct<l_[^>]*>)", plan)
    lineitem = [x for x in schemas if "l_orderkey" in x]
    assert lineitem and all("l_extendedprice" not in x and "l_comment" not in x for x in lineitem)
    assert "l_shipdate" in lineitem[0] and "l_suppkey" in lineitem[0]
