"""Approximate reports, document graphs and learned models over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import components as cc
from tessera.operators import models
from tessera.operators import similarity as si
from tessera.operators import vocabulary as vo
from tessera.plans import text_jobs
from tessera.plans.common import table
from tessera.sources import files

# Edge threshold of the similarity graph.
GRAPH_THRESHOLD = 0.003
# Heavy hitters: every term holding at least this share of all tokens is reported.
HEAVY_SHARE = 0.001
TOP_PAIRS_APPROX = 100
CLUSTERS = 8


def approx_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms holding at least 0.1% of all split tokens, with their total counts.

    Totals come from one map-side-combined aggregation over the per-document
    counts, so they are exact (well inside the allowed error) and a term
    holding a large share of the corpus costs no more than any other.
    """
    counts = files.materialize(spark, text_jobs.term_counts_split(spark, tables_dir), "term_counts")
    totals = counts.groupBy("term").agg(F.sum("n").cast("long").alias("est_count"))
    grand = counts.agg(F.sum("n")).first()[0] or 0
    return totals.where(F.col("est_count") >= F.lit(grand * HEAVY_SHARE)).select("term", "est_count")


def approx_top_similar_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most alike pairs of the stored-vocabulary postings.

    Each block pair of the matrix product keeps only its own 100 best pairs, so
    only candidates leave the Python workers; the scores are exact.
    """
    post = text_jobs.tf_postings(spark, tables_dir)
    top = si.top_pairs(post, TOP_PAIRS_APPROX)
    return top.select("doc_a", "doc_b", F.col("similarity").alias("est_similarity"))


def similarity_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the graph joining pairs with similarity >= 0.003.

    Only edges are computed: the threshold is applied inside the pair product,
    and documents that cannot reach it stay isolated nodes.
    """
    nodes = text_jobs.doc_lengths(spark, tables_dir).select(F.col("doc_id").alias("node"))
    pairs = si.pairs_at_least(text_jobs.tf_postings(spark, tables_dir), GRAPH_THRESHOLD)
    edges = pairs.select(F.col("doc_a").alias("src"), F.col("doc_b").alias("dst"))
    comps = cc.connected_components(nodes, edges)
    return comps.select(F.col("node").alias("doc_id"), "component", "component_size")


def doc_clusters_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means clusters of the current documents' term-frequency vectors (stored word list)."""
    post = text_jobs.tf_postings(spark, tables_dir)
    vocab = vo.vocabulary_from_lines(table(spark, tables_dir, "vocab_lines"))
    return models.kmeans_clusters(models.tf_vectors(post, vocab, text_jobs.doc_lengths(spark, tables_dir)), k=CLUSTERS)


def delay_model_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of a late departure from month, origin, carrier and scheduled hour, per flight."""
    flights = files.materialize(spark, models.flight_features(table(spark, tables_dir, "flight_lines")), "flight-features")
    model = models.fit_delay_model(flights)
    return models.score_flights(model, flights)
