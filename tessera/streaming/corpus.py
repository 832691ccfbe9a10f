"""Corpus deliveries as a stream: current versions, term counts and an upserted index.

``newest_versions`` compares a micro-batch with the newest ``modified_at`` that
earlier batches logged per path; a delivery wins only if it is newer, so late,
older deliveries and exact copies change nothing.  Each micro-batch then writes,
once per batch id:

* ``deliveries`` -- rows received per path (for ``n_deliveries``);
* ``versions``   -- the winning versions (the stored corpus, keyed by path);
* ``counts``     -- split term counts of the winning versions, per path and version;
* ``index``      -- postings of the documents the batch touched, and
  ``index_docs`` -- the documents it touched (a touched document without
  postings has none left).

Readers merge the logs: the current version of a path is its newest logged
version, current counts are the counts of current versions, and the current
index takes each document's rows from the newest batch that touched it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import corpus as co
from tessera.operators import postings as po
from tessera.operators import tokens as tk
from tessera.streaming import logs

DELIVERY_SCHEMA = "path string, modified_at timestamp, content string"
VERSION_SCHEMA = "path string, doc_id string, modified_at timestamp, content string"
COUNT_SCHEMA = "path string, modified_at timestamp, doc_id string, term string, n bigint"
POSTING_SCHEMA = "doc_id string, term string, n bigint, doc_len bigint, weight double"


def delivery_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def newest_versions(deliveries: DataFrame, stored: DataFrame) -> DataFrame:
    """Per delivered path its newest version, with ``is_new``: whether ``stored`` has none as new.

    ``stored`` has the ``path, modified_at`` of earlier versions.  Returns
    ``path, doc_id, modified_at, content, n_deliveries, is_new``.
    """
    known = stored.groupBy("path").agg(F.max("modified_at").alias("_known"))
    return (co.latest_versions(deliveries).join(known, "path", "left")
            .withColumn("is_new", F.col("_known").isNull() | (F.col("modified_at") > F.col("_known"))).drop("_known"))


# ---------------------------------------------------------------- readers

def current_versions(spark: SparkSession, root: str) -> DataFrame:
    """The stored corpus: newest version of every path, with ``n_deliveries``."""
    versions = logs.read_log(spark, f"{root}/versions", VERSION_SCHEMA, bucketed=True).drop("bucket")
    newest = (versions.groupBy("path")
              .agg(F.max_by(F.struct("doc_id", "modified_at", "content"), "modified_at").alias("_v"))
              .select("path", "_v.doc_id", "_v.modified_at", "_v.content"))
    deliveries = (logs.read_log(spark, f"{root}/deliveries", "path string, n_rows bigint")
                  .groupBy("path").agg(F.sum("n_rows").alias("n_deliveries")))
    return newest.join(deliveries, "path").select("path", "doc_id", "modified_at", "content", "n_deliveries")


def current_counts(spark: SparkSession, root: str, doc_ids: DataFrame | None = None) -> DataFrame:
    """Split term counts ``doc_id, term, n`` of the current versions (files sharing an id add up).

    With ``doc_ids`` only those documents are read: the logs are bucketed by
    document id, so only the buckets holding them are scanned.
    """
    buckets = None
    if doc_ids is not None:
        buckets = [r.b for r in doc_ids.select(logs.bucket_of("doc_id").alias("b")).distinct().collect()]
    versions = logs.read_log(spark, f"{root}/versions", VERSION_SCHEMA, True, buckets)
    counts = logs.read_log(spark, f"{root}/counts", COUNT_SCHEMA, True, buckets)
    if doc_ids is not None:
        versions = versions.join(doc_ids, "doc_id", "left_semi")
        counts = counts.join(doc_ids, "doc_id", "left_semi")
    current = versions.groupBy("path").agg(F.max("modified_at").alias("modified_at"))
    return (counts.join(current, ["path", "modified_at"], "left_semi")
            .groupBy("doc_id", "term").agg(F.sum("n").cast("long").alias("n")))


def current_index(spark: SparkSession, root: str) -> DataFrame:
    """The stored index: each document's postings from the newest batch that touched it."""
    touched = logs.read_log(spark, f"{root}/index_docs", "doc_id string")
    newest = touched.groupBy("doc_id").agg(F.max("batch").alias("batch"))
    rows = logs.read_log(spark, f"{root}/index", POSTING_SCHEMA)
    return rows.join(newest, ["doc_id", "batch"], "left_semi").select("term", "doc_id", "n", "doc_len", "weight")


# ---------------------------------------------------------------- ingestion

def ingest_corpus(spark: SparkSession, source: str, root: str, stop_words: DataFrame | Sequence[str],
                  vocab_terms: DataFrame | None = None, max_files_per_trigger: int | None = None,
                  on_batch=None, with_counts: bool = True) -> None:
    """Run the delivery stream under ``source`` into the logs under ``root`` until caught up.

    With ``vocab_terms`` the index log is maintained too; ``with_counts=False``
    keeps only the corpus (versions and deliveries) for a root used for that
    alone.  ``on_batch(batch_id, winners)`` runs after a batch's logs are written.
    """
    if vocab_terms is not None and not with_counts:
        raise ValueError("the index log needs the count log")
    vocab = vocab_terms.select("term").distinct() if vocab_terms is not None else None

    def sink(deliveries: DataFrame, batch_id: int) -> None:
        # A repeated batch may find its own versions stored; only earlier ones count.
        stored = logs.read_log(spark, f"{root}/versions", VERSION_SCHEMA, bucketed=True).where(F.col("batch") < batch_id)
        batch = newest_versions(deliveries, stored.select("path", "modified_at")).persist()
        try:
            logs.write_batch(spark, batch.select("path", F.col("n_deliveries").alias("n_rows")), f"{root}/deliveries", batch_id)
            winners = batch.where("is_new").select("path", "doc_id", "modified_at", "content")
            logs.write_batch(spark, winners, f"{root}/versions", batch_id, bucket_key="doc_id")
            if with_counts:
                lines = co.corpus_lines(winners, id_cols=("path", "modified_at", "doc_id"))
                counts = (tk.split_term_counts(lines.withColumn("_key", F.struct("path", "modified_at", "doc_id")),
                                               stop_words, doc_col="_key")
                          .select("doc_id.path", "doc_id.modified_at", F.col("doc_id.doc_id").alias("doc_id"),
                                  "term", "n"))
                logs.write_batch(spark, counts, f"{root}/counts", batch_id, bucket_key="doc_id")
            if vocab is not None:
                touched = winners.select("doc_id").distinct()
                postings = po.tf_postings(current_counts(spark, root, touched), vocab)
                logs.write_batch(spark, postings.select("doc_id", "term", "n", "doc_len", "weight"),
                                 f"{root}/index", batch_id)
                logs.write_batch(spark, touched, f"{root}/index_docs", batch_id)
            if on_batch is not None:
                on_batch(batch_id, winners)
        finally:
            batch.unpersist()

    deliveries = delivery_stream(spark, source, max_files_per_trigger)
    logs.run_available(spark, deliveries.writeStream.foreachBatch(sink), f"{root}/_checkpoint")
