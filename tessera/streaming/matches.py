"""Similar earlier documents for every document version arriving on the corpus stream.

After each micro-batch is logged, the documents it touched are scored against
every current document that arrived strictly earlier (by ``modified_at``; within
one batch the older version counts as earlier).  The score is the
term-frequency dot product of :mod:`tessera.operators.similarity`, computed as
a blocked matrix product of the batch's documents against all current
documents (no term's postings are expanded into pairs).  The best ``k``
earlier documents per new document are written once per batch id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import postings as po
from tessera.operators import similarity as si
from tessera.streaming import corpus as sc
from tessera.streaming import logs

MATCH_SCHEMA = "doc_id string, arrived_at timestamp, rank int, match_id string, similarity double"
TOP_MATCHES = 3


def earlier_matches(postings: DataFrame, arrivals: DataFrame, new_docs: DataFrame, k: int = TOP_MATCHES) -> DataFrame:
    """``doc_id, arrived_at, rank, match_id, similarity`` for the documents in ``new_docs``.

    ``postings`` has ``term, doc_id, n, doc_len`` for all current documents and
    ``arrivals`` ``doc_id, arrived_at``; candidates are all current documents
    that arrived strictly before the new one (a blocked product, see
    :func:`tessera.operators.similarity.best_earlier_matches`).
    """
    timed = postings.join(arrivals.select("doc_id", F.unix_micros("arrived_at").alias("arrived")), "doc_id")
    queries = timed.join(new_docs, "doc_id", "left_semi")
    found = si.best_earlier_matches(queries, timed, k)
    return found.join(arrivals, "doc_id").select("doc_id", "arrived_at", "rank", "match_id", "similarity")


def arrivals(spark: SparkSession, root: str) -> DataFrame:
    """When each current document arrived: the newest ``modified_at`` of its current files.

    A file's current version is its newest logged one, so this is the newest
    logged ``modified_at`` over the document's files; only two narrow columns
    of the version log are read.
    """
    versions = logs.read_log(spark, f"{root}/versions", sc.VERSION_SCHEMA, bucketed=True)
    return versions.groupBy("doc_id").agg(F.max("modified_at").alias("arrived_at"))


def run_new_document_matches(spark: SparkSession, source: str, root: str, stop_words: DataFrame | Sequence[str],
                             vocab_terms: DataFrame, k: int = TOP_MATCHES,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the deliveries under ``source``; log each batch's matches; return the latest per document."""
    vocab = vocab_terms.select("term").distinct()

    def on_batch(batch_id: int, winners: DataFrame) -> None:
        touched = winners.select("doc_id").distinct()
        postings = po.tf_postings(sc.current_counts(spark, root), vocab)
        found = earlier_matches(postings, arrivals(spark, root), touched, k)
        logs.write_batch(spark, found, f"{root}/matches", batch_id)
        logs.write_batch(spark, touched, f"{root}/scored", batch_id)

    sc.ingest_corpus(spark, source, root, stop_words, None, max_files_per_trigger, on_batch)
    return current_matches(spark, root)


def current_matches(spark: SparkSession, root: str) -> DataFrame:
    """Each document's matches from the newest batch that scored it (none if that batch found none)."""
    log = logs.read_log(spark, f"{root}/matches", MATCH_SCHEMA)
    scored = logs.read_log(spark, f"{root}/scored", "doc_id string")
    newest = scored.groupBy("doc_id").agg(F.max("batch").alias("batch"))
    return log.join(newest, ["doc_id", "batch"], "left_semi").drop("batch")
