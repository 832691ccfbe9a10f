"""Streaming and incremental jobs over the stored tables, taking ``(spark, tables_dir)``.

Each call streams the table's files into a fresh output folder under
``spark.checkpoint.dir`` (or ``output``); calling again with the same
``output`` resumes from its checkpoint and only processes new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import vocabulary as vo
from tessera.plans import text_jobs
from tessera.plans.common import new_output, table
from tessera.sources import files
from tessera.sources.tables import table_path
from tessera.streaming import corpus as sc
from tessera.streaming import flights as sf
from tessera.streaming import matches as sm


def table_stream_source(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A file-stream source naming exactly the files of a stored table.

    A table stored as a folder is streamed as that folder; a single file is
    named by a glob that matches only itself (streams need a folder or a glob).
    """
    path = table_path(tables_dir, name)
    if files.is_dir(spark, path):
        return path
    return path[:-1] + "[" + path[-1] + "]"


def _output(spark: SparkSession, label: str, output: str | None) -> str:
    if output and files.path_exists(spark, output):
        return output
    return new_output(spark, label, output)


def stream_delay_rate_origin_month(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Delay percentage per origin and month maintained while flight lines stream in."""
    out = _output(spark, "stream_delay_rate", output)
    return sf.run_delay_rate_stream(spark, table_stream_source(spark, tables_dir, "flight_lines"), out)


def delay_rate_incremental_merge(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Per origin and month delay counts merged batch by batch, each file line counted once."""
    out = _output(spark, "delay_rate_merge", output)
    return sf.run_delay_rate_stream(spark, table_stream_source(spark, tables_dir, "flight_lines"), out,
                                    dedupe=True)


def _ingest(spark: SparkSession, tables_dir: str, label: str, output: str | None, with_index: bool,
            with_counts: bool = True) -> str:
    out = _output(spark, label, output)
    vocab = vo.vocabulary_from_lines(table(spark, tables_dir, "vocab_lines")) if with_index else None
    stop = text_jobs.stop_table(spark, tables_dir) if with_counts else []
    sc.ingest_corpus(spark, table_stream_source(spark, tables_dir, "corpus_files"), out, stop, vocab,
                     with_counts=with_counts)
    return out


def corpus_latest_versions(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Upsert file deliveries into the stored corpus (newest version per path) and read it."""
    return sc.current_versions(spark, _ingest(spark, tables_dir, "corpus", output, False, with_counts=False))


def stream_term_counts(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Split term counts per document kept current while corpus files stream in."""
    return sc.current_counts(spark, _ingest(spark, tables_dir, "term_counts", output, False))


def index_incremental_upsert(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Term-frequency index kept current as deliveries arrive; replaced versions drop out."""
    return sc.current_index(spark, _ingest(spark, tables_dir, "index_upsert", output, True))


def stream_new_document_matches(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """As corpus files stream in, the earlier documents most similar to each new one."""
    out = _output(spark, "new_document_matches", output)
    vocab = vo.vocabulary_from_lines(table(spark, tables_dir, "vocab_lines"))
    return sm.run_new_document_matches(spark, table_stream_source(spark, tables_dir, "corpus_files"), out,
                                       text_jobs.stop_table(spark, tables_dir), vocab)
