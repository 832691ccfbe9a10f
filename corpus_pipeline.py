"""The corpus pipeline: from collected documents to packed training sequences.

``STAGES`` lists the steps in order.  Every step takes ``(spark, docs,
tables_dir)`` and returns a DataFrame, which is stored as Parquet before the
next one reads it, so a lost executor repeats one step at most.  All steps but
the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import decontamination, language_id, packing, secrets, simhash
from tessera.llm.token_ids import file_encoder
from tessera.sources.files import materialize
from tessera.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are in none of the corpus's languages."""
    return language_id.with_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return secrets.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' token ids into training sequences."""
    return packing.pack(docs, file_encoder(spark, "byte_bpe_50k.json", "spaced"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored ``documents`` table."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
