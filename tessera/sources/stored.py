"""Stored inverted indexes and similarity scores in four formats.

``fmt`` is one of:

* ``text`` -- one Python-tuple line per record (see :mod:`tessera.functions.stored_text`); scores
  are compressed with gzip, as there is a line for every pair of documents;
* ``avro`` -- records ``_1`` (term or pair key) and ``_2`` (map or score);
* ``parquet`` -- the same columns, uncompressed;
* ``parquet_snappy`` -- the same columns, Snappy-compressed.

Columnar readers bind columns by position, so files written with other column
names load too.  Every writer goes through :func:`tessera.sources.files.write_new`
and never replaces an existing path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import stored_text as st
from tessera.sources import files

FORMATS = ("text", "avro", "parquet", "parquet_snappy")
_CODEC = {"parquet": "none", "parquet_snappy": "snappy"}


def _check(fmt: str) -> None:
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; use one of {FORMATS}")


def _write_columns(spark: SparkSession, df: DataFrame, path: str, fmt: str) -> None:
    if fmt == "avro":
        files.write_new(spark, path, lambda p: files.write_avro(df, p))
    else:
        files.write_new(spark, path, lambda p: files.write_parquet(df, p, _CODEC[fmt]))


def _read_columns(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    df = files.read_avro(spark, path) if fmt == "avro" else spark.read.parquet(path)
    first, second = df.columns[:2]
    return df.select(F.col(first).alias("_1"), F.col(second).alias("_2"))


# ---------------------------------------------------------------- index

def unwritable_postings(records: DataFrame) -> DataFrame:
    """Postings whose id cannot be stored in the text form (quote, backslash, line break)."""
    rows = records.select("term", F.explode("postings").alias("doc_id", "weight"))
    return rows.where(~st.id_writable("doc_id"))


def write_index(spark: SparkSession, records: DataFrame, path: str, fmt: str) -> None:
    """Store index records ``term, postings`` (map doc_id -> weight).

    The text form leaves out ids it cannot quote; store those with
    :func:`unwritable_postings` separately.
    """
    _check(fmt)
    if fmt == "text":
        entries = F.filter(F.sort_array(F.map_entries("postings")), lambda e: st.id_writable(e["key"]))
        entries = F.transform(entries, lambda e: F.struct(e["key"].alias("doc_id"), e["value"].alias("weight")))
        lines = (records.select("term", entries.alias("_e")).where(F.size("_e") > 0)
                 .select(st.format_index_line("term", "_e").alias("value")))
        files.write_new(spark, path, lambda p: lines.write.text(p))
    else:
        _write_columns(spark, records.select(F.col("term").alias("_1"), F.col("postings").alias("_2")), path, fmt)


def index_lines_to_rows(lines: DataFrame, column: str = "line") -> DataFrame:
    """``term, doc_id, weight`` of every readable index line; other lines yield nothing.

    The term is taken before the entries become rows, so a long line is searched for it once.
    """
    return (lines.where(st.index_line_readable(column))
            .select(st.index_line_term(column).alias("term"), st.index_line_entries(column).alias("_e"))
            .select("term", F.explode("_e").alias("_e"))
            .select("term", F.col("_e.doc_id").alias("doc_id"), F.col("_e.weight").alias("weight")))


def index_store_to_rows(store: DataFrame) -> DataFrame:
    """``term, doc_id, weight`` of a columnar index, columns bound by position."""
    first, second = store.columns[:2]
    return store.select(F.col(first).alias("term"), F.explode(F.col(second)).alias("doc_id", "weight"))


def read_index_rows(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """The postings of a stored index as ``term, doc_id, weight`` rows."""
    _check(fmt)
    if fmt == "text":
        return index_lines_to_rows(spark.read.text(path), "value")
    return index_store_to_rows(_read_columns(spark, path, fmt))


# ---------------------------------------------------------------- scores

def write_scores(spark: SparkSession, pairs: DataFrame, path: str, fmt: str) -> None:
    """Store pair scores ``doc_a, doc_b, similarity`` under the key ``doc_a:doc_b``."""
    _check(fmt)
    key = st.pair_key("doc_a", "doc_b")
    if fmt == "text":
        lines = pairs.select(st.format_score_line(key, "similarity").alias("value"))
        files.write_new(spark, path, lambda p: lines.write.option("compression", "gzip").text(p))
    else:
        _write_columns(spark, pairs.select(key.alias("_1"), F.col("similarity").alias("_2")), path, fmt)


def score_lines_to_rows(lines: DataFrame, column: str = "line") -> DataFrame:
    """``pair_key, similarity`` of every readable score line."""
    return (lines.where(st.score_line_readable(column))
            .select(st.score_line_key(column).alias("pair_key"),
                    st.score_line_value(column).alias("similarity")))


def read_score_rows(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    _check(fmt)
    if fmt == "text":
        return score_lines_to_rows(spark.read.text(path), "value")
    df = _read_columns(spark, path, fmt)
    return df.select(F.col("_1").alias("pair_key"), F.col("_2").cast("double").alias("similarity"))
