"""Vocabulary selection and word-list files.

A vocabulary is ranked from per-document term counts after removing stop
words and all-digit terms.  ``rank_by="max"`` scores a term by its highest
count in any single document, ``"sum"`` by its corpus total.  Ties break on the
term in code-point order, and the top ``n`` are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import stored_text as st
from tessera.functions import text as tx


def top_vocabulary(counts: DataFrame, stop_words: DataFrame, n: int = 1000, rank_by: str = "max") -> DataFrame:
    """``term, score, rank`` of the best ``n`` candidate terms (rank 1, 2, ... without gaps).

    ``stop_words`` is a one-column frame of words (``word``); it is applied as an
    anti-join, so its size is not limited.  The cut is a top-k
    (``TakeOrderedAndProject``), and ranks are numbered after the cut, over at
    most ``n`` rows.
    """
    agg = {"max": F.max, "sum": F.sum}.get(rank_by)
    if agg is None:
        raise ValueError(f"unknown rank_by {rank_by!r}; use 'max' or 'sum'")
    stop = stop_words.select(F.col("word").alias("term")).distinct()
    scored = (counts.where(~tx.is_all_digits("term"))
              .groupBy("term").agg(agg("n").cast("long").alias("score"))
              .join(stop, "term", "left_anti"))
    top = scored.orderBy(F.desc("score"), F.asc("term")).limit(n)
    order = Window.orderBy(F.desc("score"), F.asc("term"))
    return top.withColumn("rank", F.row_number().over(order).cast("int"))


def vocabulary_from_lines(lines: DataFrame) -> DataFrame:
    """The distinct words of a stored word-list file (one ``(u'word', count)`` per line)."""
    return (lines.select(st.vocabulary_line_term("line").alias("term"))
            .where(F.col("term").isNotNull()).distinct())


def vocabulary_file_lines(vocab: DataFrame) -> DataFrame:
    """``rank, line`` with ``line = (u'TERM', SCORE)``, the stored word-list form."""
    return vocab.select("rank", st.format_vocabulary_line("term", "score").alias("line"))
