"""Corpus operators: current file versions, document ids and lines.

A corpus arrives as deliveries ``(path, modified_at, content)``; a path can be
delivered again with new content.  The *current corpus* holds the newest
version of every path, and a document id is the base name of its path (files
in different folders can share one).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import text as tx


def latest_versions(deliveries: DataFrame, id_from: str = "name") -> DataFrame:
    """The newest delivery of every path: ``path, doc_id, modified_at, content, n_deliveries``.

    One aggregation on ``path``; a late delivery carrying an older ``modified_at``
    never wins.  ``n_deliveries`` counts all rows of the path, copies included.
    The document id is the base name (``id_from="name"``; files in different
    folders with one name then count as one document) or the whole path
    (``id_from="path"``).
    """
    if id_from not in ("name", "path"):
        raise ValueError(f"unknown id_from {id_from!r}; use 'name' or 'path'")
    doc_id = tx.doc_id_from_path("path") if id_from == "name" else F.col("path")
    return (deliveries.groupBy("path")
            .agg(F.max("modified_at").alias("modified_at"),
                 F.max_by("content", "modified_at").alias("content"),
                 F.count(F.lit(1)).alias("n_deliveries"))
            .select("path", doc_id.alias("doc_id"), "modified_at", "content", "n_deliveries"))


def base_name_collisions(current: DataFrame) -> DataFrame:
    """Document ids shared by two or more current paths, with the sorted paths."""
    return (current.groupBy("doc_id")
            .agg(F.count(F.lit(1)).alias("n_paths"), F.sort_array(F.collect_list("path")).alias("paths"))
            .where(F.col("n_paths") >= 2))


def corpus_lines(current: DataFrame, id_cols: tuple[str, ...] = ("path", "doc_id"),
                 text_col: str = "content") -> DataFrame:
    """One row per line of every file: ``*id_cols, line_no, line`` (line_no is 1-based)."""
    return (current.select(*id_cols, tx.line_parts(text_col).alias("_parts"))
            .select(*id_cols, F.posexplode(tx.drop_final_empty("_parts")).alias("_p", "line"))
            .select(*id_cols, (F.col("_p") + 1).cast("long").alias("line_no"), "line"))
