"""Reports over stored pair scores (the ``score_lines`` table of text score lines).

Keys are kept whole (``docA:docB``): a ``:`` inside a document name makes the
split ambiguous.  Positions come from a range-partitioned numbering, never a
single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import ordering
from tessera.plans.common import table
from tessera.sources import stored

STRIDE = 10
TOP = 10

_READABLE = r"""
WITH ok AS (
  SELECT DISTINCT regexp_extract(line, '^\(u?''([^''\\]*)'', ', 1) AS pair_key,
         CAST(regexp_extract(line, ', ([-+]?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)\)$', 1) AS DOUBLE) AS similarity
  FROM score_lines
  WHERE regexp_full_match(line, '\(u?''([^''\\]*)'', ([-+]?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)\)'))
"""

# Reference SQL (DuckDB) for the readable stored scores.
SCORE_TEXT_SCAN_SQL = _READABLE + "SELECT pair_key, similarity FROM ok"

# Reference SQL (DuckDB) for the stored scores in ascending order with positions.
SORTED_SCORES_SQL = _READABLE + """
SELECT row_number() OVER (ORDER BY similarity, pair_key)::BIGINT AS position, pair_key, similarity FROM ok
"""

# Reference SQL (DuckDB) for every tenth stored score from the highest.
STRIDE_SAMPLE_SCORES_SQL = _READABLE + """,
pos AS (SELECT row_number() OVER (ORDER BY similarity DESC, pair_key)::BIGINT AS position, pair_key, similarity FROM ok)
SELECT position, pair_key, similarity FROM pos WHERE (position - 1) % 10 = 0
"""

# Reference SQL (DuckDB) for the stored pairs carrying a sampled score.
PAIRS_WITH_SAMPLED_SCORES_SQL = _READABLE + """,
pos AS (SELECT row_number() OVER (ORDER BY similarity DESC, pair_key) AS position, similarity FROM ok)
SELECT pair_key, similarity FROM ok
WHERE similarity IN (SELECT similarity FROM pos WHERE (position - 1) % 10 = 0)
"""

# Reference SQL (DuckDB) for the ten highest stored scores.
TOP_PAIRS_FROM_STORED_SCORES_SQL = _READABLE + """
SELECT row_number() OVER (ORDER BY similarity DESC, pair_key)::INTEGER AS rank, pair_key, similarity
FROM ok ORDER BY similarity DESC, pair_key LIMIT 10
"""


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.score_lines_to_rows(table(spark, tables_dir, "score_lines")).distinct()


def stride_sample(scores: DataFrame, stride: int = STRIDE) -> DataFrame:
    """Rows at positions 1, 1 + stride, ... counted from the highest score."""
    pos = ordering.with_positions(scores, [F.desc("similarity"), F.asc("pair_key")])
    return pos.where((F.col("position") - 1) % stride == 0).select("position", "pair_key", "similarity")


def score_text_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ``pair_key, similarity`` rows of the readable stored score lines."""
    return _scores(spark, tables_dir)


def sorted_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored scores in ascending order (ties by key) with their 1-based position."""
    pos = ordering.with_positions(_scores(spark, tables_dir), [F.asc("similarity"), F.asc("pair_key")])
    return pos.select("position", "pair_key", "similarity")


def stride_sample_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tenth stored score counted from the highest."""
    return stride_sample(_scores(spark, tables_dir))


def pairs_with_sampled_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored pairs whose score equals a stride-sampled score (ties included)."""
    scores = _scores(spark, tables_dir)
    sampled = stride_sample(scores).select("similarity").distinct()
    return scores.join(sampled, "similarity", "left_semi").select("pair_key", "similarity")


def top_pairs_from_stored_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest stored scores with their keys (ties by key)."""
    top = _scores(spark, tables_dir).orderBy(F.desc("similarity"), F.asc("pair_key")).limit(TOP)
    w = Window.orderBy(F.desc("similarity"), F.asc("pair_key"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "pair_key", "similarity")
