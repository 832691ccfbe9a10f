"""Index build and stored-index jobs.

Index builds run corpus -> term counts -> postings -> index records -> store
(text, Avro, plain or Snappy Parquet) and return the stored postings as read
back.  Similarity jobs read a stored index, score every pair of documents that
share a term and store the scores in the same format family.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import stored_text as st
from tessera.operators import corpus as co
from tessera.operators import postings as po
from tessera.operators import similarity as si
from tessera.operators import tokens as tk
from tessera.operators import vocabulary as vo
from tessera.plans import text_jobs, text_sql
from tessera.plans.common import job_output, table
from tessera.sources import files, stored, text_files

# A readable stored index line, as a DuckDB (RE2) pattern matched against the whole line.
_INDEX_LINE_RE = (r"\(u?''([^''\\]*)'', \{(?:u?''([^''\\]*)'': ([-+]?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)"
                  r"(?:, u?''([^''\\]*)'': ([-+]?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?))*)?\}\)")

# Reference SQL (DuckDB) for the rows of a stored text index.
INDEX_TEXT_SCAN_SQL = r"""
WITH ok AS (SELECT line FROM index_lines WHERE regexp_full_match(line, 'LINE_RE')),
e AS (
  SELECT regexp_extract(line, '^\(u?''([^''\\]*)''', 1) AS term,
         unnest(regexp_extract_all(line, 'u?''([^''\\]*)'': ([-+]?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)', 0)) AS entry
  FROM ok)
SELECT term, regexp_extract(entry, '^u?''([^''\\]*)''', 1) AS doc_id,
       CAST(regexp_extract(entry, ': (.*)$', 1) AS DOUBLE) AS weight
FROM e
""".replace("LINE_RE", _INDEX_LINE_RE)

# Reference SQL (DuckDB) for the unreadable lines of the stored text index and their reason.
INDEX_LINE_QUARANTINE_SQL = r"""
SELECT line, CASE WHEN regexp_full_match(line, '\s*') THEN 'blank'
                  WHEN contains(line, '\') THEN 'escape' ELSE 'malformed' END AS reason
FROM index_lines WHERE NOT regexp_full_match(line, 'LINE_RE')
""".replace("LINE_RE", _INDEX_LINE_RE)

# Reference SQL (DuckDB) for the rows of a stored columnar index.
INDEX_STORE_SCAN_SQL = """
SELECT _1 AS term, e.key AS doc_id, e.value AS weight
FROM (SELECT _1, unnest(map_entries(_2)) AS e FROM index_store)
"""

# Reference SQL (DuckDB) for pair scores from the stored text index (weights of a repeated
# (term, id) added; each pair of different ids in a term's postings adds w_a * w_b).
SIMILARITY_FROM_TEXT_INDEX_SQL = "WITH rows AS (" + INDEX_TEXT_SCAN_SQL + """),
summed AS (SELECT term, doc_id, sum(weight) AS w FROM rows GROUP BY term, doc_id)
SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, sum(a.w * b.w) AS similarity
FROM summed a JOIN summed b ON a.term = b.term AND a.doc_id < b.doc_id GROUP BY a.doc_id, b.doc_id
"""

# Reference SQL (DuckDB) for pair scores from the stored columnar index (null weights add nothing).
SIMILARITY_FROM_STORE_SQL = "WITH rows AS (" + INDEX_STORE_SCAN_SQL + """),
summed AS (SELECT term, doc_id, coalesce(sum(weight), 0) AS w FROM rows GROUP BY term, doc_id)
SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, sum(a.w * b.w) AS similarity
FROM summed a JOIN summed b ON a.term = b.term AND a.doc_id < b.doc_id GROUP BY a.doc_id, b.doc_id
"""

# Reference SQL (DuckDB) for the rows of the merged index (new weight wins).
INDEX_MERGE_SQL = "WITH old_rows AS (" + INDEX_TEXT_SCAN_SQL + "), new_rows AS (" + INDEX_STORE_SCAN_SQL + """),
o AS (SELECT term, doc_id, sum(coalesce(weight, 0)) AS w FROM old_rows GROUP BY term, doc_id),
n AS (SELECT term, doc_id, sum(coalesce(weight, 0)) AS w FROM new_rows GROUP BY term, doc_id)
SELECT coalesce(n.term, o.term) AS term, coalesce(n.doc_id, o.doc_id) AS doc_id,
       CASE WHEN n.term IS NOT NULL THEN n.w ELSE o.w END AS weight
FROM o FULL OUTER JOIN n ON o.term = n.term AND o.doc_id = n.doc_id
"""

# Reference SQL (DuckDB) for the text index converted to one posting map per term.
INDEX_TEXT_TO_PARQUET_SQL = "WITH rows AS (" + INDEX_TEXT_SCAN_SQL + """),
summed AS (SELECT term, doc_id, sum(weight) AS w FROM rows GROUP BY term, doc_id)
SELECT term, map(list(doc_id), list(w)) AS postings FROM summed GROUP BY term
"""

# ---------------------------------------------------------------- builds

def build_index(spark: SparkSession, tables_dir: str, fmt: str, output: str | None = None) -> DataFrame:
    """Build the term-frequency index of the current corpus and store it as ``fmt``.

    Stores the index under ``<output>/index`` (text form: ids that cannot be
    quoted go to ``<output>/rejected``) and returns the postings read back from
    the stored index: ``term, doc_id, weight``.
    """
    postings = files.materialize(spark, text_jobs.tf_postings(spark, tables_dir), "tf_postings")
    records = po.inverted_index(postings)
    with job_output(spark, f"index_build_{fmt}", output) as out:
        if fmt == "text":
            stored.unwritable_postings(records).write.parquet(out.stage("rejected"))
        stored.write_index(spark, records, out.stage("index"), fmt)
    return stored.read_index_rows(spark, out.done("index"), fmt)


def build_index_from_folder(spark: SparkSession, corpus: str, word_list: str, stop_words: str, output: str,
                            fmt: str = "parquet") -> DataFrame:
    """Build the term-frequency index of a folder of text files and store it under ``output``.

    ``corpus`` is a corpus folder (:func:`tessera.sources.text_files.read_corpus_folder`),
    ``word_list`` a stored word-list file and ``stop_words`` a file of one stop word a
    line.  ``output`` must not exist.  A term has one record for each hash bucket of
    its documents, so no record grows with the corpus.  Returns the stored postings
    as read back: ``term, doc_id, weight``.
    """
    if files.path_exists(spark, output):
        raise files.OutputExistsError(f"output path already exists: {output}")
    lines = co.corpus_lines(text_files.read_corpus_folder(spark, corpus))
    vocabulary = vo.vocabulary_from_lines(spark.read.text(word_list).withColumnRenamed("value", "line"))
    counts = tk.split_term_counts(lines, spark.read.text(stop_words))
    stored.write_index(spark, po.bucketed_index(po.tf_postings(counts, vocabulary)), output, fmt)
    return stored.read_index_rows(spark, output, fmt)


def index_build_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole index job stored as text lines ``(u'term', {u'doc': weight, ...})``."""
    return build_index(spark, tables_dir, "text")


def index_build_avro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole index job stored as Avro records ``_1`` term, ``_2`` map."""
    return build_index(spark, tables_dir, "avro")


def index_build_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole index job stored as uncompressed Parquet."""
    return build_index(spark, tables_dir, "parquet")


def index_build_parquet_snappy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole index job stored as Snappy-compressed Parquet."""
    return build_index(spark, tables_dir, "parquet_snappy")


# ---------------------------------------------------------------- stored index

def index_text_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows ``term, doc_id, weight`` of the stored text index; unreadable lines skipped."""
    return stored.index_lines_to_rows(table(spark, tables_dir, "index_lines"))


def index_line_quarantine(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Every unreadable line of the stored text index with its reason, stored as Parquet."""
    lines = table(spark, tables_dir, "index_lines")
    bad = lines.select("line", st.index_line_reason("line").alias("reason")).where(F.col("reason").isNotNull())
    with job_output(spark, "index_line_quarantine", output) as out:
        bad.write.parquet(out.stage("quarantine"))
    return spark.read.parquet(out.done("quarantine"))


def index_store_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows ``term, doc_id, weight`` of the stored columnar index."""
    return stored.index_store_to_rows(table(spark, tables_dir, "index_store"))


def _summed(rows: DataFrame) -> DataFrame:
    """One weight per (term, doc_id): repeats added, null counted as 0."""
    return rows.groupBy("term", "doc_id").agg(F.sum(F.coalesce("weight", F.lit(0.0))).alias("weight"))


def index_text_to_parquet(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Convert the stored text index into Snappy Parquet records ``_1`` term, ``_2`` map.

    Returns the stored records as ``term, postings``.
    """
    rows = _summed(index_text_scan(spark, tables_dir))
    with job_output(spark, "index_text_to_parquet", output) as out:
        stored.write_index(spark, po.inverted_index(rows), out.stage("index"), "parquet_snappy")
    back = spark.read.parquet(out.done("index"))
    return back.select(F.col("_1").alias("term"), F.col("_2").alias("postings"))


def merge_index_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert ``new`` postings into ``old``: the new weight wins where both have a pair."""
    o = _summed(old).withColumnRenamed("weight", "w_old")
    n = _summed(new).withColumnRenamed("weight", "w_new").withColumn("_in_new", F.lit(True))
    return (o.join(n, ["term", "doc_id"], "full_outer")
            .select("term", "doc_id",
                    F.when(F.col("_in_new"), F.col("w_new")).otherwise(F.col("w_old")).alias("weight")))


def index_merge(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Upsert the stored columnar index into the stored text index; store as Snappy Parquet.

    A term has one stored record per hash bucket of its document ids.  Returns the merged postings ``term, doc_id, weight`` read back from the store.
    """
    merged = merge_index_rows(index_text_scan(spark, tables_dir), index_store_scan(spark, tables_dir))
    with job_output(spark, "index_merge", output) as out:
        stored.write_index(spark, po.bucketed_index(merged), out.stage("index"), "parquet_snappy")
    return stored.read_index_rows(spark, out.done("index"), "parquet_snappy")


# ---------------------------------------------------------------- similarity from a stored index

def _quarantine(lines: DataFrame, column: str) -> DataFrame:
    return (lines.select(F.col(column).alias("line"), st.index_line_reason(column).alias("reason"))
            .where(F.col("reason").isNotNull()))


def _score_and_store(spark: SparkSession, rows: DataFrame, fmt: str, label: str, output: str | None,
                     bad_lines: DataFrame | None = None) -> DataFrame:
    """Score the pairs of stored-index rows; store scores (and skipped lines) under one output."""
    with job_output(spark, label, output) as out:
        if bad_lines is not None:
            bad_lines.write.parquet(out.stage("quarantine"))
        si.weighted_pair_similarity(rows).write.parquet(out.stage("pairs"))
        stored.write_scores(spark, spark.read.parquet(out.stage("pairs")), out.stage("scores"), fmt)
    return spark.read.parquet(out.done("pairs"))


def similarity_from_index(spark: SparkSession, index_path: str, fmt: str, output: str | None = None) -> DataFrame:
    """Score every document pair sharing a term of a stored index; store the scores as ``fmt``.

    Unreadable lines of a text index are stored under ``<output>/quarantine``;
    scores go to ``<output>/scores`` (and as columns to ``<output>/pairs``) and
    are returned as ``doc_a, doc_b, similarity``.
    """
    bad = _quarantine(spark.read.text(index_path), "value") if fmt == "text" else None
    rows = stored.read_index_rows(spark, index_path, fmt)
    return _score_and_store(spark, rows, fmt, f"similarity_from_{fmt}", output, bad)


def similarity_from_text_index(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Whole similarity job over the stored text index, scores stored as text."""
    lines = table(spark, tables_dir, "index_lines")
    return _score_and_store(spark, stored.index_lines_to_rows(lines), "text", "similarity_from_text", output,
                            _quarantine(lines, "line"))


def _similarity_from_store(spark: SparkSession, store_df: DataFrame, fmt: str, output: str | None = None) -> DataFrame:
    return _score_and_store(spark, stored.index_store_to_rows(store_df), fmt, f"similarity_from_{fmt}", output)


def similarity_from_parquet_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole similarity job over the stored Parquet index, scores stored uncompressed."""
    return _similarity_from_store(spark, table(spark, tables_dir, "index_store", spread_small=False), "parquet")


def similarity_from_snappy_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole similarity job over the stored Snappy Parquet index, scores stored with Snappy."""
    return _similarity_from_store(spark, table(spark, tables_dir, "index_store", spread_small=False),
                                  "parquet_snappy")


ARCHIVE_MATCHES = 10

# Reference SQL (DuckDB) for each current document's ten most similar documents of the stored index.
ARCHIVE_MATCHES_SQL = "WITH post AS (" + text_sql.TF_POSTINGS_SQL + "), stored AS (" + INDEX_STORE_SCAN_SQL + """),
archive AS (SELECT term, doc_id, sum(weight) AS w FROM stored WHERE weight IS NOT NULL GROUP BY term, doc_id),
s AS (SELECT p.doc_id, a.doc_id AS archive_id, sum(p.weight * a.w) AS similarity
      FROM post p JOIN archive a ON p.term = a.term GROUP BY p.doc_id, a.doc_id)
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY round(similarity, 15) DESC, archive_id)::INT AS rank,
       archive_id, similarity
FROM s QUALIFY rank <= 10
"""


def archive_matches_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document of the current corpus, its ten most similar documents of an archive
    known only by its stored index."""
    archive = index_store_scan(spark, tables_dir)
    found = si.best_weighted_matches(text_jobs.tf_postings(spark, tables_dir), archive, ARCHIVE_MATCHES)
    return found.withColumnRenamed("match_id", "archive_id")
