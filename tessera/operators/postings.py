"""Term-frequency postings and inverted indexes.

The long form ``term, doc_id, n, doc_len, weight`` is the working form; maps
appear only in the stored index.  ``weight = n / doc_len`` is plain term
frequency, where ``doc_len`` counts every token of the document before the
vocabulary filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Records that a term's postings are dealt over in a bucketed index.
DOC_BUCKETS = 256


def tf_postings(counts: DataFrame, vocab_terms: DataFrame) -> DataFrame:
    """Postings of the vocabulary terms: ``term, doc_id, n, doc_len, weight``.

    ``doc_len`` is the document's total count over all its terms, in the
    vocabulary or not.  Counts are packed by document before the shuffle: its
    vocabulary terms as one list, all others as part of the total alone.  A
    document with no vocabulary term has no postings.
    """
    known = vocab_terms.select("term").distinct().withColumn("_known", F.lit(True))
    entry = F.when(F.col("_known"), F.struct("term", "n"))
    return (counts.join(known, "term", "left")
            .groupBy("doc_id").agg(F.sum("n").cast("long").alias("doc_len"), F.collect_list(entry).alias("_e"))
            .select("doc_id", "doc_len", F.explode("_e").alias("_e"))
            .select("_e.term", "doc_id", "_e.n", "doc_len", (F.col("_e.n") / F.col("doc_len")).alias("weight")))


def postings_with_lengths(counts: DataFrame, lengths: DataFrame, len_col: str, vocab_terms: DataFrame) -> DataFrame:
    """As :func:`tf_postings`, with lengths taken from a ``doc_id, <len_col>`` table.

    Stored counts look small on disk but not in memory: they are never broadcast.
    """
    terms = vocab_terms.select("term").distinct()
    return (counts.join(terms, "term", "left_semi").hint("merge")
            .join(lengths.select("doc_id", F.col(len_col).alias("doc_len")), "doc_id")
            .select("term", "doc_id", "n", "doc_len", (F.col("n") / F.col("doc_len")).alias("weight")))


def inverted_index(postings: DataFrame) -> DataFrame:
    """One ``term, postings`` row per term, ``postings`` a map from doc_id to weight."""
    entries = F.sort_array(F.collect_list(F.struct("doc_id", "weight")))
    return postings.groupBy("term").agg(F.map_from_entries(entries).alias("postings"))


def bucketed_index(postings: DataFrame, buckets: int = DOC_BUCKETS) -> DataFrame:
    """``term, postings`` rows, one per term and hash bucket of doc_id, so common terms fill no single row."""
    entries = F.sort_array(F.collect_list(F.struct("doc_id", "weight")))
    return (postings.groupBy("term", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).alias("_bucket"))
            .agg(F.map_from_entries(entries).alias("postings")).drop("_bucket"))


def explode_index(index: DataFrame, term_col: str = "term", map_col: str = "postings") -> DataFrame:
    """``term, doc_id, weight`` rows of a stored index (one per map entry)."""
    return index.select(F.col(term_col).alias("term"), F.explode(map_col).alias("doc_id", "weight"))


def posting_list_lengths(postings: DataFrame) -> DataFrame:
    """Per term: documents, total count and the unordered pairs it contributes."""
    return (postings.groupBy("term")
            .agg(F.count(F.lit(1)).alias("n_docs"), F.sum("n").cast("long").alias("total_n"))
            .withColumn("n_pairs", F.expr("n_docs * (n_docs - 1) DIV 2")))


def dense_index(lengths: DataFrame, counts: DataFrame, vocab: DataFrame, len_col: str = "len_squash") -> DataFrame:
    """A weight for every document and every vocabulary term: ``doc_id, term, rank, weight``.

    Each document's counts of vocabulary terms become one list in rank order,
    whose gaps are filled with zeros in place, so no cell of the table is
    shuffled.  The vocabulary (``V`` terms of ranks ``1..V``, bounded by its cut;
    read three times) is broadcast.  Absent terms weigh 0, as do all terms of a
    document of length 0.
    """
    v = vocab.count()
    words = F.broadcast(vocab.select(F.col("rank").cast("int").alias("rank"), "term"))
    lists = (counts.join(words, "term").groupBy("doc_id")
             .agg(F.sort_array(F.collect_list(F.struct("rank", F.col("n").cast("long").alias("n")))).alias("_e")))
    # One entry past the last rank fills the gap at the end.
    end = F.array(F.struct(F.lit(v + 1).alias("rank"), F.lit(0).cast("long").alias("n")))
    # The lists of all documents look as small as the stored counts they come from: they are never broadcast.
    docs = (lengths.select("doc_id", F.col(len_col).alias("_len")).join(lists.hint("merge"), "doc_id", "left")
            .select("doc_id", "_len", F.when(F.col("_e").isNull(), end).otherwise(F.concat("_e", end)).alias("_e")))
    e_ = F.col("_e")

    def with_gap(entry: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get(e_, i - 1)["rank"]).otherwise(0)
        return F.transform(F.sequence(before + 1, entry["rank"]), lambda rank: F.struct(
            rank.alias("rank"), F.when(rank == entry["rank"], entry["n"]).otherwise(0).alias("n")))

    cells = docs.select("doc_id", "_len", F.explode(F.flatten(F.transform(e_, with_gap))).alias("_c"))
    weight = F.when((F.col("_c.n") > 0) & (F.col("_len") > 0), F.col("_c.n") / F.col("_len")).otherwise(F.lit(0.0))
    return (cells.select("doc_id", F.col("_c.rank").alias("rank"), weight.alias("weight"))
            .join(words, "rank").select("doc_id", "term", "rank", "weight"))
