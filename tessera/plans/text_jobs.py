"""Corpus, token, vocabulary, postings and similarity jobs.

Tables: ``corpus_files`` (file deliveries), ``stop_words``, ``vocab_lines``
(a stored word list) and ``documents`` (one text per row).  All jobs start
from the *current corpus*, the newest delivery of every path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import stop_words as sw
from tessera.functions import text as tx
from tessera.operators import corpus as co
from tessera.operators import ordering
from tessera.operators import postings as po
from tessera.operators import similarity as si
from tessera.operators import tokens as tk
from tessera.operators import vocabulary as vo
from tessera.plans.common import job_output, table
from tessera.sources import files, text_files

VOCABULARY_SIZE = 1000
TOP_PAIRS = 10
REPORT_STRIDE = 10


# ---------------------------------------------------------------- inputs

def current_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input helper: the newest delivery of every path of ``corpus_files``."""
    return co.latest_versions(table(spark, tables_dir, "corpus_files"))


def stop_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input helper: the ``word`` column of ``stop_words``."""
    return table(spark, tables_dir, "stop_words").select("word")


def _lines(spark, tables_dir) -> DataFrame:
    return co.corpus_lines(current_corpus(spark, tables_dir))


def _split_counts(spark, tables_dir, mode="first") -> DataFrame:
    return tk.split_term_counts(_lines(spark, tables_dir), stop_table(spark, tables_dir), mode)


def _squash_counts(spark, tables_dir) -> DataFrame:
    return tk.squash_term_counts(current_corpus(spark, tables_dir))


def _lengths(spark, tables_dir) -> DataFrame:
    cur = current_corpus(spark, tables_dir)
    split = tk.split_term_counts(co.corpus_lines(cur), stop_table(spark, tables_dir))
    return tk.doc_lengths(cur, split, tk.squash_term_counts(cur))


def _stored_vocabulary(spark, tables_dir) -> DataFrame:
    return vo.vocabulary_from_lines(table(spark, tables_dir, "vocab_lines"))


def _tf_postings(spark, tables_dir) -> DataFrame:
    return po.tf_postings(_split_counts(spark, tables_dir), _stored_vocabulary(spark, tables_dir))


def _peak_vocabulary(spark, tables_dir) -> DataFrame:
    return vo.top_vocabulary(_squash_counts(spark, tables_dir), stop_table(spark, tables_dir),
                             VOCABULARY_SIZE, "max")


def _squash_postings(spark, tables_dir) -> tuple[DataFrame, DataFrame]:
    """Squash postings over the peak vocabulary, and the lengths of every document.

    The squash counts feed the lengths, the vocabulary and the postings, so
    they are stored once under the checkpoint folder instead of tokenizing the
    corpus three times.
    """
    cur = current_corpus(spark, tables_dir)
    squash = files.materialize(spark, tk.squash_term_counts(cur), "squash_counts")
    lengths = tk.squash_lengths(cur, squash)
    vocab = vo.top_vocabulary(squash, stop_table(spark, tables_dir), VOCABULARY_SIZE, "max")
    post = po.postings_with_lengths(squash, lengths, "len_squash", F.broadcast(vocab.select("term")))
    return post, lengths


# ---------------------------------------------------------------- corpus

def corpus_latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current corpus: newest version of every path, with its document id."""
    return current_corpus(spark, tables_dir)


def corpus_file_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every file of a corpus folder with its path, document id and whole text."""
    return text_files.read_corpus_folder(spark, folder)


def base_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document ids (file base names) that two or more current files map to."""
    return co.base_name_collisions(current_corpus(spark, tables_dir))


def corpus_line_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every current file, with its 1-based line number."""
    return _lines(spark, tables_dir)


def tokens_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split tokens per line, with the first occurrence of each stop word removed."""
    return tk.split_token_rows(_lines(spark, tables_dir), stop_table(spark, tables_dir))


def term_counts_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term counts per document: split tokens, first-per-line stop-word removal."""
    return _split_counts(spark, tables_dir)


def term_counts_stop_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term counts per document with every stop-word occurrence removed."""
    return _split_counts(spark, tables_dir, "all")


def term_counts_squash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term counts per document under the squash tokenizer, nothing removed."""
    return _squash_counts(spark, tables_dir)


def doc_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document under both tokenizers."""
    return _lengths(spark, tables_dir)


def doc_term_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's (term, n) entries as one list sorted by term."""
    return tk.doc_term_lists(_split_counts(spark, tables_dir))


# ---------------------------------------------------------------- vocabulary

def vocabulary_top_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1,000 best squash terms by highest count in a single document."""
    return _peak_vocabulary(spark, tables_dir)


def vocabulary_top_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1,000 best squash terms by total corpus count."""
    return vo.top_vocabulary(_squash_counts(spark, tables_dir), stop_table(spark, tables_dir),
                             VOCABULARY_SIZE, "sum")


def vocabulary_top_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1,000 best split terms by highest count in a single document."""
    return vo.top_vocabulary(_split_counts(spark, tables_dir), stop_table(spark, tables_dir),
                             VOCABULARY_SIZE, "max")


def vocabulary_file_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The terms of the stored word-list file."""
    return _stored_vocabulary(spark, tables_dir)


def vocabulary_file_build(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the peak vocabulary as a word-list text file (``<output>/words``), one line per term
    in rank order; returns ``rank, line``."""
    lines = vo.vocabulary_file_lines(_peak_vocabulary(spark, tables_dir))
    with job_output(spark, "vocabulary_file_build", output) as out:
        lines.write.parquet(out.stage("ranked"))
        ranked = spark.read.parquet(out.stage("ranked"))
        # At most the vocabulary size (a top-k cut): one ordered text file.
        ranked.coalesce(1).sortWithinPartitions("rank").select(F.col("line").alias("value")).write.text(out.stage("words"))
    return spark.read.parquet(out.done("ranked"))


# ---------------------------------------------------------------- postings

def tf_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term-frequency postings of the stored word list's terms."""
    return _tf_postings(spark, tables_dir)


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One map from document id to weight per vocabulary term."""
    return po.inverted_index(_tf_postings(spark, tables_dir))


def posting_list_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, total count and generated pairs per vocabulary term."""
    return po.posting_list_lengths(_tf_postings(spark, tables_dir))


def dense_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A squash weight for every document and every peak-vocabulary term, zeros included."""
    cur = current_corpus(spark, tables_dir)
    squash = files.materialize(spark, tk.squash_term_counts(cur), "squash_counts")
    vocab = files.materialize(spark, vo.top_vocabulary(squash, stop_table(spark, tables_dir), VOCABULARY_SIZE, "max"),
                              "vocabulary")
    return po.dense_index(tk.squash_lengths(cur, squash), squash, vocab)


# ---------------------------------------------------------------- similarity

def pair_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document pair sharing a stored-vocabulary term, with its dot-product score."""
    return si.pair_similarity(_tf_postings(spark, tables_dir))


def pair_similarity_squash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs sharing a peak-vocabulary squash term, with their dot-product score."""
    post, _ = _squash_postings(spark, tables_dir)
    return si.pair_similarity(post)


def _split_vocab_postings(counts: DataFrame, stop: DataFrame) -> DataFrame:
    """Postings of the corpus-derived split vocabulary (``counts`` is read twice: store it first)."""
    vocab = vo.top_vocabulary(counts, stop, VOCABULARY_SIZE, "max")
    return po.tf_postings(counts, F.broadcast(vocab.select("term")))


def top_similar_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most alike document pairs, vocabulary derived from the corpus itself."""
    counts = files.materialize(spark, _split_counts(spark, tables_dir), "split_counts")
    post = _split_vocab_postings(counts, stop_table(spark, tables_dir))
    return si.top_pairs(post, TOP_PAIRS)


def top_similar_pairs_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most alike rows of the ``documents`` table (ids compare as numbers).

    Stop words are Spark's default English list.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", F.col("text").alias("content"))
    lists = files.materialize(spark, tk.document_term_counts(docs, sw.ENGLISH), "document_terms")
    counts = lists.select("doc_id", "doc_len", F.explode("terms").alias("_e")).select("doc_id", "doc_len", "_e.*")
    stop = spark.createDataFrame([(w,) for w in sw.ENGLISH], "word string")
    vocab = vo.top_vocabulary(counts, stop, VOCABULARY_SIZE, "max")
    return si.top_pairs(counts.join(F.broadcast(vocab.select("term")), "term", "left_semi"), TOP_PAIRS)


def top_match_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, its most similar partner (ties to the smallest id)."""
    return si.best_matches(_tf_postings(spark, tables_dir))


def dense_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every ordered pair of different documents, zeros included."""
    post, lengths = _squash_postings(spark, tables_dir)
    return si.dense_similarity(lengths, post)


def similarity_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dense matrix as one score list per document, ordered by partner id."""
    post, lengths = _squash_postings(spark, tables_dir)
    return si.similarity_rows(si.dense_similarity(lengths, post, as_lists=True), lengths)


def sampled_value_pairs(unordered: DataFrame, stride: int = REPORT_STRIDE, copies: int = 2) -> DataFrame:
    """Pairs whose score equals a stride-sampled score of the full matrix.

    The matrix lists each unordered pair ``copies`` times; sorted descending, the
    values at positions 1, 1 + stride, ... are sampled.  Scores are grouped by
    value, and a value is sampled when its run of positions holds such a position.
    """
    counts = unordered.groupBy("similarity").agg((F.count(F.lit(1)) * copies).alias("_c"))
    cum = ordering.with_prefix_sums(counts, [F.desc("similarity")], "_c")
    # Positions of this value: (cum - c, cum]; sampled when one of them is 1 mod stride.
    first = F.col("_cum") - F.col("_c")
    sampled = cum.where(F.floor((F.col("_cum") - 1) / stride) >= F.ceil(first / stride)).select("similarity")
    return unordered.join(sampled, "similarity", "left_semi")


def corpus_similarity_report(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """One-shot report: dense index and matrix, every tenth score from the top, and the
    unordered pairs carrying a sampled score.

    Stores ``dense_index``, ``dense_similarity`` and ``report`` (Parquet) under
    one output folder and returns the report rows.
    """
    cur = current_corpus(spark, tables_dir)
    squash = files.materialize(spark, tk.squash_term_counts(cur), "squash_counts")
    lengths = files.materialize(spark, tk.squash_lengths(cur, squash), "doc_lengths")
    vocab = files.materialize(spark, vo.top_vocabulary(squash, stop_table(spark, tables_dir), VOCABULARY_SIZE,
                                                       "max"), "vocabulary")
    post = po.postings_with_lengths(squash, lengths, "len_squash", F.broadcast(vocab.select("term")))
    with job_output(spark, "corpus_similarity_report", output) as out:
        po.dense_index(lengths, squash, vocab).write.parquet(out.stage("dense_index"))
        si.dense_similarity(lengths, post).write.parquet(out.stage("dense_similarity"))
        dense = spark.read.parquet(out.stage("dense_similarity"))
        unordered = dense.where(F.col("doc_a") < F.col("doc_b"))
        sampled_value_pairs(unordered).select("doc_a", "doc_b", "similarity").write.parquet(out.stage("report"))
    return spark.read.parquet(out.done("report"))


def top_similar_pairs_squash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most alike pairs under the whole-text rules: squash tokens, peak
    vocabulary, lengths counting every squash piece."""
    post, _ = _squash_postings(spark, tables_dir)
    return si.top_pairs(post, TOP_PAIRS)


def dense_sorted_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every score of the dense matrix (each ordered pair of different documents) in
    ascending order, ties by doc_a then doc_b, with its 1-based position."""
    dense = files.materialize(spark, dense_similarity(spark, tables_dir), "dense_similarity")
    pos = ordering.with_positions(dense, [F.asc("similarity"), F.asc("doc_a"), F.asc("doc_b")])
    return pos.select("position", "doc_a", "doc_b", "similarity")


TOP_PARTNERS = 3


def top_partners_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's three most similar partners (stored word list), ranked; the
    bounded form of a full score row per document."""
    return si.top_partners(_tf_postings(spark, tables_dir), TOP_PARTNERS)


KEYWORDS = 10


def document_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten terms that most set each document apart from the rest of the corpus."""
    counts = files.materialize(spark, _split_counts(spark, tables_dir), "split_counts")
    paths = table(spark, tables_dir, "corpus_files", spread_small=False).select(tx.doc_id_from_path("path").alias("doc_id"))
    return tk.keywords(counts, paths.distinct().count(), stop_table(spark, tables_dir), KEYWORDS)
