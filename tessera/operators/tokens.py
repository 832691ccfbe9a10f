"""Tokens, term counts and document lengths.

``split`` counts come from lines (stop words are removed per line), ``squash``
counts from whole texts.  Counting is one ``groupBy(doc_id, term)`` whose
partial aggregate runs before the shuffle, so only distinct (document, term)
pairs per input split cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import stop_words as sw
from tessera.functions import text as tx
from tessera.operators import corpus as co


def split_token_rows(lines: DataFrame, stop_words: DataFrame | Sequence[str],
                     id_cols: tuple[str, ...] = ("path", "doc_id", "line_no"),
                     most_inline: int = sw.MAX_INLINE_STOP_WORDS) -> DataFrame:
    """One row per remaining token: ``*id_cols, token_no, token`` (token_no is 1-based per line).

    Each line loses the first occurrence of every stop word it holds.  A list of
    up to ``most_inline`` words is tested inside each line's row; a longer one is
    joined to the tokens, which are then numbered again per line (``id_cols``
    must tell lines apart).
    """
    words = sw.word_table(lines.sparkSession, stop_words)
    inline = sw.inline_words(words, most_inline)
    tokens = lines.select(*id_cols, tx.split_tokens("line").alias("_t"))
    if inline is not None:
        return (tokens.select(*id_cols, F.posexplode(tx.drop_stop_words(F.col("_t"), inline)).alias("_p", "token"))
                .select(*id_cols, (F.col("_p") + 1).alias("token_no"), "token"))
    line = Window.partitionBy(*id_cols)
    return (tokens.select(*id_cols, F.posexplode("_t").alias("_p", "token"))
            .join(words.select(F.col("word").alias("token"), F.lit(True).alias("_stop")), "token", "left")
            .withColumn("_nth", F.row_number().over(Window.partitionBy(*id_cols, "token").orderBy("_p")))
            .where(F.col("_stop").isNull() | (F.col("_nth") > 1))
            .select(*id_cols, F.row_number().over(line.orderBy("_p")).alias("token_no"), "token"))


def split_term_counts(lines: DataFrame, stop_words: DataFrame | Sequence[str], stop_mode: str = "first",
                      doc_col: str = "doc_id") -> DataFrame:
    """``doc_id, term, n`` under the split tokenizer; files sharing a doc id add up.

    ``stop_mode="first"`` takes one occurrence of every stop word from each line
    that holds it, ``"all"`` takes every occurrence and ``"none"`` takes nothing.
    A term's lines are counted along with its occurrences (each line's tokens are
    sorted, so its first one of a kind is known), and the stop words are joined to
    the finished counts: a stop list of any size works, and only counts meet it.
    """
    if stop_mode not in ("first", "all", "none"):
        raise ValueError(f"unknown stop mode {stop_mode!r}; use 'first', 'all' or 'none'")
    t_ = F.col("_t")
    marked = F.transform(t_, lambda t, i: F.struct(
        t.alias("term"), F.when((i > 0) & (F.get(t_, i - 1) == t), 0).otherwise(1).alias("first")))
    counts = (lines.select(F.col(doc_col).alias("doc_id"), F.sort_array(tx.split_tokens("line")).alias("_t"))
              .select("doc_id", F.explode(marked).alias("_e"))
              .groupBy("doc_id", F.col("_e.term").alias("term"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("_e.first").alias("_lines")))
    if stop_mode == "none":
        return counts.drop("_lines")
    stop = sw.word_table(lines.sparkSession, stop_words).withColumnRenamed("word", "term")
    if stop_mode == "all":
        return counts.drop("_lines").join(stop, "term", "left_anti").select("doc_id", "term", "n")
    taken = F.when(F.col("_stop"), F.col("_lines")).otherwise(0)
    return (counts.join(stop.withColumn("_stop", F.lit(True)), "term", "left")
            .select("doc_id", "term", (F.col("n") - taken).alias("n")).where(F.col("n") > 0))


def document_term_counts(docs: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """``doc_id, doc_len, terms`` of whole texts (``doc_id, content``): :func:`split_term_counts` as one list a document.

    ``terms`` holds ``(term, n)`` and ``doc_len`` is the sum of ``n``.  A text's
    tokens are sorted and counted inside its row, so nothing is shuffled.  Only
    where ids repeat are their texts put together first.
    """
    if docs.groupBy("doc_id").count().where("count > 1").limit(1).count():
        docs = docs.groupBy("doc_id").agg(F.concat_ws("\n", F.collect_list("content")).alias("content"))
    stop = sorted(set(stop_words))

    def without_stops(line: Column) -> Column:
        return F.filter(line, lambda t, i: ~t.isin(stop) | ((i > 0) & (F.get(line, i - 1) == t)))

    t_, starts = F.col("_t"), F.col("_starts")
    lines = F.transform(tx.line_parts("content"), lambda line: F.sort_array(tx.split_tokens(line)))
    first = F.transform(t_, lambda t, i: F.when((i > 0) & (F.get(t_, i - 1) == t), None).otherwise(i))
    terms = F.transform(starts, lambda start, i: F.struct(
        F.get(t_, start).alias("term"),
        (F.coalesce(F.get(starts, i + 1), F.size(t_)) - start).cast("long").alias("n")))
    return (docs.select("doc_id", F.sort_array(F.flatten(F.transform(lines, without_stops))).alias("_t"))
            .select("doc_id", "_t", F.array_compact(first).alias("_starts"))
            .select("doc_id", F.size("_t").cast("long").alias("doc_len"), terms.alias("terms")))


def squash_term_counts(current: DataFrame, doc_col: str = "doc_id", text_col: str = "content") -> DataFrame:
    """``doc_id, term, n`` under the squash tokenizer, with no stop-word removal.

    Every line break is squash white space, so texts are cut into lines first
    and each line is tokenized on its own: the same pieces, without building
    one array of every piece of a long document.
    """
    lines = co.corpus_lines(current.select(F.col(doc_col).alias("doc_id"), F.col(text_col).alias("content")),
                            id_cols=("doc_id",))
    return (lines.select("doc_id", F.explode(tx.squash_tokens("line")).alias("term"))
            .groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("n")))


def doc_lengths(current: DataFrame, split_counts: DataFrame, squash_counts: DataFrame) -> DataFrame:
    """``doc_id, n_files, len_split, len_squash`` for every document, tokenless ones included."""
    docs = current.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_files"))
    ls = split_counts.groupBy("doc_id").agg(F.sum("n").alias("len_split"))
    lq = squash_counts.groupBy("doc_id").agg(F.sum("n").alias("len_squash"))
    return (docs.join(ls, "doc_id", "left").join(lq, "doc_id", "left")
            .select("doc_id", "n_files",
                    F.coalesce("len_split", F.lit(0)).cast("long").alias("len_split"),
                    F.coalesce("len_squash", F.lit(0)).cast("long").alias("len_squash")))


def squash_lengths(current: DataFrame, squash_counts: DataFrame) -> DataFrame:
    """``doc_id, len_squash`` for every document, tokenless ones included."""
    lengths = squash_counts.groupBy("doc_id").agg(F.sum("n").alias("len_squash"))
    return (current.select("doc_id").distinct().join(lengths, "doc_id", "left")
            .select("doc_id", F.coalesce("len_squash", F.lit(0)).cast("long").alias("len_squash")))


def doc_term_lists(counts: DataFrame) -> DataFrame:
    """Each document's ``(term, n)`` entries as one array sorted by term."""
    return (counts.groupBy("doc_id")
            .agg(F.sort_array(F.collect_list(F.struct("term", "n"))).alias("terms")))


def keywords(counts: DataFrame, n_docs: int, stop_words: DataFrame, k: int) -> DataFrame:
    """Each document's ``k`` terms of highest ``n / length * ln(n_docs / df)``: ``doc_id, rank, term, score``.

    Lengths count all of a document's terms; stop words (column ``word``) and
    numbers are then left out, as are terms that every document has.  Scores
    are rounded to 12 decimals and ties go to the smaller term.  ``counts`` is
    read twice: store it first.
    """
    length = F.sum("n").over(Window.partitionBy("doc_id"))
    rarity = (counts.groupBy("term").agg(F.count(F.lit(1)).alias("df")).where(~F.col("term").rlike(tx.ALL_DIGITS))
              .join(stop_words.select(F.col("word").alias("term")), "term", "left_anti")
              .select("term", F.ln(F.lit(n_docs) / F.col("df")).alias("_rarity")))
    best = Window.partitionBy("doc_id").orderBy(F.desc("score"), F.asc("term"))
    return (counts.withColumn("_tf", F.col("n") / length).join(rarity, "term")
            .select("doc_id", "term", F.round(F.col("_tf") * F.col("_rarity"), 12).alias("score"))
            .where(F.col("score") > 0)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("doc_id", "rank", "term", "score"))
