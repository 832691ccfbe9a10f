"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent character n-grams (one
to three characters, words padded with spaces).  A document is ranked the same
way, and the language whose profile has the smallest out-of-place distance
wins: every n-gram of the document costs the difference between its two ranks,
or the full profile length where the profile lacks it.

Profiles are counted over all labelled texts.  Equal counts rank by code
point, and equal distances go to the language name that sorts first, so
results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.text_codes import SPACE, fold_table, folded
from tessera.sources.tables import table_path

PROFILE_SIZE = 400
UNKNOWN = "und"
# Texts in a learned language score 0.41 and more; most texts in other languages of the same script, and random
# letters, stay below 0.3.  A single word of two letters can fall below it in any language.
LEAST_SCORE = 0.35
# Counts held per language and task before equal n-grams are merged.
MERGE_AT = 500_000


class Profiles(NamedTuple):
    """Language names, the n-grams any profile holds (sorted), each language's rank of them, and the fold table."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    table: np.ndarray


def ngram_counts(text: str | None, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text's distinct n-grams as integers (21 bits a character) and their counts."""
    codes, _ = folded(text or "", table)
    if not len(codes):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    c = np.concatenate(([SPACE], codes, [SPACE] * int(codes[-1] != SPACE))).astype(np.int64)
    letter = c != SPACE
    pairs = c[:-1] << 21 | c[1:]
    triples = (pairs[:-1] << 21 | c[2:])[letter[1:-1]]
    return np.unique(np.concatenate((c[letter], pairs, triples)), return_counts=True)


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(at, np.concatenate([n for _, n in parts])).astype(np.int64)


def _count_by_language(frames: Iterator[pd.DataFrame], table: np.ndarray) -> Iterator[pd.DataFrame]:
    held: dict[str, list] = {}
    sizes: dict[str, int] = {}
    for frame in frames:
        for text, lang in zip(frame["text"], frame["lang"]):
            counts = ngram_counts(text, table)
            held.setdefault(lang, []).append(counts)
            sizes[lang] = sizes.get(lang, 0) + len(counts[0])
            if sizes[lang] > MERGE_AT:
                held[lang] = [_merged(held[lang])]
                sizes[lang] = 0
    for lang, parts in held.items():
        grams, n = _merged(parts)
        yield pd.DataFrame({"lang": lang, "gram": grams, "n": n})


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> Profiles:
    """Profiles from all rows of ``text, lang``; rows without a text or a language teach nothing."""
    table = fold_table(False)
    counts = (labelled.select("text", F.col("lang").cast("string").alias("lang"))
              .where("text is not null and lang is not null")
              .mapInPandas(lambda frames: _count_by_language(frames, table), "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size).collect()
    languages = sorted({r["lang"] for r in top})
    grams = np.array(sorted({r["gram"] for r in top}), np.int64)
    ranks = np.full((len(languages), len(grams)), -1, np.int64)
    for r in top:
        ranks[languages.index(r["lang"]), np.searchsorted(grams, r["gram"])] = r["rank"] - 1
    return Profiles(languages, grams, ranks, fold_table(False))


def closest_language(text: str | None, profiles: Profiles, size: int = PROFILE_SIZE) -> tuple[str, float]:
    """The language of least out-of-place distance and its score: 1 for equal ranks, 0 for nothing shared."""
    grams, n = ngram_counts(text, profiles.table)
    if not len(grams) or not profiles.languages:
        return UNKNOWN, 0.0
    own = grams[np.argsort(-n, kind="stable")[:size]]
    at = np.minimum(np.searchsorted(profiles.grams, own), len(profiles.grams) - 1)
    ranks = np.where(profiles.grams[at] == own, profiles.ranks[:, at], -1)
    off = np.where(ranks < 0, size, np.minimum(np.abs(ranks - np.arange(len(own))), size)).sum(axis=1)
    best = int(off.argmin())
    return profiles.languages[best], 1.0 - float(off[best]) / (size * len(own))


def language_of(text: Column | str, profiles: Profiles, size: int = PROFILE_SIZE) -> Column:
    """``struct(lang_pred, score)`` of a text column; null texts and texts without letters are ``und``, 0."""


    @F.pandas_udf("lang_pred string, score double")
    def classify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([closest_language(t, profiles, size) for t in texts], columns=["lang_pred", "score"])

    return classify(text)


def predict_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` for every row, whatever its other columns hold."""
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return (docs.select(F.struct(*kept).alias("row"), language_of("text", profiles).alias("found"))
            .select("row.*", "found.lang_pred", "found.score"))


def with_known_language(docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``docs`` whose text is in one of its labelled languages, with all their columns.

    Texts without letters and texts far from every profile go.  Where no row has a
    language, there is nothing to compare with and every text with letters stays.
    """
    profiles = learn_profiles(docs)
    if not profiles.languages:
        return docs.where(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    found = docs.select(F.struct("*").alias("row"), language_of("text", profiles).alias("found"))
    return found.where((F.col("found.lang_pred") != UNKNOWN) & (F.col("found.score") >= least_score)).select("row.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them, by a hash of the id, are never learned from."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    profiles = learn_profiles(docs.where(~held_out))
    return (predict_languages(docs.select("doc_id", "text"), profiles)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))
