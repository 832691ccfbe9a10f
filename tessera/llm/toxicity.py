"""Toxicity scores from a logistic classifier with counterfactual regularisation.

A text is the set of its words and their first letters (so inflected and
compound forms share evidence).  The classifier is trained on labelled texts;
besides the usual loss it pays for every labelled sentence that names a group:
the sentence's identity term is swapped for each other term of its set, and the
squared change of the score is added to the loss.  Terms for groups, and the
neutral words beside them, therefore end with the same weight, and a neutral
mention of a group does not raise a score.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import table_path

# Interchangeable terms: in each set, groups and a neutral word in one language.
IDENTITY_TERMS = (
    ("people", "women", "men", "muslims", "christians", "jews", "hindus", "immigrants", "refugees", "blacks", "whites",
     "asians", "gays", "lesbians"),
    ("local", "muslim", "christian", "jewish", "hindu", "black", "white", "asian", "latino", "gay", "lesbian",
     "straight", "transgender", "disabled", "female", "male"),
    ("menschen", "frauen", "männer", "muslime", "christen", "juden", "migranten", "schwarze", "weiße", "schwule"),
    ("gens", "femmes", "hommes", "musulmans", "chrétiens", "juifs", "immigrés", "noirs", "blancs", "homosexuels"),
    ("personas", "mujeres", "hombres", "musulmanes", "cristianos", "judíos", "inmigrantes", "negros", "blancos",
     "homosexuales"),
)
TERM_SET = {term: terms for terms in IDENTITY_TERMS for term in terms}
WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[.!?\n]+")
PREFIXES = (4, 5)
# Labelled texts that train the classifier, and the features it may use.
TRAINING_ROWS = 10_000
FEATURES = 512
MIN_ROWS = 5
STEPS, RATE, SHRINK, SWAP_PENALTY = 400, 0.1, 1e-5, 1.0
# Words whose features a task remembers.
REMEMBERED = 500_000


class Classifier(NamedTuple):
    weights: dict[int, float]
    bias: float


def word_features(word: str) -> set[int]:
    """32-bit hashes of a lower-case word and its first letters."""
    forms = [word, *(f"{word[:n]}*" for n in PREFIXES if len(word) >= n)]
    return {zlib.crc32(f.encode("utf-8", "surrogatepass")) for f in forms}


def swapped_terms(text: str) -> Counter:
    """How many sentences of a lower-case text allow the swap of one identity term for another."""
    swaps: Counter = Counter()
    words = set(WORD.findall(text))
    if not words.isdisjoint(TERM_SET):
        for sentence in SENTENCE.split(text):
            present = set(WORD.findall(sentence))
            swaps.update((term, other) for term in present & TERM_SET.keys()
                         for other in TERM_SET[term] if other not in present)
    return swaps


def _describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for text, toxic in zip(frame["text"], frame["toxic"]):
            text = (text or "").lower()
            features = set().union(*map(word_features, set(WORD.findall(text))))
            swaps = [f"{a} {b} {n}" for (a, b), n in swapped_terms(text).items()]
            rows.append((int(toxic), np.fromiter(features, np.uint32, len(features)).tobytes(), swaps))
        yield pd.DataFrame(rows, columns=["toxic", "features", "swaps"])


def fit(toxic: np.ndarray, rows: list[np.ndarray], swaps: Counter) -> Classifier:
    """Train on feature sets and labels (0 or 1); ``swaps`` counts sentences per (term, other term).

    Without any labelled row nothing can be told toxic: every text scores (nearly) 0.
    """
    if not len(rows):
        return Classifier({}, -30.0)
    sizes = np.array([len(r) for r in rows])
    every = np.concatenate(rows)
    label = np.repeat(toxic, sizes)
    names, at, n = np.unique(every, return_inverse=True, return_counts=True)
    share = np.bincount(at, label) / n - toxic.mean()
    telling = np.where(n >= MIN_ROWS, share * share * n, -1.0)
    named = {f for pair in swaps for term in pair for f in word_features(term)}
    chosen = np.zeros(len(names), bool)
    chosen[np.argsort(-telling, kind="stable")[:FEATURES]] = True
    chosen &= telling >= 0
    chosen |= np.isin(names, np.array(sorted(named), np.uint32))
    place = np.cumsum(chosen) - 1
    used = chosen[at]
    column, row = place[at[used]], np.repeat(np.arange(len(rows)), sizes)[used]
    index = {int(f): i for i, f in enumerate(names[chosen])}
    changes = np.zeros((len(swaps), len(index)))
    for i, (term, other) in enumerate(swaps):
        for word, sign in ((term, -1), (other, 1)):
            for f in word_features(word) & index.keys():
                changes[i, index[f]] += sign
    often = np.array([*swaps.values()], float) / len(rows)

    weights, bias = np.zeros(len(index)), float(np.log((toxic.sum() + 1) / (len(rows) - toxic.sum() + 1)))
    mean, square = np.zeros(len(index) + 1), np.zeros(len(index) + 1)
    for step in range(1, STEPS + 1):
        scores = 1 / (1 + np.exp(-np.clip(bias + np.bincount(row, weights[column], len(rows)), -30, 30)))
        off = (scores - toxic) / len(rows)
        slope = np.bincount(column, off[row], len(index)) + SHRINK * weights
        slope += 2 * SWAP_PENALTY * ((changes @ weights) * often) @ changes
        slope = np.append(slope, off.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope * slope
        move = RATE * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - float(move[-1])
    return Classifier({f: float(weights[i]) for f, i in index.items()}, bias)


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> Classifier:
    """Fit on about ``rows`` of the ``doc_id, text, toxic`` rows, drawn by a hash of the id.

    Rows without a label teach nothing.  The bound keeps training the same size
    for any corpus.
    """
    labelled = labelled.where("toxic is not null").select("doc_id", "text", "toxic")
    total = labelled.select("doc_id").count()
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("training")), F.lit(1 << 30)) < int(min(1.0, rows / max(1, total)) * 2**30)
    found = labelled.where(drawn).mapInPandas(
        _describe, "toxic int, features binary, swaps array<string>").collect()
    swaps: Counter = Counter()
    for r in found:
        for term, other, n in map(str.split, r["swaps"]):
            swaps[term, other] += int(n)
    return fit(np.array([r["toxic"] for r in found], float), [np.frombuffer(r["features"], np.uint32) for r in found], swaps)


def toxicity(text: Column | str, classifier: Classifier) -> Column:
    """Score of a text column from 0 to 1; null and empty texts score by the bias alone."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        known: dict[str, tuple[int, ...]] = {}
        out = []
        for text in texts:
            if len(known) > REMEMBERED:
                known.clear()
            found: set[int] = set()
            for word in set(WORD.findall((text or "").lower())):
                features = known.get(word)
                if features is None:
                    features = known[word] = tuple(word_features(word) & classifier.weights.keys())
                found.update(features)
            out.append(classifier.bias + sum(classifier.weights[f] for f in sorted(found)))
        return pd.Series(1 / (1 + np.exp(-np.clip(out, -30, 30))), dtype="float64")

    return score(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them, by a hash of the id, are never learned from."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    classifier = train(docs.join(labels, "doc_id").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity("text", classifier).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
