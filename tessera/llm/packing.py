"""Packing documents into training sequences with lexically similar neighbours.

Every document's token ids, closed by an end id, are cut into pieces of at
most ``length`` ids that fill sequences without gaps.  Full windows of long
documents become sequences of their own.  What is left of each document is
dealt over shards by its content; in each shard a BM25 inverted index over the
token ids returns, for a seed document, the unused neighbours in order of
score, and these fill the seed's window.  The last neighbour is cut where the
window ends and its rest seeds the next window, so only the last sequence of a
shard is padded.

Shards are ranges of a key made of the document's two first terms in one random
order of all terms, in which rare terms tend to come early (a weighted min-hash).
Two documents share the first term with a probability equal to the part of their
terms, weighted by rarity, that they have in common, however large the corpus
is.  Where more documents share a term than a shard holds, the second term
divides them, and after it a hash, so copies of one text fill several shards.

Document frequencies and the mean length are counted over all documents.  The
ranges are cut from a sample of the keys: a shard holds about ``docs_per_shard``
documents, each with fewer than ``length`` ids, whatever the corpus looks like.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.token_ids import Encoder, file_encoder
from tessera.operators.ordering import with_positions
from tessera.sources.files import materialize
from tessera.sources.tables import table_path

LENGTH = 1024
END_ID = 0
DOCS_PER_SHARD = 2000
# Terms of a seed that search for neighbours: those of highest BM25 weight.
QUERY_TERMS = 32
K1, B = 1.2, 0.75
# Documents tokenized between two results.
ROWS = 1000
ID = np.dtype("<u4")
SHARD_BITS = 36
# Bits of each term's place in a shard key; a hash fills the rest.
PLACE_BITS = 20
# Keys sampled for each shard to find where it ends.
KEYS_PER_SHARD = 100
PIECE = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
         "sequence_id long, offset long")


class TermStatistics(NamedTuple):
    """Inverse document frequency per token id, and the mean length in ids."""

    idf: np.ndarray
    mean_length: float


def tokenized(docs: DataFrame, encoder: Encoder, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Per document: the checksum of each full window, and the ids left after them."""
    end = np.array([end_id], ID).tobytes()
    width = length * ID.itemsize

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for first in range(0, len(frame), ROWS):
                rows = frame.iloc[first:first + ROWS]
                out = []
                for text in rows["text"]:
                    ids = encoder.encode(text) + end
                    full = len(ids) // width
                    out.append((len(ids) // ID.itemsize,
                                [zlib.crc32(ids[i * width:(i + 1) * width]) for i in range(full)],
                                ids[full * width:]))
                done = pd.DataFrame(out, columns=["doc_tokens", "windows", "rest"])
                done.insert(0, "doc_id", rows["doc_id"].to_numpy())
                yield done

    return docs.select("doc_id", "text").mapInPandas(
        encode, "doc_id long, doc_tokens long, windows array<long>, rest binary")


def _document_frequencies(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    n = np.zeros(0, np.int64)
    for frame in frames:
        for rest in frame["rest"]:
            ids = np.unique(np.frombuffer(rest, ID))
            if len(ids) and ids[-1] >= len(n):
                n = np.pad(n, (0, int(ids[-1]) + 1 - len(n)))
            n[ids] += 1
    used = np.flatnonzero(n)
    yield pd.DataFrame({"term": used, "n": n[used]})


def term_statistics(tokens: DataFrame) -> TermStatistics:
    """Counts over all documents; as many values as the tokenizer has ids."""
    docs, ids = tokens.agg(F.count("*"), F.sum(F.length("rest"))).first()
    rows = (tokens.select("rest").mapInPandas(_document_frequencies, "term long, n long")
            .groupBy("term").agg(F.sum("n").alias("n")).collect())
    n = np.zeros(max((r["term"] for r in rows), default=0) + 1)
    n[[r["term"] for r in rows]] = [r["n"] for r in rows]
    return TermStatistics(np.log1p((docs - n + 0.5) / (n + 0.5)).astype(np.float32),
                          max(1.0, (ids or 0) / ID.itemsize / max(1, docs)))


def term_places(idf: np.ndarray) -> np.ndarray:
    """Every term's place in a fixed random order; a term comes first among others in proportion to its weight."""
    draws = np.random.Generator(np.random.PCG64(0)).exponential(size=len(idf))
    places = np.empty(len(idf), np.int64)
    places[np.argsort(draws / np.maximum(idf, 1e-9), kind="stable")] = np.arange(len(idf))
    return np.minimum(places, (1 << PLACE_BITS) - 2)


def shard_key(ids: np.ndarray, places: np.ndarray, tie: int) -> int:
    """The places of the document's two first terms, then bits of ``tie``; documents alike in content lie close."""
    none = (1 << PLACE_BITS) - 1
    own = places[ids]
    first = int(own.min(initial=none))
    second = int(own[own != first].min(initial=none))
    rest = 63 - 2 * PLACE_BITS
    return (first << PLACE_BITS | second) << rest | tie & (1 << rest) - 1


def shard_ends(sample: DataFrame, shards: int) -> np.ndarray:
    """The keys that cut a sample's ``key`` column into ``shards`` equal parts.

    Keys are sorted in the cluster: one number for each shard reaches the driver.
    """
    if shards == 1:
        return np.empty(0, np.int64)
    placed = with_positions(sample, [F.asc("key")])
    count = F.lit(placed.count()).cast("long")
    before = (F.col("position") - 1) * shards
    cut = F.greatest(F.lit(1), F.ceil(before / count))
    chosen = placed.where((cut < shards) & (cut * count < before + shards)).select("key")
    return np.sort(np.array([r["key"] for r in chosen.collect()], np.int64))


class Bm25Shard:
    """An inverted index from token id to (document, BM25 weight) over one shard."""

    def __init__(self, documents: list[np.ndarray], statistics: TermStatistics) -> None:
        sizes = np.array([len(d) for d in documents], np.int64)
        terms = np.concatenate([*documents, np.empty(0, ID)]).astype(np.int64)
        keys, n = np.unique(terms * len(documents) + np.repeat(np.arange(len(documents)), sizes), return_counts=True)
        term, self.doc = keys // max(1, len(documents)), keys % max(1, len(documents))
        norm = K1 * (1 - B + B * sizes[self.doc] / statistics.mean_length)
        self.weight = statistics.idf[term] * n * (K1 + 1) / (n + norm)
        self.terms, self.first = np.unique(term, return_index=True)
        self.last = np.append(self.first[1:], len(term))
        self.used = np.zeros(len(documents), bool)
        self._documents, self._idf = documents, statistics.idf

    def _query(self, seed: int) -> np.ndarray:
        """Places in ``terms`` of the seed's terms of highest weight."""
        ids, n = np.unique(self._documents[seed], return_counts=True)
        weight = self._idf[ids] * n / (n + K1)
        return np.searchsorted(self.terms, ids[np.argsort(-weight, kind="stable")[:QUERY_TERMS]])

    def neighbours(self, seed: int) -> Iterator[int]:
        """Unused documents of the shard by falling score, those that share no term last; ties by order."""
        query = self._query(seed)
        sizes = self.last[query] - self.first[query]
        postings = np.repeat(self.last[query] - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        scores = np.bincount(self.doc[postings], self.weight[postings], len(self.used))
        scores[self.used] = -1.0
        few = min(16, len(scores))
        top = np.argpartition(-scores, few - 1)[:few]
        top = top[scores[top] > scores[top].min()]
        yield from (int(d) for d in top[np.lexsort((top, -scores[top]))] if not self.used[d])
        yield from (int(d) for d in np.argsort(-scores, kind="stable") if not self.used[d])


def fill_windows(documents: list[np.ndarray], statistics: TermStatistics,
                 length: int = LENGTH) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, size, window, offset) of pieces that fill windows in order."""
    index = Bm25Shard(documents, statistics)
    window = offset = 0
    document, around = (0 if documents else None), None
    while document is not None:
        index.used[document] = True
        start, size = 0, len(documents[document])
        while start < size:
            piece = min(size - start, length - offset)
            yield document, start, piece, window, offset
            start, offset = start + piece, offset + piece
            if offset == length:
                window, offset, around = window + 1, 0, None
        around = around or index.neighbours(document)
        document = next(around, None)


def pack(docs: DataFrame, encoder: Encoder, length: int = LENGTH, end_id: int = END_ID,
         docs_per_shard: int = DOCS_PER_SHARD) -> DataFrame:
    """One row per piece of every ``doc_id, text`` row: where it starts in its document and in which sequence it lies.

    ``sequence_id`` numbers are unique but not dense.  Null and empty texts consist
    of the end id alone; repeated rows are packed as documents of their own.
    """
    spark = docs.sparkSession
    tokens = materialize(spark, tokenized(docs, encoder, length, end_id), "packing-tokens")
    statistics = term_statistics(tokens)
    count = tokens.count()
    shards = max(1, -(-count // docs_per_shard))
    places = term_places(statistics.idf)

    def keys(rests: pd.Series, ties: pd.Series) -> pd.Series:
        return pd.Series([shard_key(np.frombuffer(r, ID), places, t) for r, t in zip(rests, ties)], dtype="int64")

    tie = F.xxhash64("doc_id", "rest")
    one_in = max(1, docs_per_shard // KEYS_PER_SHARD)
    sample = (tokens.where(F.pmod(F.shiftright(tie, 32), F.lit(one_in)) == 0)
              .select(F.pandas_udf(keys, "long")("rest", tie).alias("key")))
    ends = shard_ends(sample, shards)

    def shard_of(rests: pd.Series, ties: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(ends, keys(rests, ties), side="right"), dtype="int64")

    def fill(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["doc_id", "doc_tokens"], kind="stable")
        rests = [np.frombuffer(r, ID) for r in frame["rest"]]
        ids, totals = frame["doc_id"].tolist(), frame["doc_tokens"].tolist()
        begins = [t - len(r) for t, r in zip(totals, rests)]
        base = int(frame["shard"].iloc[0]) << SHARD_BITS
        rows, windows = [], 0
        for doc, start, size, window, offset in fill_windows(rests, statistics, length):
            crc = zlib.crc32(rests[doc][start:start + size].tobytes())
            rows.append((ids[doc], begins[doc] + start, size, crc, totals[doc], base + window, offset))
            windows = window + 1
        for doc, sums in enumerate(frame["windows"]):
            for k, crc in enumerate(sums):
                rows.append((ids[doc], k * length, length, crc, totals[doc], base + windows, 0))
                windows += 1
        return pd.DataFrame(rows, columns=[c.split()[0] for c in PIECE.split(", ")])

    return tokens.withColumn("shard", F.pandas_udf(shard_of, "long")("rest", tie)).groupBy("shard").applyInPandas(fill, PIECE)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 byte-level token ids."""
    return pack(spark.read.parquet(table_path(tables_dir, "documents")),
                file_encoder(spark, "byte_bpe_50k.json", "spaced"))
