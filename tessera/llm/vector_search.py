"""Exact top-k inner products between integer vectors, by MaxScore over index shards.

A vector's components are the weights of its terms.  Each shard of the index
keeps one posting list per term and the least and greatest weight in it, which
bound what the term can add to a query's score.  For one query and shard:

1. full scores of the first documents give a threshold that k results reach;
2. terms are ordered by the range of their contribution, and those of smallest
   range whose ranges together stay under what the threshold leaves open are
   the non-essential ones;
3. the postings of the essential terms are summed for all documents;
4. the other terms are probed, largest range first, only for documents whose
   sum can still reach the threshold, which rises as sums become complete.

The best of every shard are merged per query.  Sums are exact: weights are
integers held as doubles, and sums too large for doubles are taken as integers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import table_path

SHARD_VECTORS = 8192
QUERY_BLOCK = 8192
# Documents scored in full for the first threshold, and terms probed at a time.
FIRST_DOCUMENTS = 512
PROBE_TERMS = 8
FOUND = "query_id long, vec_id long, score long"


class IndexShard:
    """Posting lists (terms x documents) of one shard, with each term's bounds."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        self.postings = np.ascontiguousarray(weights[order].T)
        self.low, self.high = self.postings.min(axis=1), self.postings.max(axis=1)

    def best(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best documents, ties to the smaller id."""
        ends = np.stack((query * self.low, query * self.high))
        if np.abs(ends).max(axis=0).sum() >= 2 ** 53:
            # Doubles would round such sums: score every document in whole numbers.
            sums = query.astype(np.int64) @ self.postings.astype(np.int64)
            top = np.lexsort((self.ids, -sums))[:k]
            return self.ids[top], sums[top]
        floor, reach = ends.min(axis=0), np.abs(ends[0] - ends[1])
        threshold = -np.inf
        if len(self.ids) > k:
            first = query @ self.postings[:, :max(k, FIRST_DOCUMENTS)]
            threshold = np.partition(first, -k)[-k]
        terms = np.argsort(-reach, kind="stable")
        # What the terms from each position on can add at most.
        open_after = np.append(np.cumsum((floor + reach)[terms][::-1])[::-1], 0.0)
        spare = np.cumsum(reach[terms][::-1])[::-1]
        essential = max(1, int((spare > threshold - floor.sum()).sum()))
        docs = np.arange(len(self.ids))
        sums = query[terms[:essential]] @ self.postings[terms[:essential]]
        for at in range(essential, len(terms) + PROBE_TERMS, PROBE_TERMS):
            at = min(at, len(terms))
            competitive = sums + open_after[at] >= threshold
            docs, sums = docs[competitive], sums[competitive]
            if at == len(terms):
                break
            probe = terms[at:at + PROBE_TERMS]
            sums = sums + query[probe] @ self.postings[np.ix_(probe, docs)]
        top = np.lexsort((docs, -sums))[:k]
        return self.ids[docs[top]], sums[top]


def integer_weights(vector: Column | str, scale: int = 64) -> Column:
    """``floor(scale * x)`` of every component; null if the vector or a component is null or not finite."""
    v = F.col(vector) if isinstance(vector, str) else vector
    whole = F.forall(v, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(whole, F.transform(v, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def top_k(vectors: DataFrame, queries: DataFrame, k: int, shard_vectors: int = SHARD_VECTORS,
          query_block: int = QUERY_BLOCK) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k best other vectors of every query, ranked from 1.

    Both inputs have ``vec_id, weights``.  Rows without an id or weights take no
    part, and missing trailing components count as 0.  An id that occurs more than
    once is one result: its score is the best over all its vectors, on both sides.  Vectors and queries are
    dealt by hash into shards and blocks of bounded size, and each pair of them
    is searched by itself.
    """
    vectors, queries = (d.where("vec_id is not null and weights is not null").select("vec_id", "weights").distinct()
                        for d in (vectors, queries))
    shards = max(1, -(-vectors.count() // shard_vectors))
    blocks = max(1, -(-queries.count() // query_block))

    def cells(rows: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        # Both sides' keys need one type: equal numbers of different types hash to different tasks.
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1)))))

    def search(candidates: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [np.empty((3, 0), np.int64)]
        if len(candidates) and len(asked):
            width = max(candidates["weights"].map(len).max(), asked["weights"].map(len).max(), 1)
            shard = IndexShard(candidates["vec_id"].to_numpy(), _matrix(candidates["weights"], width))
            # One more, as the query's own id may be among them, and room for ids with several vectors.
            most = k + 1 + len(candidates) - candidates["vec_id"].nunique()
            for query_id, query in zip(asked["vec_id"], _matrix(asked["weights"], width)):
                ids, scores = shard.best(query, most)
                others = ids != query_id
                found.append(np.stack((np.full(others.sum(), query_id), ids[others], scores[others].astype(np.int64))))
        return pd.DataFrame(np.concatenate(found, axis=1).T, columns=["query_id", "vec_id", "score"])

    found = (cells(vectors, "shard", shards, "block", blocks).groupBy("shard", "block")
             .cogroup(cells(queries, "block", blocks, "shard", shards).groupBy("shard", "block"))
             .applyInPandas(search, FOUND))
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 embeddings of highest integer inner product for every twentieth embedding."""
    vectors = (spark.read.parquet(table_path(tables_dir, "embeddings"))
               .select("vec_id", integer_weights("embedding").alias("weights")))
    return top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)
