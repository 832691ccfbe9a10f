"""Document-pair similarity as a blocked sparse matrix product.

Similarity is the raw dot product of two documents' term vectors (not a
cosine).  With counts it is ``sum(n_a * n_b) / (len_a * len_b)``: an exact
integer sum divided once by the exact integer product of the lengths; with a
stored index it is ``sum(w_a * w_b)`` over the stored weights.

Plan.  Documents are hashed into ``B`` blocks of roughly ``docs_per_block``
documents.  Every posting of a block-``b`` document is sent to the ``B`` block
pairs ``(min(b, j), max(b, j))``; each block pair is one group of
``applyInPandas``, where the two blocks' count matrices are multiplied with
numpy.  A term held by many documents is spread over all block pairs instead
of expanding in one task, and every group holds at most two blocks of
postings, read and returned a few rows at a time.  The products are exact:
counts are integers and float64 sums of integers below 2**53 are exact in any
order (larger bounds switch to int64).
Pairs are oriented ``doc_a < doc_b`` by the id's own order (code-point order
for text ids).

The same groups can return only their best rows: ``top_k`` keeps each group's
first ``k`` pairs (the global top ``k`` is among them because every pair lives
in exactly one group) and ``best_match`` keeps each document's best partner
per group, so reports need not ship every pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import ordering
from tessera.sources import files

DOCS_PER_BLOCK = 2000
# Documents in the seed block that sets the pruning floor of the top-k report.
SEED_DOCS = 1000
# Terms multiplied per step inside a group, bounding the dense block matrices.
TERMS_PER_STEP = 512
# Cells of a block pair's matrix turned into rows per step.
CELLS_PER_STEP = 100_000
# What every posting repeats about its document.
ABOUT_DOCUMENT = ("doc_id", "doc_len", "arrived")
_EXACT_FLOAT = 2.0 ** 53
# Significant digits kept of a sum of products of stored weights.
WEIGHT_DIGITS = 13


class _Block:
    """The documents of one block in id order, with their postings; documents and terms are held as numbers."""

    def __init__(self) -> None:
        self._numbers: dict = {}
        self._about: list[pd.DataFrame] = []
        self._postings: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, rows: pd.DataFrame, terms: dict) -> None:
        codes, ids = pd.factorize(rows["doc_id"], use_na_sentinel=False)
        known = len(self._numbers)
        numbers = np.array([self._numbers.setdefault(i, len(self._numbers)) for i in ids], dtype=np.int32)
        first = np.unique(codes, return_index=True)[1]
        self._about.append(rows[[c for c in ABOUT_DOCUMENT if c in rows]].iloc[first[numbers >= known]])
        words, names = pd.factorize(rows["term"])
        columns = np.array([terms.setdefault(t, len(terms)) for t in names] + [-1], dtype=np.int32)[words]
        held = columns >= 0
        self._postings.append((numbers[codes][held], columns[held], rows["value"].fillna(0.0).to_numpy(np.float64)[held]))

    def close(self) -> _Block:
        about = pd.concat(self._about, ignore_index=True) if self._about else pd.DataFrame({c: [] for c in ABOUT_DOCUMENT})
        self.ids = about["doc_id"].to_numpy()
        order = np.argsort(self.ids, kind="stable")
        self.ids, self.lengths = self.ids[order], about["doc_len"].to_numpy()[order]
        self.arrived = about["arrived"].to_numpy()[order] if "arrived" in about else None
        place = np.empty(len(order), dtype=np.int32)
        place[order] = np.arange(len(order))
        rows, self.columns, self.values = (np.concatenate(x) for x in zip(*self._postings or [(place, place, np.zeros(0))]))
        self.rows = place[rows]
        self._numbers, self._about, self._postings = {}, [], []
        return self

    def matrices(self, start: int, width: int, dtype: type) -> tuple[np.ndarray, np.ndarray]:
        """Values, and ones where a posting is, of the terms from ``start`` on."""
        at = (self.columns >= start) & (self.columns < start + width)
        cells = self.rows[at], self.columns[at] - start
        values, marks = np.zeros((len(self.ids), width), dtype=dtype), np.zeros((len(self.ids), width), dtype=np.float32)
        np.add.at(values, cells, self.values[at].astype(dtype))
        marks[cells] = 1.0
        return values, marks


def _products(left: _Block, right: _Block, n_terms: int, integer: bool) -> tuple[np.ndarray, np.ndarray]:
    """Dot products and shared-term counts between the documents of two blocks."""
    dtype = np.float64
    if integer and len(left.values) and len(right.values):
        bound = float(np.abs(left.values).max()) * float(np.abs(right.values).max()) * max(n_terms, 1)
        if bound >= _EXACT_FLOAT:
            dtype = np.int64
    dot = np.zeros((len(left.ids), len(right.ids)), dtype=dtype)
    shared = np.zeros(dot.shape, dtype=np.float32)
    for start in range(0, n_terms, TERMS_PER_STEP):
        width = min(TERMS_PER_STEP, n_terms - start)
        a, pa = left.matrices(start, width, dtype)
        b, pb = (a, pa) if right is left else right.matrices(start, width, dtype)
        dot += a @ b.T
        shared += pa @ pb.T
    return dot, shared


def _steps(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Runs of rows that hold about ``CELLS_PER_STEP`` cells."""
    size = max(1, CELLS_PER_STEP // max(n_columns, 1))
    return (slice(start, min(start + size, n_rows)) for start in range(0, n_rows if n_columns else 0, size))


def _scores(dot, lens_l, lens_r, normalize: bool):
    if not normalize:
        return dot.astype(np.float64)
    denom = (lens_l.astype(np.int64)[:, None] * lens_r.astype(np.int64)[None, :]).astype(np.float64)
    with np.errstate(divide="ignore", invalid="ignore"):
        s = np.where(denom > 0, dot.astype(np.float64) / np.where(denom > 0, denom, 1.0), 0.0)
    return s


def _kernel(mode: str, normalize: bool, top_k: int | None, min_similarity: float | None = None):
    """The per-block-pair function for ``applyInPandas``; rows leave it a few at a time."""

    def best(left: _Block, right: _Block, dot: np.ndarray, shared: np.ndarray) -> Iterator[pd.DataFrame]:
        sim = _scores(dot, left.lengths, right.lengths, normalize)
        sim[shared == 0] = -np.inf
        if left is right:
            np.fill_diagonal(sim, -np.inf)
        for m, rows, columns in [(sim, left, right)] if left is right else [(sim, left, right), (sim.T, right, left)]:
            if m.size:
                at = np.argmax(m, axis=1)
                val = m[np.arange(len(m)), at]
                keep = np.isfinite(val)
                yield pd.DataFrame({"doc_id": rows.ids[keep], "match_id": columns.ids[at[keep]], "similarity": val[keep]})

    def dense(left: _Block, right: _Block, dot: np.ndarray) -> Iterator[pd.DataFrame]:
        for step in _steps(*dot.shape):
            sim = _scores(dot[step], left.lengths[step], right.lengths, normalize)
            p, q = (x.ravel() for x in np.indices(sim.shape))
            p, vals = p + step.start, sim.ravel()
            if left is right:
                keep = p != q
                p, q, vals = p[keep], q[keep], vals[keep]
            yield pd.DataFrame({"doc_a": left.ids[p], "doc_b": right.ids[q], "similarity": vals})
            if left is not right:
                yield pd.DataFrame({"doc_a": right.ids[q], "doc_b": left.ids[p], "similarity": vals})

    def lists(left: _Block, right: _Block, dot: np.ndarray, numbers: tuple[int, int]) -> Iterator[pd.DataFrame]:
        sides = [(dot, left, right, numbers[1]), (dot.T, right, left, numbers[0])]
        for products, rows, columns, block in sides[:1] if left is right else sides:
            for step in _steps(*products.shape):
                scores = list(_scores(products[step], rows.lengths[step], columns.lengths, normalize))
                if left is right:
                    scores = [np.delete(row, step.start + i) for i, row in enumerate(scores)]
                yield pd.DataFrame({"doc_a": rows.ids[step], "block": block, "scores": scores})

    def sparse(left: _Block, right: _Block, dot: np.ndarray, shared: np.ndarray) -> Iterator[pd.DataFrame]:
        # Positions of every id in the id order of the union of both blocks.
        all_ids = left.ids if left is right else np.concatenate([left.ids, right.ids])
        order = np.empty(len(all_ids), dtype=np.int64)
        order[np.argsort(all_ids, kind="stable")] = np.arange(len(all_ids))
        rank_l, rank_r = order[:len(left.ids)], order[-len(right.ids):]

        def pairs(p: np.ndarray, q: np.ndarray, vals: np.ndarray) -> pd.DataFrame:
            a_left = rank_l[p] < rank_r[q]
            return pd.DataFrame({"doc_a": np.where(a_left, left.ids[p], right.ids[q]),
                                 "doc_b": np.where(a_left, right.ids[q], left.ids[p]),
                                 "n_shared": np.rint(shared[p, q]).astype(np.int64), "similarity": vals})

        kept = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        for step in _steps(*dot.shape):
            sim = _scores(dot[step], left.lengths[step], right.lengths, normalize)
            mask = shared[step] > 0
            if min_similarity is not None:
                mask &= sim >= min_similarity
            if left is right:
                mask &= rank_l[step, None] < rank_r
            p, q = np.nonzero(mask)
            found = p + step.start, q, sim[p, q]
            if top_k is None:
                if len(p):
                    yield pairs(*found)
                continue
            p, q, vals = (np.concatenate(x) for x in zip(kept, found))
            if len(vals) > top_k:
                # Every pair scoring at least the k-th best (ties included), then the first of those.
                sel = np.nonzero(vals >= np.partition(vals, len(vals) - top_k)[len(vals) - top_k])[0]
                ra, rb = np.sort((rank_l[p[sel]], rank_r[q[sel]]), axis=0)
                sel = sel[np.lexsort((rb, ra, -vals[sel]))[:top_k]]
                p, q, vals = p[sel], q[sel], vals[sel]
            kept = p, q, vals
        if len(kept[0]):
            yield pairs(*kept)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left, right, terms, alone = _Block(), _Block(), {}, True
        for rows in batches:
            numbers = int(rows["bi"].iat[0]), int(rows["bj"].iat[0])
            alone = alone and numbers[0] == numbers[1]
            first = rows["blk"] == rows["bi"]
            for block, part in ((left, rows[first]), (right, rows[~first])):
                if len(part):
                    block.add(part, terms)
        left = left.close()
        right = left if alone else right.close()
        dot, shared = _products(left, right, len(terms), integer=normalize)
        if mode == "dense":
            yield from dense(left, right, dot)
        elif mode == "lists":
            yield from lists(left, right, dot, numbers)
        else:
            yield from (best if mode == "best" else sparse)(left, right, dot, shared)

    return run


def _blocked(entries: DataFrame, mode: str, normalize: bool, docs_per_block: int,
             top_k: int | None = None, stored: bool = False, n_docs: int | None = None,
             min_similarity: float | None = None) -> DataFrame:
    """Run the kernel over ``doc_id, doc_len, term, value`` rows (term may be null).

    Documents are hashed into blocks, or cut into them by their ``place`` (1, 2, ...) if there is such a column.
    The number of documents sets the number of blocks.  Unless the caller
    knows it (``n_docs``), the input is read twice (count, then product), so it
    is stored once first unless ``stored`` says it already is.
    """
    id_type = entries.schema["doc_id"].dataType
    if n_docs is None:
        if not stored:
            entries = files.materialize(entries.sparkSession, entries, "similarity_input")
        n_docs = entries.select("doc_id").distinct().count()
    n_blocks = max(1, math.ceil(n_docs / max(docs_per_block, 1)))
    blk = F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).cast("int")
    if "place" in entries.columns:
        blk = F.floor((F.col("place") - 1) / docs_per_block).cast("int")
    fanned = (entries.select(blk.alias("blk"), "doc_id", F.col("doc_len").cast("long").alias("doc_len"),
                             "term", F.col("value").cast("double").alias("value"))
              .withColumn("_j", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
              .select(F.least("blk", "_j").alias("bi"), F.greatest("blk", "_j").alias("bj"),
                      "blk", "doc_id", "doc_len", "term", "value"))
    if mode == "best":
        schema = T.StructType([T.StructField("doc_id", id_type), T.StructField("match_id", id_type),
                               T.StructField("similarity", T.DoubleType())])
    elif mode == "dense":
        schema = T.StructType([T.StructField("doc_a", id_type), T.StructField("doc_b", id_type),
                               T.StructField("similarity", T.DoubleType())])
    elif mode == "lists":
        schema = T.StructType([T.StructField("doc_a", id_type), T.StructField("block", T.IntegerType()),
                               T.StructField("scores", T.ArrayType(T.DoubleType()))])
    else:
        schema = _pair_schema(id_type)
    return fanned.groupBy("bi", "bj").applyInPandas(_kernel(mode, normalize, top_k, min_similarity), schema)


def _pair_schema(id_type: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("doc_a", id_type), T.StructField("doc_b", id_type),
                         T.StructField("n_shared", T.LongType()), T.StructField("similarity", T.DoubleType())])


def _count_entries(postings: DataFrame) -> DataFrame:
    return postings.select("doc_id", "doc_len", "term", F.col("n").alias("value"))


def _weight_entries(postings: DataFrame) -> DataFrame:
    return postings.select("doc_id", F.lit(None).cast("long").alias("doc_len"), "term",
                           F.col("weight").alias("value"))


def pair_similarity(postings: DataFrame, docs_per_block: int = DOCS_PER_BLOCK) -> DataFrame:
    """Every unordered pair sharing a term: ``doc_a, doc_b, n_shared, similarity``.

    ``postings`` has ``term, doc_id, n, doc_len``; the score is the exact
    ``sum(n_a * n_b) / (len_a * len_b)``.
    """
    return _blocked(_count_entries(postings), "sparse", True, docs_per_block)


def pairs_at_least(postings: DataFrame, threshold: float, docs_per_block: int = DOCS_PER_BLOCK) -> DataFrame:
    """Pairs sharing a term whose similarity is at least ``threshold``: ``doc_a, doc_b, n_shared, similarity``.

    Exact.  The threshold is applied inside each block pair, and documents whose
    bound ``peak * M`` (see :func:`top_pairs`) is below it are left out before
    the product, since no pair of theirs can reach it.
    """
    spark = postings.sparkSession
    entries = files.materialize(spark, _count_entries(postings), "similarity_input")
    peaks = files.materialize(spark, _peaks(entries), "similarity_peaks")
    mass = peaks.agg(F.max("mass")).first()[0] or 0.0
    keep = peaks.where(F.col("peak") * F.lit(mass) >= F.lit(threshold * (1.0 - 1e-9))).select("doc_id")
    n_docs = keep.count()
    kept = entries.join(keep, "doc_id", "left_semi")
    return _blocked(kept, "sparse", True, docs_per_block, stored=True, n_docs=n_docs, min_similarity=threshold)


def weighted_pair_similarity(weights: DataFrame, docs_per_block: int = DOCS_PER_BLOCK) -> DataFrame:
    """Pairs sharing a term from stored weights ``term, doc_id, weight``: ``sum(w_a * w_b)``.

    A repeated (term, doc_id) is summed first; null weights add nothing.
    """
    merged = weights.groupBy("term", "doc_id").agg(F.coalesce(F.sum("weight"), F.lit(0.0)).alias("weight"))
    return _blocked(_weight_entries(merged), "sparse", False, docs_per_block).drop("n_shared")


def top_pairs(postings: DataFrame, k: int = 10, docs_per_block: int = DOCS_PER_BLOCK) -> DataFrame:
    """The ``k`` most similar pairs, ranked by similarity, then doc_a, then doc_b.

    Exact.  The ``k`` best pairs among (at most ``SEED_DOCS``) documents of highest
    peak weight give a floor that the overall ``k``-th score cannot be below.
    Only postings that a pair above the floor needs are then compared
    (:func:`_meeting_documents`), each group returning its own first ``k`` pairs.
    """
    spark = postings.sparkSession
    entries = files.materialize(spark, _count_entries(postings), "similarity_input")
    peaks = files.materialize(spark, _peaks(entries), "similarity_peaks")
    floor = _score_floor(entries, peaks, k, min(docs_per_block, SEED_DOCS))
    if floor <= 0.0:
        return rank_top(_blocked(entries, "sparse", True, docs_per_block, top_k=k, stored=True), k)
    # Both sides grow with the corpus, however small their files: neither may be broadcast.
    values = entries.withColumn("doc_len", F.col("doc_len").cast("long")).hint("merge")
    rows = _meeting_documents(entries, floor, docs_per_block).join(values, "doc_id")
    found = (rows.groupBy("lead", "bi", "bj")
             .applyInPandas(_kernel("sparse", True, k), _pair_schema(entries.schema["doc_id"].dataType)))
    return rank_top(found.distinct(), k)


def _meeting_documents(entries: DataFrame, floor: float, docs_per_block: int) -> DataFrame:
    """``lead, bi, bj, blk, doc_id``: groups in which every pair scoring ``floor`` or more meets.

    A prefix filter.  All terms have one order, rare ones first, and no term can
    add more to a score than the document's weight times the term's largest
    weight.  A document's last terms that cannot reach the floor together are
    left out; the first term that a pair above the floor shares is then kept in
    both documents, and names the group (``lead``) they meet in.  A document goes
    only to the groups of its kept terms, however large the corpus.

    Where scores are flat, documents keep most terms and would meet in many groups:
    overlapping groups are merged first.  Groups above ``docs_per_block`` are
    compared in pairs of blocks.

    Only tables of one row per term are broadcast; stored postings look small on
    disk but not in memory.
    """
    weight = F.col("value") / F.col("doc_len")
    terms = entries.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.max(weight).alias("most")).where("df > 1")
    later = (Window.partitionBy("doc_id").orderBy(F.desc("df"), F.desc("term"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    kept = (entries.select("doc_id", "term", weight.alias("weight")).join(F.broadcast(terms), "term")
            .withColumn("reach", F.sum(F.col("weight") * F.col("most")).over(later))
            .where(F.col("reach") >= floor * (1.0 - 1e-9)).select(F.col("term").alias("lead"), "doc_id"))
    kept = files.materialize(entries.sparkSession, kept, "similarity_prefixes")
    homes = kept.groupBy("doc_id").agg(F.min("lead").alias("home"))
    leads = kept.join(homes.hint("merge"), "doc_id").groupBy("lead").agg(F.min("home").alias("home"))
    kept = kept.join(F.broadcast(leads), "lead").select(F.col("home").alias("lead"), "doc_id").distinct()
    sizes = kept.groupBy("lead").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / docs_per_block).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    return (kept.join(F.broadcast(sizes), "lead").select("lead", "doc_id", blocks.alias("blocks"))
            .select("lead", "doc_id", own.alias("blk"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
            .select("lead", F.least("blk", "other").alias("bi"), F.greatest("blk", "other").alias("bj"), "blk", "doc_id"))


def _peaks(entries: DataFrame) -> DataFrame:
    w = F.col("value") / F.col("doc_len")
    return entries.groupBy("doc_id").agg(F.max(w).alias("peak"), F.sum(w).alias("mass"))


def _score_floor(entries: DataFrame, peaks: DataFrame, k: int, seed_docs: int) -> float:
    """The ``k``-th best score among the ``seed_docs`` documents of highest peak weight (0 if fewer pairs)."""
    seed = peaks.orderBy(F.desc("peak"), F.asc("doc_id")).limit(seed_docs).select("doc_id")
    # The seed holds at most seed_docs ids (a top-k cut), so it is broadcast.
    seed_entries = entries.join(F.broadcast(seed), "doc_id", "left_semi")
    best = (_blocked(seed_entries, "sparse", True, seed_docs, top_k=k, n_docs=seed_docs)
            .orderBy(F.desc("similarity")).limit(k).select("similarity").collect())
    return float(best[-1].similarity) if len(best) == k else 0.0


def rank_top(pairs: DataFrame, k: int) -> DataFrame:
    """``rank, doc_a, doc_b, similarity`` of the first ``k`` pairs (ties broken by ids)."""
    top = pairs.orderBy(F.desc("similarity"), F.asc("doc_a"), F.asc("doc_b")).limit(k)
    w = Window.orderBy(F.desc("similarity"), F.asc("doc_a"), F.asc("doc_b"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "doc_a", "doc_b", "similarity")


def best_matches(postings: DataFrame, docs_per_block: int = DOCS_PER_BLOCK) -> DataFrame:
    """For each document sharing a term with another, its most similar partner.

    Ties go to the smallest partner id.  Each block pair proposes one best
    partner per document; a final aggregation picks the best proposal.
    """
    props = _blocked(_count_entries(postings), "best", True, docs_per_block)
    best = F.min(F.struct((-F.col("similarity")).alias("k"), F.col("match_id").alias("m")))
    return (props.groupBy("doc_id").agg(best.alias("_b"))
            .select("doc_id", F.col("_b.m").alias("match_id"), (-F.col("_b.k")).alias("similarity")))


def dense_similarity(lengths: DataFrame, postings: DataFrame, len_col: str = "len_squash",
                     docs_per_block: int = DOCS_PER_BLOCK, as_lists: bool = False) -> DataFrame:
    """Every ordered pair of different documents, zeros included: ``doc_a, doc_b, similarity``.

    ``lengths`` lists every document once (``doc_id, <len_col>``), also those without
    postings; ``postings`` has ``term, doc_id, n``.

    With ``as_lists`` the same scores come as ``doc_a, block, scores``: blocks are
    runs of documents in id order, and ``scores`` has those of ``doc_a`` with the
    block's other documents in that order, without repeating their ids.
    """
    docs = lengths.select("doc_id", F.col(len_col).alias("doc_len"))
    if as_lists:
        docs = ordering.with_positions(docs, [F.asc("doc_id")], "place")
    # Postings look small on disk but not in memory: they are never broadcast.
    values = postings.select("doc_id", "term", F.col("n").alias("value")).hint("merge")
    with_terms = docs.join(values, "doc_id", "left")
    return _blocked(with_terms, "lists" if as_lists else "dense", True, docs_per_block)


def similarity_rows(dense: DataFrame, docs: DataFrame) -> DataFrame:
    """One row per ``doc_id`` of ``docs`` with its scores against every other document, by partner id.

    ``dense`` is either form of :func:`dense_similarity`; large matrices need the lists,
    which take 8 bytes a score to gather.
    """
    by_block = "scores" in dense.columns
    part = F.struct("block", "scores") if by_block else F.struct("doc_b", "similarity")
    rows = dense.groupBy(F.col("doc_a").alias("doc_id")).agg(F.sort_array(F.collect_list(part)).alias("_s"))
    scores = F.flatten("_s.scores") if by_block else F.col("_s.similarity")
    rows = rows.select("doc_id", scores.alias("scores"))
    none = F.array().cast("array<double>")
    # Spark expects the lists to be as small as the postings they come from, and would broadcast them.
    return docs.select("doc_id").join(rows.hint("merge"), "doc_id", "left").select("doc_id", F.coalesce("scores", none).alias("scores"))


def _bipartite_kernel(k: int, weights: bool = False):
    """Per (query block, candidate block): each query document's ``k`` best earlier candidates.

    With ``weights`` the values are stored weights: sums are not divided by
    lengths but rounded to ``WEIGHT_DIGITS`` significant digits, so that sums
    equal but for rounding error tie.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left, right, terms = _Block(), _Block(), {}
        for rows in batches:
            for number, block in enumerate((left, right)):
                if len(part := rows[rows["side"] == number]):
                    block.add(part, terms)
        left, right = left.close(), right.close()
        dot, shared = _products(left, right, len(terms), integer=not weights)
        for step in _steps(*dot.shape):
            ok = (shared[step] > 0) & (right.arrived < left.arrived[step, None])
            if weights:
                sim = _rounded(dot[step])
            else:
                sim = _scores(dot[step], left.lengths[step], right.lengths, True)
                ok &= left.ids[step, None] != right.ids
            masked = np.where(ok, sim, -np.inf)
            # Columns are in id order, so a stable sort on -score breaks ties by the smaller id.
            order = np.argsort(-masked, axis=1, kind="stable")[:, :k]
            vals = np.take_along_axis(masked, order, axis=1)
            rows, cols = np.nonzero(np.isfinite(vals))
            if len(rows):
                yield pd.DataFrame({"doc_id": left.ids[step][rows], "match_id": right.ids[order[rows, cols]],
                                    "similarity": vals[rows, cols]})

    return run


def _rounded(sums: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        size = np.floor(np.log10(np.abs(sums)))
    scale = 10.0 ** (WEIGHT_DIGITS - 1 - np.where(np.isfinite(size), size, 0.0))
    return np.rint(sums * scale) / scale


def best_weighted_matches(queries: DataFrame, candidates: DataFrame, k: int,
                          docs_per_block: int = DOCS_PER_BLOCK) -> DataFrame:
    """Each query document's ``k`` most similar candidates by stored weights: ``doc_id, rank, match_id, similarity``.

    Both inputs have ``term, doc_id, weight``; the two sides' ids name different
    documents even where they are equal.  Null weights are left out and weights
    of a repeated (term, doc_id) are added.  Ties go to the smaller ``match_id``.
    """
    def entries(side: DataFrame, arrived: int) -> DataFrame:
        return (side.where(F.col("weight").isNotNull()).groupBy("term", "doc_id").agg(F.sum("weight").alias("n"))
                .select("term", "doc_id", "n", F.lit(1).alias("doc_len"), F.lit(arrived).alias("arrived")))

    return best_earlier_matches(entries(queries, 1), entries(candidates, 0), k, docs_per_block, weights=True)


def best_earlier_matches(queries: DataFrame, candidates: DataFrame, k: int,
                         docs_per_block: int = DOCS_PER_BLOCK, weights: bool = False) -> DataFrame:
    """For each query document, its ``k`` most similar candidates that arrived strictly earlier.

    Both inputs have ``term, doc_id, n, doc_len, arrived`` (``arrived`` a
    number that orders arrivals).  Query documents are hashed into ``Bq``
    blocks and candidates into ``Bc`` blocks; each (query block, candidate
    block) group multiplies the two count matrices and keeps each query
    document's best ``k``, and a final ranking over at most ``k * Bc``
    proposals per query document picks the overall best.  No term's postings
    are ever expanded into pairs.  Returns ``doc_id, rank, match_id, similarity``.
    ``weights`` is for :func:`best_weighted_matches`.
    """
    spark = queries.sparkSession
    cols = ["doc_id", "doc_len", "term", F.col("n").cast("double").alias("value"),
            F.col("arrived").cast("long").alias("arrived")]
    q = files.materialize(spark, queries.select(*cols), "match_queries")
    c = files.materialize(spark, candidates.select(*cols), "match_candidates")
    bq = max(1, math.ceil(q.select("doc_id").distinct().count() / docs_per_block))
    bc = max(1, math.ceil(c.select("doc_id").distinct().count() / docs_per_block))
    id_type = q.schema["doc_id"].dataType
    q_side = (q.withColumn("gi", F.pmod(F.xxhash64("doc_id"), F.lit(bq)).cast("int"))
              .withColumn("gj", F.explode(F.sequence(F.lit(0), F.lit(bc - 1)))).withColumn("side", F.lit(0)))
    c_side = (c.withColumn("gj", F.pmod(F.xxhash64("doc_id"), F.lit(bc)).cast("int"))
              .withColumn("gi", F.explode(F.sequence(F.lit(0), F.lit(bq - 1)))).withColumn("side", F.lit(1)))
    grid = q_side.unionByName(c_side)
    schema = T.StructType([T.StructField("doc_id", id_type), T.StructField("match_id", id_type),
                           T.StructField("similarity", T.DoubleType())])
    props = grid.groupBy("gi", "gj").applyInPandas(_bipartite_kernel(k, weights), schema)
    w = Window.partitionBy("doc_id").orderBy(F.desc("similarity"), F.asc("match_id"))
    return (props.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("doc_id", "rank", "match_id", "similarity"))


def top_partners(postings: DataFrame, k: int, docs_per_block: int = DOCS_PER_BLOCK) -> DataFrame:
    """Each document's ``k`` most similar partners: ``doc_id, rank, match_id, similarity``.

    The bounded form of a full score row per document: the blocked bipartite
    product of :func:`best_earlier_matches` with every document as a query and
    as a candidate (candidates placed before queries, so all count), keeping
    ``k`` proposals per document and block.  Ties go to the smaller partner id.
    """
    base = postings.select("term", "doc_id", "n", "doc_len")
    return best_earlier_matches(base.withColumn("arrived", F.lit(1)), base.withColumn("arrived", F.lit(0)), k,
                                docs_per_block)
