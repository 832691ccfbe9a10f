"""Near copies by shingle overlap: a Jaccard join with several global token orders.

A text's tokens are the hashes of its distinct shingles.  Under any order of all
tokens, two sets that overlap enough share one of their first few tokens, their
prefixes.  Each order here puts common tokens last and shuffles the rest its own
way, so every order is a further test: a pair is verified only if its prefixes
meet under all of them.

1. One pass counts all tokens in a table of fixed size, which tells common ones.
2. The first order's prefixes are the postings of an inverted index.  Texts of
   similar size that share a posting get the smallest id among them as their
   leader; all texts of one leader form a group, so texts with many postings in
   common meet once, not once a posting.
3. Groups above ``GROUP_TEXTS`` are cut into parts, and each pair of parts is a
   cell by itself.  Each cell first gets the other orders' prefixes alone, one
   order after the other, so the later ones go to few texts.  A
   prefix holds all of a set's tokens up to its last one, so two prefixes also
   tell tokens that one set surely lacks.  Texts stay only if they share a prefix
   token with some text of the cell under each order, and lack few enough.
4. Groups that overlap in the texts that remain are merged.  All pairs of a cell
   are then verified exactly, and a spanning set of their links is returned.

Texts with equal sets are merged first and never compared.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.components import connected_components
from tessera.sources.files import materialize
from tessera.sources.tables import table_path

SHINGLE_WORDS = 4
LEAST_PERCENT = 85
ORDERS = 3
HASH_SEED = 42
# Cells of the token count table.  It only sets how well common tokens are told from rare ones.
COUNT_CELLS = 1 << 20
# Bits of the bitmap that tells which texts a join may need.  It only sets how many texts are shuffled in vain.
ID_BITS = 1 << 26
GROUP_TEXTS = 512
# Bits of a token that the inverted index keeps.  Tokens that agree in them cost a comparison, no link.
INDEX_BITS = 40
# Bits of a place that the further orders' prefixes keep.
PLACE_BITS = 24
# Tokens compared at once within a cell.
TOKEN_STEP = 4096
CELL = ("leader", "part_a", "part_b")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * _MIX
    return values ^ (values >> np.uint64(31))


def shingle_set(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a text of fewer words has one, a text without words none."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(HASH_SEED)), np.uint64, len(words))
    size = min(shingle_words, len(words))
    combined = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        combined = combined * _MULTIPLIER + hashes[i:i + len(combined)]
    return np.unique(_mixed(combined))


def _cells(tokens: np.ndarray) -> np.ndarray:
    return (tokens % np.uint64(COUNT_CELLS)).astype(np.int64)


def places(tokens: np.ndarray, commonness: np.ndarray, order: int) -> np.ndarray:
    """Where tokens stand in a global order: common ones (a level below 32) last, the others shuffled."""
    own = _mixed(tokens ^ np.multiply(_MULTIPLIER, np.full(1, order + 1, np.uint64)))
    return (commonness[_cells(tokens)].astype(np.uint64) << np.uint64(59)) | (own >> np.uint64(5))


def prefix(tokens: np.ndarray, commonness: np.ndarray, order: int, least_percent: int = LEAST_PERCENT) -> np.ndarray:
    """The first tokens of a set under a global order; similar enough sets have one in common."""
    length = len(tokens) - -(-least_percent * len(tokens) // 100) + 1
    return tokens[np.argsort(places(tokens, commonness, order))[:length]]


def prefix_places(tokens: np.ndarray, commonness: np.ndarray, order: int, least_percent: int = LEAST_PERCENT) -> np.ndarray:
    """The places of a set's prefix, shortened to ``PLACE_BITS``, in ascending order."""
    kept = places(prefix(tokens, commonness, order, least_percent), commonness, order)
    return np.unique((kept >> np.uint64(64 - PLACE_BITS)).astype(np.uint32))


def packed(values: np.ndarray) -> bytes:
    """Ascending 32-bit numbers as compressed steps, byte by byte: most steps are small."""
    steps = np.diff(values, prepend=np.uint32(0)).astype("<u4")
    return zlib.compress(steps.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    """The numbers of :func:`packed`."""
    steps = np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view("<u4").ravel(), dtype=np.uint32)


def shared_counts(sets: Sequence[np.ndarray]) -> np.ndarray:
    """How many tokens every two sets have in common."""
    tokens, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    # Only tokens of two sets or more matter.
    place = np.cumsum(times > 1) - 1
    keep = times[column] > 1
    row, column = row[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, TOKEN_STEP):
        at = slice(*np.searchsorted(column, (start, start + TOKEN_STEP)))
        part = np.zeros((len(sets), min(TOKEN_STEP, int(column[-1]) + 1 - start)), np.float32)
        part[row[at], column[at] - start] = 1
        out += part @ part.T
    return out


def competitive(sizes: np.ndarray, prefixes: Sequence[Sequence[np.ndarray]], least_percent: int = LEAST_PERCENT) -> np.ndarray:
    """Which pairs of sets may be linked, judged by their sizes and by their :func:`prefix_places` under every order."""
    least_common = -(-least_percent * (sizes[:, None] + sizes) // (100 + least_percent))
    # Tokens of the row's set that the column's set may lack.
    spare = sizes[:, None] - least_common
    found = spare >= 0
    np.fill_diagonal(found, False)
    for sets in prefixes:
        shared = shared_counts(sets)
        last = np.array([s[-1] for s in sets])
        before_last = np.array([np.searchsorted(s, last) for s in sets])
        found &= (shared > 0) & (before_last - shared <= spare)
    return found & found.T


def linked_sets(sets: Sequence[np.ndarray], least_percent: int = LEAST_PERCENT) -> np.ndarray:
    """Which sets share enough of their union, as a symmetric matrix."""
    sizes, common = np.array([len(s) for s in sets], np.int64), shared_counts(sets).astype(np.int64)
    return (common > 0) & (100 * common >= least_percent * (sizes[:, None] + sizes - common))


def _spanning(links: np.ndarray) -> np.ndarray:
    """For every row the first row that links lead to from it."""
    first = np.arange(len(links))
    while True:
        step = np.where(links, first, len(links)).min(axis=1, initial=len(links))
        step = np.minimum(first, step)
        step = step[step]
        if (step == first).all():
            return first
        first = step


def _counted_sets(docs: DataFrame, shingle_words: int) -> tuple[DataFrame, np.ndarray]:
    """``doc_id, n_shingles, set_key`` of every row, and how common each count cell's tokens are (0: as rare as any)."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNT_CELLS, np.int32)
        for batch in batches:
            sets = [shingle_set(t, shingle_words) for t in batch["text"]]
            if sets:
                counts += np.bincount(_cells(np.concatenate(sets)), minlength=COUNT_CELLS).astype(np.int32)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets],
                                "set_key": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], "counts": None})
        yield pd.DataFrame({"doc_id": [None], "n_shingles": [None], "set_key": [None], "counts": [zlib.compress(counts.tobytes(), 1)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNT_CELLS, np.int64)
        for batch in batches:
            for counts in batch["counts"]:
                total += np.frombuffer(zlib.decompress(counts), np.int32)
        yield pd.DataFrame({"counts": [zlib.compress(total.tobytes(), 1)]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    stored = materialize(docs.sparkSession, docs.select("doc_id", "text").mapInPandas(
        measure, f"doc_id {kind}, n_shingles long, set_key binary, counts binary"), "shingle-sets")
    parts = stored.where("counts is not null").select("counts").repartition(8).mapInPandas(add, "counts binary").collect()
    total = sum(np.frombuffer(zlib.decompress(p.counts), np.int64) for p in parts)
    commonness = np.log2(np.maximum(total / max(total.mean(), 1.0), 1.0)).astype(np.uint8)
    return stored.where("counts is null").drop("counts"), commonness


def _marked(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """``texts`` with ``marked``: true if their ``doc_id`` is among ``ids``, and seldom if not, so that few texts need a join."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS)) + 1
    bit = F.bitmap_bit_position(place)
    bits = (ids.select(F.bitmap_bucket_number(place).alias("bucket"), bit.alias("bit"))
            .groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (texts.withColumn("bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "bucket", "left")
            .select(*texts.columns, F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False)).alias("marked")))


def _without(texts: DataFrame, copies: DataFrame) -> DataFrame:
    """The texts whose ``doc_id`` is not among ``copies``."""
    marked = _marked(texts, copies)
    kept = marked.where("marked").join(copies, "doc_id", "left_anti")
    return marked.where("not marked").unionByName(kept).drop("marked")


def _prefixes(texts: DataFrame, commonness: np.ndarray, shingle_words: int, least_percent: int, orders: int) -> DataFrame:
    """``node, size, tokens, others``: set size, first order's prefix, and the packed places of the further orders' prefixes."""

    def indexed(tokens: np.ndarray) -> np.ndarray:
        return (prefix(tokens, commonness, 0, least_percent) >> np.uint64(64 - INDEX_BITS)).view(np.int64)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = [(d, s) for d, s in zip(batch["doc_id"], (shingle_set(t, shingle_words) for t in batch["text"])) if len(s)]
            if kept:
                yield pd.DataFrame({"node": [d for d, _ in kept], "size": [len(s) for _, s in kept],
                                    "tokens": [indexed(s) for _, s in kept],
                                    "others": [[packed(prefix_places(s, commonness, order, least_percent)) for order in range(1, orders)]
                                               for _, s in kept]})

    kind = texts.schema["doc_id"].dataType.simpleString()
    return materialize(texts.sparkSession, texts.mapInPandas(
        measure, f"node {kind}, size long, tokens array<long>, others array<binary>"), "shingle-prefixes")


def _groups(prefixes: DataFrame, least_percent: int) -> DataFrame:
    """``leader, node``: groups that hold every two texts of similar size with a common prefix token."""

    # Linked sets differ by at most one step in size; a little more allows for rounding.
    step = np.log(100 / least_percent) * 1.0001 if least_percent < 100 else 1.0
    index = prefixes.select(F.explode("tokens").alias("token"), F.floor(F.ln("size") / step).cast("int").alias("size"), "node")

    def led(rows: DataFrame, *keys: str) -> DataFrame:
        same = Window.partitionBy(*keys)
        return (rows.withColumn("leader", F.min("node").over(same)).withColumn("last", F.max("node").over(same))
                .where("leader < last").drop("last"))

    # The postings are shuffled once, by token: the groups by token and size lie within those by token.
    met = led(index, "token").drop("leader")
    # Under its own size and the next, a text meets all of its own size and of the sizes beside it.
    sized = met.select("token", F.explode(F.array("size", F.col("size") + 1)).alias("size"), "node")
    return led(sized, "token", "size").select("leader", "node").distinct()


def _merged(members: DataFrame) -> DataFrame:
    """The groups put together where members lead to the same smallest leader, so that fewer texts are in several."""
    homes = members.groupBy("node").agg(F.min("leader").alias("home"))
    leaders = members.join(homes, "node").groupBy("leader").agg(F.min("home").alias("home"))
    return members.join(leaders, "leader").select(F.col("home").alias("leader"), "node").distinct()


def _cells_of_groups(members: DataFrame, group_texts: int) -> DataFrame:
    """``leader, part_a, part_b, node``: the cells that each text of ``leader, node`` is compared in."""
    parts = members.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / group_texts).cast("int").alias("parts"))
    part, other = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"), F.col("other")
    return (members.join(parts, "leader")
            .select("leader", "node", "parts", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
            # A pair of different parts covers both parts' own pairs as well.
            .where("part <> other or parts = 1")
            .select("leader", F.least("part", other).alias("part_a"), F.greatest("part", other).alias("part_b"), "node"))


def _by_cell(rows: DataFrame, compare: Callable[[tuple, list[tuple]], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``compare(cell, rows of the cell)`` to every cell of two rows or more, one cell in memory at a time."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, held = None, []
        for batch in batches:
            for row in batch.itertuples(index=False, name=None):
                if row[:len(CELL)] != current:
                    if len(held) > 1:
                        yield compare(current, held)
                    current, held = row[:len(CELL)], []
                held.append(row[len(CELL):])
        if len(held) > 1:
            yield compare(current, held)

    return rows.repartition(*CELL).sortWithinPartitions(*CELL).mapInPandas(search, schema)


def _competitive_cells(cells: DataFrame, prefixes: DataFrame, other: int, least_percent: int) -> DataFrame:
    """The rows of ``cells`` whose text passes one of the further orders with another text of the cell."""

    def compare(cell: tuple, rows: list[tuple]) -> pd.DataFrame:
        places = [unpacked(p) for _, _, p in rows]
        passed = competitive(np.array([size for _, size, _ in rows]), [places], least_percent).any(axis=1)
        nodes = [row[0] for row, ok in zip(rows, passed) if ok]
        return pd.DataFrame({name: [value] * len(nodes) for name, value in zip(CELL, cell)} | {"node": nodes})

    kept = prefixes.select("node", "size", F.col("others")[other].alias("places"))
    rows = cells.join(kept, "node").select(*CELL, "node", "size", "places")
    return _by_cell(rows, compare, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in cells.select(*CELL, "node").schema))


def _links(cells: DataFrame, texts: DataFrame, shingle_words: int, least_percent: int) -> DataFrame:
    """``src, dst`` rows that join all linked texts of every cell."""

    def compare(cell: tuple, rows: list[tuple]) -> pd.DataFrame:
        first = _spanning(linked_sets([shingle_set(text, shingle_words) for _, text in rows], least_percent))
        at = np.flatnonzero(first != np.arange(len(first)))
        return pd.DataFrame({"src": [rows[i][0] for i in first[at]], "dst": [rows[i][0] for i in at]})

    kind = texts.schema["doc_id"].dataType.simpleString()
    needed = _marked(texts, cells.select(F.col("node").alias("doc_id"))).where("marked")
    rows = cells.join(needed.withColumnRenamed("doc_id", "node"), "node").select(*CELL, "node", "text")
    return _by_cell(rows, compare, f"src {kind}, dst {kind}").distinct()


def shingle_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, least_percent: int = LEAST_PERCENT, orders: int = ORDERS,
                   group_texts: int = GROUP_TEXTS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``doc_id, text``.

    Two texts are linked if their shingle sets share at least ``least_percent``
    of their union.  ``component_id`` is the smallest id reachable over links.
    Texts without words (null, empty, blank) have no shingles and are linked
    with nothing.  Rows without an id keep their count and join no component
    (null); each row of a repeated id has the component of its own text.
    """
    spark = docs.sparkSession
    marked, commonness = _counted_sets(docs, shingle_words)
    classes = materialize(spark, marked.where("set_key is not null and doc_id is not null")
                          .groupBy("set_key").agg(F.min("doc_id").alias("node")), "shingle-classes")
    copies = materialize(spark, marked.join(classes, "set_key").where("doc_id <> node").select("doc_id").distinct()
                         .join(classes.select(F.col("node").alias("doc_id")), "doc_id", "left_anti"), "shingle-copies")
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    prefixes = _prefixes(_without(texts, copies), commonness, shingle_words, least_percent, orders)
    passed = _cells_of_groups(materialize(spark, _groups(prefixes, least_percent), "shingle-groups"), group_texts)
    for other in range(orders - 1):
        passed = _competitive_cells(passed, prefixes, other, least_percent)
    members = materialize(spark, passed.select("leader", "node").distinct(), "competitive-groups")
    cells = materialize(spark, _cells_of_groups(materialize(spark, _merged(members), "merged-groups"), group_texts), "shingle-cells")
    links = materialize(spark, _links(cells, texts, shingle_words, least_percent), "shingle-links")
    linked = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    groups = connected_components(linked, links).select("node", "component")
    resolved = (classes.join(groups, "node", "left").select("set_key", F.coalesce("component", "node").alias("component_id")))
    return (marked.join(resolved, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def document_shingle_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its number of distinct four-word shingles and its group of near copies."""
    return shingle_groups(spark.read.parquet(table_path(tables_dir, "documents")))
