"""Benchmark passages inside documents, found by q-gram filtering and banded alignment.

Benchmark items are cut into passages of ``PASSAGE`` folded characters (lower
case letters and digits, everything else one space) that overlap by half, and
into short ones of ``EXCERPT`` characters that start every ``STRIDE``, so a leak
need not hold a whole item: any excerpt of ``EXCERPT + STRIDE`` characters holds
a short passage, wherever it starts.  Short passages may have half as many edits
for their length, as common phrases come close to them.  A passage of length m with at most k edits
shares at least ``m - q + 1 - k q`` of its q-grams with the text it was copied
to, all of them on diagonals (text position minus passage position) at most k
apart.  The operator

1. looks every q-gram of a document up in the passages' q-gram index,
2. counts the hits per passage in overlapping diagonal bands,
3. keeps the bands that reach the bound, and
4. verifies each by an alignment limited to the band.

The benchmark is taken in blocks of bounded size.  Each is broadcast in turn, held
against all documents and its matches stored before the next one is built, so
neither the driver nor a worker ever holds more than one.  A passage that many
items share is searched for once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_codes import fold_table, folded
from tessera.sources.files import materialize
from tessera.sources.tables import table_path

Q = 8
PASSAGE = 120
EXCERPT, STRIDE = 60, 15
MIN_PASSAGE = 32
EDIT_RATE = 0.1
BLOCK_CHARS = 1_000_000
# Folded characters of documents searched at once; longer texts are cut with an overlap.
SEARCH_CHARS = 1_000_000
FILTER_BITS = 22
# Rows of an alignment between two looks at its budget.
CHECK_EVERY = 6
MATCH = "doc_id long, item_id long, start long, end long, edits int"


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the Q = 8 codes from each position on."""
    h, step = codes.astype(np.uint64), 1
    base = 0x9E3779B97F4A7C15
    while step < Q:
        h = h[:-step] * np.uint64(base) + h[step:]
        base, step = base * base % 2**64, step * 2
    return h


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - FILTER_BITS)


class PassageIndex:
    """Passages of benchmark items with an index from q-gram hash to (passage, position)."""

    def __init__(self, items: list[tuple[int, str | None]], edit_rate: float = EDIT_RATE) -> None:
        self.table = fold_table(True)
        self.items: list[list[int]] = []
        self.passages: list[np.ndarray] = []
        rates: list[float] = []
        places: dict[tuple[bytes, float], int] = {}
        for item_id, text in items:
            codes, _ = folded(text or "", self.table)
            for size, stride, least, rate in ((PASSAGE, PASSAGE // 2, MIN_PASSAGE, edit_rate),
                                              (EXCERPT, STRIDE, EXCERPT + 1, edit_rate / 2)):
                last = max(0, len(codes) - size)
                for start in sorted({*range(0, last, stride), last}) if len(codes) >= least else []:
                    passage = codes[start:start + size]
                    place = places.setdefault((passage.tobytes(), rate), len(self.passages))
                    if place == len(self.passages):
                        self.items.append([])
                        self.passages.append(passage)
                        rates.append(rate)
                    if item_id not in self.items[place][-1:]:
                        self.items[place].append(item_id)
        lengths = np.array([len(p) for p in self.passages], np.int64)
        self.budget = np.minimum((lengths * np.array(rates)).astype(np.int64), (lengths - Q) // Q)
        self.least = lengths - Q + 1 - self.budget * Q
        self.band = int(self.budget.max(initial=0)) + 1
        hashes = np.concatenate([gram_hashes(p) for p in self.passages] or [np.empty(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        grams = lengths - Q + 1
        self.owner = np.repeat(np.arange(len(lengths), dtype=np.int32), grams)[order]
        self.position = (np.arange(len(hashes)) - np.repeat(np.cumsum(grams) - grams, grams))[order].astype(np.uint8)
        self.grams, first, count = np.unique(hashes[order], return_index=True, return_counts=True)
        self.first, self.count = first.astype(np.int32), count.astype(np.int32)
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[_slot(self.grams)] = True

    def regions(self, codes: np.ndarray) -> np.ndarray:
        """(passage, first diagonal) of every band that holds enough shared q-grams."""
        hashes = gram_hashes(codes) if len(codes) >= Q else np.empty(0, np.uint64)
        at = np.flatnonzero(self.maybe[_slot(hashes)])
        if not len(at) or not len(self.grams):
            return np.empty((0, 2), np.int64)
        gram = np.minimum(np.searchsorted(self.grams, hashes[at]), len(self.grams) - 1)
        real = self.grams[gram] == hashes[at]
        at, gram = at[real], gram[real]
        n = self.count[gram]
        posting = np.repeat(self.first[gram] - np.cumsum(n) + n, n) + np.arange(n.sum())
        band = (np.repeat(at, n) - self.position[posting] + PASSAGE) // self.band
        keys = np.concatenate((band, band - 1)) * len(self.passages) + np.tile(self.owner[posting], 2)
        # A q-gram of the passage counts once in a band, however often the text repeats it.
        hits = np.sort(keys * PASSAGE + np.tile(self.position[posting], 2))
        keys, hits = np.unique(hits[np.diff(hits, prepend=-1) != 0] // PASSAGE, return_counts=True)
        keys = keys[hits >= self.least[keys % len(self.passages)]]
        return np.stack((keys % len(self.passages), keys // len(self.passages) * self.band - PASSAGE), axis=1)

    def verified(self, codes: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(item id, start, end, edits) of every region that aligns within its passage's budget."""
        for passage, diagonal in self.regions(codes):
            p = self.passages[passage]
            low = max(0, diagonal)
            region = codes[low:diagonal + len(p) + 2 * self.band]
            edits, end = align_in_band(p, region, 2 * self.band, int(self.budget[passage]))
            if edits <= self.budget[passage]:
                _, back = align_in_band(p[::-1], region[:end][::-1], int(self.budget[passage]) + 1, edits)
                for item in self.items[passage]:
                    yield item, low + end - back, low + end, edits


def align_in_band(p: np.ndarray, text: np.ndarray, width: int, budget: int) -> tuple[int, int]:
    """Fewest edits that turn ``p`` into a piece of ``text`` starting at 0..width-1, and the piece's end.

    Diagonals beyond the band are not entered, and an alignment that has passed the
    budget is given up with the edits so far.  Of equal results the leftmost end counts.
    """
    for shift in range(min(width, len(text) - len(p) + 1)):
        if text[shift] == p[0] and np.array_equal(text[shift:shift + len(p)], p):
            return 0, shift + len(p)
    padded = np.concatenate((text, np.zeros(max(0, len(p) + width - len(text)), text.dtype)))
    steps = np.arange(width)
    cost = np.zeros(width, np.int64)
    for i, code in enumerate(p):
        best = cost + (padded[i:i + width] != code)
        best[:-1] = np.minimum(best[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(best - steps) + steps
        if i % CHECK_EVERY == 0 and cost.min() > budget:
            return int(cost.min()), 0
    shift = int(cost.argmin())
    return int(cost[shift]), min(len(p) + shift, len(text))


def _pieces(texts: pd.Series, table: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(row, offset, codes, positions in the text) of all texts, long ones in overlapping pieces."""
    for row, text in enumerate(texts):
        codes, at = folded(text or "", table)
        for start in range(0, max(1, len(codes) - 2 * PASSAGE), SEARCH_CHARS):
            part = slice(start, start + SEARCH_CHARS + 2 * PASSAGE)
            yield row, len(codes[part]), codes[part], at[part]


def _search(frame: pd.DataFrame, index: PassageIndex) -> pd.DataFrame:
    found: dict[tuple[int, int], tuple[int, int, int]] = {}
    held: list[tuple[int, int, np.ndarray, np.ndarray]] = []

    def flush() -> None:
        sizes = np.array([n + 1 for _, n, _, _ in held])
        begins = np.cumsum(sizes) - sizes
        gap = np.zeros(1, np.uint32)
        joined = np.concatenate([x for _, _, codes, _ in held for x in (codes, gap)])
        for item, start, end, edits in index.verified(joined):
            k = int(np.searchsorted(begins, (start + end) // 2, side="right")) - 1
            row, n, _, at = held[k]
            first, last = max(0, start - begins[k]), min(n, end - begins[k]) - 1
            span = (int(at[first]), int(at[last]) + 1, edits)
            old = found.get((row, item), span)
            found[row, item] = (min(old[0], span[0]), max(old[1], span[1]), min(old[2], span[2]))
        held.clear()

    total = 0
    for piece in _pieces(frame["text"], index.table):
        held.append(piece)
        total += piece[1]
        if total >= SEARCH_CHARS:
            flush()
            total = 0
    if held:
        flush()
    ids = frame["doc_id"].tolist()
    return pd.DataFrame([(ids[row], item, *span) for (row, item), span in found.items()],
                        columns=["doc_id", "item_id", "start", "end", "edits"])


def benchmark_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[list[tuple[int, str | None]]]:
    """The benchmark's ``item_id, text`` rows in blocks of about ``block_chars`` characters."""
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // block_chars)
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield [tuple(r) for r in rows.select("item_id", "text").collect()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE,
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document and benchmark item that it holds a passage of.

    ``start`` and ``end`` (code points, end exclusive) cover all passages found of
    the item, ``edits`` is the count of the closest one.  Every verbatim excerpt of
    ``EXCERPT + STRIDE`` folded characters is found.  Null and empty texts match
    nothing; items under ``MIN_PASSAGE`` folded characters are too short to tell a
    leak and are left out; repeated rows give repeated results.
    """
    spark = docs.sparkSession
    leaks = spark.createDataFrame([], MATCH)
    for block in benchmark_blocks(benchmark, block_chars):
        index = PassageIndex(block, edit_rate)

        def search(frames: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for frame in frames:
                yield _search(frame, index)

        found = docs.select("doc_id", "text").mapInPandas(search, MATCH)
        leaks = leaks.unionByName(materialize(spark, found, "leaks"))
    return leaks


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with all their columns."""
    # Stored first: a small list of ids then joins without a shuffle of the texts.
    leaked = materialize(docs.sparkSession, find_leaks(docs, benchmark).select("doc_id").distinct(), "leaked-ids")
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage found in the documents."""
    return find_leaks(spark.read.parquet(table_path(tables_dir, "documents")),
                      spark.read.parquet(table_path(tables_dir, "benchmark")))
