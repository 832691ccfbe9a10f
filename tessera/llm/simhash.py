"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has one bit per bit of the shingles' 64-bit hashes, set where
more than half of the shingles have it set.  Two documents are linked when
their fingerprints differ in at most ``max_bits`` (0 to 2) bits.

A fingerprint has two 32-bit segments, and each segment has a table keyed by its
value.  Of two fingerprints at most two bits apart, one segment differs in at
most one bit.  So every fingerprint looks up the small Hamming ball around each
of its segments, and whole fingerprints are compared with what the tables hold
there.

Many near copies can share a segment.  Buckets above ``BUCKET_PRINTS`` are
therefore divided by the ball around the other segment: linked fingerprints meet
under a value one bit from both, where no more than 65 distinct ones fit, and
are compared with the first of them.  Equal fingerprints are merged before the
search, so exact copies add nothing to it.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.components import connected_components
from tessera.sources.files import materialize
from tessera.sources.tables import table_path

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Shingles whose bits are counted at once.
COUNT_BLOCK = 1 << 16
# Fingerprints that share a segment and are compared without the other segment's help.
BUCKET_PRINTS = 64


def fingerprint_bits(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of a text; 0 if it has no word."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    else:
        shingles = [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), COUNT_BLOCK):
        block = hashes[start:start + COUNT_BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text column: ASCII letters lower-cased, words cut at ASCII white space."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_bits(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def _ball(segment: Column) -> Column:
    """A 32-bit segment and all values one bit from it."""
    one = F.lit(1).cast("long")
    return F.concat(F.array(segment), F.transform(
        F.sequence(F.lit(0), F.lit(31)), lambda bit: segment.bitwiseXOR(F.call_function("shiftleft", one, bit))))


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, bucket_prints: int = BUCKET_PRINTS) -> DataFrame:
    """Links ``src, dst`` that join all ``fp, node`` rows (distinct ``fp``) within ``max_bits`` bits.

    Fingerprints linked through others may get a path rather than every pair.
    ``prints`` is read several times: store it first.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError(f"max_bits must be 0, 1 or 2, not {max_bits}")
    if max_bits == 0:
        return prints.select(F.col("node").alias("src"), F.col("node").alias("dst")).limit(0)
    low, high = F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("fp", 32)
    sides = [F.struct(F.lit(i).alias("segment"), own.alias("own"), rest.alias("rest"))
             for i, (own, rest) in enumerate([(low, high), (high, low)])]
    tables = prints.select(F.struct("fp", "node").alias("entry"), F.explode(F.array(*sides)).alias("side")).select("entry", "side.*")
    bucket = ["segment", "value"]
    large = materialize(prints.sparkSession, tables.groupBy("segment", F.col("own").alias("value")).agg(F.count(F.lit(1)).alias("n"))
                        .where(F.col("n") > bucket_prints).select(*bucket), "large-buckets")
    # Of two segments one bit apart, the one that has the bit looks up the other.
    ball = F.filter(_ball(F.col("own")), lambda value: value <= F.col("own")) if max_bits == 2 else F.array("own")
    lookups = tables.withColumn("value", F.explode(ball))

    filed = tables.select("segment", F.col("own").alias("value"), F.col("entry").alias("first")).join(large, bucket, "left_anti")
    matches = (lookups.join(filed, bucket).where((F.col("own") > F.col("value")) | (F.col("entry.fp") > F.col("first.fp")))
               .select("first", "entry"))

    centres = F.when(F.col("own") == F.col("value"), _ball(F.col("rest"))).otherwise(F.array("rest"))
    divided = lookups.join(large, bucket).withColumn("centre", F.explode(centres))
    # The fingerprint at the centre itself comes first: it is one bit from all others.
    off_centre = (F.col("own") != F.col("value")) | (F.col("rest") != F.col("centre"))
    groups = (divided.groupBy(*bucket, "centre")
              .agg(F.sort_array(F.collect_list(F.struct(off_centre.alias("off"), "entry"))).alias("group")).where("size(group) > 1"))
    near = groups.select(F.col("group")[0]["entry"].alias("first"), F.explode(F.slice("group", 2, 64)["entry"]).alias("entry"))

    differing = F.bit_count(F.col("first.fp").bitwiseXOR(F.col("entry.fp")))
    return (matches.unionByName(near).where(differing <= max_bits)
            .select(F.col("first.node").alias("src"), F.col("entry.node").alias("dst")).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fp, component_id`` of every row of ``doc_id, text``.

    ``component_id`` is the smallest id reachable over links.  Null, empty and
    blank texts have fingerprint 0 and are linked like any other; rows without
    an id keep their fingerprint and join no component (null).
    """
    spark = docs.sparkSession
    marked = materialize(spark, docs.select("doc_id", fingerprint("text", shingle_words).alias("fp")), "fingerprints")
    prints = materialize(spark, marked.where("doc_id is not null").groupBy("fp").agg(F.min("doc_id").alias("node")),
                         "distinct-fingerprints")
    links = materialize(spark, fingerprint_links(prints, max_bits), "fingerprint-links")
    linked = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    groups = connected_components(linked, links).select("node", "component")
    resolved = (prints.join(groups, "node", "left")
                .select("fp", F.coalesce("component", "node").alias("component_id")))
    return (marked.join(resolved, "fp", "left")
            .select("doc_id", "fp", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group, the one of smallest ``doc_id``; rows without an id stay."""
    groups = near_duplicates(docs, shingle_words, max_bits)
    # Stored first: a small list of ids then joins without a shuffle of the texts.
    repeats = materialize(docs.sparkSession, groups.where("component_id < doc_id").select("doc_id").distinct(), "repeated-ids")
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)


def document_fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group of near duplicates."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
