"""Token ids stored document by document, compressed with one shared zstandard dictionary.

A token store is a folder with two Parquet tables:

* ``dictionary``: one row, ``sha256, content`` -- the dictionary, trained on
  serialized id arrays of a sample of documents;
* ``shards``: documents in ascending id order, ``shard, part, doc_ids, n_ids,
  payload``.

A payload holds many documents: the mark ``TOKS``, the bytes per id, the
dictionary's SHA-256, the number of documents, an index of frame offsets, and
one zstandard frame per document.  A single short document is read through the
index without touching its neighbours, and a payload never opens with another
dictionary than its own.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.token_ids import Encoder, file_encoder
from tessera.sources.files import materialize, scratch_path, write_new
from tessera.sources.tables import table_path

END_ID = 2
ID = np.dtype("<u4")
MARK = b"TOKS"
HEAD = "<4sB32sI"
DICTIONARY_BYTES = 64 * 1024
# The dictionary is trained on about this many documents, this many bytes of each.
SAMPLE_DOCS = 2000
SAMPLE_BYTES = 8 * 1024
DOCS_PER_SHARD = 5000
PAYLOAD_BYTES = 4 * 1024 * 1024
ROWS = 1000


def _serialized(ids: bytes, width: int) -> bytes:
    return np.frombuffer(ids, ID).astype(f"<u{width}").tobytes()


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A trained dictionary, or the samples' own bytes where there are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def pack_payload(frames: list[bytes], width: int, dictionary_hash: bytes) -> bytes:
    offsets = np.cumsum([0, *map(len, frames)]).astype("<u8").tobytes()
    return struct.pack(HEAD, MARK, width, dictionary_hash, len(frames)) + offsets + b"".join(frames)


class Payload:
    """Reads documents of one payload, each on its own."""

    def __init__(self, data: bytes, dictionary: bytes) -> None:
        head = struct.calcsize(HEAD)
        mark, self._width, digest, self.documents = struct.unpack_from(HEAD, data)
        if mark != MARK or digest != hashlib.sha256(dictionary).digest():
            raise ValueError("not a token payload, or one written with another dictionary")
        self._data = memoryview(data)
        self._offsets = np.frombuffer(data, "<u8", self.documents + 1, head)
        self._frames = head + self._offsets.nbytes
        self._reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))

    def __getitem__(self, k: int) -> np.ndarray:
        first, last = (self._frames + int(o) for o in self._offsets[k:k + 2])
        return np.frombuffer(self._reader.decompress(self._data[first:last]), f"<u{self._width}").astype(ID)


def _samples(docs: DataFrame, encoder: Encoder, end: bytes) -> Iterator[bytes]:

    def ids(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"ids": [(encoder.encode(t) + end)[:SAMPLE_BYTES] for t in frame["text"]]})

    return (bytes(r["ids"]) for r in docs.select("text").mapInPandas(ids, "ids binary").collect())


def write_token_files(docs: DataFrame, path: str, encoder: Encoder, end_id: int = END_ID,
                      docs_per_shard: int = DOCS_PER_SHARD) -> str:
    """Encode every row of ``doc_id, text`` and store it under ``path``, which must not exist.

    Null and empty texts are stored as the end id alone; rows without an id come
    first; repeated rows are stored as often as they occur.
    """
    spark = docs.sparkSession
    total = docs.count()
    shards = max(1, -(-total // docs_per_shard))
    cuts = docs.approxQuantile("doc_id", [k / shards for k in range(1, shards)], 0.1 / shards) if shards > 1 else []
    bounds = spark.sparkContext.broadcast(np.array(cuts))
    chosen = F.pmod(F.xxhash64("doc_id", F.lit("dictionary")), F.lit(max(1, total // SAMPLE_DOCS))) == 0
    width = 2 if max(end_id, encoder.largest_id()) < 1 << 16 else 4
    end = np.array([end_id], ID).tobytes()
    dictionary = train_dictionary([_serialized(x, width) for x in _samples(docs.where(chosen), encoder, end)])
    digest = hashlib.sha256(dictionary).digest()

    def compress(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for frame in frames:
            for first in range(0, len(frame), ROWS):
                rows = frame.iloc[first:first + ROWS]
                ids = [encoder.encode(t) + end for t in rows["text"]]
                yield pd.DataFrame({
                    "shard": np.searchsorted(bounds.value, rows["doc_id"].fillna(-np.inf), side="right"),
                    "doc_id": rows["doc_id"], "n_ids": [len(x) // ID.itemsize for x in ids],
                    "frame": [writer.compress(_serialized(x, width)) for x in ids]})

    def collect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, part, held, size = -1, 0, [], 0

        def flush() -> pd.DataFrame:
            return pd.DataFrame([(shard, part, [d for d, _, _ in held], sum(n for _, n, _ in held),
                                  pack_payload([f for _, _, f in held], width, digest))],
                                columns=["shard", "part", "doc_ids", "n_ids", "payload"])

        for frame in frames:
            ids = frame["doc_id"].astype("Int64")
            for row_shard, doc_id, n, data in zip(frame["shard"], ids, frame["n_ids"], frame["frame"]):
                if held and (row_shard != shard or size >= PAYLOAD_BYTES):
                    yield flush()
                    part = part + 1 if row_shard == shard else 0
                    held, size = [], 0
                shard = row_shard
                held.append((None if doc_id is pd.NA else int(doc_id), n, data))
                size += len(data)
        if held:
            yield flush()

    frames = docs.select("doc_id", "text").mapInPandas(compress, "shard int, doc_id long, n_ids long, frame binary")
    stored = (frames.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "doc_id", "frame")
              .mapInPandas(collect, "shard int, part int, doc_ids array<long>, n_ids long, payload binary"))

    def write(folder: str) -> None:
        spark.createDataFrame([(digest.hex(), bytearray(dictionary))], "sha256 string, content binary") \
            .coalesce(1).write.parquet(f"{folder}/dictionary")
        stored.write.option("compression", "none").parquet(f"{folder}/shards")

    return write_new(spark, path, write)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every stored document.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    dictionary = bytes(spark.read.parquet(f"{path}/dictionary").first()["content"])
    shards = spark.read.parquet(f"{path}/shards")
    # One narrow row per shard, then per payload of a shard.
    totals = shards.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = totals.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("shard_start"))
    parts = shards.select("shard", "part", "n_ids").join(before, "shard")
    starts = parts.select("shard", "part", (F.col("shard_start") - F.col("n_ids") + F.sum("n_ids").over(
        Window.partitionBy("shard").orderBy("part"))).alias("start"))
    # Stored first: a small table then joins without a shuffle of the payloads.
    starts = materialize(spark, starts, "token-starts")

    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start, doc_ids, data in zip(frame["start"], frame["doc_ids"], frame["payload"]):
                payload = Payload(data, dictionary)
                for first in range(0, payload.documents, ROWS):
                    ids = [payload[k] for k in range(first, min(first + ROWS, payload.documents))]
                    ends = start + np.cumsum([len(x) for x in ids])
                    yield pd.DataFrame({"doc_id": pd.array(doc_ids[first:first + ROWS], "Int64"),
                                        "start": ends - [len(x) for x in ids], "ids": [x.tobytes() for x in ids]})
                    start = int(ends[-1])

    return (shards.join(starts, ["shard", "part"]).select("start", "doc_ids", "payload")
            .mapInPandas(decode, "doc_id long, start long, ids binary"))


def stored_token_digests(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Store all documents' token ids and describe each document as read back from the files."""
    path = write_token_files(spark.read.parquet(table_path(tables_dir, "documents")),
                             output or scratch_path(spark, "token-files"),
                             file_encoder(spark, "word_bpe_49k.json", "bare"))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / ID.itemsize).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
