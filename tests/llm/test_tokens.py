"""Token ids, token files, packing and vector search against plain versions."""

import os
import random
import struct
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import packing, token_files, vector_search
from tessera.llm.token_ids import file_encoder

DOCS = "doc_id long, text string"
PARTS = ["a", "B", "\xe9", "\xdf", " ", "  ", "\n", "\t", "\x1c", "\x85", "　", "'s", "1", "22", "!", "..", "<|endoftext|>",
         "́", "Σ", "İ", "中", "\U0001f642", "don't", "\r\n", "\xa0", "​", "\xc5", "word", "The", " word."]


def tokenizer(name):
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    t.encode_special_tokens = True
    return t


def texts(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 40))) for _ in range(n)]


@pytest.mark.parametrize("name, cut", [("byte_bpe_50k.json", "spaced"), ("word_bpe_49k.json", "bare")])
def test_remembered_words_give_the_ids_of_whole_texts(spark, name, cut):
    encoder, whole = file_encoder(spark, name, cut), tokenizer(name)
    for text in texts(3000, 1):
        ids = whole.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == struct.pack(f"<{len(ids)}I", *ids), ascii(text)
    assert encoder.encode(None) == b""


def test_token_files_give_back_every_document(spark, tmp_path):
    whole = tokenizer("word_bpe_49k.json")
    rows = list(enumerate(texts(200, 2))) + [(500, None), (501, "word " * 20_000)]
    random.Random(1).shuffle(rows)
    path = token_files.write_token_files(spark.createDataFrame(rows, DOCS), str(tmp_path / "t"),
                                         file_encoder(spark, "word_bpe_49k.json", "bare"), docs_per_shard=40)
    found = {r.doc_id: (r.start, bytes(r.ids)) for r in token_files.read_token_files(spark, path).collect()}
    start = 0
    for doc_id, text in sorted(rows):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert found[doc_id] == (start, ids.tobytes())
        start += len(ids)
    shard = spark.read.parquet(path + "/shards").first()
    with pytest.raises(ValueError):
        token_files.Payload(bytes(shard.payload), b"another dictionary")
    empty = token_files.write_token_files(spark.createDataFrame([], DOCS), str(tmp_path / "e"),
                                          file_encoder(spark, "word_bpe_49k.json", "bare"))
    assert token_files.read_token_files(spark, empty).count() == 0


def test_packing_puts_every_id_in_one_piece(spark):
    rows = list(enumerate(texts(150, 3))) + [(500, None), (501, "one two " * 300), (502, "same"), (502, "same")]
    encoder = file_encoder(spark, "byte_bpe_50k.json", "spaced")
    pieces = packing.pack(spark.createDataFrame(rows, DOCS), encoder, length=64, docs_per_shard=50).collect()
    ids = {d: encoder.encode(t) + b"\0" * 4 for d, t in rows}
    sequences, covered = {}, {}
    for p in pieces:
        assert zlib.crc32(ids[p.doc_id][p.start * 4:(p.start + p.length) * 4]) == p.ids_crc32
        assert p.doc_tokens == len(ids[p.doc_id]) // 4
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        covered[p.doc_id] = covered.get(p.doc_id, 0) + p.length
    assert covered == {d: len(x) // 4 * (2 if d == 502 else 1) for d, x in ids.items()}
    for parts in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 64
    assert sum(sum(n for _, n in s) < 64 for s in sequences.values()) <= 6
    assert packing.pack(spark.createDataFrame([], DOCS), encoder).count() == 0


def test_a_seed_is_packed_with_its_most_similar_document():
    documents = [np.array(d, "<u4") for d in ([1, 2, 3, 4], [9, 8, 7, 6], [1, 2, 3, 5], [9, 8, 7, 5])]
    statistics = packing.TermStatistics(np.full(10, 1.0, np.float32), 4.0)
    windows = {}
    for doc, _, _, window, _ in packing.fill_windows(documents, statistics, 8):
        windows.setdefault(window, []).append(doc)
    assert windows == {0: [0, 2], 1: [1, 3]} or windows == {0: [0, 2], 1: [3, 1]}


def test_similar_documents_share_sequences_in_a_corpus_of_many_shards(spark):
    rng = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = ["".join(rng.choice(letters) for _ in range(6)) for _ in range(4000)]
    # 100 subjects with words of their own; eight documents each, which share most of them, and 400 copies of one text.
    rows = [(i, " ".join(rng.sample(words[i % 100 * 40:i % 100 * 40 + 40], 32))) for i in range(800)]
    rows += [(i, " ".join(words[:32])) for i in range(1000, 1400)]
    pieces = packing.pack(spark.createDataFrame(rows, DOCS), file_encoder(spark, "byte_bpe_50k.json", "spaced"),
                          length=512, docs_per_shard=20).collect()
    sequences, shards = {}, {}
    for p in pieces:
        shards.setdefault(p.sequence_id >> packing.SHARD_BITS, set()).add(p.doc_id)
        if p.doc_id < 800:
            sequences.setdefault(p.sequence_id, set()).add(p.doc_id)
    together = {d for s in sequences.values() for d in s if any(d != e and d % 100 == e % 100 for e in s)}
    assert len(together) > 400
    assert len(shards) >= 50 and max(map(len, shards.values())) <= 40


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, [float(x) for x in rng.normal(0, 0.2, 12).round(1)]) for i in range(300)]
    vectors += [(i, vectors[7][1]) for i in range(300, 420)]  # one very common vector, so scores tie
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 12), (903, [float("inf")] * 12)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    rows = table.select("vec_id", vector_search.integer_weights("embedding").alias("weights"))
    found = vector_search.top_k(rows, rows.where("vec_id % 20 = 0"), 5, shard_vectors=70, query_block=9).collect()
    matrix = np.floor(64 * np.array([v for _, v in vectors]))
    expected = set()
    for q in range(0, 420, 20):
        scores = matrix @ matrix[q]
        best = [i for i in np.lexsort((np.arange(420), -scores)) if i != q][:5]
        expected |= {(q, n + 1, int(i), int(scores[i])) for n, i in enumerate(best)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert vector_search.top_k(rows.limit(0), rows, 5).count() == 0


def test_repeated_ids_take_one_rank_each(spark):
    weights = {1: [[5.0, 0.0]], 2: [[4.0, 1.0]] * 3, 3: [[3.0, 0.0], [1.0, 9.0], [2.0, 0.0]], 4: [[1.0, 1.0]], 5: [[0.0, 1.0]]}
    rows = spark.createDataFrame([(i, w) for i, ws in weights.items() for w in ws], "vec_id long, weights array<double>")
    found = vector_search.top_k(rows, rows.where("vec_id in (2, 3)"), 3)
    assert sorted(tuple(r) for r in found.collect()) == [
        (2, 1, 1, 20), (2, 2, 3, 13), (2, 3, 4, 5), (3, 1, 1, 15), (3, 2, 2, 13), (3, 3, 4, 10)]


@pytest.mark.parametrize(("size", "shards"), [(500, 7), (40, 40), (3, 8), (0, 4), (9, 1)])
def test_shard_ends_cut_the_keys_evenly(spark, size, shards):
    rng = np.random.default_rng(size)
    keys = np.sort(rng.integers(-2**62, 2**62, size))
    ends = packing.shard_ends(spark.createDataFrame([(int(k),) for k in keys], "key long"), shards)
    assert sorted(ends) == sorted({int(keys[i * size // shards]) for i in range(1, shards)} if size else [])
