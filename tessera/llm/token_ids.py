"""Token ids of whole texts, with the ids of repeated words remembered.

A tokenizer that cuts text at white space before it merges gives every word
the same ids wherever it stands.  The encoder asks the tokenizer once per
distinct word and joins the remembered ids, which gives the ids of the whole
text.  ``cut`` names the rule that fits the tokenizer file:

* ``spaced`` -- words keep the white space before them (byte-level vocabularies);
* ``bare`` -- white space is dropped (vocabularies that mark word ends).
"""

from __future__ import annotations

import os
import re
import struct

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# The characters with the Unicode property White_Space; Python's rule also counts four separators.
WHITE = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f")
SEPARATORS = "\x1c\x1d\x1e\x1f"
BARE_WORDS = re.compile(f"[^{WHITE}]+").findall
SPACED_WORDS = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+").findall
# A word of Latin letters with at most a space before and punctuation after it.  Both kinds of vocabulary
# split it into these two pieces and merge each by itself.
LETTERS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
SIMPLE = re.compile(rf"( ?[{LETTERS}]+)([.,;:!?&%*#$]*)")
# Words remembered per task before the memory starts anew.
REMEMBERED = 1_500_000
# Longer words are rare and take much memory.
LONGEST = 64


class _WideSpace(LookupError):
    """A single space stands beside other white space, so the text can't be cut there."""


class _Words(dict):
    """Ids per word; a word not seen before is encoded when it is looked up."""

    def __init__(self, tokenizer: Tokenizer, alphabet: dict[int, str]) -> None:
        super().__init__()
        self._tokenizer, self._model, self._alphabet = tokenizer, tokenizer.model, alphabet

    def _merged(self, letters: str) -> bytes:
        """Ids of letters, sent straight to the merges, which is much faster than the whole tokenizer."""
        ids = [t.id for t in self._model.tokenize(letters.translate(self._alphabet))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _keep(self, word: str, ids: bytes) -> bytes:
        if len(word) <= LONGEST:
            self[word] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        simple = SIMPLE.fullmatch(word)
        if simple is None:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
            return self._keep(word, struct.pack(f"<{len(ids)}I", *ids))
        return self._keep(word, self[simple[1]] + self[simple[2]] if simple[2] else self._merged(word))


class _WordsAfterSpace(_Words):
    """Ids per word with the space before it, which the keys leave out."""

    def __init__(self, words: _Words) -> None:
        super().__init__(words._tokenizer, words._alphabet)
        self._words = words

    def __missing__(self, word: str) -> bytes:
        simple = SIMPLE.fullmatch(word)
        if simple is not None:
            return self._keep(word, self[simple[1]] + self._words[simple[2]] if simple[2] else self._merged(" " + word))
        if not word.strip(WHITE) or word[0] in WHITE or word[-1] in WHITE:
            raise _WideSpace
        first, *rest = SPACED_WORDS(word)
        if rest:  # words joined by a line break, seldom the same again
            return b"".join([self[first], *map(self._words.__getitem__, rest)])
        return self._keep(word, self._words[" " + word])


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit ids; special tokens' names are ordinary text.

    ``kept`` is a broadcast empty dict: every Python worker has its own copy of
    it for all tasks it runs, so words stay remembered from task to task.
    """

    def __init__(self, tokenizer: str, cut: str, kept: Broadcast | None = None) -> None:
        if cut not in ("spaced", "bare"):
            raise ValueError(f"unknown cut {cut!r}; use 'spaced' or 'bare'")
        self._json, self._cut, self._kept = tokenizer, cut, kept
        self._memory: dict | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_memory": None}

    def _open(self) -> dict:
        memory = {} if self._kept is None else self._kept.value
        if not memory:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks already use all cores
            tokenizer = Tokenizer.from_str(self._json)
            tokenizer.encode_special_tokens = True
            signs = ByteLevel(add_prefix_space=False, use_regex=False)
            lower = self._cut == "bare"
            alphabet = {c: signs.pre_tokenize_str(chr(c).lower() if lower else chr(c))[0][0]
                        for c in range(256) if SIMPLE.fullmatch(chr(c)) or c == 32}
            words = _Words(tokenizer, alphabet)
            memory.update(words=words, after_space=_WordsAfterSpace(words))
        return memory

    def encode(self, text: str | None) -> bytes:
        self._memory = self._memory or self._open()
        words, after_space = self._memory["words"], self._memory["after_space"]
        if len(words) + len(after_space) > REMEMBERED:
            words.clear()
            after_space.clear()
        text = text or ""
        if self._cut == "bare":
            cut = BARE_WORDS(text) if any(c in text for c in SEPARATORS) else text.split()
            return b"".join(map(words.__getitem__, cut))
        first, *rest = text.split(" ")
        try:
            if first and first[-1] in WHITE:
                raise _WideSpace
            return b"".join([*map(words.__getitem__, SPACED_WORDS(first)), *map(after_space.__getitem__, rest)])
        except _WideSpace:
            return b"".join(map(words.__getitem__, SPACED_WORDS(text)))

    def largest_id(self) -> int:
        return Tokenizer.from_str(self._json).get_vocab_size() - 1


def file_encoder(spark: SparkSession, name: str, cut: str, folder: str | None = None) -> Encoder:
    """An encoder for a job: the tokenizer file ``name`` of ``folder``, by default what TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return Encoder(f.read(), cut, spark.sparkContext.broadcast({}))
