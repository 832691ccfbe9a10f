"""Column expressions that cut corpus text into lines and tokens.

Two tokenizers are supported:

* ``split`` -- tokens are maximal runs of ASCII letters and digits, lower-cased.
  Every other character (punctuation, accented and non-Latin letters) separates
  tokens, so ``"Don't -- cat|bird café"`` gives ``don, t, cat, bird, caf``.
* ``squash`` -- the text is cut at runs of white space; each piece is fully
  lower-cased and every character other than ``a-z``, ``0-9`` and ``|`` is deleted.
  Pieces that become empty stay as the empty term, so the same text gives
  ``dont, '', cat|bird, caf``.

Everything here is a built-in Spark expression evaluated row by row, with no
shuffle and no Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line breaks: CR LF as one break, or any one of LF, CR, VT, FF, FS, GS, RS, NEL,
# LINE SEPARATOR and PARAGRAPH SEPARATOR (the set Python's str.splitlines uses).
LINE_BREAK = r"\r\n|[\n\r\u000B\u000C\u001C\u001D\u001E\u0085\u2028\u2029]"

# A split token: a maximal run of ASCII letters and digits.
SPLIT_TOKEN = r"[A-Za-z0-9]+"

# A squash piece: a maximal run of characters that are not white space, where white
# space is TAB, LF, VT, FF, CR, FS..US, NEL and the Unicode classes Zs, Zl and Zp.
SQUASH_PIECE = r"[^\t\n\u000B\u000C\r\u001C-\u001F\u0085\p{Zs}\p{Zl}\p{Zp}]+"

# Characters a squash term keeps after lower-casing.
SQUASH_DROP = r"[^a-z0-9|]"

# A term made only of digits; such terms never enter a vocabulary.
ALL_DIGITS = r"^[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def doc_id_from_path(path: Column | str) -> Column:
    """The document id of a file: the text after the last ``/`` of its path, unchanged."""
    return F.substring_index(_col(path), "/", -1)


def line_parts(content: Column | str) -> Column:
    """The text cut at every line break (a final break leaves one empty part)."""
    return F.split(_col(content), LINE_BREAK, -1)


def drop_final_empty(parts: Column | str) -> Column:
    """Drop the empty part after a final break; pass a column reference, not an expression."""
    p = _col(parts)
    return F.when(F.element_at(p, -1) == F.lit(""), F.slice(p, 1, F.size(p) - 1)).otherwise(p)


def split_lines(content: Column | str) -> Column:
    """The lines of a text, without their breaks.

    A break at the very end does not start a further line, empty text has no
    lines, and empty lines between breaks are kept.  (For large inputs prefer
    :func:`line_parts` into a column, then :func:`drop_final_empty` on it, so the
    split runs once per text.)
    """
    return drop_final_empty(line_parts(content))


def split_tokens(line: Column | str) -> Column:
    """The ``split`` tokens of a line, in order."""
    runs = F.regexp_extract_all(_col(line), F.lit(SPLIT_TOKEN), F.lit(0))
    return F.transform(runs, lambda t: F.lower(t))


def squash_tokens(text: Column | str) -> Column:
    """The ``squash`` terms of a text, in order; empty terms are kept."""
    pieces = F.regexp_extract_all(_col(text), F.lit(SQUASH_PIECE), F.lit(0))
    return F.transform(pieces, lambda p: F.regexp_replace(F.lower(p), SQUASH_DROP, ""))


def drop_stop_words(tokens: Column, stop_words: Sequence[str], mode: str = "first") -> Column:
    """Remove stop words from a token array (pass a column reference, not an expression).

    ``mode="first"`` removes only the first occurrence of each stop word in the
    array (later repeats stay), ``"all"`` removes every occurrence and ``"none"``
    keeps the tokens as they are.  Stop words match exactly.

    Tokens are tagged with their position, sorted by (token, position), compared
    with their sorted predecessor, and the survivors sorted back, which stays fast
    for one enormous line.
    """
    stop = sorted(set(stop_words))
    if mode == "none" or not stop:
        return tokens
    if mode == "all":
        return F.filter(tokens, lambda t: ~t.isin(stop))
    if mode != "first":
        raise ValueError(f"unknown stop mode {mode!r}; use 'first', 'all' or 'none'")
    tagged = F.transform(tokens, lambda t, i: F.struct(t.alias("t"), i.alias("i")))
    ordered = F.array_sort(tagged)
    blank = F.array(F.struct(F.lit(None).cast("string").alias("t"), F.lit(None).cast("int").alias("i")))
    previous = F.slice(F.concat(blank, ordered), 1, F.size(ordered))
    flagged = F.zip_with(
        ordered, previous,
        lambda x, p: F.struct(
            x["i"].alias("i"),
            x["t"].alias("t"),
            (x["t"].isin(stop) & (p["t"].isNull() | (p["t"] != x["t"]))).alias("drop"),
        ),
    )
    return F.transform(F.array_sort(F.filter(flagged, lambda x: ~x["drop"])), lambda x: x["t"])


def is_all_digits(term: Column | str) -> Column:
    """True for a non-empty term made only of the digits 0-9."""
    return _col(term).rlike(ALL_DIGITS)
