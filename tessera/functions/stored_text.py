"""Text forms of stored indexes, scores and word lists.

Stored text files hold one Python-2-style tuple per line:

* index:       ``(u'cat', {u'a.txt': 0.25, u'b.txt': 1e-05})``
* scores:      ``(u'a.txt:b.txt', 0.1)``
* word list:   ``(u'cat', 3)``

The ``u`` prefixes are optional on read.  Quoted text may hold anything but a
single quote or a backslash, so those ids cannot be written in this form.
Numbers are written with Spark's double-to-text rule (``1.0E-5``); readers
compare values, not digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted string with no quote or backslash inside, optionally with a u prefix.
QUOTED = r"u?'([^'\\]*)'"
# A number: optional sign, digits, optional fraction, optional exponent.
NUMBER = r"[-+]?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
ENTRY = QUOTED + ": (" + NUMBER + ")"

# The repeat never gives entries back, so a line of any length is matched in constant stack space.
INDEX_LINE = r"^\(" + QUOTED + r", \{(?:" + ENTRY + r"(?:, " + ENTRY + r")*+)?\}\)\z"
SCORE_LINE = r"^\(" + QUOTED + r", (" + NUMBER + r")\)\z"

# Characters that cannot appear inside a quoted id of the text form.
UNWRITABLE_ID = r"['\\\r\n\u000B\u000C\u001C\u001D\u001E\u0085\u2028\u2029]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def index_line_readable(line: Column | str) -> Column:
    return F.coalesce(_col(line).rlike(INDEX_LINE), F.lit(False))


def index_line_term(line: Column | str) -> Column:
    return F.regexp_extract(_col(line), r"^\(" + QUOTED, 1)


def index_line_entries(line: Column | str) -> Column:
    """Array of ``struct(doc_id, weight)`` of a readable index line, in line order."""
    body = F.regexp_extract(_col(line), r"(?s)^\(" + QUOTED + r", \{(.*)\}\)\z", 2)
    ids = F.regexp_extract_all(body, F.lit(ENTRY), F.lit(1))
    nums = F.regexp_extract_all(body, F.lit(ENTRY), F.lit(2))
    return F.zip_with(ids, nums, lambda i, w: F.struct(i.alias("doc_id"), w.cast("double").alias("weight")))


def index_line_reason(line: Column | str) -> Column:
    """Why an index line is unreadable: ``blank``, ``escape`` or ``malformed`` (null if readable)."""
    c = _col(line)
    return (F.when(index_line_readable(c), F.lit(None).cast("string"))
            .when(c.rlike(r"^\s*$"), F.lit("blank"))
            .when(F.instr(c, "\\") > 0, F.lit("escape"))
            .otherwise(F.lit("malformed")))


def score_line_readable(line: Column | str) -> Column:
    return F.coalesce(_col(line).rlike(SCORE_LINE), F.lit(False))


def score_line_key(line: Column | str) -> Column:
    return F.regexp_extract(_col(line), SCORE_LINE, 1)


def score_line_value(line: Column | str) -> Column:
    return F.regexp_extract(_col(line), SCORE_LINE, 2).cast("double")


def vocabulary_line_term(line: Column | str) -> Column:
    """The word of a word-list line: text after the first quote up to the next one.

    With no second quote the word runs to the end of the line; a line with no
    quote at all has no word (null).
    """
    return F.get(F.split(_col(line), "'", -1), 1)


def id_writable(doc_id: Column | str) -> Column:
    """Whether an id can be stored in the quoted text form."""
    return ~_col(doc_id).rlike(UNWRITABLE_ID)


def number_text(x: Column | str) -> Column:
    return _col(x).cast("string")


def format_index_line(term: Column | str, entries: Column | str) -> Column:
    """``(u'TERM', {u'DOC': W, ...})`` from a term and an array of ``struct(doc_id, weight)``."""
    parts = F.transform(_col(entries), lambda e: F.concat(F.lit("u'"), e["doc_id"], F.lit("': "),
                                                          number_text(e["weight"])))
    return F.concat(F.lit("(u'"), _col(term), F.lit("', {"), F.array_join(parts, ", "), F.lit("})"))


def format_score_line(key: Column | str, value: Column | str) -> Column:
    """``(u'KEY', VALUE)``."""
    return F.concat(F.lit("(u'"), _col(key), F.lit("', "), number_text(value), F.lit(")"))


def format_vocabulary_line(term: Column | str, score: Column | str) -> Column:
    """``(u'TERM', SCORE)``, the form the word-list reader takes apart."""
    return F.concat(F.lit("(u'"), _col(term), F.lit("', "), _col(score).cast("string"), F.lit(")"))


def pair_key(doc_a: Column | str, doc_b: Column | str) -> Column:
    """The stored pair key ``doc_a:doc_b``; ambiguous when an id contains ``:``."""
    return F.concat_ws(":", _col(doc_a).cast("string"), _col(doc_b).cast("string"))
