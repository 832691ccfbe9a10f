"""Secrets in texts: known key formats, and strings that are too random for language.

Three patterns find assignments, access keys and long hexadecimal strings.
Beyond them, every long run of key characters is a candidate.  A window slides
over it and its Shannon entropy is kept by counts: a step takes one character
out and one in, and changes only their two terms of the sum.  Windows count as
random above a threshold that depends on the candidate's character class, as
hexadecimal text cannot reach the entropy of base-64 text.  Candidates on the
allow list (identifiers, placeholders) are left alone.

Everything is built from Spark's own column functions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.spans import gaps, matches, positions, whole_rows
from tessera.sources.tables import table_path

ASSIGNMENT = (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
              r"([A-Za-z0-9+/_.=-]+)")
SHORTEST_VALUE = 6
# Kinds in the order in which equal starts are listed; a match is as long as its run of characters.
KINDS = (("assign", ASSIGNMENT), ("access", r"AKIA[A-Z0-9]{16,}"), ("hex", r"[0-9a-f]{24,}"))
# What a text must hold for a kind to be worth a search.
SIGNS = {"assign": r"[:=]", "access": "AKIA", "hex": r"[0-9a-f]{24}"}

WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Character classes, first match counts: pattern of the whole candidate and the least entropy in bits.
CLASSES = ((r"^[0-9]+$", math.inf), (r"^[0-9a-fA-F]+$", 3.0), (r"[0-9]", 3.7), (r"[a-z].*[A-Z].*[a-z]", 4.0))
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUID
    r"(?i)example|sample|placeholder|changeme|your[-_]",
    r"^/?[a-z0-9_-]+(/[a-z0-9_-]+)+/?$",  # path
    r"(?i)0123456789|abcdefghij",
)
# Words that say nothing of what stands beside them when they are a part of their own, as in a path.
PLACEHOLDERS = ("example", "sample", "placeholder", "changeme")
REDACTED = "[SECRET]"


def _weight(n: Column) -> Column:
    """n log2 n for a count of 0 to WINDOW."""
    table = F.array(*(F.lit(k * math.log2(k) if k else 0.0) for k in range(WINDOW + 2)))
    return F.get(table, n)


def random_part(candidate: Column) -> Column:
    """``struct(first, last)``: offsets of the first and last random window's start, null if there is none."""
    for word in PLACEHOLDERS:
        candidate = F.regexp_replace(candidate, f"(?i)(?<![A-Za-z0-9+]){word}(?![A-Za-z0-9+])", "_" * len(word))
    least = reduce(lambda rest, c: F.when(candidate.rlike(c[0]), F.lit(c[1])).otherwise(rest), reversed(CLASSES),
                   F.lit(math.inf))
    none = F.lit(None).cast("int")
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("window"), F.lit(0.0).alias("sum"),
                     none.alias("first"), none.alias("last"))

    def slide(limit: Column):
        def step(acc: Column, char: Column) -> Column:
            full = acc["at"] >= WINDOW
            rest = F.when(full, F.substring(acc["window"], 2, WINDOW)).otherwise(acc["window"])
            out = F.substring(acc["window"], 1, 1)

            def count(text: Column, c: Column) -> Column:
                return F.length(text) - F.length(F.replace(text, c, F.lit("")))

            gone, come = count(acc["window"], out), count(rest, char)
            total = (acc["sum"] + F.when(full, _weight(gone - 1) - _weight(gone)).otherwise(0.0)
                     + _weight(come + 1) - _weight(come))
            at = acc["at"] + 1
            random = (at >= WINDOW) & (F.lit(math.log2(WINDOW)) - total / WINDOW >= limit)
            start = F.when(random, at - WINDOW)
            return F.struct(at.alias("at"), F.concat(rest, char).alias("window"), total.alias("sum"),
                            F.coalesce(acc["first"], start).alias("first"), F.coalesce(start, acc["last"]).alias("last"))
        return step

    found = F.transform(F.array(least), lambda limit: F.aggregate(
        F.filter(F.split(candidate, ""), lambda c: c != ""), state, slide(limit),
        lambda acc: F.struct(acc["first"].alias("first"), acc["last"].alias("last"))))[0]
    allowed = reduce(lambda a, b: a | b, (candidate.rlike(p) for p in ALLOWED))
    return F.when(~allowed & (least < math.inf), found)


def _named(kind: int, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def _random_strings(text: Column) -> Column:
    """Spans of the random part of every candidate in the text that has one."""
    runs = F.zip_with(positions(gaps(text, CANDIDATE), matches(text, CANDIDATE)), matches(text, CANDIDATE),
                      lambda s, m: F.struct(s["start"].alias("start"), random_part(m).alias("part")))
    return F.transform(F.filter(runs, lambda r: r["part"]["first"].isNotNull()), lambda r: F.struct(
        (r["start"] + r["part"]["first"]).alias("start"), F.lit(len(KINDS)).alias("kind"),
        (r["start"] + r["part"]["last"] + WINDOW).alias("end")))


def _blanked(text: Column, spans: Column) -> Column:
    """The text with spaces in place of the spans, which are sorted by start."""
    def blank(acc: Column, s: Column) -> Column:
        start, end = F.greatest(acc["at"], s["start"]), F.greatest(acc["at"], s["end"])
        return F.struct(end.alias("at"), F.concat(acc["text"], F.substring(text, acc["at"] + 1, start - acc["at"]),
                                                  F.repeat(F.lit(" "), end - start)).alias("text"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), blank, lambda acc: F.concat(
        acc["text"], F.substring(text, acc["at"] + 1, F.char_length(text))))


def _touches(spans: str, r: Column) -> Column:
    return F.exists(spans, lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base`` and ``spans``: arrays of ``struct(start, kind, end)`` in text order.

    ``kind`` numbers the three patterns from 0, and 3 is a random string outside
    of them: where one runs into a pattern's match, what lies beside the match is
    judged by itself.  ``base`` holds the patterns' matches only.  Null and empty texts have
    empty arrays.
    """
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    text = F.coalesce(F.col("text"), F.lit(""))
    out = docs
    for kind, (name, pattern) in enumerate(KINDS):
        found = positions(gaps(text, pattern), matches(text, pattern))
        if name == "assign":  # a short value is no secret, but still part of its match
            sized = F.zip_with(found, matches(text, pattern, 1),
                               lambda s, m: F.struct(s["start"], s["end"], F.length(m).alias("size")))
            found = F.filter(sized, lambda s: s["size"] >= SHORTEST_VALUE)
        out = out.withColumn(f"_{name}", F.when(text.rlike(SIGNS[name]), _named(kind, found)).otherwise(none))
    out = out.withColumn("base", F.array_sort(F.concat(*(f"_{k[0]}" for k in KINDS))))
    out = out.withColumn("_random", F.when(text.rlike(CANDIDATE), _random_strings(text)).otherwise(none))
    out = out.withColumn("_mixed", F.filter("_random", lambda r: _touches("base", r)))
    out = out.withColumn("_beside", F.when(F.size("_mixed") > 0, _blanked(text, F.col("base"))))
    beside = F.filter(_random_strings(F.col("_beside")), lambda r: _touches("_mixed", r))
    new = F.concat(F.filter("_random", lambda r: ~_touches("base", r)), F.when(F.size("_mixed") > 0, beside).otherwise(none))
    return (out.withColumn("spans", F.array_sort(F.concat("base", new)))
            .select(*docs.columns, "base", "spans"))


def redact(docs: DataFrame, mark: str = REDACTED) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark`` and ``n_chars``, if there, counted anew."""
    found = find_secrets(whole_rows(docs))
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def cut(acc: Column, s: Column) -> Column:
        kept = F.substring(F.col("text"), acc["at"] + 1, s["start"] - acc["at"])
        grown = F.when(s["start"] >= acc["at"], F.concat(acc["text"], kept, F.lit(mark))).otherwise(acc["text"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), grown.alias("text"))

    clean = F.aggregate("spans", state, cut, lambda acc: F.concat(
        acc["text"], F.substring(F.col("text"), acc["at"] + 1, F.char_length("text"))))
    changed = F.size("spans") > 0
    new = found.select("row", changed.alias("changed"), F.when(changed, clean).otherwise(F.col("text")).alias("text"))
    replaced = {"text": F.col("text"),
                "n_chars": F.when(F.col("changed"), F.char_length("text").cast("long")).otherwise(F.col("row.n_chars"))}
    return new.select(*(replaced[c].alias(c) if c in replaced else F.col("row")[c].alias(c) for c in docs.columns))


def span_text(spans: Column | str) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*(F.lit(k[0]) for k in KINDS), F.lit("entropy"))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = find_secrets(spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, k)) for k in range(len(KINDS))]
    counts = [(F.size(kinds) - n).cast("long").alias(f"n_{name}") for n, (name, _) in zip(counts, KINDS)]
    return found.select("doc_id", *counts, F.sha2(span_text("base").cast("binary"), 256).alias("base_sha256"),
                        span_text("spans").alias("spans"))
