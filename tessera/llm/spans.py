"""Pattern matches with their positions, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def gaps(text: Column, pattern: str) -> Column:
    """The text between the pattern's matches: one piece more than there are matches."""
    return F.split(text, pattern, -1)


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """The matches of a pattern, or one group of each, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(group))


def positions(between: Column, found: Column) -> Column:
    """Array of ``struct(start, end)`` of ``found`` in code points, end exclusive; ``between`` are its gaps."""
    sizes = F.zip_with(between, found, lambda gap, m: F.struct(F.char_length(gap).alias("gap"),
                                                               F.coalesce(F.char_length(m), F.lit(0)).alias("size")))
    none = F.array().cast("array<struct<start:int,end:int>>")
    state = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(acc: Column, s: Column) -> Column:
        start = acc["at"] + s["gap"]
        span = F.struct(start.alias("start"), (start + s["size"]).alias("end"))
        return F.struct((start + s["size"]).alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    return F.aggregate(F.slice(sizes, 1, F.size(found)), state, step, lambda acc: acc["spans"])


def whole_rows(docs: DataFrame) -> DataFrame:
    """``row, text``: every row of ``docs`` as one value, so that columns added later replace none of its own."""
    return docs.select(F.struct("*").alias("row"), "text")
