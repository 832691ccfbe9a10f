"""Column expressions over raw on-time flight CSV lines.

A line is split at every comma with no quoting and no trimming.  Fields are
0-based: 1 is the month, 10 the tail number, 15 the departure delay in minutes
and 16 the origin airport.  A line with fewer than 17 fields is *short*; a line
whose field 1 is ``Month`` and field 16 is ``Origin`` is a *header*.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

YEAR = 0
MONTH = 1
DAY = 2
CRS_DEP_TIME = 5
CARRIER = 8
FLIGHT_NUM = 9
TAIL_NUM = 10
ARR_DELAY = 14
DEP_DELAY = 15
ORIGIN = 16
DEST = 17
DISTANCE = 18
CANCELLED = 21
# Delay minutes by reported cause.
CAUSES = {"carrier": 24, "weather": 25, "nas": 26, "security": 27, "late_aircraft": 28}
MIN_FIELDS = 17


def fields(line: Column | str = "line") -> Column:
    """All comma-separated fields of a line; empty fields are kept, also trailing ones."""
    return F.split(F.col(line) if isinstance(line, str) else line, ",", -1)


def field(parts: Column, i: int) -> Column:
    """Field ``i`` (0-based) or null when the line is too short (never raises under ANSI)."""
    return F.get(parts, i)


def is_short(parts: Column) -> Column:
    return F.size(parts) < MIN_FIELDS


def is_header(parts: Column) -> Column:
    """A header line, as repeated at the top of every file (only for non-short lines)."""
    return (field(parts, MONTH) == F.lit("Month")) & (field(parts, ORIGIN) == F.lit("Origin"))


def is_valid(parts: Column) -> Column:
    return ~is_short(parts) & ~is_header(parts)


# Line-level forms of the same tests, one regular expression each and no array:
# a line has at least 17 fields when it holds at least 16 commas; a header has
# "Month" as field 1 and "Origin" as field 16 (``\z`` so that a trailing CR never
# passes for the end of the field).
AT_LEAST_17_FIELDS = r"^([^,]*,){16}"
HEADER_LINE = r"^[^,]*,Month,([^,]*,){14}Origin(,|\z)"


def line_is_short(line: Column | str = "line") -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return ~c.rlike(AT_LEAST_17_FIELDS)


def line_is_header(line: Column | str = "line") -> Column:
    """A header line (only meaningful for lines that are not short)."""
    c = F.col(line) if isinstance(line, str) else line
    return c.rlike(HEADER_LINE)


def line_is_valid(line: Column | str = "line") -> Column:
    return ~line_is_short(line) & ~line_is_header(line)


def delayed_text(dep_delay: Column) -> Column:
    """The delay rule on text: not ``NA`` and greater than ``'0'`` in code-point order.

    So ``'5'``, ``'12'`` and ``'0.0'`` are delayed while ``'0'``, ``'-3'``, ``''``,
    ``'+5'``, ``' 7'`` and ``'NA'`` are not.  Null is not delayed.
    """
    return F.coalesce((dep_delay != F.lit("NA")) & (dep_delay > F.lit("0")), F.lit(False))


def delayed_number(dep_delay: Column) -> Column:
    """The delay rule on a numeric delay: strictly positive; null is not delayed."""
    return F.coalesce(dep_delay > F.lit(0), F.lit(False))


def number(text: Column, kind: str = "double", outer: str = " ") -> Column:
    """A field as ``int`` or ``double``: an optional sign and digits, in a double also a point with digits.

    ``outer`` characters are trimmed first.  Any other text, and a number too large for the type, gives null.
    """
    txt = F.btrim(text, F.lit(outer))
    value = F.when(txt.rlike(r"^[+-]?[0-9]+\z" if kind == "int" else r"^[+-]?[0-9]+(\.[0-9]+)?\z"), txt.try_cast(kind))
    return value if kind == "int" else F.when(F.abs(value) < F.lit(float("inf")), value)


def delay_minutes(dep_delay: Column) -> Column:
    """The delay as a number: outer spaces trimmed, optional sign and fraction allowed.

    ``'+7'`` is 7.0 and ``'12.0'`` is 12.0; ``'NA'``, empty and unparsable text give null.
    """
    txt = F.trim(dep_delay)
    ok = txt.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    return F.when(ok, F.regexp_replace(txt, r"^\+", "").try_cast("double"))
