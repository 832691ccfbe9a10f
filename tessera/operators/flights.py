"""Flight-delay operators over raw on-time CSV lines.

Input frames carry ``source_file``, ``line_no`` and ``line`` as a line reader
produces them.  Lines are split at every comma; a line is valid when it has at
least 17 fields and is not a header.  Month and origin stay text exactly as in
the line, so ``'ABC'`` and ``'ABC '`` are different airports and months from
different years pool together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import flight_fields as ff

# Accuracy of the quantile sketch: the rank error is at most n / accuracy
# (0.1% of an origin's values, well inside a 1% rank tolerance).
QUANTILE_ACCURACY = 1000


def _split(lines: DataFrame, *extra: str) -> DataFrame:
    return lines.select(*extra, ff.fields("line").alias("_f"))


def parse_flights(lines: DataFrame, keep_header: bool = False) -> DataFrame:
    """Typed flight records of the valid lines.

    Columns: ``source_file, line_no, month, dep_delay, origin, delayed``.  With
    ``keep_header=True`` header lines are kept as flights of origin ``Origin``.
    """
    f = F.col("_f")
    keep = ~ff.line_is_short("line")
    if not keep_header:
        keep = keep & ~ff.line_is_header("line")
    return (lines.where(keep)
            .select("source_file", "line_no", ff.fields("line").alias("_f"))
            .select("source_file", "line_no",
                    ff.field(f, ff.MONTH).alias("month"),
                    ff.field(f, ff.DEP_DELAY).alias("dep_delay"),
                    ff.field(f, ff.ORIGIN).alias("origin"),
                    ff.delayed_text(ff.field(f, ff.DEP_DELAY)).alias("delayed")))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Every line the delay jobs skip, with reason ``short`` or ``header``."""
    reason = F.when(ff.line_is_short("line"), F.lit("short")).when(ff.line_is_header("line"), F.lit("header"))
    return (lines.where(~ff.line_is_valid("line"))
            .select("source_file", "line_no", "line", reason.alias("reason")))


def delay_rate(flights: DataFrame, by: Sequence[str] = ("origin", "month"),
               delayed: str = "delayed") -> DataFrame:
    """Share of delayed flights per group: ``n_flights, n_delayed, pct_delayed``.

    ``pct_delayed = n_delayed / n_flights * 100``, unrounded.  Every row counts,
    repeated ones too; the aggregate is partial on the map side, so a hub airport
    holding a large share of the rows costs no more than any other.
    """
    return (flights.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n_flights"),
                 F.count_if(F.col(delayed)).alias("n_delayed"))
            .withColumn("pct_delayed", F.col("n_delayed") / F.col("n_flights") * F.lit(100)))


def pooled_rates(rates: DataFrame) -> DataFrame:
    """The rates per origin, added up from those per origin and month."""
    return (rates.groupBy("origin").agg(F.sum("n_flights").alias("n_flights"), F.sum("n_delayed").alias("n_delayed"))
            .withColumn("pct_delayed", F.col("n_delayed") / F.col("n_flights") * F.lit(100)))


def report_key(origin: str = "origin", month: str = "month"):
    """The report key ``'<origin> month <month>'``."""
    return F.concat(F.col(origin), F.lit(" month "), F.col(month))


def report_lines(rates: DataFrame, key) -> DataFrame:
    """Tab-separated report lines ``KEY<TAB>PCT``, one per group."""
    return rates.select(F.concat(key, F.lit("\t"), F.col("pct_delayed").cast("string")).alias("value"))


def worst_months(rates: DataFrame) -> DataFrame:
    """Per origin, every month whose percentage equals the origin's highest (ties kept)."""
    w = Window.partitionBy("origin")
    return (rates.withColumn("_top", F.max("pct_delayed").over(w))
            .where(F.col("pct_delayed") == F.col("_top"))
            .select("origin", "month", "n_flights", "n_delayed", "pct_delayed"))


def file_validation(lines: DataFrame) -> DataFrame:
    """Per source file: rows, short lines, headers, valid rows and re-ingested copies.

    Copies are counted by first collapsing rows per ``(source_file, line_no)``,
    which keeps the aggregation map-side combinable instead of using a distinct count.
    """
    short = ff.line_is_short("line")
    per_line = (lines.select("source_file", "line_no",
                             short.cast("long").alias("s"),
                             (~short & ff.line_is_header("line")).cast("long").alias("h"))
                .groupBy("source_file", "line_no")
                .agg(F.count(F.lit(1)).alias("c"), F.sum("s").alias("s"), F.sum("h").alias("h")))
    return (per_line.groupBy("source_file")
            .agg(F.sum("c").alias("n_rows"), F.sum("s").alias("n_short"), F.sum("h").alias("n_header"),
                 F.sum(F.col("c") - 1).alias("n_copies"))
            .select("source_file", "n_rows", "n_short", "n_header",
                    (F.col("n_rows") - F.col("n_short") - F.col("n_header")).alias("n_valid"),
                    "n_copies"))


def delay_quantiles(lines: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate departure-delay quantiles per origin from a mergeable sketch.

    A line's value is its delay field read as a number (``'+7'`` is 7); ``NA``,
    empty and unparsable fields are left out.  ``n_values`` is exact.
    """
    f = F.col("_f")
    values = (_split(lines.where(ff.line_is_valid("line")))
              .select(ff.field(f, ff.ORIGIN).alias("origin"),
                      ff.delay_minutes(ff.field(f, ff.DEP_DELAY)).alias("v"))
              .where(F.col("v").isNotNull()))
    q = (values.groupBy("origin")
         .agg(F.count(F.lit(1)).alias("n_values"),
              F.percentile_approx("v", list(quantiles), accuracy).alias("_q")))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return q.select("origin", "n_values", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def distinct_tails(lines: DataFrame) -> DataFrame:
    """Distinct tail numbers per origin, empty fields left out, and the number of flights.

    Lines are counted per (origin, tail) first, so one scan gives exact numbers
    and a hub airport is spread over its aircraft.
    """
    f = F.col("_f")
    return (_split(lines.where(ff.line_is_valid("line")))
            .groupBy(ff.field(f, ff.ORIGIN).alias("origin"), ff.field(f, ff.TAIL_NUM).alias("tail"))
            .agg(F.count(F.lit(1)).alias("n"))
            .groupBy("origin")
            .agg(F.sum("n").alias("n_flights"),
                 F.count(F.when(F.col("tail") != "", F.col("tail"))).alias("approx_tails")))


def carrier_delays(lines: DataFrame) -> DataFrame:
    """Per carrier, its delayed flights against those its airports and months let expect.

    A flight's expected value is the delayed share of its (origin, month) over
    all carriers.  Lines are counted per (origin, month, carrier) first, so the
    window sees one row per carrier and group.  ``ratio`` is null where no
    delay is expected.
    """
    f = F.col("_f")
    group = Window.partitionBy("origin", "month")
    counts = (_split(lines.where(ff.line_is_valid("line")))
              .groupBy(ff.field(f, ff.ORIGIN).alias("origin"), ff.field(f, ff.MONTH).alias("month"),
                       ff.field(f, ff.CARRIER).alias("carrier"))
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(ff.delayed_text(ff.field(f, ff.DEP_DELAY))).alias("d")))
    expected = F.col("n") * F.sum("d").over(group) / F.sum("n").over(group)
    return (counts.withColumn("e", expected).groupBy("carrier")
            .agg(F.sum("n").alias("n_flights"), F.sum("d").alias("n_delayed"), F.sum("e").alias("expected_delayed"))
            .withColumn("ratio", F.when(F.col("expected_delayed") > 0, F.col("n_delayed") / F.col("expected_delayed"))))


def delay_causes(lines: DataFrame) -> DataFrame:
    """Five rows per origin: the delay minutes of each reported cause and their share of the origin's total.

    ``n_flights`` counts the lines with minutes above 0.  The causes become rows
    after the aggregation, so no line is multiplied.
    """
    f = F.col("_f")
    minutes = {c: ff.number(ff.field(f, i), outer=" \r") for c, i in ff.CAUSES.items()}
    values = (_split(lines.where(ff.line_is_valid("line")))
              .select(ff.field(f, ff.ORIGIN).alias("origin"), *[m.alias(c) for c, m in minutes.items()]))
    sums = values.groupBy("origin").agg(*[
        F.struct(F.lit(c).alias("cause"), F.coalesce(F.sum(c), F.lit(0.0)).alias("minutes"),
                 F.count_if(F.col(c) > 0).alias("n_flights")).alias(c) for c in ff.CAUSES])
    total = sum((F.col(f"{c}.minutes") for c in ff.CAUSES), F.lit(0.0))
    return (sums.select("origin", total.alias("_total"), F.explode(F.array(*ff.CAUSES)).alias("_c"))
            .select("origin", "_c.cause", "_c.n_flights", "_c.minutes",
                    F.when(F.col("_total") != 0, F.col("_c.minutes") / F.col("_total")).alias("share")))


def typed_flights(lines: DataFrame) -> DataFrame:
    """One typed row per distinct valid line, with the number of lines that gave it (``n_lines``).

    A trailing carriage return is not part of a line.  Fields that hold no
    number, or one too large for their column, are null.
    """
    f = F.col("_f")
    names = {"year": ff.YEAR, "month": ff.MONTH, "day": ff.DAY, "crs_dep_time": ff.CRS_DEP_TIME}
    texts = {"carrier": ff.CARRIER, "flight_num": ff.FLIGHT_NUM, "tail_num": ff.TAIL_NUM, "origin": ff.ORIGIN,
             "dest": ff.DEST}
    decimals = {"dep_delay": ff.DEP_DELAY, "arr_delay": ff.ARR_DELAY, "distance": ff.DISTANCE}
    cancelled = ff.field(f, ff.CANCELLED)
    distinct = (lines.select(F.regexp_replace("line", r"\r\z", "").alias("line")).where(ff.line_is_valid("line"))
                .groupBy("line").agg(F.count(F.lit(1)).alias("n_lines")))
    return _split(distinct, "n_lines").select(
        *[ff.number(ff.field(f, i), "int").alias(c) for c, i in names.items()],
        *[ff.field(f, i).alias(c) for c, i in texts.items()],
        *[ff.number(ff.field(f, i)).alias(c) for c, i in decimals.items()],
        F.when(cancelled == "1", True).when(cancelled == "0", False).alias("cancelled"), "n_lines")


def standin_flights(lineitem: DataFrame, orders: DataFrame, supplier: DataFrame,
                    nation: DataFrame) -> DataFrame:
    """Stand-in flights from the order tables: one per line item with its order,
    supplier and nation.

    ``origin`` is the supplier's nation name, ``month`` the ship month, and
    ``dep_delay`` the days from order to shipment, null when either date is
    null or the order key is a multiple of 50.
    """
    li = lineitem.select("l_orderkey", "l_suppkey", "l_shipdate")
    o = orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_orderdate")
    s = supplier.select(F.col("s_suppkey").alias("l_suppkey"), F.col("s_nationkey").alias("n_nationkey"))
    n = nation.select("n_nationkey", "n_name")
    delay = F.when(F.col("l_orderkey") % 50 != 0,
                   F.datediff(F.to_date("l_shipdate"), F.to_date("o_orderdate")))
    return (li.join(o, "l_orderkey").join(s, "l_suppkey").join(n, "n_nationkey")
            .select(F.col("n_name").alias("origin"), F.month(F.to_date("l_shipdate")).alias("month"),
                    delay.alias("dep_delay"))
            .withColumn("delayed", ff.delayed_number(F.col("dep_delay"))))
