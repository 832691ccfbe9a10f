"""Global positions and prefix sums without a single-partition window.

A window with no ``PARTITION BY`` runs in one task.  Instead the rows are
sorted into ranges and stored once, so that every later read sees the same
ranges.  Rows are numbered inside their range, and each range's offset is
added from the small table of range sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.files import materialize

# monotonically_increasing_id keeps the partition number above this many bits of row number.
ROW_BITS = 33


def with_prefix_sums(df: DataFrame, order: Sequence[Column], weight_col: str | None = None) -> DataFrame:
    """Add ``_cum``: the sum of ``weight_col`` (or the row count) up to and including each row.

    ``order`` must be a total order (include a tie-break key) for positions to
    be deterministic.  The session's shuffle partitions set the number of ranges.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id())
    rows = (materialize(df.sparkSession, ranged, "sorted-ranges")
            .withColumn("_range", F.shiftright("_row", ROW_BITS)))
    weight = F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long")
    sizes = rows.groupBy("_range").agg(F.sum(weight).alias("_size"))
    offsets = sizes.select("_range", (F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")).alias("_off"))
    if weight_col:
        place = F.sum(weight).over(Window.partitionBy("_range").orderBy("_row"))
    else:
        place = F.col("_row").bitwiseAND((1 << ROW_BITS) - 1) + 1
    # One row per range: the broadcast side is bounded by the number of ranges.
    return (rows.withColumn("_cum", place).join(F.broadcast(offsets), "_range")
            .withColumn("_cum", F.col("_cum") + F.col("_off")).drop("_row", "_range", "_off"))


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column giving each row's place in ``order``."""
    return with_prefix_sums(df, order).withColumnRenamed("_cum", name)
