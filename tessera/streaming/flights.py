"""Delay rates kept current while flight CSV lines arrive as a stream.

The streaming aggregate holds the running counts per (origin, month) in the
state store; every micro-batch writes the groups it changed to an update log,
and the current report is the newest logged row of each group.  With
``dedupe=True`` each (source_file, line_no) is counted once however often it
arrives: the stream drops keys already seen (state store), so re-ingested rows
and reruns never double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import flights as ops
from tessera.streaming import logs

LINE_SCHEMA = "source_file string, line_no bigint, line string"
RATE_SCHEMA = "origin string, month string, n_flights bigint, n_delayed bigint"


def flight_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def running_delay_rates(lines: DataFrame, dedupe: bool = False) -> DataFrame:
    """Streaming ``origin, month, n_flights, n_delayed`` over the lines seen so far."""
    if dedupe:
        lines = lines.dropDuplicates(["source_file", "line_no"])
    return ops.delay_rate(ops.parse_flights(lines)).drop("pct_delayed")


def current_delay_rates(spark: SparkSession, output: str) -> DataFrame:
    """The current report: newest counts per (origin, month) with ``pct_delayed``."""
    cur = logs.latest_per_key(logs.read_log(spark, f"{output}/updates", RATE_SCHEMA), ["origin", "month"])
    return cur.withColumn("pct_delayed", F.col("n_delayed") / F.col("n_flights") * F.lit(100))


def run_delay_rate_stream(spark: SparkSession, source: str, output: str, dedupe: bool = False,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every flight file available under ``source`` and return the current report.

    ``output`` keeps the checkpoint (``_checkpoint``) and the update log
    (``updates``); calling again with the same ``output`` resumes after the
    last committed batch.
    """
    rates = running_delay_rates(flight_line_stream(spark, source, max_files_per_trigger), dedupe)

    def sink(batch: DataFrame, batch_id: int) -> None:
        logs.write_batch(spark, batch, f"{output}/updates", batch_id)

    logs.run_available(spark, rates.writeStream.outputMode("update").foreachBatch(sink), f"{output}/_checkpoint")
    return current_delay_rates(spark, output)
