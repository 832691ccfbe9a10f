"""Per-batch result logs written exactly once per streaming batch id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources import files


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


# Hash buckets of a bucketed log: readers that need a few keys scan only their buckets.
BUCKETS = 64


def bucket_of(key) -> "F.Column":
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def write_batch(spark: SparkSession, df: DataFrame, root: str, batch_id: int, bucket_key: str | None = None) -> bool:
    """Write ``df`` as batch ``batch_id`` of log ``root``; False if that batch is already stored.

    With ``bucket_key`` the batch is laid out in ``bucket=<b>`` folders by a hash of that column.
    """
    path = batch_path(root, batch_id)
    if files.path_exists(spark, path):
        return False
    if bucket_key is None:
        files.write_new(spark, path, lambda p: df.write.parquet(p))
    else:
        out = df.withColumn("bucket", bucket_of(bucket_key))
        files.write_new(spark, path, lambda p: out.write.partitionBy("bucket").parquet(p))
    return True


def read_log(spark: SparkSession, root: str, schema: str, bucketed: bool = False,
             buckets: list[int] | None = None) -> DataFrame:
    """All batches of a log with their ``batch`` number (empty frame if nothing is stored yet).

    For a bucketed log, ``buckets`` limits the scan to those bucket folders.
    """
    full = schema + ", batch long" + (", bucket int" if bucketed else "")
    if not any(n.startswith("batch=") for n in files.list_children(spark, root)):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(root)
    if bucketed and buckets is not None:
        df = df.where(F.col("bucket").isin(buckets))
    return df


def latest_per_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For every key, its row from the newest batch that wrote it."""
    cols = [c for c in log.columns if c not in keys and c != "batch"]
    newest = F.max_by(F.struct(*cols), "batch")
    return log.groupBy(*keys).agg(newest.alias("_r")).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


# Rows sent to a Python worker at a time; a row may hold a whole file's text.
STREAM_BATCH_ROWS = 1000
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_available(spark: SparkSession, stream_writer, checkpoint: str, state_partitions: int | None = None):
    """Start a streaming write that processes everything available, then stops.

    A new query's state is spread over ``state_partitions`` partitions (default:
    one per core) and kept in RocksDB stores, which hold large state (such as
    every ingested line key) on local disk rather than on the heap.  Spark
    records both choices in the checkpoint, so a resumed query keeps them.
    """
    settings = {"spark.sql.shuffle.partitions": str(state_partitions or spark.sparkContext.defaultParallelism),
                "spark.sql.execution.arrow.maxRecordsPerBatch": str(STREAM_BATCH_ROWS),
                "spark.sql.streaming.stateStore.providerClass": ROCKSDB}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        query = (stream_writer.option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    query.awaitTermination()
    return query
