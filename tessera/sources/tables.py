"""Stored input tables: one Parquet file (or folder) per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan over the cluster's cores when it has fewer splits than cores.

    A large input already arrives as many splits and is left alone (no extra
    shuffle); a small table stored as one row group would otherwise run every
    CPU-heavy step (splitting, tokenizing) in a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, root: str, name: str, spread_small: bool = True) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    df = spark.read.parquet(table_path(root, name))
    return spread(df) if spread_small else df
