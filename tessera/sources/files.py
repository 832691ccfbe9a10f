"""Output paths and write-once commits on the cluster file system.

Every job output is written to a staging folder beside its final path and then
renamed into place, so a path is either absent or complete: a job stopped half
way leaves no partial output under the final name, and a rerun simply writes
again.  An existing final path is never replaced ("fail rather than
overwrite").  Scratch results go under ``spark.checkpoint.dir``, which on a
cluster must name a shared folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


class OutputExistsError(FileExistsError):
    """The output path of a job already exists; jobs never overwrite results."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # Single-machine session: a local folder is shared by every task.
        root = tempfile.mkdtemp(prefix="tessera-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder "
                           "that every executor can reach")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the checkpoint folder for one job's outputs."""
    return f"{checkpoint_root(spark)}/tessera/{label}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def absolute_path(spark: SparkSession, path: str) -> str:
    """The path within its file system, from the root on, without a final ``/``."""
    fs, hpath = _fs(spark, path)
    return fs.makeQualified(hpath).toUri().getPath().rstrip("/")


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def write_new(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Run ``write(staging_path)`` and move the result to ``path`` in one rename.

    Raises :class:`OutputExistsError` if ``path`` exists before or after the write.
    """
    fs, target = _fs(spark, path)
    if fs.exists(target):
        raise OutputExistsError(f"output path already exists: {path}")
    parent = target.getParent()
    fs.mkdirs(parent)
    jvm = spark.sparkContext._jvm
    staging = jvm.org.apache.hadoop.fs.Path(parent, f".{target.getName()}.staging-{uuid.uuid4().hex[:12]}")
    try:
        write(staging.toString())
        if fs.exists(target):
            raise OutputExistsError(f"output path appeared while writing: {path}")
        if not fs.rename(staging, target):
            raise OSError(f"could not move {staging.toString()} to {path}")
    finally:
        if fs.exists(staging):
            fs.delete(staging, True)
    return path


def publish(spark: SparkSession, staging: str, final: str) -> str:
    """Move a finished staging folder to ``final`` in one rename (``final`` must not exist)."""
    fs, target = _fs(spark, final)
    jvm = spark.sparkContext._jvm
    src = jvm.org.apache.hadoop.fs.Path(staging)
    if fs.exists(target):
        raise OutputExistsError(f"output path appeared while writing: {final}")
    fs.mkdirs(target.getParent())
    if not fs.exists(src):
        fs.mkdirs(src)
    if not fs.rename(src, target):
        raise OSError(f"could not move {staging} to {final}")
    return final


def materialize(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Cuts the lineage, so later actions and lost executors never recompute the
    plan that produced ``df``.
    """
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def write_text_lines(df: DataFrame, column: str, path: str) -> None:
    df.select(column).write.text(path)


def write_parquet(df: DataFrame, path: str, codec: str) -> None:
    df.write.option("compression", codec).parquet(path)


def write_avro(df: DataFrame, path: str) -> None:
    df.write.format(AVRO).save(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO).load(path)
