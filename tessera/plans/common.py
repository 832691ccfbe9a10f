"""Small helpers shared by the job modules."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tessera.sources import files
from tessera.sources.tables import read_table


class JobOutput:
    """The output folder of one job run: written under ``staging``, published as ``final``."""

    def __init__(self, final: str, staging: str):
        self.final = final
        self.staging = staging

    def stage(self, sub: str) -> str:
        return f"{self.staging}/{sub}"

    def done(self, sub: str) -> str:
        return f"{self.final}/{sub}"


@contextmanager
def job_output(spark: SparkSession, label: str, output: str | None) -> Iterator[JobOutput]:
    """Give a job a staging folder and publish it whole, with one rename, when the job ends.

    The final folder (``output`` or a fresh path under ``spark.checkpoint.dir``)
    must not exist: results are never overwritten.  A run stopped half way
    leaves only its own staging folder, so rerunning writes a complete output.
    """
    final = (output or files.scratch_path(spark, label)).rstrip("/")
    if files.path_exists(spark, final):
        raise files.OutputExistsError(f"output path already exists: {final}")
    parent, name = final.rsplit("/", 1) if "/" in final else (".", final)
    staging = f"{parent}/.{name}.staging-{uuid.uuid4().hex[:12]}"
    out = JobOutput(final, staging)
    yield out
    files.publish(spark, staging, final)


# Tables whose rows carry the heavy per-row work (parsing, tokenizing); a scan of
# one of them with fewer splits than cores is spread over the cores.  Lookup
# tables (stop words, word lists, nations) are read as they are.
BULK_TABLES = frozenset({"flight_lines", "corpus_files", "documents", "index_lines", "score_lines",
                         "lineitem", "orders"})


def table(spark: SparkSession, tables_dir: str, name: str, spread_small: bool | None = None) -> DataFrame:
    spread = name in BULK_TABLES if spread_small is None else spread_small
    return read_table(spark, tables_dir, name, spread)


def new_output(spark: SparkSession, label: str, output: str | None) -> str:
    """A fresh output folder for streaming jobs (``output`` if given and unused)."""
    path = output or files.scratch_path(spark, label)
    if files.path_exists(spark, path):
        raise files.OutputExistsError(f"output path already exists: {path}")
    return path
