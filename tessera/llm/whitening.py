"""Whitened principal components of integer vectors, by Chebyshev-filtered subspace iteration.

The covariance is never formed.  A pass over the stored vectors returns
``V @ Q``, the centred covariance times a narrow block of directions, summed
over all partitions.  One cycle of the iteration

1. sends the block through a Chebyshev polynomial of the covariance, one pass a
   degree, which damps the part of the spectrum below the wanted components;
2. orthonormalises the block (QR) and rotates it to the covariance's own axes
   within it (Rayleigh-Ritz);
3. measures the residual of every wanted component, and stops once all of them
   are certified.

Vectors are centred on the exact integer mean before anything is multiplied, so
a common offset of the components costs no precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.vector_search import integer_weights
from tessera.sources.files import materialize
from tessera.sources.tables import table_path

COMPONENTS = 8
# Directions iterated at once for each wanted component.
BLOCK_FACTOR = 4
# Residual norm of a certified component, relative to the largest eigenvalue.
TOLERANCE = 1e-13
# The same where rounding allows no less.
ROUNDED_TOLERANCE = 1e-10
MAX_DEGREE = 10
# Most that a cycle may stretch one direction over another before the next QR.
MAX_GROWTH = 1e10
MAX_CYCLES = 200
# Components of this size or more make a vector unusable: sums of squares must stay exact.
LIMIT = 2 ** 24
WHITENED = ("component int, n long, deviation long, whitened double, explained double, identity_error double")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """List entries as a matrix; missing trailing entries are 0."""
    flat, sizes = np.asarray(column.flatten()), np.diff(np.asarray(column.offsets))
    if (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width), flat.dtype)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def _total(stored: DataFrame, width: int, add: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``add(block of vectors)``, a flat array of fixed length, over all stored vectors."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                value = add(_matrix(batch.column(0), width))
                total = value if total is None else total + value
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["cell", "value"])

    cells = (stored.select("vector").mapInArrow(part, f"cell int, value {kind}")
             .groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").toPandas())
    return cells["value"].to_numpy()


class Mean:
    """The mean of n integer vectors, kept exactly: an integer part and what the sums leave over."""

    def __init__(self, sums: np.ndarray, n: int) -> None:
        self.n = n
        self.whole = np.array([int(s) // n for s in sums], np.int64)
        # Sums of the vectors less the integer part: from 0 to n - 1.
        self.rest = np.array([int(s) % n for s in sums], np.int64)

    def centre(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.whole) - self.rest / self.n

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Per vector the exact sum of ``(n * x - sum)**2`` over the dimensions; null where a long can't hold it."""
        less = vectors - self.whole
        small = int(np.abs(less).max(initial=0)) * self.n * less.shape[1] < 2 ** 63
        cross = less @ self.rest if small else less.astype(object) @ self.rest.astype(object)
        totals = (np.square(less).sum(axis=1).astype(object) * self.n ** 2 - cross.astype(object) * (2 * self.n)
                  + sum(int(r) ** 2 for r in self.rest))
        return [t if t < 2 ** 63 else None for t in totals]


def covariance_times(stored: DataFrame, mean: Mean, block: np.ndarray) -> tuple[np.ndarray, float]:
    """The covariance (divisor n) times ``block``, and the covariance's trace: one pass over the vectors."""

    def add(x: np.ndarray) -> np.ndarray:
        centred = mean.centre(x)
        return np.append(centred.T @ (centred @ block), np.square(centred).sum())

    total = _total(stored, len(block), add, "double") / mean.n
    return total[:-1].reshape(block.shape), total[-1]


def _growth(value: float, low: float, high: float) -> float:
    """How much one more degree stretches an eigenvalue above the damped interval."""
    x = max(1.0, (value - (low + high) / 2) / max((high - low) / 2, 1e-300))
    return x + np.sqrt(x * x - 1)


def principal_components(times: Callable[[np.ndarray], tuple[np.ndarray, float]], width: int, k: int,
                         block_size: int | None = None) -> tuple[np.ndarray, np.ndarray, float, float]:
    """The k leading eigenvectors (columns) and eigenvalues, the trace, and the identity error.

    ``times`` returns the covariance times a block, and the trace.  The identity error is the largest entry by which the covariance of the
    whitened vectors differs from the identity.  Directions without variance
    are left out, so fewer than k can return.
    """
    size = min(width, block_size or BLOCK_FACTOR * k)
    k = min(k, width)
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((width, size)))[0]
    low, best, stale = None, np.inf, 0
    for _ in range(MAX_CYCLES):
        image, trace = times(basis)
        inner = basis.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residuals = np.linalg.norm(image - basis * values, axis=0)
        top, worst = max(values[0], 0.0), residuals[:k].max()
        stale = 0 if worst < best / 2 else stale + 1
        best = min(best, worst)
        if worst <= TOLERANCE * top or size == width or (stale > 2 and worst <= ROUNDED_TOLERANCE * top):
            keep = values[:k] > 1e-12 * max(trace, 1e-300)
            vectors, values = basis[:, :k][:, keep], values[:k][keep]
            spread = vectors.T @ image[:, :k][:, keep] / np.sqrt(np.outer(values, values))
            return vectors, values, trace, float(np.abs(spread - np.eye(len(values))).max(initial=0.0))
        # Damp from below everything seen so far up to the block's least Ritz value.
        low = min(x for x in (low, max(0.0, values[-1] - residuals[-1])) if x is not None)
        high = max(values[-1], low + 1e-9 * top)
        centre, half = (low + high) / 2, (high - low) / 2
        degree = int(np.clip(np.log(MAX_GROWTH) / np.log(max(_growth(top, low, high), 1.01)), 2, MAX_DEGREE))
        before, now = basis, (image - centre * basis) / half
        for _ in range(degree - 1):
            image, _ = times(now)
            before, now = now, 2 / half * (image - centre * now) - before
        basis = np.linalg.qr(now / np.linalg.norm(now, axis=0))[0]
    raise RuntimeError(f"components not certified after {MAX_CYCLES} cycles: residual {worst:g}, largest eigenvalue {top:g}")


def whiten(vectors: DataFrame, k: int = COMPONENTS, block_size: int | None = None) -> DataFrame:
    """One row per vector and principal component: ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    ``vectors`` has ``vec_id, weights``, integers held as doubles.  Rows whose
    weights are null, or reach ``LIMIT`` in size, take no part; repeated rows and rows
    without an id count like any other, and missing trailing weights are 0.
    Components are numbered by falling variance; those without variance are
    left out, so vectors that are all equal (or a single one) give no rows.
    """
    usable = vectors.where(F.forall("weights", lambda x: F.abs(x) < LIMIT))
    stored = materialize(vectors.sparkSession, usable.select("vec_id", F.col("weights").cast("array<int>").alias("vector")), "vectors")
    n, width = stored.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    if not n or not width:
        return stored.sparkSession.createDataFrame([], f"vec_id {id_type}, {WHITENED}")
    mean = Mean(_total(stored, width, lambda x: x.sum(axis=0, dtype=np.int64), "long"), n)
    directions, values, trace, error = principal_components(
        lambda block: covariance_times(stored, mean, block), width, k, block_size)
    found = len(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), width).astype(np.int64)
            rows = len(x)
            whitened = mean.centre(x) @ directions / np.sqrt(values)
            again = pa.array(np.repeat(np.arange(rows), found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(again), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), rows)),
                 pa.array(np.full(rows * found, n, np.int64)), pa.array(mean.deviations(x), pa.int64()).take(again),
                 pa.array(whitened.ravel()), pa.array(np.tile(values / trace, rows)), pa.array(np.full(rows * found, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return stored.mapInArrow(project, f"vec_id {id_type}, {WHITENED}")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the eight leading whitened components of all embeddings."""
    weights = F.transform(integer_weights("embedding", 1024), lambda x: x + 100000)
    return whiten(spark.read.parquet(table_path(tables_dir, "embeddings")).select("vec_id", weights.alias("weights")))
