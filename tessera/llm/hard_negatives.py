"""Hard negatives by angular triangle filtering.

An anchor's positives are its most similar rows of the same label.  A hard
negative is a row of another label whose score, an integer inner product, lies
in a window below a positive's score.

Every vector is stored with its norm and its angles to a few reference
directions.  On the sphere the angle between an anchor and a row is at least the
difference of their angles to a reference and at most their sum, so each
reference gives an interval for their cosine.  The intervals' intersection,
multiplied by both norms and widened for rounding, bounds the score.  Only pairs
whose bounds reach into a window that still matters are scored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.vector_search import integer_weights
from tessera.sources.files import materialize
from tessera.sources.tables import table_path

REFERENCES = 16
# Vectors that the reference directions are chosen from.
REFERENCE_SAMPLE = 2048
SHARD_ROWS = 8192
ANCHOR_BLOCK = 2048
# Anchors whose bounds are held at once.
BOUND_ROWS = 128
# Least and greatest score of a negative, in percent of the positive's.
LEAST_PERCENT, MOST_PERCENT = 50, 95
# What rounding can add to an angle (radians), far above what it does.
ANGLE_SLACK = 1e-6


def _rows(values: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(values), width))
    for i, v in enumerate(values):
        out[i, :len(v)] = v
    return out


def reference_directions(sample: np.ndarray, count: int = REFERENCES) -> np.ndarray:
    """Unit vectors of the sample, each the one farthest from those chosen before it."""
    norms = np.linalg.norm(sample, axis=1)
    units = sample[norms > 0] / norms[norms > 0, None]
    chosen, closest = [], np.full(len(units), -1.0)
    for _ in range(min(count, len(units))):
        chosen.append(int(np.argmin(closest)))
        closest = np.maximum(closest, units @ units[chosen[-1]])
    return units[chosen]


def angles(vectors: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Norms, and angles to every reference (a zero vector's are right angles)."""
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors @ references.T / np.where(norms > 0, norms, 1.0)[:, None]
    return norms, np.arccos(np.clip(cosines, -1.0, 1.0))


def score_bounds(norm_a: np.ndarray, angle_a: np.ndarray, norm_b: np.ndarray, angle_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest integer score of every pair (a, b) that the stored angles allow."""
    near = np.zeros((len(norm_a), len(norm_b)))
    far = np.full(near.shape, np.pi)
    for a, b in zip(angle_a.T, angle_b.T):
        np.maximum(near, np.abs(a[:, None] - b), out=near)
        both = a[:, None] + b
        np.minimum(far, np.minimum(both, 2 * np.pi - both), out=far)
    size = norm_a[:, None] * norm_b
    slack = 1e-9 * size + 1e-6
    greatest = np.floor(np.cos(np.maximum(near - ANGLE_SLACK, 0.0)) * size + slack)
    return np.ceil(np.cos(np.minimum(far + ANGLE_SLACK, np.pi)) * size - slack), greatest


class Shard:
    """Some of the rows, with what bounds their scores."""

    def __init__(self, rows: pd.DataFrame, width: int) -> None:
        rows = rows.sort_values("vec_id")
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.vectors, self.norms = _rows(rows["weights"], width), rows["norm"].to_numpy()
        self.angles = np.stack(rows["angles"].to_numpy())

    def scores(self, at: np.ndarray, anchor: np.ndarray, norm: float) -> np.ndarray:
        """Exact inner products; sums of doubles are exact below 2**53."""
        exact = float if norm * self.norms.max(initial=0.0) < 2 ** 53 else np.int64
        return (self.vectors[at].astype(exact, copy=False) @ anchor.astype(exact)).astype(np.int64)


def _best(found: list[np.ndarray], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(np.concatenate([np.empty((len(columns), 0), np.int64), *found], axis=1).T, columns=columns)


def _positives(shard: Shard, anchors: pd.DataFrame, width: int, k: int) -> pd.DataFrame:
    """Per anchor the shard's k best other rows of its label."""
    found = []
    for label, group in anchors.groupby("label"):
        same = np.flatnonzero(shard.labels == label)
        for start in range(0, len(group) if len(same) else 0, BOUND_ROWS):
            part = group.iloc[start:start + BOUND_ROWS]
            norms, turns, vectors = part["norm"].to_numpy(), np.stack(part["angles"].to_numpy()), _rows(part["weights"], width)
            least, greatest = score_bounds(norms, turns, shard.norms[same], shard.angles[same])
            own = part["vec_id"].to_numpy()[:, None] == shard.ids[same]
            least[own] = greatest[own] = -np.inf
            # k rows are sure to reach this score.
            floor = np.partition(least, -k, axis=1)[:, -k] if len(same) > k else np.full(len(part), -np.inf)
            for i, anchor in enumerate(part["vec_id"]):
                at = same[(greatest[i] >= floor[i]) & ~own[i]]
                scores = shard.scores(at, vectors[i], norms[i])
                top = np.lexsort((at, -scores))[:k]
                found.append(np.stack((np.full(len(top), anchor), shard.ids[at[top]], scores[top])))
    return _best(found, ["anchor_id", "positive_id", "positive_score"])


def _negatives(shard: Shard, anchors: pd.DataFrame, width: int, k: int, least_percent: int, most_percent: int) -> pd.DataFrame:
    """Per anchor and positive the shard's k best rows of other labels within the positive's window."""
    found = []
    for start in range(0, len(anchors), BOUND_ROWS):
        part = anchors.iloc[start:start + BOUND_ROWS]
        norms, turns, vectors = part["norm"].to_numpy(), np.stack(part["angles"].to_numpy()), _rows(part["weights"], width)
        least, greatest = score_bounds(norms, turns, shard.norms, shard.angles)
        for i, (anchor, label, positives) in enumerate(zip(part["vec_id"], part["label"], part["positives"])):
            windows = [(p["positive_id"], s, -(-least_percent * s // 100), most_percent * s // 100)
                       for p in positives for s in [int(p["positive_score"])]]
            open_ = np.zeros(len(shard.ids), bool)
            for _, _, low, high in windows:
                open_ |= (greatest[i] >= low) & (least[i] <= high)
            at = np.flatnonzero(open_ & (shard.labels != label))
            scores = shard.scores(at, vectors[i], norms[i])
            order = np.lexsort((at, -scores))
            at, scores = at[order], scores[order]
            for positive, score, low, high in windows:
                # Scores fall: the window's best start where they no longer exceed its upper end.
                first = np.searchsorted(-scores, -high, "left")
                top = slice(first, min(first + k, np.searchsorted(-scores, -low, "right")))
                ids = shard.ids[at[top]]
                found.append(np.stack([np.full(len(ids), x) for x in (anchor, positive, score)] + [ids, scores[top]]))
    return _best(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def _with_angles(rows: DataFrame, references: np.ndarray) -> DataFrame:
    width = references.shape[1]

    @F.pandas_udf("norm double, angles array<double>")
    def measure(weights: pd.Series) -> pd.DataFrame:
        norms, turns = angles(_rows(weights, width), references)
        return pd.DataFrame({"norm": norms, "angles": list(turns)})

    return rows.withColumn("_measure", measure("weights")).select("vec_id", "label", "weights", "_measure.*")


def hard_negatives(vectors: DataFrame, anchor: str, positives: int = 5, negatives: int = 3, least_percent: int = LEAST_PERCENT,
                   most_percent: int = MOST_PERCENT, shard_rows: int = SHARD_ROWS, anchor_block: int = ANCHOR_BLOCK) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``, ranked from 1 per anchor and positive.

    ``vectors`` has ``vec_id, label, weights`` (integers held as doubles);
    ``anchor`` is an SQL condition on ``vec_id`` that picks the anchors.  For each
    anchor and each of its ``positives`` best rows of the same label, the result
    has the ``negatives`` best rows of other labels that score from
    ``least_percent`` to ``most_percent`` of the positive's score.  Ties go to the
    smaller id.  Rows with a null take no part; missing trailing weights are 0;
    of rows that share an id, the one of smallest label, then weights, counts.

    Rows are dealt by hash into shards and anchors into blocks, both of bounded
    size, and each pair of them is searched by itself.
    """
    spark = vectors.sparkSession
    one = (vectors.where("vec_id is not null and label is not null and weights is not null").groupBy("vec_id")
           .agg(F.min(F.struct("label", "weights")).alias("row")).select("vec_id", "row.*"))
    one = materialize(spark, one, "labelled-vectors")
    n, width = one.agg(F.count(F.lit(1)), F.max(F.size("weights"))).first()
    width = max(width or 0, 1)
    sample = one.orderBy(F.xxhash64("vec_id"), "vec_id").limit(REFERENCE_SAMPLE).select("weights").toPandas()["weights"]
    references = reference_directions(_rows(sample, width))
    rows = materialize(spark, _with_angles(one, references), "vector-angles")
    asked = rows.where(anchor)
    shards, blocks = max(1, -(-n // shard_rows)), max(1, -(-asked.count() // anchor_block))

    def cells(side: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        # Both sides' keys need one type: equal numbers of different types hash to different tasks.
        return (side.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))))).groupBy("shard", "block")

    def search(of: DataFrame, kernel, schema: str) -> DataFrame:
        def cell(candidates: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
            if not len(candidates) or not len(anchors):
                return pd.DataFrame(columns=[c.split()[0] for c in schema.split(", ")])
            return kernel(Shard(candidates, width), anchors)

        return (cells(rows, "shard", shards, "block", blocks).cogroup(cells(of, "block", blocks, "shard", shards))
                .applyInPandas(cell, schema))

    pair = "anchor_id long, positive_id long, positive_score long"
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = (search(asked, lambda s, a: _positives(s, a, width, positives), pair)
             .withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives))
    # At most ``positives`` entries an anchor.
    listed = (found.groupBy(F.col("anchor_id").alias("vec_id"))
              .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    asked = materialize(spark, asked.join(listed, "vec_id"), "anchors")
    near = search(asked, lambda s, a: _negatives(s, a, width, negatives, least_percent, most_percent),
                  pair + ", negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding; every seventh row has the next label, as if mislabelled."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = (spark.read.parquet(table_path(tables_dir, "embeddings"))
               .select("vec_id", label.alias("label"), integer_weights("embedding", 256).alias("weights")))
    return hard_negatives(vectors, "vec_id % 50 = 0")
