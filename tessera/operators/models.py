"""Spark ML models: document clusters and a flight-delay classifier."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import flight_fields as ff
from tessera.sources import files

@F.udf(VectorUDT())
def _sparse(size, weights):
    return Vectors.sparse(size, weights or {})


def tf_vectors(postings: DataFrame, vocab_terms: DataFrame, docs: DataFrame) -> DataFrame:
    """``doc_id, features``: the term-frequency weights of every document of ``docs`` as a sparse vector.

    Terms get positions in term order; a document without a vocabulary term has
    the zero vector.
    """
    terms = vocab_terms.select("term").distinct()
    index = terms.withColumn("idx", (F.row_number().over(Window.orderBy("term")) - 1).cast("int"))
    entries = postings.join(index, "term").groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list(F.struct("idx", "weight"))).alias("_m"))
    return (docs.select("doc_id").distinct().join(entries, "doc_id", "left")
            .select("doc_id", _sparse(F.lit(terms.count()), "_m").alias("features")))


def kmeans_clusters(vectors: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """``doc_id, cluster``: k-means on L2-normalized term-frequency vectors.

    The normalized vectors are stored once before fitting: every k-means pass
    reads them, and re-running the plan that built them costs several times the
    fit itself.
    """
    unit = files.materialize(vectors.sparkSession,
                             Normalizer(inputCol="features", outputCol="unit", p=2.0).transform(vectors),
                             "unit_vectors")
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="unit", predictionCol="cluster").fit(unit)
    return model.transform(unit).select("doc_id", F.col("cluster").cast("int").alias("cluster"))


def flight_features(lines: DataFrame) -> DataFrame:
    """Valid flights with ``month, origin, carrier, dep_hour`` and the late ``label``, null if cancelled."""
    f = F.col("_f")
    hour = F.when(ff.field(f, ff.CRS_DEP_TIME).rlike("^[0-9]{1,4}$"),
                  (ff.field(f, ff.CRS_DEP_TIME).cast("int") / 100).cast("int").cast("string")).otherwise(F.lit("?"))
    return (lines.where(ff.line_is_valid("line"))
            .select("source_file", "line_no", ff.fields("line").alias("_f"))
            .select("source_file", "line_no",
                    ff.field(f, ff.MONTH).alias("month"), ff.field(f, ff.ORIGIN).alias("origin"),
                    ff.field(f, ff.CARRIER).alias("carrier"), hour.alias("dep_hour"),
                    F.when(ff.field(f, ff.DEP_DELAY) != "NA", ff.delayed_text(ff.field(f, ff.DEP_DELAY)))
                    .cast("double").alias("label")))


CATEGORICAL = ("month", "origin", "carrier", "dep_hour")


def fit_delay_model(flights: DataFrame, reg_param: float = 0.01, max_iter: int = 50):
    """Logistic regression of the delay flag on one-hot month, origin, carrier and hour.

    Cancelled flights and repeated lines teach nothing.
    """
    flights = flights.where("label is not null").dropDuplicates(["source_file", "line_no"])
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL],
                        handleInvalid="keep")
    asm = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[*idx, ohe, asm, lr]).fit(flights)


def score_flights(model, flights: DataFrame) -> DataFrame:
    """Each flight with its predicted probability of a late departure."""
    out = model.transform(flights)
    return out.select("source_file", "line_no", *CATEGORICAL, F.coalesce(F.col("label") > 0, F.lit(False)).alias("delayed"),
                      vector_to_array("probability")[1].alias("p_delayed"))
