"""A learned relatedness score from counts and PMI.

A logistic regression (Spark ML) is trained on the labelled scores with
features ``pmi, ln c12, ln c1, ln c2, ln n``; classes are weighted to equal
total weight so that an unbalanced label set does not push every prediction
to the majority class.  Training data is the labelled subset (bounded by the
label table times the decades); scoring runs on every score, distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["pmi", "ln_c12", "ln_c1", "ln_c2", "ln_n"]


def with_features(scores: DataFrame) -> DataFrame:
    return scores.withColumns({"ln_c12": F.ln("c12"), "ln_c1": F.ln("c1"),
                               "ln_c2": F.ln("c2"), "ln_n": F.ln("n")})


def train(labelled: DataFrame, max_iter: int = 200) -> PipelineModel:
    """Fit on labelled scores (score columns plus ``related``)."""
    data = with_features(labelled).withColumn("label", F.col("related").cast("double"))
    balance = data.agg(F.avg("label").alias("p")).first().p or 0.5
    balance = min(max(balance, 1e-6), 1 - 1e-6)
    data = data.withColumn("weight", F.when(F.col("label") == 1.0, 0.5 / balance)
                           .otherwise(0.5 / (1 - balance)))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           maxIter=max_iter, regParam=0.0),
    ])
    return pipeline.fit(data)


def predict(model: PipelineModel, scores: DataFrame) -> DataFrame:
    """``(decade, w1, w2, probability, predicted)`` for every score."""
    out = model.transform(with_features(scores))
    prob = F.get(vector_to_array(F.col("probability")), 1)
    return out.select("decade", "w1", "w2", prob.alias("probability"),
                      (prob >= 0.5).alias("predicted"))
