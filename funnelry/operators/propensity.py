"""Conversion propensity: a logistic-regression model of converting, and lead ranking.

Training and scoring run in Spark ML, so the model is fit with distributed
gradient aggregation and every row is scored where it lives.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelry.operators.ranking import rank_rows

CATEGORICAL = ("acquisition_channel", "country", "device_type")
FLAGS = ("did_signup", "did_activate")
HOLDOUT_DIGITS = ("0", "1")


def holdout_split(user_id) -> F.Column:
    """'holdout' for user ids ending in 0 or 1, else 'train' (a fixed, reproducible split)."""
    last = F.substring(F.coalesce(user_id, F.lit("")), -1, 1)
    return F.when(last.isin(*HOLDOUT_DIGITS), F.lit("holdout")).otherwise(F.lit("train"))


def propensity_pipeline() -> Pipeline:
    idx = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep",
                      stringOrderType="alphabetAsc")
        for c in CATEGORICAL
    ]
    enc = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL],
        outputCols=[f"{c}_vec" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    asm = VectorAssembler(
        inputCols=[f"{c}_vec" for c in CATEGORICAL] + [f"{f}_d" for f in FLAGS],
        outputCol="features",
    )
    lr = LogisticRegression(labelCol="label", featuresCol="features", maxIter=100,
                            regParam=0.001, standardization=True)
    return Pipeline(stages=[*idx, enc, asm, lr])


def conversion_propensity_model(base: DataFrame) -> DataFrame:
    """(user_id, split, conversion_probability) for every user_funnel_base row."""
    # Category values name one-hot slots, which may not be empty: blanks get a label.
    cats = [
        F.when(F.col(c) == "", F.lit("(blank)")).otherwise(F.col(c)).alias(c) for c in CATEGORICAL
    ]
    d = base.select(
        "user_id", *cats,
        *[F.col(f).cast("double").alias(f"{f}_d") for f in FLAGS],
        F.col("did_convert").cast("double").alias("label"),
        holdout_split(F.col("user_id")).alias("split"),
    )
    model = propensity_pipeline().fit(d.where(F.col("split") == "train"))
    scored = model.transform(d)
    return scored.select(
        "user_id", "split",
        vector_to_array("probability")[1].alias("conversion_probability"),
    )


def lead_scoring(base: DataFrame, probabilities: DataFrame) -> DataFrame:
    """Signed-up users with no purchase, ranked by their highest conversion probability."""
    flags = base.groupBy("user_id").agg(
        F.max("did_signup").alias("s"), F.max("did_convert").alias("c")
    )
    leads = flags.where((F.col("s") == 1) & (F.col("c") == 0)).select("user_id")
    scores = probabilities.groupBy("user_id").agg(F.max("conversion_probability").alias("score"))
    ranked = rank_rows(
        leads.join(scores, "user_id"), [F.col("score").desc(), F.col("user_id").asc()]
    )
    return ranked.select("user_id", "score", "rank")
