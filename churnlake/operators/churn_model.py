"""A churn classifier trained and applied with Spark ML.

Features are the silver columns other than the id, the label and lineage:
category columns are indexed and one-hot encoded, numbers are used as they
are with a missing-value flag. The model is a logistic regression, fitted
distributedly; the held-out fifth of subscribers is chosen by a hash of the
id, so the same subscribers are held out on every run and in every
partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.functions.text import churn_label
from churnlake.schema import CATEGORY_COLUMNS

NUMERIC_FEATURES = ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges"]
FLAG_FEATURES = ["IsSenior"]
HISTORY_FEATURES = ["earlier_snapshots", "days_since_previous", "charge_change", "contract_changes"]


def held_out(customer_id: Column, folds: int = 5) -> Column:
    """True for the fifth of ids held out for testing, by a hash of the id alone."""
    return F.pmod(F.xxhash64(customer_id), F.lit(folds)) == 0


def features(silver: DataFrame, numbers: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Silver rows with model-ready feature columns and the 0/1 label (null if unlabelled)."""
    numeric = {f"_n_{c}": F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in numbers}
    missing = {f"_m_{c}": F.col(c).isNull().cast("double") for c in numbers}
    flags = {f"_b_{c}": F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FLAG_FEATURES}
    cats = {f"_c_{c}": F.coalesce(F.col(c), F.lit("<null>")) for c in CATEGORY_COLUMNS}
    return silver.withColumns({**numeric, **missing, **flags, **cats, "label": churn_label("Churn").cast("double")})


def pipeline(numbers: Sequence[str] = NUMERIC_FEATURES) -> Pipeline:
    indexed = [f"_i_{c}" for c in CATEGORY_COLUMNS]
    encoded = [f"_e_{c}" for c in CATEGORY_COLUMNS]
    stages = [
        StringIndexer(inputCols=[f"_c_{c}" for c in CATEGORY_COLUMNS], outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(
            inputCols=encoded
            + [f"_n_{c}" for c in numbers]
            + [f"_m_{c}" for c in numbers]
            + [f"_b_{c}" for c in FLAG_FEATURES],
            outputCol="features",
        ),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=0.01, standardization=True),
    ]
    return Pipeline(stages=stages)


def labelled_features(silver: DataFrame) -> DataFrame:
    """Feature rows of subscribers whose churn label is yes or no."""
    return features(silver).where(F.col("label").isNotNull())


def train(labelled: DataFrame) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Fit on labelled, not held-out subscribers; return (model, train rows, test rows).

    Fitting passes over the training rows once per iteration, so callers
    persist ``labelled`` for the duration (see ``plans.model``).
    """
    test = labelled.where(held_out(F.col("customerID")))
    train_rows = labelled.where(~held_out(F.col("customerID")))
    return pipeline().fit(train_rows), train_rows, test


def probability(scored: DataFrame) -> Column:
    return vector_to_array(scored["probability"])[1]


def score(model: PipelineModel, silver: DataFrame) -> DataFrame:
    """customerID and churn probability for every silver row."""
    scored = model.transform(features(silver))
    return scored.select("customerID", probability(scored).alias("churn_probability"))


def quality_report(model: PipelineModel, train_rows: DataFrame, test: DataFrame) -> DataFrame:
    """One row: train_rows, test_rows, held-out AUC and held-out positive rate."""
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC").evaluate(scored)
    spark = test.sparkSession
    counts = test.agg(F.count(F.lit(1)).alias("test_rows"), F.avg("label").alias("positive_rate")).first()
    n_train = train_rows.count()
    return spark.createDataFrame(
        [(n_train, counts["test_rows"], float(auc), float(counts["positive_rate"] or 0.0))],
        "train_rows bigint, test_rows bigint, auc double, positive_rate double",
    )
