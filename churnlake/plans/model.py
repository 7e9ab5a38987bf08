"""Churn model jobs: train with a held-out check, and score current subscribers.

The fitted pipeline (feature encoding and model) is saved under the
session's shared checkpoint folder, keyed by the data folder, so scoring
finds the model that training produced for the same data.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.operators import churn_model, history, ranking
from churnlake.operators.cleaning import SILVER_COLUMNS
from churnlake.plans.publish import ensure_database, publish, stage
from churnlake.plans.silver import silver_frame
from churnlake.schema import LINEAGE_COLUMNS
from churnlake.session import checkpoint_root, new_work_dir, staged
from churnlake.sources.tables import subscriber_rows

SCORES_TABLE = "churn_scores"


def model_path(spark: SparkSession, data_dir: str) -> str:
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/models/churn-{key}"


def current_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver without lineage, written once; training and scoring then pass over these few narrow rows."""
    return staged(silver_frame(spark, data_dir).drop(*LINEAGE_COLUMNS), "current")


def churn_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the churn model on current subscribers, save it, report held-out quality."""
    return train_and_save(spark, data_dir, current_subscribers(spark, data_dir))


def train_and_save(spark: SparkSession, data_dir: str, silver: DataFrame) -> DataFrame:
    """Fit and save the model of a data folder; returns its held-out quality."""
    model, train_rows, test = churn_model.train(churn_model.labelled_features(silver))
    model.write().overwrite().save(model_path(spark, data_dir))
    return churn_model.quality_report(model, train_rows, test)


def load_or_train(spark: SparkSession, data_dir: str, silver: DataFrame) -> PipelineModel:
    path = model_path(spark, data_dir)
    try:
        return PipelineModel.load(path)
    except Exception as exc:  # no saved model yet for this data
        if "does not exist" not in str(exc) and "PATH_NOT_FOUND" not in str(exc) and "InvalidInput" not in str(exc):
            raise
        train_and_save(spark, data_dir, silver)
        return PipelineModel.load(path)


def churn_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability for every current subscriber, published as gold.churn_scores."""
    silver = current_subscribers(spark, data_dir)
    scores = churn_model.score(load_or_train(spark, data_dir, silver), silver)
    warehouse = new_work_dir(spark, "scores")
    ensure_database(spark, "gold", f"{warehouse}/gold")
    return publish(spark, scores, "gold", SCORES_TABLE, f"{warehouse}/gold/{SCORES_TABLE}")


#: Days before the latest labelled snapshot that the model must predict.
BACKTEST_DAYS = 90
BACKTEST_GROUPS = 10


def backtest(spark: SparkSession, raw: DataFrame, work_dir: str, days: int = BACKTEST_DAYS, groups: int = BACKTEST_GROUPS) -> DataFrame:
    """Learn from snapshots up to ``days`` before the latest, score the later ones, and group these by score.

    A row's features are its cleaned columns and what earlier snapshots told, never
    ids, lineage or the label. Without an earlier snapshot every score is equal.
    """
    known = [c for c in SILVER_COLUMNS if c not in ("customerID", "Churn", "tenure", "Contract", "MonthlyCharges", *LINEAGE_COLUMNS)]
    rows = history.churn_features(history.per_snapshot(raw), known).where("label IS NOT NULL").withColumnRenamed("label", "Churn")
    numbers = [*churn_model.NUMERIC_FEATURES, *churn_model.HISTORY_FEATURES]
    # Written once; fitting then passes over narrow rows.
    labelled = spark.read.parquet(stage(rows, f"{work_dir}/features"))
    latest = labelled.agg(F.max("snapshot_at").cast("string")).first()[0]
    cutoff = F.lit(latest).cast("timestamp_ntz") - F.expr(f"INTERVAL {int(days)} DAYS")
    ready = churn_model.features(labelled.withColumn("Churn", F.when(F.col("Churn") == 1, "yes").otherwise("no")), numbers)
    # The features are read again for every pass; keeping these wide rows would take more than that saves.
    past, future = ready.where(F.col("snapshot_at") <= cutoff), ready.where(F.col("snapshot_at") > cutoff)
    if past.isEmpty():
        scored = future.withColumn("score", F.lit(0.5))
    else:
        scored = churn_model.pipeline(numbers).fit(past).transform(future)
        scored = scored.withColumn("score", churn_model.probability(scored))
    narrow = scored.select("customerID", "snapshot_at", "score", F.col("label").cast("int").alias("label"))
    ranged = stage(ranking.in_ranges(narrow, "score", F.xxhash64("customerID", "snapshot_at")), f"{work_dir}/scores")
    return ranking.lift_by_group(ranking.with_group(spark.read.parquet(ranged), groups))


def churn_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How churn of the last 90 days concentrates in the highest scores of a model that knew only what came before."""
    return backtest(spark, subscriber_rows(spark, data_dir), new_work_dir(spark, "backtest"))
