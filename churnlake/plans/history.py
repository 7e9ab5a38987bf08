"""The published plan-history table, maintained incrementally as snapshots load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.functions.text import trim_spaces
from churnlake.operators import history
from churnlake.plans.publish import ensure_database, register, stage, table_exists
from churnlake.session import new_work_dir
from churnlake.sources.tables import subscriber_rows

HISTORY_DB = "gold"
HISTORY_TABLE = "subscriber_history"


def publish_history(spark: SparkSession, warehouse: str, all_raw: DataFrame, new_raw: DataFrame | None = None) -> DataFrame:
    """Build the history table, or bring it up to date after ``new_raw`` was loaded.

    Without a stored table (or without new rows) the history is built from
    all raw rows; otherwise only subscribers in the new rows are rebuilt.
    The new version is staged and then published.
    """
    ensure_database(spark, HISTORY_DB, f"{warehouse}/{HISTORY_DB}")
    if new_raw is not None and table_exists(spark, HISTORY_DB, HISTORY_TABLE):
        current = spark.table(f"{HISTORY_DB}.{HISTORY_TABLE}")
        rows = history.refresh_versions(current, all_raw, new_raw)
    else:
        rows = history.plan_versions(history.per_snapshot(all_raw))
    path = stage(rows, f"{warehouse}/{HISTORY_DB}/{HISTORY_TABLE}")
    register(spark, HISTORY_DB, HISTORY_TABLE, path)
    return spark.table(f"{HISTORY_DB}.{HISTORY_TABLE}")


def plan_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with the plan that was valid when it was loaded, and whether the row was out of date by then."""
    raw = subscriber_rows(spark, data_dir)
    # Written once, as the versions are read for their days and for themselves.
    path = stage(history.plan_versions(history.per_snapshot(raw)), f"{new_work_dir(spark, 'plan_at_time')}/versions")
    rows = raw.select(trim_spaces("customerID").alias("customerID"), "file_id", "snapshot_at", "loaded_at")
    found = history.plan_when(rows, spark.read.parquet(path), "loaded_at")
    return found.withColumn("outdated", F.col("valid_from") > F.col("snapshot_at"))
