"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlake.session import new_work_dir


def staged(df: DataFrame, purpose: str, codec: str = "snappy") -> DataFrame:
    """Write a frame to the shared folder and read it back.

    Later steps then start from files that outlive any executor, and Spark knows
    the table's size when it plans joins.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """The URI of a new folder that the driver and all executors share."""
    path = new_work_dir(spark, purpose)
    return path if ":" in path else f"file://{path}"


def unused(df: DataFrame, name: str) -> str:
    """The name itself, or with underscores before it if the frame has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
