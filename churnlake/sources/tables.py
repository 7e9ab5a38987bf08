"""Readers for the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reading is lazy; filters and column selections of later steps reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def subscriber_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscriber_rows")


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "extract_lines")
