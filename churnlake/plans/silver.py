"""The silver layer: one clean, current row per subscriber.

``silver_frame`` is the lazy silver result over a data folder's raw rows;
``publish_silver`` writes it, gates the written copy and only then points
``silver.subscribers`` at it.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlake.functions.text import epoch_micros
from churnlake.operators.cleaning import SILVER_COLUMNS, clean_rows, latest_per, silver_rows
from churnlake.operators.quality import GateFailed, table_gate
from churnlake.plans.publish import ensure_database, register, stage, table_format, with_comments
from churnlake.schema import RAW_SCHEMA, REQUIRED_COLUMNS
from churnlake.session import new_work_dir
from churnlake.sources.files import remove_own
from churnlake.sources.tables import subscriber_rows

log = logging.getLogger(__name__)

SILVER_DB = "silver"
SILVER_TABLE = "subscribers"

SILVER_SCHEMA = with_comments(
    T.StructType(
        [
            T.StructField(f.name, T.DoubleType() if f.name == "TotalCharges" else f.dataType)
            for f in RAW_SCHEMA.fields
        ]
        + [T.StructField("IsSenior", T.BooleanType())]
    ),
    {
        "customerID": "Subscriber id, trimmed; one row per id",
        "TotalCharges": "Charges to date; blank or unparsable text is dropped",
        "IsSenior": "True only when SeniorCitizen is 1",
        "snapshot_at": "Snapshot of the surviving row (the latest)",
    },
)


@dataclass
class SilverResult:
    rows_before: int
    rows_after: int
    path: str


def silver_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazy silver rows of a data folder's raw subscriber table."""
    return silver_rows(subscriber_rows(spark, data_dir))


def silver_schema(raw: DataFrame, carried: Sequence[str]) -> T.StructType:
    """The silver schema with further raw columns before IsSenior."""
    *fields, is_senior = SILVER_SCHEMA.fields
    return T.StructType([*fields, *[T.StructField(c, raw.schema[c].dataType) for c in carried], is_senior])


def publish_silver(
    spark: SparkSession, raw: DataFrame, warehouse: str, carried: Sequence[str] = (), fmt: str = "parquet"
) -> SilverResult:
    """Clean raw rows, gate the written copy, then publish silver.subscribers.

    The gate (non-empty, no null required column) runs on the staged copy
    before the catalog entry moves, so a failing run leaves the previous
    silver table in place. Raises ``GateFailed`` on failure. ``carried``
    names further raw columns to keep unchanged; ``fmt`` is the file format.
    """
    schema = silver_schema(raw, carried)
    ensure_database(spark, SILVER_DB, f"{warehouse}/{SILVER_DB}")
    rows_before = raw.select(F.count(F.lit(1))).first()[0]
    path = stage(silver_rows(raw, carried), f"{warehouse}/{SILVER_DB}/{SILVER_TABLE}", schema, fmt)
    rows, nulls, passed = table_gate(spark.read.schema(schema).format(fmt).load(path), REQUIRED_COLUMNS)
    log.info("silver: %d raw rows before cleaning, %d after", rows_before, rows)
    if not passed:
        remove_own(spark, path)
        raise GateFailed(
            f"silver gate failed: rows={rows}, rows with a null required value={nulls}",
            [("silver", SILVER_TABLE, rows, nulls, False)],
        )
    register(spark, SILVER_DB, SILVER_TABLE, path, schema, fmt=fmt)
    return SilverResult(rows_before, rows, path)


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a data folder's raw rows into a published, gated silver table."""
    warehouse = new_work_dir(spark, "silver_clean")
    publish_silver(spark, subscriber_rows(spark, data_dir), warehouse)
    return spark.table(f"{SILVER_DB}.{SILVER_TABLE}")


def merge_into_silver(spark: SparkSession, new_raw: DataFrame, warehouse: str) -> SilverResult:
    """Merge newly loaded raw rows into the published silver table.

    New rows are cleaned by the silver row rules, and of each subscriber's
    stored and new rows the first under the silver order is kept, so a late
    row with an older snapshot never displaces a newer one, unseen ids are
    inserted, and nothing is deleted. Merging the same rows again yields the
    same table. Only subscribers among the new rows are compared; all others
    go from the stored table to the new version as they are. The merged
    version is staged and gated before the catalog moves to it; the old
    version stays readable meanwhile.
    """
    current = spark.table(f"{SILVER_DB}.{SILVER_TABLE}")
    carried = [c for c in current.columns if c not in SILVER_COLUMNS]
    fmt = table_format(spark, SILVER_DB, SILVER_TABLE)
    # Written first, so that Spark knows its size when it joins the stored table with it.
    arrived = stage(latest_per(clean_rows(new_raw, carried), ["customerID"], carried), f"{warehouse}/{SILVER_DB}/_arrived")
    fresh = spark.read.parquet(arrived)
    ids = fresh.select("customerID")
    contested = current.join(ids, "customerID", "left_semi").unionByName(fresh)
    untouched = current.join(ids, "customerID", "left_anti")
    merged = untouched.unionByName(latest_per(contested, ["customerID"], carried))
    path, rows = stage_silver(spark, merged, warehouse, "merge")
    remove_own(spark, arrived)
    register(spark, SILVER_DB, SILVER_TABLE, path, current.schema, fmt=fmt)
    return SilverResult(-1, rows, path)


def stage_silver(spark: SparkSession, rows: DataFrame, warehouse: str, purpose: str) -> tuple[str, int]:
    """Write and gate a new version of the published silver table, in its schema and format; returns folder and rows.

    Nothing is published yet. A version that fails is removed and ``GateFailed`` raised.
    """
    schema, fmt = spark.table(f"{SILVER_DB}.{SILVER_TABLE}").schema, table_format(spark, SILVER_DB, SILVER_TABLE)
    path = stage(rows, f"{warehouse}/{SILVER_DB}/{SILVER_TABLE}", schema, fmt)
    n, nulls, passed = table_gate(spark.read.schema(schema).format(fmt).load(path), REQUIRED_COLUMNS)
    if not passed:
        remove_own(spark, path)
        raise GateFailed(f"silver gate failed after {purpose}: rows={n}, nulls={nulls}", [("silver", SILVER_TABLE, n, nulls, False)])
    return path, n


def median_load_time(raw: DataFrame) -> F.Column:
    """The approximate median loaded_at of raw rows, as a literal timestamp."""
    micros = raw.agg(F.percentile_approx(epoch_micros("loaded_at"), 0.5, 10000).alias("m")).first()["m"]
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.lit(int(micros)), epoch)


def upsert_from_cutoff(spark: SparkSession, raw: DataFrame, cutoff: F.Column, warehouse: str) -> DataFrame:
    """Silver built from rows loaded by ``cutoff``, then merged with the rows loaded after."""
    publish_silver(spark, raw.where(F.col("loaded_at") <= cutoff), warehouse)
    merge_into_silver(spark, raw.where(F.col("loaded_at") > cutoff), warehouse)
    return spark.table(f"{SILVER_DB}.{SILVER_TABLE}")


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver kept current by merging the later half of the loads into the earlier half's silver."""
    raw = subscriber_rows(spark, data_dir)
    warehouse = new_work_dir(spark, "silver_upsert")
    return upsert_from_cutoff(spark, raw, median_load_time(raw), warehouse)
