"""Undoing loads: faulty extract files are taken back out of every layer.

No stored raw row is touched. The files are entered in a list that the raw table leaves
out and that loading respects. In silver only subscribers whose current state came from
such a file are decided again, from their remaining raw rows; gold then follows silver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.operators.cleaning import SILVER_COLUMNS, clean_rows, latest_per
from churnlake.plans import bronze
from churnlake.plans.gold_refresh import SILVER, Refresh, build_gold, refresh_gold
from churnlake.plans.publish import register, stage, table_format
from churnlake.plans.silver import SILVER_DB, SILVER_TABLE, publish_silver, stage_silver
from churnlake.session import new_work_dir
from churnlake.sources.files import remove_own
from churnlake.sources.tables import landing_files, subscriber_rows, table_path


def withdraw_files(spark: SparkSession, warehouse: str, file_ids: DataFrame, policy: str = "drop") -> Refresh:
    """Make every layer look as if these files (``file_id``) had never been loaded.

    Ids without raw rows are ignored, and files withdrawn before stay so: repeating a
    withdrawal changes nothing, and completes one that stopped half-way. If nothing
    valid would remain, ``GateFailed`` is raised and no layer changes.
    """
    raw = spark.table(f"{bronze.BRONZE_DB}.{bronze.RAW_TABLE}")
    listed = stage(
        raw.select("file_id").join(file_ids.select("file_id"), "file_id", "left_semi").distinct(), f"{bronze.raw_root(warehouse)}/_withdrawing"
    )
    fresh = spark.read.schema("file_id bigint").parquet(listed)
    gone = bronze.withdrawn_files(spark, warehouse).union(fresh)
    silver = spark.table(SILVER)
    carried = [c for c in silver.columns if c not in SILVER_COLUMNS]
    bereft = silver.join(gone, "file_id", "left_semi").select("customerID")
    staged = None
    if not bereft.isEmpty():
        # Chosen first, which leaves few rows of a heavy id to move. An inner join, as Spark would do a semi join before choosing.
        remaining = latest_per(clean_rows(raw.join(gone, "file_id", "left_anti"), carried), ["customerID"], carried)
        decided = remaining.join(bereft, "customerID").select(*silver.columns)
        kept = silver.join(gone, "file_id", "left_anti").select(*silver.columns)
        staged, _ = stage_silver(spark, kept.unionByName(decided), warehouse, "withdrawal")
    bronze.withdraw(spark, warehouse, fresh)
    remove_own(spark, listed)
    if staged:
        register(spark, SILVER_DB, SILVER_TABLE, staged, silver.schema, fmt=table_format(spark, SILVER_DB, SILVER_TABLE))
    return refresh_gold(spark, warehouse, policy)


def last_received(files: DataFrame, raw: DataFrame) -> DataFrame:
    """The loaded file that was received last, the one with the larger id in a tie."""
    loaded = files.join(raw.select("file_id"), "file_id", "left_semi")
    return loaded.orderBy(F.desc_nulls_last("received_at"), F.desc("file_id")).select("file_id").limit(1)


def file_withdrawal(spark: SparkSession, data_dir: str, file_ids: Sequence[int] | None = None) -> DataFrame:
    """Silver after withdrawing files from freshly built layers, by default the file received last."""
    warehouse = new_work_dir(spark, "withdrawal")
    raw = subscriber_rows(spark, data_dir)
    bronze.publish_raw(spark, warehouse, table_path(data_dir, "subscriber_rows"))
    publish_silver(spark, raw, warehouse)
    build_gold(spark, warehouse)
    if file_ids is None:
        chosen = last_received(landing_files(spark, data_dir), raw)
    else:
        chosen = spark.createDataFrame([(i,) for i in file_ids], "file_id bigint")
    withdraw_files(spark, warehouse, chosen)
    return spark.table(SILVER)
