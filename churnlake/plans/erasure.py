"""Erasing subscribers: their rows leave every published layer and its storage."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.functions.text import col
from churnlake.plans import bronze
from churnlake.plans.gold import DIM_KEYS, FACT_TABLE, GOLD_DB
from churnlake.plans.gold_refresh import SILVER, build_gold, refresh_gold
from churnlake.plans.publish import register, table_format, table_location
from churnlake.plans.silver import SILVER_DB, SILVER_TABLE, publish_silver, stage_silver
from churnlake.session import new_work_dir, staged
from churnlake.sources.files import remove_superseded
from churnlake.sources.tables import subscriber_rows, table_path

log = logging.getLogger(__name__)

RAW = f"{bronze.BRONZE_DB}.{bronze.RAW_TABLE}"
LAYERS = [RAW, SILVER, *(f"{GOLD_DB}.{t}" for t in (*DIM_KEYS, FACT_TABLE))]
#: The house account that source systems test with.
TEST_ACCOUNT = "0000-QTEST"


def same_person(customer_id: str | Column) -> Column:
    """What ids of one subscriber share: outer spaces and tabs removed, in lower case."""
    return F.lower(F.btrim(col(customer_id), F.lit(" \t")))


def _without(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of nobody listed; those with a null id stay."""
    return rows.withColumn("_id", same_person("customerID")).join(ids, "_id", "left_anti").select(*rows.columns)


def erase_subscribers(spark: SparkSession, warehouse: str, customer_ids: DataFrame, policy: str = "drop") -> list[str]:
    """Rewrite the seven published tables without these subscribers (``customerID``).

    Raw rows are matched whatever outer spaces, tabs and case their id has. A subscriber's
    silver row depends on their own raw rows only, so silver just loses it, and gold
    follows. Unknown ids change nothing. If nobody would remain in silver, ``GateFailed``
    is raised and no table changes.

    Versions and loads that this process wrote earlier are deleted, as they still hold
    the rows. Folders from other runs are never deleted here: they are returned, and
    logged, so that whoever looks after the storage removes them. So is the folder of
    rows loaded before this warehouse existed. Lines that loading once rejected are not
    matched to subscribers.
    """
    listed = customer_ids.select(same_person("customerID").alias("_id")).where("_id IS NOT NULL").distinct()
    # Written first, so that Spark knows how few they are and leaves the layers' rows in place.
    ids = staged(listed, "erased")
    raw, silver = spark.table(RAW), spark.table(SILVER)
    if raw.withColumn("_id", same_person("customerID")).join(ids, "_id", "left_semi").isEmpty():
        return []
    remaining, _ = stage_silver(spark, _without(silver, ids), warehouse, "erasure")
    sources = {path.rsplit("/", 1)[0] for path in raw.inputFiles()}
    rewritten = bronze.rewrite_raw(spark, warehouse, _without(raw, ids))
    register(spark, SILVER_DB, SILVER_TABLE, remaining, silver.schema, fmt=table_format(spark, SILVER_DB, SILVER_TABLE))
    refresh_gold(spark, warehouse, policy)

    root = bronze.raw_root(warehouse)
    left = remove_superseded(spark, root, bronze.load_path(warehouse, "none")) + remove_superseded(spark, f"{root}/_rewritten", rewritten)
    left += [path for path in sources if root not in path]
    left += remove_superseded(spark, f"{warehouse}/{SILVER_DB}/{SILVER_TABLE}", remaining)
    for table in (*DIM_KEYS, FACT_TABLE):
        left += remove_superseded(spark, f"{warehouse}/{GOLD_DB}/{table}", table_location(spark, GOLD_DB, table))
    left += remove_superseded(spark, f"{warehouse}/{GOLD_DB}/_changes", "")
    for path in left:
        log.warning("still holds rows of erased subscribers: %s", path)
    return left


def row_counts(spark: SparkSession, name: str) -> DataFrame:
    """Rows of every layer table as they are now, in the column ``name``."""
    return spark.createDataFrame([(t, spark.table(t).count()) for t in LAYERS], f"table_name string, {name} bigint")


def subscriber_erasure(spark: SparkSession, data_dir: str, customer_ids: Sequence[str] = (TEST_ACCOUNT,)) -> DataFrame:
    """Rows of every layer table before and after erasing subscribers from freshly built layers."""
    warehouse = new_work_dir(spark, "erasure")
    bronze.publish_raw(spark, warehouse, table_path(data_dir, "subscriber_rows"))
    publish_silver(spark, subscriber_rows(spark, data_dir), warehouse)
    build_gold(spark, warehouse)
    before = row_counts(spark, "rows_before")
    erase_subscribers(spark, warehouse, spark.createDataFrame([(i,) for i in customer_ids], "customerID string"))
    return before.join(row_counts(spark, "rows_after"), "table_name")
