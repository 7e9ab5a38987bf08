"""Gold brought up to date with silver by rebuilding only what changed.

Every build or refresh records which silver version gold shows, and until which load
time. The next refresh compares that version with the published one row by row, so it
finds new, changed and removed subscribers whatever caused them, also after a run that
stopped between silver and gold. Only their rows in the customer dimension and the fact
are built again; all others are copied from the tables they stand in. The three small
dimensions are aggregates over few columns of silver and are always built anew.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from churnlake.operators import star
from churnlake.operators.quality import GateFailed
from churnlake.plans.bronze import read_or_empty, now_ntz
from churnlake.plans.gold import FACT_TABLE, GOLD_DB, Gate, build_and_publish_gold, dimensions, publish_star
from churnlake.plans.publish import stage, table_format, table_location
from churnlake.plans.silver import SILVER_DB, SILVER_SCHEMA, SILVER_TABLE, merge_into_silver, publish_silver
from churnlake.schema import LINEAGE_COLUMNS
from churnlake.session import new_work_dir
from churnlake.sources.tables import subscriber_rows

SILVER = f"{SILVER_DB}.{SILVER_TABLE}"
FACT = f"{GOLD_DB}.{FACT_TABLE}"
REFRESHES_SCHEMA = "refreshed_at timestamp_ntz, loaded_until timestamp_ntz, silver_path string, silver_format string, policy string"
CHANGES_SCHEMA = "customerID string, change string"


@dataclass
class Refresh:
    """The gates evaluated, and the subscribers whose rows were rebuilt with the reason (new, changed, removed)."""

    gates: list[Gate]
    changes: DataFrame
    changes_path: str | None = None

    @property
    def passed(self) -> bool:
        return all(g.passed for g in self.gates)


def last_refresh(spark: SparkSession, warehouse: str) -> Row | None:
    """When gold was last brought up to date, until which load time, and from which silver version."""
    return read_or_empty(spark, f"{warehouse}/{GOLD_DB}/_refreshes", REFRESHES_SCHEMA).orderBy(F.desc("refreshed_at")).first()


def _record(spark: SparkSession, warehouse: str, policy: str) -> None:
    path, fmt = table_location(spark, SILVER_DB, SILVER_TABLE), table_format(spark, SILVER_DB, SILVER_TABLE)
    row = spark.table(SILVER).agg(F.max("loaded_at").alias("loaded_until")).select(
        now_ntz().alias("refreshed_at"), "loaded_until", F.lit(path).alias("silver_path"), F.lit(fmt).alias("silver_format"), F.lit(policy).alias("policy")
    )
    row.write.mode("append").parquet(f"{warehouse}/{GOLD_DB}/_refreshes")


def build_gold(spark: SparkSession, warehouse: str, policy: str = "drop") -> Refresh:
    """All five gold tables from the published silver table, as a start for refreshes."""
    gates = build_and_publish_gold(spark, spark.table(SILVER), warehouse, policy)
    if all(g.passed for g in gates):
        _record(spark, warehouse, policy)
    return Refresh(gates, spark.table(SILVER).select("customerID", F.lit("new").alias("change")))


def silver_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Subscribers that are new, changed or removed between two silver versions.

    Lineage doesn't count as a change, nor does null in place of null; case does.
    """
    columns = [f.name for f in SILVER_SCHEMA.fields if f.name not in ("customerID", *LINEAGE_COLUMNS)]
    state = F.struct(*columns)
    both = before.select("customerID", state.alias("was")).join(after.select("customerID", state.alias("now")), "customerID", "full_outer")
    change = F.when(F.col("was").isNull(), "new").when(F.col("now").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("was").eqNullSafe(F.col("now"))).select("customerID", change.alias("change"))


def refresh_gold(spark: SparkSession, warehouse: str, policy: str = "drop") -> Refresh:
    """Bring gold into line with the published silver table.

    The result equals a full build under the same policy. If a gate fails, no gold table
    is replaced and the next refresh tries the same changes again. Without an earlier
    build under this policy, everything is built.
    """
    last = last_refresh(spark, warehouse)
    if last is None or last["policy"] != policy:
        return build_gold(spark, warehouse, policy)
    nothing = Refresh([], spark.createDataFrame([], CHANGES_SCHEMA))
    if last["silver_path"] == table_location(spark, SILVER_DB, SILVER_TABLE):
        return nothing
    silver = spark.table(SILVER)
    before = spark.read.schema(SILVER_SCHEMA).format(last["silver_format"]).load(last["silver_path"])
    # Written first, so that the two versions are compared once and Spark knows how little changed.
    path = stage(silver_changes(before, silver), f"{warehouse}/{GOLD_DB}/_changes")
    changes = spark.read.schema(CHANGES_SCHEMA).parquet(path)
    if changes.isEmpty():
        _record(spark, warehouse, policy)
        return nothing
    ids = changes.select("customerID")
    changed = silver.join(ids, "customerID", "left_semi")
    customers = spark.table(f"{GOLD_DB}.dim_customer").join(ids, "customerID", "left_anti").unionByName(star.dim_customer(changed))
    kept = spark.table(FACT).join(ids, "customerID", "left_anti")
    gates = publish_star(spark, {**dimensions(silver, policy), "dim_customer": customers}, star.fact_projection(changed), warehouse, policy, kept)
    refresh = Refresh(gates, changes, path)
    if refresh.passed:
        _record(spark, warehouse, policy)
    return refresh


def gold_incremental_refresh(spark: SparkSession, data_dir: str, since: dt.datetime | None = None, policy: str = "drop") -> DataFrame:
    """The churn fact after taking in the rows loaded after ``since``, and which of its rows were rebuilt.

    Silver and gold first stand as built from the rows loaded until then (by default 30
    days before the latest load). ``GateFailed`` is raised if gold can't be built at all.
    """
    raw = subscriber_rows(spark, data_dir)
    if since is None:
        latest = raw.agg(F.max("loaded_at").alias("t")).first()["t"]
        since = latest - dt.timedelta(days=30) if latest else dt.datetime.min
    until = F.lit(since.isoformat(sep=" ")).cast("timestamp_ntz")
    warehouse = new_work_dir(spark, "gold_refresh")
    try:
        publish_silver(spark, raw.where(F.col("loaded_at") <= until), warehouse)
        start = build_gold(spark, warehouse, policy)
    except GateFailed:
        # No valid row was loaded by then.
        publish_silver(spark, raw, warehouse)
        refresh = start = build_gold(spark, warehouse, policy)
    else:
        merge_into_silver(spark, raw.where(F.col("loaded_at") > until), warehouse)
        refresh = refresh_gold(spark, warehouse, policy)
    if not start.passed and not refresh.passed:
        raise GateFailed("gold can't be built", [(g.gate, g.table_name, g.rows, g.null_keys, g.passed) for g in refresh.gates])
    fact = spark.table(FACT)
    if not refresh.passed:
        return fact.withColumn("refreshed", F.lit(False))
    marks = refresh.changes.select("customerID", F.lit(True).alias("refreshed"))
    return fact.join(marks, "customerID", "left").select(*fact.columns, F.coalesce("refreshed", F.lit(False)).alias("refreshed"))
