"""Withdrawn files, erased subscribers and incremental gold, against full rebuilds."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from churnlake.operators.cleaning import silver_rows
from churnlake.operators.quality import GateFailed
from churnlake.plans import bronze, erasure, gold, silver, withdrawal
from churnlake.plans import expected_sql as X
from churnlake.plans.erasure import LAYERS, RAW, erase_subscribers, subscriber_erasure
from churnlake.plans.gold_refresh import build_gold, gold_incremental_refresh, last_refresh, refresh_gold
from churnlake.plans.withdrawal import file_withdrawal, withdraw_files
from churnlake.sources.tables import subscriber_rows, table_path
from helpers import assert_same, normalise

GOLD = [*gold.DIM_KEYS, gold.FACT_TABLE]


def rows(frame):
    return normalise([tuple(r) for r in frame.collect()])


def gold_rows(spark):
    return {t: rows(spark.table(f"gold.{t}")) for t in GOLD}


def rebuilt_gold(spark, raw, scratch):
    """Gold of a full build over these raw rows."""
    return rebuilt_from_silver(spark, silver_rows(raw), scratch)


def rebuilt_from_silver(spark, frame, scratch):
    fact = gold.star.fact_projection(frame).where("Contract IS NOT NULL AND InternetService IS NOT NULL AND PaymentMethod IS NOT NULL")
    return {**{name: rows(df) for name, df in gold.dimensions(frame, "drop").items()}, gold.FACT_TABLE: rows(fact)}


@pytest.fixture
def layers(spark, sf0001, scratch):
    """Raw, silver and gold over the small tables; returns the warehouse and the raw rows."""
    raw = subscriber_rows(spark, sf0001)
    bronze.publish_raw(spark, scratch, table_path(sf0001, "subscriber_rows"))
    silver.publish_silver(spark, raw, scratch)
    build_gold(spark, scratch)
    return scratch, raw


def test_withdrawals_equal_never_having_loaded(spark, sf0001, layers):
    warehouse, raw = layers
    # The two of three files that current subscribers came from most often.
    top = [r.file_id for r in spark.table("silver.subscribers").groupBy("file_id").count().orderBy(F.desc("count"), "file_id").limit(2).collect()]
    ids = lambda *chosen: spark.createDataFrame([(i,) for i in chosen], "file_id bigint")
    withdraw_files(spark, warehouse, ids(top[1], -7))
    withdraw_files(spark, warehouse, ids(top[0], None))
    remaining = raw.where(~F.col("file_id").isin(top))
    assert rows(spark.table("silver.subscribers")) == rows(silver_rows(remaining))
    assert rows(spark.table(RAW).drop("region_code")) == rows(remaining.select(*spark.table(RAW).drop("region_code").columns))
    assert gold_rows(spark) == rebuilt_gold(spark, remaining, warehouse)
    location = spark.table("silver.subscribers").inputFiles()
    again = withdraw_files(spark, warehouse, ids(*top))
    assert not again.gates and spark.table("silver.subscribers").inputFiles() == location
    # Lines of a withdrawn file that arrive again are not loaded.
    lines = spark.createDataFrame([(top[0], 1, "customerID,tenure"), (-7, 1, "customerID,tenure")], "file_id bigint, line_no int, line string")
    assert [r.file_id for r in bronze.files_to_load(spark, warehouse, lines, raw).collect()] == [-7]


def test_withdrawal_moves_few_rows_of_a_heavy_id(spark, layers, monkeypatch):
    plans, stage_silver = [], withdrawal.stage_silver

    def noted(spark, rows, *rest):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return stage_silver(spark, rows, *rest)

    monkeypatch.setattr(withdrawal, "stage_silver", noted)
    withdraw_files(spark, layers[0], spark.table("silver.subscribers").select("file_id").limit(1))
    # A semi join by id below the choice of one row per id would bring all rows of an id together.
    assert len(plans) == 1 and not re.search(r"Join LeftSemi, \(customerID", plans[0])


def test_withdrawing_everything_changes_nothing(spark, layers):
    warehouse, raw = layers
    before = rows(spark.table("silver.subscribers"))
    with pytest.raises(GateFailed):
        withdraw_files(spark, warehouse, raw.select("file_id").distinct())
    assert rows(spark.table("silver.subscribers")) == before and spark.table(RAW).count() == raw.count()


@pytest.mark.parametrize("days", [3, 30, 200, 4000])
def test_refreshed_gold_equals_a_full_build(spark, sf0001, scratch, days):
    raw = subscriber_rows(spark, sf0001)
    since = raw.agg(F.max("loaded_at")).first()[0] - dt.timedelta(days=days)
    fact = gold_incremental_refresh(spark, sf0001, since)
    marked = {r.customerID for r in fact.where("refreshed").collect()}
    assert gold_rows(spark) == rebuilt_gold(spark, raw, scratch)
    state = [c for c in silver.SILVER_SCHEMA.fieldNames() if c not in ("file_id", "snapshot_at", "loaded_at")]
    known = {r.customerID: r for r in silver_rows(raw.where(F.col("loaded_at") <= F.lit(since.isoformat(sep=" ")).cast("timestamp_ntz"))).select(*state).collect()}
    assert marked == {r.customerID for r in silver_rows(raw).select(*state).collect() if known.get(r.customerID) != r} & {r.customerID for r in fact.collect()}


def test_refresh_without_changes_rebuilds_nothing(spark, layers):
    warehouse, raw = layers
    files = {t: spark.table(f"gold.{t}").inputFiles() for t in GOLD}
    assert not refresh_gold(spark, warehouse).gates
    silver.merge_into_silver(spark, raw.limit(20), warehouse)
    assert not refresh_gold(spark, warehouse).gates
    assert {t: spark.table(f"gold.{t}").inputFiles() for t in GOLD} == files
    assert last_refresh(spark, warehouse)["loaded_until"] == spark.table("silver.subscribers").agg(F.max("loaded_at")).first()[0]


def test_failed_refresh_leaves_gold_and_tries_again(spark, layers):
    warehouse, raw = layers
    clean = spark.table("silver.subscribers").where("Contract IS NOT NULL AND InternetService IS NOT NULL AND PaymentMethod IS NOT NULL")
    text = clean.withColumn("TotalCharges", F.col("TotalCharges").cast("string"))
    silver.publish_silver(spark, text, warehouse)
    assert build_gold(spark, warehouse, "fail").passed
    before = gold_rows(spark)
    newer = text.limit(1).withColumns({"Contract": F.lit(None).cast("string"), "loaded_at": F.lit("2030-01-01 00:00:00").cast("timestamp_ntz"), "snapshot_at": F.lit("2030-01-01 00:00:00").cast("timestamp_ntz")})
    silver.merge_into_silver(spark, newer, warehouse)
    for _ in range(2):
        refresh = refresh_gold(spark, warehouse, "fail")
        assert not refresh.passed and refresh.changes.count() == 1 and gold_rows(spark) == before


def test_erasure_leaves_no_copy(spark, layers):
    warehouse, raw = layers
    victim = spark.table("silver.subscribers").where("customerID <> '0000-QTEST'").first()["customerID"]
    people = spark.createDataFrame([(" 0000-qtest\t",), (f"\t{victim.lower()}",), ("nobody",), (None,)], "customerID string")
    left = erase_subscribers(spark, warehouse, people)
    gone = F.lower(F.btrim("customerID", F.lit(" \t"))).isin("0000-qtest", victim.lower())
    remaining = raw.where(~F.coalesce(gone, F.lit(False)))
    assert rows(spark.table(RAW).drop("region_code")) == rows(remaining.select(*spark.table(RAW).drop("region_code").columns))
    assert rows(spark.table("silver.subscribers")) == rows(silver_rows(remaining)) and gold_rows(spark) == rebuilt_gold(spark, remaining, warehouse)
    assert all(warehouse not in path for path in left)
    for folder, _, names in os.walk(warehouse):
        for name in names:
            if name.endswith(".parquet"):
                stored = spark.read.parquet(os.path.join(folder, name))
                assert "customerID" not in stored.columns or stored.where(gone).isEmpty(), folder
    counts = {t: spark.table(t).count() for t in LAYERS}
    assert erase_subscribers(spark, warehouse, people) == [] and {t: spark.table(t).count() for t in LAYERS} == counts


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (file_withdrawal, X.FILE_WITHDRAWAL), (gold_incremental_refresh, X.GOLD_INCREMENTAL_REFRESH), (subscriber_erasure, X.SUBSCRIBER_ERASURE),
])
def test_jobs_match_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_layers_are_not_sorted_to_erase_a_few(spark, sf001, monkeypatch):
    plans, without = [], erasure._without

    def noted(rows, ids):
        left = without(rows, ids)
        plans.append(left._jdf.queryExecution().executedPlan().toString())
        return left

    monkeypatch.setattr(erasure, "_without", noted)
    subscriber_erasure(spark, sf001)
    assert len(plans) == 2 and not any("SortMergeJoin" in plan for plan in plans)
