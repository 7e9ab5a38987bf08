"""Plan history and contract moves agree with single-window SQL; incremental upkeep equals a rebuild."""

import pytest
from pyspark.sql import functions as F

from churnlake.operators import history
from churnlake.plans import expected_sql as X
from churnlake.plans import reports
from churnlake.sources.tables import subscriber_rows
from helpers import assert_same, normalise


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(reports.subscriber_history(spark, data_dir), data_dir, X.SUBSCRIBER_HISTORY)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_contract_migration_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(reports.contract_migration(spark, data_dir), data_dir, X.CONTRACT_MIGRATION)


def test_incremental_history_equals_rebuild(spark, sf001):
    raw = subscriber_rows(spark, sf001)
    cut = raw.agg(F.percentile_approx(F.unix_micros(F.col("loaded_at").cast("timestamp")), 0.6)).first()[0]
    is_old = F.unix_micros(F.col("loaded_at").cast("timestamp")) <= cut
    old, new = raw.where(is_old), raw.where(~is_old)
    before = history.plan_versions(history.per_snapshot(old))
    updated = history.refresh_versions(before, raw, new)
    full = history.plan_versions(history.per_snapshot(raw))
    assert normalise([tuple(r) for r in updated.collect()]) == normalise([tuple(r) for r in full.collect()])


def test_version_change_back_counts(spark):
    # Made-up snapshots of one subscriber whose contract changes and changes back.
    rows = [
        ("0001-AAAAA", "2025-01-01 00:00:00", "One year"),
        ("0001-AAAAA", "2025-01-01 06:00:00", "One year"),
        ("0001-AAAAA", "2025-01-02 00:00:00", "Two year"),
        ("0001-AAAAA", "2025-01-05 00:00:00", "One year"),
    ]
    df = spark.createDataFrame(rows, "customerID string, snapshot_at string, Contract string").withColumn(
        "snapshot_at", F.col("snapshot_at").cast("timestamp_ntz")
    )
    out = history.plan_versions(df, ["Contract"]).orderBy("version").collect()
    assert [(r["version"], r["Contract"], r["is_current"]) for r in out] == [
        (1, "One year", False), (2, "Two year", False), (3, "One year", True)
    ]
    moves = {(r["from_contract"], r["to_contract"]): r["transitions"] for r in history.contract_moves(df).collect()}
    assert moves == {("One year", "Two year"): 1, ("Two year", "One year"): 1}


def test_published_history_updates_incrementally(spark, sf001, scratch):
    from churnlake.plans.history import publish_history

    raw = subscriber_rows(spark, sf001)
    cut = raw.agg(F.percentile_approx(F.unix_micros(F.col("loaded_at").cast("timestamp")), 0.5)).first()[0]
    is_old = F.unix_micros(F.col("loaded_at").cast("timestamp")) <= cut
    publish_history(spark, scratch, raw.where(is_old))
    updated = publish_history(spark, scratch, raw, raw.where(~is_old))
    assert_same(updated, sf001, X.SUBSCRIBER_HISTORY)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_plan_at_load_time_matches_sql(spark, request, folder):
    from churnlake.plans.history import plan_at_time

    data_dir = request.getfixturevalue(folder)
    assert_same(plan_at_time(spark, data_dir), data_dir, X.PLAN_AT_TIME)


def test_plan_of_a_subscriber_with_many_versions_a_day(spark):
    # Made-up subscriber whose contract changes every hour of three days, and rows half an hour after each change.
    hours = spark.range(72).select(F.lit("0001-AAAAA").alias("customerID"), F.expr("timestamp_ntz'2025-01-01' + make_interval(0, 0, 0, 0, int(id))").alias("snapshot_at"), F.col("id").cast("string").alias("Contract"))
    rows = hours.select("customerID", F.expr("snapshot_at + INTERVAL 30 MINUTES").alias("at"), F.col("Contract").alias("want"))
    found = history.plan_when(rows, history.plan_versions(hours, ["Contract"]), "at", ["Contract"])
    assert found.count() == 72 == found.where("want = Contract AND version = want + 1").count()
    # No row carries a list of the versions it could have.
    assert "collect_list" not in found._jdf.queryExecution().toString()
