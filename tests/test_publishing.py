"""Published tables: other formats, carried columns, merges, and republishing that fails."""

import os

import pytest
from pyspark.sql import functions as F

from churnlake.operators.cleaning import silver_rows
from churnlake.plans import expected_sql as X
from churnlake.plans import medallion, silver
from churnlake.plans.publish import publish, table_format
from churnlake.sources.tables import subscriber_rows
from helpers import assert_same, normalise


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_format_change_keeps_rows_and_schema(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    table = medallion.republish_format_change(spark, data_dir, "ORC")
    assert table_format(spark, "silver", "subscribers") == "orc"
    assert table.schema == silver.SILVER_SCHEMA
    assert all(f.endswith(".orc") for f in table.inputFiles())
    assert_same(table, data_dir, X.SILVER_CLEAN)


def test_failed_republish_leaves_the_old_table(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS kept LOCATION '{scratch}/kept'")
    root = os.path.join(scratch, "kept", "t")
    publish(spark, spark.range(3), "kept", "t", root)
    with pytest.raises(Exception, match="no_such_format"):
        medallion.register(spark, "kept", "t", root, spark.range(1).schema, fmt="no_such_format")
    assert spark.table("kept.t").count() == 3
    publish(spark, spark.range(5), "kept", "t", root)
    assert spark.table("kept.t").count() == 5
    assert [t.name for t in spark.catalog.listTables("kept")] == ["t"]


def test_region_code_follows_the_surviving_row(spark, sf001):
    carried = medallion.silver_carry_columns(spark, sf001)
    assert carried.columns[-2:] == ["region_code", "IsSenior"]
    raw = spark.table("bronze.subscriber_rows")
    plain = normalise([tuple(r) for r in silver_rows(raw).collect()])
    assert normalise([tuple(r) for r in carried.drop("region_code").collect()]) == plain
    assert carried.where("region_code IS NOT NULL").count() > 0


def test_merge_keeps_format_and_carried_columns(spark, sf001, scratch):
    raw = subscriber_rows(spark, sf001).withColumn("note", F.col("file_id").cast("string"))
    cutoff = silver.median_load_time(raw)
    silver.publish_silver(spark, raw.where(F.col("loaded_at") <= cutoff), scratch, ["note"], "orc")
    for _ in range(2):
        silver.merge_into_silver(spark, raw.where(F.col("loaded_at") > cutoff), scratch)
        merged = spark.table("silver.subscribers")
        assert merged.where("note = file_id").count() == merged.count()
        assert table_format(spark, "silver", "subscribers") == "orc"
        assert_same(merged.drop("note"), sf001, X.SILVER_CLEAN)
