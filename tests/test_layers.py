"""Publishing jobs: bronze loading, silver, gold and the full refresh."""

import os

import pytest

from brute_parse import COLUMNS, parse_all
from churnlake.operators.quality import GateFailed
from churnlake.plans import bronze, gold, medallion, silver
from churnlake.plans import expected_sql as X
from churnlake.sources.tables import extract_lines, landing_files, subscriber_rows
from helpers import assert_same, duck, normalise


def _expected_bronze(data_dir):
    con = duck(data_dir)
    raw = con.execute("SELECT * FROM subscriber_rows").fetchall()
    loaded = {r[0] for r in con.execute("SELECT DISTINCT file_id FROM subscriber_rows").fetchall()}
    snaps = dict(con.execute("SELECT file_id, snapshot_at FROM landing_files").fetchall())
    lines = con.execute("SELECT file_id, line_no, line FROM extract_lines").fetchall()
    rows = [tuple(r) + (None,) for r in raw]
    for fid, parsed in parse_all([x for x in lines if x[0] not in loaded]).items():
        for _, status, _, vals in parsed:
            if status == "accepted":
                rows.append(tuple(vals[c] for c in COLUMNS[:21]) + (fid, snaps.get(fid), "LOAD") + (vals["region_code"],))
    return rows


def _without_new_loaded_at(df, existing_ids):
    out = []
    for r in df.collect():
        t = tuple(r)
        if r["file_id"] not in existing_ids:
            t = t[:23] + ("LOAD",) + t[24:]
        out.append(t)
    return out


def test_bronze_loads_each_file_once(spark, sf001, scratch):
    wh = os.path.join(scratch, "wh")
    result = bronze.load_raw(spark, sf001, wh)
    table = spark.table("bronze.subscriber_rows")
    assert table.columns == [f.name for f in bronze.BRONZE_SCHEMA.fields]
    existing = {r[0] for r in subscriber_rows(spark, sf001).select("file_id").distinct().collect()}
    got = normalise(_without_new_loaded_at(table, existing))
    assert got == normalise(_expected_bronze(sf001))
    assert result.files > 0 and result.accepted > 0
    first = table.count()
    again = bronze.load_raw(spark, sf001, wh)
    assert again.files == 0 and spark.table("bronze.subscriber_rows").count() == first
    q = bronze.quarantine(spark, wh)
    assert q.count() == result.rejected
    staging = os.path.join(bronze.raw_root(wh), "_staging")
    assert not os.path.exists(staging) or not [d for d in os.listdir(staging) if not d.startswith(".")]


def test_bronze_restart_after_lost_registry(spark, sf001, scratch):
    """A stop after the rows were written but before the registry commit loses nothing and repeats nothing."""
    wh = os.path.join(scratch, "wh")
    first = bronze.load_raw(spark, sf001, wh)
    n = bronze.raw_table(spark, wh).count()
    registry = bronze.raw_root(wh) + "/_loads"
    for f in os.listdir(registry):
        os.remove(os.path.join(registry, f))
    os.rmdir(registry)
    assert bronze.raw_table(spark, wh).count() == 0  # the uncommitted load is invisible
    again = bronze.ingest_extracts(spark, wh, extract_lines(spark, sf001), landing_files(spark, sf001))
    assert again.files == first.files
    assert bronze.raw_table(spark, wh).count() == n
    third = bronze.ingest_extracts(spark, wh, extract_lines(spark, sf001), landing_files(spark, sf001))
    assert third.files == 0 and bronze.raw_table(spark, wh).count() == n


def test_bronze_fails_when_nothing_accepted(spark, scratch):
    # Made-up lines: one file whose only record has the wrong number of fields.
    lines = spark.createDataFrame([(7, 1, "customerID,tenure"), (7, 2, "a,1,2")], "file_id long, line_no int, line string")
    files = spark.createDataFrame([], "file_id long, snapshot_at timestamp_ntz")
    with pytest.raises(GateFailed):
        bronze.ingest_extracts(spark, os.path.join(scratch, "wh"), lines, files)
    assert bronze.raw_table(spark, os.path.join(scratch, "wh")).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_silver_clean_publishes(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(silver.silver_clean(spark, data_dir), data_dir, X.SILVER_CLEAN)


def test_silver_gate_blocks_publish(spark, scratch):
    # Made-up raw rows that all fail the silver rules, so silver would be empty.
    raw = spark.createDataFrame([], bronze.BRONZE_SCHEMA).select(*[c for c in bronze.BRONZE_SCHEMA.fieldNames()][:24])
    with pytest.raises(GateFailed):
        silver.publish_silver(spark, raw, os.path.join(scratch, "wh"))


def test_gold_drop_policy_and_keys(spark, sf001):
    assert_same(gold.gold_star_drop_policy(spark, sf001), sf001, X.GOLD_STAR_DROP_POLICY)
    assert_same(gold.key_metadata(spark), sf001, X.GOLD_KEY_METADATA)


def test_gold_star_fails_on_null_keys_and_replaces_nothing(spark, sf001):
    gold.gold_star_drop_policy(spark, sf001)
    before = spark.table("gold.fact_churn").inputFiles()
    gates = gold.gold_star(spark, sf001).collect()
    assert [g["gate"] for g in gates][:4] == ["dim_customer", "dim_contract", "dim_services", "dim_payment"]
    assert all(g["passed"] for g in gates[:-1]) and not gates[-1]["passed"]
    assert gates[-1]["gate"] == "fact_prejoin" and gates[-1]["null_keys"] > 0
    assert spark.table("gold.fact_churn").inputFiles() == before


def test_tuple_export(spark, sf001):
    out = {r["table_name"]: r for r in gold.gold_tuple_export(spark, sf001).collect()}
    con = duck(sf001)
    assert out["dim_contract"]["rows"] == len(con.execute(X.DIM_CONTRACT_COMBOS).fetchall())
    assert out["dim_services"]["rows"] == len(con.execute(X.DIM_SERVICES_COMBOS).fetchall())
    assert out["fact_churn"]["rows"] == len(con.execute(X.FACT_PROJECTION).fetchall())
    assert out["fact_churn"]["columns"] == "customerid,contract,internetservice,paymentmethod,tenure,monthlycharges,totalcharges"


def test_lower_case_collision_rejected(spark):
    df = spark.createDataFrame([(1, 2)], "Contract int, contract int")
    with pytest.raises(ValueError):
        gold.lower_case_columns(df)


def test_refresh_is_repeatable(spark, sf001, scratch):
    wh = os.path.join(scratch, "wh")
    first = medallion.refresh(spark, sf001, wh, "drop")
    assert [r[0] for r in first] == ["raw", "silver", "gold", "gold", "gold", "gold", "gold"]
    assert all(r[3] for r in first)
    second = medallion.refresh(spark, sf001, wh, "drop")
    assert second == first
    listing = medallion.catalog_listing(spark).collect()
    assert {(r["database"], r["table_name"]) for r in listing} == set(medallion.LAYER_TABLES)


def test_refresh_stops_at_failed_gate(spark, sf001, scratch):
    report = medallion.refresh(spark, sf001, os.path.join(scratch, "wh"), "fail")
    assert report[-1][1] == "gold.fact_churn" and report[-1][3] is False
    assert all(r[3] for r in report[:-1])


def test_republish_shows_new_column(spark, sf001):
    assert_same(medallion.republish_schema_change(spark, sf001), sf001, X.REPUBLISH_SCHEMA_CHANGE)


def test_sql_preview(spark, sf001):
    rows = medallion.sql_over_layers(spark, sf001, 5).collect()
    assert len(rows) == 5 and len({r["customerID"] for r in rows}) == 5


def test_published_listing_matches_declared_schemas(spark, sf001):
    listing = medallion.published_listing(spark, sf001)
    assert_same(listing, sf001, X.PUBLISHED_LISTING)
    assert listing.count() == 25 + 25 + 8 + 2 + 7 + 1 + 7


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_gold_star_gates_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(gold.gold_star(spark, data_dir), data_dir, X.GOLD_STAR)


def test_tuple_export_report_matches_sql(spark, sf001):
    assert_same(gold.gold_tuple_export(spark, sf001), sf001, X.GOLD_TUPLE_EXPORT)


def test_serving_export_report_matches_sql(spark, sf001):
    assert_same(gold.gold_serving_export(spark, sf001), sf001, X.GOLD_SERVING_EXPORT)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_medallion_report_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(medallion.medallion_refresh(spark, data_dir), data_dir, X.MEDALLION_REFRESH)
