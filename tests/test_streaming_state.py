"""Per-batch state of the streaming merge: replays change nothing, any split gives silver."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from churnlake.operators.cleaning import clean_rows
from churnlake.plans import expected_sql as X
from churnlake.plans.silver import SILVER_SCHEMA
from churnlake.sources.tables import subscriber_rows
from churnlake.streaming import jobs
from helpers import assert_same


def _batches(spark, data_dir, pieces):
    raw = subscriber_rows(spark, data_dir)
    micros = F.unix_micros(F.col("loaded_at").cast("timestamp"))
    cuts = raw.agg(F.percentile_approx(micros, [i / pieces for i in range(1, pieces)])).first()[0]
    bounds = [None] + list(cuts) + [None]
    out = []
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (micros > lo)
        if hi is not None:
            cond = cond & (micros <= hi)
        out.append(raw.where(cond))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_survivor_key_minimum_equals_ranked_survivor(spark, request, folder):
    from churnlake.operators.cleaning import SILVER_COLUMNS, clean_rows, from_survivor_key, survivor_key

    data_dir = request.getfixturevalue(folder)
    cleaned = clean_rows(subscriber_rows(spark, data_dir))
    best = cleaned.groupBy("customerID").agg(F.min(survivor_key(SILVER_COLUMNS)).alias("b"))
    assert_same(best.select(*from_survivor_key(F.col("b"), SILVER_COLUMNS)), data_dir, X.SILVER_CLEAN)


def test_merge_tells_what_changed_and_from_where(spark, sf001):
    rows = clean_rows(subscriber_rows(spark, sf001)).where("Contract = 'One year'").limit(1)
    at = lambda id, day, contract: rows.withColumns(
        {"customerID": F.lit(id), "snapshot_at": F.lit(f"2025-01-{day} 00:00:00").cast("timestamp_ntz"), "Contract": F.lit(contract)}
    )
    current = at("moves", "02", "One year").union(at("stays", "02", "One year")).union(at("absent", "02", "One year"))
    arrived = at("moves", "03", "Two year").union(at("stays", "01", "Two year")).union(at("new", "01", "Two year"))
    merged = jobs.merge_rows(current, arrived).select("customerID", "Contract", "changed", "before.Contract").collect()
    assert sorted(map(tuple, merged), key=lambda r: r[0]) == [
        ("absent", "One year", False, "One year"), ("moves", "Two year", True, "One year"),
        ("new", "Two year", True, None), ("stays", "One year", False, "One year"),
    ]


def test_silver_state_is_kept_on_disk(spark, sf001, scratch):
    raw_dir, ckpt = os.path.join(scratch, "raw"), os.path.join(scratch, "ckpt")
    subscriber_rows(spark, sf001).limit(50).write.parquet(raw_dir)
    before = spark.conf.get(jobs.STATE_STORE)
    jobs.start_silver_state(spark, raw_dir, ckpt, os.path.join(scratch, "changes")).awaitTermination()
    assert list(Path(ckpt, "state").rglob("*.zip"))
    assert spark.conf.get(jobs.STATE_STORE) == before
