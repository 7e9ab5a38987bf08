"""Approximate reports within their stated bounds, the model's held-out quality, upserts."""

import math

import pytest

from churnlake.plans import expected_sql as X
from churnlake.plans import model, reports, silver
from helpers import assert_same, duck


def test_hot_ids_bounds(spark, sf001):
    con = duck(sf001)
    n = con.execute("SELECT count(*) FROM subscriber_rows").fetchone()[0]
    exact = dict(con.execute("SELECT customerID, count(*) FROM subscriber_rows WHERE customerID IS NOT NULL GROUP BY 1").fetchall())
    got = {r["customerID"]: r["approx_rows"] for r in reports.approx_hot_ids(spark, sf001).collect()}
    for cid, c in exact.items():
        if c > 0.01 * n:
            assert cid in got
        if c < 0.005 * n:
            assert cid not in got
    for cid, est in got.items():
        assert abs(est - exact[cid]) <= 0.005 * n


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = {(r[0], r[1]): r[4] for r in duck(sf001).execute(X.SUBSCRIBERS_BY_SOURCE).fetchall()}
    got = {(r[0], r[1]): r[2] for r in reports.approx_distinct_subscribers(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_charge_quantiles_rank_error(spark, sf001):
    silver_rows = duck(sf001).execute("WITH " + X.SILVER_CTE + " SELECT Contract, MonthlyCharges FROM silver").fetchall()
    groups = {}
    for c, m in silver_rows:
        groups.setdefault(c, []).append(m)
    for r in reports.approx_charge_quantiles(spark, sf001).collect():
        vals = sorted(groups[r["Contract"]])
        n = len(vals)
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1


def test_sample_rows_stable_and_distinct(spark, sf001):
    a = [tuple(r) for r in reports.sample_rows(spark, sf001, 10).collect()]
    b = [tuple(r) for r in reports.sample_rows(spark, sf001, 10).collect()]
    assert sorted(a, key=str) == sorted(b, key=str) and len({r[0] for r in a}) == 10


@pytest.mark.parametrize("share", [0.2, 0.5, 0.9])
def test_upsert_equals_full_rebuild(spark, sf001, scratch, share):
    from pyspark.sql import functions as F

    from churnlake.sources.tables import subscriber_rows

    raw = subscriber_rows(spark, sf001)
    micros = raw.agg(F.percentile_approx(F.unix_micros(F.col("loaded_at").cast("timestamp")), share).alias("m")).first()["m"]
    cutoff = F.timestamp_add("MICROSECOND", F.lit(int(micros)), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    merged = silver.upsert_from_cutoff(spark, raw, cutoff, scratch)
    assert_same(merged, sf001, X.SILVER_CLEAN)
    silver.merge_into_silver(spark, raw.where(F.col("loaded_at") > cutoff), scratch)
    assert_same(spark.table("silver.subscribers"), sf001, X.SILVER_CLEAN)


def test_model_quality_and_scores(spark, sf001):
    rep = model.churn_model_train(spark, sf001).first()
    assert rep["auc"] >= 0.70 and rep["test_rows"] > 0 and rep["train_rows"] > rep["test_rows"]
    scores = model.churn_scoring(spark, sf001)
    n_silver = len(duck(sf001).execute(X.SILVER_CLEAN).fetchall())
    rows = scores.collect()
    assert len(rows) == n_silver
    assert all(0.0 <= r["churn_probability"] <= 1.0 for r in rows)


def test_hot_ids_leave_null_out_but_count_its_rows(spark):
    from churnlake.operators.quality import approx_hot_ids

    ids = [None] * 200 + ["hot"] * 15 + ["warm"] * 5 + [f"id{i}" for i in range(780)]
    got = approx_hot_ids(spark.createDataFrame([(i,) for i in ids], "customerID string")).collect()
    assert [tuple(r) for r in got] == [("hot", 15)]


def test_scoring_without_a_model_builds_silver_once(spark, sf0001, monkeypatch, scratch):
    built, frame = [], model.silver_frame
    monkeypatch.setattr(model, "silver_frame", lambda *of: built.append(of) or frame(*of))
    monkeypatch.setattr(model, "model_path", lambda *_: f"{scratch}/model")
    assert model.churn_scoring(spark, sf0001).count() == frame(spark, sf0001).count()
    assert len(built) == 1
