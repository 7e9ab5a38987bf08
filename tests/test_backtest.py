"""Ranked groups against plain Python, and a backtest that must not see the future."""

import os

import pytest
from pyspark.sql import functions as F

from churnlake.operators import churn_model
from churnlake.operators.ranking import in_ranges, lift_by_group, with_group
from churnlake.plans.model import backtest, churn_backtest
from churnlake.sources.tables import subscriber_rows


@pytest.mark.parametrize("n", [1, 7, 10, 1003])
def test_groups_have_equal_sizes_and_falling_scores(spark, scratch, n):
    # A third of all rows share one score.
    rows = [(i, 0.5 if i % 3 == 0 else (i * 37 % 101) / 101, i % 2) for i in range(n)]
    ranged = in_ranges(spark.createDataFrame(rows, "id long, score double, label int").repartition(5), "score", F.xxhash64("id"))
    path = os.path.join(scratch, "ranged")
    ranged.write.parquet(path)
    grouped = with_group(spark.read.parquet(path), 10)
    found = {}
    for r in grouped.collect():
        found.setdefault(r.decile, []).append(r)
    sizes = [len(found[d]) for d in sorted(found)]
    assert sizes == [n // 10 + (d < n % 10) for d in range(min(n, 10))] and sorted(r.id for d in found.values() for r in d) == list(range(n))
    assert all(min(r.score for r in found[d]) >= max(r.score for r in found[d + 1]) for d in range(1, len(sizes)))
    overall = sum(r[2] for r in rows) / n
    for r in lift_by_group(grouped).collect():
        churned = sum(x.label for x in found[r.decile])
        assert (r.rows, r.churned) == (len(found[r.decile]), churned) and r.churn_rate == pytest.approx(churned / r.rows)
        assert r.lift is None if not overall else r.lift == pytest.approx(churned / r.rows / overall)


def test_later_labels_never_change_scores(spark, sf0001, scratch):
    raw = subscriber_rows(spark, sf0001)
    newest = F.lit(raw.agg(F.max("snapshot_at").cast("string")).first()[0]).cast("timestamp_ntz") - F.expr("INTERVAL 60 DAYS")
    label = F.lower(F.trim("Churn"))
    turned = F.when(label == "yes", "No").when(label == "no", "Yes").otherwise(F.col("Churn"))
    flipped = raw.withColumn("Churn", F.when(F.col("snapshot_at") > newest, turned).otherwise(F.col("Churn")))
    first = {r.decile: r for r in backtest(spark, raw, f"{scratch}/a", 60).collect()}
    second = {r.decile: r for r in backtest(spark, flipped, f"{scratch}/b", 60).collect()}
    assert len(first) == 10 and all(second[d].churned == r.rows - r.churned for d, r in first.items())


def test_highest_scores_hold_most_churn(spark, sf001):
    report = {r.decile: r for r in churn_backtest(spark, sf001).collect()}
    assert report[1].lift >= 2 > report[10].lift


def test_no_past_and_no_rows(spark, sf0001, scratch):
    raw = subscriber_rows(spark, sf0001)
    assert sum(r.rows for r in backtest(spark, raw, f"{scratch}/a", 9999).collect()) > 0
    assert backtest(spark, raw.limit(0), f"{scratch}/b").count() == 0


def test_wide_rows_are_not_kept_for_fitting(spark, sf0001, scratch, monkeypatch):
    kept, pipeline = [], churn_model.pipeline

    class Watched:
        def __init__(self, numbers):
            self.steps = pipeline(numbers)

        def fit(self, rows):
            kept.append(rows.storageLevel.useMemory or rows.storageLevel.useDisk)
            return self.steps.fit(rows)

    monkeypatch.setattr(churn_model, "pipeline", Watched)
    assert backtest(spark, subscriber_rows(spark, sf0001), scratch).count() == 10 and kept == [False]
