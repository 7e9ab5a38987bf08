"""Answers from stored summaries stay within their error, and files are summarised once."""

import bisect
import math

import pytest
from pyspark.sql import functions as F

from churnlake.plans.summaries import QUANTILES, add_summaries, period_answers, stored_sketches
from churnlake.sources.tables import subscriber_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_answers_within_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = subscriber_rows(spark, data_dir).select("snapshot_at", F.trim("customerID").alias("id"), "MonthlyCharges").collect()
    answers = stored_sketches(spark, data_dir).collect()
    months = {"month": 1, "quarter": 3, "year": 12}
    start = lambda day, period: None if period == "all" else (day.year, (day.month - 1) // months[period] * months[period] + 1)
    assert {(r.period, r.starts and (r.starts.year, r.starts.month)) for r in answers} == {(p, start(r.snapshot_at, p)) for r in rows for p in (*months, "all")}
    for a in answers:
        inside = [r for r in rows if start(r.snapshot_at, a.period) == (a.starts and (a.starts.year, a.starts.month))]
        people = len({r.id for r in inside} - {None})
        charges = sorted(r.MonthlyCharges for r in inside if r.MonthlyCharges is not None and not math.isnan(r.MonthlyCharges))
        assert a.rows == len(inside) and abs(a.approx_subscribers - people) <= 0.05 * people
        for name, q in QUANTILES.items():
            low, high = bisect.bisect_left(charges, a[name]) + 1, bisect.bisect_right(charges, a[name])
            assert low <= high and low - 0.01 * len(charges) - 1 <= q * len(charges) <= high + 0.01 * len(charges) + 1


def test_new_files_leave_stored_summaries_alone(spark, sf0001, scratch):
    raw = subscriber_rows(spark, sf0001)
    path = f"{scratch}/summaries"
    kept = lambda df: {(r.file_id, r.day): (r.rows, bytes(r.subscribers), bytes(r.charges)) for r in df.collect()}
    first = kept(add_summaries(spark, raw.where("file_id % 2 = 0"), path))
    both = kept(add_summaries(spark, raw, path))
    assert first and first.items() <= both.items() and len(both) == raw.select("file_id", F.to_date("snapshot_at")).distinct().count()
    assert kept(add_summaries(spark, raw, path)) == both


def test_periods_without_charges(spark, sf0001, scratch):
    raw = subscriber_rows(spark, sf0001).withColumn("MonthlyCharges", F.lit(float("nan"))).withColumn("customerID", F.lit(None).cast("string"))
    assert {(r.approx_subscribers, r.p50, r.p99) for r in period_answers(add_summaries(spark, raw, f"{scratch}/s")).collect()} == {(0, None, None)}
