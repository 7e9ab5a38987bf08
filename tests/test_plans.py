"""Physical plans: skew-safe survivor choice, pushdown, no Python in the core jobs."""

import pytest
from pyspark.sql import functions as F

from churnlake.operators import cleaning
from churnlake.plans import expected_sql as X
from churnlake.plans import landing, reports
from churnlake.plans.silver import silver_frame
from helpers import assert_same


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_survivor_choice_limits_before_the_shuffle(spark, sf001):
    text = plan_text(silver_frame(spark, sf001))
    partial = text.find("WindowGroupLimit")
    assert partial >= 0 and "Partial" in text and "Final" in text
    # Printed top-down: the final limit sits above the exchange, the partial one below it.
    assert text.rfind("Partial") > text.find("Exchange hashpartitioning(customerID")


def test_only_large_groups_are_sorted_before_the_shuffle(spark, sf001):
    text = plan_text(silver_frame(spark, sf001))
    dealt = text.find("REPARTITION_BY_COL")
    assert dealt >= 0
    assert "Sort" not in text[dealt:text.find("BroadcastExchange", dealt)]


def test_large_and_small_groups_keep_the_same_survivor(spark, sf001, monkeypatch):
    monkeypatch.setattr(cleaning, "MANY_ROWS", 2)
    assert_same(silver_frame(spark, sf001), sf001, X.SILVER_CLEAN)


def test_more_rows_are_sorted_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "TASK_ROWS", 50)
    kept = cleaning.keep_first(spark.range(1000).selectExpr("id % 500 AS k", "id AS v"), ["k"], [F.desc("v")])
    rows = kept.select("k", "v", F.spark_partition_id().alias("task")).collect()
    assert {r.k: r.v for r in rows} == {k: k + 500 for k in range(500)} and len(rows) == 500
    assert len({r.task for r in rows}) > 15


def test_filters_reach_the_scan(spark, sf001):
    text = plan_text(reports.churn_rate_by_contract(spark, sf001))
    assert "PushedFilters: [IsNotNull(tenure), IsNotNull(MonthlyCharges), GreaterThanOrEqual(tenure,0)]" in text


def test_report_reads_only_needed_columns(spark, sf001):
    text = plan_text(reports.group_count(spark, sf001))
    assert "ReadSchema: struct<Contract:string>" in text


@pytest.mark.parametrize(
    "job",
    [reports.churn_rate_by_contract, reports.subscriber_history, reports.approx_hot_ids, landing.extract_csv_scan,
     reports.repeated_row_audit, landing.late_file_report],
)
def test_no_python_in_core_jobs(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas"):
        assert node not in text


def test_one_aggregate_per_gate(spark, sf001):
    from churnlake.operators.quality import layer_rules
    from churnlake.schema import REQUIRED_COLUMNS

    report = layer_rules("silver", silver_frame(spark, sf001), REQUIRED_COLUMNS)
    text = plan_text(report)
    assert text.count("HashAggregate(keys=[]") == 2  # the partial and final halves of one aggregate


def test_dimension_keys_unique(spark, sf001):
    for job, key in [(reports.dim_contract, "Contract"), (reports.dim_services, "InternetService"),
                     (reports.dim_payment, "PaymentMethod"), (reports.dim_customer, "customerID")]:
        dup = job(spark, sf001).groupBy(key).count().where(F.col("count") > 1).count()
        assert dup == 0, key


def test_raw_rows_are_not_sorted_to_leave_out_withdrawn_files(spark, sf001, scratch):
    from churnlake.plans import bronze
    from churnlake.sources.tables import subscriber_rows

    rows = bronze.raw_table(spark, scratch, subscriber_rows(spark, sf001))
    assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [reports.subscriber_history, reports.churn_feature_history])
def test_history_brings_a_subscribers_rows_together_once(spark, sf001, job):
    lines = [line for line in plan_text(job(spark, sf001)).splitlines() if "Exchange hashpartitioning" in line]
    assert "REPARTITION_BY_COL" in lines[0]


def test_repeated_rows_are_found_without_moving_whole_rows(spark, sf001):
    text = plan_text(reports.repeated_row_audit(spark, sf001))
    assert not any("PaymentMethod" in line for line in text.splitlines() if "HashAggregate(" in line)
