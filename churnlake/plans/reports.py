"""Report jobs over a data folder: each takes (spark, data_dir) and returns a frame.

These read the raw subscriber table, derive silver lazily where a report is
about current subscribers, and leave planning to Spark: filters and column
selections reach the Parquet scan, and every aggregate is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.functions.text import month_start, trim_spaces
from churnlake.operators import analytics, disclosure, history, quality, revenue, star
from churnlake.operators.cleaning import clean_rows, latest_per
from churnlake.operators.dependencies import dependencies
from churnlake.plans.publish import stage
from churnlake.plans.silver import silver_frame
from churnlake.schema import ADDON_COLUMNS, LINEAGE_COLUMNS, SUBSCRIBER_COLUMNS
from churnlake.session import new_work_dir, staged
from churnlake.sources.tables import landing_files, subscriber_rows


# ------------------------------------------------------- current subscribers


def churn_rate_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.churn_rate_by_contract(silver_frame(spark, data_dir))


def churn_by_internet_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.churn_by_internet_service(silver_frame(spark, data_dir))


def churn_rate_by_tenure_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.churn_rate_by_tenure_band(silver_frame(spark, data_dir))


def service_bundle_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.service_bundle_churn(silver_frame(spark, data_dir))


def revenue_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.revenue_by_payment_method(silver_frame(spark, data_dir))


def revenue_at_risk_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.revenue_at_risk_by_contract(silver_frame(spark, data_dir))


def tenure_charge_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.tenure_charge_profile(silver_frame(spark, data_dir))


def charge_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.charge_consistency_audit(silver_frame(spark, data_dir))


def audit_negative_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_negative_charges(silver_frame(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """A few silver rows, the same ones on every run: the n smallest ids.

    The ids are taken first, as a top-n of distinct values, and only their
    rows then compete for a place in silver.
    """
    cleaned = clean_rows(subscriber_rows(spark, data_dir))
    ids = cleaned.select("customerID").distinct().orderBy("customerID").limit(n)
    return latest_per(cleaned.join(ids, "customerID", "left_semi"), ["customerID"])


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of MonthlyCharges per contract.

    ``percentile_approx`` keeps a mergeable quantile summary per group; with
    accuracy 10000 the rank error is at most n/10000.
    """
    silver = silver_frame(spark, data_dir)
    q = silver.groupBy("Contract").agg(
        F.percentile_approx("MonthlyCharges", [0.5, 0.9, 0.99], 10000).alias("q")
    )
    return q.select("Contract", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


# ------------------------------------------------------------------ dimensions


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_customer(silver_frame(spark, data_dir))


def dim_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_contract(silver_frame(spark, data_dir))


def dim_services(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_services(silver_frame(spark, data_dir))


def dim_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_payment(silver_frame(spark, data_dir))


def dim_contract_combos(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_contract_combos(silver_frame(spark, data_dir))


def dim_services_combos(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_services_combos(silver_frame(spark, data_dir))


def fact_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.fact_projection(silver_frame(spark, data_dir))


# Every key-grain dimension built from a silver frame holds, as keys, exactly
# the values its column takes in that frame. Checked against dimensions of the
# same silver, a fact key therefore matches precisely when it is not null, and
# validation needs neither the dimensions nor a second evaluation of silver.
SELF_SOURCED = {name: None for name in star.FACT_KEYS}


def fact_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose four keys match the dimensions of the same silver."""
    silver = silver_frame(spark, data_dir)
    return star.fact_validated(star.fact_projection(silver), SELF_SOURCED)


def fk_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = silver_frame(spark, data_dir)
    return star.fk_reconciliation(star.fact_projection(silver), SELF_SOURCED)


def fact_with_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated fact rows widened with their dimension attributes.

    Silver and the two aggregated dimensions are written once, which spares a
    second cleaning and tells Spark how small the dimensions are: it then
    joins them without moving silver's rows.
    """
    work = new_work_dir(spark, "wide_fact")
    silver = spark.read.parquet(stage(silver_frame(spark, data_dir).drop(*LINEAGE_COLUMNS, "Churn"), f"{work}/silver"))
    contract = spark.read.parquet(stage(star.dim_contract(silver), f"{work}/contract"))
    services = spark.read.parquet(stage(star.dim_services(silver), f"{work}/services"))
    return star.widen_silver(silver, contract, services)


# ----------------------------------------------------------------- raw audits


def check_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_nulls(subscriber_rows(spark, data_dir))


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique_key(subscriber_rows(spark, data_dir))


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.distinct_count(subscriber_rows(spark, data_dir))


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.group_count(subscriber_rows(spark, data_dir), "Contract")


def audit_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_domain(subscriber_rows(spark, data_dir), "SeniorCitizen", (0, 1))


def audit_negative_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_negative_tenure(subscriber_rows(spark, data_dir))


def id_hygiene_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.id_hygiene_audit(subscriber_rows(spark, data_dir))


def total_charges_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.total_charges_parse_audit(subscriber_rows(spark, data_dir))


def category_domain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.category_domain_audit(subscriber_rows(spark, data_dir))


def bronze_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.bronze_hot_keys(subscriber_rows(spark, data_dir), 10)


def repeated_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_row_audit(subscriber_rows(spark, data_dir))


def cleaning_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.cleaning_reconciliation(subscriber_rows(spark, data_dir))


def quality_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate rules of the raw and silver layers; raises when any fails."""
    raw = subscriber_rows(spark, data_dir)
    report = quality.quality_gate_report(raw, silver_frame(spark, data_dir))
    rows = quality.enforce(report)
    return spark.createDataFrame(rows, report.schema)


# -------------------------------------------------------- history over time


def snapshot_churn_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly churn trend: one surviving row per subscriber and snapshot month."""
    cleaned = clean_rows(subscriber_rows(spark, data_dir)).withColumn("_month", month_start("snapshot_at"))
    monthly = latest_per(cleaned, ["customerID", "_month"]).drop("_month")
    return analytics.snapshot_churn_trend(monthly)


def _with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with the source system of their file (null when unlisted)."""
    files = landing_files(spark, data_dir).select("file_id", "source_system")
    return subscriber_rows(spark, data_dir).join(files, "file_id", "left")


def subscribers_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _with_source(spark, data_dir)
    return rows.groupBy("source_system", month_start("snapshot_at").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("file_id").alias("files"),
        F.count_distinct(trim_spaces("customerID")).alias("subscribers"),
    )


def approx_distinct_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct trimmed ids per source and month (1% rsd)."""
    rows = _with_source(spark, data_dir)
    return rows.groupBy("source_system", month_start("snapshot_at").alias("month")).agg(
        F.approx_count_distinct(trim_spaces("customerID"), 0.01).alias("approx_subscribers")
    )


def approx_hot_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_hot_ids(subscriber_rows(spark, data_dir), 0.01)


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per subscriber and snapshot."""
    return history.per_snapshot(subscriber_rows(spark, data_dir))


def subscriber_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of every subscriber's plan with validity periods."""
    return history.plan_versions(_snapshots(spark, data_dir))


def churn_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn features of every subscriber at every snapshot, from what was known by then."""
    return history.churn_features(_snapshots(spark, data_dir))


def churn_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.survival_curve(silver_frame(spark, data_dir))


def contract_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between contract types from one snapshot to the next."""
    return history.contract_moves(_snapshots(spark, data_dir))


def silver_state_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current subscribers by days between their snapshot and the newest snapshot."""
    return analytics.state_age(silver_frame(spark, data_dir))


def churn_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn for every combination of four attributes, with small groups hidden."""
    attributes = ["Contract", "InternetService", "PaymentMethod", "IsSenior"]
    return disclosure.hide_small(disclosure.churn_cells(silver_frame(spark, data_dir), attributes), attributes)


def dependency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which silver columns determine others, and whether the pairs that gold's dimensions assume hold."""
    columns = [c for c in SUBSCRIBER_COLUMNS if c not in ("customerID", "MonthlyCharges", "TotalCharges", "Churn")]
    columns += ["Churn", "file_id", "snapshot_at", "IsSenior"]
    assumed = [("Contract", "PaperlessBilling"), *[("InternetService", c) for c in ADDON_COLUMNS]]
    return dependencies(staged(silver_frame(spark, data_dir).select(*columns), "silver"), columns, assumed)


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """How monthly revenue moved from each month to the next."""
    cleaned = clean_rows(subscriber_rows(spark, data_dir)).where("snapshot_at IS NOT NULL")
    monthly = latest_per(cleaned.withColumn("month", month_start("snapshot_at")), ["customerID", "month"])
    return revenue.bridge(staged(monthly.select("customerID", "month", "MonthlyCharges", "Churn"), "monthly"))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers and revenue expected over the next twelve months per contract."""
    silver = staged(silver_frame(spark, data_dir).select("Contract", "tenure", "MonthlyCharges", "Churn"), "silver")
    return revenue.forecast(silver, analytics.survival_curve(silver))
