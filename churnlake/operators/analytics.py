"""Churn and revenue reports over current subscribers (silver).

Every report is one grouped aggregate; Spark combines it map-side before the
shuffle, so a dominant group costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlake.functions.text import churn_label, month_start, tenure_band
from churnlake.schema import ADDON_COLUMNS


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def churn_rates(silver: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    """Subscribers, labelled, churned and churn rate per group."""
    label = churn_label("Churn")
    agg = silver.groupBy(*by).agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.count(label).alias("labelled"),
        F.count_if(label == 1).alias("churned"),
    )
    return agg.withColumn("churn_rate", _ratio(F.col("churned"), F.col("labelled")))


def churn_rate_by_contract(silver: DataFrame) -> DataFrame:
    return churn_rates(silver, ["Contract"])


def churn_by_internet_service(silver: DataFrame) -> DataFrame:
    return churn_rates(silver, ["InternetService"])


def churn_rate_by_tenure_band(silver: DataFrame) -> DataFrame:
    return churn_rates(silver, [tenure_band("tenure").alias("tenure_band")])


def addon_count(columns: Sequence[str] = ADDON_COLUMNS) -> Column:
    """Number of add-on columns whose value is exactly ``Yes``."""
    total = None
    for c in columns:
        one = F.when(F.col(c) == "Yes", F.lit(1)).otherwise(F.lit(0))
        total = one if total is None else total + one
    return total.cast("int")


def service_bundle_churn(silver: DataFrame) -> DataFrame:
    return churn_rates(silver, [addon_count().alias("addons")])


def revenue_by_payment_method(silver: DataFrame) -> DataFrame:
    return silver.groupBy("PaymentMethod").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.sum("MonthlyCharges").alias("monthly_revenue"),
        F.avg("MonthlyCharges").alias("avg_monthly"),
        F.sum("TotalCharges").alias("total_billed"),
    )


def revenue_at_risk_by_contract(silver: DataFrame) -> DataFrame:
    churned = churn_label("Churn") == 1
    agg = silver.groupBy("Contract").agg(
        F.count_if(churned).alias("churned"),
        F.coalesce(F.sum(F.when(churned, F.col("MonthlyCharges"))), F.lit(0.0)).alias("revenue_at_risk"),
        F.sum("MonthlyCharges").alias("_all_monthly"),
    )
    return agg.select(
        "Contract", "churned", "revenue_at_risk",
        _ratio(F.col("revenue_at_risk"), F.col("_all_monthly")).alias("share"),
    )


def tenure_charge_profile(silver: DataFrame) -> DataFrame:
    return silver.groupBy("InternetService", tenure_band("tenure").alias("tenure_band")).agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.avg("MonthlyCharges").alias("avg_monthly"),
        F.avg("TotalCharges").alias("avg_total"),
        F.max("TotalCharges").alias("max_total"),
    )


def snapshot_churn_trend(monthly: DataFrame) -> DataFrame:
    """Trend per snapshot month over rows already reduced to one per subscriber and month.

    With one row per subscriber and month, the distinct subscribers of a
    month are its row count, so no distinct aggregate is needed.
    """
    label = churn_label("Churn")
    agg = monthly.groupBy(month_start("snapshot_at").alias("month")).agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.count(label).alias("labelled"),
        F.count_if(label == 1).alias("churned"),
        F.avg("MonthlyCharges").alias("avg_monthly"),
    )
    return agg.select(
        "month", "subscribers", "labelled", "churned",
        _ratio(F.col("churned"), F.col("labelled")).alias("churn_rate"), "avg_monthly",
    )


def charge_consistency_audit(silver: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Subscribers whose total charges stray from tenure x monthly charge."""
    expected = F.col("tenure") * F.col("MonthlyCharges")
    flagged = silver.withColumn("expected", expected).where(
        (F.col("tenure") > 0)
        & (F.col("expected") != 0)
        & (F.abs(F.col("TotalCharges") - F.col("expected")) > F.lit(tolerance) * F.abs(F.col("expected")))
    )
    return flagged.select(
        "customerID", "tenure", "MonthlyCharges", "TotalCharges", "expected",
        (F.col("TotalCharges") / F.col("expected")).alias("ratio"),
    )


# Bands of days between a subscriber's latest snapshot and the newest snapshot in silver.
STATE_AGE_BANDS = [("0-30", 0, 30), ("31-90", 31, 90), ("91-180", 91, 180), ("181-365", 181, 365), ("366+", 366, None)]


def state_age(silver: DataFrame) -> DataFrame:
    """Current subscribers by how stale their state is, with churn per band.

    The age is the number of days from the subscriber's surviving snapshot
    to the newest snapshot in silver (a scalar subquery), so a subscriber
    missing from recent extracts shows up in an old band.
    """
    newest = silver.select(F.max("snapshot_at")).scalar()
    days = F.datediff(F.to_date(newest), F.to_date("snapshot_at"))
    band = None
    for label, lo, hi in STATE_AGE_BANDS:
        cond = days >= lo if hi is None else days.between(lo, hi)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    return churn_rates(silver, [band.alias("age_band")])


def survival_curve(silver: DataFrame) -> DataFrame:
    """Share of subscribers expected to stay beyond each month of tenure, per contract.

    The product-limit estimate: a subscriber who has not left counts as at
    risk up to their present tenure. The windows run over one row per
    contract and tenure, not over subscribers.
    """
    label = churn_label("Churn")
    months = silver.where(label.isNotNull()).groupBy("Contract", "tenure").agg(
        F.count(F.lit(1)).alias("subscribers"), F.count_if(label == 1).alias("churned")
    )
    ascending = Window.partitionBy("Contract").orderBy("tenure").rowsBetween(Window.unboundedPreceding, 0)
    descending = Window.partitionBy("Contract").orderBy(F.desc("tenure")).rowsBetween(Window.unboundedPreceding, 0)
    months = months.withColumn("at_risk", F.sum("subscribers").over(descending))
    staying = F.product(1 - F.col("churned") / F.col("at_risk")).over(ascending)
    return months.select("Contract", "tenure", "at_risk", "churned", staying.alias("survival"))
