"""Report jobs agree with independent DuckDB statements of their rules."""

import pytest

from churnlake.plans import expected_sql as X
from churnlake.plans import landing
from churnlake.plans import reports as R
from helpers import assert_same

CASES = [
    ("silver_frame", R.silver_frame, X.SILVER_CLEAN),
    ("churn_rate_by_contract", R.churn_rate_by_contract, X.CHURN_RATE_BY_CONTRACT),
    ("churn_by_internet_service", R.churn_by_internet_service, X.CHURN_BY_INTERNET_SERVICE),
    ("churn_rate_by_tenure_band", R.churn_rate_by_tenure_band, X.CHURN_RATE_BY_TENURE_BAND),
    ("service_bundle_churn", R.service_bundle_churn, X.SERVICE_BUNDLE_CHURN),
    ("revenue_by_payment_method", R.revenue_by_payment_method, X.REVENUE_BY_PAYMENT_METHOD),
    ("revenue_at_risk_by_contract", R.revenue_at_risk_by_contract, X.REVENUE_AT_RISK_BY_CONTRACT),
    ("tenure_charge_profile", R.tenure_charge_profile, X.TENURE_CHARGE_PROFILE),
    ("charge_consistency_audit", R.charge_consistency_audit, X.CHARGE_CONSISTENCY_AUDIT),
    ("audit_negative_charges", R.audit_negative_charges, X.AUDIT_NEGATIVE_CHARGES),
    ("dim_customer", R.dim_customer, X.DIM_CUSTOMER),
    ("dim_contract", R.dim_contract, X.DIM_CONTRACT),
    ("dim_services", R.dim_services, X.DIM_SERVICES),
    ("dim_payment", R.dim_payment, X.DIM_PAYMENT),
    ("dim_contract_combos", R.dim_contract_combos, X.DIM_CONTRACT_COMBOS),
    ("dim_services_combos", R.dim_services_combos, X.DIM_SERVICES_COMBOS),
    ("fact_projection", R.fact_projection, X.FACT_PROJECTION),
    ("fact_validated", R.fact_validated, X.FACT_VALIDATED),
    ("fk_reconciliation", R.fk_reconciliation, X.FK_RECONCILIATION),
    ("fact_with_dimensions", R.fact_with_dimensions, X.FACT_WITH_DIMENSIONS),
    ("check_nulls", R.check_nulls, X.CHECK_NULLS),
    ("check_unique_key", R.check_unique_key, X.CHECK_UNIQUE_KEY),
    ("distinct_count", R.distinct_count, X.DISTINCT_COUNT),
    ("group_count", R.group_count, X.GROUP_COUNT),
    ("audit_domain", R.audit_domain, X.AUDIT_DOMAIN),
    ("audit_negative_tenure", R.audit_negative_tenure, X.AUDIT_NEGATIVE_TENURE),
    ("id_hygiene_audit", R.id_hygiene_audit, X.ID_HYGIENE_AUDIT),
    ("total_charges_parse_audit", R.total_charges_parse_audit, X.TOTAL_CHARGES_PARSE_AUDIT),
    ("category_domain_audit", R.category_domain_audit, X.CATEGORY_DOMAIN_AUDIT),
    ("bronze_hot_keys", R.bronze_hot_keys, X.BRONZE_HOT_KEYS),
    ("repeated_row_audit", R.repeated_row_audit, X.REPEATED_ROW_AUDIT),
    ("cleaning_reconciliation", R.cleaning_reconciliation, X.CLEANING_RECONCILIATION),
    ("quality_gate_report", R.quality_gate_report, X.QUALITY_GATE_REPORT),
    ("snapshot_churn_trend", R.snapshot_churn_trend, X.SNAPSHOT_CHURN_TREND),
    ("subscribers_by_source", R.subscribers_by_source, X.SUBSCRIBERS_BY_SOURCE),
    ("silver_state_age", R.silver_state_age, X.SILVER_STATE_AGE),
    ("churn_feature_history", R.churn_feature_history, X.CHURN_FEATURE_HISTORY),
    ("churn_survival_curve", R.churn_survival_curve, X.CHURN_SURVIVAL_CURVE),
    ("extract_content_drift", landing.extract_content_drift, X.EXTRACT_CONTENT_DRIFT),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)
