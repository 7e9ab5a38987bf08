"""The subscriber data model: column names, types and allowed category values.

Every operator takes column names as arguments; this module is the one place
that states which columns a subscriber extract carries and how each layer
types them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 subscriber attributes, in the order of the raw table.
SUBSCRIBER_COLUMNS = [
    "customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure",
    "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity",
    "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
    "MonthlyCharges", "TotalCharges", "Churn",
]

# Lineage added by loading: source file, its snapshot time, and load time.
LINEAGE_COLUMNS = ["file_id", "snapshot_at", "loaded_at"]

RAW_COLUMNS = SUBSCRIBER_COLUMNS + LINEAGE_COLUMNS

# The 15 category columns from gender to PaymentMethod (all strings).
CATEGORY_COLUMNS = [
    "gender", "Partner", "Dependents", "PhoneService", "MultipleLines",
    "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection",
    "TechSupport", "StreamingTV", "StreamingMovies", "Contract",
    "PaperlessBilling", "PaymentMethod",
]

# Columns that silver trims of outer spaces: the id and the categories.
TRIMMED_COLUMNS = ["customerID"] + CATEGORY_COLUMNS

# Silver requires these to be present (not null, not NaN).
REQUIRED_COLUMNS = ["customerID", "tenure", "MonthlyCharges", "TotalCharges"]

ADDON_COLUMNS = [
    "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport",
    "StreamingTV", "StreamingMovies",
]

# Plan attributes whose changes start a new version of a subscriber's history.
PLAN_COLUMNS = ["Contract", "PaperlessBilling", "PaymentMethod", "InternetService"] + ADDON_COLUMNS

# Columns of the customer dimension and the churn fact.
DIM_CUSTOMER_COLUMNS = [
    "customerID", "gender", "SeniorCitizen", "IsSenior", "Partner", "Dependents",
    "PhoneService", "MultipleLines",
]
FACT_COLUMNS = [
    "customerID", "Contract", "InternetService", "PaymentMethod", "tenure",
    "MonthlyCharges", "TotalCharges",
]

_INT_COLUMNS = {"SeniorCitizen", "tenure"}
_DOUBLE_COLUMNS = {"MonthlyCharges"}


def subscriber_type(name: str) -> T.DataType:
    """Raw type of one subscriber attribute (TotalCharges stays text)."""
    if name in _INT_COLUMNS:
        return T.IntegerType()
    if name in _DOUBLE_COLUMNS:
        return T.DoubleType()
    return T.StringType()


RAW_SCHEMA = T.StructType(
    [T.StructField(c, subscriber_type(c)) for c in SUBSCRIBER_COLUMNS]
    + [
        T.StructField("file_id", T.LongType()),
        T.StructField("snapshot_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# The raw table after extract loading gains the trailing column of crm_c.
BRONZE_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField("region_code", T.StringType())])

# Allowed category values after trimming, exact and case-sensitive.
YES_NO = ["Yes", "No"]
INTERNET_ADDON = ["Yes", "No", "No internet service"]
ALLOWED_VALUES = {
    "gender": ["Female", "Male"],
    "Partner": YES_NO,
    "Dependents": YES_NO,
    "PhoneService": YES_NO,
    "MultipleLines": ["Yes", "No", "No phone service"],
    "InternetService": ["DSL", "Fiber optic", "No"],
    "OnlineSecurity": INTERNET_ADDON,
    "OnlineBackup": INTERNET_ADDON,
    "DeviceProtection": INTERNET_ADDON,
    "TechSupport": INTERNET_ADDON,
    "StreamingTV": INTERNET_ADDON,
    "StreamingMovies": INTERNET_ADDON,
    "Contract": ["Month-to-month", "One year", "Two year"],
    "PaperlessBilling": YES_NO,
    "PaymentMethod": [
        "Electronic check", "Mailed check", "Bank transfer (automatic)",
        "Credit card (automatic)",
    ],
    "Churn": YES_NO,
}

# Tenure bands in months, as (label, lowest, highest); None means open-ended.
TENURE_BANDS = [("0-12", 0, 12), ("13-24", 13, 24), ("25-48", 25, 48), ("49-72", 49, 72), ("73+", 73, None)]
