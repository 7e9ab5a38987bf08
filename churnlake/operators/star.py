"""Star-schema builders: dimensions, the churn fact and foreign-key checks.

Dimensions come at two grains. Key grain keeps one row per natural key and
picks the dependent values by a fixed rule; tuple grain keeps every observed
combination. Foreign-key validation is a left semi-join, which can only
remove fact rows, never multiply them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.schema import ADDON_COLUMNS, DIM_CUSTOMER_COLUMNS, FACT_COLUMNS

# Fact column -> (dimension name, key column).
FACT_KEYS = {
    "customer": "customerID",
    "contract": "Contract",
    "services": "InternetService",
    "payment": "PaymentMethod",
}


def dim_customer(silver: DataFrame) -> DataFrame:
    """One row per subscriber; silver is already unique on customerID."""
    return silver.select(*DIM_CUSTOMER_COLUMNS)


def dim_contract(silver: DataFrame) -> DataFrame:
    """One row per Contract with its least non-null PaperlessBilling value."""
    return silver.groupBy("Contract").agg(F.min("PaperlessBilling").alias("PaperlessBilling"))


def first_tuple_per_key(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Per key, the tuple of ``columns`` from the row that sorts first.

    Rows are compared column by column, ascending, nulls last. Computed as
    one aggregate (``min`` over a struct of null flags and values), which is
    combined map-side before the shuffle.
    """
    ordered = F.struct(*[F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")).alias(c) for c in columns])
    best = df.groupBy(key).agg(F.min(ordered).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}.v").alias(c) for c in columns])


def dim_services(silver: DataFrame) -> DataFrame:
    """One row per InternetService with the add-on tuple that sorts first."""
    return first_tuple_per_key(silver, "InternetService", ADDON_COLUMNS)


def dim_payment(silver: DataFrame) -> DataFrame:
    return silver.select("PaymentMethod").distinct()


def dim_contract_combos(silver: DataFrame) -> DataFrame:
    return silver.select("Contract", "PaperlessBilling").distinct()


def dim_services_combos(silver: DataFrame) -> DataFrame:
    return silver.select("InternetService", *ADDON_COLUMNS).distinct()


def fact_projection(silver: DataFrame) -> DataFrame:
    """Four dimension keys and three measures per silver row."""
    return silver.select(*FACT_COLUMNS)


def fk_semi_join(fact: DataFrame, dim: DataFrame | None, key: str) -> DataFrame:
    """Fact rows whose key equals some key of the dimension; null never matches.

    ``dim`` None means the dimension is a projection of the fact's own source
    rows, so its keys are exactly the fact's non-null keys and the check is a
    null test that needs no join.
    """
    if dim is None:
        return fact.where(F.col(key).isNotNull())
    return fact.join(dim.select(key), on=key, how="left_semi")


def fact_validated(fact: DataFrame, dims: dict[str, DataFrame | None]) -> DataFrame:
    """The fact limited to rows whose four keys all match their dimensions."""
    out = fact
    for name, key in FACT_KEYS.items():
        out = fk_semi_join(out, dims[name], key)
    return out.select(*FACT_COLUMNS)


def fk_reconciliation(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows before and after validation, and the orphans of each key.

    Each dimension's distinct keys are left-joined with a match flag; keys are
    unique on the dimension side, so the join keeps the fact's row count, and
    one aggregate then counts every measure.
    """
    flagged = fact
    for name, key in FACT_KEYS.items():
        if dims[name] is None:
            flagged = flagged.withColumn(f"_m_{name}", F.when(F.col(key).isNotNull(), F.lit(True)))
            continue
        keys = dims[name].select(key).where(F.col(key).isNotNull()).distinct().withColumn(f"_m_{name}", F.lit(True))
        flagged = flagged.join(keys, on=key, how="left")
    orphan = {name: F.col(f"_m_{name}").isNull() for name in FACT_KEYS}
    valid = ~(orphan["customer"] | orphan["contract"] | orphan["services"] | orphan["payment"])
    return flagged.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(valid).alias("valid_rows"),
        *[F.count_if(orphan[name]).alias(f"orphan_{name}") for name in FACT_KEYS],
    )


def fact_with_dimensions(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Each validated fact row widened with the attributes of its dimensions.

    Dimension keys are unique, so inner joins on exact key equality neither
    add nor lose validated rows.
    """
    out = (
        fact.join(dims["customer"], "customerID")
        .join(dims["contract"], "Contract")
        .join(dims["services"], "InternetService")
        .join(dims["payment"], "PaymentMethod")
    )
    return out.select(
        *DIM_CUSTOMER_COLUMNS,
        "Contract", "PaperlessBilling", "InternetService", *ADDON_COLUMNS,
        "PaymentMethod", "tenure", "MonthlyCharges", "TotalCharges",
    )


def widen_silver(silver: DataFrame, contract_dim: DataFrame, services_dim: DataFrame) -> DataFrame:
    """Validated silver rows with the contract and services dimension values.

    For dimensions built from the same silver: customer attributes are the
    row's own (the customer dimension is a projection of silver), payment
    has no attributes, and only the two small aggregated dimensions are
    joined, on exact key equality.
    """
    valid = silver.where(
        F.col("customerID").isNotNull() & F.col("Contract").isNotNull()
        & F.col("InternetService").isNotNull() & F.col("PaymentMethod").isNotNull()
    )
    own = valid.select(*DIM_CUSTOMER_COLUMNS, "Contract", "InternetService", "PaymentMethod", "tenure", "MonthlyCharges", "TotalCharges")
    out = own.join(contract_dim, "Contract").join(services_dim, "InternetService")
    return out.select(
        *DIM_CUSTOMER_COLUMNS,
        "Contract", "PaperlessBilling", "InternetService", *ADDON_COLUMNS,
        "PaymentMethod", "tenure", "MonthlyCharges", "TotalCharges",
    )


def without_null_key(dim: DataFrame, key: str) -> DataFrame:
    return dim.where(F.col(key).isNotNull())
