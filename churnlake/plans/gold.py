"""The gold layer: four dimensions and the churn fact, gated and published.

Three ways of building gold are supported, chosen by a bad-key policy:

``fail``  key-grain dimensions; any null dimension key or fact foreign key
          fails the run (the default).
``drop``  key-grain dimensions without null keys; fact rows whose keys miss a
          dimension are dropped.
``keep``  tuple-grain dimensions; every fact row is kept whatever its keys.

Each table is staged, gated on the staged copy, and only when every gate
has passed are the five catalog entries pointed at the new versions, with
declared types, column comments and key properties. The fact is validated
against the staged dimensions, which the planner sees as small files and
broadcasts when under its size threshold.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlake.operators import star
from churnlake.operators.quality import null_key_count
from churnlake.plans.publish import ensure_database, register, stage, table_properties, with_comments
from churnlake.plans.silver import SILVER_SCHEMA, publish_silver
from churnlake.schema import ADDON_COLUMNS, DIM_CUSTOMER_COLUMNS, FACT_COLUMNS
from churnlake.session import new_work_dir
from churnlake.sources.files import remove_own
from churnlake.sources.jdbc import export_tables
from churnlake.sources.tables import subscriber_rows

GOLD_DB = "gold"
FACT_TABLE = "fact_churn"
DIM_KEYS = {
    "dim_customer": "customerID",
    "dim_contract": "Contract",
    "dim_services": "InternetService",
    "dim_payment": "PaymentMethod",
}
FACT_REFERENCES = {
    "fk_customer": "dim_customer.customerID",
    "fk_contract": "dim_contract.Contract",
    "fk_services": "dim_services.InternetService",
    "fk_payment": "dim_payment.PaymentMethod",
}
_DIM_COLUMNS = {
    "dim_customer": DIM_CUSTOMER_COLUMNS,
    "dim_contract": ["Contract", "PaperlessBilling"],
    "dim_services": ["InternetService", *ADDON_COLUMNS],
    "dim_payment": ["PaymentMethod"],
}
POLICIES = ("fail", "drop", "keep")


def _declared(columns: list[str], comments: dict[str, str]) -> T.StructType:
    types = {f.name: f.dataType for f in SILVER_SCHEMA.fields}
    return with_comments(T.StructType([T.StructField(c, types[c]) for c in columns]), comments)


GOLD_SCHEMAS = {
    "dim_customer": _declared(_DIM_COLUMNS["dim_customer"], {"customerID": "Primary key"}),
    "dim_contract": _declared(_DIM_COLUMNS["dim_contract"], {"Contract": "Primary key"}),
    "dim_services": _declared(_DIM_COLUMNS["dim_services"], {"InternetService": "Primary key"}),
    "dim_payment": _declared(_DIM_COLUMNS["dim_payment"], {"PaymentMethod": "Primary key"}),
    FACT_TABLE: _declared(
        FACT_COLUMNS,
        {
            "customerID": "References dim_customer.customerID",
            "Contract": "References dim_contract.Contract",
            "InternetService": "References dim_services.InternetService",
            "PaymentMethod": "References dim_payment.PaymentMethod",
        },
    ),
}


@dataclass
class Gate:
    gate: str
    table_name: str
    rows: int
    null_keys: int
    passed: bool


GATE_SCHEMA = "gate string, table_name string, rows bigint, null_keys bigint, passed boolean"


def dimensions(silver: DataFrame, policy: str) -> dict[str, DataFrame]:
    """The four dimension frames for a policy, by table name."""
    if policy == "keep":
        return {
            "dim_customer": star.dim_customer(silver),
            "dim_contract": star.dim_contract_combos(silver),
            "dim_services": star.dim_services_combos(silver),
            "dim_payment": star.dim_payment(silver),
        }
    dims = {
        "dim_customer": star.dim_customer(silver),
        "dim_contract": star.dim_contract(silver),
        "dim_services": star.dim_services(silver),
        "dim_payment": star.dim_payment(silver),
    }
    if policy == "drop":
        dims = {name: star.without_null_key(df, DIM_KEYS[name]) for name, df in dims.items()}
    return dims


def _gate(name: str, table: str, df: DataFrame, tested: list[str], only_empty: bool) -> Gate:
    row = df.agg(F.count(F.lit(1)).alias("rows"), null_key_count(tested).alias("nk")).first()
    rows, nk = int(row["rows"]), int(row["nk"])
    passed = rows > 0 and (only_empty or nk == 0)
    return Gate(name, table, rows, nk, passed)


def build_and_publish_gold(spark: SparkSession, silver: DataFrame, warehouse: str, policy: str = "fail") -> list[Gate]:
    """Stage, gate and publish the five gold tables from silver rows; see ``publish_star``."""
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}")
    return publish_star(spark, dimensions(silver, policy), star.fact_projection(silver), warehouse, policy)


def publish_star(
    spark: SparkSession, dims: dict[str, DataFrame], fact: DataFrame, warehouse: str, policy: str, kept: DataFrame | None = None
) -> list[Gate]:
    """Stage, gate and publish four dimensions and the fact.

    ``kept`` holds fact rows that are known to be valid and only pass through.
    Gates run in order (the dimensions, then the fact before and after key
    validation under ``fail``) and stop at the first failure, in which case
    no gold table is replaced and the versions staged by this call are
    removed. Returns the gates evaluated.
    """
    ensure_database(spark, GOLD_DB, f"{warehouse}/{GOLD_DB}")
    root = f"{warehouse}/{GOLD_DB}"
    strict = policy == "fail"
    gates: list[Gate] = []
    staged: dict[str, str] = {}
    def abandon() -> list[Gate]:
        for path in staged.values():
            remove_own(spark, path)
        return gates

    for name, df in dims.items():
        path = stage(df, f"{root}/{name}", GOLD_SCHEMAS[name])
        staged[name] = path
        tested = ["customerID"] if (strict and name == "dim_customer") else []
        gates.append(_gate(name, name, spark.read.parquet(path), tested, not strict))
        if not gates[-1].passed:
            return abandon()

    with_kept = lambda rows: rows if kept is None else rows.unionByName(kept)
    if strict:
        gates.append(_gate("fact_prejoin", FACT_TABLE, with_kept(fact), list(star.FACT_KEYS.values()), False))
        if not gates[-1].passed:
            return abandon()
    if policy != "keep":
        references = {
            "customer": None,
            "contract": spark.read.parquet(staged["dim_contract"]),
            "services": spark.read.parquet(staged["dim_services"]),
            "payment": spark.read.parquet(staged["dim_payment"]),
        }
        fact = star.fact_validated(fact, references)
    fact_path = stage(with_kept(fact), f"{root}/{FACT_TABLE}", GOLD_SCHEMAS[FACT_TABLE])
    staged[FACT_TABLE] = fact_path
    tested = list(star.FACT_KEYS.values()) if strict else []
    gates.append(_gate("fact", FACT_TABLE, spark.read.parquet(fact_path), tested, not strict))
    if not gates[-1].passed:
        return abandon()

    # Dimensions at tuple grain repeat their key, so they have no primary key to refer to.
    unique = set(DIM_KEYS) - ({"dim_contract", "dim_services"} if policy == "keep" else set())
    for name, path in staged.items():
        if name in DIM_KEYS:
            props = {"primary_key": DIM_KEYS[name]} if name in unique else {}
        else:
            props = {k: v for k, v in FACT_REFERENCES.items() if v.split(".")[0] in unique}
        register(spark, GOLD_DB, name, path, GOLD_SCHEMAS[name], props)
    return gates


def gates_frame(spark: SparkSession, gates: list[Gate]) -> DataFrame:
    return spark.createDataFrame([(g.gate, g.table_name, g.rows, g.null_keys, g.passed) for g in gates], GATE_SCHEMA)


def _silver_table(spark: SparkSession, data_dir: str, warehouse: str) -> DataFrame:
    publish_silver(spark, subscriber_rows(spark, data_dir), warehouse)
    return spark.table("silver.subscribers")


def gold_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold under the fail policy; returns the gates evaluated."""
    warehouse = new_work_dir(spark, "gold_star")
    gates = build_and_publish_gold(spark, _silver_table(spark, data_dir, warehouse), warehouse, "fail")
    return gates_frame(spark, gates)


def gold_star_drop_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold under the drop policy; returns the published fact."""
    warehouse = new_work_dir(spark, "gold_drop")
    build_and_publish_gold(spark, _silver_table(spark, data_dir, warehouse), warehouse, "drop")
    return spark.table(f"{GOLD_DB}.{FACT_TABLE}")


def gold_key_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key properties recorded on the published gold tables (drop policy)."""
    gold_star_drop_policy(spark, data_dir)
    return key_metadata(spark)


def key_metadata(spark: SparkSession) -> DataFrame:
    """primary_key and fk_* properties of the five gold tables."""
    rows = []
    for name in list(DIM_KEYS) + [FACT_TABLE]:
        for k, v in table_properties(spark, GOLD_DB, name).items():
            if k == "primary_key" or k.startswith("fk_"):
                rows.append((name, k, v))
    return spark.createDataFrame(rows, "table_name string, property string, value string")


# ------------------------------------------------------------ export by path


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Every column name lower-cased; names that would collide are rejected."""
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"column names collide once lower-cased: {df.columns}")
    return df.toDF(*lowered)


def export_tuple_gold(spark: SparkSession, silver: DataFrame, root: str) -> DataFrame:
    """Write tuple-grain gold by path with lower-case names; report rows and columns."""
    tables = dimensions(silver, "keep")
    tables[FACT_TABLE] = star.fact_projection(silver)
    report = []
    for name, df in tables.items():
        out = lower_case_columns(df)
        path = os.path.join(root, name) if "://" not in root else f"{root}/{name}"
        out.write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
        report.append((name, written.count(), ",".join(written.columns)))
    return spark.createDataFrame(report, "table_name string, rows bigint, columns string")


def gold_tuple_export(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = new_work_dir(spark, "gold_tuple_export")
    silver = _silver_table(spark, data_dir, warehouse)
    return export_tuple_gold(spark, silver, f"{warehouse}/serving")


SERVING_TABLES = list(DIM_KEYS) + [FACT_TABLE]
DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def gold_serving_export(spark: SparkSession, data_dir: str, url: str | None = None, properties: dict | None = None) -> DataFrame:
    """Export tuple-grain gold by path, then copy the five tables into a SQL database.

    Without a URL the target is an in-memory Derby database inside the
    Spark JVM, which no other process can see; pass a server's JDBC URL and
    driver properties to serve the tables.
    """
    warehouse = new_work_dir(spark, "serving")
    root = f"{warehouse}/serving"
    export_tuple_gold(spark, _silver_table(spark, data_dir, warehouse), root)
    if url is None:
        url = f"jdbc:derby:memory:churnlake_{uuid.uuid4().hex[:12]};create=true"
        properties = {"driver": DERBY_DRIVER}
    return export_tables(spark, root, SERVING_TABLES, url, properties or {})
