"""One refresh from awaiting extract files to gold, and jobs over its catalog.

``refresh`` loads raw, cleans to silver and builds gold, gating every table
before it is replaced and stopping at the first failed gate; what was
published by earlier stages stays. Running it again on the same warehouse,
also after a stop, loads no file twice and yields the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.operators.quality import GateFailed
from churnlake.plans import bronze, gold, silver
from churnlake.plans.publish import qualified, register, stage
from churnlake.session import new_work_dir
from churnlake.sources.tables import extract_lines, landing_files, subscriber_rows, table_path

REPORT_SCHEMA = "stage string, table_name string, rows bigint, passed boolean"
LISTING_SCHEMA = "database string, table_name string, position int, column_name string, data_type string"

# Published tables of a refresh, in run order.
LAYER_TABLES = [
    ("bronze", bronze.RAW_TABLE),
    ("silver", silver.SILVER_TABLE),
    *[("gold", t) for t in ["dim_customer", "dim_contract", "dim_services", "dim_payment", gold.FACT_TABLE]],
]


def refresh(spark: SparkSession, data_dir: str, warehouse: str, policy: str = "fail") -> list[tuple]:
    """Run raw, silver and gold in order; return (stage, table, rows, passed) rows."""
    report: list[tuple] = []
    raw_name = f"{bronze.BRONZE_DB}.{bronze.RAW_TABLE}"
    try:
        bronze.ingest_extracts(
            spark, warehouse, extract_lines(spark, data_dir), landing_files(spark, data_dir),
            subscriber_rows(spark, data_dir),
        )
    except GateFailed as failure:
        rows = failure.report[0][2] if failure.report else 0
        report.append(("raw", raw_name, int(rows), False))
        return report
    bronze.publish_raw(spark, warehouse, table_path(data_dir, "subscriber_rows"))
    raw_rows = spark.table(raw_name).count()
    report.append(("raw", raw_name, raw_rows, raw_rows > 0))
    if raw_rows == 0:
        return report

    try:
        result = silver.publish_silver(spark, spark.table(raw_name), warehouse)
    except GateFailed as failure:
        report.append(("silver", f"{silver.SILVER_DB}.{silver.SILVER_TABLE}", int(failure.report[0][2]), False))
        return report
    report.append(("silver", f"{silver.SILVER_DB}.{silver.SILVER_TABLE}", result.rows_after, True))

    gates = gold.build_and_publish_gold(
        spark, spark.table(f"{silver.SILVER_DB}.{silver.SILVER_TABLE}"), warehouse, policy
    )
    per_table: dict[str, gold.Gate] = {}
    for g in gates:
        per_table[g.table_name] = g
    for name, g in per_table.items():
        report.append(("gold", f"{gold.GOLD_DB}.{name}", g.rows, g.passed))
    return report


def medallion_refresh(spark: SparkSession, data_dir: str, policy: str = "fail") -> DataFrame:
    """A full refresh into a new warehouse; returns the row-count report."""
    warehouse = new_work_dir(spark, "medallion")
    return spark.createDataFrame(refresh(spark, data_dir, warehouse, policy), REPORT_SCHEMA)


def catalog_listing(spark: SparkSession, tables: list[tuple[str, str]] = LAYER_TABLES) -> DataFrame:
    """Columns and types of published tables, in table order."""
    rows = []
    for db, table in tables:
        if not spark.catalog.tableExists(f"{db}.{table}"):
            continue
        for pos, c in enumerate(spark.catalog.listColumns(f"{db}.{table}"), start=1):
            rows.append((db, table, pos, c.name, c.dataType))
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def published_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog of the layer tables after a refresh with the drop policy."""
    warehouse = new_work_dir(spark, "listing")
    refresh(spark, data_dir, warehouse, "drop")
    return catalog_listing(spark)


def sql_over_layers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """SELECT * FROM silver.subscribers LIMIT n over a freshly published silver."""
    warehouse = new_work_dir(spark, "sql_preview")
    silver.publish_silver(spark, subscriber_rows(spark, data_dir), warehouse)
    return spark.sql(f"SELECT * FROM silver.subscribers LIMIT {int(n)}")


def republish_schema_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver, republish it with a new last column, and read it back by name.

    Raises when the catalog's column list differs from the republished frame.
    """
    warehouse = new_work_dir(spark, "republish")
    silver.publish_silver(spark, subscriber_rows(spark, data_dir), warehouse)
    name = f"{silver.SILVER_DB}.{silver.SILVER_TABLE}"
    current = spark.table(name)
    widened = current.withColumn("review_note", F.lit(None).cast("string"))
    root = f"{warehouse}/{silver.SILVER_DB}/{silver.SILVER_TABLE}"
    path = stage(widened, root)
    register(spark, silver.SILVER_DB, silver.SILVER_TABLE, path, widened.schema)
    table = spark.table(name)
    listed = [(c.name, c.dataType) for c in spark.catalog.listColumns(f"{silver.SILVER_DB}.{silver.SILVER_TABLE}")]
    expected = [(f.name, f.dataType.simpleString()) for f in widened.schema.fields]
    if listed != expected:
        raise RuntimeError(f"catalog shows {listed}, expected {expected} for {qualified('silver', 'subscribers')}")
    return table


def republish_format_change(spark: SparkSession, data_dir: str, fmt: str = "orc") -> DataFrame:
    """Silver published as Parquet, then again under its name in another file format."""
    warehouse = new_work_dir(spark, "silver_format")
    silver.publish_silver(spark, subscriber_rows(spark, data_dir), warehouse)
    name = f"{silver.SILVER_DB}.{silver.SILVER_TABLE}"
    current = spark.table(name)
    path = stage(current, f"{warehouse}/{silver.SILVER_DB}/{silver.SILVER_TABLE}", current.schema, fmt)
    register(spark, silver.SILVER_DB, silver.SILVER_TABLE, path, current.schema, fmt=fmt)
    return spark.table(name)


def silver_carry_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver over earlier and newly loaded raw rows that keeps each surviving row's region_code."""
    warehouse = new_work_dir(spark, "silver_carry")
    bronze.load_raw(spark, data_dir, warehouse)
    silver.publish_silver(spark, spark.table(f"{bronze.BRONZE_DB}.{bronze.RAW_TABLE}"), warehouse, carried=["region_code"])
    return spark.table(f"{silver.SILVER_DB}.{silver.SILVER_TABLE}")
