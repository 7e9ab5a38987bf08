"""Publishing layer tables: write, audit, then publish.

A table is published in three steps. Its rows are written to a new version
folder under the table's root; the caller gates that staged copy; only then
is the catalog entry pointed at the new folder, with the table's declared
column types, comments and key properties. Readers never see a table that
failed its gate, and the table being replaced can itself be an input of the
new version (an upsert reads the old silver while writing the new one).
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnlake.sources.files import note_own


#: Properties of a published table that say how and where its rows are stored.
FORMAT, LOCATION = "data.format", "data.location"


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def qualified(db: str, table: str) -> str:
    return f"{quote_ident(db)}.{quote_ident(table)}"


def ensure_database(spark: SparkSession, db: str, location: str) -> None:
    """Create a layer's database at a location unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(db)} LOCATION {quote_literal(location)}")


def stage(df: DataFrame, table_root: str, declared: T.StructType | None = None, fmt: str = "parquet") -> str:
    """Write rows to a fresh version folder of a table and return its path."""
    path = f"{table_root.rstrip('/')}/v{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    out = df.to(declared) if declared is not None else df
    out.write.mode("errorifexists").format(fmt).save(note_own(path))
    return path


def register(
    spark: SparkSession,
    db: str,
    table: str,
    path: str,
    schema: T.StructType | None = None,
    properties: Mapping[str, str] | None = None,
    fmt: str = "parquet",
) -> None:
    """Point the catalog entry ``db.table`` at a staged folder.

    The entry is a view over the folder, and the catalog replaces a view in a
    single operation, whatever changes: place, columns, format or properties.
    So readers by name find the old version or the new one, never neither, and
    a replacement that fails leaves the old one.
    """
    name = qualified(db, table)
    if schema is None:
        schema = spark.read.format(fmt).load(path).schema
    columns = [quote_ident(f.name) for f in schema.fields]
    comments = [f.metadata.get("comment") for f in schema.fields]
    listed = ", ".join(f"{c} COMMENT {quote_literal(text)}" if text else c for c, text in zip(columns, comments))
    kept = {**(properties or {}), FORMAT: fmt.lower(), LOCATION: path}
    props = ", ".join(f"{quote_literal(k)}={quote_literal(v)}" for k, v in kept.items())
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} ({listed}) TBLPROPERTIES ({props}) AS "
        f"SELECT {', '.join(columns)} FROM {quote_ident(fmt)}.{quote_ident(path)}"
    )
    spark.catalog.refreshTable(f"{db}.{table}")


def publish(
    spark: SparkSession,
    df: DataFrame,
    db: str,
    table: str,
    table_root: str,
    declared: T.StructType | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stage and register in one step, for tables without a gate."""
    path = stage(df, table_root, declared)
    register(spark, db, table, path, declared, properties)
    return spark.table(f"{db}.{table}")


def with_comments(schema: T.StructType, comments: Mapping[str, str]) -> T.StructType:
    """The schema with a catalog comment on the named columns."""
    return T.StructType(
        [
            T.StructField(f.name, f.dataType, f.nullable, {**f.metadata, "comment": comments[f.name]})
            if f.name in comments
            else f
            for f in schema.fields
        ]
    )


def table_properties(spark: SparkSession, db: str, table: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {qualified(db, table)}").collect()
    return {r["key"]: r["value"] for r in rows}


def table_format(spark: SparkSession, db: str, table: str) -> str:
    """The file format of a published table, in lower case."""
    return table_properties(spark, db, table)[FORMAT]


def table_location(spark: SparkSession, db: str, table: str) -> str:
    """The version folder a published table shows."""
    return table_properties(spark, db, table)[LOCATION]


def table_exists(spark: SparkSession, db: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{db}.{table}")


def overwrite(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the folder at ``path`` with the frame's rows, in any file format Spark writes."""
    df.write.mode("overwrite").format(fmt).save(path)
