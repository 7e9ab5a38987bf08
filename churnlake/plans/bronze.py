"""The bronze layer: the raw subscriber table and the loading of extract files.

Loading is per file and exactly once:

* The files to load are those with lines that have no rows in the raw table
  and no entry in the load registry. A rerun, or a restart after a crash,
  recomputes this set from what is stored, so it never loads a file twice.
* Every line of those files is parsed once and the result staged; the
  counts, the quarantine and the rows all read the staged copy.
* Accepted rows are written, in parallel and in any layout, into a folder
  of their own, ``load_id=<id>``. Rejected lines go to a quarantine with
  their reason.
* The registry, written last, records every file of the load (including
  files whose lines were all rejected) and is the commit: the raw table
  reads only load folders whose load_id the registry holds. A job stopped
  before that point leaves an invisible folder, and the rerun loads those
  files again; the quarantine reader keeps each (file_id, line_no) once.

Rows loaded before the warehouse existed stay where they are: the published
raw table is a view over that folder and the warehouse's own loads, so no
run copies the existing raw history. Only ``rewrite_raw``, for jobs that must
change stored rows, replaces both by a folder of its own. Quarantine,
registry and the list of withdrawn files live in folders beginning with
``_`` inside the loads folder, which Spark's readers skip.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlake.operators.quality import GateFailed
from churnlake.plans.publish import ensure_database, qualified, quote_ident, quote_literal, stage
from churnlake.schema import BRONZE_SCHEMA, RAW_COLUMNS
from churnlake.session import new_work_dir
from churnlake.sources import extract
from churnlake.sources.files import filesystem, note_own, remove_own
from churnlake.sources.tables import extract_lines, landing_files, subscriber_rows, table_path

log = logging.getLogger(__name__)

BRONZE_DB = "bronze"
RAW_TABLE = "subscriber_rows"

REGISTRY_SCHEMA = "file_id bigint, load_id string, accepted bigint, rejected bigint, loaded_at timestamp_ntz"
# Load folders are named load_id=<id>, so reading the loads root yields that partition column.
LOADS_SCHEMA = T.StructType(BRONZE_SCHEMA.fields + [T.StructField("load_id", T.StringType())])
WITHDRAWN_SCHEMA = "file_id bigint, withdrawn_at timestamp_ntz"
REWRITES_SCHEMA = "path string, replaced array<string>, rewritten_at timestamp_ntz"
QUARANTINE_SCHEMA = "file_id bigint, line_no int, line string, reason string, load_id string, quarantined_at timestamp_ntz"


@dataclass
class LoadResult:
    load_id: str
    files: int
    accepted: int
    rejected: int


def raw_root(warehouse: str) -> str:
    return f"{warehouse}/{BRONZE_DB}/{RAW_TABLE}"


def now_ntz() -> F.Column:
    """The current UTC wall-clock time as a timestamp without time zone."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # the folder does not exist yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def as_bronze(rows: DataFrame) -> DataFrame:
    """Raw rows in the bronze layout (region_code null when the source had none)."""
    return rows.select(*RAW_COLUMNS).withColumn("region_code", F.lit(None).cast("string")).to(BRONZE_SCHEMA)


def raw_table(spark: SparkSession, warehouse: str, base: DataFrame | None = None) -> DataFrame:
    """The raw rows: those loaded earlier (``base``, read where they are stored) and the loads kept here.

    Rows loaded before this warehouse existed are never copied; new loads
    are appended to the warehouse's own folder, read by path so a fresh
    session sees them too. Rows of withdrawn files are left out.
    """
    committed = load_registry(spark, warehouse).select("load_id").distinct()
    loads = read_or_empty(spark, raw_root(warehouse), LOADS_SCHEMA)
    loads = loads.join(F.broadcast(committed), "load_id", "left_semi")
    if rewrite := last_rewrite(spark, warehouse):
        base = spark.read.schema(BRONZE_SCHEMA).parquet(rewrite["path"])
        loads = loads.join(_replaced_loads(spark, warehouse, rewrite["path"]), "load_id", "left_anti")
    loads = loads.select(*BRONZE_SCHEMA.fieldNames())
    rows = loads if base is None else (base if rewrite else as_bronze(base)).unionByName(loads)
    # A list of files is small, but while it is empty Spark doesn't know and would sort the raw rows to join them.
    return rows.join(F.broadcast(withdrawn_files(spark, warehouse)), "file_id", "left_anti").select(*BRONZE_SCHEMA.fieldNames())


def withdrawn_files(spark: SparkSession, warehouse: str) -> DataFrame:
    """file_ids whose rows no longer count and that must not be loaded again."""
    return read_or_empty(spark, f"{raw_root(warehouse)}/_withdrawn", WITHDRAWN_SCHEMA).select("file_id").distinct()


def withdraw(spark: SparkSession, warehouse: str, file_ids: DataFrame) -> None:
    """Take the rows of these files out of the raw table and bar the files from loading."""
    file_ids.select("file_id").withColumn("withdrawn_at", now_ntz()).write.mode("append").parquet(f"{raw_root(warehouse)}/_withdrawn")


def last_rewrite(spark: SparkSession, warehouse: str) -> Row | None:
    """The latest folder that replaces earlier rows and loads, or None."""
    rewrites = read_or_empty(spark, f"{raw_root(warehouse)}/_rewrites", REWRITES_SCHEMA)
    return rewrites.select("path", "rewritten_at").orderBy(F.desc("rewritten_at")).first()


def _replaced_loads(spark: SparkSession, warehouse: str, path: str) -> DataFrame:
    rewrites = read_or_empty(spark, f"{raw_root(warehouse)}/_rewrites", REWRITES_SCHEMA)
    return rewrites.where(F.col("path") == path).select(F.explode("replaced").alias("load_id"))


def rewrite_raw(spark: SparkSession, warehouse: str, rows: DataFrame) -> str:
    """Let these rows stand for all raw rows published so far; returns their folder.

    The record written last makes them count, with the loads they replace. All
    files seen so far are entered in the registry, so none is loaded again,
    even one left without rows. No load may run meanwhile.
    """
    root = raw_root(warehouse)
    registry = load_registry(spark, warehouse)
    seen = spark.table(f"{BRONZE_DB}.{RAW_TABLE}").groupBy("file_id").agg(F.count(F.lit(1)).alias("accepted")).join(registry, "file_id", "left_anti")
    seen.select("file_id", F.lit("earlier").alias("load_id"), "accepted", F.lit(0).cast("long").alias("rejected"), now_ntz().alias("loaded_at")).write.mode("append").parquet(f"{root}/_loads")
    path = stage(rows.select(*BRONZE_SCHEMA.fieldNames()), f"{root}/_rewritten", BRONZE_SCHEMA)
    loads = [name.removeprefix("load_id=") for name in _names(spark, root) if name.startswith("load_id=")]
    record = spark.createDataFrame([(path, loads)], "path string, replaced array<string>").withColumn("rewritten_at", now_ntz())
    record.coalesce(1).write.mode("append").parquet(f"{root}/_rewrites")
    publish_raw(spark, warehouse)
    return path


def load_registry(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_or_empty(spark, f"{raw_root(warehouse)}/_loads", REGISTRY_SCHEMA)


def quarantine(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rejected lines with their reason, each (file_id, line_no) once."""
    q = read_or_empty(spark, f"{raw_root(warehouse)}/_quarantine", QUARANTINE_SCHEMA)
    return q.select("file_id", "line_no", "line", "reason").dropDuplicates(["file_id", "line_no"])


def load_path(warehouse: str, load_id: str) -> str:
    return f"{raw_root(warehouse)}/load_id={load_id}"


def files_to_load(spark: SparkSession, warehouse: str, lines: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """file_ids with lines that are neither in the raw table nor in the registry, and not withdrawn."""
    stored = raw_table(spark, warehouse, base).select("file_id").distinct()
    done = stored.unionByName(load_registry(spark, warehouse).select("file_id")).unionByName(withdrawn_files(spark, warehouse))
    return lines.select("file_id").distinct().join(done, "file_id", "left_anti")


def ingest_extracts(
    spark: SparkSession,
    warehouse: str,
    lines: DataFrame,
    files: DataFrame,
    base: DataFrame | None = None,
    stage_root: str | None = None,
    require_accepted: bool = True,
) -> LoadResult:
    """Load every awaiting extract file into the raw table, exactly once per file.

    Raises ``GateFailed`` before writing anything when files await loading
    but none of their lines is accepted, and after writing when the table
    is empty. With nothing awaiting, the table is left as it is. A stream
    passes ``require_accepted=False``: a file whose lines are all rejected
    is then quarantined and recorded instead of stopping the stream.
    """
    root = raw_root(warehouse)
    load_id = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    stage = f"{stage_root or root + '/_staging'}/{load_id}"
    files_to_load(spark, warehouse, lines, base).write.parquet(f"{stage}/files")
    todo = spark.read.schema("file_id bigint").parquet(f"{stage}/files")
    n_todo = todo.count()
    if not n_todo:
        remove_own(spark, stage)
        return LoadResult(load_id, 0, 0, 0)
    classified = extract.classify_lines(lines.join(todo, "file_id", "left_semi"))
    # Only a rejected line is needed again as it was sent.
    classified = classified.withColumn("line", F.when(F.col("status") == "rejected", F.col("line")))
    classified.write.parquet(f"{stage}/lines")
    staged = spark.read.parquet(f"{stage}/lines")

    counts = staged.groupBy("file_id").agg(
        F.count_if(F.col("status") == "accepted").alias("accepted"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
    )
    totals = counts.agg(F.sum("accepted").alias("a"), F.sum("rejected").alias("r")).first()
    accepted, rejected = int(totals["a"] or 0), int(totals["r"] or 0)
    if accepted == 0 and require_accepted:
        remove_own(spark, stage)
        raise GateFailed(
            f"no line of the {n_todo} awaiting files was accepted; nothing loaded",
            [("raw", RAW_TABLE, 0, rejected, False)],
        )

    stamp = now_ntz()
    (
        extract.rejected_lines(staged)
        .withColumn("load_id", F.lit(load_id))
        .withColumn("quarantined_at", stamp)
        .write.mode("append").parquet(f"{root}/_quarantine")
    )
    snapshots = files.select("file_id", "snapshot_at")
    new_rows = (
        extract.accepted_rows(staged)
        .join(snapshots, "file_id", "left")
        .withColumn("loaded_at", stamp)
        .select(*BRONZE_SCHEMA.fieldNames())
        .to(BRONZE_SCHEMA)
    )
    new_rows.write.mode("overwrite").parquet(note_own(load_path(warehouse, load_id)))
    (
        counts.withColumn("load_id", F.lit(load_id))
        .withColumn("loaded_at", stamp)
        .select("file_id", "load_id", "accepted", "rejected", "loaded_at")
        .write.mode("append").parquet(f"{root}/_loads")
    )
    remove_own(spark, stage)
    if require_accepted and raw_table(spark, warehouse, base).isEmpty():
        raise GateFailed("raw table is empty after loading", [("raw", RAW_TABLE, 0, 0, False)])
    log.info("loaded %d files: %d rows accepted, %d lines rejected", n_todo, accepted, rejected)
    return LoadResult(load_id, n_todo, accepted, rejected)


def publish_raw(spark: SparkSession, warehouse: str, base_path: str | None = None) -> None:
    """Publish bronze.subscriber_rows: earlier raw rows where they lie, plus this warehouse's loads.

    The catalog entry is a view over both folders, limited to committed
    loads, so readers by name see every raw row while nothing is copied.
    """
    ensure_database(spark, BRONZE_DB, f"{warehouse}/{BRONZE_DB}")
    loads = raw_root(warehouse)
    if "load_id=none" not in _names(spark, loads):
        # A placeholder load that no registry entry names gives the folder a schema.
        spark.createDataFrame([], BRONZE_SCHEMA).write.mode("overwrite").parquet(load_path(warehouse, "none"))
    for name, schema in (("_loads", REGISTRY_SCHEMA), ("_withdrawn", WITHDRAWN_SCHEMA)):
        if name not in _names(spark, loads):
            spark.createDataFrame([], schema).write.mode("append").parquet(f"{loads}/{name}")
    rewrite = last_rewrite(spark, warehouse)
    stored = lambda name: f"parquet.{quote_ident(f'{loads}/{name}')}"
    columns = ", ".join(quote_ident(c) for c in BRONZE_SCHEMA.fieldNames())
    own = f"SELECT {columns} FROM parquet.{quote_ident(loads)} WHERE load_id IN (SELECT load_id FROM {stored('_loads')})"
    if rewrite:
        own += f" AND load_id NOT IN (SELECT explode(replaced) FROM {stored('_rewrites')} WHERE path = {quote_literal(rewrite['path'])})"
        parts = [f"SELECT {columns} FROM parquet.{quote_ident(rewrite['path'])}", own]
    elif base_path:
        cols = ", ".join(quote_ident(c) for c in RAW_COLUMNS)
        parts = [f"SELECT {cols}, CAST(NULL AS STRING) AS region_code FROM parquet.{quote_ident(base_path)}", own]
    else:
        parts = [own]
    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified(BRONZE_DB, RAW_TABLE)} AS SELECT {columns} FROM ({' UNION ALL '.join(parts)}) a "
        f"LEFT ANTI JOIN {stored('_withdrawn')} w ON a.file_id = w.file_id"
    )


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = filesystem(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def load_raw(spark: SparkSession, data_dir: str, warehouse: str) -> LoadResult:
    """Load a folder's awaiting extract files next to its earlier raw rows, and publish."""
    base = subscriber_rows(spark, data_dir)
    result = ingest_extracts(spark, warehouse, extract_lines(spark, data_dir), landing_files(spark, data_dir), base)
    publish_raw(spark, warehouse, table_path(data_dir, "subscriber_rows"))
    return result


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw subscriber table after loading every awaiting extract file."""
    warehouse = new_work_dir(spark, "bronze_ingest")
    load_raw(spark, data_dir, warehouse)
    return spark.table(f"{BRONZE_DB}.{RAW_TABLE}")
