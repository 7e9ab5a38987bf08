"""Structured Streaming jobs over landing files and the raw subscriber table.

* ``start_extract_ingest`` reads a landing folder of extract CSV files as a
  stream (one row per file via the ``binaryFile`` source), splits each file
  into numbered lines and loads them with the batch loader, which skips any
  file already loaded; a replayed micro-batch therefore loads nothing twice.
* ``start_silver_state`` keeps silver in the stream's state store, touching
  only the subscribers of each batch, and writes the changed ones per batch.
* ``start_silver_upsert`` merges each batch into a versioned silver table,
  optionally keeping a churn dashboard per contract current by withdrawing
  the old contribution of every subscriber whose state changed.
* ``start_snapshot_counts`` keeps running counts per snapshot day.
* ``start_windowed_counts`` counts rows per snapshot day with an event-time
  watermark, dropping rows that arrive after their window was closed.

Every stream keeps its progress in a checkpoint folder, and every table it
maintains is versioned per batch (see ``state``), so a stopped job restarts
from its checkpoint without reapplying or losing a batch. Versions a run
wrote are pruned to the newest two as it goes, so state does not grow with
the number of batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from urllib.parse import urlparse

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from churnlake.functions.text import churn_label, epoch_micros, trim_spaces
from churnlake.operators.cleaning import SILVER_COLUMNS, clean_rows, from_survivor_key, latest_per, survivor_key
from churnlake.plans import bronze
from churnlake.plans.publish import ensure_database, qualified, quote_ident
from churnlake.plans.silver import SILVER_DB, SILVER_SCHEMA
from churnlake.schema import RAW_SCHEMA
from churnlake.streaming import state

LIVE_TABLE = "live_subscribers"

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
HEAP_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
DISK_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

DASHBOARD_SCHEMA = T.StructType(
    [
        T.StructField("Contract", T.StringType()),
        T.StructField("subscribers", T.LongType()),
        T.StructField("labelled", T.LongType()),
        T.StructField("churned", T.LongType()),
    ]
)

#: What a version of silver tells about the subscribers that its batch changed.
CHANGES_SCHEMA = "Contract string, Churn string, changed boolean, before struct<Contract: string, Churn: string>"


def file_lines(files: DataFrame, keys: Sequence[str] = ("file_id",)) -> DataFrame:
    """The keys, line_no and line of whole files read by the binaryFile source.

    A line feed ends a line; text after the last one is a line as well. Bytes
    that aren't UTF-8 become replacement characters.
    """
    text = F.make_valid_utf8(F.col("content").cast("string"))
    exploded = files.select(*keys, F.posexplode(F.split(F.regexp_replace(text, "\\n\\z", ""), "\n", -1)).alias("pos", "line"))
    return exploded.select(*keys, (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def identified(files: DataFrame, landing_dir: str, manifest: DataFrame) -> DataFrame:
    """Landed files with their file_id: that of the manifest's entry for their path below the landing folder.

    A file that no entry names must be called <file_id>.csv. Any other has no
    identity under which it could be loaded once, so the job stops and takes
    it up again when it is restarted, by when the manifest may name it.
    """
    name = F.substring_index("path", f"{urlparse(landing_dir).path.rstrip('/')}/", -1)
    listed = manifest.select("file_name", F.col("file_id").alias("listed_id"))
    own_number = F.regexp_extract("file_name", r"^(?:.*/)?([0-9]+)\.csv$", 1).try_cast("bigint")
    unknown = F.raise_error(F.concat(F.lit("landed file is not in the manifest: "), F.col("file_name")))
    return files.withColumn("file_name", name).join(listed, "file_name", "left").select(
        F.coalesce("listed_id", own_number, unknown.cast("bigint")).alias("file_id"), "content"
    )


def start_extract_ingest(
    spark: SparkSession,
    landing_dir: str,
    warehouse: str,
    checkpoint: str,
    manifest: Callable[[], DataFrame],
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Load extract files into the raw table as they land, once per file.

    ``manifest`` is called for every batch, so that files listed after the
    start are known by then.
    """
    source = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(landing_dir)
    )

    def load(batch: DataFrame, batch_id: int) -> None:
        # The loader reads the batch's lines several times; decode the files once per batch.
        files = manifest()
        lines = file_lines(identified(batch, landing_dir, files)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            bronze.ingest_extracts(spark, warehouse, lines, files, require_accepted=False)
        finally:
            lines.unpersist()

    writer = source.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _contributions(rows: DataFrame, sign: int) -> DataFrame:
    label = churn_label("Churn")
    return rows.groupBy("Contract").agg(
        (F.count(F.lit(1)) * sign).alias("subscribers"),
        (F.count(label) * sign).alias("labelled"),
        (F.count_if(label == 1) * sign).alias("churned"),
    )


def apply_dashboard_delta(previous: DataFrame, old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Dashboard counts after replacing subscribers' old state with their new state."""
    delta = _contributions(new_rows, 1).unionByName(_contributions(old_rows, -1))
    merged = previous.unionByName(delta).groupBy("Contract").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("subscribers", "labelled", "churned")]
    )
    return merged.where(F.col("subscribers") != 0)


def dashboard_view(counts: DataFrame) -> DataFrame:
    rate = F.when(F.col("labelled") != 0, F.col("churned").cast("double") / F.col("labelled").cast("double"))
    return counts.select("Contract", "subscribers", "labelled", "churned", rate.alias("churn_rate"))


def merge_rows(current: DataFrame, arrived: DataFrame) -> DataFrame:
    """Silver after a batch's survivors arrived, each row with whether it changed and the dashboard columns it had.

    Both sides have one row per subscriber, so one join compares them and silver's rows
    move once.
    """
    side = lambda rows, name: rows.select("customerID", F.struct(*SILVER_COLUMNS).alias(name))
    both = side(current, "_old").join(side(arrived, "_new"), "customerID", "full_outer")
    old, new = F.col("_old"), F.col("_new")
    better = survivor_key(SILVER_COLUMNS, new.getField) < survivor_key(SILVER_COLUMNS, old.getField)
    changed = both.withColumn("changed", new.isNotNull() & (old.isNull() | better))
    row = changed.withColumn("_row", F.when(F.col("changed"), new).otherwise(old))
    return row.select("_row.*", "changed", F.when(old.isNotNull(), F.struct("_old.Contract", "_old.Churn")).alias("before"))


def merge_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, silver_root: str, dashboard_root: str | None
) -> None:
    """Merge one batch of raw rows into silver (and the dashboard), as version ``batch_id``."""
    if not state.is_committed(spark, silver_root, batch_id):
        current = state.read_version(spark, silver_root, state.latest_before(spark, silver_root, batch_id), SILVER_SCHEMA)
        state.write_version(merge_rows(current, latest_per(clean_rows(batch), ["customerID"])), silver_root, batch_id)
    if dashboard_root is not None and not state.is_committed(spark, dashboard_root, batch_id):
        changed = state.read_version(spark, silver_root, batch_id, CHANGES_SCHEMA).where("changed")
        prior_dash = state.read_version(
            spark, dashboard_root, state.latest_before(spark, dashboard_root, batch_id), DASHBOARD_SCHEMA
        )
        old_rows = changed.where("before IS NOT NULL").select("before.*")
        state.write_version(apply_dashboard_delta(prior_dash, old_rows, changed), dashboard_root, batch_id)
        state.prune(spark, dashboard_root)
    state.prune(spark, silver_root)


def raw_stream(spark: SparkSession, raw_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Raw subscriber rows read as a stream from a folder of Parquet files."""
    return spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(raw_dir)


def start_silver_upsert(
    spark: SparkSession,
    raw_dir: str,
    silver_root: str,
    checkpoint: str,
    dashboard_root: str | None = None,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Keep silver (and optionally the churn dashboard) current from the raw stream."""
    return (
        raw_stream(spark, raw_dir, files_per_batch)
        .writeStream.foreachBatch(lambda b, i: merge_batch(spark, b, i, silver_root, dashboard_root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_silver_state(
    spark: SparkSession, raw_dir: str, checkpoint: str, changes_root: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Keep silver in the stream's state store: one survivor per subscriber.

    A streaming aggregation takes, per customerID, the minimum of the
    survivor key; partial aggregation combines rows map-side, so a heavy id
    sends one row per partition, and each micro-batch touches only the
    subscribers it holds. Subscribers whose state was updated are written
    per batch as a change feed, over which ``silver.live_subscribers`` is
    published: readers by name see every subscriber's latest change, while a
    batch writes only its own. The state is kept in RocksDB, off the heap,
    unless the session names another state store.
    """
    ensure_database(spark, SILVER_DB, changes_root.rstrip("/").rsplit("/", 1)[0])

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        state.write_version(batch, changes_root, batch_id)
        publish_live_silver(spark, changes_root)

    cleaned = clean_rows(raw_stream(spark, raw_dir, files_per_batch))
    best = cleaned.groupBy("customerID").agg(F.min(survivor_key(SILVER_COLUMNS)).alias("best"))
    changed = best.select(*from_survivor_key(F.col("best"), SILVER_COLUMNS))
    writer = changed.writeStream.outputMode("update").foreachBatch(write_changes).option("checkpointLocation", checkpoint)
    return _start_with_state_on_disk(spark, writer.trigger(availableNow=True))


def _start_with_state_on_disk(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream whose state is in RocksDB; the session's settings are as before afterwards.

    A stream takes over the settings that hold when it starts, and one that restarts
    keeps the state store it began with.
    """
    if spark.conf.get(STATE_STORE, HEAP_STORE) != HEAP_STORE:
        return writer.start()
    spark.conf.set(STATE_STORE, DISK_STORE)
    try:
        return writer.start()
    finally:
        spark.conf.unset(STATE_STORE)


def publish_live_silver(spark: SparkSession, changes_root: str) -> None:
    """Publish silver.live_subscribers: each subscriber as the newest batch that changed them left them."""
    columns = ", ".join(quote_ident(c) for c in SILVER_COLUMNS)
    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified(SILVER_DB, LIVE_TABLE)} AS SELECT latest.* FROM ("
        f"SELECT max_by(struct({columns}), batch) AS latest FROM parquet.{quote_ident(changes_root)} GROUP BY customerID)"
    )


def silver_from_state(spark: SparkSession, checkpoint: str, batch_id: int | None = None) -> DataFrame:
    """Silver as held in the state of ``start_silver_state`` (latest, or as of ``batch_id``)."""
    reader = spark.read.format("statestore")
    if batch_id is not None:
        reader = reader.option("batchId", batch_id)
    held = reader.load(checkpoint)
    buffer = held.schema["value"].dataType.fields[0].name
    return held.select(*from_survivor_key(F.col("value").getField(buffer), SILVER_COLUMNS)).to(SILVER_SCHEMA)


def snapshot_day_counts(rows: DataFrame) -> DataFrame:
    """Rows, churn labels and null ids per calendar day of snapshot_at."""
    return rows.groupBy(F.to_date("snapshot_at").alias("snapshot_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.lower(trim_spaces("Churn")) == "yes").alias("churn_yes"),
        F.count_if(F.col("customerID").isNull()).alias("null_ids"),
    )


def start_snapshot_counts(
    spark: SparkSession, raw_dir: str, result_root: str, checkpoint: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Running counts per snapshot day; every batch writes the updated counts.

    The state holds one row per calendar day, so it stays small however
    many rows stream through; rows of long-past days still count.
    """
    counts = snapshot_day_counts(raw_stream(spark, raw_dir, files_per_batch))
    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(lambda b, i: _write_and_prune(b, result_root, i))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _write_and_prune(batch: DataFrame, root: str, batch_id: int) -> None:
    state.write_version(batch, root, batch_id)
    state.prune(batch.sparkSession, root)


def start_windowed_counts(
    spark: SparkSession,
    raw_dir: str,
    result_root: str,
    checkpoint: str,
    watermark: str = "7 days",
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Daily snapshot counts with an event-time watermark on snapshot_at.

    The wall-clock snapshot time is read as a UTC instant, so days are
    calendar days of snapshot_at whatever the session time zone. A day's
    count is emitted once the watermark passes the day's end; rows for a day
    already emitted arrive too late and are dropped by Spark.
    """
    event_time = F.timestamp_micros(epoch_micros("snapshot_at"))
    rows = raw_stream(spark, raw_dir, files_per_batch).withColumn("_event", event_time)
    counts = rows.withWatermark("_event", watermark).groupBy(F.window("_event", "1 day")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("window.start")) / 86400).cast("int"))
    out = counts.select(day.alias("snapshot_day"), "rows")
    return (
        out.writeStream.outputMode("append")
        .foreachBatch(lambda b, i: state.write_version(b, result_root, i))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_windowed_counts(spark: SparkSession, result_root: str) -> DataFrame:
    """All day counts emitted so far (each batch's version holds what it emitted)."""
    schema = "snapshot_day date, rows bigint"
    paths = [state.version_path(result_root, b) for b in state.committed_batches(spark, result_root)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
