"""Jobs over the landing manifest and the raw extract lines.

They answer operational questions about received files: which are loaded,
waiting or missing; which were re-sent; how late files arrive; which headers
drift from the expected columns; which lines cannot be loaded and why.
Every job is a handful of aggregates and joins keyed by file_id; per-file
tables have one row per file and are far smaller than the line or row tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.functions.text import epoch_micros, hours_between
from churnlake.operators.quality import content_drift
from churnlake.schema import CATEGORY_COLUMNS, SUBSCRIBER_COLUMNS
from churnlake.sources import extract
from churnlake.sources.tables import extract_lines, landing_files, subscriber_rows


def file_status(files: DataFrame, raw: DataFrame, lines: DataFrame) -> DataFrame:
    """State of every file in the manifest or the line table: loaded, pending or missing."""
    listed = files.select("file_id", "source_system", F.lit(True).alias("listed"))
    raw_rows = raw.groupBy("file_id").agg(F.count(F.lit(1)).alias("raw_rows"))
    data_lines = lines.groupBy("file_id").agg(F.count_if(F.col("line_no") > 1).alias("data_lines"))
    ids = listed.select("file_id").unionByName(data_lines.select("file_id")).distinct()
    out = ids.join(listed, "file_id", "left").join(raw_rows, "file_id", "left").join(data_lines, "file_id", "left")
    out = out.select(
        "file_id",
        "source_system",
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint").alias("data_lines"),
        F.col("data_lines").isNotNull().alias("_has_lines"),
    )
    status = (
        F.when(F.col("raw_rows") > 0, "loaded").when(F.col("_has_lines"), "pending").otherwise("missing")
    )
    return out.withColumn("status", status).drop("_has_lines")


def landing_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_status(
        landing_files(spark, data_dir), subscriber_rows(spark, data_dir), extract_lines(spark, data_dir)
    )


def duplicate_files(files: DataFrame) -> DataFrame:
    """Files re-sent under a new id: same checksum as an earlier-received original.

    The original of each checksum group is found by one aggregate (earliest
    received, then smallest id) and joined back by checksum; no window holds
    a whole group, so a checksum sent very many times is no hot spot.
    """
    originals = files.groupBy("checksum").agg(
        F.min(F.struct("received_at", "file_id")).alias("_o")
    ).select("checksum", F.col("_o.file_id").alias("original_file_id"), F.col("_o.received_at").alias("_orig_received"))
    out = files.join(originals, "checksum").where(F.col("file_id") != F.col("original_file_id"))
    return out.select(
        "file_id", "original_file_id", "checksum",
        hours_between(F.col("received_at"), F.col("_orig_received")).alias("delay_hours"),
    )


def duplicate_file_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_files(landing_files(spark, data_dir))


def late_files(files: DataFrame, late_after_hours: float = 48.0) -> DataFrame:
    """Per source system: files, late files, largest delay and files received out of order.

    A file is out of order when some file of the same system was received
    strictly earlier yet has a strictly later snapshot, i.e. when the running
    maximum snapshot over strictly earlier receipts exceeds its own. The
    running maximum is computed in two levels so no task holds a whole
    system: a per-hour maximum with a prefix over hours, then a window
    inside each (system, hour).
    """
    f = files.select("source_system", "file_id", "snapshot_at", "received_at").withColumn(
        "_hour", F.date_trunc("hour", F.col("received_at"))
    )
    hourly = f.groupBy("source_system", "_hour").agg(F.max("snapshot_at").alias("_hour_max"))
    before = Window.partitionBy("source_system").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hourly = hourly.withColumn("_prior_max", F.max("_hour_max").over(before)).drop("_hour_max")
    r = epoch_micros("received_at")
    within = (
        Window.partitionBy("source_system", "_hour")
        .orderBy(r)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    f = f.withColumn("_within_max", F.max("snapshot_at").over(within)).join(hourly, ["source_system", "_hour"])
    earlier_max = F.greatest(F.col("_prior_max"), F.col("_within_max"))
    delay = hours_between(F.col("received_at"), F.col("snapshot_at"))
    return f.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(delay > late_after_hours).alias("late_files"),
        F.max(delay).alias("max_delay_hours"),
        F.count_if(F.coalesce(earlier_max > F.col("snapshot_at"), F.lit(False))).alias("out_of_order"),
    )


def late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_files(landing_files(spark, data_dir))


def header_drift(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Each file's header against the expected subscriber columns."""
    expected = F.array(*[F.lit(c) for c in SUBSCRIBER_COLUMNS])
    head = lines.where(F.col("line_no") == 1).select(
        "file_id", extract.clean_line(F.col("line"), F.col("line_no")).alias("_h")
    )
    names = F.transform(F.split(F.col("_h"), ",", -1), lambda x: F.regexp_replace(x, '"', ""))
    head = head.withColumn("_names", names)
    shared_in_header = F.filter(F.col("_names"), lambda x: F.array_contains(expected, x))
    shared_in_expected = F.filter(expected, lambda x: F.array_contains(F.col("_names"), x))
    out = head.join(files.select("file_id", "source_system"), "file_id", "left")
    return out.select(
        "file_id",
        "source_system",
        F.array_join(F.col("_names"), ",").alias("header"),
        F.array_join(F.filter(expected, lambda x: ~F.array_contains(F.col("_names"), x)), ",").alias("missing"),
        F.array_join(F.filter(F.col("_names"), lambda x: ~F.array_contains(expected, x)), ",").alias("extra"),
        (shared_in_header != shared_in_expected).alias("reordered"),
    )


def header_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return header_drift(extract_lines(spark, data_dir), landing_files(spark, data_dir))


def malformed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot become subscriber rows, with the first failing reason."""
    return extract.rejected_lines(extract.classify_lines(extract_lines(spark, data_dir)))


def extract_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed subscriber rows parsed from every file's lines with its own header."""
    return extract.extract_csv_scan(extract_lines(spark, data_dir))


def extract_content_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category values of each awaiting file against those of all rows loaded so far."""
    return content_drift(extract_csv_scan(spark, data_dir), subscriber_rows(spark, data_dir), CATEGORY_COLUMNS)


def row_reconciliation(files: DataFrame, raw: DataFrame, classified: DataFrame) -> DataFrame:
    """Declared rows of each listed file against loaded rows and parsed lines."""
    loaded = raw.groupBy("file_id").agg(F.count(F.lit(1)).alias("loaded_rows"))
    parsed = classified.groupBy("file_id").agg(
        F.count_if(F.col("status") == "accepted").alias("accepted_lines"),
        F.count_if(F.col("status") == "rejected").alias("rejected_lines"),
    )
    out = files.select("file_id", "declared_rows").join(loaded, "file_id", "left").join(parsed, "file_id", "left")
    out = out.select(
        "file_id", "declared_rows",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("loaded_rows", "accepted_lines", "rejected_lines")],
    )
    return out.withColumn(
        "matched", F.col("declared_rows") == F.col("loaded_rows") + F.col("accepted_lines")
    )


def file_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_reconciliation(
        landing_files(spark, data_dir),
        subscriber_rows(spark, data_dir),
        extract.classify_lines(extract_lines(spark, data_dir)),
    )
