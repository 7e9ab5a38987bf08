"""Small stored summaries that answer for any period, without reading the raw rows again.

Each file has one summary per snapshot day: its row count, a sketch of its distinct
subscribers and one of its monthly charges. A sketch's size is bounded however many rows
it covers, and sketches of several files and days merge into that of all their rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.functions.text import trim_spaces
from churnlake.session import new_work_dir
from churnlake.sources.files import path_exists
from churnlake.sources.tables import subscriber_rows

#: Log of the registers of a subscriber sketch (about 0.8% error) and size of a charge sketch (about 0.3% of the rank).
REGISTERS, CHARGES_KEPT = 14, 800
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def summarised(raw: DataFrame) -> DataFrame:
    """One summary per file and snapshot day. Null ids and null or NaN charges are only in the row count."""
    charge = F.when(~F.isnan("MonthlyCharges"), F.col("MonthlyCharges"))
    return raw.groupBy("file_id", F.to_date("snapshot_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg(trim_spaces("customerID"), F.lit(REGISTERS)).alias("subscribers"),
        F.kll_sketch_agg_double(charge, F.lit(CHARGES_KEPT)).alias("charges"),
    )


def add_summaries(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Store the summaries of files that have none yet below ``path``; returns all stored ones.

    Stored summaries are never changed. Files are added as a whole, in one commit, so a run
    that stops part-way adds none of them and can be repeated.
    """
    if path_exists(spark, path):
        raw = raw.join(spark.read.parquet(path).select("file_id").distinct(), "file_id", "left_anti")
    summarised(raw).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def answers(summaries: DataFrame, by: list[Column]) -> DataFrame:
    """Rows, distinct subscribers and charge quantiles per group of summaries, such as those of a range of days."""
    merged = summaries.groupBy(*by).agg(
        F.sum("rows").alias("rows"), F.hll_union_agg("subscribers").alias("subscribers"), F.kll_merge_agg_double("charges", F.lit(CHARGES_KEPT)).alias("charges")
    )
    some = F.kll_sketch_get_n_double("charges") > 0
    found = [F.when(some, F.kll_sketch_get_quantile_double("charges", F.lit(q))).alias(name) for name, q in QUANTILES.items()]
    groups = [c for c in merged.columns if c not in ("rows", "subscribers", "charges")]
    return merged.select(*groups, "rows", F.hll_sketch_estimate("subscribers").alias("approx_subscribers"), *found)


def period_answers(summaries: DataFrame) -> DataFrame:
    """The answers for each calendar month, quarter and year, and for all time."""
    starts = [F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("starts")) for p in ("month", "quarter", "year")]
    starts.append(F.struct(F.lit("all").alias("period"), F.lit(None).cast("date").alias("starts")))
    return answers(summaries.select("*", F.inline(F.array(*starts))), [F.col("period"), F.col("starts")])


def stored_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers and charges of every period, from summaries stored file by file."""
    return period_answers(add_summaries(spark, subscriber_rows(spark, data_dir), new_work_dir(spark, "summaries")))
