"""Groups of equal size by rank, and how an outcome concentrates in them.

A ranking window without partitions would sort all rows in one task. Here Spark sorts
them in ranges, one task each; a range's place in the whole follows from the sizes of
those before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: ``monotonically_increasing_id`` keeps the row's place in its partition in the lower 33 bits.
PLACE_BITS = (1 << 33) - 1


def in_ranges(rows: DataFrame, score: str, tie: Column) -> DataFrame:
    """Rows sorted by falling score over ranges, with their range and place; to be written before use.

    ``tie`` spreads rows of one score over several ranges.
    """
    columns = rows.columns
    tied = rows.withColumn("_tie", tie)
    order = [F.desc(score), "_tie"]
    ordered = tied.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.select(*columns, F.spark_partition_id().alias("range"), F.monotonically_increasing_id().bitwiseAND(PLACE_BITS).alias("place"))


def with_group(ranged: DataFrame, groups: int) -> DataFrame:
    """The group of every row, from 1; sizes differ by at most one, larger groups come first."""
    sizes = ranged.groupBy("range").agg(F.count(F.lit(1)).alias("n"))
    everything = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range.
    offsets = sizes.select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"), F.sum("n").over(everything).alias("_all"))
    rank, size = F.col("_before") + F.col("place"), F.floor(F.col("_all") / groups)
    larger = F.col("_all") % groups
    in_larger = larger * (size + 1)
    group = F.when(rank < in_larger, F.floor(rank / (size + 1))).otherwise(larger + F.floor((rank - in_larger) / F.greatest(size, F.lit(1))))
    return ranged.join(F.broadcast(offsets), "range").withColumn("decile", (group + 1).cast("int")).drop("_before", "_all", "range", "place")


def lift_by_group(grouped: DataFrame) -> DataFrame:
    """Rows, churned rows, churn rate and lift over the overall rate, per group."""
    per_group = grouped.groupBy("decile").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("label").cast("long")).alias("churned"))
    # At most one row per group is left.
    all_groups = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rate, overall = F.col("churned") / F.col("rows"), F.sum("churned").over(all_groups) / F.sum("rows").over(all_groups)
    return per_group.select("decile", "rows", "churned", rate.alias("churn_rate"), F.when(overall > 0, rate / overall).alias("lift"))
