"""Row cleaning and deterministic keyed deduplication.

``clean_rows`` applies the silver row rules (trim, parse, drop incomplete
rows, drop negative tenure, flag seniors) without removing duplicates.
``keep_first`` keeps one whole row per key under a total order, so the
survivor is the same on every run and in every partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.functions.text import epoch_micros, missing, parse_decimal, trim_spaces
from churnlake.schema import RAW_COLUMNS, REQUIRED_COLUMNS, TRIMMED_COLUMNS
from churnlake.session import staged

SILVER_COLUMNS = RAW_COLUMNS + ["IsSenior"]

#: More rows than these are reduced before they are brought together.
MANY_ROWS = 100_000
#: Key groups are counted in this many parts.
WAYS = 1 << 16
#: A task sorts about as many rows as these, some 750 MB, or fewer.
TASK_ROWS = 1_250_000


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip outer spaces from the named string columns, keeping the rest."""
    return df.withColumns({c: trim_spaces(c) for c in columns})


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any named column is null, or NaN for doubles.

    Empty and blank strings are values, not missing.
    """
    types = dict(df.dtypes)
    cond = None
    for c in columns:
        m = missing(c) if types[c] in ("double", "float") else F.col(c).isNull()
        cond = m if cond is None else cond | m
    return df.where(~cond) if cond is not None else df


def clean_rows(raw: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Apply the silver row rules to raw subscriber rows; duplicates remain.

    Trims the id and the 15 category columns, parses TotalCharges to double,
    drops rows missing a required value, drops negative tenure and appends
    IsSenior (true only when SeniorCitizen is 1). Columns come out in the
    silver order; of the columns outside the subscriber model, those named in
    ``carried`` are kept unchanged, before IsSenior.
    """
    cleaned = trim_columns(raw.select(*RAW_COLUMNS, *carried), TRIMMED_COLUMNS).withColumn(
        "TotalCharges", parse_decimal("TotalCharges")
    )
    cleaned = drop_missing(cleaned, REQUIRED_COLUMNS).where(F.col("tenure") >= 0)
    return cleaned.withColumn("IsSenior", F.col("SeniorCitizen").eqNullSafe(1))


def survivor_order(columns: Sequence[str]) -> list[Column]:
    """Order that ranks a subscriber's rows, best first.

    Latest snapshot, then latest load, then the smallest row when all
    columns are compared in order, ascending with nulls last.
    """
    return [
        F.col("snapshot_at").desc_nulls_last(),
        F.col("loaded_at").desc_nulls_last(),
    ] + [F.col(c).asc_nulls_last() for c in columns]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column], dealt_by: Sequence[str] = ()) -> DataFrame:
    """Keep the first whole row of each key group under ``order``.

    Rows are counted at once; later they go to their group and are sorted there, in so
    many tasks that each stays small however many rows there are. ``dealt_by`` names
    those of the keys that decide where a row goes (by default all), so that later
    windows over them move no row again. Only where more than ``MANY_ROWS`` rows would
    go one way are they first cut to one row per group and input partition, so that none
    of these crowds meets in one task.
    """
    near = [*(dealt_by or keys)]
    w = Window.partitionBy(*keys).orderBy(*order)
    first = lambda rows: rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).select(*df.columns)
    # A few rows more that only share a crowd's way do no harm, and counting ways takes little memory.
    on_way = df.withColumn("_way", F.pmod(F.xxhash64(*near), F.lit(WAYS)).cast("int"))
    counted = staged(on_way.groupBy("_way").agg(F.count(F.lit(1)).alias("_rows")), "ways")
    crowded = F.broadcast(counted.where(F.col("_rows") > MANY_ROWS).select("_way"))
    small = on_way.join(crowded, "_way", "left_anti").select(*df.columns)
    rows = small.unionByName(first(on_way.join(crowded, "_way", "left_semi")))
    # Already dealt out, rows need no sort before the shuffle.
    return first(rows.repartition(*tasks_for(df.sparkSession, counted.agg(F.sum("_rows")).first()[0] or 0), *near))


def tasks_for(spark: SparkSession, rows: int) -> list[int]:
    """The number of tasks that so many rows need, or nothing where the session's own number will do."""
    needed = -(-rows // TASK_ROWS)
    return [needed] if needed > int(spark.conf.get("spark.sql.shuffle.partitions")) else []


def silver_rows(raw: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """The silver table: cleaned rows, one survivor per customerID."""
    return latest_per(clean_rows(raw, carried), ["customerID"], carried)


def latest_per(cleaned: DataFrame, keys: Sequence[str], carried: Sequence[str] = (), dealt_by: Sequence[str] = ()) -> DataFrame:
    """One survivor per key group of already cleaned rows (silver order, then the carried columns)."""
    return keep_first(cleaned, keys, survivor_order([*SILVER_COLUMNS, *carried]), dealt_by)


def survivor_key(columns: Sequence[str], of: Callable[[str], Column] = F.col) -> Column:
    """A struct whose minimum over a key's rows is that key's survivor.

    It orders like ``survivor_order``: present snapshot before null, latest
    snapshot first (negated time), the same for the load time, then every
    column ascending with nulls last (a null flag before each value). Its
    ``k<i>.v`` fields carry the row, so ``min`` returns the whole survivor
    and can be combined map-side and kept in streaming state. ``of`` finds a
    column by name, for rows that are held in a struct.
    """
    return F.struct(
        of("snapshot_at").isNull().alias("s0"),
        (-epoch_micros(of("snapshot_at"))).alias("s1"),
        of("loaded_at").isNull().alias("l0"),
        (-epoch_micros(of("loaded_at"))).alias("l1"),
        *[F.struct(of(c).isNull().alias("n"), of(c).alias("v")).alias(f"k{i}") for i, c in enumerate(columns)],
    )


def from_survivor_key(best: Column, columns: Sequence[str]) -> list[Column]:
    """The row carried by a ``survivor_key`` struct, as named columns."""
    return [best.getField(f"k{i}").getField("v").alias(c) for i, c in enumerate(columns)]
