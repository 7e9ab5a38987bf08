"""Subscriber history across snapshots: versions of the plan and contract moves.

Rows are first reduced to one per subscriber and snapshot. A heavy id (a test
account present in every file) then has one row per snapshot, however many raw
rows it holds, so one window over a subscriber's snapshots orders them all, and
every step that follows uses the same order without moving rows again.

Raw rows themselves aren't reduced. Where each of them needs its place in a
subscriber's history, they are ordered within (subscriber, day) buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from churnlake.functions.text import churn_label, epoch_micros
from churnlake.operators.cleaning import clean_rows, latest_per
from churnlake.schema import PLAN_COLUMNS

KEY = "customerID"
ORDER = "snapshot_at"
BUCKET = "_day"


def in_time() -> WindowSpec:
    """A subscriber's snapshots in order."""
    return Window.partitionBy(KEY).orderBy(ORDER)


def per_snapshot(raw: DataFrame) -> DataFrame:
    """Cleaned rows reduced to one survivor per subscriber and snapshot, a subscriber's rows together."""
    cleaned = clean_rows(raw).where(F.col(ORDER).isNotNull())
    return latest_per(cleaned, [KEY, ORDER], dealt_by=[KEY])


def with_previous(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``_prev``, the struct of ``columns`` from the subscriber's previous snapshot.

    Rows must be unique per (customerID, snapshot_at). ``_prev`` is null for
    a subscriber's first snapshot.
    """
    return df.withColumn("_prev", F.lag(F.struct(*columns)).over(in_time()))


def differs(columns: Sequence[str]) -> Column:
    """True when any column differs from the previous snapshot's (null equals null)."""
    cond = None
    for c in columns:
        d = ~F.col(c).eqNullSafe(F.col(f"_prev.{c}"))
        cond = d if cond is None else cond | d
    return cond


def contract_moves(snapshots: DataFrame) -> DataFrame:
    """Transitions between contract values from one snapshot to the next."""
    rows = with_previous(snapshots.select(KEY, ORDER, "Contract"), ["Contract"])
    moves = rows.where(F.col("_prev").isNotNull() & differs(["Contract"]))
    return moves.groupBy(F.col("_prev.Contract").alias("from_contract"), F.col("Contract").alias("to_contract")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct(KEY).alias("subscribers")
    )


def plan_versions(snapshots: DataFrame, tracked: Sequence[str] = PLAN_COLUMNS) -> DataFrame:
    """One row per version of each subscriber's plan, with its validity period.

    A version starts at the first snapshot and at every snapshot whose
    tracked values differ from the previous snapshot's.
    """
    rows = with_previous(snapshots.select(KEY, ORDER, *tracked), tracked)
    starts = rows.where(F.col("_prev").isNull() | differs(tracked)).drop("_prev")
    valid_to = F.lead(ORDER).over(in_time())
    numbered = starts.select(KEY, F.row_number().over(in_time()).alias("version"), F.col(ORDER).alias("valid_from"), valid_to.alias("valid_to"), *tracked)
    return numbered.select(KEY, "version", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *tracked)


def plan_when(rows: DataFrame, versions: DataFrame, at: str, tracked: Sequence[str] = PLAN_COLUMNS) -> DataFrame:
    """Each row with the version of its subscriber's plan that was valid at its time ``at``.

    A subscriber's versions follow each other without gaps and are numbered in time, so
    the valid one has the highest number begun by then. Rows and beginnings are put in
    order per (subscriber, day), each day opening with the number reached on the days
    before. So every row meets a single number, and then its version, however many
    versions the subscriber has. All rows stay; without a valid version, ``version``,
    ``valid_from`` and the tracked columns are null.
    """
    begun = versions.select(KEY, F.to_date("valid_from").alias(BUCKET), F.col("valid_from").alias("_at"), F.col("version").alias("_n"))
    asked = rows.select(KEY, F.to_date(at).alias(BUCKET), F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row"))
    days = begun.unionByName(asked.drop("_row"), allowMissingColumns=True).groupBy(KEY, BUCKET).agg(F.max("_n").alias("_n"))
    before = Window.partitionBy(KEY).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    # Without a time, so it comes first in its day.
    opening = days.select(KEY, BUCKET, F.max("_n").over(before).alias("_n")).where("_n IS NOT NULL")
    timeline = asked.unionByName(begun, allowMissingColumns=True).unionByName(opening, allowMissingColumns=True)
    reached = F.max("_n").over(Window.partitionBy(KEY, BUCKET).orderBy("_at"))
    found = timeline.select("_row", reached.alias("version")).where("_row IS NOT NULL").select("_row.*", "version")
    plans = versions.select(KEY, "version", "valid_from", *tracked)
    return found.join(plans, [KEY, "version"], "left").select(*rows.columns, "version", "valid_from", *tracked)


def churn_features(snapshots: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """What was known of every subscriber at every snapshot, with the churn label.

    Each row looks only at the subscriber's earlier snapshots, so later
    loads never change it. ``carried`` names further columns to append.
    """
    columns = ["tenure", "Contract", "MonthlyCharges", "Churn"]
    rows = with_previous(snapshots.select(KEY, ORDER, *columns, *carried), [ORDER, "Contract", "MonthlyCharges"])
    rows = rows.withColumn("_moved", (F.col("_prev").isNotNull() & differs(["Contract"])).cast("long"))
    micros_a_day = 86_400_000_000
    return rows.select(
        KEY, ORDER, "tenure", "Contract", "MonthlyCharges",
        (F.row_number().over(in_time()) - 1).cast("long").alias("earlier_snapshots"),
        ((epoch_micros(ORDER) - epoch_micros(f"_prev.{ORDER}")) / micros_a_day).alias("days_since_previous"),
        (F.col("MonthlyCharges") - F.col("_prev.MonthlyCharges")).alias("charge_change"),
        F.sum("_moved").over(in_time()).alias("contract_changes"),
        churn_label("Churn").alias("label"),
        *carried,
    )


def refresh_versions(history: DataFrame, all_raw: DataFrame, new_raw: DataFrame) -> DataFrame:
    """Bring a history up to date after ``new_raw`` rows were loaded.

    Only subscribers present in the new rows are rebuilt, from all of their
    snapshots (a late file can insert a snapshot in the middle); every
    other subscriber's versions are kept as stored.
    """
    touched = clean_rows(new_raw).select(KEY).distinct()
    kept = history.join(touched, KEY, "left_anti")
    affected = clean_rows(all_raw).where(F.col(ORDER).isNotNull()).join(touched, KEY, "left_semi")
    rebuilt = plan_versions(latest_per(affected, [KEY, ORDER], dealt_by=[KEY]))
    return kept.unionByName(rebuilt)
