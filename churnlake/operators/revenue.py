"""How revenue moved from month to month, and what to expect of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake.functions.text import churn_label

MOVES = ["added", "returned", "raised", "lowered", "lost"]


def bridge(monthly: DataFrame) -> DataFrame:
    """Opening, moves and closing revenue of every month from the first to the last.

    ``monthly`` has one row per subscriber and month with their latest state in it
    (customerID, month, MonthlyCharges, Churn). Without a row, a subscriber's charge goes on,
    unless their last state says that they left: then it is lost in the month after. A
    subscriber has one row per month at most, so no id is too large for the window.
    """
    own = Window.partitionBy("customerID").orderBy("month")
    charge, left = F.col("MonthlyCharges"), F.coalesce(churn_label("Churn") == 1, F.lit(False))
    rows = monthly.select("month", charge.alias("charge"), left.alias("left"), *[
        f(c).over(own).alias(name) for f, c, name in ((F.lag, charge, "before"), (F.lag, left, "had_left"), (F.lag, F.col("month"), "last"), (F.lead, F.col("month"), "next"))
    ])
    after = F.add_months("month", 1)
    back = F.col("had_left") & (F.col("last") < F.add_months("month", -1))
    change = F.col("charge") - F.col("before")
    move = lambda name, amount, count: F.struct(F.lit(name).alias("move"), F.col("month"), amount.alias("amount"), F.lit(count).alias("count"))
    here = (
        F.when(F.col("last").isNull(), move("added", F.col("charge"), 1)).when(back, move("returned", F.col("charge"), 1))
        .when(change < 0, move("lowered", -change, 0)).otherwise(move("raised", change, 0))
    )
    gone = F.when(F.col("left") & (F.col("next").isNull() | (F.col("next") > after)), F.struct(F.lit("lost").alias("move"), after.alias("month"), F.col("charge").alias("amount"), F.lit(-1).alias("count")))
    moves = rows.select(F.inline(F.array_compact(F.array(here, gone))))
    sums = moves.groupBy("month").agg(*[F.sum(F.when(F.col("move") == m, F.col("amount"))).alias(m) for m in MOVES], F.sum("count").alias("joined"))
    months = monthly.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a IS NOT NULL").select(F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
    # from here on, one row per month
    filled = months.join(sums, "month", "left").select("month", *[F.coalesce(m, F.lit(0.0)).alias(m) for m in MOVES], F.coalesce("joined", F.lit(0)).alias("joined"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    filled = filled.withColumn("closing", F.sum(F.expr("added + returned + raised - lowered - lost")).over(so_far)).withColumn("subscribers", F.sum("joined").over(so_far))
    opening = F.coalesce(F.lag("closing").over(Window.orderBy("month")), F.lit(0.0))
    return filled.select("month", opening.alias("opening"), *MOVES, "closing", "subscribers")


def forecast(silver: DataFrame, curves: DataFrame, months: int = 12) -> DataFrame:
    """Expected subscribers and revenue per contract, 1 to ``months`` months ahead.

    A subscriber who has not left stays on with the chance that their contract's survival
    curve gives, from their present tenure on. Subscribers are counted per contract and
    tenure first.
    """
    staying = silver.where(F.coalesce(churn_label("Churn") != 1, F.lit(True)))
    groups = staying.groupBy("Contract", "tenure").agg(F.count(F.lit(1)).alias("n"), F.sum("MonthlyCharges").alias("revenue"))
    steps = curves.groupBy(F.col("Contract").alias("curve_of")).agg(F.array_sort(F.collect_list(F.struct("tenure", "survival"))).alias("curve"))
    rows = groups.join(steps, F.col("Contract").eqNullSafe(F.col("curve_of")), "left")
    at = lambda tenure: F.coalesce(F.try_element_at(F.filter("curve", lambda s: s["tenure"] <= tenure), F.lit(-1))["survival"], F.lit(1.0))
    rows = rows.withColumn("now", at(F.col("tenure"))).withColumn("months_ahead", F.explode(F.sequence(F.lit(1), F.lit(months))))
    chance = F.when(F.col("now") == 0, 0.0).otherwise(at(F.col("tenure") + F.col("months_ahead")) / F.col("now"))
    return rows.withColumn("chance", chance).groupBy("Contract", "months_ahead").agg(
        F.sum(F.expr("chance * n")).alias("expected_subscribers"), F.sum(F.expr("chance * revenue")).alias("expected_revenue")
    )
