"""Churn for every combination of attributes, without giving away small groups.

Hiding a small group is not enough: its number follows from the total and the other
groups. So wherever a total and its parts have exactly one hidden number, a second one is
hidden too, until no such place is left.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.operators.analytics import churn_rates
from churnlake.session import staged

#: Groups of fewer subscribers are hidden.
SMALLEST = 10
FIGURES = ["subscribers", "labelled", "churned"]


def churn_cells(silver: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Churn figures of every combination of values of none, some or all attributes.

    ``level`` names the attributes of a combination, comma-joined; the others are null.
    Null is a value too.
    """
    full = churn_rates(silver, attributes)
    level = F.concat_ws(",", *[F.when(F.grouping(a) == 0, F.lit(a)) for a in attributes])
    cells = full.cube(*attributes).agg(level.alias("level"), *[F.sum(c).alias(c) for c in FIGURES])
    rate = F.when(F.col("labelled") != 0, F.col("churned") / F.col("labelled"))
    return cells.select("level", *attributes, *FIGURES, rate.alias("churn_rate"))


def _lines(cells: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """(line, cell, is_total, subscribers, value): each total with the parts that one more attribute splits it into."""
    has = {a: F.array_contains(F.split("level", ","), a) for a in attributes}

    def entry(split: str):
        others = [x for a in attributes if a != split for x in (has[a].alias(f"has_{a}"), F.col(a))]
        line = F.to_json(F.struct(F.lit(split).alias("split"), *others))
        return F.struct(line.alias("line"), "cell", (~has[split]).alias("is_total"), "subscribers", F.col(split).cast("string").alias("value"))

    return cells.select(F.inline(F.array(*[entry(a) for a in attributes])))


def hide_small(cells: DataFrame, attributes: Sequence[str], smallest: int = SMALLEST) -> DataFrame:
    """The cells of ``churn_cells`` with ``hidden``, and without figures where that is true.

    Hidden are cells under ``smallest`` subscribers. Then, in rounds over all lines, each line
    with exactly one hidden cell also hides its visible part with the fewest subscribers (of
    equal ones that with the lowest value, null last), or its total if no part is visible.
    Every round but the last hides a cell, so the rounds end.
    """
    cell = F.to_json(F.struct("level", *attributes))
    cells = staged(cells.withColumn("cell", cell), "cells")
    lines = staged(_lines(cells, attributes), "cell-lines")
    rounds = [staged(cells.where(F.col("subscribers") < smallest).select("cell"), "hidden-cells")]
    while not rounds[-1].isEmpty():
        hidden = reduce(DataFrame.union, rounds).withColumn("hidden", F.lit(True))
        marked = lines.join(hidden, "cell", "left")
        # parts come before the total
        rank = F.struct("is_total", F.when(~F.col("is_total"), F.col("subscribers")).alias("n"), F.col("value").isNull().alias("no_value"), "value", "cell")
        weak = marked.groupBy("line").agg(F.count("hidden").alias("n"), F.min(F.when(F.col("hidden").isNull(), rank)).alias("next")).where("n = 1 AND next IS NOT NULL")
        rounds.append(staged(weak.select("next.cell").distinct(), "hidden-cells"))
    hidden = reduce(DataFrame.union, rounds).withColumn("hidden", F.lit(True))
    shown = cells.join(hidden, "cell", "left").withColumn("hidden", F.coalesce("hidden", F.lit(False)))
    return shown.select("level", *attributes, "hidden", *[F.when(~F.col("hidden"), F.col(c)).alias(c) for c in (*FIGURES, "churn_rate")])
