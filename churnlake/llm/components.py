"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.staging import staged


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _to_least(pairs: DataFrame, keep: str | None) -> DataFrame:
    """Hang the neighbours ``b`` of each ``a`` on the least node among them and ``a``."""
    least = pairs.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    joined = pairs.join(least, "a")
    hung = joined.where(keep).select(F.col("b").alias("a"), F.col("least").alias("b")) if keep else (
        joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    )
    return hung.where("a <> b").distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """For edges (a, b) of any one comparable type: every node with the least node it reaches.

    Two steps alternate until nothing changes: every node hangs its larger
    neighbours on its least neighbour, then its smaller ones. Each keeps
    connectivity and the number of edges never grows, so a path of n nodes takes
    about log n turns. Loops, repeated edges and nulls are ignored. A node's
    neighbours are never gathered in one place, so a hub may have any number.
    """
    edges = staged(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component-edges")
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_least(both, "b > a")
        edges = staged(_to_least(larger, None), "component-edges")
        now = _state(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
