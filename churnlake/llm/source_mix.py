"""Mixing sources to target weights.

Each source's documents are put in random order and cut into blocks of equal size.
The mix gives out slots, one block each. A source of weight w should have had w * t
blocks after t slots; its i-th block may start no earlier than slot floor((i - 1) / w)
and must be done by slot ceil(i / w). Taking, slot by slot, the released block with
the earliest deadline meets all deadlines, so no source is ever a whole block off its
weight.

Windows are computed from the exact weights in whole numbers, so nothing adds up over a
long mix. The driver schedules blocks, not documents, and their number is bounded: where
a corpus would need more slots, its blocks grow. A source that runs out before the
largest has been used once starts again: every document appears at least once, and small
sources as often as their weight asks for.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.llm.staging import staged, unused
from churnlake.sources.tables import read_table

#: Characters in a block, unless the mix would then take more than so many slots.
BLOCK_CHARS = 200_000
MAX_SLOTS = 2_000_000
#: Without given weights, a source weighs as its size to this power, which favours small sources, and
#: at least this share of all (or a quarter of an equal share, if that is less).
TEMPER = 0.8
LEAST_SHARE = 0.001
#: Bits of a document's random place by which a source is cut for its running sizes.
RANGE_BITS = 10


def schedule(weights: Mapping[str | None, float], blocks: Mapping[str | None, int]) -> np.ndarray:
    """The number of the source that gets each slot, by earliest deadline among released blocks.

    Sources are numbered in the order of ``weights``. The schedule ends when each has had its ``blocks``.
    """
    exact = [Fraction(w) for w in weights.values()]
    periods = [(sum(exact) / w).as_integer_ratio() for w in exact]  # slots from one block to the next
    left = [blocks[s] for s in weights]
    given, unfinished = [0] * len(left), sum(n > 0 for n in left)
    waiting = [(0, k) for k in range(len(left))]  # (release, source)
    ready: list[tuple[int, int]] = []  # (deadline, source)
    slots: list[int] = []
    while unfinished:
        while waiting and waiting[0][0] <= len(slots):
            k = heapq.heappop(waiting)[1]
            over, under = periods[k]
            heapq.heappush(ready, (-(-(given[k] + 1) * over // under), k))
        k = heapq.heappop(ready)[1]
        slots.append(k)
        given[k] += 1
        unfinished -= given[k] == left[k]
        over, under = periods[k]
        heapq.heappush(waiting, (given[k] * over // under, k))
    return np.array(slots, dtype=np.int32)


def _plan(spark: SparkSession, weights: Mapping[str | None, float], counts: Mapping[str | None, int], columns: list[str]) -> DataFrame:
    """(source, block, slot, turn): when each block is used, one row per slot."""
    given = schedule(weights, counts)
    order = np.argsort(given, kind="stable")
    own = given[order]
    number = np.arange(len(own)) - np.searchsorted(own, own)
    count = np.array([counts[s] for s in weights], dtype=np.int64)[own]
    sources = pa.array(list(weights), pa.string()).take(pa.array(own))
    parts = [sources, pa.array(number % count), pa.array(order.astype(np.int64)), pa.array(number // count)]
    # Written, so that Spark knows its size and sends it to all executors only if it is small.
    return staged(spark.createDataFrame(pa.table(parts, names=columns)), "mix-plan")


def mix(
    docs: DataFrame, weights: Mapping[str | None, float] | None = None, block_chars: int = BLOCK_CHARS, max_slots: int = MAX_SLOTS,
    id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
) -> tuple[DataFrame, list[str]]:
    """All rows with columns that give their order in the mix, and the names of these columns.

    The columns are the slot, the place within the source's order, and the round in
    which the source is used; underscores are put before their names where the rows
    have such columns. Sources without a weight, or with one of 0 or less, are left
    out; a weight too small for one block in ``max_slots`` is an error. A null source is a source; null and empty texts count as one character.
    """
    slot, place, turn, size = (unused(docs, n) for n in ("slot", "place", "turn", "size"))
    part, own, at, before, block = (unused(docs, f"mix_{n}") for n in ("part", "source", "range", "before", "block"))
    rows = docs.withColumn(size, F.greatest(F.coalesce(F.length(text_col), F.lit(1)), F.lit(1)).cast("long"))
    totals = {r[0]: r[1] for r in rows.groupBy(source_col).agg(F.sum(size)).collect()}
    if weights is None:
        weights = {s: n**TEMPER for s, n in totals.items()}
        least = sum(weights.values()) * min(LEAST_SHARE, 0.25 / max(len(weights), 1))
        weights = {s: max(w, least) for s, w in weights.items()}
    used = {s: weights[s] for s in sorted(totals, key=lambda s: (s is not None, s or "")) if weights.get(s, 0) > 0}
    whole = sum(map(Fraction, used.values()))
    if rare := [s for s in used if Fraction(used[s]) * max_slots < whole]:
        raise ValueError(f"sources that would get less than one block in {max_slots} slots: {rare}")
    block_chars = max(block_chars, ceil(max((totals[s] * whole / Fraction(used[s]) for s in used), default=0) / max_slots))
    plan = _plan(docs.sparkSession, used, {s: -(-totals[s] // block_chars) for s in used}, [own, block, slot, turn])

    draw = F.xxhash64(id_col, F.lit("mix"))
    rows = rows.withColumn(place, draw).withColumn(part, F.shiftrightunsigned(place, 64 - RANGE_BITS))
    by_part = rows.groupBy(F.col(source_col).alias(own), F.col(part).alias(at)).agg(F.sum(size).alias(before))
    earlier = F.sum(before).over(Window.partitionBy(own).orderBy(at).rowsBetween(Window.unboundedPreceding, -1))
    starts = by_part.select(own, at, F.coalesce(earlier, F.lit(0)).alias(before))
    within = F.sum(size).over(Window.partitionBy(source_col, part).orderBy(place, id_col).rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn(place, F.coalesce(within, F.lit(0)))
    rows = rows.join(starts, rows[source_col].eqNullSafe(starts[own]) & (rows[part] == starts[at]))
    rows = rows.withColumn(place, F.col(place) + F.col(before)).drop(own, at, before, part, size)
    rows = rows.join(plan, rows[source_col].eqNullSafe(plan[own]) & (F.floor(rows[place] / block_chars) == plan[block]))
    return rows.select(*docs.columns, slot, place, turn), [slot, place, turn]


def in_mixed_order(docs: DataFrame, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """The rows in the order of the mix, with their own columns; written files keep this order."""
    rows, order = mix(docs, weights)
    return rows.orderBy(*order).select(*docs.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document stands in a mix of all sources: its slot, its place in its source, and the source's turn."""
    rows, _ = mix(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return rows.drop("text")
