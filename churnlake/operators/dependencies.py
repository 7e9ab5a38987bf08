"""Which columns of a table determine others, and with how many exceptions.

A set of columns X determines a column Y if rows equal in X are equal in Y. The number of
exceptions is the least number of rows to leave out for that: in each group of rows equal
in X, all rows but those of the most frequent value of Y.

The counts of all value combinations of a set answer this for each of its columns as Y.
Sets grow by one column at a time, and a set is only counted if a question about it is
still open, as what determines Y makes every larger set do so.

Most sets are far from determining anything, and a part of the rows shows it: leaving out
rows never adds exceptions, so a part with too many of them settles the question for the
whole table. Only sets that pass are counted over all rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Parts of the rows, one in so many, that are asked before the whole table.
PARTS = (32, 4)


def exceptions(rows: DataFrame, columns: Sequence[str], sets: Iterable[tuple[int, ...]]) -> dict[tuple[tuple[int, ...], int], int]:
    """(positions of X, position of Y) -> exceptions, for each column Y of each set, X being the others.

    All sets have the same size. Each row counts once per set, in one pass, and counts are
    combined before they are shuffled, so frequent values cost no task more. Null is a value.
    """
    sets = [list(s) for s in sets]
    if not sets:
        return {}
    size = len(sets[0])
    codes = F.array(*[F.xxhash64(F.col(c).isNull(), F.col(c)) for c in columns])
    entries = rows.select(codes.alias("codes")).select("codes", F.posexplode(F.lit(sets)).alias("set", "at"))
    keys = [f"v{i}" for i in range(size)]
    counts = entries.groupBy("set", *[F.get("codes", F.get("at", F.lit(i))).alias(k) for i, k in enumerate(keys)]).agg(F.count(F.lit(1)).alias("n"))
    # once per column as the dependent one, which gives up its place in the key
    roles = [F.struct(F.lit(i).alias("role"), F.array(*[F.col(k) for k in keys if k != keys[i]]).cast("array<long>").alias("x")) for i in range(size)]
    groups = counts.select("set", "n", F.inline(F.array(*roles))).groupBy("set", "role", "x").agg((F.sum("n") - F.max("n")).alias("n"))
    found = groups.groupBy("set", "role").agg(F.sum("n").alias("n")).collect()
    return {(tuple(c for i, c in enumerate(sets[r["set"]]) if i != r["role"]), sets[r["set"]][r["role"]]): r["n"] for r in found}


def sets_of(asked: Iterable[tuple[tuple[int, ...], int]]) -> list[tuple[int, ...]]:
    """The sets whose value counts answer these questions (positions of X, position of Y)."""
    return sorted({tuple(sorted((*x, y))) for x, y in asked})


def possible(
    rows: DataFrame, columns: Sequence[str], asked: set[tuple[tuple[int, ...], int]], most: float
) -> set[tuple[tuple[int, ...], int]]:
    """The questions that may have at most ``most`` exceptions over all rows; the others have more for certain."""
    for one_in in PARTS:
        part = rows.select(*columns).where(F.pmod(F.xxhash64(*columns), F.lit(one_in)) == 0)
        # Few rows with much work each.
        spread = part.repartition(rows.sparkSession.sparkContext.defaultParallelism)
        fewest = exceptions(spread, columns, sets_of(asked))
        asked = {question for question in asked if fewest.get(question, 0) <= most}
    return asked


def dependencies(
    rows: DataFrame, columns: Sequence[str], assumed: Sequence[tuple[str, str]] = (), largest: int = 2, tolerance: float = 0.01
) -> DataFrame:
    """(determinant, dependent, exceptions, determines) of the smallest determining sets, and of all ``assumed`` pairs.

    X determines Y if the exceptions are at most ``tolerance`` of the rows. Names in
    ``determinant`` are comma-joined in the order of ``columns``; it is empty where Y is
    constant. ``rows`` is read several times per size of set, so give a stored table. An
    empty table gives no rows.
    """
    total, places = rows.count(), range(len(columns))
    always = {((columns.index(x),), columns.index(y)) for x, y in assumed}
    decided: dict[int, list[set[int]]] = {y: [] for y in places}
    listed = []
    for size in range(largest + 1 if total else 0):
        is_open = lambda x, y: not any(smaller <= set(x) for smaller in decided[y])
        asked = {(x, y) for x in combinations(places, size) for y in places if y not in x and (is_open(x, y) or (x, y) in always)}
        asked = possible(rows, columns, asked - always, tolerance * total) | (asked & always)
        found = exceptions(rows, columns, sets_of(asked))
        new = [(x, y, found[x, y], is_open(x, y) and found[x, y] <= tolerance * total) for x, y in sorted(asked)]
        for x, y, n, smallest in new:
            if smallest:
                decided[y].append(set(x))
            if smallest or (x, y) in always:
                listed.append((",".join(columns[c] for c in x), columns[y], n, n <= tolerance * total))
    return rows.sparkSession.createDataFrame(listed, "determinant string, dependent string, exceptions long, determines boolean")
