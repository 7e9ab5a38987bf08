"""Hidden churn cells agree with a plain-Python version of the rule."""

from collections import defaultdict
from itertools import combinations

import pytest

from churnlake.operators.disclosure import churn_cells, hide_small
from churnlake.plans.reports import churn_cube
from churnlake.plans.silver import silver_frame

ATTRIBUTES = ["Contract", "InternetService", "PaymentMethod", "IsSenior"]


def brute(rows, attributes, smallest=10):
    """{(level, values): subscribers, or None where hidden}."""
    size = defaultdict(int)
    for row in rows:
        for n in range(len(attributes) + 1):
            for level in combinations(attributes, n):
                size[level, tuple(row[a] for a in level)] += 1
    lines = defaultdict(list)
    for level, values in size:
        known = dict(zip(level, values))
        for a in attributes:
            rest = tuple((b, known[b]) for b in level if b != a)
            lines[a, rest].append(((level, values), a in known, known.get(a)))
    hidden = {c for c, n in size.items() if n < smallest}
    while True:
        new = set()
        for cells in lines.values():
            if sum(c in hidden for c, _, _ in cells) == 1:
                parts = [(size[c], v is None, v if v is None else str(v), c) for c, part, v in cells if part and c not in hidden]
                totals = [c for c, part, _ in cells if not part and c not in hidden]
                new |= {min(parts, key=lambda p: p[:2] + (p[2] or "",))[3]} if parts else set(totals)
        if not new:
            return {c: None if c in hidden else n for c, n in size.items()}
        hidden |= new


def shown(df, attributes):
    out = {}
    for r in df.collect():
        level = tuple(filter(None, r.level.split(",")))
        assert all(r[a] is None for a in attributes if a not in level)
        assert r.hidden == (r.subscribers is None) and (not r.hidden or r.churned is r.labelled is r.churn_rate is None)
        out[level, tuple(r[a] for a in level)] = r.subscribers
    return out


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_cube_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = silver_frame(spark, data_dir).select(*ATTRIBUTES).collect()
    want = brute(rows, ATTRIBUTES)
    assert shown(churn_cube(spark, data_dir), ATTRIBUTES) == want and None in want.values()


def test_ties_nulls_and_no_rows(spark):
    # Made-up groups: one of 3, two of 12 and one of 12 without a value.
    rows = [("a", "x", "Yes")] * 3 + [("b", "x", "No")] * 12 + [("c", "y", None)] * 12 + [(None, "y", "No")] * 12
    df = spark.createDataFrame(rows, "p string, q string, Churn string")
    got = shown(hide_small(churn_cells(df, ["p", "q"]), ["p", "q"]), ["p", "q"])
    assert got == brute([{"p": p, "q": q} for p, q, _ in rows], ["p", "q"])
    assert got[("p",), ("b",)] is None and got[("p",), (None,)] == 12
    assert hide_small(churn_cells(df.limit(0), ["p", "q"]), ["p", "q"]).count() == 0
