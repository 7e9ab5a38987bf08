"""Dependencies between columns agree with a plain-Python count."""

from collections import Counter, defaultdict
from itertools import combinations

from churnlake.operators import dependencies as module
from churnlake.operators.dependencies import dependencies
from churnlake.plans.reports import dependency_audit
from churnlake.plans.silver import silver_frame
from churnlake.schema import ADDON_COLUMNS


def brute(rows, columns, assumed, tolerance=0.01):
    out, decided = {}, defaultdict(list)
    values = {c: [r[c] for r in rows] for c in columns}
    for size in range(3):
        for x in combinations(columns, size):
            for y in columns:
                known = any(smaller < set(x) for smaller in decided[y])
                asked = size == 1 and (x[0], y) in assumed
                if y in x or known and not asked:
                    continue
                most = {}
                for (*key, _), n in Counter(zip(*[values[c] for c in x], values[y])).items():
                    most[tuple(key)] = max(n, most.get(tuple(key), 0))
                n = len(rows) - sum(most.values())
                holds = n <= tolerance * len(rows)
                if holds and not known:
                    decided[y].append(set(x))
                if holds and not known or asked:
                    out[",".join(x), y] = (n, holds)
    return out


def test_small_tables(spark):
    # Made-up rows: b follows from a but for one row, c from a and d together, e never changes.
    rows = [(i % 5, (i % 5) // 2 if i else 9, (i % 5 + i % 7) % 4 or None, i % 7, "e") for i in range(150)]
    df = spark.createDataFrame(rows, "a int, b int, c int, d int, e string")
    got = dependencies(df, df.columns, [("d", "b"), ("a", "e")])
    want = brute(df.collect(), df.columns, [("d", "b"), ("a", "e")])
    assert {(r[0], r[1]): (r[2], r[3]) for r in got.collect()} == want
    assert want["", "e"] == (0, True) and want["a", "b"] == (1, True) and want["a,d", "c"] == (0, True) and not want["d", "b"][1]
    assert dependencies(df.limit(0), df.columns, [("d", "b")]).count() == 0


def test_silver_columns(spark, sf0001):
    rows = silver_frame(spark, sf0001).drop("customerID", "MonthlyCharges", "TotalCharges", "loaded_at")
    order = [c for c in rows.columns if c not in ("Churn", "file_id", "snapshot_at", "IsSenior")] + ["Churn", "file_id", "snapshot_at", "IsSenior"]
    want = brute(rows.collect(), order, [("Contract", "PaperlessBilling"), *[("InternetService", c) for c in ADDON_COLUMNS]])
    assert {(r[0], r[1]): (r[2], r[3]) for r in dependency_audit(spark, sf0001).collect()} == want


def test_only_likely_sets_are_counted_over_all_rows(spark, monkeypatch):
    # Made-up rows: c is a and b together, everything else is independent.
    df = spark.range(6000).selectExpr("hash(id, 1) % 5 AS a", "hash(id, 2) % 5 AS b", "hash(id, 1) % 5 * 10 + hash(id, 2) % 5 AS c", *[f"hash(id, {i}) % 4 AS d{i}" for i in range(3, 7)]).cache()
    counted, count = [], module.exceptions

    def noted(rows, columns, sets):
        sets = list(sets)
        counted.append(rows.count() * len(sets))
        return count(rows, columns, sets)

    monkeypatch.setattr(module, "exceptions", noted)
    got = {(r[0], r[1]) for r in dependencies(df, df.columns).collect()}
    assert got == {("c", "a"), ("c", "b"), ("a,b", "c")}
    # Counting every set over all rows takes 63 passes: 7 + 21 + 35.
    assert sum(counted) < 20 * df.count()
