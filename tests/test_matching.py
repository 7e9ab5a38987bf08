"""Matching of ids agrees with comparing every pair."""

import datetime as dt
import random

from churnlake.operators import matching
from churnlake.operators.matching import match_people
from churnlake.session import staged


def one_error(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        off = [i for i in range(len(a)) if a[i] != b[i]]
        return len(off) == 1 or len(off) == 2 and off[1] == off[0] + 1 and a[off[0]] == b[off[1]] and a[off[1]] == b[off[0]]
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute(rows):
    plain = [r[0].replace(" ", "").replace("\t", "").lower() for r in rows]
    month = [None if r[3] is None else r[3].year * 12 + r[3].month - r[4] for r in rows]
    near = lambda i, j: month[i] == month[j] if None in (month[i], month[j]) else abs(month[i] - month[j]) <= 1
    same = lambda i, j: (rows[i][1] or "-").lower() == (rows[j][1] or "-").lower() and rows[i][2] == rows[j][2] and near(i, j)
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if plain[i] and plain[j] and (plain[i] == plain[j] or one_error(plain[i], plain[j]) and same(i, j)):
                a, b = root[i], root[j]
                root = [b if r == a else r for r in root]
    groups = {}
    for r, row in zip(root, rows):
        groups.setdefault(r, []).append(row[0])
    return {row[0]: (min(groups[r]), len(groups[r])) for r, row in zip(root, rows)}


def test_matches_brute_force(spark):
    """The ids are made up; a small alphabet makes chains and near misses frequent."""
    draw = random.Random(5)
    ids = {"".join(draw.choices("ab1", k=draw.randint(1, 7))) for _ in range(250)}
    ids |= {i.upper() for i in list(ids)[:20]} | {f" {i[:1]} {i[1:]}" for i in list(ids)[:20]} | {"", "\t", " \t"}
    long = "".join(draw.choices("xyz", k=64))
    ids |= {long, long + "x", long[1:], long[:31] + "q" + long[31:], long[1::-1] + long[2:], long[:-2] + long[:-3:-1], long[:30] + "qq" + long[30:]}
    rows = [
        (i, draw.choice(["Male", "male", "Female", None]), draw.choice([0, 1, None]), draw.choice([dt.datetime(2025, 1, 31), dt.datetime(2025, 3, 1), None]), draw.randint(0, 4))
        for i in sorted(ids)
    ]
    df = spark.createDataFrame(rows, "customerID string, gender string, SeniorCitizen int, snapshot_at timestamp_ntz, tenure int")
    got = match_people(df).collect()
    assert len(got) == len(rows) and {r.customerID: (r.person_id, r.ids) for r in got} == brute(rows)
    alike = [(i, "Male", 0, dt.datetime(2025, 1, 1), 3) for i in sorted(ids)]
    assert {r.customerID: (r.person_id, r.ids) for r in match_people(spark.createDataFrame(alike, df.schema)).collect()} == brute(alike)
    assert match_people(df.limit(0)).count() == 0


def test_only_ids_with_a_neighbour_are_paired(spark, monkeypatch):
    """The ids are made up: two are one error apart, the others are far from all."""
    kept = {}

    def keep(rows, purpose):
        kept[purpose] = rows
        return staged(rows, purpose)

    monkeypatch.setattr(matching, "staged", keep)
    ids = ["0001-ABCDE", "0001-ABCDF", "9452-QQRTZ", "7777-MNOPW"]
    df = spark.createDataFrame([(i, "Male", 0, dt.datetime(2025, 1, 1), 3) for i in ids], "customerID string, gender string, SeniorCitizen int, snapshot_at timestamp_ntz, tenure int")
    assert {r.customerID: r.ids for r in match_people(df).collect()} == dict(zip(ids, (2, 2, 1, 1)))
    assert {r.id for r in kept["shared"].select("id").distinct().collect()} == {"0001-abcde", "0001-abcdf"}
