import hashlib
import heapq
import random
import re

import numpy as np
import pytest

from churnlake.llm.conversation_repair import KINDS, repaired, tables

GOOD = re.compile(r"(s?(ua)+)?")


def cheapest(turns):
    """(cost, letters, repaired turns) by trying edits in order of cost and letters.

    ``turns`` has (role, text, must go, truncated). The queue is ordered by cost plus
    letters, so the first complete and well-formed edit is the wanted one.
    """
    queue, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, i, roles, out = heapq.heappop(queue)
        if i == len(turns) and GOOD.fullmatch(roles):
            return cost, letters, [(r, t) for r, t in out]
        # A start of a well-formed sequence is one that "ua" or "a" can complete.
        if not any(GOOD.fullmatch(roles + end) for end in ("", "a", "ua")) or (i, roles[-1:], roles[:1] == "s" and len(roles) == 1) in seen:
            continue
        seen.add((i, roles[-1:], roles[:1] == "s" and len(roles) == 1))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, letters + "I", i, roles + role[0], (*out, (role, ""))))
        if i < len(turns):
            role, text, must_go, truncated = turns[i]
            heapq.heappush(queue, (cost + 2, letters + "D", i + 1, roles, out))
            if not must_go:
                extra = 5 * truncated
                heapq.heappush(queue, (cost + extra, letters + "K", i + 1, roles + (role[:1] or "?"), (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 1 + extra, letters + "R", i + 1, roles + new[0], (*out, (new, text))))


def brute(turns):
    """The whole report of one conversation from its (turn, role, text) rows."""
    turns = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    seen, rows, counts = set(), [], [0, 0, 0]
    for _, role, text in turns:
        shown = text.rstrip(" \t\n\x0b\x0c\r")
        fault = 0 if not shown else 1 if (role, text) in seen else 2 if shown[-1] not in ".!?" else None
        seen.add((role, text))
        if fault is not None:
            counts[fault] += 1
        rows.append((role, text, fault in (0, 1), fault == 2))
    numbers = [t for t, *_ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, letters, out = cheapest(rows)
    return gaps, *counts, illegal, cost, letters, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


def test_costs_and_letters_equal_a_search():
    draw = random.Random(3)
    roles = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}
    for _ in range(1500):
        kinds = draw.choices(KINDS[1:], k=draw.randint(0, 11))
        cost, letters, _ = cheapest([(roles[k.lower()], "", k == "x", k.isupper()) for k in kinds])
        assert tables().repair(np.array([KINDS.index(k) for k in kinds], np.int64)) == (cost, letters), kinds


@pytest.mark.parametrize("seed", [1, 2])
def test_made_up_conversations(spark, seed):
    draw = random.Random(seed)
    # Turns made up for the test, many of them faulty.
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", None, "Yes.", "é. ", "Long. " * 300]
    rows = [
        (conv, draw.choice([None, i, i, i, 2 * i]), draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), draw.choice(texts), "x")
        for conv in range(150) for i in range(draw.choice([1, 2, 5, 9, 40]))
    ]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, conv string")
    want = {conv: brute([r[1:4] for r in rows if r[0] == conv]) for conv in range(150)}
    got = {r[0]: tuple(r)[1:] for r in repaired(frame).collect()}
    assert got == want


def test_odd_rows(spark):
    schema = "conv_id string, turn int, role string, text string"
    turns = spark.createDataFrame([(None, 1, "user", "Hi."), (None, 2, "assistant", "Hi."), ("b", None, None, None)], schema)
    every = spark.createDataFrame([(None,), ("b",), ("c",), ("c",)], "conv_id string")
    rows = {r.conv_id: r for r in repaired(turns, every).collect()}
    nothing = hashlib.sha256().hexdigest()
    assert (rows[None].audit, rows[None].cost) == ("KK", 0) and rows[None].repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:Hi.").hexdigest()
    assert tuple(rows["b"]) == ("b", 0, 1, 0, 0, 0, 2, "D", nothing) and tuple(rows["c"]) == ("c", 0, 0, 0, 0, 0, 0, "", nothing)
    assert len(rows) == 3 and repaired(turns.limit(0)).count() == 0
