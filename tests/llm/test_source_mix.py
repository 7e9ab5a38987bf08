from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from churnlake.llm.source_mix import document_mix, in_mixed_order, mix, schedule


@pytest.mark.parametrize("weights", [
    {"a": 1}, {"a": 1, "b": 1, "c": 1}, {"a": 0.7, "b": 0.2, "c": 0.0996, None: 0.0004}, {f"s{i}": 1 / (i + 1) for i in range(50)},
    {"a": 1e6, "b": 3.3e-1, "c": 2 / 3}, {"a": 0.9996, "b": 0.0004},
])
def test_no_source_is_ever_a_block_off_its_weight(weights):
    given = schedule(weights, {s: 60_000 if s in ("a", "s0") else 1 for s in weights})
    exact = [Fraction(w) for w in weights.values()]
    assert len(given) >= 60_000
    slots = np.arange(1, len(given) + 1)
    for k, weight in enumerate(exact):
        off = np.cumsum(given == k) - slots * float(weight / sum(exact))
        assert abs(off).max() < 1 + 1e-6


def test_blocks_grow_where_slots_would_be_too_many(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], "x" * 10) for i in range(400)], "doc_id long, source string, text string")
    mixed, _ = mix(docs, {"a": 1, "b": 1}, block_chars=1, max_slots=20)
    slots = Counter(r.slot for r in mixed.collect())
    assert sum(slots.values()) == 400 and set(slots) == set(range(20))


def test_mix_meets_weights_and_uses_every_row(spark):
    rows = [(i, "big" if i % 4 else "small", "x" * (50 + i % 100), "s") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, slot string")
    mixed, order = mix(docs, {"big": 1, "small": 1, "absent": 5}, block_chars=2000)
    assert order == ["_slot", "place", "turn"] and mixed.columns == [*docs.columns, *order]
    got = mixed.orderBy(*order).collect()
    assert {r.doc_id for r in got} == set(range(4000))
    turns = Counter(r.doc_id for r in got if r.source == "big")
    assert set(turns.values()) == {1}
    chars = Counter()
    for r in got:
        chars[r.source] += len(r.text)
        assert abs(chars["big"] - chars["small"]) < 2 * 2000 + 2 * 150


def test_odd_rows(spark):
    rows = [(1, None, "a"), (1, None, "a"), (2, "x", None), (3, "x", ""), (None, "", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    key = lambda r: tuple(map(str, r))
    assert sorted(in_mixed_order(docs).collect(), key=key) == sorted(rows, key=key)
    assert in_mixed_order(docs.limit(0)).count() == 0
    assert in_mixed_order(docs, {"x": 1}).count() == 2


def test_whole_table(spark, sf001):
    rows = document_mix(spark, sf001).collect()
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id").collect()
    assert {r.doc_id for r in rows} == {d.doc_id for d in docs}
    assert len({(r.doc_id, r.turn) for r in rows}) == len(rows)
