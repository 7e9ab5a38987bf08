"""Revenue moves and forecasts agree with plain-Python versions."""

from collections import defaultdict

import pytest

from churnlake.plans.reports import churn_survival_curve, revenue_bridge, revenue_forecast
from churnlake.plans.silver import silver_frame
from churnlake.operators.history import per_snapshot
from churnlake.sources.tables import subscriber_rows


def left(churn):
    return (churn or "").strip(" ").lower() == "yes"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_bridge_follows_every_subscriber(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    states = defaultdict(dict)
    for r in per_snapshot(subscriber_rows(spark, data_dir)).select("customerID", "snapshot_at", "MonthlyCharges", "Churn").orderBy("snapshot_at").collect():
        states[r.customerID][r.snapshot_at.year * 12 + r.snapshot_at.month - 1] = (r.MonthlyCharges, left(r.Churn))
    first, last = min(min(s) for s in states.values()), max(max(s) for s in states.values())
    want = {m: defaultdict(float) for m in range(first, last + 1)}
    for months in states.values():
        before, ever, state = None, False, None
        for m in want:
            state = (*months[m], True) if m in months else state and (*state[:2], False)
            now = state[0] if state and (state[2] or not state[1]) else None
            if now is not None:
                want[m]["closing"] += now
                want[m]["subscribers"] += 1
            if before is None and now is not None:
                want[m]["returned" if ever else "added"] += now
            elif before is not None and now is None:
                want[m]["lost"] += before
            elif now is not None:
                want[m]["raised" if now > before else "lowered"] += abs(now - before)
            before, ever = now, ever or now is not None
    rows = revenue_bridge(spark, data_dir).orderBy("month").collect()
    assert [r.month.year * 12 + r.month.month - 1 for r in rows] == list(want)
    opening = 0
    for r, w in zip(rows, want.values()):
        for name in ("added", "returned", "raised", "lowered", "lost", "closing", "subscribers"):
            assert r[name] == pytest.approx(w[name], abs=1e-5), (r, name)
        assert r.opening == pytest.approx(opening, abs=1e-5)
        opening = r.closing


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_forecast_follows_the_survival_curve(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    curve = defaultdict(dict)
    for r in churn_survival_curve(spark, data_dir).collect():
        curve[r.Contract][r.tenure] = r.survival
    at = lambda c, t: max(((k, s) for k, s in curve[c].items() if k <= t), default=(0, 1.0))[1]
    want = defaultdict(lambda: [0.0, 0.0])
    for r in silver_frame(spark, data_dir).select("Contract", "tenure", "MonthlyCharges", "Churn").collect():
        for h in range(1, 13) if not left(r.Churn) else ():
            now = at(r.Contract, r.tenure)
            chance = at(r.Contract, r.tenure + h) / now if now else 0.0
            want[r.Contract, h][0] += chance
            want[r.Contract, h][1] += chance * r.MonthlyCharges
    got = {(r.Contract, r.months_ahead): [r.expected_subscribers, r.expected_revenue] for r in revenue_forecast(spark, data_dir).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)
