import hashlib
import math

import numpy as np
import pytest

from churnlake.llm.ptolemaic_clusters import clustered, embedding_clusters, lower_bounds, nearest, squared, to_pivots


def brute(rows, k=40, rounds=5, dimensions=64):
    """(id, cluster, distance) and centroids by comparing every vector with every centroid."""
    kept = [(i, [math.floor(256 * float(x)) for x in v]) for i, v in rows if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:k]]
    for n in range(rounds + 1):
        assigned = [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for _, v in kept]
        for j in range(len(centroids)) if n < rounds else ():
            own = [v for (_, v), (_, a) in zip(kept, assigned) if a == j]
            centroids[j] = [sum(c) // len(own) for c in zip(*own)] if own else centroids[j]
    return [(i, j, d) for (i, _), (d, j) in zip(kept, assigned)], centroids


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_whole_table(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding").collect()]
    members, centroids = brute(rows)
    sums = {j: sum(d for _, c, d in members if c == j) for _, j, _ in members}
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    want = [(i, j, d, sums[j], sum(sums.values()), hashes[j]) for i, j, d in members]
    assert sorted(map(tuple, embedding_clusters(spark, data_dir).collect())) == sorted(want)


def test_bounds_never_exceed_distances():
    draw = np.random.default_rng(4)
    pivots = draw.integers(-300, 300, (8, 5))
    pivots[3] = pivots[2]
    x, c = draw.integers(-300, 300, (500, 5)), np.concatenate([draw.integers(-300, 300, (20, 5)), pivots])
    apart = np.sqrt(squared(pivots[::2], pivots[1::2]))
    exact = np.sqrt(((x[:, None] - c) ** 2).sum(axis=2))
    assert (lower_bounds(to_pivots(x, pivots), to_pivots(c, pivots), apart) <= exact).all()
    cluster, distance = nearest(x, to_pivots(x, pivots), c, pivots)
    assert (cluster == exact.argmin(axis=1)).all() and (distance == np.rint(exact.min(axis=1) ** 2)).all()


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(1, None), (2, []), (3, [1.0]), (4, [nan, 1.0]), (5, [None, 1.0]), (6, [inf, 0.0]), (7, [0.0, 0.0, 0.0])]
    good = [(10 + i, v) for i, v in enumerate([[0.0, 0.0]] * 5 + [[1.0, -0.001], [1.0, 1.0], [-3.0, 2.5], [-3.0, 2.5], [1.0, 1.0]])]
    frame = spark.createDataFrame([(i, v, "x") for i, v in odd + good], "vec_id long, embedding array<double>, id string")
    for k in (1, 3, 40):
        members, centroids = clustered(frame, k=k, dimensions=2)
        want, means = brute(good, k=k, dimensions=2)
        assert sorted(map(tuple, members.collect())) == sorted(want) and centroids.tolist() == means
    assert clustered(frame.limit(0), dimensions=2)[0].count() == 0
    unnamed = spark.createDataFrame([(None, [1.0, 2.0])] * 3, "vec_id long, embedding array<double>")
    assert [tuple(r) for r in clustered(unnamed, dimensions=2)[0].collect()] == [(None, 0, 0)] * 3
