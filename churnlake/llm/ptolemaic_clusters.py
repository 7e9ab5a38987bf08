"""Clusters of integer vectors around centroids, with Ptolemaic lower bounds.

For any four points, Ptolemy's inequality gives

    d(x, c) >= |d(x, p) d(c, q) - d(x, q) d(c, p)| / d(p, q)

With fixed pivots p and q, the distances of every vector to them are computed once and
stored beside it, and those of the few centroids once per round. A centroid whose bound
lies above the distance to a centroid already known can't be the nearest, so most are
never compared. Bounds are rounded down by more than floating point can err; the
remaining centroids are compared in exact integers, so the result doesn't depend on
which pivots are taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.staging import staged
from churnlake.sources.tables import read_table

DIMENSIONS = 64
SCALE = 256
CLUSTERS = 40
ROUNDS = 5
SEED = "2"
#: Pivot pairs; each costs a bound for every vector and centroid.
PAIRS = 6
#: Vectors compared at once.
GROUP = 8192
#: Components up to this size keep squared distances over a thousand dimensions within a long.
LARGEST = 1 << 25
#: Share by which a bound may be too high through rounding; that of its few operations is below 1e-14.
SLACK = 1e-12


def usable(vector: str, dimensions: int) -> Column:
    """True for arrays with the right number of components, none null or not finite."""
    return F.coalesce((F.size(vector) == dimensions) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact squared distances of equally many vectors, pair by pair."""
    gap = x.astype(np.int64) - y
    return np.einsum("ij,ij->i", gap, gap)


def to_pivots(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of vectors to the pivots."""
    return np.sqrt(np.stack([squared(x, p).astype(np.float64) for p in pivots], axis=1)) if len(pivots) else np.empty((len(x), 0))


def lower_bounds(x: np.ndarray, c: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """No more than the distance of each vector to each centroid, from their distances to pivots.

    Pivots 2i and 2i + 1 form a pair; ``apart`` holds the distance within each pair.
    """
    best = np.zeros((len(x), len(c)))
    for i, gap in enumerate(apart.tolist()):
        if gap:
            there = x[:, 2 * i, None] * c[:, 2 * i + 1]
            back = x[:, 2 * i + 1, None] * c[:, 2 * i]
            np.maximum(best, (np.abs(there - back) - SLACK * (there + back)) / gap, out=best)
    return best * (1 - SLACK)


def nearest(x: np.ndarray, to_pivot: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and its squared distance."""
    apart = np.sqrt(squared(pivots[::2], pivots[1::2]).astype(np.float64))
    bounds = lower_bounds(to_pivot, to_pivots(centroids, pivots), apart)
    cluster = bounds.argmin(axis=1)
    least = squared(x, centroids[cluster])
    for j, centroid in enumerate(centroids):
        left = np.flatnonzero((bounds[:, j] <= np.sqrt(least.astype(np.float64)) * (1 + SLACK)) & (cluster != j))
        distance = squared(x[left], centroid)
        nearer = (distance < least[left]) | ((distance == least[left]) & (j < cluster[left]))
        cluster[left[nearer]], least[left[nearer]] = j, distance[nearer]
    return cluster, least


VECTORS = "id long, vector binary, to_pivots binary"


def scaled_vectors(rows: DataFrame, pivots: np.ndarray, scale: int, dimensions: int) -> DataFrame:
    """Every vector as 32-bit integers floor(scale * x), with its distances to the pivots."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = integers(batch.column("vector"), scale, dimensions)
                yield pa.RecordBatch.from_arrays([batch.column("id"), as_binary(x.astype("<i4")), as_binary(to_pivots(x, pivots))], names=["id", "vector", "to_pivots"])

    return staged(rows.mapInArrow(convert, VECTORS), "vectors")


def integers(vectors: pa.Array, scale: int, dimensions: int) -> np.ndarray:
    """floor(scale * x) of equally long arrays without nulls."""
    x = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(x) and np.abs(x).max() > LARGEST:
        raise ValueError(f"a component lies beyond {LARGEST}, so that distances might not fit into a long")
    return x.astype(np.int64).reshape(len(vectors), dimensions)


def as_binary(table: np.ndarray) -> pa.Array:
    """Each row of a table as bytes."""
    return pa.array([row.tobytes() for row in table], pa.binary())


def from_binary(column: pa.Array, dtype: str, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), width)


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, vectors, clusters, squared distances) of a task's vectors, a group at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, GROUP):
            part = batch.slice(start, GROUP)
            x = from_binary(part.column("vector"), "<i4", centroids.shape[1])
            yield part.column("id"), x, *nearest(x, from_binary(part.column("to_pivots"), "<f8", len(pivots)), centroids, pivots)


def moved(vectors: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean; one without vectors stays."""
    k, dimensions = centroids.shape

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = np.zeros(k, np.int64), np.zeros((k, dimensions), np.int64)
        for _, x, cluster, _ in _assigned(batches, centroids, pivots):
            order = np.argsort(cluster, kind="stable")
            own, starts = np.unique(cluster[order], return_index=True)
            sums[own] += np.add.reduceat(x[order].astype(np.int64), starts, axis=0)
            count += np.bincount(cluster, minlength=k)
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(k), "n": count, "sums": pa.array(list(sums), pa.list_(pa.int64()))})

    # Exact for any number of rows: a long could overflow beyond 2^38 of them.
    each = [F.sum(F.get("sums", F.lit(i)).cast("decimal(38,0)")).alias(f"s{i}") for i in range(dimensions)]
    totals = vectors.mapInArrow(total, "cluster long, n long, sums array<long>").groupBy("cluster").agg(F.sum("n").alias("n"), *each)
    new = centroids.copy()
    for row in totals.where("n > 0").collect():
        new[row.cluster] = [int(row[f"s{i}"]) // row.n for i in range(dimensions)]
    return new


def clustered(
    rows: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE, seed: str = SEED,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """(id, cluster, distance) of every usable vector, and the final centroids.

    Vectors of another length, or with a null or non-finite component, are left out.
    The rest become integers floor(scale * x). The first centroids are the ``k`` vectors
    with the least SHA-256 of ``seed:id``; fewer vectors give fewer clusters, and none
    an empty result. Each round assigns every vector to its nearest centroid by squared
    distance, the lower number in a tie, and moves centroids to the floor of their mean.
    Vectors with equal or null ids are each kept; nulls come last in the draw of the
    first centroids. Only the centroids and one sum for each are ever held by the driver.
    Components beyond 2^25 after scaling raise an error, as distances might not fit.
    """
    vectors = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where(usable("vector", dimensions))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(drawn.asc_nulls_last(), "vector").limit(k).collect()
    centroids = integers(pa.array([r.vector for r in first], pa.list_(pa.float64())), scale, dimensions)
    pivots = centroids[: min(2 * PAIRS, len(centroids) // 2 * 2)].copy()
    stored = scaled_vectors(vectors, pivots, scale, dimensions)
    for _ in range(rounds if first else 0):
        centroids = moved(stored, centroids, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _assigned(batches, centroids, pivots):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], names=["id", "cluster", "distance"])

    return staged(stored.mapInArrow(assign, "id long, cluster int, distance long"), "clusters"), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, how far it lies from its centroid, and how tight the clusters are."""
    members, centroids = clustered(read_table(spark, data_dir, "embeddings"))
    sums = {r.cluster: int(r.s) for r in members.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    # One row per cluster.
    clusters = spark.createDataFrame(
        [(i, sums[i], sum(sums.values()), h) for i, h in enumerate(hashes) if i in sums], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    )
    return members.join(F.broadcast(clusters), "cluster").select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
