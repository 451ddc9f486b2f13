"""Exact k-means on whole numbers, with distances skipped by Ptolemy's inequality.

For any vector x, centroid c and pivots p and s, d(x, c) d(p, s) >= |d(x, p) d(c, s) - d(x, s) d(c, p)|.
The distances from the vectors to the pivots never change, so they are stored with the vectors
once; each round then has a lower bound for every centroid from a few products. Only centroids
whose bound lies below the best distance found are measured, in whole numbers.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormgrid.session import materialize

SLACK = 1e-12  # allowance for rounding in the bounds, as a share of the products
MOST = 1 << 27  # size of a component up to which squared distances of a few hundred components fit 64 bits
ROWS_AT_ONCE = 4096


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(-1)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of every vector to every pivot."""
    return np.sqrt(np.stack([_squared(vectors, p) for p in pivots], 1).astype(float))


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For every vector and centroid a distance that the real one is not below."""
    from_centroids, apart = pivot_distances(centroids, pivots), pivot_distances(pivots, pivots)
    bound = np.zeros((len(to_pivots), len(centroids)))
    for p, s in itertools.combinations(range(len(pivots)), 2):
        if apart[p, s]:
            a, b = to_pivots[:, p, None] * from_centroids[:, s], to_pivots[:, s, None] * from_centroids[:, p]
            bound = np.maximum(bound, (np.abs(a - b) - SLACK * (a + b)) / apart[p, s])
    return bound


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector (ties: the smallest) and the squared distance."""
    bound = lower_bounds(to_pivots, centroids, pivots)
    first, rows = bound.argmin(1), np.arange(len(vectors))
    distance = np.full(bound.shape, np.iinfo(np.int64).max)
    distance[rows, first] = best = _squared(vectors, centroids[first])
    for k, centroid in enumerate(centroids):
        open_ = np.flatnonzero((bound[:, k] ** 2 * (1 - SLACK) <= best) & (first != k))
        distance[open_, k] = near = _squared(vectors[open_], centroid)
        best[open_] = np.minimum(best[open_], near)
    cluster = distance.argmin(1)
    return cluster, distance[rows, cluster]


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The k vectors whose `seed:id` has the smallest SHA-256, in that order; all, if there are fewer."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = vectors.filter("id is not null").orderBy(key, "vector").limit(k).select("vector").collect()
    return np.array([r["vector"] for r in rows], np.int64)


def k_means(vectors: DataFrame, centroids: np.ndarray, rounds: int) -> DataFrame:
    """`id`, `cluster`, `distance`, `cluster_inertia`, `inertia` and `centroid` of every vector.

    `vectors` has `id` (long) and `vector` (array of long), all of the length of the given first
    centroids. Each round assigns every vector to the nearest centroid and moves each centroid to
    the floored mean of its vectors; one without vectors stays. After the last round the vectors are
    assigned once more. `distance` is squared, and the inertias are its sums over the cluster and
    over all. Repeated rows count each, and so do rows with a null id. No vectors give no rows.
    Components beyond MOST raise an error, as their distances would not fit 64 bits.
    """
    spark, pivots, size = vectors.sparkSession, centroids, centroids.shape[-1]
    if not len(centroids):
        return spark.createDataFrame([], "id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                matrix = part.column("vector").flatten().to_numpy().reshape(-1, size)
                if np.abs(matrix).max() > MOST:
                    raise ValueError(f"a component is larger than {MOST}")
                rows = [x.tobytes() for x in matrix.astype(np.int32)]
                cached = [x.tobytes() for x in pivot_distances(matrix, pivots)]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(rows, pa.binary()), pa.array(cached, pa.binary())], ["id", "vector", "to_pivots"])

    def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                matrix = np.frombuffer(b"".join(part.column("vector").to_pylist()), np.int32).reshape(-1, size).astype(np.int64)
                cached = np.frombuffer(b"".join(part.column("to_pivots").to_pylist())).reshape(len(matrix), -1)
                yield part.column("id"), matrix, *nearest(matrix, cached, centroids, pivots)

    stored = materialize(vectors.select("id", "vector").mapInArrow(prepare, "id long, vector binary, to_pivots binary"), "clustering")
    for _ in range(rounds):
        moved = _means(stored, assigned, centroids)
        if (moved == centroids).all():
            break  # further rounds would change nothing
        centroids = moved

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    placed = materialize(stored.mapInArrow(place, "id long, cluster int, distance long"), "clustering")
    inertia = {r["cluster"]: r["inertia"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(k, n, sum(inertia.values()), centroids[k].tolist()) for k, n in inertia.items()]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return placed.join(F.broadcast(clusters), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")  # one row for each centroid


def _means(stored: DataFrame, assigned, centroids: np.ndarray) -> np.ndarray:
    """The floored mean of each centroid's vectors. A task sends one sum for each centroid and component."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, matrix, cluster, _ in assigned(batches, centroids):
            count += np.bincount(cluster, minlength=len(centroids))
            for k in np.unique(cluster):
                total[k] += matrix[cluster == k].sum(0)
        used = np.flatnonzero(count)
        width = centroids.shape[1]
        columns = (np.repeat(used, width), np.tile(np.arange(width), len(used)), total[used].ravel(), np.repeat(count[used], width))
        yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in columns], ["cluster", "component", "total", "count"])

    sums = stored.mapInArrow(add_up, "cluster long, component long, total long, count long")
    moved = centroids.copy()
    for row in sums.groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("count").alias("count")).collect():
        moved[row["cluster"], row["component"]] = row["total"] // row["count"]
    return moved
