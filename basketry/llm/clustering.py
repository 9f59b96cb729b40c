"""Clustering of embedding vectors around centroids, with few exact comparisons.

Distances obey Ptolemy's inequality: for a vector v, a centroid c and two fixed pivots p and s,
``d(v, c) * d(p, s) >= |d(v, p) * d(c, s) - d(v, s) * d(c, p)|``. The distances of vectors to
pivots are computed once and stored, those of centroids once a round. A centroid whose lower
bound is above the distance to one already compared is out; all others are compared exactly, in
whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.cluster import ship_package, stored
from basketry.llm.vectors import matrix, usable, whole_numbers

SLACK = 1e-9  # relative; rounding errors of the bounds are below a millionth of it
BLOCK = 4096


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two matrices of whole numbers."""
    return np.stack([((a - row) ** 2).sum(1) for row in b], 1)


@dataclass(frozen=True)
class Pivots:
    """Fixed vectors, and the pairs of them (places, and distance apart) that bounds are made from."""

    points: np.ndarray
    first: np.ndarray
    second: np.ndarray
    apart: np.ndarray

    @staticmethod
    def of(points: np.ndarray) -> Pivots:
        """Pair each point with the one farthest from it. Bounds are the tighter, the farther a pair is apart."""
        apart = np.sqrt(squared_distances(points, points))
        pairs = sorted({tuple(sorted((k, int(apart[k].argmax())))) for k in range(len(points)) if apart[k].max() > 0})
        first, second = np.array(pairs, int).reshape(-1, 2).T
        return Pivots(points, first, second, apart[first, second])

    def distances(self, x: np.ndarray) -> np.ndarray:
        return np.sqrt(squared_distances(x, self.points))

    def bounds(self, vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """Lower bounds of squared distances, from both sides' distances to the pivots. Never above the true ones."""
        best = np.zeros((len(vectors), len(centroids)))
        for p, s, apart in zip(self.first, self.second, self.apart, strict=True):
            a, b = np.outer(vectors[:, p], centroids[:, s]), np.outer(vectors[:, s], centroids[:, p])
            np.maximum(best, (np.abs(a - b) - SLACK * (a + b)) / apart, out=best)
        return best ** 2 * (1 - SLACK)


def nearest(x: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: Pivots) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's nearest centroid (the smaller number of equally near ones), its squared distance, and how many were compared."""
    bounds = pivots.bounds(to_pivots, pivots.distances(centroids))
    rows = np.arange(len(x))
    chosen = bounds.argmin(1)
    distance = ((x - centroids[chosen]) ** 2).sum(1)
    compared = len(x)
    for k, centroid in enumerate(centroids):
        left = rows[(bounds[:, k] <= distance) & (chosen != k)]
        found = ((x[left] - centroid) ** 2).sum(1)
        better = (found < distance[left]) | ((found == distance[left]) & (k < chosen[left]))
        chosen[left[better]], distance[left[better]] = k, found[better]
        compared += len(left)
    return chosen, distance, compared


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: Pivots) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            part = batch.slice(at, BLOCK)
            x = matrix(part.column(1), centroids.shape[1]).astype(np.int64)
            yield part.column(0), x, *nearest(x, matrix(part.column(2), len(pivots.points)), centroids, pivots)


def _to_pivots(batches: Iterator[pa.RecordBatch], pivots: Pivots) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = matrix(batch.column(1), pivots.points.shape[1]).astype(np.int64)
        yield pa.record_batch([*batch.columns, pa.array(list(pivots.distances(x)), pa.list_(pa.float64()))], names=["vec_id", "x", "to_pivots"])


def _sums(batches: Iterator[pa.RecordBatch], **fit) -> Iterator[pa.RecordBatch]:
    """Of each centroid with vectors in this partition: their number, at place -1, and their sum at each place."""
    k, width = fit["centroids"].shape
    found = np.zeros((k, width + 1), np.int64)
    for _, x, chosen, _, _ in _assigned(batches, **fit):
        for c in np.unique(chosen):
            own = x[chosen == c]
            found[c] += np.append(own.sum(0), len(own))
    used = np.flatnonzero(found[:, -1])
    yield pa.RecordBatch.from_pydict({"cluster": np.repeat(used, width + 1), "place": np.tile([*range(width), -1], len(used)),
                                      "total": found[used].ravel()})


def _places(batches: Iterator[pa.RecordBatch], **fit) -> Iterator[pa.RecordBatch]:
    for ids, _, chosen, distance, _ in _assigned(batches, **fit):
        yield pa.record_batch([ids, pa.array(chosen, pa.int32()), pa.array(distance, pa.int64())], names=["vec_id", "cluster", "distance"])


def cluster_vectors(vectors: DataFrame, *, clusters: int = 16, rounds: int = 3, length: int = 64, scale: int = 64, seed: int = 1,
                    vec_id: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, cluster, distance)`` for every usable vector, and the final centroids.

    A vector is usable if it has ``length`` entries, all of them finite; entries times ``scale`` are rounded
    down, and must be below 2 ** 27 for squared distances to be exact. The first centroids are the vectors with
    the smallest SHA-256 of ``seed:vec_id``. Each of ``rounds`` assigns all vectors and moves each centroid to the mean of
    its own, rounded down; one without vectors stays. With fewer vectors than ``clusters`` there are as many clusters as
    vectors, and an empty table gives an empty result. Vectors without an id are assigned but start no cluster,
    unless no vector has one.
    """
    ship_package(vectors.sparkSession)
    rows = (vectors.where(usable(vector, largest=2.0 ** 27 / scale) & (F.size(vector) == length))
            .select(F.col(vec_id).cast("long").alias("vec_id"), whole_numbers(vector, scale).alias("x")))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = rows.select("x", drawn.alias("drawn")).orderBy(F.asc_nulls_last("drawn"), "x").limit(clusters).collect()
    if any(r["drawn"] for r in start):
        start = [r for r in start if r["drawn"]]
    centroids = np.array([r["x"] for r in start], np.int64).reshape(-1, length)
    if not start:
        return vectors.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), centroids
    pivots = Pivots.of(centroids)
    points = stored(rows.mapInArrow(partial(_to_pivots, pivots=pivots), "vec_id long, x array<int>, to_pivots array<double>"), "pivot-distances")
    for _ in range(rounds):
        parts = points.mapInArrow(partial(_sums, centroids=centroids, pivots=pivots), "cluster long, place long, total long")
        totals = {(r["cluster"], r["place"]): r["total"] for r in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect()}
        centroids = np.array([[totals[k, j] // totals[k, -1] for j in range(length)] if (k, -1) in totals else list(old)
                              for k, old in enumerate(centroids)], np.int64)
    return points.mapInArrow(partial(_places, centroids=centroids, pivots=pivots), "vec_id long, cluster int, distance long"), centroids


def clustering_report(vectors: DataFrame, **settings) -> DataFrame:
    """Every vector's cluster, with the summed distances of the cluster and of all, and a digest of its centroid.

    ``settings`` are those of ``cluster_vectors``.
    """
    placed, centroids = cluster_vectors(vectors, **settings)
    placed = stored(placed, "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = [(k, inertia[k], sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
             for k, c in enumerate(centroids.tolist()) if k in inertia]
    table = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
