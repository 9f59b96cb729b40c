"""Whitening of embedding vectors, by an eigendecomposition that grows with every vector.

Each partition keeps the eigenvalues and eigenvectors of its vectors' scatter matrix and
updates them with one vector after the other: a change of rank one, whose new eigenvalues
are the roots of a secular equation. The partitions' spectra are then merged, again by
changes of rank one. The result is exact up to rounding, and a last pass over all vectors
takes the rounding away (Rayleigh-Ritz: the covariance in the basis found is decomposed once
more).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.cluster import ship_package, stored
from basketry.llm.vectors import LARGEST, common_length, fold, matrix, usable, whole_numbers

SPECTRUM = "n long, total array<long>, values array<double>, basis array<double>"
ROUNDING = 8 * np.finfo(float).eps


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of ``1 + sum(weights / (poles - x)) = 0``, one above each pole.

    ``poles`` ascend and differ, ``weights`` are positive. Also returns ``poles[j] - root[i]``
    at ``[j, i]``, which keeps its precision where a root is close to a pole.
    """
    n, at = len(poles), np.arange(len(poles))
    above = np.append(poles[1:], poles[-1] + weights.sum())
    width = above - poles
    middle = 1 + (weights[:, None] / (poles[:, None] - (poles + width / 2))).sum(0)
    late = middle < 0  # the root is in the upper half
    nearest = np.where(late, above, poles)
    nearest[-1] = poles[-1]
    low, high = np.where(late, -width / 2, 0.0), np.where(late, 0.0, width / 2)
    if late[-1]:
        low[-1], high[-1] = width[-1] / 2, width[-1] * (1 + ROUNDING)
    shift, lower = poles[:, None] - nearest, at[:, None] <= at
    x = (low + high) / 2
    for _ in range(100):
        gap = shift - x
        terms = weights[:, None] / gap
        value, slopes = 1 + terms.sum(0), terms / gap
        done = np.abs(value) <= ROUNDING * n * (1 + np.abs(terms).sum(0))
        if done.all():
            break
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        slope, left = slopes.sum(0), np.where(lower, slopes, 0).sum(0)
        # The next guess solves the equation with only the two poles beside the root, and all others held fast.
        p, q = gap[at, at], gap[np.minimum(at + 1, n - 1), at]
        a, b = (p + q) * value - p * q * slope, p * q * value
        c = value - p * left - q * (slope - left)
        with np.errstate(all="ignore"):
            root = np.sqrt(np.abs(a * a - 4 * b * c))
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
            step[-1] = p[-1] + p[-1] ** 2 * slope[-1] / (value[-1] - p[-1] * slope[-1])
            guess = x + step
        x = np.where(done, x, np.where((guess > low) & (guess < high), guess, (low + high) / 2))
    return nearest + x, shift - x


def add_direction(values: np.ndarray, basis: np.ndarray, direction: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors after ``weight * direction * direction'`` is added to their matrix."""
    z = np.sqrt(weight) * (direction @ basis)
    size = np.sqrt(z @ z)
    small = ROUNDING * max(values[-1], size * size)
    if size * size <= small:
        return values, basis
    basis = basis.copy()
    # Deflation. Of equal eigenvalues' vectors, one can be turned towards the new direction; the others stay as they are.
    if (values[1:] - values[:-1] <= small).any():
        for group in np.split(np.arange(len(values)), np.flatnonzero(values[1:] - values[:-1] > small) + 1):
            length = np.sqrt(z[group] @ z[group])
            if len(group) > 1 and length > 0:
                mirror = z[group].copy()
                mirror[-1] += np.copysign(length, mirror[-1])
                mirror /= np.sqrt(mirror @ mirror)
                basis[:, group] -= 2 * np.outer(basis[:, group] @ mirror, mirror)
                z[group] -= 2 * (z[group] @ mirror) * mirror
    moved = np.flatnonzero(np.abs(z) * size > small)
    poles, weights = values[moved], z[moved] ** 2
    roots, gap = secular_roots(poles, weights)
    # Eigenvectors of slightly changed weights, for which the roots found are exact: they are orthogonal to full precision.
    n = len(poles)
    others = np.where(np.arange(n)[None, :] < np.arange(n)[:, None], poles[None, :], np.append(poles[1:], 0.0)[None, :]) - poles[:, None]
    others[:, -1] = 1.0
    exact = np.copysign(np.sqrt(np.abs((gap / others).prod(1))), z[moved])
    turn = exact[:, None] / gap
    basis[:, moved] = basis[:, moved] @ (turn / np.sqrt((turn * turn).sum(0)))
    values = values.copy()
    values[moved] = roots
    order = np.argsort(values, kind="stable")
    return values[order], basis[:, order]


def _spectrum(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    n, total, values, basis = 0, np.zeros(width, np.int64), np.zeros(width), np.eye(width)
    for batch in batches:
        for x in matrix(batch.column(0), width).astype(np.int64):
            if n:
                values, basis = add_direction(values, basis, x - total / n, n / (n + 1))
            n, total = n + 1, total + x
    if n:
        yield pa.RecordBatch.from_pydict({"n": [n], "total": [total], "values": [values], "basis": [basis.ravel()]})


def merge_spectra(a: dict, b: dict) -> dict:
    """The spectrum of the vectors of both."""
    values, basis = np.array(a["values"]), np.reshape(a["basis"], (len(a["values"]), -1))
    for value, direction in zip(b["values"], np.reshape(b["basis"], basis.shape).T, strict=True):
        if value > 0:
            values, basis = add_direction(values, basis, direction, value)
    apart = np.array(b["total"]) / b["n"] - np.array(a["total"]) / a["n"]
    values, basis = add_direction(values, basis, apart, a["n"] * b["n"] / (a["n"] + b["n"]))
    return {"n": a["n"] + b["n"], "total": np.add(a["total"], b["total"]).tolist(), "values": values.tolist(), "basis": basis.ravel().tolist()}


def _scatter(batches: Iterator[pa.RecordBatch], centre: np.ndarray, basis: np.ndarray) -> Iterator[pa.RecordBatch]:
    found = np.zeros((basis.shape[1],) * 2)
    for batch in batches:
        y = (matrix(batch.column(0), len(centre)) - centre) @ basis
        found += y.T @ y
    yield pa.RecordBatch.from_pydict({"products": [found.ravel()]})


def _add(a: dict, b: dict) -> dict:
    return {"products": np.add(a["products"], b["products"]).tolist()}


@dataclass(frozen=True)
class Whitening:
    """Principal components of ``n`` vectors of whole numbers that sum up to ``total``.

    ``components`` has a column for each, by falling variance (``values``), ``explained`` each one's share
    of all variance. ``identity_error`` is the largest entry of the whitened vectors' covariance minus the identity.
    """

    scale: int
    n: int
    total: np.ndarray
    values: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float

    @property
    def projection(self) -> np.ndarray:
        """Maps centred vectors to whitened ones. Components without variance give 0."""
        known = self.values > 0
        return self.components * np.where(known, 1 / np.sqrt(np.where(known, self.values, 1.0)), 0.0)


def fit_whitening(vectors: DataFrame, *, vector: str = "embedding", components: int | None = None, scale: int = 256) -> Whitening | None:
    """Learn the ``components`` of largest variance (default: all) from every distinct vector.

    Entries are multiplied by ``scale`` and rounded down, so that sums are exact. Vectors that are NULL, have
    entries that are NULL, not finite or beyond four million, or another length than most, take no part. ``None``
    if no vector is left.
    """
    rows = vectors.where(usable(vector, largest=LARGEST))
    width = common_length(rows, vector)
    if not width:
        return None
    ship_package(vectors.sparkSession)
    # Copies meet before the shuffle, so a vector that fills the table costs a row for each task.
    points = stored(rows.where(F.size(vector) == width).select(whole_numbers(vector, scale).alias("x")).distinct(), "distinct-vectors")
    tasks = max(vectors.sparkSession.sparkContext.defaultParallelism, points.count() // 50_000)
    found = fold(points.repartition(tasks).mapInArrow(partial(_spectrum, width=width), SPECTRUM), merge_spectra)
    n, total = found["n"], np.array(found["total"])

    def covariance(basis: np.ndarray) -> np.ndarray:
        parts = points.mapInArrow(partial(_scatter, centre=total / n, basis=basis), "products array<double>")
        return np.reshape(fold(parts, _add)["products"], (basis.shape[1],) * 2) / n

    basis = np.reshape(found["basis"], (width, width))
    inside = covariance(basis)
    values, turn = np.linalg.eigh(inside)
    order = np.argsort(-values)[:components]
    variance = np.trace(inside)
    values = np.where(values[order] > ROUNDING * width * variance, values[order], 0.0)
    made = Whitening(scale, n, total, values, basis @ turn[:, order], values / variance if variance > 0 else values, 0.0)
    error = np.abs(covariance(made.projection) - np.diag((values > 0).astype(float))).max()
    return Whitening(**{**made.__dict__, "identity_error": float(error)})


def _whiten(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    width, projection = len(model.total), model.projection
    for batch in batches:
        x = matrix(batch.column(1), width).astype(np.int64)
        largest = model.n * int(np.abs(x).max(initial=0)) + int(np.abs(model.total).max())
        exact = np.int64 if largest ** 2 * width < 2 ** 63 else object  # Python's integers where 64 bits might not do
        deviation = ((x.astype(exact) * model.n - model.total.astype(exact)) ** 2).sum(1)
        yield pa.RecordBatch.from_pydict({
            "vec_id": batch.column(0), "deviation": pa.array([int(v) if v < 2 ** 63 else None for v in deviation], pa.int64()),
            "whitened": pa.array(list((x - model.total / model.n) @ projection), pa.list_(pa.float64()))})


def whiten(vectors: DataFrame, model: Whitening, *, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(vec_id, deviation, whitened array<double>)`` for every row whose vector can take part in a fit.

    ``deviation`` is the exact sum of ``(n * x - total) ** 2`` over the dimensions of the whole-numbered
    vector ``x``, and NULL where that exceeds 64 bits.
    """
    ship_package(vectors.sparkSession)
    return (vectors.where(usable(vector, largest=LARGEST) & (F.size(vector) == len(model.total)))
            .select(F.col(vec_id).cast("long").alias("vec_id"), whole_numbers(vector, model.scale).alias("x"))
            .mapInArrow(partial(_whiten, model=model), "vec_id long, deviation long, whitened array<double>"))


def whitening_report(vectors: DataFrame, *, components: int = 4) -> DataFrame:
    """One row for each vector and component: its whitened value, with what the fit says of the component.

    A table without any usable vector gives no row; fewer dimensions than ``components`` give fewer rows.
    """
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit_whitening(vectors, components=components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], columns)
    share = F.array(*map(F.lit, model.explained.tolist()))
    return (whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    share[F.col("place")].alias("explained"), F.lit(model.identity_error).alias("identity_error")))
