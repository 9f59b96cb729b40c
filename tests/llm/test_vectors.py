"""The operators on embedding vectors, against plain versions on small tables."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import clustering, neighbour_search, whitening

SCHEMA = "vec_id long, embedding array<float>, n int, part string"  # the last two clash with names the operators use
ODD = [None, [], [1.0, 2.0], [float("nan")] * 64, [float("inf")] + [0.0] * 63, [None] + [0.5] * 63, [1e30] + [0.0] * 63]


def table(spark, rows, first=0):
    return spark.createDataFrame([(first + k, None if v is None else list(map(lambda x: None if x is None else float(x), v)), 1, "x")
                                  for k, v in enumerate(rows)], SCHEMA)


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(4)
    made = (rng.normal(size=(700, 64)) * np.linspace(2, 0.3, 64) / 8).astype(np.float32)
    made[100:300] = made[7]  # a vector that fills much of the table
    return made


def test_added_directions_keep_the_spectrum_exact():
    rng = np.random.default_rng(0)
    for width, distinct in ((1, 5), (6, 3), (24, 400)):
        x = np.floor(rng.normal(size=(distinct, width)) * 50)[rng.integers(0, distinct, 500)]
        want = np.zeros((width, width))
        values, basis = np.zeros(width), np.eye(width)
        for row in x:
            values, basis = whitening.add_direction(values, basis, row, 0.5)
            want += 0.5 * np.outer(row, row)
        assert np.allclose(basis * values @ basis.T, want, rtol=0, atol=1e-11 * want.max())
        assert np.allclose(basis.T @ basis, np.eye(width), rtol=0, atol=1e-12) and (np.diff(values) >= 0).all()


def test_whitening_equals_a_plain_eigendecomposition(spark, points):
    rows = whitening.whitening_report(table(spark, [*points, *ODD])).collect()
    x = np.floor(points.astype(float) * 256).astype(int)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(rows) == 4 * len(points)
    sign = {}
    for r in rows:
        k, c = r["vec_id"], r["component"]
        want = (x[k] - total / n) @ vectors[:, -c] / np.sqrt(values[-c])
        assert (r["n"], r["deviation"]) == (n, ((n * x[k] - total) ** 2).sum())
        assert abs(r["explained"] / (values[-c] / values.sum()) - 1) < 1e-9 and r["identity_error"] < 1e-9
        assert abs(abs(r["whitened"]) - abs(want)) < 1e-7
        if abs(want) > 1e-3:
            assert sign.setdefault(c, r["whitened"] * want > 0) == (r["whitened"] * want > 0)


def test_whitening_without_variance(spark):
    rows = whitening.whitening_report(table(spark, [[1.0, 2.0]] * 3)).collect()
    assert {(r["component"], r["n"], r["whitened"], r["explained"], r["identity_error"]) for r in rows} == {(1, 1, 0, 0, 0), (2, 1, 0, 0, 0)}
    assert whitening.whitening_report(table(spark, [None, [float("nan")]])).collect() == []


def plain_clusters(x, clusters, rounds):
    start = sorted(range(len(x)), key=lambda k: hashlib.sha256(f"1:{k}".encode()).hexdigest())[:clusters]
    centroids = x[start]
    for turn in range(rounds + 1):
        distance = ((x[:, None] - centroids) ** 2).sum(2)
        own = distance.argmin(1)
        if turn < rounds:
            centroids = np.array([x[own == k].sum(0) // (own == k).sum() if (own == k).any() else c for k, c in enumerate(centroids)])
    return own, distance.min(1), centroids


def test_clusters_equal_brute_force(spark, points):
    x = np.floor(points.astype(float) * 64).astype(int)
    own, distance, centroids = plain_clusters(x, 16, 3)
    rows = clustering.clustering_report(table(spark, [*points, *ODD])).collect()
    assert len(rows) == len(points)
    for r in rows:
        k = r["vec_id"]
        assert (r["cluster"], r["distance"], r["inertia"]) == (own[k], distance[k], distance.sum())
        assert r["cluster_inertia"] == distance[own == own[k]].sum()
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[own[k]])).encode()).hexdigest()


def test_pivots_rule_out_centroids_but_never_the_nearest():
    rng = np.random.default_rng(1)
    middles = rng.integers(-900, 900, (12, 8))
    x = middles[rng.integers(0, 12, 3000)] + rng.integers(-9, 9, (3000, 8))
    pivots = clustering.Pivots.of(middles)
    chosen, distance, compared = clustering.nearest(x, pivots.distances(x), middles, pivots)
    plain = clustering.squared_distances(x, middles)
    assert (chosen == plain.argmin(1)).all() and (distance == plain.min(1)).all() and compared < 0.2 * plain.size
    assert (pivots.bounds(pivots.distances(x), pivots.distances(middles)) <= plain).all()


def test_clusters_of_few_vectors(spark):
    rows = clustering.clustering_report(table(spark, [[1.0] * 64, [1.0] * 64, [2.0] * 64])).collect()
    assert sorted((r["vec_id"], r["distance"], r["inertia"]) for r in rows) == [(0, 0, 0), (1, 0, 0), (2, 0, 0)]
    assert len({r["cluster"] for r in rows}) == 2
    assert clustering.clustering_report(table(spark, [None, [1.0]])).collect() == []


def plain_neighbours(x, queries, k=20):
    near = {}
    for q in queries:
        score = (x * x[q]).sum(1)
        near[q] = sorted((-s, c) for c, s in enumerate(score) if c != q)[:k]
    return near


@pytest.mark.parametrize("block_rows", [16384, 100])
def test_neighbours_are_found_and_scored_exactly(spark, points, block_rows):
    df = table(spark, [*points, *ODD[:-1], [0.0] * 64])
    found = neighbour_search.nearest_neighbours(df, F.col("vec_id") % 20 == 0, block_rows=block_rows).collect()
    want = plain_neighbours(points.astype(float), range(0, len(points), 20))
    got = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
    assert got.keys() == want.keys() and all(near == sorted(near) and len(near) == 20 for near in got.values())
    assert all(abs(s + points[q].astype(float) @ points[c].astype(float)) < 1e-12 for q, near in got.items() for s, c in near)
    assert sum(len({c for _, c in got[q]} & {c for _, c in want[q]}) for q in want) >= 0.9 * 20 * len(want)


def test_neighbours_in_all_parts_are_exact(spark, points):
    found = neighbour_search.nearest_neighbours(table(spark, points), F.col("vec_id") % 20 == 0, target=1.0, parts=1).collect()
    want = plain_neighbours(points.astype(float), range(0, len(points), 20))
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in found} == {(q, k, c) for q, near in want.items() for k, (_, c) in enumerate(near, 1)}


def test_neighbours_of_few_vectors(spark):
    search = lambda rows: neighbour_search.nearest_neighbours(table(spark, rows), F.col("vec_id") % 20 == 0).collect()
    assert [tuple(r) for r in search([[1.0, 0.0], [2.0, 1.0], [3.0, 0.0], None])] == [(0, 1, 2, 3.0), (0, 2, 1, 2.0)]
    assert search([[1.0]]) == search([None, None]) == search([[0.0]]) == []


def test_router_separates_groups_of_neighbours():
    rng = np.random.default_rng(2)
    x = np.eye(16)[rng.integers(0, 16, 4000)] * 3 + rng.normal(size=(4000, 16)) / 10
    router, probes = neighbour_search.fit_router(x, parts=16)
    assert probes <= 3 and np.bincount(router.part(x), minlength=16).max() < 1000
