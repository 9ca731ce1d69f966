"""Clusters against plain whole-number arithmetic."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from probescope.llm.centroids import cluster_vectors, nearest

SCHEMA = "vec_id bigint, embedding array<float>, label int, cluster string, distance int, vector string"


@pytest.mark.parametrize("k, spread", [(1, 5), (3, 2), (8, 3), (40, 50)])
def test_nearest(k, spread):
    """Small ranges of values make many ties."""
    rng = np.random.default_rng(k)
    vectors, centroids = rng.integers(-spread, spread, (500, 6)), rng.integers(-spread, spread, (k, 6))
    distances = ((vectors[:, None] - centroids) ** 2).sum(2)
    cluster, distance = nearest(vectors, centroids)
    assert (cluster == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def slow_clusters(rows, k, rounds, dims):
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    hashed = sorted((i is None, hashlib.sha256(f"3:{i}".encode()).hexdigest() if i is not None else "", v) for i, v in kept)
    centroids = [v for _, _, v in hashed[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for j in range(len(centroids)):
            mine = [v for (_, v), (_, c) in zip(kept, found) if c == j]
            if mine:
                centroids[j] = [sum(x) // len(mine) for x in zip(*mine)]
    found = assign()
    inertia = [sum(d for d, c in found if c == j) for j in range(len(centroids))]
    return sorted(((i, c, d, inertia[c], sum(inertia), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
                   for (i, _), (d, c) in zip(kept, found)), key=str)


@pytest.mark.parametrize("n", [0, 3, 300])
def test_clusters_on_odd_rows(spark, n):
    """Missing ids, vectors and components, other lengths, repeated rows, and ids that several vectors share."""
    rng = np.random.default_rng(n)
    rows = [(i, (rng.normal(size=5) + i % 4).round(2).tolist()) for i in range(n)]
    rows += rows[:20] + [(i, [0.5] * 5) for i in range(n // 3)] + ([(None, [0.25] * 5)] if n else [])
    odd = [(1, None), (2, []), (3, [1.0, None, 1.0, 1.0, 1.0]), (4, [float("nan")] * 5), (5, [float("inf")] * 5), (6, [1.0] * 6)]
    table = spark.createDataFrame([(*r, 1, "x", 2, "y") for r in rows + odd], SCHEMA)
    result = cluster_vectors(table, dimensions=5, rounds=4).collect()
    assert sorted(map(tuple, result), key=str) == slow_clusters(rows + odd, 8, 4, 5)
