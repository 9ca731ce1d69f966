"""Linked vectors against comparing all of them."""

from __future__ import annotations

import numpy as np
import pytest

from probescope.llm.embedding_duplicates import near_duplicate_vectors
from probescope.llm.small_world import SmallWorld
from tests.test_components import components_of

SCHEMA = "vec_id bigint, embedding array<float>, label int, n_links string, part int, vector string"


def unit(vectors):
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def clustered(seed, n, dims=24):
    """Vectors on their own, loose groups near the threshold and one dense group."""
    rng = np.random.default_rng(seed)
    alone = rng.normal(size=(n, dims))
    loose = np.repeat(rng.normal(size=(n // 10, dims)), 5, 0) + rng.normal(size=(n // 10 * 5, dims)) * 0.27
    dense = rng.normal(size=dims) + rng.normal(size=(n // 3, dims)) * 0.05
    return rng.permutation(unit(np.vstack([alone, loose, dense])))


@pytest.mark.parametrize("n", [1, 2, 17, 70, 3000])
def test_graph_finds_what_is_near(n):
    vectors = clustered(n, n) if n > 30 else unit(np.random.default_rng(n).normal(size=(n, 24)))
    graph = SmallWorld.build(vectors)
    graph.widen(0.93)
    found = np.zeros((len(vectors), len(vectors)), bool)
    for rows, nodes, cosines in graph.neighbours(vectors, 0.93):
        assert (cosines >= 0.93).all()
        found[rows, nodes] = True
    near = vectors @ vectors.T >= 0.9301
    assert (found & near).sum() >= 0.97 * near.sum()


def slow_links(rows, threshold):
    """Number of links and smallest linked id of each row, comparing all rows of a label."""
    def usable(vector, label):
        return label is not None and bool(vector) and all(x is not None and np.isfinite(x) for x in vector) and any(vector)

    links = []
    for i, (_, a, la) in enumerate(rows):
        for j, (_, b, lb) in enumerate(rows):
            if i != j and usable(a, la) and usable(b, lb) and la == lb and len(a) == len(b):
                x, y = np.array(a, np.float32).astype(float), np.array(b, np.float32).astype(float)
                if x @ y / np.sqrt(x @ x) / np.sqrt(y @ y) >= threshold:
                    links.append((i, j))
    parts = components_of(links + [(i, i) for i in range(len(rows))])
    smallest = {}
    for i, row in enumerate(rows):
        ids = [x for x in (row[0], smallest.get(parts[i])) if x is not None]
        smallest[parts[i]] = min(ids, default=None)
    return sorted(((row[0], sum(a == i for a, _ in links), smallest[parts[i]]) for i, row in enumerate(rows)), key=str)


@pytest.mark.parametrize("shard_rows", [8192, 40])
def test_links_on_odd_rows(spark, shard_rows):
    """Copies, hot labels, missing values, zeros, odd lengths and sizes near the ends of the number range."""
    base = clustered(5, 90).tolist()
    rows = [(i, v, 1 if i % 3 else i % 2 + 2) for i, v in enumerate(base)]
    rows += [(500 + i, base[0], 2) for i in range(20)] + [(500, base[0], 2), (None, base[0], 2), (None, [1.0, 9.0], 7)]
    rows += [(600, None, 1), (601, [], 1), (602, [0.0] * 24, 1), (603, [1.0, None], 1), (604, [float("nan")] * 24, 1),
             (605, [float("inf")] * 24, 1), (606, base[1], None), (607, base[1], None), (608, [1.0, 2.0], 1),
             (609, [2.0, 4.0], 1), (610, [1e38, 2e38], 1), (611, [1e-38, 2e-38], 1), (612, [5.0], 1), (613, [-5.0], 1)]
    table = spark.createDataFrame([(*row, "x", 1, "y") for row in rows], SCHEMA)
    result = near_duplicate_vectors(table, shard_rows=shard_rows).collect()
    assert sorted(((r.vec_id, r.n_links, r.component_id) for r in result), key=str) == slow_links(rows, 0.93)
    assert all(r.kept == (r.vec_id == r.component_id) for r in result)


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
