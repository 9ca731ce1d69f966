"""Centroid clustering of vectors in whole numbers, so that every run gives the same clusters.

The nearest centroid comes from a threshold search.  Each dimension lists the
centroids in order of their value there, and the search walks outward from a
vector's own value in all dimensions at once.  Centroids that it meets are
compared with the vector in full.  Those it has not met are at least as far
away as the places reached in all dimensions together, so it stops as soon as
these are farther than the best centroid met.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probescope.session import stored

SCALE = 1024
DIMENSIONS = 64
CLUSTERS = 8
ROUNDS = 10
#: Largest component, in either direction, whose squared distances fit a 64-bit number.
_LIMIT = 2 ** 27
_AT_ONCE = 2048


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (the first of several) and its squared distance."""
    n, dims = vectors.shape
    k = len(centroids)
    order = np.argsort(centroids, axis=0, kind="stable")
    # Values in order, between two that lie farther away than any other.
    far = np.full((1, dims), 2 ** 30)
    values = np.vstack([-far, np.take_along_axis(centroids, order, 0), far])
    order = np.vstack([order[:1], order, order[:1]])
    above = 1 + np.array([np.searchsorted(values[1:-1, d], vectors[:, d]) for d in range(dims)]).reshape(dims, n).T
    below = above - 1
    column = np.arange(dims)
    best = np.full(n, np.iinfo(np.int64).max)
    cluster = np.full(n, k)
    met = np.zeros((n, k), bool)
    left = np.arange(n)
    for _ in range(k):
        x, up, down = vectors[left], above[left], below[left]
        upward = values[up, column] - x <= x - values[down, column]
        at = np.where(upward, up, down)
        fresh = np.zeros((len(left), k), bool)
        fresh[np.arange(len(left))[:, None], order[at, column]] = True
        row, centroid = np.nonzero(fresh & ~met[left])
        met[left] |= fresh
        distance = ((x[row] - centroids[centroid]) ** 2).sum(1)
        for c in range(k):
            some = centroid == c
            rows, near = left[row[some]], distance[some]
            closer = (near < best[rows]) | (near == best[rows]) & (c < cluster[rows])
            best[rows[closer]], cluster[rows[closer]] = near[closer], c
        frontier = ((x - values[at, column]) ** 2).sum(1)
        above[left], below[left] = up + upward, down - ~upward
        left = left[frontier <= best[left]]  # one as far as the best may still have a smaller number
        if not len(left):
            break
    return cluster, best


def _vectors(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy()
    return values.reshape(len(column), -1)


def _assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vectors`` with their cluster and its distance."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _AT_ONCE):
                part = batch.slice(at, _AT_ONCE)
                found = nearest(_vectors(part.column("vector")), centroids)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found[0], pa.int32()), pa.array(found[1])],
                                                 ["id", "cluster", "distance"])

    id_type = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "vector").mapInArrow(run, f"id {id_type}, cluster int, distance bigint")


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floored mean of their vectors; one without vectors stays."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, _AT_ONCE):
                part = _vectors(batch.column("vector").slice(at, _AT_ONCE))
                cluster, _ = nearest(part, centroids)
                counts += np.bincount(cluster, minlength=len(centroids))
                np.add.at(sums, cluster, part)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(centroids))), pa.array(counts), pa.array(sums.tolist())],
                                         ["cluster", "rows", "sums"])

    parts = vectors.select("vector").mapInArrow(run, "cluster bigint, rows bigint, sums array<bigint>")
    totals = (parts.select("cluster", "rows", F.posexplode("sums").alias("dimension", "sum"))
              .groupBy("cluster", "dimension").agg(F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum"), F.sum("rows").alias("rows")))
    moved = centroids.copy()
    for r in totals.where("rows > 0").collect():  # one row for each component of each centroid
        moved[r.cluster, r.dimension] = int(r.sum) // r.rows
    return moved


def _whole(vector: Column, scale: int) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def cluster_vectors(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", clusters: int = CLUSTERS,
                    rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """One row per vector: ``(id, cluster, distance, cluster_inertia, inertia, centroid_sha256)``.

    Components are multiplied by ``scale`` and floored, and all further work
    is exact.  Only vectors with ``dimensions`` components, none of them null
    or non-finite, are kept.  The first centroids are the vectors whose ids
    have the smallest hashes (of rows that share an id, the smaller vector
    first; rows without an id last), so fewer vectors than ``clusters`` make
    fewer clusters.  Repeated rows count each time, a vector as near to two
    centroids belongs to the first, and an empty table gives an empty result.
    A component of 2^27 or more after scaling is an error.
    """
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = (rows.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
            .where((F.size(vector) == dimensions) & finite).select("id", _whole(vector, scale).alias("vector")))
    too_large = F.exists(vector, lambda x: F.abs(x) >= _LIMIT)
    kept = stored(kept.withColumn("vector", F.when(too_large, F.raise_error(F.lit("a vector has too large a component")))
                                  .otherwise(vector)), "whole-vectors")
    order = F.sha2(F.concat(F.lit("3:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if first else 0):
        centroids = _moved(kept, centroids)
    found = stored(_assigned(kept, centroids), "clusters")
    inertia = stored(found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")), "inertia")
    texts = F.array(*[F.lit(",".join(map(str, c))) for c in centroids.tolist()], F.lit(""))
    of_cluster = inertia.withColumn("inertia", F.lit(inertia.agg(F.sum("cluster_inertia")).first()[0]).cast("bigint"))
    return (found.join(F.broadcast(of_cluster), "cluster")  # one row for each centroid
            .select(F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia",
                    F.sha2(F.get(texts, "cluster"), 256).alias("centroid_sha256")))
