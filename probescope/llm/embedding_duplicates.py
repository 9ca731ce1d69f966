"""Near-duplicate embeddings: vectors of one label whose cosine reaches a threshold.

Each label's distinct vectors are dealt at random into shards of bounded size,
and every shard gets a small-world graph.  Every shard is searched for the
vectors of all shards of its label, each pair of shards in a task of its own.
A task returns how many links each vector has and one vector that stands for
its connected part, so links are counted but never listed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probescope.llm import storage
from probescope.llm.arrow import spread
from probescope.llm.small_world import SmallWorld
from probescope.operators.components import connected_components
from probescope.session import run_folder, stored

THRESHOLD = 0.93
#: Vectors of one graph.  A task holds two shards and a table of one byte for each pair between them.
SHARD_ROWS = 8192
_ROWS_AT_ONCE = 256
_PAIRS_AT_ONCE = 65_536
_SHARD = ["label", "components", "shard"]


def _write_shard(folder: str, rows: pa.Table, threshold: float) -> str:
    """Build the graph of one shard and write it to a file of its own."""
    rows = rows.sort_by("node").take(np.random.default_rng(len(rows)).permutation(len(rows)))
    vectors = np.array(rows["vector"].combine_chunks().flatten(), np.float64).reshape(len(rows), -1)
    vectors /= np.abs(vectors).max(1, keepdims=True)  # so that squares stay within range
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = SmallWorld.build(vectors.astype(np.float32))
    graph.widen(threshold)
    name, file = storage.create(folder, ".graph")
    with file:
        for part in [np.array([graph.width, len(graph.layers)]), np.array(rows["node"]), np.array(rows["copies"]), vectors,
                     *graph.layers]:
            np.lib.format.write_array(file, part)
    return name


def _read_shard(name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, SmallWorld]:
    """Nodes, their numbers of copies, their vectors and the graph."""
    with storage.read(name) as file:
        width, layers = np.lib.format.read_array(file)
        nodes, copies, vectors = (np.lib.format.read_array(file) for _ in range(3))
        graph = [np.lib.format.read_array(file) for _ in range(layers)]
    return nodes, copies, vectors, SmallWorld(vectors.astype(np.float32), graph, int(width))


def _links(queries: np.ndarray, vectors: np.ndarray, graph: SmallWorld, threshold: float) -> np.ndarray:
    """Whether each query is linked with each vector.

    The graph compares in single precision; whatever comes so near to the
    threshold that this can't decide is compared again in double precision.
    """
    linked = np.zeros((len(queries), len(vectors)), bool)
    margin = 2.0 ** -21 * max(8, vectors.shape[1])
    for row, node, cosine in graph.neighbours(queries.astype(np.float32), threshold - margin):
        sure = cosine >= threshold + margin
        linked[row[sure], node[sure]] = True
        row, node = row[~sure], node[~sure]
        for at in range(0, len(row), _PAIRS_AT_ONCE):
            some = slice(at, at + _PAIRS_AT_ONCE)
            linked[row[some], node[some]] = np.einsum("ij,ij->i", queries[row[some]], vectors[node[some]]) >= threshold
    return linked


def _parts(linked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and columns of each connected part of a table of links."""
    rows_left, columns_left = linked.any(1), linked.any(0)
    for start in np.flatnonzero(rows_left):
        if not rows_left[start]:
            continue
        rows, columns, reached = [], [], np.array([start])
        while len(reached):
            rows_left[reached] = False
            rows.append(reached)
            near = np.zeros(linked.shape[1], bool)
            for some in np.split(reached, range(_ROWS_AT_ONCE, len(reached), _ROWS_AT_ONCE)):
                near |= linked[some].any(0)
            near = np.flatnonzero(near & columns_left)
            columns_left[near] = False
            columns.append(near)
            again = np.zeros(len(linked), bool)
            for some in np.split(near, range(_ROWS_AT_ONCE, len(near), _ROWS_AT_ONCE)):
                again |= linked[:, some].any(1)
            reached = np.flatnonzero(again & rows_left)
        yield np.concatenate(rows), np.concatenate(columns)


def _search(one: str, two: str, threshold: float) -> Iterator[pa.RecordBatch]:
    """Number of links and part of each vector of two shards (or of one with itself) that has any."""
    nodes, copies, vectors, _ = _read_shard(one)
    others, their_copies, their_vectors, graph = _read_shard(two)
    linked = _links(vectors, their_vectors, graph, threshold)
    if one == two:
        linked |= linked.T
        np.fill_diagonal(linked, False)
    count, their_count = np.zeros(len(nodes), np.int64), np.zeros(len(others), np.int64)
    for at in range(0, len(nodes), _ROWS_AT_ONCE):
        some = slice(at, at + _ROWS_AT_ONCE)
        count[some] = linked[some] @ their_copies
        their_count += copies[some] @ linked[some]
    part, their_part = nodes.copy(), others.copy()
    for rows, columns in _parts(linked):
        part[rows] = their_part[columns] = min(nodes[rows].min(), others[columns].min())
    found = [(nodes, count, part)] if one == two else [(nodes, count, part), (others, their_count, their_part)]
    for columns in found:
        some = columns[1] > 0
        yield pa.RecordBatch.from_arrays([pa.array(c[some]) for c in columns], ["node", "links", "part"])


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: only finite components, one of them not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists(vector, lambda x: x != 0)


def linked_vectors(distinct: DataFrame, threshold: float = THRESHOLD, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``(node, links, part)`` of vectors with links, a row for each pair of shards that has some.

    ``distinct`` has ``(node, label, vector, copies)``.  ``links`` counts the
    linked vectors with their copies; ``part`` is a node of the same component.
    """
    folder = run_folder(distinct.sparkSession, "vector-graphs")
    nodes = distinct.withColumn("components", F.size("vector"))
    sizes = nodes.groupBy("label", "components").agg(F.ceil(F.count("*") / shard_rows).alias("shards"))
    dealt = (nodes.join(stored(sizes, "label-sizes"), ["label", "components"])
             .withColumn("shard", F.pmod(F.xxhash64("node"), F.col("shards"))))

    def build(key, rows):
        shard = {name: pa.array([value.as_py()], value.type) for name, value in zip([*_SHARD, "shards"], key)}
        return pa.table({**shard, "file": [_write_shard(folder, rows, threshold)]})

    label = distinct.schema["label"].dataType.simpleString()
    shards = stored(spread(dealt, *_SHARD, "shards").groupBy(*_SHARD, "shards")
                    .applyInArrow(build, f"label {label}, components int, shard bigint, shards bigint, file string"), "shards")
    pairs = (shards.select("label", "components", F.col("file").alias("one"),
                           F.explode(F.sequence("shard", F.col("shards") - 1)).alias("shard"))
             .join(shards.select(*_SHARD, F.col("file").alias("two")), _SHARD).select("one", "two"))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                yield from _search(pair["one"], pair["two"], threshold)

    return spread(pairs, "one", "two").mapInArrow(search, "node bigint, links bigint, part bigint")


def near_duplicate_vectors(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                           label_column: str = "label", threshold: float = THRESHOLD,
                           shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per vector: ``(id, n_links, component_id, kept)``.

    ``n_links`` counts the other vectors with the same label and a cosine of
    ``threshold`` or more, equal ones included.  ``component_id`` is the
    smallest id that links reach, and the row that has it is ``kept``.  Vectors
    that are null, empty or zero, hold null or non-finite components, or have
    no label link with nothing, nor do vectors of different length.  Repeated
    rows link with each other; rows without an id never name a component; an
    empty table gives an empty result.  The graphs find nearly all links, not
    surely each one: audits hold them to 97 %.
    """
    rows = rows.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector"))
    distinct = (rows.where(F.col("label").isNotNull() & _usable(F.col("vector"))).groupBy("label", "vector")
                .agg(F.count("*").alias("copies"), F.min("id").alias("first")))
    distinct = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    linked = stored(linked_vectors(distinct.drop("first"), threshold, shard_rows), "linked-vectors")
    parts = connected_components(linked, "node", "part").withColumnRenamed("component", "root")
    links = linked.groupBy("node").agg(F.sum("links").alias("links")).join(parts, "node")
    grouped = stored(distinct.join(links, "node", "left").where("copies > 1 or links > 0")
                     .select("label", "vector", "first", F.coalesce("root", "node").alias("root"),
                             (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "linked-groups")
    smallest = stored(grouped.groupBy("root").agg(F.min("first").alias("component_id")), "smallest-ids")
    found = stored(grouped.join(smallest, "root").select("label", "vector", "n_links", "component_id"), "found-links")
    component = F.when(F.col("n_links").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return (rows.join(found, ["label", "vector"], "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")))
