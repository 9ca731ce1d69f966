"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probescope.session import stored


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of ``links``: the smallest node that a chain of links reaches.

    Two steps alternate until nothing changes.  The first hangs each node's
    larger neighbours on its smallest neighbour, the second does the same with
    its smaller ones; both keep what is connected, and every component shrinks
    to a star around its smallest node in a few turns.  Smallest neighbours
    come from a pre-aggregated minimum, so a node with very many links is
    never gathered in one task.  Links with a null end are left out, and a
    link from a node to itself only names the node.
    """
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
    links = stored(links.where(F.col(a).isNotNull() & F.col(b).isNotNull()).distinct(), "links")
    nodes = links.where("node = other")
    links = links.where("node <> other")
    mark = _mark(links)
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        hung = stored(_with_smallest(both).where("other > node")
                      .select(F.col("other").alias("node"), F.col("smallest").alias("other")).distinct(), "links")
        ends = F.array(F.struct("node", F.col("smallest").alias("other")),
                       F.struct(F.col("other").alias("node"), F.col("smallest").alias("other")))
        links = stored(_with_smallest(hung).select(F.inline(ends)).where("node <> other").distinct(), "links")
        before, mark = mark, _mark(links)
        if mark == before:
            break
    roots = links.select(F.col("other").alias("node"), "other")
    return links.unionByName(roots).unionByName(nodes).groupBy("node").agg(F.min("other").alias("component"))


def _with_smallest(links: DataFrame) -> DataFrame:
    """``links`` with the smallest of each node and its neighbours; stored first, so that Spark can split a hot node's join."""
    smallest = links.groupBy("node").agg(F.min("other").alias("smallest"))
    smallest = stored(smallest.withColumn("smallest", F.least("node", "smallest")), "smallest")
    return links.join(smallest, "node")


def _mark(links: DataFrame) -> tuple:
    """A checksum of the set of links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first())
