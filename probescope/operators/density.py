"""Dense parts of the device-network graph: cores, and sets of networks that many devices know."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probescope.operators.graph import popularity_of_edges, stored_edges
from probescope.session import stored


def _bounds(edges: DataFrame, node: str, neighbour: str, known: DataFrame) -> DataFrame:
    """Upper bounds ``(node, bound)`` of the cores of one side from those of the other.

    A node in core k has k neighbours that are in it too, so its core is at
    most the largest k for which k neighbours have a bound of k or more.
    Neighbours are counted by their bound first: a popular network passes on a
    few counts, not all its devices.
    """
    counted = edges.join(known, neighbour).groupBy(node, "bound").agg(F.count("*").alias("n"))
    as_good = F.sum("n").over(Window.partitionBy(node).orderBy(F.desc("bound")))
    return counted.select(node, F.least("bound", as_good).alias("bound")).groupBy(node).agg(F.max("bound").alias("bound"))


def network_cores(probes: DataFrame) -> DataFrame:
    """``(kind, name, core)`` for every device and revealed network: how deep it sits in the graph.

    ``core`` is the largest k for which the node belongs to a set whose members
    all have k neighbours within the set.  Bounds start from the networks'
    popularity and are tightened from side to side until none moves; what is
    left are the cores.
    """
    edges = stored_edges(probes).select("mac", "ssid")
    networks = stored(popularity_of_edges(edges).withColumnRenamed("popularity", "bound"), "network_bounds")
    total = None
    while True:
        devices = stored(_bounds(edges, "mac", "ssid", networks), "device_bounds")
        networks = stored(_bounds(edges, "ssid", "mac", devices), "network_bounds")
        before, total = total, networks.agg(F.sum("bound")).first()[0]  # bounds never rise
        if total == before:
            break
    return (devices.select(F.lit("device").alias("kind"), F.col("mac").alias("name"), F.col("bound").alias("core"))
            .unionByName(networks.select(F.lit("network").alias("kind"), F.col("ssid").alias("name"), F.col("bound").alias("core"))))


def network_sets(probes: DataFrame, min_share: float = 0.002, min_devices: int = 3) -> DataFrame:
    """``(ssids, devices)``: sets of two or more networks that many devices know together, however large the set.

    Enough devices are ``min_devices`` and a share of ``min_share`` of all
    devices that revealed a network.  Rarer networks can't be in such a set and
    are left out at first.  Names go through the search in hexadecimal, since
    they need not be valid text.
    """
    edges = stored_edges(probes).select("mac", "ssid")
    known = edges.agg(F.count_distinct("mac")).first()[0]
    least = max(min_devices, ceil(Fraction(str(min_share)) * known))
    popular = stored(popularity_of_edges(edges).where(F.col("popularity") >= least), "popular_networks")
    lists = stored(edges.join(popular, "ssid").groupBy("mac").agg(F.collect_list(F.hex("ssid")).alias("names"))
                   .where(F.size("names") > 1).select("names"), "network_lists")
    # The search takes a share of the lists and rounds up; half a device less keeps that exact.
    support = (least - 0.5) / max(lists.count(), least)
    found = FPGrowth(itemsCol="names", minSupport=support).fit(lists).freqItemsets.where(F.size("items") > 1)
    name_type = edges.schema["ssid"].dataType
    names = F.transform("items", lambda name: F.unhex(name).cast(name_type))
    return found.select(F.sort_array(names).alias("ssids"), F.col("freq").alias("devices"))
