"""Cores and sets of networks against plain Python.  All names are made up, some not valid text."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from probescope.operators import density
from probescope.operators.probes import parse_probe_lines
from tests.conftest import records


def probes_of(spark, edges):
    lines = [f"1.0,{mac},".encode() + ssid for mac, ssid in edges]
    return parse_probe_lines(records(spark, lines + lines[:5] + [b"1.0,aabbcc999999,", b"1.0,aabbcc999999,None"]))


def made_up_edges(seed, devices=60):
    """Families that share a list, one network that most devices know, and a chain of rare ones."""
    picks = random.Random(seed)
    families = [[b"fam%d-%d" % (f, i) for i in range(picks.randrange(2, 6))] for f in range(6)] + [[b"caf\xe9", b"caf\xe8", b"Cafe"]]
    edges = set()
    for device in range(devices):
        mac = f"{device:012x}"
        known = picks.choice(families)
        edges |= {(mac, ssid) for ssid in picks.sample(known, picks.randrange(1, len(known) + 1))}
        if picks.random() < 0.7:
            edges.add((mac, b"public"))
        if device < 20:
            edges |= {(mac, b"chain%d" % device), (mac, b"chain%d" % (device + 1))}
    edges.add(("0" * 12, b"0" * 12))  # a device and a network with the same text
    return sorted(edges)


def slow_cores(edges):
    """Peel nodes with fewer than k neighbours, for each k."""
    links = defaultdict(set)
    for mac, ssid in edges:
        links["device", mac.encode()].add(("network", ssid))
        links["network", ssid].add(("device", mac.encode()))
    cores, k = {}, 1
    while links:
        while thin := [node for node, near in links.items() if len(near) < k]:
            for node in thin:
                cores[node] = k - 1
                for other in links.pop(node):
                    if other in links:
                        links[other].discard(node)
        k += 1
    return cores


@pytest.mark.parametrize("seed", [1, 2])
def test_cores(spark, seed):
    edges = made_up_edges(seed)
    found = density.network_cores(probes_of(spark, edges)).select("kind", F.col("name").cast("binary").alias("name"), "core").collect()
    assert {(r.kind, bytes(r.name)): r.core for r in found} == slow_cores(edges)
    assert len(found) == len(slow_cores(edges))


@pytest.mark.parametrize("min_share, min_devices", [(0.002, 3), (0.1, 1), (0.9, 3)])
def test_sets(spark, min_share, min_devices):
    edges = made_up_edges(3)
    lists = defaultdict(set)
    for mac, ssid in edges:
        lists[mac].add(ssid)
    sets = defaultdict(int)
    for known in lists.values():
        for size in range(2, len(known) + 1):
            for names in combinations(sorted(known), size):
                sets[names] += 1
    expected = {names: n for names, n in sets.items() if n >= min_devices and n * 1000 >= round(min_share * 1000) * len(lists)}
    found = density.network_sets(probes_of(spark, edges), min_share, min_devices)
    rows = found.select(F.transform("ssids", lambda s: s.cast("binary")).alias("ssids"), "devices").collect()
    assert {tuple(bytes(s) for s in r.ssids): r.devices for r in rows} == expected and len(rows) == len(expected)


def test_no_networks(spark):
    none = parse_probe_lines(records(spark, ["1.0,aabbcc999999,"]))
    assert density.network_cores(none).count() == 0
    assert density.network_sets(none).count() == 0
