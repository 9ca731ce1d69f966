"""A small probe set whose results were computed by hand.

The MACs, names and vendors are made up for the test.  Names the devices by
their last digit: 1 and 2 are Acme, 3 and 6 Bolt, 5 Core, 4 unknown.
"""

from __future__ import annotations

import pytest

from probescope.operators import counts, graph, probes as P, vendors
from tests.conftest import records

LINES = [
    "1,aaaaaa000001,home,Acme",
    "2,aaaaaa000001,cafe,Acme",
    "2,bbbbbb000003,cafe,Bolt",
    "3,cccccc000005,BROADCAST,Core",
    "4,aaaaaa000001,home,Acme",
    "5,aaaaaa000002,home,Acme",
    "6,aaaaaa000002,cafe,Acme",
    "0,ffffff000004,cafe,Unknown",
    "7,ffffff000004, cafe,Unknown",
    "8,cccccc000005, \t,Core",
    "9,bbbbbb000006,None,Bolt",
]


@pytest.fixture(scope="module")
def probes(spark):
    return P.parse_probe_lines(records(spark, LINES)).cache()


def one(df):
    return df.first().asDict()


def test_totals(probes):
    assert one(counts.count_probes(probes))["n"] == 10
    assert one(counts.count_directed(probes))["n"] == 8
    assert one(counts.count_broadcast(probes))["n"] == 2
    assert one(counts.count_devices(probes))["n"] == 6
    assert one(counts.count_exposing_devices(probes))["n"] == 4
    assert one(counts.count_ssids(probes))["n"] == 3
    s = one(counts.dataset_summary(probes, "hand"))
    assert s["dataset"] == "hand" and s["devices"] == 6 and s["pnls"] == 4 and s["probes"] == 10
    assert s["directed_pct"] == pytest.approx(80.0) and s["broadcast_pct"] == pytest.approx(20.0)
    assert s["pnl_pct"] == pytest.approx(400 / 6)


def test_vendor_exposure(probes):
    got = {r["vendor"]: (r["exposed"], r["devices"], r["pct"]) for r in vendors.vendor_exposure(probes).collect()}
    assert got == {"Acme": (2, 2, 100), "Bolt": (1, 2, 50), "Core": (0, 1, 0), "Unknown": (1, 1, 100)}
    exposing = {r["vendor"]: r["exposed"] for r in vendors.exposing_per_vendor(probes).collect()}
    assert exposing == {"Acme": 2, "Bolt": 1, "Unknown": 1}
    devices = {r["vendor"]: r["devices"] for r in vendors.devices_per_vendor(probes).collect()}
    assert devices == {"Acme": 2, "Bolt": 2, "Core": 1, "Unknown": 1}


def test_graph_stats(probes):
    g = one(counts.graph_stats(probes))
    assert (g["v1"], g["v2"], g["e"]) == (6, 3, 7)
    assert (g["d1"], g["d2"], g["mean_ssid_degree"]) == (1.75, 1.17, 2.33)


def test_histograms(probes):
    pnl = [(r["length"], r["devices"]) for r in graph.pnl_length_histogram(probes).collect()]
    assert pnl == [(1, 1), (2, 3)]
    pop = [(r["devices"], r["ssids"]) for r in graph.popularity_histogram(probes).collect()]
    assert pop == [(1, 1), (2, 1), (4, 1)]


def test_links(probes):
    links = {(r["mac_a"][-1], r["mac_b"][-1]): r["score"] for r in graph.social_links(probes).collect()}
    assert links[("1", "2")] == pytest.approx(1.5)
    for pair in [("1", "3"), ("1", "4"), ("2", "3"), ("2", "4"), ("3", "4")]:
        assert links[pair] == pytest.approx(0.5)
    assert len(links) == 6


def test_preferred_networks_and_inverse(probes):
    pnl = {r["mac"][-1]: r["ssids"] for r in graph.preferred_networks(probes).collect()}
    assert pnl["1"] == ["cafe", "home"] and pnl["5"] == [] and pnl["6"] == []
    assert pnl["4"] == [" cafe", "cafe"]
    inv = {r["ssid"]: [m[-1] for m in r["macs"]] for r in graph.devices_by_ssid(probes).collect()}
    assert inv == {"home": ["1", "2"], "cafe": ["1", "2", "3", "4"], " cafe": ["4"]}


def test_empty_input(spark):
    empty = P.parse_probe_lines(records(spark, ["x"]).where("false"))
    s = one(counts.dataset_summary(empty))
    assert s["devices"] == 0 and s["probes"] == 0 and s["pnl_pct"] is None and s["directed_pct"] is None
    g = one(counts.graph_stats(empty))
    assert g["v1"] == 0 and g["d1"] is None
    assert graph.social_links(empty).count() == 0
