"""Pairs and Adamic-Adar links against a brute-force scoring of every device pair."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

import pytest

from probescope.operators import graph, probes as P
from probescope.sources.tables import read_table


def brute_force(edges, threshold):
    by_mac = defaultdict(set)
    pop = defaultdict(int)
    for mac, ssid in edges:
        by_mac[mac].add(ssid)
        pop[ssid] += 1
    pairs, links = {}, {}
    for a, b in itertools.combinations(sorted(by_mac), 2):
        common = by_mac[a] & by_mac[b]
        if not common:
            continue
        pairs[(a, b)] = sorted(common)
        score = sum(1 / math.log2(pop[s]) for s in common)
        if score >= threshold:
            links[(a, b)] = score
    return pairs, links


def edge_frame(spark, edges, binary=False):
    schema = "mac string, ssid binary" if binary else "mac string, ssid string"
    return spark.createDataFrame(edges, schema)


@pytest.fixture(scope="module")
def real_edges(spark, tables_root):
    probes = P.parse_probe_lines(read_table(spark, tables_root, "probe_messages"))
    df = graph.device_ssid_edges(probes).cache()
    rows = [(r["mac"], r["ssid"]) for r in df.collect()]
    return df, rows


@pytest.mark.parametrize("block_rows", [graph.BLOCK_ROWS, 3])
def test_links_equal_brute_force(spark, real_edges, block_rows):
    df, rows = real_edges
    _, want = brute_force(rows, 0.3)
    got = {(r["mac_a"], r["mac_b"]): r["score"] for r in graph.social_links_of(df, 0.3, block_rows).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-12)


@pytest.mark.parametrize("threshold", [0.05, 0.5, 1.0])
def test_links_other_thresholds(spark, real_edges, threshold):
    df, rows = real_edges
    _, want = brute_force(rows, threshold)
    got = graph.social_links_of(df, threshold).select("mac_a", "mac_b").collect()
    assert {(r[0], r[1]) for r in got} == set(want)


def test_shared_pairs_equal_brute_force(spark, real_edges):
    df, rows = real_edges
    pairs, _ = brute_force(rows, 0.3)
    got = {(r["mac_a"], r["mac_b"]): (r["n_common"], r["common"])
           for r in graph.shared_ssid_pairs_of(df, block_rows=5).collect()}
    assert got == {k: (len(v), v) for k, v in pairs.items()}


def test_shared_pairs_are_not_shuffled(spark):
    """Pairs grow with the square of a name's devices; only edges may go through a shuffle."""
    pairs = graph.shared_ssid_pairs_of(edge_frame(spark, [(f"d{i}", n) for i in range(9) for n in ("x", "y")]))
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("Join")]
    assert {(r["n_common"], *r["common"]) for r in pairs.collect()} == {(2, "x", "y")} and pairs.count() == 36


def test_threshold_edges(spark):
    # Made-up devices: one name of popularity 10 passes, one of 11 fails, two of 11 pass.
    edges = [(f"d{i:02d}", "ten") for i in range(10)]
    edges += [(f"e{i:02d}", "eleven") for i in range(11)]
    edges += [(f"f{i:02d}", n) for i in range(11) for n in ("x", "y")]
    got = graph.social_links_of(edge_frame(spark, edges)).collect()
    by_name = defaultdict(int)
    for r in got:
        by_name[r["mac_a"][0]] += 1
    assert by_name == {"d": 45, "f": 55}
    score = {r["mac_a"][0]: r["score"] for r in got}
    assert score["d"] == pytest.approx(1 / math.log2(10))


def test_binary_names_and_common_lists(spark):
    edges = [("a", b"\xe9t\xe9"), ("b", b"\xe9t\xe9"), ("a", b"z"), ("b", b"z"), ("c", b"z")]
    got = {(r["mac_a"], r["mac_b"]): r for r in graph.social_links_of(edge_frame(spark, edges, binary=True)).collect()}
    assert set(got) == {("a", "b"), ("a", "c"), ("b", "c")}
    row = got[("a", "b")]
    assert (row["mac_a"], row["mac_b"], row["n_common"]) == ("a", "b", 2)
    assert [(bytes(c["ssid"]), c["popularity"]) for c in row["common"]] == [(b"z", 3), (b"\xe9t\xe9", 2)]


def test_link_plan_has_no_cartesian_product(spark, real_edges):
    df, _ = real_edges
    plan = graph.social_links_of(df)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_link_report_rows(spark):
    edges = [("a", "n1"), ("b", "n1"), ("a", "n2"), ("b", "n2"), ("c", "n2")]
    links = graph.social_links_of(edge_frame(spark, edges))
    row = graph.link_report_rows(links).first()
    assert row["combination"] == "a,b"
    assert row["common_ssids"] == '["n1","n2"]'
    assert row["ssids_popularity"] == "[2,3]"
    assert row["adamic_adar_index"] == f"{1 + 1 / math.log2(3):.3f}"
