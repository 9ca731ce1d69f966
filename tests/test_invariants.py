"""Invariants that tie the totals, vendor breakdowns and histograms together, on random probe tables.

Devices, names and vendors are drawn from small made-up pools so that repeats, shared names and blank names occur.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from probescope.operators import counts, graph, probes as P, vendors
from tests.conftest import records

MACS = [f"aa00000000{i:02d}" for i in range(12)]
# No name holds a comma here: a comma shifts the vendor field, and the vendor sums hold only while every
# device has one vendor value.
NAMES = ["home", "cafe", " cafe", "BROADCAST", "", " \t", "None", "none", "null"]
VENDOR_OF = {mac: ["Acme", "Bolt", "Core"][i % 3] for i, mac in enumerate(MACS)}

line = st.tuples(st.integers(0, 2_000_000_000), st.integers(0, 999_999), st.sampled_from(MACS),
                 st.sampled_from(NAMES))


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=0, max_size=60))
def test_invariants(spark, rows):
    lines = [f"{s}.{us:06d},{mac},{name},{VENDOR_OF[mac]}" for s, us, mac, name in rows]
    p = P.parse_probe_lines(records(spark, lines)).cache()
    s = counts.dataset_summary(p).first()
    assert s["directed"] + s["broadcast"] == s["probes"]
    per_vendor = vendors.vendor_exposure(p).collect()
    assert sum(r["devices"] for r in per_vendor) == s["devices"]
    assert sum(r["exposed"] for r in per_vendor) == s["pnls"]
    pnl = graph.pnl_length_histogram(p).collect()
    pop = graph.popularity_histogram(p).collect()
    edges = graph.device_ssid_edges(p).count()
    assert sum(r["devices"] for r in pnl) == s["pnls"]
    assert sum(r["ssids"] for r in pop) == s["ssids"]
    assert sum(r["length"] * r["devices"] for r in pnl) == edges
    assert sum(r["devices"] * r["ssids"] for r in pop) == edges
    g = counts.graph_stats(p).first()
    assert (g["v1"], g["v2"], g["e"]) == (s["devices"], s["ssids"], edges)
    p.unpersist()
