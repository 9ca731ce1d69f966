"""Distinct-count estimates stay within three relative standard errors of the exact counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from probescope.operators import counts, probes as P
from probescope.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "sf0.1", "odd"])
def probes(spark, data_dir, request):
    return P.parse_probe_lines(read_table(spark, os.path.join(data_dir, request.param), "probe_messages")).cache()


def test_sketch_size():
    assert counts.sketch_lg_k(0.01) == 14
    assert counts.sketch_lg_k(0.05) == 9


@pytest.mark.parametrize("name,exact", [
    ("approx_devices", lambda p: p.select("mac").where("mac is not null").distinct().count()),
    ("approx_exposing_devices", lambda p: p.where("kind = 'directed'").select("mac").distinct().count()),
    ("approx_ssids", lambda p: p.where("kind = 'directed'").select("ssid").distinct().count()),
    ("approx_probes", lambda p: p.where("ts is not null").select("ts").distinct().count()),
    ("approx_directed", lambda p: p.where("kind = 'directed' and ts is not null").select("ts").distinct().count()),
    ("approx_broadcast", lambda p: p.where("kind = 'broadcast' and ts is not null").select("ts").distinct().count()),
    ("approx_edges", lambda p: p.where("kind = 'directed' and mac is not null")
     .select(F.concat("mac", "ssid")).distinct().count()),
])
def test_within_three_percent(probes, name, exact):
    estimate = getattr(counts, name)(probes).first()["n"]
    want = exact(probes)
    assert abs(estimate - want) <= 0.03 * want, (estimate, want)
