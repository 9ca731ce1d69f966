"""Visits, circles, paged lists and live activity against plain Python.  All devices and names are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from probescope.operators import graph
from probescope.operators.probes import parse_probe_lines, probe_gaps
from probescope.plans.captures import device_visits, replay_lines
from probescope.streaming import live
from tests.conftest import records
from tests.test_components import components_of

START = datetime(2026, 3, 7, 23, 0, tzinfo=timezone.utc)


def test_visits_end_after_a_pause(spark):
    minutes = {("mall", "a"): [0, 30, 60.0001, 200, 200, 230.5], ("mall", "b"): [5, 34.9999, 64.9998], (None, "a"): [10, 41], ("hall", "a"): [90]}
    rows = [(site, mac, START + timedelta(minutes=m)) for (site, mac), own in minutes.items() for m in own]
    random.Random(1).shuffle(rows)
    found = device_visits(spark.createDataFrame(rows, "dataset string, mac string, ts timestamp")).collect()

    def visit(site, mac, first, last, probes):
        return str((site, mac, round(first * 60), round((last - first) * 60_000_000), probes))

    start = START.replace(tzinfo=None) if found[0].first_ts.tzinfo is None else START
    assert sorted(str((r.dataset, r.mac, round((r.first_ts - start).total_seconds()), r.stay_us, r.probes)) for r in found) == sorted([
        visit("mall", "a", 0, 30, 2), visit("mall", "a", 60.0001, 60.0001, 1), visit("mall", "a", 200, 200, 2), visit("mall", "a", 230.5, 230.5, 1),
        visit("mall", "b", 5, 64.9998, 3), visit(None, "a", 10, 10, 1), visit(None, "a", 41, 41, 1), visit("hall", "a", 90, 90, 1)])


def test_exact_pause_continues_a_visit(spark):
    rows = [("on", 0), ("on", 1_800_000_000), ("off", 0), ("off", 1_800_000_001)]
    probes = spark.createDataFrame(rows, "mac string, us bigint").selectExpr("'mall' as dataset", "mac", "timestamp_micros(us) as ts")
    assert Counter(r.mac for r in device_visits(probes).collect()) == {"on": 1, "off": 2}


def test_visits_of_a_device_that_sends_most_probes(spark):
    picks = random.Random(4)
    sent = {"busy": sorted(picks.randrange(-40_000, 40_000) * 250_000 for _ in range(3000)),
            "calm": sorted(picks.randrange(-40_000, 40_000) * 250_000 for _ in range(90))}
    rows = [(mac, us) for mac, own in sent.items() for us in own] + [("calm", None)]
    picks.shuffle(rows)
    probes = spark.createDataFrame(rows, "mac string, us bigint").selectExpr("'mall' as dataset", "mac", "timestamp_micros(us) as ts")
    expected = []
    for mac, own in sent.items():
        starts = [0] + [i for i in range(1, len(own)) if own[i] - own[i - 1] > 60_000_000] + [len(own)]
        expected += [(mac, own[a], own[b - 1] - own[a], b - a) for a, b in zip(starts, starts[1:])]
    found = device_visits(probes, pause_seconds=60).selectExpr("mac", "unix_micros(first_ts)", "stay_us", "probes").collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    assert len({mac for mac, *_ in expected}) == 2 and len(expected) > 20


def test_circles(spark):
    links = [("a", "b"), ("b", "c"), ("d", "e"), ("c", "f"), ("a", "f")]
    found = {r.mac: (r.group_id, r.group_size, r.links) for r in
             graph.social_groups(spark.createDataFrame(links, "mac_a string, mac_b string")).collect()}
    circles, own = components_of(links), Counter(mac for link in links for mac in link)
    assert found == {mac: (g, Counter(circles.values())[g], own[mac]) for mac, g in circles.items()}


@pytest.mark.parametrize("page_size", [1, 7, 100])
def test_pages_join_to_the_whole_list(spark, page_size):
    lines = [f"1.0,{i % 61:012x},{'popular' if i % 3 else f'net{i % 5}'}" for i in range(400)]
    probes = parse_probe_lines(records(spark, lines))
    pages = defaultdict(dict)
    for r in graph.devices_by_ssid_pages(probes, page_size).collect():
        pages[r.ssid][r.page] = r.macs
    whole = {r.ssid: r.macs for r in graph.devices_by_ssid(probes).collect()}
    assert {ssid: [mac for k in sorted(own) for mac in own[k]] for ssid, own in pages.items()} == whole
    for own in pages.values():
        assert sorted(own) == list(range(len(own)))
        assert all(len(own[k]) == page_size for k in range(len(own) - 1)) and 1 <= len(own[len(own) - 1]) <= page_size


def test_half_of_all_probes_at_one_moment(spark):
    seconds = [1_000_000 + (i if i % 2 else 500) for i in range(300)]
    random.Random(2).shuffle(seconds)
    probes = parse_probe_lines(records(spark, [f"{s}.000000,aabbcc000001,net" for s in seconds]))
    found = {r.kafka_offset: r.gap_us for r in probe_gaps(probes).collect()}
    order = sorted(range(300), key=lambda i: (seconds[i], i))
    assert found == {i: None if k == 0 else (seconds[i] - seconds[order[k - 1]]) * 1_000_000 for k, i in enumerate(order)}
    captured = probes.selectExpr("'f' as capture_file", "kafka_offset as packet_no", "ts", "mac", "cast(ssid as binary) as ssid", "vendor", "kind")
    lines = replay_lines(captured).orderBy("seq").collect()
    assert [r.seq for r in lines] == list(range(1, 301))
    assert [int(bytes(r.value).split(b".")[0]) for r in lines] == sorted(seconds)


def test_live_activity_survives_a_restart(spark, tmp_path):
    """Late, repeated and broadcast probes over two files, the second after a restart."""
    lines = [f"{1772866800 + i * 7 % 300}.5,{i % 9:012x},{('net', '', 'None')[i % 3]}" for i in range(120)]
    lines += ["nan,aabbcc000001,net", "1772866800.1"]
    feed = str(tmp_path / "feed")
    for part in (lines[:50], lines[50:]):
        records(spark, part).write.mode("append").parquet(feed)
        stream = spark.readStream.schema(records(spark, []).schema).parquet(feed)
        live.run_until_drained(live.live_activity(stream, str(tmp_path / "state"), str(tmp_path / "checkpoint"), {"availableNow": True}))
    found = {(r.minute.minute, r.devices, r.exposing, r.probes) for r in live.read_activity(spark, str(tmp_path / "state")).collect()}
    minutes = defaultdict(list)
    for line in lines[:120] + lines[121:]:
        ts, mac, ssid = (line.split(",") + [None, None])[:3]
        minutes[int(float(ts)) // 60 % 60].append((mac, ssid))
    assert found == {(m, len({mac for mac, _ in own if mac}), len({mac for mac, s in own if mac and s == "net"}), sum(s in ("net", "") for _, s in own))
                     for m, own in minutes.items()}


def test_histogram_stops_when_its_snapshot_is_missing(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        live._previous_snapshot(spark, str(tmp_path), 3, "devices bigint, ssids bigint")
    assert live._previous_snapshot(spark, str(tmp_path), 0, "devices bigint, ssids bigint").count() == 0


def test_relayed_values_are_counted(spark, tmp_path):
    feed = str(tmp_path / "topic")
    spark.createDataFrame([("a", "1"), ("b", "1"), ("a", "2")], "key string, value string").write.parquet(feed)
    live.run_until_drained(live.stream_value_counts(spark.readStream.schema("key string, value string").parquet(feed),
                                                    str(tmp_path / "state"), str(tmp_path / "checkpoint"), {"availableNow": True}))
    from probescope.sinks.changelog import latest_by_key
    assert {(r.value, r.n) for r in latest_by_key(spark, str(tmp_path / "state"), ["value"]).collect()} == {("1", 2), ("2", 1)}
