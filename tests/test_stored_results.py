"""What jobs write and read back: capture files, the capture table, reports, payloads and times.  All input is made up."""

from __future__ import annotations

import csv
import glob
import struct
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from probescope.functions import columns as C
from probescope.operators.counts import sketch_lg_k
from probescope.operators.graph import weighted_edges_of
from probescope.operators.telemetry import telemetry_series
from probescope.operators.probes import parse_probe_lines
from probescope.plans import captures, jobs, probe_table, reports
from probescope.sinks.broker import publish_probes
from probescope.sources.captures import packets_of_files, unreadable_files
from tests.conftest import records
from tests.test_captures import CASES


def capture(order, marker, packets):
    sign = "<" if order == "little" else ">"
    return struct.pack(sign + "I20x", marker) + b"".join(struct.pack(sign + "IIII", s, f, len(d), 99) + d for s, f, d in packets)


def test_raw_capture_files(spark):
    files = {
        "a/micro": capture("little", 0xA1B2C3D4, [(10, 5, b"x"), (9, 0, b"")]),
        "b/nano": capture("big", 0xA1B23C4D, [(10, 5999, b"yy")]),
        "c/cut": capture("big", 0xA1B2C3D4, [(1, 1, b"z"), (2, 2, b"lost")])[:-1],
        "d/long": capture("little", 0xA1B2C3D4, [(i, 0, b"p%d" % i) for i in range(9000)]),
        "header": capture("little", 0xA1B2C3D4, []), "short": b"\xd4\xc3\xb2\xa1", "text": b"not a capture file at all", "empty": b"",
    }
    table = spark.createDataFrame([(k, bytearray(v)) for k, v in files.items()], "path string, content binary")
    rows = [(r.capture_file, r.packet_no, r.us, bytes(r.data)) for r in
            packets_of_files(table).withColumn("us", F.unix_micros("ts")).collect()]
    assert sorted(r for r in rows if r[0] != "d/long") == [
        ("a/micro", 0, 10_000_005, b"x"), ("a/micro", 1, 9_000_000, b""), ("b/nano", 0, 10_000_005, b"yy"), ("c/cut", 0, 1_000_001, b"z")]
    assert sorted(r[1:] for r in rows if r[0] == "d/long") == [(i, i * 1_000_000, b"p%d" % i) for i in range(9000)]
    assert {r.path for r in unreadable_files(table).collect()} == {"short", "text", "empty"}


def test_capture_table_replaces_a_file(spark, scratch):
    """The clock of one file is corrected across midnight, and another file no longer has probes."""
    start = datetime(2026, 3, 7, 23, 59)
    schema = "capture_file string, packet_no bigint, ts timestamp, data binary"
    catalogue = spark.createDataFrame([("a", "mall"), ("b", "hall")], "capture_file string, dataset string")
    registry = spark.createDataFrame([("AABBCC", "Acme")], "oui string, vendor string")

    def run(rows):
        packets = spark.createDataFrame([(f, i, ts, bytearray(CASES[case])) for f, i, ts, case in rows], schema)
        found = captures.capture_to_probes(spark, packets, catalogue, registry, f"{scratch}/table", f"{scratch}/bad")
        return sorted((r.capture_file, r.packet_no, r.ts) for r in found.collect())

    later = start + timedelta(minutes=2)
    assert run([("a", 0, start, "named"), ("a", 1, start, "named"), ("b", 0, start, "named")]) == [("a", 0, start), ("a", 1, start), ("b", 0, start)]
    assert run([("a", 0, later, "named"), ("a", 1, start, "named")]) == [("a", 0, later), ("a", 1, start), ("b", 0, start)]
    assert run([("b", 0, start, "beacon")]) == [("a", 0, later), ("a", 1, start)]
    assert run([("b", 0, start, "named")]) == [("a", 0, later), ("a", 1, start), ("b", 0, start)]
    read = spark.createDataFrame([("a",), ("c",)], "capture_file string")  # both files were read and hold no packets
    none = spark.createDataFrame([], schema)
    left = captures.capture_to_probes(spark, none, catalogue, registry, f"{scratch}/table", f"{scratch}/bad", read).collect()
    assert [(r.capture_file, r.packet_no) for r in left] == [("b", 0)]


def test_reports_keep_names_whole(spark, scratch):
    names = [" leading", "trailing \r", "a, b", 'the "best"', "\ttab", "plain"]
    reports.write_vendor_report(spark.createDataFrame([(n, i) for i, n in enumerate(names)], "vendor string, devices bigint"), f"{scratch}/r")
    rows = []
    for name in glob.glob(f"{scratch}/r/*.csv"):
        with open(name, newline="") as file:
            rows += list(csv.reader(file))[1:]
    assert sorted(r[0] for r in rows) == sorted(names)


def test_only_one_valid_json_object_gives_points(spark):
    bad = ['{"a":1} trailing', '{"a":1}{"b":2}', "{'a':1}", '{"a":NaN}', '{"a":1},{"b":2}', "[]", "", None, '{"a":', "3", "{}",
           '{"a":1}] x', '{"a":1}],[{"b":2}', '{"a":1}} x', '{"a":1},"w":{"b":2}', '{"a":1}]}', '{"a":1}]//']
    good = ['{"a":1}', ' {"a":"2.5"} ', '{"b":"x"}', '{"c":null}']
    messages = spark.createDataFrame([(i, "e", datetime(2026, 1, 1), p) for i, p in enumerate(bad + good)],
                                     "msg_id bigint, entity string, ts timestamp, payload string")
    assert [(r.key, r.value) for r in telemetry_series(messages).orderBy("seq").collect()] == [("a", 1.0), ("a", 2.5), ("b", None), ("c", None)]


@pytest.mark.parametrize("text", ["17179869183.999999", "0.000001", "253402300799.999999"])
def test_times_survive_a_round_trip(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(C.timestamp_to_epoch_text(C.epoch_text_to_timestamp(F.col("t"))))
    assert row.first()[0] == text


def test_estimates_refuse_what_no_sketch_reaches():
    assert sketch_lg_k(0.01) == 14
    with pytest.raises(ValueError):
        sketch_lg_k(0.0001)


def test_a_popular_network_is_split_over_tasks(spark):
    """With thresholds low enough for a small table, the final plan shows a split join."""
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
               "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
               "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    before = {k: spark.conf.get(k, None) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        edges = spark.range(60_000).selectExpr("sha1(string(id)) as mac", "if(id % 10 < 8, 'popular', string(id)) as ssid").repartition(8)
        joined = weighted_edges_of(edges)
        assert joined.where("popularity > 1").count() == 48_000
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_probe_table_keeps_what_earlier_loads_stored(spark, scratch):
    """Late records of a stored day, a record loaded again, and records without a time."""
    day, path = 86_400, f"{scratch}/probes"
    first = [f"{20_000 * day + i}.0,a,x" for i in range(4)] + [f"{20_001 * day}.0,b,y", "nan,c,z", "nan,d,z"]

    def stored_lines():
        return sorted((r.kafka_offset, r.mac) for r in probe_table.probes_of(probe_table.read_probe_table(spark, path)).collect())

    for _ in range(2):
        probe_table.store_probe_lines(records(spark, first), path)
        assert stored_lines() == sorted((i, line.split(",")[1]) for i, line in enumerate(first))
    later = [f"{20_000 * day + 9}.0,late,x", f"{20_002 * day}.0,new,x", "nan,e,z"]
    probe_table.store_probe_lines(records(spark, later, start_offset=100), path)
    assert stored_lines() == sorted([(i, line.split(",")[1]) for i, line in enumerate(first)] + [(100, "late"), (101, "new"), (102, "e")])


def test_published_probes_can_be_parsed_again(spark, scratch):
    lines = ["1.500000,aabbcc000001,home,Acme", "2.000000,aabbcc000002,BROADCAST,Bolt", "3.000000,aabbcc000003,None,Core"]
    publish_probes(parse_probe_lines(records(spark, lines)), None, f"{scratch}/topic")
    sent = spark.read.parquet(f"{scratch}/topic").collect()
    assert sorted(bytes(r.value).decode() for r in sent) == lines and all(r.key is None for r in sent)


def test_jobs_deliver_counters_and_count_links(spark, tables_root):
    posted = jobs.telemetry_post_job(spark, tables_root).collect()
    assert sorted(map(tuple, posted)) == sorted(map(tuple, jobs.counter_payloads_job(spark, tables_root).collect()))
    total = jobs.link_report_total_job(spark, tables_root).collect()
    assert [r.total_links for r in total] == [jobs.social_links_job(spark, tables_root).count()]
