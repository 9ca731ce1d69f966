"""Smaller operators: record decoding, classification, line variants, views, sorting and unions."""

from __future__ import annotations

from pyspark.sql import functions as F

from probescope.operators import probes as P
from probescope.sinks.reports import sort_report
from probescope.sources.broker import decode_records, subscribe_topics
from probescope.sources.captures import union_captures
from tests.conftest import records


def test_decode_and_classify(spark):
    df = records(spark, ["1,aabbcc000001,None", "1,aabbcc000001,BROADCAST", "1,aabbcc000001,x"])
    decoded = decode_records(df).withColumnRenamed("value", "ssid")
    kinds = [r["kind"] for r in P.classify_probes(decoded.select("ssid")).collect()]
    assert kinds == ["directed", "directed", "directed"]
    names = spark.createDataFrame([("None",), ("BROADCAST",), (" ",), ("x",), (None,)], "ssid string")
    assert [r["kind"] for r in P.classify_probes(names).collect()] == \
        ["missing", "broadcast", "broadcast", "directed", "missing"]


def test_line_variants(spark):
    parsed = P.parse_probe_lines(records(spark, ["7,aabbcc000001,home,Acme", "8,aabbcc000002,BROADCAST,Bolt",
                                                 "9,aabbcc000003,None,Core"]))
    three = [bytes(r["value"]) for r in P.encode_probe_lines(parsed, 3).orderBy("kafka_offset").collect()]
    five = [bytes(r["value"]) for r in P.encode_probe_lines(parsed, 5).orderBy("kafka_offset").collect()]
    assert three[0] == b"7.000000,aabbcc000001,home" and three[1] == b"8.000000,aabbcc000002,BROADCAST"
    assert five[0] == b"7.000000,aabbcc000001,home,Acme,aabbcc000001home"
    assert five[2] == b"9.000000,aabbcc000003,None,Core,aabbcc000003None"


def test_subscribe_modes(spark):
    df = (records(spark, ["1,a,x"], topic="probe-lines", partition=0)
          .unionByName(records(spark, ["1,a,x"], topic="probe-lines", partition=1))
          .unionByName(records(spark, ["1,a,x"], topic="probe-lines-legacy", partition=0))
          .unionByName(records(spark, ["{}"], topic="sensor-heartbeat", partition=0)))
    assert subscribe_topics(df).count() == 3
    assert subscribe_topics(df, "subscribe", ["probe-lines"]).count() == 2
    assert subscribe_topics(df, "subscribe", "probe-lines,sensor-heartbeat").count() == 3
    assert subscribe_topics(df, "assign", [("probe-lines", 1), ("sensor-heartbeat", 0)]).count() == 2
    assert subscribe_topics(df, "subscribePattern", "probe").count() == 0


def test_query_view_sort_and_union(spark):
    parsed = P.parse_probe_lines(records(spark, ["1,a,x", "2,b,x", "3,b,y"]))
    out = P.query_view(parsed, "probes_view_test", "SELECT mac, count(*) AS n FROM probes_view_test GROUP BY mac")
    assert sorted((r["mac"], r["n"]) for r in out.collect()) == [("a", 1), ("b", 2)]
    buckets = spark.createDataFrame([("10",), ("9",), ("100",)], "bucket string")
    assert [r["bucket"] for r in sort_report(buckets, "bucket").collect()] == ["9", "10", "100"]
    a = spark.createDataFrame([("f", 1)], "capture_file string, packet_no bigint")
    assert union_captures(a, a).count() == 2


def test_quoted_lines_keep_commas(spark):
    # Made-up names with commas and quotes, which positional lines cannot carry.
    lines = ['1.5,aabbcc000001,home,Acme', "2,aabbcc000002,,Bolt", "3,aabbcc000003,None,Core",
             "4,aabbcc000004, \t,Core"]
    parsed = P.parse_probe_lines(records(spark, lines))
    tricky = parsed.withColumn("ssid", F.when(F.col("kind") == "directed", F.lit('home,"1"'))
                               .otherwise(F.col("ssid")))
    encoded = P.encode_quoted_probe_lines(tricky)
    back = P.parse_quoted_probe_lines(encoded)
    want = {r["kafka_offset"]: r.asDict() for r in tricky.collect()}
    got = {r["kafka_offset"]: r.asDict() for r in back.collect()}
    assert got == want


def test_field_helper_is_byte_exact(spark):
    from probescope.functions.columns import field, field_count
    df = spark.createDataFrame([(bytearray(b"a,b\xe9,,d"),), (bytearray(b"x"),)], "v binary")
    line = F.col("v").cast("string")
    rows = df.select(field_count(line).alias("n"), F.hex(field(line, 2).cast("binary")).alias("f2"),
                     field(line, 3).alias("f3"), field(line, 5).alias("f5")).collect()
    assert (rows[0]["n"], rows[0]["f2"], rows[0]["f3"], rows[0]["f5"]) == (4, "62E9", "", None)
    assert (rows[1]["n"], rows[1]["f2"]) == (1, None)


def test_stored_probe_table_feeds_the_operators(spark, tables_root, tmp_path):
    from probescope.operators import counts
    from probescope.plans import probe_table
    from probescope.sources.tables import read_table
    records = read_table(spark, tables_root, "probe_messages")
    path = str(tmp_path / "probes")
    probe_table.store_probe_lines(records, path)
    probe_table.store_probe_lines(records, path)
    stored = probe_table.probes_of(probe_table.read_probe_table(spark, path))
    parsed = P.parse_probe_lines(records)
    assert stored.count() == parsed.count()
    assert counts.dataset_summary(stored).first() == counts.dataset_summary(parsed).first()


def test_kafka_and_http_settings_without_a_broker(spark):
    import pytest
    from probescope.sinks.telemetry import _Connection
    from probescope.sources.broker import read_kafka
    with pytest.raises(ValueError):
        read_kafka(spark, "broker.invalid:9092", "subscribeAll", "probe-lines")
    # The address is made up; nothing is contacted until a payload is posted.
    conn = _Connection("https://dashboard.invalid:8443/api/v1/made-up-token/telemetry", 5.0)
    assert (conn.https, conn.host, conn.path) == (True, "dashboard.invalid:8443", "/api/v1/made-up-token/telemetry")
    conn.close()
