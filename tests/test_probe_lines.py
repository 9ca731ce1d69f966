"""Parsing, classifying and re-encoding probe lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from probescope.operators import probes as P
from tests.conftest import records


def _parse(spark, lines, **kw):
    rows = P.parse_probe_lines(records(spark, lines, **kw)).orderBy("kafka_offset").collect()
    return [r.asDict() for r in rows]


def test_fields_are_positional_and_byte_exact(spark):
    # Made-up lines, including a Latin-1 byte that is not valid UTF-8.
    out = _parse(spark, [
        "1772873857.379761,aabbcc000001,home,Acme",
        "1772873857.5,aabbcc000001,café wifi,Acme,extra,more",
        b"12,aabbcc000002,caf\xe9,V",
        "12,aabbcc000003",
        "12",
        "1772873857,aabbcc000004,home,with,comma",
    ])
    assert out[0]["mac"] == "aabbcc000001" and out[0]["ssid"] == "home" and out[0]["vendor"] == "Acme"
    assert out[0]["ts"].microsecond == 379761
    assert out[1]["ssid"] == "café wifi" and out[1]["vendor"] == "Acme"
    assert out[1]["ts"].microsecond == 500000
    assert out[3]["ssid"] is None and out[3]["kind"] == "missing" and out[3]["vendor"] is None
    assert out[4]["mac"] is None
    assert out[5]["ssid"] == "home" and out[5]["vendor"] == "with"


def test_invalid_utf8_name_keeps_its_bytes(spark):
    df = P.parse_probe_lines(records(spark, [b"12,aabbcc000002,caf\xe9 x,V"]))
    raw = df.select(F.col("ssid").cast("binary").alias("b")).first()["b"]
    assert bytes(raw) == b"caf\xe9 x"


def test_timestamp_rule(spark):
    texts = ["1772873857.123456", "1772873857", "0.5", "1772873857.1", "", "nan", "-", "12a",
             " 12", "12.", "12.1234567", "-5", "1e9", "12\n", "253402300800", "99999999999999999999"]
    out = _parse(spark, [f"{t},aabbcc000001,x" for t in texts])
    got = {t: r["ts"] for t, r in zip(texts, out)}
    assert got["1772873857.123456"].microsecond == 123456
    assert got["1772873857.1"].microsecond == 100000
    assert got["0.5"] is not None and got["1772873857"] is not None
    for bad in ["", "nan", "-", "12a", " 12", "12.", "12.1234567", "-5", "1e9", "12\n", "253402300800",
                "99999999999999999999"]:
        assert got[bad] is None, bad


def test_kinds(spark):
    names = ["None", "BROADCAST", "", " ", " \t", "\r\n\x0b\x0c", "none", "broadcast", "null", " lobby", "\x00"]
    out = _parse(spark, [f"1,aabbcc000001,{n},V" for n in names])
    kinds = {n: r["kind"] for n, r in zip(names, out)}
    assert kinds["None"] == "missing"
    for blank in ["BROADCAST", "", " ", " \t", "\r\n\x0b\x0c"]:
        assert kinds[blank] == "broadcast", repr(blank)
    for named in ["none", "broadcast", "null", " lobby", "\x00"]:
        assert kinds[named] == "directed", repr(named)


def test_other_topics_and_tombstones_are_skipped(spark):
    df = records(spark, ["1,aabbcc000001,x", None], topic="probe-lines")
    beat = records(spark, ['{"sensor": 1}'], topic="sensor-heartbeat", start_offset=10)
    out = P.parse_probe_lines(df.unionByName(beat)).collect()
    assert len(out) == 1


def test_malformed_reasons(spark):
    lines = [None, "1,aabbcc000001", "x,aabbcc000001,n", "1,AABBCC000001,n", "1,aabbcc00001,n",
             "1,aabbcc000001,n"]
    out = P.malformed_probe_lines(records(spark, lines)).orderBy("kafka_offset").collect()
    assert [r["reason"] for r in out] == ["tombstone", "fields", "ts", "mac", "mac"]


def test_encode_round_trip(spark):
    lines = ["1772873857.379000,aabbcc000001,home,Acme", "5.000001,aabbcc000002,BROADCAST,Unknown",
             "6,aabbcc000003,None,Bolt", "7,aabbcc000004, \t,Core", "nan,aabbcc000005,x,Y"]
    parsed = P.parse_probe_lines(records(spark, lines))
    encoded = P.encode_probe_lines(parsed)
    again = P.parse_probe_lines(encoded.select(F.lit("probe-lines").alias("topic"), "kafka_partition",
                                               "kafka_offset", "value"))
    a = {r["kafka_offset"]: r for r in parsed.collect()}
    b = {r["kafka_offset"]: r for r in again.collect()}
    for k in a:
        for col in ("ts", "mac", "vendor", "kind"):
            assert a[k][col] == b[k][col], (k, col)
        if a[k]["kind"] == "directed":
            assert a[k]["ssid"] == b[k]["ssid"]
    values = [bytes(r["value"]) for r in encoded.orderBy("kafka_offset").collect()]
    assert values[0] == b"1772873857.379000,aabbcc000001,home,Acme"
    assert values[3] == b"7.000000,aabbcc000004,BROADCAST,Core"
    assert values[4] == b",aabbcc000005,x,Y"


def test_first_probes_and_gaps(spark):
    lines = ["5,a00000000001,x", "1,a00000000002,x", "3,a00000000003,x", "3,a00000000004,x",
             "bad,a00000000005,x", "0.000001,a00000000006,x"]
    df = P.parse_probe_lines(records(spark, lines))
    first = P.first_probes(df, 3).orderBy("rank").collect()
    assert [r["mac"] for r in first] == ["a00000000006", "a00000000002", "a00000000003"]
    assert [r["rank"] for r in first] == [1, 2, 3]
    gaps = {r["mac"]: r["gap_us"] for r in
            P.probe_gaps(df).join(df.select("kafka_offset", "mac"), "kafka_offset").collect()}
    assert gaps == {"a00000000006": None, "a00000000002": 999_999, "a00000000003": 2_000_000,
                    "a00000000004": 0, "a00000000001": 2_000_000}


def test_gaps_match_a_global_window(spark, tables_root):
    from pyspark.sql import Window
    from probescope.sources.tables import read_table
    df = P.parse_probe_lines(read_table(spark, tables_root, "probe_messages"))
    order = Window.orderBy("ts", "topic", "kafka_partition", "kafka_offset")
    want = (df.where(F.col("ts").isNotNull())
            .select("topic", "kafka_partition", "kafka_offset", "ts",
                    (F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(order))).alias("gap_us")))
    got = P.probe_gaps(df)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_prefix_over_buckets_matches_a_running_window(spark):
    from pyspark.sql import Window
    from probescope.operators.ordering import before_each_bucket
    rows = [(b, v) for b, v in [(-5, 3), (0, 7), (1, 2), (2, 9), (9, 1), (10, 4), (4100, 5), (9000, 6)]]
    table = spark.createDataFrame(rows, "b bigint, v bigint")
    earlier = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    for how, agg in (("max", F.max), ("sum", F.sum)):
        want = {r["b"]: r["w"] for r in table.select("b", agg("v").over(earlier).alias("w")).collect()}
        if how == "sum":
            want = {k: (v or 0) for k, v in want.items()}
        for fan_out in (1, 3, 4096):
            got = {r["b"]: r["x"] for r in before_each_bucket(table, "b", "v", how, "x", fan_out).collect()}
            assert got == want, (how, fan_out)
