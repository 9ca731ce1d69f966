"""Capture decoding on packets built by the test, and pcap file reading.

Every packet here is made up: radiotap headers, MACs and names are invented.
"""

from __future__ import annotations

import datetime as dt
import os
import struct

import pytest
from pyspark.sql import functions as F

from probescope.functions.frames import decode_packet
from probescope.operators import frames
from probescope.operators.vendors import with_vendor
from probescope.plans import captures
from probescope.sources.captures import read_captures
from probescope.sources.registry import read_vendor_table

RADIOTAP = bytes([0, 0, 8, 0, 0, 0, 0, 0])
SRC = bytes.fromhex("aabbcc000001")


def mgmt(subtype, elements=b"", src=SRC, fixed=b""):
    header = bytes([subtype << 4, 0]) + b"\x00\x00" + b"\xff" * 6 + src + b"\xff" * 6 + b"\x00\x00"
    return RADIOTAP + header + fixed + elements


def ie(i, info):
    return bytes([i, len(info)]) + info


CASES = {
    "named": mgmt(4, ie(0, b"home") + ie(1, b"\x02\x04")),
    "no_elements": mgmt(4),
    "zero_length": mgmt(4, ie(0, b"")),
    "whitespace": mgmt(4, ie(0, b" \t")),
    "nul": mgmt(4, ie(0, b"\x00")),
    "rates_first": mgmt(4, ie(1, b"\x02\x04") + ie(0, b"home")),
    "cut_element": mgmt(4, ie(0, b"home") + b"\x01\x05\x02"),
    "latin1": mgmt(4, ie(0, b"caf\xe9")),
    "beacon": mgmt(8, ie(0, b"ap"), fixed=b"\x00" * 12),
    "probe_response": mgmt(5, ie(0, b"ap"), fixed=b"\x00" * 12),
    "data": RADIOTAP + bytes([0x08, 0]) + b"\x00" * 22,
    "ack": RADIOTAP + bytes([0xD4, 0]) + b"\x00" * 8,
    "bad_radiotap": bytes([0, 0, 200, 0]) + b"\x00" * 20,
    "short": b"\x00\x00",
    "short_mgmt": RADIOTAP + bytes([0x40, 0]) + b"\x00" * 14,
}


def test_decode_packet_rules():
    assert decode_packet(CASES["named"])[:4] == (0, 4, "aabbcc000001", [(0, b"home"), (1, b"\x02\x04")])
    assert decode_packet(CASES["no_elements"])[3] == []
    assert decode_packet(CASES["cut_element"])[4] is not None
    assert decode_packet(CASES["beacon"])[:2] == (0, 8) and decode_packet(CASES["beacon"])[3] == [(0, b"ap")]
    assert decode_packet(CASES["data"])[:4] == (2, 0, "000000000000", None)
    ack = decode_packet(CASES["ack"])
    assert ack[:2] == (1, 13) and ack[2] is None and ack[4] is None
    for bad in ("bad_radiotap", "short", "short_mgmt"):
        assert decode_packet(CASES[bad])[4] is not None, bad


@pytest.fixture(scope="module")
def packets(spark):
    base = dt.datetime(2026, 3, 7, 7, 0)
    rows = [("cap-a.pcap", i, base + dt.timedelta(seconds=i), bytearray(data))
            for i, data in enumerate(CASES.values())]
    rows.append(rows[0])  # a file section read twice
    return spark.createDataFrame(rows, "capture_file string, packet_no bigint, ts timestamp, data binary")


def test_probe_requests(spark, packets):
    names = list(CASES)
    got = {names[r["packet_no"]]: (r["ssid"] and bytes(r["ssid"]), r["kind"])
           for r in frames.probe_requests(packets).collect()}
    assert got == {
        "named": (b"home", "directed"),
        "no_elements": (None, "missing"),
        "zero_length": (b"", "broadcast"),
        "whitespace": (b" \t", "broadcast"),
        "nul": (b"\x00", "directed"),
        "rates_first": (b"\x02\x04", "directed"),
        "latin1": (b"caf\xe9", "directed"),
    }


def test_decode_frames_flags_errors(spark, packets):
    rows = {r["packet_no"]: r for r in frames.decode_frames(packets).collect()}
    assert len(rows) == len(CASES)
    names = list(CASES)
    errors = {names[k] for k, r in rows.items() if r["error"] is not None}
    assert errors == {"cut_element", "bad_radiotap", "short", "short_mgmt"}
    assert rows[names.index("data")]["ies"] is None
    quarantined = {names[r["packet_no"]]: r["reason"] for r in frames.undecodable_packets(packets).collect()}
    assert set(quarantined) == errors and all(quarantined.values())
    assert rows[names.index("named")]["ies"][0]["info"] == bytearray(b"home")


def test_capture_to_probes_writes_and_reruns(spark, packets, scratch):
    catalogue = spark.createDataFrame([("cap-a.pcap", "north_mall"), ("cap-empty.pcap", "south_mall")],
                                      "capture_file string, dataset string")
    registry = read_vendor_table(spark.createDataFrame([(1, "AABBCC=Acme")], "line_no bigint, line string"))
    table, quarantine = os.path.join(scratch, "probes"), os.path.join(scratch, "quarantine")
    first = captures.capture_to_probes(spark, packets, catalogue, registry, table, quarantine)
    rows = first.collect()
    assert len(rows) == 7 and {r["dataset"] for r in rows} == {"north_mall"}
    assert {r["vendor"] for r in rows} == {"Acme"}
    again = captures.capture_to_probes(spark, packets, catalogue, registry, table, quarantine)
    assert again.count() == 7
    assert spark.read.parquet(quarantine).count() == 4


def test_with_vendor_keeps_rows(spark):
    df = spark.createDataFrame([("aabbcc000001",), ("ddeeff000001",), (None,), ("aabbcc000001",)], "mac string")
    registry = read_vendor_table(spark.createDataFrame(
        [(1, "AABBCC=Old"), (2, "AABBCC=New=extra"), (3, "ddeeff=lower")], "line_no bigint, line string"))
    got = sorted((r["mac"] or "", r["vendor"]) for r in with_vendor(df, registry).collect())
    assert got == [("", "Unknown"), ("aabbcc000001", "New"), ("aabbcc000001", "New"), ("ddeeff000001", "Unknown")]


def _pcap(order, packets):
    fmt = "<" if order == "little" else ">"
    out = struct.pack(fmt + "IHHiIII", 0xA1B2C3D4, 2, 4, 0, 0, 65535, 127)
    for secs, usec, data in packets:
        out += struct.pack(fmt + "IIII", secs, usec, len(data), len(data)) + data
    return out


def test_read_captures_both_byte_orders(spark, scratch):
    folder = os.path.join(scratch, "caps")
    os.makedirs(folder)
    with open(os.path.join(folder, "little.pcap"), "wb") as f:
        f.write(_pcap("little", [(1772866800, 5, CASES["named"]), (1772866801, 6, CASES["beacon"])]))
    with open(os.path.join(folder, "big.pcap"), "wb") as f:
        # The second record is cut short, as in a file whose sensor lost power.
        f.write(_pcap("big", [(1772866802, 7, CASES["whitespace"])]) + b"\x00\x00\x00\x01\x00")
    pk = read_captures(spark, folder)
    rows = sorted((r["capture_file"], r["packet_no"], bytes(r["data"])) for r in pk.collect())
    assert rows == [("big.pcap", 0, CASES["whitespace"]), ("little.pcap", 0, CASES["named"]),
                    ("little.pcap", 1, CASES["beacon"])]
    ts = pk.where(F.col("capture_file") == "little.pcap").orderBy("packet_no").select(F.unix_micros("ts")).first()[0]
    assert ts == 1772866800_000005
    assert frames.probe_requests(pk).count() == 2


def test_replay_lines_order_and_text(spark):
    rows = [("f", 2, "north", dt.datetime(2026, 3, 7, 7, 0, 1), "aabbcc000001", bytearray(b"home"), "directed", "Acme"),
            ("f", 1, "north", dt.datetime(2026, 3, 7, 7, 0, 1), "aabbcc000002", None, "missing", "Unknown"),
            ("e", 9, "north", dt.datetime(2026, 3, 7, 7, 0, 0, 5), "aabbcc000003", bytearray(b" "), "broadcast", "Bolt"),
            ("e", 3, "north", dt.datetime(2026, 3, 7, 8, 0, 0), "aabbcc000004", bytearray(b"caf\xe9"), "directed", "X")]
    df = spark.createDataFrame(rows, "capture_file string, packet_no bigint, dataset string, ts timestamp, "
                                     "mac string, ssid binary, kind string, vendor string")
    got = [bytes(r["value"]) for r in captures.replay_lines(df).orderBy("seq").collect()]
    seqs = [r["seq"] for r in captures.replay_lines(df).orderBy("seq").collect()]
    assert seqs == [1, 2, 3, 4]
    assert got[0].endswith(b",aabbcc000003,BROADCAST,Bolt") and got[0].startswith(b"1772866800.000005")
    assert got[1].endswith(b",aabbcc000002,None,Unknown")
    assert got[2].endswith(b",aabbcc000001,home,Acme")
    assert got[3].endswith(b",caf\xe9,X")


def test_stream_captures(spark, scratch):
    from probescope.sources.captures import stream_captures
    folder = os.path.join(scratch, "incoming")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.pcap"), "wb") as f:
        f.write(_pcap("little", [(1772866800, 1, CASES["named"]), (1772866801, 2, CASES["data"])]))
    with open(os.path.join(folder, "b.pcap"), "wb") as f:
        f.write(_pcap("big", [(1772866803, 3, CASES["zero_length"])]))
    out = os.path.join(scratch, "probes")
    stream = frames.probe_requests(stream_captures(spark, folder, max_files_per_trigger=1))
    query = (stream.writeStream.format("parquet").option("checkpointLocation", os.path.join(scratch, "ck"))
             .trigger(availableNow=True).start(out))
    query.awaitTermination()
    got = sorted((r["capture_file"], r["packet_no"], r["kind"]) for r in spark.read.parquet(out).collect())
    assert got == [("a.pcap", 0, "directed"), ("b.pcap", 0, "broadcast")]
