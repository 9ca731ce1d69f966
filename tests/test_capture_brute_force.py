"""Probe requests of the stored packets against a separately written decoder run in the test."""

from __future__ import annotations

import os
import struct

import pytest

from probescope.operators import frames
from probescope.sources.tables import read_table

BLANK = set(b" \t\n\x0b\x0c\r")


def decode_probe(data: bytes):
    """Independent reading of one packet: None unless it is a decodable probe request."""
    if len(data) < 4:
        return None
    (rt_len,) = struct.unpack_from("<H", data, 2)
    if not 8 <= rt_len <= len(data):
        return None
    f = data[rt_len:]
    if len(f) < 10:
        return None
    kind, sub = (f[0] >> 2) & 3, f[0] >> 4
    if kind == 0 and len(f) < 24:
        return None
    if (kind, sub) != (0, 4):
        return None
    elements, pos = [], 24
    while pos < len(f):
        if len(f) - pos < 2 or len(f) - pos - 2 < f[pos + 1]:
            return None
        elements.append(f[pos + 2:pos + 2 + f[pos + 1]])
        pos += 2 + f[pos + 1]
    ssid = elements[0] if elements else None
    if ssid is None:
        label = "missing"
    elif all(b in BLANK for b in ssid):
        label = "broadcast"
    else:
        label = "directed"
    return f[10:16].hex(), ssid, label


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_probe_requests_match_an_independent_decoder(spark, data_dir, dataset):
    packets = read_table(spark, os.path.join(data_dir, dataset), "capture_packets")
    want = {}
    for r in packets.select("capture_file", "packet_no", "data").collect():
        decoded = decode_probe(bytes(r["data"]))
        if decoded is not None:
            want[(r["capture_file"], r["packet_no"])] = decoded
    got = {(r["capture_file"], r["packet_no"]): (r["mac"], None if r["ssid"] is None else bytes(r["ssid"]), r["kind"])
           for r in frames.probe_requests(packets).collect()}
    assert got == want


def decode_any(data: bytes):
    """Independent reading of any packet: (type, subtype, src, elements) or 'error'."""
    if len(data) < 4:
        return "error"
    (rt_len,) = struct.unpack_from("<H", data, 2)
    if not 8 <= rt_len <= len(data):
        return "error"
    f = data[rt_len:]
    if len(f) < 10:
        return "error"
    kind, sub = (f[0] >> 2) & 3, f[0] >> 4
    if kind == 0 and len(f) < 24:
        return "error"
    src = f[10:16].hex() if len(f) >= 16 else None
    start = {4: 24, 5: 36, 8: 36}.get(sub) if kind == 0 else None
    if start is None:
        return kind, sub, src, None
    elements, pos = [], start
    while pos < len(f):
        if len(f) - pos < 2 or len(f) - pos - 2 < f[pos + 1]:
            return "error"
        elements.append((f[pos], f[pos + 2:pos + 2 + f[pos + 1]]))
        pos += 2 + f[pos + 1]
    return kind, sub, src, elements


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_decode_frames_match_an_independent_decoder(spark, data_dir, dataset):
    packets = read_table(spark, os.path.join(data_dir, dataset), "capture_packets")
    want = {(r["capture_file"], r["packet_no"]): decode_any(bytes(r["data"]))
            for r in packets.select("capture_file", "packet_no", "data").collect()}
    got = {}
    for r in frames.decode_frames(packets).collect():
        if r["error"] is not None:
            value = "error"
        else:
            ies = None if r["ies"] is None else [(e["id"], bytes(e["info"])) for e in r["ies"]]
            value = (r["frame_type"], r["subtype"], r["src"], ies)
        got[(r["capture_file"], r["packet_no"])] = value
    assert got == want
