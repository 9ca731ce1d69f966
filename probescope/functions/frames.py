"""Byte-level decoding of radiotap packets into 802.11 frame fields.

This is the one per-packet Python step of the package: information elements
are a variable-length chain that Spark's expressions cannot walk.  It runs
inside ``mapInArrow`` tasks on Arrow batches, so Spark still partitions the
packets and every later step is a Spark expression.

Layout of a packet (``data``): a radiotap header whose little-endian 16-bit
length sits at bytes 2-3, then the 802.11 frame ``f``.  ``f[0]`` holds the
frame type (bits 2-3) and subtype (bits 4-7); the transmitter address is at
``f[10:16]``.  Management frames carry information elements ``id, length,
info`` after a fixed part: from byte 24 for probe requests (subtype 4) and
from byte 36 for probe responses (5) and beacons (8).
"""

from __future__ import annotations

import itertools
import struct
from collections.abc import Iterator

import pyarrow as pa

MANAGEMENT = 0
PROBE_REQUEST = 4
# Start of the information elements per management subtype.
ELEMENT_OFFSETS = {4: 24, 5: 36, 8: 36}

ELEMENT_TYPE = pa.struct([pa.field("id", pa.int32()), pa.field("info", pa.binary())])
FRAME_SCHEMA = pa.schema([
    pa.field("capture_file", pa.string()),
    pa.field("packet_no", pa.int64()),
    pa.field("ts", pa.timestamp("us", tz="UTC")),
    pa.field("frame_type", pa.int32()),
    pa.field("subtype", pa.int32()),
    pa.field("src", pa.string()),
    pa.field("ies", pa.list_(ELEMENT_TYPE)),
    pa.field("error", pa.string()),
])
FRAME_DDL = ("capture_file string, packet_no bigint, ts timestamp, frame_type int, subtype int, "
             "src string, ies array<struct<id:int,info:binary>>, error string")

PROBE_SCHEMA = pa.schema([
    pa.field("capture_file", pa.string()),
    pa.field("packet_no", pa.int64()),
    pa.field("ts", pa.timestamp("us", tz="UTC")),
    pa.field("mac", pa.string()),
    pa.field("ssid", pa.binary()),
])
PROBE_DDL = "capture_file string, packet_no bigint, ts timestamp, mac string, ssid binary"
PROBE_OR_ERROR_SCHEMA = PROBE_SCHEMA.append(pa.field("error", pa.string()))
PROBE_OR_ERROR_DDL = PROBE_DDL + ", error string"


def decode_packet(data: bytes):
    """Decode one packet.

    Returns ``(frame_type, subtype, src, elements, error)``; ``elements`` is a
    list of ``(id, info)`` or None.  An undecodable packet returns
    ``(None, None, None, None, reason)``.
    """
    if data is None or len(data) < 4:
        return None, None, None, None, "short radiotap header"
    rt_len = data[2] | (data[3] << 8)
    if rt_len < 8 or rt_len > len(data):
        return None, None, None, None, "radiotap length out of range"
    frame = data[rt_len:]
    if len(frame) < 10:
        return None, None, None, None, "frame header cut short"
    frame_type = (frame[0] >> 2) & 3
    subtype = frame[0] >> 4
    if frame_type == MANAGEMENT and len(frame) < 24:
        return None, None, None, None, "management header cut short"
    src = frame[10:16].hex() if len(frame) >= 16 else None
    elements = None
    start = ELEMENT_OFFSETS.get(subtype) if frame_type == MANAGEMENT else None
    if start is not None:
        elements = []
        pos = start
        end = len(frame)
        while pos < end:
            if pos + 2 > end:
                return None, None, None, None, "element header cut short"
            length = frame[pos + 1]
            if pos + 2 + length > end:
                return None, None, None, None, "element runs past the frame"
            elements.append((frame[pos], frame[pos + 2:pos + 2 + length]))
            pos += 2 + length
    return frame_type, subtype, src, elements, None


def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: packets ``(capture_file, packet_no, ts, data)`` to frame rows."""
    for batch in batches:
        cols = {name: batch.column(name) for name in ("capture_file", "packet_no", "ts", "data")}
        out = {name: [] for name in ("frame_type", "subtype", "src", "ies", "error")}
        for data in cols["data"].to_pylist():
            frame_type, subtype, src, elements, error = decode_packet(data)
            out["frame_type"].append(frame_type)
            out["subtype"].append(subtype)
            out["src"].append(src)
            out["ies"].append(None if elements is None
                              else [{"id": i, "info": info} for i, info in elements])
            out["error"].append(error)
        yield pa.RecordBatch.from_arrays(
            [cols["capture_file"].cast(pa.string()), cols["packet_no"].cast(pa.int64()),
             cols["ts"].cast(pa.timestamp("us", tz="UTC")),
             pa.array(out["frame_type"], pa.int32()), pa.array(out["subtype"], pa.int32()),
             pa.array(out["src"], pa.string()), pa.array(out["ies"], pa.list_(ELEMENT_TYPE)),
             pa.array(out["error"], pa.string())],
            schema=FRAME_SCHEMA)


def _probe_rows(batches: Iterator[pa.RecordBatch], with_errors: bool) -> Iterator[pa.RecordBatch]:
    schema = PROBE_OR_ERROR_SCHEMA if with_errors else PROBE_SCHEMA
    for batch in batches:
        files = batch.column("capture_file").to_pylist()
        numbers = batch.column("packet_no").to_pylist()
        keep, macs, names, errors = [], [], [], []
        for row, data in enumerate(batch.column("data").to_pylist()):
            frame_type, subtype, src, elements, error = decode_packet(data)
            if error is not None:
                if with_errors:
                    keep.append(row)
                    macs.append(None)
                    names.append(None)
                    errors.append(error)
                continue
            if frame_type != MANAGEMENT or subtype != PROBE_REQUEST:
                continue
            keep.append(row)
            macs.append(src)
            names.append(elements[0][1] if elements else None)
            errors.append(None)
        take = pa.array(keep, pa.int64())
        arrays = [pa.array([files[i] for i in keep], pa.string()),
                  pa.array([numbers[i] for i in keep], pa.int64()),
                  batch.column("ts").take(take).cast(pa.timestamp("us", tz="UTC")),
                  pa.array(macs, pa.string()), pa.array(names, pa.binary())]
        if with_errors:
            arrays.append(pa.array(errors, pa.string()))
        yield pa.RecordBatch.from_arrays(arrays, schema=schema)


def probe_request_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: only decodable probe requests, as ``(file, no, ts, mac, ssid)``.

    ``ssid`` is the info of the first element, whatever its id; null when the
    frame has no elements.  Only these five narrow columns leave Python.
    """
    return _probe_rows(batches, with_errors=False)


def probe_or_error_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Probe requests as above plus undecodable packets, which carry an ``error`` and no name."""
    return _probe_rows(batches, with_errors=True)


# First four bytes of a capture file: its byte order, and what its fractions of a second count.
CAPTURE_FORMATS = {
    b"\xd4\xc3\xb2\xa1": ("little", "microseconds"),
    b"\xa1\xb2\xc3\xd4": ("big", "microseconds"),
    b"\x4d\x3c\xb2\xa1": ("little", "nanoseconds"),
    b"\xa1\xb2\x3c\x4d": ("big", "nanoseconds"),
}
CAPTURE_HEADER_BYTES = 24
_PACKETS_AT_ONCE = 4096


def pcap_packets(content: bytes) -> Iterator[tuple[int, int, bytes]]:
    """A capture file's records as ``(packet_no, ts_micros, data)``.

    A record cut short at the end of the file ends the capture; a file that is
    too short for a header or of another format has none.
    """
    if len(content) < CAPTURE_HEADER_BYTES or content[:4] not in CAPTURE_FORMATS:
        return
    order, fractions = CAPTURE_FORMATS[content[:4]]
    record = struct.Struct("<IIII" if order == "little" else ">IIII")
    pos, number = CAPTURE_HEADER_BYTES, 0
    while pos + record.size <= len(content):
        seconds, fraction, kept, _ = record.unpack_from(content, pos)
        pos += record.size + kept
        if pos > len(content):
            return
        yield number, seconds * 1_000_000 + (fraction // 1000 if fractions == "nanoseconds" else fraction), content[pos - kept:pos]
        number += 1


PACKET_SCHEMA = pa.schema([
    pa.field("capture_file", pa.string()),
    pa.field("packet_no", pa.int64()),
    pa.field("ts", pa.timestamp("us", tz="UTC")),
    pa.field("data", pa.binary()),
])
PACKET_DDL = "capture_file string, packet_no bigint, ts timestamp, data binary"


def pcap_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: rows ``(name, content)`` of capture files to packet rows, a few thousand at a time."""
    for batch in batches:
        for name, content in zip(batch.column(0), batch.column(1)):
            packets = pcap_packets(content.as_py() or b"")
            while rows := list(itertools.islice(packets, _PACKETS_AT_ONCE)):
                columns = [[name.as_py()] * len(rows), *map(list, zip(*rows))]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PACKET_SCHEMA)], schema=PACKET_SCHEMA)
