"""Capture packets to frames and probe requests.

Decoding runs in ``mapInArrow`` (see ``probescope.functions.frames``); the
rest is Spark expressions.  Repeated packet rows (a file section read twice)
are dropped after decoding and projection, so the shuffle that removes them
carries a few narrow columns instead of whole packets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probescope.functions import columns as C
from probescope.functions import frames as FR

PACKET_KEY = ["capture_file", "packet_no"]
# First bytes of a frame by kind; the lowest two bits hold the protocol version.
_PROBE_REQUEST = ("40", "41", "42", "43")
_BEACON = ("80", "81", "82", "83")
_NETWORK_NAME = 0  # id of the element that holds the name


def decode_frames(packets: DataFrame) -> DataFrame:
    """Frame type, subtype, source and information elements of every distinct packet.

    Undecodable packets keep their row with null fields and an ``error``.
    """
    narrow = packets.select("capture_file", "packet_no", "ts", "data")
    return narrow.mapInArrow(FR.decode_batches, FR.FRAME_DDL).dropDuplicates(PACKET_KEY)


def undecodable_packets(packets: DataFrame) -> DataFrame:
    """Packets that cannot be decoded: file, packet number and reason."""
    frames = decode_frames(packets)
    return (frames.where(F.col("error").isNotNull())
            .select("capture_file", "packet_no", F.col("error").alias("reason")))


def _may_be(*first_bytes: str) -> Column:
    """Whether the frame's first byte is one of these (in hex), so that Spark drops other frames before decoding.

    The frame follows the radiotap header, whose length is in its third and
    fourth bytes, the low one first.
    """
    header = F.conv(F.hex(F.concat(F.substring("data", 4, 1), F.substring("data", 3, 1))), 16, 10).cast("int")
    return F.hex(F.substring("data", header + 1, F.lit(1))).isin(*first_bytes)


def probe_requests(packets: DataFrame) -> DataFrame:
    """Probe-request frames with their device, first-element name and kind.

    The name is the info of the first element whatever its id, null when
    there are no elements; it stays raw bytes.  Kind is ``missing`` for no
    name, ``broadcast`` for an empty or whitespace-only name (space, tab, LF,
    VT, FF, CR; NUL is not whitespace), else ``directed``.
    """
    narrow = packets.select("capture_file", "packet_no", "ts", "data").where(_may_be(*_PROBE_REQUEST))
    probes = narrow.mapInArrow(FR.probe_request_batches, FR.PROBE_DDL).dropDuplicates(PACKET_KEY)
    return probes.select("capture_file", "packet_no", "ts", "mac", "ssid",
                         C.frame_probe_kind(F.col("ssid")).alias("kind"))


def probe_requests_and_errors(packets: DataFrame) -> DataFrame:
    """One decoding pass giving probe requests and undecodable packets together.

    Rows with a non-null ``error`` are undecodable packets; the others are
    probe requests as in ``probe_requests``, with their kind.
    """
    narrow = packets.select("capture_file", "packet_no", "ts", "data")
    rows = narrow.mapInArrow(FR.probe_or_error_batches, FR.PROBE_OR_ERROR_DDL).dropDuplicates(PACKET_KEY)
    return rows.withColumn("kind", F.when(F.col("error").isNull(), C.frame_probe_kind(F.col("ssid"))))


def beacons(packets: DataFrame) -> DataFrame:
    """``(capture_file, packet_no, src, ssid)`` of the beacons that announce a network by name.

    The name is that of the first name element, as raw bytes; beacons without
    one, or whose name is empty or white space, hide their network.
    """
    frames = decode_frames(packets.where(_may_be(*_BEACON))).where("frame_type = 0 and subtype = 8")
    name = F.get(F.filter("ies", lambda e: e["id"] == _NETWORK_NAME), F.lit(0))["info"]
    return (frames.select("capture_file", "packet_no", "src", name.alias("ssid"))
            .where(C.frame_probe_kind(F.col("ssid")) == C.DIRECTED))
