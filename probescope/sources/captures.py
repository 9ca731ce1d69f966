"""Capture files (pcap with radiotap link type) to a packet table.

A pcap file has no split markers, so each file is read whole by one task;
parallelism comes from the many rotated files of a capture campaign.  Only
the packet records are cut out here; decoding is in
``probescope.operators.frames``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probescope.functions import frames as FR


def packets_of_files(files: DataFrame) -> DataFrame:
    """Packets ``(capture_file, packet_no, ts, data)`` of capture files given as ``(path, content)`` rows.

    ``capture_file`` is the path as given.  Files that ``unreadable_files``
    reports give no packets.
    """
    return files.select("path", "content").mapInArrow(FR.pcap_batches, FR.PACKET_DDL)


def unreadable_files(files: DataFrame) -> DataFrame:
    """``(path, reason)`` of the ``(path, content)`` rows that are no capture file."""
    formats = [F.lit(bytearray(start)) for start in FR.CAPTURE_FORMATS]
    reason = (F.when(F.col("content").isNull(), "no content")
              .when(F.octet_length("content") < FR.CAPTURE_HEADER_BYTES, "shorter than a file header")
              .when(~F.substring("content", 1, 4).isin(formats), "not a known capture format"))
    return files.select("path", reason.alias("reason")).where("reason is not null")


def _with_file_names(files: DataFrame) -> DataFrame:
    return files.select(F.substring_index("path", "/", -1).alias("path"), "content")


def read_captures(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Packets of one or more stored capture files.

    ``capture_file`` is the file name without its folder, as the capture
    catalogue names files.
    """
    files = spark.read.format("binaryFile").load(paths if isinstance(paths, str) else list(paths))
    return packets_of_files(_with_file_names(files))


def stream_captures(spark: SparkSession, folder: str, glob: str = "*.pcap",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Packets of capture files as they land in ``folder``, as a stream.

    Each new file is read whole by one task, like the batch reader; a file is
    picked up once and must be complete when it appears (write it elsewhere
    and move it in).
    """
    reader = (spark.readStream.format("binaryFile")
              .schema("path string, modificationTime timestamp, length bigint, content binary")
              .option("pathGlobFilter", glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return packets_of_files(_with_file_names(reader.load(folder)))


def union_captures(*packets: DataFrame) -> DataFrame:
    """Several captures as one dataset, duplicates kept."""
    if not packets:
        raise ValueError("give at least one capture")
    out = packets[0]
    for more in packets[1:]:
        out = out.unionByName(more)
    return out
