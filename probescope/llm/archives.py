"""Web pages in WARC archives compressed with a dictionary of their own.

Every record is a Zstandard frame, so an archive can be entered at any record.
Single pages are short, and most of their markup has been seen before: each
archive trains a dictionary on its first records and carries it in a skippable
frame at its start, where readers of ``.warc.zst`` files look for it.

Pages with equal payloads are stored once; the others become revisit records
that name the stored one.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from probescope.llm import storage
from probescope.llm.arrow import spread
from probescope.session import run_folder, stored

DICTIONARY_FRAME = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Shorter payloads are stored again rather than revisited.
MIN_SHARED_BYTES = 1000
DICTIONARY_BYTES = 64 << 10
#: Text of the first records that a dictionary is trained on.
SAMPLE_BYTES = 2 << 20
#: What one record adds to that at most, so that a long page doesn't stand for all.
RECORD_SAMPLE_BYTES = 128 << 10
#: Longer texts are cut into samples of this length, since training needs several.
PIECE_BYTES = 8 << 10
#: Payload after which a task goes on in a new archive.
ARCHIVE_BYTES = 256 << 20


class Record(NamedTuple):
    """What an archive says about a page."""

    page_id: int | None
    payload_bytes: int
    payload_digest: str
    record_type: str
    refers_to: int | None


RECORDS = StructType([StructField("page_id", LongType()), StructField("payload_bytes", LongType()),
                      StructField("payload_digest", StringType()), StructField("record_type", StringType()),
                      StructField("refers_to", LongType())])


def record_id(page_id: int | None) -> str:
    """A record's name: a UUID of the free-form version 8 that holds the page id (or a mark that there is none)."""
    number = 1 << 66 if page_id is None else page_id % (1 << 64)
    return f"<{uuid.UUID(int=(number >> 62) << 64 | 8 << 76 | 2 << 62 | number % (1 << 62)).urn}>"


def page_of(name: str) -> int | None:
    """The page id in a record's name."""
    number = uuid.UUID(name.strip("<>")).int
    number = (number >> 64 & 0xFFF) << 62 | number % (1 << 62)
    return None if number >> 64 else number - (number >> 63 << 64)


def format_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One uncompressed record.  A revisit keeps the headers of the response, and so the payload's length."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    target = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "about:blank")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(page_id)}",
            f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response"]
    if revisit:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {record_id(refers_to)}"]
    else:
        block += payload
    head += [f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def train(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for records like these; None if they hold too little text for one."""
    samples = [record[at:at + PIECE_BYTES] for record in records for at in range(0, min(len(record), RECORD_SAMPLE_BYTES), PIECE_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        return None


def write_archive(folder: str, records: Iterator[bytes]) -> str:
    """Write records to a new archive in ``folder``."""
    first, size = [], 0
    for record in records:
        first.append(record)
        size += min(len(record), RECORD_SAMPLE_BYTES)
        if size >= SAMPLE_BYTES:
            break
    dictionary = train(first)
    name, file = storage.create(folder, ".warc.zst")
    with file:
        if dictionary:
            content = dictionary.as_bytes()
            file.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        compress = zstandard.ZstdCompressor(dict_data=dictionary).compress
        for part in (first, records):
            for record in part:
                file.write(compress(record))
    return name


def _headers(stream: io.BufferedReader) -> dict[str, str]:
    lines = iter(stream.readline, b"\r\n")
    return dict(line.decode().rstrip("\r\n").partition(": ")[::2] for line in lines if line)


def read_archive(name: str) -> Iterator[tuple[Record, bytes]]:
    """The records of an archive in order, each with its payload (empty for a revisit)."""
    with storage.read(name) as file:
        start, dictionary = file.read(8), None
        magic, size = struct.unpack("<II", start)
        if magic == DICTIONARY_FRAME:
            start, dictionary = b"", zstandard.ZstdCompressionDict(file.read(size))
        reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(_Rest(start, file), read_across_frames=True)
        stream = io.BufferedReader(reader, 1 << 20)
        while stream.readline():  # the version line
            head = _headers(stream)
            block = io.BytesIO(stream.read(int(head["Content-Length"])))
            stream.read(4)
            block.readline()
            length, payload = int(_headers(block)["Content-Length"]), block.read()
            digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
            revisit = head["WARC-Type"] == "revisit"
            if not revisit and hashlib.sha1(payload).hexdigest() != digest:
                raise ValueError(f"{name}: the payload of {head['WARC-Record-ID']} doesn't match its digest")
            yield Record(page_of(head["WARC-Record-ID"]), length, digest, head["WARC-Type"],
                         page_of(head["WARC-Refers-To"]) if revisit else None), payload


class _Rest:
    """A file whose first bytes were read before."""

    def __init__(self, start: bytes, file: pa.NativeFile):
        self._start, self._file = start, file

    def read(self, size: int = -1) -> bytes:
        start, self._start = self._start, b""
        return start or self._file.read(size)


def write_archives(pages: DataFrame, folder: str, date: datetime | None = None, id_column: str = "page_id",
                   url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Archive ``pages`` under ``folder``; one row with the ``file`` for each archive.

    Of pages with equal payloads of at least 1000 bytes, that with the largest
    id is the response and the others revisit it.  A null payload is empty, a
    null address ``about:blank``; pages without an id are archived too, and
    repeated rows get a record each.  ``date`` is when the pages were fetched,
    by default now.
    """
    fetched = (date or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html_column), F.lit("")).cast("binary")
    pages = pages.select(F.col(id_column).cast("bigint").alias("id"), F.col(url_column).alias("url"), payload.alias("payload"))
    digest = F.when(F.octet_length("payload") >= MIN_SHARED_BYTES, F.sha1("payload"))
    # Only digests found twice or more are kept, and stored, so that Spark can pick the join by their size.
    shared = stored(pages.groupBy(digest.alias("digest")).agg(F.max("id").alias("kept"), F.count("*").alias("pages"))
                    .where("digest is not null and pages > 1 and kept is not null").drop("pages"), "shared-payloads")
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("kept")), F.col("kept"))
    marked = pages.withColumn("digest", digest).join(shared, "digest", "left").select("id", "url", "payload", refers_to.alias("refers_to"))
    schema = StructType([StructField("file", StringType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))

        def one_archive(row: tuple) -> Iterator[bytes]:
            size = 0
            while row:
                page_id, url, content, kept = row
                yield format_record(page_id, url, content, kept, kept is not None, fetched)
                size += len(content)
                row = next(rows, None) if size < ARCHIVE_BYTES else None

        while row := next(rows, None):
            yield pa.RecordBatch.from_pydict({"file": [write_archive(folder, one_archive(row))]})

    return stored(marked.mapInArrow(run, schema), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row for each record of the archives that ``write_archives`` returned."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                records = [record for record, _ in read_archive(name)]
                yield pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(zip(*records), to_arrow_schema(RECORDS))],
                                                 schema=to_arrow_schema(RECORDS))

    return spread(archives.select("file"), "file").mapInArrow(run, RECORDS)


def archive_and_read(pages: DataFrame) -> DataFrame:
    """Write the pages to archives in the shared folder and read the records back."""
    return read_archives(write_archives(pages, run_folder(pages.sparkSession, "archives")))
