"""Token ids of a corpus in binary shard files, each one wavelet matrix.

Documents are dealt into ranges of their ids and written in order, so shards
follow one another without overlap.  A shard file starts with the table of its
documents, so one document's tokens, or the places where an id occurs, can be
found without reading the rest of the corpus.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import LongType, StringType, StructField, StructType

from probescope.llm import storage
from probescope.llm.arrow import spread
from probescope.llm.tokens import ID_BYTES, encoder
from probescope.llm.wavelet import WaveletMatrix
from probescope.session import run_folder, stored

MAGIC = b"WMTOKENS"
#: A shard is closed once it holds so many tokens; documents are never cut.
SHARD_TOKENS = 4_000_000
_TEXTS_AT_ONCE = 1000


def write_shard(folder: str, documents: pa.Table, ids: bytes) -> str:
    """Write one shard: the table of its documents (id and number of tokens), then their tokens."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, documents.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(documents)
    table = sink.getvalue()
    name, file = storage.create(folder, ".tokens")
    with file:
        file.write(MAGIC + struct.pack("<I", table.size))
        file.write(table)
        file.write(WaveletMatrix.build(np.frombuffer(ids, "<u4")).to_bytes())
    return name


def read_shard(name: str) -> tuple[pa.Table, WaveletMatrix]:
    """The documents of a shard, and its tokens."""
    with storage.read(name) as file:
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"{name} is not a token shard")
        size = struct.unpack("<I", file.read(4))[0]
        return pa.ipc.open_stream(file.read(size)).read_all(), WaveletMatrix.from_bytes(file.read())


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, id_column: str = "doc_id", text_column: str = "text",
                 shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Tokenise ``docs`` into shard files under ``folder``; one row for each: ``part``, ``shard``, ``file``, ``n_tokens``.

    Shards ordered by ``part`` and ``shard`` hold the documents in ascending
    order of their ids, those without an id first.  Null and empty texts are
    one end id; rows that share an id follow each other; an empty table gives
    no shards.
    """
    inputs = (docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
              .repartitionByRange("_id").sortWithinPartitions("_id", "_text")
              .select(F.spark_partition_id().alias("part"), "_id", "_text"))
    schema = StructType([StructField("part", LongType()), StructField("shard", LongType()),
                         StructField("file", StringType()), StructField("n_tokens", LongType())])
    name_type = to_arrow_type(docs.schema[id_column].dataType)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, names, ids, size, part, shard = encoder(tokenizer).encode, [], [], 0, None, 0

        def close() -> pa.RecordBatch:
            lengths = pa.array([len(i) // ID_BYTES for i in ids], pa.int64())
            table = pa.table({"id": pa.array(names, name_type), "n_tokens": lengths})
            row = {"part": part, "shard": shard, "file": write_shard(folder, table, b"".join(ids)), "n_tokens": size}
            return pa.RecordBatch.from_pylist([row], to_arrow_schema(schema))

        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                rows = batch.slice(at, _TEXTS_AT_ONCE)
                part = rows.column(0)[0].as_py()
                for name, own in zip(rows.column(1).to_pylist(), encode(rows.column(2).to_pylist())):
                    names.append(name)
                    ids.append(own)
                    size += len(own) // ID_BYTES
                    if size >= shard_tokens:
                        yield close()
                        names, ids, size, shard = [], [], 0, shard + 1
        if ids:
            yield close()

    return stored(inputs.mapInArrow(run, schema), "token-shards")


def read_documents(shards: DataFrame, id_field: StructField) -> DataFrame:
    """One row per document in the shard files: its id, ``start`` (tokens of all before it), ``n_tokens`` and ``ids_crc32``.

    ``shards`` is what ``write_tokens`` returned, and ``id_field`` the schema
    of the ids.  Each task opens the files of the rows that it is given.
    """
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition, not for each document
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(earlier.orderBy("part")), F.lit(0)).alias("before"))
    within = F.coalesce(F.sum("n_tokens").over(earlier.partitionBy("part").orderBy("shard")), F.lit(0))
    placed = (shards.withColumn("within", within).join(parts, "part")
              .select("file", (F.col("before") + F.col("within")).alias("start")))
    schema = StructType([id_field, *[StructField(n, LongType()) for n in ("start", "n_tokens", "ids_crc32")]])
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                documents, tokens = read_shard(row["file"])
                lengths = documents["n_tokens"].to_numpy()
                stops = np.cumsum(lengths)
                ids = memoryview(tokens.ids().tobytes())
                sums = [crc32(ids[a * ID_BYTES:b * ID_BYTES]) for a, b in zip(stops - lengths, stops)]
                columns = [documents["id"].combine_chunks(), pa.array(row["start"] + stops - lengths),
                           documents["n_tokens"].combine_chunks(), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow_schema)],
                                                 schema=arrow_schema)

    return spread(placed, "file").mapInArrow(run, schema)


def tokens_by_document(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write the token files of ``docs`` to the shared folder and read the documents back from them."""
    folder = run_folder(docs.sparkSession, "token-files")
    return read_documents(write_tokens(docs, tokenizer, folder, id_column, text_column), docs.schema[id_column])
