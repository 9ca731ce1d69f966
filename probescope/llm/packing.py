"""Harmonic packing of tokenised documents into sequences of a fixed capacity.

Pieces are classed by reciprocals of the capacity: a piece of class j is at
most 1/j and more than 1/(j+1) of a sequence, so j pieces always fit, whatever
their exact lengths, and a sequence is closed once it holds j.  No search over
open sequences is needed and workers pack on their own.  Documents are cut to
suit the classes: whole sequences first, then halves, quarters and so on, which
fill their sequences to the last token; only a tail shorter than a sixteenth
is left as it is.

What a worker has left in unfinished sequences at its end is joined, and the
last of it becomes sequences whose lengths are powers of two.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from probescope.llm.tokens import ID_BYTES, encoder

CAPACITY = 1024
SMALLEST_CUT = 16
_TEXTS_AT_ONCE = 1000
_FIELDS = ("start", "length", "doc_tokens", "sequence_id", "offset")


class Piece(NamedTuple):
    """Consecutive tokens of one document."""

    document: object
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def size(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, first: int, size: int) -> Piece:
        """``size`` of its tokens from the ``first`` on."""
        return self._replace(start=self.start + first, ids=self.ids[first * ID_BYTES:(first + size) * ID_BYTES])


class Packer:
    """Fills the sequences of one worker."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self._open: dict[int, list[Piece]] = defaultdict(list)

    def add(self, document: Piece) -> Iterator[list[Piece]]:
        """Take a document in; the sequences that it completes."""
        at, size = 0, self.capacity
        while at < document.size:
            left = document.size - at
            if left < size and size > self.capacity // SMALLEST_CUT:
                size = (size + 1) // 2
                continue
            piece = document.part(at, min(size, left))
            at += piece.size
            per_sequence = self.capacity // piece.size
            self._open[per_sequence].append(piece)
            if len(self._open[per_sequence]) == per_sequence:
                yield self._open.pop(per_sequence)

    def finish(self) -> Iterator[list[Piece]]:
        """Sequences made of what is left."""
        waiting = [piece for _, pieces in sorted(self._open.items()) for piece in pieces][::-1]
        self._open.clear()
        left = sum(piece.size for piece in waiting)
        while left:
            room = min(self.capacity, 1 << (left.bit_length() - 1))
            left -= room
            sequence = []
            while room:
                piece = waiting.pop()
                if piece.size > room:
                    waiting.append(piece.part(room, piece.size - room))
                    piece = piece.part(0, room)
                sequence.append(piece)
                room -= piece.size
            yield sequence


def pack(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
         capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of up to ``capacity`` tokens.

    ``tokenizer`` is the path of the vocabulary file on every worker.  ``ids``
    holds the piece's tokens as little-endian 32-bit numbers; ``start`` counts
    the document's tokens before it, ``doc_tokens`` all of them with the end
    id, and ``offset`` the tokens before the piece in its sequence.  Null and
    empty texts are one end id; repeated rows and rows without an id are
    packed like any other; an empty table gives an empty result.
    """
    inputs = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    schema = StructType([docs.schema[id_column], *[StructField(name, LongType()) for name in _FIELDS],
                         StructField("ids", BinaryType())])
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, encode = Packer(capacity), encoder(tokenizer).encode
        sequence_id = TaskContext.get().partitionId() << 33  # no two workers share ids

        def rows(sequences: Iterable[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence_id
            found = []
            for sequence in sequences:
                offset = 0
                for piece in sequence:
                    found.append((piece.document, piece.start, piece.size, piece.doc_tokens, sequence_id, offset, piece.ids))
                    offset += piece.size
                sequence_id += 1
            return pa.RecordBatch.from_arrays([pa.array(list(column), field.type) for column, field in
                                               zip(zip(*found) if found else [[]] * len(arrow_schema), arrow_schema)],
                                              schema=arrow_schema)

        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(at, _TEXTS_AT_ONCE)
                documents = zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist()))
                yield rows(s for name, ids in documents for s in packer.add(Piece(name, 0, ids, len(ids) // ID_BYTES)))
        yield rows(packer.finish())

    return inputs.mapInArrow(run, schema)
