"""Running a plain function of texts over a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


#: Texts that a worker holds as Python strings at a time.
_TEXTS_AT_ONCE = 1000


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, a limited number at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
            yield batch.slice(at, _TEXTS_AT_ONCE)


def per_text(docs: DataFrame, keys: list[str], text_column: str, schema: StructType,
             measure: Callable[[list[str | None]], Iterable[tuple]]) -> DataFrame:
    """``keys`` of each row beside its fields from ``measure(texts)``, one tuple per text.

    Only the named columns leave the JVM, under positional names, so further
    columns of ``docs`` neither cost anything nor clash with the results.
    """
    inputs = docs.select(*[F.col(k).alias(f"_{i}") for i, k in enumerate(keys)], F.col(text_column).alias("_text"))
    out = StructType([docs.schema[k] for k in keys] + schema.fields)
    arrow_schema = to_arrow_schema(out)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            fields = zip(*measure(batch.column("_text").to_pylist()))
            columns = [batch.column(i).cast(arrow_schema.field(i).type) for i in range(len(keys))]
            columns += [pa.array(list(v), arrow_schema.field(i).type) for i, v in enumerate(fields, len(keys))]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return inputs.mapInArrow(run, out)


def rows_where(docs: DataFrame, text_column: str, accept: Callable[[list[str | None]], list[bool]]) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text ``accept`` keeps."""
    position = docs.columns.index(text_column)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            yield batch.filter(pa.array(accept(batch.column(position).to_pylist()), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def spread(rows: DataFrame, *columns: str) -> DataFrame:
    """Few rows that each stand for much work, dealt over all shuffle partitions rather than merged by their size."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)
