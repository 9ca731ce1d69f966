"""CSV reports with a header row, overwriting earlier ones.

Reports are small aggregates (one row per vendor, bucket or dataset), so
they are written as a single CSV file; the link report can be large and is
written by all tasks in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_report(df: DataFrame, path: str, header: Sequence[str] | None = None,
                 single_file: bool = True, order_by: Sequence[str] | None = None) -> None:
    """Overwrite ``path`` with ``df`` as CSV, renaming columns to ``header``.

    ``order_by`` sorts the rows (a numeric sort of histogram buckets, say);
    with ``single_file`` the rows are first gathered into one partition,
    which is meant for small aggregates only.
    """
    out = df
    if header is not None:
        if len(header) != len(df.columns):
            raise ValueError(f"header has {len(header)} names for {len(df.columns)} columns")
        out = out.select(*[F.col(f"`{c}`").alias(h) for c, h in zip(df.columns, header)])
    if single_file:
        out = out.coalesce(1)
    if order_by:
        names = list(header) if header is not None else list(df.columns)
        cols = [F.col(f"`{names[df.columns.index(c)]}`") for c in order_by]
        out = out.sortWithinPartitions(*cols) if single_file else out.orderBy(*cols)
    (out.write.mode("overwrite")
     .option("header", True)
     .option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False)  # names keep their spaces and carriage returns
     .option("ignoreTrailingWhiteSpace", False)
     .option("escape", '"')  # double embedded quotes (RFC 4180) instead of backslash-escaping them
     .csv(path))


def sort_report(df: DataFrame, by: str) -> DataFrame:
    """Sort report rows by a column numerically (``10`` after ``9``), whatever its type."""
    return df.orderBy(F.col(by).cast("long"))
