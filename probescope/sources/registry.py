"""The OUI vendor registry: ``OUI=Vendor name`` text lines to one vendor per OUI."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_vendor_table(lines: DataFrame) -> DataFrame:
    """One ``(oui, vendor)`` per OUI from ``(line_no, line)`` registry lines.

    Lines without ``=`` (blank lines, comments) are skipped.  ``oui`` is the
    text before the first ``=`` and ``vendor`` the text up to the second
    ``=`` or the end of the line, both kept exactly (case, spaces, accents and
    a trailing carriage return stay).  Of repeated OUIs the highest line
    number wins; similar names are never merged.
    """
    line = F.col("line")
    entries = lines.where(F.instr(line, "=") > 0).select(
        "line_no",
        F.substring_index(line, "=", 1).alias("oui"),
        F.substring_index(F.substring_index(line, "=", 2), "=", -1).alias("vendor"),
    )
    return entries.groupBy("oui").agg(F.max_by("vendor", "line_no").alias("vendor"))


def read_vendor_text(spark: SparkSession, path: str) -> DataFrame:
    """Registry lines from a text file, numbered in file order (the last line kept even without a newline)."""
    text = spark.read.option("lineSep", "\n").text(path)
    return read_vendor_table(text.select(F.monotonically_increasing_id().alias("line_no"),
                                         F.col("value").alias("line")))


# DuckDB statement of the vendor table.
READ_VENDOR_TABLE_SQL = """
SELECT split_part(line, '=', 1) AS oui, arg_max(split_part(line, '=', 2), line_no) AS vendor
FROM oui_registry_lines WHERE strpos(line, '=') > 0 GROUP BY split_part(line, '=', 1)"""
