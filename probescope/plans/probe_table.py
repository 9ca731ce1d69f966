"""Parse the probe topics once into a stored, date-partitioned probe table.

Recurring analyses then read typed columns instead of re-parsing raw lines:
a count reads only ``kind``, a vendor breakdown only ``vendor``, ``mac`` and
``kind``, and a date filter prunes whole partitions.  Records are keyed by
(topic, partition, offset): loading one again replaces it, and late records
join those already stored for their date.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from probescope.operators.joins import join_with_nulls
from probescope.operators.probes import PROBE_COLUMNS, RECORD_KEY, parse_probe_lines
from probescope.session import stored

PROBE_TABLE_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("kafka_partition", IntegerType()),
    StructField("kafka_offset", LongType()),
    StructField("ts", TimestampType()),
    StructField("mac", StringType()),
    StructField("ssid", StringType()),
    StructField("vendor", StringType()),
    StructField("kind", StringType()),
    StructField("probe_date", DateType()),
])


def store_probe_lines(records: DataFrame, path: str) -> None:
    """Parse records and add them to the table, partitioned by the probe's UTC date (null ts in its own partition).

    Only the dates of these records are written again, with what they held of
    other records.
    """
    spark = records.sparkSession
    rows = stored(parse_probe_lines(records).withColumn("probe_date", F.to_date(F.col("ts"))), "loaded_probes")
    try:
        earlier = read_probe_table(spark, path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        dates = rows.select("probe_date").distinct()
        others = join_with_nulls(earlier, dates, ["probe_date"], "left_semi").join(rows, list(RECORD_KEY), "left_anti")
        rows = stored(rows.unionByName(others), "merged_probes")  # read in full before their files are replaced
    (rows.hint("rebalance", F.col("probe_date"))  # a few well-filled files for each date
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("probe_date")
     .parquet(path))


def read_probe_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored probes with the parser's columns (``probe_date`` stays available for pruning)."""
    return spark.read.schema(PROBE_TABLE_SCHEMA).parquet(path)


def probes_of(table: DataFrame) -> DataFrame:
    """The parser's columns of a stored probe table, ready for any probe operator."""
    return table.select(*PROBE_COLUMNS)
