"""Broker records out: probe lines and keyed count records.

With the Kafka connector present the records go to a Kafka topic; a folder
path stands in for a topic where no broker is reachable.  Records are
written as ``key`` / ``value`` binary columns in both cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_records(df: DataFrame, key: str | None, value: str) -> DataFrame:
    """``key`` / ``value`` binary record columns; an unkeyed record has a null key."""
    key_col = F.col(key).cast("string").cast("binary") if key else F.lit(None).cast("binary")
    return df.select(key_col.alias("key"), F.col(value).cast("string").cast("binary").alias("value"))


def publish_probes(probes: DataFrame, servers: str | None, topic: str, fields: int = 4) -> None:
    """Publish probes as unkeyed wire lines (see ``encode_probe_lines``)."""
    from probescope.operators.probes import encode_probe_lines
    lines = encode_probe_lines(probes, fields)
    write_records(lines.select(F.lit(None).cast("binary").alias("key"), "value"), servers, topic)


def write_records(records: DataFrame, servers: str | None, topic: str) -> None:
    """Write a batch of records to Kafka topic ``topic``, or append them to folder ``topic``."""
    if servers:
        (records.write.format("kafka")
         .option("kafka.bootstrap.servers", servers)
         .option("topic", topic)
         .save())
    else:
        records.write.mode("append").parquet(topic)
