"""Broker records: topic selection and the Kafka source.

Records carry the Kafka source's columns under stable names: ``topic``,
``kafka_partition``, ``kafka_offset``, ``kafka_ts``, ``key`` and ``value``.
The same selection works on a stored copy of a topic (batch), on a file
stream of such copies, and on a live Kafka stream.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Topics that carry probe lines: four-field lines, the older three-field
# lines, and five-field lines keyed by MAC.
PROBE_TOPIC = "probe-lines"
LEGACY_PROBE_TOPIC = "probe-lines-legacy"
KEYED_PROBE_TOPIC = "probe-lines-keyed"
PROBE_TOPICS = (PROBE_TOPIC, LEGACY_PROBE_TOPIC, KEYED_PROBE_TOPIC)
# Default subscription pattern: the probe topics, not sensor heartbeats.
PROBE_TOPIC_PATTERN = "probe-lines.*"

MODES = ("assign", "subscribe", "subscribePattern")


def subscribe_topics(records: DataFrame, mode: str = "subscribePattern",
                     topics: str | Sequence = PROBE_TOPIC_PATTERN) -> DataFrame:
    """Select records the way a Kafka consumer subscribes.

    * ``assign``: ``topics`` lists ``(topic, partition)`` pairs;
    * ``subscribe``: ``topics`` lists topic names (or one comma-separated string);
    * ``subscribePattern``: ``topics`` is a regular expression that must match
      the whole topic name.

    The filter is a plain predicate on ``topic`` / ``kafka_partition``, so it
    reaches the Parquet scan of a stored topic.
    """
    if mode == "assign":
        pairs = [(str(t), int(p)) for t, p in topics]
        if not pairs:
            return records.where(F.lit(False))
        cond = None
        for topic in sorted({t for t, _ in pairs}):
            parts = sorted({p for t, p in pairs if t == topic})
            term = (F.col("topic") == topic) & F.col("kafka_partition").isin(parts)
            cond = term if cond is None else cond | term
        return records.where(cond)
    if mode == "subscribe":
        names = [t.strip() for t in topics.split(",")] if isinstance(topics, str) else list(topics)
        return records.where(F.col("topic").isin(names))
    if mode == "subscribePattern":
        if not isinstance(topics, str):
            raise TypeError("subscribePattern takes one regular expression")
        return records.where(F.col("topic").rlike(f"^(?:{topics})$"))
    raise ValueError(f"mode must be one of {MODES}, not {mode!r}")


def decode_records(records: DataFrame) -> DataFrame:
    """Record key and value as text (bytes kept as they are, invalid UTF-8 included)."""
    return records.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def probe_records(records: DataFrame) -> DataFrame:
    """Records of the three probe topics."""
    return records.where(F.col("topic").isin(list(PROBE_TOPICS)))


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Rename the Kafka source's columns to the record layout used here."""
    return df.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        "key",
        "value",
    )


def read_kafka(spark: SparkSession, servers: str, mode: str, topics: str | Iterable,
               streaming: bool = True, starting_offsets: str = "earliest",
               options: dict[str, str] | None = None) -> DataFrame:
    """Records from Kafka, as a stream (default) or a bounded batch.

    Needs the spark-sql-kafka connector on the classpath.  ``assign`` takes
    ``(topic, partition)`` pairs, the other modes as in ``subscribe_topics``.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    if mode == "assign":
        by_topic: dict[str, list[int]] = {}
        for topic, partition in topics:
            by_topic.setdefault(str(topic), []).append(int(partition))
        import json
        value = json.dumps(by_topic)
    elif mode == "subscribe" and not isinstance(topics, str):
        value = ",".join(topics)
    else:
        value = topics
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option(mode, value)
              .option("startingOffsets", starting_offsets))
    for key, opt in (options or {}).items():
        reader = reader.option(key, opt)
    return from_kafka_columns(reader.load())
