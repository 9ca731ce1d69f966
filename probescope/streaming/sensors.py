"""Watching the sensors themselves over the record stream: silences, deaf sensors and redelivered records.

A sensor is a broker partition.  Sensors fall behind and catch up, so none of
these jobs drops late records by a common watermark: silences and minutes with
probes are kept as small aggregates that take records in any order, and
redeliveries rely only on the order that the broker keeps within a partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from probescope.sinks import changelog
from probescope.sources.broker import probe_records
from probescope.streaming.live import start_stream

HEARTBEAT_TOPIC = "sensor-heartbeat"
_MICROS_PER_SECOND = 1_000_000
_ALIKE = ["topic", "kafka_partition", "key", "value"]
_RECORD = [*_ALIKE, "kafka_offset", "kafka_ts"]


def _slot(ts: str, seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(seconds * _MICROS_PER_SECOND))


# Silences.

def live_sensor_activity(records: DataFrame, out: str, checkpoint: str, silence_seconds: int = 600,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep the first and last record time of each sensor in each stretch of ``silence_seconds``.

    Records of every topic count, unreadable ones too.
    """
    active = (records.groupBy("kafka_partition", _slot("kafka_ts", silence_seconds).alias("slot"))
              .agg(F.min("kafka_ts").alias("first_ts"), F.max("kafka_ts").alias("last_ts")))

    def process(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, out, batch_id, ["kafka_partition", "slot"])

    return start_stream(active, process, checkpoint, "update", trigger)


def read_silences(spark: SparkSession, out: str, silence_seconds: int = 600) -> DataFrame:
    """``(kafka_partition, silent_from, back_at)``: stretches of more than ``silence_seconds`` without a record.

    ``back_at`` is null while the silence lasts, measured against the newest
    record of any sensor.  Records of one stretch of that length lie closer
    together, so only neighbouring stretches are compared.
    """
    active = changelog.latest_by_key(spark, out, ["kafka_partition", "slot"])
    following = F.lead("first_ts").over(Window.partitionBy("kafka_partition").orderBy("slot"))
    spans = active.select("kafka_partition", F.col("last_ts").alias("silent_from"), following.alias("back_at"))
    until = F.coalesce("back_at", active.agg(F.max("last_ts")).scalar())
    return spans.where(F.unix_micros(until) - F.unix_micros("silent_from") > silence_seconds * _MICROS_PER_SECOND)


# Heartbeats without probes.

def store_heartbeats(records: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the heartbeats of the record stream to a table."""
    beats = records.where(F.col("topic") == HEARTBEAT_TOPIC).select("kafka_partition", "kafka_offset", "kafka_ts")
    return _append(beats, table, checkpoint, trigger)


def store_probe_minutes(records: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each minute in which a sensor delivered a probe, once, to a table."""
    probes = probe_records(records).where(F.col("value").isNotNull())
    minutes = probes.select("kafka_partition", _slot("kafka_ts", 60).alias("minute")).dropDuplicates()
    return _append(minutes, table, checkpoint, trigger)


def _append(rows: DataFrame, table: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint).format("parquet")
    return (writer.trigger(**trigger) if trigger else writer).start(table)


def unmatched_heartbeats(heartbeats: DataFrame, probe_minutes: DataFrame) -> DataFrame:
    """Heartbeats whose sensor delivered no probe in the same minute.

    The streams are matched when they are read.  An outer join of the two
    streams would wait for both to move on, and keep the last minutes back.
    """
    keys = ["kafka_partition", "minute"]
    return (heartbeats.withColumn("minute", _slot("kafka_ts", 60)).join(probe_minutes, keys, "left_anti")
            .select("kafka_partition", "kafka_offset", "kafka_ts"))


# Redeliveries.

def with_delay(records: DataFrame, earlier: DataFrame, within_seconds: int) -> DataFrame:
    """``records`` with ``delay_us``, the time since the record just before that repeats it; null beyond ``within_seconds``.

    ``earlier`` holds records from before that may be repeated.  That record
    lies in the same stretch of ``within_seconds`` or in the one before, which
    passes on its newest; so records that never end repeating are compared in
    many groups.

    Spark reads and shuffles the records once for both uses, as long as both
    need the same columns.  What is passed on is partitioned like the records,
    so that the window needs no further shuffle.
    """
    in_order, groups = ["kafka_ts", "kafka_offset", "new"], [*_ALIKE, "slot"]
    placed = (records.withColumn("new", F.lit(True)).unionByName(earlier.withColumn("new", F.lit(False)))
              .withColumn("slot", _slot("kafka_ts", within_seconds)).repartition(*groups))
    passed_on = (placed.groupBy(*groups).agg(F.max(F.struct(*in_order)).alias("newest"))
                 .select(*_ALIKE, (F.col("slot") + 1).alias("slot"), "newest.kafka_ts", "newest.kafka_offset", F.lit(False).alias("new"))
                 .repartition(*groups))
    before = F.lag("kafka_ts").over(Window.partitionBy(*groups).orderBy(*in_order))
    delay = F.unix_micros("kafka_ts") - F.unix_micros(before)
    return (placed.unionByName(passed_on).withColumn("delay_us", delay).where("new")
            .select(*_RECORD, F.when(F.col("delay_us") <= within_seconds * _MICROS_PER_SECOND, F.col("delay_us")).alias("delay_us")))


def _still_repeatable(records: DataFrame, within_seconds: int) -> DataFrame:
    """The newest record of each kind, unless its sensor has since sent records for longer than ``within_seconds``."""
    sensors = records.groupBy("topic", "kafka_partition").agg(F.unix_micros(F.max("kafka_ts")).alias("now"))
    recent = F.unix_micros("kafka_ts") >= F.col("now") - within_seconds * _MICROS_PER_SECOND
    return (records.join(F.broadcast(sensors), ["topic", "kafka_partition"]).where(recent)
            .groupBy(*_ALIKE).agg(F.max(F.struct("kafka_ts", "kafka_offset")).alias("newest"))
            .select(*_ALIKE, "newest.*").select(*_RECORD))


def live_redeliveries(records: DataFrame, redelivered: str, clean: str, state: str, checkpoint: str,
                      within_seconds: int = 600, trigger: dict | None = None) -> StreamingQuery:
    """Write probe records that repeat one of the last ``within_seconds`` to ``redelivered`` and all others to ``clean``.

    A record repeats another one if topic, partition, key and value are equal.
    Each micro-batch is compared with itself and with the newest record of each
    kind from the batches before, kept for ``within_seconds`` of their sensor's
    time.  That state has two places: a batch writes one and reads the other,
    so a batch repeated after a failure finds what it found before.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        earlier = batch.limit(0)
        if batch_id:
            earlier = batch.sparkSession.read.schema(batch.schema).parquet(f"{state}/{(batch_id - 1) % 2}")
        delayed = with_delay(batch, earlier, within_seconds).persist()
        changelog.write_batch(delayed.where("delay_us is not null"), redelivered, batch_id)
        changelog.write_batch(delayed.where("delay_us is null").drop("delay_us"), clean, batch_id)
        known = delayed.drop("delay_us").unionByName(earlier)
        _still_repeatable(known, within_seconds).write.mode("overwrite").parquet(f"{state}/{batch_id % 2}")
        delayed.unpersist()

    probes = probe_records(records).where(F.col("value").isNotNull()).select(*_RECORD)
    return start_stream(probes, process, checkpoint, "append", trigger)
