"""Live dashboard jobs over the probe stream.

Every job reads probe-topic records as a stream (Kafka, or a folder of
stored records), parses them with the batch parser, keeps its aggregate in
the state store, and recovers from its checkpoint after a stop or a lost
executor.  Aggregates cover everything since the job first started: there is
no watermark, because the counts are all-time totals and a late probe counts
like any other.

Output goes through ``foreachBatch``:

* keyed running counts run in update mode and write each batch's changed
  rows to a change log (one folder per batch id, rewritten on replay), from
  which the current state is the latest row per key;
* histograms are aggregates of an aggregate, which a single streaming
  aggregation cannot express; the running counts of the keys are logged, each
  batch looks up the old counts of the keys that it changed, and moves those
  keys between buckets of the previous histogram, so emptied buckets disappear;
* dashboard payloads of each batch are posted (or written to an outbox).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from probescope.functions import columns as C
from probescope.operators import counts, telemetry
from probescope.operators.probes import parse_probe_lines, vendor_or_unknown
from probescope.operators.vendors import with_vendor
from probescope.sinks import changelog
from probescope.sinks.telemetry import post_payloads


@dataclass
class Delivery:
    """Where a job's dashboard payloads go: an HTTP endpoint, a sender, or an outbox folder."""

    url: str | None = None
    send: Callable[[str, str], None] | None = None
    outbox: str | None = None

    def post(self, payloads: DataFrame, batch_id: int) -> None:
        if self.url is None and self.send is None and self.outbox is None:
            return
        outbox = f"{self.outbox.rstrip('/')}/batch_id={int(batch_id)}" if self.outbox else None
        post_payloads(payloads, url=self.url, send=self.send, outbox=outbox, outbox_mode="overwrite")


def start_stream(df: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                 output_mode: str = "update", trigger: dict | None = None,
                 query_name: str | None = None) -> StreamingQuery:
    """Start ``df`` with ``process(batch_df, batch_id)`` run on every micro-batch.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (``{"processingTime":
    "1 second"}``, ``{"availableNow": True}``); none means as fast as data comes.
    """
    writer = (df.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(process))
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


# Streaming frames: the same operators as batch, shaped for one streaming aggregate.

def counters_frame(probes: DataFrame, rsd: float = counts.DEFAULT_RSD) -> DataFrame:
    """One running row: six estimates for the dashboard and three exact probe counts."""
    return probes.agg(*counts.live_counter_columns(rsd))


def stream_distinct_counts(probes: DataFrame, key: str, member: str, out: str = "n") -> DataFrame:
    """Exact running count of distinct ``member`` per ``key``: streaming dedup, then one count."""
    pairs = probes.select(key, member).dropDuplicates([key, member])
    return pairs.groupBy(key).agg(F.count(member).cast("bigint").alias(out))


def vendor_distribution_frame(probes: DataFrame) -> DataFrame:
    """Running distinct devices per vendor (streaming dedup, then one count)."""
    with_vendor = probes.withColumn("vendor", vendor_or_unknown())
    return stream_distinct_counts(with_vendor, "vendor", "mac", "devices")


def vendor_exposure_frame(probes: DataFrame) -> DataFrame:
    """Running devices with a directed probe per vendor."""
    directed = probes.where(F.col("kind") == C.DIRECTED).withColumn("vendor", vendor_or_unknown())
    return stream_distinct_counts(directed, "vendor", "mac", "exposed")


def _edges(probes: DataFrame) -> DataFrame:
    directed = probes.where((F.col("kind") == C.DIRECTED) & F.col("mac").isNotNull())
    return directed.select("mac", "ssid").dropDuplicates(["mac", "ssid"])


def ssid_popularity_frame(probes: DataFrame) -> DataFrame:
    """Running distinct devices per directed name."""
    return _edges(probes).groupBy("ssid").agg(F.count(F.lit(1)).cast("bigint").alias("devices"))


def pnl_length_frame(probes: DataFrame) -> DataFrame:
    """Running distinct directed names per device."""
    return _edges(probes).groupBy("mac").agg(F.count(F.lit(1)).cast("bigint").alias("length"))


# Jobs.

def live_counters(records: DataFrame, out: str, checkpoint: str, delivery: Delivery | None = None,
                  rsd: float = counts.DEFAULT_RSD, trigger: dict | None = None) -> StreamingQuery:
    """Keep the six dashboard counters current and post them after each micro-batch."""
    frame = counters_frame(parse_probe_lines(records), rsd)
    return _keyed_job(frame, [], out, checkpoint, telemetry.counter_payloads, delivery, trigger)


def _keyed_job(frame: DataFrame, keys: list[str], out: str, checkpoint: str, payloads, delivery: Delivery | None,
               trigger: dict | None) -> StreamingQuery:
    delivery = delivery or Delivery()

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        changelog.write_batch(batch, out, batch_id, keys)
        if payloads is not None:
            delivery.post(payloads(batch), batch_id)
        batch.unpersist()

    return start_stream(frame, process, checkpoint, "update", trigger)


def live_vendor_distribution(records: DataFrame, out: str, checkpoint: str,
                             delivery: Delivery | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Running devices per vendor; changed vendors posted as ``{vendor}DistFor``."""
    frame = vendor_distribution_frame(parse_probe_lines(records))

    def payloads(batch: DataFrame) -> DataFrame:
        return telemetry.vendor_payloads_of(batch, telemetry.DISTRIBUTION_SUFFIX, "devices")

    return _keyed_job(frame, ["vendor"], out, checkpoint, payloads, delivery, trigger)


def live_vendor_exposure(records: DataFrame, out: str, checkpoint: str,
                         delivery: Delivery | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Running exposing devices per vendor; changed vendors posted as ``{vendor}ExpMar``."""
    frame = vendor_exposure_frame(parse_probe_lines(records))

    def payloads(batch: DataFrame) -> DataFrame:
        return telemetry.vendor_payloads_of(batch, telemetry.EXPOSURE_SUFFIX, "exposed")

    return _keyed_job(frame, ["vendor"], out, checkpoint, payloads, delivery, trigger)


def publish_counts(counts: DataFrame, key: str, value: str, topic: str, checkpoint: str,
                   servers: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Relay a running aggregate's changed rows as text ``(key, value)`` records to a topic."""
    return _relay_job(counts, key, value, topic, checkpoint, servers, trigger)


def _relay_job(frame: DataFrame, key: str, value: str, topic: str, checkpoint: str,
               servers: str | None, trigger: dict | None) -> StreamingQuery:
    def process(batch: DataFrame, batch_id: int) -> None:
        records = batch.select(F.col(key).cast("string").alias("key"),
                               F.col(value).cast("string").alias("value"))
        if servers:
            from probescope.sinks.broker import as_records, write_records
            write_records(as_records(records, "key", "value"), servers, topic)
        else:
            changelog.write_batch(records, topic, batch_id, ["key"])

    return start_stream(frame, process, checkpoint, "update", trigger)


def live_ssid_popularity_relay(records: DataFrame, topic: str, checkpoint: str, servers: str | None = None,
                               trigger: dict | None = None) -> StreamingQuery:
    """Relay each name's changed popularity as a ``(ssid, count text)`` record."""
    frame = ssid_popularity_frame(parse_probe_lines(records))
    return _relay_job(frame, "ssid", "devices", topic, checkpoint, servers, trigger)


def live_pnl_length_relay(records: DataFrame, topic: str, checkpoint: str, servers: str | None = None,
                          trigger: dict | None = None) -> StreamingQuery:
    """Relay each device's changed PNL length as a ``(mac, count text)`` record."""
    frame = pnl_length_frame(parse_probe_lines(records))
    return _relay_job(frame, "mac", "length", topic, checkpoint, servers, trigger)


def _previous_snapshot(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """The snapshot that the batch before ``batch_id`` wrote; the first batch has none before it.

    Every batch writes one, so a snapshot that can't be read is an error: to go
    on without it would start the histogram from zero.
    """
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(changelog.batch_path(path, batch_id - 1))


def _histogram_job(running: DataFrame, key: str, bucket: str, frequency: str, to_payloads, out: str, checkpoint: str,
                   delivery: Delivery | None, trigger: dict | None) -> StreamingQuery:
    """Keep a histogram of the running counts ``(key, bucket)``.

    A key whose count moves from ``old`` to ``new`` takes one from bucket
    ``old`` and adds one to bucket ``new``; those deltas are added to the
    previous snapshot.  Old counts come from the log of counts beside ``out``.
    Buckets that reach zero are dropped from the snapshot and posted with a
    zero so that a latest-value dashboard clears them.
    """
    delivery = delivery or Delivery()
    schema = f"{bucket} bigint, {frequency} bigint"
    counts_log = f"{out.rstrip('/')}.counts"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        known = changelog.latest_by_key(spark, counts_log, [key], last=batch_id - 1) if batch_id else batch.limit(0)
        changes = batch.join(known.select(key, F.col(bucket).alias("_old")), key, "left")
        moves = changes.select(F.inline(F.array(F.struct(F.col(bucket).alias("_bucket"), F.lit(1).alias("_delta")),
                                                F.struct(F.col("_old").alias("_bucket"), F.lit(-1).alias("_delta")))))
        delta = (moves.where(F.col("_bucket") > 0)
                 .groupBy(F.col("_bucket").alias(bucket)).agg(F.sum("_delta").alias("_delta")))
        previous = _previous_snapshot(spark, out, batch_id, schema)
        merged = (previous.join(delta, bucket, "full_outer")
                  .select(F.col(bucket).cast("bigint").alias(bucket),
                          (F.coalesce(F.col(frequency), F.lit(0)) + F.coalesce(F.col("_delta"), F.lit(0)))
                          .cast("bigint").alias(frequency))
                  .persist())
        changelog.write_batch(merged.where(F.col(frequency) > 0).repartition(1), out, batch_id)
        delivery.post(to_payloads(merged.join(delta.select(bucket), bucket, "left_semi")), batch_id)
        changelog.write_batch(batch, counts_log, batch_id, [key])
        merged.unpersist()
        batch.unpersist()

    return start_stream(running, process, checkpoint, "update", trigger)


def live_popularity_histogram(records: DataFrame, out: str, checkpoint: str,
                              delivery: Delivery | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Popularity histogram kept current from each batch's changes in network popularity."""
    running = ssid_popularity_frame(parse_probe_lines(records))
    return _histogram_job(running, "ssid", "devices", "ssids", telemetry.popularity_payloads, out, checkpoint, delivery, trigger)


def live_pnl_length_histogram(records: DataFrame, out: str, checkpoint: str,
                              delivery: Delivery | None = None, trigger: dict | None = None) -> StreamingQuery:
    """PNL-length histogram kept current from each batch's changes in list length."""
    running = pnl_length_frame(parse_probe_lines(records))
    return _histogram_job(running, "mac", "length", "devices", telemetry.pnl_length_payloads, out, checkpoint, delivery, trigger)


def stream_enriched(records: DataFrame, oui_vendors: DataFrame, table: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Parse lines, add the registry vendor of each MAC and append the rows to a Parquet table.

    A stateless stream-static join; the file sink's commit log makes the
    appended table exactly-once across restarts.
    """
    enriched = with_vendor(parse_probe_lines(records), oui_vendors, out="registry_vendor")
    writer = (enriched.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint)
              .format("parquet"))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(table)


def stream_sql_view(spark: SparkSession, records: DataFrame, view: str, out: str, checkpoint: str,
                    sql: str | None = None, trigger: dict | None = None, output_mode: str = "update",
                    keys: list[str] | None = None) -> StreamingQuery:
    """Register the running SSID popularity as view ``view`` and run SQL over it.

    Each micro-batch writes the rows of the query's result (``SELECT * FROM
    <view>`` by default) that it changed.  Queries that sort need
    ``output_mode="complete"``, which writes the whole result every time.
    ``keys`` names the columns that identify a row of another query's result;
    without them no snapshots are written.
    """
    ssid_popularity_frame(parse_probe_lines(records)).createOrReplaceTempView(view)
    result = spark.sql(sql or f"SELECT * FROM {view}")

    def process(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, out, batch_id, keys if sql else ["ssid"])

    return start_stream(result, process, checkpoint, output_mode, trigger)


def live_activity(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep what each device did in each minute of event time; ``read_activity`` counts the devices.

    A record counts in the minute of its own time, however late it comes.
    """
    probes = parse_probe_lines(records).where(F.col("ts").isNotNull())
    seen = (probes.groupBy(F.date_trunc("minute", "ts").alias("minute"), "mac")
            .agg(F.max(F.col("kind") == C.DIRECTED).alias("exposing"),
                 F.count_if(F.col("kind").isin(C.DIRECTED, C.BROADCAST)).alias("probes")))
    return _keyed_job(seen, ["minute", "mac"], out, checkpoint, None, None, trigger)


def read_activity(spark: SparkSession, out: str) -> DataFrame:
    """Devices, exposing devices and probes of each minute, as ``live_activity`` has them now."""
    seen = changelog.latest_by_key(spark, out, ["minute", "mac"])
    return seen.groupBy("minute").agg(F.count("mac").alias("devices"),
                                      F.count_if(F.col("exposing") & F.col("mac").isNotNull()).alias("exposing"),
                                      F.sum("probes").alias("probes"))


def stream_value_counts(relayed: DataFrame, out: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Count relayed count records by their value text, as a second streaming stage.

    Every record counts, so a key relayed in several batches counts once per
    relay; this is a record count, not a histogram of current values.
    """
    frame = relayed.groupBy(F.col("value").cast("string").alias("value")) \
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))

    def process(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, out, batch_id, ["value"])

    return start_stream(frame, process, checkpoint, "update", trigger)


def run_until_drained(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish, re-raising its failure."""
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError("stream did not drain in time")
    if query.exception() is not None:
        raise query.exception()
