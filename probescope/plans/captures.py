"""From capture packets to a stored probe table, and the per-site reports over it."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, DateType, LongType, StringType, StructField, StructType,
                               TimestampType)

from probescope.functions import columns as C
from probescope.operators import counts, vendors
from probescope.operators.frames import probe_requests, probe_requests_and_errors
from probescope.operators.ordering import before_each_bucket
from probescope.session import stored

PROBE_TABLE_COLUMNS = ("capture_file", "packet_no", "dataset", "ts", "mac", "ssid", "kind", "vendor")
PROBE_TABLE_SCHEMA = StructType([
    StructField("packet_no", LongType()),
    StructField("dataset", StringType()),
    StructField("ts", TimestampType()),
    StructField("mac", StringType()),
    StructField("ssid", BinaryType()),
    StructField("kind", StringType()),
    StructField("vendor", StringType()),
    StructField("capture_file", StringType()),
    StructField("run", StringType()),
    StructField("capture_date", DateType()),
])

def attach_capture_details(probes: DataFrame, catalogue: DataFrame, oui_vendors: DataFrame) -> DataFrame:
    """Add the site (``dataset``, null for an uncatalogued file) and the registry vendor."""
    with_site = probes.join(catalogue.select("capture_file", "dataset"), "capture_file", "left")
    return vendors.with_vendor(with_site, oui_vendors).select(*PROBE_TABLE_COLUMNS)


def capture_probes(packets: DataFrame, catalogue: DataFrame, oui_vendors: DataFrame) -> DataFrame:
    """Probe rows of the captures: one per distinct probe-request packet, with site and vendor."""
    return attach_capture_details(probe_requests(packets), catalogue, oui_vendors)


def write_probe_table(probes: DataFrame, files: DataFrame, path: str) -> None:
    """Add the probes of ``files`` to the table at ``path``, in place of what it held for them.

    Each run appends its rows, partitioned by date, under a name of its own,
    and then lists its files with that name.  Readers take a file's rows from
    the newest run that lists it, so rows whose date moved leave nothing behind,
    nor does a file that has no probes any more; a run that failed is never seen.
    """
    run = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex}"
    (probes.withColumn("capture_date", F.to_date("ts")).withColumn("run", F.lit(run))
     .hint("rebalance", F.col("capture_date"))  # a few well-filled files for each date
     .write.mode("append").partitionBy("capture_date").parquet(f"{path}/probes"))
    (files.select("capture_file").distinct().withColumn("run", F.lit(run))
     .write.mode("append").parquet(f"{path}/runs"))


def read_probe_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored probe table back with its declared column types."""
    newest = spark.read.parquet(f"{path}/runs").groupBy("capture_file").agg(F.max("run").alias("run"))
    rows = spark.read.schema(PROBE_TABLE_SCHEMA).parquet(f"{path}/probes")
    return rows.join(newest, ["capture_file", "run"]).select(*PROBE_TABLE_COLUMNS)


def capture_to_probes(spark: SparkSession, packets: DataFrame, catalogue: DataFrame, oui_vendors: DataFrame,
                      table: str, quarantine: str, files: DataFrame | None = None) -> DataFrame:
    """Decode once, write the probe table and the quarantine of undecodable packets.

    ``files`` (``capture_file``) names the files that were read, by default
    those with packets.  What the table held for them is replaced, also for a
    file that holds no packets any more.
    Returns the stored table.  The decoded rows (probe requests and errors
    only, without packet bytes) are written once under the checkpoint folder
    and both outputs are cut from that copy, so packets are decoded a single
    time and a lost executor never sends the job back to decoding.
    """
    decoded = stored(probe_requests_and_errors(packets), "decoded_captures")
    (decoded.where(F.col("error").isNotNull())
     .select("capture_file", "packet_no", F.col("error").alias("reason"))
     .write.mode("overwrite").parquet(quarantine))
    good = decoded.where(F.col("error").isNull()).drop("error")
    write_probe_table(attach_capture_details(good, catalogue, oui_vendors), packets if files is None else files, table)
    return read_probe_table(spark, table)


def statistics_by_dataset(probes: DataFrame) -> DataFrame:
    """Headline statistics per capture site (a null site is its own group)."""
    return counts.summary_by(probes, ["dataset"])


def graph_stats_by_dataset(probes: DataFrame) -> DataFrame:
    """Graph size and degrees per capture site."""
    return counts.graph_stats_by(probes, ["dataset"])


def histograms_by_dataset(probes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """PNL-length and popularity histograms per site: ``(dataset, length, devices)``, ``(dataset, devices, ssids)``."""
    edges = (probes.where((F.col("kind") == C.DIRECTED) & F.col("mac").isNotNull())
             .select("dataset", "mac", "ssid").distinct())
    lengths = edges.groupBy("dataset", "mac").agg(F.count(F.lit(1)).alias("length"))
    pnl_hist = (lengths.groupBy("dataset", F.col("length").cast("bigint").alias("length"))
                .agg(F.count(F.lit(1)).cast("bigint").alias("devices")))
    pops = edges.groupBy("dataset", "ssid").agg(F.count(F.lit(1)).alias("devices"))
    pop_hist = (pops.groupBy("dataset", F.col("devices").cast("bigint").alias("devices"))
                .agg(F.count(F.lit(1)).cast("bigint").alias("ssids")))
    return pnl_hist, pop_hist


def write_histograms_by_dataset(histogram: DataFrame, bucket: str, header, path: str) -> None:
    """One CSV report per site (``dataset=<site>`` folders), rows ascending by bucket, with a header."""
    columns = [c for c in histogram.columns if c != "dataset"]
    named = histogram.select("dataset", *[F.col(c).alias(h) for c, h in zip(columns, header)])
    (named.repartition("dataset").sortWithinPartitions("dataset", header[columns.index(bucket)])
     .write.mode("overwrite").partitionBy("dataset").option("header", True).csv(path))


def replay_lines(probes: DataFrame) -> DataFrame:
    """Capture probes as wire lines in event-time order, numbered ``seq`` from 1.

    The order is ``(ts, capture_file, packet_no)``.  Rows are dealt into ranges
    of that order, so a moment with very many probes is spread too, and each
    range is numbered on its own; the rows in earlier ranges are then added.
    Numbered rows are stored, since Spark might draw the ranges anew when a
    task is repeated.
    """
    name = (F.when(F.col("kind") == C.MISSING, F.lit(C.MISSING_MARKER).cast("binary"))
            .when(F.col("kind") == C.BROADCAST, F.lit(C.BROADCAST_MARKER).cast("binary"))
            .otherwise(F.col("ssid")))
    comma = F.lit(",").cast("binary")
    value = F.concat(C.timestamp_to_epoch_text(F.col("ts")).cast("binary"), comma,
                     F.coalesce(F.col("mac"), F.lit("")).cast("binary"), comma,
                     F.coalesce(name, F.lit("").cast("binary")), comma,
                     F.coalesce(F.col("vendor"), F.lit("")).cast("binary"))
    order = ["ts", "capture_file", "packet_no"]
    rows = (probes.select(*order, value.alias("value")).repartitionByRange(*order).sortWithinPartitions(*order)
            .select("value", F.monotonically_increasing_id().alias("_place")))
    # The place holds the partition above its lowest 33 bits and the row's position in it below.
    rows = stored(rows.select("value", F.shiftright("_place", 33).alias("_range"),
                              F.col("_place").bitwiseAND((1 << 33) - 1).alias("_n")), "replay_ranges")
    sizes = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = before_each_bucket(sizes, "_range", "_size", "sum", "_offset")
    return rows.join(offsets, "_range").select((F.col("_offset") + F.col("_n") + 1).cast("bigint").alias("seq"), "value")


def device_visits(probes: DataFrame, pause_seconds: int = 1800) -> DataFrame:
    """Visits of each device to each site: its probes, cut where it paused for longer than ``pause_seconds``.

    One row per visit with its first and last time, the microseconds between
    them and the number of probes; probes without a time belong to no visit.
    Probes in one stretch of that length always belong together, so each
    stretch shrinks to one row before a device's stretches are put in order,
    however many probes it sent.
    """
    pause = F.lit(pause_seconds * 1_000_000)
    us = F.unix_micros("ts")
    stretches = (probes.where(F.col("ts").isNotNull()).groupBy("dataset", "mac", (us - F.pmod(us, pause)).alias("_stretch"))
                 .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("probes")))
    in_order = Window.partitionBy("dataset", "mac").orderBy("_stretch")
    away = F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(in_order))
    return (stretches.withColumn("_begins", F.when(away > pause, 1).otherwise(0))
            .withColumn("_visit", F.sum("_begins").over(in_order)).groupBy("dataset", "mac", "_visit")
            .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("probes").alias("probes"))
            .select("dataset", "mac", "first_ts", "last_ts",
                    (F.unix_micros("last_ts") - F.unix_micros("first_ts")).alias("stay_us"), "probes"))
