"""Live jobs equal their batch results after several micro-batches and a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from probescope.operators import counts, graph, probes as P, vendors
from probescope.sinks import changelog
from probescope.sources.registry import read_vendor_table
from probescope.sources.tables import read_table
from probescope.streaming import live

ONCE = {"availableNow": True}


@pytest.fixture(scope="module")
def feed(spark, tables_root, tmp_path_factory):
    """The stored records split into three files; the third lands after a restart."""
    folder = str(tmp_path_factory.mktemp("feed"))
    records = read_table(spark, tables_root, "probe_messages")
    parts = [records.where(F.pmod(F.col("kafka_partition"), F.lit(3)) == i) for i in range(3)]
    incoming = os.path.join(folder, "incoming")
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(folder, f"staged{i}"))
    schema = records.schema

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(incoming)

    def land(i):
        staged = os.path.join(folder, f"staged{i}")
        name = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
        os.makedirs(incoming, exist_ok=True)
        os.link(os.path.join(staged, name), os.path.join(incoming, f"part{i}.parquet"))

    land(0)
    land(1)
    return stream, land, P.parse_probe_lines(records).cache()


@pytest.fixture(scope="module")
def landed_all(feed):
    """Run order helper: the third file lands once, before the restarts of every job."""
    return {"done": False}


def restart_with_third_file(feed, landed_all, start):
    stream, land, _ = feed
    live.run_until_drained(start(stream()))
    if not landed_all["done"]:
        land(2)
        landed_all["done"] = True
    live.run_until_drained(start(stream()))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_live_counters(spark, feed, landed_all, tmp_path):
    out, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    outbox = str(tmp_path / "outbox")
    restart_with_third_file(feed, landed_all, lambda s: live.live_counters(
        s, out, ckpt, live.Delivery(outbox=outbox), trigger=ONCE))
    batch = feed[2]
    got = changelog.latest_by_key(spark, out, []).first().asDict()
    exact = counts.dataset_summary(batch).first()
    assert got["exact_probes"] == exact["probes"]
    assert got["exact_directed"] == exact["directed"] and got["exact_broadcast"] == exact["broadcast"]
    distinct_ts = batch.where("ts is not null").select("ts").distinct().count()
    for est, want in [(got["devices"], exact["devices"]), (got["pnls"], exact["pnls"]),
                      (got["ssids"], exact["ssids"]), (got["probes"], distinct_ts)]:
        assert abs(est - want) <= 0.03 * want
    posted = spark.read.parquet(outbox)
    assert posted.select("key").distinct().count() == 6
    assert posted.select("batch_id").distinct().count() == 3


def test_live_vendor_jobs(spark, feed, landed_all, tmp_path):
    dist, exp = str(tmp_path / "dist"), str(tmp_path / "exp")
    restart_with_third_file(feed, landed_all, lambda s: live.live_vendor_distribution(
        s, dist, str(tmp_path / "c1"), trigger=ONCE))
    restart_with_third_file(feed, landed_all, lambda s: live.live_vendor_exposure(
        s, exp, str(tmp_path / "c2"), trigger=ONCE))
    batch = feed[2]
    assert rows(changelog.latest_by_key(spark, dist, ["vendor"]), "vendor", "devices") == \
        rows(vendors.devices_per_vendor(batch), "vendor", "devices")
    assert rows(changelog.latest_by_key(spark, exp, ["vendor"]), "vendor", "exposed") == \
        rows(vendors.exposing_per_vendor(batch), "vendor", "exposed")


def test_live_histograms_and_relays(spark, feed, landed_all, tmp_path):
    pop, pnl = str(tmp_path / "pop"), str(tmp_path / "pnl")
    t1, t2 = str(tmp_path / "t1"), str(tmp_path / "t2")
    restart_with_third_file(feed, landed_all, lambda s: live.live_popularity_histogram(
        s, pop, str(tmp_path / "c1"), trigger=ONCE))
    restart_with_third_file(feed, landed_all, lambda s: live.live_pnl_length_histogram(
        s, pnl, str(tmp_path / "c2"), trigger=ONCE))
    restart_with_third_file(feed, landed_all, lambda s: live.live_ssid_popularity_relay(
        s, t1, str(tmp_path / "c3"), trigger=ONCE))
    restart_with_third_file(feed, landed_all, lambda s: live.live_pnl_length_relay(
        s, t2, str(tmp_path / "c4"), trigger=ONCE))
    batch = feed[2]
    assert rows(changelog.newest_batch(spark, pop), "devices", "ssids") == \
        rows(graph.popularity_histogram(batch), "devices", "ssids")
    assert rows(changelog.newest_batch(spark, pnl), "length", "devices") == \
        rows(graph.pnl_length_histogram(batch), "length", "devices")
    relayed = changelog.latest_by_key(spark, t1, ["key"])
    want = graph.ssid_popularity(batch).select(F.col("ssid").alias("key"), F.col("devices").cast("string").alias("value"))
    assert relayed.exceptAll(want).count() == 0 and want.exceptAll(relayed).count() == 0
    lengths = changelog.latest_by_key(spark, t2, ["key"])
    want = graph.pnl_length(batch).select(F.col("mac").alias("key"), F.col("length").cast("string").alias("value"))
    assert lengths.exceptAll(want).count() == 0 and want.exceptAll(lengths).count() == 0


def test_stream_enriched_is_exactly_once(spark, feed, landed_all, tables_root, tmp_path):
    table = str(tmp_path / "table")
    registry = read_vendor_table(read_table(spark, tables_root, "oui_registry_lines"))
    restart_with_third_file(feed, landed_all, lambda s: live.stream_enriched(
        s, registry, table, str(tmp_path / "c"), trigger=ONCE))
    got = spark.read.parquet(table)
    want = vendors.with_vendor(feed[2], registry, out="registry_vendor")
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_stream_sql_view(spark, feed, landed_all, tmp_path):
    out = str(tmp_path / "out")
    restart_with_third_file(feed, landed_all, lambda s: live.stream_sql_view(
        spark, s, "running_popularity_test", out, str(tmp_path / "c"), trigger=ONCE))
    assert rows(changelog.latest_by_key(spark, out, ["ssid"]), "ssid", "devices") == \
        rows(graph.ssid_popularity(feed[2]), "ssid", "devices")
