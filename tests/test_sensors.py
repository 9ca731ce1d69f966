"""Live watching of sensors against plain Python, over several micro-batches and a restart.  All records are made up."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from probescope.operators import telemetry
from probescope.operators.probes import parse_probe_lines
from probescope.streaming import live, sensors
from tests.conftest import records

START = datetime(2026, 3, 7, 8, 0, tzinfo=timezone.utc)
SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, key binary, value binary"
MINUTE = 60_000_000


@pytest.fixture(scope="module")
def rows():
    """``(topic, sensor, offset, microseconds, key, value)``: bursts, pauses of exactly ten minutes, and many repeats."""
    picks, made = random.Random(4), []
    for sensor in range(4):
        at = 0
        for offset in range(150):
            at += picks.choice([0, 1, MINUTE // 2, MINUTE, 10 * MINUTE, 10 * MINUTE + 1] if sensor else [MINUTE // 2])
            topic = picks.choice(["probe-lines", "probe-lines", "probe-lines-keyed", "sensor-heartbeat"])
            made.append((topic, sensor, offset, at, picks.choice([None, b"k"]), picks.choice([None, b"junk", b"1.0,a,x", b"1.0,b,y"])))
    return made


@pytest.fixture(scope="module")
def run(spark, rows, tmp_path_factory):
    """Run a live job over three files in the order of each sensor, the last two after restarts."""
    folder = tmp_path_factory.mktemp("records")

    def drain(start):
        feed = str(folder / f"feed-{random.random()}")
        for part in range(3):
            own = [r for r in rows if (r[2] + 20 * r[1]) * 3 // 210 == part]
            frame = [(t, s, o, START + timedelta(microseconds=us), k and bytearray(k), v and bytearray(v)) for t, s, o, us, k, v in own]
            spark.createDataFrame(frame, SCHEMA).coalesce(1).write.mode("append").parquet(feed)
            live.run_until_drained(start(spark.readStream.schema(SCHEMA).parquet(feed), {"availableNow": True}))
    return drain


def micros(df, *columns):
    start = int(START.timestamp()) * 1_000_000
    for column in columns:
        df = df.withColumn(column, F.unix_micros(column) - start)
    return Counter(map(tuple, df.collect()))


def test_silences(spark, rows, run, tmp_path):
    run(lambda stream, trigger: sensors.live_sensor_activity(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"), trigger=trigger))
    newest, expected = max(r[3] for r in rows), []
    for sensor in range(4):
        times = sorted(r[3] for r in rows if r[1] == sensor)
        expected += [(sensor, a, b) for a, b in zip(times, times[1:]) if b - a > 10 * MINUTE]
        expected += [(sensor, times[-1], None)] if newest - times[-1] > 10 * MINUTE else []
    assert any(e[2] is None for e in expected)
    assert micros(sensors.read_silences(spark, str(tmp_path / "out")), "silent_from", "back_at") == Counter(expected)


def test_unmatched_heartbeats(spark, rows, run, tmp_path):
    for start in (sensors.store_heartbeats, sensors.store_probe_minutes):
        run(lambda stream, trigger: start(stream, str(tmp_path / start.__name__), str(tmp_path / f"{start.__name__}-checkpoint"), trigger))
    alive = {(r[1], r[3] // MINUTE) for r in rows if r[0] != "sensor-heartbeat" and r[5] is not None}
    expected = [(r[1], r[2], r[3]) for r in rows if r[0] == "sensor-heartbeat" and (r[1], r[3] // MINUTE) not in alive]
    beats, minutes = (spark.read.parquet(str(tmp_path / name)) for name in ("store_heartbeats", "store_probe_minutes"))
    assert expected and micros(sensors.unmatched_heartbeats(beats, minutes), "kafka_ts") == Counter(expected)


def test_redeliveries(spark, rows, run, tmp_path):
    run(lambda stream, trigger: sensors.live_redeliveries(stream, *[str(tmp_path / x) for x in ("again", "clean", "state", "checkpoint")],
                                                          trigger=trigger))
    expected, clean, last = [], [], {}
    for topic, sensor, offset, at, key, value in rows:
        if topic == "sensor-heartbeat" or value is None:
            continue
        before = last.get((topic, sensor, key, value))
        last[topic, sensor, key, value] = at
        if before is not None and at - before <= 10 * MINUTE:
            expected.append((topic, sensor, offset, at, at - before))
        else:
            clean.append((topic, sensor, offset, at))
    columns = ["topic", "kafka_partition", "kafka_offset", "kafka_ts"]
    assert micros(spark.read.parquet(str(tmp_path / "again")).select(*columns, "delay_us"), "kafka_ts") == Counter(expected)
    assert micros(spark.read.parquet(str(tmp_path / "clean")).select(*columns), "kafka_ts") == Counter(clean)


def test_redeliveries_of_odd_records(spark):
    """Records without a time, key or sensor, a record that comes twice, and one that was there before."""
    def frame(made):
        return spark.createDataFrame([("probe-lines", sensor, offset, None if at is None else START + timedelta(microseconds=at), key, bytearray(b"1.0,a,x"))
                                      for sensor, offset, at, key in made], SCHEMA)

    found = sensors.with_delay(frame([(1, 3, 5, None), (1, 4, 10 * MINUTE + 5, None), (1, 4, 10 * MINUTE + 5, None), (1, 5, None, None),
                                      (1, 6, None, None), (None, 1, 7, None), (None, 2, 9, None), (2, 1, 0, bytearray(b"k")), (2, 2, 25 * MINUTE, bytearray(b"k"))]),
                               frame([(1, 2, 1, None), (1, 3, 5, None), (2, 0, -10 * MINUTE - 1, bytearray(b"k"))]), 600)
    assert Counter((r.kafka_partition, r.kafka_offset, r.delay_us) for r in found.collect()) == Counter([
        (1, 3, 0), (1, 4, 10 * MINUTE), (1, 4, 0), (1, 5, None), (1, 6, None), (None, 1, None), (None, 2, 2), (2, 1, None), (2, 2, None)])


def test_redeliveries_read_records_once(spark, tmp_path):
    """Records are read and shuffled once; what they pass on to the next stretch is the only other shuffle."""
    spark.range(1000).selectExpr("'probe-lines' topic", "0 kafka_partition", "id kafka_offset", "timestamp_seconds(id * 9) kafka_ts",
                                 "cast(null as binary) key", "cast(cast(id % 50 as string) as binary) value").write.parquet(str(tmp_path / "records"))
    stored = spark.read.parquet(str(tmp_path / "records"))
    found = sensors.with_delay(stored, stored.limit(0), 600)
    assert Counter(r.delay_us for r in found.collect()) == {None: 50, 450_000_000: 950}
    plan = found._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert plan.count("FileScan") == 1
    assert plan.count("+- Exchange hashpartitioning") == 2


def test_probes_at_post(spark):
    """Posts before, at and between the times of probes, retried ones, and payloads without a total."""
    times = [5, 5, 5, 7, 9.5, 1, 20] + [12] * 30
    probes = parse_probe_lines(records(spark, [f"{t}.0,a,x" if isinstance(t, int) else f"{t},a," for t in times]
                                       + ["5.0,a,None", "nan,a,x", "5.0,a"]))
    posts = [(1, 0, None), (2, 1, '{"probestotalTabela": 4}'), (3, 5, '{"probestotalTabela": "7.5"}'), (4, 5, '{"probestotalTabela": "7.5"}'),
             (5, 6, '{"other": 1}'), (6, 12, "{}"), (7, 100, '{"probestotalTabela": null}'), (8, 9, "broken")]
    messages = (spark.createDataFrame([(i, "board", s, p) for i, s, p in posts], "msg_id bigint, entity string, s int, payload string")
                .withColumn("ts", F.timestamp_seconds("s")))
    found = {(r.msg_id, r.probes, r.posted) for r in telemetry.probes_at_post(messages, probes).collect()}
    posted = {2: 4.0, 3: 7.5, 4: 7.5}
    assert found == {(i, sum(t <= s for t in times), posted.get(i)) for i, s, _ in posts}
