"""The state of a long-running job, read from a snapshot and the batches after it."""

from __future__ import annotations

import os

import pytest

from probescope.sinks import changelog
from probescope.streaming import live
from tests.conftest import records


@pytest.fixture(autouse=True)
def frequent(monkeypatch):
    monkeypatch.setattr(changelog, "SNAPSHOT_EVERY", 3)


def opened(df):
    """Batch folders that reading ``df`` opens."""
    return {name.split("/")[-2] for name in df.inputFiles()}


def test_readers_start_from_the_newest_snapshot(spark, scratch):
    path, state = f"{scratch}/log", {}

    def write(batch_id, rows):
        changelog.write_batch(spark.createDataFrame(list(rows.items()), "key string, n long"), path, batch_id, ["key"])
        state.update(rows)

    for batch_id in range(8):
        write(batch_id, {"all": batch_id, f"own{batch_id}": batch_id, None: batch_id} if batch_id != 4 else {"all": 4})
        assert {r.key: r.n for r in changelog.latest_by_key(spark, path, ["key"]).collect()} == state
    found = changelog.latest_by_key(spark, path, ["key"])
    assert opened(found) == {"batch_id=5", "batch_id=6", "batch_id=7"}
    assert sorted(os.listdir(f"{path}.snapshots")) == ["batch_id=2", "batch_id=5"]
    assert {r.key: r.n for r in changelog.latest_by_key(spark, path, ["key"], last=4).collect()}["all"] == 4
    # The batch of a snapshot is repeated after a failure, with other rows.
    write(5, {"all": 50})
    assert {r.key: r.n for r in changelog.latest_by_key(spark, path, ["key"]).collect()}["all"] == 7
    assert "own5" not in {r.key for r in changelog.latest_by_key(spark, path, ["key"]).collect()}
    assert [r.n for r in changelog.newest_batch(spark, path).where("key = 'all'").collect()] == [7]


def test_histogram_over_many_batches_and_restarts(spark, scratch):
    """Made-up devices reveal ever more networks, so keys move up and leave empty buckets."""
    feed, lines = f"{scratch}/feed", []
    for part in range(7):
        new = [f"1.0,{device:012x},net{n}" for device in range(6) for n in range(part * device // 2 + 1)]
        lines += new
        records(spark, new).coalesce(1).write.mode("append").parquet(feed)
        stream = spark.readStream.schema(records(spark, []).schema).parquet(feed)
        live.run_until_drained(live.live_pnl_length_histogram(stream, f"{scratch}/state", f"{scratch}/checkpoint",
                                                              trigger={"availableNow": True}))
        lengths = [len({x for x in lines if f",{device:012x}," in x}) for device in range(6)]
        found = {r.length: r.devices for r in changelog.newest_batch(spark, f"{scratch}/state").collect()}
        assert found == {n: lengths.count(n) for n in set(lengths)}
