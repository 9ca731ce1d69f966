"""Capture jobs over the stored packets: the probe table, per-site reports and replay numbering."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from probescope.functions.columns import timestamp_to_epoch_text
from probescope.operators import frames
from probescope.plans import captures
from probescope.sources.registry import read_vendor_table
from probescope.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def stored_probes(spark, data_dir, request, tmp_path_factory):
    root = os.path.join(data_dir, request.param)
    folder = str(tmp_path_factory.mktemp("captures"))
    table = captures.capture_to_probes(
        spark, read_table(spark, root, "capture_packets"), read_table(spark, root, "capture_files"),
        read_vendor_table(read_table(spark, root, "oui_registry_lines")),
        os.path.join(folder, "probes"), os.path.join(folder, "quarantine"))
    return root, folder, table


def test_table_holds_each_probe_request_once(spark, stored_probes):
    root, _, table = stored_probes
    want = frames.probe_requests(read_table(spark, root, "capture_packets"))
    assert table.count() == want.count() == table.select("capture_file", "packet_no").distinct().count()


def test_statistics_by_site_match_duckdb(spark, stored_probes):
    _, folder, table = stored_probes
    got = Counter(tuple(r) for r in captures.statistics_by_dataset(table)
                  .select("dataset", "devices", "pnls", "probes", "directed", "broadcast", "ssids").collect())
    con = duckdb.connect()
    rows = con.execute(f"""
        SELECT dataset, count(DISTINCT mac), count(DISTINCT mac) FILTER (WHERE kind = 'directed'),
               count(*) FILTER (WHERE kind <> 'missing'), count(*) FILTER (WHERE kind = 'directed'),
               count(*) FILTER (WHERE kind = 'broadcast'), count(DISTINCT ssid) FILTER (WHERE kind = 'directed')
        FROM read_parquet('{folder}/probes/*/*/*.parquet', hive_partitioning = true)
        GROUP BY dataset""").fetchall()
    assert got == Counter(tuple(r) for r in rows)


def test_graph_by_site_laws(spark, stored_probes):
    _, _, table = stored_probes
    for r in captures.graph_stats_by_dataset(table).collect():
        assert r["e"] >= r["v2"]
        assert r["v1"] >= 1


def test_replay_numbering_matches_a_global_ranking(spark, stored_probes):
    _, _, table = stored_probes
    got = captures.replay_lines(table)
    order = Window.orderBy("ts", "capture_file", "packet_no")
    want = table.select(F.row_number().over(order).cast("bigint").alias("seq"), "ts", "mac")
    joined = got.join(want, "seq")
    assert got.count() == want.count() == joined.count()
    line = F.col("value").cast("string")
    wrong = joined.where((F.substring_index(line, ",", 1) != timestamp_to_epoch_text(F.col("ts")))
                         | (F.substring_index(F.substring_index(line, ",", 2), ",", -1) != F.col("mac")))
    assert wrong.count() == 0


def test_site_histogram_reports(spark, stored_probes, tmp_path):
    import csv
    import glob
    from probescope.plans import reports
    _, _, table = stored_probes
    pnl, pop = captures.histograms_by_dataset(table)
    path = str(tmp_path / "pnl")
    captures.write_histograms_by_dataset(pnl, "length", reports.PNL_LENGTH_HEADER, path)
    files = glob.glob(f"{path}/dataset=*/*.csv")
    assert files
    for name in files:
        with open(name, newline="") as f:
            rows = list(csv.reader(f))
        assert rows[0] == list(reports.PNL_LENGTH_HEADER)
        buckets = [int(r[0]) for r in rows[1:]]
        assert buckets == sorted(buckets)
    total = sum(r["devices"] for r in pnl.collect())
    exposing = table.where("kind = 'directed'").select("dataset", "mac").distinct().count()
    assert total == exposing
