"""Written reports: headers, overwriting, CSV validity, and the registry read from a text file.

Vendor names and network names are made up for the test.
"""

from __future__ import annotations

import csv
import glob
import json
import os

from probescope.operators import graph
from probescope.plans import reports
from probescope.sinks.reports import write_report
from probescope.sources.registry import read_vendor_text


def read_csv_rows(folder):
    rows = []
    for path in sorted(glob.glob(os.path.join(folder, "*.csv"))):
        with open(path, newline="", encoding="utf-8") as f:
            rows.append(list(csv.reader(f)))
    return rows


def test_report_header_and_overwrite(spark, tmp_path):
    path = str(tmp_path / "vendors")
    per_vendor = spark.createDataFrame([("Acme, Inc.", 3), ("Bolt", 1)], "vendor string, devices bigint")
    reports.write_vendor_report(per_vendor, path)
    reports.write_vendor_report(per_vendor.limit(1), path)
    files = read_csv_rows(path)
    assert all(f[0] == ["Vendors", "Number_of_Devices"] for f in files)
    assert sum(len(f) - 1 for f in files) == 1


def test_histogram_report_is_sorted(spark, tmp_path):
    path = str(tmp_path / "hist")
    hist = spark.createDataFrame([(10, 1), (2, 5), (1, 7)], "devices bigint, ssids bigint")
    reports.write_popularity_report(hist, path)
    rows = read_csv_rows(path)[0]
    assert rows[0] == ["Number_of_Devices", "Number_of_SSIDs"]
    assert [r[0] for r in rows[1:]] == ["1", "2", "10"]


def test_link_report_is_valid_csv(spark, tmp_path):
    edges = spark.createDataFrame([("a", 'caf,"x"'), ("b", 'caf,"x"'), ("a", "n2"), ("b", "n2"), ("c", "n2")],
                                  "mac string, ssid string")
    rows = graph.link_report_rows(graph.social_links_of(edges))
    path = str(tmp_path / "links")
    reports.write_link_report(rows, path)
    parsed = [r for f in read_csv_rows(path) for r in f[1:]]
    header = read_csv_rows(path)[0][0]
    assert header == ["Combination", "Common_SSIDs", "SSIDs_Popularity", "Adamic-Adar_Index"]
    by_pair = {r[0]: r for r in parsed}
    assert json.loads(by_pair["a,b"][1]) == ['caf,"x"', "n2"]
    assert json.loads(by_pair["a,b"][2]) == [2, 3]


def test_summary_report_header(spark, tmp_path):
    summary = spark.createDataFrame([("all", 10, "4 (40.0%)", 20, "12 (60.0%)", "8 (40.0%)", 5)],
                                    "dataset string, devices bigint, pnls_pct string, total_probes bigint, "
                                    "directed_probes_pct string, broadcast_probes_pct string, ssids bigint")
    path = str(tmp_path / "summary")
    reports.write_summary_report(summary, path)
    rows = read_csv_rows(path)[0]
    assert rows[0] == list(reports.SUMMARY_HEADER)
    assert rows[1] == ["all", "10", "4 (40.0%)", "20", "12 (60.0%)", "8 (40.0%)", "5"]


def test_write_report_rejects_wrong_header(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "n bigint")
    try:
        write_report(df, str(tmp_path / "x"), ["a", "b"])
    except ValueError:
        return
    raise AssertionError("a header of the wrong width was accepted")


def test_registry_text_file(spark, tmp_path):
    path = tmp_path / "vendors.prop"
    # The last line has no final newline.
    path.write_bytes(b"AABBCC=Acme\n\n# comment\nAABBCC=Acme Two\nDDEEFF=Bolt=x\nno equals sign\n112233=Core")
    got = {r["oui"]: r["vendor"] for r in read_vendor_text(spark, str(path)).collect()}
    assert got == {"AABBCC": "Acme Two", "DDEEFF": "Bolt", "112233": "Core"}
