"""Vendor registry loading and dashboard telemetry building and reading.

Registry lines, vendor names and dashboard posts are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

from probescope.operators import telemetry as T
from probescope.plans import reports
from probescope.sources.registry import read_vendor_table


def test_registry_rules(spark):
    lines = [(1, "AABBCC=Acme"), (2, ""), (3, "# comment"), (4, "AABBCC Acme"), (5, "DDEEFF=Bolt=legacy"),
             (6, "aabbcc=lower"), (7, "112233=Core Inc.\r"), (8, "AABBCC=Acme Two"), (9, "445566="),
             (10, "778899=Acme"), (11, "778890=ACME")]
    got = {r["oui"]: r["vendor"] for r in read_vendor_table(
        spark.createDataFrame(lines, "line_no bigint, line string")).collect()}
    assert got == {"AABBCC": "Acme Two", "DDEEFF": "Bolt", "aabbcc": "lower", "112233": "Core Inc.\r",
                   "445566": "", "778899": "Acme", "778890": "ACME"}


def messages(spark, rows):
    return spark.createDataFrame(rows, "msg_id bigint, entity string, ts timestamp, payload string")


T0 = dt.datetime(2026, 3, 7, 7, 0, 0)


def test_series_parsing(spark):
    rows = [(1, "b", T0, '{"a": 5, "b": "7.5", "c": true, "d": {"x": 1}, "e": null, "f": "x"}'),
            (2, "b", T0, None), (3, "b", T0, '{"a": 5'), (4, "b", T0, "{}"), (5, "b", T0, "[1, 2]"),
            (6, "b", T0, '{"a": "12"}')]
    got = sorted((r["seq"], r["key"], r["value"]) for r in T.telemetry_series(messages(spark, rows)).collect())
    assert got == [(1, "a", 5.0), (1, "b", 7.5), (1, "c", None), (1, "d", None), (1, "e", None), (1, "f", None),
                   (6, "a", 12.0)]


def test_latest_averages_recent(spark):
    t = T0
    rows = [(1, "board", t, '{"pnlsTabela": 3}'),
            (2, "board", t + dt.timedelta(milliseconds=200), '{"pnlsTabela": 5}'),
            (3, "board", t + dt.timedelta(milliseconds=200), '{"pnlsTabela": 4}'),
            (4, "board", t - dt.timedelta(minutes=5), '{"dispositivosTabela": "9"}'),
            (5, "other", t, '{"xDistFor": 1}')]
    series = T.telemetry_series(messages(spark, rows))
    latest = {r["entity"]: r.asDict() for r in T.latest_telemetry(series).collect()}
    assert set(latest) == {"board"}
    assert latest["board"]["pnlsTabela"] == 4.0 and latest["board"]["dispositivosTabela"] == 9.0
    assert latest["board"]["numSSIDsTabela"] is None
    avg = {(r["key"], r["bucket"]): r["avg"] for r in T.telemetry_averages(series).collect()}
    assert avg[("pnlsTabela", T0)] == 4.0
    recent = T.recent_telemetry(series, limit=2).where("key = 'pnlsTabela'").orderBy("rank").collect()
    assert [(r["rank"], r["seq"]) for r in recent] == [(1, 3), (2, 2)]
    old = T.recent_telemetry(series, days=0).count()
    assert old == 0
    picked = T.select_series(series, ["board"], ["pnlsTabela"]).count()
    assert picked == 3


def test_payload_builders(spark):
    summary = spark.createDataFrame([(6, 4, 10, 8, 2, 3)], "devices long, pnls long, probes long, directed long, "
                                                            "broadcast long, ssids long")
    got = {r["key"]: json.loads(r["payload"]) for r in T.counter_payloads(summary).collect()}
    assert got["dispositivosTabela"] == {"dispositivosTabela": 6} and got["numSSIDsTabela"] == {"numSSIDsTabela": 3}
    assert len(got) == 6
    per_vendor = spark.createDataFrame([("Acme, Inc.\r", 2)], "vendor string, devices long")
    exposing = spark.createDataFrame([("Acme, Inc.\r", 1)], "vendor string, exposed long")
    pay = {r["suffix"]: json.loads(r["payload"]) for r in T.vendor_payloads(per_vendor, exposing).collect()}
    assert pay == {"DistFor": {"Acme, Inc.\rDistFor": 2}, "ExpMar": {"Acme, Inc.\rExpMar": 1}}
    pop = spark.createDataFrame([(4, 1)], "devices long, ssids long")
    pnl = spark.createDataFrame([(2, 3)], "length long, devices long")
    hist = {r["histogram"]: (r["bucket"], json.loads(r["payload"])) for r in T.histogram_payloads(pop, pnl).collect()}
    assert hist["popularity"] == (4, {"4PopSSID": 1, "numSSIDPopularidadeSSID": 1, "numDispositivoPopularidadeSSID": 4})
    assert hist["pnl_length"] == (2, {"2tamPNL": 3, "tamanhoPNL": 2, "numDispositivoTamanhoPNL": 3})


def test_report_formats(spark):
    exposure = spark.createDataFrame([("A", 5, 8, 62), ("B", 3, 8, 38)], "vendor string, exposed long, devices long, pct long")
    got = {r["vendors"]: r["percent"] for r in reports.vendor_exposure_report_rows(exposure).collect()}
    assert got == {"A": "62%", "B": "38%"}
    summary = spark.createDataFrame([("all", 9312, 3691, 100 * 3691 / 9312, 0, 0, None, 0, None, 0)],
                                    "dataset string, devices long, pnls long, pnl_pct double, probes long, "
                                    "directed long, directed_pct double, broadcast long, broadcast_pct double, "
                                    "ssids long")
    row = reports.summary_report_rows(summary).first()
    assert row["pnls_pct"] == "3691 (39.6%)" and row["directed_probes_pct"] == "0 (n/a)"


def test_vendor_pct_rounds_half_even(spark):
    from probescope.operators import vendors
    from tests.conftest import records
    from probescope.operators.probes import parse_probe_lines
    lines = [f"1,aa00000000{i:02d},{'net' if i < 5 else 'BROADCAST'},V" for i in range(8)]
    lines += [f"1,bb00000000{i:02d},{'net' if i < 3 else 'BROADCAST'},W" for i in range(8)]
    got = {r["vendor"]: r["pct"] for r in vendors.vendor_exposure(parse_probe_lines(records(spark, lines))).collect()}
    assert got == {"V": 62, "W": 38}


def _append_line(folder, url, payload):
    import os
    with open(os.path.join(folder, f"{os.getpid()}.txt"), "a", encoding="utf-8") as out:
        out.write(f"{url}\t{payload}\n")


def test_post_payloads_with_injected_sender(spark, tmp_path):
    import functools
    import os
    from probescope.sinks.telemetry import post_payloads, telemetry_url
    folder = str(tmp_path)
    payloads = spark.createDataFrame([('{"a":1}',), ('{"b":2}',), (None,)], "payload string").repartition(2)
    url = telemetry_url("http://dashboard.invalid/", "made-up-token")
    post_payloads(payloads, url=url, send=functools.partial(_append_line, folder))
    lines = []
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), encoding="utf-8") as f:
            lines += f.read().splitlines()
    assert sorted(lines) == [f"{url}\t{{\"a\":1}}", f"{url}\t{{\"b\":2}}"]
    assert url == "http://dashboard.invalid/api/v1/made-up-token/telemetry"
