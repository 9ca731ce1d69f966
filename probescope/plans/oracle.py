"""DuckDB statements of exact query results, gathered from beside each query's code.

Tests run these over the same stored tables (registered as views under
their table names) and compare them with the Spark jobs.  ``ORACLE_SQL``
lists statements whose output holds no raw network-name text; the
statements in ``TEXT_ORACLE_SQL`` return names, which DuckDB can only
decode when they are valid UTF-8, so tests compare them after mapping
undecodable names to one marker.
"""

from probescope.operators import counts, graph, probes, telemetry, vendors
from probescope.plans import reports
from probescope.sources.registry import READ_VENDOR_TABLE_SQL

# DuckDB statements of the dashboard payloads, built on the statements of their inputs.
COUNTER_PAYLOADS_SQL, VENDOR_PAYLOADS_SQL, HISTOGRAM_PAYLOADS_SQL = telemetry.payloads_sql(
    counts.DATASET_SUMMARY_SQL, vendors.DEVICES_PER_VENDOR_SQL, vendors.EXPOSING_PER_VENDOR_SQL,
    graph.POPULARITY_HISTOGRAM_SQL, graph.PNL_LENGTH_HISTOGRAM_SQL)

ORACLE_SQL: dict[str, str] = {
    "counter_payloads": COUNTER_PAYLOADS_SQL,
    "histogram_payloads": HISTOGRAM_PAYLOADS_SQL,
    "malformed_probe_lines": probes.MALFORMED_PROBE_LINES_SQL,
    "subscribe_topics": probes.SUBSCRIBE_TOPICS_SQL,
    "first_probes": probes.FIRST_PROBES_SQL,
    "probe_gaps": probes.PROBE_GAPS_SQL,
    "encode_probe_lines": probes.ENCODE_PROBE_LINES_SQL,
    "broadcast_probes": probes.BROADCAST_PROBES_SQL,
    "count_probes": counts.COUNT_PROBES_SQL,
    "count_directed": counts.COUNT_DIRECTED_SQL,
    "count_broadcast": counts.COUNT_BROADCAST_SQL,
    "count_devices": counts.COUNT_DEVICES_SQL,
    "count_exposing_devices": counts.COUNT_EXPOSING_DEVICES_SQL,
    "count_ssids": counts.COUNT_SSIDS_SQL,
    "dataset_summary": counts.DATASET_SUMMARY_SQL,
    "summary_report": reports.summary_report_sql(counts.DATASET_SUMMARY_SQL),
    "graph_stats": counts.GRAPH_STATS_SQL,
    "word_count": counts.WORD_COUNT_SQL,
    "capture_span": counts.CAPTURE_SPAN_SQL,
    "devices_per_vendor": vendors.DEVICES_PER_VENDOR_SQL,
    "exposing_per_vendor": vendors.EXPOSING_PER_VENDOR_SQL,
    "vendor_exposure": vendors.VENDOR_EXPOSURE_SQL,
    "vendor_exposure_report": vendors.VENDOR_EXPOSURE_REPORT_SQL,
    "probes_per_vendor": vendors.PROBES_PER_VENDOR_SQL,
    "popularity_histogram": graph.POPULARITY_HISTOGRAM_SQL,
    "pnl_length_histogram": graph.PNL_LENGTH_HISTOGRAM_SQL,
    "count_links": graph.COUNT_LINKS_SQL,
    "read_vendor_table": READ_VENDOR_TABLE_SQL,
    "telemetry_series": telemetry.TELEMETRY_SERIES_SQL,
    "latest_telemetry": telemetry.LATEST_TELEMETRY_SQL,
    "telemetry_averages": telemetry.TELEMETRY_AVERAGES_SQL,
    "recent_telemetry": telemetry.RECENT_TELEMETRY_SQL,
    "select_series": telemetry.SELECT_SERIES_SQL,
}

TEXT_ORACLE_SQL: dict[str, str] = {
    "parse_probe_lines": probes.PARSE_PROBE_LINES_SQL,
    "probe_table": probes.PARSE_PROBE_LINES_SQL,
    "directed_probes": probes.DIRECTED_PROBES_SQL,
    "valid_probes": probes.VALID_PROBES_SQL,
    "probe_multiplicity": probes.PROBE_MULTIPLICITY_SQL,
    "probes_per_device": probes.PROBES_PER_DEVICE_SQL,
    "distinct_devices": probes.DISTINCT_DEVICES_SQL,
    "device_ssid_edges": graph.DEVICE_SSID_EDGES_SQL,
    "ssid_popularity": graph.SSID_POPULARITY_SQL,
    "pnl_length": graph.PNL_LENGTH_SQL,
    "weighted_edges": graph.WEIGHTED_EDGES_SQL,
    "preferred_networks": graph.PREFERRED_NETWORKS_SQL,
    "devices_by_ssid": graph.DEVICES_BY_SSID_SQL,
    "shared_ssid_pairs": graph.SHARED_SSID_PAIRS_SQL,
    "social_links": graph.SOCIAL_LINKS_SQL,
    "vendor_payloads": VENDOR_PAYLOADS_SQL,
    "link_report": graph.LINK_REPORT_SQL,
}
