"""Runnable jobs over a folder of stored tables.

Each job takes ``(spark, root)``, where ``root`` holds the tables as
``<name>.parquet``, and returns its result as a DataFrame.  Jobs whose result
is a written table or report write it to a fresh folder under the session's
checkpoint folder (``spark.checkpoint.dir``) and return what they wrote.

Tables read:

* ``probe_messages``: broker records of probe lines (and sensor heartbeats);
* ``capture_blobs``: raw capture files, with their whole bytes;
* ``capture_packets`` / ``capture_files``: radiotap packets and the catalogue
  of capture files with their site (``dataset``);
* ``oui_registry_lines``: the vendor registry as numbered text lines;
* ``telemetry_messages``: posts to the dashboard;
* ``documents``: free text, for the word count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probescope.functions import columns as C
from probescope.operators import counts, density, frames, graph, probes, sites, telemetry, vendors
from probescope.plans import captures, probe_table, reports
from probescope.session import run_folder, stored
from probescope.sinks import changelog
from probescope.sinks.telemetry import post_payloads
from probescope.sources import tables
from probescope.sources.broker import PROBE_TOPIC, subscribe_topics
from probescope.sources.captures import packets_of_files, unreadable_files
from probescope.sources.registry import read_vendor_table
from probescope.streaming import live, sensors

# Dashboard boards whose series ``select_series_job`` picks: every counter
# board (``board-<site>-counters``), with the six counter keys.
COUNTER_BOARDS = r"board-.*-counters"


# Inputs.

def _records(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, tables.PROBE_MESSAGES)


def _probes(spark: SparkSession, root: str) -> DataFrame:
    return probes.parse_probe_lines(_records(spark, root))


def _registry(spark: SparkSession, root: str) -> DataFrame:
    return read_vendor_table(tables.read_table(spark, root, tables.OUI_REGISTRY_LINES))


def _packets(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, tables.CAPTURE_PACKETS)


def _catalogue(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, tables.CAPTURE_FILES)


def _series(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.telemetry_series(tables.read_table(spark, root, tables.TELEMETRY_MESSAGES))


def _capture_probes(spark: SparkSession, root: str) -> DataFrame:
    return captures.capture_probes(_packets(spark, root), _catalogue(spark, root), _registry(spark, root))


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in a fresh run folder and read it back (a lineage cut)."""
    return stored(df, name)


# Broker records and parsing.

def subscribe_topics_job(spark: SparkSession, root: str) -> DataFrame:
    """Records selected by the default subscription, ``probe-lines.*``."""
    return subscribe_topics(_records(spark, root))


def parse_probe_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Every probe-topic record as a typed, classified probe row."""
    return _probes(spark, root)


def probe_table_job(spark: SparkSession, root: str) -> DataFrame:
    """The probe topics parsed once into a date-partitioned table, read back."""
    path = f"{run_folder(spark, 'probe_table')}/probes"
    probe_table.store_probe_lines(_records(spark, root), path)
    return probe_table.probes_of(probe_table.read_probe_table(spark, path))


def malformed_probe_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Probe records that cannot serve as probes, written to their own quarantine table."""
    return _stored(spark, probes.malformed_probe_lines(_records(spark, root)), "malformed_probe_lines")


def directed_probes_job(spark: SparkSession, root: str) -> DataFrame:
    """Probes that named a network."""
    return probes.directed_probes(_probes(spark, root))


def broadcast_probes_job(spark: SparkSession, root: str) -> DataFrame:
    """Probes with a blank name or the BROADCAST marker."""
    return probes.broadcast_probes(_probes(spark, root))


def valid_probes_job(spark: SparkSession, root: str) -> DataFrame:
    """Probes that carried a name element (directed and broadcast)."""
    return probes.valid_probes(_probes(spark, root))


def encode_probe_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Probes written back as four-field wire lines."""
    return probes.encode_probe_lines(_probes(spark, root))


def first_probes_job(spark: SparkSession, root: str) -> DataFrame:
    """The first 20 probes in event time, ranked."""
    return probes.first_probes(_probes(spark, root), 20)


def probe_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Microseconds between consecutive probes of any device, in event time."""
    return probes.probe_gaps(_probes(spark, root))


def probe_multiplicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Copies of each identical (ts, mac, ssid) probe, exposing redeliveries and bursts."""
    return probes.probe_multiplicity(_probes(spark, root))


def probes_per_device_job(spark: SparkSession, root: str) -> DataFrame:
    """Probe records per MAC."""
    return probes.probes_per_device(_probes(spark, root))


def distinct_devices_job(spark: SparkSession, root: str) -> DataFrame:
    """The distinct devices seen."""
    return probes.distinct_devices(_probes(spark, root))


# Totals.

def count_probes_job(spark: SparkSession, root: str) -> DataFrame:
    """Directed plus broadcast probes."""
    return counts.count_probes(_probes(spark, root))


def count_directed_job(spark: SparkSession, root: str) -> DataFrame:
    """Directed probes."""
    return counts.count_directed(_probes(spark, root))


def count_broadcast_job(spark: SparkSession, root: str) -> DataFrame:
    """Broadcast probes."""
    return counts.count_broadcast(_probes(spark, root))


def count_devices_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct devices of any kind."""
    return counts.count_devices(_probes(spark, root))


def count_exposing_devices_job(spark: SparkSession, root: str) -> DataFrame:
    """Devices that revealed at least one network."""
    return counts.count_exposing_devices(_probes(spark, root))


def count_ssids_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct network names revealed."""
    return counts.count_ssids(_probes(spark, root))


def dataset_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """The headline row, also written as a one-row report."""
    summary = _stored(spark, counts.dataset_summary(_probes(spark, root)), "dataset_summary")
    reports.write_report(summary, f"{run_folder(spark, 'dataset_summary')}/report")
    return summary


def summary_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The published statistics table, written as CSV."""
    rows = _stored(spark, reports.summary_report_rows(counts.dataset_summary(_probes(spark, root))),
                   "summary_report")
    reports.write_summary_report(rows, f"{run_folder(spark, 'summary_report')}/report")
    return rows


def graph_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Graph size and degrees, also written as the published graph table."""
    stats = _stored(spark, counts.graph_stats(_probes(spark, root)), "graph_stats")
    reports.write_graph_report(stats, f"{run_folder(spark, 'graph_stats')}/report")
    return stats


def approx_devices_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct devices, as the live counter keeps it."""
    return counts.approx_devices(_probes(spark, root))


def approx_exposing_devices_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated devices that revealed a network."""
    return counts.approx_exposing_devices(_probes(spark, root))


def approx_ssids_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct revealed names."""
    return counts.approx_ssids(_probes(spark, root))


def approx_probes_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct probe timestamps, the live probe counter."""
    return counts.approx_probes(_probes(spark, root))


def approx_directed_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct timestamps of directed probes."""
    return counts.approx_directed(_probes(spark, root))


def approx_broadcast_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct timestamps of broadcast probes."""
    return counts.approx_broadcast(_probes(spark, root))


def approx_edges_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct device-network pairs."""
    return counts.approx_edges(_probes(spark, root))


def word_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Words of the documents' text split on single spaces, with counts."""
    return counts.word_count(tables.read_table(spark, root, tables.DOCUMENTS))


# Vendors.

def read_vendor_table_job(spark: SparkSession, root: str) -> DataFrame:
    """The vendor registry as one vendor per OUI."""
    return _registry(spark, root)


def devices_per_vendor_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct devices per vendor, Unknown included."""
    return vendors.devices_per_vendor(_probes(spark, root))


def exposing_per_vendor_job(spark: SparkSession, root: str) -> DataFrame:
    """Devices per vendor that revealed a network."""
    return vendors.exposing_per_vendor(_probes(spark, root))


def vendor_exposure_job(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor: exposing devices, devices and the whole-number share."""
    return vendors.vendor_exposure(_probes(spark, root))


def vendor_exposure_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The vendor exposure report with percent signs, written as CSV."""
    rows = _stored(spark, reports.vendor_exposure_report_rows(vendors.vendor_exposure(_probes(spark, root))),
                   "vendor_exposure_report")
    reports.write_vendor_exposure_report(rows, f"{run_folder(spark, 'vendor_exposure_report')}/report")
    return rows


def probes_per_vendor_job(spark: SparkSession, root: str) -> DataFrame:
    """Probe records per vendor."""
    return vendors.probes_per_vendor(_probes(spark, root))


# Graph.

def device_ssid_edges_job(spark: SparkSession, root: str) -> DataFrame:
    """The edge table, written for the graph jobs."""
    return _stored(spark, graph.device_ssid_edges(_probes(spark, root)), "device_ssid_edges")


def preferred_networks_job(spark: SparkSession, root: str) -> DataFrame:
    """Each device's preferred network list."""
    return graph.preferred_networks(_probes(spark, root))


def devices_by_ssid_job(spark: SparkSession, root: str) -> DataFrame:
    """For each revealed name, the devices that named it."""
    return graph.devices_by_ssid(_probes(spark, root))


def devices_by_ssid_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """For each revealed name, the devices that named it in pages of 100."""
    return graph.devices_by_ssid_pages(_probes(spark, root))


def ssid_popularity_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct devices per revealed name."""
    return graph.ssid_popularity(_probes(spark, root))


def pnl_length_job(spark: SparkSession, root: str) -> DataFrame:
    """Number of revealed names per exposing device."""
    return graph.pnl_length(_probes(spark, root))


def popularity_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    """Names per popularity value, also written as the popularity report."""
    hist = _stored(spark, graph.popularity_histogram(_probes(spark, root)), "popularity_histogram")
    reports.write_popularity_report(hist, f"{run_folder(spark, 'popularity_histogram')}/report")
    return hist


def pnl_length_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    """Devices per PNL length, also written as the PNL-length report."""
    hist = _stored(spark, graph.pnl_length_histogram(_probes(spark, root)), "pnl_length_histogram")
    reports.write_pnl_length_report(hist, f"{run_folder(spark, 'pnl_length_histogram')}/report")
    return hist


def weighted_edges_job(spark: SparkSession, root: str) -> DataFrame:
    """Device-network edges with their network's popularity."""
    return graph.weighted_edges(_probes(spark, root))


def shared_ssid_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    """Device pairs sharing at least one network, with the shared names."""
    return graph.shared_ssid_pairs(_probes(spark, root))


def social_links_job(spark: SparkSession, root: str) -> DataFrame:
    """Adamic-Adar links at 0.3, written as a table."""
    return _stored(spark, graph.social_links(_probes(spark, root)), "social_links")


def count_links_job(spark: SparkSession, root: str) -> DataFrame:
    """Number of Adamic-Adar links at 0.3."""
    return graph.count_links(graph.social_links(_probes(spark, root)))


def social_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Circles of devices joined by chains of links at 0.3."""
    return graph.social_groups(_stored(spark, graph.social_links(_probes(spark, root)), "social_links"))


def link_report_total_job(spark: SparkSession, root: str) -> DataFrame:
    """Number of links in the link report, which the same run writes beside it."""
    return _link_report(spark, root)[1]


def link_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The link report as CSV, with the total number of links written beside it."""
    return _link_report(spark, root)[0]


def _link_report(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    folder = run_folder(spark, "link_report")
    links = _stored(spark, graph.social_links(_probes(spark, root)), "social_links")
    rows, total = graph.link_report_rows(links), graph.count_links(links).withColumnRenamed("n", "total_links")
    reports.write_link_report(rows, f"{folder}/report")
    reports.write_report(total, f"{folder}/total", ["Total_Links"])
    return rows, total


def network_cores_job(spark: SparkSession, root: str) -> DataFrame:
    """Core number of every device and network of the device-network graph."""
    return density.network_cores(_probes(spark, root))


def network_sets_job(spark: SparkSession, root: str) -> DataFrame:
    """Sets of networks that at least 0.2 % of the devices, and three of them, know together."""
    return density.network_sets(_probes(spark, root))


# Telemetry payloads and series.

def counter_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    """The six dashboard counter messages from the exact summary."""
    return telemetry.counter_payloads(counts.dataset_summary(_probes(spark, root)))


def vendor_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    """Vendor distribution and exposure messages for the dashboard."""
    # Both charts count distinct devices, so the lines are parsed once into the distinct rows they need.
    p = _stored(spark, _probes(spark, root).select("vendor", "mac", "kind").distinct(), "vendor_devices")
    return telemetry.vendor_payloads(vendors.devices_per_vendor(p), vendors.exposing_per_vendor(p))


def histogram_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard messages for every bucket of both histograms."""
    edges = graph.stored_edges(_probes(spark, root)).withColumn("kind", F.lit(C.DIRECTED))
    return telemetry.histogram_payloads(graph.popularity_histogram(edges), graph.pnl_length_histogram(edges))


def telemetry_post_job(spark: SparkSession, root: str) -> DataFrame:
    """Deliver the counter payloads; with no endpoint configured they land in an outbox folder."""
    outbox = f"{run_folder(spark, 'telemetry_post')}/outbox"
    post_payloads(counter_payloads_job(spark, root), outbox=outbox)
    return spark.read.parquet(outbox)


def telemetry_series_job(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard posts as (entity, ts, seq, key, value) points."""
    return _series(spark, root)


def latest_telemetry_job(spark: SparkSession, root: str) -> DataFrame:
    """Newest value of each counter per dashboard entity."""
    return telemetry.latest_telemetry(_series(spark, root))


def telemetry_averages_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean value per series and one-second bucket."""
    return telemetry.telemetry_averages(_series(spark, root))


def recent_telemetry_job(spark: SparkSession, root: str) -> DataFrame:
    """Newest 200 points per series within 30 days of the latest post."""
    latest = tables.read_table(spark, root, tables.TELEMETRY_MESSAGES).agg(F.max("ts")).scalar()
    return telemetry.recent_telemetry(_series(spark, root), as_of=latest)


def select_series_job(spark: SparkSession, root: str) -> DataFrame:
    """The six counter series of every site's counter board."""
    keys = [key for key, _ in telemetry.COUNTER_KEYS]
    return telemetry.select_series_matching(_series(spark, root), COUNTER_BOARDS, keys)


def probes_at_post_job(spark: SparkSession, root: str) -> DataFrame:
    """For each dashboard post, the true number of probes up to its time beside the total that it gave."""
    return telemetry.probes_at_post(tables.read_table(spark, root, tables.TELEMETRY_MESSAGES), _probes(spark, root))


# Captures.

def decode_frames_job(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct capture packet decoded into frame fields, or flagged."""
    return frames.decode_frames(_packets(spark, root))


def undecodable_packets_job(spark: SparkSession, root: str) -> DataFrame:
    """Packets that fail decoding, with file, packet number and reason."""
    return frames.undecodable_packets(_packets(spark, root))


def probe_requests_job(spark: SparkSession, root: str) -> DataFrame:
    """Probe-request frames of the captures with device, name and kind."""
    return frames.probe_requests(_packets(spark, root))


def with_vendor_job(spark: SparkSession, root: str) -> DataFrame:
    """Captured probe requests with the registry vendor of each MAC."""
    return vendors.with_vendor(frames.probe_requests(_packets(spark, root)), _registry(spark, root))


def capture_span_job(spark: SparkSession, root: str) -> DataFrame:
    """First and last packet time of the captures and the span between."""
    return counts.capture_span(_packets(spark, root))


def capture_to_probes_job(spark: SparkSession, root: str) -> DataFrame:
    """Decode the captures into the stored probe table (and the quarantine)."""
    folder = run_folder(spark, "capture_to_probes")
    packets, catalogue = _packets(spark, root), _catalogue(spark, root)
    files = packets.select("capture_file").union(catalogue.select("capture_file"))
    return captures.capture_to_probes(spark, packets, catalogue, _registry(spark, root), f"{folder}/probes",
                                      f"{folder}/quarantine", files)


def read_captures_job(spark: SparkSession, root: str) -> DataFrame:
    """Packets of all raw capture files, with a report of the unreadable ones."""
    files = tables.read_table(spark, root, tables.CAPTURE_BLOBS)
    reports.write_report(unreadable_files(files), f"{run_folder(spark, 'read_captures')}/unreadable", single_file=False)
    return packets_of_files(files)


def device_visits_job(spark: SparkSession, root: str) -> DataFrame:
    """Visits of captured devices to each site, apart by pauses of more than 30 minutes."""
    return captures.device_visits(_capture_probes(spark, root))


def _visits(spark: SparkSession, root: str) -> DataFrame:
    """The visits, decoded once for the steps that read them several times."""
    return _stored(spark, device_visits_job(spark, root), "device_visits")


def site_occupancy_job(spark: SparkSession, root: str) -> DataFrame:
    """Devices present at each site from each moment at which their number changes."""
    return sites.site_occupancy(_visits(spark, root))


def site_footfall_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Devices, arrivals and the busiest moment of each site and hour, written as a report."""
    hours = _stored(spark, sites.site_footfall(_visits(spark, root)), "site_footfall")
    reports.write_footfall_report(hours, f"{run_folder(spark, 'site_footfall_report')}/report")
    return hours


def device_companions_job(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of devices that were at a site together on three occasions or more."""
    return sites.device_companions(_visits(spark, root))


def site_flows_job(spark: SparkSession, root: str) -> DataFrame:
    """Moves of devices from each site to each other one."""
    return sites.site_flows(device_visits_job(spark, root))


def returning_devices_job(spark: SparkSession, root: str) -> DataFrame:
    """Devices seen at two sites or on two days, from one stored sketch for each site and day."""
    return sites.returning_devices(_stored(spark, sites.device_sketches(_capture_probes(spark, root)), "device_sketches"))


def stay_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Median and upper quantiles of visit length by day and week, from one stored sketch for each site and day."""
    return sites.stay_quantiles(_stored(spark, sites.stay_sketches(device_visits_job(spark, root)), "stay_sketches"))


def networks_on_air_job(spark: SparkSession, root: str) -> DataFrame:
    """Network names announced at each site, with the devices there that ask for them."""
    return sites.networks_on_air(_packets(spark, root), _catalogue(spark, root), _capture_probes(spark, root))


def capture_statistics_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-site statistics, with each site's two histograms written as reports."""
    folder = run_folder(spark, "capture_statistics_report")
    cp = _stored(spark, _capture_probes(spark, root), "capture_probes")
    stats = _stored(spark, captures.statistics_by_dataset(cp), "capture_statistics")
    reports.write_summary_report(reports.summary_report_rows(stats), f"{folder}/summary")
    pnl_hist, pop_hist = captures.histograms_by_dataset(cp)
    captures.write_histograms_by_dataset(pnl_hist, "length", reports.PNL_LENGTH_HEADER, f"{folder}/pnl_length")
    captures.write_histograms_by_dataset(pop_hist, "devices", reports.POPULARITY_HEADER, f"{folder}/popularity")
    return stats


def capture_graph_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Graph size and degrees per capture site, written as the graph table."""
    stats = _stored(spark, captures.graph_stats_by_dataset(_capture_probes(spark, root)), "capture_graph_stats")
    reports.write_graph_report(stats, f"{run_folder(spark, 'capture_graph_report')}/report")
    return stats


def capture_vendor_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct captured devices per vendor, written as the vendor report."""
    with_vendor = vendors.with_vendor(frames.probe_requests(_packets(spark, root)), _registry(spark, root))
    per_vendor = _stored(spark, vendors.devices_per_vendor(with_vendor), "capture_vendors")
    reports.write_vendor_report(per_vendor, f"{run_folder(spark, 'capture_vendor_report')}/report")
    return per_vendor


def capture_vendor_exposure_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-vendor exposure of captured devices, written as the exposure report."""
    with_vendor = vendors.with_vendor(frames.probe_requests(_packets(spark, root)), _registry(spark, root))
    rows = _stored(spark, reports.vendor_exposure_report_rows(vendors.vendor_exposure(with_vendor)),
                   "capture_vendor_exposure")
    reports.write_vendor_exposure_report(rows, f"{run_folder(spark, 'capture_vendor_exposure_report')}/report")
    return rows


def capture_social_links_job(spark: SparkSession, root: str) -> DataFrame:
    """Links between captured devices, with the link report and its total."""
    folder = run_folder(spark, "capture_social_links")
    links = _stored(spark, graph.social_links(frames.probe_requests(_packets(spark, root))), "capture_links")
    reports.write_link_report(graph.link_report_rows(links), f"{folder}/report")
    reports.write_report(graph.count_links(links), f"{folder}/total", ["Total_Links"])
    return links


def replay_probe_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Capture probes as numbered wire lines, published to a folder standing in for the probe topic."""
    lines = _stored(spark, captures.replay_lines(_capture_probes(spark, root)), "replay_lines")
    topic = f"{run_folder(spark, 'replay_probe_lines')}/{PROBE_TOPIC}"
    (lines.orderBy("seq").select(F.lit(None).cast("binary").alias("key"), "value", "seq")
     .write.mode("overwrite").parquet(topic))
    return lines


# Streams.  Each job reads the stored records as a file stream, drains them,
# stops, restarts from its checkpoint and returns the state it ends with.

def _drain_twice(start) -> None:
    for _ in range(2):
        live.run_until_drained(start())


def _stream_records(spark: SparkSession, root: str) -> DataFrame:
    return tables.stream_table(spark, root, tables.PROBE_MESSAGES)


def live_counters_job(spark: SparkSession, root: str) -> DataFrame:
    """Live dashboard counters over the probe stream, final state after a restart."""
    folder = run_folder(spark, "live_counters")
    delivery = live.Delivery(outbox=f"{folder}/outbox")
    _drain_twice(lambda: live.live_counters(_stream_records(spark, root), f"{folder}/state",
                                            f"{folder}/checkpoint", delivery, trigger={"availableNow": True}))
    return changelog.latest_by_key(spark, f"{folder}/state", [])


def live_activity_job(spark: SparkSession, root: str) -> DataFrame:
    """Devices and probes of each minute over the probe stream."""
    folder = run_folder(spark, "live_activity")
    _drain_twice(lambda: live.live_activity(_stream_records(spark, root), f"{folder}/state", f"{folder}/checkpoint",
                                            trigger={"availableNow": True}))
    return live.read_activity(spark, f"{folder}/state")


def live_vendor_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    """Live devices per vendor over the probe stream."""
    folder = run_folder(spark, "live_vendor_distribution")
    delivery = live.Delivery(outbox=f"{folder}/outbox")
    _drain_twice(lambda: live.live_vendor_distribution(_stream_records(spark, root), f"{folder}/state",
                                                       f"{folder}/checkpoint", delivery,
                                                       trigger={"availableNow": True}))
    return changelog.latest_by_key(spark, f"{folder}/state", ["vendor"])


def live_vendor_exposure_job(spark: SparkSession, root: str) -> DataFrame:
    """Live exposing devices per vendor over the probe stream."""
    folder = run_folder(spark, "live_vendor_exposure")
    delivery = live.Delivery(outbox=f"{folder}/outbox")
    _drain_twice(lambda: live.live_vendor_exposure(_stream_records(spark, root), f"{folder}/state",
                                                   f"{folder}/checkpoint", delivery,
                                                   trigger={"availableNow": True}))
    return changelog.latest_by_key(spark, f"{folder}/state", ["vendor"])


def live_ssid_popularity_relay_job(spark: SparkSession, root: str) -> DataFrame:
    """Live network popularity relayed as keyed count records."""
    folder = run_folder(spark, "live_ssid_popularity_relay")
    _drain_twice(lambda: live.live_ssid_popularity_relay(_stream_records(spark, root), f"{folder}/topic",
                                                         f"{folder}/checkpoint",
                                                         trigger={"availableNow": True}))
    return changelog.latest_by_key(spark, f"{folder}/topic", ["key"])


def live_pnl_length_relay_job(spark: SparkSession, root: str) -> DataFrame:
    """Live PNL lengths relayed as keyed count records."""
    folder = run_folder(spark, "live_pnl_length_relay")
    _drain_twice(lambda: live.live_pnl_length_relay(_stream_records(spark, root), f"{folder}/topic",
                                                    f"{folder}/checkpoint", trigger={"availableNow": True}))
    return changelog.latest_by_key(spark, f"{folder}/topic", ["key"])


def live_popularity_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    """Live popularity histogram over the probe stream."""
    folder = run_folder(spark, "live_popularity_histogram")
    delivery = live.Delivery(outbox=f"{folder}/outbox")
    _drain_twice(lambda: live.live_popularity_histogram(_stream_records(spark, root), f"{folder}/state",
                                                        f"{folder}/checkpoint", delivery,
                                                        trigger={"availableNow": True}))
    return changelog.newest_batch(spark, f"{folder}/state")


def live_pnl_length_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    """Live PNL-length histogram over the probe stream."""
    folder = run_folder(spark, "live_pnl_length_histogram")
    delivery = live.Delivery(outbox=f"{folder}/outbox")
    _drain_twice(lambda: live.live_pnl_length_histogram(_stream_records(spark, root), f"{folder}/state",
                                                        f"{folder}/checkpoint", delivery,
                                                        trigger={"availableNow": True}))
    return changelog.newest_batch(spark, f"{folder}/state")


def stream_enriched_job(spark: SparkSession, root: str) -> DataFrame:
    """Probe stream parsed and enriched with registry vendors into an appended table."""
    folder = run_folder(spark, "stream_enriched")
    registry = _registry(spark, root)
    _drain_twice(lambda: live.stream_enriched(_stream_records(spark, root), registry, f"{folder}/table",
                                              f"{folder}/checkpoint", trigger={"availableNow": True}))
    return spark.read.parquet(f"{folder}/table")


def stream_sql_view_job(spark: SparkSession, root: str) -> DataFrame:
    """Running network popularity queried through a temporary view with SQL."""
    folder = run_folder(spark, "stream_sql_view")
    _drain_twice(lambda: live.stream_sql_view(spark, _stream_records(spark, root), "running_ssid_popularity",
                                              f"{folder}/state", f"{folder}/checkpoint",
                                              trigger={"availableNow": True}))
    return changelog.latest_by_key(spark, f"{folder}/state", ["ssid"])


def stream_value_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Relay the running popularity to a topic folder, then count the relayed records by value."""
    folder = run_folder(spark, "stream_value_counts")
    topic = f"{folder}/topic"
    _drain_twice(lambda: live.live_ssid_popularity_relay(_stream_records(spark, root), topic,
                                                         f"{folder}/relay_checkpoint",
                                                         trigger={"availableNow": True}))
    schema = spark.read.parquet(topic).schema
    relayed = spark.readStream.schema(schema).parquet(topic)
    _drain_twice(lambda: live.stream_value_counts(relayed, f"{folder}/state", f"{folder}/checkpoint",
                                                  trigger={"availableNow": True}))
    return changelog.latest_by_key(spark, f"{folder}/state", ["value"])


def live_silent_sensors_job(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of more than ten minutes in which a sensor sent nothing, over the record stream."""
    folder = run_folder(spark, "live_silent_sensors")
    _drain_twice(lambda: sensors.live_sensor_activity(_stream_records(spark, root), f"{folder}/state", f"{folder}/checkpoint",
                                                      trigger={"availableNow": True}))
    return sensors.read_silences(spark, f"{folder}/state")


def live_unmatched_heartbeats_job(spark: SparkSession, root: str) -> DataFrame:
    """Heartbeats of sensors that delivered no probe in the same minute, over two streams."""
    folder = run_folder(spark, "live_unmatched_heartbeats")
    for start, name in [(sensors.store_heartbeats, "heartbeats"), (sensors.store_probe_minutes, "probe_minutes")]:
        _drain_twice(lambda: start(_stream_records(spark, root), f"{folder}/{name}", f"{folder}/{name}_checkpoint",
                                   trigger={"availableNow": True}))
    return sensors.unmatched_heartbeats(spark.read.parquet(f"{folder}/heartbeats"), spark.read.parquet(f"{folder}/probe_minutes"))


def live_redeliveries_job(spark: SparkSession, root: str) -> DataFrame:
    """Probe records that repeat one of the last ten minutes, set apart from the clean records as they arrive."""
    folder = run_folder(spark, "live_redeliveries")
    _drain_twice(lambda: sensors.live_redeliveries(_stream_records(spark, root), f"{folder}/redelivered", f"{folder}/clean",
                                                   f"{folder}/state", f"{folder}/checkpoint", trigger={"availableNow": True}))
    return spark.read.parquet(f"{folder}/redelivered").select("topic", "kafka_partition", "kafka_offset", "kafka_ts", "delay_us")
