"""Whole-dataset totals: exact counts, the summary row and distinct-count estimates.

Distinct counts are computed in two steps.  Probes first collapse to one row
per ``(mac, directed ssid)`` with per-kind row counts; that aggregate is
partial on the map side, so a device sending a large share of all probes
shrinks to a handful of rows before any shuffle.  The one-row totals are then
taken over that much smaller table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probescope.functions import columns as C
from probescope.operators.probes import PROBE_ROWS_CTE

# Relative standard error of the distinct-count estimates, as the live
# dashboard counters use it.
DEFAULT_RSD = 0.01


def _is(kind: str) -> Column:
    return F.col("kind") == F.lit(kind)


def _device_network_rows_by(probes: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (keys, mac, ssid if directed) with the number of rows of each kind."""
    directed_ssid = F.when(_is(C.DIRECTED), F.col("ssid"))
    return (probes.groupBy(*keys, F.col("mac"), directed_ssid.alias("dssid"))
            .agg(F.count_if(_is(C.DIRECTED)).alias("n_directed"),
                 F.count_if(_is(C.BROADCAST)).alias("n_broadcast")))


def _one(df: DataFrame, value: Column) -> DataFrame:
    return df.agg(value.cast("bigint").alias("n"))


def count_probes(probes: DataFrame) -> DataFrame:
    """Directed plus broadcast probes, repeats included; missing ones do not count."""
    return _one(probes, F.count_if(F.col("kind") != C.MISSING))


def count_directed(probes: DataFrame) -> DataFrame:
    """Probes that named a network."""
    return _one(probes, F.count_if(_is(C.DIRECTED)))


def count_broadcast(probes: DataFrame) -> DataFrame:
    """Broadcast probes."""
    return _one(probes, F.count_if(_is(C.BROADCAST)))


def count_devices(probes: DataFrame) -> DataFrame:
    """Distinct non-null MACs over every kind of probe."""
    return _one(probes.select("mac").distinct(), F.count("mac"))


def count_exposing_devices(probes: DataFrame) -> DataFrame:
    """Distinct MACs with a directed probe."""
    exposing = probes.where(_is(C.DIRECTED)).select("mac").distinct()
    return _one(exposing, F.count("mac"))


def count_ssids(probes: DataFrame) -> DataFrame:
    """Distinct network names of directed probes, byte for byte."""
    names = probes.where(_is(C.DIRECTED)).select("ssid").distinct()
    return _one(names, F.count("ssid"))


def _device_and_name_sets(probes: DataFrame, keys: list[str]) -> DataFrame:
    """The (mac, directed name) rows grouped two ways at once: by device and by name.

    Grouping sets expand each pre-aggregated row into one copy per set, so
    device totals and distinct names come from a single scan and one
    shuffle, with no join between the two.  ``_by_device`` marks the device
    rows; ``degree`` is a device's number of distinct names.
    """
    rows = _device_network_rows_by(probes, keys)
    grouped = rows.groupingSets([[*keys, "mac"], [*keys, "dssid"]], *keys, "mac", "dssid")
    return grouped.agg(
        (F.grouping("dssid") == 1).alias("_by_device"),
        F.max(F.col("dssid").isNotNull()).alias("exposing"),
        F.count("dssid").alias("degree"),
        F.sum("n_directed").alias("n_directed"),
        F.sum("n_broadcast").alias("n_broadcast"),
    )


def summary_by(probes: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Devices, exposing devices, probes by kind and networks per group of ``keys``.

    With no keys the result is one row over the whole input (and exists even
    for empty input).  Null group keys form their own group.
    """
    keys = list(keys or [])
    sets = _device_and_name_sets(probes, keys)
    device = F.col("_by_device")
    name = ~F.col("_by_device")
    s = sets.groupBy(*keys).agg(
        F.count_if(device & F.col("mac").isNotNull()).cast("bigint").alias("devices"),
        F.count_if(device & F.col("mac").isNotNull() & F.col("exposing")).cast("bigint").alias("pnls"),
        F.coalesce(F.sum(F.when(device, F.col("n_directed"))), F.lit(0)).cast("bigint").alias("directed"),
        F.coalesce(F.sum(F.when(device, F.col("n_broadcast"))), F.lit(0)).cast("bigint").alias("broadcast"),
        F.count_if(name & F.col("dssid").isNotNull()).cast("bigint").alias("ssids"),
    )
    probes_total = F.col("directed") + F.col("broadcast")
    return s.select(
        *keys, "devices", "pnls",
        C.share(F.col("pnls"), F.col("devices")).alias("pnl_pct"),
        probes_total.alias("probes"),
        "directed",
        C.share(F.col("directed"), probes_total).alias("directed_pct"),
        "broadcast",
        C.share(F.col("broadcast"), probes_total).alias("broadcast_pct"),
        "ssids",
    )


def dataset_summary(probes: DataFrame, label: str = "all") -> DataFrame:
    """The headline row: devices, exposing devices, probes by kind with shares, networks.

    Shares are unrounded percentages, null when their denominator is 0.
    """
    s = summary_by(probes)
    return s.select(F.lit(label).alias("dataset"), *s.columns)


def graph_stats_by(probes: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Graph size and mean degrees per group of ``keys`` (see ``graph_stats``)."""
    keys = list(keys or [])
    sets = _device_and_name_sets(probes, keys)
    device = F.col("_by_device") & F.col("mac").isNotNull()
    g = sets.groupBy(*keys).agg(
        F.count_if(device).cast("bigint").alias("v1"),
        F.count_if(~F.col("_by_device") & F.col("dssid").isNotNull()).cast("bigint").alias("v2"),
        F.coalesce(F.sum(F.when(device, F.col("degree"))), F.lit(0)).cast("bigint").alias("e"),
        F.count_if(device & (F.col("degree") > 0)).alias("exposing"),
    )
    return g.select(
        *keys, "v1", "v2", "e",
        C.round_half_even(C.ratio(F.col("e"), F.col("exposing")), 2).alias("d1"),
        C.round_half_even(C.ratio(F.col("e"), F.col("v1")), 2).alias("d2"),
        C.round_half_even(C.ratio(F.col("e"), F.col("v2")), 2).alias("mean_ssid_degree"),
    )


def graph_stats(probes: DataFrame, label: str = "all") -> DataFrame:
    """Size and mean degrees of the device-network bipartite graph.

    ``v1`` all devices, ``v2`` distinct directed names, ``e`` distinct
    device-name edges; ``d1 = e / exposing devices``, ``d2 = e / v1`` (edges
    per device of any kind, as published) and ``mean_ssid_degree = e / v2``,
    each rounded half-even to two decimals and null on a zero denominator.
    """
    g = graph_stats_by(probes)
    return g.select(F.lit(label).alias("dataset"), *g.columns)


# Distinct-count estimates.  A HyperLogLog sketch (``hll_sketch_agg``) is a
# mergeable aggregate, so it works the same in batch and in a streaming
# aggregation's state: a live counter and a batch recount give estimates of
# the same quality.  Its relative standard error is about 1.04 / sqrt(2^lgK);
# lgK is chosen from the requested ``rsd`` (0.01 gives lgK 14, 16 Ki buckets).
# ``approx_count_distinct`` at the same precision is the same kind of sketch
# but an order of magnitude slower to aggregate.

# Spark's sketches have at most 2^21 buckets.
LARGEST_SKETCH = 21


def sketch_lg_k(rsd: float) -> int:
    """Smallest sketch size (log2 of buckets) whose relative standard error is at most ``rsd``."""
    if not 0 < rsd < 1:
        raise ValueError("rsd must be between 0 and 1")
    size = max(4, math.ceil(2 * math.log2(1.04 / rsd)))
    if size > LARGEST_SKETCH:
        raise ValueError(f"a sketch can't reach rsd {rsd}; the least is {1.04 / 2 ** (LARGEST_SKETCH / 2):.5f}")
    return size


def approx_distinct(value: Column, rsd: float = DEFAULT_RSD) -> Column:
    """Estimated number of distinct non-null values; timestamps are counted by their microseconds."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, sketch_lg_k(rsd))).cast("bigint")


def _micros(column: str) -> Column:
    return F.unix_micros(F.col(column))


def _approx(df: DataFrame, value: Column, rsd: float) -> DataFrame:
    return df.agg(approx_distinct(value, rsd).alias("n"))


def approx_devices(probes: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct MACs."""
    return _approx(probes, F.col("mac"), rsd)


def approx_exposing_devices(probes: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct MACs among directed probes."""
    return _approx(probes.where(_is(C.DIRECTED)), F.col("mac"), rsd)


def approx_ssids(probes: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct directed network names."""
    return _approx(probes.where(_is(C.DIRECTED)), F.col("ssid"), rsd)


def approx_probes(probes: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct probe timestamps: simultaneous probes count once."""
    return _approx(probes, _micros("ts"), rsd)


def approx_directed(probes: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct timestamps of directed probes."""
    return _approx(probes.where(_is(C.DIRECTED)), _micros("ts"), rsd)


def approx_broadcast(probes: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct timestamps of broadcast probes."""
    return _approx(probes.where(_is(C.BROADCAST)), _micros("ts"), rsd)


def approx_edges(probes: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct device-network pairs, keyed by MAC and name joined together."""
    directed = probes.where(_is(C.DIRECTED) & F.col("mac").isNotNull())
    return _approx(directed, F.concat(F.col("mac"), F.col("ssid")), rsd)


def live_counter_columns(rsd: float = DEFAULT_RSD) -> list[Column]:
    """The dashboard's six running estimates plus the exact probe counts, as aggregates."""
    directed = _is(C.DIRECTED)
    broadcast = _is(C.BROADCAST)
    return [
        approx_distinct(F.col("mac"), rsd).alias("devices"),
        approx_distinct(F.when(directed, F.col("mac")), rsd).alias("pnls"),
        approx_distinct(_micros("ts"), rsd).alias("probes"),
        approx_distinct(F.when(directed, _micros("ts")), rsd).alias("directed"),
        approx_distinct(F.when(broadcast, _micros("ts")), rsd).alias("broadcast"),
        approx_distinct(F.when(directed, F.col("ssid")), rsd).alias("ssids"),
        F.count_if(directed | broadcast).cast("bigint").alias("exact_probes"),
        F.count_if(directed).cast("bigint").alias("exact_directed"),
        F.count_if(broadcast).cast("bigint").alias("exact_broadcast"),
    ]


def word_count(lines: DataFrame, column: str = "text") -> DataFrame:
    """Words of text lines split at every single space; empty words count too."""
    words = (lines.where(F.col(column).isNotNull())
             .select(F.explode(F.split(F.col(column), " ", -1)).alias("word")))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def capture_span(packets: DataFrame) -> DataFrame:
    """First and last packet time (event time), the span in microseconds and hours."""
    span = packets.agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    span_us = F.unix_micros("last_ts") - F.unix_micros("first_ts")
    return span.select("first_ts", "last_ts", span_us.alias("span_us"),
                       (span_us / F.lit(3_600_000_000.0)).alias("hours"))


# DuckDB statements of the exact totals over the probe rows (see probes.PROBE_ROWS_CTE).

_SUMMARY_COUNTS = f"""WITH {PROBE_ROWS_CTE}, c AS (
    SELECT count(DISTINCT mac_x) AS devices,
           count(DISTINCT CASE WHEN kind = 'directed' THEN mac_x END) AS pnls,
           count(*) FILTER (WHERE kind = 'directed') AS directed,
           count(*) FILTER (WHERE kind = 'broadcast') AS broadcast,
           count(DISTINCT CASE WHEN kind = 'directed' THEN ssid_x END) AS ssids
    FROM probes_x)"""

COUNT_PROBES_SQL = f"{_SUMMARY_COUNTS} SELECT CAST(directed + broadcast AS BIGINT) AS n FROM c"
COUNT_DIRECTED_SQL = f"{_SUMMARY_COUNTS} SELECT CAST(directed AS BIGINT) AS n FROM c"
COUNT_BROADCAST_SQL = f"{_SUMMARY_COUNTS} SELECT CAST(broadcast AS BIGINT) AS n FROM c"
COUNT_DEVICES_SQL = f"{_SUMMARY_COUNTS} SELECT CAST(devices AS BIGINT) AS n FROM c"
COUNT_EXPOSING_DEVICES_SQL = f"{_SUMMARY_COUNTS} SELECT CAST(pnls AS BIGINT) AS n FROM c"
COUNT_SSIDS_SQL = f"{_SUMMARY_COUNTS} SELECT CAST(ssids AS BIGINT) AS n FROM c"

DATASET_SUMMARY_SQL = f"""{_SUMMARY_COUNTS}
SELECT 'all' AS dataset, CAST(devices AS BIGINT) AS devices, CAST(pnls AS BIGINT) AS pnls,
       CASE WHEN devices > 0 THEN 100.0::DOUBLE * pnls / devices END AS pnl_pct,
       CAST(directed + broadcast AS BIGINT) AS probes, CAST(directed AS BIGINT) AS directed,
       CASE WHEN directed + broadcast > 0 THEN 100.0::DOUBLE * directed / (directed + broadcast) END AS directed_pct,
       CAST(broadcast AS BIGINT) AS broadcast,
       CASE WHEN directed + broadcast > 0 THEN 100.0::DOUBLE * broadcast / (directed + broadcast) END AS broadcast_pct,
       CAST(ssids AS BIGINT) AS ssids
FROM c"""

GRAPH_STATS_SQL = f"""WITH {PROBE_ROWS_CTE}, e AS (
    SELECT DISTINCT mac_x, ssid_x FROM probes_x WHERE kind = 'directed' AND mac_x IS NOT NULL
), g AS (
    SELECT (SELECT count(DISTINCT mac_x) FROM probes_x) AS v1,
           (SELECT count(DISTINCT ssid_x) FROM probes_x WHERE kind = 'directed') AS v2,
           (SELECT count(*) FROM e) AS e,
           (SELECT count(DISTINCT mac_x) FROM e) AS x
)
SELECT 'all' AS dataset, CAST(v1 AS BIGINT) AS v1, CAST(v2 AS BIGINT) AS v2, CAST(e AS BIGINT) AS e,
       round_even(CASE WHEN x > 0 THEN e / x END, 2) AS d1,
       round_even(CASE WHEN v1 > 0 THEN e / v1 END, 2) AS d2,
       round_even(CASE WHEN v2 > 0 THEN e / v2 END, 2) AS mean_ssid_degree
FROM g"""

WORD_COUNT_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(string_split(text, ' ')) AS word FROM documents WHERE text IS NOT NULL)
GROUP BY word"""

CAPTURE_SPAN_SQL = """
SELECT min(ts) AS first_ts, max(ts) AS last_ts, epoch_us(max(ts)) - epoch_us(min(ts)) AS span_us,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 3600000000.0 AS hours
FROM capture_packets"""
