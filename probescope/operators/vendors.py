"""Vendor lookups and per-vendor breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probescope.functions import columns as C
from probescope.operators.probes import PROBE_ROWS_CTE, vendor_or_unknown


def with_vendor(df: DataFrame, oui_vendors: DataFrame, mac: str = "mac", out: str = "vendor") -> DataFrame:
    """Add the registry vendor of each row's MAC; a miss (or a null MAC) gives ``Unknown``.

    The key is the upper-cased first six characters of the MAC, compared
    exactly with the registry's OUI text.  A left join never adds or removes
    rows because the registry has one row per OUI.  Spark broadcasts the
    registry while it is small, and shuffles otherwise.
    """
    table = oui_vendors.select(F.col("oui").alias("_oui"), F.col("vendor").alias("_vendor"))
    joined = df.join(table, C.oui(F.col(mac)) == F.col("_oui"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_vendor"), F.lit(C.UNKNOWN_VENDOR))).drop("_oui", "_vendor")


def _vendor_devices(probes: DataFrame) -> DataFrame:
    """One row per (vendor, mac) with whether that device sent a directed probe under it.

    Null MACs keep a row so that a vendor seen only on such lines still
    appears; ``count("mac")`` later ignores them.  The aggregate is partial
    on the map side, so a device behind a large share of all probes reaches
    the shuffle as one row per task.
    """
    return (probes.groupBy(vendor_or_unknown().alias("vendor"), F.col("mac"))
            .agg(F.max(F.col("kind") == C.DIRECTED).alias("exposing")))


def devices_per_vendor(probes: DataFrame) -> DataFrame:
    """Distinct devices per vendor, ``Unknown`` included; a device seen under two vendors counts under each."""
    return (_vendor_devices(probes).groupBy("vendor")
            .agg(F.count("mac").cast("bigint").alias("devices")))


def exposing_per_vendor(probes: DataFrame) -> DataFrame:
    """Devices with a directed probe per vendor; vendors without one are absent."""
    directed = probes.where(F.col("kind") == C.DIRECTED)
    return (directed.select(vendor_or_unknown().alias("vendor"), "mac").distinct()
            .groupBy("vendor").agg(F.count("mac").cast("bigint").alias("exposed")))


def vendor_exposure(probes: DataFrame) -> DataFrame:
    """Per vendor: exposing devices, devices and the whole-number share (half-even)."""
    counts = (_vendor_devices(probes).groupBy("vendor")
              .agg(F.count_if(F.col("exposing") & F.col("mac").isNotNull()).alias("exposed"),
                   F.count("mac").alias("devices")))
    return counts.select(
        "vendor",
        F.col("exposed").cast("bigint").alias("exposed"),
        F.col("devices").cast("bigint").alias("devices"),
        C.round_half_even(C.share(F.col("exposed"), F.col("devices")), 0).cast("bigint").alias("pct"),
    )


def probes_per_vendor(probes: DataFrame) -> DataFrame:
    """Probe records per vendor, every kind and repeat included."""
    return probes.groupBy(vendor_or_unknown().alias("vendor")).agg(F.count(F.lit(1)).alias("n"))


# DuckDB statements of the per-vendor results over the probe rows.
_VENDOR_ROWS = f"""WITH {PROBE_ROWS_CTE}, v AS (
    SELECT coalesce(vendor_x, 'Unknown') AS vendor_x, mac_x, kind FROM probes_x)"""

DEVICES_PER_VENDOR_SQL = f"""{_VENDOR_ROWS}
SELECT try(decode(vendor_x::BLOB)) AS vendor, count(DISTINCT mac_x) AS devices FROM v GROUP BY vendor_x"""

EXPOSING_PER_VENDOR_SQL = f"""{_VENDOR_ROWS}
SELECT try(decode(vendor_x::BLOB)) AS vendor, count(DISTINCT mac_x) AS exposed
FROM v WHERE kind = 'directed' GROUP BY vendor_x"""

VENDOR_EXPOSURE_SQL = f"""{_VENDOR_ROWS}, c AS (
    SELECT vendor_x, count(DISTINCT CASE WHEN kind = 'directed' THEN mac_x END) AS exposed,
           count(DISTINCT mac_x) AS devices
    FROM v GROUP BY vendor_x)
SELECT try(decode(vendor_x::BLOB)) AS vendor, exposed, devices,
       CAST(round_even(100.0::DOUBLE * exposed / devices, 0) AS BIGINT) AS pct
FROM c"""

VENDOR_EXPOSURE_REPORT_SQL = f"""SELECT vendor AS vendors, exposed AS exposeds, devices AS number_of_devices,
       CAST(pct AS VARCHAR) || '%' AS percent
FROM ({VENDOR_EXPOSURE_SQL})"""

PROBES_PER_VENDOR_SQL = f"""{_VENDOR_ROWS}
SELECT try(decode(vendor_x::BLOB)) AS vendor, count(*) AS n FROM v GROUP BY vendor_x"""
