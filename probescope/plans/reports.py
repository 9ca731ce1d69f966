"""Published report layouts: the statistics table, vendor exposure, graph table and links.

Reports with a proven small size (one row, one row per site, histogram
buckets) are written as one CSV file; the vendor and link reports grow with
the data and are written by all tasks, one CSV part per task with its header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probescope.functions import columns as C
from probescope.sinks.reports import write_report

SUMMARY_HEADER = ("Dataset", "Devices", "PNLs (%)", "Total_Probes", "Directed_Probes (%)",
                  "Broadcast_Probes (%)", "SSIDs")
GRAPH_HEADER = ("Dataset", "|V1|", "|V2|", "|E|", "d1", "d2")
VENDOR_HEADER = ("Vendors", "Number_of_Devices")
VENDOR_EXPOSURE_HEADER = ("Vendors", "Exposeds", "Number_of_Devices", "Percent")
POPULARITY_HEADER = ("Number_of_Devices", "Number_of_SSIDs")
PNL_LENGTH_HEADER = ("Length_of_the_PNL", "Number_of_Devices")
FOOTFALL_HEADER = ("Dataset", "Hour", "Devices", "Arrivals", "Peak", "Peak_at")
LINK_HEADER = ("Combination", "Common_SSIDs", "SSIDs_Popularity", "Adamic-Adar_Index")


def count_with_share(count: Column, pct: Column) -> Column:
    """``3691 (39.6%)``: a count with its share to one decimal; ``0 (n/a)`` when there is no share."""
    share = F.coalesce(F.concat(C.fixed_decimals(pct, 1), F.lit("%")), F.lit("n/a"))
    return F.concat(count.cast("string"), F.lit(" ("), share, F.lit(")"))


def summary_report_rows(summary: DataFrame) -> DataFrame:
    """The published one-row statistics layout from a ``dataset_summary`` row."""
    return summary.select(
        "dataset", "devices",
        count_with_share(F.col("pnls"), F.col("pnl_pct")).alias("pnls_pct"),
        F.col("probes").alias("total_probes"),
        count_with_share(F.col("directed"), F.col("directed_pct")).alias("directed_probes_pct"),
        count_with_share(F.col("broadcast"), F.col("broadcast_pct")).alias("broadcast_probes_pct"),
        "ssids",
    )


def vendor_exposure_report_rows(exposure: DataFrame) -> DataFrame:
    """Vendor, exposing devices, devices and the whole percentage with a ``%`` sign."""
    return exposure.select(
        F.col("vendor").alias("vendors"),
        F.col("exposed").alias("exposeds"),
        F.col("devices").alias("number_of_devices"),
        F.concat(F.coalesce(F.col("pct").cast("string"), F.lit("n/a")), F.lit("%")).alias("percent"),
    )


def write_summary_report(rows: DataFrame, path: str) -> None:
    write_report(rows, path, SUMMARY_HEADER)


def write_graph_report(stats: DataFrame, path: str) -> None:
    write_report(stats.select("dataset", "v1", "v2", "e", "d1", "d2"), path, GRAPH_HEADER)


def write_vendor_report(per_vendor: DataFrame, path: str) -> None:
    """Vendor report, written by every task: vendor text comes from the data and its variety is unbounded."""
    write_report(per_vendor.select("vendor", "devices"), path, VENDOR_HEADER, single_file=False)


def write_vendor_exposure_report(rows: DataFrame, path: str) -> None:
    """Vendor exposure report, written by every task (see ``write_vendor_report``)."""
    write_report(rows, path, VENDOR_EXPOSURE_HEADER, single_file=False)


def write_popularity_report(histogram: DataFrame, path: str) -> None:
    write_report(histogram.select("devices", "ssids"), path, POPULARITY_HEADER, order_by=["devices"])


def write_pnl_length_report(histogram: DataFrame, path: str) -> None:
    write_report(histogram.select("length", "devices"), path, PNL_LENGTH_HEADER, order_by=["length"])


def write_footfall_report(hours: DataFrame, path: str) -> None:
    """One row for each site and hour, in that order."""
    write_report(hours, path, FOOTFALL_HEADER, order_by=["dataset", "hour"])


def write_link_report(report_rows: DataFrame, path: str) -> None:
    """The link report, written by every task in parallel (it grows with the pairs)."""
    write_report(report_rows, path, LINK_HEADER, single_file=False)


def _share_sql(count: str, pct: str) -> str:
    return (f"CAST({count} AS VARCHAR) || ' (' "
            f"|| coalesce(printf('%.1f', round_even({pct}, 1)) || '%', 'n/a') || ')'")


def summary_report_sql(summary_sql: str) -> str:
    """DuckDB statement of the statistics table from a statement of the summary row."""
    return f"""SELECT dataset, devices, {_share_sql('pnls', 'pnl_pct')} AS pnls_pct, probes AS total_probes,
       {_share_sql('directed', 'directed_pct')} AS directed_probes_pct,
       {_share_sql('broadcast', 'broadcast_pct')} AS broadcast_probes_pct, ssids
FROM ({summary_sql})"""
