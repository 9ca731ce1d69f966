"""What happens at capture sites: who is there, for how long, with whom, who comes back and where they go.

Most operators read the visits of ``device_visits``: one row for each stay of a
device at a site, ``(dataset, mac, first_ts, last_ts, stay_us, probes)``.  A
device is present from ``first_ts`` to ``last_ts``, both included.  Captures
without a site (null ``dataset``) are a site of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probescope.functions import columns as C
from probescope.operators.frames import beacons
from probescope.operators.joins import join_with_nulls
from probescope.operators.ordering import running_total
from probescope.session import stored

#: Visits of a site's devices in one block, about; each two blocks are compared in one group.
BLOCK_VISITS = 16_384
#: Visits that are compared with a block at once, about.
VISITS_AT_ONCE = 512
#: Sketch sizes: distinct devices within about 0.8 % of those compared, ranks of stays within 0.4 %.
THETA_LOG_ENTRIES = 14
KLL_ENTRIES = 800


# Presence.

def _changes(visits: DataFrame) -> DataFrame:
    """``(dataset, ts, change)``: by how much the number of devices changes; a device leaves just after its last probe."""
    after = F.timestamp_micros(F.unix_micros("last_ts") + 1)
    steps = F.array(F.struct(F.col("first_ts").alias("ts"), F.lit(1).alias("change")),
                    F.struct(after.alias("ts"), F.lit(-1).alias("change")))
    return visits.select("dataset", F.inline(steps)).groupBy("dataset", "ts").agg(F.sum("change").alias("change"))


def site_occupancy(visits: DataFrame) -> DataFrame:
    """``(dataset, ts, devices)``: the number of devices at a site from each moment at which it changes."""
    changes = _changes(visits).where("change <> 0")
    return running_total(changes, ["dataset"], "ts", "change", "devices").select("dataset", "ts", "devices")


def site_footfall(visits: DataFrame) -> DataFrame:
    """``(dataset, hour, devices, arrivals, peak, peak_at)`` for every hour in which a device was at the site.

    A visit counts in each hour that it touches.  ``peak`` is the largest number
    of devices at one moment and ``peak_at`` the first such moment, the start
    of the hour if that many had come before.
    """
    hour = F.date_trunc("hour", "first_ts")
    touched = visits.select("dataset", "mac", hour.alias("_first"), F.explode(F.sequence(
        hour, F.date_trunc("hour", "last_ts"), F.expr("interval 1 hour"))).alias("hour"))
    by_device = touched.groupBy("dataset", "hour", "mac").agg(F.count_if(F.col("hour") == F.col("_first")).alias("arrivals"))
    hours = stored(by_device.groupBy("dataset", "hour").agg(F.count("*").alias("devices"), F.sum("arrivals").alias("arrivals")),
                   "site_hours")
    # A change of nothing at the start of each hour shows how many are there from before.
    starts = hours.select("dataset", F.col("hour").alias("ts"), F.lit(0).alias("change"))
    changes = _changes(visits).unionByName(starts).groupBy("dataset", "ts").agg(F.sum("change").alias("change"))
    levels = running_total(changes, ["dataset"], "ts", "change", "present")
    peaks = (levels.groupBy("dataset", F.date_trunc("hour", "ts").alias("hour"))
             .agg(F.max("present").alias("peak"), F.min_by("ts", F.struct(-F.col("present"), "ts")).alias("peak_at")))
    return (join_with_nulls(hours, peaks, ["dataset", "hour"])
            .select("dataset", "hour", "devices", "arrivals", "peak", "peak_at"))


# Company.

def _during(begins: np.ndarray, ends: np.ndarray, moments: np.ndarray, side: str) -> tuple[np.ndarray, np.ndarray]:
    """Each span with each of the sorted ``moments`` in it, as positions; ``side`` "right" leaves out a span's own beginning."""
    start = np.searchsorted(moments, begins, side)
    counts = np.maximum(np.searchsorted(moments, ends, "right") - start, 0)
    spans = np.repeat(np.arange(len(begins)), counts)
    return spans, np.arange(len(spans)) + np.repeat(start - np.cumsum(counts) + counts, counts)


def _distinct(groups: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """The number of different values of each group from 0 to ``size - 1``."""
    order = np.lexsort((values, groups))
    groups, values = groups[order], values[order]
    new = np.ones(len(groups), bool)
    new[1:] = (groups[1:] != groups[:-1]) | (values[1:] != values[:-1])
    return np.bincount(groups[new], minlength=size)


def _companions(table: pa.Table, min_occasions: int, at_once: int) -> Iterator[pa.Table]:
    """Companions between two blocks of a site's visits, or within one block."""
    macs = table["mac"].combine_chunks().dictionary_encode()
    device, first, last, block = macs.indices.to_numpy(), *(table[c].to_numpy() for c in ("first", "last", "block"))
    i, j = table["i"][0].as_py(), table["j"][0].as_py()
    ours, theirs = np.flatnonzero(block == i), np.flatnonzero(block == j)
    ours, theirs = ours[np.argsort(device[ours], kind="stable")], theirs[np.argsort(first[theirs])]
    # A few devices at a time, each with all its visits, so that a crowd doesn't fill the memory.
    starts = np.flatnonzero(np.diff(device[ours], prepend=-1))
    cuts = starts[np.flatnonzero(np.diff(starts // at_once, prepend=-1))]
    for some in np.split(ours, cuts[1:]):
        some = some[np.argsort(first[some])]
        # Of two coinciding visits, the later one begins during the earlier one.
        a, later_b = _during(first[some], last[some], first[theirs], "left")
        b, later_a = _during(first[theirs], last[theirs], first[some], "right")
        a, b = some[np.concatenate([a, later_a])], theirs[np.concatenate([later_b, b])]
        if i == j:
            once = device[a] < device[b]
            a, b = a[once], b[once]
        pairs, pair = np.unique(device[a].astype(np.int64) * len(macs.dictionary) + device[b], return_inverse=True)
        together = np.zeros(len(pairs), np.int64)
        np.add.at(together, pair, np.minimum(last[a], last[b]) - np.maximum(first[a], first[b]))
        occasions = np.minimum(_distinct(pair, first[a], len(pairs)), _distinct(pair, first[b], len(pairs)))
        often = occasions >= min_occasions
        one, other = np.divmod(pairs[often], len(macs.dictionary))
        yield pa.table({"dataset": pa.repeat(table["dataset"][0], len(one)), "mac_a": macs.dictionary.take(pa.array(one)),
                        "mac_b": macs.dictionary.take(pa.array(other)), "occasions": occasions[often],
                        "together_us": together[often]})


def device_companions(visits: DataFrame, min_occasions: int = 3) -> DataFrame:
    """``(dataset, mac_a, mac_b, occasions, together_us)``: devices that were at a site together several times.

    Two visits coincide if they share at least one moment.  ``occasions`` is the
    smaller of two counts: visits of one device that coincide with any of the
    other, and the reverse.  A device with fewer visits than ``min_occasions``
    can have no companion and is left out at first.

    The devices of a site are dealt into blocks, and each two blocks meet in one
    group with all their visits.  A group so finds everything about its pairs,
    and only visits are shuffled: coinciding ones, which grow with the square of
    a crowd, never leave their task.
    """
    own = Window.partitionBy("dataset", "mac")  # a device has one visit for each pause at most
    regular = (visits.where(F.col("mac").isNotNull()).withColumn("_visits", F.count("*").over(own))
               .where(F.col("_visits") >= min_occasions))
    regular = stored(regular.select("dataset", "mac", F.unix_micros("first_ts").alias("first"),
                                    F.unix_micros("last_ts").alias("last")), "regular_visits")
    blocks = regular.groupBy("dataset").agg(F.ceil(F.count("*") / BLOCK_VISITS).alias("blocks"))
    dealt = (join_with_nulls(regular, blocks, ["dataset"])
             .withColumn("block", F.pmod(F.xxhash64("mac"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
             .select("dataset", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                     "block", "mac", "first", "last"))

    at_once = VISITS_AT_ONCE

    def companions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _companions(pa.Table.from_batches(batches), min_occasions, at_once):
            yield from found.to_batches()

    found = dealt.groupBy("dataset", "i", "j").applyInArrow(
        companions, "dataset string, mac_a string, mac_b string, occasions bigint, together_us bigint")
    return found.select("dataset", F.least("mac_a", "mac_b").alias("mac_a"), F.greatest("mac_a", "mac_b").alias("mac_b"),
                        "occasions", "together_us")


# Moving and coming back.

def site_flows(visits: DataFrame) -> DataFrame:
    """``(from_dataset, to_dataset, moves, devices)``: how often devices went from one site to another one.

    A device's visits are taken in the order in which they begin, at the same
    moment by site.
    """
    own = Window.partitionBy("mac").orderBy("first_ts", F.col("dataset").asc_nulls_first())
    steps = visits.select("mac", F.col("dataset").alias("to_dataset"), F.lag(F.struct("dataset")).over(own).alias("_before"))
    moves = (steps.where(F.col("_before").isNotNull())
             .select("mac", F.col("_before.dataset").alias("from_dataset"), "to_dataset")
             .where(~F.col("from_dataset").eqNullSafe(F.col("to_dataset"))))
    by_device = moves.groupBy("from_dataset", "to_dataset", "mac").agg(F.count("*").alias("moves"))
    return by_device.groupBy("from_dataset", "to_dataset").agg(F.sum("moves").alias("moves"), F.count("*").alias("devices"))


def device_sketches(probes: DataFrame) -> DataFrame:
    """``(dataset, day, devices)``: a sketch of the distinct devices of each site and day, of bounded size.

    Store them: a later day is compared with earlier ones by their sketches alone.
    """
    return (probes.groupBy("dataset", F.to_date("ts").alias("day"))
            .agg(F.theta_sketch_agg("mac", THETA_LOG_ENTRIES).alias("devices")))


def returning_devices(sketches: DataFrame) -> DataFrame:
    """``(dataset_a, day_a, dataset_b, day_b, returning)``: devices seen at two sites or on two days.

    One row for each two rows of ``sketches``, the earlier day first.  Numbers
    are estimates; few devices are counted exactly.
    """
    sketches = sketches.where(F.col("day").isNotNull())
    # One short row for each site and day, however many devices there were.
    order = Window.orderBy("day", F.col("dataset").asc_nulls_first())
    numbers = sketches.select("dataset", "day", F.row_number().over(order).alias("number"))
    cells = stored(join_with_nulls(sketches, numbers, ["dataset", "day"]), "numbered_sketches")

    def side(name: str) -> DataFrame:
        return cells.select(F.col("number").alias(name), F.col("dataset").alias(f"dataset_{name}"),
                            F.col("day").alias(f"day_{name}"), F.col("devices").alias(f"devices_{name}"))

    last = cells.count()
    pairs = (cells.where(F.col("number") < last)
             .select(F.col("number").alias("a"), F.explode(F.sequence(F.col("number") + 1, F.lit(last).cast("int"))).alias("b")))
    both = F.theta_sketch_estimate(F.theta_intersection("devices_a", "devices_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .select("dataset_a", "day_a", "dataset_b", "day_b", both.cast("bigint").alias("returning")))


# Length of stay.

def stay_sketches(visits: DataFrame) -> DataFrame:
    """``(dataset, day, visits, stays)``: a sketch of the visit lengths of each site and day, of bounded size."""
    return (visits.groupBy("dataset", F.to_date("first_ts").alias("day"))
            .agg(F.count("*").alias("visits"), F.kll_sketch_agg_bigint("stay_us", F.lit(KLL_ENTRIES)).alias("stays")))


def stay_quantiles(sketches: DataFrame) -> DataFrame:
    """``(dataset, period, start, visits, p50_us, p75_us, p90_us)`` by day and by week (from Monday).

    Weeks merge the sketches of their days, without reading visits again.
    """
    starts = F.array(F.struct(F.lit("day").alias("period"), F.col("day").alias("start")),
                     F.struct(F.lit("week").alias("period"), F.trunc("day", "week").alias("start")))
    merged = (sketches.select("dataset", "visits", "stays", F.inline(starts)).groupBy("dataset", "period", "start")
              .agg(F.sum("visits").alias("visits"), F.kll_merge_agg_bigint("stays", F.lit(KLL_ENTRIES)).alias("stays")))
    quantiles = [F.kll_sketch_get_quantile_bigint("stays", F.lit(q / 100).cast("double")).alias(f"p{q}_us") for q in (50, 75, 90)]
    return merged.select("dataset", "period", "start", "visits", *quantiles)


# Networks.

def networks_on_air(packets: DataFrame, catalogue: DataFrame, probes: DataFrame) -> DataFrame:
    """``(dataset, ssid, access_points, devices)``: names that beacons announce at a site, and devices there that ask for them.

    ``probes`` are the captured probes with their site.  Names compare byte for byte.
    """
    announced = beacons(packets).join(catalogue.select("capture_file", "dataset"), "capture_file", "left")
    names = (announced.select("dataset", "ssid", "src").distinct()
             .groupBy("dataset", "ssid").agg(F.count("src").alias("access_points")))
    asking = (probes.where(F.col("kind") == C.DIRECTED).select("dataset", "ssid", "mac").distinct()
              .groupBy("dataset", "ssid").agg(F.count("mac").alias("devices")))
    return join_with_nulls(names, asking, ["dataset", "ssid"], "left").fillna(0, ["devices"])
