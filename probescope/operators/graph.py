"""The device-network bipartite graph: edges, lists, popularity, histograms and links.

An edge joins a device (MAC) to a network name it revealed in a directed
probe.  Names may be text (broker lines) or raw bytes (captures); every
operator here works on either, and sorts compare bytes.

Popular names make pairs quadratically: a name revealed by ``k`` devices
puts ``k(k-1)/2`` pairs on one join key.  The pair joins therefore split a
popular name's devices into blocks and join each pair of blocks under its
own key, so one name's pairs are spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probescope.functions import columns as C
from probescope.operators.components import connected_components
from probescope.operators.probes import PROBE_ROWS_CTE
from probescope.session import stored

DEFAULT_THRESHOLD = 0.3
# Edges of one name per block in the pair joins: a join task pairs at most
# about BLOCK_ROWS squared rows of one name.
BLOCK_ROWS = 1024
# Pairs that a task of the full pair list makes, about; the edges they come from are too small to go by.
TASK_PAIRS = 5_000_000
# Slack when pruning link candidates, so rounding in a running sum never drops a link.
_PRUNE_SLACK = 1e-9


def device_ssid_edges(probes: DataFrame) -> DataFrame:
    """Distinct (mac, ssid) of directed probes with a MAC; names compare byte for byte."""
    return (probes.where((F.col("kind") == C.DIRECTED) & F.col("mac").isNotNull())
            .select("mac", "ssid").distinct())


def preferred_networks(probes: DataFrame) -> DataFrame:
    """Each device's PNL: its distinct directed names, sorted; empty for a broadcast-only device."""
    named = F.when(F.col("kind") == C.DIRECTED, F.col("ssid"))
    return (probes.where(F.col("mac").isNotNull())
            .groupBy("mac").agg(F.sort_array(F.collect_set(named)).alias("ssids")))


def devices_by_ssid(probes: DataFrame) -> DataFrame:
    """For each directed name, the sorted distinct devices that named it.

    Edges are deduplicated by a shuffle on (mac, ssid) first, so only one row
    per device reaches each name's list.
    """
    edges = device_ssid_edges(probes)
    return edges.groupBy("ssid").agg(F.sort_array(F.collect_list("mac")).alias("macs"))


def devices_by_ssid_pages(probes: DataFrame, page_size: int = 100) -> DataFrame:
    """``devices_by_ssid`` in pages of ``page_size`` devices, numbered from 0, however popular the network.

    Devices are dealt into ranges of (name, device), and each range numbers its
    own; what a name has in earlier ranges is then added.  So neither ranking
    nor paging puts a popular network into one task.
    """
    ranges = (device_ssid_edges(probes).repartitionByRange("ssid", "mac").sortWithinPartitions("ssid", "mac")
              .select("ssid", "mac", F.spark_partition_id().alias("_range")))
    ranges = stored(ranges, "ssid_ranges")  # Spark might draw the ranges anew when a task is repeated
    sizes = ranges.groupBy("ssid", "_range").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy("ssid").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(sizes.select("ssid", "_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before")), "ssid_offsets")
    within = F.row_number().over(Window.partitionBy("ssid", "_range").orderBy("mac"))
    numbered = ranges.withColumn("_n", within).join(offsets, ["ssid", "_range"])
    page = F.call_function("div", F.col("_before") + F.col("_n") - 1, F.lit(page_size))
    return numbered.groupBy("ssid", page.alias("page")).agg(F.sort_array(F.collect_list("mac")).alias("macs"))


def ssid_popularity(probes: DataFrame) -> DataFrame:
    """Distinct devices per directed name."""
    return popularity_of_edges(device_ssid_edges(probes)).withColumnRenamed("popularity", "devices")


def popularity_of_edges(edges: DataFrame) -> DataFrame:
    """(ssid, popularity) from distinct (mac, ssid) edges."""
    return edges.groupBy("ssid").agg(F.count(F.lit(1)).cast("bigint").alias("popularity"))


def pnl_length(probes: DataFrame) -> DataFrame:
    """Number of distinct directed names per exposing device."""
    return (device_ssid_edges(probes).groupBy("mac")
            .agg(F.count(F.lit(1)).cast("bigint").alias("length")))


def popularity_histogram(probes: DataFrame) -> DataFrame:
    """Names per popularity value, ascending; empty buckets are absent."""
    return popularity_histogram_of(ssid_popularity(probes))


def _ascending(histogram: DataFrame, bucket: str) -> DataFrame:
    """Sort a histogram by bucket in one task.

    A histogram of distinct-count values is small by construction: ``k``
    distinct buckets need at least ``k(k+1)/2`` edges, so ``k`` is at most
    ``sqrt(2 * edges)``.  One task sorts it without the sampling pass of a
    global ``orderBy``.
    """
    return histogram.repartition(1).sortWithinPartitions(bucket)


def popularity_histogram_of(popularity: DataFrame) -> DataFrame:
    """Histogram of an (ssid, devices) table."""
    return _ascending(popularity.groupBy(F.col("devices").cast("bigint").alias("devices"))
                      .agg(F.count(F.lit(1)).cast("bigint").alias("ssids")), "devices")


def pnl_length_histogram(probes: DataFrame) -> DataFrame:
    """Devices per PNL length (length 0 omitted), ascending."""
    return pnl_length_histogram_of(pnl_length(probes))


def pnl_length_histogram_of(lengths: DataFrame) -> DataFrame:
    """Histogram of a (mac, length) table, lengths above 0 only."""
    return _ascending(lengths.where(F.col("length") > 0)
                      .groupBy(F.col("length").cast("bigint").alias("length"))
                      .agg(F.count(F.lit(1)).cast("bigint").alias("devices")), "length")


def weighted_edges_of(edges: DataFrame) -> DataFrame:
    """Attach each name's popularity over all the given edges.

    Popularity is aggregated (partially, map side) and joined back rather
    than counted with a window, which would put every edge of a popular name
    in one task.  It is stored first: adaptive execution splits a popular
    name's join partition only if neither side is still an aggregate by name.
    """
    return edges.join(stored(popularity_of_edges(edges), "popularity"), "ssid").select("mac", "ssid", "popularity")


def stored_edges(probes: DataFrame) -> DataFrame:
    """The distinct edges of ``probes``, written once under the checkpoint folder.

    The pair and link steps read the edges more than once (for popularity and
    for each side of a join); reading a stored copy scans and parses the raw
    probes a single time.  Edges are one row per distinct (device, name),
    far fewer than probe rows.
    """
    return stored(device_ssid_edges(probes), "edges")


def weighted_edges(probes: DataFrame) -> DataFrame:
    """Device-network edges with the popularity of their network."""
    return weighted_edges_of(stored_edges(probes))


def _block_pairs(weighted: DataFrame, block_rows: int = BLOCK_ROWS, carried: tuple[str, ...] = (),
                 tasks: int | None = None) -> DataFrame:
    """All (mac_a, mac_b, ssid, popularity) with mac_a < mac_b sharing ssid.

    A name named by ``p`` devices is split by a hash of the MAC into ``k =
    ceil(p / block_rows)`` blocks, and each pair of blocks ``i <= j`` becomes
    its own join key ``(ssid, i, j)``: an edge of block ``b`` is copied to
    the keys ``(b, j)`` for ``j >= b`` on the left and ``(i, b)`` for ``i <=
    b`` on the right.  Every pair of devices meets under exactly one key, a
    task pairs at most about ``block_rows`` squared rows, and each edge is
    copied ``k + 1`` times in all, so even a network named by a third of all
    devices is spread over ``k(k+1)/2`` tasks.

    Columns named in ``carried`` come along from both edges, as ``<name>_l``
    and ``<name>_r`` in no particular order.  ``tasks`` fixes the number of tasks.
    """
    blocks = F.greatest(F.lit(1), F.ceil(F.col("popularity") / F.lit(block_rows))).cast("int")
    block = F.pmod(F.xxhash64("mac"), blocks).cast("int")
    left = weighted.select(
        F.col("mac").alias("_mac_l"), "ssid", "popularity", block.alias("_i"),
        F.explode(F.sequence(block, blocks - 1)).alias("_j"), *[F.col(c).alias(f"{c}_l") for c in carried])
    right = weighted.select(
        F.col("mac").alias("_mac_r"), F.col("ssid").alias("_ssid_r"), block.alias("_j_r"),
        F.explode(F.sequence(F.lit(0), block)).alias("_i_r"), *[F.col(c).alias(f"{c}_r") for c in carried])
    if tasks:
        left, right = left.repartition(tasks, "ssid", "_i", "_j"), right.repartition(tasks, "_ssid_r", "_i_r", "_j_r")
    cond = ((F.col("ssid") == F.col("_ssid_r")) & (F.col("_i") == F.col("_i_r")) & (F.col("_j") == F.col("_j_r"))
            & ((F.col("_i") < F.col("_j")) | (F.col("_mac_l") < F.col("_mac_r"))))
    return left.join(right, cond).select(
        F.least("_mac_l", "_mac_r").alias("mac_a"), F.greatest("_mac_l", "_mac_r").alias("mac_b"),
        "ssid", "popularity", *[f"{c}_{side}" for c in carried for side in "lr"])


def shared_ssid_pairs_of(edges: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Unordered device pairs sharing at least one name, with the sorted shared names.

    Every edge carries its device's list of names, so a pair that meets under
    one name knows all that it shares.  It is kept under the first of these
    only.  Pairs, which grow with the square of a name's devices, are thus
    returned as they are found and never shuffled, sorted or spilled.
    """
    # Names of a single device are never shared.
    weighted = stored(weighted_edges_of(edges).where(F.col("popularity") >= 2), "shared_edges")
    names = weighted.groupBy("mac").agg(F.sort_array(F.collect_list("ssid")).alias("_names"))
    # One bit for each other name of the device: most pairs have no bit in common, so their lists needn't be compared.
    others = F.aggregate(F.filter("_names", lambda n: n != F.col("ssid")), F.lit(0).cast("bigint"),
                         lambda bits, n: bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"),
                                                                        F.pmod(F.xxhash64(n), F.lit(64)).cast("int"))))
    listed = weighted.join(names, "mac").withColumn("_others", others)
    met = weighted.agg(F.sum("popularity")).first()[0] or 0  # twice the pairs that meet under any name
    pairs = _block_pairs(listed, block_rows, ("_names", "_others"), met // (2 * TASK_PAIRS) + 1)
    common = (F.when(F.col("_others_l").bitwiseAND(F.col("_others_r")) == 0, F.array("ssid"))
              .otherwise(F.array_intersect("_names_l", "_names_r")))  # in the order of the first list
    return (pairs.select("mac_a", "mac_b", "ssid", common.alias("common")).where(F.col("common")[0] == F.col("ssid"))
            .select("mac_a", "mac_b", F.size("common").cast("bigint").alias("n_common"), "common"))


def shared_ssid_pairs(probes: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every pair of devices that revealed a common network, with the names they share."""
    return shared_ssid_pairs_of(stored_edges(probes), block_rows)


def social_links_of(edges: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Adamic-Adar links over (mac, ssid) edges: score = sum of 1 / log2(popularity).

    Exact, without enumerating every sharing pair.  Order each device's
    shareable edges (popularity >= 2) by (popularity, ssid); the rest-sum of
    an edge is its weight plus the weights of all later edges.  For a pair
    that reaches the threshold, the first common name in that order has a
    rest-sum of at least the pair's score on both devices.  So candidates
    are pairs sharing a name whose edge has rest-sum >= threshold on both
    sides, and each candidate is scored on its full common list.  Edges to
    very popular names weigh little and sit last, so they are pruned, which
    removes the quadratic blow-up of popular networks without losing a link.

    The weighted edges are written once under the checkpoint folder (an
    eager step) because the candidate search and both scoring sides read them.
    """
    if not threshold > 0:
        raise ValueError("threshold must be positive")
    # Read three times below: stored once so the edges are not derived again.
    weighted = stored(weighted_edges_of(edges).where(F.col("popularity") >= 2)
                      .withColumn("_w", C.inverse_log2(F.col("popularity"))), "weighted_edges")
    later_first = Window.partitionBy("mac").orderBy(F.desc("popularity"), F.desc("ssid")) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept = (weighted.withColumn("_rest", F.sum("_w").over(later_first))
            .where(F.col("_rest") >= F.lit(threshold - _PRUNE_SLACK))
            .select("mac", "ssid", "popularity"))
    candidates = _block_pairs(kept, block_rows).select("mac_a", "mac_b").distinct()
    side_a = weighted.select(F.col("mac").alias("mac_a"), "ssid", "popularity", "_w")
    side_b = weighted.select(F.col("mac").alias("mac_b"), "ssid")
    common = (candidates.join(side_a, "mac_a")
              .join(side_b, ["mac_b", "ssid"]))
    scored = (common.groupBy("mac_a", "mac_b")
              .agg(F.count(F.lit(1)).cast("bigint").alias("n_common"),
                   F.sum("_w").alias("score"),
                   F.sort_array(F.collect_list(F.struct(
                       F.col("ssid").alias("ssid"),
                       F.col("popularity").cast("bigint").alias("popularity")))).alias("common")))
    return (scored.where(F.col("score") >= F.lit(threshold))
            .select("mac_a", "mac_b", "n_common", "score", "common"))


def social_links(probes: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Adamic-Adar links between devices of a probe table."""
    return social_links_of(stored_edges(probes), threshold, block_rows)


def social_groups(links: DataFrame) -> DataFrame:
    """Circles of devices that chains of links join: ``(mac, group_id, group_size, links)``.

    ``group_id`` is the smallest MAC of the circle and ``links`` the device's
    own number of links; devices without links are absent.
    """
    own = (links.select(F.explode(F.array("mac_a", "mac_b")).alias("mac")).groupBy("mac")
           .agg(F.count(F.lit(1)).alias("links")))
    members = stored(connected_components(links, "mac_a", "mac_b")
                     .select(F.col("node").alias("mac"), F.col("component").alias("group_id")), "social_groups")
    sizes = stored(members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")), "group_sizes")
    return members.join(sizes, "group_id").join(own, "mac").select("mac", "group_id", "group_size", "links")


def count_links(links: DataFrame) -> DataFrame:
    """Number of links, one row."""
    return links.agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def link_report_rows(links: DataFrame) -> DataFrame:
    """Report rows: the pair, shared names and popularities as JSON arrays, score to three decimals."""
    names = F.transform("common", lambda c: c["ssid"].cast("string"))
    pops = F.transform("common", lambda c: c["popularity"])
    return links.select(
        F.concat_ws(",", "mac_a", "mac_b").alias("combination"),
        F.to_json(names).alias("common_ssids"),
        F.to_json(pops).alias("ssids_popularity"),
        C.fixed_decimals(F.col("score"), 3).alias("adamic_adar_index"),
    )


# DuckDB statements of the graph results over the probe rows.
_EDGES = f"""WITH {PROBE_ROWS_CTE}, e AS (
    SELECT DISTINCT mac_x, ssid_x FROM probes_x WHERE kind = 'directed' AND mac_x IS NOT NULL
), pop AS (SELECT ssid_x, count(*) AS popularity FROM e GROUP BY ssid_x)"""

DEVICE_SSID_EDGES_SQL = f"""{_EDGES}
SELECT try(decode(mac_x::BLOB)) AS mac, try(decode(ssid_x::BLOB)) AS ssid FROM e"""

SSID_POPULARITY_SQL = f"""{_EDGES}
SELECT try(decode(ssid_x::BLOB)) AS ssid, popularity AS devices FROM pop"""

PNL_LENGTH_SQL = f"""{_EDGES}
SELECT try(decode(mac_x::BLOB)) AS mac, count(*) AS length FROM e GROUP BY mac_x"""

POPULARITY_HISTOGRAM_SQL = f"""{_EDGES}
SELECT popularity AS devices, count(*) AS ssids FROM pop GROUP BY popularity"""

PNL_LENGTH_HISTOGRAM_SQL = f"""{_EDGES}
SELECT length, count(*) AS devices FROM (SELECT mac_x, count(*) AS length FROM e GROUP BY mac_x) GROUP BY length"""

WEIGHTED_EDGES_SQL = f"""{_EDGES}
SELECT try(decode(e.mac_x::BLOB)) AS mac, try(decode(e.ssid_x::BLOB)) AS ssid, popularity
FROM e JOIN pop USING (ssid_x)"""

_LINK_PAIRS = f"""{_EDGES}, w AS (SELECT e.mac_x, e.ssid_x, popularity FROM e JOIN pop USING (ssid_x))"""

COUNT_LINKS_SQL = f"""{_LINK_PAIRS}
SELECT count(*) AS n FROM (
    SELECT a.mac_x, b.mac_x FROM w a JOIN w b ON a.ssid_x = b.ssid_x AND a.mac_x::BLOB < b.mac_x::BLOB
    WHERE a.popularity >= 2
    GROUP BY a.mac_x, b.mac_x
    HAVING sum(1.0 / log2(a.popularity)) >= 0.3)"""

SHARED_SSID_PAIR_COUNT_SQL = f"""{_LINK_PAIRS}
SELECT count(*) AS n FROM (
    SELECT DISTINCT a.mac_x, b.mac_x FROM w a JOIN w b ON a.ssid_x = b.ssid_x AND a.mac_x::BLOB < b.mac_x::BLOB)"""

PREFERRED_NETWORKS_SQL = f"""WITH {PROBE_ROWS_CTE}
SELECT try(decode(mac_x::BLOB)) AS mac,
       list_transform(list_sort(coalesce(list(DISTINCT ssid_x::BLOB) FILTER (WHERE kind = 'directed'),
                                         []::BLOB[])), lambda x: try(decode(x))) AS ssids
FROM probes_x WHERE mac_x IS NOT NULL GROUP BY mac_x"""

DEVICES_BY_SSID_SQL = f"""{_EDGES}
SELECT try(decode(ssid_x::BLOB)) AS ssid, list_transform(list_sort(list(mac_x::BLOB)), lambda x: try(decode(x))) AS macs
FROM e GROUP BY ssid_x"""

SHARED_SSID_PAIRS_SQL = f"""{_LINK_PAIRS}
SELECT try(decode(a.mac_x::BLOB)) AS mac_a, try(decode(b.mac_x::BLOB)) AS mac_b, count(*) AS n_common,
       list_transform(list_sort(list(a.ssid_x::BLOB)), lambda x: try(decode(x))) AS common
FROM w a JOIN w b ON a.ssid_x = b.ssid_x AND a.mac_x::BLOB < b.mac_x::BLOB
GROUP BY a.mac_x, b.mac_x"""

SOCIAL_LINKS_SQL = f"""{_LINK_PAIRS}
SELECT try(decode(a.mac_x::BLOB)) AS mac_a, try(decode(b.mac_x::BLOB)) AS mac_b, count(*) AS n_common,
       sum(1.0 / log2(a.popularity)) AS score,
       list_transform(list_sort(list(struct_pack(k := a.ssid_x::BLOB, p := a.popularity))),
                      lambda x: struct_pack(ssid := try(decode(x.k)), popularity := x.p)) AS common
FROM w a JOIN w b ON a.ssid_x = b.ssid_x AND a.mac_x::BLOB < b.mac_x::BLOB
WHERE a.popularity >= 2
GROUP BY a.mac_x, b.mac_x
HAVING sum(1.0 / log2(a.popularity)) >= 0.3"""

# A names array holding a name that is not valid UTF-8 is null as a whole, the way
# undecodable names compare elsewhere.
LINK_REPORT_SQL = f"""SELECT mac_a || ',' || mac_b AS combination,
       CASE WHEN list_bool_or(list_transform(common, lambda c: c.ssid IS NULL)) THEN NULL
            ELSE to_json(list_transform(common, lambda c: c.ssid))::VARCHAR END AS common_ssids,
       to_json(list_transform(common, lambda c: c.popularity))::VARCHAR AS ssids_popularity,
       printf('%.3f', round_even(score, 3)) AS adamic_adar_index
FROM ({SOCIAL_LINKS_SQL})"""
