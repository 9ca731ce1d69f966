"""Dashboard telemetry: payload building and reading the posted series back.

A payload is a JSON object of key to count.  Posted messages become a long
table ``(entity, ts, seq, key, value)``; the dashboard's reads (latest
values, bucketed averages, recent points, chosen series) are queries over it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probescope.functions import columns as C
from probescope.operators.ordering import running_total

# Counter keys of the dashboard summary table, in the order of the summary row.
COUNTER_KEYS = (
    ("dispositivosTabela", "devices"),
    ("pnlsTabela", "pnls"),
    ("probestotalTabela", "probes"),
    ("probesdiretoTabela", "directed"),
    ("probesbroadTabela", "broadcast"),
    ("numSSIDsTabela", "ssids"),
)
DISTRIBUTION_SUFFIX = "DistFor"
EXPOSURE_SUFFIX = "ExpMar"
# Dynamic key suffix and the two fixed keys of each histogram bucket message.
POPULARITY_KEYS = ("PopSSID", "numSSIDPopularidadeSSID", "numDispositivoPopularidadeSSID")
PNL_LENGTH_KEYS = ("tamPNL", "tamanhoPNL", "numDispositivoTamanhoPNL")


def counter_payloads(summary: DataFrame) -> DataFrame:
    """Six ``(key, payload)`` rows, one per dashboard counter, from a summary row."""
    stacked = summary.select(F.explode(F.array(*[
        F.struct(F.lit(key).alias("key"), F.col(column).cast("bigint").alias("n"))
        for key, column in COUNTER_KEYS])).alias("c"))
    return stacked.select(F.col("c.key").alias("key"),
                          C.json_object(F.col("c.key"), F.col("c.n")).alias("payload"))


def vendor_payloads_of(counts: DataFrame, suffix: str, count_column: str) -> DataFrame:
    """``{vendor + suffix: count}`` per vendor row."""
    return counts.select(F.lit(suffix).alias("suffix"), "vendor",
                         C.json_object(F.concat(F.col("vendor"), F.lit(suffix)),
                                       F.col(count_column).cast("bigint")).alias("payload"))


def vendor_payloads(devices_per_vendor: DataFrame, exposing_per_vendor: DataFrame) -> DataFrame:
    """Distribution (``DistFor``) and exposure (``ExpMar``) messages per vendor."""
    return (vendor_payloads_of(devices_per_vendor, DISTRIBUTION_SUFFIX, "devices")
            .unionByName(vendor_payloads_of(exposing_per_vendor, EXPOSURE_SUFFIX, "exposed")))


def popularity_payloads(histogram: DataFrame) -> DataFrame:
    """Messages per popularity bucket: ``{<n>PopSSID: ssids, numSSID...: ssids, numDispositivo...: n}``."""
    dynamic, names, devices = POPULARITY_KEYS
    bucket = F.col("devices").cast("bigint")
    freq = F.col("ssids").cast("bigint")
    return histogram.select(
        F.lit("popularity").alias("histogram"), bucket.alias("bucket"),
        C.json_object(F.concat(bucket.cast("string"), F.lit(dynamic)), freq,
                      F.lit(names), freq, F.lit(devices), bucket).alias("payload"))


def pnl_length_payloads(histogram: DataFrame) -> DataFrame:
    """Messages per PNL-length bucket: ``{<n>tamPNL: devices, tamanhoPNL: n, numDispositivo...: devices}``."""
    dynamic, length, devices = PNL_LENGTH_KEYS
    bucket = F.col("length").cast("bigint")
    freq = F.col("devices").cast("bigint")
    return histogram.select(
        F.lit("pnl_length").alias("histogram"), bucket.alias("bucket"),
        C.json_object(F.concat(bucket.cast("string"), F.lit(dynamic)), freq,
                      F.lit(length), bucket, F.lit(devices), freq).alias("payload"))


def histogram_payloads(popularity_hist: DataFrame, pnl_length_hist: DataFrame) -> DataFrame:
    """Bucket messages of both histograms."""
    return popularity_payloads(popularity_hist).unionByName(pnl_length_payloads(pnl_length_hist))


def telemetry_series(messages: DataFrame) -> DataFrame:
    """Posted messages to ``(entity, ts, seq, key, value)`` points.

    A payload that is not one valid JSON object (null, truncated, an array,
    followed by other text, in single quotes) or is empty gives no rows.  A value is the number, or a string holding a decimal
    number; anything else is null.  Retried posts keep their own rows.
    """
    # Spark reads the first value of a text and ignores the rest.  A payload is all there is if it is the only element of
    # an array and also the only member of an object: text that closes one of them early breaks the other.
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    objects = F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), "array<map<string,string>>", strict)
    members = F.from_json(F.concat(F.lit('{"v":'), "payload", F.lit("}")), "map<string,map<string,string>>", strict)
    parsed = (messages.select("entity", "ts", F.col("msg_id").alias("seq"), objects.alias("m"), F.size(members).alias("_members"))
              .where((F.size("m") == 1) & (F.col("_members") == 1)))
    points = parsed.select("entity", "ts", "seq", F.explode(F.col("m")[0]).alias("key", "raw"))
    decimal = F.col("raw").rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
    return points.select("entity", "ts", F.col("seq").cast("bigint").alias("seq"), "key",
                         F.when(decimal, F.col("raw").try_cast("double")).alias("value"))


def latest_telemetry(series: DataFrame, keys: Sequence[str] = tuple(k for k, _ in COUNTER_KEYS)) -> DataFrame:
    """Newest value per entity of each key, one column per key; ties in ts go to the higher seq."""
    keys = list(keys)
    chosen = series.where(F.col("key").isin(keys))
    newest = F.max_by("value", F.struct("ts", "seq"))
    wide = chosen.groupBy("entity").pivot("key", keys).agg(newest)
    return wide.select("entity", *[F.col(f"`{k}`").cast("double").alias(k) for k in keys])


def telemetry_averages(series: DataFrame, start=None, end=None, interval: str = "1 second") -> DataFrame:
    """Mean of non-null values per (entity, key, epoch-aligned time bucket)."""
    rows = series.where(F.col("value").isNotNull())
    if start is not None:
        rows = rows.where(F.col("ts") >= F.lit(start).cast("timestamp"))
    if end is not None:
        rows = rows.where(F.col("ts") < F.lit(end).cast("timestamp"))
    return (rows.groupBy("entity", "key", F.window("ts", interval).alias("w"))
            .agg(F.avg("value").alias("avg"))
            .select("entity", "key", F.col("w.start").alias("bucket"), "avg"))


def recent_telemetry(series: DataFrame, as_of=None, days: int = 30, limit: int = 200) -> DataFrame:
    """The newest ``limit`` points per series in ``(as_of - days, as_of]``, ranked from 1.

    ``as_of`` is a time or a column, by default the latest ts of the points,
    taken by a scalar subquery.  The ``rank <= limit`` filter over ``row_number`` is planned as
    a per-task group limit before the shuffle, so a series with a large share
    of all points sends at most ``limit`` rows per task.
    """
    if as_of is None:
        # A scalar subquery: computed once, no join.
        rows = series.withColumn("_as_of", series.agg(F.max("ts")).scalar())
    else:
        rows = series.withColumn("_as_of", F.lit(as_of).cast("timestamp"))
    rows = rows.where((F.col("ts") <= F.col("_as_of"))
                      & (F.col("ts") > F.col("_as_of") - F.make_interval(days=F.lit(days))))
    newest_first = Window.partitionBy("entity", "key").orderBy(F.desc("ts"), F.desc("seq"))
    ranked = rows.withColumn("rank", F.row_number().over(newest_first))
    return (ranked.where(F.col("rank") <= limit)
            .select("entity", "key", F.col("rank").cast("bigint").alias("rank"), "ts", "seq", "value"))


def select_series(series: DataFrame, entities: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Points of the listed entities and keys, matched exactly."""
    return series.where(F.col("entity").isin(list(entities)) & F.col("key").isin(list(keys)))


def select_series_matching(series: DataFrame, entity_pattern: str, keys: Sequence[str]) -> DataFrame:
    """Points of the listed keys for every entity whose whole name matches ``entity_pattern``."""
    return series.where(F.col("entity").rlike(f"^(?:{entity_pattern})$") & F.col("key").isin(list(keys)))


def probes_at_post(messages: DataFrame, probes: DataFrame) -> DataFrame:
    """``(msg_id, entity, ts, probes, posted)``: for each post, the true number of probes up to its time and the total it gave.

    Directed and broadcast probes count by their own time.  Posts and probes
    are merged into one time line, counted by moment, and added up along it.
    """
    counted = (probes.where(F.col("kind").isin(C.DIRECTED, C.BROADCAST) & F.col("ts").isNotNull())
               .groupBy("ts").agg(F.count("*").alias("n")))
    asked = messages.select("ts", F.lit(0).cast("bigint").alias("n")).where(F.col("ts").isNotNull())
    moments = counted.unionByName(asked.distinct()).groupBy("ts").agg(F.sum("n").alias("n"))
    known = running_total(moments, [], "ts", "n", "probes").select("ts", "probes")
    total_key = dict((column, key) for key, column in COUNTER_KEYS)["probes"]
    posted = (telemetry_series(messages).where(F.col("key") == total_key)
              .groupBy(F.col("seq").alias("msg_id")).agg(F.max("value").alias("posted")))
    return (messages.select("msg_id", "entity", "ts").join(known, "ts", "left").join(posted, "msg_id", "left")
            .select("msg_id", "entity", "ts", F.coalesce("probes", F.lit(0)).alias("probes"), "posted"))


# DuckDB statements of the telemetry reads.
TELEMETRY_SERIES_SQL = r"""
SELECT m.entity, m.ts, CAST(m.msg_id AS BIGINT) AS seq, j.key,
       CASE WHEN j.type IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(j.value AS DOUBLE)
            WHEN j.type = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(j.value, '$'),
                                       '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                 THEN CAST(trim(json_extract_string(j.value, '$')) AS DOUBLE) END AS value
FROM telemetry_messages m, json_each(m.payload) j
WHERE m.payload IS NOT NULL AND json_valid(m.payload) AND json_type(m.payload) = 'OBJECT'"""

LATEST_TELEMETRY_SQL = f"""WITH s AS ({TELEMETRY_SERIES_SQL}), l AS (
    SELECT entity, key, value FROM (
        SELECT *, row_number() OVER (PARTITION BY entity, key ORDER BY ts DESC, seq DESC) AS r
        FROM s WHERE key IN ('dispositivosTabela', 'pnlsTabela', 'probestotalTabela', 'probesdiretoTabela',
                             'probesbroadTabela', 'numSSIDsTabela')) WHERE r = 1)
SELECT entity,
       max(CASE WHEN key = 'dispositivosTabela' THEN value END) AS dispositivosTabela,
       max(CASE WHEN key = 'pnlsTabela' THEN value END) AS pnlsTabela,
       max(CASE WHEN key = 'probestotalTabela' THEN value END) AS probestotalTabela,
       max(CASE WHEN key = 'probesdiretoTabela' THEN value END) AS probesdiretoTabela,
       max(CASE WHEN key = 'probesbroadTabela' THEN value END) AS probesbroadTabela,
       max(CASE WHEN key = 'numSSIDsTabela' THEN value END) AS numSSIDsTabela
FROM l GROUP BY entity"""

TELEMETRY_AVERAGES_SQL = f"""WITH s AS ({TELEMETRY_SERIES_SQL})
SELECT entity, key, make_timestamp(CAST(floor(epoch_us(ts) / 1000000) AS BIGINT) * 1000000) AS bucket,
       avg(value) AS avg
FROM s WHERE value IS NOT NULL GROUP BY entity, key, bucket"""

RECENT_TELEMETRY_SQL = f"""WITH s AS ({TELEMETRY_SERIES_SQL}), b AS (SELECT max(ts) AS as_of FROM telemetry_messages)
SELECT entity, key, rank, ts, seq, value FROM (
    SELECT s.*, row_number() OVER (PARTITION BY entity, key ORDER BY ts DESC, seq DESC) AS rank
    FROM s, b WHERE s.ts <= b.as_of AND s.ts > b.as_of - INTERVAL 30 DAY)
WHERE rank <= 200"""

SELECT_SERIES_SQL = f"""SELECT * FROM ({TELEMETRY_SERIES_SQL})
WHERE regexp_full_match(entity, 'board-.*-counters')
  AND key IN ('dispositivosTabela', 'pnlsTabela', 'probestotalTabela', 'probesdiretoTabela',
              'probesbroadTabela', 'numSSIDsTabela')"""


def payloads_sql(summary_sql: str, devices_sql: str, exposing_sql: str, popularity_sql: str,
                 pnl_sql: str) -> tuple[str, str, str]:
    """DuckDB statements of the counter, vendor and histogram payloads, from statements of their inputs."""
    counter = f"""SELECT k AS key, json_object(k, n)::VARCHAR AS payload FROM (
    SELECT unnest(['dispositivosTabela', 'pnlsTabela', 'probestotalTabela', 'probesdiretoTabela',
                   'probesbroadTabela', 'numSSIDsTabela']) AS k,
           unnest([devices, pnls, probes, directed, broadcast, ssids]) AS n
    FROM ({summary_sql}))"""
    vendor = f"""SELECT 'DistFor' AS suffix, vendor, json_object(vendor || 'DistFor', devices)::VARCHAR AS payload
FROM ({devices_sql})
UNION ALL
SELECT 'ExpMar' AS suffix, vendor, json_object(vendor || 'ExpMar', exposed)::VARCHAR AS payload
FROM ({exposing_sql})"""
    histogram = f"""SELECT 'popularity' AS histogram, devices AS bucket,
       json_object(CAST(devices AS VARCHAR) || 'PopSSID', ssids, 'numSSIDPopularidadeSSID', ssids,
                   'numDispositivoPopularidadeSSID', devices)::VARCHAR AS payload
FROM ({popularity_sql})
UNION ALL
SELECT 'pnl_length' AS histogram, length AS bucket,
       json_object(CAST(length AS VARCHAR) || 'tamPNL', devices, 'tamanhoPNL', length,
                   'numDispositivoTamanhoPNL', devices)::VARCHAR AS payload
FROM ({pnl_sql})"""
    return counter, vendor, histogram
