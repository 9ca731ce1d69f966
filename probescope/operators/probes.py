"""Probe rows from broker lines, and the row-level operators over them.

A probe line is ``ts,mac,ssid[,vendor[,macid]]``, comma-joined and unquoted.
Parsing is positional: fields are cut at every comma, so a name holding a
comma shifts the later fields, exactly as every consumer of the topic reads
it.  Fields keep their bytes; nothing is trimmed, case-folded or repaired.

The ``probes`` schema used across the package is::

    topic, kafka_partition, kafka_offset, ts, mac, ssid, vendor, kind

with ``kind`` one of ``missing`` (no name element), ``broadcast`` (blank
name) and ``directed`` (a named network).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probescope.functions import columns as C
from probescope.session import stored
from probescope.sources.broker import probe_records

PROBE_COLUMNS = ("topic", "kafka_partition", "kafka_offset", "ts", "mac", "ssid", "vendor", "kind")
RECORD_KEY = ("topic", "kafka_partition", "kafka_offset")
_MAC_TEXT = r"^[0-9a-f]{12}\z"


def _line_fields(records: DataFrame, *keep: str) -> DataFrame:
    """Cut the first four comma-separated fields of ``value``, byte-exact.

    ``substring_index(line, ',', k)`` is the prefix up to the k-th comma; a
    field exists when the prefix before it is shorter than the whole line.
    The work is split into projections that Catalyst keeps apart (each
    intermediate is used several times), so every prefix is computed once
    per row instead of once per use inside conditional branches.
    """
    line = F.col("value").cast("string")
    staged = records.select(*keep, line.alias("_line"))
    staged = staged.select(*keep, "_line", F.octet_length("_line").alias("_len"),
                           *[F.substring_index("_line", ",", k).alias(f"_p{k}") for k in (1, 2, 3, 4)])

    def after(k: int):
        return F.when(F.octet_length(f"_p{k - 1}") < F.col("_len"), F.substring_index(f"_p{k}", ",", -1))

    return staged.select(*keep, F.col("_p1").alias("_f1"), after(2).alias("mac"), after(3).alias("ssid"),
                         after(4).alias("vendor"), F.col("_line").isNull().alias("_tombstone"))


def parse_probe_lines(records: DataFrame) -> DataFrame:
    """Typed, classified probe rows from probe-topic records, one per record.

    Records of other topics and tombstones (null value) are skipped;
    redelivered records stay, since every record is a probe as received.
    """
    fields = _line_fields(probe_records(records).where(F.col("value").isNotNull()), *RECORD_KEY)
    return fields.select(
        *RECORD_KEY,
        C.epoch_text_to_timestamp(F.col("_f1")).alias("ts"),
        "mac", "ssid", "vendor",
        C.line_probe_kind(F.col("ssid")).alias("kind"),
    )


def malformed_probe_lines(records: DataFrame) -> DataFrame:
    """Probe-topic records that cannot serve as a probe, with the first failing check.

    Checks in order: ``tombstone`` (null value), ``fields`` (fewer than three
    fields), ``ts`` (field 1 is not epoch seconds), ``mac`` (field 2 is not 12
    lower-case hex digits).  Passing records are not listed.
    """
    fields = _line_fields(probe_records(records), *RECORD_KEY, "value")
    reason = (F.when(F.col("_tombstone"), F.lit("tombstone"))
              .when(F.col("ssid").isNull(), F.lit("fields"))
              .when(C.epoch_text_to_timestamp(F.col("_f1")).isNull(), F.lit("ts"))
              .when(~F.col("mac").rlike(_MAC_TEXT), F.lit("mac")))
    return (fields.select(*RECORD_KEY, "value", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def classify_probes(df: DataFrame, ssid: str = "ssid") -> DataFrame:
    """Add ``kind`` to rows whose name column uses the wire markers (``None``, ``BROADCAST``, blanks)."""
    return df.withColumn("kind", C.line_probe_kind(F.col(ssid)))


def directed_probes(probes: DataFrame) -> DataFrame:
    """Probes that named a network."""
    return probes.where(F.col("kind") == C.DIRECTED)


def broadcast_probes(probes: DataFrame) -> DataFrame:
    """Probes with a blank name or the BROADCAST marker."""
    return probes.where(F.col("kind") == C.BROADCAST)


def valid_probes(probes: DataFrame) -> DataFrame:
    """Probes that carried a name element: directed and broadcast ones."""
    return probes.where(F.col("kind") != C.MISSING)


def vendor_or_unknown(vendor: Column | str = "vendor") -> Column:
    """The line's vendor field, ``Unknown`` when the line had none."""
    col = F.col(vendor) if isinstance(vendor, str) else vendor
    return F.coalesce(col, F.lit(C.UNKNOWN_VENDOR))


_QUOTED_SCHEMA = "ts string, mac string, ssid string, vendor string, kind string"
# Keep names' leading and trailing spaces and tabs (the CSV writer trims them by default).
_CSV_OPTIONS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "quoteAll": "true"}


def encode_quoted_probe_lines(probes: DataFrame) -> DataFrame:
    """CSV-quoted lines ``ts,mac,ssid,vendor,kind`` that keep commas and quotes in names.

    The positional format shifts fields when a name holds a comma; quoting
    keeps the name whole, and ``kind`` travels with it because a CSV reader
    reads an empty field as null.  Names pass through Java strings here, so
    this form is for names that are valid UTF-8.
    """
    row = F.struct(C.timestamp_to_epoch_text(F.col("ts")).alias("ts"), "mac", "ssid", "vendor", "kind")
    return probes.select(*RECORD_KEY, F.to_csv(row, _CSV_OPTIONS).cast("binary").alias("value"))


def parse_quoted_probe_lines(records: DataFrame) -> DataFrame:
    """Probe rows from CSV-quoted lines written by ``encode_quoted_probe_lines``."""
    parsed = (records.where(F.col("value").isNotNull())
              .select(*RECORD_KEY, F.from_csv(F.col("value").cast("string"), _QUOTED_SCHEMA,
                                              _CSV_OPTIONS).alias("r")))
    ssid = F.when((F.col("r.kind") == C.BROADCAST) & F.col("r.ssid").isNull(), F.lit("")).otherwise(F.col("r.ssid"))
    return parsed.select(*RECORD_KEY, C.epoch_text_to_timestamp(F.col("r.ts")).alias("ts"),
                         F.col("r.mac").alias("mac"), ssid.alias("ssid"), F.col("r.vendor").alias("vendor"),
                         F.col("r.kind").alias("kind"))


def encode_probe_lines(probes: DataFrame, fields: int = 4) -> DataFrame:
    """Wire lines ``ts,mac,name,vendor``, the inverse of parsing.

    ``ts`` is written with six decimals; the name is ``None`` for a missing
    probe, ``BROADCAST`` for a broadcast one, else the name's bytes.  A null
    field is written empty.  ``concat_ws`` would skip nulls and drop a comma,
    so every field is coalesced first.  ``fields=3`` writes the older
    ``ts,mac,name`` lines (a blank name stays blank); ``fields=5`` adds the
    MAC and name joined together.
    """
    if fields not in (3, 4, 5):
        raise ValueError("fields must be 3, 4 or 5")
    blank = F.lit("") if fields == 3 else F.lit(C.BROADCAST_MARKER)
    name = (F.when(F.col("kind") == C.MISSING, F.lit(C.MISSING_MARKER))
            .when(F.col("kind") == C.BROADCAST, F.col("ssid") if fields == 3 else blank)
            .otherwise(F.col("ssid")))
    parts = [F.coalesce(C.timestamp_to_epoch_text(F.col("ts")), F.lit("")),
             F.coalesce(F.col("mac"), F.lit("")),
             F.coalesce(name, F.lit(""))]
    if fields >= 4:
        parts.append(F.coalesce(F.col("vendor"), F.lit("")))
    if fields == 5:
        parts.append(F.concat(F.coalesce(F.col("mac"), F.lit("")), F.coalesce(name, F.lit(""))))
    return probes.select(*RECORD_KEY, F.concat_ws(",", *parts).cast("binary").alias("value"))


def query_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` (batch or stream) as temporary view ``name`` and run ``sql`` over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def probe_multiplicity(probes: DataFrame) -> DataFrame:
    """Copies of each identical ``(ts, mac, ssid)`` probe; nulls group together."""
    return probes.groupBy("ts", "mac", "ssid").agg(F.count(F.lit(1)).alias("n"))


def probes_per_device(probes: DataFrame) -> DataFrame:
    """Probe records per MAC, every kind and repeat included; null MACs form one group."""
    return probes.groupBy("mac").agg(F.count(F.lit(1)).alias("n"))


def distinct_devices(probes: DataFrame, exposing_only: bool = False) -> DataFrame:
    """Distinct non-null MACs, or only those with a directed probe."""
    rows = directed_probes(probes) if exposing_only else probes
    return rows.where(F.col("mac").isNotNull()).select("mac").distinct()


def first_probes(probes: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` probes in event time, ranked by ``(ts, topic, partition, offset)``.

    ``orderBy(...).limit(n)`` plans as a distributed top-n (each partition keeps
    its first ``n``), so only ``n`` rows per task reach the final ranking.
    """
    order = [F.col("ts"), F.col("topic"), F.col("kafka_partition"), F.col("kafka_offset")]
    top = probes.where(F.col("ts").isNotNull()).orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def probe_gaps(probes: DataFrame) -> DataFrame:
    """Microseconds since the previous probe of any device, in event-time order.

    Order is ``(ts, topic, kafka_partition, kafka_offset)``; the first probe
    has a null gap.  Probes are dealt into ranges of that order, so a moment
    with very many probes is spread too.  Gaps are taken within each range,
    and its first probe follows the last one of the range before.
    """
    order = ["ts", *RECORD_KEY]
    ranges = (probes.where(F.col("ts").isNotNull()).select(*order).repartitionByRange(*order)
              .withColumn("_range", F.spark_partition_id()))
    ranges = stored(ranges, "time_ranges")  # Spark might draw the ranges anew when a task is repeated
    lasts = ranges.groupBy("_range").agg(F.max("ts").alias("_last"))
    before = lasts.select("_range", F.lag("_last").over(Window.orderBy("_range")).alias("_before"))  # a row for each range
    previous = F.coalesce(F.lag("ts").over(Window.partitionBy("_range").orderBy(*order)), F.col("_before"))
    gap = (F.unix_micros("ts") - F.unix_micros(previous)).alias("gap_us")
    return ranges.join(before, "_range").select(*RECORD_KEY, "ts", gap)


# DuckDB statement of the probe rows, used to test the parser and the queries
# built on it.  DuckDB shows a BLOB as text with every byte outside printable
# ASCII (and the backslash) escaped as \xHH, which keeps commas and is
# one-to-one, so fields can be cut on that text and decoded back to bytes.
PROBE_ROWS_CTE = r"""
probe_text AS (
    SELECT topic, kafka_partition, kafka_offset, value::VARCHAR AS s
    FROM probe_messages
    WHERE topic IN ('probe-lines', 'probe-lines-legacy', 'probe-lines-keyed') AND value IS NOT NULL
), probe_fields AS (
    SELECT topic, kafka_partition, kafka_offset,
           split_part(s, ',', 1) AS f1,
           CASE WHEN length(s) - length(replace(s, ',', '')) >= 1 THEN split_part(s, ',', 2) END AS mac_x,
           CASE WHEN length(s) - length(replace(s, ',', '')) >= 2 THEN split_part(s, ',', 3) END AS ssid_x,
           CASE WHEN length(s) - length(replace(s, ',', '')) >= 3 THEN split_part(s, ',', 4) END AS vendor_x
    FROM probe_text
), probes_x AS (
    SELECT topic, kafka_partition, kafka_offset,
           CASE WHEN regexp_full_match(f1, '[0-9]+(\.[0-9]{1,6})?')
                     AND TRY_CAST(split_part(f1, '.', 1) AS BIGINT) < 253402300800
                THEN make_timestamp(TRY_CAST(split_part(f1, '.', 1) AS BIGINT) * 1000000
                     + CAST(rpad(CASE WHEN split_part(f1, '.', 2) = '' THEN '0' ELSE split_part(f1, '.', 2) END,
                                 6, '0') AS BIGINT)) END AS ts,
           mac_x, ssid_x, vendor_x,
           CASE WHEN ssid_x IS NULL OR ssid_x = 'None' THEN 'missing'
                WHEN ssid_x = 'BROADCAST' OR regexp_full_match(ssid_x, '( |\\x09|\\x0A|\\x0B|\\x0C|\\x0D)*')
                     THEN 'broadcast'
                ELSE 'directed' END AS kind
    FROM probe_fields
)"""

PARSE_PROBE_LINES_SQL = f"""WITH {PROBE_ROWS_CTE}
SELECT topic, kafka_partition, kafka_offset, ts,
       try(decode(mac_x::BLOB)) AS mac, try(decode(ssid_x::BLOB)) AS ssid, try(decode(vendor_x::BLOB)) AS vendor, kind
FROM probes_x"""

DIRECTED_PROBES_SQL = f"SELECT * FROM ({PARSE_PROBE_LINES_SQL}) WHERE kind = 'directed'"
BROADCAST_PROBES_SQL = f"SELECT * FROM ({PARSE_PROBE_LINES_SQL}) WHERE kind = 'broadcast'"
VALID_PROBES_SQL = f"SELECT * FROM ({PARSE_PROBE_LINES_SQL}) WHERE kind <> 'missing'"

MALFORMED_PROBE_LINES_SQL = r"""
SELECT topic, kafka_partition, kafka_offset, value,
       CASE WHEN value IS NULL THEN 'tombstone'
            WHEN length(value::VARCHAR) - length(replace(value::VARCHAR, ',', '')) < 2 THEN 'fields'
            WHEN NOT regexp_full_match(split_part(value::VARCHAR, ',', 1), '[0-9]+(\.[0-9]{1,6})?')
                 OR NOT coalesce(TRY_CAST(split_part(split_part(value::VARCHAR, ',', 1), '.', 1) AS BIGINT)
                                 < 253402300800, false) THEN 'ts'
            WHEN NOT regexp_full_match(split_part(value::VARCHAR, ',', 2), '[0-9a-f]{12}') THEN 'mac'
       END AS reason
FROM probe_messages
WHERE topic IN ('probe-lines', 'probe-lines-legacy', 'probe-lines-keyed')
  AND (value IS NULL
       OR length(value::VARCHAR) - length(replace(value::VARCHAR, ',', '')) < 2
       OR NOT regexp_full_match(split_part(value::VARCHAR, ',', 1), '[0-9]+(\.[0-9]{1,6})?')
       OR NOT coalesce(TRY_CAST(split_part(split_part(value::VARCHAR, ',', 1), '.', 1) AS BIGINT)
                       < 253402300800, false)
       OR NOT regexp_full_match(split_part(value::VARCHAR, ',', 2), '[0-9a-f]{12}'))"""

SUBSCRIBE_TOPICS_SQL = """
SELECT topic, kafka_partition, kafka_offset, kafka_ts, key, value
FROM probe_messages WHERE regexp_full_match(topic, 'probe-lines.*')"""

PROBE_MULTIPLICITY_SQL = f"""WITH {PROBE_ROWS_CTE}
SELECT ts, try(decode(mac_x::BLOB)) AS mac, try(decode(ssid_x::BLOB)) AS ssid, count(*) AS n
FROM probes_x GROUP BY ts, mac_x, ssid_x"""

PROBES_PER_DEVICE_SQL = f"""WITH {PROBE_ROWS_CTE}
SELECT try(decode(mac_x::BLOB)) AS mac, count(*) AS n FROM probes_x GROUP BY mac_x"""

DISTINCT_DEVICES_SQL = f"""WITH {PROBE_ROWS_CTE}
SELECT DISTINCT try(decode(mac_x::BLOB)) AS mac FROM probes_x WHERE mac_x IS NOT NULL"""

FIRST_PROBES_SQL = f"""SELECT * FROM (
    SELECT *, row_number() OVER (ORDER BY ts, topic, kafka_partition, kafka_offset) AS rank
    FROM ({PARSE_PROBE_LINES_SQL}) WHERE ts IS NOT NULL) WHERE rank <= 20"""

PROBE_GAPS_SQL = f"""WITH {PROBE_ROWS_CTE}
SELECT topic, kafka_partition, kafka_offset, ts,
       epoch_us(ts) - epoch_us(lag(ts) OVER (ORDER BY ts, topic, kafka_partition, kafka_offset)) AS gap_us
FROM probes_x WHERE ts IS NOT NULL"""

ENCODE_PROBE_LINES_SQL = f"""WITH {PROBE_ROWS_CTE}
SELECT topic, kafka_partition, kafka_offset,
       (coalesce(printf('%d.%06d', epoch_us(ts) // 1000000, epoch_us(ts) % 1000000), '') || ',' ||
        coalesce(mac_x, '') || ',' ||
        CASE kind WHEN 'missing' THEN 'None' WHEN 'broadcast' THEN 'BROADCAST' ELSE ssid_x END || ',' ||
        coalesce(vendor_x, ''))::BLOB AS value
FROM probes_x"""
