"""Column expressions shared by the probe operators.

Everything here builds Catalyst expressions, so it runs inside the JVM and
whole-stage code generation; no Python runs per row.

Probe-line fields are cut out with ``substring_index``, which works on the raw
UTF-8 bytes.  ``split`` and ``regexp_extract`` go through Java strings and
would replace invalid UTF-8 bytes with U+FFFD, so they are avoided wherever a
network name must keep its exact bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probe kinds.
MISSING = "missing"
BROADCAST = "broadcast"
DIRECTED = "directed"

# Wire markers of the four-field probe line: a blank name is sent as
# BROADCAST, a probe without a name element as None.
BROADCAST_MARKER = "BROADCAST"
MISSING_MARKER = "None"

# Vendor of a MAC whose OUI is not in the registry.
UNKNOWN_VENDOR = "Unknown"

# ASCII whitespace that makes a network name blank: space, tab, LF, VT, FF, CR.
BLANK_CHARS = " \t\n\x0b\x0c\r"

# Hex text of a name made only of the blank bytes above (or of nothing); every
# alternative is two hex digits, so matches stay aligned on byte boundaries.
_BLANK_HEX = "^(20|09|0A|0B|0C|0D)*$"
# ``\z`` rather than ``$``: a Java ``$`` also matches before a trailing newline.
_EPOCH_TEXT = r"^[0-9]+(\.[0-9]{1,6})?\z"
# First microsecond after 9999-12-31 23:59:59.999999, the end of the timestamp range.
_END_OF_TIME_US = 253_402_300_800_000_000
_MICROS_PER_SECOND = 1_000_000


def field_count(text: Column, sep: str = ",") -> Column:
    """Number of ``sep``-separated fields, counted on bytes (``sep`` is one byte)."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(sep), F.lit(""))) + 1


def field(text: Column, index: int, sep: str = ",") -> Column:
    """Field ``index`` (1-based) of ``text``, byte-exact; null when absent."""
    part = F.substring_index(text, sep, index)
    if index > 1:
        part = F.substring_index(part, sep, -1)
    return F.when(field_count(text, sep) >= index, part)


def epoch_text_to_timestamp(text: Column) -> Column:
    """Epoch seconds written as digits with up to six decimals, to a timestamp.

    Exact to the microsecond; any other text (empty, ``nan``, signs, letters,
    spaces, a trailing newline) gives null, as does a time after the year 9999.
    """
    whole = F.substring_index(text, ".", 1)
    frac = F.rpad(F.substring(text, F.octet_length(whole) + 2, 6), 6, "0")
    seconds = whole.try_cast("bigint")
    micros = F.try_add(F.try_multiply(seconds, F.lit(_MICROS_PER_SECOND)), frac.try_cast("bigint"))
    return F.when(text.rlike(_EPOCH_TEXT) & (micros < F.lit(_END_OF_TIME_US)), F.timestamp_micros(micros))


def timestamp_to_epoch_text(ts: Column) -> Column:
    """Timestamp as epoch seconds with exactly six decimals (``1772873857.379000``)."""
    us = F.unix_micros(ts)
    magnitude = F.abs(us)
    text = F.concat(
        F.call_function("div", magnitude, F.lit(_MICROS_PER_SECOND)).cast("string"),
        F.lit("."),
        F.lpad((magnitude % _MICROS_PER_SECOND).cast("string"), 6, "0"),
    )
    return F.when(us < 0, F.concat(F.lit("-"), text)).otherwise(text)


def is_blank(name: Column) -> Column:
    """True when ``name`` is empty or holds only ASCII whitespace (``trim`` keeps tabs)."""
    return F.translate(name, BLANK_CHARS, "") == F.lit("")


def line_probe_kind(ssid: Column) -> Column:
    """Kind of a probe read from a wire line, where markers stand for blank and missing names."""
    return (
        F.when(ssid.isNull() | (ssid == F.lit(MISSING_MARKER)), F.lit(MISSING))
        .when((ssid == F.lit(BROADCAST_MARKER)) | is_blank(ssid), F.lit(BROADCAST))
        .otherwise(F.lit(DIRECTED))
    )


def frame_probe_kind(ssid: Column) -> Column:
    """Kind of a probe decoded from a frame, whose name is raw bytes with no markers."""
    return (
        F.when(ssid.isNull(), F.lit(MISSING))
        .when(F.hex(ssid).rlike(_BLANK_HEX), F.lit(BROADCAST))
        .otherwise(F.lit(DIRECTED))
    )


def oui(mac: Column) -> Column:
    """OUI lookup key of a MAC text: its first six characters, upper-cased."""
    return F.upper(F.substring(mac, 1, 6))


def share(part: Column, whole: Column) -> Column:
    """Percentage ``100 * part / whole`` as a double; null when ``whole`` is 0."""
    return F.try_divide(part.cast("double") * 100.0, whole.cast("double"))


def ratio(part: Column, whole: Column) -> Column:
    """``part / whole`` as a double; null when ``whole`` is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def round_half_even(value: Column, digits: int) -> Column:
    """Banker's rounding: 62.5 becomes 62, 37.5 becomes 38."""
    return F.bround(value, digits)


def fixed_decimals(value: Column, digits: int) -> Column:
    """Half-even rounded number written with exactly ``digits`` decimals, no grouping; null stays null.

    ``format_string`` alone would turn a null into the text ``n``.
    """
    rounded = F.bround(value.cast("double"), digits)
    return F.when(rounded.isNotNull(), F.format_string(f"%.{digits}f", rounded))


def inverse_log2(n: Column) -> Column:
    """``1 / log2(n)``, the Adamic-Adar weight of a network named by ``n`` devices; null at n <= 1."""
    return F.when(n > 1, F.lit(1.0) / F.log2(n.cast("double")))


def json_object(*pairs: Column) -> Column:
    """JSON text of a map built from alternating key and value columns."""
    return F.to_json(F.create_map(*pairs))
