"""Reproducible shuffling of a table into shards of equal row counts.

Every row gets a global number, and a keyed permutation of all numbers gives
its new place: shard and slot follow from the place by division.  The
permutation is a Feistel network, which is one-to-one for any round function.
Its domain is a rectangle of at least as many numbers as there are rows; the
few that fall outside walk on along the permutation until they are inside.
Anyone who knows the number of rows and the seed can compute where a row went,
without a table of places.

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probescope.session import stored

ROUNDS = 6
#: Rows are numbered within so many buckets at once.
BUCKETS = 4096
_SHAPES = 1000


def _domain(n_rows: int) -> tuple[int, int]:
    """Sides of a near-square rectangle that exceeds ``n_rows`` by as little as possible."""
    least = max(1, isqrt(n_rows))
    side = min(range(least, least + _SHAPES), key=lambda a: (-n_rows % a, a))
    return side, max(1, -(-n_rows // side))


def permuted(number: Column, n_rows: int, seed: int = 0) -> Column:
    """The place of row ``number`` (from 0) among ``n_rows``, in an order that ``seed`` picks."""
    height, width = _domain(n_rows)

    def network(x: Column) -> Column:
        def mix(halves: Column, turn: Column) -> Column:
            size = F.when(turn % 2 == 0, F.lit(height)).otherwise(F.lit(width)).cast("bigint")
            return F.struct(halves["right"].alias("left"),
                            F.pmod(halves["left"] + F.pmod(F.xxhash64(halves["right"], turn, F.lit(seed)), size), size).alias("right"))

        start = F.struct(F.call_function("div", x, F.lit(width)).alias("left"), (x % width).alias("right"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, mix, lambda h: h["left"] * width + h["right"])

    outside = height * width - n_rows  # a walk can't visit more places than lie outside
    first = network(number.cast("bigint"))
    if not outside:
        return first
    return F.aggregate(F.sequence(F.lit(1), F.lit(outside)), first, lambda x, _: F.when(x < n_rows, x).otherwise(network(x)))


def shuffle_into_shards(rows: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``: counts of shards differ by one at most, and slots have no gaps.

    Give it only the columns that identify a row.  Their values alone decide
    its number, so the same table gets the same places however it is stored.
    Equal rows, nulls included, are counted first and then numbered one after
    another, so very many of them don't meet in one task.  An empty table
    gives an empty result.
    """
    columns = rows.columns
    bucket = F.pmod(F.xxhash64(*columns), F.lit(BUCKETS)).cast("int")
    counted = stored(rows.groupBy(*columns).agg(F.count("*").alias("_copies")).withColumn("_bucket", bucket), "row-counts")
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = counted.groupBy("_bucket").agg(F.sum("_copies").alias("_rows"))
    n_rows = totals.agg(F.coalesce(F.sum("_rows"), F.lit(0))).first()[0]
    before = totals.select("_bucket", F.coalesce(F.sum("_rows").over(earlier.orderBy("_bucket")), F.lit(0)).alias("_before"))
    within = F.coalesce(F.sum("_copies").over(earlier.partitionBy("_bucket").orderBy(*columns)), F.lit(0))
    place = permuted(F.col("_before") + F.col("_within") + F.col("_copy"), n_rows, seed)
    return (counted.withColumn("_within", within).join(F.broadcast(before), "_bucket")  # a row for each of BUCKETS at most
            .withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_copies") - 1)))
            .withColumn("_place", place)
            .select(*columns, (F.col("_place") % n_shards).cast("int").alias("shard"),
                    F.call_function("div", F.col("_place"), F.lit(n_shards)).alias("slot")))


def document_places(docs: DataFrame, n_shards: int = 24, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Shard and slot of every document, with its size (bytes of text and 8 for the id) and checksum.

    A null text counts as empty.  ``grown_shard`` is null: with another number
    of shards every document may move.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column), (F.octet_length(text) + 8).cast("bigint").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(rows, n_shards).select(id_column, "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                                                      "slot", F.lit(None).cast("int").alias("grown_shard"))
