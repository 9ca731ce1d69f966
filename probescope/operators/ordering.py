"""Prefix aggregates over ordered buckets, computed without one global window.

Event-time operators (gaps between consecutive probes, numbering in time
order) split rows into time buckets and work within each bucket; a bucket
then needs something about all earlier buckets: the latest timestamp before
it, or how many rows came before it.  A window ordered over all buckets would
pass the whole bucket table through one task.  Here buckets are grouped by
``fan_out``: running values are taken within each group in parallel, and one
window over the group totals (``fan_out`` times fewer rows) adds what came
before the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probescope.operators.joins import join_with_nulls
from probescope.session import stored

FAN_OUT = 4096


def before_each_bucket(table: DataFrame, bucket: str, value: str, how: str, out: str,
                       fan_out: int = FAN_OUT) -> DataFrame:
    """``(bucket, out)``: ``max`` or ``sum`` of ``value`` over all buckets before each bucket.

    ``table`` has one row per bucket.  With ``max``, a bucket with no earlier
    bucket gets null; with ``sum``, 0.
    """
    if how not in ("max", "sum"):
        raise ValueError("how must be 'max' or 'sum'")
    agg = F.max if how == "max" else F.sum
    rows = table.select(bucket, value, F.floor(F.col(bucket) / F.lit(fan_out)).cast("bigint").alias("_group"))
    earlier_in_group = (Window.partitionBy("_group").orderBy(bucket)
                        .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_within", agg(value).over(earlier_in_group))
    groups = rows.groupBy("_group").agg(agg(value).alias("_total"))
    earlier_groups = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("_prior", agg("_total").over(earlier_groups)).select("_group", "_prior")
    joined = rows.join(groups, "_group")
    if how == "max":
        result = F.greatest(F.col("_within"), F.col("_prior"))
    else:
        result = F.coalesce(F.col("_within"), F.lit(0)) + F.coalesce(F.col("_prior"), F.lit(0))
    return joined.select(bucket, result.alias(out))


def running_total(rows: DataFrame, groups: Sequence[str], order: str, value: str, out: str) -> DataFrame:
    """``rows`` with ``out``, the sum of ``value`` over the rows of the same group up to each row, itself included.

    ``order`` must be unique within a group.  Rows are dealt into ranges, each
    range adds up its own, and what a group has in earlier ranges is added, so
    a group may hold any share of the rows.  Ranges are stored, since Spark
    might draw them anew when a task is repeated.
    """
    ranges = stored(rows.repartitionByRange(*groups, order).withColumn("_range", F.spark_partition_id()), "ordered_ranges")
    totals = ranges.groupBy(*groups, "_range").agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*groups, "_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    within = F.sum(value).over(Window.partitionBy(*groups, "_range").orderBy(order))
    return (join_with_nulls(ranges.withColumn("_within", within), before, [*groups, "_range"])
            .withColumn(out, F.col("_within") + F.col("_before")).drop("_within", "_before", "_range"))
