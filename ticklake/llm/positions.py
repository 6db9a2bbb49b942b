"""Running totals within groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 10


def running_total(df: DataFrame, group: str, key: Column, value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the group before this one.

    Rows lie in the order of the 64-bit hash ``key`` (as unsigned number), equal keys
    in any order.  Each group is cut into 1024 ranges of the key; sums per range give
    every range its start, so a window only sees one range.  ``df`` is read twice.
    """
    df = df.withColumn("_key", key)
    df = df.withColumn("_range", F.shiftrightunsigned("_key", 64 - BUCKET_BITS)).withColumn("_value", value)
    ranges = df.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_at")).agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("_group", "_at", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inner = Window.partitionBy(group, "_range").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    return (df.join(ranges, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_at")))
            .withColumn(name, F.col("_start") + F.coalesce(F.sum("_value").over(inner), F.lit(0)))
            .drop("_key", "_range", "_value", "_group", "_at", "_start"))
