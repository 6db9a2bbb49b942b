"""Bar aggregation to coarser buckets, and the daily series of the model path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.operators.bars import latest_per_key

# Intervals tried for the daily model series, in order of preference.
DAILY_SOURCES = ["1d", "4h", "1h"]
MIN_DAILY_ROWS = 100


def resample(bars: DataFrame, bucket: str = "1 day") -> DataFrame:
    """Aggregate bars per symbol and UTC bucket of open_time.

    open is the first non-NULL open, close the last non-NULL close, high the
    largest high, low the smallest low and volume the sum of non-NULL volumes
    (0 if none).  Buckets without bars are absent and buckets missing any price
    are dropped.  Keys are deduplicated to the latest arrival first.
    """
    return resample_rows(latest_per_key(bars), ["symbol"], bucket)


def resample_rows(df: DataFrame, keys, bucket: str = "1 day") -> DataFrame:
    """``resample`` over rows already holding one row per bar key; ``keys``
    are kept as grouping columns (``symbol`` first)."""
    keys = list(keys)
    t = F.timestamp_millis("open_time")
    df = df.withColumn("_b", F.window(t, bucket).start)
    o, c = F.col("open"), F.col("close")
    agg = df.groupBy(*keys, "_b").agg(
        F.min_by(o, F.when(o.isNotNull(), F.col("open_time"))).alias("open"),
        F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by(c, F.when(c.isNotNull(), F.col("open_time"))).alias("close"),
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"))
    agg = agg.where(F.col("open").isNotNull() & F.col("high").isNotNull()
                    & F.col("low").isNotNull() & F.col("close").isNotNull())
    return agg.select(*keys, F.col("_b").alias("day"), "open", "high", "low", "close", "volume")


def daily_source(bars: DataFrame) -> DataFrame:
    """Per symbol the daily series: stored 1d bars if at least 100, else the
    first of 4h, 1h with at least 100 bars, aggregated to UTC days.  Symbols
    with fewer than 100 daily rows are absent.

    Bars are deduplicated once; the per-symbol choice is a table with one row
    per symbol, joined back to pick each symbol's source rows.
    """
    latest = latest_per_key(bars)
    counts = latest.groupBy("symbol", "interval").agg(F.count(F.lit(1)).alias("_n"))
    prio = F.array_position(F.array(*[F.lit(x) for x in DAILY_SOURCES]), F.col("interval"))
    chosen = (counts.where((F.col("_n") >= MIN_DAILY_ROWS) & (prio > 0))
              .groupBy("symbol").agg(F.min_by("interval", prio).alias("source_interval")))
    picked = latest.join(chosen.withColumnRenamed("source_interval", "interval"), ["symbol", "interval"])
    picked = picked.withColumnRenamed("interval", "source_interval")
    direct = picked.where(F.col("source_interval") == "1d").select(
        "symbol", F.to_date(F.timestamp_millis("open_time")).alias("day"), "open", "high", "low",
        "close", "volume", "source_interval")
    intraday = picked.where(F.col("source_interval") != "1d")
    agg = resample_rows(intraday, ["symbol", "source_interval"]).select(
        "symbol", F.to_date("day").alias("day"), "open", "high", "low", "close", "volume",
        "source_interval")
    out = direct.unionByName(agg)
    days = out.groupBy("symbol").agg(F.count(F.lit(1)).alias("_days"))
    return out.join(days.where(F.col("_days") >= MIN_DAILY_ROWS), "symbol", "left_semi")
