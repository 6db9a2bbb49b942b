"""Quote snapshots, fetch log and daily bar views."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake.operators import bars as bo
from ticklake.operators.resample import daily_source, resample
from ticklake.session import checkpoint_dir
from ticklake.sources.tables import read_table

SNAPSHOT_OUT = ["snapshot_id", "symbol", "price", "price_change_24h", "price_change_pct",
                "volume_24h", "high_24h", "low_24h", "source", "ts"]


def latest_snapshots(snaps: DataFrame) -> DataFrame:
    """Per symbol the snapshot with the latest ts, then the largest id.

    A partial ``max_by`` aggregation: each task reduces its rows per symbol
    before the shuffle, so a symbol with a large share of rows costs one small
    partial row per task.
    """
    agg = snaps.groupBy("symbol").agg(
        F.max_by(F.struct(*SNAPSHOT_OUT), F.struct("ts", "snapshot_id")).alias("_r"))
    return agg.select(*[F.col(f"_r.{c}").alias(c) for c in SNAPSHOT_OUT])


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently inserted snapshot of each symbol."""
    return latest_snapshots(read_table(spark, data_dir, "price_snapshots"))


def scan_snapshots(spark: SparkSession, data_dir: str, symbol: str | None = None,
                   source: str | None = None, limit: int = 1000) -> DataFrame:
    """The ``limit`` newest snapshots passing the filters, oldest first."""
    df = read_table(spark, data_dir, "price_snapshots")
    if symbol is not None:
        df = df.where(F.col("symbol") == symbol)
    if source is not None:
        df = df.where(F.col("source") == source)
    top = df.orderBy(F.col("ts").desc(), F.col("snapshot_id").desc()).limit(limit)
    w = Window.orderBy("ts", "snapshot_id")
    return top.select(F.row_number().over(w).cast("int").alias("row_num"), "snapshot_id", "symbol",
                      "price", "source", "ts")


def compare_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each quote of the coin provider beside the exchange's latest one at that moment.

    Only finite prices above 0 count.  The exchange's quote is looked up within the day,
    and else taken from the last day that has one, so no task needs all quotes of a symbol.
    """
    quotes = read_table(spark, data_dir, "price_snapshots").where(
        (F.col("price") > 0) & (F.col("price") < float("inf")) & F.col("source").isin("binance", "coingecko"))
    known = (F.col("source") == "binance") & F.col("symbol").isNotNull() & F.col("ts").isNotNull()
    quotes = quotes.select("snapshot_id", "symbol", "ts", "price", "source", F.to_date("ts").alias("day"),
                           F.when(known, F.struct("ts", "snapshot_id", "price")).alias("quote"))
    earlier_days = Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = quotes.groupBy("symbol", "day").agg(F.max("quote").alias("quote")).select(
        "symbol", "day", F.last("quote", ignorenulls=True).over(earlier_days).alias("before"))
    same_day = (Window.partitionBy("symbol", "day").orderBy("ts", "source", "snapshot_id")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (quotes.withColumn("quote", F.last("quote", ignorenulls=True).over(same_day)).where("source = 'coingecko'")
             .join(days, ["symbol", "day"], "left").withColumn("quote", F.coalesce("quote", "before")))
    micros = [F.unix_micros(F.col(c).cast("timestamp")) for c in ("ts", "quote.ts")]
    return found.select("snapshot_id", "symbol", "ts", "price", F.col("quote.snapshot_id").alias("exchange_snapshot_id"),
                        F.col("quote.price").alias("exchange_price"), ((micros[0] - micros[1]) / 1e6).alias("age_seconds"),
                        (100 * (F.col("price") / F.col("quote.price") - 1)).alias("gap_pct"))


COMPARE_PROVIDERS_SQL = """
WITH quotes AS (SELECT * FROM price_snapshots WHERE price > 0 AND isfinite(price))
SELECT c.snapshot_id, c.symbol, c.ts, c.price, e.snapshot_id AS exchange_snapshot_id, e.price AS exchange_price,
       (epoch_us(c.ts) - epoch_us(e.ts)) / 1e6 AS age_seconds, 100 * (c.price / e.price - 1) AS gap_pct
FROM quotes c LEFT JOIN LATERAL (
    SELECT * FROM quotes q WHERE q.source = 'binance' AND q.symbol = c.symbol AND q.ts <= c.ts
    ORDER BY q.ts DESC, q.snapshot_id DESC LIMIT 1) e ON true
WHERE c.source = 'coingecko'
"""


def fetch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls, errors, records loaded and last call times per source, symbol and action."""
    log = read_table(spark, data_dir, "fetch_log")
    ok, err = F.col("status") == "success", F.col("status") == "error"
    return log.groupBy("source", "symbol", "action").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(err).alias("errors"),
        F.count_if(ok).alias("successes"),
        F.coalesce(F.sum(F.when(ok, F.coalesce(F.col("records"), F.lit(0)))), F.lit(0)).cast("long").alias("records"),
        F.max("ts").cast("timestamp").alias("last_ts"),
        F.max(F.when(err, F.col("ts"))).cast("timestamp").alias("last_error_ts"),
    ).select("source", "symbol", "action", F.col("calls").cast("long"), F.col("errors").cast("long"),
             F.col("successes").cast("long"), "records", "last_ts", "last_error_ts")


def resample_bars(spark: SparkSession, data_dir: str, interval: str = "1h") -> DataFrame:
    """Intraday bars of one interval aggregated to UTC days; empty days absent."""
    bars = read_table(spark, data_dir, "bars").where(F.col("interval") == interval)
    daily = resample(bars)
    return daily.select("symbol", F.col("day").cast("timestamp").alias("day"), "open", "high", "low",
                        "close", "volume")


def select_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol the daily series the model path uses, with its source interval."""
    return daily_source(read_table(spark, data_dir, "bars"))


CSV_SCHEMA = T.StructType([T.StructField("date", T.DateType()),
                           *[T.StructField(c, T.DoubleType()) for c in ["open", "high", "low", "close", "volume"]]])


def write_daily_csv(daily: DataFrame, out_dir: str) -> None:
    """One CSV file per symbol with header date, open, high, low, close, volume."""
    (daily.select("symbol", F.date_format("day", "yyyy-MM-dd").alias("date"),
                  "open", "high", "low", "close", "volume")
          .repartition("symbol")
          .write.mode("overwrite").partitionBy("symbol").option("header", True)
          .option("nullValue", "").csv(out_dir))


def read_daily_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read daily CSV files whose header is lower-case or Title-case.

    Columns are taken by position against the fixed schema, so header case
    does not matter; the symbol comes from the file's folder.
    """
    schema = T.StructType(CSV_SCHEMA.fields + [T.StructField("symbol", T.StringType())])
    df = (spark.read.schema(schema)
          .option("header", True).option("enforceSchema", True).option("nullValue", "")
          .csv(folder))
    return df.select("symbol", "date", "open", "high", "low", "close", "volume")


def export_daily_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each symbol's daily bars as CSV and read them back."""
    daily = select_source(spark, data_dir)
    if out_dir is None:
        out_dir = os.path.join(checkpoint_dir(spark), f"daily-csv-{uuid.uuid4().hex}")
    write_daily_csv(daily, out_dir)
    return read_daily_csv(spark, out_dir)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views by name), checked by the tests.

FETCH_SUMMARY_SQL = """
SELECT source, symbol, action, count(*) AS calls,
       count(*) FILTER (WHERE status = 'error') AS errors,
       count(*) FILTER (WHERE status = 'success') AS successes,
       coalesce(sum(coalesce(records, 0)) FILTER (WHERE status = 'success'), 0) AS records,
       max(ts) AS last_ts, max(ts) FILTER (WHERE status = 'error') AS last_error_ts
FROM fetch_log GROUP BY ALL"""

LATEST_PRICES_SQL = """
SELECT snapshot_id, symbol, price, price_change_24h, price_change_pct, volume_24h, high_24h, low_24h,
       source, ts
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, snapshot_id DESC) AS rn
      FROM price_snapshots) WHERE rn = 1"""

SCAN_SNAPSHOTS_SQL = """
WITH top AS (SELECT * FROM price_snapshots ORDER BY ts DESC, snapshot_id DESC LIMIT 1000)
SELECT CAST(row_number() OVER (ORDER BY ts, snapshot_id) AS INTEGER) AS row_num, snapshot_id, symbol,
       price, source, ts FROM top"""

LATEST_BARS_SQL_CTE = """
WITH l0 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, interval, open_time
                                                         ORDER BY ingest_seq DESC) AS rn_ FROM bars)
            WHERE rn_ = 1),
l AS (SELECT symbol, interval, open_time, ingest_seq,
             CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
             CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
             CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
             CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
             CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume FROM l0)
"""

_DAILY_AGG = """
  SELECT l.symbol, date_trunc('day', make_timestamp(l.open_time * 1000)) AS day,
         arg_min(open, open_time) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high,
         min(low) AS low, arg_max(close, open_time) FILTER (WHERE close IS NOT NULL) AS close,
         coalesce(sum(volume), 0.0) AS volume
"""

RESAMPLE_BARS_SQL = LATEST_BARS_SQL_CTE + _DAILY_AGG + """
FROM l WHERE interval = '1h' GROUP BY ALL
HAVING open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL"""

SELECT_SOURCE_SQL = LATEST_BARS_SQL_CTE + """
, cnt AS (SELECT symbol, interval, count(*) AS n FROM l GROUP BY ALL),
ch AS (SELECT symbol, arg_min(interval, CASE interval WHEN '1d' THEN 1 WHEN '4h' THEN 2 ELSE 3 END)
              AS source_interval
       FROM cnt WHERE n >= 100 AND interval IN ('1d', '4h', '1h') GROUP BY symbol),
d AS (SELECT l.symbol, CAST(make_timestamp(l.open_time * 1000) AS DATE) AS day, open, high, low, close,
             volume, ch.source_interval
      FROM l JOIN ch ON l.symbol = ch.symbol AND l.interval = ch.source_interval
      WHERE ch.source_interval = '1d'),
i AS (SELECT symbol, CAST(day AS DATE) AS day, open, high, low, close, volume, source_interval FROM (
""" + _DAILY_AGG + """, any_value(ch.source_interval) AS source_interval
      FROM l JOIN ch ON l.symbol = ch.symbol AND l.interval = ch.source_interval
      WHERE ch.source_interval <> '1d' GROUP BY l.symbol, day)
      WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL),
u AS (SELECT * FROM d UNION ALL SELECT * FROM i)
SELECT * FROM u WHERE symbol IN (SELECT symbol FROM u GROUP BY symbol HAVING count(*) >= 100)"""
