"""Flat prices, first rows and unusual interval labels."""

import os

from pyspark.sql import functions as F

from ticklake.operators.bars import clean_frame, latest_bars
from ticklake.operators.indicators import rule_indicators
from ticklake.operators.signals import signal_rows


def bars(spark, closes, interval="1d"):
    rows = [("AUSDT", interval, i * 86_400_000, float(c), 1.0, i) for i, c in enumerate(closes)]
    df = spark.createDataFrame(rows, "symbol string, interval string, open_time long, close double, volume double, ingest_seq long")
    return df.select("symbol", "interval", "open_time", *[F.col("close").alias(c) for c in ("open", "high", "low", "close")], "volume",
                     F.lit(1.0).alias("quote_volume"), F.lit(1).cast("long").alias("trade_count"), F.lit(1.0).alias("taker_buy_vol"),
                     (F.col("open_time") + 86_399_999).alias("close_time"), "ingest_seq")


def test_every_interval_label_keeps_its_rows(spark):
    for label in ("1M", "monthly", "0h", "3d"):
        assert latest_bars(bars(spark, range(1, 41), label)).count() == 40


def test_no_false_votes_on_flat_prices(spark):
    moving = [100 + (i * 37 % 11) / 7 for i in range(60)]
    prices = bars(spark, moving + [103.1] * 900)
    first = rule_indicators(clean_frame(prices)).home().where("open_time = 0").first()
    assert (first["macd_line"], first["macd_hist"], first["ema_20"]) == (0, 0, 100)
    rows = signal_rows(prices).orderBy("open_time").collect()
    flat = rows[120:]
    assert {r["ma_signal"] for r in flat} == {"HOLD"}
    assert {r["bb_signal"] for r in flat} == {"BUY"}
    assert sum(r["macd_signal_vote"] != "HOLD" for r in flat) <= 1
