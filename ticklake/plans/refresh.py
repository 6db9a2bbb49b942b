"""The regular market update: new bars, indicators, signals and a report in one run."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.operators.bars import BAR_KEY, SERIES_KEYS
from ticklake.operators.series import materialize
from ticklake.operators.signals import signal_frame
from ticklake.plans.ingest import run_kline_ingest
from ticklake.plans.rule_path import rounded_indicators, signal_store, signal_votes
from ticklake.session import checkpoint_dir
from ticklake.sources import stores


def refresh_market(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store newly landed bars, update indicators and signals, and report on every series.

    The bar, audit, indicator and signal stores lie under ``store_dir``, by default a new
    folder in the session's shared folder.  A second run inserts no bar and reports the
    same signals.
    """
    store_dir = store_dir or os.path.join(checkpoint_dir(spark), f"market-{uuid.uuid4().hex}")
    inserted = run_kline_ingest(spark, data_dir, store_dir)["rows"]
    bars = spark.read.parquet(os.path.join(store_dir, "bars"))
    rows = materialize(signal_frame(bars).home())
    signals = rows.where("remaining")
    stores.upsert(spark, rounded_indicators(rows), os.path.join(store_dir, "indicators"), BAR_KEY)
    signal_store(spark, data_dir, os.path.join(store_dir, "signals"))
    stores.upsert(spark, signal_votes(signals), os.path.join(store_dir, "signals"), BAR_KEY)

    series = bars.groupBy(*SERIES_KEYS).agg(F.max("open_time").alias("last_bar"))
    counts = inserted.groupBy(*SERIES_KEYS).agg(F.count("*").alias("inserted_bars"))
    last = signals.groupBy(*SERIES_KEYS).agg(F.max_by(F.struct(
        F.col("open_time").alias("signal_time"), "close", "rsi_14", "combined", "strength"), "open_time").alias("_last"))
    return series.join(counts, SERIES_KEYS, "left").join(last, SERIES_KEYS, "left").select(
        "symbol", "interval", F.coalesce("inserted_bars", F.lit(0).cast("long")).alias("inserted_bars"), "last_bar",
        F.when(F.col("_last").isNull(), "insufficient").otherwise("ok").alias("status"), "_last.*")
