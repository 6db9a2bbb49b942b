"""Stored bar tables: key handling, cleaning and repair.

A bar series is ``(symbol, interval)`` ordered by ``open_time`` (epoch ms).
Stored bars may arrive more than once: first as a still-open bar and later as
the final one, with a larger ``ingest_seq``.  Cleaning keeps the latest arrival
per key, turns invalid prices and volumes into NULL, fills prices along the
series and repairs the high/low envelope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.numeric import finite
from ticklake.operators.series import (Carry, SeriesFrame, interval_ms, number_rows,
                                       time_bucket)

SERIES_KEYS = ["symbol", "interval"]
BAR_KEY = ["symbol", "interval", "open_time"]
PRICES = ["open", "high", "low", "close"]
VOLUMES = ["volume", "quote_volume", "trade_count", "taker_buy_vol"]
BAR_VALUES = PRICES + VOLUMES

# Rows of one series numbered in one bucket task: 1024 intervals of time.
BUCKET_INTERVALS = 1024


def bar_bucket() -> F.Column:
    return time_bucket("open_time", interval_ms("interval") * BUCKET_INTERVALS)


def nan_to_null(df: DataFrame, cols) -> DataFrame:
    """NaN and infinities in the given double columns become NULL."""
    return df.withColumns({c: finite(c) for c in cols if dict(df.dtypes)[c] in ("double", "float")})


def latest_per_key(bars: DataFrame) -> DataFrame:
    """One row per bar key, the one with the largest ingest_seq; NaN as NULL."""
    return nan_to_null(stored_latest(bars), [c for c in BAR_VALUES if c in bars.columns])


def stored_latest(bars: DataFrame) -> DataFrame:
    """One row per bar key, the one with the largest ingest_seq, values as stored.

    A partial aggregation: copies of a key are combined inside each task
    before the shuffle, so a key repeated any number of times costs one
    partial row per task.  Values are picked column by column, as Spark groups
    by hash only if it can update what it keeps in place, and sorts for a struct.
    """
    cols = [c for c in bars.columns if c not in BAR_KEY]
    return bars.groupBy(*BAR_KEY).agg(*[F.max_by(c, "ingest_seq").alias(c) for c in cols if c != "ingest_seq"],
                                      F.max("ingest_seq").alias("ingest_seq"))


def latest_bars(bars: DataFrame) -> DataFrame:
    """Numbered series with one row per bar key, the latest arrival kept.

    Adds ``_i``, the 0-based position in the series.  NaN becomes NULL; no
    other value is changed.  Copies are removed by ``latest_per_key`` before
    rows are numbered, so numbering tasks hold at most one time bucket of
    distinct bars.
    """
    return number_rows(latest_per_key(bars), SERIES_KEYS, "open_time", bar_bucket())


def null_invalid(df: DataFrame) -> DataFrame:
    """Prices <= 0 and negative volumes or counts become NULL; zero volume stays."""
    cols = {c: F.when(F.col(c) > 0, F.col(c)) for c in PRICES}
    cols.update({c: F.when(F.col(c) >= 0, F.col(c)) for c in VOLUMES})
    return df.withColumns(cols)


def clean_frame(bars: DataFrame, **frame_opts) -> SeriesFrame:
    """Clean stored bars into a chunked series frame (see ``clean_bars``)."""
    return clean_numbered(latest_bars(bars), **frame_opts)


def clean_numbered(numbered: DataFrame, **frame_opts) -> SeriesFrame:
    """``clean_frame`` of numbered bars, one row per key."""
    sf = SeriesFrame.build(null_invalid(numbered), SERIES_KEYS, **frame_opts)
    specs = []
    for c in PRICES:
        specs.append(Carry("last", f"_ff_{c}", F.col(c)))
        specs.append(Carry("first", f"_bf_{c}", F.col(c)))
    sf = sf.carry(specs)
    sf = sf.with_columns({c: F.coalesce(F.col(f"_ff_{c}"), F.col(f"_bf_{c}")) for c in PRICES})
    o, h, l, c = (F.col(x) for x in PRICES)
    sf = sf.with_columns({
        "high": F.when(h < F.greatest(o, c), F.greatest(o, h, c)).otherwise(h),
        "low": F.when(l > F.least(o, c), F.least(o, l, c)).otherwise(l),
    })
    sf = sf.with_columns({"ts": F.timestamp_millis(F.col("open_time"))})
    drop = [x for x in sf.df.columns if x.startswith("_ff_") or x.startswith("_bf_")]
    sf.df = sf.df.drop(*drop)
    return sf


CLEAN_COLUMNS = ["symbol", "interval", "open_time", "ts"] + BAR_VALUES


def clean_bars(bars: DataFrame, **frame_opts) -> DataFrame:
    """One cleaned row per bar key.

    Keep the latest arrival per (symbol, interval, open_time); prices that are
    0, negative or missing and negative volumes become NULL; each price is
    forward filled along the series, with values before the first valid one
    back filled from it; then high is raised to greatest(open, high, close)
    and low lowered to least(open, low, close) where they do not enclose the
    candle body.
    """
    return clean_frame(bars, **frame_opts).home().select(*CLEAN_COLUMNS)
