"""Rule-path bar features: price shape, calendar, indicator dynamics,
volatility, volume and pattern features, and the complete feature matrix."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.numeric import div, finite, pct_change
from ticklake.operators.bars import BAR_VALUES, clean_frame
from ticklake.operators.indicators import RULE_INDICATORS, rule_indicators
from ticklake.operators.series import ROW, Carry, SeriesFrame

PRICE_FEATURES = ["hour", "day_of_week", "day_of_month", "month", "is_weekend", "price_change",
                  "price_change_pct", "candle_body", "candle_body_pct", "upper_shadow",
                  "lower_shadow", "range_hl", "vol_change_pct"]
PRICE_FEATURES_ORDER = ["price_change", "price_change_pct", "candle_body", "candle_body_pct",
                        "upper_shadow", "lower_shadow", "range_hl", "vol_change_pct", "hour",
                        "day_of_week", "day_of_month", "month", "is_weekend"]
DYNAMICS_FEATURES = ["rsi_momentum", "macd_hist_change", "bb_width", "rolling_mean_7",
                     "rolling_mean_14", "rolling_mean_30", "rolling_std_7", "rolling_std_14",
                     "rolling_std_30"]
VOLATILITY_FEATURES = ["atr_pct", "vol_std_5", "vol_std_10", "vol_std_21", "garman_klass_vol"]
VOLUME_PATTERN_FEATURES = ["volume_ratio", "volume_momentum", "obv", "higher_high", "lower_low",
                           "trend_strength", "dist_to_high_20", "dist_to_low_20"]
MATRIX_COLUMNS = (BAR_VALUES + RULE_INDICATORS + PRICE_FEATURES + DYNAMICS_FEATURES
                  + VOLATILITY_FEATURES + VOLUME_PATTERN_FEATURES)
# Pattern lookbacks (rows) for breakouts and distance to recent extremes.
BREAKOUT_ROWS = 5
EXTREME_ROWS = 20


def price_features(sf: SeriesFrame) -> SeriesFrame:
    """Bar-to-bar changes, candle shape and UTC calendar fields."""
    o, h, l, c, v = (F.col(x) for x in ["open", "high", "low", "close", "volume"])
    prev_c, prev_v = sf.lag("close"), sf.lag("volume")
    ts = F.col("ts")
    dow = F.weekday(ts)
    return sf.with_columns({
        "price_change": c - prev_c,
        "price_change_pct": pct_change(c, prev_c),
        "vol_change_pct": F.when(v.isNotNull(), pct_change(v, prev_v)),
        "candle_body": c - o,
        "candle_body_pct": F.lit(100.0) * div(c - o, o),
        "upper_shadow": h - F.greatest(o, c),
        "lower_shadow": F.least(o, c) - l,
        "range_hl": h - l,
        "hour": F.hour(ts),
        "day_of_week": dow,
        "day_of_month": F.dayofmonth(ts),
        "month": F.month(ts),
        "is_weekend": F.when(dow >= 5, F.lit(1)).otherwise(F.lit(0)),
    })


def dynamics_features(sf: SeriesFrame) -> SeriesFrame:
    """RSI momentum, MACD histogram change, band width and rolling close stats."""
    prev_hist = sf.lag("macd_hist")
    cols = {
        "rsi_momentum": F.col("rsi_14") - sf.lag("rsi_14"),
        "macd_hist_change": F.when(prev_hist != 0, pct_change(F.col("macd_hist"), prev_hist)),
        "bb_width": div(F.col("bb_upper") - F.col("bb_lower"), F.col("bb_middle")),
    }
    for n in (7, 14, 30):
        cols[f"rolling_mean_{n}"] = sf.rolling(F.avg, "close", n)
        cols[f"rolling_std_{n}"] = sf.rolling(F.stddev_samp, "close", n)
    return sf.with_columns(cols)


def volatility_features(sf: SeriesFrame) -> SeriesFrame:
    """ATR as % of close, rolling close deviations and Garman-Klass volatility."""
    o, h, l, c = (F.col(x) for x in ["open", "high", "low", "close"])
    gk_term = (F.lit(0.5) * F.pow(F.log(div(h, l)), 2)
               - F.lit(2.0 * math.log(2.0) - 1.0) * F.pow(F.log(div(c, o)), 2))
    sf = sf.with_columns({"_gk": finite(gk_term)})
    cols = {"atr_pct": F.lit(100.0) * div(F.col("atr_14"), c)}
    for n in (5, 10, 21):
        cols[f"vol_std_{n}"] = sf.rolling(F.stddev_samp, "close", n)
    gk_mean = sf.rolling(F.avg, "_gk", 21)
    cols["garman_klass_vol"] = F.when(gk_mean >= 0, F.sqrt(gk_mean))
    sf = sf.with_columns(cols)
    sf.df = sf.df.drop("_gk")
    return sf


def volume_pattern_inputs(sf: SeriesFrame) -> tuple[SeriesFrame, list[Carry]]:
    """Per-row OBV terms and trend-run starts, and the carries that accumulate
    them; the carries may run in the same round as other running quantities."""
    c, v = F.col("close"), F.col("volume")
    prev_c = sf.lag("close")
    rising = F.coalesce(c > prev_c, F.lit(False))
    sf = sf.with_columns({"_rising": rising,
                          "_obv_term": F.when(F.col(ROW) > 0, v * F.signum(c - prev_c))})
    start = (F.col(ROW) == 0) | (F.col("_rising") != sf.lag("_rising"))
    sf = sf.with_columns({"_run_start": F.when(start, F.col(ROW))})
    return sf, [Carry("sum", "obv", F.col("_obv_term")),
                Carry("max", "_run_from", F.col("_run_start"))]


def volume_pattern_features(sf: SeriesFrame, carried: bool = False) -> SeriesFrame:
    """Volume ratio and momentum, OBV, breakouts, trend streaks, distance to extremes.

    With ``carried``, the carries of ``volume_pattern_inputs`` already ran.
    """
    if not carried:
        sf, carries = volume_pattern_inputs(sf)
        sf = sf.carry(carries)
    c, h, l, v = (F.col(x) for x in ["close", "high", "low", "volume"])
    pos = (F.col(ROW) - F.col("_run_from") + 1).cast("int")
    vol_mean = sf.rolling(F.avg, "volume", 20)
    v5 = sf.lag("volume", 5)
    hi_prev = sf.previous(F.max, "high", BREAKOUT_ROWS)
    lo_prev = sf.previous(F.min, "low", BREAKOUT_ROWS)
    hi20 = sf.previous(F.max, "high", EXTREME_ROWS)
    lo20 = sf.previous(F.min, "low", EXTREME_ROWS)
    sf = sf.with_columns({
        "volume_ratio": F.when(vol_mean != 0, div(v, vol_mean)),
        "volume_momentum": F.when(v5 != 0, pct_change(v, v5)),
        "higher_high": F.coalesce((h > hi_prev).cast("int"), F.lit(0)),
        "lower_low": F.coalesce((l < lo_prev).cast("int"), F.lit(0)),
        "trend_strength": F.when(F.col("_rising"), pos).otherwise(-pos),
        "dist_to_high_20": F.lit(100.0) * div(hi20 - c, c),
        "dist_to_low_20": F.lit(100.0) * div(c - lo20, c),
    })
    sf.df = sf.df.drop("_rising", "_obv_term", "_run_start", "_run_from")
    return sf


def feature_frame(bars: DataFrame, **frame_opts) -> SeriesFrame:
    """Cleaned bars with indicators and every rule-path feature, in one frame.

    Two carry rounds: price filling, then every running quantity at once.
    """
    sf, carries = volume_pattern_inputs(clean_frame(bars, **frame_opts))
    sf = rule_indicators(sf, extra=carries)
    sf = price_features(sf)
    sf = dynamics_features(sf)
    sf = volatility_features(sf)
    return volume_pattern_features(sf, carried=True)


def complete_rows(df: DataFrame, cols) -> DataFrame:
    """Rows where none of ``cols`` is NULL, NaN or infinite."""
    cond = F.lit(True)
    for c in cols:
        x = F.col(c)
        if dict(df.dtypes)[c] in ("double", "float"):
            cond = cond & finite(x).isNotNull()
        else:
            cond = cond & x.isNotNull()
    return df.where(cond)


def feature_matrix(bars: DataFrame, **frame_opts) -> DataFrame:
    """The 55-column rule-path feature table, complete rows only."""
    rows = feature_frame(bars, **frame_opts).home()
    return complete_rows(rows, MATRIX_COLUMNS).select("symbol", "interval", "open_time", *MATRIX_COLUMNS)
