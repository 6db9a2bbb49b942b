"""Model-path daily features: stationary returns, indicator ratios and labels.

Input is one daily bar series per symbol (``symbol, day, open, high, low,
close, volume``).  Return features use the rows as they are (undefined values
become NULL).  Indicators follow the usual library conventions: EMAs seeded
with the first close and hidden during warm-up, Wilder smoothing seeded with
a simple mean, population band deviation; their inputs are forward-filled
over missing bars so one gap does not reset a recurrence, and rows whose own
bar is incomplete get NULL indicators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.numeric import div, finite, ratio_change, safe_log
from ticklake.operators.indicators import ema_alpha, seeded
from ticklake.operators.series import ROW, Carry, SeriesFrame, number_rows, time_bucket

KEYS = ["symbol"]
# The twenty model features, in model input order.
FEATURE_COLUMNS = ["log_return_1d", "high_low_range", "close_open_return", "volume_change", "rsi_14",
                   "macd_pct", "macd_signal_pct", "bb_position", "bb_width", "sma_ratio_20",
                   "ema_ratio_50", "atr_pct", "adx_14", "stoch_k", "obv_change", "return_lag_5",
                   "return_lag_10", "return_lag_20", "volatility_20", "momentum_10"]
RETURN_COLUMNS_ORDER = ["log_return_1d", "high_low_range", "close_open_return", "volume_change",
                        "return_lag_5", "return_lag_10", "return_lag_20", "momentum_10", "volatility_20"]
RATIO_COLUMNS = ["rsi_14", "macd_pct", "macd_signal_pct", "bb_position", "bb_width", "sma_ratio_20",
                 "ema_ratio_50", "atr_pct", "adx_14", "stoch_k", "obv_change"]
# Dead zone of the direction label: |next return| <= 0.15% is neither up nor down.
DIRECTION_THRESHOLD = 0.0015
WINDOW = 14


def daily_frame(daily: DataFrame, **frame_opts) -> SeriesFrame:
    """Number each symbol's days and cut them into a chunked frame."""
    days = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    numbered = number_rows(daily.withColumn("_day", days), KEYS, "_day", time_bucket("_day", 1024))
    return SeriesFrame.build(numbered.drop("_day"), KEYS, **frame_opts)


def return_features(sf: SeriesFrame) -> SeriesFrame:
    """Log returns, ranges, lagged log returns, momentum and return volatility."""
    c, h, l, o, v = (F.col(x) for x in ["close", "high", "low", "open", "volume"])
    sf = sf.with_columns({
        "log_return_1d": safe_log(div(c, sf.lag("close"))),
        "high_low_range": div(h - l, c),
        "close_open_return": ratio_change(c, o),
        "volume_change": ratio_change(v, sf.lag("volume")),
        "momentum_10": ratio_change(c, sf.lag("close", 10)),
        **{f"return_lag_{n}": safe_log(div(c, sf.lag("close", n))) for n in (5, 10, 20)},
    })
    return sf.with_columns({"volatility_20": sf.rolling(F.stddev_samp, "log_return_1d", 20)})


def indicator_ratios(sf: SeriesFrame) -> SeriesFrame:
    """RSI, MACD, bands, MA ratios, Wilder ATR, ADX, stochastic K and OBV change."""
    i = F.col(ROW)
    sf = sf.carry([Carry("last", f"_f{c}", F.col(c)) for c in ["open", "high", "low", "close", "volume"]])
    c, h, l, v = (F.col(f"_f{x}") for x in ["close", "high", "low", "volume"])
    pc, ph, pl = sf.lag("_fclose"), sf.lag("_fhigh"), sf.lag("_flow")
    diff = c - pc
    tr = F.when(i == 0, h - l).otherwise(F.greatest(h - l, F.abs(h - pc), F.abs(l - pc)))
    up, dn = h - ph, pl - l
    sf = sf.with_columns({
        "_gain": F.when(i == 0, F.lit(0.0)).otherwise(F.greatest(diff, F.lit(0.0))),
        "_loss": F.when(i == 0, F.lit(0.0)).otherwise(F.greatest(-diff, F.lit(0.0))),
        "_tr": tr,
        "_pdm": F.when((up > dn) & (up > 0), up).otherwise(F.lit(0.0)),
        "_ndm": F.when((dn > up) & (dn > 0), dn).otherwise(F.lit(0.0)),
        "_obv_term": F.when(i == 0, v).when(c < pc, -v).otherwise(v),
        "_sma20": sf.rolling(F.avg, "_fclose", 20),
        "_sd20": sf.rolling(F.stddev_pop, "_fclose", 20),
        "_lo14": sf.rolling(F.min, "_flow", WINDOW),
        "_hi14": sf.rolling(F.max, "_fhigh", WINDOW),
    })
    w = 1.0 / WINDOW
    sf = sf.with_columns({
        "_tr_seed": sf.rolling(F.avg, "_tr", WINDOW),
        "_tr1_seed": F.avg("_tr").over(sf.rows(1 - WINDOW, 0)),
        "_pdm_seed": F.avg("_pdm").over(sf.rows(1 - WINDOW, 0)),
        "_ndm_seed": F.avg("_ndm").over(sf.rows(1 - WINDOW, 0)),
    })
    a12, a26, a50 = ema_alpha(12), ema_alpha(26), ema_alpha(50)
    start_atr, start_dm = F.lit(WINDOW - 1), F.lit(WINDOW)

    def wilder(x, seed, start):
        return F.when(i < start, F.lit(0.0)).when(i == start, F.col(seed) / F.lit(w)).otherwise(F.col(x))

    sf = sf.carry([
        Carry("ewm", "_ema12", seeded(c, a12), a12), Carry("ewm", "_ema26", seeded(c, a26), a26),
        Carry("ewm", "_ema50", seeded(c, a50), a50),
        Carry("ewm", "_g", F.col("_gain"), w), Carry("ewm", "_l", F.col("_loss"), w),
        Carry("ewm", "_atr", wilder("_tr", "_tr_seed", start_atr), w),
        Carry("ewm", "_trs", wilder("_tr", "_tr1_seed", start_dm), w),
        Carry("ewm", "_pdms", wilder("_pdm", "_pdm_seed", start_dm), w),
        Carry("ewm", "_ndms", wilder("_ndm", "_ndm_seed", start_dm), w),
        Carry("sum", "_obv", F.col("_obv_term")),
    ])
    macd = F.when(i >= 25, F.col("_ema12") - F.col("_ema26"))
    dip = F.lit(100.0) * div(F.col("_pdms"), F.col("_trs"))
    din = F.lit(100.0) * div(F.col("_ndms"), F.col("_trs"))
    sf = sf.with_columns({"_macd": macd,
                          "_dx": F.when(i >= WINDOW, F.lit(100.0) * div(F.abs(dip - din), dip + din))})
    adx_start = F.lit(2 * WINDOW - 1)
    sf = sf.with_columns({"_dx_seed": F.avg("_dx").over(sf.rows(1 - WINDOW, 0))})
    a9 = ema_alpha(9)
    sf = sf.carry([
        Carry("ewm", "_sig", seeded(F.coalesce(F.col("_macd"), F.lit(0.0)), a9, F.lit(25)), a9),
        Carry("ewm", "_adx", wilder("_dx", "_dx_seed", adx_start), w),
    ])
    g, lo = F.col("_g"), F.col("_l")
    width = F.lit(4.0) * F.col("_sd20")
    lower = F.col("_sma20") - F.lit(2.0) * F.col("_sd20")
    cc = F.col("close")
    sf = sf.with_columns({
        "rsi_14": F.when(i >= WINDOW - 1, F.when(lo == 0, F.lit(100.0))
                         .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / lo))),
        "macd_pct": div(F.col("_macd"), cc),
        "macd_signal_pct": F.when(i >= 33, div(F.col("_sig"), cc)),
        "bb_position": F.when(width != 0, div(cc - lower, width)),
        "bb_width": F.when(width != 0, div(width, F.col("_sma20"))),
        "sma_ratio_20": ratio_change(cc, F.col("_sma20")),
        "ema_ratio_50": F.when(i >= 49, ratio_change(cc, F.col("_ema50"))),
        "atr_pct": F.when(i >= WINDOW - 1, div(F.col("_atr"), cc)),
        "adx_14": F.when(i >= 2 * WINDOW - 1, F.col("_adx")),
        "stoch_k": F.lit(100.0) * div(cc - F.col("_lo14"), F.col("_hi14") - F.col("_lo14")),
        "obv_change": ratio_change(F.col("_obv"), sf.lag("_obv")),
    })
    incomplete = F.col("close").isNull() | F.col("high").isNull() | F.col("low").isNull() | \
        F.col("volume").isNull()
    sf = sf.with_columns({k: F.when(~incomplete, finite(F.col(k))) for k in RATIO_COLUMNS})
    sf.df = sf.df.drop(*[x for x in sf.df.columns if x.startswith("_") and x not in (ROW, "_chunk", "_ghost")])
    return sf


def direction_label(sf: SeriesFrame, threshold: float = DIRECTION_THRESHOLD) -> SeriesFrame:
    """next_return = next close / close - 1 and the three-way direction label."""
    nr = ratio_change(sf.lead1("close"), F.col("close"))
    sf = sf.with_columns({"next_return": finite(nr)})
    r = F.col("next_return")
    return sf.with_columns({"direction": F.when(r > threshold, F.lit(1))
                            .when(r < -threshold, F.lit(0))
                            .when(r.isNotNull(), F.lit(-1)).cast("int")})


def binary_label(sf: SeriesFrame, threshold: float = 0.0) -> SeriesFrame:
    """1 if the next close exceeds close * (1 + threshold), else 0."""
    nxt = sf.lead1("close")
    has_next = sf.lead1(ROW).isNotNull()
    return sf.with_columns({"label": F.when(has_next, F.coalesce(
        (nxt > F.col("close") * F.lit(1.0 + threshold)).cast("int"), F.lit(0)))})


def model_frame(daily: DataFrame, **frame_opts) -> SeriesFrame:
    sf = daily_frame(daily, **frame_opts)
    sf = return_features(sf)
    sf = indicator_ratios(sf)
    return direction_label(sf)


def model_features(daily: DataFrame, **frame_opts) -> DataFrame:
    """The twenty features, direction, next return and close; complete rows only."""
    rows = model_frame(daily, **frame_opts).home()
    cols = FEATURE_COLUMNS + ["direction", "next_return", "close"]
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return rows.where(cond).select("symbol", "day", *cols)
