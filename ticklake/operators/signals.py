"""Rule signals from cleaned bars and indicators.

Signals are computed on *remaining* rows: rows where every bar value and
indicator is present.  Crossovers compare with the previous remaining row, so
the first remaining row of a series is never a crossover.  A vote is BUY 1,
SELL -1 or HOLD 0; the combined score weights RSI and MACD by 3 and bands and
moving-average crossover by 2 (tenths), so one vote alone never decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.numeric import any_null
from ticklake.operators.bars import BAR_VALUES, SERIES_KEYS, clean_frame
from ticklake.operators.indicators import RULE_INDICATORS, rule_indicators
from ticklake.operators.series import Carry, SeriesFrame

BUY, SELL, HOLD = "BUY", "SELL", "HOLD"
SIGNAL_COLUMNS = ["rsi_signal", "macd_signal_vote", "bb_signal", "ma_signal", "combined", "strength"]

# Oscillator bounds and vote weights (in tenths) of the combined signal.
RSI_OVERSOLD, RSI_OVERBOUGHT = 30.0, 70.0
WEIGHTS = {"rsi": 3, "macd": 3, "bb": 2, "ma": 2}
COMBINED_CUT = 3


def _vote(sig):
    return F.when(sig == BUY, F.lit(1)).when(sig == SELL, F.lit(-1)).otherwise(F.lit(0))


def rule_signals(sf: SeriesFrame) -> SeriesFrame:
    """Add ``remaining`` and the four votes, combined signal and strength."""
    remaining = ~any_null(BAR_VALUES + RULE_INDICATORS)
    sf = sf.with_columns({"remaining": remaining,
                          "_d": F.col("macd_line") - F.col("macd_signal")})
    rem = F.col("remaining")
    sf = sf.carry([
        Carry("last_before", "_d_prev", F.when(rem, F.col("_d"))),
        Carry("last_before", "_c_prev", F.when(rem, F.col("close"))),
        Carry("last_before", "_e_prev", F.when(rem, F.col("ema_20"))),
    ])
    rsi, d, dp = F.col("rsi_14"), F.col("_d"), F.col("_d_prev")
    c, cp, e, ep = F.col("close"), F.col("_c_prev"), F.col("ema_20"), F.col("_e_prev")
    hold = F.lit(HOLD)
    sf = sf.with_columns({
        "rsi_signal": F.when(rsi < RSI_OVERSOLD, F.lit(BUY)).when(rsi > RSI_OVERBOUGHT, F.lit(SELL)).otherwise(hold),
        "macd_signal_vote": F.when((dp < 0) & (d >= 0), F.lit(BUY)).when((dp > 0) & (d <= 0), F.lit(SELL)).otherwise(hold),
        "bb_signal": F.when(c <= F.col("bb_lower"), F.lit(BUY)).when(c >= F.col("bb_upper"), F.lit(SELL)).otherwise(hold),
        "ma_signal": F.when((cp < ep) & (c > e), F.lit(BUY)).when((cp > ep) & (c < e), F.lit(SELL)).otherwise(hold),
    })
    score = (F.lit(WEIGHTS["rsi"]) * _vote(F.col("rsi_signal"))
             + F.lit(WEIGHTS["macd"]) * _vote(F.col("macd_signal_vote"))
             + F.lit(WEIGHTS["bb"]) * _vote(F.col("bb_signal"))
             + F.lit(WEIGHTS["ma"]) * _vote(F.col("ma_signal")))
    sf = sf.with_columns({"_t": score})
    t = F.col("_t")
    sf = sf.with_columns({
        "combined": F.when(t > COMBINED_CUT, F.lit(BUY)).when(t < -COMBINED_CUT, F.lit(SELL)).otherwise(hold),
        "strength": F.abs(t).cast("double") / F.lit(10.0),
    })
    sf.df = sf.df.drop("_d", "_d_prev", "_c_prev", "_e_prev", "_t")
    return sf


def signal_frame(bars: DataFrame, **frame_opts) -> SeriesFrame:
    """Stored bars -> clean -> indicators -> signals, as one chunked frame."""
    return rule_signals(rule_indicators(clean_frame(bars, **frame_opts)))


def signal_rows(bars: DataFrame, **frame_opts) -> DataFrame:
    """Remaining rows with cleaned bars, unrounded indicators and signals."""
    return signal_frame(bars, **frame_opts).home().where(F.col("remaining")).drop("remaining")


def signal_summary(bars: DataFrame, signals: DataFrame | None = None) -> DataFrame:
    """Per series: latest remaining bar's signals and combined-signal counts.

    Series with no remaining row get status ``insufficient``, NULL signals and
    zero counts.
    """
    sig = signals if signals is not None else signal_rows(bars)
    last = F.max_by(F.struct("open_time", "rsi_signal", "macd_signal_vote", "bb_signal",
                             "ma_signal", "combined", "strength"), F.col("open_time"))
    agg = sig.groupBy(*SERIES_KEYS).agg(
        last.alias("_last"),
        F.count(F.lit(1)).alias("total_bars"),
        F.count_if(F.col("combined") == BUY).alias("buy_count"),
        F.count_if(F.col("combined") == SELL).alias("sell_count"),
        F.count_if(F.col("combined") == HOLD).alias("hold_count"),
    )
    series = bars.select(*SERIES_KEYS).distinct()
    out = series.join(agg, SERIES_KEYS, "left")
    ok = F.col("_last").isNotNull()
    return out.select(
        "symbol", "interval",
        F.when(ok, F.lit("ok")).otherwise(F.lit("insufficient")).alias("status"),
        F.col("_last.open_time").alias("last_open_time"),
        F.col("_last.rsi_signal").alias("rsi_signal"),
        F.col("_last.macd_signal_vote").alias("macd_signal"),
        F.col("_last.bb_signal").alias("bb_signal"),
        F.col("_last.ma_signal").alias("ma_signal"),
        F.col("_last.combined").alias("combined"),
        F.col("_last.strength").alias("strength"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ["total_bars", "buy_count", "sell_count", "hold_count"]],
    )
