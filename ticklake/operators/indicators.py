"""Technical indicators over chunked series frames.

Row lookbacks count rows, not time.  Exponential recurrences are computed by
``SeriesFrame.carry`` kind ``ewm``; a recurrence seeded with its first input
(``y_0 = x_0``) is expressed by feeding ``x_0 / alpha`` as the first term.

An EMA of an EMA (the MACD signal line) needs no second carry round: two
exponential filters in a row equal a fixed combination of two single filters
over the original input (partial fractions of their transfer functions), so
all recurrences of the indicator set are carried in one round.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticklake.functions.numeric import div
from ticklake.operators.series import ROW, Carry, SeriesFrame

RULE_INDICATORS = ["sma_20", "ema_20", "rsi_14", "macd_line", "macd_signal", "macd_hist",
                   "bb_upper", "bb_middle", "bb_lower", "atr_14", "vwap"]


def ema_alpha(n: int) -> float:
    return 2.0 / (n + 1.0)


def seeded(x: Column, alpha: float, start: Column | None = None) -> Column:
    """Recurrence input that makes ``y_start = x_start`` and 0 before ``start``."""
    first = F.col(ROW) == (start if start is not None else F.lit(0))
    before = F.col(ROW) < (start if start is not None else F.lit(0))
    return F.when(before, F.lit(0.0)).when(first, x / F.lit(alpha)).otherwise(x)


def cascade_ewm(inner: str, outer_of_input: str, inner_alpha: float, outer_alpha: float) -> Column:
    """The outer EMA (``outer_alpha``) of an inner EMA column, from carries only.

    With ``d = 1 - alpha`` and ``E_a(x)`` the EMA of ``x`` (zero before the
    first term), ``E_b(E_a(x)) = (a * d_b * E_b(x) - b * d_a * E_a(x)) / (d_b - d_a)``
    for ``a != b``.  ``inner`` is ``E_a(x)`` and ``outer_of_input`` is ``E_b(x)``
    over the same input ``x``.
    """
    a, b = float(inner_alpha), float(outer_alpha)
    da, db = 1.0 - a, 1.0 - b
    if da == db:
        raise ValueError("the two EMAs need different alphas")
    return (F.lit(a * db) * F.col(outer_of_input) - F.lit(b * da) * F.col(inner)) / F.lit(db - da)


def true_range(sf: SeriesFrame, h="high", l="low", c="close") -> Column:
    """max(h - l, |h - c_prev|, |l - c_prev|); h - l on the first row."""
    hc, lc, cc = F.col(h), F.col(l), F.col(c)
    prev = sf.lag(c)
    return F.greatest(hc - lc, F.abs(hc - prev), F.abs(lc - prev))


def rule_indicators(sf: SeriesFrame, c="close", h="high", l="low", v="volume",
                    extra: list[Carry] | None = None) -> SeriesFrame:
    """The eleven rule-path indicators on a cleaned frame.

    sma_20; ema_20 (seeded with the first close); rsi_14 (Wilder-weighted
    gains and losses from row 0, defined from row 13, 100 when there were no
    losses, NULL when neither); MACD 12/26/9 with every EMA seeded at row 0;
    Bollinger 20 with 2 sample deviations; atr_14 as the simple mean of 14 true
    ranges; vwap accumulated from the series start.

    ``extra`` carries (over columns already on the frame) are computed in the
    same carry round.
    """
    cc, hc, lc, vc = F.col(c), F.col(h), F.col(l), F.col(v)
    prev = sf.lag(c)
    first = F.col(ROW) == 0
    sf = sf.with_columns({
        "sma_20": sf.rolling(F.avg, c, 20),
        "_sd20": sf.rolling(F.stddev_samp, c, 20),
        "_flat": sf.rolling(F.min, c, 20) == sf.rolling(F.max, c, 20),
        "_move": F.when(first, F.lit(0.0)).otherwise(F.coalesce(cc - prev, F.lit(0.0))),
        "_tr": F.when(first, hc - lc).otherwise(true_range(sf, h, l, c)),
        "_gain": F.when(first, F.lit(0.0)).otherwise(F.greatest(cc - prev, F.lit(0.0))),
        "_loss": F.when(first, F.lit(0.0)).otherwise(F.greatest(prev - cc, F.lit(0.0))),
        "_pv": F.when(vc.isNotNull(), vc * (hc + lc + cc) / F.lit(3.0)),
    })
    # equal prices: sums and deviations would leave rounding noise around them
    sf = sf.with_columns({
        "atr_14": sf.rolling(F.avg, "_tr", 14),
        "sma_20": F.when(F.col("_flat") & F.col("sma_20").isNotNull(), cc).otherwise(F.col("sma_20")),
        "_sd20": F.when(F.col("_flat") & F.col("_sd20").isNotNull(), F.lit(0.0)).otherwise(F.col("_sd20")),
    })
    a20, a12, a26, a9, ar = ema_alpha(20), ema_alpha(12), ema_alpha(26), ema_alpha(9), 1.0 / 14.0
    # Each EMA is carried as its gap to the close: gap = (1 - alpha) * (gap_prev + move),
    # 0 on row 0.  On flat prices a gap shrinks without changing sign, where the
    # EMA itself would waver around the close.  macd_line = EMA12 - EMA26 is the gap of the
    # 26-row EMA less that of the 12-row one, and the signal line, a 9-row EMA that
    # starts from 0, is the cascade over both gaps.
    gap = lambda alpha: F.col("_move") * F.lit((1.0 - alpha) / alpha)
    sf = sf.carry([
        Carry("ewm", "_gap20", gap(a20), a20),
        Carry("ewm", "_gap12", gap(a12), a12),
        Carry("ewm", "_gap26", gap(a26), a26),
        Carry("ewm", "_gap9_12", gap(a12), a9),
        Carry("ewm", "_gap9_26", gap(a26), a9),
        Carry("ewm", "_g", F.col("_gain"), ar),
        Carry("ewm", "_l", F.col("_loss"), ar),
        Carry("sum", "_cum_pv", F.col("_pv")),
        Carry("sum", "_cum_v", vc),
        *(extra or []),
    ])
    sf = sf.with_columns({
        "ema_20": cc - F.col("_gap20"),
        "macd_line": F.col("_gap26") - F.col("_gap12"),
        "macd_signal": (cascade_ewm("_gap26", "_gap9_26", a26, a9)
                        - cascade_ewm("_gap12", "_gap9_12", a12, a9)),
    })
    g, lo = F.col("_g"), F.col("_l")
    rsi = (F.when(F.col(ROW) < 13, F.lit(None))
            .when(lo == 0, F.when(g > 0, F.lit(100.0)))
            .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / lo)))
    cond_nulls = cc.isNull()
    sf = sf.with_columns({
        "rsi_14": rsi,
        "macd_hist": F.col("macd_line") - F.col("macd_signal"),
        "bb_middle": F.col("sma_20"),
        "bb_upper": F.col("sma_20") + F.lit(2.0) * F.col("_sd20"),
        "bb_lower": F.col("sma_20") - F.lit(2.0) * F.col("_sd20"),
        "vwap": F.when(vc.isNotNull(), div(F.col("_cum_pv"), F.col("_cum_v"))),
    })
    sf = sf.with_columns({k: F.when(~cond_nulls, F.col(k)) for k in
                          ["ema_20", "macd_line", "macd_signal", "macd_hist"]})
    sf.df = sf.df.drop("_sd20", "_flat", "_move", "_tr", "_gain", "_loss", "_pv", "_gap20", "_gap12", "_gap26",
                       "_gap9_12", "_gap9_26", "_g", "_l", "_cum_pv", "_cum_v")
    return sf
