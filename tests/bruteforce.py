"""Straightforward single-machine versions of the series operators.

They loop over one series at a time in pandas / plain Python and serve as the
expected answer for the chunked Spark implementations.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

PRICES = ["open", "high", "low", "close"]
VOLUMES = ["volume", "quote_volume", "trade_count", "taker_buy_vol"]


def clean(bars: pd.DataFrame) -> pd.DataFrame:
    df = bars.copy()
    for c in PRICES + VOLUMES:
        df[c] = pd.to_numeric(df[c], errors="coerce").astype(float)
        df.loc[~np.isfinite(df[c]), c] = np.nan
    df = df.sort_values(["symbol", "interval", "open_time", "ingest_seq"])
    df = df.groupby(["symbol", "interval", "open_time"], as_index=False).last() if False else \
        df.drop_duplicates(["symbol", "interval", "open_time"], keep="last")
    out = []
    for _, g in df.groupby(["symbol", "interval"], sort=True):
        g = g.sort_values("open_time").copy()
        for c in PRICES:
            g.loc[~(g[c] > 0), c] = np.nan
        for c in VOLUMES:
            g.loc[~(g[c] >= 0), c] = np.nan
        for c in PRICES:
            g[c] = g[c].ffill().bfill()
        hi = g[["open", "close"]].max(axis=1)
        lo = g[["open", "close"]].min(axis=1)
        g["high"] = np.where(g["high"] < hi, np.maximum(hi, g["high"]), g["high"])
        g["low"] = np.where(g["low"] > lo, np.minimum(lo, g["low"]), g["low"])
        out.append(g)
    return pd.concat(out, ignore_index=True)


def ema(x, n=None, alpha=None):
    a = alpha if alpha is not None else 2.0 / (n + 1.0)
    y = np.empty(len(x))
    for i, v in enumerate(x):
        y[i] = v if i == 0 else (1 - a) * y[i - 1] + a * v
    return y


def indicators(g: pd.DataFrame) -> pd.DataFrame:
    g = g.copy()
    c, h, l, v = (g[k].to_numpy(float) for k in ["close", "high", "low", "volume"])
    n = len(g)
    s = pd.Series(c)
    g["sma_20"] = s.rolling(20).mean().to_numpy()
    sd = s.rolling(20).std().to_numpy()
    g["ema_20"] = ema(c, 20)
    e12, e26 = ema(c, 12), ema(c, 26)
    g["macd_line"] = e12 - e26
    g["macd_signal"] = ema(g["macd_line"].to_numpy(), 9)
    g["macd_hist"] = g["macd_line"] - g["macd_signal"]
    diff = np.diff(c, prepend=np.nan)
    gain = np.where(np.arange(n) == 0, 0.0, np.maximum(diff, 0.0))
    loss = np.where(np.arange(n) == 0, 0.0, np.maximum(-diff, 0.0))
    G, L = ema(gain, alpha=1 / 14), ema(loss, alpha=1 / 14)
    rsi = np.full(n, np.nan)
    for i in range(13, n):
        if L[i] == 0:
            rsi[i] = 100.0 if G[i] > 0 else np.nan
        else:
            rsi[i] = 100 - 100 / (1 + G[i] / L[i])
    g["rsi_14"] = rsi
    g["bb_middle"] = g["sma_20"]
    g["bb_upper"] = g["sma_20"] + 2 * sd
    g["bb_lower"] = g["sma_20"] - 2 * sd
    prev = np.concatenate([[np.nan], c[:-1]])
    tr = np.nanmax(np.vstack([h - l, np.abs(h - prev), np.abs(l - prev)]), axis=0)
    tr[0] = h[0] - l[0]
    g["atr_14"] = pd.Series(tr).rolling(14).mean().to_numpy()
    vv = np.where(np.isnan(v), 0.0, v)
    pv = np.where(np.isnan(v), 0.0, v * (h + l + c) / 3)
    cv, cpv = np.cumsum(vv), np.cumsum(pv)
    with np.errstate(divide="ignore", invalid="ignore"):
        vw = np.where((cv == 0) | np.isnan(v), np.nan, cpv / cv)
    g["vwap"] = vw
    return g


def signals(g: pd.DataFrame) -> pd.DataFrame:
    cols = PRICES + VOLUMES + ["sma_20", "ema_20", "rsi_14", "macd_line", "macd_signal",
                               "macd_hist", "bb_upper", "bb_middle", "bb_lower", "atr_14", "vwap"]
    g = g.dropna(subset=cols).copy()
    rows = []
    prev = None
    for r in g.itertuples(index=False):
        rs = "BUY" if r.rsi_14 < 30 else "SELL" if r.rsi_14 > 70 else "HOLD"
        d = r.macd_line - r.macd_signal
        ms = bs = ma = "HOLD"
        if prev is not None:
            dp = prev.macd_line - prev.macd_signal
            if dp < 0 <= d:
                ms = "BUY"
            elif dp > 0 >= d:
                ms = "SELL"
            if prev.close < prev.ema_20 and r.close > r.ema_20:
                ma = "BUY"
            elif prev.close > prev.ema_20 and r.close < r.ema_20:
                ma = "SELL"
        if r.close <= r.bb_lower:
            bs = "BUY"
        elif r.close >= r.bb_upper:
            bs = "SELL"
        vote = {"BUY": 1, "SELL": -1, "HOLD": 0}
        t = 3 * vote[rs] + 3 * vote[ms] + 2 * vote[bs] + 2 * vote[ma]
        comb = "BUY" if t > 3 else "SELL" if t < -3 else "HOLD"
        rows.append((r.symbol, r.interval, r.open_time, rs, ms, bs, ma, comb, abs(t) / 10))
        prev = r
    return pd.DataFrame(rows, columns=["symbol", "interval", "open_time", "rsi_signal",
                                       "macd_signal", "bb_signal", "ma_signal", "combined",
                                       "strength"])


def rule_pipeline(bars: pd.DataFrame):
    cl = clean(bars)
    ind = pd.concat([indicators(g) for _, g in cl.groupby(["symbol", "interval"])],
                    ignore_index=True)
    sig = pd.concat([signals(g) for _, g in ind.groupby(["symbol", "interval"])],
                    ignore_index=True)
    return cl, ind, sig


def close_enough(a, b, tol=1e-6):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
