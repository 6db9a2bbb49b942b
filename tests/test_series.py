"""The chunked series engine equals plain sequential loops."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from ticklake.operators.series import Carry, SeriesFrame, number_rows, time_bucket
from ticklake.operators.signals import signal_frame


def _series_df(spark, n=1500, seed=7):
    rng = np.random.default_rng(seed)
    rows = []
    for key, length in (("a", n), ("b", n // 3), ("c", 5)):
        x = rng.normal(size=length).cumsum() + 100
        for i in range(length):
            v = None if rng.random() < 0.05 else float(x[i])
            rows.append((key, i * 10 + int(rng.integers(0, 3)), v))
    return spark.createDataFrame(rows, "k string, t long, x double")


def test_number_rows_is_exact(spark):
    df = _series_df(spark)
    got = number_rows(df, ["k"], "t", time_bucket("t", 37)).toPandas()
    for k, g in got.groupby("k"):
        g = g.sort_values("t")
        assert list(g["_i"]) == list(range(len(g)))


@pytest.mark.parametrize("chunk,group", [(192, 1024), (192, 2), (192, 3), (1024, 1024)])
def test_carries_match_loops(spark, chunk, group):
    df = _series_df(spark)
    numbered = number_rows(df, ["k"], "t", time_bucket("t", 100))
    sf = SeriesFrame.build(numbered, ["k"], chunk=chunk, group=group)
    a = 2.0 / 21
    sf = sf.carry([Carry("sum", "s", F.col("x")), Carry("max", "m", F.col("x")),
                   Carry("last", "l", F.col("x")), Carry("last_before", "lb", F.col("x")),
                   Carry("first", "f", F.col("x")),
                   Carry("ewm", "e", F.coalesce(F.col("x"), F.lit(0.0)), a)])
    sf = sf.with_columns({"lag3": sf.lag("x", 3), "nxt": sf.lead1("x"),
                          "roll": sf.rolling(F.sum, "x", 20, require_full=False)})
    got = sf.home().toPandas()
    for k, g in got.groupby("k"):
        g = g.sort_values("t").reset_index(drop=True)
        x = g["x"].to_numpy(float)
        xs = np.nan_to_num(x)
        np.testing.assert_allclose(g["s"], np.cumsum(xs), rtol=1e-12, atol=1e-9)
        np.testing.assert_allclose(g["m"].astype(float), np.fmax.accumulate(x), rtol=0, atol=0)
        np.testing.assert_allclose(g["l"].astype(float), pd.Series(x).ffill().to_numpy(), rtol=0)
        np.testing.assert_allclose(g["lb"].astype(float), pd.Series(x).ffill().shift(1).to_numpy(), rtol=0)
        first = pd.Series(x).dropna().iloc[0]
        assert np.allclose(g["f"], first)
        e, y = np.empty(len(xs)), 0.0
        for i, v in enumerate(xs):
            y = (1 - a) * y + a * v
            e[i] = y
        np.testing.assert_allclose(g["e"], e, rtol=1e-11, atol=1e-11)
        np.testing.assert_allclose(g["lag3"].astype(float), pd.Series(x).shift(3).to_numpy())
        np.testing.assert_allclose(g["nxt"].astype(float), pd.Series(x).shift(-1).to_numpy())
        roll = pd.Series(x).rolling(20, min_periods=1).sum().to_numpy()
        np.testing.assert_allclose(g["roll"].astype(float), roll, rtol=1e-12)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rule_pipeline_matches_loops(spark, data_root, scale):
    """Cleaning, the eleven indicators and all signals equal a per-series loop,
    with chunks small enough that series span several of them."""
    path = f"{data_root}/{scale}/bars.parquet"
    home = signal_frame(spark.read.parquet(path), chunk=192).home().toPandas()
    cl, ind, sig = bf.rule_pipeline(pd.read_parquet(path))
    m = home.merge(ind, on=["symbol", "interval", "open_time"], suffixes=("", "_bf"))
    assert len(m) == len(ind) == len(home)
    for c in ["open", "high", "low", "close", "volume", "sma_20", "ema_20", "rsi_14", "macd_line",
              "macd_signal", "macd_hist", "bb_upper", "bb_lower", "atr_14", "vwap"]:
        a, b = m[c].astype(float).to_numpy(), m[c + "_bf"].astype(float).to_numpy()
        ok = (np.isnan(a) & np.isnan(b)) | (np.abs(a - b) <= 1e-9 * np.maximum(1, np.abs(b)))
        assert ok.all(), c
    rem = home[home["remaining"]]
    ms = rem.merge(sig, on=["symbol", "interval", "open_time"], suffixes=("", "_bf"))
    assert len(ms) == len(sig) == len(rem)
    for c, cb in [("rsi_signal", "rsi_signal_bf"), ("macd_signal_vote", "macd_signal_bf"),
                  ("bb_signal", "bb_signal_bf"), ("ma_signal", "ma_signal_bf"),
                  ("combined", "combined_bf"), ("strength", "strength_bf")]:
        assert (ms[c] == ms[cb]).all(), c
