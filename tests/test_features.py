"""Bar features and threshold choices against plain loops."""

import datetime
import math
import statistics as st

import pandas as pd
import pytest

import bruteforce as bf
from ticklake.operators.features import DYNAMICS_FEATURES, PRICE_FEATURES_ORDER, VOLATILITY_FEATURES, VOLUME_PATTERN_FEATURES
from ticklake.plans import features, market, model_path, scores

DAILY = ["log_return_1d", "high_low_range", "close_open_return", "volume_change", "return_lag_5", "return_lag_10", "return_lag_20",
         "momentum_10", "volatility_20"]


def number(x):
    return None if x is None or math.isnan(x) or math.isinf(x) else float(x)


def ratio(a, b):
    return None if a is None or b in (None, 0) else a / b


def change(a, b):
    r = ratio(a, b)
    return None if r is None else 100 * (r - 1)


def last(values, i, n, f):
    """``f`` of the last n values up to i, None unless all exist."""
    own = values[max(0, i - n + 1):i + 1]
    return f(own) if len(own) == n and None not in own else None


def bar_features(g):
    o, h, l, c, v = ([number(x) for x in g[k]] for k in ("open", "high", "low", "close", "volume"))
    ind = {k: [number(x) for x in bf.indicators(g)[k]] for k in ("rsi_14", "macd_hist", "bb_upper", "bb_lower", "bb_middle", "atr_14")}
    obv = run = 0
    spread = [0.5 * math.log(b / d) ** 2 - (2 * math.log(2) - 1) * math.log(e / a) ** 2 for a, b, d, e in zip(o, h, l, c, strict=True)]
    for i, ms in enumerate(g.open_time):
        at = lambda values, k=1: values[i - k] if i >= k else None
        when = datetime.datetime.fromtimestamp(ms / 1000, datetime.UTC)
        rising = i > 0 and c[i] > c[i - 1]
        run = (max(run, 0) + 1) if rising else (min(run, 0) - 1)
        if i and v[i] is not None:
            obv += v[i] * ((c[i] > c[i - 1]) - (c[i] < c[i - 1]))
        rsi, hist, gk, mean_v = at(ind["rsi_14"]), at(ind["macd_hist"]), last(spread, i, 21, st.fmean), last(v, i, 20, st.fmean)
        high5, low5, high20, low20 = (f(x[i - n:i]) if i >= n else None for f, x, n in ((max, h, 5), (min, l, 5), (max, h, 20), (min, l, 20)))
        yield {
            "price_change": c[i] - at(c) if i else None, "price_change_pct": change(c[i], at(c)), "candle_body": c[i] - o[i],
            "candle_body_pct": 100 * (c[i] - o[i]) / o[i], "upper_shadow": h[i] - max(o[i], c[i]), "lower_shadow": min(o[i], c[i]) - l[i],
            "range_hl": h[i] - l[i], "vol_change_pct": change(v[i], at(v)), "hour": when.hour, "day_of_week": when.weekday(),
            "day_of_month": when.day, "month": when.month, "is_weekend": int(when.weekday() > 4),
            "rsi_momentum": None if None in (rsi, ind["rsi_14"][i]) else ind["rsi_14"][i] - rsi, "macd_hist_change": change(ind["macd_hist"][i], hist),
            "bb_width": None if ind["bb_middle"][i] is None else (ind["bb_upper"][i] - ind["bb_lower"][i]) / ind["bb_middle"][i],
            **{f"rolling_mean_{n}": last(c, i, n, st.fmean) for n in (7, 14, 30)}, **{f"rolling_std_{n}": last(c, i, n, st.stdev) for n in (7, 14, 30)},
            "atr_pct": None if ind["atr_14"][i] is None else 100 * ind["atr_14"][i] / c[i], **{f"vol_std_{n}": last(c, i, n, st.stdev) for n in (5, 10, 21)},
            "garman_klass_vol": None if gk is None or gk < 0 else math.sqrt(gk),
            "volume_ratio": ratio(v[i], mean_v), "volume_momentum": change(v[i], at(v, 5)), "obv": obv,
            "higher_high": int(i >= 5 and h[i] > high5), "lower_low": int(i >= 5 and l[i] < low5), "trend_strength": run,
            "dist_to_high_20": None if i < 20 else 100 * (high20 - c[i]) / c[i], "dist_to_low_20": None if i < 20 else 100 * (c[i] - low20) / c[i]}


def minus(a, b):
    return None if None in (a, b) else a - b


def daily_features(g):
    o, h, l, c, v = ([number(x) for x in g[k]] for k in ("open", "high", "low", "close", "volume"))

    def back(values, i, n):
        return ratio(values[i], values[i - n]) if i >= n else None

    def log(x):
        return math.log(x) if x and x > 0 else None

    logs = [log(back(c, i, 1)) for i in range(len(c))]
    for i in range(len(c)):
        yield dict(zip(DAILY, [logs[i], ratio(minus(h[i], l[i]), c[i]), minus(ratio(c[i], o[i]), 1), minus(back(v, i, 1), 1),
                               *[log(back(c, i, n)) for n in (5, 10, 20)], minus(back(c, i, 10), 1), last(logs, i, 20, st.stdev)], strict=True))


def assert_rows(got, want, columns):
    for key, row in want.items():
        for c in columns:
            assert got[key][c] == (None if row[c] is None else pytest.approx(row[c], rel=1e-6, abs=1e-7)), (key, c)


def test_daily_features_equal_a_plain_loop(spark, sf001):
    days = market.select_source(spark, sf001).toPandas().sort_values("day")
    want = {(s, t): row for s, own in days.groupby("symbol") for t, row in zip(pd.to_datetime(own.day).dt.date, daily_features(own), strict=True)}
    assert_rows({(r.symbol, pd.Timestamp(r.day).date()): r for r in model_path.return_features(spark, sf001).collect()}, want, DAILY)


def test_thresholds_equal_a_plain_loop(spark, sf001):
    rows = scores.split_scores(spark, sf001).toPandas()
    got = {r.symbol: r for r in scores.threshold_search(spark, sf001).collect()}
    assert got.keys() == set(rows.symbol)
    for symbol, own in rows[rows.split == "val"].groupby("symbol"):
        found = []
        for k in range(30, 70):
            up = own.p_sequence > k / 100
            tp, wrong = (up & (own.direction == 1)).sum(), (up != (own.direction == 1)).sum()
            if 0.05 <= up.mean() <= 0.95 and tp:
                found.append((2 * tp / (2 * tp + wrong), -k, up.mean()))
        f1, k, share = max(found, default=(None, -50, None))
        assert got[symbol].threshold == -k / 100
        assert f1 is None or (got[symbol].f1, got[symbol].up_share) == pytest.approx((f1, share))
