"""Exact quantiles from sketch bands equal sorted-array quantiles."""

import numpy as np
import pytest

from ticklake.operators import profile
from ticklake.operators.profile import describe, exact_quantiles, series_quantiles


def _long(spark, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for i, x in enumerate(rng.normal(size=2000)):
        rows.append(("S", "1h", "normal", float(x)))
    for x in rng.integers(0, 2, size=1500):          # a binary feature: long runs of ties
        rows.append(("S", "1h", "binary", float(x)))
    for x in np.round(rng.exponential(size=800), 1):  # many repeated values, skewed
        rows.append(("S", "1h", "rounded", float(x)))
    rows.append(("S", "1h", "single", 4.25))
    rows += [("S", "1h", "empty", None), ("S", "1h", "empty", float("nan"))]
    rows += [("T", "1d", "normal", x) for x in (5.0, 1.0, 3.0, None, float("nan"), 2.0)]
    return spark.createDataFrame(rows, "symbol string, interval string, feature string, value double")


def _want(pdf):
    out = {}
    for (s, i, f), grp in pdf.groupby(["symbol", "interval", "feature"]):
        v = grp["value"].dropna().to_numpy()
        v = v[np.isfinite(v)]
        out[(s, i, f)] = None if len(v) == 0 else tuple(np.quantile(v, [0.25, 0.5, 0.75], method="linear"))
    return out


@pytest.mark.parametrize("accuracy", [20, 500, 10000])
def test_exact_quantiles_match_numpy(spark, accuracy):
    long = _long(spark)
    want = _want(long.toPandas())
    got = {(r.symbol, r.interval, r.feature): (r.q0, r.q1, r.q2)
           for r in exact_quantiles(long, ["symbol", "interval"], accuracy=accuracy).collect()}
    for key, w in want.items():
        if w is None:
            assert key not in got
        else:
            np.testing.assert_allclose(got[key], w, rtol=1e-12, atol=1e-12, err_msg=str(key))


def test_describe_counts_and_quartiles(spark):
    long = _long(spark)
    want = _want(long.toPandas())
    rows = {(r.symbol, r.interval, r.feature): r for r in describe(long, ["symbol", "interval"]).collect()}
    assert rows[("S", "1h", "empty")]["count"] == 0 and rows[("S", "1h", "empty")].q50 is None
    assert rows[("S", "1h", "empty")].null_count == 2
    t = rows[("T", "1d", "normal")]
    assert (t["count"], t.null_count, t.q50) == (4, 2, 2.5)
    for key, w in want.items():
        if w is not None:
            r = rows[key]
            np.testing.assert_allclose((r.q25, r.q50, r.q75), w, rtol=1e-12, atol=1e-12)


@pytest.mark.parametrize("sketched", [False, True])
def test_series_are_sorted_whole_unless_long(spark, monkeypatch, sketched):
    """Short series take no sketch; a long one among them does, with the same result."""
    rng = np.random.default_rng(4)
    rows = [("long", float(x), float(i % 3), None) for i, x in enumerate(rng.normal(size=700))]
    rows += [("short", float(x), float("nan"), 7.0) for x in rng.normal(size=90)] + [("one", 2.0, float("inf"), None)]
    df = spark.createDataFrame(rows, "k string, a double, b double, c double").repartition(3)
    if not sketched:
        monkeypatch.setattr(profile, "exact_quantiles", None)
    got = {(r.k, r.feature): r[2:] for r in series_quantiles(df, ["k"], ["a", "b", "c"], task_rows=100 if sketched else 1000).collect()}
    want = {}
    for k in ("long", "short", "one"):
        for i, f in enumerate("abc", 1):
            v = np.array([r[i] for r in rows if r[0] == k], float)
            v = v[np.isfinite(v)]
            if len(v):
                want[k, f] = (len(v), *np.quantile(v, [0.25, 0.5, 0.75]))
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k], abs=1e-12) for k in want)
