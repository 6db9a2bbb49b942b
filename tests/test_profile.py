"""Feature profiles against plain loops."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ticklake.operators import profile
from ticklake.plans import features


def test_correlations_equal_numpy(spark, monkeypatch):
    monkeypatch.setattr(profile, "MATRICES", 2)
    rng = np.random.default_rng(1)
    rows = pd.DataFrame(rng.normal(size=(400, 3)) * [1, 50, 1e-3] + [0, 1e5, 0], columns=["a", "b", "c"])
    rows["c"] += rows.a / 1000
    rows["k"], rows["same"] = [f"s{i % 5}" for i in range(399)] + ["one"], 1.0
    got = {(r.k, r.feature_a, r.feature_b): r.r for r in profile.correlation_matrix(
        spark.createDataFrame(rows).repartition(3), ["k"], ["a", "b", "c", "same"]).collect()}
    assert len(got) == 6 * 16 and all(r is None for (k, a, b), r in got.items() if k == "one" or "same" in (a, b))
    for k, own in rows.groupby("k"):
        if k != "one":
            want = own[["a", "b", "c"]].corr()
            assert all(got[k, a, b] == pytest.approx(want.loc[a, b], abs=1e-9) for a in want for b in want)


def test_bins_are_counted_without_a_row_for_each_value(spark, monkeypatch):
    monkeypatch.setattr(profile, "MATRICES", 2)
    rng = np.random.default_rng(2)
    rows = pd.DataFrame({"k": [f"s{i % 5}" for i in range(400)], "a": rng.normal(size=400), "same": 3.0, "n": rng.integers(0, 9, 400)})
    data = spark.createDataFrame(rows).withColumn("a", F.expr("if(n = 0, double('NaN'), a)")).withColumn("none", F.lit(None).cast("double"))
    got = profile.histogram(data.repartition(3), ["k"], ["a", "same", "none", "n"], 4)
    assert "unpivot" not in got._jdf.queryExecution().analyzed().toString().lower()
    found = {(r.k, r.feature, r.bin): (r.bin_low, r.bin_high, r["count"]) for r in got.collect()}
    assert len(found) == 5 * (4 + 1 + 4)
    for k, own in rows.groupby("k"):
        assert found[k, "same", 1] == (3.0, 3.0, 80)
        for f, values in (("a", own.a[own.n > 0]), ("n", own.n)):
            want, edges = np.histogram(values, 4)
            assert [found[k, f, b][2] for b in range(1, 5)] == want.tolist()
            assert [found[k, f, b][0] for b in range(1, 5)] == pytest.approx(edges[:-1]) and found[k, f, 4][1] == values.max()
