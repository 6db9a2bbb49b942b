"""Nearest-neighbour mutual information against a plain loop."""

import math

import numpy as np
import pytest

from ticklake.operators.information import neighbour_information


def plain_loop(x, y):
    """Three nearest by the larger distance; digamma of whole numbers as harmonic sums."""
    psi = lambda n: -0.5772156649015329 + math.fsum(1 / k for k in range(1, n))
    n, total = len(x), 0.0
    sx, sy = np.std(x, ddof=1), np.std(y, ddof=1)
    for i in range(n):
        dx, dy = [abs(x[i] - v) / sx for v in x], [abs(y[i] - v) / sy for v in y]
        others = [j for j in range(n) if j != i]
        e = sorted(max(dx[j], dy[j]) for j in others)[2]
        total += psi(sum(dx[j] < e - 1e-9 for j in others) + 1) + psi(sum(dy[j] < e - 1e-9 for j in others) + 1)
    return max(0.0, psi(n) + psi(3) - total / n)


@pytest.mark.parametrize("task_rows", [50_000, 40])
def test_equals_a_plain_loop(spark, task_rows):
    rng = np.random.default_rng(6)
    rows, want = [], {}
    for series, n in (("a", 320), ("b", 30), ("c", 4), ("d", 60)):
        y = rng.standard_t(2, n) if series != "d" else np.ones(n)
        x = {"linked": y + rng.normal(size=n) / 5, "free": rng.normal(size=n) + 1e4, "few": rng.integers(0, 3, n) * 1.0, "tied": np.round(y), "same": np.ones(n)}
        if series == "a":
            y[:90] = 0.5
            x["few"][:100] = 1.0
        rows += [(series, *(float(v[i]) for v in x.values()), float(y[i])) for i in range(n)]
        if series in "ab":
            want |= {(series, f, n): plain_loop(v, y) for f, v in x.items() if f != "same"}
    rows += [("b", None, 1.0, 1.0, 1.0, 1.0, 1.0), ("b", 1.0, 1.0, 1.0, 1.0, 1.0, math.nan)]
    df = spark.createDataFrame(rows, f"series string, {', '.join(f'{f} double' for f in x)}, y double")
    got = {(r.series, r.feature, r.n_rows): r.mi for r in neighbour_information(df, ["series"], list(x), "y", task_rows).collect()}
    assert got == pytest.approx(want, abs=1e-6) and got["a", "linked", 320] > got["a", "free", 320]
