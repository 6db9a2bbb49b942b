"""The meta-model over two networks and two tree models."""

import datetime
import statistics

import pytest

from ticklake.plans import stacking


def test_days_without_either_network_are_left_out_and_repeats_count_once(spark):
    day = lambda i: datetime.date(2024, 1, 1 + i)
    # by day: both networks, no first, no second, a null second, a repeated row
    scores = spark.createDataFrame([("A", day(i), p) for i, p in enumerate([0.9, None, 0.2, 0.2, 0.4, 0.4])][:5] + [("A", day(4), 0.4)],
                                   "symbol string, bar_date date, p_sequence double")
    second = spark.createDataFrame([("A", day(0), 0.5), ("A", day(1), 0.5), ("A", day(3), None), ("A", day(4), 0.8), ("A", day(4), 0.8), ("B", day(0), 0.1)],
                                   "symbol string, bar_date date, p_gru double")
    split = spark.createDataFrame([("A", day(i), "test", p, 0.3, 0.7, 1) for i, p in enumerate([0.9, 0.5, 0.2, 0.2, 0.4])],
                                  "symbol string, bar_date date, split string, p_sequence double, p_forest double, p_boosted double, direction int")
    got = {r.bar_date: r for r in stacking.stacking_rows(split, scores, second).collect()}
    assert sorted(got) == [day(0), day(4)]
    for when, a, b in ((day(0), 0.9, 0.5), (day(4), 0.4, 0.8)):
        four = [a, b, 0.3, 0.7]
        assert [got[when][c] for c in stacking.STACK_COLUMNS] == pytest.approx(
            [*four, (a + b) / 2, abs(a - b), 0.5, 0.4, statistics.mean(four), statistics.pstdev(four)])


def test_stacked_forecast_is_repeatable_and_written(spark, sf001, tmp_path):
    runs = [{(r.symbol, r.bar_date): r for r in stacking.stacked_forecast(spark, sf001, f"{tmp_path}/{n}").collect()} for n in range(2)]
    assert runs[0] == runs[1]
    want = {(r.symbol, r.bar_date) for r in stacking.stacking_features(spark, sf001).where("split = 'test'").collect()}
    assert runs[0].keys() == want and want
    assert all(0 <= r.p_stack <= 1 and r.net_gap == abs(r.p_sequence - r.p_gru) for r in runs[0].values())
    symbols = {symbol for symbol, _ in want}
    metrics = spark.read.json(f"{tmp_path}/0/metrics").collect()
    assert {(r.symbol, r.model) for r in metrics} == {(s, m) for s in symbols for m in ("stack", "blend")}
    for r in metrics:
        own = [(getattr(x, f"p_{r.model}") > 0.5) == (x.direction == 1) for (s, _), x in runs[0].items() if s == r.symbol]
        assert r.accuracy == pytest.approx(sum(own) / len(own))
    assert spark.read.json(f"{tmp_path}/0/classes").count() == 8 * len(symbols)
