"""Known answers for blending, thresholds, tiers, degeneracy and metrics."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ticklake.operators import evaluate as ev


def _rows(spark, ps, labels=None):
    labels = labels or [1] * len(ps)
    return spark.createDataFrame(
        [("S", dt.date(2024, 1, 1) + dt.timedelta(days=i), a, b, c, y, 100.0)
         for i, ((a, b, c), y) in enumerate(zip(ps, labels))],
        "symbol string, bar_date date, p_forest double, p_boosted double, p_sequence double, "
        "direction int, close double")


def test_blend_examples(spark):
    # Per-model arrays forest (.6, .4, .7), boosted (.5, .5, .8), sequence (.7, .3, .6).
    df = ev.blend(_rows(spark, [(.6, .5, .7), (.4, .5, .3), (.7, .8, .6)]))
    got = [round(r.p_final, 10) for r in df.orderBy("bar_date").collect()]
    assert got == [0.58, 0.42, 0.72]


def test_blend_rescales_weights(spark):
    df = ev.blend(_rows(spark, [(.6, .5, .7)]), weights=(2.0, 2.0, 1.0))
    assert abs(df.first().p_final - 0.58) < 1e-12


def test_probability_signal_examples(spark):
    df = spark.createDataFrame([(p,) for p in (.6, .5, .3, .8, .45)], "p double")
    got = [r.s for r in df.select(ev.probability_signal("p").alias("s")).collect()]
    assert got == ["BUY", "HOLD", "SELL", "BUY", "HOLD"]
    with pytest.raises(ValueError):
        ev.probability_signal("p", buy=0.4, sell=0.6)


def test_degenerate_examples(spark):
    import random
    random.seed(1)
    stuck = spark.createDataFrame([("a", 0.9)] * 100 + [("b", random.random()) for _ in range(100)],
                                  "g string, p double")
    flags = {r.g: r.degenerate for r in ev.degenerate_flags(stuck, ["g"]).collect()}
    assert flags == {"a": True, "b": False}
    # Exactly 5% up is degenerate, exactly 95% up is not.
    edge = spark.createDataFrame([("lo", 0.9 if i < 5 else 0.1) for i in range(100)]
                                 + [("hi", 0.9 if i < 95 else 0.1) for i in range(100)], "g string, p double")
    flags = {r.g: r.degenerate for r in ev.degenerate_flags(edge, ["g"]).collect()}
    assert flags == {"lo": True, "hi": False}


def test_metrics_examples(spark):
    labels, preds = [0, 1, 1, 0, 1, 0], [0, 1, 0, 0, 1, 1]
    df = spark.createDataFrame([("g", float(p), y) for p, y in zip(preds, labels)], "g string, p double, direction int")
    m = ev.classification_metrics(df, ["g"]).first()
    assert (m.tn, m.fp, m.fn, m.tp) == (2, 1, 1, 2)
    for v in (m.accuracy, m.precision, m.recall, m.f1):
        assert abs(v - 2 / 3) < 1e-12


def test_metrics_of_a_known_confusion_matrix(spark):
    rows = [("g", 0.0, 0)] * 136 + [("g", 1.0, 0)] * 86 + [("g", 0.0, 1)] * 93 + [("g", 1.0, 1)] * 122
    m = ev.classification_metrics(spark.createDataFrame(rows, "g string, p double, direction int"), ["g"]).first()
    assert round(m.accuracy, 6) == 0.590389 and round(m.precision, 6) == 0.586538
    assert round(m.recall, 6) == 0.567442 and round(m.f1, 6) == 0.576832


def test_auc_matches_pairs(spark):
    import itertools
    import random
    random.seed(3)
    rows = [("g", round(random.random(), 2), random.randint(0, 1)) for _ in range(300)]
    got = ev.roc_auc(spark.createDataFrame(rows, "g string, p double, direction int"), ["g"]).first().auc
    pos = [p for _, p, y in rows if y == 1]
    neg = [p for _, p, y in rows if y == 0]
    want = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg)) / (len(pos) * len(neg))
    assert abs(got - want) < 1e-12


@pytest.mark.parametrize("n,val,test", [(2964 - 30, (2048, 2483), (2497, 2934)),
                                        (3022 - 30, (2088, 2532), (2546, 2992)),
                                        (2011 - 30, (1381, 1673), (1687, 1981))])
def test_split_bounds_of_known_dataset_sizes(spark, n, val, test):
    df = spark.range(n).withColumn("split", ev.split_label(F.col("id"), F.lit(n)))
    b = {r.split: (r.lo, r.hi + 1) for r in df.groupBy("split").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).collect()}
    assert b["val"] == val and b["test"] == test and b["train"][0] == 0
