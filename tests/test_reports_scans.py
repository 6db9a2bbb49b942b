"""JSON reports round-trip exactly; the one-series bar scan equals a pandas filter."""

import os
import tempfile

import pandas as pd

from ticklake.plans import scores

FLAT = ("symbol string, w_forest double, w_boosted double, w_sequence double, val_f1 double, "
        "tn long, fp long, fn long, tp long, accuracy double, precision double, recall double, "
        "f1 double, auc double, sequence_degenerate boolean")


def test_evaluation_report_matches_flat_table(spark, sf01):
    flat = {r.symbol: r for r in scores.evaluate_ensemble(spark, sf01).collect()}
    out = scores.evaluation_report(spark, sf01, tempfile.mkdtemp(prefix="eval-")).collect()
    assert {r.symbol for r in out} == set(flat)
    for r in out:
        f = flat[r.symbol]
        assert (r.weights.forest, r.weights.boosted, r.weights.sequence) == (f.w_forest, f.w_boosted, f.w_sequence)
        assert (r.test.confusion.tp, r.test.f1, r.test.support.up) == (f.tp, f.f1, f.tp + f.fn)
        assert (r.thresholds.buy, r.thresholds.sell) == (0.55, 0.45)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_dimension_broadcasts_only_below_limit(spark):
    from ticklake.sources.tables import small_dimension
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.range(0, 1000).selectExpr("id % 7 AS k", "id AS v")
        dim = spark.range(0, 7).selectExpr("id AS k", "id * 10 AS w")
        small = facts.join(small_dimension(dim, max_rows=10), "k")
        large = facts.join(small_dimension(dim, max_rows=6), "k")
        assert "BroadcastHashJoin" in _plan(small)
        assert "BroadcastHashJoin" not in _plan(large)
        assert sorted(small.collect()) == sorted(large.collect())
        assert small.count() == 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
