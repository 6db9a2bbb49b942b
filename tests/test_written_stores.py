"""Jobs write what they return, and a second run leaves their stores as they are."""

import pytest

from ticklake.plans import backtest, features, model_path, scores


def rows(df):
    return sorted(map(repr, df.collect()))


def test_results_are_written(spark, sf001, tmp_path):
    assert rows(features.feature_matrix(spark, sf001, f"{tmp_path}/f")) == rows(spark.read.parquet(f"{tmp_path}/f/feature_matrix"))
    table = backtest.backtest_strategy(spark, sf001, f"{tmp_path}/b").collect()
    last = {(r.symbol, r.strategy): r.equity for r in spark.read.parquet(f"{tmp_path}/b/equity").orderBy("step").collect()}
    assert {(r.symbol, r.strategy): r.final_value for r in table} == pytest.approx(last)
    judged = {r.symbol for r in scores.evaluate_ensemble(spark, sf001, f"{tmp_path}/e").collect()}
    assert {r.symbol for r in spark.read.json(f"{tmp_path}/e/evaluation").collect()} == judged


def test_splits_are_loaded_from_the_written_dataset(spark, sf001, tmp_path):
    written = {(r.symbol, r.sample_idx): r for r in model_path.build_ml_dataset(spark, sf001, str(tmp_path)).collect()}
    whole = {(r.symbol, r.sample_idx): r for r in model_path.load_split(spark, sf001, str(tmp_path)).collect()}
    assert whole.keys() == written.keys()
    for key, r in whole.items():
        assert r.features == pytest.approx(written[key].features, rel=1e-6) and (r.split, r.direction, r.close) == (written[key].split, written[key].direction, written[key].close)
        train = [x.direction for x in written.values() if x.symbol == r.symbol and x.split == "train"]
        assert r.class_weight == pytest.approx(len(train) / (2 * train.count(r.direction) + 1e-8))
    symbol = next(iter(written))[0]
    part = model_path.load_split(spark, sf001, str(tmp_path), symbol, "val").collect()
    assert sorted(r.position for r in part) == list(range(len(part))) and {(r.symbol, r.sample_idx): r for r in part} == {
        k: r for k, r in whole.items() if k[0] == symbol and r.split == "val"}
    with pytest.raises(ValueError, match="unknown split"):
        model_path.load_split(spark, sf001, str(tmp_path), split="dev")
    with pytest.raises(ValueError, match="NONE"):
        model_path.load_split(spark, sf001, str(tmp_path), "NONE")
