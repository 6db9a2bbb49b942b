"""Jobs that fit, record and compare models, and the market update."""

import datetime

import pytest

from ticklake.plans import model_path, predictions, refresh
from ticklake.sources.tables import read_table


def test_manifest_describes_the_written_samples(spark, sf001, tmp_path):
    rows = model_path.dataset_manifest(spark, sf001, str(tmp_path)).collect()
    samples = spark.read.parquet(f"{tmp_path}/samples")
    written = {(r["symbol"], r["split"]): r["count"] for r in samples.groupBy("symbol", "split").count().collect()}
    assert {r["symbol"] for r in rows} == {symbol for symbol, _ in written}
    for r in rows:
        assert r["n_days_original"] - r["dead_zone_removed"] == r["n_days_after_filter"] == r["n_samples"] + 30
        assert r["scaler_fit_rows"] == int(0.7 * r["n_days_after_filter"])
        for split, (start, end) in r["split_indices"].items():
            own = r["class_balance"][split]
            assert own["total"] == end - start == own["up"] + own["down"] == written.get((r["symbol"], split), 0)


def test_predictions_are_appended_and_read_newest_first(spark, sf001, tmp_path):
    table = f"{tmp_path}/predictions"
    rows = predictions.record_predictions(spark, sf001, table).collect()
    assert len({(r["symbol"], r["bar_date"], r["model_type"]) for r in rows}) == len(rows)
    assert all(r["prediction"] == int(r["probability"] > 0.5) for r in rows)
    missing = {(r["symbol"], r["bar_date"]) for r in read_table(spark, sf001, "model_scores").where("p_sequence is null").collect()}
    assert not missing & {(r["symbol"], r["bar_date"]) for r in rows if r["model_type"] == "sequence"}
    symbol = rows[0]["symbol"]
    own = sorted((r for r in rows if r["symbol"] == symbol), key=lambda r: r["recency"])
    assert [r["recency"] for r in own] == list(range(1, len(own) + 1))
    assert own == sorted(own, key=lambda r: (-r["bar_date"].toordinal(), r["model_type"]))
    predictions.record_predictions(spark, sf001, table)
    assert spark.read.parquet(table).count() == 2 * len(rows)
    latest = predictions.latest_predictions(spark, table, symbol, n=3).collect()
    assert [r["bar_date"] for r in latest] == [own[0]["bar_date"]] * 3


def test_market_update_runs_twice(spark, sf001, tmp_path):
    first, second = ({(r["symbol"], r["interval"]): r.asDict() for r in refresh.refresh_market(spark, sf001, str(tmp_path)).collect()}
                     for _ in range(2))
    assert sum(r.pop("inserted_bars") for r in first.values()) > 0 == sum(r.pop("inserted_bars") for r in second.values())
    assert first == second and {r["status"] for r in first.values()} <= {"ok", "insufficient"}
