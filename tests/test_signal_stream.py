"""The signal stream gives the signals of a batch run, whatever the order and cut of the bars."""

import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ticklake.operators.bars import BAR_KEY, latest_per_key
from ticklake.operators.indicators import RULE_INDICATORS
from ticklake.sources.tables import read_table

VOTES = ["rsi_signal", "macd_cross", "bb_signal", "ma_signal", "combined", "strength"]


@pytest.fixture(scope="module")
def bars(sf001):
    """Three series of 260 bars with their repeated and still-open copies; in the last no open price is valid at first."""
    table = pq.read_table(os.path.join(sf001, "bars.parquet")).to_pandas().sort_values(["open_time", "ingest_seq"])
    keys = table.groupby(["symbol", "interval"]).size().sort_values(ascending=False).index[:3]
    parts = [table[(table.symbol == s) & (table.interval == i)].head(260 - 60 * n) for n, (s, i) in enumerate(keys)]
    parts[2].loc[parts[2].index[:110], "open"] = np.nan
    return parts


def by_key(df):
    return {tuple(r)[:3]: tuple(r)[3:] for r in df.collect()}


def assert_same(got, want):
    assert got.keys() == want.keys() and len(want) > 300
    n = len(RULE_INDICATORS)
    for key, row in want.items():
        assert got[key][n:] == row[n:], key
        assert got[key][:n] == pytest.approx(row[:n], abs=1e-4, rel=1e-9), key


def land(folder, number, rows):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{number}.parquet")
    pq.write_table(pa.Table.from_pandas(rows, preserve_index=False), path)
    os.utime(path, (1_700_000_000 + number, 1_700_000_000 + number))


def test_copies_of_bars_are_found_without_sorting(spark, sf001):
    plan = latest_per_key(read_table(spark, sf001, "bars"))._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
