"""Keyed writes are idempotent and streams equal their batch twins across restarts."""

import os
import shutil
import tempfile

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ticklake.plans import market
from ticklake.streaming import streams


def _split(src, folder, parts):
    """Land a table as several files ordered by ingest_seq (as a stream would see it)."""
    t = pq.read_table(src).sort_by("ingest_seq")
    os.makedirs(folder)
    step = max(1, len(t) // parts + 1)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def test_latest_price_stream_equals_batch(spark, sf01):
    tmp = tempfile.mkdtemp(prefix="pstream-")
    t = pq.read_table(os.path.join(sf01, "price_snapshots.parquet"))
    folder = os.path.join(tmp, "in")
    os.makedirs(folder)
    # Newest rows land first, so later files hold older quotes that must not win.
    t = t.sort_by([("ts", "descending")])
    step = len(t) // 3 + 1
    for i in range(3):
        pq.write_table(t.slice(i * step, step), os.path.join(folder, f"p{i}.parquet"))
    out = streams.stream_latest_prices(spark, sf01, work_dir=os.path.join(tmp, "w"), snapshots_path=folder, files_per_batch=1)
    batch = market.latest_prices(spark, sf01)
    assert out.exceptAll(batch).count() == 0 and batch.exceptAll(out).count() == 0


def _land_in_pieces(table, folder, n):
    os.makedirs(folder)
    for i in range(n):
        pq.write_table(table.slice(i * len(table) // n, (i + 1) * len(table) // n - i * len(table) // n), os.path.join(folder, f"{i}.parquet"))
    return str(folder)


def test_a_backlog_of_small_snapshot_files_is_one_batch(spark, sf001, tmp_path):
    path = _land_in_pieces(pq.read_table(os.path.join(sf001, "price_snapshots.parquet")), tmp_path / "in", 5)
    got = streams.stream_latest_prices(spark, sf001, work_dir=str(tmp_path / "work"), snapshots_path=path)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, market.latest_prices(spark, sf001).collect())) != []
    assert [n for n in os.listdir(tmp_path / "work" / "_checkpoint" / "commits") if not n.startswith(".")] == ["0"]


def test_daily_stream_writes_few_files(spark, sf001, tmp_path):
    """The rows of a day are together, however many tasks read them."""
    table = pq.read_table(os.path.join(sf001, "bars.parquet"))
    path = _land_in_pieces(table.take(np.random.default_rng(1).permutation(len(table))), tmp_path / "in", 5)
    streams.stream_daily_bars(spark, sf001, work_dir=str(tmp_path / "work"), bars_path=path)
    days = list((tmp_path / "work" / "staging" / "batch_id=0").glob("_day=*"))
    assert len(days) > 5 and all(len(list(day.glob("*.parquet"))) == 1 for day in days)


def test_daily_stream_corrects_closed_days(spark):
    hour, day = 3_600_000, 86_400_000
    schema = "symbol string, interval string, open_time long, open double, high double, low double, close double, volume double, ingest_seq long"
    bar = lambda at, price, seq: ("A", "1h", at, price, price, price, price, 1.0, seq)
    landing = tempfile.mkdtemp(prefix="daily-")
    batches = [[bar(0, 1.0, 1), bar(5 * hour, 2.0, 2), bar(day, 3.0, 3), bar(4 * day, 4.0, 4)],
               [bar(6 * hour, 7.0, 5), bar(day, 9.0, 6), bar(5 * day, 5.0, 7)]]
    work = tempfile.mkdtemp(prefix="daily-work-")
    found = []
    for n, rows in enumerate(batches):
        pq.write_table(spark.createDataFrame(rows, schema).toArrow(), os.path.join(landing, f"{n}.parquet"))
        out = streams.stream_daily_bars(spark, "", work_dir=work, bars_path=landing)
        found.append({(r.day, r.open, r.high, r.close, r.volume) for r in out.select(
            (F.unix_millis("day") / day).cast("int").alias("day"), "open", "high", "close", "volume").collect()})
    assert found[0] == {(0, 1.0, 2.0, 2.0, 2.0), (1, 3.0, 3.0, 3.0, 1.0)}
    assert found[1] == {(0, 1.0, 7.0, 7.0, 3.0), (1, 9.0, 9.0, 9.0, 1.0)}
