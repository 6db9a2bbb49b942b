"""Structured Streaming versions of ingestion and bar aggregation.

Every stream keeps its progress in a checkpoint folder, so a restart resumes
after the last committed micro-batch.  ``foreachBatch`` writers put each
batch's rows in a folder named by the batch id and overwrite it, so a batch
replayed after a failure replaces its own output instead of adding to it.
A batch takes files up to a size, not a number: starting one costs the same
whatever it holds, so a backlog of many small files takes few batches.
Each function runs its stream to completion with ``availableNow`` and returns
the accumulated result as a batch DataFrame.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.operators.resample import resample
from ticklake.operators.series import materialize
from ticklake.plans.market import SNAPSHOT_OUT
from ticklake.session import checkpoint_dir
from ticklake.sources import payloads as pl
from ticklake.sources import stores
from ticklake.sources.tables import read_table, table_path

DAY_MS = 86_400_000
# size of the new files that one batch takes
BATCH_BYTES = 1 << 30


def _work_dir(spark: SparkSession, name: str, work_dir: str | None) -> str:
    return work_dir or os.path.join(checkpoint_dir(spark), "streams", f"{name}-{uuid.uuid4().hex}")


def _source(spark: SparkSession, path: str, files_per_batch: int | None) -> DataFrame:
    """A file stream over a Parquet table path (a file or a folder of files), in batches of BATCH_BYTES or of so many files."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = reader.option(*limit)
    if stores.is_dir(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path)
    return reader.option("pathGlobFilter", name).parquet(folder)


def _earlier(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches other than ``batch_id`` (None before the first)."""
    if not stores.exists(spark, root):
        return None
    df = spark.read.parquet(root)
    return df.where(F.col("batch_id") != batch_id).drop("batch_id")


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def first_arrivals(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The rows of a stream whose key no earlier batch had; of several in one batch the first by ``order``.

    Known keys are in the stream's state store.  A key's row is given out in the batch that
    first has it: all rows of a batch bear the batch's own time, also when it is repeated.
    """
    values = [c for c in rows.columns if c not in key]
    seen = rows.withColumn("_time", F.current_timestamp()).groupBy(*key).agg(
        F.min_by(F.struct(*values), F.struct(*order)).alias("_r"), F.min("_time").alias("_first"), F.max("_time").alias("_last"))
    return seen.where("_first = _last").select(*key, "_r.*")


def stream_kline_pages(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                       pages_path: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Resumable kline-page ingestion: keep bars whose key neither the bar table
    nor an earlier batch had, append them, and write one audit row per page.

    Each page is parsed once, and no batch reads what earlier ones wrote.
    """
    wd = _work_dir(spark, "kline-pages", work_dir)
    inserted_root, audit_root = os.path.join(wd, "inserted"), os.path.join(wd, "audit")
    bars = read_table(spark, data_dir, "bars")
    pages = pl.page_parts(_source(spark, pages_path or table_path(data_dir, "kline_pages"), files_per_batch))
    page = F.col("pos") < 0
    arrived = first_arrivals(pages.withColumn("_page", F.when(page, F.col("page_id"))).where(page | pl.is_closed()),
                             [*pl.BAR_KEY, "_page"], ["ingest_seq", "pos"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        parts = materialize(batch)
        out = os.path.join(inserted_root, f"batch_id={batch_id}")
        pl.unstored_bars(parts.where("pos >= 0"), bars).write.mode("overwrite").parquet(out)
        pl.page_audit(parts, spark.read.parquet(out)).write.mode("overwrite").parquet(
            os.path.join(audit_root, f"batch_id={batch_id}"))

    _run(arrived.writeStream.outputMode("update").foreachBatch(handle), os.path.join(wd, "_checkpoint"))
    if not stores.exists(spark, inserted_root):
        return pl.new_bars(read_table(spark, data_dir, "kline_pages").limit(0), bars.limit(0))
    return spark.read.parquet(inserted_root).select(*pl.INGESTED_BAR_COLUMNS)


def stream_snapshots(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                     ticker_path: str | None = None, gecko_path: str | None = None,
                     files_per_batch: int | None = None) -> DataFrame:
    """Quotes from both providers appended as they arrive, each message once.

    The ids of known messages are in the stream's state store.  Bad payloads are
    written as audit rows and never stop the stream.
    """
    wd = _work_dir(spark, "snapshots", work_dir)
    coins = read_table(spark, data_dir, "coins")

    def write(rows: DataFrame, kind: str, provider: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(os.path.join(wd, kind, provider, f"batch_id={batch_id}"))

    def tickers(batch: DataFrame, batch_id: int) -> None:
        snaps = pl.ticker_snapshots(batch)
        write(snaps.where("accepted").select(*pl.SNAPSHOT_COLUMNS), "snapshots", "binance", batch_id)
        write(snaps.where(~F.col("accepted")).select("msg_id", "symbol", "ts", "_head"), "audit", "binance", batch_id)

    def gecko(batch: DataFrame, batch_id: int) -> None:
        write(pl.simple_price_snapshots(batch, coins).select(*pl.SNAPSHOT_COLUMNS), "snapshots", "coingecko", batch_id)
        write(pl.gecko_failures(batch, "simple_price", pl.SIMPLE_PRICE_SCHEMA), "audit", "coingecko", batch_id)

    out = None
    for provider, handle, path in (("binance", tickers, ticker_path or table_path(data_dir, "ticker_payloads")),
                                   ("coingecko", gecko, gecko_path or table_path(data_dir, "gecko_payloads"))):
        messages = _source(spark, path, files_per_batch).dropDuplicates(["msg_id"])
        _run(messages.writeStream.foreachBatch(handle), os.path.join(wd, f"_checkpoint_{provider}"))
        root = os.path.join(wd, "snapshots", provider)
        if stores.exists(spark, root):
            rows = spark.read.parquet(root).select(*pl.SNAPSHOT_COLUMNS)
            out = rows if out is None else out.unionByName(rows)
    return out if out is not None else pl.ticker_snapshots(read_table(spark, data_dir, "ticker_payloads").limit(0)).select(*pl.SNAPSHOT_COLUMNS)


def stream_latest_prices(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                         snapshots_path: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Latest snapshot per symbol (latest ts, then largest id) kept as
    streaming aggregation state; a late, older row never replaces a newer one."""
    wd = _work_dir(spark, "latest-prices", work_dir)
    result = os.path.join(wd, "latest")
    src = _source(spark, snapshots_path or table_path(data_dir, "price_snapshots"), files_per_batch)
    agg = src.groupBy("symbol").agg(
        F.max_by(F.struct(*SNAPSHOT_OUT), F.struct("ts", "snapshot_id")).alias("_r"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select(*[F.col(f"_r.{c}").alias(c) for c in SNAPSHOT_OUT]).write.mode("overwrite").parquet(result)

    _run(agg.writeStream.outputMode("complete").foreachBatch(publish), os.path.join(wd, "_checkpoint"))
    return spark.read.parquet(result)


def stream_daily_bars(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                      bars_path: str | None = None, interval: str = "1h", delay_hours: int = 48,
                      files_per_batch: int | None = None) -> DataFrame:
    """Daily bars from streaming intraday bars, emitted when the watermark
    (latest bar open time seen minus ``delay_hours``) passes the end of their
    UTC day.  A bar that arrives for a closed day makes that day's bars be
    emitted anew, and the latest emission of a day counts.

    Each batch's rows are staged by day; a batch aggregates only the days that it
    closes or corrects (latest arrival per key, as in batch resampling), reading
    just those day partitions.  Days and watermark are counted in epoch
    milliseconds, so no machine's time zone matters.
    """
    wd = _work_dir(spark, "daily-bars", work_dir)
    staging, marks, emitted = (os.path.join(wd, x) for x in ("staging", "watermark", "daily"))
    src = _source(spark, bars_path or table_path(data_dir, "bars"), files_per_batch)
    src = src.where(F.col("interval") == interval).withColumn("_day", F.expr(f"int(floor(open_time / {DAY_MS}))"))
    staged_schema = src.withColumn("batch_id", F.lit(0).cast("long")).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        # rows of a day together, or every task would write a file for each day
        batch.hint("rebalance", "_day").write.mode("overwrite").partitionBy("_day").parquet(os.path.join(staging, f"batch_id={batch_id}"))
        staged = spark.read.schema(staged_schema).parquet(staging).where(F.col("batch_id") <= batch_id)
        arrived = staged.where(F.col("batch_id") == batch_id)
        latest = arrived.agg(F.max("open_time")).first()[0]
        earlier = _earlier(spark, marks, batch_id)
        before = None if earlier is None else earlier.agg(F.max("mark")).first()[0]
        seen = [m for m in (before, None if latest is None else latest - delay_hours * 3_600_000) if m is not None]
        mark = max(seen, default=None)
        spark.createDataFrame([(mark,)], "mark bigint").write.mode("overwrite").parquet(
            os.path.join(marks, f"batch_id={batch_id}"))
        if mark is None:
            return
        rows = staged.where(F.col("_day") < mark // DAY_MS)
        if before is not None:
            closed = F.col("_day") < before // DAY_MS
            corrected = arrived.where(closed).select("_day").distinct()
            rows = rows.where(~closed).unionByName(rows.where(closed).join(corrected, "_day", "left_semi"))
        daily = resample(rows.drop("_day", "batch_id")).withColumn("day", F.col("day").cast("timestamp"))
        daily.write.mode("overwrite").parquet(os.path.join(emitted, f"batch_id={batch_id}"))

    _run(src.writeStream.foreachBatch(handle), os.path.join(wd, "_checkpoint"))
    if not stores.exists(spark, emitted):
        return spark.createDataFrame([], "symbol string, day timestamp, open double, high double, low double, "
                                         "close double, volume double")
    daily = spark.read.parquet(emitted)
    return daily.join(daily.groupBy("day").agg(F.max("batch_id").alias("batch_id")), ["day", "batch_id"]).select(
        "symbol", "day", "open", "high", "low", "close", "volume")
