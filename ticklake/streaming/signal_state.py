"""Indicators and rule signals kept current as bars arrive.

Every computed row is stored with what the rows after it need: the running sums and
exponential averages, the last prices and the last values that crossovers compare with.
A batch continues from there, so bars that are newer than all others cost no more than
themselves and the newest ``AT_HAND`` rows of their series.

A late bar, or a later copy of a known one, makes its series continue from the row before
it.  If that lies further back than the rows at hand, the series is read from the stored
rows.  So the result is that of a batch run over all bars, whatever their order and however
they were cut into batches.

The folder of a stream holds ``rows/batch_id=N``, the rows that batch N computed (for each
bar the latest batch counts), and ``newest/v-N``, the rows at hand after it.  A batch only
reads what earlier ones wrote and replaces its own folders, so it can be repeated after a
failure.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.functions.numeric import finite
from ticklake.operators.bars import BAR_KEY, BAR_VALUES, PRICES, SERIES_KEYS, VOLUMES, bar_bucket, clean_numbered, latest_per_key
from ticklake.operators.indicators import RULE_INDICATORS, rule_indicators
from ticklake.operators.series import PAST, STATE, materialize, number_rows
from ticklake.operators.signals import SIGNAL_COLUMNS, rule_signals
from ticklake.sources import stores
from ticklake.sources.tables import read_table, table_path
from ticklake.streaming.streams import _run, _source, _work_dir

# rows kept at hand per series, and rows that windows and row numbers reach back
AT_HAND = 96
REACH = 32
# the running quantities of indicators and signals
CARRIED = ["_gap20", "_gap12", "_gap26", "_gap9_12", "_gap9_26", "_g", "_l", "_cum_pv", "_cum_v", "_d_prev", "_c_prev", "_e_prev"]
STATE_TYPE = f"struct<{','.join(f'{name}:double' for name in CARRIED)}>"
STORED = [*BAR_KEY, "ingest_seq", "given", "filled", "state", "close", *RULE_INDICATORS, *SIGNAL_COLUMNS, "remaining"]


def _to_compute(rows: DataFrame, given) -> DataFrame:
    """Rows whose values are to be computed from the struct ``given`` of arrived values."""
    return rows.select(*BAR_KEY, "ingest_seq", given.alias("given"), *[given[c].alias(c) for c in BAR_VALUES],
                       F.lit(False).alias(PAST), F.lit(None).cast(STATE_TYPE).alias(STATE), F.lit(True).alias("_fresh"))


def _known(rows: DataFrame) -> DataFrame:
    """Computed rows as a start for later ones; ``_age`` counts back from the last, 1."""
    last = F.col("_age") == 1
    return rows.select(*BAR_KEY, "ingest_seq", "given", *[F.col("filled")[c].alias(c) for c in PRICES],
                       *[F.col("given")[c].alias(c) for c in VOLUMES], (~last).alias(PAST), F.when(last, F.col("state")).alias(STATE),
                       F.lit(False).alias("_fresh"))


def computed(rows: DataFrame) -> DataFrame:
    """Indicators, signals and values to continue from, for the rows that are to be computed; each bar has one row."""
    numbered = number_rows(rows, SERIES_KEYS, "open_time", bar_bucket())
    done = rule_signals(rule_indicators(clean_numbered(numbered))).home().where("_fresh")
    filled = F.struct(*[F.coalesce(f"_next__ff_{c}", f"_next__bf_{c}").alias(c) for c in PRICES])
    state = F.struct(*[F.col(f"_next_{name}").alias(name) for name in CARRIED])
    return done.withColumns({"filled": filled, "state": state}).select(STORED)


def newest(rows: DataFrame, n: int) -> DataFrame:
    """The last ``n`` rows of each series, with ``_age`` from 1 for the last; tasks drop others before the shuffle."""
    last = Window.partitionBy(*SERIES_KEYS).orderBy(F.desc("open_time"))
    return rows.withColumn("_age", F.row_number().over(last)).where(F.col("_age") <= n)


def latest_rows(rows: DataFrame) -> DataFrame:
    """Each bar's row from the latest batch that computed it; a batch computes a bar once."""
    batches = rows.groupBy(*BAR_KEY).agg(F.max("batch_id").alias("_latest"), F.count("*").alias("_n"))
    again = materialize(batches.where("_n > 1").drop("_n"))
    if not again.isEmpty():
        rows = rows.join(again, BAR_KEY, "left").where("_latest is null or batch_id = _latest")
    return rows.select(STORED)


def affected_history(spark: SparkSession, root: str, batch_id: int, at_hand: DataFrame, new: DataFrame) -> DataFrame:
    """The stored rows that ``new`` bars may change or continue from, with ``_whole``: start the series anew.

    A series starts anew when a price that was never valid before becomes so, as earlier rows take it too.
    """
    valid = [F.max(finite(c) > 0).alias(f"_has_{c}") for c in PRICES]
    arrived = new.groupBy(*SERIES_KEYS).agg(F.min("open_time").alias("_first"), *valid)
    series = at_hand.join(arrived, SERIES_KEYS).groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("_n"), F.count_if(F.col("open_time") < F.col("_first")).alias("_before"),
        F.max_by("filled", "open_time").alias("_filled"), *[F.max(f"_has_{c}").alias(f"_has_{c}") for c in PRICES])
    whole = F.lit(False)
    for c in PRICES:
        whole = whole | (F.col("_filled")[c].isNull() & F.coalesce(f"_has_{c}", F.lit(False)))
    series = materialize(series.select(*SERIES_KEYS, whole.alias("_whole"),
                                       ((F.col("_n") >= AT_HAND) & (whole | (F.col("_before") < REACH))).alias("_far")))
    history = at_hand.join(series.where("not _far").drop("_far"), SERIES_KEYS)
    far = series.where("_far").drop("_far")
    if not far.isEmpty():
        rows = spark.read.parquet(os.path.join(root, "rows")).where(F.col("batch_id") < batch_id)
        history = history.unionByName(latest_rows(rows.join(far, SERIES_KEYS, "left_semi")).join(far, SERIES_KEYS))
    return history


def advance(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    """Compute what the bars of a batch add or change, and store it."""
    new = materialize(latest_per_key(batch.select(*BAR_KEY, *BAR_VALUES, "ingest_seq")))
    hand_root, out = os.path.join(root, "newest"), os.path.join(root, "rows", f"batch_id={batch_id}")
    hand_path = stores.current_version(spark, hand_root, below=batch_id + 1)
    rows = _to_compute(new, F.struct(*BAR_VALUES))
    before = at_hand = None
    if hand_path:
        at_hand = spark.read.parquet(hand_path)
        history = materialize(affected_history(spark, root, batch_id, at_hand, new))
        known = history.select(*BAR_KEY, F.col("ingest_seq").alias("_known"))
        new = materialize(new.join(known, BAR_KEY, "left").where("_known is null or ingest_seq > _known").drop("_known"))
        start = new.groupBy(*SERIES_KEYS).agg(F.min("open_time").alias("_first"))
        split = history.join(start, SERIES_KEYS).withColumn("_before", ~F.col("_whole") & (F.col("open_time") < F.col("_first")))
        before = newest(split.where("_before").select(STORED), AT_HAND)
        after = split.where("not _before").join(new.select(*BAR_KEY), BAR_KEY, "left_anti")
        rows = _known(before).unionByName(_to_compute(new, F.struct(*BAR_VALUES))).unionByName(_to_compute(after, F.col("given")))
    computed(rows).write.mode("overwrite").parquet(out)
    fresh = spark.read.parquet(out)
    if before is not None:
        untouched = at_hand.join(new.select(*SERIES_KEYS).distinct(), SERIES_KEYS, "left_anti")
        fresh = fresh.unionByName(before.drop("_age")).unionByName(untouched)
    newest(fresh, AT_HAND).drop("_age").write.mode("overwrite").parquet(stores.version_path(hand_root, batch_id + 1))


def run_signal_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None, bars_path: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """Take in all bars that have arrived since the last run, and return each bar's current row.

    ``work_dir`` holds the stream's progress and state; a run with the same folder goes on
    where the last one ended.
    """
    root = _work_dir(spark, "signals", work_dir)
    bars = _source(spark, bars_path or table_path(data_dir, "bars"), files_per_batch)
    _run(bars.writeStream.foreachBatch(lambda batch, batch_id: advance(spark, root, batch, batch_id)), os.path.join(root, "_checkpoint"))
    if not stores.exists(spark, os.path.join(root, "rows")):
        return computed(_to_compute(read_table(spark, data_dir, "bars").limit(0), F.struct(*BAR_VALUES)))
    return latest_rows(spark.read.parquet(os.path.join(root, "rows")))


def stream_signals_state(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Indicators (4 decimals) and signals of every complete bar after streaming all bars."""
    rows = run_signal_stream(spark, data_dir, **options).where("remaining")
    return rows.select(*BAR_KEY, *[F.bround(finite(c), 4).alias(c) for c in RULE_INDICATORS], "rsi_signal",
                       F.col("macd_signal_vote").alias("macd_cross"), "bb_signal", "ma_signal", "combined", "strength")


SIGNAL_STREAM_COLUMNS = [*BAR_KEY, "rsi_signal", "macd_signal", "bb_signal", "ma_signal", "combined", "strength",
                         "close", "rsi_14", "macd_line", "ema_20"]


def stream_signals(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Signals of every complete bar after streaming all bars, with the values they rest on."""
    rows = run_signal_stream(spark, data_dir, **options).where("remaining")
    return rows.drop("macd_signal").withColumnRenamed("macd_signal_vote", "macd_signal").select(SIGNAL_STREAM_COLUMNS)
