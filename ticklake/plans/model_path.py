"""Model-path jobs: daily features, labels and the ML sample table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.numeric import div
from ticklake.operators import dataset as ds
from ticklake.operators import model_features as mf
from ticklake.operators.resample import daily_source
from ticklake.operators.series import ROW, materialize, number_rows, time_bucket
from ticklake.plans.market import SELECT_SOURCE_SQL as _SOURCE
from ticklake.plans.scores import blend as scores_blend
from ticklake.plans.scores import split_scores
from ticklake.session import job_folder
from ticklake.sources.tables import read_table


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_source(read_table(spark, data_dir, "bars"))


def return_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log returns, ranges, lagged returns, momentum and volatility per daily bar."""
    sf = mf.return_features(mf.daily_frame(daily_bars(spark, data_dir)))
    return sf.home().select("symbol", "day", *mf.RETURN_COLUMNS_ORDER)


def indicator_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-path indicator ratios per daily bar."""
    sf = mf.indicator_ratios(mf.daily_frame(daily_bars(spark, data_dir)))
    return sf.home().select("symbol", "day", *mf.RATIO_COLUMNS)


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty stationary features, direction, next return and close; complete rows."""
    return mf.model_features(daily_bars(spark, data_dir))


def direction_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day return and three-way direction label per daily bar."""
    sf = mf.direction_label(mf.daily_frame(daily_bars(spark, data_dir)))
    return sf.home().where(F.col("next_return").isNotNull()).select(
        "symbol", "day", "close", "next_return", "direction")


def binary_label(spark: SparkSession, data_dir: str, threshold: float = 0.0) -> DataFrame:
    """1 if the next close is above close * (1 + threshold), else 0."""
    sf = mf.binary_label(mf.daily_frame(daily_bars(spark, data_dir)), threshold)
    return sf.home().where(F.col("label").isNotNull()).select("symbol", "day", F.col("label").cast("int"))


def label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date range, rows and up / down / dead-zone counts and shares per symbol."""
    d = direction_label(spark, data_dir)
    g = d.groupBy("symbol").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                                F.count(F.lit(1)).alias("rows"),
                                F.count_if(F.col("direction") == 1).alias("up"),
                                F.count_if(F.col("direction") == 0).alias("down"),
                                F.count_if(F.col("direction") == -1).alias("dead"))
    pct = lambda c: (F.lit(100.0) * F.col(c) / F.col("rows")).alias(f"{c}_pct")
    return g.select("symbol", "first_day", "last_day", *[F.col(c).cast("long") for c in ["rows", "up", "down", "dead"]],
                    pct("up"), pct("down"), pct("dead"))


def samples(spark: SparkSession, data_dir: str) -> dict:
    return ds.build_samples(model_features(spark, data_dir))


SAMPLE_COLUMNS = ["symbol", "sample_idx", "day", "split", "features", "sequence", "direction", "close"]


def build_ml_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write windowed, scaled, purged-split samples for direction models, and read them back."""
    out_dir = job_folder(spark, "dataset", out_dir)
    write_ml_dataset(spark, data_dir, out_dir)
    return read_samples(spark, out_dir)


def write_ml_dataset(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write samples by split, scaler statistics and a manifest document per symbol; the manifest."""
    feats = materialize(model_features(spark, data_dir))
    built = ds.build_samples(feats)
    path = os.path.join(out_dir, "manifest")
    built["samples"].write.mode("overwrite").partitionBy("split").parquet(os.path.join(out_dir, "samples"))
    built["scaler"].write.mode("overwrite").parquet(os.path.join(out_dir, "scaler"))
    manifest = ds.manifest(feats, built | {"samples": read_samples(spark, out_dir)})
    manifest.write.mode("overwrite").json(path)
    return spark.read.schema(manifest.schema).json(path)


def read_samples(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(dataset_dir, "samples")).select(SAMPLE_COLUMNS)


def load_split(spark: SparkSession, data_dir: str, dataset_dir: str | None = None, symbol: str | None = None,
               split: str | None = None) -> DataFrame:
    """Samples of a written dataset as trainers take them, one row per sample.

    ``position`` counts a symbol's samples within their split, for the scaled ``sequence``,
    the last day's unscaled ``features``, label and price alike.  ``class_weight`` balances
    the classes of the symbol's train samples; it is NULL if there are none.  By default all
    symbols and splits are loaded.  Without ``dataset_dir`` the dataset is written first.
    """
    if split not in (None, *ds.SPLITS):
        raise ValueError(f"unknown split {split!r}, not one of {', '.join(ds.SPLITS)}")
    if dataset_dir is None:
        dataset_dir = job_folder(spark, "dataset")
        write_ml_dataset(spark, data_dir, dataset_dir)
    rows = read_samples(spark, dataset_dir)
    if symbol is not None:
        rows = rows.where(F.col("symbol") == symbol)
        if rows.isEmpty():
            raise ValueError(f"no written dataset of {symbol}")
    up, down = (F.count_if(F.col("direction") == d) for d in (1, 0))
    weights = rows.where(F.col("split") == "train").groupBy("symbol").agg(*[
        (F.count("*") / (F.lit(2.0) * n + F.lit(1e-8))).alias(name) for n, name in ((up, "_up"), (down, "_down"))])
    wanted = rows if split is None else rows.where(F.col("split") == split)
    # a split's samples have consecutive numbers
    first = wanted.groupBy("symbol", "split").agg(F.min("sample_idx").alias("_first"))
    return wanted.join(first, ["symbol", "split"]).join(weights, "symbol", "left").select(
        "symbol", "split", (F.col("sample_idx") - F.col("_first")).alias("position"), "sample_idx",
        F.col("sequence").cast("array<array<float>>").alias("sequence"), F.col("features").cast("array<float>").alias("features"),
        "direction", "close", F.when(F.col("direction") == 1, F.col("_up")).otherwise(F.col("_down")).alias("class_weight"))


def dataset_manifest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the training dataset and describe it, one row per symbol, from its manifest."""
    return write_ml_dataset(spark, data_dir, job_folder(spark, "dataset", out_dir)).select(
        "symbol", "n_days_original", "dead_zone_removed", "n_days_after_filter", "date_start", "date_end",
        "scaler_fit_rows", "n_samples", "split_indices", "class_balance")


def balanced_sample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Class-balanced draws with replacement of each symbol's training rows."""
    train = split_scores(spark, data_dir).where(F.col("split") == "train")
    return ds.balanced_draws(train, ["symbol"], "bar_date", "sample_idx", seed=seed)


def expanding_folds(spark: SparkSession, data_dir: str, n_splits: int = 5) -> DataFrame:
    """Expanding-window folds over each symbol's train and validation rows."""
    rows = split_scores(spark, data_dir).where(F.col("split").isin("train", "val"))
    rows = rows.withColumn("_dayn", F.datediff(F.col("bar_date"), F.lit("1970-01-01").cast("date")))
    numbered = number_rows(rows, ["symbol"], "_dayn", time_bucket("_dayn", 1024))
    n = rows.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    j = numbered.join(n.where(F.col("_n") >= n_splits + 1), "symbol")
    t = (F.col("_n") / F.lit(n_splits + 1)).cast("long")
    j = j.select("symbol", "bar_date", F.col(ROW).alias("pos"), t.alias("_t"), "_n",
                 F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))).alias("fold"))
    test_lo = F.col("_n") - (F.lit(n_splits) - F.col("fold")) * F.col("_t")
    test_hi = test_lo + F.col("_t")
    role = F.when(F.col("pos") < test_lo, F.lit("train")).when(F.col("pos") < test_hi, F.lit("test"))
    out = j.withColumn("role", role).where(F.col("role").isNotNull())
    return out.select("symbol", F.col("fold").cast("int"), "bar_date", F.col("pos").cast("long"), "role")


def _clip01(c):
    """Clip to [0, 1]; NULL stays NULL (greatest and least skip NULLs)."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0)))


def market_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation features in [0, 1] per daily bar for a trading agent.

    Price and MACD signal are min-max scaled on each symbol's first
    ``min(252, max(61, n div 5))`` bars; RSI / 100; 5-bar return + 0.5; 20-bar
    population deviation of 1-bar returns / 0.1; volume over its warm-up mean,
    / 3; and the day's blended model probability.  Everything is clipped to
    [0, 1]; a missing value is 0.5.
    """
    sf = mf.indicator_ratios(mf.return_features(mf.daily_frame(daily_bars(spark, data_dir))))
    sf = sf.with_columns({"_ret1": mf.ratio_change(F.col("close"), sf.lag("close")),
                          "_ret5": mf.ratio_change(F.col("close"), sf.lag("close", 5)),
                          "_macd_sig": F.col("macd_signal_pct") * F.col("close")})
    sf = sf.with_columns({"_vol20": sf.rolling(F.stddev_pop, "_ret1", 20)})
    rows = sf.home()
    n = rows.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    rows = rows.join(n, "symbol")
    warm = F.least(F.lit(252), F.greatest(F.lit(61), (F.col("_n") / 5).cast("long")))
    stats = rows.where(F.col(ROW) < warm).groupBy("symbol").agg(
        F.min("close").alias("_cl"), F.max("close").alias("_ch"), F.min("_macd_sig").alias("_ml"),
        F.max("_macd_sig").alias("_mh"), F.avg("volume").alias("_vm"))
    rows = rows.join(stats, "symbol")
    blend = scores_blend(spark, data_dir).select("symbol", F.col("bar_date").alias("day"), "p_final")
    rows = rows.join(blend, ["symbol", "day"], "left")
    feats = {
        "price": div(F.col("close") - F.col("_cl"), F.col("_ch") - F.col("_cl")),
        "macd_signal": div(F.col("_macd_sig") - F.col("_ml"), F.col("_mh") - F.col("_ml")),
        "rsi": F.col("rsi_14") / F.lit(100.0),
        "return_5": F.col("_ret5") + F.lit(0.5),
        "volatility_20": F.col("_vol20") / F.lit(0.1),
        "volume": div(F.col("volume"), F.col("_vm")) / F.lit(3.0),
        "model_prob": F.col("p_final"),
    }
    return rows.select("symbol", "day", *[F.coalesce(_clip01(v), F.lit(0.5)).alias(k) for k, v in feats.items()])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views by name), checked by the tests.


_LABEL_CTE = "WITH src AS (" + _SOURCE + """),
nx AS (SELECT *, lead(close) OVER (PARTITION BY symbol ORDER BY day) AS next_close,
              row_number() OVER (PARTITION BY symbol ORDER BY day DESC) AS from_end FROM src),
lb AS (SELECT symbol, day, close,
              CASE WHEN close = 0 OR close IS NULL OR next_close IS NULL THEN NULL
                   ELSE next_close / close - 1 END AS next_return, next_close, from_end FROM nx)
"""

DIRECTION_LABEL_SQL = _LABEL_CTE + """
SELECT symbol, day, close, next_return,
       CAST(CASE WHEN next_return > 0.0015 THEN 1 WHEN next_return < -0.0015 THEN 0 ELSE -1 END AS INTEGER)
         AS direction
FROM lb WHERE next_return IS NOT NULL"""

LABEL_PROFILE_SQL = _LABEL_CTE + """
, d AS (SELECT symbol, day, CASE WHEN next_return > 0.0015 THEN 1 WHEN next_return < -0.0015 THEN 0 ELSE -1 END
                 AS direction FROM lb WHERE next_return IS NOT NULL)
SELECT symbol, min(day) AS first_day, max(day) AS last_day, count(*) AS rows,
       count(*) FILTER (WHERE direction = 1) AS up, count(*) FILTER (WHERE direction = 0) AS down,
       count(*) FILTER (WHERE direction = -1) AS dead,
       100.0 * count(*) FILTER (WHERE direction = 1) / count(*) AS up_pct,
       100.0 * count(*) FILTER (WHERE direction = 0) / count(*) AS down_pct,
       100.0 * count(*) FILTER (WHERE direction = -1) / count(*) AS dead_pct
FROM d GROUP BY symbol"""

BINARY_LABEL_SQL = _LABEL_CTE + """
SELECT symbol, day, CAST(coalesce(next_close > close * (1 + 0.0), false) AS INTEGER) AS label
FROM lb WHERE from_end > 1"""
