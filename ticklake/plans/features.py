"""Rule-path feature jobs and per-series feature profiles."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.operators import features as fo
from ticklake.operators import profile as po
from ticklake.operators.bars import clean_frame
from ticklake.operators.information import neighbour_information
from ticklake.operators.series import materialize
from ticklake.session import job_folder
from ticklake.sources.tables import read_table

KEYS = ["symbol", "interval"]
BAR_KEY = ["symbol", "interval", "open_time"]
PROFILE_FEATURES = fo.MATRIX_COLUMNS
TARGET = "close"
RANK_FEATURES = [c for c in PROFILE_FEATURES if c != TARGET]


def _frame(spark, data_dir):
    return fo.feature_frame(read_table(spark, data_dir, "bars"))


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar-to-bar changes, candle shape and calendar fields per cleaned bar."""
    frame = fo.price_features(clean_frame(read_table(spark, data_dir, "bars")))
    return frame.home().select(*BAR_KEY, *fo.PRICE_FEATURES_ORDER)


def dynamics_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator changes, band width and rolling close mean and deviation."""
    return _frame(spark, data_dir).home().select(*BAR_KEY, *fo.DYNAMICS_FEATURES)


def volatility_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """ATR %, rolling close deviations and Garman-Klass volatility."""
    return _frame(spark, data_dir).home().select(*BAR_KEY, *fo.VOLATILITY_FEATURES)


def volume_pattern_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume ratios, OBV, breakouts, trend streaks and distance to extremes."""
    return _frame(spark, data_dir).home().select(*BAR_KEY, *fo.VOLUME_PATTERN_FEATURES)


def feature_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the complete-rows rule-path feature table and read it back."""
    path = os.path.join(job_folder(spark, "features", out_dir), "feature_matrix")
    fo.feature_matrix(read_table(spark, data_dir, "bars")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _long(spark, data_dir):
    return po.long_features(feature_matrix(spark, data_dir), KEYS, PROFILE_FEATURES)


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sd, min, exact quartiles, max and nulls per series and feature."""
    fm = feature_matrix(spark, data_dir)
    return po.describe(po.long_features(fm, KEYS, PROFILE_FEATURES), KEYS, quartiles=po.series_quantiles(fm, KEYS, PROFILE_FEATURES))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles per series and feature, for very long series."""
    return po.approx_quartiles(_long(spark, data_dir), KEYS)


def feature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """20 equal-width bin counts per series and feature."""
    return po.histogram(feature_matrix(spark, data_dir), KEYS, PROFILE_FEATURES, 20)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every ordered feature pair per series."""
    return po.correlation_matrix(feature_matrix(spark, data_dir), KEYS, PROFILE_FEATURES)


def _target(fm: DataFrame) -> DataFrame:
    return po.target_stats(fm, KEYS, RANK_FEATURES, TARGET)


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """r with close of every non-constant feature, ranked, top and bottom ten marked."""
    t = _target(feature_matrix(spark, data_dir)).where((F.col("_rows") >= 2) & ~F.col("constant") & F.col("r").isNotNull())
    t = t.withColumn("r", F.bround("r", 4))
    t = po.ranked(t, KEYS, "r", "rank", descending=True, base=1)
    n = F.count(F.lit(1)).over(Window.partitionBy(*KEYS))
    return t.select(*KEYS, "feature", "r", "rank", (F.col("rank") <= 10).alias("in_top"),
                    (F.col("rank") > n - 10).alias("in_bottom"))


def variance_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks by |r| with close and by variance; lowest-variance features flagged."""
    t = _target(feature_matrix(spark, data_dir)).where(~F.col("constant") & F.col("variance").isNotNull())
    t = t.withColumn("abs_r", F.abs("r"))
    t = po.ranked(t, KEYS, "abs_r", "rank_abs_r")
    t = po.ranked(t, KEYS, "variance", "rank_variance")
    q = t.groupBy(*KEYS).agg(F.percentile("variance", 0.05).alias("_q5"))
    t = t.join(q, KEYS)
    return t.select(*KEYS, "feature", "abs_r", "variance", "rank_abs_r", "rank_variance",
                    (F.col("variance") <= F.col("_q5")).alias("low_variance"))


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-neighbour mutual information of each non-constant feature with close."""
    return neighbour_information(feature_matrix(spark, data_dir), KEYS, RANK_FEATURES, TARGET).select(*KEYS, "feature", "mi")


def predictive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by what they tell about the next bar's return, per series.

    Only continuous features count, close among them; the newest bar has no next one yet.
    """
    frame = fo.feature_frame(read_table(spark, data_dir, "bars"))
    rows = fo.complete_rows(frame.with_columns({"_next": frame.lead1("close")}).home(), PROFILE_FEATURES)
    rows = rows.where("_next is not null").withColumn("_return", F.col("_next") / F.col("close") - 1)
    continuous = [c for c in PROFILE_FEATURES if rows.schema[c].dataType.typeName() == "double"]
    rows = materialize(rows.select(*KEYS, *continuous, "_return"))
    found = neighbour_information(rows, KEYS, continuous, "_return").withColumn("mi", F.round("mi", 4))
    return po.ranked(found, KEYS, "mi", "rank", base=1).select(*KEYS, "feature", "n_rows", "mi", "rank")


def rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the 0-based ranks by |r|, variance and mutual information."""
    fm = feature_matrix(spark, data_dir)
    target = _target(fm)
    t = target.where(~F.col("constant") & F.col("variance").isNotNull())
    t = t.withColumn("abs_r", F.abs("r"))
    mi = neighbour_information(fm, KEYS, RANK_FEATURES, TARGET).drop("n_rows")
    t = t.join(mi, [*KEYS, "feature"], "left")
    t = po.ranked(t, KEYS, "abs_r", "rank_abs_r")
    t = po.ranked(t, KEYS, "variance", "rank_variance")
    t = po.ranked(t, KEYS, "mi", "rank_mi")
    n = F.count(F.lit(1)).over(Window.partitionBy(*KEYS))
    fix = lambda c, has: F.when(F.col(has).isNull(), n).otherwise(F.col(c))
    t = t.withColumn("mean_rank", (fix("rank_abs_r", "abs_r") + F.col("rank_variance") + fix("rank_mi", "mi")) / 3.0)
    t = po.ranked(t, KEYS, "mean_rank", "rank", descending=False, base=1)
    return t.select(*KEYS, "feature", "abs_r", "variance", "mi", "rank_abs_r", "rank_variance", "rank_mi",
                    "mean_rank", "rank")
