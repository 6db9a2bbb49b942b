"""Windowed, scaled and purged-split sample tables for direction models.

From daily model features per symbol: drop dead-zone labels, fit a scaler on
the first 70% of the remaining rows (no look-ahead), and emit one sample per
row that closes a full 30-row window.  Samples are split chronologically with
a purge gap so no validation or test sample sits next to training rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.operators.evaluate import SPLITS, split_bounds, split_label
from ticklake.operators.model_features import FEATURE_COLUMNS
from ticklake.operators.series import ROW, SeriesFrame, materialize, number_rows, time_bucket

WINDOW_SIZE = 30
MIN_FEATURE_ROWS = 110
SCALER_FIT_RATIO = 0.7


def build_samples(features: DataFrame, window: int = WINDOW_SIZE, min_rows: int = MIN_FEATURE_ROWS,
                  **frame_opts) -> dict:
    """Samples plus the tables describing how they were made.

    Returns a dict of DataFrames: ``samples`` (symbol, sample_idx, day, split,
    features, sequence, direction, close; train / val / test only),
    ``scaler`` (symbol, feature, mean, sd, fit_rows) and ``stages`` (row counts
    per symbol at each stage).
    """
    # The feature table feeds several aggregations and joins below; write it once.
    features = materialize(features)
    counts = features.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_feature_rows"))
    enough = counts.where(F.col("n_feature_rows") >= min_rows)
    kept = features.join(enough.select("symbol"), "symbol", "left_semi").where(F.col("direction") != -1)
    kept = kept.withColumn("_dayn", F.datediff(F.col("day"), F.lit("1970-01-01").cast("date")))
    numbered = number_rows(kept, ["symbol"], "_dayn", time_bucket("_dayn", 1024)).drop("_dayn")
    n = kept.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    numbered = numbered.join(n, "symbol")
    fit_rows = (F.lit(SCALER_FIT_RATIO) * F.col("_n").cast("double")).cast("long")
    fit = numbered.where(F.col(ROW) < fit_rows)
    stats = fit.groupBy("symbol").agg(
        *[F.avg(c).alias(f"_mu_{c}") for c in FEATURE_COLUMNS],
        *[F.stddev_pop(c).alias(f"_sd_{c}") for c in FEATURE_COLUMNS],
        F.count(F.lit(1)).alias("_fit_rows"))
    scaled_cols = []
    for c in FEATURE_COLUMNS:
        sd = F.col(f"_sd_{c}")
        scale = F.when((sd == 0) | sd.isNull(), F.lit(1.0)).otherwise(sd)
        scaled_cols.append((F.col(c) - F.col(f"_mu_{c}")) / scale)
    j = numbered.join(stats, "symbol")
    j = j.withColumns({"_scaled": F.array(*scaled_cols),
                       "features": F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS])})
    j = j.select("symbol", "day", ROW, "_n", "features", "_scaled", "direction", "close")
    sf = SeriesFrame.build(j, ["symbol"], **frame_opts)
    sf = sf.with_columns({"sequence": F.collect_list("_scaled").over(sf.rows(1 - window, 0))})
    rows = sf.home()
    m = F.col("_n") - F.lit(window)
    idx = F.col(ROW) - F.lit(window - 1)
    samples = rows.where((F.col(ROW) >= window - 1) & (F.col(ROW) <= F.col("_n") - 2))
    samples = samples.withColumns({"sample_idx": idx.cast("long"), "split": split_label(idx, m)})
    samples = samples.where(F.col("split") != "purged").select(
        "symbol", "sample_idx", "day", "split", "features", "sequence", F.col("direction").cast("int"), "close")
    scaler = stats.select("symbol", F.col("_fit_rows").cast("long").alias("fit_rows"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"_mu_{c}").alias("mean"),
                 F.when((F.col(f"_sd_{c}") == 0) | F.col(f"_sd_{c}").isNull(), F.lit(1.0))
                  .otherwise(F.col(f"_sd_{c}")).alias("sd")) for c in FEATURE_COLUMNS])).alias("_s"))
    scaler = scaler.select("symbol", "_s.feature", "_s.mean", "_s.sd", "fit_rows")
    stages = counts.join(n.withColumnRenamed("_n", "n_after_filter"), "symbol", "left") \
        .withColumn("n_samples", F.greatest(F.col("n_after_filter") - F.lit(window), F.lit(0)))
    return {"samples": samples, "scaler": scaler, "stages": stages}


def manifest(features: DataFrame, built: dict, window: int = WINDOW_SIZE) -> DataFrame:
    """One manifest row per symbol that has samples: stage counts, dates, scaler rows, split bounds, balance."""
    dates = features.where(F.col("direction") != -1).groupBy("symbol").agg(
        F.min("day").alias("date_start"), F.max("day").alias("date_end"))
    balance = built["samples"].groupBy("symbol").agg(*[
        F.struct(F.count_if((F.col("split") == sp) & (F.col("direction") == 1)).alias("up"),
                 F.count_if((F.col("split") == sp) & (F.col("direction") == 0)).alias("down"),
                 F.count_if(F.col("split") == sp).alias("total")).alias(f"{sp}_balance")
        for sp in SPLITS])
    fit = built["scaler"].groupBy("symbol").agg(F.first("fit_rows").alias("scaler_fit_rows"))
    b = split_bounds(F.col("n_samples"))
    bounds = {"train": (F.lit(0).cast("long"), b["a"]), "val": (b["a"] + b["g"], b["b"] + b["g"]),
              "test": (b["b"] + 2 * b["g"], F.col("n_samples"))}
    out = balance.join(built["stages"], "symbol").join(dates, "symbol").join(fit, "symbol")
    return out.select(
        "symbol", F.lit(window).alias("window_size"),
        F.array(*[F.lit(c) for c in FEATURE_COLUMNS]).alias("feature_columns"),
        F.lit("direction").alias("target_column"), F.lit("close").alias("price_column"),
        F.lit(0.0015).alias("direction_threshold"),
        F.col("n_feature_rows").alias("n_days_original"), F.col("n_after_filter").alias("n_days_after_filter"),
        (F.col("n_feature_rows") - F.col("n_after_filter")).alias("dead_zone_removed"),
        "n_samples", "scaler_fit_rows", "date_start", "date_end",
        F.create_map(*[x for sp in SPLITS for x in (F.lit(sp), F.array(*bounds[sp]))]).alias("split_indices"),
        F.create_map(*[x for sp in SPLITS for x in (F.lit(sp), F.col(f"{sp}_balance"))]).alias("class_balance"),
        F.lit(1).alias("version"), F.current_timestamp().alias("created_at"))


def uniform(*cols, seed: int) -> F.Column:
    """A deterministic uniform number in [0, 1) from a hash of the columns."""
    h = F.xxhash64(*cols, F.lit(seed))
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))


def balanced_draws(train: DataFrame, keys, order: str, idx: str, label: str = "direction",
                   seed: int = 42) -> DataFrame:
    """n draws with replacement per group, row weight 1 / (n_class + 1).

    Draw ``d`` (one per training row, ``d`` = that row's index) first picks a
    class with probability proportional to its total weight, then a row of
    that class uniformly, both from hashes of (group, d, seed).  Draws are
    matched to rows by an equi-join on (group, class, rank in class).
    """
    keys = list(keys)
    bucket = time_bucket(F.datediff(F.col(order), F.lit("1970-01-01").cast("date")), 1024)
    ranked = number_rows(train, [*keys, label], order, bucket).withColumnRenamed(ROW, "_rank")
    cls = train.groupBy(*keys).agg(F.count_if(F.col(label) == 1).alias("_n1"),
                                   F.count_if(F.col(label) == 0).alias("_n0"))
    w1 = F.col("_n1") / (F.col("_n1") + F.lit(1.0))
    w0 = F.col("_n0") / (F.col("_n0") + F.lit(1.0))
    draws = train.select(*keys, F.col(idx).alias("draw_idx")).join(cls, keys)
    p_up = w1 / (w1 + w0)
    pick = F.when(F.col("_n0") == 0, F.lit(1)).when(F.col("_n1") == 0, F.lit(0)).otherwise(
        F.when(uniform(*[F.col(k) for k in keys], F.col("draw_idx"), F.lit(1), seed=seed) < p_up, 1)
         .otherwise(0))
    draws = draws.withColumn("_cls", pick)
    size = F.when(F.col("_cls") == 1, F.col("_n1")).otherwise(F.col("_n0"))
    draws = draws.withColumn("_rank", F.floor(uniform(*[F.col(k) for k in keys], F.col("draw_idx"), F.lit(2),
                                                      seed=seed) * size).cast("long"))
    rows = ranked.select(*keys, F.col(label).alias("_cls"), "_rank", order, label)
    out = draws.join(rows, [*keys, "_cls", "_rank"])
    return out.select(*keys, F.col("draw_idx").cast("long"), order, F.col(label).cast("int"))
