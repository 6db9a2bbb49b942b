"""Jobs over stored per-day model probabilities (``model_scores``).

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
Scores are first collapsed to one row per (symbol, bar_date) with a missing
sequence score counted as 0.5, then split chronologically per symbol with a
purge gap between train, validation and test.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.numeric import div
from ticklake.operators import evaluate as ev
from ticklake.operators.series import materialize
from ticklake.session import job_folder
from ticklake.sources.reports import nest_evaluation, read_report, write_report
from ticklake.sources.tables import read_table


def split_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.purged_split(read_table(spark, data_dir, "model_scores"))


def _scored(spark, data_dir):
    """Rows in train, val or test (purged rows dropped)."""
    return split_scores(spark, data_dir).where(F.col("split") != "purged")


def blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted blend (0.4, 0.4, 0.2) of the member probabilities per day."""
    df = ev.blend(ev.collapse_scores(read_table(spark, data_dir, "model_scores")))
    return df.select("symbol", "bar_date", "p_final")


def probability_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """BUY above 0.55, SELL below 0.45, else HOLD, on the default blend."""
    df = blend(spark, data_dir)
    return df.withColumn("signal", ev.probability_signal("p_final"))


def purged_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chronological train / val / test split with a 14-row purge gap."""
    return split_scores(spark, data_dir).select("symbol", "bar_date", "sample_idx", "split")


def degenerate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, split and member model: is it (almost) always one class?"""
    long = ev.long_scores(_scored(spark, data_dir), ev.member_models(with_blend=False))
    return ev.degenerate_flags(long, ["symbol", "split", "model"])


def _sequence_majority(df: DataFrame, keys) -> DataFrame:
    up = F.col("p_sequence") > 0.5
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), F.count_if(up).alias("_up"))
    share_up = F.col("_up").cast("double") / F.col("_rows").cast("double")
    return agg.select(*keys, F.greatest(share_up, F.lit(1.0) - share_up).alias("majority"))


def adaptive_blend_rows(spark: SparkSession, data_dir: str, weights=ev.DEFAULT_WEIGHTS) -> DataFrame:
    """Blend whose sequence weight moves to the tree models when the
    sequence model's majority class share in the split is at least 0.95."""
    wf, wb, ws = ev.normalise_weights(*weights)
    df = _scored(spark, data_dir)
    maj = _sequence_majority(df, ["symbol", "split"])
    fallback = F.col("majority") >= ev.DEGENERATE_SHARE
    out = df.join(maj, ["symbol", "split"])
    out = out.withColumns({
        "fallback": fallback,
        "w_forest": F.when(fallback, F.lit(wf + ws / 2)).otherwise(F.lit(wf)),
        "w_boosted": F.when(fallback, F.lit(wb + ws / 2)).otherwise(F.lit(wb)),
        "w_sequence": F.when(fallback, F.lit(0.0)).otherwise(F.lit(ws)),
    })
    return out.withColumn("p_final", ev.blend_expr(F.col("w_forest"), F.col("w_boosted"),
                                                   F.col("w_sequence")))


def adaptive_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    out = adaptive_blend_rows(spark, data_dir)
    return out.select("symbol", "bar_date", "split", "w_forest", "w_boosted", "w_sequence",
                      "fallback", "p_final")


def _f1_at(df: DataFrame, keys, p_col: str, cut: float = 0.5, name: str = "f1") -> DataFrame:
    pred = F.col(p_col) > cut
    agg = df.groupBy(*keys).agg(*ev.confusion(pred))
    return agg.select(*keys, ev.rates()["f1"].alias(name))


def tiered_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend weights from the sequence model's validation F1 tier."""
    df = split_scores(spark, data_dir)
    symbols = df.select("symbol").distinct()
    f1 = _f1_at(df.where(F.col("split") == "val"), ["symbol"], "p_sequence", name="seq_val_f1")
    out = symbols.join(f1, "symbol", "left").fillna({"seq_val_f1": 0.0})
    f = F.col("seq_val_f1")
    tier = (F.when(f > 0.4, F.array(*[F.lit(x) for x in (0.4, 0.4, 0.2)]))
             .when(f > 0, F.array(*[F.lit(x) for x in (0.45, 0.45, 0.1)]))
             .otherwise(F.array(*[F.lit(x) for x in (0.5, 0.5, 0.0)])))
    out = out.withColumn("_w", tier)
    return out.select("symbol", "seq_val_f1", F.col("_w")[0].alias("w_forest"),
                      F.col("_w")[1].alias("w_boosted"), F.col("_w")[2].alias("w_sequence"))


def search_weights(df: DataFrame) -> DataFrame:
    """Best validation F1 among the fixed weight configurations per symbol of split scores."""
    symbols = df.select("symbol").distinct()
    val = df.where(F.col("split") == "val")
    configs = F.array(*[F.struct(F.lit(i).alias("cfg"), F.lit(w[0]).alias("wf"),
                                 F.lit(w[1]).alias("wb"), F.lit(w[2]).alias("ws"))
                        for i, w in enumerate(ev.WEIGHT_CONFIGS)])
    per = val.select("symbol", "direction", "p_forest", "p_boosted", "p_sequence",
                     F.explode(configs).alias("_c"))
    p = ev.blend_expr(F.col("_c.wf"), F.col("_c.wb"), F.col("_c.ws"))
    f1 = (per.withColumn("_p", p)
             .groupBy("symbol", F.col("_c.cfg").alias("cfg"), F.col("_c.wf").alias("wf"),
                      F.col("_c.wb").alias("wb"), F.col("_c.ws").alias("ws"))
             .agg(*ev.confusion(F.col("_p") > 0.5)))
    f1 = f1.select("symbol", "cfg", "wf", "wb", "ws", ev.rates()["f1"].alias("f1"))
    seq = ev.degenerate_flags(val.select("symbol", F.col("p_sequence").alias("p")), ["symbol"])
    f1 = f1.join(seq.select("symbol", "degenerate"), "symbol", "left")
    skipped = F.coalesce(F.col("degenerate"), F.lit(True))
    allowed = f1.where(~(skipped & (F.col("ws") > 0)))
    best = allowed.groupBy("symbol").agg(F.max_by(F.struct("wf", "wb", "ws", "f1"),
                                                  F.struct(F.col("f1"), -F.col("cfg"))).alias("_b"))
    out = symbols.join(best, "symbol", "left").join(seq.select("symbol", "degenerate"),
                                                    "symbol", "left")
    nf, nb, ns = ev.NO_SEQUENCE_WEIGHTS
    return out.select(
        "symbol",
        F.coalesce(F.col("_b.wf"), F.lit(nf)).alias("w_forest"),
        F.coalesce(F.col("_b.wb"), F.lit(nb)).alias("w_boosted"),
        F.coalesce(F.col("_b.ws"), F.lit(ns)).alias("w_sequence"),
        F.coalesce(F.col("_b.f1"), F.lit(0.0)).alias("val_f1"),
        F.coalesce(F.col("degenerate"), F.lit(True)).alias("sequence_skipped"),
    )


def weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend weights per symbol by validation F1."""
    return search_weights(split_scores(spark, data_dir))


def threshold_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best sequence-model threshold k/100 (k = 30..69) by validation F1."""
    df = split_scores(spark, data_dir)
    symbols = df.select("symbol").distinct()
    val = df.where(F.col("split") == "val").select("symbol", "direction", "p_sequence")
    # count rows by how many thresholds they pass: each threshold's counts are sums over these
    ks = list(range(30, 70))
    cuts = F.array(*[F.lit(k / 100.0) for k in ks])
    counts = val.groupBy("symbol", F.size(F.filter(cuts, lambda t: F.col("p_sequence") > t)).alias("_passed")).agg(
        F.count_if(F.col("direction") == 1).alias("_up"), F.count_if(F.col("direction") == 0).alias("_down"))
    per = counts.select("*", F.explode(F.array(*map(F.lit, ks))).alias("k"))
    pred = F.col("_passed") > F.col("k") - ks[0]
    total = lambda n, where: F.sum(F.when(where, F.col(n)).otherwise(0))
    agg = per.groupBy("symbol", "k").agg(total("_down", ~pred).alias("tn"), total("_down", pred).alias("fp"),
                                         total("_up", ~pred).alias("fn"), total("_up", pred).alias("tp"))
    agg = agg.withColumns({"_t": F.col("k") / F.lit(100.0), "f1": ev.rates()["f1"],
                           "up_share": (F.col("tp") + F.col("fp")) / (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp"))})
    ok = agg.where((F.col("up_share") <= 0.95) & (F.col("up_share") >= 0.05) & (F.col("f1") > 0))
    best = ok.groupBy("symbol").agg(F.max_by(F.struct("_t", "f1", "up_share"),
                                             F.struct(F.col("f1"), -F.col("k"))).alias("_b"))
    at_half = agg.where(F.col("k") == 50).select("symbol", F.col("f1").alias("_f50"),
                                                 F.col("up_share").alias("_u50"))
    out = symbols.join(best, "symbol", "left").join(at_half, "symbol", "left")
    return out.select(
        "symbol",
        F.coalesce(F.col("_b._t"), F.lit(0.5)).alias("threshold"),
        F.coalesce(F.col("_b.f1"), F.col("_f50"), F.lit(0.0)).alias("f1"),
        F.coalesce(F.col("_b.up_share"), F.col("_u50"), F.lit(0.0)).alias("up_share"),
    )


def signal_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of BUY, SELL and HOLD per symbol, zeros included."""
    sig = probability_signal(spark, data_dir)
    agg = sig.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col("signal") == s).alias(f"_{s}") for s in ["BUY", "SELL", "HOLD"]])
    entries = F.array(*[F.struct(F.lit(s).alias("signal"), F.col(f"_{s}").alias("count"))
                        for s in ["BUY", "SELL", "HOLD"]])
    out = agg.select("symbol", "_rows", F.explode(entries).alias("_e"))
    return out.select("symbol", F.col("_e.signal").alias("signal"),
                      F.col("_e.count").cast("long").alias("count"),
                      (F.col("_e.count").cast("double") / F.col("_rows").cast("double")).alias("share"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up, down and total rows per symbol and split, empty splits as zeros."""
    df = split_scores(spark, data_dir)
    aggs = []
    for s in ev.SPLITS:
        in_s = F.col("split") == s
        aggs += [F.count_if(in_s & (F.col("direction") == 1)).alias(f"{s}_up"),
                 F.count_if(in_s & (F.col("direction") == 0)).alias(f"{s}_down"),
                 F.count_if(in_s).alias(f"{s}_total")]
    agg = df.groupBy("symbol").agg(*aggs)
    entries = F.array(*[F.struct(F.lit(s).alias("split"), F.col(f"{s}_up").alias("up"),
                                 F.col(f"{s}_down").alias("down"), F.col(f"{s}_total").alias("total"))
                        for s in ev.SPLITS])
    out = agg.select("symbol", F.explode(entries).alias("_e"))
    return out.select("symbol", "_e.split", F.col("_e.up").cast("long").alias("up"),
                      F.col("_e.down").cast("long").alias("down"),
                      F.col("_e.total").cast("long").alias("total"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse-frequency class weights, positive scale and focal alpha on train."""
    train = split_scores(spark, data_dir).where(F.col("split") == "train")
    agg = train.groupBy("symbol").agg(F.count(F.lit(1)).alias("total"),
                                      F.count_if(F.col("direction") == 1).alias("n_up"),
                                      F.count_if(F.col("direction") == 0).alias("n_down"))
    tot, up, dn = (F.col(c).cast("double") for c in ["total", "n_up", "n_down"])
    return agg.select(
        "symbol", F.col("total").cast("long").alias("total"),
        F.col("n_up").cast("long").alias("n_up"), F.col("n_down").cast("long").alias("n_down"),
        (tot / (F.lit(2.0) * up + F.lit(1e-8))).alias("weight_up"),
        (tot / (F.lit(2.0) * dn + F.lit(1e-8))).alias("weight_down"),
        F.when(F.col("n_up") == 0, F.lit(1.0)).otherwise(dn / up).alias("pos_scale"),
        F.least(F.greatest(dn / tot, F.lit(0.3)), F.lit(0.7)).alias("focal_alpha"),
    )


def _long_with_blend(spark, data_dir):
    return ev.long_scores(_scored(spark, data_dir), ev.member_models())


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and rates at p > 0.5 per symbol, split and model."""
    m = ev.classification_metrics(_long_with_blend(spark, data_dir), ["symbol", "split", "model"])
    return m.select("symbol", "split", "model",
                    *[F.col(c).cast("long").alias(c) for c in
                      ["tn", "fp", "fn", "tp", "support_0", "support_1"]],
                    "accuracy", "precision", "recall", "f1", "pred_up_share")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve per symbol, split and model."""
    return ev.roc_auc(_long_with_blend(spark, data_dir), ["symbol", "split", "model"])


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the default blend."""
    long = ev.long_scores(_scored(spark, data_dir), {"blend": ev.member_models()["blend"]})
    return class_rows(long, ["symbol", "split"])


def class_rows(long: DataFrame, keys: list[str]) -> DataFrame:
    """Precision, recall, F1 and support of each class, with their plain and weighted means, per group."""
    agg = long.groupBy(*keys).agg(*ev.confusion(F.col("p") > 0.5))
    tn, fp, fn, tp = (F.col(c).cast("double") for c in ["tn", "fp", "fn", "tp"])
    zero = F.lit(0.0)

    def prf(tp_, fp_, fn_):
        return (F.coalesce(div(tp_, tp_ + fp_), zero), F.coalesce(div(tp_, tp_ + fn_), zero),
                F.coalesce(div(F.lit(2.0) * tp_, F.lit(2.0) * tp_ + fp_ + fn_), zero))

    p1, r1, f1 = prf(tp, fp, fn)
    p0, r0, f0 = prf(tn, fn, fp)
    s1, s0 = tp + fn, tn + fp
    n = s0 + s1
    agg = agg.withColumns({"p0": p0, "r0": r0, "f0": f0, "p1": p1, "r1": r1, "f1": f1,
                           "s0": s0, "s1": s1, "n": n})

    def wmean(a, b):
        return F.coalesce(div(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n")), zero)

    entries = F.array(
        F.struct(F.lit("0").alias("label"), F.col("p0").alias("precision"), F.col("r0").alias("recall"),
                 F.col("f0").alias("f1"), F.col("s0").alias("support")),
        F.struct(F.lit("1").alias("label"), F.col("p1").alias("precision"), F.col("r1").alias("recall"),
                 F.col("f1").alias("f1"), F.col("s1").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), ((F.col("p0") + F.col("p1")) / 2).alias("precision"),
                 ((F.col("r0") + F.col("r1")) / 2).alias("recall"),
                 ((F.col("f0") + F.col("f1")) / 2).alias("f1"), F.col("n").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), wmean("p0", "p1").alias("precision"),
                 wmean("r0", "r1").alias("recall"), wmean("f0", "f1").alias("f1"),
                 F.col("n").alias("support")),
    )
    out = agg.select(*keys, F.explode(entries).alias("_e"))
    return out.select(*keys, "_e.label", "_e.precision", "_e.recall", "_e.f1",
                      F.col("_e.support").cast("long").alias("support"))


# A fixed seed for the stratified random guesser.
STRATIFIED_SEED = 42


def dummy_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend vs majority and stratified guessers on each symbol's test rows."""
    test = _scored(spark, data_dir).where(F.col("split") == "test")
    test = test.withColumn("p_final", ev.member_models()["blend"])
    prior = test.groupBy("symbol").agg(F.avg(F.col("direction").cast("double")).alias("_share1"),
                                       F.count_if(F.col("direction") == 1).alias("_n1"),
                                       F.count_if(F.col("direction") == 0).alias("_n0"))
    df = test.join(prior, "symbol")
    u = (F.abs(F.xxhash64(F.col("symbol"), F.col("bar_date"), F.lit(STRATIFIED_SEED)))
         % F.lit(1_000_000)).cast("double") / F.lit(1_000_000.0)
    preds = {
        "model": F.col("p_final") > 0.5,
        "majority": F.col("_n1") > F.col("_n0"),
        "stratified": u < F.col("_share1"),
    }
    aggs = []
    y = F.col("direction")
    for name, pr in preds.items():
        aggs += [F.count_if(~pr & (y == 0)).alias(f"{name}_tn"), F.count_if(pr & (y == 0)).alias(f"{name}_fp"),
                 F.count_if(~pr & (y == 1)).alias(f"{name}_fn"), F.count_if(pr & (y == 1)).alias(f"{name}_tp")]
    agg = df.groupBy("symbol").agg(*aggs)
    cols = {}
    for name in preds:
        r = ev.rates(f"{name}_")
        cols[f"{name}_accuracy"] = r["accuracy"]
        cols[f"{name}_f1"] = r["f1"]
    agg = agg.withColumns(cols)
    wins = (F.col("model_accuracy") > F.col("majority_accuracy")) & (F.col("model_f1") > 0)
    return agg.select("symbol", "model_accuracy", "model_f1", "majority_accuracy", "majority_f1",
                      "stratified_accuracy", "stratified_f1", wins.alias("model_wins"))


def probability_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brier score, RMSE and MAE of each model's probability."""
    long = _long_with_blend(spark, data_dir)
    err = F.col("p") - F.col("direction").cast("double")
    agg = long.groupBy("symbol", "split", "model").agg(F.avg(err * err).alias("mse"),
                                                      F.avg(F.abs(err)).alias("mae"))
    return agg.select("symbol", "split", "model", "mse", F.sqrt("mse").alias("rmse"), "mae")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics at p >= 0.5, AUC and probability statistics for six models."""
    df = _scored(spark, data_dir)
    share = df.groupBy("symbol", "split").agg(
        F.avg(F.col("direction").cast("double")).alias("_share1"),
        F.try_divide(F.covar_samp("p_forest", "p_boosted"),
                     F.stddev_samp("p_forest") * F.stddev_samp("p_boosted")).alias("tree_corr"),
        F.stddev_samp("p_forest").alias("_sdf"), F.stddev_samp("p_boosted").alias("_sdb"))
    share = share.withColumn("tree_corr", F.when((F.col("_sdf") > 0) & (F.col("_sdb") > 0),
                                                 F.col("tree_corr"))).drop("_sdf", "_sdb")
    df = df.join(share, ["symbol", "split"])
    models = {"dummy": F.when(F.col("_share1") >= 0.5, F.lit(1.0)).otherwise(F.lit(0.0))}
    models.update(ev.member_models(with_blend=False))
    models["tree_mean"] = (F.col("p_forest") + F.col("p_boosted")) / F.lit(2.0)
    models["blend"] = ev.member_models()["blend"]
    long = ev.long_scores(df, models)
    keys = ["symbol", "split", "model"]
    m = ev.classification_metrics(long, keys, inclusive=True)
    stats = long.groupBy(*keys).agg(F.avg("p").alias("p_mean"), F.stddev_pop("p").alias("p_sd"),
                                    F.min("p").alias("p_min"), F.max("p").alias("p_max"),
                                    F.first("tree_corr").alias("tree_corr"))
    auc = ev.roc_auc(long, keys).select(*keys, "auc")
    out = m.join(auc, keys).join(stats, keys)
    return out.select(*keys, *[F.col(c).cast("long").alias(c) for c in ["tn", "fp", "fn", "tp"]],
                      "accuracy", "precision", "recall", "f1", "auc", "p_mean", "p_sd", "p_min",
                      "p_max", "tree_corr")


def evaluate_ensemble(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weights chosen on validation, then test metrics of the blend.

    Under ``out_dir`` the job writes one metrics document per symbol (``evaluation``) and
    the symbols that have no test rows to judge (``failed``).
    """
    out_dir = job_folder(spark, "evaluation", out_dir)
    df = materialize(split_scores(spark, data_dir))
    found = materialize(judge_blend(df, search_weights(df)))
    write_report(nest_evaluation(found, ev.BUY_THRESHOLD, ev.SELL_THRESHOLD), out_dir)
    failed = df.select("symbol").distinct().join(found, "symbol", "left_anti").withColumn("reason", F.lit("no test rows"))
    failed.write.mode("overwrite").json(os.path.join(out_dir, "failed"))
    return found


def judge_blend(df: DataFrame, ws: DataFrame) -> DataFrame:
    """Test metrics per symbol of split scores blended with the weights ``ws``."""
    test = df.where(F.col("split") == "test").join(ws, "symbol")
    test = test.withColumn("p", ev.blend_expr(F.col("w_forest"), F.col("w_boosted"), F.col("w_sequence")))
    keys = ["symbol", "w_forest", "w_boosted", "w_sequence", "val_f1"]
    m = ev.classification_metrics(test, keys)
    auc = ev.roc_auc(test, ["symbol"]).select("symbol", "auc")
    seq = ev.degenerate_flags(df.where(F.col("split") == "val")
                              .select("symbol", F.col("p_sequence").alias("p")), ["symbol"])
    out = m.join(auc, "symbol", "left").join(seq.select("symbol", F.col("degenerate")
                                                        .alias("sequence_degenerate")), "symbol", "left")
    return out.select(*keys, *[F.col(c).cast("long").alias(c) for c in ["tn", "fp", "fn", "tp"]],
                      "accuracy", "precision", "recall", "f1", "auc",
                      F.coalesce(F.col("sequence_degenerate"), F.lit(True)).alias("sequence_degenerate"))


def evaluation_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The written metrics documents of ``evaluate_ensemble``, one nested record per symbol
    (weights, thresholds, validation F1 and test metrics)."""
    out_dir = job_folder(spark, "evaluation", out_dir)
    evaluate_ensemble(spark, data_dir, out_dir)
    return read_report(spark, os.path.join(out_dir, "evaluation"))


def latest_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last test day's probabilities, adaptive weights, signal and band."""
    rows = adaptive_blend_rows(spark, data_dir).where(F.col("split") == "test")
    last = rows.groupBy("symbol").agg(F.max_by(F.struct(
        "bar_date", "p_forest", "p_boosted", "p_sequence", "w_forest", "w_boosted", "w_sequence",
        "fallback", "p_final"), F.col("bar_date")).alias("_r"))
    p = F.col("_r.p_final")
    return last.select(
        "symbol", "_r.bar_date", "_r.p_forest", "_r.p_boosted", "_r.p_sequence", "_r.w_forest",
        "_r.w_boosted", "_r.w_sequence", "_r.fallback", "_r.p_final",
        ev.probability_signal(p).alias("signal"),
        F.when(p >= ev.BUY_THRESHOLD, F.lit("BUY")).when(p <= ev.SELL_THRESHOLD, F.lit("CLOSE"))
         .otherwise(F.lit("HOLD")).alias("band"))


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sizes, bounds and whether splits are ordered and purged enough."""
    df = split_scores(spark, data_dir)
    idx, sp = F.col("sample_idx"), F.col("split")
    agg = df.groupBy("symbol").agg(
        F.count_if(sp == "train").alias("n_train"), F.count_if(sp == "val").alias("n_val"),
        F.count_if(sp == "test").alias("n_test"),
        F.max(F.when(sp == "train", idx)).alias("train_max"),
        F.min(F.when(sp == "val", idx)).alias("val_min"),
        F.max(F.when(sp == "val", idx)).alias("val_max"),
        F.min(F.when(sp == "test", idx)).alias("test_min"))
    g1 = F.col("val_min") - F.col("train_max") - 1
    g2 = F.col("test_min") - F.col("val_max") - 1
    ordered = F.coalesce((F.col("train_max") < F.col("val_min")) & (F.col("val_max") < F.col("test_min")),
                         F.lit(False))
    gaps = F.coalesce((g1 >= ev.PURGE_GAP) & (g2 >= ev.PURGE_GAP), F.lit(False))
    return agg.select("symbol", *[F.col(c).cast("long").alias(c) for c in ["n_train", "n_val", "n_test"]],
                      "train_max", "val_min", "val_max", "test_min", g1.alias("gap_train_val"),
                      g2.alias("gap_val_test"), ordered.alias("ordered"), gaps.alias("gaps_ok"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views by name) stating what the
# queries above return; used by the test suite as an independent check.

SCORED_SQL_CTE = """
WITH s AS (
  SELECT DISTINCT symbol, bar_date, p_forest, p_boosted, coalesce(p_sequence, 0.5) AS p_sequence,
         direction, close FROM model_scores),
n AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_date) - 1 AS sample_idx,
             count(*) OVER (PARTITION BY symbol) AS n FROM s),
a AS (SELECT *, CAST(trunc(0.7::DOUBLE * (n - 28)) AS BIGINT) AS a_,
             CAST(trunc(0.15::DOUBLE * (n - 28)) AS BIGINT) AS ab FROM n),
sp AS (SELECT *, CASE WHEN sample_idx < a_ THEN 'train'
                      WHEN sample_idx >= a_ + 14 AND sample_idx < a_ + ab + 14 THEN 'val'
                      WHEN sample_idx >= a_ + ab + 28 THEN 'test' ELSE 'purged' END AS split,
              least(greatest(0.4 * p_forest + 0.4 * p_boosted + 0.2 * p_sequence, 0.0), 1.0) AS p_final
       FROM a)
"""

BLEND_SQL = SCORED_SQL_CTE + "SELECT symbol, bar_date, p_final FROM sp"

PROBABILITY_SIGNAL_SQL = SCORED_SQL_CTE + """
SELECT symbol, bar_date, p_final,
       CASE WHEN p_final > 0.55 THEN 'BUY' WHEN p_final < 0.45 THEN 'SELL' ELSE 'HOLD' END AS signal
FROM sp"""

PURGED_SPLIT_SQL = SCORED_SQL_CTE + "SELECT symbol, bar_date, sample_idx, split FROM sp"

CLASS_BALANCE_SQL = SCORED_SQL_CTE + """
, k AS (SELECT DISTINCT symbol FROM sp), ss AS (SELECT unnest(['train','val','test']) AS split)
SELECT k.symbol, ss.split,
       count(*) FILTER (WHERE sp.direction = 1) AS up, count(*) FILTER (WHERE sp.direction = 0) AS down,
       count(sp.symbol) AS total
FROM k CROSS JOIN ss LEFT JOIN sp ON sp.symbol = k.symbol AND sp.split = ss.split
GROUP BY k.symbol, ss.split"""

CLASS_WEIGHTS_SQL = SCORED_SQL_CTE + """
, t AS (SELECT symbol, count(*) AS total, count(*) FILTER (WHERE direction = 1) AS n_up,
               count(*) FILTER (WHERE direction = 0) AS n_down FROM sp WHERE split = 'train' GROUP BY symbol)
SELECT symbol, total, n_up, n_down, total / (2.0 * n_up + 1e-8) AS weight_up,
       total / (2.0 * n_down + 1e-8) AS weight_down,
       CASE WHEN n_up = 0 THEN 1.0 ELSE n_down::DOUBLE / n_up END AS pos_scale,
       least(greatest(n_down::DOUBLE / total, 0.3), 0.7) AS focal_alpha
FROM t"""

_LONG_SQL = """
, lg AS (
  SELECT symbol, bar_date, split, direction, 'forest' AS model, p_forest AS p FROM sp WHERE split <> 'purged'
  UNION ALL SELECT symbol, bar_date, split, direction, 'boosted', p_boosted FROM sp WHERE split <> 'purged'
  UNION ALL SELECT symbol, bar_date, split, direction, 'sequence', p_sequence FROM sp WHERE split <> 'purged'
  UNION ALL SELECT symbol, bar_date, split, direction, 'blend', p_final FROM sp WHERE split <> 'purged')
"""

DEGENERATE_CHECK_SQL = SCORED_SQL_CTE + _LONG_SQL + """
, g AS (SELECT symbol, split, model, count(*) AS rows, count(*) FILTER (WHERE p > 0.5) AS up
        FROM lg WHERE model <> 'blend' GROUP BY ALL)
SELECT symbol, split, model, rows, up::DOUBLE / rows AS up_share,
       (up = 0 OR up = rows OR up::DOUBLE / rows > 0.95 OR up::DOUBLE / rows < 1.0::DOUBLE - 0.95::DOUBLE)
         AS degenerate
FROM g"""

CLASSIFICATION_METRICS_SQL = SCORED_SQL_CTE + _LONG_SQL + """
, c AS (SELECT symbol, split, model,
          count(*) FILTER (WHERE p <= 0.5 AND direction = 0) AS tn,
          count(*) FILTER (WHERE p > 0.5 AND direction = 0) AS fp,
          count(*) FILTER (WHERE p <= 0.5 AND direction = 1) AS fn,
          count(*) FILTER (WHERE p > 0.5 AND direction = 1) AS tp,
          count(*) FILTER (WHERE direction = 0) AS support_0,
          count(*) FILTER (WHERE direction = 1) AS support_1,
          avg(CASE WHEN p > 0.5 THEN 1.0 ELSE 0.0 END) AS pred_up_share
        FROM lg GROUP BY ALL)
SELECT symbol, split, model, tn, fp, fn, tp, support_0, support_1,
       CASE WHEN tn + fp + fn + tp = 0 THEN 0.0 ELSE (tp + tn)::DOUBLE / (tn + fp + fn + tp) END AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1,
       pred_up_share
FROM c"""

PROBABILITY_ERROR_SQL = SCORED_SQL_CTE + _LONG_SQL + """
SELECT symbol, split, model, avg((p - direction) * (p - direction)) AS mse,
       sqrt(avg((p - direction) * (p - direction))) AS rmse, avg(abs(p - direction)) AS mae
FROM lg GROUP BY ALL"""

ROC_AUC_SQL = SCORED_SQL_CTE + _LONG_SQL + """
, per AS (SELECT symbol, split, model, p, count(*) FILTER (WHERE direction = 1) AS pos,
                 count(*) FILTER (WHERE direction = 0) AS neg FROM lg GROUP BY ALL),
cum AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY symbol, split, model ORDER BY p
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM per)
SELECT symbol, split, model, sum(pos)::BIGINT AS pos, sum(neg)::BIGINT AS neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + 0.5 * neg)) / (sum(pos)::DOUBLE * sum(neg)) END AS auc
FROM cum GROUP BY ALL"""

SIGNAL_DISTRIBUTION_SQL = SCORED_SQL_CTE + """
, sg AS (SELECT symbol, CASE WHEN p_final > 0.55 THEN 'BUY' WHEN p_final < 0.45 THEN 'SELL' ELSE 'HOLD' END AS signal FROM sp),
k AS (SELECT symbol, count(*) AS n FROM sg GROUP BY symbol), l AS (SELECT unnest(['BUY','SELL','HOLD']) AS signal)
SELECT k.symbol, l.signal, count(sg.symbol) AS count, count(sg.symbol)::DOUBLE / any_value(k.n) AS share
FROM k CROSS JOIN l LEFT JOIN sg ON sg.symbol = k.symbol AND sg.signal = l.signal GROUP BY k.symbol, l.signal"""

LEAKAGE_AUDIT_SQL = SCORED_SQL_CTE + """
, g AS (SELECT symbol, count(*) FILTER (WHERE split = 'train') AS n_train,
               count(*) FILTER (WHERE split = 'val') AS n_val, count(*) FILTER (WHERE split = 'test') AS n_test,
               max(sample_idx) FILTER (WHERE split = 'train') AS train_max,
               min(sample_idx) FILTER (WHERE split = 'val') AS val_min,
               max(sample_idx) FILTER (WHERE split = 'val') AS val_max,
               min(sample_idx) FILTER (WHERE split = 'test') AS test_min FROM sp GROUP BY symbol)
SELECT *, val_min - train_max - 1 AS gap_train_val, test_min - val_max - 1 AS gap_val_test,
       coalesce(train_max < val_min AND val_max < test_min, false) AS ordered,
       coalesce(val_min - train_max - 1 >= 14 AND test_min - val_max - 1 >= 14, false) AS gaps_ok
FROM g"""

ADAPTIVE_BLEND_SQL = SCORED_SQL_CTE + """
, m AS (SELECT symbol, split, count(*) FILTER (WHERE p_sequence > 0.5)::DOUBLE / count(*) AS up FROM sp GROUP BY ALL),
w AS (SELECT sp.*, greatest(m.up, 1.0 - m.up) >= 0.95 AS fallback FROM sp JOIN m USING (symbol, split)
      WHERE sp.split <> 'purged')
SELECT symbol, bar_date, split,
       CASE WHEN fallback THEN 0.5 ELSE 0.4 END AS w_forest, CASE WHEN fallback THEN 0.5 ELSE 0.4 END AS w_boosted,
       CASE WHEN fallback THEN 0.0 ELSE 0.2 END AS w_sequence, fallback,
       least(greatest(CASE WHEN fallback THEN 0.5 * p_forest + 0.5 * p_boosted + 0.0 * p_sequence
                           ELSE 0.4 * p_forest + 0.4 * p_boosted + 0.2 * p_sequence END, 0.0), 1.0) AS p_final
FROM w"""

TIERED_WEIGHTS_SQL = SCORED_SQL_CTE + """
, k AS (SELECT DISTINCT symbol FROM sp),
v AS (SELECT symbol, count(*) FILTER (WHERE p_sequence > 0.5 AND direction = 1) AS tp,
             count(*) FILTER (WHERE p_sequence > 0.5 AND direction = 0) AS fp,
             count(*) FILTER (WHERE p_sequence <= 0.5 AND direction = 1) AS fn
      FROM sp WHERE split = 'val' GROUP BY symbol),
f AS (SELECT k.symbol, coalesce(CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END, 0.0) AS f1
      FROM k LEFT JOIN v USING (symbol))
SELECT symbol, f1 AS seq_val_f1,
       CASE WHEN f1 > 0.4 THEN 0.4 WHEN f1 > 0 THEN 0.45 ELSE 0.5 END AS w_forest,
       CASE WHEN f1 > 0.4 THEN 0.4 WHEN f1 > 0 THEN 0.45 ELSE 0.5 END AS w_boosted,
       CASE WHEN f1 > 0.4 THEN 0.2 WHEN f1 > 0 THEN 0.1 ELSE 0.0 END AS w_sequence
FROM f"""
