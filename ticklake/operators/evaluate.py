"""Blending, splits and evaluation of per-day model probabilities.

Input is a score table with one row per (symbol, bar_date): the three member
probabilities (forest, boosted trees, sequence network), the observed
direction label (1 up, 0 down) and the close.  Everything here is a lazy plan
of partial aggregations keyed by (symbol, split, model); no step collects a
group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.numeric import div
from ticklake.operators.series import ROW, number_rows, time_bucket

MEMBERS = ["forest", "boosted", "sequence"]
DEFAULT_WEIGHTS = (0.4, 0.4, 0.2)
PURGE_GAP = 14
TRAIN_RATIO = 0.7
VAL_RATIO = 0.15
SPLITS = ["train", "val", "test"]
# Candidate blend weights (forest, boosted, sequence), in order of preference on ties.
WEIGHT_CONFIGS = [(0.45, 0.45, 0.1), (0.4, 0.4, 0.2), (0.5, 0.5, 0.0)]
NO_SEQUENCE_WEIGHTS = (0.5, 0.5, 0.0)
DEGENERATE_SHARE = 0.95
BUY_THRESHOLD, SELL_THRESHOLD = 0.55, 0.45


def collapse_scores(scores: DataFrame) -> DataFrame:
    """One row per (symbol, bar_date); a missing sequence score counts as 0.5."""
    df = scores.dropDuplicates(["symbol", "bar_date"])
    return df.withColumn("p_sequence", F.coalesce(F.col("p_sequence"), F.lit(0.5)))


def split_bounds(n) -> dict:
    """Split bounds of ``n`` ordered samples as columns (double arithmetic)."""
    g = F.lit(PURGE_GAP)
    u = n - 2 * g
    a = (F.lit(TRAIN_RATIO) * u.cast("double")).cast("long")
    b = a + (F.lit(VAL_RATIO) * u.cast("double")).cast("long")
    return {"a": a, "b": b, "g": g}


def split_label(idx, n) -> F.Column:
    s = split_bounds(n)
    a, b, g = s["a"], s["b"], s["g"]
    return (F.when(idx < a, F.lit("train"))
             .when((idx >= a + g) & (idx < b + g), F.lit("val"))
             .when(idx >= b + 2 * g, F.lit("test"))
             .otherwise(F.lit("purged")))


def purged_split(scores: DataFrame, collapsed: bool = False) -> DataFrame:
    """Add ``sample_idx`` (0-based by bar_date per symbol) and ``split``.

    With g = 14, u = n - 2g, a = int(0.7u), b = a + int(0.15u): train [0, a),
    val [a+g, b+g), test [b+2g, n); rows in the gaps are ``purged``.
    """
    df = scores if collapsed else collapse_scores(scores)
    days = F.datediff(F.col("bar_date"), F.lit("1970-01-01").cast("date"))
    numbered = number_rows(df.withColumn("_day", days), ["symbol"], "_day",
                           time_bucket("_day", 1024))
    counts = df.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    out = numbered.join(counts, "symbol")
    return (out.withColumn("sample_idx", F.col(ROW))
               .withColumn("split", split_label(F.col(ROW), F.col("_n")))
               .drop(ROW, "_day", "_n"))


def normalise_weights(w_forest: float, w_boosted: float, w_sequence: float):
    total = w_forest + w_boosted + w_sequence
    if abs(total - 1.0) > 1e-6:
        if total <= 0:
            raise ValueError("blend weights must sum to a positive value")
        return w_forest / total, w_boosted / total, w_sequence / total
    return w_forest, w_boosted, w_sequence


def blend_expr(wf, wb, ws) -> F.Column:
    """Weighted sum of the member probabilities, clipped to [0, 1]."""
    def lit(w):
        return w if isinstance(w, F.Column) else F.lit(float(w))
    p = (lit(wf) * F.col("p_forest") + lit(wb) * F.col("p_boosted")
         + lit(ws) * F.col("p_sequence"))
    return F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))


def blend(scores: DataFrame, weights=DEFAULT_WEIGHTS) -> DataFrame:
    wf, wb, ws = normalise_weights(*weights)
    return scores.withColumn("p_final", blend_expr(wf, wb, ws))


def probability_signal(p, buy: float = BUY_THRESHOLD, sell: float = SELL_THRESHOLD) -> F.Column:
    """BUY strictly above ``buy``, SELL strictly below ``sell``, else HOLD."""
    if not buy > sell:
        raise ValueError("buy threshold must exceed sell threshold")
    p = F.col(p) if isinstance(p, str) else p
    return (F.when(p > buy, F.lit("BUY")).when(p < sell, F.lit("SELL"))
             .otherwise(F.lit("HOLD")))


def long_scores(split_scores: DataFrame, models: dict) -> DataFrame:
    """Unpivot to one row per (symbol, bar_date, model) with column ``p``.

    ``models`` maps a model name to its probability column expression.
    """
    entries = [F.struct(F.lit(name).alias("model"), expr.alias("p"))
               for name, expr in models.items()]
    keep = [c for c in split_scores.columns]
    exploded = split_scores.select(*keep, F.explode(F.array(*entries)).alias("_m"))
    return exploded.select(*keep, F.col("_m.model").alias("model"), F.col("_m.p").alias("p"))


def member_models(weights=DEFAULT_WEIGHTS, with_blend: bool = True) -> dict:
    models = {"forest": F.col("p_forest"), "boosted": F.col("p_boosted"),
              "sequence": F.col("p_sequence")}
    if with_blend:
        models["blend"] = blend_expr(*normalise_weights(*weights))
    return models


def confusion(pred_up, label="direction") -> list:
    """Aggregates for a confusion matrix of class 1 against ``label``."""
    y = F.col(label)
    return [
        F.count_if(~pred_up & (y == 0)).alias("tn"),
        F.count_if(pred_up & (y == 0)).alias("fp"),
        F.count_if(~pred_up & (y == 1)).alias("fn"),
        F.count_if(pred_up & (y == 1)).alias("tp"),
    ]


def rates(prefix: str = "") -> dict:
    """Accuracy, precision, recall and F1 from tn/fp/fn/tp columns; 0/0 is 0."""
    tn, fp, fn, tp = (F.col(prefix + c).cast("double") for c in ["tn", "fp", "fn", "tp"])
    zero = F.lit(0.0)
    return {
        "accuracy": F.coalesce(div(tp + tn, tn + fp + fn + tp), zero),
        "precision": F.coalesce(div(tp, tp + fp), zero),
        "recall": F.coalesce(div(tp, tp + fn), zero),
        "f1": F.coalesce(div(F.lit(2.0) * tp, F.lit(2.0) * tp + fp + fn), zero),
    }


def classification_metrics(long: DataFrame, keys, cut: float = 0.5,
                           inclusive: bool = False) -> DataFrame:
    """Confusion counts, supports, rates and predicted-up share per group."""
    p = F.col("p")
    pred = (p >= cut) if inclusive else (p > cut)
    agg = long.groupBy(*keys).agg(
        *confusion(pred),
        F.count_if(F.col("direction") == 0).alias("support_0"),
        F.count_if(F.col("direction") == 1).alias("support_1"),
        F.avg(pred.cast("double")).alias("pred_up_share"),
    )
    return agg.withColumns(rates())


def roc_auc(long: DataFrame, keys) -> DataFrame:
    """Mann-Whitney AUC per group: P(p_up-row > p_down-row), ties half.

    Rows are first reduced to (group, score) counts with partial aggregation;
    the running count of negatives below each score uses a frame partitioned by
    group and a coarse score bucket plus a small per-bucket prefix table, so no
    group is sorted in one task.
    """
    keys = list(keys)
    y = F.col("direction")
    per = long.groupBy(*keys, "p").agg(F.count_if(y == 1).alias("_pos"),
                                       F.count_if(y == 0).alias("_neg"))
    per = per.withColumn("_bkt", F.floor(F.col("p") * 4096).cast("long"))
    wb = Window.partitionBy(*keys, "_bkt").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    per = per.withColumn("_neg_below_local", F.coalesce(F.sum("_neg").over(wb), F.lit(0)))
    bk = per.groupBy(*keys, "_bkt").agg(F.sum("_neg").alias("_bneg"))
    wk = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    bk = bk.select(*keys, "_bkt", F.coalesce(F.sum("_bneg").over(wk), F.lit(0)).alias("_neg_prior"))
    per = per.join(bk, [*keys, "_bkt"])
    credit = F.col("_pos").cast("double") * (
        (F.col("_neg_prior") + F.col("_neg_below_local")).cast("double")
        + F.lit(0.5) * F.col("_neg").cast("double"))
    agg = per.groupBy(*keys).agg(F.sum("_pos").alias("pos"), F.sum("_neg").alias("neg"),
                                 F.sum(credit).alias("_credit"))
    auc = F.when((F.col("pos") > 0) & (F.col("neg") > 0),
                 F.col("_credit") / (F.col("pos").cast("double") * F.col("neg").cast("double")))
    return agg.select(*keys, F.col("pos").cast("long").alias("pos"),
                      F.col("neg").cast("long").alias("neg"), auc.alias("auc"))


def degenerate_flags(long: DataFrame, keys, share: float = DEGENERATE_SHARE) -> DataFrame:
    """Rows, share of p > 0.5 and whether predictions are (almost) one class."""
    up = F.col("p") > 0.5
    agg = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                                  F.count_if(up).alias("_up"))
    up_share = F.col("_up").cast("double") / F.col("rows").cast("double")
    one_class = (F.col("_up") == 0) | (F.col("_up") == F.col("rows"))
    deg = one_class | (up_share > share) | (up_share < F.lit(1.0) - F.lit(share))
    return agg.select(*keys, F.col("rows").cast("long").alias("rows"),
                      up_share.alias("up_share"), deg.alias("degenerate"))
