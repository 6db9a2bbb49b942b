"""A meta-model over two networks and two tree models."""

from __future__ import annotations

import os
import uuid

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.operators import dataset as ds
from ticklake.operators import evaluate as ev
from ticklake.operators.series import ROW, materialize, number_rows, time_bucket
from ticklake.plans.models import SEED, in_key_order, p_up
from ticklake.plans.scores import class_rows, split_scores
from ticklake.session import checkpoint_dir
from ticklake.sources.tables import read_table

KEY = ["symbol", "bar_date"]
MEMBER_COLUMNS = ["p_sequence", "p_gru", "p_forest", "p_boosted"]
STACK_COLUMNS = [*MEMBER_COLUMNS, "net_mean", "net_gap", "tree_mean", "tree_gap", "all_mean", "all_sd"]


def stacking_rows(split: DataFrame, scores: DataFrame, second_network: DataFrame) -> DataFrame:
    """The split days that both networks have scored, with ten meta-features.

    These are the four probabilities, the mean and absolute gap of each pair, and the mean
    and population deviation of all four.  Days without a score of either network are left
    out, never filled; repeated rows count once.
    """
    networks = scores.where("p_sequence is not null").select(KEY).distinct().join(
        second_network.where("p_gru is not null").dropDuplicates(KEY).select(*KEY, "p_gru"), KEY)
    a, b, c, d = (F.col(x) for x in MEMBER_COLUMNS)
    mean = (a + b + c + d) / 4.0
    return split.join(networks, KEY).withColumns({
        "net_mean": (a + b) / 2.0, "net_gap": F.abs(a - b), "tree_mean": (c + d) / 2.0, "tree_gap": F.abs(c - d),
        "all_mean": mean, "all_sd": F.sqrt(sum((x - mean) ** 2 for x in (a, b, c, d)) / 4.0)})


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return stacking_rows(split_scores(spark, data_dir), read_table(spark, data_dir, "model_scores"), read_table(spark, data_dir, "gru_scores"))


def stacking_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The meta-features of every day that both networks have scored."""
    return _rows(spark, data_dir).select(*KEY, "split", *STACK_COLUMNS, "direction")


def _vectors(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"x": array_to_vector(F.array(*STACK_COLUMNS)), "label": F.col("direction").cast("double")})


def fit_stacker(rows: DataFrame):
    """Boosted trees on the later half of each symbol's train rows; 15% of those decide when to stop."""
    days = F.datediff("bar_date", F.lit("1970-01-01").cast("date"))
    train = number_rows(rows.where(F.col("split") == "train").withColumn("_day", days), ["symbol"], "_day", time_bucket("_day", 1024))
    counts = train.groupBy("symbol").agg(F.count("*").alias("_n"))
    later = train.join(counts, "symbol").where(F.col(ROW) >= F.floor(F.col("_n") / 2)).withColumn(
        "_val", ds.uniform(F.col("symbol"), F.col("bar_date"), seed=SEED) < 0.15)
    trees = GBTClassifier(featuresCol="x", labelCol="label", maxIter=200, maxDepth=2, stepSize=0.05, subsamplingRate=0.7,
                          minInstancesPerNode=10, validationIndicatorCol="_val", validationTol=0.001, seed=SEED)
    return trees.fit(materialize(in_key_order(_vectors(later), "bar_date")))


def train_stacker(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit and save the meta-model; its probability of a rise on validation and test days."""
    rows = materialize(_rows(spark, data_dir))
    model = fit_stacker(rows)
    model.write().save(model_path or os.path.join(checkpoint_dir(spark), "models", f"stacker-{uuid.uuid4().hex}"))
    return p_up(model.transform(_vectors(rows.where(F.col("split").isin("val", "test"))))).select(*KEY, "split", "p_up")


def stacked_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The meta-model beside the weighted blend on every test day that both networks have scored.

    Under ``out_dir``, by default a new folder in the session's shared folder, the job writes
    the model (``model``), accuracy, F1 and AUC per symbol (``metrics``) and the report by
    class (``classes``) of both.
    """
    out_dir = out_dir or os.path.join(checkpoint_dir(spark), f"stacked-{uuid.uuid4().hex}")
    rows = materialize(_rows(spark, data_dir))
    model = fit_stacker(rows)
    model.write().save(os.path.join(out_dir, "model"))
    test = p_up(model.transform(_vectors(rows.where(F.col("split") == "test")))).withColumnRenamed("p_up", "p_stack")
    test = materialize(test.withColumn("p_blend", ev.member_models()["blend"]).select(
        *KEY, "direction", *STACK_COLUMNS, "p_stack", "p_blend"))
    long, keys = ev.long_scores(test, {"stack": F.col("p_stack"), "blend": F.col("p_blend")}), ["symbol", "model"]
    metrics = ev.classification_metrics(long, keys).select(*keys, "accuracy", "f1").join(ev.roc_auc(long, keys).select(*keys, "auc"), keys)
    metrics.write.json(os.path.join(out_dir, "metrics"))
    class_rows(long, keys).write.json(os.path.join(out_dir, "classes"))
    return test
