"""The predictions table: every model's daily up-or-down call, append only."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.operators import evaluate as ev
from ticklake.session import checkpoint_dir
from ticklake.sources import stores
from ticklake.sources.tables import read_table

PREDICTION_COLUMNS = ["symbol", "interval", "bar_date", "model_type", "prediction", "probability", "accuracy"]


def daily_predictions(scores: DataFrame) -> DataFrame:
    """One call per test day and model, with the model's accuracy on validation days.

    A day without a sequence score has no call of the sequence model; the blend
    counts it as 0.5.
    """
    known = scores.withColumn("_known", F.col("p_sequence").isNotNull())
    split = ev.purged_split(ev.collapse_scores(known), collapsed=True)
    long = ev.long_scores(split, ev.member_models())
    judged = ev.classification_metrics(long.where(F.col("split") == "val"), ["symbol", "model"]).select(
        "symbol", "model", "accuracy")
    test = long.where((F.col("split") == "test") & (F.col("_known") | (F.col("model") != "sequence")))
    return test.join(judged, ["symbol", "model"], "left").select(
        "symbol", F.lit("1d").alias("interval"), "bar_date", F.col("model").alias("model_type"),
        (F.col("p") > 0.5).cast("int").alias("prediction"), F.col("p").alias("probability"), "accuracy")


def newest_first(predictions: DataFrame) -> DataFrame:
    """Add ``recency``: 1 for the latest day of each (symbol, interval), ties by model.

    A series has a few rows per calendar day, so its window stays small.
    """
    order = Window.partitionBy("symbol", "interval").orderBy(F.desc("bar_date"), "model_type")
    return predictions.withColumn("recency", F.row_number().over(order).cast("long"))


def record_predictions(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Append the calls to the predictions table and return the appended rows.

    Without a ``table`` path a new table is made in the session's shared folder.
    """
    table = table or os.path.join(checkpoint_dir(spark), f"predictions-{uuid.uuid4().hex}")
    run = uuid.uuid4().hex
    rows = daily_predictions(read_table(spark, data_dir, "model_scores"))
    stores.append(rows.withColumns({"run_id": F.lit(run), "created_at": F.current_timestamp()}), table)
    return newest_first(spark.read.parquet(table).where(F.col("run_id") == run).select(*PREDICTION_COLUMNS))


def latest_predictions(spark: SparkSession, table: str, symbol: str, interval: str = "1d", n: int = 50) -> DataFrame:
    """The newest ``n`` predictions of one series, newest first."""
    rows = spark.read.parquet(table).where((F.col("symbol") == symbol) & (F.col("interval") == interval))
    return rows.orderBy(F.desc("bar_date"), F.desc("created_at"), "model_type").limit(n)
