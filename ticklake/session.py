"""Session settings the engine relies on."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job expects: UTC session time, adaptive execution (runtime
# broadcast of small carry tables, partition coalescing, skew splitting).
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "ticklake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the engine's settings."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(SESSION_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_conf(spark)
    return spark


def ensure_conf(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; bar times are UTC instants."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    A cluster names it in ``spark.checkpoint.dir``.  Only a local session, whose
    driver and executors are one process, gets a scratch folder when it is unset;
    elsewhere that is an error, as executors would not see a folder of the driver.
    """
    context = spark.sparkContext
    current = context.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current and re.fullmatch(r"local(\[.*\])?", context.master):
            current = tempfile.mkdtemp(prefix="ticklake-ckpt-")
        if not current:
            raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
        context.setCheckpointDir(current)
        current = context.getCheckpointDir()
    return current


def job_folder(spark: SparkSession, name: str, given: str | None = None) -> str:
    """The folder that a job writes to: the given one, or a new one in the shared folder."""
    return given or os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")
