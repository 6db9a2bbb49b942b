"""Stored tables: locations and typed reads.

A data folder holds one Parquet table per name (``<dir>/<name>.parquet``).
Reads are lazy; Catalyst prunes columns and pushes filters into the scans.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.session import ensure_conf

TABLES = ["coins", "bars", "kline_pages", "ticker_payloads", "gecko_payloads",
          "price_snapshots", "market_data", "fetch_log", "model_scores", "stored_signals"]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table from ``data_dir``."""
    ensure_conf(spark)
    return spark.read.parquet(table_path(data_dir, name))


# Largest dimension table (rows) that may be copied to every task of a join.
BROADCAST_MAX_ROWS = 100_000


def small_dimension(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The size is checked with a bounded count (it stops after ``max_rows + 1``
    rows); a larger table is returned unmarked, so the join shuffles both
    sides on the key instead of copying the table to every task.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
