"""Backtests of probability signals (test split) and of daily rule signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.operators import evaluate as ev
from ticklake.operators import strategy as st
from ticklake.operators.series import materialize
from ticklake.operators.signals import signal_rows
from ticklake.plans.scores import split_scores
from ticklake.session import job_folder
from ticklake.sources.tables import read_table

KEYS = ["symbol"]


def test_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows per symbol with close and the default-blend probability signal."""
    df = split_scores(spark, data_dir).where(F.col("split") == "test")
    df = df.withColumn("p_final", ev.member_models()["blend"])
    return df.select("symbol", "bar_date", "close", ev.probability_signal("p_final").alias("signal"))


def simulation(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.simulate(test_signals(spark, data_dir), KEYS, "bar_date", "close", "signal")


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-or-flat position per test day from the probability signals."""
    return simulation(spark, data_dir).select("symbol", "bar_date", "step", "signal", "pos")


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marked-to-market equity (capital 10000, fee 0.001) per test day."""
    return simulation(spark, data_dir).select("symbol", "bar_date", "step", "pos", "equity")


def trade_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per position change with action, price and shares."""
    sim = simulation(spark, data_dir)
    return sim.where(F.col("action").isNotNull()).select(
        "symbol", "step", "bar_date", "action", "price", "shares")


def round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each CLOSE paired with its BUY; win before fees."""
    return st.round_trips(simulation(spark, data_dir), KEYS)


def drawdown_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running peak and percent drawdown of the strategy equity."""
    return simulation(spark, data_dir).select("symbol", "bar_date", "equity", "peak", "drawdown_pct")


def strategy_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final value, return, Sharpe, max drawdown, trades and win rate per symbol."""
    return st.strategy_metrics(simulation(spark, data_dir), KEYS)


def portfolio_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, Sharpe and negative max drawdown of the equity series."""
    return st.portfolio_metrics(simulation(spark, data_dir), KEYS)


def backtest_strategy(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Probability-signal strategy against buy-and-hold and cash per symbol.

    Equity curves and trade logs of all three, and the comparison, are written under ``out_dir``.
    """
    out_dir = job_folder(spark, "backtest", out_dir)
    signals = st.with_benchmarks(test_signals(spark, data_dir), KEYS, "bar_date", "signal")
    sim = materialize(st.simulate(signals, [*KEYS, "strategy"], "bar_date"))
    key = ["symbol", "strategy", "step", "bar_date"]
    sim.select(*key, "pos", "equity", "peak", "drawdown_pct").write.mode("overwrite").parquet(f"{out_dir}/equity")
    sim.where(F.col("action").isNotNull()).select(*key, "action", "price", "shares").write.mode("overwrite").parquet(f"{out_dir}/trades")
    st.compare_strategies(sim, KEYS).write.mode("overwrite").parquet(f"{out_dir}/comparison")
    return spark.read.parquet(f"{out_dir}/comparison")


def daily_rule_signals(spark: SparkSession, data_dir: str, interval: str = "1d") -> DataFrame:
    bars = read_table(spark, data_dir, "bars").where(F.col("interval") == interval)
    sig = signal_rows(bars)
    return sig.select("symbol", "open_time", "close", F.col("combined").alias("signal"))


def rule_signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined rule signal on daily bars against buy-and-hold and cash."""
    return st.benchmark_comparison(daily_rule_signals(spark, data_dir), KEYS, "open_time",
                                   "close", "signal")
