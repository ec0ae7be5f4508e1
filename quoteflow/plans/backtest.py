"""Looking back honestly: what the cleaned table held at any instant, and what labels and features were worth."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.operators import forecast, history, risk, sweep, trades
from quoteflow.plans.gold import source_indicators
from quoteflow.plans.silver import raw_snapshots, silver_in_run
from quoteflow.workspace import new_run_dir

LOG = logging.getLogger(__name__)

#: The forecast learns from what was known before this instant.
FORECAST_SPLIT = dt.datetime(2026, 5, 25, tzinfo=dt.timezone.utc)

#: Settings that the rule sweep compares: band widths that count as a squeeze, and stop distances in
#: average true ranges. Trades that end before the split are the past that a setting is chosen on.
SQUEEZE_LIMITS = (0.0, 0.01, 0.05)
STOP_ATRS = (0.5, 1.0, 2.0)
SWEEP_SPLIT = FORECAST_SPLIT


def silver_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every state each cleaned quote has been in, with the time from which and up to which it held."""
    return history.quote_history(raw_snapshots(spark, source_dir))


def signal_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trades that the trading labels call for, with their stops and returns."""
    path = f"{new_run_dir(spark, 'signal_trades')}/signals"
    columns = ["symbol", "event_ts", "close", "decision_signal", "stop_long", "stop_short"]
    source_indicators(spark, source_dir, "signal_trades").select(columns).write.parquet(path)
    return trades.signal_trades(spark.read.parquet(path))


def rule_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the trading rules would have done per symbol under each setting, on past and on later ticks."""
    path = f"{new_run_dir(spark, 'rule_sweep')}/indicators"
    source_indicators(spark, source_dir, "rule_sweep").select(sweep.SWEEP_COLUMNS).write.parquet(path)
    return sweep.rule_sweep(spark.read.parquet(path), SQUEEZE_LIMITS, STOP_ATRS, SWEEP_SPLIT)


def risk_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per symbol: its swings, its worst fall from a peak, and how closely it follows the reference coin."""
    run_dir, silver = silver_in_run(spark, source_dir, "risk_report")
    usable = F.col("event_ts").isNotNull() & (F.abs("close") < float("inf"))
    ticks = silver.where(usable).select("symbol", "event_ts", "close")
    risk.with_reference_price(ticks).write.parquet(f"{run_dir}/ticks")
    return risk.risk_report(spark.read.parquet(f"{run_dir}/ticks"))


def next_return_forecast(spark: SparkSession, source_dir: str, split: dt.datetime = FORECAST_SPLIT) -> DataFrame:
    """Fit on what was known before ``split``, then forecast the next return of every later row.

    The coefficients and the errors on unseen rows are stored beside the forecasts.
    """
    run_dir = new_run_dir(spark, "next_return_forecast")
    features = forecast.return_features(source_indicators(spark, source_dir, "next_return_forecast"))
    features.write.parquet(f"{run_dir}/features")
    features = spark.read.parquet(f"{run_dir}/features")
    model = forecast.fit_returns(features, split)
    spark.createDataFrame(list((model or {}).items()), "name string, coefficient double").coalesce(1).write.parquet(f"{run_dir}/model")
    forecast.forecast_returns(features, model, split).write.parquet(f"{run_dir}/forecasts")
    forecasts = spark.read.parquet(f"{run_dir}/forecasts")
    errors = forecast.forecast_errors(forecasts)
    errors.coalesce(1).write.parquet(f"{run_dir}/errors")
    LOG.info("forecast errors: %s", spark.read.parquet(f"{run_dir}/errors").first())
    return forecasts
