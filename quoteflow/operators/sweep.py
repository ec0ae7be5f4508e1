"""Backtests of the trading rules under several settings at once."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.expressions import finite
from quoteflow.operators.signals import decision_signal
from quoteflow.operators.trades import signal_trades

#: What the labels and stops of a setting are computed from.
SWEEP_COLUMNS = ["symbol", "event_ts", "close", "bandwidth", "rsi", "z_score", "macd_hist", "slope", "atr"]


def rule_sweep(
    indicators: DataFrame,
    squeeze_limits: Sequence[float],
    stop_atrs: Sequence[float],
    split: dt.datetime,
    rows_per_block: int | None = None,
) -> DataFrame:
    """Closed trades per symbol, setting and period: their number, stops, wins and mean return.

    A setting pairs a squeeze limit with a stop distance in average true ranges. Trades that end before
    ``split`` are ``past``, all others ``later``. ``indicators`` (:data:`SWEEP_COLUMNS`) is read several
    times, so it should be a stored table.
    """
    settings = F.array(
        *[F.struct(F.lit(float(q)).alias("squeeze_limit"), F.lit(float(s)).alias("stop_atrs")) for q in squeeze_limits for s in stop_atrs]
    )
    rows = indicators.select(*SWEEP_COLUMNS, F.posexplode(settings).alias("_n", "_setting"))
    measures = [F.col(c) for c in ("bandwidth", "rsi", "z_score", "macd_hist", "slope")]
    stop = F.col("_setting.stop_atrs") * F.col("atr")
    # All settings run in one pass: each symbol becomes one series per setting, named "number:symbol".
    labelled = rows.select(
        F.concat_ws(":", "_n", "symbol").alias("symbol"),
        "event_ts",
        "close",
        decision_signal(*measures, F.col("_setting.squeeze_limit")).alias("decision_signal"),
        finite(F.col("close") - stop).alias("stop_long"),
        finite(F.col("close") + stop).alias("stop_short"),
    )
    closed = signal_trades(labelled, rows_per_block).where(F.col("exit_ts").isNotNull())
    number = F.substring_index("symbol", ":", 1)
    return (
        closed.select(
            F.col("symbol").substr(F.length(number) + 2, F.length("symbol")).alias("symbol"),
            F.get(settings, number.cast("int")).alias("_setting"),
            F.when(F.col("exit_ts") < F.lit(split), "past").otherwise("later").alias("period"),
            "exit_reason",
            "trade_return",
        )
        .groupBy("symbol", "_setting.squeeze_limit", "_setting.stop_atrs", "period")
        .agg(
            F.count("*").alias("trades"),
            F.count_if(F.col("exit_reason") == "STOP").alias("stops"),
            F.count_if(F.col("trade_return") > 0).alias("wins"),
            F.avg("trade_return").alias("mean_return"),
        )
    )
