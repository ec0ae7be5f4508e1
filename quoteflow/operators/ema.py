"""Exponential moving averages and the classic exponential MACD.

An EMA is recursive: each value depends on every earlier one, which no built-in window aggregate
expresses. The recursion is linear in the averages it starts from, though, so a series can be cut
into bounded time blocks (:mod:`quoteflow.operators.blocks`) without losing any of its past:

1. each block is summed up in one row: where its averages end when they start from zero, and how
   much of the starting averages is left at its end;
2. these rows, one per block, are chained per symbol into the averages each block starts from;
3. each block runs the plain recursion from there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.operators.blocks import DEFAULT_ROWS_PER_BLOCK, block_widths

FAST_SPAN = 12
SLOW_SPAN = 26
SIGNAL_SPAN = 9

EMA_SCHEMA = (
    "symbol string, event_ts timestamp, ema_12 double, ema_26 double, macd_ema double, "
    "signal_ema double, hist_ema double"
)
SUMMARY_SCHEMA = (
    "symbol string, _blk bigint, first_close double, fast double, slow double, signal double, "
    "fast_left double, slow_left double, signal_left double, "
    "signal_of_fast double, signal_of_slow double"
)
START_SCHEMA = "symbol string, _blk bigint, fast double, slow double, signal double"


def block_functions(fast_span: int, slow_span: int, signal_span: int) -> tuple[Callable, ...]:
    """The functions for the three steps, each for ``applyInPandas``.

    They are closures so that they are shipped to the Python workers by value and need nothing
    but numpy and pandas there.
    """
    import numpy as np
    import pandas as pd

    def finite(values):
        return values.where(np.isfinite(values))

    def ema(start, values, span):
        # Weight 2 / (span + 1) from ``start`` on, or from the first value if ``start`` is
        # missing; a missing value keeps the last average.
        series = pd.Series(np.concatenate([[start], values]), dtype="float64")
        return series.ewm(span=span, adjust=False, ignore_na=True).mean().to_numpy()[1:]

    def summary(key, pdf):
        close = finite(pdf.sort_values("event_ts")["close"].astype("float64"))
        values = close.dropna()
        steps = close.notna().cumsum().to_numpy()
        fast, slow = ema(0.0, close, fast_span), ema(0.0, close, slow_span)
        fast_left = (1 - 2 / (fast_span + 1)) ** steps
        slow_left = (1 - 2 / (slow_span + 1)) ** steps
        row = (
            values.iloc[0] if len(values) else None,
            fast[-1],
            slow[-1],
            ema(0.0, fast - slow, signal_span)[-1],
            fast_left[-1],
            slow_left[-1],
            (1 - 2 / (signal_span + 1)) ** len(close),
            ema(0.0, fast_left, signal_span)[-1],
            ema(0.0, slow_left, signal_span)[-1],
        )
        names = [f.split()[0] for f in SUMMARY_SCHEMA.split(", ")]
        return pd.DataFrame([(*key, *row)], columns=names)

    def starts(key, pdf):
        state, rows = None, []
        for b in pdf.sort_values("_blk").itertuples(index=False, name=None):
            blk, first, fast, slow, signal, f_left, s_left, g_left, g_fast, g_slow = b[1:]
            rows.append((*key, blk, *(state or (None, None, None))))
            if state is None:
                if first is None or np.isnan(first):
                    continue
                # Averages that start from the first value equal it after that value.
                state = (first, first, 0.0)
            f, s, g = state
            state = (
                fast + f_left * f,
                slow + s_left * s,
                signal + g_left * g + g_fast * f - g_slow * s,
            )
        return pd.DataFrame(rows, columns=["symbol", "_blk", "fast", "slow", "signal"])

    def averages(pdf):
        pdf = pdf.sort_values("event_ts")
        start = pdf[["fast", "slow", "signal"]].astype("float64").iloc[0]
        close = finite(pdf["close"].astype("float64"))
        fast = ema(start["fast"], close, fast_span)
        slow = ema(start["slow"], close, slow_span)
        macd = fast - slow
        signal = ema(start["signal"], macd, signal_span)
        return pd.DataFrame(
            {
                "symbol": pdf["symbol"].to_numpy(),
                "event_ts": pdf["event_ts"].to_numpy(),
                "ema_12": fast,
                "ema_26": slow,
                "macd_ema": macd,
                "signal_ema": signal,
                "hist_ema": macd - signal,
            }
        )

    return summary, starts, averages


def ema_frame(series: DataFrame, rows_per_block: int | None = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """ema_12, ema_26, macd_ema, signal_ema and hist_ema per (symbol, event_ts).

    A close that is missing or infinite leaves the averages as they are.
    """
    summary, starts, averages = block_functions(FAST_SPAN, SLOW_SPAN, SIGNAL_SPAN)
    widths = block_widths(series, "symbol", "event_ts", rows_per_block)
    block = F.floor(F.unix_seconds("event_ts") / F.col("_width")).alias("_blk")
    rows = series.join(widths, "symbol").select("symbol", "event_ts", "close", block)
    # Both steps over whole blocks read this one shuffle.
    partitions = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(partitions, "symbol", "_blk")
    summaries = rows.groupBy("symbol", "_blk").applyInPandas(summary, SUMMARY_SCHEMA)
    started = summaries.groupBy("symbol").applyInPandas(starts, START_SCHEMA)
    return (
        rows.join(started, ["symbol", "_blk"])
        .groupBy("symbol", "_blk")
        .applyInPandas(averages, EMA_SCHEMA)
    )
