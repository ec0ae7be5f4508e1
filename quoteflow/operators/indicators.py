"""Per-symbol technical indicators over row-counted frames.

Frames count rows, not time: an n-row frame is the current row and up to n-1 rows before it,
fewer at the start of a series, and time gaps are ignored. Aggregates skip NULLs. Any
non-finite intermediate value (NaN, +/-infinity) becomes NULL before it feeds a later value.

Everything is computed per block ``(symbol, _tgt)`` in the order ``(_day, event_ts)``: one shuffle
and one sort serve every indicator, and a busy symbol is spread over many blocks (see
:mod:`quoteflow.operators.blocks`). The longest look-back is the 200-row average, so each
block carries the 199 rows before it.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quoteflow.functions.expressions import finite
from quoteflow.operators.blocks import DEFAULT_ROWS_PER_BLOCK, with_lookback

if TYPE_CHECKING:
    import pyarrow as pa

# Frame lengths, in rows.
FAST_MA = 12
SLOW_MA = 26
LONG_MA = 200
BAND_ROWS = 20
BAND_WIDTH_SD = 2.0
RSI_ROWS = 14
ATR_ROWS = 14
ATR_STOP_MULTIPLE = 2.0
SIGNAL_ROWS = 9
TREND_ROWS = 20
VOLUME_ROWS = 20

LOOKBACK = LONG_MA - 1

SERIES_COLUMNS = ["symbol", "event_ts", "event_date", "close", "high", "low", "volume"]


def _day_running() -> Window:
    """From the first row of the row's day (within its block) to the row."""
    return (
        Window.partitionBy("symbol", "_tgt", "_day")
        .orderBy("event_ts")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


#: What :func:`block_measures` adds to each row.
MEASURES = [
    "prev_close", "gain", "loss", "true_range", "sma_12", "sma_20", "sma_26", "sma_200", "stddev_20",
    "macd", "macd_signal", "macd_hist", "vwap", "atr", "stop_long", "stop_short", "rsi", "upper", "lower",
    "bandwidth", "z_score", "relative_volume", "dist_ma200_pct", "slope", "r2", "intercept", "projection",
    "_return",
]


def block_measures() -> Callable[[pa.Table], pa.Table]:
    """The function that computes the indicators of one block, for ``applyInArrow``.

    A sliding window in Spark aggregates the whole frame anew for every row and every aggregate. Here
    each of a frame's positions is added for all rows at once, oldest first, so nothing is carried from
    one frame to the next and an infinite value affects only the frames that hold it. NaN stands for
    NULL. It is a closure, so workers need nothing but numpy and pyarrow.
    """
    import numpy as np
    import pyarrow as pa

    def finite(x):
        return np.where(np.isfinite(x), x, np.nan)

    def before(x, k, missing=np.nan):
        # The value k rows earlier.
        return np.concatenate([np.full(min(k, len(x)), missing), x[: max(len(x) - k, 0)]])

    def total(x, n):
        # Sum and number of the values in each n-row frame.
        held = ~np.isnan(x)
        values, ends = np.where(held, x, 0.0), np.cumsum(held)
        out = np.zeros(len(x))
        for k in range(min(n, len(x)) - 1, -1, -1):
            out[k:] += values[: len(x) - k]
        return out, ends - before(ends, n, 0)

    def mean(x, n):
        out, count = total(x, n)
        return finite(out / count)

    def moments(x, y, n):
        # Squared deviations of y, its products with those of x, and the number of values per frame.
        count, mean_x, mean_y, squares, products = (np.zeros(len(y)) for _ in range(5))
        held = ~np.isnan(y)
        for k in range(min(n, len(y)) - 1, -1, -1):
            now = slice(k, None)
            use, a, b = held[: len(y) - k], x[: len(y) - k], y[: len(y) - k]
            more = count[now] + 1
            dx, dy = a - mean_x[now], b - mean_y[now]
            new_x, new_y = mean_x[now] + dx / more, mean_y[now] + dy / more
            for old, new in (
                (squares, squares[now] + dy * (dy - dy / more)),
                (products, products[now] + dx * (b - new_y)),
                (mean_x, new_x),
                (mean_y, new_y),
                (count, more),
            ):
                np.copyto(old[now], new, where=use)
        return squares, products, count

    def measures(block: pa.Table) -> pa.Table:
        block = block.sort_by("event_ts")
        names = ("close", "high", "low", "volume", "tick_index", "_sum_pv", "_sum_v")
        close, high, low, volume, tick, day_pv, day_v = (block[c].cast("float64").to_numpy() for c in names)
        position = np.arange(1.0, len(close) + 1)
        found = {}
        with np.errstate(all="ignore"):
            # Row-local differences and frames of close, volume and the tick index.
            found["prev_close"] = prev = before(close, 1)
            change = finite(close - prev)
            found["gain"] = gain = np.where(change > 0, change, 0.0)
            found["loss"] = loss = np.where(change < 0, -change, 0.0)
            ranges = [finite(high - low), finite(np.abs(high - prev)), finite(np.abs(low - prev))]
            found["true_range"] = true_range = np.maximum(np.maximum(ranges[0], ranges[1]), ranges[2])
            found["vwap"] = finite(day_pv / day_v)
            sum_20, values = total(close, BAND_ROWS)
            sum_20 = np.where(values > 0, sum_20, np.nan)
            # The long frame is made of short ones.
            sum_200 = sum_20.copy()
            for k in range(BAND_ROWS, LONG_MA, BAND_ROWS):
                sum_200 += np.nan_to_num(before(sum_20, k), nan=0.0, posinf=np.inf, neginf=-np.inf)
            rows_20 = np.minimum(position, BAND_ROWS)
            found["sma_20"] = mid = finite(sum_20 / rows_20)
            found["sma_200"] = sma_200 = finite(sum_200 / np.minimum(position, LONG_MA))
            squares, products, count = moments(tick, close, BAND_ROWS)
            found["stddev_20"] = deviation = finite(np.where(count > 1, np.sqrt(squares / (count - 1)), np.nan))

            found["sma_12"], found["sma_26"] = mean(close, FAST_MA), mean(close, SLOW_MA)
            found["macd"] = macd = finite(found["sma_12"] - found["sma_26"])
            found["macd_signal"] = mean(macd, SIGNAL_ROWS)
            found["macd_hist"] = finite(macd - found["macd_signal"])
            strength = finite(mean(gain, RSI_ROWS) / mean(loss, RSI_ROWS))
            found["rsi"] = finite(100.0 - 100.0 / (1.0 + np.where(np.isnan(strength), 1.0, strength)))
            found["atr"] = atr = mean(true_range, ATR_ROWS)
            found["stop_long"] = finite(close - ATR_STOP_MULTIPLE * atr)
            found["stop_short"] = finite(close + ATR_STOP_MULTIPLE * atr)
            found["upper"] = finite(mid + BAND_WIDTH_SD * deviation)
            found["lower"] = finite(mid - BAND_WIDTH_SD * deviation)
            found["bandwidth"] = finite((found["upper"] - found["lower"]) / mid)
            found["z_score"] = finite((close - mid) / deviation)
            found["relative_volume"] = finite(volume / mean(volume, VOLUME_ROWS))
            found["dist_ma200_pct"] = finite(finite((close - sma_200) / sma_200) * 100.0)
            found["_return"] = finite(close / prev)

            # Ticks in a frame are consecutive integers, so their mean and variance are closed forms;
            # the population variance of close follows from the sample deviation.
            covariance = finite(products / count)
            tick_variance = (rows_20 * rows_20 - 1.0) / 12.0
            close_variance = finite(deviation * deviation * (rows_20 - 1.0) / rows_20)
            found["slope"] = slope = finite(covariance / tick_variance)
            # Floating-point noise can lift the squared correlation of a perfect line above 1.
            found["r2"] = np.minimum(finite(covariance * covariance / (tick_variance * close_variance)), 1.0)
            found["intercept"] = finite(mid - slope * (tick - (rows_20 - 1.0) / 2.0))
            # The line's value one tick on, from its mean: tick positions in the ten thousands would add noise.
            found["projection"] = finite(mid + slope * (rows_20 + 1.0) / 2.0)
        # Look-back copies have served their purpose.
        own = ~block["_is_ctx"].to_numpy()
        kept = block.drop_columns(["_tgt", "_is_ctx", "_sum_pv", "_sum_v"]).filter(pa.array(own))
        for name in MEASURES:
            kept = kept.append_column(name, pa.array(found[name][own], from_pandas=True))
        return kept

    return measures


def _null_aware_add(a: Column, b: Column) -> Column:
    """a + b where a NULL side counts as 0, NULL only when both are NULL (like SUM over both)."""
    return F.when(a.isNull() & b.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(a, F.lit(0.0)) + F.coalesce(b, F.lit(0.0))
    )


def indicator_frame(
    series: DataFrame,
    rows_per_block: int | None = DEFAULT_ROWS_PER_BLOCK,
    base: DataFrame | None = None,
) -> DataFrame:
    """Every intermediate indicator, unrounded, one row per input series row.

    ``series`` holds :data:`SERIES_COLUMNS` with ``event_ts`` unique per symbol and not NULL
    (see :func:`quoteflow.operators.cleanse.series_base`). ``base`` optionally gives, per symbol,
    how many earlier rows precede ``series``, so that tick indices stay global when only a tail
    of the history is passed in.
    """
    pv = finite(F.col("close") * F.col("volume"))
    framed = with_lookback(
        series.select(*SERIES_COLUMNS),
        "symbol",
        "event_ts",
        LOOKBACK,
        rows_per_block=rows_per_block,
        day_sums={"pv": pv, "v": F.col("volume")},
        base=base,
    )

    own = ~F.col("_is_ctx")
    rows = framed.select(
        *SERIES_COLUMNS,
        "_tgt",
        F.col("_tick").alias("tick_index"),
        "_is_ctx",
        _null_aware_add(F.col("_pre_pv"), F.sum(F.when(own, pv)).over(_day_running())).alias("_sum_pv"),
        _null_aware_add(F.col("_pre_v"), F.sum(F.when(own, F.col("volume"))).over(_day_running())).alias("_sum_v"),
    )
    kept = [rows.schema[c] for c in (*SERIES_COLUMNS, "tick_index")]
    schema = StructType(kept + [StructField(c, DoubleType()) for c in MEASURES])
    measured = rows.groupBy("symbol", "_tgt").applyInArrow(block_measures(), schema)
    return measured.withColumn("log_return", F.log("_return")).drop("_return")
