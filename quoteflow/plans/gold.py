"""Indicator-table jobs: full rebuild, per-indicator views and date-range recomputation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.operators import cleanse, lookback
from quoteflow.operators.blocks import DEFAULT_ROWS_PER_BLOCK, MAX_BROADCAST_SYMBOLS, checked_broadcast
from quoteflow.operators.ema import ema_frame
from quoteflow.operators.indicators import LOOKBACK, indicator_frame
from quoteflow.operators.signals import gold_projection, with_labels
from quoteflow.plans.silver import materialized_silver, silver_in_run
from quoteflow.schema import GOLD_COLUMN_NAMES, GOLD_DESCRIPTION
from quoteflow.sources.tables import date_clustered_write, stored, table_replace, write_description


def labelled_indicators(
    silver: DataFrame, rows_per_block: int | None = DEFAULT_ROWS_PER_BLOCK
) -> DataFrame:
    """Unrounded indicators, labels and summary for every timed cleaned row."""
    return with_labels(indicator_frame(cleanse.series_base(silver), rows_per_block))


def gold_rows(silver: DataFrame, rows_per_block: int | None = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """The indicator table (21 columns) plus ``event_date`` for partitioning."""
    return gold_projection(labelled_indicators(silver, rows_per_block), keep=["event_date"])


def write_gold(spark: SparkSession, gold: DataFrame, path: str) -> DataFrame:
    """Replace the indicator table at ``path`` and return it as read back."""
    table_replace(spark, gold, path, GOLD_DESCRIPTION)
    return spark.read.parquet(path).select(*GOLD_COLUMN_NAMES, "event_date")


def source_indicators(spark: SparkSession, source_dir: str, job: str) -> DataFrame:
    """Labelled indicators over the cleaned table rebuilt from ``source_dir``."""
    return labelled_indicators(materialized_silver(spark, source_dir, job))


def gold_table(spark: SparkSession, source_dir: str, job: str) -> DataFrame:
    """Rebuild cleaned and indicator tables from ``source_dir`` and read the indicators back."""
    run_dir, silver = silver_in_run(spark, source_dir, job)
    return write_gold(spark, gold_rows(silver), f"{run_dir}/gold")


def gold_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the indicator table whole from the cleaned table; returns its 21 columns."""
    return gold_table(spark, source_dir, "gold_rebuild").select(*GOLD_COLUMN_NAMES)


def _series_view(job: str, *cols: str):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return source_indicators(spark, source_dir, job).select("symbol", "event_ts", *cols)

    run.__name__ = job
    return run


prev_close = _series_view("prev_close", "close", "prev_close")
prev_close.__doc__ = "Previous tick's close per quote, across days."
tick_index = _series_view("tick_index", "tick_index")
tick_index.__doc__ = "1-based position of each quote in its symbol's series."
sma = _series_view("sma", "sma_12", "sma_20", "sma_26", "sma_200")
sma.__doc__ = "Simple moving averages of close over 12, 20, 26 and 200 ticks."
rolling_stddev = _series_view("rolling_stddev", "stddev_20")
rolling_stddev.__doc__ = "Sample standard deviation of close over 20 ticks."
gain_loss = _series_view("gain_loss", "gain", "loss")
gain_loss.__doc__ = "Tick change split into non-negative gain and loss."
macd_line = _series_view("macd_line", "macd")
macd_line.__doc__ = "12-tick minus 26-tick simple moving average."
macd_signal = _series_view("macd_signal", "macd", "macd_signal")
macd_signal.__doc__ = "MACD line and its 9-tick simple mean."
macd_histogram = _series_view("macd_histogram", "macd_hist")
macd_histogram.__doc__ = "MACD line minus its signal line."
true_range = _series_view("true_range", "true_range")
true_range.__doc__ = "True range from day high, day low and previous close."
atr = _series_view("atr", "atr")
atr.__doc__ = "Simple mean of the true range over 14 ticks."
trend_slope = _series_view("trend_slope", "slope")
trend_slope.__doc__ = "Rolling 20-tick least-squares slope of close on tick position."
trend_r2 = _series_view("trend_r2", "r2")
trend_r2.__doc__ = "Squared correlation of close with tick position over 20 ticks."
trend_intercept = _series_view("trend_intercept", "intercept")
trend_intercept.__doc__ = "Intercept of the rolling 20-tick regression line."


def daily_vwap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running volume-weighted average price per symbol, restarting each UTC day."""
    return source_indicators(spark, source_dir, "daily_vwap").select(
        "symbol", "event_ts", "vwap"
    )


def rsi(spark: SparkSession, source_dir: str) -> DataFrame:
    """14-tick RSI with simple means; a frame without losses gives 50."""
    return source_indicators(spark, source_dir, "rsi").select("symbol", "event_ts", "rsi")


def bollinger_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """20-tick mean of close plus and minus two sample standard deviations."""
    return source_indicators(spark, source_dir, "bollinger_bands").select(
        "symbol", "event_ts", F.col("sma_20").alias("mid"), "upper", "lower"
    )


def bollinger_bandwidth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Band width relative to the mean (the squeeze measure)."""
    return source_indicators(spark, source_dir, "bollinger_bandwidth").select(
        "symbol", "event_ts", "bandwidth"
    )


def z_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distance of close from its 20-tick mean in sample standard deviations."""
    return source_indicators(spark, source_dir, "z_score").select(
        "symbol", "event_ts", F.col("z_score").alias("z")
    )


def atr_stops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stop levels two average true ranges below and above close."""
    return source_indicators(spark, source_dir, "atr_stops").select(
        "symbol", "event_ts", "stop_long", "stop_short"
    )


def linear_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next-tick close forecast from the rolling regression line."""
    return source_indicators(spark, source_dir, "linear_projection").select(
        "symbol", "event_ts", "projection"
    )


def relative_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume over its 20-tick mean, the current tick included."""
    return source_indicators(spark, source_dir, "relative_volume").select(
        "symbol", "event_ts", F.col("relative_volume").alias("rvol")
    )


def ma_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent distance of close from its 200-tick simple moving average."""
    return source_indicators(spark, source_dir, "ma_distance").select(
        "symbol", "event_ts", F.col("dist_ma200_pct").alias("dist_pct")
    )


def log_return(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural-log return of close against the previous close."""
    return source_indicators(spark, source_dir, "log_return").select(
        "symbol", "event_ts", "log_return"
    )


def decision_signal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six-way trading label per tick."""
    return source_indicators(spark, source_dir, "decision_signal").select(
        "symbol", "event_ts", "decision_signal"
    )


def trend_regime(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trend regime per tick from the 20-tick regression."""
    return source_indicators(spark, source_dir, "trend_regime").select(
        "symbol", "event_ts", "regime"
    )


def text_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fixed Portuguese sentence per tick for use as model prompt text."""
    return source_indicators(spark, source_dir, "text_summary").select(
        "symbol", "event_ts", "summary"
    )


# --- date-range recomputation -------------------------------------------------------------


def gold_for_dates(
    silver: DataFrame,
    from_date: dt.date,
    to_date: dt.date,
    rows_per_block: int | None = DEFAULT_ROWS_PER_BLOCK,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Indicator rows for event dates ``from_date``..``to_date`` only, equal to a full rebuild.

    Reads the range plus, per symbol, the last 199 cleaned rows before ``from_date`` (a partial
    top-k per symbol, cheap to shuffle). ``counts``, the stored ticks per symbol and day, tells on
    which dates those are and how many rows came before, so tick positions stay global and no
    earlier date is read; without it, the symbols and dates of all earlier rows are counted.
    Rows after ``to_date`` are never read.
    """
    start = F.lit(from_date).cast("date")
    end = F.lit(to_date).cast("date")
    # Filters on the stored partition column, so the scans prune whole date folders.
    in_range = cleanse.series_base(silver.where(F.col("event_date").between(start, end)))
    if counts is None:
        counts = lookback.tick_counts(silver.where(F.col("event_date") <= end))
    symbols = in_range.select("symbol").distinct()
    needed = lookback.needed_before(counts, from_date).join(symbols, "symbol", "left_semi")
    needed = checked_broadcast(stored(needed, "gold_needed"), MAX_BROADCAST_SYMBOLS)
    oldest = needed.agg(F.min("read_from")).first()[0] or from_date
    earlier = silver.where((F.col("event_date") >= F.lit(oldest)) & (F.col("event_date") < start))
    earlier = cleanse.series_base(
        earlier.join(needed.select("symbol", "read_from"), "symbol").where(F.col("event_date") >= F.col("read_from"))
    )
    latest_first = Window.partitionBy("symbol").orderBy(F.col("event_ts").desc())
    context = (
        earlier.withColumn("_rd", F.row_number().over(latest_first))
        .where(F.col("_rd") <= LOOKBACK)
        .drop("_rd")
    )
    base = needed.select("symbol", F.greatest(F.col("before") - LOOKBACK, F.lit(0)).alias("_base"))
    # Stored once: cutting the series into blocks reads it many times over.
    series = stored(in_range.unionByName(context), "gold_series")
    ind = indicator_frame(series, rows_per_block, base=base)
    labelled = with_labels(ind.where(F.col("event_date").between(start, end)))
    return gold_projection(labelled, keep=["event_date"])


GOLD_SLICE_FROM = dt.date(2026, 4, 1)
GOLD_SLICE_TO = dt.date(2026, 4, 7)


def gold_date_slice(
    spark: SparkSession,
    source_dir: str,
    from_date: dt.date = GOLD_SLICE_FROM,
    to_date: dt.date = GOLD_SLICE_TO,
) -> DataFrame:
    """Backfill: recompute and overwrite only the indicator partitions of a date range."""
    run_dir, silver = silver_in_run(spark, source_dir, "gold_date_slice")
    path = f"{run_dir}/gold"
    counts = lookback.update_counts(spark, silver, f"{run_dir}/tick_counts")
    sliced = gold_for_dates(silver, from_date, to_date, counts=counts)
    date_clustered_write(sliced, path, mode="overwrite", dynamic=True)
    write_description(spark, path, GOLD_DESCRIPTION)
    return (
        spark.read.parquet(path)
        .where(F.col("event_date").between(F.lit(from_date), F.lit(to_date)))
        .select(*GOLD_COLUMN_NAMES)
    )


def ema_macd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exponential moving averages and exponential MACD over the cleaned quotes."""
    silver = materialized_silver(spark, source_dir, "ema_macd")
    return ema_frame(cleanse.series_base(silver))
