"""Risk of holding a symbol: swings, worst fall from a peak, and how closely it follows the market.

No symbol's history passes through one task: returns and peaks are found inside blocks, and one row per
block carries over what the next one needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.expressions import safe_div
from quoteflow.operators.blocks import block_widths, with_previous

#: The coin whose price stands for the market.
REFERENCE_COIN = "KVRX0-USD"

SLOT_SECONDS = 60


def with_reference_price(ticks: DataFrame, coin: str = REFERENCE_COIN) -> DataFrame:
    """Add ``reference``: the close of ``coin``'s latest tick at or before each tick, NULL before its first.

    Ticks of all symbols meet minute by minute. Only the coin's last price in each minute is carried on,
    so what one task orders grows with the time covered, not with the number of ticks.
    """
    is_coin = F.col("symbol") == coin
    price, at = F.when(is_coin, F.col("close")), F.when(is_coin, F.col("event_ts"))
    rows = ticks.withColumn("_slot", F.floor(F.unix_seconds("event_ts") / SLOT_SECONDS))
    earlier = Window.orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy("_slot").agg(F.max_by(price, at).alias("_end"))
    carried = ends.select("_slot", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    # A range takes in ticks of the same instant.
    so_far = Window.partitionBy("_slot").orderBy("event_ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.coalesce(F.last(price, ignorenulls=True).over(so_far), F.col("_carried"))
    return rows.join(carried, "_slot").select(*ticks.columns, latest.alias("reference"))


def worst_falls(ticks: DataFrame, rows_per_block: int | None = None) -> DataFrame:
    """Per symbol its deepest fall below the greatest close so far, as a share, and when it was first reached."""
    widths = block_widths(ticks, "symbol", "event_ts", rows_per_block)
    rows = ticks.join(widths.select("symbol", "_width"), "symbol").withColumn(
        "_blk", F.floor(F.unix_seconds("event_ts") / F.col("_width"))
    )
    earlier = Window.partitionBy("symbol").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    tops = rows.groupBy("symbol", "_blk").agg(F.max("close").alias("_top"))
    tops = tops.select("symbol", "_blk", F.max("_top").over(earlier).alias("_before"))
    in_block = Window.partitionBy("symbol", "_blk").orderBy("event_ts").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.greatest(F.max("close").over(in_block), "_before")
    falls = rows.join(tops, ["symbol", "_blk"]).select("symbol", "event_ts", (F.col("close") / peak - 1).alias("fall"))
    worst = falls.groupBy("symbol").agg(F.min(F.struct("fall", "event_ts")).alias("_worst"))
    return worst.select(
        "symbol",
        F.col("_worst.fall").alias("max_drawdown"),
        F.when(F.col("_worst.fall") < 0, F.col("_worst.event_ts")).alias("trough_ts"),
    )


def risk_report(ticks: DataFrame, rows_per_block: int | None = None) -> DataFrame:
    """One row per symbol of ``ticks`` (symbol, event_ts, finite close, reference), which are read several times.

    ``volatility`` is the deviation of log returns; ``beta`` and ``correlation`` relate them to the
    reference price's returns over the same spans, and are NULL where either never changes its pace.
    """
    moves = with_previous(ticks, "symbol", "event_ts", ["close", "reference"], rows_per_block).select(
        "symbol",
        F.log(F.col("close") / F.col("prev_close")).alias("r"),
        F.log(F.col("reference") / F.col("prev_reference")).alias("b"),
    )
    own, market = F.when(F.col("b").isNotNull(), F.col("r")), F.when(F.col("r").isNotNull(), F.col("b"))

    def varies(c: Column) -> Column:
        return F.min(c) < F.max(c)

    # Aggregates are computed for every symbol, whatever condition they stand under, and F.corr fails
    # on a price that never moves. Hence the correlation from its parts.
    shared = F.covar_samp(own, market)
    deviations = F.stddev_samp(own) * F.stddev_samp(market)
    returns = moves.groupBy("symbol").agg(
        F.count("*").alias("ticks"),
        F.stddev_samp("r").alias("volatility"),
        F.when(varies(market), safe_div(shared, F.var_samp(market))).alias("beta"),
        F.when(varies(market) & varies(own), safe_div(shared, deviations)).alias("correlation"),
    )
    return returns.join(worst_falls(ticks, rows_per_block), "symbol").select(
        "symbol", "ticks", "volatility", "max_drawdown", "trough_ts", "beta", "correlation"
    )
