"""The trades that the trading labels call for, with their stops, one at a time per symbol.

Whether a label opens a trade depends on the trade before it, so a symbol's rows form one long chain.
To keep a symbol out of a single task, its series is cut into blocks of bounded size:

1. Each block finds out, without knowing its past, which trade it leaves open: if none was open at its
   start, and for any trade that may have been. Of such a trade only side and stop matter, and a stop
   is reached at a new low (or high) of the block, so a few rows tell all cases.
2. Those few rows are followed from block to block, which gives each block the trade it begins with.
3. Each block then lists its trades, and the parts of those that cross its edges are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.operators.blocks import DEFAULT_ROWS_PER_BLOCK, block_widths
from quoteflow.operators.signals import SIGNAL_BUY_TREND, SIGNAL_SELL_TREND

#: The labels that open a trade; each closes a trade of the other side.
BUY, SELL = SIGNAL_BUY_TREND, SIGNAL_SELL_TREND
#: A stop counts as reached from this share of the price on.
TOLERANCE = 1e-9
#: Rows looked at in one go when seeking the end of a trade.
STEP = 512

#: Times are whole microseconds, which no time zone can shift on their way through Python.
TRADE = "entry long, side int, entry_price double, stop_price double"


def reached(side: int, close: np.ndarray, stop: float) -> np.ndarray:
    """Whether each price is at or beyond the stop of a LONG (1) or SHORT (-1) trade."""
    return side * (close - stop) < TOLERANCE * close


class Block:
    """A stretch of one symbol's rows in time order."""

    def __init__(self, rows: pd.DataFrame):
        rows = rows.sort_values("time")
        self.times, self.close = rows["time"].to_numpy(), rows["close"].to_numpy(float)
        self.side = rows["side"].to_numpy(int)
        self.stops = {1: rows["stop_long"].to_numpy(float), -1: rows["stop_short"].to_numpy(float)}
        self.openings = np.flatnonzero(self.side)
        self.sides = {s: np.flatnonzero(self.side == s) for s in (1, -1)}
        self._last: dict[int, int | None] = {}

    def end(self, side: int, stop: float, start: int) -> int | None:
        """The first row from ``start`` on that closes a trade."""
        opposite = self.sides[-side]
        at = np.searchsorted(opposite, start)
        last = int(opposite[at]) if at < len(opposite) else len(self.close)
        step = STEP
        while start <= last and start < len(self.close):
            hit = reached(side, self.close[start : min(start + step, last + 1)], stop)
            if hit.any():
                return start + int(hit.argmax())
            start, step = start + step, step * 2
        return last if last < len(self.close) else None

    def opening(self, start: int) -> int | None:
        """The first row from ``start`` on that opens a trade if none is open."""
        at = np.searchsorted(self.openings, start)
        return int(self.openings[at]) if at < len(self.openings) else None

    def trades(self, start: int) -> Iterator[tuple[int, int | None]]:
        """Opening and closing rows of the trades from ``start`` on, with none open before."""
        entry = self.opening(start)
        while entry is not None:
            exit_ = self.end(self.side[entry], self.stops[self.side[entry]][entry], entry + 1)
            yield entry, exit_
            entry = None if exit_ is None else self.opening(exit_)

    def left_open(self, start: int) -> int | None:
        """The row that opened the trade still open at the end, if none is open before ``start``."""
        seen, result = [], None
        for entry, exit_ in self.trades(start):
            if entry in self._last:
                result = self._last[entry]
                break
            seen.append(entry)
            if exit_ is None:
                result = entry
        self._last.update(dict.fromkeys(seen, result))
        return result

    def trade(self, entry: int | None) -> tuple:
        if entry is None:
            return None, None, None, None
        side = int(self.side[entry])
        return int(self.times[entry]), side, self.close[entry], self.stops[side][entry]

    def outcomes(self) -> Iterator[tuple]:
        """For each case of what is open before: the case's side and price, and what is open afterwards.

        Side 0 stands for no trade. Of the cases of a side, the first one whose price reaches the stop
        applies; the last, without a price, holds for all stops that are never reached.
        """
        yield 0, 0, None, True, *self.trade(self.left_open(0))
        for side in (1, -1):
            opposite = self.sides[-side]
            last = int(opposite[0]) if len(opposite) else len(self.close)
            extremes = np.minimum.accumulate(side * self.close[: last + 1])
            for n, row in enumerate(np.flatnonzero(np.diff(extremes, prepend=np.inf) < 0), 1):
                yield side, n, self.close[row], True, *self.trade(self.left_open(int(row)))
            closed = last < len(self.close)
            yield side, len(self.close) + 1, None, closed, *self.trade(self.left_open(last) if closed else None)


def signal_trades(labelled: DataFrame, rows_per_block: int | None = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Every trade of ``labelled`` (symbol, event_ts, close, decision_signal, stop_long, stop_short).

    An open trade closes at the first later row whose close has reached its stop, or that carries the
    other side's label. Then the row's own label may open the next one. A null stop is never reached,
    and rows without a finite close are left out. Trades still open at the end have no exit.
    ``labelled`` is read several times, so it should be a stored table.
    """
    signal = F.col("decision_signal")
    rows = labelled.where(F.abs("close") < float("inf")).select(
        "symbol", "event_ts", "close", F.when(signal == BUY, 1).when(signal == SELL, -1).otherwise(0).alias("side"), "stop_long", "stop_short"
    )
    widths = block_widths(rows, "symbol", "event_ts", rows_per_block)
    blocks = rows.join(widths.select("symbol", "_width"), "symbol").withColumn(
        "block", F.floor(F.unix_seconds("event_ts") / F.col("_width"))
    ).withColumn("time", F.unix_micros("event_ts")).drop("_width", "event_ts")

    def outcomes(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        found = [(*key, *case) for case in Block(frame).outcomes()]
        return _typed(found, ["symbol", "block", "before", "case", "price", "closed", "entry", "side", "entry_price", "stop_price"])

    cases = blocks.groupBy("symbol", "block").applyInPandas(
        outcomes, f"symbol string, block long, before int, case long, price double, closed boolean, {TRADE}"
    )

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The trade that each block begins with."""
        symbol, block, current, following, decided = None, None, None, None, False
        for batch in batches:
            begun = []
            for row in batch.itertuples(index=False):
                if row.symbol != symbol:
                    symbol, block, following = row.symbol, None, (None, None, None, None)
                if row.block != block:
                    block, current, decided = row.block, following, False
                    begun.append((symbol, block, *current))
                if decided or row.before != (current[1] or 0):
                    continue
                if row.before == 0 or pd.isna(row.price) or reached(row.before, row.price, current[3]):
                    decided = True
                    if row.closed:
                        following = (None,) * 4 if pd.isna(row.side) else (int(row.entry), int(row.side), row.entry_price, row.stop_price)
            yield _typed(begun, ["symbol", "block", "entry", "side", "entry_price", "stop_price"])

    ordered = cases.repartition("symbol").sortWithinPartitions("symbol", "block", "before", "case")
    begins = ordered.mapInPandas(follow, f"symbol string, block long, {TRADE}")

    def trades(key: tuple, frame: pd.DataFrame, begun: pd.DataFrame) -> pd.DataFrame:
        """Trades that close in this block, and those that open in it and stay open."""
        block, found, start = Block(frame), [], 0
        first = next(begun.itertuples(index=False))
        if not pd.isna(first.side):
            held = int(first.entry), int(first.side), first.entry_price, first.stop_price
            start = block.end(held[1], held[3], 0)
            if start is not None:
                found.append((held, start))
        if start is not None:
            found += [(block.trade(entry), exit_) for entry, exit_ in block.trades(start)]
        out = []
        for (entry, side, entry_price, stop), at in found:
            exit_ = (None, None, None)
            if at is not None:
                stopped = bool(reached(side, block.close[at], stop))
                exit_ = int(block.times[at]), block.close[at], "STOP" if stopped else "SIGNAL"
            out.append((key[0], entry, side, entry_price, stop, *exit_))
        return _typed(out, ["symbol", "entry", "side", "entry_price", "stop_price", "exit", "exit_price", "exit_reason"])

    parts = blocks.groupBy("symbol", "block").cogroup(begins.groupBy("symbol", "block")).applyInPandas(
        trades, f"symbol string, {TRADE}, exit long, exit_price double, exit_reason string"
    )
    # A trade that outlives its block is listed there without an exit, and again where it ends.
    kept = ["side", "entry_price", "stop_price", "exit", "exit_price", "exit_reason"]
    whole = parts.groupBy("symbol", "entry").agg(*[F.max(c).alias(c) for c in kept])
    return whole.select(
        "symbol", F.timestamp_micros("entry").alias("entry_ts"), F.when(F.col("side") == 1, "LONG").otherwise("SHORT").alias("side"),
        "entry_price", "stop_price", F.timestamp_micros("exit").alias("exit_ts"), "exit_price", "exit_reason",
        (F.col("side") * (F.col("exit_price") / F.col("entry_price") - 1)).alias("trade_return"),
    )


def _typed(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    """A frame whose whole numbers keep their type where values are missing."""
    frame = pd.DataFrame(rows, columns=names)
    for name in names:
        if name.endswith("price"):
            frame[name] = frame[name].astype(float)
        elif name in ("entry", "side", "exit"):
            frame[name] = frame[name].astype("Int64")
    return frame
