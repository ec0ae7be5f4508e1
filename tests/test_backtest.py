"""Quote history against rebuilds at several instants; trades against a plain walk over the rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from quoteflow.operators import cleanse, history, trades
from quoteflow.plans import backtest, gold, silver
from quoteflow.schema import SILVER_COLUMN_NAMES
from tests.helpers import assert_frames_equal


def test_history_is_the_cleaned_table_of_every_instant(spark, odd_dir):
    raw = silver.raw_snapshots(spark, odd_dir)
    states = backtest.silver_history(spark, odd_dir).persist()
    assert states.where("valid_to <= valid_from").isEmpty()
    assert states.count() == states.select("symbol", "regularMarketTime", "valid_from").distinct().count()
    first, last = raw.agg(F.min("ingest_ts"), F.max("ingest_ts")).first()
    for share in (0.2, 0.7, 1.0):
        at = F.lit(first + share * (last - first))
        held = states.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        expected = cleanse.silver_rows(raw.where(F.col("ingest_ts") <= at))
        assert_frames_equal(held.select(SILVER_COLUMN_NAMES).toPandas(), expected.toPandas())
    states.unpersist()


def test_only_better_deliveries_start_a_state(spark):
    day = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    # Hours after the first day, volume, price: a repeat, a worse row, a tie on one instant, a better one days later.
    deliveries = [(0, 10.0, 5.0), (1, 10.2, 5.0), (2, 9.0, 7.0), (3, 11.0, 4.0), (3, 11.0, 6.0), (60, None, 9.0), (90, 12.0, 1.0)]
    rows = [("A", 1_772_000_000, p, v, day + dt.timedelta(hours=h)) for h, v, p in deliveries]
    raw = spark.createDataFrame(rows, "symbol string, regularMarketTime long, regularMarketPrice double, regularMarketVolume double, ingest_ts timestamp")
    found = history.quote_history(raw).orderBy("valid_from").collect()
    assert [(r["volume"], r["close"]) for r in found] == [(10, 5.0), (11, 6.0), (12, 1.0)]
    assert [r["valid_to"] for r in found] == [found[1]["valid_from"], found[2]["valid_from"], None]


def plain_walk(rows: list) -> list:
    """The trades of one symbol's rows (time, close, label, stops), read from first to last."""
    out, held = [], None
    sides = {trades.BUY: "LONG", trades.SELL: "SHORT"}
    for at, close, label, stop_long, stop_short in sorted(rows):
        side = sides.get(label)
        if held:
            stop, long = held[3], held[1] == "LONG"
            stopped = stop is not None and (close <= stop if long else close >= stop)
            stopped = stopped or (stop is not None and abs(close - stop) < 1e-9 * close)
            if stopped or (side and side != held[1]):
                change = close / held[2] - 1
                out.append((*held, at, close, "STOP" if stopped else "SIGNAL", change if long else -change))
                held = None
        if not held and side:
            held = at, side, close, stop_long if side == "LONG" else stop_short
    return out + ([(*held, None, None, None, None)] if held else [])


def assert_plain(labelled, found):
    series = {}
    for r in labelled.select("symbol", "event_ts", "close", "decision_signal", "stop_long", "stop_short").collect():
        if math.isfinite(r["close"]):
            series.setdefault(r["symbol"], []).append(tuple(r)[1:])
    expected = {(s, t[0]): t for s, rows in series.items() for t in plain_walk(rows)}
    actual = {(r["symbol"], r["entry_ts"]): tuple(r)[1:] for r in found.collect()}
    assert actual.keys() == expected.keys()
    for key, trade in actual.items():
        assert trade[:-1] == expected[key][:-1]
        assert trade[-1] == expected[key][-1] or math.isclose(trade[-1], expected[key][-1], rel_tol=1e-12, abs_tol=1e-15)
    return len(actual)


@pytest.mark.parametrize("rows_per_block", [1, 40, None])
def test_trades_equal_a_plain_walk(spark, rows_per_block):
    rng, start, rows = random.Random(8), dt.datetime(2026, 3, 1), []
    labels = [trades.BUY, trades.SELL] + ["NEUTRO"] * 12
    for symbol in ("A", "b "):
        price = 100.0
        for i in range(1500):
            price *= 1 + rng.gauss(0, 0.01)
            gap = rng.choice([0.0, 0.5, 3.0, 30.0, None])
            close = float("inf") if i % 97 == 5 else round(price, 1)
            stops = (None, None) if gap is None else (close - gap, close + gap)
            rows.append((symbol, start + dt.timedelta(minutes=i * 37), close, rng.choice(labels), *stops))
    labelled = spark.createDataFrame(rows, "symbol string, event_ts timestamp, close double, decision_signal string, stop_long double, stop_short double")
    assert assert_plain(labelled, trades.signal_trades(labelled, rows_per_block)) > 50
    assert trades.signal_trades(labelled.limit(0)).isEmpty()


def test_trades_of_the_indicator_table(spark, odd_dir):
    labelled = gold.source_indicators(spark, odd_dir, "test")
    assert assert_plain(labelled, backtest.signal_trades(spark, odd_dir)) > 0
