"""Risk figures against SQL, for blocks of any size; swept settings against a plain walk over the rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quoteflow.operators import risk, signals
from quoteflow.plans import backtest, gold, report_sql
from tests.helpers import assert_frames_equal, assert_matches_sql
from tests.test_backtest import plain_walk


def test_risk_report_equals_sql(spark, odd_dir):
    assert_matches_sql(backtest.risk_report(spark, odd_dir), odd_dir, report_sql.RISK_REPORT_SQL)


def test_risk_does_not_depend_on_blocks(spark):
    # Made-up prices: the market coin ticks every 7 minutes, the other symbols around it.
    rows = spark.range(600).select(
        F.element_at(F.array(F.lit(risk.REFERENCE_COIN), F.lit("A"), F.lit("b ")), (F.col("id") % 3 + 1).cast("int")).alias("symbol"),
        F.timestamp_seconds(1_772_000_000 + F.col("id") * 140).alias("event_ts"),
        (100 + 20 * F.sin(F.col("id") / 11) + F.col("id") % 5).alias("close"),
    )
    ticks = risk.with_reference_price(rows).persist()
    whole = risk.risk_report(ticks).toPandas()
    assert len(whole) == 3 and (whole["max_drawdown"] < 0).all()
    assert_frames_equal(risk.risk_report(ticks, rows_per_block=10).toPandas(), whole)
    market = whole.set_index("symbol").loc[risk.REFERENCE_COIN]
    assert market["beta"] == pytest.approx(1) and market["correlation"] == pytest.approx(1)
    ticks.unpersist()


def test_risk_of_a_price_that_never_moves(spark):
    # Made-up prices: the market coin moves, the other symbol is pegged.
    rows = spark.range(40).select(
        F.when(F.col("id") % 2 == 0, risk.REFERENCE_COIN).otherwise("PEGGED").alias("symbol"),
        F.timestamp_seconds(1_772_000_000 + F.col("id") * 60).alias("event_ts"),
        F.when(F.col("id") % 2 == 0, 100.0 + F.col("id") % 7).otherwise(1.0).alias("close"),
    )
    found = {r["symbol"]: r for r in risk.risk_report(risk.with_reference_price(rows)).collect()}
    pegged = found["PEGGED"]
    assert (pegged["ticks"], pegged["volatility"], pegged["max_drawdown"], pegged["beta"]) == (20, 0, 0, 0)
    assert pegged["trough_ts"] is None and pegged["correlation"] is None
    assert found[risk.REFERENCE_COIN]["correlation"] == pytest.approx(1)


def test_sweep_equals_a_plain_walk_per_setting(spark, odd_dir):
    found = {tuple(r)[:4]: tuple(r)[4:] for r in backtest.rule_sweep(spark, odd_dir).collect()}
    ind = gold.source_indicators(spark, odd_dir, "test_sweep").where(F.abs("close") < float("inf")).persist()
    split = backtest.SWEEP_SPLIT.replace(tzinfo=None)
    expected = {}
    for squeeze in backtest.SQUEEZE_LIMITS:
        measures = [F.col(c) for c in ("bandwidth", "rsi", "z_score", "macd_hist", "slope")]
        label = signals.decision_signal(*measures, squeeze)
        rows = ind.select("symbol", "event_ts", "close", label, "atr").collect()
        for atrs in backtest.STOP_ATRS:
            series = {}
            for symbol, at, close, signal, atr in rows:
                stops = (None, None) if atr is None else (close - atrs * atr, close + atrs * atr)
                series.setdefault(symbol, []).append((at, close, signal, *stops))
            for symbol, ticks in series.items():
                for *_, exit_ts, _, reason, gain in plain_walk(ticks):
                    if exit_ts is not None:
                        key = symbol, squeeze, atrs, "past" if exit_ts < split else "later"
                        expected.setdefault(key, []).append((reason, gain))
    ind.unpersist()
    assert found.keys() == expected.keys() and found
    for key, trades in expected.items():
        gains = [g for _, g in trades]
        assert found[key][:3] == (len(trades), sum(r == "STOP" for r, _ in trades), sum(g > 0 for g in gains))
        assert found[key][3] == pytest.approx(sum(gains) / len(gains), rel=1e-9, abs=1e-12)
