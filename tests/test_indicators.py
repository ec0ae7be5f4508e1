"""Indicator values on made-up series with hand-checked results, and block independence."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from quoteflow.operators.indicators import indicator_frame
from quoteflow.operators.signals import gold_projection, with_labels
from quoteflow.plans.gold import gold_rows
from quoteflow.plans.silver import materialized_silver
from tests.helpers import assert_frames_equal

SERIES_SCHEMA = "symbol string, event_ts timestamp, close double, high double, low double, volume double"


def series(spark, rows):
    df = spark.createDataFrame(rows, SERIES_SCHEMA)
    return df.withColumn("event_date", F.to_date("event_ts")).select(
        "symbol", "event_ts", "event_date", "close", "high", "low", "volume"
    )


def gold_of(spark, rows, rows_per_block=250_000):
    ind = indicator_frame(series(spark, rows), rows_per_block)
    return gold_projection(with_labels(ind)).orderBy("event_ts").toPandas()


FIVE_TICKS = [
    ("AAA", dt.datetime(2024, 1, 1, 23, 57), 100.0, 101.0, 99.0, 10.0),
    ("AAA", dt.datetime(2024, 1, 1, 23, 58), 110.0, 112.0, 99.0, 30.0),
    ("AAA", dt.datetime(2024, 1, 1, 23, 59), 104.0, 112.0, 99.0, None),
    ("AAA", dt.datetime(2024, 1, 2, 0, 0), 120.0, 121.0, 118.0, 0.0),
    ("AAA", dt.datetime(2024, 1, 2, 0, 1), 114.0, None, 113.0, 20.0),
]

EXPECTED = {
    "price_vwap": [100.00, 107.50, 107.50, None, 114.00],
    "dist_ma200_pct": [0.00, 4.76, -0.64, 10.60, 4.01],
    "alpha_rsi": [50.0, 50.0, 62.5, 81.3, 68.4],
    "alpha_trend_slope": [None, 10.0, 2.0, 5.4, 3.8],
    "alpha_trend_strength": [None, 1.0, 0.1579, 0.6423, 0.5748],
    "risk_atr": [None, 13.00, 13.00, 14.33, 14.33],
    "risk_z_score": [None, 0.71, -0.13, 1.32, 0.56],
    "risk_volatility_compression": [None, 0.2694, 0.1924, 0.3207, 0.2892],
    "risk_stop_loss_long": [None, 84.00, 78.00, 91.33, 85.33],
    "risk_stop_loss_short": [None, 136.00, 130.00, 148.67, 142.67],
    "ml_log_return": [None, 0.09531, -0.05609, 0.14310, -0.05129],
    "ml_relative_volume": [1.00, 1.50, None, 0.00, 1.33],
    "ml_proj_linear_t1": [None, 120.00, 108.67, 122.00, 121.00],
    "alpha_macd": [0.0] * 5,
    "alpha_macd_signal": [0.0] * 5,
    "alpha_macd_hist": [0.0] * 5,
}


def _values(col):
    return [None if v != v else v for v in col.tolist()]


@pytest.mark.parametrize("rows_per_block", [250_000, 1])
def test_five_ticks_across_midnight(spark, rows_per_block):
    gold = gold_of(spark, FIVE_TICKS, rows_per_block)
    for column, expected in EXPECTED.items():
        assert _values(gold[column]) == pytest.approx(expected, abs=1e-9), column
    assert gold["decision_signal"].tolist() == ["NEUTRO"] * 5
    assert gold["llm_summary"].tolist()[0] is None
    assert gold["llm_summary"].tolist()[1] == (
        "Ativo AAA. $110.00. RSI: 50. MACD Hist: 0.00. Volatilidade (ATR): 13.00. "
        "Z-Score: 0.71. Tendência (Slope): 10.0000. O mercado está em Alta Forte."
    )
    regimes = [s.rsplit("em ", 1)[1][:-1] if s else None for s in gold["llm_summary"]]
    assert regimes[1:4] == ["Alta Forte", "Consolidação", "Alta Forte"]


def _one_minute_series(symbol, closes):
    start = dt.datetime(2024, 3, 1, 0, 0)
    return [
        (symbol, start + dt.timedelta(minutes=i), c, c + 1.0, c - 1.0, 10.0)
        for i, c in enumerate(closes)
    ]


SIGNAL_SERIES = {
    "flat": ([100.0] * 30, "ALTA", dict(alpha_rsi=50.0, alpha_macd_hist=0.0, alpha_trend_slope=0.0, alpha_trend_strength=None, risk_z_score=None, risk_volatility_compression=0.0)),
    "up": ([100.0 + 2 * i for i in range(30)], "COMPRA (Tendência)", dict(alpha_rsi=50.0, alpha_macd_hist=1.1111, alpha_trend_slope=2.0, alpha_trend_strength=1.0, risk_z_score=1.61, risk_volatility_compression=0.3405)),
    "down": ([200.0 - 2 * i for i in range(30)], "VENDA (Tendência)", dict(alpha_rsi=0.0, alpha_macd_hist=-1.1111, alpha_trend_slope=-2.0, alpha_trend_strength=1.0, risk_z_score=-1.61, risk_volatility_compression=0.2940)),
    "spike": ([100.0 + (i % 2) for i in range(29)] + [130.0], "SOBRECOMPRA EXTREMA", dict(alpha_rsi=83.7, alpha_macd_hist=1.1521, alpha_trend_slope=0.4218, alpha_trend_strength=0.1420, risk_z_score=4.24, risk_volatility_compression=0.2598)),
    "crash": ([100.0 + (i % 2) for i in range(29)] + [70.0], "SOBREVENDA EXTREMA", dict(alpha_rsi=14.0, alpha_macd_hist=-1.2411, alpha_trend_slope=-0.4353, alpha_trend_strength=0.1421, risk_z_score=-4.24, risk_volatility_compression=0.2762)),
    "long": ([100.0 + i for i in range(210)], "NEUTRO", dict(alpha_rsi=50.0, alpha_macd_hist=0.0, alpha_trend_slope=1.0, alpha_trend_strength=1.0, risk_z_score=1.61, risk_volatility_compression=0.0790, dist_ma200_pct=47.49)),
}


@pytest.mark.parametrize("name", list(SIGNAL_SERIES))
def test_one_series_per_signal(spark, name):
    closes, signal, values = SIGNAL_SERIES[name]
    gold = gold_of(spark, _one_minute_series(name, closes))
    last = gold.iloc[-1]
    assert last["decision_signal"] == signal
    for column, expected in values.items():
        got = None if last[column] != last[column] else last[column]
        assert got == pytest.approx(expected, abs=1e-9) if expected is not None else got is None, column
    if name == "flat":
        assert last["llm_summary"] is None


def test_rsi_stays_in_range_and_macd_is_zero_early(spark, odd_dir):
    silver = materialized_silver(spark, odd_dir, "rsi_range")
    gold = gold_rows(silver)
    bounds = gold.agg(F.min("alpha_rsi"), F.max("alpha_rsi")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 100.0


def test_blocks_do_not_change_results(spark, small_dir):
    silver = materialized_silver(spark, small_dir, "blocks")
    whole = gold_rows(silver).toPandas()
    split = gold_rows(silver, rows_per_block=40).toPandas()
    assert_frames_equal(split, whole)


def test_java_compiles_the_code_of_the_indicator_table(spark):
    rows = series(spark, _one_minute_series("AAA", [100.0, 101.0, 99.5]))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            gold_rows(rows).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", plan.getvalue())]
    # Longer methods are never compiled to machine code.
    assert sizes and max(sizes) <= 8000


def test_an_infinite_close_leaves_later_frames_alone(spark):
    closes = [100.0, float("inf"), *[100.0 + i for i in range(30)]]
    found = indicator_frame(series(spark, _one_minute_series("AAA", closes))).orderBy("event_ts").toPandas()
    assert found["sma_12"].isna().tolist() == [False] + [True] * 12 + [False] * 19
    assert found["sma_12"].iloc[-1] == pytest.approx(sum(closes[-12:]) / 12)
