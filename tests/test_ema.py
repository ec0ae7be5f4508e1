"""Exponential MACD against the plain recursion, with blocks small enough to split series."""

from __future__ import annotations

import math

import pandas as pd

from quoteflow.operators import cleanse
from quoteflow.operators.ema import ema_frame
from quoteflow.plans.silver import materialized_silver


def recursion(values, span):
    a = 2.0 / (span + 1)
    out, e = [], None
    for v in values:
        if v is not None and math.isfinite(v):
            e = v if e is None else a * v + (1 - a) * e
        out.append(e)
    return out


def test_ema_matches_the_recursion(spark, odd_dir):
    series = cleanse.series_base(materialized_silver(spark, odd_dir, "ema"))
    pdf = series.select("symbol", "event_ts", "close").toPandas()
    expected = []
    for symbol, g in pdf.sort_values("event_ts").groupby("symbol"):
        closes = [None if c != c else c for c in g["close"]]
        fast, slow = recursion(closes, 12), recursion(closes, 26)
        macd = [None if f is None or s is None else f - s for f, s in zip(fast, slow)]
        signal = recursion(macd, 9)
        for ts, f, s, m, sg in zip(g["event_ts"], fast, slow, macd, signal):
            expected.append((symbol, ts, f, s, m, sg))
    exp = pd.DataFrame(expected, columns=["symbol", "event_ts", "ema_12", "ema_26", "macd_ema", "signal_ema"])
    for rows_per_block in (250_000, 50):
        got = ema_frame(series, rows_per_block=rows_per_block).toPandas()
        merged = got.merge(exp, on=["symbol", "event_ts"], suffixes=("", "_exp"))
        assert len(merged) == len(exp) == len(got)
        for c in ["ema_12", "ema_26", "macd_ema", "signal_ema"]:
            a, b = merged[c].astype(float), merged[f"{c}_exp"].astype(float)
            ok = ((a - b).abs() <= 1e-9 * (1 + b.abs())) | (a.isna() & b.isna())
            assert ok.all(), (c, rows_per_block, merged.loc[~ok, [c, f"{c}_exp"]].head())
