"""The block-wise previous row and look-back equal a plain per-key lag, whatever the blocks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from quoteflow.operators.blocks import with_lookback, with_previous


def _rows(spark):
    # Made-up series: one busy key, one sparse key spread over months, one single-row key.
    start = dt.datetime(2024, 1, 1)
    rows = [("busy", start + dt.timedelta(minutes=7 * i), float(i % 13)) for i in range(600)]
    rows += [("sparse", start + dt.timedelta(days=9 * i, hours=i), float(i)) for i in range(40)]
    rows += [("single", start, 1.0)]
    return spark.createDataFrame(rows, "k string, ts timestamp, v double")


def test_previous_row_matches_lag(spark):
    df = _rows(spark)
    expected = df.withColumn("prev_v", F.lag("v").over(Window.partitionBy("k").orderBy("ts")))
    for rows_per_block in (1, 7, 100_000):
        got = with_previous(df, "k", "ts", ["v"], rows_per_block=rows_per_block)
        assert sorted(got.collect()) == sorted(expected.collect())


def test_lookback_ticks_and_copies(spark):
    df = _rows(spark)
    expected = {
        (r.k, r.ts): r.tick
        for r in df.withColumn(
            "tick", F.row_number().over(Window.partitionBy("k").orderBy("ts"))
        ).collect()
    }
    for rows_per_block in (3, 50, 100_000):
        framed = with_lookback(df, "k", "ts", 5, rows_per_block=rows_per_block)
        own = framed.where(~F.col("_is_ctx")).collect()
        assert {(r.k, r.ts): r._tick for r in own} == expected
        copies = framed.where(F.col("_is_ctx")).groupBy("k", "_tgt").agg(
            F.count(F.lit(1)).alias("n"), F.max("_tick").alias("last"), F.min("_tick").alias("first")
        ).collect()
        for c in copies:
            assert c.n == min(5, c.last) and c.last - c.first + 1 == c.n
