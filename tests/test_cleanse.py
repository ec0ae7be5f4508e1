"""Typing, validation and de-duplication of raw rows, on made-up dirty rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quoteflow.operators import cleanse
from quoteflow.plans.gold import gold_rows
from quoteflow.schema import QUOTE_FIELD_NAMES

# Made-up raw rows; every field arrives as text, unlisted fields are NULL.
DIRTY = [
    # symbol, time, price, volume
    ("AAA", "1704067200", "100.5", "10"),
    ("AAA", "1704067200", "101", "30"),
    ("AAA", "1704067200", "102", None),
    ("AAA", "1704067200", "-1", "99"),
    (None, "1704067260", "100", "5"),
    ("AAA", None, "100", "5"),
    ("AAA", "1704067260", "0", "5"),
    ("AAA", "1704067260", "abc", "5"),
    ("AAA", "1704067320", "NaN", "5"),
    ("AAA", "1704067380", "103", "n/a"),
    ("AAA", "soon", "104", "5"),
    ("BBB", "1704067200", "7", "1"),
    ("BBB", "1704067200", "8", "1"),
]


def dirty_bronze(spark):
    rows = []
    for symbol, time, price, volume in DIRTY:
        row = {name: None for name in QUOTE_FIELD_NAMES}
        row.update(
            symbol=symbol,
            regularMarketTime=time,
            regularMarketPrice=price,
            regularMarketVolume=volume,
        )
        rows.append(tuple(row[n] for n in QUOTE_FIELD_NAMES))
    schema = ", ".join(f"{n} string" for n in QUOTE_FIELD_NAMES)
    return spark.createDataFrame(rows, schema)


def test_dirty_rows_become_four_cleaned_rows(spark):
    silver = cleanse.silver_rows(dirty_bronze(spark)).toPandas()
    assert len(silver) == 4
    kept = {(r.symbol, r.close) for r in silver.itertuples()}
    assert kept == {("AAA", 101.0), ("AAA", 103.0), ("AAA", 104.0), ("BBB", 8.0)}
    untimed = silver[silver["event_ts"].isna()]
    assert list(untimed["close"]) == [104.0]
    first = silver[(silver["symbol"] == "AAA") & (silver["close"] == 101.0)].iloc[0]
    assert first["event_ts"].to_pydatetime().replace(tzinfo=None) == dt.datetime(2024, 1, 1)
    assert first["volume"] == 30
    assert silver[silver["close"] == 103.0]["volume"].isna().all()


def test_gold_drops_the_untimed_row(spark):
    silver = cleanse.with_event_date(cleanse.silver_rows(dirty_bronze(spark)))
    assert gold_rows(silver).count() == 3


def test_safe_cast_project_edges(spark):
    # Made-up edge values: negative and infinite prices, half volumes, a time in milliseconds.
    rows = [
        ("X", 1704067200, -5.0, 2.5, 1e30),
        ("X", 1704067200000, float("inf"), -2.5, float("nan")),
        ("X", None, float("nan"), 0.49999999999999994, None),
    ]
    raw = spark.createDataFrame(
        rows, "symbol string, regularMarketTime bigint, regularMarketPrice double, "
        "regularMarketVolume double, marketCap double"
    )
    for name in QUOTE_FIELD_NAMES:
        if name not in raw.columns:
            raw = raw.withColumn(name, F.lit(None).cast("double"))
    out = cleanse.safe_cast_project(raw).toPandas()
    assert out["close"].tolist()[0] == 0.0
    assert out["close"].tolist()[1] == float("inf")
    assert out["volume"].tolist()[:3] == [3, -3, 0]
    assert out["market_cap"].isna().tolist() == [True, True, True]
    assert out["event_ts"].isna().tolist() == [False, True, True]


def test_valid_filter_keeps_infinity_and_drops_nan(spark):
    rows = [("X", 1, float("inf")), ("X", 2, float("nan")), ("X", 3, 0.0), ("X", 4, 1e-9)]
    raw = spark.createDataFrame(rows, "symbol string, regularMarketTime bigint, regularMarketPrice double")
    kept = [r[0] for r in cleanse.valid_quote_filter(raw).select("regularMarketTime").collect()]
    assert sorted(kept) == [1, 4]


def test_dedup_tie_break_is_deterministic(spark):
    rows = [("X", 1, 5.0, 10.4), ("X", 1, 5.0, 10.2), ("X", 1, 4.0, 10.0)]
    raw = spark.createDataFrame(
        rows, "symbol string, regularMarketTime bigint, regularMarketPrice double, regularMarketVolume double"
    )
    for name in QUOTE_FIELD_NAMES:
        if name not in raw.columns:
            raw = raw.withColumn(name, F.lit(None).cast("double"))
    for _ in range(3):
        kept = cleanse.dedup_max_volume(raw.repartition(3)).collect()
        assert [(r.regularMarketPrice, r.regularMarketVolume) for r in kept] == [(5.0, 10.4)]
