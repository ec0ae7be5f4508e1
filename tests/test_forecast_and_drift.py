"""Return forecasts against numpy's least squares, and differences between indicator tables."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from quoteflow.operators import forecast
from quoteflow.plans import backtest, gold, ingest


def test_forecast_equals_least_squares_over_earlier_rows(spark, odd_dir):
    labelled = gold.source_indicators(spark, odd_dir, "features").toPandas().sort_values(["symbol", "event_ts"])
    numbers = labelled[["log_return", "relative_volume", "projection", "close"]].astype(float)
    labelled["x3"] = numbers["projection"] / numbers["close"] - 1
    labelled["y"] = labelled.groupby("symbol")["log_return"].shift(-1)
    labelled["next"] = labelled.groupby("symbol")["event_ts"].shift(-1)
    names = ["log_return", "relative_volume", "x3"]
    labelled[[*names, "y"]] = labelled[[*names, "y"]].astype(float).replace([np.inf, -np.inf], np.nan)
    split = backtest.FORECAST_SPLIT.replace(tzinfo=None)
    taught = labelled[labelled["next"] < split].dropna(subset=[*names, "y"])
    x = np.column_stack([taught[names], np.ones(len(taught))])
    coefficients = np.linalg.lstsq(x, taught["y"].to_numpy(), rcond=None)[0]
    later = labelled[labelled["event_ts"] >= split].dropna(subset=names)
    expected = np.column_stack([later[names], np.ones(len(later))]) @ coefficients

    found = backtest.next_return_forecast(spark, odd_dir).toPandas().sort_values(["symbol", "event_ts"])
    assert len(found) == len(later) > 100
    assert (found["symbol"].to_numpy() == later["symbol"].to_numpy()).all()
    assert np.allclose(found["predicted_return"], expected, rtol=1e-7, atol=1e-10)
    assert np.allclose(found["actual_return"].astype(float), later["y"], equal_nan=True)


def test_later_rows_never_change_the_model(spark):
    start = dt.datetime(2026, 5, 1)
    rows = [("A", start + dt.timedelta(hours=i), math.sin(i), math.cos(3 * i), 10 + math.sin(2 * i), 10.0) for i in range(60)]
    columns = "symbol string, event_ts timestamp, log_return double, relative_volume double, projection double, close double"
    split = dt.datetime(2026, 5, 2, tzinfo=dt.timezone.utc)
    changed = [r if r[1] < split.replace(tzinfo=None) else (*r[:2], 99.0, *r[3:]) for r in rows]
    models = [forecast.fit_returns(forecast.return_features(spark.createDataFrame(r, columns)), split) for r in (rows, changed)]
    assert models[0] == models[1]
    features = forecast.return_features(spark.createDataFrame(rows, columns))
    assert forecast.fit_returns(features, dt.datetime(2020, 1, 1)) is None
    assert forecast.forecast_returns(features, None, split).where("predicted_return is not null").isEmpty()


def test_column_report_of_any_name(spark):
    table = spark.range(3).select(F.lit(1).alias("dealer's `fee`"), F.when(F.col("id") > 0, "x").alias("a.b"))
    assert sorted(map(tuple, ingest.column_report(table).collect())) == [("a.b", "string", 2), ("dealer's `fee`", "int", 3)]
