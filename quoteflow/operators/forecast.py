"""A linear forecast of each symbol's next-tick return from the indicator table's features.

Fitting takes one pass: every task sums up products of its rows, so only a handful of numbers reach the
driver, however many rows there are.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.expressions import finite, safe_div
from quoteflow.operators.blocks import DEFAULT_ROWS_PER_BLOCK, with_previous

FEATURES = ["log_return", "relative_volume", "projected_change"]


def return_features(labelled: DataFrame, rows_per_block: int | None = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """The features of each row, with ``actual_return`` and ``next_ts`` of the symbol's next row.

    ``labelled`` has unrounded log_return, relative_volume, projection and close.
    """
    # With time running backwards, the next row is the previous one.
    rows = labelled.select(
        "symbol", "event_ts", finite("log_return").alias("log_return"), finite("relative_volume").alias("relative_volume"),
        finite(safe_div("projection", "close") - 1).alias("projected_change"),
        F.timestamp_micros(-F.unix_micros("event_ts")).alias("_back"),
    )
    paired = with_previous(rows, "symbol", "_back", ["log_return", "event_ts"], rows_per_block)
    return paired.select(
        "symbol", "event_ts", *FEATURES, F.col("prev_log_return").alias("actual_return"), F.col("prev_event_ts").alias("next_ts")
    )


def fit_returns(features: DataFrame, before: dt.datetime) -> dict[str, float] | None:
    """The least-squares coefficients, by feature and for the ``intercept``.

    A row teaches if it has all features and a next return, known ``before`` that instant. Without such
    rows there is no model. Where features depend on each other, the smallest coefficients are taken.
    """
    names = [*FEATURES, "actual_return"]
    taught = features.where(F.col("next_ts") < F.lit(before)).dropna(subset=names)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    sums = taught.agg(F.count("*"), *[F.avg(n) for n in names], *[F.covar_pop(a, b) for a, b in pairs]).first()
    if not sums[0]:
        return None
    means, spread = np.array(sums[1 : len(names) + 1]), np.zeros((len(names), len(names)))
    for (a, b), value in zip(pairs, sums[len(names) + 1 :], strict=True):
        i, j = names.index(a), names.index(b)
        spread[i, j] = spread[j, i] = value
    # In units of each feature's own spread, so that none is lost beside a larger one.
    scale = np.sqrt(np.diag(spread)[:-1])
    scale[scale == 0] = 1
    slopes = np.linalg.lstsq(spread[:-1, :-1] / np.outer(scale, scale), spread[:-1, -1] / scale, rcond=1e-12)[0] / scale
    return {**dict(zip(FEATURES, slopes.tolist(), strict=True)), "intercept": float(means[-1] - slopes @ means[:-1])}


def forecast_returns(features: DataFrame, model: dict[str, float] | None, since: dt.datetime) -> DataFrame:
    """``predicted_return`` beside ``actual_return`` for all rows from ``since`` on that have all features.

    Without a model, the forecast is null.
    """
    value = F.lit(None).cast("double")
    if model:
        value = F.lit(model["intercept"])
        for name in FEATURES:
            value = value + F.lit(model[name]) * F.col(name)
    rows = features.where(F.col("event_ts") >= F.lit(since)).dropna(subset=FEATURES)
    return rows.select("symbol", "event_ts", value.alias("predicted_return"), "actual_return")


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Rows with a known return, and the root mean square error of the forecast and of always saying 0."""
    known = forecasts.where("predicted_return is not null and actual_return is not null")
    error = F.col("actual_return") - F.col("predicted_return")
    return known.agg(
        F.count("*").alias("rows"), F.sqrt(F.avg(error * error)).alias("model_error"),
        F.sqrt(F.avg(F.col("actual_return") * F.col("actual_return"))).alias("zero_error"),
    )
