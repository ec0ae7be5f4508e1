"""Raw quote snapshots to the cleaned quote table: typing, validation and de-duplication.

The cleaned table holds one row per raw (symbol, quote time). Invalid rows are dropped *before*
the de-duplication, so a negative or missing price can never win a key. The top-1 choice is a
``row_number() == 1`` filter, which Spark plans as a partial top-1 on each map task before the
shuffle, so a key repeated millions of times (replayed loads) sends one row per task, not all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.expressions import (
    epoch_seconds_to_ts,
    floor_at_zero,
    round_to_bigint,
    utc_date,
)
from quoteflow.schema import QUOTE_FIELD_NAMES, SILVER_COLUMN_NAMES

KEY = ["symbol", "regularMarketTime"]


def _field(df: DataFrame, name: str) -> Column:
    """A raw field; a field the raw table has never carried reads NULL."""
    return F.col(name) if name in df.columns else F.lit(None)


def _double(df: DataFrame, name: str) -> Column:
    """A raw field as double; text that is not a number becomes NULL and the row stays."""
    return _field(df, name).try_cast("double")


def _epoch(df: DataFrame, name: str) -> Column:
    """A raw quote time as whole epoch seconds; text that is not a whole number becomes NULL."""
    return _field(df, name).try_cast("bigint")


def safe_cast_project(bronze: DataFrame) -> DataFrame:
    """Select, rename and type the 15 quote fields of every raw row; bad values become NULL.

    No filter: one output row per input row. ``close`` is the price floored at 0, volumes and
    market cap are rounded half away from zero to bigint, and the quote time becomes a timestamp
    (NULL outside years 1-9999, e.g. a time sent in milliseconds).
    """
    return bronze.select(*_typed_columns(bronze))


def _typed_columns(bronze: DataFrame) -> list[Column]:
    def d(name: str) -> Column:
        return _double(bronze, name)

    return [
        F.col("symbol").cast("string").alias("symbol"),
        floor_at_zero(d("regularMarketPrice")).alias("close"),
        d("regularMarketOpen").alias("open"),
        d("regularMarketDayHigh").alias("high"),
        d("regularMarketDayLow").alias("low"),
        d("regularMarketChangePercent").alias("change_pct"),
        d("fiftyTwoWeekHigh").alias("high_52w"),
        d("fiftyTwoWeekLow").alias("low_52w"),
        d("fiftyDayAverage").alias("avg_50d"),
        d("twoHundredDayAverage").alias("avg_200d"),
        round_to_bigint(d("regularMarketVolume")).alias("volume"),
        round_to_bigint(d("averageDailyVolume10Day")).alias("avg_volume_10d"),
        round_to_bigint(d("marketCap")).alias("market_cap"),
        d("circulatingSupply").alias("circulating_supply"),
        epoch_seconds_to_ts(_epoch(bronze, "regularMarketTime")).alias("event_ts"),
    ]


def epoch_to_timestamp(bronze: DataFrame) -> DataFrame:
    """Raw quote time next to the instant it denotes (NULL when missing or impossible)."""
    raw = _epoch(bronze, "regularMarketTime")
    return bronze.select(
        raw.alias("regularMarketTime"), epoch_seconds_to_ts(raw).alias("event_ts")
    )


def valid_quote_condition(bronze: DataFrame) -> Column:
    """A raw row is usable when it has a symbol, a quote time and a price above 0.

    NaN compares greater than any number in Spark, so it is excluded explicitly; +infinity passes.
    """
    price = _double(bronze, "regularMarketPrice")
    return F.coalesce(
        F.col("symbol").isNotNull()
        & F.col("regularMarketTime").isNotNull()
        & (price > 0)
        & ~F.isnan(price),
        F.lit(False),
    )


def valid_quote_filter(bronze: DataFrame) -> DataFrame:
    """Raw rows that pass :func:`valid_quote_condition`, unchanged, repeats kept."""
    return bronze.where(valid_quote_condition(bronze))


def _top1(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dedup_max_volume(
    bronze: DataFrame, tie_break: Sequence[str] | None = None
) -> DataFrame:
    """One raw quote per (symbol, quote time): highest whole volume, NULL volume last.

    Ties go to the row greatest in ``tie_break`` (by default the other quote fields in table
    order), NULLs last, and finally to the greatest raw volume, so the choice is deterministic.
    Returns the kept rows' 15 quote fields unchanged.
    """
    valid = valid_quote_filter(bronze).select(*QUOTE_FIELD_NAMES)
    if tie_break is None:
        tie_break = [
            c
            for c in QUOTE_FIELD_NAMES
            if c not in ("symbol", "regularMarketTime", "regularMarketVolume")
        ]
    order = [round_to_bigint("regularMarketVolume").desc_nulls_last()]
    order += [F.col(c).desc_nulls_last() for c in tie_break]
    order += [F.col("regularMarketVolume").desc_nulls_last()]
    return _top1(valid, KEY, order)


# Order that decides which raw row of a (symbol, quote time) the cleaned table keeps.
SILVER_RANK_ORDER = [
    "volume",
    "close",
    "open",
    "high",
    "low",
    "change_pct",
    "high_52w",
    "low_52w",
    "avg_50d",
    "avg_200d",
    "avg_volume_10d",
    "market_cap",
    "circulating_supply",
]


def typed_valid_rows(bronze: DataFrame, *also: str) -> DataFrame:
    """Valid raw rows, typed, with the raw key kept for ranking, and the columns ``also``."""
    return bronze.where(valid_quote_condition(bronze)).select(
        F.col("regularMarketTime").alias("_raw_time"), *also, *_typed_columns(bronze)
    )


def rank_typed_rows(typed: DataFrame) -> DataFrame:
    """Keep the best typed row per raw (symbol, quote time); see :data:`SILVER_RANK_ORDER`."""
    order = [F.col(c).desc_nulls_last() for c in SILVER_RANK_ORDER]
    return _top1(typed, ["symbol", "_raw_time"], order)


def silver_rows(bronze: DataFrame) -> DataFrame:
    """The cleaned quote table: valid rows, typed, one per raw (symbol, quote time)."""
    return rank_typed_rows(typed_valid_rows(bronze)).select(*SILVER_COLUMN_NAMES)


def silver_rows_keyed(bronze: DataFrame) -> DataFrame:
    """:func:`silver_rows` plus ``raw_time``, the raw quote time that keys each row.

    The stored table keeps it so that later merges can match rows whose time is unusable
    (``event_ts`` NULL) to their raw key.
    """
    ranked = rank_typed_rows(typed_valid_rows(bronze))
    return ranked.select(*SILVER_COLUMN_NAMES, F.col("_raw_time").alias("raw_time"))


def with_event_date(silver: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC date of ``event_ts`` (the table's partition column)."""
    return silver.withColumn("event_date", utc_date("event_ts"))


def series_base(silver: DataFrame) -> DataFrame:
    """Per-symbol series input: timed rows, six columns, trading day and volume as double."""
    return silver.where(F.col("event_ts").isNotNull()).select(
        "symbol",
        "event_ts",
        utc_date("event_ts").alias("event_date"),
        "close",
        "high",
        "low",
        F.col("volume").cast("double").alias("volume"),
    )
