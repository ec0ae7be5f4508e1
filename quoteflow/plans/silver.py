"""Cleaned-quote table jobs: full rebuild and the raw-row queries around it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.operators import cleanse
from quoteflow.schema import SILVER_COLUMN_NAMES, SILVER_DESCRIPTION
from quoteflow.sources.tables import source_table, table_replace
from quoteflow.workspace import new_run_dir

RAW_TABLE = "quote_snapshots"


def raw_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_table(spark, source_dir, RAW_TABLE)


def write_silver(spark: SparkSession, bronze: DataFrame, path: str) -> DataFrame:
    """Rebuild the cleaned table at ``path`` from raw rows and return it as read back."""
    silver = cleanse.with_event_date(cleanse.silver_rows_keyed(bronze))
    table_replace(spark, silver, path, SILVER_DESCRIPTION)
    return read_silver(spark, path)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """The stored cleaned table: its 15 columns, ``raw_time`` and ``event_date``."""
    return spark.read.parquet(path).select(*SILVER_COLUMN_NAMES, "raw_time", "event_date")


def silver_in_run(spark: SparkSession, source_dir: str, job: str) -> tuple[str, DataFrame]:
    """Rebuild the cleaned table from ``source_dir`` into a fresh run folder and read it back.

    Later steps read the written table, so the de-duplication runs once however many times
    the cleaned rows are used. Returns the run folder and the cleaned rows.
    """
    run_dir = new_run_dir(spark, job)
    return run_dir, write_silver(spark, raw_snapshots(spark, source_dir), f"{run_dir}/silver")


def materialized_silver(spark: SparkSession, source_dir: str, job: str) -> DataFrame:
    """The cleaned rows of :func:`silver_in_run`."""
    return silver_in_run(spark, source_dir, job)[1]


def silver_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the cleaned table whole from every raw row; returns its 15 columns."""
    return materialized_silver(spark, source_dir, "silver_rebuild").select(*SILVER_COLUMN_NAMES)


def safe_cast_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw row, typed and renamed; unusable values become NULL."""
    return cleanse.safe_cast_project(raw_snapshots(spark, source_dir))


def epoch_to_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw quote time with its instant."""
    return cleanse.epoch_to_timestamp(raw_snapshots(spark, source_dir))


def valid_quote_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows usable as quotes, unchanged."""
    return cleanse.valid_quote_filter(raw_snapshots(spark, source_dir))


def dedup_max_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """One raw quote per (symbol, quote time), the highest volume winning."""
    return cleanse.dedup_max_volume(raw_snapshots(spark, source_dir))


def series_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """The per-symbol series input derived from the cleaned table."""
    silver = materialized_silver(spark, source_dir, "series_base")
    return cleanse.series_base(silver)


def silver_drop_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per symbol: raw rows split into invalid, superseded and kept, plus kept rows with no time.

    Two partial aggregations (raw side and kept side) joined on the symbol; a NULL symbol is
    reported as its own row.
    """
    bronze = raw_snapshots(spark, source_dir)
    raw = bronze.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(~cleanse.valid_quote_condition(bronze), 1)).alias("invalid_rows"),
    )
    kept = (
        cleanse.silver_rows(bronze)
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("silver_rows"),
            F.count(F.when(F.col("event_ts").isNull(), 1)).alias("untimed_rows"),
        )
    )
    joined = raw.join(kept, raw["symbol"].eqNullSafe(kept["symbol"]), "left").select(
        raw["symbol"],
        "raw_rows",
        "invalid_rows",
        F.coalesce(F.col("silver_rows"), F.lit(0)).alias("silver_rows"),
        F.coalesce(F.col("untimed_rows"), F.lit(0)).alias("untimed_rows"),
    )
    return joined.select(
        "symbol",
        "raw_rows",
        "invalid_rows",
        (F.col("raw_rows") - F.col("invalid_rows") - F.col("silver_rows")).alias("superseded_rows"),
        "silver_rows",
        "untimed_rows",
    ).select(
        "symbol",
        F.col("raw_rows").cast("bigint"),
        F.col("invalid_rows").cast("bigint"),
        F.col("superseded_rows").cast("bigint"),
        F.col("silver_rows").cast("bigint"),
        F.col("untimed_rows").cast("bigint"),
    )
