"""Taking back a load: its raw rows go, and what they had displaced returns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.operators import cleanse
from quoteflow.operators.blocks import MAX_BROADCAST_SYMBOLS, checked_broadcast
from quoteflow.plans import ingest, refresh
from quoteflow.plans.silver import raw_snapshots, read_silver
from quoteflow.schema import GOLD_COLUMN_NAMES, SILVER_COLUMN_NAMES
from quoteflow.sources import bronze
from quoteflow.sources.tables import overwrite_dates
from quoteflow.workspace import new_run_dir

WITHDRAWN_DATE = dt.date(2026, 6, 20)


def restore_silver(spark: SparkSession, silver_path: str, withdrawn: DataFrame, remaining: list[DataFrame]) -> list[dt.date | None]:
    """Repair the cleaned table after ``withdrawn`` raw rows left the raw table; returns the touched dates.

    The quotes they had delivered are chosen anew from the ``remaining`` raw rows. All other quotes of
    the touched dates stay as stored, and so do all other dates.
    """
    typed = cleanse.with_event_date(cleanse.typed_valid_rows(withdrawn))
    touched = [r[0] for r in typed.select("event_date").distinct().collect()]
    if not touched:
        return []
    keys = checked_broadcast(typed.select("symbol", "_raw_time").distinct(), MAX_BROADCAST_SYMBOLS)
    first, last = typed.agg(F.min("_raw_time"), F.max("_raw_time")).first()
    candidates = None
    for raw in remaining:
        near = cleanse.typed_valid_rows(raw.where(F.col("regularMarketTime").between(first, last)))
        near = near.join(keys, ["symbol", "_raw_time"], "left_semi")
        candidates = near if candidates is None else candidates.unionByName(near)
    restored = cleanse.with_event_date(cleanse.rank_typed_rows(candidates))
    dated = [d for d in touched if d is not None]
    in_touched = F.col("event_date").isin(dated) | (F.col("event_date").isNull() if None in touched else F.lit(False))
    stored = read_silver(spark, silver_path).where(in_touched).withColumnRenamed("raw_time", "_raw_time")
    kept = stored.join(keys, ["symbol", "_raw_time"], "left_anti")
    rows = kept.unionByName(restored).select(*SILVER_COLUMN_NAMES, F.col("_raw_time").alias("raw_time"), "event_date")
    # Stored first, as the partitions to be overwritten are read here.
    staging = new_run_dir(spark, "silver_restored")
    rows.write.parquet(staging)
    overwrite_dates(spark.read.parquet(staging), silver_path, touched)
    return touched


def withdraw(
    spark: SparkSession, bronze_path: str, other_raw: DataFrame, silver_path: str, gold_path: str, ingest_date: dt.date
) -> list[dt.date]:
    """Remove the rows loaded on ``ingest_date`` from all three layers; returns the indicator dates rewritten.

    ``other_raw`` are raw rows outside ``bronze_path`` that the cleaned table was built from as well. The
    raw rows go last, so a run that was cut short can be repeated. A second call finds no rows and
    changes nothing.
    """
    appended = bronze.read_bronze(spark, bronze_path)
    of_load = F.col("ingest_date") == F.lit(ingest_date)
    withdrawn = appended.where(of_load)
    if withdrawn.isEmpty():
        return []
    touched = restore_silver(spark, silver_path, withdrawn, [other_raw, appended.where(~of_load)])
    rewritten = refresh.merge_gold(spark, silver_path, gold_path, touched, withdrawn)
    bronze.empty_load_date(spark, bronze_path, ingest_date)
    return rewritten


def withdraw_load(spark: SparkSession, source_dir: str, withdrawn_date: dt.date = WITHDRAWN_DATE) -> DataFrame:
    """Load the landed payloads, build all layers, then take back what was loaded on one date.

    Returns the indicator table as it would be without that load.
    """
    run_dir, _ = ingest.loaded_run(spark, source_dir, "withdraw_load")
    bronze_path, silver_path, gold_path = (f"{run_dir}/{layer}" for layer in ("bronze", "silver", "gold"))
    refresh.refresh_layers(spark, ingest.raw_with_appended(spark, source_dir, bronze_path), silver_path, gold_path)
    withdraw(spark, bronze_path, raw_snapshots(spark, source_dir), silver_path, gold_path, withdrawn_date)
    return spark.read.parquet(gold_path).select(*GOLD_COLUMN_NAMES)
