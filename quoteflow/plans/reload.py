"""Getting back the quotes of rejected batches: only the values that do not fit are given up."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.operators import cleanse, lookback
from quoteflow.plans import ingest, refresh
from quoteflow.plans.silver import read_silver
from quoteflow.schema import SILVER_COLUMN_NAMES
from quoteflow.sources import bronze, payloads
from quoteflow.sources.tables import spread
from quoteflow.workspace import new_run_dir

#: Loads that brought back rejected lines begin with this.
RELOAD = "reload-"

QUARANTINE = "payload_id bigint, batch_file string, payload string, reason string, landed_ts timestamp"


def rejected_lines(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The quarantined lines of rejected batches that are JSON objects, parsed, to be loaded after all.

    A line that several loads rejected comes back once.
    """
    lines = spark.read.schema(QUARANTINE).parquet(quarantine_path).where(F.col("reason") == "batch_rejected")
    lines = lines.dropDuplicates(["payload_id"])
    parsed = payloads.parse_payloads(spread(lines.drop("reason")), list_unfit=True)
    return parsed.withColumn("accepted", F.lit(True))


def reload(spark: SparkSession, run_dir: str) -> DataFrame:
    """Append the rejected lines of ``run_dir``'s quarantine to its raw table and update its other tables.

    Returns one row per line: the columns that were emptied, and what became of the quote: ``invalid``,
    ``kept`` in the cleaned table, or ``superseded`` there by a better one. Lines that an earlier call
    brought back are not appended again, so a call that was cut short can be repeated.
    """
    bronze_path, silver_path, gold_path = (f"{run_dir}/{layer}" for layer in ("bronze", "silver", "gold"))
    lines = rejected_lines(spark, f"{run_dir}/quarantine").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stored = bronze.read_bronze(spark, bronze_path)
        if "payload_id" in stored.columns:
            reloaded = stored.where(F.col("load_id").startswith(RELOAD)).select("payload_id")
            missing = lines.join(reloaded, "payload_id", "left_anti")
        else:
            missing = lines
        rows = payloads.accepted_rows(missing, bronze.stored_schema(spark, bronze_path), widen=True)
        bronze.bronze_append(spark, rows, bronze_path, f"{RELOAD}{uuid.uuid4().hex[:12]}")

        new_raw = payloads.accepted_rows(lines)
        counts_path = new_run_dir(spark, "reload_counts")
        lookback.update_counts(spark, read_silver(spark, silver_path), counts_path)
        touched = refresh.merge_silver(spark, silver_path, new_raw)
        silver = read_silver(spark, silver_path)
        counts = lookback.update_counts(spark, silver, counts_path, touched)
        refresh.merge_gold(spark, silver_path, gold_path, touched, new_raw, counts)

        report_path = new_run_dir(spark, "reload_report")
        outcomes(lines, new_raw, silver).write.parquet(report_path)
    finally:
        lines.unpersist()
    return spark.read.parquet(report_path)


def outcomes(lines: DataFrame, raw: DataFrame, silver: DataFrame) -> DataFrame:
    """What became of each of ``lines``, whose raw rows are ``raw``, in the cleaned table ``silver``."""
    typed = cleanse.typed_valid_rows(raw, "payload_id")
    quote = F.struct(*SILVER_COLUMN_NAMES)
    delivered = typed.select("payload_id", "symbol", F.col("_raw_time").alias("raw_time"), quote.alias("_delivered"))
    held = silver.select("symbol", "raw_time", quote.alias("_held"))
    kept = F.col("_delivered").eqNullSafe(F.col("_held"))
    judged = delivered.join(held, ["symbol", "raw_time"], "left").select(
        "payload_id", F.when(kept, "kept").otherwise("superseded").alias("outcome")
    )
    return lines.join(judged, "payload_id", "left").select(
        "payload_id",
        "batch_file",
        F.col("unfit_columns").alias("nulled_columns"),
        F.coalesce("outcome", F.lit("invalid")).alias("outcome"),
    )


def reload_rejected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh all layers with the landed payloads, then bring back the lines of rejected batches."""
    run_dir = ingest.growing_raw_table(spark, source_dir, "reload_rejected")
    refresh.scheduled_refresh(spark, ingest.landed_payloads(spark, source_dir), run_dir, "payloads")
    return reload(spark, run_dir)
