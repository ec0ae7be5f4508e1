"""Raw-layer jobs: parse landed payloads, check batches, load the raw table, report on it."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.functions.expressions import epoch_seconds_to_ts, utc_date
from quoteflow.operators import cleanse
from quoteflow.schema import QUOTE_FIELD_NAMES
from quoteflow.sources import bronze, compaction, payloads
from quoteflow.sources.tables import source_table, spread
from quoteflow.workspace import new_run_dir

LOG = logging.getLogger(__name__)

PAYLOAD_TABLE = "quote_payloads"
RAW_TABLE = "quote_snapshots"


def landed_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed payload lines, spread over the cores for parsing."""
    return spread(source_table(spark, source_dir, PAYLOAD_TABLE))


def parsed_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return payloads.parse_payloads(landed_payloads(spark, source_dir))


def payload_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """One typed row per landed line, one column per quote field; broken lines are not valid."""
    return parsed_payloads(spark, source_dir).select(
        "payload_id", "landed_ts", "valid", *QUOTE_FIELD_NAMES
    )


def nested_to_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """The list and object values of each JSON-object line, as JSON text."""
    return (
        parsed_payloads(spark, source_dir)
        .where(F.col("valid"))
        .select("payload_id", "tags", "venue")
    )


def batch_type_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed batch file: lines, objects, values that do not fit, and the verdict."""
    return payloads.batch_verdicts(parsed_payloads(spark, source_dir)).select(
        "batch_file", "lines", "objects", "bad_values", "accepted"
    )


def load_payloads(
    spark: SparkSession,
    landed: DataFrame,
    bronze_path: str,
    load_id: str,
    quarantine_path: str,
    report_path: str | None = None,
) -> dict[str, int]:
    """Load landed lines into the raw table at ``bronze_path``; quarantine what is left out.

    Returns the load report: rows appended, batches rejected, lines skipped. With ``report_path``, the
    load also stores its :func:`run_figures` there; a retried load replaces its own.
    """
    # Parsed once and kept (memory, spilling to disk) for the verdicts, the append and the
    # quarantine; lost blocks are recomputed from the landed lines.
    parsed = payloads.parse_payloads(landed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        verdicts = payloads.batch_verdicts(parsed).persist(StorageLevel.MEMORY_AND_DISK)
        judged = payloads.with_verdicts(parsed, verdicts)
        stored = bronze.stored_schema(spark, bronze_path)
        rows = payloads.accepted_rows(judged, stored, widen=True)
        appended = bronze.bronze_append(spark, rows, bronze_path, load_id)
        skipped = Observation(f"skipped_{load_id}")
        payloads.rejected_rows(judged).observe(
            skipped, F.count(F.when(F.col("reason") == "not_object", 1)).alias("lines")
        ).withColumn("load_id", F.lit(load_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("load_id").parquet(quarantine_path)
        rejected = verdicts.where(~F.col("accepted")).count()
        if report_path is not None:
            others = bronze.read_bronze(spark, bronze_path).where(F.col("load_id") != load_id).count()
            figures = run_figures(judged, others).withColumn("load_id", F.lit(load_id))
            figures.coalesce(1).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("load_id").parquet(report_path)
        report = {
            "rows_appended": appended,
            "batches_rejected": int(rejected),
            "lines_skipped": int(skipped.get["lines"]),
        }
        verdicts.unpersist()
    finally:
        parsed.unpersist()
    LOG.info("load %s: %s", load_id, report)
    return report


def run_figures(judged: DataFrame, rows_before: int) -> DataFrame:
    """What the runs in ``judged`` (parsed lines with verdicts) appended, rejected and skipped.

    Runs start every minute and load the batches that were complete in it. A load that catches up on
    several minutes has one row for each, also for those that append nothing. ``raw_rows`` counts the
    raw table after the run, which held ``rows_before`` before the first.
    """
    valid, accepted = F.col("valid"), F.col("accepted")
    batches = judged.groupBy("batch_file").agg(
        F.date_trunc("minute", F.max("landed_ts")).alias("run_ts"),
        F.bool_and(accepted).alias("accepted"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~valid).alias("lines_skipped"),
        F.count_if(valid & ~accepted).alias("lines_rejected"),
        F.count_if(valid & accepted).alias("rows_appended"),
    )
    runs = batches.groupBy("run_ts").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if(~accepted).alias("batches_rejected"),
        *[F.sum(c).alias(c) for c in ("lines", "lines_skipped", "lines_rejected", "rows_appended")],
    )
    # One row per minute: half a million for a year of missed runs.
    so_far = F.sum("rows_appended").over(Window.orderBy("run_ts"))
    return runs.withColumn("raw_rows", F.lit(rows_before) + so_far)


def undeclared_field_report(spark: SparkSession, landed: DataFrame) -> DataFrame:
    """Load ``landed`` lines, then list the raw columns that came from keys nobody declared.

    Per column: the key exactly as it was delivered, its type, the rows that hold a value, and when the first of them landed.
    """
    run_dir = new_run_dir(spark, "new_fields")
    load_payloads(spark, landed, f"{run_dir}/bronze", "new_fields", f"{run_dir}/quarantine")
    raw = bronze.read_bronze(spark, f"{run_dir}/bronze")
    declared = {*payloads.BRONZE_PAYLOAD_COLUMNS, "batch_file", "load_id"}
    added = [f for f in raw.schema.fields if f.name not in declared]
    measures = [
        F.struct(
            F.lit(f.metadata.get(payloads.KEY_NOTE, f.name)).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.count(_column(f.name)).alias("filled_rows"),
            F.min(F.when(_column(f.name).isNotNull(), F.col("ingest_ts"))).alias("first_landed_ts"),
        )
        for f in added
    ]
    if not measures:
        return spark.createDataFrame(
            [],
            "column_name string, data_type string, filled_rows bigint, first_landed_ts timestamp",
        )
    return raw.agg(F.array(*measures).alias("columns")).select(F.inline("columns"))


def _column(name: str) -> Column:
    return F.col(bronze.quoted(name))


def loaded_run(spark: SparkSession, source_dir: str, job: str) -> tuple[str, dict[str, int]]:
    """Load ``quote_payloads`` of ``source_dir`` into a fresh raw table; returns its run folder."""
    run_dir = new_run_dir(spark, job)
    report = load_payloads(
        spark,
        landed_payloads(spark, source_dir),
        f"{run_dir}/bronze",
        job,
        f"{run_dir}/quarantine",
    )
    return run_dir, report


def growing_raw_table(spark: SparkSession, source_dir: str, job: str) -> str:
    """A fresh run folder whose raw table, ``bronze``, holds the snapshots as its first load.

    Later loads append to the same table.
    """
    run_dir = new_run_dir(spark, job)
    snapshots = source_table(spark, source_dir, RAW_TABLE).withColumn("ingest_date", utc_date("ingest_ts"))
    bronze.bronze_append(spark, snapshots.hint("rebalance", "ingest_date"), f"{run_dir}/bronze", RAW_TABLE)
    return run_dir


def load_into(spark: SparkSession, landed: DataFrame, run_dir: str, load_id: str) -> dict[str, int]:
    """Append ``landed`` lines to the raw table of ``run_dir``, with its quarantine and load report."""
    paths = f"{run_dir}/quarantine", f"{run_dir}/load_report"
    return load_payloads(spark, landed, f"{run_dir}/bronze", load_id, *paths)


def extract_to_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the landed payloads into the raw table and return the appended rows as stored."""
    run_dir, _ = loaded_run(spark, source_dir, "extract_to_bronze")
    return bronze.read_bronze(spark, f"{run_dir}/bronze").select(
        *payloads.BRONZE_PAYLOAD_COLUMNS
    )


def rejected_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarantined lines: not JSON objects, or in a batch rejected for a bad value."""
    run_dir, _ = loaded_run(spark, source_dir, "rejected_payloads")
    columns = "payload_id bigint, batch_file string, payload string, reason string"
    return spark.read.schema(columns).parquet(f"{run_dir}/quarantine")


def ingest_day_partition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per load date: rows appended and distinct accepted batch files, read from the layout."""
    run_dir, _ = loaded_run(spark, source_dir, "ingest_day_partition")
    stored = bronze.read_bronze(spark, f"{run_dir}/bronze")
    return stored.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("batch_file").alias("batches"),
    )


def raw_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the landed payloads, then merge the small files the load left on each load date.

    Per load date: its rows, and its data files before and after.
    """
    run_dir, _ = loaded_run(spark, source_dir, "raw_compaction")
    return compaction.compact(spark, f"{run_dir}/bronze")


def touched_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed batch, the event dates its usable quotes fall on (partitions it can change)."""
    judged = payloads.with_verdicts(parsed_payloads(spark, source_dir))
    rows = payloads.accepted_rows(judged)
    ts = epoch_seconds_to_ts("regularMarketTime")
    usable = rows.where(cleanse.valid_quote_condition(rows) & ts.isNotNull())
    return usable.groupBy("batch_file", utc_date(ts).alias("event_date")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def schema_conform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load type and mode of every raw-table column, in table order."""
    return bronze.schema_conform(spark, source_table(spark, source_dir, RAW_TABLE))


def raw_with_appended(spark: SparkSession, source_dir: str, appended_path: str) -> DataFrame:
    """The raw table: stored snapshots plus the loads appended under ``appended_path``.

    Columns are matched by name; a column one side lacks reads NULL there.
    """
    stored = source_table(spark, source_dir, RAW_TABLE)
    appended = bronze.read_bronze(spark, appended_path).drop("load_id", "ingest_date")
    conflicts = bronze.type_conflicts(stored.schema, appended.schema)
    if conflicts:
        raise bronze.LossyBatchError(", ".join(conflicts))
    return stored.unionByName(appended, allowMissingColumns=True)


def schema_evolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the stored raw table after an append has widened it, with their type and filled rows."""
    run_dir = growing_raw_table(spark, source_dir, "schema_evolution")
    load_into(spark, landed_payloads(spark, source_dir), run_dir, "payloads")
    widened = bronze.read_bronze(spark, f"{run_dir}/bronze")
    return column_report(widened.drop("batch_file", *bronze.PARTITION_COLUMNS))


def column_report(table: DataFrame) -> DataFrame:
    """One row per column: its name, type and rows that are not NULL. Names may hold any character."""
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.count(_column(f.name)).alias("filled_rows"),
        )
        for f in table.schema.fields
    ]
    return table.agg(F.array(*rows).alias("columns")).select(F.inline("columns"))


def load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per load run, as the load itself stored it for monitoring; see :func:`run_figures`."""
    run_dir = growing_raw_table(spark, source_dir, "load_report")
    load_into(spark, landed_payloads(spark, source_dir), run_dir, "payloads")
    return spark.read.parquet(f"{run_dir}/load_report").drop("load_id")
