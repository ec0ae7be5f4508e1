"""Structured Streaming jobs over landed payload files.

Landing files hold the columns of the landed-payload table (``payload_id``, ``landed_ts``,
``batch_file``, ``payload``); a file holds one load batch or several, each of them whole. The file
source hands whole files to each micro-batch, so a batch is judged whole, and ``maxFilesPerTrigger``
bounds the work of one micro-batch. To catch up on many small batches, land them in few files. Every sink is written from ``foreachBatch``:

* the raw append uses the micro-batch id as its ``load_id``; a retried micro-batch overwrites
  its own partitions instead of adding copies;
* the cleaned and indicator tables are merged incrementally (see
  :mod:`quoteflow.plans.refresh`): the best row of a key and a recomputation from stored rows
  are both idempotent, so replaying a micro-batch changes nothing;
* small derived tables (latest quote per symbol, label changes) are written as numbered
  versions, one per micro-batch, and read at their newest version.

Progress lives in the checkpoint folder: a restart resumes after the last committed micro-batch
and a restart with no new files changes nothing. The trigger is either a processing-time
interval (the refresh cadence, one minute by default) or ``available_now`` to process every
landed file and stop.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteflow.functions.expressions import utc_date
from quoteflow.operators import cleanse
from quoteflow.operators.blocks import MAX_BROADCAST_SYMBOLS, checked_broadcast
from quoteflow.plans import ingest
from quoteflow.plans.refresh import merge_gold, merge_silver
from quoteflow.plans.reports import signal_change_rows
from quoteflow.schema import GOLD_COLUMN_NAMES
from quoteflow.sources import bronze, payloads
from quoteflow.sources.tables import spread, stored

LOG = logging.getLogger(__name__)

LANDING_SCHEMA = "payload_id bigint, landed_ts timestamp, batch_file string, payload string"
DEFAULT_TRIGGER = "1 minute"
DEFAULT_FILES_PER_TRIGGER = 500


def landed_stream(
    spark: SparkSession, landing_dir: str, files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER
) -> DataFrame:
    """Landing files as a stream, oldest first, at most ``files_per_trigger`` per micro-batch."""
    return (
        spark.readStream.schema(LANDING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def _start(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger: str,
    name: str,
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option(
        "checkpointLocation", checkpoint_dir
    ).queryName(name)
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def load_micro_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, bronze_path: str, quarantine_path: str
) -> DataFrame:
    """Append one micro-batch's accepted lines to the raw table; returns the accepted rows."""
    load_id = f"stream-{batch_id:09d}"
    report = ingest.load_payloads(spark, spread(batch), bronze_path, load_id, quarantine_path)
    LOG.info("micro-batch %d: %s", batch_id, report)
    return bronze.read_bronze(spark, bronze_path, load_id)


def stream_ingest(
    spark: SparkSession,
    landing_dir: str,
    bronze_path: str,
    checkpoint_dir: str,
    trigger: str = DEFAULT_TRIGGER,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Keep appending newly landed payload lines to the raw table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_micro_batch(spark, batch, batch_id, bronze_path, f"{bronze_path}_quarantine")

    return _start(
        landed_stream(spark, landing_dir, files_per_trigger),
        handle,
        checkpoint_dir,
        trigger,
        "stream_ingest",
    )


def stream_refresh(
    spark: SparkSession,
    landing_dir: str,
    tables: dict[str, str],
    checkpoint_dir: str,
    trigger: str = DEFAULT_TRIGGER,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    after_batch: Callable[[int, DataFrame, list], None] | None = None,
) -> StreamingQuery:
    """Append each micro-batch, then merge it into existing cleaned and indicator tables.

    ``tables`` names the folders: ``bronze``, ``quarantine``, ``silver`` and ``gold``; the
    cleaned and indicator tables must already exist (a full rebuild of the stored raw rows).
    After every micro-batch both equal a full rebuild over all raw rows so far.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        new_rows = load_micro_batch(
            spark, batch, batch_id, tables["bronze"], tables["quarantine"]
        )
        touched = merge_silver(spark, tables["silver"], new_rows)
        changed = merge_gold(spark, tables["silver"], tables["gold"], touched, new_rows)
        LOG.info("micro-batch %d: dates %s touched, %s rewritten", batch_id, touched, changed)
        if after_batch is not None:
            after_batch(batch_id, new_rows, touched)

    return _start(
        landed_stream(spark, landing_dir, files_per_trigger),
        handle,
        checkpoint_dir,
        trigger,
        "stream_refresh",
    )


# --- small derived tables kept as numbered versions ---------------------------------------


def version_path(root: str, batch_id: int) -> str:
    return f"{root}/v={batch_id:09d}"


def read_newest_version(
    spark: SparkSession, root: str, below: int | None = None
) -> DataFrame | None:
    """The newest version of a versioned table (older than ``below`` if given), or None.

    A retried micro-batch reads the version before its own, never the one it rewrites.
    """
    stored = bronze.stored_schema(spark, root)
    if stored is None:
        return None
    table = spark.read.parquet(root)
    if below is not None:
        table = table.where(F.col("v") < below)
    newest = table.agg(F.max("v")).first()[0]
    if newest is None:
        return None
    return table.where(F.col("v") == newest).drop("v")


LATEST_QUOTE_COLUMNS = ["symbol", "event_ts", "close", "volume", "change_pct"]


def latest_quotes(typed: DataFrame) -> DataFrame:
    """Per symbol, the cleaned row with the greatest event time (then the cleaned-row order)."""
    order = [F.col("event_ts").desc()] + [
        F.col(c).desc_nulls_last() for c in cleanse.SILVER_RANK_ORDER
    ]
    best = Window.partitionBy("symbol").orderBy(*order)
    return typed.where(F.col("event_ts").isNotNull()).withColumn(
        "_rn", F.row_number().over(best)
    ).where(F.col("_rn") == 1).drop("_rn")


def stream_latest_quote(
    spark: SparkSession,
    landing_dir: str,
    state_path: str,
    checkpoint_dir: str,
    trigger: str = DEFAULT_TRIGGER,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Keep the latest clean quote of every symbol as payloads stream in.

    State is a table of one row per symbol; each micro-batch merges its accepted rows with the
    previous version (a late row never wins over a later quote; a higher-volume re-poll of the
    same quote does) and writes the next version.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Parsed once for the verdicts and the rows.
        parsed = payloads.parse_payloads(spread(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            judged = payloads.with_verdicts(parsed)
            typed = cleanse.typed_valid_rows(payloads.accepted_rows(judged)).drop("_raw_time")
            previous = read_newest_version(spark, state_path, below=batch_id)
            candidates = typed.select(*cleanse.SILVER_RANK_ORDER, "symbol", "event_ts")
            if previous is not None:
                candidates = candidates.unionByName(previous)
            latest_quotes(candidates).write.mode("overwrite").parquet(
                version_path(state_path, batch_id)
            )
        finally:
            parsed.unpersist()

    return _start(
        landed_stream(spark, landing_dir, files_per_trigger),
        handle,
        checkpoint_dir,
        trigger,
        "stream_latest_quote",
    )


def read_latest_quotes(spark: SparkSession, state_path: str) -> DataFrame:
    return read_newest_version(spark, state_path).select(*LATEST_QUOTE_COLUMNS)


def stream_signal_alerts(
    spark: SparkSession,
    landing_dir: str,
    tables: dict[str, str],
    checkpoint_dir: str,
    trigger: str = DEFAULT_TRIGGER,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Keep the list of trading-label changes current as quotes stream in.

    Runs the streamed refresh and, after each micro-batch with timed rows, writes the next
    version of the change list under ``tables["alerts"]``: the changes of the symbols that
    received rows are recomputed from the earliest touched date (a late row can alter later
    labels), the rest is carried over from the previous version.
    """

    def publish(batch_id: int, new_rows: DataFrame, touched: list) -> None:
        merge_alerts(spark, tables["gold"], tables["alerts"], batch_id, new_rows, touched)

    return stream_refresh(
        spark, landing_dir, tables, checkpoint_dir, trigger, files_per_trigger, after_batch=publish
    )


def merge_alerts(
    spark: SparkSession,
    gold_path: str,
    alerts_root: str,
    batch_id: int,
    new_rows: DataFrame,
    touched: list,
) -> None:
    """Write the change list after a merge of ``new_rows`` that touched the dates ``touched``."""
    gold = spark.read.parquet(gold_path).select(*GOLD_COLUMN_NAMES, "event_date")
    previous = read_newest_version(spark, alerts_root, below=batch_id)
    if previous is None:
        fresh = signal_change_rows(gold)
    elif not [d for d in touched if d is not None]:
        return
    else:
        since = F.lit(min(d for d in touched if d is not None))
        timed = cleanse.typed_valid_rows(new_rows).where(F.col("event_ts").isNotNull())
        keys = checked_broadcast(stored(timed.select("symbol").distinct(), "alert_symbols"), MAX_BROADCAST_SYMBOLS)
        touched = gold.join(keys, "symbol", "left_semi")
        newest_first = Window.partitionBy("symbol").orderBy(F.col("event_ts").desc())
        last_before = (
            touched.where(F.col("event_date") < since)
            .withColumn("_rn", F.row_number().over(newest_first))
            .where(F.col("_rn") == 1)
            .drop("_rn")
        )
        recent = touched.where(F.col("event_date") >= since)
        # Stored once, as finding each label's predecessor reads the rows several times.
        labels = recent.unionByName(last_before).select("symbol", "event_ts", "decision_signal", "price_close")
        changes = signal_change_rows(stored(labels, "alert_labels")).where(utc_date("event_ts") >= since)
        kept = previous.join(keys, "symbol", "left_anti").unionByName(
            previous.join(keys, "symbol", "left_semi").where(utc_date("event_ts") < since)
        )
        fresh = kept.unionByName(changes)
    fresh.write.mode("overwrite").parquet(version_path(alerts_root, batch_id))


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    return read_newest_version(spark, alerts_path)
