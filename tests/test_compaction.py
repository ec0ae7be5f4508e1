"""Merged raw files hold the same rows; a run that fails leaves the table as it was."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quoteflow.plans import ingest
from quoteflow.sources import bronze, compaction
from tests.helpers import assert_frames_equal

DAYS = [dt.date(2026, 3, 2), dt.date(2026, 3, 3)]


@pytest.fixture
def raw_table(spark, tmp_path) -> str:
    """Three loads over two dates, with repeated rows; the last load brings a new column."""
    path = f"{tmp_path}/raw"
    for n, load_id in enumerate(["a", "b", "c"]):
        rows = spark.range(40, numPartitions=4).select(
            (F.col("id") % 7).alias("payload_id"), F.element_at(F.lit(DAYS), (F.col("id") % 2 + 1).cast("int")).alias("ingest_date")
        )
        bronze.bronze_append(spark, rows.withColumn("new one", F.lit(n)) if n == 2 else rows, path, load_id)
    return path


def files(path: str) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet") and "_compaction" not in d}


def test_merging_keeps_rows_columns_and_loads(spark, raw_table):
    before, stored = bronze.read_bronze(spark, raw_table).toPandas(), len(files(raw_table))
    report = {r["ingest_date"]: r for r in compaction.compact(spark, raw_table).collect()}
    assert set(report) == set(DAYS)
    assert [(r["rows"], r["files_after"]) for r in report.values()] == [(60, 1)] * 2
    assert sum(r["files_before"] for r in report.values()) == stored
    assert len(files(raw_table)) == 2
    assert_frames_equal(bronze.read_bronze(spark, raw_table).select(*map(bronze.quoted, before.columns)).toPandas(), before)

    # Later loads are appended as before, and merged with the earlier ones next time.
    bronze.bronze_append(spark, spark.range(5).select(F.lit(DAYS[0]).alias("ingest_date"), F.col("id").alias("payload_id")), raw_table, "d")
    assert bronze.read_bronze(spark, raw_table, "d").count() == 5
    compaction.compact(spark, raw_table)
    loads = {r["load_id"]: r["count"] for r in bronze.read_bronze(spark, raw_table).groupBy("load_id").count().collect()}
    assert loads == {"a": 40, "b": 40, "c": 40, "d": 5}
    bronze.empty_load_date(spark, raw_table, DAYS[0])
    assert bronze.read_bronze(spark, raw_table).count() == 60
    assert compaction.compact(spark, raw_table).count() == 2


def test_large_dates_end_in_files_of_the_target_size(spark, raw_table):
    size = compaction.data_files(spark, raw_table)[DAYS[0]][1]
    report = compaction.compact(spark, raw_table, before=DAYS[1], target_bytes=size // 3 + 1).collect()
    found = {r["ingest_date"]: (r["files_before"], r["files_after"]) for r in report}
    assert found[DAYS[0]][1] == 3
    assert found[DAYS[1]][0] == found[DAYS[1]][1] > 3


def test_failures_leave_the_table_complete(spark, raw_table, monkeypatch):
    before = files(raw_table)
    count = compaction.fingerprints
    monkeypatch.setattr(compaction, "fingerprints", lambda rows: count(rows if "merged" not in rows.inputFiles()[0] else rows.limit(9)))
    with pytest.raises(compaction.RowsChangedError):
        compaction.compact(spark, raw_table)
    assert files(raw_table) == before
    monkeypatch.undo()

    move = compaction._Folders.move

    def fail_on_new(self, source, target):
        if "/new/" in source:
            raise OSError("made up for the test")
        move(self, source, target)

    monkeypatch.setattr(compaction._Folders, "move", fail_on_new)
    with pytest.raises(OSError):
        compaction.compact(spark, raw_table)
    assert files(raw_table) == before
    monkeypatch.undo()

    # A run that was killed between its two moves: the next one brings the date back first.
    name = f"ingest_date={DAYS[0]}"
    compaction._Folders(spark, raw_table).move(f"{raw_table}/{name}", f"{raw_table}/_compaction/killed/old/{name}")
    assert {r["rows"] for r in compaction.compact(spark, raw_table).collect()} == {60}


def test_merging_a_loaded_table(spark, odd_dir):
    report = ingest.raw_compaction(spark, odd_dir).toPandas()
    days = ingest.ingest_day_partition(spark, odd_dir).toPandas()
    assert dict(zip(report["ingest_date"], report["rows"])) == dict(zip(days["ingest_date"], days["rows"]))
    assert (report["files_after"] == 1).all() and (report["files_before"] >= 1).all()
