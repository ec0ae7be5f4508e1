"""A refresh and the incremental merges give exactly what a full rebuild gives."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quoteflow.plans import gold, ingest
from quoteflow.plans.silver import write_silver
from quoteflow.schema import GOLD_COLUMN_NAMES
from quoteflow.workspace import new_run_dir
from tests.helpers import assert_frames_equal


def _rebuild_over_union(spark, source_dir):
    run_dir, _ = ingest.loaded_run(spark, source_dir, "union_rebuild")
    raw = ingest.raw_with_appended(spark, source_dir, f"{run_dir}/bronze")
    silver = write_silver(spark, raw, f"{run_dir}/silver")
    return silver, gold.gold_rows(silver)


def test_date_slice_reads_no_later_rows(spark, small_dir):
    silver, full = _rebuild_over_union(spark, small_dir)
    start, end = dt.date(2026, 4, 1), dt.date(2026, 4, 7)
    sliced = gold.gold_for_dates(
        silver.where(F.col("event_date") <= F.lit(end)), start, end
    ).select(*GOLD_COLUMN_NAMES)
    expected = full.where(F.col("event_date").between(F.lit(start), F.lit(end))).select(
        *GOLD_COLUMN_NAMES
    )
    assert_frames_equal(sliced.toPandas(), expected.toPandas())


def test_indicators_of_a_date_range_read_the_cleaned_table_once(spark, small_dir):
    run_dir = new_run_dir(spark, "slice_reads")
    silver = write_silver(spark, ingest.source_table(spark, small_dir, "quote_snapshots"), f"{run_dir}/silver")
    sliced = gold.gold_for_dates(silver, dt.date(2026, 4, 1), dt.date(2026, 4, 7))
    # The series is stored before it is cut into blocks, which read it several times.
    assert not set(sliced.inputFiles()) & set(silver.inputFiles())
