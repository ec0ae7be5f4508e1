"""Loads that append nothing, whole-table replacement, and rounding on decimal digits."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql import functions as F

from quoteflow.functions.expressions import fixed_decimals_text, round_half_away
from quoteflow.plans import ingest
from quoteflow.sources import bronze, payloads
from quoteflow.sources.tables import date_clustered_write, read_description, table_replace

VALUES = [0.00335499963, 1.005, -1.005, 2.675, -0.0004, 1e30, 0.5, -2.5, 123456789.125, 1e-12]


def exact(value: float, digits: int) -> Decimal:
    return Decimal(repr(value)).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP, Context(prec=60))


@pytest.mark.parametrize("digits", [2, 5])
def test_rounds_once_on_decimal_digits(spark, digits):
    df = spark.createDataFrame([(v,) for v in VALUES], "v double")
    rows = df.select("v", round_half_away("v", digits).alias("r"), fixed_decimals_text("v", digits).alias("t")).collect()
    for row in rows:
        assert row["r"] == float(exact(row["v"], digits))
        assert Decimal(row["t"]) == exact(row["v"], digits)
        assert not row["t"].startswith("-0.") or Decimal(row["t"]) != 0


def landed(spark, lines):
    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(i, at, "batch-1", line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "payload_id bigint, landed_ts timestamp, batch_file string, payload string")


def test_load_without_accepted_rows_leaves_an_empty_table(spark, tmp_path):
    # Made-up lines: one breaks the batch's types, one is cut off.
    lines = landed(spark, ['{"symbol": "AAA-USD", "regularMarketPrice": "n/a"}', '{"symbol": "AA'])
    for _ in range(2):  # a retried load
        report = ingest.load_payloads(spark, lines, f"{tmp_path}/raw", "load-1", f"{tmp_path}/left_out")
    assert report == {"rows_appended": 0, "batches_rejected": 1, "lines_skipped": 1}
    raw = bronze.read_bronze(spark, f"{tmp_path}/raw")
    assert raw.count() == 0
    assert set(payloads.BRONZE_PAYLOAD_COLUMNS) <= set(raw.columns)
    assert spark.read.parquet(f"{tmp_path}/left_out").count() == 2


def test_only_whole_json_objects_are_valid(spark):
    # Made-up payloads with typical damage.
    lines = {
        '{"symbol": "A", "regularMarketPrice": 1}': True,
        ' {"symbol": "A", "regularMarketPrice": NaN} ': True,
        "{'symbol': 'A'}": False,
        '{"symbol": "A"} rest': False,
        '{"symbol": "A"} {"symbol": "B"}': False,
        '["A"]': False,
    }
    found = payloads.parse_payloads(landed(spark, list(lines))).select("payload", "valid").collect()
    assert {r["payload"]: r["valid"] for r in found} == lines


def test_number_text_ends_with_the_number(spark):
    found = payloads.parse_payloads(landed(spark, ['{"regularMarketPrice": "101.25\\n"}'])).first()
    assert found["regularMarketPrice"] is None and found["bad_values"] == 1


def test_replacing_a_table_drops_its_old_partitions(spark, tmp_path):
    days = spark.range(3).select(
        F.lit("A").alias("symbol"), F.lit(0).alias("event_ts"), F.date_add(F.lit("2026-03-02"), F.col("id").cast("int")).alias("event_date")
    )
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        date_clustered_write(days, f"{tmp_path}/t")
        date_clustered_write(days.limit(1), f"{tmp_path}/t")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert spark.read.parquet(f"{tmp_path}/t").count() == 1


def test_a_failed_replacement_leaves_the_old_table(spark, tmp_path):
    path = f"{tmp_path}/table"
    days = spark.range(4).select(
        F.lit("A").alias("symbol"), F.col("id").alias("event_ts"), F.date_add(F.lit("2026-03-02"), F.col("id").cast("int")).alias("event_date")
    )
    table_replace(spark, days, path, "first")
    broken = F.when(F.col("event_ts") == 3, F.raise_error(F.lit("made up for the test"))).otherwise(F.lit("B"))
    with pytest.raises(Exception, match="made up for the test"):
        table_replace(spark, days.withColumn("symbol", broken), path, "second")
    assert sorted(spark.read.parquet(path).select("symbol", "event_ts").collect()) == [("A", i) for i in range(4)]
    assert read_description(spark, path) == "first"

    table_replace(spark, days.where("event_ts < 2").withColumn("symbol", F.lit("C")), path, "third")
    assert sorted(spark.read.parquet(path).select("symbol", "event_ts").collect()) == [("C", 0), ("C", 1)]
    assert read_description(spark, path) == "third"
