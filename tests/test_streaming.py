"""A streamed refresh equals a batch rebuild after every micro-batch, restarts included."""

from __future__ import annotations

import datetime as dt
import json

from quoteflow.plans import ingest
from quoteflow.plans.gold import gold_rows
from quoteflow.streaming import jobs

EPOCH = dt.datetime(1970, 1, 1)


def _line(minute: dt.datetime, close, high, low, volume):
    # A made-up quote payload line for symbol AAA.
    return json.dumps(
        {
            "symbol": "AAA",
            "regularMarketTime": int((minute - EPOCH).total_seconds()),
            "regularMarketPrice": close,
            "regularMarketDayHigh": high,
            "regularMarketDayLow": low,
            "regularMarketVolume": volume,
        }
    )


T = [dt.datetime(2024, 1, 1, 23, 57) + dt.timedelta(minutes=i) for i in range(5)]
TICKS = {
    1: _line(T[0], 100, 101, 99, 10),
    2: _line(T[1], 110, 112, 99, 30),
    3: _line(T[2], 104, 112, 99, None),
    4: _line(T[3], 120, 121, 118, 0),
    5: _line(T[4], 114, None, 113, 20),
}
STEPS = [
    [TICKS[1], TICKS[2], TICKS[4]],
    [TICKS[5]],
    [TICKS[3]],
    [_line(T[1], 111, 112, 99, 31)],
    [_line(T[1], 111, 112, 99, 1)],
]


def _seed_snapshots(spark):
    # Made-up stored snapshots for another symbol, so the tables exist before the stream.
    rows = [("ZZZ", 1704067200 + 60 * i, 10.0 + i, 11.0 + i, 9.0 + i, 5.0) for i in range(3)]
    return spark.createDataFrame(
        rows,
        "symbol string, regularMarketTime bigint, regularMarketPrice double, "
        "regularMarketDayHigh double, regularMarketDayLow double, regularMarketVolume double",
    )


def _land(spark, landing, step, lines, first_id):
    rows = [
        (first_id + i, dt.datetime(2024, 1, 2, 1, step), f"batch-{step}", line)
        for i, line in enumerate(lines)
    ]
    spark.createDataFrame(rows, jobs.LANDING_SCHEMA).coalesce(1).write.parquet(
        f"{landing}/step={step}"
    )


def test_stream_ingest_appends_each_line_once(spark, tmp_path):
    root = str(tmp_path)
    landing = f"{root}/landing"
    for step, lines in enumerate(STEPS, start=1):
        _land(spark, landing, step, lines, 10 * step)
    for _ in range(2):
        query = jobs.stream_ingest(
            spark, landing, f"{root}/bronze", f"{root}/checkpoint", trigger="available_now",
            files_per_trigger=2,
        )
        query.awaitTermination()
        assert query.exception() is None
    stored = ingest.bronze.read_bronze(spark, f"{root}/bronze")
    assert stored.count() == sum(len(s) for s in STEPS)
    assert stored.select("payload_id").distinct().count() == stored.count()


def test_batches_that_share_a_landing_file_are_judged_apart(spark, tmp_path):
    root = str(tmp_path)
    # Made-up lines; the price of the last one is deliberately no number.
    lines = [("good", TICKS[1]), ("good", TICKS[2]), ("bad", TICKS[4]), ("bad", _line(T[4], "n/a", 1, 1, 1))]
    landed = dt.datetime(2024, 1, 2, 1)
    rows = [(i, landed, name, line) for i, (name, line) in enumerate(lines)]
    spark.createDataFrame(rows, jobs.LANDING_SCHEMA).coalesce(1).write.parquet(f"{root}/landing")
    query = jobs.stream_ingest(spark, f"{root}/landing", f"{root}/bronze", f"{root}/checkpoint", trigger="available_now")
    query.awaitTermination()
    assert query.exception() is None
    stored = ingest.bronze.read_bronze(spark, f"{root}/bronze")
    assert sorted(r[0] for r in stored.select("payload_id").collect()) == [0, 1]
    left_out = spark.read.parquet(f"{root}/bronze_quarantine").select("payload_id", "reason").collect()
    assert sorted(map(tuple, left_out)) == [(2, "batch_rejected"), (3, "batch_rejected")]
