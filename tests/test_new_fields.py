"""Payload keys nobody declared become raw columns; the load report adds up."""

from __future__ import annotations

import datetime as dt
import json

from quoteflow.plans import ingest
from quoteflow.sources import bronze

LANDED = "payload_id bigint, landed_ts timestamp, batch_file string, payload string"


def _load(spark, root, load_id, objects):
    # Made-up payloads: only the keys under test.
    rows = [
        (i, dt.datetime(2024, 1, 2), load_id, o if isinstance(o, str) else json.dumps(o))
        for i, o in enumerate(objects)
    ]
    landed = spark.createDataFrame(rows, LANDED)
    ingest.load_payloads(spark, landed, f"{root}/bronze", load_id, f"{root}/quarantine")
    return bronze.read_bronze(spark, f"{root}/bronze")


def test_undeclared_keys_become_columns(spark, tmp_path):
    _load(spark, tmp_path, "a", [{"symbol": "AAA"}])
    table = _load(
        spark,
        tmp_path,
        "b",
        [
            {"symbol": "BBB", "whole": 2.0, "part": 1, "mixed": 5, "flag": True, "none": None},
            {"symbol": "CCC", "whole": 3, "part": 1.5, "mixed": "x y", "a b-c.d": [1, None]},
            '{"symbol": "DDD", "part": NaN, "Symbol": "other", "regularMarketPrice": NaN}',
        ],
    )
    types = {f.name: f.dataType.simpleString() for f in table.schema.fields}
    assert (types["whole"], types["part"], types["flag"]) == ("bigint", "double", "boolean")
    assert (types["mixed"], types["none"], types["a b-c.d"]) == ("string", "string", "string")
    rows = {r["symbol"]: r.asDict() for r in table.collect()}
    assert rows["AAA"]["whole"] is None and rows["AAA"]["mixed"] is None
    assert (rows["BBB"]["whole"], rows["CCC"]["whole"]) == (2, 3)
    assert (rows["BBB"]["mixed"], rows["CCC"]["mixed"]) == ("5", "x y")
    assert json.loads(rows["CCC"]["a b-c.d"]) == [1, None]
    assert rows["DDD"]["part"] != rows["DDD"]["part"]
    assert [v for k, v in rows["DDD"].items() if k.startswith("Symbol_")] == ["other"]

    # A later load whose values do not fit the stored type keeps them beside it.
    table = _load(spark, tmp_path, "c", [{"symbol": "EEE", "whole": "many", "part": 4}])
    last = table.where("symbol = 'EEE'").first()
    assert (last["whole"], last["whole_string"], last["part"]) == (None, "many", 4.0)


def test_keys_are_reported_exactly(spark, tmp_path):
    keys = ["Fee", "fee", "dealer's fee", "a`b", "load_id"]
    landed = [(i, dt.datetime(2024, 1, 2), "a", json.dumps({"symbol": "A", k: i})) for i, k in enumerate(keys)]
    report = ingest.undeclared_field_report(spark, spark.createDataFrame(landed, LANDED)).collect()
    assert sorted((r["column_name"], r["data_type"], r["filled_rows"]) for r in report) == sorted((k, "bigint", 1) for k in keys)


def test_load_report_adds_up(spark, small_dir):
    report = ingest.load_report(spark, small_dir).orderBy("run_ts").toPandas()
    landed = ingest.source_table(spark, small_dir, "quote_payloads")
    verdicts = ingest.batch_type_check(spark, small_dir).toPandas()
    assert report["run_ts"].is_unique
    assert report["lines"].sum() == landed.count()
    assert report["batches"].sum() == len(verdicts)
    assert report["batches_rejected"].sum() == (~verdicts["accepted"]).sum()
    parts = report["rows_appended"] + report["lines_skipped"] + report["lines_rejected"]
    assert (report["lines"] == parts).all()
    snapshots = ingest.source_table(spark, small_dir, "quote_snapshots").count()
    assert (report["raw_rows"] == snapshots + report["rows_appended"].cumsum()).all()
