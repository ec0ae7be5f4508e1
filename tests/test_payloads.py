"""Landed payload parsing and the raw-table load, against a plain Python reading of the lines."""

from __future__ import annotations

import decimal
import json
import math
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quoteflow.plans import ingest
from quoteflow.sources import bronze, payloads

PLAIN = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")
TARGETS = dict(payloads.PAYLOAD_FIELDS)


def _load(line):
    try:
        obj = json.loads(line)
    except (ValueError, TypeError):
        return None
    return obj if isinstance(obj, dict) else None


def _convert(value, target):
    """(value, bad) under the loader's rules, written out by hand."""
    if value is None:
        return None, False
    if target == "json":
        return value, False
    if target == "string":
        return (value, False) if isinstance(value, str) else (None, True)
    if target == "boolean":
        return (value, False) if isinstance(value, bool) else (None, True)
    if isinstance(value, bool) or isinstance(value, (dict, list)):
        return None, True
    if isinstance(value, str):
        if not PLAIN.match(value):
            return None, True
        number = decimal.Decimal(value)
    else:
        number = value
    if target == "double":
        return float(number), False
    if isinstance(number, float) and (math.isnan(number) or math.isinf(number)):
        return None, True
    d = decimal.Decimal(str(number)) if isinstance(number, float) else decimal.Decimal(number)
    if d != d.to_integral_value():
        return None, True
    return int(d), False


def brute_force(pdf: pd.DataFrame) -> pd.DataFrame:
    out = []
    for row in pdf.itertuples():
        obj = _load(row.payload)
        rec = {"payload_id": row.payload_id, "batch_file": row.batch_file, "valid": obj is not None}
        bad = 0
        for name, target in payloads.PAYLOAD_FIELDS:
            value, not_fit = _convert(obj.get(name) if obj else None, target)
            rec[name] = value
            bad += int(not_fit and obj is not None)
        rec["bad_values"] = bad
        out.append(rec)
    return pd.DataFrame(out)


@pytest.fixture(scope="module")
def landed(spark, odd_dir):
    return ingest.landed_payloads(spark, odd_dir)


@pytest.fixture(scope="module")
def expected(landed):
    return brute_force(landed.select("payload_id", "batch_file", "payload").toPandas())


def test_parse_matches_a_plain_reading(landed, expected):
    got = payloads.parse_payloads(landed).toPandas().set_index("payload_id").sort_index()
    exp = expected.set_index("payload_id").sort_index()
    assert got["valid"].tolist() == exp["valid"].tolist()
    assert got["bad_values"].tolist() == exp["bad_values"].tolist()
    for name, target in payloads.PAYLOAD_FIELDS:
        for g, e in zip(got[name].tolist(), exp[name].tolist()):
            if target == "json":
                assert (g is None and e is None) or json.loads(g) == e, name
            elif isinstance(e, float) and math.isnan(e):
                assert isinstance(g, float) and math.isnan(g), name
            else:
                g = None if (isinstance(g, float) and math.isnan(g)) else g
                assert g == e or (g is None and e is None), (name, g, e)


def test_batch_verdicts_and_quarantine(spark, landed, expected):
    verdicts = payloads.batch_verdicts(payloads.parse_payloads(landed)).toPandas()
    exp = expected.groupby("batch_file").agg(
        lines=("valid", "size"),
        objects=("valid", "sum"),
        bad_values=("bad_values", "sum"),
    )
    got = verdicts.set_index("batch_file").sort_index()
    exp = exp.sort_index()
    assert got["lines"].tolist() == exp["lines"].tolist()
    assert got["objects"].tolist() == exp["objects"].astype(int).tolist()
    assert got["bad_values"].tolist() == exp["bad_values"].tolist()
    assert got["accepted"].tolist() == (exp["bad_values"] == 0).tolist()
    judged = payloads.with_verdicts(payloads.parse_payloads(landed))
    accepted = payloads.accepted_rows(judged).count()
    rejected = payloads.rejected_rows(judged).count()
    assert accepted + rejected == landed.count()
    ok_batches = set(exp.index[exp["bad_values"] == 0])
    assert accepted == int(expected[expected["valid"] & expected["batch_file"].isin(ok_batches)].shape[0])


def test_loaded_rows_and_reports(spark, odd_dir, expected):
    run_dir, report = ingest.loaded_run(spark, odd_dir, "test_load")
    stored = bronze.read_bronze(spark, f"{run_dir}/bronze")
    ok_batches = set(
        expected.groupby("batch_file")["bad_values"].sum().loc[lambda s: s == 0].index
    )
    keep = expected[expected["valid"] & expected["batch_file"].isin(ok_batches)]
    assert report["rows_appended"] == len(keep) == stored.count()
    assert report["lines_skipped"] == int((~expected["valid"]).sum())
    assert sorted(r[0] for r in stored.select("payload_id").collect()) == sorted(keep["payload_id"])
    per_day = ingest.ingest_day_partition(spark, odd_dir).agg(F.sum("rows")).first()[0]
    assert per_day == len(keep)
    folders = os.listdir(f"{run_dir}/bronze".removeprefix("file:"))
    assert folders and all(f.startswith("ingest_date=") for f in folders if not f.startswith("_"))


def _quote(t, **extra):
    # A made-up quote for the raw-table load tests.
    base = {"symbol": "AAA", "regularMarketTime": t, "regularMarketPrice": 100.0, "regularMarketVolume": 10}
    base.update(extra)
    return json.dumps(base)


def _batch(spark, name, lines, start_id):
    rows = [(start_id + i, "2024-01-01 00:00:00", name, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "payload_id bigint, landed_ts string, batch_file string, payload string").withColumn(
        "landed_ts", F.to_timestamp("landed_ts")
    )


def test_raw_table_batches_in_order(spark, tmp_path):
    path = str(tmp_path / "bronze")
    a = _quote(1704067200, tags=["a", "b"], venue={"id": 1, "name": None}, priceHint=2)
    batch_a = _batch(spark, "a", [a], 1)
    batch_b = _batch(spark, "b", [_quote(1704067260, tradeable=True)], 2)
    batch_c = _batch(spark, "c", [], 3)
    batch_d = _batch(spark, "d", [a], 4)
    batch_e = _batch(spark, "e", [_quote(1704067320, priceHint=2.5)], 5)

    def load(batch, load_id):
        return ingest.load_payloads(spark, batch, path, load_id, str(tmp_path / "quarantine"))

    assert load(batch_a, "A")["rows_appended"] == 1
    first = bronze.read_bronze(spark, path).first()
    assert json.loads(first["tags"]) == ["a", "b"]
    assert json.loads(first["venue"]) == {"id": 1, "name": None}
    assert load(batch_b, "B")["rows_appended"] == 1
    table = bronze.read_bronze(spark, path)
    assert "tradeable" in table.columns
    assert table.where(F.col("load_id") == "A").first()["tradeable"] is None
    assert load(batch_c, "C")["rows_appended"] == 0
    assert load(batch_d, "D")["rows_appended"] == 1
    assert bronze.read_bronze(spark, path).count() == 3
    assert load(batch_d, "D")["rows_appended"] == 1
    assert bronze.read_bronze(spark, path).count() == 3
    # priceHint is a double column, so 2.5 fits; a changed column type is rejected instead.
    assert load(batch_e, "E")["rows_appended"] == 1
    lossy = bronze.read_bronze(spark, path).limit(1).withColumn("priceHint", F.lit("x"))
    with pytest.raises(bronze.LossyBatchError):
        bronze.bronze_append(spark, lossy, path, "F")
    assert bronze.read_bronze(spark, path).count() == 4


def test_schema_reports(spark, small_dir):
    conform = ingest.schema_conform(spark, small_dir).toPandas()
    assert conform["mode"].eq("NULLABLE").all()
    assert dict(zip(conform["column_name"], conform["load_type"]))["ingest_ts"] == "TIMESTAMP"
    evolved = ingest.schema_evolution(spark, small_dir).toPandas().set_index("column_name")
    assert {"payload_id", "priceHint", "maxSupply", "venue", "description"} <= set(evolved.index)
    assert "ingest_date" not in evolved.index
    raw_rows = ingest.source_table(spark, small_dir, "quote_snapshots").count()
    assert evolved.loc["ingest_ts", "filled_rows"] == raw_rows + evolved.loc["payload_id", "filled_rows"]
