"""Landed quote payloads (one JSON object per line) to typed raw rows.

Each line is parsed once with ``from_json`` into VARIANT fields, which keep the JSON kind of
every value (text, number, boolean, list, object, null) and accept the non-standard ``NaN``
literal. The kind decides the conversion:

* text fields take JSON strings; any other kind does not fit;
* number fields take JSON numbers, and text holding a plain decimal number (``"101.25"``);
  other text (``""``, ``"n/a"``, ``"1,234.5"``) does not fit;
* the quote time must also be whole;
* ``tags`` and ``venue`` are kept as JSON text whatever their kind.

A value that does not fit becomes NULL and is counted against its load batch (``batch_file``);
a batch with any such value is rejected whole. Absent keys and JSON nulls are never counted.

Keys that nobody declared are kept too. Each becomes a raw column of the type that all its values
in the load share, and never causes a rejection.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quoteflow.functions.expressions import PLAIN_DECIMAL_PATTERN, utc_date
from quoteflow.operators.blocks import checked_broadcast
from quoteflow.schema import PAYLOAD_EXTRA_FIELDS, QUOTE_FIELDS

# Raw-table type of every payload key the loader reads.
PAYLOAD_FIELDS: list[tuple[str, str]] = QUOTE_FIELDS + PAYLOAD_EXTRA_FIELDS

CORRUPT = "_corrupt_record"

# Raw-table columns written for each accepted payload line, in order.
BRONZE_PAYLOAD_COLUMNS = (
    ["payload_id", "ingest_ts", "ingest_date"]
    + [n for n, _ in QUOTE_FIELDS]
    + ["currency", "quoteType", "shortName", "description", "priceHint", "maxSupply", "tags", "venue", "tradeable"]
)

# The raw table's columns, for a table that holds no load yet.
_TYPES = {n: "string" if t == "json" else t for n, t in PAYLOAD_FIELDS}
# Files merged from several loads keep each row's load here, as their folder names none of them.
ROW_LOAD = "_row_load_id"
# Where the schema notes which payload key an undeclared column holds.
KEY_NOTE = "payload_key"
BRONZE_SCHEMA = "payload_id bigint, ingest_ts timestamp, " + "".join(
    f"`{n}` {_TYPES[n]}, " for n in BRONZE_PAYLOAD_COLUMNS[3:]
) + "batch_file string, ingest_date date, load_id string"

# Largest number of load batches whose verdicts are broadcast to every task.
MAX_BROADCAST_BATCHES = 5_000_000

# Number words that payloads use and strict JSON lacks.
_NON_FINITE = r":\s*[+-]?(NaN|INF|Infinity)\b"

_NUMERIC_KIND = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def _parse_schema() -> str:
    return ", ".join([f"`{n}` variant" for n, _ in PAYLOAD_FIELDS] + [f"{CORRUPT} string"])


def _typed_value(v: Column, kind: Column, target: str) -> tuple[Column, Column]:
    """(typed value, does-not-fit flag) for one VARIANT field and its raw-table type."""
    present = v.isNotNull() & (kind != F.lit("VOID"))
    is_text = kind == F.lit("STRING")
    is_number = kind.rlike(_NUMERIC_KIND)
    text = F.when(is_text, F.try_variant_get(v, "$", "string"))
    plain = text.rlike(PLAIN_DECIMAL_PATTERN)
    if target == "string":
        return text, present & ~is_text
    if target == "json":
        return F.when(present, F.to_json(v)), F.lit(False)
    if target == "boolean":
        ok = kind == F.lit("BOOLEAN")
        return F.when(ok, F.try_variant_get(v, "$", "boolean")), present & ~ok
    if target == "double":
        value = (
            F.when(is_number, F.try_variant_get(v, "$", "double"))
            .when(plain, text.try_cast("double"))
        )
        return value, present & value.isNull()
    if target == "bigint":
        exact = (
            F.when(kind == F.lit("BIGINT"), F.try_variant_get(v, "$", "decimal(38,10)"))
            .when(is_number, F.try_variant_get(v, "$", "decimal(38,10)"))
            .when(plain, text.try_cast("decimal(38,10)"))
        )
        whole = exact == F.floor(exact)
        value = F.when(whole, exact.try_cast("bigint"))
        return value, present & value.isNull()
    raise ValueError(f"unknown raw-table type {target!r}")


def _undeclared_fields() -> Column:
    """A map from each key without a declared type to the JSON kind and the text of its value."""
    declared = [n for n, _ in PAYLOAD_FIELDS]
    names = F.array(*[F.lit(n) for n in declared])
    # Listing keys is cheap, but fails on lines with number words; those are parsed to be sure.
    unknown = F.size(F.array_except(F.json_object_keys("payload"), names))
    values = F.from_json("payload", "map<string, variant>", {"allowSingleQuotes": "false"})

    def described(_, v: Column) -> Column:
        kind = F.schema_of_variant(v)
        nested = kind.startswith("ARRAY") | kind.startswith("OBJECT")
        text = F.when(nested, F.to_json(v)).otherwise(F.try_variant_get(v, "$", "string"))
        return F.struct(kind.alias("kind"), F.when(kind != "VOID", text).alias("text"))

    undeclared = F.map_filter(values, lambda k, _: ~k.isin(declared))
    return F.when(F.coalesce(unknown, F.lit(-1)) != 0, F.transform_values(undeclared, described))


def parse_payloads(payloads: DataFrame, list_unfit: bool = False) -> DataFrame:
    """One row per landed line: ``valid``, typed fields, and ``bad_values`` for the line.

    ``other_fields`` maps every key without a declared type to its value's JSON kind and text.

    ``valid`` is true when the line is a JSON object. For invalid lines every field is NULL
    and ``bad_values`` is 0. Keeps ``payload_id``, ``landed_ts``, ``batch_file`` and ``payload``.
    With ``list_unfit``, ``unfit_columns`` names the columns whose value does not fit, in table order.
    """
    parsed = payloads.select(
        "payload_id",
        "landed_ts",
        "batch_file",
        "payload",
        F.from_json(
            "payload",
            _parse_schema(),
            {"columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"},
        ).alias("_p"),
    )
    # The parser stops after the first object; in brackets, anything behind it shows.
    bracketed = F.concat(F.lit("["), F.regexp_replace("payload", _NON_FINITE, ": null"), F.lit("]"))
    one_object = F.coalesce(F.json_array_length(bracketed) == 1, F.lit(False))
    valid = F.col("_p").isNotNull() & F.col(f"_p.{CORRUPT}").isNull() & one_object
    values: list[Column] = []
    bad: list[Column] = []
    unfit: list[Column] = []
    for name, target in PAYLOAD_FIELDS:
        v = F.col(f"_p.`{name}`")
        value, not_fit = _typed_value(v, F.schema_of_variant(v), target)
        out_type = "string" if target == "json" else target
        values.append(F.when(valid, value).cast(out_type).alias(name))
        bad.append(F.when(valid & not_fit, 1).otherwise(0))
        unfit.append(F.when(valid & not_fit, name))
    bad_values = bad[0]
    for b in bad[1:]:
        bad_values = bad_values + b
    return parsed.select(
        "payload_id",
        "landed_ts",
        "batch_file",
        "payload",
        F.coalesce(valid, F.lit(False)).alias("valid"),
        *values,
        bad_values.cast("bigint").alias("bad_values"),
        F.when(valid, _undeclared_fields()).alias("other_fields"),
        *([F.array_compact(F.array(*unfit)).alias("unfit_columns")] if list_unfit else []),
    )


def batch_verdicts(parsed: DataFrame) -> DataFrame:
    """Per load batch: lines, JSON objects, values that do not fit, and whether it loads.

    A partial aggregation: a batch of any size sends one row per task to the shuffle.
    """
    return parsed.groupBy("batch_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("valid"), 1)).alias("objects"),
        F.sum(F.when(F.col("valid"), F.col("bad_values")).otherwise(0)).cast("bigint").alias(
            "bad_values"
        ),
    ).withColumn("accepted", F.col("bad_values") == 0)


def with_verdicts(parsed: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """Parsed lines with their batch's ``accepted`` flag (verdict table broadcast if small)."""
    if verdicts is None:
        verdicts = batch_verdicts(parsed)
    small = verdicts.select("batch_file", "accepted")
    return parsed.join(checked_broadcast(small, MAX_BROADCAST_BATCHES), "batch_file", "left")


def undeclared_types(parsed_with_verdicts: DataFrame) -> dict[str, str]:
    """The undeclared keys of the lines that load, and the type that holds all their values.

    ``boolean``, ``bigint`` (2.0 is whole) or ``double`` if every value fits, else ``string``. One
    partial aggregation; what comes back is a list of columns, not of rows.
    """
    rows = parsed_with_verdicts.where(F.col("valid") & F.col("accepted"))
    fields = rows.select(F.explode("other_fields").alias("key", "value"))
    kind, text = F.col("value.kind"), F.col("value.text")
    number = kind.rlike(_NUMERIC_KIND)
    exact = text.try_cast("decimal(38,10)")
    whole = number & (exact == F.floor(exact)) & exact.try_cast("bigint").isNotNull()

    def every(condition: Column) -> Column:
        return F.bool_and(F.when(text.isNotNull(), F.coalesce(condition, F.lit(False))))

    data_type = (
        F.when(every(kind == "BOOLEAN"), "boolean")
        .when(every(whole), "bigint")
        .when(every(number), "double")
        .otherwise("string")
    )
    return {r[0]: r[1] for r in fields.groupBy("key").agg(data_type).collect()}


def undeclared_columns(types: dict[str, str], stored: StructType | None) -> list[Column]:
    """A raw column for each undeclared key, named like the key.

    A stored column keeps its type: values that do not fit it go to a column whose name ends in
    their own type. Spark takes names that differ only in case for the same, so a key that would
    clash that way gets a checksum behind its name. The schema notes the exact key of each column.
    """
    known = {f.name: f.dataType.simpleString() for f in stored.fields} if stored else {}
    reserved = {n.lower() for n in [*BRONZE_PAYLOAD_COLUMNS, "batch_file", "load_id", ROW_LOAD, ""]}
    taken = {n.lower(): n for n in known}
    columns = []
    for key, data_type in sorted(types.items()):
        name = key
        if name.lower() in reserved or taken.get(name.lower(), name) != name:
            name = f"{key}_{zlib.crc32(key.encode()):08x}"
        held = known.get(name, data_type)
        if held != data_type:
            if held == "string" or (held, data_type) == ("double", "bigint"):
                data_type = held
            else:
                name = f"{name}_{data_type}"
        taken[name.lower()] = name
        text = F.col("other_fields")[F.lit(key)]["text"]
        value = text.try_cast("decimal(38,10)") if data_type == "bigint" else text
        columns.append(value.try_cast(data_type).alias(name, metadata={KEY_NOTE: key}))
    return columns


def accepted_rows(
    parsed_with_verdicts: DataFrame, stored: StructType | None = None, widen: bool = False
) -> DataFrame:
    """Raw-table rows for the JSON-object lines of accepted batches.

    With ``widen``, undeclared keys become columns beside those of the ``stored`` table.
    """
    rows = parsed_with_verdicts.where(F.col("valid") & F.col("accepted"))
    others = undeclared_columns(undeclared_types(parsed_with_verdicts), stored) if widen else []
    return rows.select(
        "payload_id",
        F.col("landed_ts").alias("ingest_ts"),
        utc_date("landed_ts").alias("ingest_date"),
        *BRONZE_PAYLOAD_COLUMNS[3:],
        *others,
        "batch_file",
    )


def rejected_rows(parsed_with_verdicts: DataFrame) -> DataFrame:
    """Lines the load leaves out, unchanged, with the reason."""
    left_out = parsed_with_verdicts.where(~F.col("valid") | ~F.col("accepted"))
    return left_out.select(
        "payload_id",
        "batch_file",
        "payload",
        F.when(~F.col("valid"), F.lit("not_object")).otherwise(F.lit("batch_rejected")).alias(
            "reason"
        ),
        "landed_ts",
    )
