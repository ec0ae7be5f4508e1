"""The append-only raw table: creation, appends, new columns and type checks.

Layout: ``<path>/ingest_date=<load date>/load_id=<batch>/part-*.parquet``. Each append writes
only its own ``load_id`` folders with a dynamic partition overwrite, so re-running the same
load (a retried task, a restarted stream) replaces its own files instead of adding copies,
while a new load of the same payloads (a replay) is appended again, as a raw log should be.
New payload fields become new columns, in which older rows read NULL. The table's columns are kept
in ``<path>/_schema`` and only ever widened, so that loads and readers need not open every file to
learn them. A column never changes type: a batch whose types differ from the stored ones is rejected
before anything is written.
"""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from quoteflow.sources.payloads import BRONZE_SCHEMA, ROW_LOAD
from quoteflow.sources.tables import NO_TABLE

LOG = logging.getLogger(__name__)

PARTITION_COLUMNS = ["ingest_date", "load_id"]
SCHEMA_FOLDER = "_schema"


class LossyBatchError(ValueError):
    """A batch holds a column whose type differs from the raw table's."""


def quoted(name: str) -> str:
    """A column name as Spark reads it back, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def _noted_schema(spark: SparkSession, path: str) -> StructType | None:
    """The columns kept beside the table; None if there are none yet or they are being replaced."""
    try:
        note = spark.read.text(f"{path}/{SCHEMA_FOLDER}", wholetext=True).first()
    except AnalysisException as error:
        if error.getCondition() in NO_TABLE:
            return None
        raise
    return note and StructType.fromJson(json.loads(note[0]))


def _file_schema(spark: SparkSession, path: str) -> StructType | None:
    noted = _noted_schema(spark, path)
    if noted is not None:
        return noted
    try:
        return spark.read.option("mergeSchema", "true").parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() in NO_TABLE:
            return None
        raise


def _widen(spark: SparkSession, path: str, batch: StructType) -> None:
    """Add the columns that only ``batch`` has to those kept beside the table.

    This comes before the rows are written: a write that then fails leaves a column without values,
    never values without a column.
    """
    fields = {f.name: f for f in (_file_schema(spark, path) or StructType()).fields}
    for f in [*batch.fields, StructField(ROW_LOAD, StringType())]:
        fields.setdefault(f.name, StructField(f.name, f.dataType, True, f.metadata))
    data = [f for name, f in fields.items() if name not in PARTITION_COLUMNS]
    schema = StructType([*data, StructField("ingest_date", DateType()), StructField("load_id", StringType())])
    if schema != _noted_schema(spark, path):
        note = spark.createDataFrame([(schema.json(),)], "value string").coalesce(1)
        note.write.mode("overwrite").text(f"{path}/{SCHEMA_FOLDER}")


def stored_schema(spark: SparkSession, path: str) -> StructType | None:
    """The raw table's merged schema, or None when the table does not exist yet."""
    schema = _file_schema(spark, path)
    return schema and StructType([f for f in schema.fields if f.name != ROW_LOAD])


def read_bronze(
    spark: SparkSession, path: str, load_id: str | None = None, positions: bool = False
) -> DataFrame:
    """The raw table; without any rows when no load has appended to it yet.

    With ``load_id``, only the folders of that load are read; its rows must not have been merged with
    others. With ``positions``, ``_file`` and ``_row`` tell where each row is stored.
    """
    schema = _file_schema(spark, path)
    if schema is None:
        return spark.createDataFrame([], BRONZE_SCHEMA)
    rows = spark.read.schema(schema).parquet(path)
    if load_id is not None:
        rows = rows.where(F.col("load_id") == load_id)
    places = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    if positions:
        rows = rows.select("*", *places)
    if ROW_LOAD in schema.names:
        rows = rows.withColumn("load_id", F.coalesce(ROW_LOAD, "load_id")).drop(ROW_LOAD)
    return rows


def empty_load_date(spark: SparkSession, path: str, ingest_date: dt.date) -> None:
    """Remove all rows of one load date; each of its folders keeps a file without rows."""
    rows = spark.read.schema(_file_schema(spark, path)).parquet(path)
    rows = rows.where(F.col("ingest_date") == F.lit(ingest_date))
    folders = [r[0] for r in rows.select("load_id").distinct().collect()]
    empty = rows.drop(*PARTITION_COLUMNS).limit(0)
    for load_id in folders:
        empty.write.mode("overwrite").parquet(f"{path}/ingest_date={ingest_date}/load_id={load_id}")


def type_conflicts(stored: StructType | None, batch: StructType) -> list[str]:
    """Columns present on both sides whose types differ."""
    if stored is None:
        return []
    known = {f.name: f.dataType for f in stored.fields}
    return [
        f"{f.name}: {known[f.name].simpleString()} vs {f.dataType.simpleString()}"
        for f in batch.fields
        if f.name in known and f.name not in PARTITION_COLUMNS and known[f.name] != f.dataType
    ]


def is_empty_batch(batch: DataFrame) -> bool:
    """A batch with no columns or no rows writes nothing."""
    return len(batch.columns) == 0 or batch.isEmpty()


def bronze_append(
    spark: SparkSession, batch: DataFrame, path: str, load_id: str
) -> int:
    """Append ``batch`` to the raw table at ``path`` as load ``load_id``; returns rows written.

    Creates the table when missing. An empty batch writes nothing and returns 0. ``batch`` must
    carry ``ingest_date``.
    """
    if is_empty_batch(batch):
        LOG.info("load %s: empty batch, nothing written", load_id)
        return 0
    conflicts = type_conflicts(stored_schema(spark, path), batch.schema)
    if conflicts:
        raise LossyBatchError(f"load {load_id} rejected, type changes: {', '.join(conflicts)}")
    _widen(spark, path, batch.schema)
    observation = Observation(f"bronze_append_{load_id}")
    observed = batch.withColumn("load_id", F.lit(load_id)).observe(
        observation, F.count(F.lit(1)).alias("rows")
    )
    (
        observed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )
    written = int(observation.get["rows"])
    LOG.info("load %s: %d rows appended to %s", load_id, written, path)
    return written


# Load type of each Spark type, as the raw-table schema report names them.
_LOAD_TYPES = [
    (StringType, "STRING"),
    (DoubleType, "FLOAT"),
    (FloatType, "FLOAT"),
    (LongType, "INTEGER"),
    (IntegerType, "INTEGER"),
    (ShortType, "INTEGER"),
    (ByteType, "INTEGER"),
    (BooleanType, "BOOLEAN"),
    (TimestampType, "TIMESTAMP"),
    (TimestampNTZType, "TIMESTAMP"),
]


def load_type(data_type) -> str:
    """One of five nullable load types for a Spark type; anything else loads as text."""
    for cls, name in _LOAD_TYPES:
        if isinstance(data_type, cls):
            return name
    return "STRING"


def schema_conform(spark: SparkSession, table: DataFrame) -> DataFrame:
    """One row per column of ``table``, in order: position, name, load type and mode."""
    rows = [
        (i + 1, f.name, load_type(f.dataType), "NULLABLE")
        for i, f in enumerate(table.schema.fields)
    ]
    return spark.createDataFrame(
        rows, "position int, column_name string, load_type string, mode string"
    )


def conform_to_load_types(table: DataFrame) -> DataFrame:
    """Cast every column to the Spark type of its load type (text for anything unknown)."""
    spark_type = {
        "STRING": "string",
        "FLOAT": "double",
        "INTEGER": "bigint",
        "BOOLEAN": "boolean",
        "TIMESTAMP": "timestamp",
    }
    columns = []
    for f in table.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.dataType.typeName() in ("struct", "array", "map"):
            columns.append(F.to_json(c, {"ignoreNullFields": "false"}).alias(f.name))
        else:
            columns.append(c.cast(spark_type[load_type(f.dataType)]).alias(f.name))
    return table.select(*columns)


def nested_to_json(table: DataFrame) -> DataFrame:
    """Encode every struct, array and map column as JSON text; scalars stay as they are."""
    return table.select(
        *[
            F.to_json(F.col(f"`{f.name}`"), {"ignoreNullFields": "false"}).alias(f.name)
            if f.dataType.typeName() in ("struct", "array", "map")
            else F.col(f"`{f.name}`")
            for f in table.schema.fields
        ]
    )
