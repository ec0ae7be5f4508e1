"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quoteflow.workspace import new_run_dir

#: A word is a run of characters other than ASCII white space.
WORD = re.compile(r"[^ \t-\r]+")
WORD_SEPARATORS = r"[ \t-\r]+"

MASK64 = (1 << 64) - 1


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One corpus table of ``source_dir``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back.

    This cuts the lineage: a lost executor costs no recomputation of what came before.
    """
    path = f"{new_run_dir(df.sparkSession, job)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sampled_texts(texts: DataFrame, n: int) -> list[str]:
    """At most ``n`` different values of the column ``text``, the same ones on every run.

    A hash picks them where they are, so that only the sample is sent, however large the table is.
    """
    total = texts.count()
    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    picked = texts.select("text").where(chance * total < n).distinct()
    return [r["text"] for r in sorted(picked.withColumn("order", F.xxhash64("text")).collect(), key=lambda r: (r["order"], r["text"]))][:n]


def held_out(id_column: str):
    """True for the fifth of all documents that models never learn from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


_KEPT: dict[tuple[str, str], object] = {}


def kept(use: str, key: str, make: Callable[[], object]):
    """What ``make`` returned for this use and ``key``.

    Each Python process keeps only the last one: Spark gives the same process to one operator after
    the other, and their models and word lists would add up.
    """
    if (use, key) not in _KEPT:
        _KEPT.clear()
        _KEPT[use, key] = make()
    return _KEPT[use, key]


def forget_kept() -> None:
    """Free what this process kept for an earlier operator, for tasks that need the memory themselves."""
    _KEPT.clear()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers over the whole range (the finaliser of the splitmix generator)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def with_findings(
    docs: DataFrame,
    text_column: str,
    prepare: Callable[[], Callable[[list[str | None]], list]],
    fields: str,
    rows_at_once: int = 500,
) -> DataFrame:
    """Each row of ``docs`` whole, as the struct ``row``, next to what a function finds in its text.

    ``prepare`` runs once per task and returns the function, which takes a list of texts and
    returns one sequence per column of ``fields`` (in DDL). Since the row is a struct, its columns
    may have any names.
    """
    found = T.StructType.fromDDL(fields)
    schema = T.StructType([T.StructField("row", docs.schema), *found])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, kinds = None, to_arrow_schema(found)
        for batch in batches:
            find = find or prepare()
            for at in range(0, batch.num_rows, rows_at_once):
                rows = batch.column(0).slice(at, rows_at_once)
                columns = find(rows.field(text_column).to_pylist())
                arrays = [pa.array(c, k.type) for c, k in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([rows, *arrays], names=schema.fieldNames())

    return docs.select(F.struct("*").alias("row")).mapInArrow(run, schema)
