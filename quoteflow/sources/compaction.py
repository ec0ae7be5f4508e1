"""Merging the many small files of the raw table into few large ones.

A load every minute leaves hundreds of small files a day. Compaction writes each such load date anew
beside the table, checks that both sides hold the same rows, and only then moves the new folder into
the old one's place. The old files end up in the table's ``_compaction`` folder, which readers skip.
They are never deleted here; remove them once no running job reads them.
"""

from __future__ import annotations

import datetime as dt
import logging
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.sources import bronze
from quoteflow.sources.tables import NULL_PARTITION

LOG = logging.getLogger(__name__)

TARGET_BYTES = 128 * 1024 * 1024
WORK_FOLDER = "_compaction"


class RowsChangedError(RuntimeError):
    """The rewritten files do not hold the rows of the old ones."""


def data_files(spark: SparkSession, path: str) -> dict[dt.date | None, tuple[int, int]]:
    """Number and total bytes of the data files of each load date."""
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    dates = listed.groupBy(F.col("ingest_date").cast("date")).agg(F.count("*"), F.sum("length"))
    return {date: (files, size) for date, files, size in dates.collect()}


def fingerprints(rows: DataFrame) -> dict[dt.date | None, tuple]:
    """Per load date the number of rows and a sum of their hashes, which no order changes."""
    columns = [F.col(bronze.quoted(c)) for c in sorted(rows.columns)]
    sums = [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(20,0)")) for seed in (1, 2)]
    return {r[0]: tuple(r[1:]) for r in rows.groupBy("ingest_date").agg(F.count("*"), *sums).collect()}


def _folder(date: dt.date | None) -> str:
    return f"ingest_date={NULL_PARTITION if date is None else date}"


def _write_merged(spark: SparkSession, path: str, target: str, pieces: dict[dt.date | None, int], run: str) -> None:
    """Write the dates of ``pieces`` to ``target``, each as so many files of about equal size."""
    first, numbered = 0, []
    for date, files in pieces.items():
        numbered.append((date, first, files))
        first += files
    # One row per load date.
    places = F.broadcast(spark.createDataFrame(numbered, "_date date, _first int, _files int"))
    rows = bronze.read_bronze(spark, path, positions=True)
    # A row's own position decides its file, so repeated rows spread as well as others.
    file = F.col("_first") + F.pmod(F.xxhash64("_file", "_row"), F.col("_files")).cast("int")
    placed = rows.join(places, F.col("ingest_date").eqNullSafe(F.col("_date"))).repartitionById(first, file)
    merged = placed.withColumn(bronze.ROW_LOAD, F.col("load_id")).withColumn("load_id", F.lit(f"merged-{run}"))
    merged.drop("_date", "_first", "_files", "_file", "_row").write.partitionBy(*bronze.PARTITION_COLUMNS).parquet(target)


class _Folders:
    """Moves folders within the store that holds the table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._store = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, folder: str) -> bool:
        return self._store.exists(self._path(folder))

    def matching(self, pattern: str) -> list[str]:
        return [s.getPath().toString() for s in self._store.globStatus(self._path(pattern)) or []]

    def move(self, source: str, target: str) -> None:
        self._store.mkdirs(self._path(target).getParent())
        if not self._store.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")


def replace_folder(folders: _Folders, new: str, current: str, old: str) -> None:
    """Put ``new`` in the place of ``current``, which moves to ``old``, or leave ``current`` as it is."""
    folders.move(current, old)
    try:
        folders.move(new, current)
    except Exception:
        folders.move(old, current)
        raise


def restore_interrupted(spark: SparkSession, path: str) -> None:
    """Bring back load dates of a run that was killed between its two moves."""
    folders = _Folders(spark, path)
    for old in folders.matching(f"{path}/{WORK_FOLDER}/*/old/ingest_date=*"):
        current = f"{path}/{old.rsplit('/', 1)[1]}"
        if not folders.exists(current):
            folders.move(old, current)


def compact(
    spark: SparkSession, path: str, before: dt.date | None = None, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Merge the files of each load date of the raw table at ``path``; rows and columns stay the same.

    A date of up to ``target_bytes`` ends as one file, a larger one in files of about that size. With
    ``before``, only earlier dates are merged. Use it while loads are running: a load that is retried
    after its rows were merged would add them again. Dates that receive files during the run are left
    for the next one. Returns per ``ingest_date`` its ``rows``, ``files_before`` and ``files_after``.
    """
    restore_interrupted(spark, path)
    found = data_files(spark, path)
    pieces = {date: max(1, math.ceil(size / target_bytes)) for date, (_, size) in found.items()}
    due = {
        date: n for date, n in pieces.items()
        if n < found[date][0] and (before is None or (date is not None and date < before))
    }
    counted = fingerprints(bronze.read_bronze(spark, path))
    # A date whose loads were all withdrawn has files, but no rows to write.
    due = {date: n for date, n in due.items() if date in counted}
    if due:
        run = uuid.uuid4().hex[:12]
        work = f"{path}/{WORK_FOLDER}/{run}"
        _write_merged(spark, path, f"{work}/new", due, run)
        schema = bronze.read_bronze(spark, path).schema
        merged = fingerprints(bronze.read_bronze(spark, f"{work}/new").select(*map(bronze.quoted, schema.names)))
        changed = [date for date in due if merged.get(date) != counted[date]]
        if changed:
            raise RowsChangedError(f"{path}: rows of {changed} differ after merging; the table is unchanged")
        folders, latest = _Folders(spark, path), data_files(spark, path)
        for date in due:
            if latest[date] == found[date]:
                name = _folder(date)
                replace_folder(folders, f"{work}/new/{name}", f"{path}/{name}", f"{work}/old/{name}")
            else:
                LOG.info("%s: %s received files while it was merged and is left as it is", path, date)
        # Spark may remember the files it listed before.
        spark.catalog.refreshByPath(path)
    after = data_files(spark, path)
    report = [(date, counted.get(date, (0,))[0], found[date][0], after[date][0]) for date in found]
    return spark.createDataFrame(report, "ingest_date date, rows bigint, files_before bigint, files_after bigint")
