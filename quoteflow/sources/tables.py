"""Reading and writing the layer tables as plain Parquet folders.

Cleaned and indicator tables are partitioned by UTC event date and sorted by (symbol, event time)
inside each file, so readers that filter on ``event_date`` prune whole folders and readers that
filter on a symbol skip row groups by their min/max statistics. The raw table is partitioned by
load date. Writes use a rebalance hint rather than ``repartition(date)``: adaptive execution
splits an oversized date into several files instead of sending it to one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quoteflow.workspace import new_run_dir

# What reading a folder that is missing or holds no data files raises.
NO_TABLE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
DESCRIPTION_FOLDER = "_description"
# The folder of rows whose partition column is NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def table_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a layer table (a Parquet file or a partitioned Parquet folder)."""
    return spark.read.parquet(path)


def source_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from a folder of landed tables (``<name>.parquet``)."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a folder of its own and read back, so that later steps don't compute it again."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clustered(df: DataFrame, date_col: str, cluster_cols: Sequence[str]) -> DataFrame:
    """Rows grouped by date for writing and sorted by the clustering columns inside each file."""
    return df.hint("rebalance", date_col).sortWithinPartitions(date_col, *cluster_cols)


def date_clustered_write(
    df: DataFrame,
    path: str,
    date_col: str = "event_date",
    cluster_cols: Sequence[str] = ("symbol", "event_ts"),
    mode: str = "overwrite",
    dynamic: bool = False,
) -> None:
    """Write ``df`` partitioned by ``date_col`` and clustered by ``cluster_cols``.

    With ``dynamic`` the overwrite replaces only the date partitions present in ``df``; without
    it, all of them, whatever the session's own setting.
    """
    overwritten = "dynamic" if dynamic else "static"
    writer = clustered(df, date_col, cluster_cols).write.mode(mode).partitionBy(date_col)
    writer.option("partitionOverwriteMode", overwritten).parquet(path)


def overwrite_dates(
    rows: DataFrame,
    path: str,
    dates: Sequence[dt.date | None],
    date_col: str = "event_date",
    cluster_cols: Sequence[str] = ("symbol", "event_ts"),
    filled: set[dt.date | None] | None = None,
) -> None:
    """Replace the partitions ``dates`` of a table with ``rows``, which hold no other dates.

    A dynamic overwrite leaves partitions alone that it has no rows for, so a date that lost its last
    row gets a file without rows instead. ``filled`` are the dates that ``rows`` hold. It must be given if
    ``rows`` read the table itself: old files stay until all new ones are complete, and are gone then.
    """
    date_clustered_write(rows, path, date_col, cluster_cols, dynamic=True)
    if filled is None:
        filled = {r[0] for r in rows.select(date_col).distinct().collect()}
    for date in set(dates) - filled:
        folder = f"{path}/{date_col}={NULL_PARTITION if date is None else date}"
        rows.drop(date_col).limit(0).write.mode("overwrite").parquet(folder)


def write_description(spark: SparkSession, path: str, description: str) -> None:
    """Store a table's description beside its data, in a folder readers of the data skip."""
    spark.createDataFrame([(description,)], "description string").coalesce(1).write.mode(
        "overwrite"
    ).text(f"{path}/{DESCRIPTION_FOLDER}")


def read_description(spark: SparkSession, path: str) -> str:
    return spark.read.text(f"{path}/{DESCRIPTION_FOLDER}").first()[0]


def _data_files(spark: SparkSession, path: str) -> set[str]:
    """The files of a table; none if it does not exist yet."""
    try:
        return set(spark.read.parquet(path).inputFiles())
    except AnalysisException as error:
        if error.getCondition() in NO_TABLE:
            return set()
        raise


def table_replace(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    description: str,
    date_col: str = "event_date",
    cluster_cols: Sequence[str] = ("symbol", "event_ts"),
) -> None:
    """Replace a date-partitioned table whole and record its description.

    Spark puts the new files in place of the old ones when all of them are complete, so a failed write
    leaves the old table as it was. Dates that the new table lacks are emptied last.
    """
    old = _data_files(spark, path)
    date_clustered_write(df, path, date_col, cluster_cols, dynamic=True)
    for folder in {f.rsplit("/", 2)[1] for f in old & _data_files(spark, path)}:
        df.drop(date_col).limit(0).write.mode("overwrite").parquet(f"{path}/{folder}")
    write_description(spark, path, description)


def spread(df: DataFrame) -> DataFrame:
    """At least one partition per core, for CPU-heavy row work on an input read as few splits.

    A small landed file is read as one split, so parsing it would run on one core. Large inputs
    already arrive in many splits and pass through unchanged.
    """
    try:
        cores = int(df.sparkSession.sparkContext.defaultParallelism)
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (remote clients) leave the split count to Spark.
        return df
    return df.repartition(cores) if splits < cores else df
