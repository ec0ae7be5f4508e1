"""Where jobs keep the tables they write: a shared folder named by the cluster's settings.

Jobs never use a machine-local temporary folder. The folder is the session's
``spark.checkpoint.dir``; when that is unset, the SQL warehouse folder. Every run takes its own
sub-folder, so concurrent runs never touch each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate and output tables of this session."""
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under :func:`shared_dir`."""
    return f"{shared_dir(spark)}/quoteflow/{job}-{uuid.uuid4().hex[:12]}"
