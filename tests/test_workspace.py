"""Jobs write under the session's shared folder, one fresh folder per run."""

from __future__ import annotations

from quoteflow.workspace import new_run_dir, shared_dir


def test_run_folders_are_fresh_and_under_the_checkpoint_dir(spark):
    base = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == base.rstrip("/")
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first != second
    assert first.startswith(f"{shared_dir(spark)}/quoteflow/job-")
