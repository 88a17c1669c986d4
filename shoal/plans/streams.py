"""Streaming jobs run to completion over a table folder (available-now trigger).

Checkpoint and output last in a folder under the shared checkpoint folder: the
next run reads only the files that the table got since, and goes on with the
state that this one left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoal.session import lasting_path
from shoal.sources.tables import read_table
from shoal.streaming import jobs as J


def _files(root: str, table: str) -> str:
    """A pattern for exactly the table's path: a file stream only takes a single file by a pattern, a folder either way."""
    return f"{root.rstrip('/')}/{{{table}.parquet}}"


def stream_trial_epochs(spark: SparkSession, root: str) -> DataFrame:
    base = lasting_path(spark, "stream-trial-epochs", read_table(spark, root, "trial_epochs"), growing=True)
    J.stream_trial_epochs(spark, _files(root, "trial_epochs"), f"{base}/table", f"{base}/checkpoint")
    return J.read_trial_epochs_table(spark, f"{base}/table").select(
        "tune", "session", "trial_dir", "trial_number", "training_iteration", "logged_at",
        "precision_m", "recall_m", "map50_m", "map50_95_m")


def stream_best_epoch(spark: SparkSession, root: str) -> DataFrame:
    base = lasting_path(spark, "stream-best-epoch", read_table(spark, root, "trial_epochs"), growing=True)
    J.stream_best_epoch(spark, _files(root, "trial_epochs"), f"{base}/table", f"{base}/checkpoint")
    return J.read_best_epoch_table(spark, f"{base}/table")


def stream_run_status(spark: SparkSession, root: str) -> DataFrame:
    base = lasting_path(spark, "stream-run-status", read_table(spark, root, "run_status"), growing=True)
    J.stream_run_status(spark, _files(root, "run_status"), f"{base}/table", f"{base}/checkpoint")
    return J.read_run_status_table(spark, f"{base}/table")
