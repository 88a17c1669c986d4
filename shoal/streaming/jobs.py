"""Structured Streaming versions of the incremental jobs.

Each stream reads new Parquet files from a folder, keeps its state and
progress in a checkpoint folder, and writes to a table folder in a way that
a restarted query (or a retried micro-batch) leaves the same final table:

* trial epochs: streaming de-duplication on the epoch key (state survives
  restarts) into the exactly-once Parquet file sink;
* best epoch and run status: running aggregates in update mode, appended per
  micro-batch with the batch id; readers keep the newest value per key, so a
  replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoal.functions.keys import trial_number
from shoal.functions.metrics import f1_score, nan_to_null
from shoal.sources.trials import EPOCH_KEYS, METRICS, TRIAL_EPOCHS_SCHEMA, TRIAL_KEYS

RUN_STATUS_SCHEMA = T.StructType([
    T.StructField("status_id", T.LongType()), T.StructField("key_kind", T.StringType()),
    T.StructField("key", T.StringType()), T.StructField("manifest", T.StringType()),
    T.StructField("stage", T.StringType()), T.StructField("ok", T.BooleanType()),
    T.StructField("logged_at", T.TimestampType()), T.StructField("detail", T.StringType()),
    T.StructField("best_results", T.StringType()),
])
STATE_KEYS = ["key_kind", "key", "stage"]


def _source(spark: SparkSession, schema: T.StructType, source: str, file_glob: str | None) -> DataFrame:
    """A file stream over folder ``source``; ``file_glob`` picks the files of one table."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def _run(query_writer, checkpoint: str, out: str | None = None, available_now: bool = True):
    w = query_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    q = w.start(out) if out is not None else w.start()
    if available_now:
        q.awaitTermination()
    return q


def stream_trial_epochs(spark: SparkSession, source: str, out: str, checkpoint: str,
                        available_now: bool = True, file_glob: str | None = None):
    """Ingest trial epoch files into a de-duplicated Parquet table, exactly once across restarts."""
    raw = _source(spark, TRIAL_EPOCHS_SCHEMA, source, file_glob)
    clean = raw.dropDuplicates(EPOCH_KEYS).select(
        *TRIAL_KEYS, trial_number(F.col("trial_dir")).alias("trial_number"), "training_iteration", "logged_at",
        *[nan_to_null(m).alias(m) for m in METRICS])
    return _run(clean.writeStream.format("parquet").outputMode("append"), checkpoint, out, available_now)


def read_trial_epochs_table(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out)


def _append_with_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("append").parquet(path)
    return write


def stream_best_epoch(spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True,
                      file_glob: str | None = None):
    """Running best epoch per trial (greatest non-NULL mask F1, ties to the lowest epoch)."""
    raw = _source(spark, TRIAL_EPOCHS_SCHEMA, source, file_glob)
    scored = raw.withColumn("f1_m", f1_score("precision_m", "recall_m", on_zero=None)).where(F.col("f1_m").isNotNull())
    best = scored.groupBy(*TRIAL_KEYS).agg(F.max(F.struct(
        F.col("f1_m"), (-F.col("training_iteration")).alias("_neg_it"), F.col("training_iteration"),
        nan_to_null("map50_m").alias("map50_m"), nan_to_null("map50_95_m").alias("map50_95_m"))).alias("b"))
    writer = best.writeStream.outputMode("update").foreachBatch(_append_with_batch(out))
    return _run(writer, checkpoint, None, available_now)


def read_best_epoch_table(spark: SparkSession, out: str) -> DataFrame:
    """Current best epoch per trial from the appended updates."""
    t = spark.read.parquet(out)
    cur = t.groupBy(*TRIAL_KEYS).agg(F.max("b").alias("b"))
    return cur.select(*TRIAL_KEYS, "b.training_iteration", "b.f1_m", "b.map50_m", "b.map50_95_m")


def stream_run_status(spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True,
                      file_glob: str | None = None):
    """Maintain the current state per (key_kind, key, stage) from status events.

    Redelivered events are dropped by status_id with streaming state; late
    events are folded in by their logged_at, not arrival.
    """
    raw = _source(spark, RUN_STATUS_SCHEMA, source, file_glob)
    ev = raw.dropDuplicates(["status_id"])
    agg = ev.groupBy(*STATE_KEYS).agg(
        F.count(F.lit(1)).alias("attempts"), F.max("ok").alias("_any_ok"),
        F.max(F.struct("logged_at", "status_id", "ok", "detail")).alias("_l"))
    writer = agg.writeStream.outputMode("update").foreachBatch(_append_with_batch(out))
    return _run(writer, checkpoint, None, available_now)


def read_run_status_table(spark: SparkSession, out: str) -> DataFrame:
    """The state table: newest update per key."""
    t = spark.read.parquet(out)
    cur = t.groupBy(*STATE_KEYS).agg(F.max(F.struct("_batch", "attempts", "_any_ok", "_l")).alias("s"))
    return cur.select(*STATE_KEYS, F.col("s.attempts").alias("attempts"),
                      F.coalesce(F.col("s._any_ok"), F.lit(False)).alias("succeeded"),
                      F.col("s._l.ok").alias("last_ok"), F.col("s._l.logged_at").alias("last_logged_at"),
                      F.col("s._l.detail").alias("last_detail"))
