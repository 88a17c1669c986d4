"""Round trips through files, and streams that stop and restart."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shoal.operators import experiments as E
from shoal.operators.trials import best_epoch
from shoal.sources.manifests import read_manifest_table, write_manifest_table
from shoal.sources.trials import TRIAL_EPOCHS_SCHEMA, clean_trial_epochs
from shoal.streaming import jobs as J


def test_manifest_table_keeps_null_freeze_and_replaces_by_name(spark, small_root):
    rm = spark.read.schema(E.RUN_MANIFEST_SCHEMA).parquet(f"{small_root}/run_manifests.parquet")
    path = tempfile.mkdtemp(prefix="manifests-") + "/runs"
    write_manifest_table(rm, path)
    back = read_manifest_table(spark, path, E.RUN_MANIFEST_SCHEMA)
    assert back.exceptAll(rm).count() == 0 and rm.exceptAll(back).count() == 0
    assert back.where(F.col("hyperparams.freeze").isNull()).count() == rm.where(F.col("hyperparams.freeze").isNull()).count()
    one = rm.select("manifest").first().manifest
    write_manifest_table(rm.where(F.col("manifest") == one).limit(1), path)
    after = read_manifest_table(spark, path, E.RUN_MANIFEST_SCHEMA)
    assert after.where(F.col("manifest") == one).count() == 1
    assert after.where(F.col("manifest") != one).count() == rm.where(F.col("manifest") != one).count()


def _split_into_files(src: str, folder: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def test_trial_epoch_stream_restarts_without_loss_or_duplicates(spark, small_root):
    work = tempfile.mkdtemp(prefix="stream-epochs-")
    staged = os.path.join(work, "staged")
    os.makedirs(staged)
    files = _split_into_files(f"{small_root}/trial_epochs.parquet", staged, 4)
    inbox = os.path.join(work, "in")
    os.makedirs(inbox)
    for f in files[:2]:
        os.link(f, os.path.join(inbox, os.path.basename(f)))
    J.stream_trial_epochs(spark, inbox, f"{work}/out", f"{work}/ck")
    for f in files[2:] + files[:1]:
        target = os.path.join(inbox, "again-" + os.path.basename(f) if f == files[0] else os.path.basename(f))
        os.link(f, target)
    J.stream_trial_epochs(spark, inbox, f"{work}/out", f"{work}/ck")
    got = spark.read.parquet(f"{work}/out")
    batch = clean_trial_epochs(spark.read.schema(TRIAL_EPOCHS_SCHEMA).parquet(f"{small_root}/trial_epochs.parquet"))
    assert got.count() == batch.count()
    keys = ["tune", "session", "trial_dir", "training_iteration"]
    assert got.groupBy(*keys).count().where("count > 1").count() == 0
    assert got.select(*keys).exceptAll(batch.select(*keys)).count() == 0


def test_best_epoch_stream_equals_batch(spark, small_root):
    work = tempfile.mkdtemp(prefix="stream-best-")
    inbox = os.path.join(work, "in")
    os.makedirs(inbox)
    files = _split_into_files(f"{small_root}/trial_epochs.parquet", inbox, 3)
    J.stream_best_epoch(spark, inbox, f"{work}/out", f"{work}/ck")
    os.link(files[0], os.path.join(inbox, "replayed.parquet"))
    J.stream_best_epoch(spark, inbox, f"{work}/out", f"{work}/ck")
    got = J.read_best_epoch_table(spark, f"{work}/out")
    batch = best_epoch(clean_trial_epochs(
        spark.read.schema(TRIAL_EPOCHS_SCHEMA).parquet(f"{small_root}/trial_epochs.parquet")))
    cols = ["tune", "session", "trial_dir", "training_iteration", "f1_m", "map50_m", "map50_95_m"]
    assert got.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert batch.select(*cols).exceptAll(got.select(*cols)).count() == 0


def test_status_stream_equals_batch_after_restart(spark, small_root):
    work = tempfile.mkdtemp(prefix="stream-status-")
    inbox = os.path.join(work, "in")
    staged = os.path.join(work, "staged")
    os.makedirs(inbox)
    os.makedirs(staged)
    files = _split_into_files(f"{small_root}/run_status.parquet", staged, 3)
    os.link(files[2], os.path.join(inbox, "c.parquet"))  # later events first
    J.stream_run_status(spark, inbox, f"{work}/out", f"{work}/ck")
    os.link(files[0], os.path.join(inbox, "a.parquet"))
    os.link(files[1], os.path.join(inbox, "b.parquet"))
    os.link(files[2], os.path.join(inbox, "c-again.parquet"))  # redelivered
    J.stream_run_status(spark, inbox, f"{work}/out", f"{work}/ck")
    got = J.read_run_status_table(spark, f"{work}/out")
    batch = E.run_status_current(spark.read.parquet(f"{small_root}/run_status.parquet"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, batch.select(*got.columns).collect()), key=str)
